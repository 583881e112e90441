import io
from dataclasses import replace
from datetime import timedelta
from itertools import islice, pairwise
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import lit

from gaugeflow import (
    Archive,
    Collector,
    FunctionProvider,
    LiveProvider,
    RecordedProvider,
    Request,
    SoapClient,
    ValidationError,
)
from gaugeflow.operators.audits import reconcile
from gaugeflow.operators.readings import current_readings
from gaugeflow.plans.collect import fetch_responses
from gaugeflow.plans.ingest import POOLED, ingest, ingest_stepwise
from gaugeflow.plans.intake import build_request_table
from gaugeflow.queries import collection
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.series_xml import (
    normalize_row_responses,
    build_fetch_log,
    select_pool_readings,
)
from tests.helpers import (
    NOW,
    at,
    day,
    fetch,
    make_fetch_log_df,
    make_month_record,
    make_pool_df,
    make_reading,
    make_replies_df,
    make_reply,
    collect_sorted_rows,
    setting,
    station,
    make_stations_df,
)
from tests.stub_service import StubService


@pytest.fixture
def service(tmp_path):
    return StubService(tmp_path / "calls")


@pytest.fixture
def collector(spark, tmp_path, service):
    return Collector(Archive(spark, tmp_path), LiveProvider(service, pause_seconds=0))


def test_live_provider_throttles_calls_and_records_failures_as_errors(spark, service):
    tasks_df = make_fetch_log_df(
        spark,
        [fetch(n, "empty", 9, 40, code) for n, code in enumerate(["A", "down", "B"])],
    )
    provider = LiveProvider(service, workers=1, pause_seconds=0.2)
    responses_df = fetch_responses(
        provider, tasks_df.withColumn("station_type", lit("pluviometrica")), NOW
    )
    assert collect_sorted_rows(responses_df, "station_code", "error") == [
        ("A", None),
        ("B", None),
        ("down", "TimeoutError: no answer"),
    ]
    calls = service.calls()
    assert all(
        later["time"] - earlier["time"] > 0.15 for earlier, later in pairwise(calls)
    )
    request_params = {
        (c["method"], c["dataInicio"], c["dataFim"], c["tipoDados"]) for c in calls
    }
    assert request_params == {("HidroSerieHistorica", "2024-01-01", "2024-02-29", "2")}


def test_function_provider_returns_readings(spark):
    def read(station_code, variable, start_date, end_date):
        return {"A": [(at(start_date.day, 0.5), 1e-7), (at(9), None)], "B": []}[
            station_code
        ]

    tasks_df = make_fetch_log_df(
        spark, [fetch(n, "empty", 3, 4, code, "nivel") for n, code in enumerate("ABC")]
    )
    tasks_df = tasks_df.withColumn("station_type", lit("fluviometrica"))
    parsed_df = normalize_row_responses(
        materialize(fetch_responses(FunctionProvider(read), tasks_df, NOW))
    )
    results = dict(
        collect_sorted_rows(build_fetch_log(parsed_df), "station_code", "result")
    )
    assert results == {"A": "has_data", "B": "empty", "C": "error"}
    assert collect_sorted_rows(
        select_pool_readings(parsed_df), "datetime", "value"
    ) == [(at(3, 0.5), 1e-7)]


def test_soap_client_posts_escaped_envelope(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request, timeout))
        return io.BytesIO("<ré/>".encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        SoapClient("https://example.org/soap", "urn:gauges/")("Ask", {"code": "<&>"})
        == "<ré/>"
    )
    [(request, timeout)] = sent_requests
    assert (request.get_header("Soapaction"), timeout) == ('"urn:gauges/Ask"', 120)
    assert (
        ElementTree.fromstring(request.data).findtext(
            "*/{urn:gauges/}Ask/{urn:gauges/}code"
        )
        == "<&>"
    )


def test_interrupted_run_resumes_with_unlogged_tasks(
    spark, tmp_path, collector, service, monkeypatch
):
    original_add_fetches = Archive.add_fetches

    def interrupt_second_batch(archive, results):
        if archive.fetches.live_parts():
            raise KeyboardInterrupt
        original_add_fetches(archive, results)

    requests = {
        "good": Request(start=day(1), end=day(3)),
        "bad": Request(start=day(3), end=day(1)),
    }
    codes = list("ABCDEFGHIJKL")
    collect_args = (
        build_request_table(spark, "trial", requests),
        make_stations_df(spark, map(station, codes)),
        NOW,
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Archive, "add_fetches", interrupt_second_batch)
        replace(collector, batch_size=6).collect(*collect_args)
    archive = collector.archive
    unlogged = dict(
        collect_sorted_rows(
            reconcile(archive.pool(), archive.log()), "station_code", "problem"
        )
    )
    assert set(unlogged.values()) == {"unlogged"} and len(unlogged) < len(codes)

    assert collect_sorted_rows(
        collector.collect(*collect_args), "station_code", "readings"
    ) == [(c, 1) for c in codes]
    assert service.stations_asked() == sorted([*codes, *unlogged])
    assert current_readings(archive.pool()).count() == len(codes)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/requests")
    assert set(
        collect_sorted_rows(quarantined_df, "request_name", "reject_reason")
    ) == {("bad", "bad_dates")}


def test_resumed_run_skips_completed_requests(spark, tmp_path):
    """The empty trailing range marks the series inactive, so replanning it would trigger a backfill."""
    log_df = make_fetch_log_df(spark, [fetch(1, "has_data", 40, 45, checked_at=at(45))])
    collector = Collector(
        Archive(spark, tmp_path, base_log=log_df),
        RecordedProvider(make_replies_df(spark, [])),
    )
    requests = {
        "live": Request(start=day(1)),
        "later": Request(start=day(42), end=day(51)),
    }
    requests_df = build_request_table(spark, "trial", requests)
    stations_df = make_stations_df(spark, [station("A")])
    collector.collect(requests_df.filter("request_name = 'live'"), stations_df, NOW)
    assert collect_sorted_rows(
        collector.collect(requests_df, stations_df, NOW),
        "request_id",
        "start_date",
        "end_date",
    ) == [
        (1, day(50), day(51)),
        (2, day(46), day(49)),
    ]


def test_live_job_saves_one_raw_response_per_task(
    spark, tmp_path, service, monkeypatch
):
    monkeypatch.setattr(collection, "SoapClient", lambda url, namespace: service)
    make_stations_df(spark, [station("A")]).write.parquet(
        f"{tmp_path}/stations.parquet"
    )
    make_fetch_log_df(spark, []).write.parquet(f"{tmp_path}/fetch_log.parquet")
    make_pool_df(spark, []).write.parquet(f"{tmp_path}/observation_pool.parquet")
    responses_df = collection.fetch_from_live_service(
        spark, str(tmp_path), url="", namespace=""
    )
    assert collect_sorted_rows(
        responses_df.filter("payload LIKE '<SerieHistorica%'"), "variable"
    ) == [(variable,) for variable in ("chuva", "cota", "nivel", "vazao")]
    assert len(service.calls()) == 4


def test_refresh_overrides_pool_and_marks_missing_response_as_error(spark, tmp_path):
    class TaskDroppingProvider(RecordedProvider):
        def fetch_series(self, calls):
            return super().fetch_series(calls.filter("station_code != 'lost'"))

    log = [fetch(1, "has_data", 1, 9), fetch(2, "error", code="cooling")]
    pool = [make_reading(at(1), 9.0, seq=10**15), make_reading(at(2), 9.0)]
    archive = Archive(
        spark,
        tmp_path,
        base_pool=make_pool_df(spark, pool),
        base_log=make_fetch_log_df(spark, log),
    )
    provider = TaskDroppingProvider(
        make_replies_df(
            spark, [make_reply(3, make_month_record(DataHora=day(1), Chuva01="1"))]
        )
    )
    fetches_df = Collector(archive, provider).collect(
        build_request_table(
            spark, "trial", {"again": Request(start=day(1), end=day(9))}
        ),
        make_stations_df(spark, map(station, ["A", "cooling", "lost", "silent"])),
        NOW,
        refresh=True,
    )
    results = dict(collect_sorted_rows(fetches_df, "station_code", "result"))
    assert results == {"A": "has_data", "lost": "error", "silent": "empty"}
    assert collect_sorted_rows(
        current_readings(archive.pool()), "datetime", "value"
    ) == [(at(1), 1), (at(2), 9)]


def test_second_probe_does_not_refetch(spark, collector, service):
    stations_df = make_stations_df(spark, [station("A"), station("down")])
    columns = ["station_code", "probe_start", "result", "status", "consecutive_errors"]
    assert collect_sorted_rows(collector.probe(stations_df, NOW, days=5), *columns) == [
        ("A", day(46), "has_data", "active", 0),
        ("down", day(46), "error", "unknown", 1),
    ]
    assert collect_sorted_rows(
        collector.probe(stations_df, NOW + timedelta(seconds=1), days=5), *columns
    ) == [
        ("A", None, None, "active", 0),
        ("down", None, None, "unknown", 1),
    ]
    assert service.stations_asked() == ["A", "down"]


def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    rows = [
        make_reply(seq, make_month_record(DataHora=day(1), Chuva01=seq))
        for seq in range(1, 7)
    ]
    responses_df = make_replies_df(
        spark, [*rows, make_reply(7, None), make_reply(8, None)] * 2
    )
    *_, last_step = islice(
        ingest_stepwise(Archive(spark, tmp_path), responses_df, batches=2), 3
    )
    assert last_step == (1, POOLED)

    archive = Archive(spark, tmp_path)
    assert (
        ingest(archive, responses_df, batches=2),
        ingest(archive, responses_df),
    ) == (1, 0)
    archive.consolidate()
    assert len(archive.readings.live_parts()) == len(archive.fetches.live_parts()) == 1
    assert collect_sorted_rows(archive.log(), "seq") == [(seq,) for seq in range(1, 9)]
    assert collect_sorted_rows(
        archive.history()[0], "status", "consecutive_errors"
    ) == [("active", 2)]
    assert collect_sorted_rows(current_readings(archive.pool()), "value") == [(6.0,)]


def test_ingest_keeps_response_whose_seq_collides_with_collected_fetch(
    spark, collector
):
    requests_df = build_request_table(
        spark, "trial", {"main": Request(start=day(1), end=day(3))}
    )
    [(seq,)] = collect_sorted_rows(
        collector.collect(requests_df, make_stations_df(spark, [station("A")]), NOW),
        "seq",
    )
    late_df = make_replies_df(
        spark,
        [make_reply(seq, make_month_record(DataHora=day(1), Chuva02="7"), code="B")],
    )
    assert (ingest(collector.archive, late_df), ingest(collector.archive, late_df)) == (
        1,
        0,
    )
    readings_df = current_readings(collector.archive.pool())
    assert collect_sorted_rows(readings_df, "station_code", "value") == [
        ("A", 1.5),
        ("B", 7.0),
    ]


def test_later_refresh_resumes_if_interrupted_and_restarts_if_completed(
    spark, collector, service, monkeypatch
):
    original_fetch_series = LiveProvider.fetch_series

    def interrupt_after_first_batch(provider, calls):
        if service.calls():
            raise KeyboardInterrupt
        return original_fetch_series(provider, calls)

    codes = list("ABCDEFGH")
    requests_df = build_request_table(
        spark, "trial", {"again": Request(start=day(1), end=day(3))}
    )
    collect_args = requests_df, make_stations_df(spark, map(station, codes))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LiveProvider, "fetch_series", interrupt_after_first_batch)
        replace(collector, batch_size=4).collect(*collect_args, NOW, refresh=True)
    assert 0 < len(service.calls()) < len(codes)
    resumed_df = collector.collect(
        *collect_args, NOW + timedelta(minutes=1), refresh=True
    )
    assert (
        service.stations_asked()
        == [code for code, in collect_sorted_rows(resumed_df, "station_code")]
        == codes
    )
    collector.collect(*collect_args, NOW + timedelta(minutes=2), refresh=True)
    assert service.stations_asked() == sorted(codes * 2)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_history_returns_only_requested_series(spark, tmp_path, broadcast_bytes):
    log_df = make_fetch_log_df(
        spark, [fetch(seq, "empty", code=code) for seq, code in enumerate("ABCA")]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        state_df, ranges_df = Archive(spark, tmp_path, base_log=log_df).history(
            log_df.filter("seq = 0")
        )
        assert (
            collect_sorted_rows(state_df, "station_code")
            + collect_sorted_rows(ranges_df, "station_code")
            == [("A",)] * 3
        )


def test_refresh_rejects_invalid_date_range(spark, data_dir):
    with pytest.raises(ValidationError, match="bad_dates"):
        collection.forced_refresh_collect(spark, data_dir, start=day(99))
