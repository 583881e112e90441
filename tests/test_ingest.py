"""Test how ingestion stages data between writes, using synthetic replies."""

import pyarrow.parquet as pq
import pytest

from gaugeflow import Archive
from gaugeflow.plans.ingest import ingest
from gaugeflow.sources import scratch
from gaugeflow.vocabulary import TELEMETRY_METHOD
from tests.helpers import (
    at,
    day,
    make_month_record,
    make_replies_df,
    make_reply,
    collect_sorted_rows,
    setting,
    make_xml_tags,
    make_telemetry_payload,
)


@pytest.fixture
def parsed_row_groups(tmp_path, monkeypatch):
    """Return a function that lists the row count of each row group in the staged reply tables."""
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(scratch_dir))

    def get_row_counts():
        footers = map(pq.read_metadata, scratch_dir.rglob("*.parquet"))
        reply_footers = [
            footer for footer in footers if "reject_reason" in footer.schema.names
        ]
        return [
            footer.row_group(n).num_rows
            for footer in reply_footers
            for n in range(footer.num_row_groups)
        ]

    return get_row_counts


def make_hourly_reply(seq, hours):
    records = [
        make_xml_tags(DataHora=at(1, hour), Chuva=seq + hour / 7)
        for hour in range(hours)
    ]
    return make_reply(seq, make_telemetry_payload(*records), TELEMETRY_METHOD)


def test_batch_is_staged_as_one_row_per_reply(spark, tmp_path, parsed_row_groups):
    archive = Archive(spark, tmp_path / "archive")
    ingest(
        archive,
        make_replies_df(spark, [make_hourly_reply(1, 50), make_hourly_reply(2, 70)]),
    )
    assert archive.pool().count() == 120
    assert sum(parsed_row_groups()) == 2


def test_large_replies_are_staged_in_small_row_groups(
    spark, tmp_path, parsed_row_groups
):
    replies_df = make_replies_df(
        spark, [make_hourly_reply(seq * 10_000, 20_000) for seq in range(6)]
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        ingest(Archive(spark, tmp_path / "archive"), replies_df)
    assert sum(parsed_row_groups()) == 6 and max(parsed_row_groups()) <= 3


def test_empty_batches_trigger_no_spark_jobs(spark, tmp_path):
    sc = spark.sparkContext
    replies_df = make_replies_df(spark, [make_hourly_reply(1, 2)])

    def count_ingest_jobs(num_batches):
        archive_dir = str(tmp_path / str(num_batches))
        sc.setLocalProperty("spark.jobGroup.id", archive_dir)
        try:
            assert ingest(Archive(spark, archive_dir), replies_df, num_batches) == 1
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(archive_dir))

    assert count_ingest_jobs(20) == count_ingest_jobs(2) > 0


def test_edge_case_replies_are_written_once_to_pool_log_and_quarantine(spark, tmp_path):
    payload = make_month_record(DataHora=day(1), Chuva01=1, Chuva02=2, Chuva03="x")
    rows = [
        make_reply(1, payload),
        make_reply(2, payload, code=None),
        make_reply(3, payload, start_date=day(9)),
    ]
    rows += [
        make_reply(4, ""),
        make_reply(5, None),
        make_reply(6, "<cut", TELEMETRY_METHOD),
    ]
    rows += [make_reply(7, payload, method=None), make_reply(None, payload)]
    archive = Archive(spark, tmp_path)
    ingest(archive, make_replies_df(spark, rows * 2), batches=2)

    assert collect_sorted_rows(archive.pool(), "seq", "station_code", "value") == [
        (seq, code, value) for seq, code in [(1, "A"), (2, None)] for value in (1, 2)
    ]
    assert collect_sorted_rows(
        archive.fetches.read(), "seq", "result", "readings", "data_end"
    ) == [
        *[(seq, "has_data", 2, day(2)) for seq in (1, 2)],
        *[(seq, "empty", 0, None) for seq in (3, 4)],
        *[(seq, "error", 0, None) for seq in (5, 6)],
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/replies")
    assert collect_sorted_rows(quarantined_df, "seq", "payload", "reject_reason") == [
        (5, None, "no_payload"),
        (6, "<cut", "malformed_xml"),
    ]
    assert ingest(archive, make_replies_df(spark, [])) == 0
    ingest(archive, make_replies_df(spark, rows))
    assert (archive.pool().count(), archive.log().count()) == (4, 6)
