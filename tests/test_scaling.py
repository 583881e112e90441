"""Tests that query plans keep shuffles and memory usage proportional to input size."""

import random
import re
from collections import defaultdict, deque
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name, lit, repeat, spark_partition_id

from gaugeflow import Stores
from gaugeflow.analytics import river_records, rivers
from gaugeflow.models import forecast, gap_fill, kriging
from gaugeflow.operators import joins, readings, revisions, selection
from gaugeflow.plans.ingest import ingest
from gaugeflow.queries.stores import open_store
from gaugeflow.sources import providers, series_xml, stores
from gaugeflow.sources.archive import Archive
from gaugeflow.vocabulary import TELEMETRY_METHOD
from tests.brute.geometry import metres
from tests.helpers import (
    assert_rows,
    at,
    day,
    get_query_plan,
    make_pool_df,
    make_reading,
    make_replies_df,
    make_reply,
    collect_sorted_rows,
    setting,
    get_shuffle_partitionings,
    station,
    make_stations_df,
    make_xml_tags,
    make_telemetry_payload,
    write_table,
)


@pytest.fixture
def large_pool(spark, monkeypatch):
    """Return a small pool, with bytes per task lowered to force the maximum task count."""
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 1)
    rows = [
        make_reading(at(1), 1.0, code=str(code), variable="vazao")
        for code in range(400)
    ]
    return make_pool_df(spark, rows)


def get_shuffle_task_counts(df):
    """Return the number of tasks after each shuffle."""
    return [
        int(re.search(r", (\d+)\), [A-Z]", shuffle)[1])
        for shuffle in get_shuffle_partitionings(df)
    ]


def in_lanes(pool, stores_dir):
    readings_df = pool.withColumn("experiment", lit("trial"))
    stations_df = readings_df.withColumn("station_type", lit("pluviometrica"))
    return Stores(pool.sparkSession, str(stores_dir)).in_lanes(readings_df, stations_df)


def test_gap_filling_explodes_days_only_after_last_shuffle(spark):
    rows = [make_reading(at(n), float(n), code=code) for n in (30, 95) for code in "AB"]
    gauges = [station("A"), station("B", -15.1, station_type="telemetric")]
    examples = gap_fill.build_rain_examples(
        make_pool_df(spark, rows), make_stations_df(spark, gauges)
    )
    assert not any(
        "reading_date" in shuffle for shuffle in get_shuffle_partitionings(examples)
    )
    expected = [("A", day(n), n if n in (30, 95) else None) for n in range(30, 96)]
    assert_rows(examples.drop("features"), expected)


def test_compaction_uses_one_shuffle_and_one_sort(spark):
    versions = [(1.0, 1), (3.0, 7), (3.0, 7), (2.0, 4), (None, 9)]
    rows = [
        make_reading(at(2), 5.0),
        *[make_reading(at(1), *version) for version in versions],
    ]
    compacted = revisions.compact(make_pool_df(spark, rows))
    assert (
        len(get_shuffle_partitionings(compacted))
        == get_query_plan(compacted).count("Sort [")
        == 1
    )
    actual = compacted.select("datetime", "value", "seq", "versions")
    assert_rows(actual, [(at(1), 3.0, 7, 3), (at(2), 5.0, 1, 1)])


def test_variogram_counts_all_cell_pairs_without_a_join(spark):
    rng = random.Random(2)
    rows = [
        (
            day(n % 2),
            rng.uniform(-9, 9),
            rng.choice([-1, 1]) * rng.uniform(176, 180),
            n % 7.0,
        )
        for n in range(600)
    ]
    schema = "reading_date date, latitude double, longitude double, rain_mm double"
    points = spark.createDataFrame(rows, schema)
    lag_bins = defaultdict(list)
    for left, right in combinations(rows, 2):
        if left[0] == right[0] and (km := metres(left[1:3], right[1:3]) / 1000) <= 300:
            lag_bins[int(km / 25)].append((km, (left[3] - right[3]) ** 2 / 2))
    semivariances = kriging.compute_semivariances(points)
    assert "Join" not in get_query_plan(semivariances)
    assert "SortAggregate" not in get_query_plan(kriging.aggregate_rain_by_cell(points))
    assert_rows(
        semivariances,
        [(lag, *np.mean(pairs, 0), len(pairs)) for lag, pairs in lag_bins.items()],
    )


def test_within_windows_joins_pool_without_sorting(spark, without_broadcasts):
    days = range(-21_000, 400, 61)
    spans = [(-20_500, -19_000), (-3000, 1), (-16, -16), (300, 5)]
    pool = make_pool_df(
        spark, [make_reading(at(n, 23), 1.0, code=code) for n in days for code in "AB"]
    )
    windows = spark.createDataFrame(
        [("A", "chuva", day(start), day(end)) for start, end in spans],
        "station_code string, variable string, start_date date, end_date date",
    )
    joined = readings.within_windows(pool, windows)
    assert "Sort" not in get_query_plan(joined)
    expected = [
        ("A", day(start), at(n, 23))
        for start, end in spans
        for n in days
        if start <= n <= end
    ]
    assert_rows(joined.select("station_code", "start_date", "datetime"), expected)


def test_large_store_write_scales_up_task_count(large_pool, tmp_path):
    assert (
        get_shuffle_task_counts(in_lanes(large_pool, tmp_path))[0]
        == joins.UNBUFFERED_PARTITIONS
    )


def test_river_records_join_nearby_rain_by_month(spark, without_broadcasts):
    key_schema = "station_code string, reading_date date"
    records = spark.createDataFrame(
        [(code, day(n)) for code in "RS" for n in (30, 31, 32)], key_schema
    )
    rain_rows = [
        ("Z", day(30), 1.0),
        ("B", day(30), 2.0),
        ("B", day(31), 3.0),
        ("Z", day(33), 4.0),
    ]
    daily_values = spark.createDataFrame(rain_rows, f"{key_schema}, value double")
    gauges = spark.createDataFrame(
        [("R", 1, "Z"), ("R", 2, "B")],
        "station_code string, gauge_rank int, gauge_code string",
    )
    rain = daily_values.withColumn("variable", lit("chuva"))
    actual = river_records.with_nearby_rain(records, rain, gauges)
    assert not any(
        "reading_date" in shuffle for shuffle in get_shuffle_partitionings(actual)
    )
    expected = [
        ("R", day(30), 1, "Z"),
        ("R", day(31), 3, "B"),
        ("R", day(32), None, None),
    ]
    assert_rows(actual, expected + [("S", day(n), None, None) for n in (30, 31, 32)])


def test_buckets_of_a_period_never_share_a_task(large_pool, tmp_path, monkeypatch):
    # One month of 400 daily gauges needs 20 buckets (lanes), which equals the task count.
    monkeypatch.setattr(stores, "ROWS_PER_LANE", 620)
    monkeypatch.setattr(joins, "UNBUFFERED_PARTITIONS", 20)
    assert (
        len(
            set(
                collect_sorted_rows(
                    in_lanes(large_pool, tmp_path), spark_partition_id()
                )
            )
        )
        == 20
    )


def test_baseflow_on_large_pool_uses_two_shuffles_with_more_tasks(large_pool):
    assert (
        get_shuffle_task_counts(rivers.separate_baseflow(large_pool))
        == [joins.UNBUFFERED_PARTITIONS] * 2
    )


def test_flow_duration_on_large_pool_uses_two_shuffles_with_more_tasks(large_pool):
    assert (
        get_shuffle_task_counts(rivers.compute_flow_duration_curves(large_pool))
        == [joins.UNBUFFERED_PARTITIONS] * 2
    )


def test_forecast_examples_on_large_pool_use_two_shuffles_with_more_tasks(large_pool):
    assert (
        get_shuffle_task_counts(forecast.build_flow_examples(large_pool))
        == [joins.UNBUFFERED_PARTITIONS] * 2
    )


def test_replies_are_parsed_without_arrow_batching(spark):
    payloads = [
        make_telemetry_payload(
            make_xml_tags(DataHora="2024-01-01 10:00:00", Chuva="1,5")
        ),
        make_telemetry_payload(),
        "<cut",
    ]
    replies = make_replies_df(
        spark,
        [
            make_reply(*seq_and_payload, TELEMETRY_METHOD)
            for seq_and_payload in enumerate(payloads)
        ],
    )
    fetch_log = series_xml.build_fetch_log(series_xml.parse_replies(replies))
    assert "Arrow" not in get_query_plan(fetch_log)
    assert collect_sorted_rows(fetch_log, "seq", "result") == [
        (0, "has_data"),
        (1, "empty"),
        (2, "error"),
    ]


def test_large_reply_is_fully_upserted_without_arrow_batching(spark):
    records = [make_xml_tags(DataHora=at(1, hour), Chuva=2) for hour in range(5000)]
    replies = make_replies_df(
        spark, [make_reply(2, make_telemetry_payload(*records), TELEMETRY_METHOD)]
    )
    batch = series_xml.select_pool_readings(series_xml.parse_replies(replies))
    merged = revisions.upsert(make_pool_df(spark, [make_reading(at(1), 1.0)]), batch)
    assert "Arrow" not in get_query_plan(merged)
    assert collect_sorted_rows(merged.groupBy("change_kind").count()) == [
        ("inserted", 4999),
        ("revised", 1),
    ]


def test_experiment_readings_are_aggregated_only_after_shuffle(spark, large_pool):
    window_columns = {
        "experiment": lit("trial"),
        "start_date": lit(day(1)),
        "end_date": lit(day(2)),
    }
    windows = large_pool.select("station_code", "variable").withColumns(window_columns)
    actual = selection.get_experiment_readings(windows, large_pool)
    assert get_shuffle_task_counts(actual) == [joins.UNBUFFERED_PARTITIONS]
    assert "Aggregate" not in get_query_plan(actual).partition("Exchange")[2]


def test_table_provider_scales_up_task_count_for_many_calls(large_pool):
    call_columns = {
        "start_date": lit(day(1)),
        "end_date": lit(day(40)),
        "method": lit("any"),
    }
    calls = large_pool.drop("datetime", "value").withColumns(call_columns)
    replies = providers.TableProvider(large_pool, as_known_then=True).fetch_series(
        calls
    )
    assert get_shuffle_task_counts(replies) == [joins.UNBUFFERED_PARTITIONS]


def test_large_store_read_scales_up_sort_task_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        joins, "UNBUFFERED_PARTITIONS", spark.sparkContext.defaultParallelism + 9
    )
    rows = [
        make_reading(at(n), 1.0, code=code, variable="vazao")
        for n in (3, 1, 2)
        for code in "BA"
    ]
    write_table(tmp_path, "stations", [station("A")])
    actual = open_store(spark, write_table(tmp_path, "observation_pool", rows))
    assert get_shuffle_task_counts(actual)[0] == joins.UNBUFFERED_PARTITIONS
    keys = [row[:4] for row in actual.collect()]
    assert len(keys) == 9 and keys == sorted(keys)


def test_annual_flow_stats_on_large_pool_use_two_shuffles_with_more_tasks(large_pool):
    assert (
        get_shuffle_task_counts(rivers.compute_annual_flow_stats(large_pool))
        == [joins.UNBUFFERED_PARTITIONS] * 2
    )


def test_period_lookup_avoids_salted_join_with_many_stations(spark, tmp_path):
    pool = make_pool_df(
        spark, [make_reading(at(1), 1.0, code=str(code)) for code in range(2000)]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert "_salt" not in get_query_plan(in_lanes(pool, tmp_path))


def test_large_ingest_batch_scales_up_sort_task_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 1)
    records = [
        make_xml_tags(DataHora=at(day_number), Chuva=2) for day_number in range(1, 361)
    ]
    archive = Archive(spark, tmp_path)
    ingest(
        archive,
        make_replies_df(
            spark, [make_reply(1, make_telemetry_payload(*records), TELEMETRY_METHOD)]
        ),
    )
    files = archive.readings.read().select(input_file_name().alias("file"))
    rows_per_file = [
        count for _, count in collect_sorted_rows(files.groupBy("file").count())
    ]
    assert sum(rows_per_file) == 360 and max(rows_per_file) < 100


def test_udf_batch_size_limits_memory_for_large_replies(spark, monkeypatch):
    payload_sizes = deque(
        maxlen=int(spark.conf.get("spark.sql.execution.python.udf.maxRecordsPerBatch"))
    )

    def report_batch_megabytes(payload, tag):
        payload_sizes.append(len(payload or ""))
        return [("2024-01-01 10:00:00", str(sum(payload_sizes) >> 20))]

    monkeypatch.setattr(series_xml, "_record_texts", report_batch_megabytes)
    replies = make_replies_df(
        spark, [make_reply(seq, "x", TELEMETRY_METHOD) for seq in range(20)]
    )
    large_replies = replies.repartition(1).withColumn(
        "payload", repeat("payload", 1 << 20)
    )
    batch_sizes = collect_sorted_rows(series_xml.parse_replies(large_replies), "value")
    assert len(batch_sizes) == 20 and all(
        1 <= megabytes <= 7 for (megabytes,) in batch_sizes
    )


def test_within_many_windows_joins_pool_without_sorting(spark, without_broadcasts):
    days = range(-40, 100, 3)
    spans = [(-35, 70), (29, 32), (32, 32)]
    pool = make_pool_df(
        spark, [make_reading(at(n, 23), 1.0, code=code) for n in days for code in "AB"]
    )
    windows = spark.createDataFrame(
        [("A", "chuva", day(start), day(end)) for start, end in spans],
        "station_code string, variable string, start_date date, end_date date",
    )
    joined = readings.within_many_windows(pool, windows)
    assert "Sort" not in get_query_plan(joined)
    expected = [
        ("A", day(start), at(n, 23))
        for start, end in spans
        for n in days
        if start <= n <= end
    ]
    assert_rows(joined.select("station_code", "start_date", "datetime"), expected)


def test_pool_after_assigns_part_numbers_without_per_row_path_regex(spark, tmp_path):
    archive = Archive(spark, tmp_path)
    for values in ([0.0], [1.0], [2.0], []):
        archive.add_readings(
            make_pool_df(spark, [make_reading(at(1), value) for value in values])
        )
    assert "regexp" not in get_query_plan(archive.pool_after(0))
    assert collect_sorted_rows(archive.pool_after(0), "part", "value") == [
        (1, 1.0),
        (2, 2.0),
    ]
    assert archive.pool_after(2).isEmpty()
