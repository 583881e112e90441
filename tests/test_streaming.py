import os
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, length, lit, when, xxhash64

from gaugeflow.sources.folders import MultipartTable
from gaugeflow.streaming import base
from gaugeflow.streaming.condensers import latest_two
from gaugeflow.streaming.fetches import SeriesStateStream, ServiceHealthStream
from gaugeflow.streaming.readings import (
    LatestReadingStream,
    OperationalRainStream,
    PoolStream,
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
    station,
    make_stations_df,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the stream source, process all available data, and return the job's result."""

    def append_and_process(job, df):
        df.write.mode("append").parquet(f"{tmp_path}/arrivals")
        job.start(
            base.watch_folder(spark, f"{tmp_path}/arrivals", df.schema)
        ).awaitTermination()
        return job.result()

    return append_and_process


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    last_commit = max((job_dir / "progress/commits").glob("[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def test_replayed_or_older_reply_does_not_change_existing_rows(
    spark, tmp_path, deliver
):
    def make_month_reply(seq, **daily_values):
        return make_reply(seq, make_month_record(DataHora=day(1), **daily_values))

    deliver(
        PoolStream(spark, tmp_path),
        make_replies_df(spark, [make_month_reply(5, Chuva01="5"), make_reply(6, None)]),
    )
    delete_last_commit(tmp_path)
    pool_df = deliver(
        PoolStream(spark, tmp_path),
        make_replies_df(spark, [make_month_reply(4, Chuva01="4", Chuva02="4")]),
    )
    assert collect_sorted_rows(pool_df, "datetime", "value", "seq") == [
        (at(1), 5.0, 5),
        (at(2), 4.0, 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/replies"), "seq"
    ) == [(6,)]


def test_late_successful_fetch_reduces_consecutive_errors(spark, tmp_path, deliver):
    job = SeriesStateStream(spark, tmp_path)
    columns = [
        "status",
        "consecutive_errors",
        "checked_days",
    ]
    errors = [fetch(seq, "error") for seq in (1, 3, 4)]
    assert collect_sorted_rows(
        deliver(job, make_fetch_log_df(spark, errors)), *columns
    ) == [("error", 3, 0)]
    late_df = make_fetch_log_df(spark, [fetch(2, "has_data", 1, 9), *errors])
    assert collect_sorted_rows(deliver(job, late_df), *columns) == [("active", 2, 9)]


def test_batch_accesses_state_only_for_its_series_after_crash(spark, tmp_path, deliver):
    initial_fetches = [fetch(n, "has_data", 1, 5, code=str(n)) for n in range(200)]
    deliver(
        SeriesStateStream(spark, tmp_path), make_fetch_log_df(spark, initial_fetches)
    )
    delete_last_commit(tmp_path)
    updates_df = make_fetch_log_df(
        spark, [fetch(500, "empty", 9, 9, code="7"), fetch(501, "error", code="new")]
    )
    updates_df.write.mode("append").parquet(f"{tmp_path}/arrivals")
    job = SeriesStateStream(spark, tmp_path)
    query = job.start(
        base.watch_folder(spark, f"{tmp_path}/arrivals", updates_df.schema)
    )
    query.awaitTermination()

    [state_operator] = query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (201, 2)
    assert state_operator.customMetrics["rocksdbGetCount"] <= 4
    assert state_operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    changed_df = job.result().filter("status != 'active'")
    assert job.result().count() == 201
    assert collect_sorted_rows(
        changed_df, "station_code", "consecutive_errors", "checked_days"
    ) == [
        ("7", 0, 6),
        ("new", 1, 0),
    ]


def test_state_stays_small_for_high_volume_series(spark, tmp_path, deliver):
    seq = col("id") % 100_000
    start_date = date_add(lit(day(1)), (seq % 50).cast("int"))
    result = when((seq % 7 == 0) | (seq > 99_997), "error").otherwise("has_data")
    fetch_columns = {
        "seq": seq,
        "start_date": start_date,
        "end_date": start_date,
        "result": result,
    }
    template_df = make_fetch_log_df(spark, [fetch(0, "has_data")])
    fetch_log_df = (
        spark.range(200_000)
        .crossJoin(template_df)
        .withColumns(fetch_columns)
        .select(*template_df.columns)
    )
    state_df = deliver(SeriesStateStream(spark, tmp_path), fetch_log_df)
    assert collect_sorted_rows(
        state_df, "consecutive_errors", "range_count", "checked_days"
    ) == [(2, 1, 50)]
    state_store_df = spark.read.format("statestore").load(f"{tmp_path}/progress")
    [(state_bytes,)] = collect_sorted_rows(
        state_store_df, length("value.groupState.records")
    )
    assert state_bytes < 200


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-2, 2), st.integers(0, 3)), min_size=1
    )
)
def test_keeps_two_latest_readings_per_series(rows):
    records = np.array(
        [row[1:] for row in rows], [("datetime", "M8[us]"), ("seq", "i8")]
    )
    series_ids, latest_records = latest_two(np.array([row[0] for row in rows]), records)
    max_seq_by_key = {(series_id, time): seq for series_id, time, seq in sorted(rows)}
    expected = [
        (series_id, time, seq)
        for (series_id, time), seq in max_seq_by_key.items()
        if sum(
            other_id == series_id and other_time > time
            for other_id, other_time in max_seq_by_key
        )
        < 2
    ]
    assert (
        list(
            zip(
                series_ids,
                latest_records["datetime"].astype(int),
                latest_records["seq"],
            )
        )
        == expected
    )


def test_revisions_clear_heavy_rain_alert_and_remove_invalidated_day(
    spark, tmp_path, deliver
):
    stations_df = make_stations_df(spark, [station("A", station_type="telemetric")])
    job = OperationalRainStream(spark, tmp_path, stations_df)
    columns = [
        "operational_day",
        "rain_mm",
        "heavy",
    ]
    initial_df = make_pool_df(
        spark,
        [
            make_reading(at(1, 12), 30.0),
            make_reading(at(2, 11), 20.0),
            make_reading(at(9), 1.0),
        ],
    )
    assert collect_sorted_rows(deliver(job, initial_df), *columns) == [
        (day(2), 50.0, True),
        (day(9), 1.0, False),
    ]
    revisions_df = make_pool_df(
        spark, [make_reading(at(2, 11), 2.0, seq=2), make_reading(at(9), -999.0, seq=2)]
    )
    assert collect_sorted_rows(deliver(job, revisions_df), *columns) == [
        (day(2), 32.0, False)
    ]


def test_latest_reading_stream_applies_revisions_and_ignores_backfills(
    spark, tmp_path, deliver
):
    job = LatestReadingStream(spark, tmp_path, lambda: NOW)
    stale_cutoff = NOW - timedelta(hours=48)
    deliver(
        job,
        make_pool_df(
            spark,
            [
                make_reading(stale_cutoff, 1.0),
                make_reading(at(9), 2.0),
                make_reading(at(1), 3.0, code="B"),
            ],
        ),
    )
    latest_df = deliver(
        job,
        make_pool_df(
            spark, [make_reading(at(8), 8.0, seq=2), make_reading(at(9), 9.0, seq=2)]
        ),
    )
    assert collect_sorted_rows(latest_df) == [
        ("A", "chuva", stale_cutoff, 1.0, at(9), 9.0, False),
        ("B", "chuva", at(1), 3.0, None, None, True),
    ]


def test_fetches_are_deduplicated_across_batches_after_crash(spark, tmp_path, deliver):
    job = ServiceHealthStream(spark, tmp_path)
    errors = [fetch(seq, "error", checked_at=at(1, 2 * seq)) for seq in range(4)]
    deliver(job, make_fetch_log_df(spark, errors[1:]))
    delete_last_commit(tmp_path)
    windows_df = deliver(job, make_fetch_log_df(spark, errors[:3]))
    assert collect_sorted_rows(windows_df, "window_start", "failed", "outage") == [
        (at(1), 3, True),
        (at(1, 6), 1, False),
    ]


def test_upsert_table_compacts_parts_at_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(base, "MAX_LIVE_PARTS", 2)
    batches = [spark.range(n, n + 2).withColumn("seen", lit(n)) for n in range(4)]
    table = base.UpsertTable(spark, str(tmp_path), batches[0].schema, ["id"])
    for batch_id in (0, 1, 1, 2, 3):
        table.merge(batches[batch_id], batch_id)
    assert len(table.parts.live_parts()) == 2
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]


def test_small_batches_do_not_rewrite_large_part(spark, tmp_path):
    large_df = spark.range(300_000, numPartitions=1).withColumn("seen", xxhash64("id"))
    table = base.UpsertTable(spark, str(tmp_path), large_df.schema, ["id"])
    table.merge(large_df, 0)
    [large_part] = table.parts.live_parts()
    for batch_id in range(1, 51):
        table.merge(
            spark.range(batch_id, batch_id + 1, 1, 1).withColumn("seen", -col("id")),
            batch_id,
        )
    live_parts = table.parts.live_parts()
    assert live_parts[0] == large_part and len(live_parts) < base.MAX_LIVE_PARTS
    assert (
        table.parts.read(live_parts[1:]).count()
        == table.read().filter("seen = -id").count()
        == 50
    )


def test_multi_file_table_replays_in_place_and_matches_single_file_result(
    spark, tmp_path, monkeypatch
):
    class AppendOnlyStream(base.StreamJob):
        def merge(self, batch_df, batch_id):
            self.parts.append(batch_df, batch_id)

        @property
        def parts(self):
            return MultipartTable(spark, f"{self.folder}/rows", source_df.schema)

        def result(self):
            return self.parts.read()

    def write_and_replay(name, num_files, **options):
        source_df.repartition(num_files).write.parquet(f"{tmp_path}/{name}")
        for age, file in enumerate(sorted(tmp_path.glob(f"{name}/*.parquet"))):
            os.utime(file, (0, 1e9 - age * 1e7))
        job = AppendOnlyStream(spark, f"{tmp_path}/{name}-job")
        result_df = base.replay_as_stream(
            spark, f"{tmp_path}/{name}", source_df.schema, lambda: job, **options
        )
        return collect_sorted_rows(result_df), len(job.parts.live_parts())

    source_df = spark.range(600)
    assert write_and_replay("single", 1) == (collect_sorted_rows(source_df), 3)
    monkeypatch.delattr(base, "temporary_folder")
    assert write_and_replay("many", 5, batch_bytes=1) == (
        collect_sorted_rows(source_df),
        5,
    )
