"""Test that the pool's file layout enables row group skipping and avoids recomputation."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gaugeflow import Archive
from gaugeflow.operators import layout, skipping
from gaugeflow.operators.readings import of_series, within_many_windows, within_windows
from gaugeflow.queries.selection import scan_pool, scan_pool_by_codes
from gaugeflow.schemas import DATE_RANGE_COLUMNS, SERIES_KEY_COLUMNS
from gaugeflow.sources.archive import POOL_LAYOUT
from gaugeflow.sources.file_facts import read_max_from_footers
from tests.helpers import (
    assert_rows,
    at,
    with_row_counter,
    fetch,
    make_fetch_log_df,
    make_pool_df,
    make_reading,
    collect_sorted_rows,
    corrupt_row_groups,
    write_table,
)


def make_synthetic_pool_df(
    spark, num_rows, code_expr, variable_expr="if(id % 2 = 0, 'chuva', 'vazao')"
):
    return spark.range(num_rows).selectExpr(
        "id AS seq",
        f"format_string('%08d', {code_expr}) AS station_code",
        f"{variable_expr} AS variable",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2014-01-01') AS datetime",
        "double(id) AS value",
        "TIMESTAMP_NTZ '2024-01-01' AS fetched_at",
    )


def corrupt_other_row_groups(base_dir, code, variable):
    """Corrupt row groups that lack the given series and return the (corrupted, intact) counts."""
    counts = []
    for file in base_dir.rglob("*.parquet"):
        target_codes = [code] if file.parent.name == f"variable={variable}" else []
        counts.append(
            corrupt_row_groups(
                file, lambda row_group: not np.isin(target_codes, row_group[1]).any()
            )
        )
    return np.sum(counts, axis=0)


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(POOL_LAYOUT["options"], "parquet.block.row.count.limit", 1000)
    return Archive(spark, tmp_path)


def test_reading_one_series_skips_unrelated_row_groups(spark, tmp_path, archive):
    archive.add_readings(
        make_synthetic_pool_df(spark, 60_000, "id DIV 2 % 300").repartition(2)
    )
    corrupted_count, intact_count = corrupt_other_row_groups(
        tmp_path, "00000123", "vazao"
    )
    assert intact_count == 2 and corrupted_count >= 58

    assert archive.series("00000123", "vazao").count() == 100
    windows_df = make_fetch_log_df(
        spark, [fetch(1, "empty", -4000, 1, "00000123", "vazao")]
    )
    windows_df = windows_df.select(*SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS)
    for filter_fn in (of_series, within_windows, within_many_windows):
        assert (
            len(collect_sorted_rows(filter_fn(archive.pool(), windows_df), "value"))
            == 100
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.series("00000200", "vazao").collect()


def test_bloom_filters_skip_row_groups_when_statistics_and_dictionaries_cannot(
    spark, tmp_path, archive
):
    readings_df = make_synthetic_pool_df(spark, 16_000, "id", "'chuva'")
    archive.add_readings(readings_df.repartition(20, "station_code"))
    for file in tmp_path.rglob("*.parquet"):
        code_metadata = pq.read_metadata(file).row_group(0).column(1)
        assert code_metadata.statistics.min < "00008000" < code_metadata.statistics.max
        assert not code_metadata.has_dictionary_page
    assert corrupt_other_row_groups(tmp_path, "00008000", "chuva").tolist() == [19, 1]
    assert collect_sorted_rows(archive.series("00008000", "chuva"), "value") == [
        (8000,)
    ]


@pytest.mark.parametrize("max_listed", [0, 100])
def test_series_filter_returns_same_rows_with_or_without_in_list(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(skipping, "MAX_LISTED_CODES", max_listed)
    codes = ["", "007", "7", "it's", "a\\b", "${spark.master}", "é🙂"]
    rows = [
        make_reading(at(1), 1.0, code=c, variable=v)
        for c in codes
        for v in ("chuva", "cota")
    ]
    requested_rows = [*rows[::3], *rows[8:], make_reading(at(1), 1.0, code=None)]
    result_df = of_series(
        make_pool_df(spark, rows), make_pool_df(spark, requested_rows)
    )
    expected = [
        (row["station_code"], row["variable"]) for row in rows if row in requested_rows
    ]
    assert_rows(result_df.select(*SERIES_KEY_COLUMNS), expected)
    assert of_series(make_pool_df(spark, rows), make_pool_df(spark, [])).isEmpty()


@pytest.mark.parametrize("job", [scan_pool, scan_pool_by_codes])
def test_jobs_push_down_station_code_and_variable_filters(spark, data_dir, capsys, job):
    job(spark, data_dir).explain("formatted")
    scan_plan = capsys.readouterr().out.partition("observation_pool.parquet]")[2]
    pushed_filters = scan_plan.partition("PushedFilters")[2].splitlines()[0]
    assert "In(station_code" in pushed_filters and "(variable," in pushed_filters


def test_sorted_write_computes_rows_once_and_splits_skewed_station(spark, monkeypatch):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_RANGE", 1000)
    keys_df = make_synthetic_pool_df(spark, 48_000, "if(id % 3 = 0, 500, id % 1000)")
    counted_df, row_counter = with_row_counter(keys_df)
    aggregated_df = layout.aggregate_in_storage_order(
        counted_df, [F.max("value")], keys_df
    )
    output_rows = aggregated_df.select(
        spark_partition_id(), *layout.STORAGE_ORDER
    ).collect()
    assert row_counter.value == 48_000
    assert [row[1:] for row in output_rows] == sorted(row[1:] for row in output_rows)
    partition_sizes = np.bincount([row[0] for row in output_rows])
    assert (
        len(partition_sizes) == 8
        and partition_sizes.max() < 1.5 * partition_sizes.mean()
    )


def test_sort_preserves_rows_with_empty_or_unrepresentative_keys(spark):
    readings_df = make_pool_df(
        spark,
        [
            make_reading(None, 1.0),
            make_reading(at(1), 1.0, code=None),
            make_reading(at(2), 2.0),
        ],
    )
    for keys_df in (
        readings_df.limit(0),
        make_synthetic_pool_df(spark, 300_000, "id % 7").unionByName(readings_df),
    ):
        assert_rows(layout.sort_in_storage_order(readings_df, keys_df), readings_df)


def test_max_seq_is_read_from_parquet_footers(spark, tmp_path):
    write_table(
        tmp_path,
        "observation_pool",
        [make_reading(at(1), 1.0, seq=seq) for seq in (3, 40)],
    )
    write_table(tmp_path, "fetch_log", [fetch(50, "error")])
    base_tables = {
        "base_pool": "observation_pool.parquet",
        "base_log": "fetch_log.parquet",
    }
    archive = Archive(
        spark, tmp_path, **{kind: tmp_path / name for kind, name in base_tables.items()}
    )
    original_conf = spark.conf.getAll
    for seq, expected_max in ((45, 50), (10**15, 10**15)):
        archive.add_readings(make_pool_df(spark, [make_reading(at(1), 1.0, seq=seq)]))
        for file in tmp_path.rglob("*.parquet"):
            if seq == 45 or "part=0000000001" in str(file):
                corrupt_row_groups(file, column="seq")
        assert archive.last_seq() == expected_max
    assert spark.conf.getAll == original_conf
    assert Archive(spark, tmp_path / "new").last_seq() == 0


def test_file_without_statistics_falls_back_to_scan(spark, tmp_path):
    pq.write_table(
        pa.table({"seq": [1, 9]}), tmp_path / "a.parquet", write_statistics=False
    )
    pq.write_table(pa.table({"seq": [2, 3]}), tmp_path / "b.parquet")
    assert read_max_from_footers(spark, [str(tmp_path)], "seq") == 9
