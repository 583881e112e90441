"""Tests for incremental store updates by period and for change detection on pool files."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeflow import Archive, Codes, Geography, Request, Stores, schemas
from gaugeflow.operators.selection import select_stations
from gaugeflow.plans.intake import validate_and_resolve_requests, build_request_table
from gaugeflow.plans.publish import (
    StorePublisher,
    summarize_period_changes,
    summarize_store_changes,
)
from gaugeflow.sources import stores as stores_module
from gaugeflow.sources.file_facts import get_file_history, compute_table_fingerprint
from gaugeflow.sources.scratch import materialize
from tests.helpers import (
    NAN,
    NOW,
    TODAY,
    assert_rows,
    with_row_counter,
    get_query_plan,
    make_pool_df,
    make_reading,
    collect_sorted_rows,
    setting,
    station,
    make_stations_df,
    corrupt_row_groups,
)

# One reading of each variable on the last second of every quarter of three years.
HISTORICAL_READINGS = [
    make_reading(datetime(year, month, day, 23, 59, 59), 1.0, seq=5, variable=variable)
    for year in (2021, 2022, 2023)
    for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
    for variable in ("chuva", "vazao")
]


def resolve_requests(spark, station_rows, **requests):
    empty_geography = Geography.of(spark)
    stations = make_stations_df(spark, station_rows)
    valid_requests = validate_and_resolve_requests(
        build_request_table(spark, "trial", requests), empty_geography, TODAY
    )
    return (
        valid_requests,
        materialize(select_stations(valid_requests, stations, empty_geography)),
        stations,
    )


@pytest.fixture(scope="module")
def resolved(spark):
    requests = {
        name: Request(start=date(2020, 1, 1), variable=name)
        for name in ("chuva", "vazao")
    }
    return resolve_requests(spark, [station("A")], **requests)


@pytest.fixture
def stores(spark, tmp_path):
    return Stores(spark, f"{tmp_path}/stores")


def list_period_partitions(version_path):
    folders = Path(version_path.removeprefix("file:")).glob("table=observations/*/*")
    return sorted(f"{folder.parent.name}/{folder.name}" for folder in folders)


def write_pool_file(path, rows):
    path.parent.mkdir(exist_ok=True, parents=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.POOL_SCHEMA)), path
    )


def test_new_reading_reads_and_rewrites_only_its_partition(
    spark, tmp_path, stores, resolved
):
    archive = Archive(spark, tmp_path)
    publisher = StorePublisher(stores, *resolved)
    archive.add_readings(make_pool_df(spark, HISTORICAL_READINGS))
    assert publisher.publish(archive, NOW) == 1
    previous_versions = stores.current_versions()
    assert len(list_period_partitions(*previous_versions)) == 6

    affected_partition = "period=2022-01-01/variable=vazao"
    files = [
        *tmp_path.glob("pool/**/*.parquet"),
        *tmp_path.glob("stores/**/period=*/*/*.parquet"),
    ]
    unaffected_files = {
        file: file.read_bytes() for file in files if affected_partition not in str(file)
    }
    for file in unaffected_files:
        corrupt_row_groups(file)
    new_reading = make_reading(datetime(2022, 1, 1), 7.0, variable="vazao")
    archive.add_readings(make_pool_df(spark, [new_reading]))
    assert publisher.publish(archive, NOW) == 1
    assert list_period_partitions(*stores.current_versions()) == [affected_partition]
    assert collect_sorted_rows(summarize_store_changes(stores, previous_versions)) == [
        ("trial", 24, 25, 1, 0, True)
    ]

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    expected = make_pool_df(spark, [*HISTORICAL_READINGS, new_reading]).select(
        *schemas.OBSERVATIONS_SCHEMA.names
    )
    assert_rows(stores.open("trial", "observations"), expected)


def test_incremental_updates_count_changes_and_match_full_rebuild(
    spark, tmp_path, stores, resolved
):
    stores = replace(stores, period_months=3)
    archive = Archive(spark, tmp_path)
    publisher = StorePublisher(stores, *resolved)
    first = HISTORICAL_READINGS[0]
    second = HISTORICAL_READINGS[2]
    batches = [
        (HISTORICAL_READINGS[:6], 6, (0, 6, 6, 0)),
        ([first | {"seq": 7, "value": NAN}, second | {"seq": 9}], 2, (6, 6, 0, 1)),
        (
            [first | {"seq": 8, "value": NAN}, second | {"seq": 8, "value": 3.0}],
            2,
            (6, 6, 0, 0),
        ),
        (
            [
                make_reading(datetime(2020, 1, 1), 2.0),
                make_reading(datetime(2019, 1, 1), 2.0),
            ],
            1,
            (6, 7, 1, 0),
        ),
    ]
    for rows, period_count, counts in batches:
        previous_versions = stores.current_versions()
        archive.add_readings(make_pool_df(spark, rows))
        publisher.publish(archive, NOW)
        assert len(list_period_partitions(*stores.current_versions())) == period_count
        assert collect_sorted_rows(
            summarize_store_changes(stores, previous_versions)
        ) == [("trial", *counts, any(counts[2:]))]
    incremental_rows = collect_sorted_rows(stores.open("trial", "observations"))
    yearly_stores = replace(stores, period_months=12)
    assert StorePublisher(yearly_stores, *resolved).publish(archive, NOW) == 1
    assert len(list_period_partitions(*stores.current_versions())) == 3
    assert_rows(stores.open("trial", "observations"), incremental_rows)


def test_adding_or_removing_stations_rewrites_only_affected_periods(
    spark, tmp_path, stores
):
    def publish(*station_rows):
        previous_versions = stores.current_versions()
        resolved = resolve_requests(
            spark, station_rows, rain=Request(start=date(2020, 1, 1))
        )
        assert StorePublisher(stores, *resolved).publish(archive, NOW) == 1
        changes = summarize_period_changes(stores, previous_versions).where("rewritten")
        return collect_sorted_rows(
            changes.selectExpr("year(period)", "readings", "added", "removed")
        )

    years = {"A": (2020, 2021, 2023), "B": (2021, 2022), "C": (2023,)}
    rows = [
        make_reading(datetime(year, 5, 1), 1.0, code=code)
        for code in years
        for year in years[code]
    ]
    archive = Archive(spark, tmp_path)
    archive.add_readings(make_pool_df(spark, rows))
    publish(station("A"), station("B"))
    rewritten = publish(station("A"), station("C"))
    assert rewritten == [(2021, 1, 0, 1), (2022, 0, 0, 1), (2023, 2, 1, 0)]
    expected = (
        make_pool_df(spark, rows)
        .where("station_code != 'B'")
        .select(*schemas.OBSERVATIONS_SCHEMA.names)
    )
    assert_rows(stores.open("trial", "observations"), expected)

    for file in tmp_path.glob("**/variable=*/*.parquet"):
        corrupt_row_groups(file)
    assert publish(station("A", name="Renamed"), station("C")) == []
    assert collect_sorted_rows(stores.open("trial", "stations"), "name") == [
        ("C",),
        ("Renamed",),
    ]


def test_request_changes_and_new_readings_are_applied_in_one_update(
    spark, tmp_path, stores
):
    def publish(**requests):
        return StorePublisher(
            stores, *resolve_requests(spark, [station("A")], **requests)
        ).publish(archive, NOW)

    archive = Archive(spark, tmp_path)
    flow = Request(start=date(2023, 1, 1), variable="vazao")
    archive.add_readings(make_pool_df(spark, HISTORICAL_READINGS))
    publish(flow=flow, rain=Request(start=date(2021, 4, 1)))
    previous_versions = stores.current_versions()

    # Revise three readings: one that the new requests add, one they drop and one they retain.
    revisions = [
        HISTORICAL_READINGS[index] | {"seq": 6, "value": 2.0} for index in (0, 10, 12)
    ]
    archive.add_readings(make_pool_df(spark, revisions))
    early = Request(start=date(2021, 3, 31), end=date(2022, 6, 29))
    assert publish(flow=flow, early=early, late=Request(start=date(2022, 7, 1))) == 1
    rewritten = [f"period={year}-01-01/variable=chuva" for year in (2021, 2022)]
    assert list_period_partitions(*stores.current_versions()) == rewritten
    assert collect_sorted_rows(summarize_store_changes(stores, previous_versions)) == [
        ("trial", 15, 15, 1, 1, True)
    ]
    expected_rows = [
        *HISTORICAL_READINGS[2:10:2],
        HISTORICAL_READINGS[14],
        *HISTORICAL_READINGS[16:],
        revisions[0],
        revisions[2],
    ]
    expected = make_pool_df(spark, expected_rows).select(
        *schemas.OBSERVATIONS_SCHEMA.names
    )
    assert_rows(stores.open("trial", "observations"), expected)

    assert (
        publish(rain=Request(start=date(2021, 1, 1), selection=Codes(["unknown"]))) == 1
    )
    assert all(table.isEmpty() for table in stores.open("trial").values())


def test_store_is_rebuilt_when_a_later_pool_file_changes(
    spark, tmp_path, stores, resolved
):
    def publish():
        archive = Archive(spark, tmp_path, base_pool=str(tmp_path / "base"))
        return (
            publisher.publish(archive, NOW),
            stores.open("trial", "observations").count(),
        )

    publisher = StorePublisher(stores, *resolved)
    write_pool_file(tmp_path / "base/a.parquet", HISTORICAL_READINGS[:2])
    write_pool_file(tmp_path / "base/b.parquet", HISTORICAL_READINGS[2:3])
    assert (publish(), publish()) == ((1, 3), (0, 3))
    write_pool_file(tmp_path / "base/b.parquet", HISTORICAL_READINGS[3:8])
    assert publish() == (1, 7)


def test_update_reads_only_new_pool_files(spark, tmp_path, stores, resolved):
    def add_file_and_publish(mtime, rows):
        """Add a file and publish, then corrupt the file while preserving its size and mtime."""
        file = tmp_path / f"base/{mtime}.parquet"
        write_pool_file(file, rows)
        os.utime(file, (mtime, mtime))
        published_count = publisher.publish(
            Archive(spark, tmp_path, base_pool=str(file.parent)), NOW
        )
        file.write_bytes(bytes(file.stat().st_size))
        os.utime(file, (mtime, mtime))
        return published_count

    publisher = StorePublisher(stores, *resolved)
    revision = HISTORICAL_READINGS[0] | {"seq": 6, "value": 2.0}
    assert add_file_and_publish(100, HISTORICAL_READINGS) == 1
    assert (
        add_file_and_publish(
            200, [HISTORICAL_READINGS[0] | {"station_code": "elsewhere"}]
        )
        == 0
    )
    assert add_file_and_publish(300, [revision]) == 1
    assert list_period_partitions(*stores.current_versions()) == [
        "period=2021-01-01/variable=chuva"
    ]
    expected = make_pool_df(spark, [revision, *HISTORICAL_READINGS[1:]]).select(
        *schemas.OBSERVATIONS_SCHEMA.names
    )
    assert_rows(stores.open("trial", "observations"), expected)


def test_point_in_time_fingerprint_ignores_only_files_added_later(spark, tmp_path):
    def write_and_fingerprint(name, mtime):
        write_pool_file(tmp_path / name, HISTORICAL_READINGS)
        os.utime(tmp_path / name, (mtime, mtime))
        pool = spark.read.schema(schemas.POOL_SCHEMA).parquet(str(tmp_path))
        return get_file_history(pool, [200_000_000]).marks[200_000_000]

    initial = write_and_fingerprint("a.parquet", 200)
    assert write_and_fingerprint("later.parquet", 300) == initial
    backdated = write_and_fingerprint("backdated.parquet", 200)
    assert len({initial, backdated, write_and_fingerprint("a.parquet", 400)}) == 3


def test_fingerprint_detects_changes_regardless_of_file_name(spark, tmp_path):
    def compute_fingerprint():
        reader = spark.read.schema(schemas.POOL_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return compute_table_fingerprint(reader.parquet(str(tmp_path)))

    files = [
        tmp_path / name
        for name in ("a.parquet", "x=1/b [1]{2} 5%+.parquet", "y/c.parquet")
    ]
    fingerprints = []
    for file in files * 2:
        write_pool_file(file, HISTORICAL_READINGS)
        fingerprints.append(compute_fingerprint())
    assert compute_fingerprint() == fingerprints[-1]
    files[1].unlink()
    assert len({*fingerprints, compute_fingerprint()}) == 7


def test_build_evaluates_pool_once(spark, tmp_path, stores, resolved):
    write_pool_file(tmp_path / "base/a.parquet", HISTORICAL_READINGS)
    pool, row_counter = with_row_counter(spark.read.parquet(f"{tmp_path}/base"))
    StorePublisher(stores, *resolved).publish(
        Archive(spark, tmp_path, base_pool=pool), NOW
    )
    assert row_counter.value == len(HISTORICAL_READINGS)


@pytest.mark.parametrize(
    ("rows_per_lane", "first_months", "is_dealt"),
    [(20_000, {1}, False), (4000, {1, 4, 7}, False), (300, {2, 5, 9}, True)],
)
def test_larger_stores_use_shorter_periods_then_bucket_by_station(
    spark, tmp_path, stores, monkeypatch, rows_per_lane, first_months, is_dealt
):
    monkeypatch.setattr(stores_module, "ROWS_PER_LANE", rows_per_lane)
    codes = [str(number) for number in range(40)]
    times = [datetime(2023, month, day) for month in (9, 2, 5) for day in (28, 1)]
    rows = [make_reading(time, 1.0, code=code) for time in times for code in codes]
    readings, row_counter = with_row_counter(make_pool_df(spark, rows))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        stores.write(
            "trial",
            make_stations_df(spark, map(station, codes)),
            readings,
            built_at=NOW,
        )
    assert row_counter.value == len(rows)
    assert {
        period.month for (period,) in collect_sorted_rows(stores.periods(), "period")
    } == first_months
    for folder in tmp_path.glob("stores/**/variable=chuva"):
        codes_per_file = [
            set(pq.ParquetFile(file).read()[0]) for file in folder.glob("*.parquet")
        ]
        assert (len(codes_per_file) > 1) == is_dealt and sum(
            map(len, codes_per_file)
        ) == len(codes)


def test_update_uses_one_sort_for_merge_and_write(
    spark, tmp_path, stores, resolved, monkeypatch
):
    plans, original_append = {}, Stores._append

    def append_spy(self, table, version, rows, *partition_by):
        plans[table] = get_query_plan(rows)
        original_append(self, table, version, rows, *partition_by)

    monkeypatch.setattr(Stores, "_append", append_spy)
    archive = Archive(spark, tmp_path)
    publisher = StorePublisher(stores, *resolved)
    stored = [(1, 1.0, 5), (3, 1.0, 5), (4, NAN, 5)]
    fetched = [(1, 9.0, 4), (2, 1.0, 6), (3, 2.0, 7), (3, 3.0, 6), (4, NAN, 8)]
    for batch in (stored, fetched):
        previous_versions = stores.current_versions()
        rows = [
            make_reading(datetime(2023, 5, day), *version) for day, *version in batch
        ]
        archive.add_readings(make_pool_df(spark, rows))
        publisher.publish(archive, NOW)
    last_stage = plans["observations"].partition("Exchange")[0]
    assert "Aggregate" not in last_stage and last_stage.count("Sort [") == 1
    assert_rows(
        summarize_store_changes(stores, previous_versions),
        [("trial", 3, 4, 1, 1, True)],
    )
    assert_rows(stores.read("observations").select("value"), [(1,), (1,), (2,), (NAN,)])


def test_skewed_station_is_built_and_updated_in_balanced_partitions(
    spark, tmp_path, stores, resolved, monkeypatch
):
    for name, row_count in {
        "ROWS_PER_SORT": 500,
        "MIN_ROWS_PER_RANGE": 500,
        "ROWS_PER_DRAW": 5,
    }.items():
        monkeypatch.setattr(
            f"gaugeflow.operators.layout.{name}", row_count, raising=False
        )
    archive = Archive(spark, tmp_path)
    publisher = StorePublisher(stores, *resolved)
    times = [datetime(2023, 5, 1, n // 3600, n // 60 % 60, n % 60) for n in range(6000)]
    for seq, batch in enumerate((times[:4000], times[3000:])):
        previous_versions = stores.current_versions()
        archive.add_readings(
            make_pool_df(spark, [make_reading(time, float(seq), seq) for time in batch])
        )
        publisher.publish(archive, NOW)
    files = tmp_path.glob("stores/**/variable=chuva/*.parquet")
    assert max(pq.ParquetFile(file).metadata.num_rows for file in files) < 750
    assert_rows(
        summarize_store_changes(stores, previous_versions),
        [("trial", 4000, 6000, 2000, 1000, True)],
    )
    expected = [(time, float(index >= 3000)) for index, time in enumerate(times)]
    assert_rows(stores.read("observations").select("datetime", "value"), expected)


def test_live_store_merges_readings_for_new_days_once(
    spark, tmp_path, stores, monkeypatch
):
    row_counts = []
    original_in_lanes = Stores.in_lanes

    def in_lanes_spy(self, readings, *args):
        row_counts.append(readings.count())
        return original_in_lanes(self, readings, *args)

    monkeypatch.setattr(Stores, "in_lanes", in_lanes_spy)
    empty_geography = Geography.of(spark)
    stations = make_stations_df(spark, [station("A")])
    requests = build_request_table(
        spark, "trial", {"live": Request(start=date(2024, 1, 1))}
    )
    archive = Archive(spark, tmp_path)
    for today in (10, 11):
        now = datetime(2024, 2, today, 12)
        rows = [
            make_reading(datetime(2024, 2, day), float(today), today)
            for day in (today - 1, today)
        ]
        archive.add_readings(make_pool_df(spark, rows))
        valid_requests = validate_and_resolve_requests(
            requests, empty_geography, now.date()
        )
        demand = materialize(select_stations(valid_requests, stations, empty_geography))
        StorePublisher(stores, valid_requests, demand, stations).publish(archive, now)
    assert row_counts == [2, 4]
    assert collect_sorted_rows(stores.read("observations"), "value") == [
        (10.0,),
        (11.0,),
        (11.0,),
    ]
