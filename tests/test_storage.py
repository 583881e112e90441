from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, raise_error

from gaugeflow import GaugeflowError, Stores, ValidationError
from gaugeflow.queries.pool import upsert_observations
from gaugeflow.queries.stores import materialize_stores
from gaugeflow.sources.file_cache import read_state_files, write_state_files
from gaugeflow.sources.folders import MultipartTable, publish
from gaugeflow.sources.scratch import is_shared_path, materialize, shared_folder
from tests.helpers import (
    NAN,
    NOW,
    assert_rows,
    at,
    make_pool_df,
    make_reading,
    collect_sorted_rows,
    station,
    make_stations_df,
)


def inject_failure(df, column):
    """Return a copy of the DataFrame that raises an error when `column` is evaluated."""
    return df.repartition(2).withColumn(
        column, coalesce(raise_error("stopped"), column)
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    stores = Stores(spark, str(tmp_path_factory.mktemp("stores")))
    readings = [
        make_reading(at(-n), NAN if n else -1.0, code=code, variable=variable)
        for n in range(50)
        for code in ("7", "007")
        for variable in ("vazao", "chuva")
    ]
    stations_df = make_stations_df(spark, [station("7"), station("007")])
    stores.write("007", stations_df, make_pool_df(spark, readings), built_at=NOW)
    return stores


def test_publish_is_atomic_and_rejects_existing_path(spark, tmp_path):
    path = tmp_path / "numbers"
    with pytest.raises(Exception, match="stopped"):
        publish(inject_failure(spark.range(9), "id"), path)
    assert not path.exists()
    assert publish(spark.range(9), path).count() == 9
    with pytest.raises(FileExistsError):
        publish(spark.range(1), path)


def test_multipart_table_ignores_duplicate_and_uncommitted_parts(spark, tmp_path):
    table = MultipartTable(spark, str(tmp_path), spark.range(0).schema)
    assert collect_sorted_rows(table.read()) == []
    table.append(spark.range(1), 0)
    table.append(spark.range(50), 0)
    table.append(spark.range(70, 80), 1)
    next(tmp_path.glob("part=0000000001-*/_SUCCESS")).unlink()
    table.append(spark.range(1, 2), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    assert collect_sorted_rows(table.read()) == [(5,), (6,)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(GaugeflowError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(cluster_session) == "hdfs:///shared"


def test_write_state_files_accepts_uri_and_rejects_unshared_path(
    spark, tmp_path, monkeypatch
):
    rows = [
        ("meta/chuva/007.json", '{"code": "007"}'),
        ("meta/cota/a b+.json", '{"code":\n"é"}'),
    ]
    files_df = spark.createDataFrame(rows, "file_path string, body string").coalesce(2)
    write_state_files(files_df, f"file://{tmp_path}/my cache")
    assert collect_sorted_rows(read_state_files(spark, f"{tmp_path}/my cache")) == rows
    with pytest.raises(FileExistsError):
        write_state_files(files_df, f"{tmp_path}/my cache")
    shared_dir = shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert is_shared_path(spark, f"{shared_dir}/cache")
    with pytest.raises(ValidationError, match="do not share"):
        write_state_files(files_df, f"{tmp_path}/scattered")


def test_store_reads_sorted_rows_and_preserves_leading_zeros(store):
    tables = store.open("007")
    keys = [tuple(row[:3]) for row in tables["observations"].collect()]
    assert len(keys) == 200 and keys == sorted(keys)
    assert [row.station_code for row in tables["stations"].collect()] == ["007", "7"]


def test_store_files_are_sorted_and_partitioned_by_period_and_variable(store):
    files = list(Path(store.path("007")).glob("*/table=observations/*/*/*.parquet"))
    assert {file.parents[1].name for file in files} == {"period=2023-01-01"}
    assert {file.parent.name for file in files} == {"variable=chuva", "variable=vazao"}
    for file in files:
        keys = [
            tuple(row.values())[:2] for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


@pytest.mark.parametrize("job", [materialize_stores, upsert_observations])
def test_merged_readings_are_written_sorted_by_station_and_datetime(
    spark, hostile, tmp_path, job
):
    job(spark, hostile.folder, out_dir=tmp_path)
    files = list(tmp_path.rglob("variable=*/*.parquet"))
    assert len(files) >= 4
    for file in files:
        keys = pq.ParquetFile(file).read(["station_code", "datetime"])
        assert keys == keys.sort_by([(name, "ascending") for name in keys.column_names])


def test_filters_are_pushed_down_and_apply_only_to_observations(store, capsys):
    tables = store.open("007", station_code="7", variable="chuva")
    assert (tables["stations"].count(), tables["observations"].count()) == (2, 50)
    tables["observations"].explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(station_code,7)" in plan
    assert "= chuva" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_open_rejects_unknown_table_missing_store_and_invalid_name(store):
    with pytest.raises(ValidationError):
        store.open("007", "readings")
    with pytest.raises(FileNotFoundError):
        store.open("7")
    with pytest.raises(ValidationError):
        store.open("../007")


def test_store_overwrite_requires_flag_and_is_atomic(spark, tmp_path):
    stores = Stores(spark, str(tmp_path))
    stations_df = make_stations_df(spark, [station("A")])
    readings_df = make_pool_df(spark, [make_reading(at(1), 1.0)])
    stores.write("trial", stations_df.limit(0), readings_df.limit(0), built_at=NOW)
    with pytest.raises(FileExistsError):
        stores.write("trial", stations_df, readings_df, built_at=NOW)
    with pytest.raises(Exception, match="stopped"):
        stores.write(
            "trial",
            stations_df,
            inject_failure(readings_df, "value"),
            built_at=NOW,
            overwrite=True,
        )

    empty_tables = stores.open("trial")
    assert (
        empty_tables["stations"].isEmpty()
        and empty_tables["stations"].dtypes == stations_df.dtypes
    )
    assert (
        empty_tables["observations"].dtypes
        == readings_df.drop("seq", "fetched_at").dtypes
    )
    stores.write("trial", stations_df, readings_df, built_at=NOW, overwrite=True)
    assert_rows(stores.open("trial", "observations"), [("A", "chuva", at(1), 1.0)])
    assert stores.open("trial", "stations").count() == 1
