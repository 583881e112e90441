import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeflow import (
    Codes,
    FunctionProvider,
    GaugeflowError,
    Geography,
    InventoryError,
    LiveProvider,
    RecordedProvider,
    Request,
    ValidationError,
    Workspace,
    collect_regional_rain,
    schemas,
)
from gaugeflow.sources.file_cache import read_cached_inventories
from gaugeflow.sources.tables import create_literal_table
from tests.helpers import (
    NOW,
    at,
    day,
    make_pool_df,
    make_reading,
    make_replies_df,
    collect_sorted_rows,
    station,
    make_station_record,
)
from tests.stub_service import StubService

FIRST_DAYS_REQUEST = Request(start=day(1), end=day(3), selection=Codes(["A"]))


@pytest.fixture
def service(tmp_path):
    return StubService(tmp_path / "calls")


@pytest.fixture
def workspace(spark, tmp_path, service):
    # Use a synthetic triangle as the region boundary.
    outline = {
        "acronym": "RJ",
        "rings": [[(-45, -24), (-40, -24), (-45, -19), (-45, -24)]],
    }
    geography = Geography.of(
        spark,
        outlines=create_literal_table(spark, schemas.REGION_OUTLINES_SCHEMA, [outline]),
    )
    provider = LiveProvider(service, pause_seconds=0)
    return Workspace(
        spark, str(tmp_path / "work"), provider, geography, clock=lambda: NOW
    )


def advance_clock(workspace, **duration):
    return replace(workspace, clock=lambda: NOW + timedelta(**duration))


def test_fixed_request_is_fetched_once_and_rebuilt_only_when_its_data_changes(
    spark, workspace, service
):
    report_df = workspace.experiment("fixed", main=FIRST_DAYS_REQUEST).download()
    assert collect_sorted_rows(
        report_df, "request_name", "selected", "with_data", "readings"
    ) == [("main", 1, 1, 1)]
    rerun_report_df = (
        advance_clock(workspace, seconds=1)
        .experiment("other", same=FIRST_DAYS_REQUEST)
        .download()
    )
    assert collect_sorted_rows(rerun_report_df, "resolved") == [
        (0,)
    ] and service.stations_asked() == ["A"]

    offline = replace(workspace, provider=None).experiment(
        "fixed", main=FIRST_DAYS_REQUEST
    )
    store_path = Path(offline.publish())
    [manifest] = [
        json.loads(file.read_text())
        for file in store_path.glob("*/table=manifest/*.json")
    ]
    assert manifest["coverage"]["selectors"] == ["A"]
    assert manifest["requests"][0]["request_name"] == "main"
    assert datetime.fromisoformat(manifest["built_at"]) == NOW

    out_of_scope_readings = [
        make_reading(at(2), 1.0, code="B"),
        make_reading(at(40), 1.0),
    ]
    workspace.archive.add_readings(make_pool_df(spark, out_of_scope_readings))
    assert len(list(Path(offline.publish()).iterdir())) == 1
    workspace.archive.add_readings(
        make_pool_df(spark, [make_reading(at(3, 23), 7.0, seq=-1)])
    )
    assert Path(offline.publish()) == store_path
    assert collect_sorted_rows(offline.open("observations"), "datetime", "value") == [
        (at(1), 1.5),
        (at(3, 23), 7),
    ]
    assert collect_sorted_rows(offline.open("stations"), "station_code") == [("A",)]
    with pytest.raises(GaugeflowError, match="offline"):
        offline.download()


def test_live_rerun_fetches_incrementally_and_extends_same_store(workspace, service):
    first_run = collect_regional_rain(workspace)
    unchanged_store_path = replace(
        first_run, workspace=advance_clock(workspace, days=1)
    ).publish()
    assert len(list(Path(unchanged_store_path).iterdir())) == 1
    second_run = collect_regional_rain(advance_clock(workspace, days=3))
    assert second_run.store_path == first_run.store_path
    assert collect_sorted_rows(second_run.open("observations"), "datetime") == [
        (at(51),),
        (at(54),),
    ]
    assert [(call["method"], call.get("dataInicio")) for call in service.calls()] == [
        ("ListaEstacoesTelemetricas", None),
        ("DadosHidrometeorologicos", "2024-02-19"),
        ("DadosHidrometeorologicos", "2024-02-22"),
    ]
    third_run = collect_regional_rain(advance_clock(workspace, days=5), refresh=True)
    assert service.calls()[-1]["dataInicio"] == "2024-02-24"
    assert third_run.open("observations").count() == 3


def test_incremental_publish_reads_only_new_parts_and_matches_full_rebuild(
    spark, tmp_path, workspace
):
    @contextmanager
    def unreadable_pool():
        original_contents = {
            file: file.read_bytes() for file in tmp_path.glob("work/pool/**/*.parquet")
        }
        assert original_contents
        for file in original_contents:
            file.write_bytes(b"deliberately damaged, so that any scan fails")
        yield
        for file, content in original_contents.items():
            file.write_bytes(content)

    def add_readings(*rows):
        workspace.archive.add_readings(make_pool_df(spark, rows))

    def publish_and_read(**options):
        version_count = len(list(Path(experiment.publish(**options)).iterdir()))
        return version_count, collect_sorted_rows(
            experiment.open("observations"), "datetime", "value"
        )

    workspace.inventories.current(workspace.provider, NOW, ["full"])
    experiment = workspace.experiment(
        "live", main=Request(start=day(1), selection=Codes(["A"]))
    )
    add_readings(
        make_reading(at(1), 1.0, seq=5),
        make_reading(at(2), 2.0, seq=5),
        make_reading(at(52), 52.0),
    )
    assert publish_and_read() == (1, [(at(1), 1), (at(2), 2)])
    with unreadable_pool():
        add_readings(make_reading(at(1), 9.0, code="down"))
        assert publish_and_read()[0] == 1
    with unreadable_pool():
        assert publish_and_read()[0] == 1
        add_readings(
            make_reading(at(1), 10.0, seq=4),
            make_reading(at(2), 20.0, seq=6),
            make_reading(at(3), 30.0),
        )
        updated_rows = [(at(1), 1), (at(2), 20), (at(3), 30)]
        assert publish_and_read() == (2, updated_rows)
    experiment = replace(experiment, workspace=advance_clock(workspace, days=1))
    assert publish_and_read() == (3, [*updated_rows, (at(52), 52)])
    assert publish_and_read(overwrite=True) == (4, [*updated_rows, (at(52), 52)])


def test_function_provider_supplies_stations_and_readings(workspace):
    stations = [
        station(" A "),
        station("B", latitude=91.0),
        station("A", name="renamed"),
    ]
    provider = FunctionProvider(
        lambda **_: [(datetime(2024, 1, 2), 2.0)], lambda kind: stations
    )
    experiment = replace(workspace, provider=provider).experiment(
        "own", main=FIRST_DAYS_REQUEST
    )
    experiment.run()
    assert collect_sorted_rows(experiment.open("stations"), "station_code", "name") == [
        ("A", "renamed")
    ]
    assert collect_sorted_rows(experiment.open("observations"), "value") == [(2.0,)]
    empty_provider = replace(provider, list_stations=lambda kind: [])
    with pytest.raises(InventoryError, match="no station"):
        workspace.inventories.current(empty_provider, NOW + timedelta(days=8), ["full"])
    assert workspace.inventories.saved("full").count() == 1


def test_invalid_requests_are_rejected_before_calling_service(workspace, service):
    with pytest.raises(ValidationError, match="bad_region"):
        collect_regional_rain(workspace, "XX")
    with pytest.raises(ValidationError, match="bad_dates"):
        collect_regional_rain(workspace, start=day(2), end=day(1))
    with pytest.raises(ValidationError):
        workspace.experiment("nothing")
    assert service.calls() == []


def test_stale_inventory_is_not_replaced_by_empty_inventory(spark, workspace, service):
    def load_inventory(provider, **age):
        stations_df = workspace.inventories.current(
            provider, NOW + timedelta(**age), ["active"]
        )
        return collect_sorted_rows(stations_df, "station_code", "refreshed")

    inventory_reply = {
        "reply_id": 1,
        "inventory_kind": "active",
        "fetched_at": NOW,
        "payload": make_station_record(),
    }
    empty_provider = RecordedProvider(
        make_replies_df(spark, []),
        create_literal_table(
            spark, schemas.INVENTORY_REPLIES_SCHEMA, [inventory_reply]
        ),
    )
    assert load_inventory(workspace.provider) == [("T", True)]
    with pytest.raises(InventoryError, match="offline"):
        load_inventory(None, days=7, seconds=1)
    with pytest.raises(InventoryError, match="no station"):
        load_inventory(empty_provider, days=8)
    assert load_inventory(workspace.provider, days=7) == [("T", False)]
    assert len(service.calls()) == 1
    quarantined_df = spark.read.parquet(
        f"{workspace.folder}/quarantine/inventory_records"
    )
    assert collect_sorted_rows(quarantined_df, "reject_reason") == [("blank_code",)]


def test_imported_file_cache_is_not_refetched(spark, tmp_path, workspace, service):
    cache_dir = tmp_path / "cache"
    for subdir in ("meta/chuva", "observations/chuva"):
        (cache_dir / subdir).mkdir(parents=True)
    inventory_record = {
        "code": "A",
        "name": "",
        "latitude": 1,
        "longitude": 2,
        "station_type": "telemetric",
    }
    state = {
        "code": "A",
        "variable": "chuva",
        "checked_ranges": [["2024-01-01", "2024-01-05", "has_data"]],
    }
    readings = {"datetime": [at(2)], "value": [8.0], "station_code": ["A"]}
    (cache_dir / "inventory.json").write_text(json.dumps([inventory_record], indent=2))
    (cache_dir / "meta/chuva/A.json").write_text(json.dumps(state, indent=2))
    pq.write_table(pa.table(readings), cache_dir / "observations/chuva/A.parquet")
    # Add two synthetic corrupt files.
    (cache_dir / "meta/chuva/B.json").write_text("{")
    (cache_dir / "observations/chuva/.B.parquet.part").write_text("PAR1")

    workspace = replace(workspace, snapshots=read_cached_inventories(spark, cache_dir))
    workspace.adopt_file_cache(cache_dir)
    experiment = workspace.experiment("adopted", main=FIRST_DAYS_REQUEST)
    experiment.run()
    assert collect_sorted_rows(experiment.open("observations")) == [
        ("A", "chuva", at(2), 8.0)
    ]
    assert service.calls() == []

    mtimes_before = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    workspace.adopt_file_cache(cache_dir)
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
    }
    quarantined_df = spark.read.schema("file_path string").parquet(
        f"{workspace.folder}/quarantine/*/*"
    )
    assert collect_sorted_rows(quarantined_df.dropna(), "file_path") == [
        ("meta/chuva/B.json",),
        ("observations/chuva/.B.parquet.part",),
    ]
