from datetime import date, datetime

import pytest

from gaugeflow import FunctionProvider, Provider, cli
from gaugeflow.queries import selection
from tests.helpers import NOW, collect_sorted_rows
from tests.stub_service import StubService

PROVIDER = FunctionProvider(read=dict)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_keyword_arguments_become_typed_options():
    args = [
        "regional_rain_run",
        "tables",
        "--region",
        "SP",
        "--end",
        "2024-01-02",
        "--refresh",
    ]
    options = cli.build_parser().parse_args(args)
    assert (options.region, options.start, options.end) == (
        "SP",
        None,
        date(2024, 1, 2),
    )
    assert options.refresh


def test_save_writes_result_and_refuses_to_overwrite(
    spark, data_dir, tmp_path, network, run
):
    args = [
        "select_by_bbox",
        data_dir,
        "--box=-90,90,-180,180",
        "--station-type",
        "telemetric",
    ]
    run(*args, "--save", tmp_path / "found")
    telemetric_stations = [
        s for s in network.table("stations") if s.station_type == "telemetric"
    ]
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(telemetric_stations)
    with pytest.raises(SystemExit, match="already exists"):
        run(*args, "--save", tmp_path / "found")


@pytest.mark.parametrize("job", ["validate_stations", "inventory_from_xml"])
def test_strict_mode_fails_before_writing_output(data_dir, tmp_path, run, job):
    with pytest.raises(SystemExit, match="bad_coordinates|blank_code"):
        run(job, data_dir, "--strict", "--out-dir", tmp_path)
    assert not list(tmp_path.iterdir())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    selection.latest_rain_in_box(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    for pushed_filter in (
        "EqualTo(variable,chuva)",
        "LessThan(datetime,",
        "LessThanOrEqual(latitude,",
    ):
        assert pushed_filter in plan
    assert "fetched_at" not in plan and "municipality" not in plan


def test_explicit_provider_uses_system_time(spark, tmp_path, run, monkeypatch):
    service = StubService(tmp_path / "calls")
    monkeypatch.setattr(cli, "SoapClient", lambda url, namespace: service)
    options = [
        "--provider",
        "https://example.org/service#urn:gauges",
        "--out-dir",
        tmp_path,
    ]
    run("live_run", "unused", *options, "--save", tmp_path / "run")
    result_df = spark.read.parquet(f"{tmp_path}/run")
    assert collect_sorted_rows(result_df, "station_code", "end_date", "readings") == [
        ("T", date.today(), 1)
    ]


def no_readings(station_code, variable, start_date, end_date):
    return []


def test_provider_resolves_reader_function_by_import_path():
    assert cli.provider("tests.test_cli:no_readings").read is no_readings


def test_job_uses_default_now_only_without_provider(spark, run, monkeypatch):
    def job(spark, data_dir, *, now: datetime = NOW, provider: Provider | None = None):
        """Record the options passed to the job."""
        received_options.append((now.date(), provider))
        return spark.range(0)

    received_options = []
    monkeypatch.setattr(cli, "jobs", lambda: {"job": job})
    run("job", "tables")
    run("job", "tables", "--now", "now")
    run("job", "tables", "--provider", "tests.test_cli:PROVIDER")
    run(
        "job",
        "tables",
        "--provider",
        "tests.test_cli:PROVIDER",
        "--now",
        NOW.isoformat(),
    )
    today, default_date = date.today(), NOW.date()
    assert received_options == [
        (default_date, None),
        (today, None),
        (today, PROVIDER),
        (default_date, PROVIDER),
    ]
