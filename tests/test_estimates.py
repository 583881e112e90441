"""Test approximate aggregates against exact results, and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from gaugeflow.analytics import summaries
from gaugeflow.models import forecast, gap_fill, outcomes, regimes
from gaugeflow.queries import modelling, pool, sql
from tests.brute.geometry import metres
from tests.helpers import (
    assert_rows,
    at,
    day,
    fetch,
    make_fetch_log_df,
    make_pool_df,
    make_reading,
    collect_sorted_rows,
    station,
    make_stations_df,
    write_table,
)


def query_duckdb(duck, source_name, query):
    return duck.sql(f"WITH source AS ({sql.load_sql(source_name)}) {query}").fetchall()


def assert_ranks(estimates, groups, tolerance):
    values_by_key = {tuple(key): sorted(values) for *key, values in groups}
    estimates = collect_sorted_rows(estimates)
    assert len(estimates) == 3 * len(values_by_key)
    for *key, percentile, count, estimate in estimates:
        values, quantile = values_by_key[tuple(key)], percentile / 100
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (quantile + tolerance) * count + 1
        assert bisect_right(values, estimate) >= (quantile - tolerance) * count - 1


def test_approx_value_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    groups = query_duckdb(
        duck,
        "plausible_readings",
        """SELECT coalesce(basin, 'unknown'), variable, list(value)
           FROM source LEFT JOIN stations USING (station_code) GROUP BY ALL""",
    )
    assert_ranks(pool.approx_value_quantiles(spark, data_dir), groups, 0.002)


def test_approx_arrival_delays_are_within_rank_tolerance(spark, data_dir, duck):
    groups = duck.sql(
        """SELECT variable, date_trunc('month', datetime)::DATE, list(delay)
           FROM (SELECT variable, datetime, date_sub('second', datetime, min(fetched_at)) AS delay
                 FROM observation_pool WHERE datetime IS NOT NULL AND value IS NOT NULL
                 GROUP BY station_code, variable, datetime)
           GROUP BY ALL"""
    ).fetchall()
    assert_ranks(pool.approx_arrival_delay(spark, data_dir), groups, 0.005)


def test_approx_reporting_stations_are_close_to_exact_counts(spark, data_dir, duck):
    exact_counts = query_duckdb(
        duck,
        "current_readings",
        """SELECT variable, period, count(DISTINCT station_code)
           FROM (SELECT *, unnest([strftime(datetime, '%Y-%m'), strftime(datetime, '%Y'), 'all'])
                 AS period FROM source)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(pool.approx_reporting_stations(spark, data_dir))
    assert estimates == [
        (*key, pytest.approx(count, rel=0.05, abs=2)) for *key, count in exact_counts
    ]


def test_merged_sketches_do_not_double_count_stations(spark):
    template_df = make_pool_df(spark, [make_reading(at(1), 1.0)]).drop("station_code")

    def build_sketches(first_code, last_code):
        codes = explode(sequence(lit(first_code), lit(last_code)).cast("array<string>"))
        return summaries.build_station_sketches(
            template_df.withColumn("station_code", codes)
        )

    estimates_df = summaries.estimate_reporting_stations(
        build_sketches(1, 60_000).union(build_sketches(40_001, 100_000))
    )
    assert (
        collect_sorted_rows(estimates_df, "stations")
        == [(pytest.approx(100_000, rel=0.05),)] * 3
    )


def test_flow_forecast_beats_persistence_baseline(spark, data_dir, duck, tmp_path):
    rows = collect_sorted_rows(
        modelling.flow_forecast(spark, data_dir, out_dir=tmp_path)
    )
    expected = query_duckdb(
        duck,
        "daily_flow",
        """SELECT station_code, reading_date, flow, lag(flow) OVER days FROM source
           WINDOW days AS (PARTITION BY station_code ORDER BY reading_date)
           QUALIFY lag(reading_date, 3) OVER days = reading_date - 3
               AND year(reading_date) > 2022""",
    )
    assert_rows([row[:4] for row in rows], expected)
    observed, previous, predicted = np.log1p([row[2:] for row in rows]).T
    errors = [np.mean((estimate - observed) ** 2) for estimate in (predicted, previous)]
    assert predicted.min() >= 0 and errors[0] <= 0.9 * errors[1]
    assert_rows(spark.read.parquet(f"{tmp_path}/scores"), [(len(rows), *errors)])


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    flow_readings = [
        make_reading(at(n), float(n), variable="vazao") for n in (1, 2, 3, 4, 6)
    ]
    examples_df = forecast.build_flow_examples(make_pool_df(spark, flow_readings))
    forecast.train(examples_df.limit(0), f"{tmp_path}/model")
    assert_rows(
        forecast.predict(examples_df, f"{tmp_path}/model"),
        [("A", day(4), 4.0, 3.0, 3.0)],
    )


def test_outcome_model_beats_training_base_rate(spark, data_dir, network):
    rows = collect_sorted_rows(modelling.fetch_outcome_model(spark, data_dir))
    labels = defaultdict(list)
    for row in network.once("fetch_log"):
        labels[row.checked_at.year >= 2024].append((*row[:3], row.result == "has_data"))
    assert [row[:4] for row in rows] == labels[True]
    base_rate = fmean(row[3] for row in labels[False])
    outcome, probability = np.array([row[3:] for row in rows], dtype=float).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - outcome) ** 2) <= 0.6 * np.mean(
        (base_rate - outcome) ** 2
    )


def test_fetch_features_do_not_leak_current_or_future_results(spark):
    histories = {
        "A": ["empty", "has_data", "has_data"],
        "B": ["empty", "error", "empty"],
    }
    log_rows = [
        fetch(10 * step + ord(code), result, code=code)
        for code, results in histories.items()
        for step, result in enumerate(results)
    ]
    features = [
        row[1]
        for row in collect_sorted_rows(
            outcomes.build_fetch_examples(make_fetch_log_df(spark, log_rows)),
            "seq",
            "features",
        )
    ]
    assert features[2] == features[3] and features[4] != features[5]


def test_gap_fill_beats_station_mean_baseline(spark, data_dir, duck, tmp_path):
    rows = collect_sorted_rows(
        modelling.rain_gap_fill(spark, data_dir, out_dir=tmp_path)
    )
    daily_rows = query_duckdb(
        duck,
        "daily_rain",
        """SELECT station_code, reading_date, rain_mm, mean_mm
           FROM (SELECT station_code, avg(rain_mm) AS mean_mm, unnest(generate_series(
                     min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS reading_date
                 FROM source JOIN stations USING (station_code)
                 WHERE station_type = 'pluviometrica' GROUP BY station_code)
           LEFT JOIN source USING (station_code, reading_date) ORDER BY ALL""",
    )
    target_rows = [row for row in daily_rows if row[2] is None or row[1].day == 15]
    expected = [
        (code, date, "gap" if mm is None else "check", mm)
        for code, date, mm, _ in target_rows
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)

    holdout_rows = [
        (*row[3:], target[3])
        for row, target in zip(rows, target_rows)
        if row[2] == "check"
    ]
    observed, estimated, station_mean = np.array(holdout_rows).T
    assert np.linalg.norm(estimated - observed) <= 0.95 * np.linalg.norm(
        station_mean - observed
    )
    output_df = spark.read.parquet(f"{tmp_path}/daily_rain")
    observed_mm = when(~col("is_estimated"), col("rain_mm"))
    assert_rows(
        output_df.select("station_code", "reading_date", observed_mm),
        [row[:3] for row in daily_rows],
    )


def test_holdout_value_only_affects_same_day_features_of_neighbours(spark):
    latitudes = {"A": -20.0, "a": -20.1, "B": 20.0, "b": 20.1}
    rain_readings = [
        make_reading(
            at(n), 500.0 if (code, n) == ("B", 15) else float(n % 4), code=code
        )
        for code in latitudes
        for n in range(10, 20)
    ]
    stations_df = make_stations_df(
        spark, [station(code, latitude) for code, latitude in latitudes.items()]
    )
    examples_df = gap_fill.build_rain_examples(
        make_pool_df(spark, rain_readings), stations_df
    )
    features = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            examples_df, "station_code", "reading_date", "features"
        )
    }
    differing_keys = [
        (code, n)
        for control_code, code in ("AB", "ab")
        for n in range(10, 20)
        if features[code, day(n)]
        != pytest.approx(features[control_code, day(n)], abs=1e-6)
    ]
    assert differing_keys == [("b", 15)]


def test_rain_regime_clusters_are_compact_and_converged(spark, data_dir, duck):
    rows = collect_sorted_rows(modelling.rain_regime_clusters(spark, data_dir))
    monthly_means = query_duckdb(
        duck,
        "daily_rain",
        """SELECT station_code, list(mean_mm ORDER BY number)
           FROM (SELECT station_code, month(reading_date) AS number, avg(rain_mm) AS mean_mm
                 FROM source GROUP BY ALL HAVING count(*) >= 15)
           GROUP BY ALL HAVING count(*) = 12 AND sum(mean_mm) > 0 ORDER BY ALL""",
    )
    profiles = np.array([np.divide(means, sum(means)) for _, means in monthly_means])
    labels = np.array([row[2] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(rows)), labels]
    assert_rows(
        rows,
        zip(
            [code for code, _ in monthly_means],
            profiles.max(1),
            labels,
            assigned_distances,
        ),
    )
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (profiles - profiles.mean(0)) ** 2
    )


def test_few_distinct_profiles_get_one_cluster_each(spark):
    profiles = [("A", [1.0, 0.0]), ("B", [0.5, 0.5]), ("C", [1.0, 0.0])]
    profiles_df = spark.createDataFrame(
        profiles, "station_code string, profile array<double>"
    )
    assignments = collect_sorted_rows(
        regimes.assign_clusters(profiles_df), "station_code", "cluster_id"
    )
    assert assignments == [("A", 1), ("B", 0), ("C", 1)]


def test_kriging_recovers_smooth_field_at_unobserved_grid_nodes(spark, tmp_path):
    def compute_rain(day_number, latitude, longitude):
        return (
            20
            + 10 * np.sin(latitude / 2 + day_number)
            + 10 * np.cos(longitude / 2 - 2 * day_number)
        )

    locations = (
        np.random.default_rng(0).uniform((-20, -50), (-14, -44), (200, 2)).tolist()
    )
    write_table(
        tmp_path,
        "stations",
        [station(str(n), *coords) for n, coords in enumerate(locations)],
    )
    rain_readings = [
        make_reading(at(day_number), compute_rain(day_number, *coords), code=str(n))
        for n, coords in enumerate(locations)
        for day_number in range(1, 8)
    ]
    input_dir = write_table(tmp_path, "observation_pool", rain_readings)
    nodes = modelling.kriged_rain_map(spark, input_dir, out_dir=tmp_path).toPandas()
    node_day_groups = nodes.groupby(["reading_date", "latitude", "longitude"])
    assert len(nodes) == len(node_day_groups) == 7 * 41 * 40

    expected_mm = compute_rain(
        nodes.reading_date.map(lambda date: date.day), nodes.latitude, nodes.longitude
    )
    is_near = nodes.nearest_km < 30
    is_far = nodes.nearest_km > 100
    has_no_gauges = nodes.gauges == 0
    assert np.std((nodes.rain_mm - expected_mm)[is_near]) < 0.1 * np.std(expected_mm)
    assert (
        nodes.standard_error_mm[is_near].max() < nodes.standard_error_mm[is_far].min()
    )
    assert (
        nodes.standard_error_mm[~has_no_gauges].max()
        < nodes.standard_error_mm[has_no_gauges].min()
    )
    assert (
        np.mean(
            (abs(nodes.rain_mm - expected_mm) < 2 * nodes.standard_error_mm)[
                ~has_no_gauges
            ]
        )
        > 0.9
    )
    for node in nodes[nodes.reading_date == day(1)].itertuples():
        distances = [
            metres((node.latitude, node.longitude), coords) / 1000
            for coords in locations
        ]
        assert min(abs(node.nearest_km - km) for km in distances) < 1e-3
        assert node.nearest_km <= min(distances) * (
            1.0001 if min(distances) <= 150 else 1.05
        )

    cells = defaultdict(list)
    for coords in locations:
        cells[coords[0] // 0.5, coords[1] // 0.5].append(coords)
    centroids = [np.mean(points, axis=0) for points in cells.values()]
    pairs_in_range = sum(
        metres(*pair) <= 300_000 for pair in combinations(centroids, 2)
    )
    variogram_df = spark.read.parquet(f"{tmp_path}/variogram")
    assert variogram_df.agg(F.sum("pairs")).first()[0] == 7 * pairs_in_range


def test_standard_error_is_null_with_too_few_gauges_for_variogram(spark, tmp_path):
    write_table(tmp_path, "stations", [station("A"), station("B", -14.6, -46.6)])
    rain_readings = [make_reading(at(1), 2.0), make_reading(at(1), 4.0, code="B")]
    nodes_df = modelling.kriged_rain_map(
        spark, write_table(tmp_path, "observation_pool", rain_readings)
    )
    rows_by_coords = {row[1:3]: row[3:] for row in collect_sorted_rows(nodes_df)}
    assert rows_by_coords[-15, -47] == (2, 0, 3, None)
    assert {row[2:] for row in rows_by_coords.values()} == {(3, None)}


def test_empty_training_set_skips_fitting_and_predicts_fallback_values(spark, tmp_path):
    examples_df = outcomes.build_fetch_examples(
        make_fetch_log_df(spark, [fetch(1, "empty")])
    )
    outcomes.train(examples_df.limit(0), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["no_examples"]
    assert collect_sorted_rows(
        outcomes.predict(examples_df, str(tmp_path)), "probability"
    ) == [(0.5,)]
    schema = "station_code string, reading_date date, observed_mm double, features array<double>"
    gap_df = spark.createDataFrame([("A", day(1), None, [1.0, 2.0])], schema)
    assert collect_sorted_rows(
        gap_fill.fill_gaps(gap_df, str(tmp_path)), "rain_mm"
    ) == [(2.0,)]
