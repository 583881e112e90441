"""Test each built-in job that has an exact result against its SQL or brute-force reference."""

import json

import pytest

from gaugeflow.queries import sql
from gaugeflow.queries.catalog import jobs
from tests.brute import jobs as brute
from tests.brute.collector import to_date_ranges
from tests.brute.parsing import parse_state_document
from tests.helpers import assert_rows, collect_sorted_rows

JOBS = jobs()


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    result_df = JOBS[name](spark, data_dir)
    expected = duck.sql(sql.load_sql(name))
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", sorted(JOBS.keys() & vars(brute).keys()))
def test_job_matches_brute_force(spark, hostile, name):
    expected = list(getattr(brute, name)(hostile))
    assert expected
    assert_rows(JOBS[name](spark, hostile.folder), expected)


def test_state_round_trips_through_json_export(spark, hostile, tmp_path):
    documents_df = JOBS["state_to_json"](
        spark, hostile.folder, unpack_to=f"file://{tmp_path}/cache"
    )
    exported = {path: fields for path, *fields in collect_sorted_rows(documents_df)}
    assert all(
        (tmp_path / "cache" / path).read_text() == exported[path][0]
        for path in exported
    )
    states = hostile.states()
    assert len(exported) == len(states)
    for (code, variable), series in states.items():
        body, status, range_count = exported[f"meta/{variable}/{code}.json"]
        ranges = [
            (*date_range, "has_data") for date_range in to_date_ranges(series.data_days)
        ]
        ranges += [
            (*date_range, "empty") for date_range in to_date_ranges(series.empty_days)
        ]
        ranges.sort(key=lambda bounds: bounds[0])
        assert parse_state_document(body) == ((code, variable, *series.state), ranges)
        assert (status, range_count, len(json.loads(body))) == (
            series.status,
            len(ranges),
            8,
        )
