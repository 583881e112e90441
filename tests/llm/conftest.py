"""Shared fixtures and Hypothesis settings for the corpus tests."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.helpers import setting

# Disable timing checks: Arrow's lazy imports inflate the duration of the first example in a run.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use few partitions, since per-partition Python task startup dominates on tiny tables."""
    if "spark" not in request.fixturenames:
        yield
        return
    spark = request.getfixturevalue("spark")
    with (
        setting(spark, "spark.sql.shuffle.partitions", "3"),
        setting(spark, "spark.sql.files.openCostInBytes", "4m"),
    ):
        yield
