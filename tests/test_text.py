from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugeflow.functions.text import plain_decimal, to_number, to_timestamp
from gaugeflow.functions.times import operational_day
from gaugeflow.schemas import DOUBLE, TEXT, TIMESTAMP, build_schema
from gaugeflow.sources.tables import create_literal_table
from tests.brute import parsing
from tests.helpers import INF, NAN, assert_rows, at, day


def assert_converts(spark, convert, expected, input_type=TEXT):
    input_df = create_literal_table(
        spark, build_schema(given=input_type), [{"given": value} for value in expected]
    )
    assert_rows(
        input_df.withColumn("converted", convert(col("given"))), expected.items()
    )


def test_to_number_accepts_decimal_comma_and_rejects_java_literals(spark):
    valid = {
        "12,5": 12.5,
        ",5": 0.5,
        "5.": 5,
        "\t+1e3\n": 1000,
        "1_0": 10,
        "1e999": INF,
    }
    non_finite = {"-NaN": NAN, "+INF": INF, "-Infinity": -INF}
    invalid = dict.fromkeys(
        ["", " ", None, "1.234,5", "1d", "0x1p3", "1__0", "1_", ".", "٣"]
    )
    assert_converts(spark, to_number, valid | non_finite | invalid)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.sets(st.text("01.,_e+- nafi", max_size=6), min_size=150, max_size=200))
def test_to_number_matches_python_reference(spark, texts):
    assert_converts(spark, to_number, {text: parsing.number(text) for text in texts})


def test_to_number_parses_long_input_without_regex_stack_overflow(spark):
    assert_converts(spark, to_number, {"0_" * 200_000 + "7": 7})


def test_to_timestamp_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-01 07:30 ": datetime(2024, 3, 1, 7, 30),
        "2024-03-01T07:30:09.25": datetime(2024, 3, 1, 7, 30, 9, 250_000),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        "2024",
        "01/03/2024",
        "2023-02-29",
        "2024-03-01 24:00",
        "2024-03-01 07:30:60",
    ]
    invalid += [
        "2024-03-01T07:30:00-03:00",
        "2024-3-1",
        "2024-03-01 07:30:00.1234567",
        None,
    ]
    assert_converts(spark, to_timestamp, valid | dict.fromkeys(invalid))


def test_plain_decimal_formats_small_numbers_without_exponent(spark):
    expected = {
        -24.0: "-24.0",
        0.001: "0.001",
        1e-4: "0.0001",
        -1.05e-7: "-0.000000105",
    }
    assert_converts(spark, plain_decimal, expected, DOUBLE)


def test_operational_day_runs_from_noon_to_11am(spark):
    expected = {
        at(1, 11): day(1),
        at(1, 11.001): None,
        at(1, 12): day(2),
        at(2): day(2),
        None: None,
    }
    assert_converts(spark, lambda _: operational_day("given"), expected, TIMESTAMP)
