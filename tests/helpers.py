"""Helpers for building small test tables and comparing results."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeflow import schemas
from gaugeflow.sources.tables import TABLE_SCHEMAS, create_literal_table
from gaugeflow.vocabulary import DAILY_METHOD

NOW = datetime(2024, 2, 20, 12)
TODAY = NOW.date()
NAN = float("nan")
INF = float("inf")


def day(day_of_year):
    """Return the date for a day of the year 2024: ``day(1)`` is 1 January."""
    return date(2023, 12, 31) + timedelta(day_of_year)


def at(day_of_year, hours=0.0):
    """Return the timestamp ``hours`` after the start of ``day(day_of_year)``."""
    return datetime(2023, 12, 31) + timedelta(day_of_year, hours=hours)


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def with_row_counter(df):
    """Return the DataFrame and an accumulator that counts its rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_partitionings(df):
    """Return the partitioning of each shuffle in the query plan, last shuffle first."""
    return re.findall(r"\bExchange (.*)", get_query_plan(df))


def station(
    code, latitude=-15.0, longitude=-47.0, station_type="pluviometrica", **more
):
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "station_code": code,
        "name": code,
        "station_type": station_type,
        **coordinates,
        **more,
    }


def make_reading(ts, value, seq=1, code="A", variable="chuva", fetched_at=NOW):
    return dict(
        zip(schemas.POOL_SCHEMA.names, (seq, code, variable, ts, value, fetched_at))
    )


def fetch(
    seq, result, start=1, end=1, code="A", variable="chuva", checked_at=NOW, **more
):
    data_range = (day(start), day(end)) if result == "has_data" else (None, None)
    values = (
        seq,
        code,
        variable,
        day(start),
        day(end),
        result,
        *data_range,
        checked_at,
    )
    return dict(zip(schemas.FETCH_LOG_SCHEMA.names, values)) | more


def make_reply(seq, payload, method=DAILY_METHOD, code="A", variable="chuva", **more):
    values = (seq, code, variable, method, day(1), day(366), NOW, payload, None)
    return dict(zip(schemas.SERIES_REPLIES_SCHEMA.names, values)) | more


def make_stations_df(spark, rows):
    return create_literal_table(spark, schemas.STATIONS_SCHEMA, rows)


def make_pool_df(spark, rows):
    return create_literal_table(spark, schemas.POOL_SCHEMA, rows)


def make_fetch_log_df(spark, rows):
    return create_literal_table(spark, schemas.FETCH_LOG_SCHEMA, rows)


def make_replies_df(spark, rows):
    return create_literal_table(spark, schemas.SERIES_REPLIES_SCHEMA, rows)


def write_table(folder, name, rows):
    """Write one input table, and return its folder for a job to read."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
    pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def corrupt_row_groups(path, should_corrupt=lambda row_group: True, column="value"):
    """Deliberately corrupt one column in matching row groups so any scan that reads them fails.

    Return the number of corrupted row groups and the number left intact.
    """
    parquet = pq.ParquetFile(path)
    content = bytearray(path.read_bytes())
    target_indices = [
        i
        for i in range(parquet.num_row_groups)
        if should_corrupt(parquet.read_row_group(i))
    ]
    for index in target_indices:
        chunk = parquet.metadata.row_group(index).column(
            parquet.schema.names.index(column)
        )
        start = chunk.dictionary_page_offset or chunk.data_page_offset
        content[start : start + chunk.total_compressed_size] = (
            b"\xff" * chunk.total_compressed_size
        )
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    return len(target_indices), parquet.num_row_groups - len(target_indices)


def make_xml_tags(**fields):
    return "".join(f"<{name}>{text}</{name}>" for name, text in fields.items())


def make_xml_record(element, content):
    return (
        f'<{element} diffgr:id="{element}1" msdata:rowOrder="0">{content}</{element}>'
    )


def make_month_record(content="", **fields):
    return make_xml_record("SerieHistorica", make_xml_tags(**fields) + content)


def make_station_record(content="", **fields):
    return make_xml_record("Table", make_xml_tags(**fields) + content)


def make_telemetry_payload(*records):
    rows = "".join(f"<row>{content}</row>" for content in records)
    return f"<root><DocumentElement>{rows}</DocumentElement></root>"


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    values = [column.to_pylist() for column in selected_df.toArrow().columns]
    return sorted(zip(*values), key=_row_sort_key)


def assert_rows(actual, expected):
    """Assert that rows match in any order. NaN equals NaN, and floats use a rounding tolerance."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_row_sort_key)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _row_sort_key(row):
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in row
    ]
