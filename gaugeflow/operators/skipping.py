"""Data-skipping filters that prune the pool scan before a join.

A join reads its entire input, but literal predicates are pushed down to the scan: ``variable``
prunes partitions, date and code ranges skip row groups and pages using min/max statistics, and code
IN lists also skip row groups using dictionaries and Bloom filters. These filters never drop a
matching row and are followed by the exact join, so their selectivity does not affect results.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, collect_set, expr

from gaugeflow.functions.times import truncate_to_date

# Above roughly this many codes, nearly every row group matches, so only the range is pushed down.
MAX_LISTED_CODES = 1500


def prune_pool(pool: DataFrame, series: DataFrame, *, dated: bool = False) -> DataFrame:
    """Filter the pool to rows that may match ``series`` and, if ``dated``, their date ranges.

    Spark cannot skip data on a TIMESTAMP_NTZ column, so a stored ``reading_date`` is preferred.
    """
    date_aggs = [F.min("start_date"), F.max("end_date")] if dated else []
    code = col("station_code")
    variables, num_codes, min_code, max_code, *date_bounds = series.agg(
        collect_set("variable"),
        approx_count_distinct(code),
        F.min(code),
        F.max(code),
        *date_aggs,
    ).first()
    # Filter on dates first to avoid decoding string columns for out-of-range rows.
    if dated:
        day = (
            col("reading_date")
            if "reading_date" in pool.columns
            else truncate_to_date()
        )
        pool = pool.filter(day.between(*date_bounds))
    pool = pool.filter(
        col("variable").isin(variables) & code.between(min_code, max_code)
    )
    if 0 < num_codes <= MAX_LISTED_CODES:
        pool = pool.filter(_has_code_in(series.agg(collect_set(code)).first()[0]))
    return pool


def _has_code_in(codes: Iterable[str]) -> Column:
    """Build a SQL IN predicate, as ``isin`` makes a JVM call per code. Hex literals avoid escaping."""
    literals = ", ".join(f"string(X'{code.encode().hex()}')" for code in sorted(codes))
    return expr(f"station_code IN ({literals})")
