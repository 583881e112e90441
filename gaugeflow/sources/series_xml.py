"""Parse the service's XML replies into readings and fetch results.

``parse_replies`` parses each payload once. Its output feeds ``select_pool_readings`` for the pool,
``build_fetch_log`` for the fetch log and ``select_failed_replies`` for the quarantine.
"""

from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    datediff,
    exists,
    explode_outer,
    flatten,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    make_dt_interval,
    octet_length,
    regexp_extract_all,
    regexp_like,
    reverse,
    sort_array,
    struct,
    transform,
    udf,
    when,
    zeroifnull,
)

from gaugeflow.functions.markup import (
    FIELD_TEXT_PATTERN,
    has_xml_field,
    extract_xml_field,
    extract_xml_records,
)
from gaugeflow.functions.text import (
    first_failed_check,
    to_number,
    to_timestamp,
    map_lookup,
)
from gaugeflow.functions.times import truncate_to_date, in_row_date_range
from gaugeflow.operators.rejects import rejected
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    POOL_SCHEMA,
    SERIES_KEY_COLUMNS,
    SERIES_REPLIES_SCHEMA,
)
from gaugeflow.session import register_pickle_by_value
from gaugeflow.vocabulary import (
    DAILY_METHOD,
    DAILY_TAGS,
    EMPTY,
    ERROR,
    HAS_DATA,
    TELEMETRY_METHOD,
    TELEMETRY_TAGS,
    TIME_TAG,
)

register_pickle_by_value(__name__)

# Spark sends rows to Python in batches of 100, so a batch holds about 100 times this much XML.
XML_BYTES_PER_ROW = 64 << 10

_REPLY_COLUMNS = [*SERIES_REPLIES_SCHEMA.names, "reject_reason"]
_MAX_DATE = "9999-12-31"


def parse_replies(replies: DataFrame, *, per_reply: bool = False) -> DataFrame:
    """Return one row per reply and ``datetime``, keeping the last valid ``value``.

    A reply without readings yields one placeholder row with a null ``datetime``. For a failed
    reply, that row carries the ``reject_reason``; only such rows retain the ``payload``. Duplicate
    replies count once. Readings are deduplicated map-side, so one row per reply is shuffled.
    ``per_reply`` returns those rows instead, each with a ``readings`` array; see `explode_readings`.
    """
    candidates = _extract_daily_candidates(replies).unionByName(
        _extract_telemetry_candidates(replies)
    )

    def add_position(reading: Column, position: Column) -> Column:
        return struct(reading["datetime"], position.alias("position"), reading["value"])

    def is_valid(reading: Column) -> Column:
        return reading["datetime"].isNotNull() & reading["value"].isNotNull()

    def is_last_for_timestamp(reading: Column, index: Column) -> Column:
        return ~reading["datetime"].eqNullSafe(get("in_order", index + 1)["datetime"])

    sorted_readings = sort_array(
        transform(F.filter("candidates", is_valid), add_position)
    )
    deduplicated = (
        candidates.select(*_REPLY_COLUMNS, sorted_readings.alias("in_order"))
        .select(
            *_REPLY_COLUMNS,
            F.filter("in_order", is_last_for_timestamp).alias("readings"),
        )
        .groupBy(*_REPLY_COLUMNS)
        .agg(F.max("readings").alias("readings"))
    )
    return deduplicated if per_reply else explode_readings(deduplicated)


def explode_readings(parsed_replies: DataFrame) -> DataFrame:
    """Explode the ``per_reply`` output of `parse_replies` into its default per-reading rows."""
    return parsed_replies.select(*_REPLY_COLUMNS, inline_outer("readings")).drop(
        "position"
    )


def normalize_row_responses(responses: DataFrame) -> DataFrame:
    """Convert ``datetime`` and ``value`` response rows to the output schema of `parse_replies`."""
    transport_ok = col("error").isNull()
    return responses.withColumns(
        {
            "payload": lit(None).cast("string"),
            "reject_reason": first_failed_check(transport_error=transport_ok),
            "datetime": when(transport_ok & col("value").isNotNull(), col("datetime")),
        }
    ).select(*_REPLY_COLUMNS, "datetime", "value")


def select_all_readings(parsed: DataFrame) -> DataFrame:
    """Return all parsed readings, including those outside the requested date range."""
    return parsed.filter(col("datetime").isNotNull()).select(
        "seq", "datetime", *SERIES_KEY_COLUMNS, "value"
    )


def select_pool_readings(parsed: DataFrame) -> DataFrame:
    """Return the parsed readings to write to the observation pool."""
    return parsed.filter(_should_keep_reading()).select(*POOL_SCHEMA.names)


def build_fetch_log(parsed: DataFrame) -> DataFrame:
    """Build one fetch log row per parsed reply, with its count of retained ``readings``."""
    results = parsed.groupBy(
        "seq", *SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS, "fetched_at"
    ).agg(*fetch_outcome_aggregates())
    return results.withColumn("checked_at", col("fetched_at")).drop("fetched_at")


def fetch_outcome_aggregates(readings: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for a fetch's ``result``, ``readings`` and data date range.

    The ``readings`` argument is the number of readings each parsed row represents. Rows with a
    null ``method`` have no matching reply.
    """
    retained_date = when(_should_keep_reading(), truncate_to_date())
    reading_count = F.sum(when(_should_keep_reading(), readings).otherwise(0))
    has_valid_reply = bool_or(col("method").isNotNull() & col("reject_reason").isNull())
    return [
        when(~has_valid_reply, ERROR)
        .when(reading_count > 0, HAS_DATA)
        .otherwise(EMPTY)
        .alias("result"),
        reading_count.alias("readings"),
        F.min(retained_date).alias("data_start"),
        F.max(retained_date).alias("data_end"),
    ]


def select_failed_replies(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected raw reply, with its ``reject_reason``."""
    return rejected(parsed).select(*_REPLY_COLUMNS)


def count_tag_texts(replies: DataFrame, tag_pattern: str) -> DataFrame:
    """Count each ``raw_text`` in attribute-free elements whose name matches ``tag_pattern``."""
    texts = regexp_extract_all("payload", lit(rf"<({tag_pattern})>([^<]*+)</\1>"), 2)
    return (
        replies.select("seq", texts.alias("texts"))
        .distinct()
        .select(explode_outer("texts").alias("raw_text"))
        .filter(col("raw_text").isNotNull())
        .groupBy("raw_text")
        .agg(count("*").alias("occurrences"))
    )


def _should_keep_reading() -> Column:
    """Match readings to retain. Daily replies span whole months, so keep only requested dates."""
    is_daily = col("method") == DAILY_METHOD
    return col("datetime").isNotNull() & (~is_daily | in_row_date_range())


def _select_method_replies(
    replies: DataFrame, method: str, tags_by_variable: dict[str, str]
) -> DataFrame:
    """Filter replies by method, adding the value ``tag`` and ``xml`` (null on transport error)."""
    transport_ok = col("error").isNull()
    reason = first_failed_check(
        transport_error=transport_ok, no_payload=col("payload").isNotNull()
    )
    return replies.filter(col("method") == method).select(
        *SERIES_REPLIES_SCHEMA.names,
        reason.alias("reject_reason"),
        when(transport_ok, col("payload")).alias("xml"),
        map_lookup(tags_by_variable, "variable").alias("tag"),
    )


def _set_reject_reason(
    replies: DataFrame, is_invalid: Column, reason: str
) -> DataFrame:
    """Set ``reject_reason`` on invalid replies that lack one, and null out valid replies' payloads."""
    first_reason = coalesce("reject_reason", when(is_invalid, reason))
    validated = replies.withColumn("reject_reason", first_reason)
    return validated.withColumn(
        "payload", when(isnotnull("reject_reason"), col("payload"))
    )


def _prefixed_field_pattern(suffix: str) -> Column:
    """Build a regex for fields named by the row's tag plus ``suffix``; groups: name, suffix, text."""
    return concat(lit("<("), "tag", lit(rf"({suffix}))>({FIELD_TEXT_PATTERN})</\1>"))


def _extract_month_records(replies: DataFrame) -> DataFrame:
    """Extract the monthly ``records`` from daily replies.

    A reply with an undated record or an unexpected value tag yields no records. It is rejected
    unless its first record is undated, which is how the service signals an empty result.
    """
    first_record = get("records", 0)
    has_undated_record = exists(
        "records", lambda record: ~has_xml_field(record, TIME_TAG)
    )
    has_unexpected_tag = regexp_like(
        first_record, _prefixed_field_pattern(r"(?![0-9]+>)[^\s<>/]*+(?<!Status)")
    )
    daily_replies = (
        _select_method_replies(replies, DAILY_METHOD, DAILY_TAGS)
        .withColumn("records", extract_xml_records("xml", "SerieHistorica"))
        .withColumn("refused", has_undated_record | has_unexpected_tag)
    )
    validated = _set_reject_reason(
        daily_replies,
        col("refused") & has_xml_field(first_record, TIME_TAG),
        "bad_record",
    )
    valid_records = when(~col("refused"), col("records"))
    return validated.select(*_REPLY_COLUMNS, "tag", valid_records.alias("records"))


def _reading_struct(datetime: Column, text: Column) -> Column:
    return struct(datetime.alias("datetime"), to_number(text).alias("value"))


def _extract_daily_candidates(replies: DataFrame) -> DataFrame:
    day_pattern = _prefixed_field_pattern("[0-9]++")

    def extract_month_fields(record: Column) -> Column:
        # Reverse the fields so that array_position finds the last occurrence of a duplicate tag.
        return struct(
            to_timestamp(extract_xml_field(record, TIME_TAG)).alias("start"),
            reverse(regexp_extract_all(record, day_pattern, 2)).alias("days"),
            reverse(regexp_extract_all(record, day_pattern, 3)).alias("texts"),
        )

    def build_month_readings(month: Column) -> Column:
        def build_day_reading(day: Column, reverse_index: Column) -> Column:
            offset = day.try_cast("int") - 1
            is_last_occurrence = array_position(month["days"], day) == reverse_index + 1
            within_max_date = offset <= datediff(
                lit(_MAX_DATE), month["start"].cast("date")
            )
            datetime = when(
                is_last_occurrence & within_max_date,
                month["start"] + make_dt_interval(offset),
            )
            return _reading_struct(datetime, get(month["texts"], reverse_index))

        return reverse(transform(month["days"], build_day_reading))

    candidates = flatten(
        transform(transform("records", extract_month_fields), build_month_readings)
    )
    return _extract_month_records(replies).select(
        *_REPLY_COLUMNS, candidates.alias("candidates")
    )


def _extract_telemetry_candidates(replies: DataFrame) -> DataFrame:
    """Extract candidate readings from telemetry replies.

    Only record extraction runs in a Python UDF, because Spark cannot check that XML is well formed.
    The UDF takes plain rows padded by `_pad_large_responses`; an Arrow batch would hold thousands
    of documents at once.
    """
    extract_records_udf = udf(
        _record_texts, "array<struct<time string, value string>>", useArrow=False
    )
    # Mark the UDF nondeterministic so the filter that drops padding rows is not pushed below it.
    records = extract_records_udf.asNondeterministic()("xml", "tag")
    padded = _pad_large_responses(
        _select_method_replies(replies, TELEMETRY_METHOD, TELEMETRY_TAGS)
    )
    telemetry_replies = padded.withColumn("records", records).filter(
        col("method").isNotNull()
    )
    validated = _set_reject_reason(
        telemetry_replies, col("records").isNull(), "malformed_xml"
    )
    candidates = transform(
        "records",
        lambda record: _reading_struct(to_timestamp(record["time"]), record["value"]),
    )
    return validated.select(*_REPLY_COLUMNS, candidates.alias("candidates"))


def _pad_large_responses(responses: DataFrame) -> DataFrame:
    """Insert null padding rows after each large response to bound the UDF batch size in bytes."""
    padding_count = (zeroifnull(octet_length("xml")) / XML_BYTES_PER_ROW).cast("int")
    padding = array_repeat(lit(None), padding_count)
    return responses.select(inline(concat(array(struct(*responses.columns)), padding)))


def _record_texts(payload: str | None, tag: str) -> list[tuple] | None:
    """Return each record's raw (time, value) strings, or None if the XML is missing or malformed."""
    try:
        root = ElementTree.fromstring(payload or "")
    except ElementTree.ParseError:
        return None

    def find_last_text(record: ElementTree.Element, name: str) -> str | None:
        matches = record.findall(name)
        return matches[-1].text if matches else None

    return [
        (find_last_text(record, TIME_TAG), find_last_text(record, tag))
        for table in root.iter("DocumentElement")
        for record in table
    ]
