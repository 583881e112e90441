"""Parse and serialize the per-series JSON state files used by single-machine collectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    forall,
    format_string,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
)

from gaugeflow.functions.markup import (
    variant_to_integer,
    variant_to_array,
    parse_json_object,
    json_string,
)
from gaugeflow.functions.text import (
    first_failed_check,
    parse_leading_date,
    to_timestamp,
)
from gaugeflow.operators.rejects import filter_accepted
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.schemas import (
    CHECKED_RANGES_SCHEMA,
    SERIES_KEY_COLUMNS,
    SERIES_STATE_SCHEMA,
)
from gaugeflow.vocabulary import HAS_DATA, UNKNOWN

# Top-level fields of a JSON state document.
STATE_JSON_FIELDS = (
    "code",
    "variable",
    "status",
    "known_data_start",
    "known_data_end",
    "checked_ranges",
    "last_checked",
    "consecutive_errors",
)


def parse_state_files(files: DataFrame) -> DataFrame:
    """Parse each file into a typed row with a ``ranges`` array, and a ``reject_reason`` if corrupt.

    Fields of the wrong type fall back to their defaults, and malformed ranges are dropped.
    """
    schema_ddl = ", ".join(f"{name} variant" for name in STATE_JSON_FIELDS)
    document = col("document")
    raw_ranges = transform(
        variant_to_array(document["checked_ranges"]),
        lambda item: transform(variant_to_array(item), json_string),
    )
    well_formed_ranges = F.filter(
        raw_ranges, lambda fields: (size(fields) == 3) & forall(fields, isnotnull)
    )
    ranges = transform(
        well_formed_ranges,
        lambda fields: struct(
            parse_leading_date(fields[0]).alias("start_date"),
            parse_leading_date(fields[1]).alias("end_date"),
            fields[2].alias("kind"),
        ),
    )
    code = json_string(document["code"])
    variable = json_string(document["variable"])
    error_count = coalesce(variant_to_integer(document["consecutive_errors"]), lit(0))
    return files.withColumn(
        "document", parse_json_object(col("body"), schema_ddl)
    ).select(
        *files.columns,
        code.alias("station_code"),
        variable.alias("variable"),
        coalesce(json_string(document["status"]), lit(UNKNOWN)).alias("status"),
        error_count.alias("consecutive_errors"),
        parse_leading_date(json_string(document["known_data_start"])).alias(
            "known_data_start"
        ),
        parse_leading_date(json_string(document["known_data_end"])).alias(
            "known_data_end"
        ),
        to_timestamp(json_string(document["last_checked"])).alias("last_checked"),
        coalesce(ranges, array()).alias("ranges"),
        first_failed_check(
            not_an_object=document.isNotNull(),
            no_series=code.isNotNull() & variable.isNotNull(),
        ).alias("reject_reason"),
    )


def explode_state_ranges(parsed: DataFrame) -> DataFrame:
    """Return one row per valid file and range; ``range_pos`` is 1-based, or 0 if a file has none."""
    return (
        filter_accepted(parsed)
        .select("*", posexplode_outer("ranges").alias("index", "range"))
        .withColumn("range_pos", coalesce(col("index") + 1, lit(0)))
        .select("file_path", "range_pos", *SERIES_STATE_SCHEMA.names, "range.*")
    )


def extract_saved_state(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each series' state and valid checked ranges, using its last valid file by path."""
    deduplicated = top_n_per_group(
        filter_accepted(parsed), SERIES_KEY_COLUMNS, desc("file_path")
    )
    ranges = deduplicated.select(*SERIES_KEY_COLUMNS, inline("ranges"))
    return (
        deduplicated.select(*SERIES_STATE_SCHEMA.names),
        ranges.filter(col("start_date") <= col("end_date")).select(
            *CHECKED_RANGES_SCHEMA.names
        ),
    )


def render_state_files(state: DataFrame, merged_ranges: DataFrame) -> DataFrame:
    """Serialize each series' state to a ``file_path`` and JSON ``body``.

    Merged ranges of the same kind are never overlapping or adjacent, so the number of calendar
    days bounds the size of each collected list.
    """
    range_entry = struct(
        "start_date",
        (col("kind") != HAS_DATA).alias("comes_second"),
        array(
            col("start_date").cast("string"), col("end_date").cast("string"), "kind"
        ).alias("texts"),
    )
    ranges_by_series = merged_ranges.groupBy(*SERIES_KEY_COLUMNS).agg(
        sort_array(collect_list(range_entry)).alias("entries")
    )
    documents = state.join(ranges_by_series, SERIES_KEY_COLUMNS, "left").withColumns(
        {
            "code": col("station_code"),
            "checked_ranges": coalesce("entries.texts", array()),
            "last_checked": translate(col("last_checked").cast("string"), " ", "T"),
        }
    )
    return documents.select(
        format_string("meta/%s/%s.json", "variable", "station_code").alias("file_path"),
        to_json(struct(*STATE_JSON_FIELDS), {"ignoreNullFields": "false"}).alias(
            "body"
        ),
    )
