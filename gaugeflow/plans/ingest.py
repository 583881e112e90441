"""Ingest externally fetched replies into an archive."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

from gaugeflow.operators.joins import hash_bucket
from gaugeflow.operators.readings import repartition_for_sort
from gaugeflow.sources.archive import DELIVERED, Archive
from gaugeflow.sources.folders import MultipartTable
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.sources.scratch import materialize, temporary_folder
from gaugeflow.sources.series_xml import (
    select_failed_replies,
    build_fetch_log,
    select_pool_readings,
    parse_replies,
    explode_readings,
)

POOLED = "pooled"
LOGGED = "logged"

# A scan decodes thousands of rows per batch, but never more than one row group. Small row groups,
# with a size check after every row, bound memory usage regardless of reply size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class IngestProgress(NamedTuple):
    """A completed write of a batch's readings (``POOLED``) or fetch log entries (``LOGGED``)."""

    batch: int
    stage: str


def ingest(archive: Archive, replies: DataFrame, batches: int = 1) -> int:
    """Ingest all replies not yet logged and return the number of non-empty batches."""
    return sum(
        step.stage == LOGGED for step in ingest_stepwise(archive, replies, batches)
    )


def ingest_stepwise(
    archive: Archive, replies: DataFrame, batches: int = 1
) -> Iterator[IngestProgress]:
    """Ingest unlogged replies, yielding progress after each write. Safe to stop at any point.

    The fetch log is written last and is the only checkpoint. If a run stops between the two writes,
    the next run appends the same readings with the same ``seq``, and duplicates count only once.
    Fetches logged by the archive's own collector are ignored, as their ``seq`` values are unrelated.
    """
    input_seqs, logged_seqs = (
        df.select("seq").distinct() for df in (replies, archive.log(DELIVERED))
    )
    batch_col = hash_bucket(["seq"], batches)
    observation = Observation()
    pending_seqs = input_seqs.join(logged_seqs, "seq", "left_anti")
    pending_seqs = materialize(
        pending_seqs.observe(observation, collect_set(batch_col).alias("batches"))
    )
    for batch in sorted(observation.get["batches"]):
        batch_seqs = pending_seqs.filter(batch_col == batch)
        parsed_replies = _parse_and_materialize(
            replies.join(batch_seqs, "seq", "left_semi")
        )
        quarantine_rejected(
            select_failed_replies(parsed_replies), archive.folder, "replies"
        )
        readings = explode_readings(parsed_replies)
        archive.add_readings(repartition_for_sort(select_pool_readings(readings)))
        yield IngestProgress(batch, POOLED)
        archive.add_fetches(build_fetch_log(readings))
        yield IngestProgress(batch, LOGGED)


def _parse_and_materialize(replies: DataFrame) -> DataFrame:
    """Parse replies into a temporary table with one row per reply."""
    spark = replies.sparkSession
    parsed = parse_replies(replies, per_reply=True)
    table = MultipartTable(
        spark, temporary_folder(spark), parsed.schema, options=_SMALL_ROW_GROUP_OPTIONS
    )
    return table.append(parsed)
