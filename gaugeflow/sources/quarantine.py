"""Quarantine rejected rows alongside a job's output for later inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gaugeflow.operators.rejects import rejected
from gaugeflow.sources.folders import MultipartTable, publish


def quarantine_rejected(
    validated_df: DataFrame, folder: str, table_name: str, part: int | None = None
) -> DataFrame:
    """Append the rejected rows to ``<folder>/quarantine/<table_name>`` and return them."""
    return _table(validated_df, folder, table_name).append(rejected(validated_df), part)


def quarantine_new_rejected(
    validated_df: DataFrame, folder: str, table_name: str, key: str
) -> None:
    """Append any rejected rows whose ``key`` is not already in the quarantine table."""
    table = _table(validated_df, folder, table_name)
    new_rejected_df = rejected(validated_df).join(table.read(), key, "left_anti")
    if not table.live_parts() or not new_rejected_df.isEmpty():
        table.append(new_rejected_df)


def write_by_verdict(validated_df: DataFrame, path: str) -> DataFrame:
    """Write all rows in one pass to the ``verdict=accepted`` or ``verdict=quarantined`` partition."""
    verdict = when(col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    labeled_df = validated_df.withColumn("verdict", verdict)
    return publish(labeled_df, path, partition_by=["verdict"]).drop("verdict")


def _table(validated_df: DataFrame, folder: str, table_name: str) -> MultipartTable:
    return MultipartTable(
        validated_df.sparkSession,
        f"{folder}/quarantine/{table_name}",
        validated_df.schema,
    )
