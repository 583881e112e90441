"""Handle rejected rows. Validation never drops rows: it sets ``reject_reason`` for callers to filter on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeflow.errors import ValidationError


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter(col("reject_reason").isNull()).drop("reject_reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reject_reason``."""
    return df.filter(col("reject_reason").isNotNull())


def fail_on_rejects(df: DataFrame) -> None:
    """Raise a ``ValidationError`` with an example row if any row was rejected."""
    example = rejected(df).first()
    if example:
        raise ValidationError(
            f"{example['reject_reason']}: {example.asDict(recursive=True)}"
        )
