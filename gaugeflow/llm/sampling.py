"""Deterministic fold assignment and bounded sampling for model training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, map_from_arrays, pmod, xxhash64

from gaugeflow.errors import ValidationError

_RESOLUTION = 1 << 52


def held_out(id_col: str = "doc_id", *, fold: int = 2, folds: int = 4) -> Column:
    """Return whether a document is in the held-out evaluation fold. False for a null id."""
    return (crc32(col(id_col).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic uniform value in the open interval (0, 1)."""
    return (pmod(xxhash64(*columns), lit(_RESOLUTION)) + 0.5) / _RESOLUTION


def collect_balanced_sample(
    df: DataFrame, max_rows: int, featurize: Callable[[DataFrame], DataFrame]
) -> pa.RecordBatch | None:
    """Collect at most ``max_rows`` examples, roughly balanced by ``label``, or None if empty.

    ``df`` must have a non-null ``label`` and a `uniform` ``draw``. Rows are downsampled where they
    are read, and ``featurize`` then reduces the remaining ones to ``features`` of bounded size.
    Each example's ``rate`` is the sampling probability for rows with its label.
    """
    label_counts = df.groupBy("label").count().limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValidationError(
            f"A sample of {max_rows} rows is too small to hold every class"
        )
    if not label_counts:
        return None
    fractions = {
        label: max_rows / len(label_counts) / count for label, count in label_counts
    }
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("label")
    ]
    examples = featurize(df.filter(col("draw") <= fraction)).select(
        "draw", "label", "features"
    )
    collected = examples.orderBy(*examples.columns).limit(max_rows).toArrow()
    sample = next(filter(len, collected.combine_chunks().to_batches()), None)
    if sample is None:
        return None
    max_draw = sample["draw"][-1].as_py() if len(sample) == max_rows else 1.0
    rates = np.minimum(
        [fractions[label] for label in sample["label"].to_pylist()], max_draw
    )
    return sample.append_column("rate", pa.array(rates))
