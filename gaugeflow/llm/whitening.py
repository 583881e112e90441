"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

Fitting scans all vectors twice and shuffles one matrix per task. The driver only decomposes the
aggregated matrix, whose size depends solely on the embedding dimension.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrow_udf,
    avg,
    col,
    desc,
    posexplode,
    size,
    try_sum,
    when,
)

from gaugeflow.errors import ValidationError
from gaugeflow.llm import ragged
from gaugeflow.llm.spectral import leading_eigenpairs
from gaugeflow.llm.totals import total

# An axis with less than this fraction of the largest variance is dominated by rounding error.
NEGLIGIBLE_VARIANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The first and second moments of ``count`` vectors of equal length.

    Attributes:
        sums: The sum of each dimension: exact for integers, or None on 64-bit overflow.
        centre: The mean, rounded to double precision.
        residue: The rounding error of ``centre``. It matters when the mean far exceeds the spread.
        covariance: The population covariance matrix (divided by ``count``).
    """

    count: int
    sums: list
    centre: np.ndarray
    residue: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the top principal ``axes`` as columns, by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, as defined by `fit_whitening`."""
    vector = col("vector")
    finite_df = df.select(col(column).alias("vector")).filter(_is_sound(vector))
    length_counts = finite_df.groupBy(size(vector).alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    valid_df = finite_df.filter(size(vector) == length)
    exploded_df = valid_df.select(posexplode(vector).alias("place", "entry"))
    dim_stats = sorted(
        exploded_df.groupBy("place").agg(try_sum("entry"), avg("entry")).collect()
    )
    centre = np.array([mean for *_, mean in dim_stats], float)
    return Moments(
        count,
        [row[1] for row in dim_stats],
        centre,
        *_compute_offset_and_covariance(valid_df, centre),
    )


def fit_whitening(
    df: DataFrame, components: int = 32, column: str = "embedding"
) -> Whitening:
    """Fit up to ``components`` principal axes to all vectors in a numeric array column.

    A vector is invalid, and ignored, if it is null or empty, contains a null, NaN or infinity, or
    does not have the most common length (the shorter on a tie). Rows are not deduplicated.
    Zero-variance axes cannot be whitened and are dropped, so an empty input or identical vectors
    yield no axes. Axes with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValidationError(f"Cannot whiten to {components} components")
    moments = compute_moments(df, column)
    if not np.isfinite(moments.covariance).all():
        raise ValidationError(
            "The vectors are too large for their covariance to be a double"
        )
    variances, axes = leading_eigenpairs(moments.covariance, components)
    has_variance = variances > NEGLIGIBLE_VARIANCE * variances.max(initial=0)
    return Whitening(moments, variances[has_variance], axes[:, has_variance])


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector projected onto the model's axes and scaled to unit variance.

    The result is null for vectors that are invalid or do not match the model's dimension, and
    replaces any existing ``whitened`` column. Rows are transformed independently with no shuffle.
    An empty input returns an empty DataFrame.
    """
    moments = model.moments
    scaled_axes = model.axes / np.sqrt(model.variances)
    transform = moments.centre, moments.residue, scaled_axes
    broadcast_transform = df.sparkSession.sparkContext.broadcast(transform)

    def project(vectors: pa.Array) -> pa.Array:
        centre, residual, axes = broadcast_transform.value
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = vectors.flatten().to_numpy().reshape(valid_mask.sum(), len(centre))
        coordinates = (matrix - centre - residual) @ axes
        offsets = ragged.counts_to_offsets(valid_mask * axes.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    vector = col(column)
    valid_vector = when(
        _is_sound(vector) & (size(vector) == len(moments.centre)), vector
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it to filter on its result.
    project_udf = arrow_udf(project, "array<double>").asNondeterministic()
    return df.withColumn("whitened", project_udf(valid_vector))


def identity_error(whitened_df: DataFrame, components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    Null vectors are ignored. Returns 0 if there are no components.
    """
    _, covariance = _compute_offset_and_covariance(
        whitened_df.select("whitened").dropna(), np.zeros(components)
    )
    return float(np.abs(covariance - np.eye(components)).max(initial=0))


def _is_sound(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite, non-null values.

    Spark orders NaN above infinity, and ``array_contains`` returns null when it finds no match in
    an array that contains a null.
    """
    values = vector.cast("array<double>")
    return ~array_contains(values, float("-inf")) & (array_max(values) < float("inf"))


def _compute_offset_and_covariance(
    vectors_df: DataFrame, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' mean offset from the approximate mean ``centre``, and their covariance."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = batch[0].flatten().to_numpy().reshape(len(batch), len(centre))
        augmented = np.hstack([np.ones((len(batch), 1)), matrix - centre])
        return augmented.T @ augmented

    sums = total(vectors_df, compute_gram_matrix, (len(centre) + 1,) * 2)
    means = sums / (sums[0, 0] or 1)
    return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
