"""Encode vectors as binary codes by iterative quantisation, with keys for multi-index hashing.

See Gong and Lazebnik, *Iterative quantization* (2011), and Norouzi, Punjani and Fleet, *Fast search
in Hamming space with multi-index hashing* (2012).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeflow.errors import ValidationError
from gaugeflow.llm import ragged

ROTATION_BITS = 128
# Length of the code prefix (the sketch) that is stored with each of a vector's index entries.
SKETCH_BITS = 256
MAX_TABLES = 512
_ROTATION_ITERATIONS = 30
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to binary codes.

    Similar vectors share a hash key, and their sketches are within Hamming distance ``radius``.
    Without a ``projection``, all vectors get the same code.
    """

    centre: np.ndarray | None = None
    projection: np.ndarray | None = None
    key_bits: int = 1
    tables: int = 1
    radius: int = 0

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each vector."""
        if self.projection is None:
            return np.zeros((len(unit_vectors), SKETCH_BITS), bool)
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return one hash key per table. Sketches give keys only for the tables they cover."""
        num_tables = min(self.tables, bits.shape[1] // self.key_bits)
        subcodes = bits[:, : num_tables * self.key_bits].reshape(
            len(bits), num_tables, self.key_bits
        )
        return (subcodes @ (1 << np.arange(self.key_bits))).astype(np.int32)


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise finite, non-zero vectors of equal dimension in double precision."""
    matrix = ragged.to_matrix(vectors).astype(float)
    # Dividing by a power of two is exact, and keeps the squares from overflowing or underflowing.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return _normalise_rows(np.ldexp(matrix, -exponents))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred points with hypercube vertices to balance bit variance."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ROTATION_ITERATIONS):
        vertices = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vh = np.linalg.svd(points.T @ vertices)
        rotation = u @ vh
    return rotation


def fit_quantiser(
    unit_vectors: np.ndarray,
    key_bits: int,
    min_cosine: float,
    recall: float,
    max_tables: int = MAX_TABLES,
) -> Quantiser:
    """Fit a quantiser with enough hash tables to reach ``recall`` on worst-case pairs.

    Calibration pairs are made by perturbing sample vectors until their cosine similarity to the
    original is exactly ``min_cosine``. The allowed miss rate is split evenly between the hash
    tables and the Hamming radius.
    """
    rng = np.random.default_rng(0)
    anchors = unit_vectors[rng.integers(len(unit_vectors), size=_CALIBRATION_PAIRS)]
    perturbed = _perturb_to_cosine(anchors, unit_vectors, min_cosine, rng)
    # Shrink the mean towards zero so a tiny sample's centre does not fall between near-duplicates.
    centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + unit_vectors.shape[1])
    centred = unit_vectors - centre
    principal_axes = np.linalg.svd(centred, full_matrices=False).Vh[:ROTATION_BITS].T
    points = (
        np.concatenate([centred, perturbed[: 4 * ROTATION_BITS] - centre])
        @ principal_axes
    )

    def find_bit_flips(directions: np.ndarray) -> np.ndarray:
        return ((anchors - centre) @ directions > 0) != (
            (perturbed - centre) @ directions > 0
        )

    max_miss_rate = (1 - recall) / 2
    projection = np.empty((unit_vectors.shape[1], 0))
    missed = np.ones(_CALIBRATION_PAIRS, bool)
    for num_tables in range(1, max_tables + 1):
        num_bits = max(num_tables * key_bits, SKETCH_BITS)
        while projection.shape[1] < num_bits:
            projection = np.hstack(
                [projection, principal_axes @ learn_rotation(points, rng)]
            )
        missed &= find_bit_flips(
            projection[:, (num_tables - 1) * key_bits : num_tables * key_bits]
        ).any(axis=1)
        if missed.mean() <= max_miss_rate:
            distances = find_bit_flips(projection[:, :SKETCH_BITS]).sum(axis=1)
            radius = int(np.quantile(distances, 1 - max_miss_rate, method="higher"))
            return Quantiser(
                centre, projection[:, :num_bits], key_bits, num_tables, radius
            )
    raise ValidationError(
        f"{max_tables} tables retrieve only {1 - missed.mean():.1%} of the pairs at a cosine of"
        f" {min_cosine}; allow more tables, or ask for less"
    )


def _perturb_to_cosine(
    anchors: np.ndarray,
    unit_vectors: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Rotate each anchor along a direction of sample variance, where bits flip most easily."""
    first, second = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, len(anchors)))
    ]
    tangents = (
        first - second + 0.2 * _normalise_rows(rng.standard_normal(anchors.shape))
    )
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    return cosine * anchors + np.sqrt(1 - cosine**2) * _normalise_rows(tangents)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
