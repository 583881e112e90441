"""Eigendecomposition of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix is +1 on eigenvectors whose eigenvalues are above the shift
and -1 on those below. This gives the projectors onto two invariant subspaces, which are then split
recursively. See Nakatsukasa and Higham, *Stable and efficient spectral divide and conquer
algorithms for the symmetric eigenvalue decomposition and the SVD* (2013).
"""

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
# Up to this weight, an iteration is well conditioned enough to use a linear solve instead of QR.
_MAX_CHOLESKY_WEIGHT = 100
_MAX_SHIFTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal polar factor of a square, numerically nonsingular matrix.

    Uses six steps of the QR-based dynamically weighted Halley iteration (QDWH).
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    identity = np.eye(size)
    for a, b, c in _halley_weights():
        if c > _MAX_CHOLESKY_WEIGHT:
            q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, identity]))
            correction = q[:size] @ q[size:].T / math.sqrt(c)
        else:
            correction = np.linalg.solve(identity + c * factor.T @ factor, factor.T).T
        factor = b / c * factor + (a - b / c) * correction
    return factor


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors.

    Eigenvalues are in descending order. Eigenvectors are columns, each signed so that its
    largest-magnitude entry is positive. Subspaces with no requested eigenvalue are not split
    further.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    tolerance = 16 * _EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    values, vectors = [], []
    # Stack of (basis, matrix in that basis) pairs, with the largest eigenvalues on top.
    subspaces = [(np.eye(size), matrix)]
    while subspaces and len(values) < count:
        basis, block = subspaces.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            values.extend(diagonal)
            vectors.extend(basis.T)
            continue
        for sub_basis in _split_spectrum(block, tolerance, rng):
            sub_block = sub_basis.T @ block @ sub_basis
            subspaces.append((basis @ sub_basis, (sub_block + sub_block.T) / 2))
    order = np.argsort(np.negative(values), kind="stable")[:count]
    signed_vectors = [vectors[i] * np.sign(max(vectors[i], key=abs)) for i in order]
    return (
        scale * np.array(values)[order],
        np.reshape(signed_vectors, (len(order), size)).T,
    )


def _halley_weights() -> Iterator[tuple[float, float, float]]:
    """Yield the QDWH weights that converge singular values from epsilon to 1 fastest."""
    lower_bound = _EPSILON
    while 1 - lower_bound > 4 * _EPSILON:
        gamma = (4 * (1 - lower_bound**2) / lower_bound**4) ** (1 / 3)
        root = math.sqrt(1 + gamma)
        a = (
            root
            + math.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        yield a, b, c
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift.

    The median of the diagonal usually bisects the spectrum. A shift equal to an eigenvalue leaves
    the subspaces coupled, and one outside the spectrum gives no split. In those cases, random
    shifts near the mean are tried and the split with the least coupling is returned.
    """
    size = len(block)
    identity = np.eye(size)
    centered = block - np.trace(block) / size * identity
    spread = np.linalg.norm(centered) / size
    shifts = [np.median(np.diag(centered)), *(spread * rng.uniform(-1, 1, _MAX_SHIFTS))]
    min_coupling, best_split = math.inf, None
    for shift in shifts:
        sign = polar_factor(centered - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        initial_basis, _ = np.linalg.qr(projector @ rng.standard_normal((size, rank)))
        basis, _ = np.linalg.qr(projector @ initial_basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        if (coupling := np.linalg.norm(lower.T @ centered @ upper)) < min_coupling:
            min_coupling = coupling
            best_split = (lower, upper)
        if min_coupling <= tolerance:
            break
    if best_split is None:
        raise np.linalg.LinAlgError("No shift splits the spectrum")
    return best_split
