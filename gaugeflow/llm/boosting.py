"""Array-backed gradient-boosted trees for binary classification, with monotonic constraints."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.05


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, stored as one flat array per node attribute.

    A row goes from a node to its ``left`` child if its ``feature`` is at most the ``threshold``,
    and to node ``left + 1`` otherwise. A leaf points to itself and holds a ``value``.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    *,
    weights: np.ndarray | None = None,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit boosted trees on the logistic loss. With no training rows, every prediction is 0.5.

    ``constraints`` holds one monotonic constraint per feature: 1 for non-decreasing predictions,
    -1 for non-increasing and 0 for unconstrained. ``weights`` scale each row's loss (default 1).
    """
    weights = np.ones(len(labels)) if weights is None else weights
    base_margin = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    builder = _TreeBuilder(features, constraints, learning_rate)
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(trees):
        probs = sigmoid(margins)
        gradients = weights * (probs - labels)
        hessians = weights * probs * (1 - probs)
        roots.append(builder.grow(gradients, hessians, depth, margins))
    return Forest(
        base_margin, depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Grows trees on binned features and appends their nodes to one list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, learning_rate: float
    ) -> None:
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._cuts = [_compute_bin_edges(column) for column in features.T]
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, features.T)))
        self._directions = constraints[:, None]
        self._learning_rate = learning_rate

    def grow(
        self,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        margins: np.ndarray,
    ) -> int:
        """Grow one tree, add its output to ``margins`` in place, and return its root index."""
        root = len(self.nodes)
        self.nodes.append(None)
        stack = [(root, np.arange(len(gradients)), depth, (-np.inf, np.inf))]
        while stack:
            node, rows, remaining_depth, bounds = stack.pop()
            split = (
                self._best_split(rows, gradients[rows], hessians[rows], bounds)
                if remaining_depth
                else None
            )
            if split is None:
                step, _ = _newton_step(
                    gradients[rows].sum(), hessians[rows].sum(), bounds
                )
                self.nodes[node] = 0, np.inf, node, self._learning_rate * step
                margins[rows] += self._learning_rate * step
                continue
            feature, split_bin, child_bounds = split
            left = len(self.nodes)
            self.nodes[node] = feature, self._cuts[feature][split_bin], left, 0.0
            self.nodes += [None, None]
            goes_right = self._bins[rows, feature] > split_bin
            for side in (0, 1):
                stack.append(
                    (
                        left + side,
                        rows[goes_right == side],
                        remaining_depth - 1,
                        child_bounds[side],
                    )
                )
        return root

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ):
        """Return the best split that the constraints allow, and its children's value bounds.

        For a constrained feature, both subtrees are bounded at the midpoint of their values, so
        that later splits cannot violate monotonicity.
        """
        num_features = self._bins.shape[1]
        flat_bins = (self._bins[rows] + _BINS * np.arange(num_features)).ravel()
        left_gradient, left_hessian = (
            np.bincount(
                flat_bins, np.repeat(values, num_features), _BINS * num_features
            )
            .reshape(num_features, -1)
            .cumsum(1)
            for values in (gradients, hessians)
        )
        left_value, left_gain = _newton_step(left_gradient, left_hessian, bounds)
        right_value, right_gain = _newton_step(
            gradients.sum() - left_gradient, hessians.sum() - left_hessian, bounds
        )
        gain = (
            left_gain
            + right_gain
            - _newton_step(gradients.sum(), hessians.sum(), bounds)[1]
        )
        gain[self._directions * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < _MIN_GAIN:
            return None
        midpoint = (left_value[best] + right_value[best]) / 2
        direction = int(self._directions[best[0], 0])
        child_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
        return (
            int(best[0]),
            int(best[1]),
            child_bounds[::direction] if direction else [bounds, bounds],
        )


def _newton_step(gradient, hessian, bounds: tuple):
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    step = np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)
    return step, -(gradient * step + (hessian + _L2_PENALTY) * step**2 / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at evenly spaced quantiles and the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    gap_indices = np.argsort(np.diff(values))[-(_BINS // 4) :]
    quantiles = np.linspace(0, 1, _BINS - len(gap_indices), endpoint=False)[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts), quantiles * len(column)).clip(
        max=len(midpoints) - 1
    )
    return midpoints[np.union1d(quantile_indices, gap_indices)]
