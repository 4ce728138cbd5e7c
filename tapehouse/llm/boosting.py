"""Gradient-boosted trees for binary classification, small enough to run inside a task alongside the tree decoder."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The root is node 1, and node `n` has children `2n` and `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    values.take(row_offsets + features.take(nodes))
                    > thresholds.take(nodes)
                )
            total += leaves.take(nodes - len(leaves))
        return total


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, finding splits on histograms of quantile-binned features."""
    bin_edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bin_edges[:, -1] = np.inf
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    n_leaves = 2**depth
    sample_indices = np.arange(len(samples))
    model = BoostedTrees(
        *(
            np.zeros((trees, n_leaves), dtype)
            for dtype in (np.int64, samples.dtype, np.float64)
        )
    )
    log_odds = np.zeros(len(samples))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            best_features, best_bins = _find_best_splits(
                bins, nodes, n_nodes, residuals, hessians
            )
            features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                best_features,
                bin_edges[best_features, best_bins],
            )
            nodes = 2 * nodes + (
                bins[best_features[nodes], sample_indices] > best_bins[nodes]
            )
        leaves[:] = (
            rate
            * np.bincount(nodes, residuals, n_leaves)
            / (np.bincount(nodes, hessians, n_leaves) + _L2)
        )
        log_odds += leaves[nodes]
    return model


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level.

    Ties in gain are resolved in favour of the first candidate.
    """
    histograms = [
        [
            np.bincount(flat_bins, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
            for values in (residuals, hessians)
        ]
        for flat_bins in bins + nodes * _BINS
    ]
    left_sums = np.cumsum(histograms, axis=-1)
    gains = sum(
        side[:, 0] ** 2 / (side[:, 1] + _L2)
        for side in (left_sums, left_sums[..., -1:] - left_sums)
    )
    return np.divmod(gains.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), _BINS)
