"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, one per array row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its value for ``features[tree, node]`` exceeds ``thresholds[tree, node]``. A node that
    does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Each tree level is vectorised over all rows and trees."""
        num_trees, num_splits = self.features.shape
        trees = np.arange(num_trees)
        rows = np.arange(len(inputs))[:, None]
        nodes = np.zeros((len(inputs), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    inputs[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.base + self.leaves[trees, nodes - num_splits].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss. Candidate splits come from ``bins`` quantiles of each feature."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 1.0
    min_gain: float = 1.0
    min_leaf_rows: int = 3

    def fit(self, inputs: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the ensemble to 0/1 labels. With no training rows, the model always predicts 0.5."""
        num_splits = 2**self.depth - 1
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = (self.trees, num_splits)
        model = BoostedTrees(
            bias,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros((self.trees, num_splits + 1)),
        )
        if not len(labels):
            return model

        bin_edges = np.array([self._bin_edges(values) for values in inputs.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, inputs.T, strict=True)]
        )
        margins = np.full(len(labels), bias)
        rows = np.arange(len(labels))
        for tree in range(self.trees):
            predictions = _sigmoid(margins)
            gradients, hessians = predictions - labels, predictions * (1 - predictions)
            node_ids = np.zeros(len(labels), np.intp)
            for num_nodes in (2**level for level in range(self.depth)):
                features, split_bins = self._best_splits(
                    binned, node_ids, num_nodes, gradients, hessians
                )
                model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
                model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    features, split_bins
                ]
                node_ids = 2 * node_ids + (
                    binned[features[node_ids], rows] > split_bins[node_ids]
                )
            grad_sums, hess_sums = (
                np.bincount(node_ids, values, num_splits + 1)
                for values in (gradients, hessians)
            )
            model.leaves[tree] = (
                -self.learning_rate * grad_sums / (hess_sums + self.l2_penalty)
            )
            margins += model.leaves[tree, node_ids]
        return model

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway between each quantile and the next larger value. The last is infinite."""
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        unique_values = np.append(np.unique(values), np.inf)
        return (
            quantiles
            + unique_values[np.searchsorted(unique_values, quantiles, side="right")]
        ) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node_ids: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        flat_bins = node_ids * self.bins + binned
        weights = gradients, hessians, None
        histograms = [
            [np.bincount(row, weight, num_nodes * self.bins) for row in flat_bins]
            for weight in weights
        ]
        left = np.reshape(histograms, (3, len(binned), num_nodes, self.bins)).cumsum(
            axis=-1
        )
        parent = left[..., -1:]
        right = parent - left
        gains = self._merit(left) + self._merit(right) - self._merit(parent)
        gains[np.minimum(left[2], right[2]) < self.min_leaf_rows] = -np.inf
        gains_by_node = gains.swapaxes(0, 1).reshape(num_nodes, -1)
        features, split_bins = np.divmod(gains_by_node.argmax(axis=1), self.bins)
        return features, np.where(
            gains_by_node.max(axis=1) > self.min_gain, split_bins, self.bins - 1
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.l2_penalty)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
