"""Vectorised, histogram-based split finding for batches of tree nodes.

Bin and node statistics (``tallies``) are stored as complex numbers so that one addition updates
both totals: the real part is the row count and the imaginary part is the target sum.
"""

import math

import numpy as np
import pyarrow as pa

from claimcast.models.bins import Bins


class GrowingTree:
    """A subtree being trained from ``root``. Each node samples ``1 / one_in`` of the features."""

    def __init__(
        self,
        bins: Bins,
        tree_id: int,
        max_depth: int,
        one_in: int,
        seed: int,
        root: int = 1,
    ) -> None:
        self.bins = bins
        self.tree_id = tree_id
        self._max_depth = max_depth
        self._n_tried = math.ceil(len(bins.sizes) / one_in)
        self._random = np.random.default_rng([seed % 2**64, tree_id, root])
        self.numbers = np.array([root])
        self.tallies = np.zeros(1, complex)
        # A leaf's left index points to itself. A right child is stored at the left index + 1.
        self.left = np.array([0])
        self.slots = np.array([-1])
        self._gains = np.zeros(1)
        self.goes_right = np.zeros((1, bins.sizes.max()), bool)

    def may_split(self, nodes: np.ndarray, row_threshold: int = 1) -> np.ndarray:
        """Return a mask of nodes with depth below the maximum and over ``row_threshold`` rows."""
        has_enough_rows = self.tallies[nodes].real > row_threshold
        return has_enough_rows & (self.numbers[nodes] < 2**self._max_depth)

    def draw_features(self, n_nodes: int) -> np.ndarray:
        """Sample one row of candidate feature slots for each of the next ``n_nodes`` nodes."""
        slots = np.tile(np.arange(len(self.bins.sizes)), (n_nodes, 1))
        if self._n_tried == slots.shape[1]:
            return slots
        return self._random.permuted(slots, axis=1)[:, : self._n_tried].copy()

    def split(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        offsets: np.ndarray,
        histograms: np.ndarray,
    ) -> np.ndarray:
        """Split the eligible nodes with positive gain and return a mask of those that were split.

        ``histograms`` is a flat array of bin statistics, and ``offsets`` gives the start of each
        node's candidate features in it. Ties are broken by the order of ``candidates``.
        """
        gains, split_points = find_best_splits(
            self.bins, candidates, offsets, histograms
        )
        best = np.arange(len(nodes)), gains.argmax(axis=1)
        slots = candidates[best]
        bin_ids = np.arange(self.goes_right.shape[1])
        is_valid_bin = bin_ids < self.bins.sizes[slots, None]
        best_hist = (
            histograms.take(offsets[best][:, None] + bin_ids, mode="clip")
            * is_valid_bin
        )
        keys = np.where(
            self.bins.is_categorical[slots, None], _mean_targets(best_hist), bin_ids
        )
        goes_left = keys <= split_points[best][:, None]
        self.tallies[nodes] = total = best_hist.sum(axis=1)
        left = (best_hist * goes_left).sum(axis=1)
        gain = _split_gain(left, total) / np.maximum(total.real, 1) ** 2
        is_split = (gain > 0) & self.may_split(nodes)

        parents = nodes[is_split]
        children = len(self.left) + np.arange(2 * len(parents))
        self.left[parents], self.slots[parents] = children[::2], slots[is_split]
        self._gains[parents], self.goes_right[parents] = (
            gain[is_split],
            ~goes_left[is_split],
        )
        self.numbers = np.append(self.numbers, 2 * self.numbers[parents, None] + [0, 1])
        self.tallies = np.append(
            self.tallies, np.column_stack([left, total - left])[is_split]
        )
        self.left = np.append(self.left, children)
        self.slots = np.append(self.slots, np.full(len(children), -1))
        self._gains = np.append(self._gains, np.zeros(len(children)))
        self.goes_right = np.pad(self.goes_right, [(0, len(children)), (0, 0)])
        return is_split

    def leaves_of(self, packed: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of the packed columns."""
        is_right = np.take_along_axis(
            self.goes_right, self.bins.decoding()[self.slots], axis=1
        )
        transitions = self.left[:, None] + is_right
        n_rows = packed.shape[1]
        offsets = self.bins.columns[self.slots] * n_rows
        nodes = np.zeros(n_rows, np.intp)
        rows = np.arange(n_rows)
        for _ in range(int(self.numbers.max()).bit_length() - 1):
            values = packed.take(offsets.take(nodes) + rows)
            nodes = transitions.take(nodes * transitions.shape[1] + values)
        return nodes

    def leaves_of_unpacked(self, binned: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of bin indices. Suited to very large trees."""
        nodes = np.zeros(len(binned), np.intp)
        rows = np.arange(len(binned))
        while len(rows := rows[self.slots[nodes[rows]] >= 0]):
            active = nodes[rows]
            nodes[rows] = (
                self.left[active]
                + self.goes_right[active, binned[rows, self.slots[active]]]
            )
        return nodes

    def values(self) -> np.ndarray:
        """Return the mean target of every node."""
        return _mean_targets(self.tallies)

    def to_arrow(self, nodes: np.ndarray | slice = slice(None)) -> pa.RecordBatch:
        """Return the nodes as a record batch with ``NUMBERED_NODE_SCHEMA``."""
        slots = self.slots[nodes]
        goes_left = ~self.goes_right[nodes]
        split_values = np.tile(
            np.arange(goes_left.shape[1], dtype=float), (len(self.bins.sizes), 1)
        )
        for slot, thresholds in self.bins.thresholds.items():
            split_values[slot, : len(thresholds)] = thresholds
        is_last_left = np.diff(goes_left, append=False)
        export_mask = np.where(
            self.bins.is_categorical[slots, None], goes_left, is_last_left
        )
        node_idx, bin_ids = np.nonzero(export_mask & (slots >= 0)[:, None])
        offsets = np.searchsorted(node_idx, np.arange(len(slots) + 1)).astype(np.int32)
        return pa.record_batch(
            {
                "treeID": np.full(len(slots), self.tree_id, np.int32),
                "node_no": self.numbers[nodes],
                "prediction": self.values()[nodes],
                "rawCount": self.tallies[nodes].real.astype(np.int64),
                "gain": self._gains[nodes],
                "slot": slots.astype(np.int32),
                "cut": pa.ListArray.from_arrays(
                    offsets, split_values[slots[node_idx], bin_ids]
                ),
            }
        )


def find_best_splits(
    bins: Bins, candidates: np.ndarray, offsets: np.ndarray, histograms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best gain and its split point for each candidate feature.

    The split point is the highest bin index or category mean that goes left. The optimal category
    subset is a prefix of the categories sorted by mean target. An empty category has no mean and
    goes right.
    """
    gains, split_points = np.zeros((2, candidates.size))
    group_keys, group_ids = np.unique(
        2 * bins.sizes + bins.is_categorical, return_inverse=True
    )
    group_ids = group_ids.astype(np.int16).take(candidates.ravel())
    for group_id, (n_bins, is_categorical) in enumerate(zip(*np.divmod(group_keys, 2))):
        indices = np.flatnonzero(group_ids == group_id)
        if not len(indices):
            continue
        if n_bins == 2:
            first, second = (
                histograms.take(offsets.take(indices) + bin_id) for bin_id in (0, 1)
            )
            gains[indices] = _split_gain(first, first + second)
            split_points[indices] = (
                np.fmin(_mean_targets(first), _mean_targets(second))
                if is_categorical
                else 0
            )
            continue
        first = offsets.take(indices)[:, None]
        rows = np.arange(len(indices))
        bin_stats = histograms.take(first + np.arange(n_bins))
        if is_categorical:
            means = np.fmin(_mean_targets(bin_stats), np.inf)
            bin_stats = histograms.take(first + means.argsort(axis=1, kind="stable"))
        left = bin_stats.cumsum(axis=1)
        bin_gains = _split_gain(left, left[:, -1:])
        best_bin = bin_gains.argmax(axis=1)
        gains[indices] = bin_gains[rows, best_bin]
        split_points[indices] = (
            _mean_targets(bin_stats[rows, best_bin]) if is_categorical else best_bin
        )
    return gains.reshape(candidates.shape), split_points.reshape(candidates.shape)


def compute_small_node_gains(
    binned: np.ndarray, is_categorical: np.ndarray, row_stats: np.ndarray
) -> np.ndarray:
    """Compute the same gains as ``find_best_splits`` for equal-sized nodes of at most eight rows.

    ``binned`` is indexed by row, node and candidate feature, and ``row_stats`` by row and node.
    Such small nodes have fewer row subsets than the features have bins, so each subset's gain is
    computed once. Each split looks up its left subset by a one-byte bitmask with one bit per row.
    """
    subset_stats = np.zeros((row_stats.shape[1], 1), complex)
    for row in row_stats:
        subset_stats = np.hstack([subset_stats, subset_stats + row[:, None]])
    offsets = subset_stats.shape[1] * np.arange(len(subset_stats))[:, None]
    bits = (1 << np.arange(len(row_stats))).astype(np.uint8)
    same_bin_mask = sum(bit * (row == binned) for bit, row in zip(bits, binned))
    keys = np.where(
        is_categorical,
        _mean_targets(subset_stats).take(offsets + same_bin_mask),
        binned,
    )
    left_mask = sum(bit * (row <= keys) for bit, row in zip(bits, keys))
    return (
        _split_gain(subset_stats, subset_stats[:, -1:])
        .take(offsets + left_mask)
        .max(axis=0)
    )


def _split_gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the variance reduction times the squared row count, or 0 if either side is empty."""
    right = total - left
    return np.fmax(
        (_mean_targets(left) - _mean_targets(right)) ** 2 * (left.real * right.real), 0
    )


def _mean_targets(stats: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return stats.imag / stats.real
