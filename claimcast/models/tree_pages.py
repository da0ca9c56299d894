"""Trees stored as flat arrays (20 bytes per node) for batched, level-by-level traversal.

The JVM cannot compile thousands of nested conditions into one method, so trees are evaluated on
Arrow batches instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_MARKER = -1


@dataclass(frozen=True)
class TreePage:
    """A group of compiled trees. The last node is a sentinel NaN leaf for all missing nodes.

    ``slots`` holds each node's split feature index. ``numbers`` holds a leaf's weighted output, a
    continuous split's threshold, or a categorical split's row index in the ``left_codes`` bitsets.
    """

    roots: np.ndarray
    slots: np.ndarray
    numbers: np.ndarray
    children: np.ndarray
    is_categorical: np.ndarray
    left_codes: np.ndarray

    @classmethod
    def of(
        cls, nodes: pa.Table, features: Mapping[str, tuple[str, ...] | None]
    ) -> "TreePage":
        """Compile node table rows into a page.

        ``features`` maps each feature name, in slot order, to its labels (``None`` if continuous).
        """
        ids = nodes["node_id"].combine_chunks()
        sentinel = len(nodes)
        children = [
            pc.index_in(nodes[side], ids).fill_null(sentinel)
            for side in ("left_id", "right_id")
        ]
        names = pa.array(list(features), pa.string())
        slots = pc.index_in(nodes["feature"], names).fill_null(_LEAF_MARKER).to_numpy()
        outputs = nodes["tree_weight"].to_numpy() * nodes["node_value"].to_numpy()
        payloads = np.where(
            slots == _LEAF_MARKER, outputs, nodes["threshold"].to_numpy()
        )

        is_categorical = np.array(
            [labels is not None for labels in [*features.values(), None]]
        )
        is_categorical_split = is_categorical[slots]
        payloads[is_categorical_split] = np.arange(is_categorical_split.sum())
        # The last bit is reserved for unknown categories and is never set.
        n_bytes = (
            max((len(labels or ()) for labels in features.values()), default=0) // 8 + 1
        )
        left_codes = np.zeros((is_categorical_split.sum(), n_bytes), np.uint8)
        left_values = nodes["left_values"].combine_chunks()
        values = left_values.flatten()
        node_idx = left_values.value_parent_indices().to_numpy()
        value_slots = slots[node_idx]
        for slot, labels in enumerate(features.values()):
            if labels:
                value_idx = np.flatnonzero(value_slots == slot)
                codes = pc.index_in(values.take(value_idx), pa.array(labels)).to_numpy()
                byte_idx = payloads[node_idx[value_idx]].astype(np.intp), codes // 8
                np.bitwise_or.at(
                    left_codes, byte_idx, (1 << codes % 8).astype(np.uint8)
                )
        return cls(
            np.flatnonzero(nodes["node_depth"].to_numpy() == 0),
            np.append(slots, _LEAF_MARKER).astype(np.int32),
            np.append(payloads, np.nan),
            np.vstack([np.column_stack(children), [sentinel, sentinel]]).astype(
                np.int32
            ),
            is_categorical,
            left_codes,
        )

    @property
    def is_whole(self) -> bool:
        """Whether every node is a root or has exactly one parent, and no child is missing."""
        referenced = np.append(self.roots, self.children[self.slots != _LEAF_MARKER])
        return np.array_equal(np.sort(referenced), np.arange(len(self.slots) - 1))

    def outputs(self, root: int, features: np.ndarray) -> np.ndarray:
        """Return one tree's weighted output for each row of encoded features."""
        nodes = np.full(len(features), root)
        rows = np.arange(len(features))
        while len(rows := rows[self.slots[nodes[rows]] != _LEAF_MARKER]):
            active = nodes[rows]
            nodes[rows] = self.children[
                active, 1 - self._goes_left(active, features, rows)
            ]
        return self.numbers[nodes]

    def totals(
        self, root: int, features: np.ndarray, grid_slot: int, grid: np.ndarray
    ) -> np.ndarray:
        """Sum one tree's outputs with feature ``grid_slot`` set to each value of the sorted grid.

        Each row traverses the tree with a range of grid values and follows both branches only
        where a split divides that range.
        """
        n_bounds = len(grid) + 1
        rows = np.arange(len(features))
        paths = np.stack(np.broadcast_arrays(root, rows, 0, len(grid)))
        range_sums = np.zeros((n_bounds, n_bounds))
        while paths.size:
            is_leaf = self.slots[paths[0]] == _LEAF_MARKER
            leaves, _, start, end = paths[:, is_leaf]
            np.add.at(range_sums, (start, end), self.numbers[leaves])
            active, rows, start, end = paths[:, ~is_leaf]
            split_idx = np.where(
                self.slots[active] == grid_slot,
                np.searchsorted(grid, self.numbers[active], side="right").clip(
                    start, end
                ),
                np.where(self._goes_left(active, features, rows), end, start),
            )
            left, right = self.children[active].T
            paths = np.hstack(
                [[left, rows, start, split_idx], [right, rows, split_idx, end]]
            )
            paths = paths[:, paths[2] < paths[3]]
        return np.array(
            [range_sums[:bound, bound:].sum() for bound in range(1, n_bounds)]
        )

    def _goes_left(
        self, nodes: np.ndarray, features: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        slots = self.slots[nodes]
        payloads = self.numbers[nodes]
        values = features[rows, slots]
        goes_left = values <= payloads
        categorical_idx = np.flatnonzero(self.is_categorical[slots])
        # Unknown categories are encoded as NaN, which fmin maps to the reserved last bit.
        codes = np.fmin(
            values[categorical_idx], 8 * self.left_codes.shape[1] - 1
        ).astype(np.intp)
        bitset_idx = payloads[categorical_idx].astype(np.intp)
        goes_left[categorical_idx] = (
            self.left_codes[bitset_idx, codes >> 3] >> (codes & 7) & 1
        )
        return goes_left
