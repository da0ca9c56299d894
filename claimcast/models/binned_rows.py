"""Distributed tree training on rows cached on the executors as blocks of packed bin indices.

Each tree level takes one pass: every task builds histograms of its block by node, feature and bin,
which are then summed by key. Only the smaller sibling's histogram is computed; the larger one's is
derived by subtracting it from the parent's.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, tee
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, spark_partition_id

from claimcast.models.bins import Bins
from claimcast.models.splits import GrowingTree
from claimcast.operators.moments import to_matrix
from claimcast.sources.folders import materialize

# Packed feature columns, the target of each row, and each tree's bootstrap count for each row.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Returns the training blocks, with bootstrap counts for each (seed, tree id) pair.
BlockSampler = Callable[[Sequence[tuple[int, int]]], RDD]

BLOCK_ROWS = 320_000

_NODES_PER_KEY = 32
_TASKS_PER_SUM = 6


def binned_blocks(
    vectors: DataFrame,
    bins: Bins,
    n_tasks: int,
    bootstraps: Sequence[tuple[int, int]] = (),
) -> RDD:
    """Bin rows into blocks, with one bootstrap sample per (seed, tree id) in ``bootstraps``."""
    batches = _build_packed_batches(vectors, bins, lit(0))
    return batches.rdd.coalesce(n_tasks).mapPartitions(
        partial(_build_blocks, bins, bootstraps)
    )


@dataclass(frozen=True)
class PackedRows:
    """Rows packed and materialized once for many fits, using the union of their bin boundaries."""

    finest: Bins
    batches: RDD

    @classmethod
    def of(cls, vectors: DataFrame, finest: Bins, fold_of_row: Column) -> "PackedRows":
        """Pack and materialize the rows along with their fold ids."""
        return cls(
            finest, materialize(_build_packed_batches(vectors, finest, fold_of_row)).rdd
        )

    def blocks(
        self,
        folds: Sequence[int],
        bins: Bins,
        n_tasks: int,
        bootstraps: Sequence[tuple[int, int]] = (),
    ) -> RDD:
        """Return the equivalent of ``binned_blocks`` for the rows in the given folds."""
        batches = self.batches.coalesce(n_tasks)
        rebinned = batches.mapPartitions(
            partial(_rebin_batches, self.finest, bins, list(folds))
        )
        return rebinned.mapPartitions(partial(_build_blocks, bins, bootstraps))

    def blocks_of_each(
        self, folds: Sequence[int], several: Sequence[Bins], n_tasks: int
    ) -> RDD:
        """Return ``blocks`` for each bin configuration in ``several``, keyed by its index."""
        batches = self.batches.coalesce(n_tasks)
        return batches.mapPartitions(
            partial(_rebin_for_each_config, self.finest, several, list(folds))
        )


@contextmanager
def cached(blocks: RDD, most_draws: int = 1) -> Iterator[float]:
    """Persist the blocks within the context and yield the quantization step for their targets.

    The step is based on the ULP of the largest possible sum. This makes every sum exact, so splits
    do not depend on the order in which tasks finish.
    """
    with _unpersist_on_exit(blocks):
        yield _quantization_step(most_draws * blocks.map(_sum_abs_targets).sum())


@contextmanager
def _unpersist_on_exit(blocks: RDD) -> Iterator[None]:
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield
    finally:
        blocks.unpersist()


def _sum_abs_targets(block: Block) -> float:
    return np.abs(block[1]).sum()


def _quantization_step(max_sum: float) -> float:
    return 2 * math.ulp(max_sum)


def compute_row_stats(
    targets: np.ndarray, sample_counts: np.ndarray, unit: float
) -> np.ndarray:
    """Return per-row histogram stats: count (real part) and quantized target sum (imaginary)."""
    return sample_counts * (1 + 1j * (np.round(targets / unit) * unit))


def grow_levels(
    blocks: RDD, unit: float, trees: Sequence[GrowingTree], row_threshold: int = 1
) -> None:
    """Split each tree's root, then every descendant with more than ``row_threshold`` rows."""
    _grow_levels(
        blocks,
        partial(_compute_shared_block_histograms, trees, unit),
        trees,
        row_threshold,
    )


def _grow_levels(
    blocks: RDD, count: Callable, trees: Sequence[GrowingTree], row_threshold: int = 1
) -> None:
    pending_nodes = {tree_idx: np.array([0]) for tree_idx in range(len(trees))}
    parents = {}
    n_reducers = math.ceil(blocks.getNumPartitions() / _TASKS_PER_SUM)
    while pending_nodes:
        block_hists = blocks.flatMap(partial(count, dict(pending_nodes)))
        # Skip the shuffle when there would be only one reducer.
        reduced = (
            block_hists.reduceByKey(np.add, n_reducers)
            if n_reducers > 1
            else block_hists.mapPartitions(_sum_by_key)
        )
        sums = dict(_sum_by_key(reduced.collect()))
        for tree_idx in list(pending_nodes):
            tree, nodes = trees[tree_idx], pending_nodes.pop(tree_idx)
            hists = np.vstack(
                [sums[tree_idx, key] for key in range(0, len(nodes), _NODES_PER_KEY)]
            )
            if tree_idx in parents:
                siblings, parent_hists = parents.pop(tree_idx)
                nodes, hists = np.append(nodes, siblings), np.vstack(
                    [hists, parent_hists - hists]
                )
                is_splittable = tree.may_split(nodes, row_threshold)
                nodes, hists = nodes[is_splittable], hists[is_splittable]
            candidate_features = tree.draw_features(len(nodes))
            offsets = (
                tree.bins.starts[candidate_features]
                + hists.shape[1] * np.arange(len(nodes))[:, None]
            )
            was_split = tree.split(nodes, candidate_features, offsets, hists.ravel())
            left = tree.left[nodes[was_split]]
            left_is_larger = tree.tallies[left].real > tree.tallies[left + 1].real
            smaller = left + left_is_larger
            larger = left + ~left_is_larger
            if (can_split_further := tree.may_split(larger, row_threshold)).any():
                pending_nodes[tree_idx] = smaller[can_split_further]
                parents[tree_idx] = (
                    larger[can_split_further],
                    hists[was_split][can_split_further],
                )


def fit_boosted_trees(
    blocks: RDD, bins: Bins, max_depth: int, tree_weights: Sequence[float]
) -> list[GrowingTree]:
    """Fit gradient-boosted trees. Every tree after the first is fitted to twice the residual."""
    return fit_boosted_ensembles(
        blocks.keyBy(lambda _: 0), [bins], max_depth, tree_weights
    )[0]


def fit_boosted_ensembles(
    blocks: RDD, several: Sequence[Bins], max_depth: int, tree_weights: Sequence[float]
) -> list[list[GrowingTree]]:
    """Boost one ensemble per bin configuration in shared passes, on blocks keyed by its index."""
    trees_by_round = []
    with ExitStack() as cache_stack:
        for tree_id, weight in enumerate(tree_weights):
            # Unpersist the previous round's blocks only once this round's have been computed.
            with cache_stack.pop_all():
                cache_stack.enter_context(_unpersist_on_exit(blocks))
                abs_sums = dict(
                    _sum_by_key(blocks.mapValues(_sum_abs_targets).collect())
                )
            units = {
                config_idx: _quantization_step(abs_sum)
                for config_idx, abs_sum in abs_sums.items()
            }
            trees = [
                GrowingTree(bins, tree_id, max_depth, one_in=1, seed=0)
                for bins in several
            ]
            _grow_levels(
                blocks, partial(_compute_keyed_block_histograms, trees, units), trees
            )
            trees_by_round.append(trees)
            blocks = blocks.map(partial(_update_residuals, trees, weight))
    return list(map(list, zip(*trees_by_round)))


def sum_squared_errors(
    blocks: RDD, trees: Sequence[GrowingTree], weights: np.ndarray
) -> np.ndarray:
    """Return the sum of squared errors over the blocks for each row of tree ``weights``."""
    return np.sum(
        blocks.map(partial(_block_squared_errors, trees, weights)).collect(), axis=0
    )


def _block_squared_errors(
    trees: Sequence[GrowingTree], weights: np.ndarray, block: Block
) -> np.ndarray:
    packed, targets, _ = block
    predictions = (tree.values().take(tree.leaves_of(packed)) for tree in trees)
    return np.square(sum(map(np.outer, weights.T, predictions)) - targets).sum(axis=1)


def _build_packed_batches(
    vectors: DataFrame, bins: Bins, fold_of_row: Column
) -> DataFrame:
    label = col("label").cast("double")
    fold = fold_of_row.cast("int").alias("fold")
    rows = vectors.select(
        spark_partition_id(), label, vector_to_array("features"), fold
    )
    schema = "source int, packed binary, targets binary, folds binary"
    return rows.mapInArrow(partial(_pack_batches, bins), schema)


def _pack_batches(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_ids, labels, features, folds in (
        batch.columns for batch in batches if len(batch)
    ):
        labels = labels.to_numpy(zero_copy_only=False)
        features = to_matrix(features)
        if not (np.isfinite(labels).all() and np.isfinite(features).all()):
            raise ValueError("Trees learn only from complete claims")
        fields = {
            "packed": bins.pack(features),
            "targets": labels,
            "folds": folds.to_numpy(),
        }
        serialized = {name: [field.tobytes()] for name, field in fields.items()}
        yield pa.record_batch({"source": partition_ids[:1], **serialized})


def _rebin_batches(
    finest: Bins, bins: Bins, wanted: Sequence[int], batches: Iterable[Row]
) -> Iterator[tuple[int, bytes, bytes]]:
    lookup_tables = bins.recoding(finest)
    for partition_id, fine_packed, targets, folds in batches:
        rows = np.flatnonzero(np.isin(np.frombuffer(folds, np.int32), wanted))
        if len(rows):
            fine_packed = np.frombuffer(fine_packed, finest.data_type).reshape(
                len(finest.column_sizes), -1
            )
            fine_packed = fine_packed.take(rows, axis=1).astype(np.intp)
            packed = np.zeros((len(bins.column_sizes), len(rows)), bins.data_type)
            for table, src_col, dst_col in zip(
                lookup_tables, finest.columns, bins.columns
            ):
                packed[dst_col] += table.take(fine_packed[src_col])
            yield partition_id, packed.tobytes(), np.frombuffer(targets)[rows].tobytes()


def _rebin_for_each_config(
    finest: Bins, several: Sequence[Bins], wanted: Sequence[int], batches: Iterable[Row]
) -> Iterator[tuple[int, Block]]:
    batch_iters = zip(several, tee(batches, len(several)))
    block_iters = [
        _build_blocks(bins, (), _rebin_batches(finest, bins, wanted, it))
        for bins, it in batch_iters
    ]
    for blocks in zip(*block_iters, strict=True):
        yield from enumerate(blocks)


def _build_blocks(
    bins: Bins, bootstraps: Sequence[tuple[int, int]], batches: Iterable[tuple]
) -> Iterator[Block]:
    """Concatenate batches into blocks and sample bootstrap counts.

    A row's counts depend on its position in its source partition, not on the block it is put in.
    """
    chunks, n_rows = [], 0
    for partition_id, partition_batches in groupby(batches, itemgetter(0)):
        rngs = [
            np.random.default_rng([seed % 2**64, tree_id, 0, partition_id])
            for seed, tree_id in bootstraps
        ]
        for _, packed, targets, *_ in partition_batches:
            if n_rows >= BLOCK_ROWS:
                yield tuple(map(np.hstack, zip(*chunks)))
                chunks, n_rows = [], 0
            packed = np.frombuffer(packed, bins.data_type).reshape(
                len(bins.column_sizes), -1
            )
            targets = np.frombuffer(targets)
            sample_counts = [rng.poisson(1, len(targets)) for rng in rngs]
            chunks.append(
                (packed, targets, np.uint8(sample_counts or [np.ones(len(targets))]))
            )
            n_rows += len(targets)
    if chunks:
        yield tuple(map(np.hstack, zip(*chunks)))


def _compute_shared_block_histograms(
    trees: Sequence[GrowingTree],
    unit: float,
    wanted: dict[int, np.ndarray],
    block: Block,
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    packed, targets, sample_counts = block
    for tree_idx, nodes in wanted.items():
        yield from _compute_histograms(
            trees[tree_idx],
            tree_idx,
            nodes,
            unit,
            (packed, targets, sample_counts[[tree_idx]]),
        )


def _compute_keyed_block_histograms(
    trees: Sequence[GrowingTree],
    units: dict[int, float],
    wanted: dict[int, np.ndarray],
    keyed: tuple[int, Block],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    tree_idx, block = keyed
    if tree_idx in wanted:
        yield from _compute_histograms(
            trees[tree_idx], tree_idx, wanted[tree_idx], units[tree_idx], block
        )


def _compute_histograms(
    tree: GrowingTree, place: int, nodes: np.ndarray, unit: float, block: Block
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    packed, targets, (sample_counts,) = block
    node_to_group = np.full(len(tree.left), -1)
    node_to_group[nodes] = np.arange(len(nodes))
    groups = node_to_group.take(tree.leaves_of(packed))
    rows = np.flatnonzero((groups >= 0) & (sample_counts > 0))
    row_stats = compute_row_stats(targets[rows], sample_counts[rows], unit)
    hists = tree.bins.histograms(
        packed.take(rows, axis=1), row_stats, groups[rows], len(nodes)
    )
    for key in range(0, len(nodes), _NODES_PER_KEY):
        yield (place, key), hists[key : key + _NODES_PER_KEY].copy()


def _sum_by_key(
    pairs: Iterable[tuple[tuple, np.ndarray]],
) -> Iterable[tuple[tuple, np.ndarray]]:
    sums = {}
    for key, value in pairs:
        sums[key] = sums[key] + value if key in sums else value
    return sums.items()


def _update_residuals(
    trees: Sequence[GrowingTree], weight: float, keyed: tuple[int, Block]
) -> tuple[int, Block]:
    tree_idx, (packed, targets, sample_counts) = keyed
    tree = trees[tree_idx]
    scaled_predictions = 2 * weight * tree.values().take(tree.leaves_of(packed))
    return tree_idx, (
        packed,
        (targets if tree.tree_id else 2 * targets) - scaled_predictions,
        sample_counts,
    )
