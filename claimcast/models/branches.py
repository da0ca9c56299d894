"""Distributed training of deep forests, whose lower levels are too wide for per-task histograms.

Large nodes are split using passes over all rows. The rows are then shuffled by the node they have
reached, and tasks grow the remaining bounded-size subtrees locally. The driver holds only the top
levels of each tree.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from claimcast.models.binned_rows import (
    Block,
    BlockSampler,
    cached,
    grow_levels,
    compute_row_stats,
)
from claimcast.models.bins import Bins
from claimcast.models.export import NUMBERED_NODE_SCHEMA
from claimcast.models.splits import (
    GrowingTree,
    find_best_splits,
    compute_small_node_gains,
)
from claimcast.operators.reshape import union_by_name
from claimcast.sources.folders import materialize

# A subtree with at most this many sampled rows is grown by one task, which handles several of them.
BRANCH_ROWS = 100_000
_SUBTREES_PER_TASK = 3
# Trees share passes as long as their combined number of large nodes per level is within this limit.
_NODES_PER_PASS = 4096
# Working arrays have one entry per row and candidate feature, and should fit in the CPU cache.
_MAX_ENTRIES_PER_BATCH = 16_000
# Nodes with up to _FEW_ROWS distinct rows need no histogram. With at least _MANY_ROWS, a histogram
# of all features is cheaper than one of just the candidate features, because the larger sibling's
# can be derived by subtraction.
_FEW_ROWS = 8
_MANY_ROWS = 200
# Only about one row in 10**15 exceeds this bootstrap count.
_MAX_BOOTSTRAP_COUNT = 16
# Training chunks populate ``targets`` and ``draws`` (bootstrap counts). Held-out chunks populate
# ``block`` (block id) and ``places`` (row indices within the block).
_SUBTREE_CHUNK_SCHEMA = (
    "task int, tree_id int, root bigint, packed binary, targets binary, draws binary,"
    " block bigint, places binary"
)
_OUTPUT_SCHEMA = "block bigint, tree_id bigint, places binary, outputs binary"
# Sentinel tree id for records whose ``outputs`` hold the held-out targets instead of predictions.
_TARGETS_TREE_ID = -1


def write_forest(
    spark: SparkSession,
    draw: BlockSampler,
    n_rows: int,
    bins: Bins,
    num_trees: int,
    max_depth: int,
    seed: int,
    path: str,
) -> None:
    """Train a random forest and write its nodes to Parquet with ``NUMBERED_NODE_SCHEMA``.

    Each tree uses a bootstrap sample, and each node considers a third of the features.
    """
    tree_factory = partial(GrowingTree, bins, max_depth=max_depth, one_in=3, seed=seed)
    for tree_ids in _batch_tree_ids(num_trees, n_rows):
        trees = [tree_factory(tree_id) for tree_id in tree_ids]
        blocks = draw([(seed, tree_id) for tree_id in tree_ids])
        with _grow_top_levels(blocks, trees) as (unit, tasks, n_tasks):
            top_nodes = pa.Table.from_batches(
                tree.to_arrow(np.delete(np.arange(len(tree.left)), list(leaf_to_task)))
                for tree, leaf_to_task in zip(trees, tasks)
            )
            chunks = blocks.flatMap(partial(_split_block_by_subtree, trees, tasks))
            subtree_nodes = (
                spark.createDataFrame(chunks, _SUBTREE_CHUNK_SCHEMA)
                .repartitionById(n_tasks, col("task"))
                .mapInArrow(
                    partial(_build_subtree_nodes, tree_factory, unit),
                    NUMBERED_NODE_SCHEMA,
                )
            )
            nodes = subtree_nodes.union(
                spark.createDataFrame(top_nodes, NUMBERED_NODE_SCHEMA).coalesce(1)
            )
            nodes = nodes.withColumn("prediction", _clip_to_target_range(blocks))
            # Partition by tree because scoring reads a few trees at a time.
            nodes.write.partitionBy("treeID").mode("append").parquet(path)


def compute_forest_errors(
    spark: SparkSession,
    draw: BlockSampler,
    n_rows: int,
    held_out: RDD,
    bins: Bins,
    weights: np.ndarray,
    max_depth: int,
    seed: int,
) -> np.ndarray:
    """Return the sum of squared errors on ``held_out`` blocks for each row of tree ``weights``.

    Held-out rows are co-partitioned with the training rows by subtree, so subtrees are never stored
    and never leave the task that grew them.
    """
    tree_factory = partial(GrowingTree, bins, max_depth=max_depth, one_in=3, seed=seed)
    output_dfs = []
    held_out_with_ids = held_out.zipWithUniqueId()
    for tree_ids in _batch_tree_ids(weights.shape[1], n_rows):
        trees = [tree_factory(tree_id) for tree_id in tree_ids]
        blocks = draw([(seed, tree_id) for tree_id in tree_ids])
        with _grow_top_levels(blocks, trees) as (unit, tasks, n_tasks):
            train_chunks = blocks.flatMap(
                partial(_split_block_by_subtree, trees, tasks)
            )
            held_out_chunks = held_out_with_ids.flatMap(
                partial(_split_held_out_by_subtree, trees, tasks)
            )
            subtree_outputs = (
                union_by_name(
                    spark.createDataFrame(chunks, _SUBTREE_CHUNK_SCHEMA)
                    for chunks in (train_chunks, held_out_chunks)
                )
                .repartitionById(n_tasks, col("task"))
                .mapInArrow(
                    partial(_predict_subtrees, tree_factory, unit), _OUTPUT_SCHEMA
                )
            )
            top_outputs = held_out_with_ids.flatMap(
                partial(_predict_top_levels, trees, tasks)
            )
            output_dfs += [
                materialize(subtree_outputs),
                spark.createDataFrame(top_outputs, _OUTPUT_SCHEMA),
            ]

    def aggregate_errors(block: pa.Table) -> pa.Table:
        return pa.table({"errors": [_block_squared_errors(weights, block)]})

    block_errors = (
        union_by_name(output_dfs)
        .groupBy("block")
        .applyInArrow(aggregate_errors, "errors array<double>")
    )
    return np.sum(sorted(row.errors for row in block_errors.collect()), axis=0)


def _batch_tree_ids(num_trees: int, n_rows: int) -> list[range]:
    batch_size = max(_NODES_PER_PASS * BRANCH_ROWS // n_rows, 1)
    return [
        range(num_trees)[start : start + batch_size]
        for start in range(0, num_trees, batch_size)
    ]


@contextmanager
def _grow_top_levels(
    blocks: RDD, trees: Sequence[GrowingTree]
) -> Iterator[tuple[float, list[dict[int, int]], int]]:
    """Split large nodes, then yield the quantization step, task assignments and task count."""
    with cached(blocks, _MAX_BOOTSTRAP_COUNT) as unit:
        grow_levels(blocks, unit, trees, BRANCH_ROWS)
        yield unit, *_assign_subtree_tasks(trees)


def _clip_to_target_range(blocks: RDD) -> Column:
    """Clip ``prediction`` to the range of the targets, which rounding could otherwise exceed."""
    extrema = blocks.flatMap(
        lambda block: [block[1].min().item(), block[1].max().item()]
    ).collect()
    return least(greatest("prediction", lit(min(extrema))), lit(max(extrema)))


def _assign_subtree_tasks(
    trees: Sequence[GrowingTree],
) -> tuple[list[dict[int, int]], int]:
    """Return a mapping from unfinished leaf to task id for each tree, and the number of tasks."""
    tasks = []
    n_rows = 0
    rows_per_task = _SUBTREES_PER_TASK * BRANCH_ROWS
    for tree in trees:
        leaves = np.flatnonzero(tree.slots < 0)
        tasks.append({})
        # A leaf that is the root or a large node was already evaluated and has no valid split.
        is_unevaluated = (leaves > 0) & ~tree.may_split(leaves, BRANCH_ROWS)
        for leaf in leaves[is_unevaluated & tree.may_split(leaves)].tolist():
            tasks[-1][leaf] = n_rows // rows_per_task
            n_rows += int(tree.tallies[leaf].real)
    return tasks, n_rows // rows_per_task + 1


def _split_block_by_subtree(
    trees: Sequence[GrowingTree], tasks: Sequence[Mapping[int, int]], block: Block
) -> Iterator[tuple]:
    """Yield the block's bootstrap-sampled rows as one chunk per subtree."""
    packed, targets, sample_counts_by_tree = block
    row_major = packed.T.copy()
    for tree, leaf_to_task, sample_counts in zip(trees, tasks, sample_counts_by_tree):
        for leaf, rows in _group_rows_by_leaf(
            tree.leaves_of(packed), np.flatnonzero(sample_counts)
        ):
            if leaf in leaf_to_task:
                fields = (
                    field[rows].tobytes()
                    for field in (row_major, targets, sample_counts)
                )
                yield leaf_to_task[leaf], tree.tree_id, int(
                    tree.numbers[leaf]
                ), *fields, None, None


def _split_held_out_by_subtree(
    trees: Sequence[GrowingTree],
    tasks: Sequence[Mapping[int, int]],
    numbered: tuple[Block, int],
) -> Iterator[tuple]:
    """Yield a held-out block's rows, without sampling, as one chunk per subtree."""
    (packed, targets, _), block_id = numbered
    row_major = packed.T.copy()
    row_indices = np.arange(len(targets), dtype=np.int32)
    for tree, leaf_to_task in zip(trees, tasks):
        for leaf, rows in _group_rows_by_leaf(tree.leaves_of(packed), row_indices):
            if leaf in leaf_to_task:
                subtree_key = leaf_to_task[leaf], tree.tree_id, int(tree.numbers[leaf])
                yield *subtree_key, row_major[
                    rows
                ].tobytes(), None, None, block_id, rows.tobytes()


def _predict_top_levels(
    trees: Sequence[GrowingTree],
    tasks: Sequence[Mapping[int, int]],
    numbered: tuple[Block, int],
) -> Iterator[tuple]:
    """Yield predictions for rows that reach no subtree, plus the block's targets for tree 0."""
    (packed, targets, _), block_id = numbered
    row_indices = np.arange(len(targets), dtype=np.int32)
    for tree, leaf_to_task in zip(trees, tasks):
        if not tree.tree_id:
            yield block_id, _TARGETS_TREE_ID, row_indices.tobytes(), targets.tobytes()
        leaves = tree.leaves_of(packed)
        rows = row_indices[~np.isin(leaves, list(leaf_to_task))]
        yield block_id, tree.tree_id, rows.tobytes(), tree.values()[
            leaves[rows]
        ].tobytes()


def _group_rows_by_leaf(
    leaves: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    rows = rows[
        leaves[rows].astype(np.min_scalar_type(leaves.max())).argsort(kind="stable")
    ]
    starts = np.flatnonzero(np.diff(leaves[rows], prepend=-1))
    return zip(leaves[rows[starts]].tolist(), np.split(rows, starts[1:]))


def _build_subtree_nodes(
    plant: Callable[..., GrowingTree], unit: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (tree.to_arrow() for tree, _ in _grow_subtrees(plant, unit, batches))


def _predict_subtrees(
    plant: Callable[..., GrowingTree], unit: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, held_out_chunks in _grow_subtrees(plant, unit, batches):
        for packed, block_id, row_indices in held_out_chunks:
            leaves = tree.leaves_of_unpacked(
                tree.bins.unpack(_columns(tree.bins, packed))
            )
            fields = (
                [block_id],
                [tree.tree_id],
                [row_indices],
                [tree.values()[leaves].tobytes()],
            )
            yield pa.record_batch(
                list(fields), ["block", "tree_id", "places", "outputs"]
            )


def _block_squared_errors(weights: np.ndarray, block: pa.Table) -> np.ndarray:
    chunks = (
        block.sort_by("tree_id").select(["tree_id", "places", "outputs"]).to_pydict()
    )
    (_, _, targets), *chunks = zip(*chunks.values())
    errors = np.tile(-np.frombuffer(targets), (len(weights), 1))
    for tree_id, row_indices, predictions in chunks:
        weighted = np.outer(weights[:, tree_id], np.frombuffer(predictions))
        errors[:, np.frombuffer(row_indices, np.int32)] += weighted
    return np.square(errors).sum(axis=1)


def _grow_subtrees(
    plant: Callable[..., GrowingTree], unit: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[GrowingTree, list[tuple]]]:
    """Grow each subtree in a partition and yield it with the held-out chunks routed to it."""
    train_chunks = defaultdict(list)
    held_out_chunks = defaultdict(list)
    for batch in batches:
        for (
            _,
            *subtree_key,
            packed,
            targets,
            sample_counts,
            block_id,
            row_indices,
        ) in zip(*batch.to_pydict().values()):
            if block_id is None:
                train_chunks[tuple(subtree_key)].append(
                    (packed, targets, sample_counts)
                )
            else:
                held_out_chunks[tuple(subtree_key)].append(
                    (packed, block_id, row_indices)
                )
    for (tree_id, root), chunks in sorted(train_chunks.items()):
        packed, targets, sample_counts = map(b"".join, zip(*chunks))
        tree = plant(tree_id, root=root)
        row_stats = compute_row_stats(
            np.frombuffer(targets), np.frombuffer(sample_counts, np.uint8), unit
        )
        _grow_subtree(tree, _columns(tree.bins, packed), row_stats)
        yield tree, held_out_chunks[tree_id, root]


def _columns(bins: Bins, row_major: bytes) -> np.ndarray:
    return (
        np.frombuffer(row_major, bins.data_type)
        .reshape(-1, len(bins.column_sizes))
        .T.copy()
    )


def _grow_subtree(tree: GrowingTree, packed: np.ndarray, tallies: np.ndarray) -> None:
    """Grow a subtree level by level, choosing how to compute split gains by each node's size."""
    bins, binned = tree.bins, tree.bins.unpack(packed)
    rows = np.arange(len(binned))
    row_nodes = np.zeros(len(binned), np.intp)
    large_nodes = row_nodes[:1]
    full_hists = bins.histograms(packed, tallies, row_nodes, 1)
    while len(rows):
        node_starts = np.flatnonzero(np.diff(row_nodes, prepend=-1))
        nodes = row_nodes[node_starts]
        counts = np.diff(node_starts, append=len(row_nodes))
        candidate_features = tree.draw_features(len(nodes))
        is_large = np.isin(nodes, large_nodes)
        gains = np.zeros(candidate_features.shape)

        offsets = (
            bins.starts[candidate_features[is_large]]
            + full_hists.shape[1] * large_nodes.argsort()[:, None]
        )
        gains[is_large] = find_best_splits(
            bins, candidate_features[is_large], offsets, full_hists.ravel()
        )[0]
        selected = ~is_large & (counts > _FEW_ROWS)
        selected_rows = rows[selected.repeat(counts)]
        candidate_hists = _tally_tried(
            bins,
            binned,
            tallies,
            selected_rows,
            counts[selected],
            candidate_features[selected],
        )
        gains[selected] = find_best_splits(
            bins, candidate_features[selected], *candidate_hists
        )[0]
        for count in np.unique(counts[counts <= _FEW_ROWS]):
            selected = np.flatnonzero(counts == count)
            selected_rows = rows[node_starts[selected] + np.arange(count)[:, None]]
            features = candidate_features[selected]
            values = binned.take(selected_rows[..., None] * binned.shape[1] + features)
            gains[selected] = compute_small_node_gains(
                values, bins.is_categorical[features], tallies[selected_rows]
            )

        best_features = np.take_along_axis(
            candidate_features, gains.argmax(axis=1, keepdims=True), axis=1
        )
        was_split = tree.split(
            nodes,
            best_features,
            *_tally_tried(bins, binned, tallies, rows, counts, best_features),
        )
        row_nodes = (
            tree.left[row_nodes]
            + tree.goes_right[row_nodes, binned[rows, tree.slots[row_nodes]]]
        )
        node_sizes = np.bincount(row_nodes, minlength=len(tree.left))
        is_splittable = (node_sizes > 1) & tree.may_split(np.arange(len(node_sizes)))
        is_splittable[nodes[~was_split]] = False

        has_split = tree.slots[large_nodes] >= 0
        left = tree.left[large_nodes[has_split]]
        stays_large = is_splittable & (node_sizes >= _MANY_ROWS)
        left_is_larger = node_sizes[left] > node_sizes[left + 1]
        siblings = np.array([left + left_is_larger, left + ~left_is_larger])
        parent_hists = full_hists[has_split][stays_large[siblings[1]]]
        siblings = siblings[:, stays_large[siblings[1]]]
        smaller_hists = (
            _compute_node_histograms(
                bins, packed, tallies, rows, row_nodes, siblings[0]
            )
            if len(parent_hists)
            else parent_hists
        )
        is_large_child = stays_large[siblings.ravel()]
        large_nodes = siblings.ravel()[is_large_child]
        full_hists = np.vstack([smaller_hists, parent_hists - smaller_hists])[
            is_large_child
        ]

        # Downcast the sort keys so that NumPy can use a linear-time radix sort.
        active_idx = np.flatnonzero(is_splittable[row_nodes])
        sort_keys = row_nodes.astype(np.min_scalar_type(len(node_sizes)))
        active_idx = active_idx[sort_keys[active_idx].argsort(kind="stable")]
        rows = rows[active_idx]
        row_nodes = row_nodes[active_idx]


def _compute_node_histograms(
    bins: Bins,
    packed: np.ndarray,
    tallies: np.ndarray,
    rows: np.ndarray,
    row_nodes: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Build histograms of all features for ``nodes``. ``row_nodes`` gives each row's node."""
    node_to_group = np.full(row_nodes.max() + 1, -1)
    node_to_group[nodes] = np.arange(len(nodes))
    groups = node_to_group[row_nodes]
    rows = rows[groups >= 0]
    groups = groups[groups >= 0]
    return bins.histograms(packed.take(rows, axis=1), tallies[rows], groups, len(nodes))


def _tally_tried(
    bins: Bins,
    binned: np.ndarray,
    tallies: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    tried: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened histograms of each node's candidate features, ``tried``.

    ``rows`` must be grouped by node, with ``counts`` giving the number of rows in each node.
    """
    sizes = bins.sizes.take(tried)
    groups = np.arange(len(counts)).repeat(counts)
    offsets = sizes.cumsum().reshape(sizes.shape) - sizes
    hists = np.zeros(sizes.sum(), complex)
    batch_size = _MAX_ENTRIES_PER_BATCH // tried.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        batch_groups = groups[start : start + batch_size]
        values = binned.take(
            tried.take(batch_groups, axis=0) + batch_rows[:, None] * binned.shape[1]
        )
        hist_indices = offsets.take(batch_groups, axis=0) + values
        np.add.at(
            hists, hist_indices.ravel(), tallies[batch_rows].repeat(tried.shape[1])
        )
    return offsets, hists
