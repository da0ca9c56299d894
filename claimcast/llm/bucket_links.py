"""Cluster the sets in each bucket by exact Jaccard similarity without enumerating all pairs.

Each member is first compared with its bucket's leader, which resolves a group of duplicates of any
size in linear time. In buckets that still contain multiple components, an exact upper bound prunes
the members that cannot match another component, and the rest are compared in tiles of bounded
size. The result is identical to an all-pairs comparison within each bucket.

Per-bucket and per-shingle aggregates are always materialized before being joined back. Both sides
of the join are then plain shuffles, so Spark can split skewed keys across as many tasks as needed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimcast.llm.components import connected_components, with_component
from claimcast.llm.ragged import Ragged
from claimcast.sources.folders import materialize

# A tile compares two blocks. These are approximate limits on the shingles and sets per block.
SHINGLES_PER_BLOCK = 500_000
BLOCK_SETS = 1_000
_SHINGLES_PER_MATMUL = 4096
_EDGE_SCHEMA = "node bigint, other bigint"


def find_similarity_components(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and ``component`` for the graph of similar nodes that share a bucket.

    ``members`` has ``bucket``, ``node``, ``n_shingles`` and ``centrality`` (the total size of the
    node's buckets). ``shingle_sets`` has the ``shingles`` of each ``node``. A node that is the root
    of its component may be omitted.
    """
    components = connected_components(
        _find_leader_edges(members, shingle_sets, threshold)
    )
    unresolved = materialize(
        _filter_multi_component_buckets(with_component(members, components))
    )
    candidates = materialize(
        unresolved.join(
            _prune_candidate_nodes(unresolved, shingle_sets, threshold),
            "node",
            "left_semi",
        )
    )
    merged = connected_components(
        _find_cross_component_edges(candidates, shingle_sets, threshold)
    )
    return materialize(
        with_component(components, merged, "component").unionByName(merged)
    )


def _meets_jaccard_threshold(intersection_size, size, other_size, threshold: Fraction):
    """Check whether the Jaccard similarity meets the threshold. Accepts Columns or arrays."""
    return (
        intersection_size * threshold.denominator
        >= (size + other_size - intersection_size) * threshold.numerator
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return an edge from each member to its bucket's leader if they meet the threshold.

    The leader is the member with the highest centrality, because an original document shares the
    most buckets with its duplicates.
    """
    leader = F.max(struct("centrality", "node"))["node"].alias("other")
    leaders = materialize(members.groupBy("bucket").agg(leader))
    pairs = (
        members.join(leaders, "bucket").where("node != other").select("node", "other")
    )
    pair_shingles = (
        pairs.distinct()
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("other", "others"), "other")
    )
    arrays = array_intersect("shingles", "others"), "shingles", "others"
    sizes = (F.size(array).cast("long") for array in arrays)
    return pair_shingles.where(_meets_jaccard_threshold(*sizes, threshold)).select(
        "node", "other"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket's ``smallest`` set size."""
    multi_component_buckets = materialize(
        members.groupBy("bucket")
        .agg(
            (F.min("component") != F.max("component")).alias("divided"),
            F.min("n_shingles").alias("smallest"),
        )
        .where("divided")
    )
    return members.join(multi_component_buckets, "bucket").drop("divided", "centrality")


def _prune_candidate_nodes(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match.

    This prunes documents that only have a passage in common, regardless of how many there are.
    """
    nodes = members.groupBy("node", "component", "n_shingles").agg(
        F.min("smallest").alias("smallest")
    )
    node_shingles = nodes.join(shingle_sets, "node").select(
        "node", "component", explode("shingles").alias("hash")
    )
    shared_shingles = materialize(
        node_shingles.groupBy("hash")
        .agg((F.min("component") != F.max("component")).alias("widespread"))
        .where("widespread")
    )
    shared_counts = node_shingles.join(shared_shingles, "hash").groupBy("node").count()
    best_case_size = greatest("smallest", "count")
    can_match = _meets_jaccard_threshold(
        col("count"), col("n_shingles"), best_case_size, threshold
    )
    return nodes.join(shared_counts, "node").where(can_match).select("node")


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between different components within each bucket.

    Members are hashed into blocks, with those outside the bucket's ``main`` (largest) component in
    the lowest-numbered blocks. A tile pairs one of these outside blocks with itself or a later
    block, so members of the main component are never compared with each other.
    """
    load = greatest(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_SETS))
    buckets = materialize(
        members.groupBy("bucket", "component")
        .agg(F.sum(load).alias("load"), bit_xor(xxhash64("node")).alias("roster"))
        .groupBy("bucket")
        .agg(
            max_by("component", "load").alias("main"),
            ceil(F.max("load")).alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outside_blocks"),
            bit_xor("roster").alias("roster"),
        )
        .where("outside_blocks > 0")
        .dropDuplicates(["main", "roster"])
    )
    n_outside = col("outside_blocks")
    n_main = col("main_blocks")
    node_hash = xxhash64("node")
    in_main = col("component") == col("main")
    block = when(in_main, n_outside + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_outside)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, n_outside).otherwise(n_outside + n_main) - 1
    )
    return (
        members.join(buckets, "bucket")
        .select(
            "bucket",
            "node",
            "component",
            block.alias("block"),
            paired_blocks.alias("partners"),
        )
        .join(shingle_sets, "node")
        .select(
            "bucket",
            "component",
            "shingles",
            "block",
            explode("partners").alias("partner"),
        )
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .applyInArrow(
            lambda key, tile: _find_tile_edges(threshold, key, tile), _EDGE_SCHEMA
        )
    )


def _find_tile_edges(threshold: Fraction, key: tuple, tile: pa.Table) -> pa.Table:
    """Return spanning edges that connect the matching components of a tile's two blocks."""
    blocks = [tile.filter(pc.equal(tile["block"], block)) for block in key[1:]]
    left, right = (
        Ragged.from_arrow(block["shingles"].combine_chunks()) for block in blocks
    )
    is_similar = _meets_jaccard_threshold(
        _compute_intersection_sizes(left, right),
        left.lengths[:, None],
        right.lengths,
        threshold,
    )
    components = np.concatenate([block["component"].to_numpy() for block in blocks])
    roots = components.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        connected_roots = np.append(roots[len(left) :][is_similar[row]], roots[row])
        roots[np.isin(roots, connected_roots)] = connected_roots.min()
    is_merged = roots != components
    return pa.table({"node": components[is_merged], "other": roots[is_merged]})


def _compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every left/right pair by multiplying indicator matrices."""
    shared_shingles = np.intersect1d(left.values, right.values)
    coordinates = []
    for shingle_sets in (left, right):
        shingle_sets = shingle_sets.where(np.isin(shingle_sets.values, shared_shingles))
        coordinates.append(
            (
                len(shingle_sets),
                shingle_sets.owners(),
                np.searchsorted(shared_shingles, shingle_sets.values),
            )
        )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, len(shared_shingles) - start)
        matrices = []
        for height, rows, columns in coordinates:
            in_chunk = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes
