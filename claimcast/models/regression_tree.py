"""A shallow, interpretable regression tree with exact thresholds and deterministic tie-breaking.

Spark ML samples its split thresholds, so its trees depend on partitioning. This tree is built with
one aggregation per level: the row count and total loss for every node, feature and bin.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    format_string,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    struct,
    try_divide,
    when,
)

from claimcast.functions import sql
from claimcast.models.features import FeatureSpace
from claimcast.operators.profiling import exact_bin_edges
from claimcast.operators.skew import ensure_min_parallelism
from claimcast.sources.folders import materialize
from claimcast.sources.tables import create_small_dataframe

TREE_SCHEMA = (
    "node_no int, n_rows bigint, avg_loss double, feature string, threshold double,"
    " left_values array<string>"
)
# Floating-point sums depend on summation order, so values matching to this precision are equal.
_ROUNDING_DIGITS = 12
_TOLERANCE = 10.0**-_ROUNDING_DIGITS


class _Bin(NamedTuple):
    """A node's row count and total loss for one category or one continuous feature interval."""

    code: int
    n_rows: int
    total: float


@dataclass(frozen=True)
class _Split:
    slot: int
    left: Sequence[_Bin]
    right: Sequence[_Bin]


def grow_tree(
    claims: DataFrame,
    space: FeatureSpace,
    max_depth: int = 5,
    n_bins: int = 23,
    min_rows: int = 20,
) -> DataFrame:
    """Fit a regression tree on labelled claims that have no missing values.

    The root is node 1, and the children of node n are 2n and 2n + 1. Each node uses the split that
    most reduces squared error while leaving at least ``min_rows`` on each side. Ties are broken by
    feature order, then by the lowest split point.
    """
    sorted_labels = {
        name: tuple(sorted(labels)) for name, labels in space.labels.items()
    }
    space = FeatureSpace(space.names, sorted_labels)
    binned_df, edges = _bin_features(claims, space, n_bins)
    n_rows, mean_loss = binned_df.agg(count("*"), avg("loss")).first()
    stats = {1: (n_rows, mean_loss)} if n_rows else {}
    splits: dict[int, _Split] = {}
    for depth in range(max_depth):
        level_nodes = [
            node
            for node in stats
            if node >= 2 ** depth and stats[node][0] >= 2 * min_rows
        ]
        routed_df = binned_df.withColumn("node", _route_to_node(splits))
        for node, split in _find_best_splits(
            routed_df, space, level_nodes, min_rows
        ).items():
            splits[node] = split
            stats[2 * node], stats[2 * node + 1] = _size(split.left), _size(split.right)
    rows = [
        (n, *stats[n], *_describe_split(splits.get(n), space, edges))
        for n in sorted(stats)
    ]
    return create_small_dataframe(claims.sparkSession, rows, TREE_SCHEMA)


def _bin_features(
    claims: DataFrame, space: FeatureSpace, n_bins: int
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Return a DataFrame of ``loss`` and ``codes``, and the bin edges of the continuous features.

    A continuous value's code is its bin index: the number of its feature's edges that it exceeds.
    """
    categorical = space.select([name for name in space.names if name in space.labels])
    continuous = [name for name in space.names if name not in space.labels]
    assembled_df = categorical.assemble(claims, keep=["loss", *continuous])
    compact_df = assembled_df.withColumn("features", col("features").cast("array<int>"))
    encoded_df = materialize(ensure_min_parallelism(compact_df))
    edges = (
        dict(exact_bin_edges(encoded_df, continuous, n_bins).collect())
        if continuous
        else {}
    )
    exprs = []
    for is_categorical, group in groupby(
        space.names, lambda name: name in space.labels
    ):
        names = list(group)
        if is_categorical:
            exprs.append(
                f"slice(features, {categorical.names.index(names[0]) + 1}, {len(names)})"
            )
        else:
            exprs.append(
                sql.array(_bin_index_sql(name, edges.get(name, [])) for name in names)
            )
    codes_sql = sql.split_codegen_methods(f"concat({', '.join(exprs)})")
    return materialize(encoded_df.selectExpr("loss", f"{codes_sql} AS codes")), edges


def _bin_index_sql(column: str, edges: Sequence[float], offset: int = 0) -> str:
    """Build SQL that finds a value's bin index by binary search over the sorted edges."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    lower_sql = _bin_index_sql(column, edges[:middle], offset)
    upper_sql = _bin_index_sql(column, edges[middle + 1 :], offset + middle + 1)
    return f"IF({sql.name(column)} <= {sql.number(edges[middle])}, {lower_sql}, {upper_sql})"


def _route_to_node(splits: Mapping[int, _Split], node: int = 1) -> Column:
    if node not in splits:
        return lit(node)
    left_codes = ", ".join(str(bin_.code) for bin_ in splits[node].left)
    goes_left = expr(f"codes[{splits[node].slot}] IN ({left_codes})")
    left = _route_to_node(splits, 2 * node)
    right = _route_to_node(splits, 2 * node + 1)
    return when(goes_left, left).otherwise(right)


def _find_best_splits(
    binned_df: DataFrame, space: FeatureSpace, level_nodes: list[int], min_rows: int
) -> dict[int, _Split]:
    """Return the best split for each node in ``level_nodes`` that has a valid one.

    Only the selected feature's bins are collected to the driver. Continuous bins are scanned in
    ascending order; categories are ordered by mean loss, then by code.
    """
    is_categorical = lit([name in space.labels for name in space.names])[col("slot")]
    mean = format_string(f"%.{_ROUNDING_DIGITS}e", col("total") / col("n_rows")).cast(
        "double"
    )
    node_window = Window.partitionBy("node")
    feature_window = Window.partitionBy("node", "slot")
    ordered_window = feature_window.orderBy(when(is_categorical, mean), "code")
    n_left, total_left = (
        F.sum(column).over(ordered_window) for column in ("n_rows", "total")
    )
    n_right = F.sum("n_rows").over(feature_window) - n_left
    avg_left = total_left / n_left
    avg_right = try_divide(F.sum("total").over(feature_window) - total_left, n_right)
    means_differ = F.abs(avg_left - avg_right) > _TOLERANCE * greatest(
        F.abs(avg_left), F.abs(avg_right)
    )
    gain = n_left / (n_left + n_right) * n_right * (avg_left - avg_right) ** 2
    gain = when((least(n_left, n_right) >= min_rows) & means_differ, gain)
    is_best = col("gain") >= F.max("gain").over(node_window) * (1 - _TOLERANCE)
    bins_df = (
        binned_df.where(col("node").isin(level_nodes))
        .select("node", "loss", posexplode_outer("codes").alias("slot", "code"))
        .groupBy("node", "slot", "code")
        .agg(count("*").alias("n_rows"), F.sum("loss").alias("total"))
        .withColumns({"place": row_number().over(ordered_window), "gain": gain})
        .withColumn("best", when(is_best, struct("slot", "place")))
        .withColumn("best", F.min("best").over(node_window))
        .where("slot = best.slot")
        .select("node", "place", "best", "code", "n_rows", "total")
    )
    splits = {}
    for (node_no, best), rows in groupby(
        sorted(bins_df.collect()), lambda row: (row.node, row.best)
    ):
        bins = [_Bin(row.code, row.n_rows, row.total) for row in rows]
        splits[node_no] = _Split(best.slot, bins[: best.place], bins[best.place :])
    return splits


def _size(bins: Sequence[_Bin]) -> tuple[int, float]:
    n_rows = sum(bin_.n_rows for bin_ in bins)
    return n_rows, math.fsum(bin_.total for bin_ in bins) / n_rows


def _describe_split(
    split: _Split | None, space: FeatureSpace, edges: Mapping[str, list[float]]
) -> tuple[str | None, float | None, list[str] | None]:
    """Return a node's ``feature``, ``threshold`` and ``left_values``."""
    if split is None:
        return None, None, None
    name = space.names[split.slot]
    if name in space.labels:
        return name, None, sorted(space.labels[name][bin_.code] for bin_ in split.left)
    return name, edges[name][split.left[-1].code], None
