"""Export Spark ML tree models to a node table with feature names and category labels."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from claimcast.functions import sql
from claimcast.models.features import FeatureSpace
from claimcast.models.trees import NODE_SCHEMA
from claimcast.operators.reshape import union_by_name

# node_no is 1 for a root; the children of node n are 2n on the left and 2n + 1 on the right.
EXPORT_SCHEMA = f"{NODE_SCHEMA}, node_no bigint"
# slot is the feature index (-1 for a leaf). cut holds the threshold or the left category codes.
NUMBERED_NODE_SCHEMA = (
    "treeID int, node_no bigint, prediction double, rawCount bigint, gain double, slot int,"
    " cut array<double>"
)
# Spark ML limits tree depth to 30, so a tree's node numbers stay below this value.
_IDS_PER_TREE = 2**31
_SPARK_ML_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, rawCount: bigint, gain: double,"
    " leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def read_saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of the Spark ML model saved at ``path``, each with its ``treeID``."""
    return (
        spark.read.schema(_SPARK_ML_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )


def union_trees(parts: Iterable[tuple[DataFrame, Sequence[int]]]) -> DataFrame:
    """Union the listed trees of each table, renumbered from 0. The first column is the tree id."""
    dfs, n_trees = [], 0
    for df, tree_ids in parts:
        tree_id_col = df.columns[0]
        tree_index = (
            array_position(lit(list(tree_ids)), col(tree_id_col)).cast("int") - 1
        )
        dfs.append(
            df.where(tree_index >= 0).withColumn(tree_id_col, tree_index + n_trees)
        )
        n_trees += len(tree_ids)
    return union_by_name(dfs)


def number_nodes(saved_nodes: DataFrame) -> DataFrame:
    """Convert the output of ``read_saved_nodes`` to ``NUMBERED_NODE_SCHEMA``."""
    numbered_nodes = saved_nodes.groupBy("treeID").applyInArrow(
        _number_tree_nodes, saved_nodes.schema.toNullable().add("node_no", "long")
    )
    split_exprs = "split.featureIndex AS slot", "split.leftCategoriesOrThreshold AS cut"
    return numbered_nodes.selectExpr(
        "treeID", "node_no", "prediction", "rawCount", "gain", *split_exprs
    )


def build_node_table(
    numbered_nodes: DataFrame,
    space: FeatureSpace,
    model_name: str,
    tree_weights: Sequence[float],
) -> DataFrame:
    """Convert nodes from ``NUMBERED_NODE_SCHEMA`` to ``EXPORT_SCHEMA``."""
    names_expr = sql.array(map(sql.text, space.names))
    labels_expr = sql.array(
        sql.array(map(sql.text, space.labels[name])) if name in space.labels else "NULL"
        for name in space.names
    )
    return numbered_nodes.selectExpr(
        "*",
        "treeID + 1 AS tree_no",
        f"(treeID + 1) * {_IDS_PER_TREE} AS first_id",
        f"get(CAST({labels_expr} AS array<array<string>>), slot) AS labels",
    ).selectExpr(
        "first_id + node_no AS node_id",
        f"{sql.text(model_name)} AS model_name",
        "tree_no",
        f"{tree_weight(tree_weights)} AS tree_weight",
        "length(bin(node_no)) - 1 AS node_depth",
        f"get({names_expr}, slot) AS feature",
        "IF(labels IS NULL, get(cut, 0), NULL) AS threshold",
        "IF(labels IS NULL, NULL, sort_array(transform(cut, c -> labels[int(c)]))) AS left_values",
        "IF(slot < 0, NULL, first_id + 2 * node_no) AS left_id",
        "IF(slot < 0, NULL, first_id + 2 * node_no + 1) AS right_id",
        "prediction AS node_value",
        "rawCount AS n_rows",
        "IF(slot < 0, NULL, gain) AS gain",
        "node_no",
    )


def tree_weight(tree_weights: Sequence[float]) -> str:
    """Return a SQL expression that looks up a tree's weight by ``tree_no``."""
    return f"{sql.array(map(sql.number, tree_weights))}[tree_no - 1]"


def _number_tree_nodes(tree: pa.Table) -> pa.Table:
    """Add ``node_no`` to one tree, level by level. Saved ids are consecutive from the root at 0."""
    tree = tree.sort_by("id")
    left = tree["leftChild"].to_numpy()
    right = tree["rightChild"].to_numpy()
    node_nos = np.ones(len(tree), np.int64)
    frontier = np.zeros(1, np.int32)
    while len(frontier := frontier[left[frontier] >= 0]):
        node_nos[left[frontier]], node_nos[right[frontier]] = (
            2 * node_nos[frontier],
            2 * node_nos[frontier] + 1,
        )
        frontier = np.append(left[frontier], right[frontier])
    return tree.append_column("node_no", pa.array(node_nos))
