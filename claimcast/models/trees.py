"""Batch and streaming inference for tree models of any size, stored as node tables.

Trees are compiled and broadcast one page at a time, so the driver never holds more than one page.
Scoring is a map with no shuffle, and it receives only the features used in splits.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode_outer,
    lpad,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from claimcast.functions.metrics import metric_aggregates
from claimcast.functions.missing import is_complete, is_finite
from claimcast.functions.records import to_json_record
from claimcast.models.features import FeatureSpace
from claimcast.models.tree_pages import TreePage
from claimcast.operators.moments import to_matrix
from claimcast.schema import feature_columns, is_categorical
from claimcast.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

NODE_SCHEMA = (
    "node_id bigint, model_name string, tree_no int, tree_weight double, node_depth int,"
    " feature string, threshold double, left_values array<string>, left_id bigint,"
    " right_id bigint, node_value double, n_rows bigint, gain double"
)


class Tree(NamedTuple):
    """Metadata for one tree in a model."""

    model_name: str
    tree_no: int
    weight: float


@dataclass(frozen=True)
class TreeModels:
    """The models loaded from one node table. Each predicts the weighted sum of its trees' outputs.

    A value goes left if it is at most the threshold or is in ``left_values``, so unknown
    categories go right. A claim is not scored if any ``required`` feature is null, NaN or infinite,
    even if no tree splits on that feature. By default all features are required.
    """

    space: FeatureSpace
    trees: tuple[Tree, ...]
    pages: tuple[Broadcast, ...]
    required: tuple[str, ...] | None = None

    @classmethod
    def from_table(
        cls,
        nodes_df: DataFrame,
        space: FeatureSpace | None = None,
        page_nodes: int = 500_000,
    ) -> "TreeModels":
        """Load models from a ``NODE_SCHEMA`` table. Claims reaching a missing node are not scored.

        If the training feature ``space`` is given, its encoding is used and only its features are
        required. Pages hold about ``page_nodes`` nodes each, and a tree never spans two pages.
        """
        required, space = space and space.names, space or _infer_feature_space(nodes_df)
        features = {name: space.labels.get(name) for name in space.names}
        tree_key = concat_ws(" ", "model_name", lpad("tree_no", 10, "0"))
        node_counts = dict(sorted(nodes_df.groupBy(tree_key).count().collect()))
        node_offsets = dict(
            zip(node_counts, accumulate(node_counts.values(), initial=0))
        )
        trees, pages = [], []
        for _, keys in groupby(
            node_counts, lambda key: node_offsets[key] // page_nodes
        ):
            nodes = (
                nodes_df.where(tree_key.isin(*keys))
                .drop("n_rows", "gain", "node_no")
                .toArrow()
            )
            nodes = nodes.sort_by(
                [("model_name", "ascending"), ("tree_no", "ascending")]
            )
            page = TreePage.of(nodes, features)
            if not page.is_whole:
                log.warning(
                    "The node table is damaged: its nodes do not form whole trees"
                )
            roots = nodes.select(["model_name", "tree_no", "tree_weight"]).take(
                page.roots
            )
            trees += (Tree(*root.values()) for root in roots.to_pylist())
            pages.append(nodes_df.sparkSession.sparkContext.broadcast(vars(page)))
        return cls(space, tuple(trees), tuple(pages), required)

    @property
    def names(self) -> list[str]:
        """The distinct model names."""
        return list(dict.fromkeys(tree.model_name for tree in self.trees))

    def score_each(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and each model's prediction as ``<model_name>_loss``."""
        tree_masks = [
            [tree.model_name == name for tree in self.trees] for name in self.names
        ]
        losses = (
            col("sums")[i].alias(f"{name}_loss") for i, name in enumerate(self.names)
        )
        return self.weighted_sums(self._inputs(claims, keep), tree_masks).select(
            *keep, *losses
        )

    def score(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``prediction``. Requires exactly one model."""
        if len(self.names) != 1:
            raise ValueError(f"Expected the nodes of one model, but found {self.names}")
        return self.score_each(claims, keep).toDF(*keep, "prediction")

    def score_or_record(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score like ``score``, also serialising each unscorable row to JSON in ``record``."""
        record = when(~self.can_score(claims), to_json_record(claims.columns))
        return self.score(claims.withColumn("record", record), [*keep, "record"])

    def can_score(self, claims: DataFrame) -> Column:
        """Return a boolean column that is true where all required features are valid."""
        return is_complete(claims, self.required or feature_columns(claims))

    def staged_errors(
        self, claims: DataFrame, averaged_models: Sequence[str] = ("rf",)
    ) -> DataFrame:
        """Compute each model's error using its first 1, 2, ... trees, in a single pass.

        The partial sums of ``averaged_models`` are divided by the cumulative tree weight.
        """
        stage_factors = []
        for last in self.trees:
            in_stage = np.array(
                [
                    t.model_name == last.model_name and t.tree_no <= last.tree_no
                    for t in self.trees
                ]
            )
            weight = in_stage @ [tree.weight for tree in self.trees]
            stage_factors.append(
                in_stage / (weight if last.model_name in averaged_models else 1)
            )
        errors_df = (
            self.weighted_sums(
                self._inputs(claims.where(is_finite("loss")), ["loss"]), stage_factors
            )
            .select("loss", posexplode("sums").alias("stage", "prediction"))
            .groupBy("stage")
            .agg(*metric_aggregates("n_rows", "rmse", "mae"))
        )
        rows = [
            (stage, tree.model_name, tree.tree_no)
            for stage, tree in enumerate(self.trees)
        ]
        stages_df = create_small_dataframe(
            claims.sparkSession, rows, "stage int, model_name string, n_trees int"
        )
        return (
            stages_df.join(errors_df, "stage", "left")
            .drop("stage")
            .fillna(0, ["n_rows"])
        )

    def partial_dependence(
        self, claims: DataFrame, feature: str, values: Sequence[float]
    ) -> DataFrame:
        """Compute each model's mean prediction with a continuous feature set to each of ``values``.

        Rows are not duplicated per value, and most of each tree is traversed once for all values.
        """
        if feature in self.space.labels:
            raise ValueError(f"{feature} is not continuous")
        slot = (*self.space.names, feature).index(feature)
        model_names = [tree.model_name for tree in self.trees]
        sum_batches = partial(
            _sum_partial_dependence,
            self.pages,
            model_names,
            slot,
            np.array(values, float),
        )
        schema = "model_name string, step int, n_rows bigint, total double"
        sums_df = self._inputs(claims, []).mapInArrow(sum_batches, schema)
        zero_rows = [
            (name, step, 0, 0.0) for name in self.names for step in range(len(values))
        ]
        return (
            sums_df.union(
                create_small_dataframe(claims.sparkSession, zero_rows, schema)
            )
            .groupBy("model_name", "step")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                try_divide(F.sum("total"), F.sum("n_rows")).alias("avg_prediction"),
            )
        )

    def weighted_sums(
        self, inputs_df: DataFrame, factors: Sequence[Sequence[float]]
    ) -> DataFrame:
        """Replace the ``features`` and ``complete`` columns with the array column ``sums``.

        ``features`` must be encoded with ``space``. ``sums`` holds one weighted sum of tree outputs
        per row of ``factors``, and is null where ``complete`` is false.
        """
        schema = inputs_df.drop("complete", "features").schema.add(
            "sums", ArrayType(DoubleType())
        )
        append_sums = partial(
            _append_weighted_sums, self.pages, np.array(factors, float)
        )
        return inputs_df.mapInArrow(append_sums, schema)

    def release(self) -> None:
        """Destroy the broadcast pages. The models cannot be used for scoring afterwards."""
        for page in self.pages:
            page.destroy()

    def _inputs(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        flagged_df = claims.withColumn("complete", self.can_score(claims))
        return self.space.assemble(flagged_df, [*keep, "complete"])


def aggregate_split_gains(nodes_df: DataFrame, by: str = "model_name") -> DataFrame:
    """Sum the squared error reduction as ``removed``, per model or tree and split feature."""
    return (
        nodes_df.where(col("feature").isNotNull())
        .groupBy(by, "feature")
        .agg(F.sum(col("gain") * col("n_rows")).alias("removed"))
    )


def _infer_feature_space(nodes_df: DataFrame) -> FeatureSpace:
    splits_df = nodes_df.where("feature IS NOT NULL").select(
        "feature", explode_outer("left_values")
    )
    values = defaultdict(set)
    for feature, value in splits_df.distinct().collect():
        values[feature].add(value)
    labels = {
        name: tuple(sorted(values[name] - {None}))
        for name in values
        if is_categorical(name)
    }
    return FeatureSpace(tuple(sorted(values)), labels)


def _iter_trees(pages: Sequence[Broadcast]) -> Iterator[tuple[TreePage, int]]:
    for broadcast in pages:
        page = TreePage(**broadcast.value)
        yield from ((page, root) for root in page.roots)


def _extract_complete_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the batch's complete rows and the feature matrix for those rows."""
    complete_mask = batch["complete"].to_numpy(zero_copy_only=False)
    return complete_mask, to_matrix(batch["features"])[complete_mask]


def _append_weighted_sums(
    pages: Sequence[Broadcast], factors: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        complete_mask, features = _extract_complete_features(batch)
        outputs = (page.outputs(root, features) for page, root in _iter_trees(pages))
        sums = np.full((len(batch), len(factors)), np.nan)
        sums[complete_mask] = sum(map(np.outer, outputs, factors.T))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(factors)
        null_mask = pa.array(np.isnan(sums).any(axis=1))
        sums_column = pa.ListArray.from_arrays(offsets, sums.ravel(), mask=null_mask)
        yield batch.drop_columns(["complete", "features"]).append_column(
            "sums", sums_column
        )


def _sum_partial_dependence(
    pages: Sequence[Broadcast],
    owners: Sequence[str],
    varied: int,
    values: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {name: np.zeros(len(values)) for name in owners}
    n_rows = 0
    sort_order = np.argsort(values).astype(np.int32)
    for batch in filter(len, batches):
        _, features = _extract_complete_features(batch)
        n_rows += len(features)
        for name, (page, root) in zip(owners, _iter_trees(pages)):
            totals[name] += page.totals(root, features, varied, values[sort_order])
    for name, total in totals.items():
        yield pa.record_batch(
            {
                "model_name": [name] * len(values),
                "step": sort_order,
                "n_rows": [n_rows] * len(values),
                "total": total,
            }
        )
