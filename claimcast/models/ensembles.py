"""Gradient-boosted trees and random forests, trained on claims that are encoded only once.

Spark ML builds trees in driver memory. Models are therefore trained in parts, with concurrency
limited by the driver heap. Each finished part is saved and released, and predictions and feature
importances are computed from the saved nodes.

Spark ML also shuffles a histogram for every node from every partition. Above ``MAX_STOCK_ROWS``,
the same type of model is trained on packed bins instead; see ``binned_rows`` and ``branches``.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import ClassVar, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from claimcast.functions import sql
from claimcast.functions.draws import SEED
from claimcast.models.binned_rows import (
    BLOCK_ROWS,
    BlockSampler,
    PackedRows,
    binned_blocks,
    fit_boosted_trees,
)
from claimcast.models.bins import (
    Bins,
    merge_bin_boundaries,
    fit_bins,
    fit_bins_for_configs,
)
from claimcast.models.branches import write_forest
from claimcast.models.export import (
    EXPORT_SCHEMA,
    NUMBERED_NODE_SCHEMA,
    build_node_table,
    number_nodes,
    read_saved_nodes,
    union_trees,
    tree_weight,
)
from claimcast.models.features import FeatureSpace
from claimcast.models.heap import HeapBudget
from claimcast.models.trees import TreeModels, aggregate_split_gains
from claimcast.operators.skew import count_duplicates, expand_duplicates
from claimcast.sources.folders import materialize, scratch_path
from claimcast.sources.tables import create_small_dataframe

# Target bytes of feature data per partition, used when no partition count is given.
PARTITION_BYTES = 32 * 2**20
# Row limit for Spark ML's built-in estimators. Larger datasets are packed into bins.
MAX_STOCK_ROWS = 50_000

# The driver holds the histograms for a whole level of a boosted tree, which double with each level.
_MAX_PACKED_BOOSTING_DEPTH = 12
_MAX_CONCURRENT_FITS = 15
_REPORTED_PARAMS = (
    "maxIter stepSize lossType maxDepth maxBins bootstrap subsamplingRate featureSubsetStrategy"
    " impurity minInstancesPerNode minInfoGain seed"
).split()

Result = TypeVar("Result")


@dataclass(frozen=True)
class Boosting:
    """Settings for squared-loss boosting. The first tree has weight 1, the rest ``step_size``."""

    name: ClassVar[str] = "gbt"
    num_trees: int = 10
    max_depth: int = 10
    max_bins: int = 30
    step_size: float = 0.1
    seed: int = SEED

    def parts(self) -> list["Boosting"]:
        """Return a single part, because each tree depends on the previous ones."""
        return [self]

    def estimator(self) -> GBTRegressor:
        """Build the Spark ML estimator for these settings."""
        return GBTRegressor(
            maxIter=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=self.step_size,
            # Every task is serialised with all the trees trained since the last checkpoint.
            checkpointInterval=3,
            seed=self.seed,
        )

    def tree_weights(self, size: int) -> list[float]:
        """Return the weight of each tree in a model of the first ``size`` trees."""
        return [1.0] + [self.step_size] * (size - 1)


@dataclass(frozen=True)
class Forest:
    """Settings for averaged bootstrapped trees that sample a third of the features per node."""

    name: ClassVar[str] = "rf"
    num_trees: int = 15
    max_depth: int = 20
    max_bins: int = 30
    trees_per_part: int = 2
    seed: int = SEED

    def parts(self) -> list["Forest"]:
        """Split into independent forests of ``trees_per_part`` trees that can train concurrently.

        Spark ML adds the partition index to the seed, so the parts' seeds are spaced far apart.
        """
        return [
            replace(
                self,
                num_trees=min(self.trees_per_part, self.num_trees - first_tree),
                seed=self.seed + (first_tree << 32),
            )
            for first_tree in range(0, self.num_trees, self.trees_per_part)
        ]

    def estimator(self) -> RandomForestRegressor:
        """Build the Spark ML estimator for these settings."""
        return RandomForestRegressor(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy="onethird",
            cacheNodeIds=True,
            seed=self.seed,
        )

    def tree_weights(self, size: int) -> list[float]:
        """Return the weight of each tree in a model of the first ``size`` trees."""
        return [1 / size] * size


TreeSettings = Boosting | Forest


@dataclass(frozen=True)
class FittedPart:
    """The ``path`` of saved trees, the ids of the trees to use, and their training ``params``.

    If ``is_stock``, the path holds a Spark ML model; otherwise a table in ``NUMBERED_NODE_SCHEMA``.
    """

    path: str
    tree_ids: Sequence[int]
    params: Mapping[str, object]
    is_stock: bool = True

    @classmethod
    def of(cls, spark: SparkSession, model: Model) -> "FittedPart":
        """Save the model. Trees with an empty bootstrap sample are excluded from ``tree_ids``."""
        path = scratch_path(spark, "tree-model")
        tree_ids = range(model.getNumTrees)
        model.save(path)
        if any(tree.numNodes == 1 for tree in model.trees):
            roots = (
                read_saved_nodes(spark, path).where("id = 0 AND rawCount > 0").collect()
            )
            tree_ids = sorted(root.treeID for root in roots)
        return cls(path, tree_ids, _get_reported_params(model))


@dataclass(frozen=True)
class Ensemble:
    """A fitted model, stored as a ``nodes`` table, and the saved ``parts`` it was built from.

    The parts encode each category as its index in ``fitted_labels``. The model has no trees if the
    training set was empty.
    """

    space: FeatureSpace
    settings: TreeSettings
    nodes: DataFrame
    parts: Sequence[FittedPart] = ()
    fitted_labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        space: FeatureSpace,
        settings: TreeSettings,
        parts: Sequence[FittedPart],
    ) -> "Ensemble":
        """Build an ensemble from parts that were fitted with the category codes of ``space``."""
        saved_nodes = union_trees(
            (read_saved_nodes(spark, part.path), part.tree_ids) for part in parts
        )
        weights = settings.tree_weights(sum(len(part.tree_ids) for part in parts))
        nodes = materialize(
            build_node_table(number_nodes(saved_nodes), space, settings.name, weights)
        )
        return cls(space, settings, nodes, parts, space.labels)

    @property
    def num_trees(self) -> int:
        """The number of fitted trees."""
        return sum(len(part.tree_ids) for part in self.parts)

    @property
    def params(self) -> Mapping[str, object]:
        """The effective training parameters."""
        return self.parts[0].params if self.parts else {}

    def score(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``prediction``, which is null if a feature is invalid."""
        if not self.num_trees:
            return claims.select(*keep, lit(None).cast("double").alias("prediction"))
        return self._scorer.score(claims, keep)

    def description(self) -> dict[str, object]:
        """Return the model's parameters, including defaults, and its size statistics."""
        depth, n_nodes = self.nodes.agg(F.max("node_depth"), count("*")).first()
        size_stats = {
            "num_trees": self.num_trees,
            "depth_reached": depth,
            "n_nodes": n_nodes,
        }
        return {**self.params, **size_stats}

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's share of the squared-error reduction, ascending, ties by name.

        For a forest, gains are normalised per tree, so every tree with a split has equal weight.
        """
        gains = np.zeros((self.num_trees, len(self.space.names)))
        for tree_no, feature, gain in aggregate_split_gains(
            self.nodes, by="tree_no"
        ).collect():
            gains[tree_no - 1, self.space.names.index(feature)] = gain
        if isinstance(self.settings, Forest):
            gains /= np.maximum(gains.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        shares = gains.sum(axis=0) / (gains.sum() or 1)
        return [
            (name, share)
            for share, name in sorted(zip(shares.tolist(), self.space.names))
        ]

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return ``importances`` as a DataFrame with a 1-based ``position`` column."""
        rows = [
            (*pair, position)
            for position, pair in enumerate(self.importances(), start=1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, position int"
        )

    def to_table(self, spark: SparkSession, num_trees: int | None = None) -> DataFrame:
        """Export the model, or its first ``num_trees`` trees, as a node table for ``TreeModels``."""
        if not num_trees:
            return self.nodes
        weight = expr(tree_weight(self.settings.tree_weights(num_trees)))
        return self.nodes.where(col("tree_no") <= num_trees).withColumn(
            "tree_weight", weight
        )

    @cached_property
    def _scorer(self) -> TreeModels:
        return TreeModels.from_table(self.nodes, self.space)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data: ``n_rows`` rows of ``id``, ``label`` and a ``features`` vector."""

    space: FeatureSpace
    vectors: DataFrame
    n_rows: int
    partitions: int
    heap: HeapBudget

    @classmethod
    def of(
        cls,
        claims: DataFrame,
        space: FeatureSpace,
        keep: Sequence[str] = (),
        partitions: int | None = None,
    ) -> "TrainingSet":
        """Encode complete labelled claims, then shuffle and materialise them once.

        Bootstrap and bin-boundary sampling depend on row position, so rows are placed by hash to
        make fits reproducible for any input order and cluster. Only skewed ids, with more than
        half a partition's rows, have their duplicates counted and spread across partitions.
        """
        n_rows, max_rows_per_id = (
            claims.groupBy("id").count().agg(F.sum("count"), F.max("count")).first()
        )
        n_rows = n_rows or 0
        partitions = partitions or n_rows * 8 * len(space.names) // PARTITION_BYTES + 1
        assembled_df = space.assemble(claims, keep=["id", "loss", *keep])
        counted_df = assembled_df.withColumn("copies", lit(1))
        skew_threshold = max(n_rows / partitions / 2, 1)
        if (max_rows_per_id or 0) > skew_threshold:
            # Safe to broadcast: there are fewer than two skewed ids per partition.
            skewed_ids = broadcast(
                claims.groupBy("id").count().where(col("count") > skew_threshold)
            )
            skewed_counts = count_duplicates(
                assembled_df.join(skewed_ids, "id", "left_semi")
            )
            counted_df = counted_df.join(skewed_ids, "id", "left_anti").unionByName(
                skewed_counts
            )
        vectors = expand_duplicates(counted_df, partitions).select(
            "id",
            *keep,
            col("loss").alias("label"),
            array_to_vector("features").alias("features"),
        )
        heap = HeapBudget.of(claims.sparkSession)
        return cls(space, materialize(vectors), n_rows, partitions, heap)

    def subset(self, condition: Column, n_rows: int | None = None) -> "TrainingSet":
        """Filter the rows by ``condition``. Pass ``n_rows``, if known, to avoid a count."""
        vectors = self.vectors.where(condition)
        return replace(
            self, vectors=vectors, n_rows=vectors.count() if n_rows is None else n_rows
        )

    def fit(
        self, settings: TreeSettings, validation: "TrainingSet | None" = None, **params
    ) -> Ensemble:
        """Fit a model. Boosting uses early stopping if a ``validation`` set is given.

        ``params`` are forwarded to the Spark ML estimator.
        """
        spark = self.vectors.sparkSession
        if not self.n_rows:
            return Ensemble(
                self.space, settings, create_small_dataframe(spark, [], EXPORT_SCHEMA)
            )
        space, vectors = self.space, self.vectors
        if validation is not None:
            params["validationIndicatorCol"] = "held_out"
            validation_df = validation.vectors.withColumn("held_out", lit(True))
            vectors = vectors.withColumn("held_out", lit(False)).union(validation_df)
        self.require_enough_bins(settings)
        if not params and self.packs(settings):
            bins = fit_bins(
                vectors, self.n_rows, space, settings.max_bins, settings.seed
            )
            sampler = partial(binned_blocks, vectors, bins, self.n_tasks)
            return self._fit_packed(settings, bins, sampler)
        if any(len(labels) > self.n_rows for labels in space.labels.values()):
            space, vectors = self._with_present_codes(vectors)
        fit_part = partial(self._grow, with_category_metadata(vectors, space), params)
        results = self.side_by_side(
            [partial(fit_part, part) for part in settings.parts()]
        )
        model = Ensemble.of(
            spark, space, settings, [part for parts in results for part in parts]
        )
        return replace(model, space=self.space)

    def fit_each(self, configs: Sequence[TreeSettings]) -> list[Ensemble]:
        """Fit several models concurrently. A large training set is packed once and shared."""
        if len(configs) < 2 or not all(map(self.packs, configs)):
            return self.side_by_side(
                [partial(self.fit, settings) for settings in configs]
            )
        for settings in configs:
            self.require_enough_bins(settings)
        bin_configs = [(settings.max_bins, settings.seed) for settings in configs]
        bins_per_config = fit_bins_for_configs(
            self.vectors, self.n_rows, self.space, bin_configs
        )
        packed = PackedRows.of(
            self.vectors, merge_bin_boundaries(bins_per_config), fold_of_row=lit(0)
        )

        def fit_model(settings: TreeSettings, bins: Bins) -> Ensemble:
            return self._fit_packed(
                settings, bins, partial(packed.blocks, [0], bins, self.n_tasks)
            )

        return self.side_by_side(
            [partial(fit_model, *pair) for pair in zip(configs, bins_per_config)]
        )

    def require_enough_bins(self, settings: TreeSettings) -> None:
        """Raise ``ValueError`` if any feature has more categories than ``max_bins``."""
        for name, labels in self.space.labels.items():
            if len(labels) > settings.max_bins:
                reason = f"too many for {settings.max_bins} bins"
                raise ValueError(f"{name} has {len(labels)} categories, {reason}")

    def side_by_side(
        self, fit_fns: Sequence[Callable[[], Result]], parts: int = 1
    ) -> list[Result]:
        """Run fit functions concurrently and return their results. Each trains ``parts`` parts.

        A fit consists of hundreds of short stages, so concurrency is sized to saturate the cores.
        """
        spark = self.vectors.sparkSession
        # A packed fit has tasks running only about half of the time.
        tasks_per_fit = (
            self.n_tasks / 2 if self.n_rows > MAX_STOCK_ROWS else self.partitions
        )
        concurrency = math.ceil(
            2 * spark.sparkContext.defaultParallelism / tasks_per_fit
        )
        return run_concurrently(
            spark, fit_fns, math.ceil(min(concurrency, _MAX_CONCURRENT_FITS) / parts)
        )

    def errors_by_size(
        self, ensemble: Ensemble, sizes: Sequence[int]
    ) -> list[float | None]:
        """Return the RMSE on these rows of the model's first n trees, for each n in ``sizes``."""
        if not ensemble.num_trees:
            return [None] * len(sizes)
        get_weights = ensemble.settings.tree_weights
        scale_factors = np.zeros((len(sizes), ensemble.num_trees))
        for row, size in zip(scale_factors, sizes):
            row[:size] = np.divide(
                get_weights(size), get_weights(ensemble.num_trees)[:size]
            )
        input_df = self.vectors.select(
            "label",
            lit(True).alias("complete"),
            vector_to_array("features").alias("features"),
        )
        if self.n_rows > MAX_STOCK_ROWS:
            # Coalesce because a fold has few rows per partition and every task must load the model.
            input_df = input_df.coalesce(
                input_df.sparkSession.sparkContext.defaultParallelism
            )
        rmse_exprs = (
            expr(f"sqrt(avg(pow(sums[{i}] - label, 2)))") for i in range(len(sizes))
        )
        scorer = TreeModels.from_table(ensemble.nodes, self.space)
        try:
            return list(
                scorer.weighted_sums(input_df, scale_factors).agg(*rmse_exprs).first()
            )
        finally:
            scorer.release()

    @property
    def n_tasks(self) -> int:
        """The task count for a packed fit: at most one per core, as each sends its own histograms."""
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return min(max(math.ceil(self.n_rows / BLOCK_ROWS), 2), cores, self.partitions)

    def packs(self, settings: TreeSettings) -> bool:
        """Return whether a model with these settings is trained on packed bins."""
        if (
            isinstance(settings, Boosting)
            and settings.max_depth > _MAX_PACKED_BOOSTING_DEPTH
        ):
            return False
        return self.n_rows > MAX_STOCK_ROWS

    def _fit_packed(
        self, settings: TreeSettings, bins: Bins, draw: BlockSampler
    ) -> Ensemble:
        spark = self.vectors.sparkSession
        max_depth = settings.max_depth
        path = scratch_path(spark, "tree-nodes")
        weights = settings.tree_weights(settings.num_trees)
        if isinstance(settings, Forest):
            num_trees = settings.num_trees
            seed = settings.seed
            write_forest(
                spark, draw, self.n_rows, bins, num_trees, max_depth, seed, path
            )
        else:
            trees = fit_boosted_trees(draw([]), bins, max_depth, weights)
            arrow_nodes = pa.Table.from_batches(tree.to_arrow() for tree in trees)
            spark.createDataFrame(arrow_nodes, NUMBERED_NODE_SCHEMA).coalesce(
                1
            ).write.parquet(path)
        numbered_nodes = spark.read.schema(NUMBERED_NODE_SCHEMA).parquet(path)
        nodes = build_node_table(numbered_nodes, self.space, settings.name, weights)
        params = _get_reported_params(settings.estimator())
        part = FittedPart(path, range(settings.num_trees), params, is_stock=False)
        return Ensemble(self.space, settings, nodes, [part], self.space.labels)

    def _grow(
        self, train_df: DataFrame, params: Mapping, part: TreeSettings
    ) -> list[FittedPart]:
        """Fit and save a part. Trees with an empty bootstrap sample are retried with a new seed."""
        fitted_parts, remaining_trees = [], part.num_trees
        with self.heap.for_trees(part.num_trees, min(2**part.max_depth, self.n_rows)):
            while remaining_trees:
                seed = part.seed + len(fitted_parts) * self.partitions
                estimator = replace(
                    part, num_trees=remaining_trees, seed=seed
                ).estimator()
                model = estimator.setParams(**params).fit(train_df)
                fitted_parts.append(FittedPart.of(train_df.sparkSession, model))
                remaining_trees = model.getNumTrees - len(fitted_parts[-1].tree_ids)
        return [fitted_part for fitted_part in fitted_parts if fitted_part.tree_ids]

    def _with_present_codes(self, vectors: DataFrame) -> tuple[FeatureSpace, DataFrame]:
        """Re-encode with only the observed categories; Spark ML rejects more categories than rows.

        This does not affect the model, because an unobserved category goes right at every split.
        """
        columns = np.array([row.features.toArray() for row in self.vectors.collect()]).T
        labels, feature_exprs = {}, []
        for slot, name in enumerate(self.space.names):
            feature_exprs.append(f"features[{slot}]")
            if name in self.space.labels:
                codes = np.unique(columns[slot])
                labels[name] = tuple(
                    self.space.labels[name][int(code)] for code in codes
                )
                position_expr = f"array_position({sql.array(map(sql.number, codes))}, features[{slot}])"
                feature_exprs[-1] = f"double(greatest({position_expr} - 1, 0))"
        array_df = vectors.withColumn("features", vector_to_array("features"))
        recoded_df = array_df.withColumn(
            "features", array_to_vector(expr(sql.array(feature_exprs)))
        )
        return FeatureSpace(self.space.names, labels), recoded_df


def fit_ensemble(
    claims: DataFrame,
    space: FeatureSpace,
    settings: TreeSettings,
    partitions: int | None = None,
) -> Ensemble:
    """Fit a single tree ensemble to complete labelled claims."""
    return TrainingSet.of(claims, space, partitions=partitions).fit(settings)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]], at_once: int
) -> list[Result]:
    """Run functions that submit Spark jobs on ``at_once`` threads and return their results."""
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def with_category_metadata(vectors: DataFrame, space: FeatureSpace) -> DataFrame:
    """Attach nominal attribute metadata so that Spark ML splits categories as unordered sets."""
    cardinalities = (len(space.labels.get(name, ())) for name in space.names)
    nominal_attrs = [
        {"idx": slot, "num_vals": size}
        for slot, size in enumerate(cardinalities)
        if size > 1
    ]
    metadata = {"attrs": {"nominal": nominal_attrs}} if nominal_attrs else {}
    metadata["num_attrs"] = len(space.names)
    return vectors.withMetadata("features", {"ml_attr": metadata})


def _get_reported_params(source: Estimator | Model) -> dict[str, object]:
    params = {
        re.sub("(?=[A-Z])", "_", name).lower(): source.getOrDefault(name)
        for name in _REPORTED_PARAMS
        if source.hasParam(name)
    }
    # Boosting has no bootstrap parameter because it never samples with replacement.
    return {"bootstrap": False} | params
