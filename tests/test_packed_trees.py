"""Test tree training on packed bins, the code path for large inputs. All claims are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from claimcast.functions.draws import assign_fold
from claimcast.models import binned_rows, branches, ensembles
from claimcast.models.bins import fit_bins
from claimcast.models.ensembles import Boosting, Forest, TrainingSet, fit_ensemble
from claimcast.models.features import FeatureSpace
from claimcast.models.splits import GrowingTree
from tests.compare import assert_same_rows

CATEGORY_LABELS = {"cat1": tuple("AB"), "cat2": tuple("ABCDEFG"), "cat3": ("A",)}
FEATURE_SPACE = FeatureSpace((*CATEGORY_LABELS, "cont1", "cont2"), CATEGORY_LABELS)
FOREST = Forest(num_trees=3, max_depth=7)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate more rows than are sampled for bin boundaries, leaving one category unused."""
    rng, n = np.random.default_rng(3), 12_000
    claims = pd.DataFrame({"id": range(n), "cat3": "A", "cont1": rng.normal(size=n)})
    claims["cat1"], claims["cat2"] = (
        rng.choice(list(categories), n) for categories in ("AB", "ABCEFG")
    )
    claims["cont2"] = rng.integers(-2, 3, n) / 2
    signal = (
        claims.cat2.isin(["B", "F"]) * (3 + claims.cont1)
        + (claims.cat1 == "A") * claims.cont2
    )
    return claims.assign(loss=1000 + 100 * signal + rng.normal(0, 10, n))


@pytest.fixture(scope="module")
def claims(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("packed") / "claims.parquet")
    table.to_parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def rows(claims) -> TrainingSet:
    return TrainingSet.of(claims, FEATURE_SPACE, partitions=5)


@pytest.fixture
def packed(monkeypatch):
    """Force the large-input code path and disable the fallback to Spark ML's estimators."""
    monkeypatch.setattr(ensembles, "MAX_STOCK_ROWS", 0)
    monkeypatch.setattr(binned_rows, "BLOCK_ROWS", 2500)
    monkeypatch.setattr(branches, "BRANCH_ROWS", 2500)
    for estimator in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(estimator, "fit", None)


@pytest.fixture
def packings(monkeypatch) -> list:
    """Return a list that records each pass that reads the feature vectors to pack them."""
    original_fn = binned_rows.vector_to_array
    calls = []
    monkeypatch.setattr(
        binned_rows, "vector_to_array", lambda c: calls.append(c) or original_fn(c)
    )
    return calls


def compute_errors_from_separate_fits(
    training_set: TrainingSet, search_results
) -> list[float]:
    fold_col = assign_fold(search_results.search.num_folds)
    errors = []
    for candidate, fold, _, _ in search_results.scores:
        model = training_set.subset(fold_col != fold).fit(candidate)
        errors += training_set.subset(fold_col == fold).errors_by_size(
            model, [candidate.num_trees]
        )
    return errors


def test_boosted_trees_match_spark_ml(rows, request):
    params = Boosting(num_trees=3, max_depth=4)
    spark_ml_model = rows.fit(params)
    request.getfixturevalue("packed")
    model = rows.fit(params)
    actual, expected = (
        m.nodes.orderBy("node_id").toPandas() for m in (model, spark_ml_model)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-7)
    assert model.description() == spark_ml_model.description()


def test_forest_nodes_choose_best_split_for_bootstrap_sample(rows, packed):
    model = rows.fit(FOREST)
    bins = fit_bins(
        rows.vectors, rows.n_rows, FEATURE_SPACE, FOREST.max_bins, FOREST.seed
    )
    blocks = binned_rows.binned_blocks(
        rows.vectors, bins, 1, [(FOREST.seed, n) for n in range(3)]
    )
    columns, losses, bootstrap_counts = map(np.hstack, zip(*blocks.collect()))
    assert (bootstrap_counts == 0).mean() == pytest.approx(1 / np.e, abs=0.02)
    binned = dict(zip(FEATURE_SPACE.names, bins.unpack(columns).T))
    indices_by_node = {
        (n + 1, 1): np.arange(len(losses)).repeat(bootstrap_counts[n]) for n in range(3)
    }
    for node in model.nodes.orderBy("node_id").collect():
        indices = indices_by_node.pop((node.tree_no, node.node_no))
        assert (node.n_rows, node.node_value) == (
            len(indices),
            pytest.approx(losses[indices].mean()),
        )
        if node.feature is None:
            continue
        values = binned[node.feature][indices]
        deviations = pd.Series(losses[indices] - node.node_value)
        bin_stats = deviations.groupby(values).agg(["sum", "size", "mean"])
        if node.feature in CATEGORY_LABELS:
            left_mask = np.isin(
                np.array(CATEGORY_LABELS[node.feature])[values], node.left_values
            )
            bin_stats = bin_stats.sort_values("mean")
        else:
            thresholds = bins.thresholds[FEATURE_SPACE.names.index(node.feature)]
            left_mask = values <= list(thresholds).index(node.threshold)
        left_stats = bin_stats.cumsum().iloc[:-1]
        gains = left_stats["sum"] ** 2 / (
            left_stats["size"] * (len(indices) - left_stats["size"])
        )
        assert node.gain == pytest.approx(gains.max())
        indices_by_node[node.tree_no, 2 * node.node_no] = indices[left_mask]
        indices_by_node[node.tree_no, 2 * node.node_no + 1] = indices[~left_mask]
    assert (
        not indices_by_node and model.description()["depth_reached"] == FOREST.max_depth
    )


def test_forest_is_independent_of_task_count(rows, packed, monkeypatch):
    expected_nodes = rows.fit(FOREST).nodes.orderBy("node_id").collect()
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 100)
    monkeypatch.setattr(binned_rows, "_TASKS_PER_SUM", 2)
    monkeypatch.setattr(binned_rows, "_NODES_PER_KEY", 1)
    monkeypatch.setattr(branches, "_NODES_PER_PASS", 10)
    assert rows.fit(FOREST).nodes.orderBy("node_id").collect() == expected_nodes


@pytest.mark.parametrize("settings", [Boosting(num_trees=2), FOREST])
def test_constant_target_produces_no_splits(claims, packed, settings):
    constant_loss_df = claims.selectExpr("* EXCEPT (loss)", "0.1D AS loss")
    model = fit_ensemble(constant_loss_df, FEATURE_SPACE, settings)
    assert model.nodes.count() == settings.num_trees
    assert model.score(constant_loss_df, []).first().prediction == pytest.approx(0.1)


def test_boosting_avoids_shuffling_per_partition_histograms(spark, claims, packed):
    training_set = TrainingSet.of(claims, FEATURE_SPACE, partitions=16)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        training_set.fit(Boosting(num_trees=2, max_depth=3))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("boosting"))
    task_counts = [
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    ]
    *training_task_counts, bin_sampling_task_count = sorted(task_counts)
    assert (
        bin_sampling_task_count == 16
        and max(training_task_counts) <= sc.defaultParallelism
    )


def test_truncated_forest_matches_smaller_forest(spark, rows, packed):
    smaller_forest = rows.fit(Forest(num_trees=2, max_depth=FOREST.max_depth))
    assert_same_rows(
        rows.fit(FOREST).to_table(spark, 2), smaller_forest.to_table(spark)
    )


def test_node_size_optimizations_preserve_splits_and_reduce_histogram_work(
    rows, monkeypatch
):
    bins = fit_bins(
        rows.vectors, rows.n_rows, FEATURE_SPACE, FOREST.max_bins, FOREST.seed
    )
    ((columns, losses, _),) = binned_rows.binned_blocks(rows.vectors, bins, 1).collect()
    row_stats = binned_rows.compute_row_stats(
        losses, 1 + np.arange(len(losses)) % 3, 2.0**-20
    )
    original_fn = branches._tally_tried
    entry_counts = []

    def count_histogram_entries(*args):
        entry_counts[-1] += len(args[3]) * (args[5].shape[1] - 1)
        return original_fn(*args)

    def grow_tree() -> dict:
        tree = GrowingTree(bins, tree_id=0, max_depth=20, one_in=2, seed=1)
        entry_counts.append(0)
        branches._grow_subtree(tree, columns, row_stats)
        return tree.to_arrow().to_pydict()

    monkeypatch.setattr(branches, "_tally_tried", count_histogram_entries)
    optimized_tree = grow_tree()
    monkeypatch.setattr(branches, "_FEW_ROWS", 0)
    monkeypatch.setattr(branches, "_MANY_ROWS", len(losses))
    assert optimized_tree == grow_tree() and max(optimized_tree["node_no"]) >= 2**20
    assert entry_counts[0] < entry_counts[1] / 2


def test_fit_each_packs_training_set_once(rows, packed, packings):
    param_sets = [Boosting(num_trees=2, max_depth=2, max_bins=9), FOREST]
    models = rows.fit_each(param_sets)
    assert len(packings) == 1
    for model, standalone_model in zip(models, map(rows.fit, param_sets), strict=True):
        assert (
            model.nodes.orderBy("node_id").collect()
            == standalone_model.nodes.orderBy("node_id").collect()
        )
