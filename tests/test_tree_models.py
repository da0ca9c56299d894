"""Tests for fitting, tuning, exporting and scoring tree models."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when
from claimcast.models import ensembles
from claimcast.models.ensembles import Boosting, Forest, TrainingSet, fit_ensemble
from claimcast.models.features import FeatureSpace
from claimcast.models.heap import HeapBudget
from claimcast.models.trees import NODE_SCHEMA, TreeModels
from claimcast.operators.sampling import split_claims
from claimcast.queries.shared_sql import tree_predictions_sql
from claimcast.schema import CLAIM_FEED_SCHEMA
from claimcast.sources.tables import read_table, table_path
from claimcast.streaming.runtime import read_feed
from claimcast.streaming.scoring import score_messages
from tests import by_hand
from tests.compare import assert_same_rows, run_sql

SMALL_BOOSTING = Boosting(num_trees=3, max_depth=3)
SMALL_FOREST = Forest(num_trees=8, max_depth=4)


def get_left_split_mask(claims: pd.DataFrame, node) -> np.ndarray:
    values = claims[node.feature]
    return (
        values.isin(node.left_values) if node.left_values else values <= node.threshold
    ).values


def test_importances_map_to_correct_feature_names(spark):
    rows = [
        (0, 0.0, 0.0, 0.0),
        (1, 0.0, 1.0, 2.0),
        (2, 1.0, 0.0, 4.0),
        (3, 1.0, 1.0, 6.0),
    ]
    claims = spark.createDataFrame(rows, "id bigint, a double, b double, loss double")
    model = fit_ensemble(
        claims, FeatureSpace(("a", "b"), {}), Boosting(num_trees=1, max_depth=2)
    )
    assert_same_rows(model.importance_table(spark), [("b", 0.2, 1), ("a", 0.8, 2)])


def test_forest_fit_on_single_claim_predicts_its_loss(narrow_claims, narrow_space):
    claim = narrow_claims.where("id = 5000000000")
    scored = (
        fit_ensemble(claim, narrow_space, SMALL_FOREST).score(claim, ["loss"]).first()
    )
    assert scored.prediction == pytest.approx(scored.loss)


def test_forest_on_few_rows_bootstraps_and_predicts_within_loss_range(
    narrow_claims, narrow_space
):
    claims = narrow_claims.where("id <= 5000000007")
    forest = fit_ensemble(claims, narrow_space, Forest(num_trees=20, trees_per_part=20))
    roots = forest.nodes.where("node_no = 1").collect()
    assert forest.params["bootstrap"] and len(roots) == 20
    assert (
        min(root.n_rows for root in roots) == 1
        and max(root.n_rows for root in roots) > 2
    )
    losses = claims.toPandas().loss
    predictions = forest.score(narrow_claims, []).toPandas()
    assert predictions.prediction.between(losses.min(), losses.max()).all()


@pytest.mark.parametrize("labels", ["ABC", "DAEBFCGHIJ"])
def test_categories_stay_unordered_when_cardinality_exceeds_row_count(spark, labels):
    rows = [(n, "ABCJ"[n // 3], 100.0 * (n // 3 == 1)) for n in range(10)]
    claims = spark.createDataFrame(rows, "id bigint, cat1 string, loss double")
    space = FeatureSpace(("cat1",), {"cat1": tuple(labels)})
    stump = fit_ensemble(
        claims.where("id < 9"), space, Boosting(num_trees=1, max_depth=1)
    )
    expected = [("A", 0.0), ("B", 100.0), ("C", 0.0), ("J", 100.0)]
    assert_same_rows(stump.score(claims, ["cat1"]).distinct(), expected)


def test_partitions_scale_with_data_and_avoid_skew(
    narrow_claims, narrow_space, monkeypatch
):
    monkeypatch.setattr(ensembles, "PARTITION_BYTES", 10_000)
    hot_key_df = (
        narrow_claims.limit(1).withColumn("copy", explode(lit([0] * 900))).drop("copy")
    )
    train_set = TrainingSet.of(narrow_claims.union(hot_key_df), narrow_space)
    sizes = [
        size
        for _, size in train_set.vectors.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        (sum(sizes), len(sizes))
        == (train_set.n_rows, train_set.partitions)
        == (1500, 8)
    )
    assert max(sizes) < 1.3 * 1500 / 8


@pytest.mark.parametrize("max_leaves, at_once", [(1, 3), (20_000, 2), (10**6, 1)])
def test_heap_budget_limits_concurrent_fits(max_leaves, at_once):
    budget = HeapBudget(2**28)
    active_fits = []
    concurrency_samples = []

    def simulate_fit(fit_id: int) -> None:
        with budget.for_trees(1, max_leaves):
            active_fits.append(fit_id)
            time.sleep(0.2)
            concurrency_samples.append(len(active_fits))
            active_fits.remove(fit_id)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(simulate_fit, range(5)))
    assert max(concurrency_samples) == at_once


def test_cardinality_above_max_bins_raises_with_column_name(
    narrow_claims, narrow_space
):
    with pytest.raises(ValueError, match="cat2 has 5 categories"):
        fit_ensemble(narrow_claims, narrow_space, Boosting(max_bins=4))


@pytest.mark.parametrize(
    "settings", [SMALL_BOOSTING, Forest(8, max_depth=4, trees_per_part=8)]
)
def test_predictions_and_importances_match_spark_ml(
    narrow_claims, narrow_space, settings
):
    train_set = TrainingSet.of(narrow_claims, narrow_space)
    ml_model = settings.estimator().fit(
        ensembles.with_category_metadata(train_set.vectors, narrow_space)
    )
    model = train_set.fit(settings)
    claims = narrow_claims.withColumn("cont2", when(col("id") % 10 != 0, col("cont2")))
    expected = ml_model.transform(train_set.vectors).selectExpr(
        "id", "IF(id % 10 = 0, NULL, prediction)"
    )
    assert_same_rows(model.score(claims, ["id"]), expected)
    assert_same_rows(TreeModels.from_table(model.nodes).score(claims, ["id"]), expected)
    expected_importances = dict(
        zip(narrow_space.names, ml_model.featureImportances.toArray())
    )
    assert dict(model.importances()) == pytest.approx(expected_importances)


def test_exported_node_stats_match_training_data(spark, narrow_claims, narrow_space):
    with_duplicates_df = narrow_claims.union(narrow_claims.where("id % 3 = 0"))
    nodes_df = fit_ensemble(with_duplicates_df, narrow_space, SMALL_BOOSTING).to_table(
        spark
    )
    claims = with_duplicates_df.toPandas()
    preds = np.zeros(len(claims))
    for node in nodes_df.orderBy("tree_no", "node_no").collect():
        if node.node_no == 1:
            target = (
                claims.loss.values
                if node.tree_no == 1
                else 2 * (claims.loss.values - preds)
            )
            node_masks = {1: np.ones(len(claims), bool)}
        mask = node_masks[node.node_no]
        assert (node.n_rows, node.node_value) == (
            mask.sum(),
            pytest.approx(target[mask].mean()),
        )
        if node.feature is None:
            preds[mask] += node.tree_weight * node.node_value
        else:
            node_masks[2 * node.node_no] = mask & get_left_split_mask(claims, node)
            node_masks[2 * node.node_no + 1] = mask & ~get_left_split_mask(claims, node)


def test_fit_is_independent_of_row_order(spark, narrow_claims, narrow_space):
    shuffled = narrow_claims.repartition(7).sortWithinPartitions("cont3")
    first, second = (
        fit_ensemble(c, narrow_space, SMALL_FOREST) for c in (narrow_claims, shuffled)
    )
    assert_same_rows(first.to_table(spark), second.to_table(spark))


def test_unseen_categories_go_right_and_missing_nodes_predict_null(spark, caplog):
    nodes = [
        (1, "m", 1, 2.0, 0, "cat1", None, ["A"], 2, 3, 0.0, 9, 1.0),
        (2, "m", 1, 2.0, 1, "cont1", 0.5, None, 4, None, 0.0, 5, 1.0),
        (3, "m", 1, 2.0, 1, None, None, None, None, None, 30.0, 4, None),
        (4, "m", 1, 2.0, 2, None, None, None, None, None, 40.0, 2, None),
    ]
    nodes_df = spark.createDataFrame(nodes, NODE_SCHEMA)
    rows = [(1, "A", 0.5), (2, "new", 0.5), (3, "A", 0.6)]
    claims = spark.createDataFrame(rows, "id bigint, cat1 string, cont1 double")
    scored = TreeModels.from_table(nodes_df).score(claims, ["id"])
    assert_same_rows(scored, [(1, 80.0), (2, 60.0), (3, None)])
    assert "damaged" in caplog.text


def test_multi_broadcast_model_scores_batches_and_streams(spark, awkward_dir, tmp_path):
    nodes_df = read_table(spark, awkward_dir, "saved_trees").where("model_name = 'rf'")
    model = TreeModels.from_table(nodes_df, page_nodes=300)
    assert len(model.pages) > 3
    reference_sql = (
        f"SELECT message_id, rf_loss FROM {tree_predictions_sql('claim_feed')}"
    )
    _, expected = run_sql(reference_sql, awkward_dir)
    batch_df = model.score(read_table(spark, awkward_dir, "claim_feed"), ["message_id"])
    assert_same_rows(batch_df, expected)
    feed = read_feed(spark, table_path(awkward_dir, "claim_feed"), CLAIM_FEED_SCHEMA)
    streamed_df = score_messages(feed, model, str(tmp_path)).catch_up()
    assert_same_rows(
        streamed_df.select("message_id", "loss"), list(dict(expected).items())
    )


def test_truncated_forest_averages_first_n_trees(spark, narrow_claims, narrow_space):
    train_set = TrainingSet.of(narrow_claims, narrow_space)
    forest = train_set.fit(SMALL_FOREST)
    for num_trees, rmse in zip((5, 6, 8), train_set.errors_by_size(forest, (5, 6, 8))):
        truncated_forest = TreeModels.from_table(forest.to_table(spark, num_trees))
        scored = truncated_forest.score(narrow_claims, ["loss"]).toPandas()
        roots = forest.to_table(spark, num_trees).where("node_no = 1").collect()
        assert len({root.node_value for root in roots}) == num_trees
        assert rmse == pytest.approx(by_hand.rmse(scored.prediction, scored.loss))
