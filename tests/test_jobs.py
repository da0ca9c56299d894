"""End-to-end tests for the batch jobs and the output they write to disk."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from claimcast.cli import main
from claimcast.models.features import FeatureSpace
from claimcast.models.linear import LinearModel
from claimcast.plans import loading
from claimcast.plans.exploration import explore
from claimcast.plans.maintenance import (
    PredictionStore,
    retrain_linear,
    upsert_vocabulary,
)
from claimcast.plans.preparation import PreparationConfig, prepare_claims
from claimcast.plans.scoring import UnscorableClaimsError, score_claims, score_lines
from claimcast.queries.csv_files import LOAD_MANIFEST_SQL
from claimcast.queries.feeds import MERGED_PREDICTIONS_SQL
from claimcast.queries.scoring import load_production_linear_model
from claimcast.sources.registry import ModelRegistry
from claimcast.sources.tables import read_predictions, read_table
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

REPORTED_PARAMS = {
    "linear": {"reg_param": 0.001},
    "gbt": {
        "bootstrap": 0,
        "feature_subset_strategy": "all",
        "max_iter": 2,
        "depth_reached": 4,
    },
    "rf": {
        "bootstrap": 1,
        "feature_subset_strategy": "onethird",
        "impurity": "variance",
    },
}
SIMPLE_LINEAR_MODEL = LinearModel(
    FeatureSpace(("cat1", "cont1"), {"cat1": ("A", "B")}), 1.0, (2.0, 3.0)
)


@pytest.fixture(scope="module")
def unlabelled(spark):
    """Return 100 unlabelled claims, 10 of which have a null cont1."""
    claims_df = spark.createDataFrame(made_up.make_narrow_claims(100, seed=2)).drop(
        "loss"
    )
    return claims_df.withColumn("cont1", when(col("id") % 10 != 0, col("cont1")))


def test_prepare_claims_fails_fast_on_schema_mismatch(spark, narrow_claims, unlabelled):
    mismatched_df = unlabelled.drop("cat2", "cat116").withColumn("cont2", lit("high"))
    with pytest.raises(
        ValueError, match="cat2 .* absent.*cont2 .* double and string"
    ) as exc_info:
        prepare_claims(spark, narrow_claims, mismatched_df)
    assert "cat116" not in str(exc_info.value)
    with pytest.raises(ValueError, match="id must be a whole number"):
        prepare_claims(spark, narrow_claims.withColumn("id", col("id") / 2), unlabelled)


def test_sample_fractions_are_independent_and_preserve_vocabularies(
    spark, narrow_claims, unlabelled
):
    unsampled = prepare_claims(spark, narrow_claims, unlabelled)
    sampled = prepare_claims(
        spark, narrow_claims, unlabelled, PreparationConfig(0.5, test_fraction=0.0)
    )
    assert 250 < sampled.labelled.count() < 350
    assert sampled.unlabelled.isEmpty()
    assert sampled.space == unsampled.space


def test_explore_shows_rows_and_registers_temp_view(spark, narrow_claims, capsys):
    summary = explore(spark, narrow_claims, view_name="paid").first()
    assert "only showing top 20 rows" in capsys.readouterr().out
    assert spark.sql("SELECT max(paid.label) FROM paid").first()[0] == summary.max_loss


def test_unscorable_claims_are_quarantined_or_raise_when_configured(
    spark, unlabelled, tmp_path
):
    with pytest.raises(UnscorableClaimsError, match="10 claims"):
        score_claims(
            unlabelled, SIMPLE_LINEAR_MODEL, f"{tmp_path}/out", fail_on_unscorable=True
        )
    assert list(tmp_path.iterdir()) == []
    predictions_df = score_claims(unlabelled, SIMPLE_LINEAR_MODEL, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        predictions_df.select("id").union(quarantine_df.select("id")),
        unlabelled.select("id"),
    )


def test_scoring_empty_input_returns_empty_result(unlabelled, tmp_path):
    assert score_claims(
        unlabelled.limit(0), SIMPLE_LINEAR_MODEL, f"{tmp_path}/out"
    ).isEmpty()


def test_unscored_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "csv_lines")
    output_dir = f"{tmp_path}/out"
    status_df = score_lines(
        lines_df, load_production_linear_model(spark, awkward_dir), output_dir
    )
    unscored_df = lines_df.join(
        status_df.where("status != 'scored'"), ["file_name", "line_no"]
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert_same_rows(quarantine_df.drop("fault"), unscored_df.drop("prediction"))
    predictions_df = read_predictions(spark, f"{output_dir}/predictions")
    assert_same_rows(
        predictions_df.select("loss"), status_df.select("prediction").dropna()
    )


def test_files_are_loaded_exactly_once_across_reruns_and_failures(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    lines_df = read_table(spark, awkward_dir, "csv_lines")
    store = loading.ClaimStore(spark, str(tmp_path))
    store.load(lines_df.where("file_name LIKE 'test/%'"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "_count_outcomes", raise_interrupted)
        store.load(lines_df)
    store.load(lines_df)
    store.load(lines_df)
    assert_matches_sql(store.manifest(), LOAD_MANIFEST_SQL, awkward_dir)
    loaded_counts_df = (
        store.manifest().where("n_loaded > 0").select("file_name", "n_loaded")
    )
    assert_same_rows(store.claims().groupBy("file_name").count(), loaded_counts_df)
    data_lines_df = lines_df.where("line_no > 1 AND line_text != ''")
    rejected_df = data_lines_df.join(
        store.claims(), ["file_name", "line_no"], "left_anti"
    )
    assert_same_rows(store.quarantine().drop("fault"), rejected_df)
    assert store.claims().where(col("cat110") == 'say "hi", then go').count() == 1


def test_vocabulary_upsert_preserves_existing_codes(spark, tmp_path):
    def upsert_categories(*values):
        claims_df = spark.createDataFrame([[value] for value in values], "cat1 string")
        return upsert_vocabulary(
            claims_df, SIMPLE_LINEAR_MODEL.space, str(tmp_path)
        ).drop("column_name")

    expected = [
        ("A", 0, 0, False),
        ("B", 1, 1, False),
        ("Z", 2, 2, True),
        ("C", 3, 1, True),
    ]
    assert_same_rows(upsert_categories("B", "Z", "Z", "C", None), expected)
    assert_same_rows(upsert_categories("B", "Z", "Z", "C", None), expected)
    updated_df = upsert_categories("D", "D", "C").select("category", "code")
    assert_same_rows(updated_df, [entry[:2] for entry in expected] + [("D", 4)])


def test_merge_feed_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    model = load_production_linear_model(spark, awkward_dir)
    store = PredictionStore(spark, str(tmp_path))
    claims_df, feed_df = (
        read_table(spark, awkward_dir, name) for name in ("test_claims", "claim_feed")
    )
    for batch_filter in ("message_id % 3 != 1", "message_id % 3 != 2"):
        store.store_batch(claims_df, model)
        store.merge_feed(feed_df.where(batch_filter), model)
    assert_matches_sql(store.predictions(), MERGED_PREDICTIONS_SQL, awkward_dir)
    scored_df = model.with_prediction(feed_df)
    invalid_df = scored_df.where("id IS NULL OR sent_at IS NULL OR prediction IS NULL")
    distinct_ids_df = invalid_df.select("message_id").distinct()
    assert_same_rows(store.quarantine().select("message_id"), distinct_ids_df)


def test_only_a_better_model_is_promoted(spark, narrow_claims, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(SIMPLE_LINEAR_MODEL.to_table(spark))
    timestamp = lit(made_up.MIDNIGHT)
    messages_df = narrow_claims.withColumns(
        {"message_id": col("id"), "received_at": timestamp}
    )
    claim_feed_df = messages_df.drop("loss").withColumn("sent_at", timestamp)
    feeds = claim_feed_df, messages_df.withColumn("settled_at", timestamp)
    results = [
        retrain_linear(narrow_claims, *feeds, registry).first() for _ in range(2)
    ]
    assert [result.promoted for result in results] == [True, False]
    assert results[0].n_train + results[0].n_validation == 1200
    assert (registry.versions(), registry.current_version()) == ([1, 2, 3], 2)


def test_cli_end_to_end_from_csv_to_predictions(spark, tmp_path, capsys):
    train_path, test_path, model_dir = (
        f"{tmp_path}/{name}" for name in ("train.csv", "test.csv", "models")
    )
    test_claims = made_up.make_narrow_claims(50, seed=2).drop_columns("loss")
    pyarrow.csv.write_csv(made_up.make_narrow_claims(), train_path)
    pyarrow.csv.write_csv(test_claims, test_path)
    pq.write_table(test_claims, tmp_path / "test.parquet")

    main(["load", str(tmp_path), f"{tmp_path}/store"])
    assert loading.ClaimStore(spark, f"{tmp_path}/store").claims().count() == 650
    main(["explore", train_path])
    assert "avg_loss" in capsys.readouterr().out
    main(["prepare", train_path, test_path, f"{tmp_path}/prepared"])
    assert spark.read.parquet(f"{tmp_path}/prepared/claims").count() == 650
    main(
        [
            "train",
            "linear",
            train_path,
            test_path,
            f"{tmp_path}/run",
            "--model-dir",
            model_dir,
        ]
    )
    assert "explained_variance" in capsys.readouterr().out
    main(["score", model_dir, f"{tmp_path}/test.parquet", f"{tmp_path}/scored"])
    assert_same_rows(
        read_predictions(spark, f"{tmp_path}/scored/predictions"),
        read_predictions(spark, f"{tmp_path}/run/predictions"),
    )
