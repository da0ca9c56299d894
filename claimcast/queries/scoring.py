"""Batch scoring of claims with the production models."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.models.linear import LinearModel
from claimcast.models.trees import TreeModels
from claimcast.plans.scoring import score_blend, score_claims
from claimcast.queries.shared_sql import (
    linear_input_ctes,
    linear_predictions_sql,
    tree_output_ctes,
    tree_predictions_sql,
)
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_predictions, read_table, write_predictions


def load_production_linear_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the saved linear model from ``data_dir``."""
    return LinearModel.from_table(read_table(spark, data_dir, "saved_linear"))


def load_production_tree_models(spark: SparkSession, data_dir: str) -> TreeModels:
    """Load the saved tree models from ``data_dir``."""
    return TreeModels.from_table(read_table(spark, data_dir, "saved_trees"))


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid input value that prevents the linear model from scoring a claim."""
    claims = read_table(spark, data_dir, "test_claims")
    return load_production_linear_model(spark, data_dir).space.problems(claims)


SCORING_INPUT_CHECK_SQL = f"""
    WITH {linear_input_ctes("test_claims")}
    SELECT id, term AS column_name, problem, count(*) AS n_rows
    FROM inputs JOIN numbered USING (row_no) WHERE input IS NULL GROUP BY id, term, problem"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the paid losses to CSV using the predictions schema, then read them back."""
    path = scratch_path(spark, "paid-losses")
    write_predictions(read_table(spark, data_dir, "train_claims"), path)
    return read_predictions(spark, path)


PAID_LOSSES_SQL = "SELECT id, loss FROM train_claims"


def batch_score_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear model's predictions to a CSV directory, then read them back."""
    claims = read_table(spark, data_dir, "test_claims")
    return score_claims(
        claims,
        load_production_linear_model(spark, data_dir),
        scratch_path(spark, "scored"),
    )


LINEAR_PREDICTIONS_SQL = f"""
    SELECT id, prediction AS loss FROM {linear_predictions_sql("test_claims")}
    WHERE prediction IS NOT NULL"""


def score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test claim with the GBT and random forest models."""
    claims = read_table(spark, data_dir, "test_claims")
    scored = load_production_tree_models(spark, data_dir).score_each(
        claims, keep=["id"]
    )
    return scored.select("id", "gbt_loss", "rf_loss")


TREE_PREDICTIONS_SQL = (
    f"SELECT id, gbt_loss, rf_loss FROM {tree_predictions_sql('test_claims')}"
)


def blend_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean of the three models' predictions and report their minimum and maximum."""
    return score_blend(
        read_table(spark, data_dir, "test_claims"),
        load_production_linear_model(spark, data_dir),
        load_production_tree_models(spark, data_dir),
        scratch_path(spark, "blend"),
    )


BLENDED_PREDICTIONS_SQL = f"""
    SELECT id, (prediction + gbt_loss + rf_loss) / 3 AS loss,
           least(prediction, gbt_loss, rf_loss) AS lowest,
           greatest(prediction, gbt_loss, rf_loss) AS highest
    FROM {tree_predictions_sql(linear_predictions_sql("test_claims"))} WHERE prediction IS NOT NULL"""


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree model's mean prediction as ``cont2`` varies from 0 to 1 in steps of 0.1."""
    claims = read_table(spark, data_dir, "test_claims")
    grid_values = [step / 10 for step in range(11)]
    return load_production_tree_models(spark, data_dir).partial_dependence(
        claims, "cont2", grid_values
    )


PARTIAL_DEPENDENCE_SQL = f"""
    WITH RECURSIVE
    varied AS (
        SELECT * REPLACE (if(isfinite(cont2), step / 10, NULL) AS cont2)
        FROM (SELECT *, unnest(range(11)) AS step FROM test_claims)),
    {tree_output_ctes("varied")}
    SELECT model_name, step::INT AS step, count(DISTINCT claim_no) AS n_rows,
           sum(output) / n_rows AS avg_prediction
    FROM (SELECT DISTINCT model_name, unnest(range(11)) AS step FROM saved_trees)
    LEFT JOIN (outputs JOIN claims USING (claim_no)) USING (model_name, step)
    GROUP BY model_name, step"""
