"""Queries that evaluate the production models on the labelled claims."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.functions.metrics import REPORTED_METRICS, metric_aggregates
from claimcast.operators import evaluation
from claimcast.operators.sampling import split_claims
from claimcast.queries.scoring import (
    load_production_linear_model,
    load_production_tree_models,
)
from claimcast.queries.shared_sql import (
    EVALUABLE_CLAIMS,
    EXPLAINED_VARIANCE,
    COMPLETE_CLAIMS,
    MAE,
    LOSS_AND_PREDICTION_MEANS,
    MSE,
    FINITE_LOSS_CLAIMS,
    R2,
    RMSE,
    linear_predictions_sql,
    tree_output_ctes,
)
from claimcast.schema import SEGMENT_COLUMN
from claimcast.sources.tables import read_table

_SCORED_SPLITS = (
    f"{linear_predictions_sql(COMPLETE_CLAIMS)} WHERE prediction IS NOT NULL"
)


def label_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the linear model's prediction for the train and validation claims."""
    claims = split_claims(read_table(spark, data_dir, "train_claims"))
    scored = load_production_linear_model(spark, data_dir).score(
        claims, keep=["split", "loss"]
    )
    return evaluation.filter_evaluable_rows(scored).withColumnRenamed("loss", "label")


LABEL_PREDICTION_PAIRS_SQL = (
    f"SELECT split, loss AS label, prediction FROM {_SCORED_SPLITS}"
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's five regression metrics on the train and validation splits."""
    return _compute_metrics_by_split(spark, data_dir, "n_rows", *REPORTED_METRICS)


REGRESSION_METRICS_SQL = f"""
    SELECT split, count(*) AS n_rows, {MSE}, {RMSE}, {MAE}, {R2}, {EXPLAINED_VARIANCE}
    FROM {_SCORED_SPLITS} GROUP BY split"""


def metric_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's mean squared error per split."""
    return _compute_metrics_by_split(spark, data_dir, "mse")


METRIC_MSE_SQL = f"SELECT split, {MSE} FROM {_SCORED_SPLITS} GROUP BY split"


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's root mean squared error per split."""
    return _compute_metrics_by_split(spark, data_dir, "rmse")


METRIC_RMSE_SQL = f"SELECT split, {RMSE} FROM {_SCORED_SPLITS} GROUP BY split"


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's mean absolute error per split."""
    return _compute_metrics_by_split(spark, data_dir, "mae")


METRIC_MAE_SQL = f"SELECT split, {MAE} FROM {_SCORED_SPLITS} GROUP BY split"


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's coefficient of determination per split."""
    return _compute_metrics_by_split(spark, data_dir, "r2")


METRIC_R2_SQL = f"SELECT split, {R2} FROM {_SCORED_SPLITS} GROUP BY split"


def metric_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's explained variance per split.

    This is the mean squared deviation of the predictions from the mean loss.
    """
    return _compute_metrics_by_split(spark, data_dir, "explained_variance")


METRIC_EXPLAINED_VARIANCE_SQL = f"""
    SELECT split, {EXPLAINED_VARIANCE} FROM {_SCORED_SPLITS} GROUP BY split"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's metrics per segment, to show where it is biased or inaccurate."""
    agg_exprs = metric_aggregates(
        "n_rows", "avg_loss", "avg_prediction", *REPORTED_METRICS
    )
    return (
        _get_evaluable_claims(spark, data_dir).groupBy(SEGMENT_COLUMN).agg(*agg_exprs)
    )


METRICS_BY_SEGMENT_SQL = f"""
    SELECT {SEGMENT_COLUMN}, count(*) AS n_rows, {LOSS_AND_PREDICTION_MEANS}, {MSE}, {RMSE}, {MAE}, {R2}, {EXPLAINED_VARIANCE}
    FROM {EVALUABLE_CLAIMS} GROUP BY {SEGMENT_COLUMN}"""


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual loss by prediction decile."""
    deciles = evaluation.calibration(_get_evaluable_claims(spark, data_dir), groups=10)
    return deciles.withColumnRenamed("group", "decile")


PREDICTION_DECILES_SQL = f"""
    SELECT decile, count(*) AS n_rows, min(prediction) AS min_prediction,
           max(prediction) AS max_prediction, avg(prediction) AS avg_prediction,
           avg(loss) AS avg_loss, {MAE}
    FROM (SELECT *, (10 * (row_number() OVER (ORDER BY prediction, loss) - 1)
                     // count(*) OVER () + 1)::INT AS decile
          FROM {EVALUABLE_CLAIMS})
    GROUP BY decile"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five claims per segment by the linear model's absolute error."""
    return evaluation.get_largest_errors(
        _get_evaluable_claims(spark, data_dir), SEGMENT_COLUMN
    )


LARGEST_ERRORS_SQL = f"""
    SELECT {SEGMENT_COLUMN},
           row_number() OVER (
               PARTITION BY {SEGMENT_COLUMN} ORDER BY abs(prediction - loss) DESC, id, loss
           )::INT AS position,
           id, loss, prediction, abs(prediction - loss) AS abs_error
    FROM {EVALUABLE_CLAIMS} QUALIFY position <= 5"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the linear model's error per segment."""
    return evaluation.approx_error_quantiles(
        _get_evaluable_claims(spark, data_dir), SEGMENT_COLUMN
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the linear model's error metrics.

    The intervals help distinguish real differences from sampling noise.
    """
    return evaluation.bootstrap_intervals(_get_evaluable_claims(spark, data_dir))


def staged_tree_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree model's error after each additional tree."""
    claims = read_table(spark, data_dir, "train_claims")
    return load_production_tree_models(spark, data_dir).staged_errors(claims)


STAGED_TREE_ERRORS_SQL = f"""
    WITH RECURSIVE {tree_output_ctes(FINITE_LOSS_CLAIMS)},
    staged AS (
        SELECT model_name, tree_no, loss,
               sum(output) OVER so_far / if(model_name = 'rf', sum(tree_weight) OVER so_far, 1)
                   AS prediction
        FROM outputs JOIN claims USING (claim_no)
        WINDOW so_far AS (PARTITION BY claim_no, model_name ORDER BY tree_no))
    SELECT model_name, tree_no AS n_trees, count(loss) AS n_rows, {RMSE}, {MAE}
    FROM (SELECT DISTINCT model_name, tree_no FROM saved_trees)
    LEFT JOIN staged USING (model_name, tree_no) GROUP BY model_name, tree_no"""


def _compute_metrics_by_split(
    spark: SparkSession, data_dir: str, *metric_names: str
) -> DataFrame:
    pairs = label_prediction_pairs(spark, data_dir)
    return pairs.groupBy("split").agg(*metric_aggregates(*metric_names, label="label"))


def _get_evaluable_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_table(spark, data_dir, "train_claims")
    scored = load_production_linear_model(spark, data_dir).score(
        claims, keep=["id", SEGMENT_COLUMN, "loss"]
    )
    return evaluation.filter_evaluable_rows(scored)
