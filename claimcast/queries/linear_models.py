"""Training, hyperparameter tuning and diagnostics for the linear model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit, stddev_pop

from claimcast.functions.metrics import REPORTED_METRICS, metric_aggregates
from claimcast.models import linear_studies
from claimcast.models.features import FeatureSpace
from claimcast.models.linear import (
    ElasticNet,
    LinearModel,
    fit_linear,
    compute_training_moments,
)
from claimcast.models.segments import fit_segment_models
from claimcast.models.trees import aggregate_split_gains
from claimcast.models.tuning import LINEAR_SEARCH, PENALTY_SEARCH, Search, Tuned, tune
from claimcast.models.workflow import load_workflow, save_workflow
from claimcast.operators.sampling import split_claims
from claimcast.plans.preparation import PreparedClaims, prepare_claims
from claimcast.plans.scoring import quarantine_incomplete_claims
from claimcast.plans.training import evaluate, fit_stock_workflow, run_training
from claimcast.schema import SEGMENT_COLUMN, continuous_columns
from claimcast.sources.folders import scratch_path
from claimcast.sources.registry import ModelRegistry
from claimcast.sources.tables import read_inputs, read_table, create_small_dataframe


def linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and fit the elastic net, then write its report and predictions."""
    output_dir = scratch_path(spark, "linear-job")
    return run_training(
        spark, *read_inputs(spark, data_dir), output_dir, LINEAR_SEARCH
    ).predictions


def linear_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a linear training run's sample fractions, row counts, parameters and metrics."""
    report = evaluate(
        _load_prepared_claims(spark, data_dir), LINEAR_SEARCH
    ).report.drop("text")
    return report.where(
        col("section").isin("sample", "count", "param", "train", "validation")
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net and evaluate it on the train and validation splits."""
    prepared = _load_prepared_claims(spark, data_dir)
    model = fit_linear(prepared.train(), prepared.space)
    scored = model.score(prepared.split(), keep=["split", "loss"])
    return scored.groupBy("split").agg(*metric_aggregates("n_rows", *REPORTED_METRICS))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net's intercept and coefficients by feature name."""
    prepared = _load_prepared_claims(spark, data_dir)
    moments = compute_training_moments(
        prepared.train(), prepared.space, lit("train")
    ).total("train")
    rows = [
        (*term, moments.n_rows)
        for term in LinearModel.fit(prepared.space, moments).terms()
    ]
    return create_small_dataframe(
        spark, rows, "term string, weight double, n_train bigint"
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net and score all test claims; incomplete claims get a null prediction."""
    prepared = _load_prepared_claims(spark, data_dir)
    model = fit_linear(prepared.train(), prepared.space)
    return model.score(prepared.unlabelled, keep=["id"]).withColumnRenamed(
        "prediction", "loss"
    )


def save_reload_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model, save it with its category vocabularies, then reload it and score."""
    prepared = _load_prepared_claims(spark, data_dir)
    output_dir = scratch_path(spark, "saved-linear")
    fitted = fit_linear(prepared.train(), prepared.space)
    ModelRegistry(spark, f"{output_dir}/model").publish(fitted.to_table(spark))
    reloaded = LinearModel.from_table(
        ModelRegistry(spark, f"{output_dir}/model").load()
    )
    scorable = quarantine_incomplete_claims(
        prepared.unlabelled, prepared.space.names, f"{output_dir}/set_aside"
    )
    fitted_predictions = fitted.with_prediction(scorable).withColumnRenamed(
        "prediction", "fitted_loss"
    )
    return reloaded.score(fitted_predictions, ["id", "fitted_loss"]).withColumnRenamed(
        "prediction", "loss"
    )


def fit_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard Spark ML pipeline and score the raw validation claims with it."""
    prepared = _load_prepared_claims(spark, data_dir)
    validation = prepared.split().where("split = 'validation'")
    return _transform(_fit_pipeline(prepared), validation).select(
        "id", "loss", "prediction"
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a standard Spark ML pipeline, then score the complete test claims."""
    prepared = _load_prepared_claims(spark, data_dir)
    output_dir = scratch_path(spark, "saved-workflow")
    if pipeline_model := _fit_pipeline(prepared):
        save_workflow(spark, pipeline_model, f"{output_dir}/model")
        pipeline_model = load_workflow(spark, f"{output_dir}/model")
    scorable = quarantine_incomplete_claims(
        prepared.unlabelled, prepared.space.names, f"{output_dir}/set_aside"
    )
    return _transform(pipeline_model, scorable).selectExpr("id", "prediction AS loss")


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net's per-fold RMSE from 10-fold cross-validation on the train split."""
    cv_results = _tune_linear_model(spark, data_dir, LINEAR_SEARCH).board
    rows = [
        (score.fold, score.n_rows, score.rmse, cv_results.best_rmse)
        for score in cv_results.scores
    ]
    return create_small_dataframe(
        spark, rows, "fold int, n_rows bigint, rmse double, mean_rmse double"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of the elastic net's RMSE across folds."""
    return linear_cross_validation(spark, data_dir).agg(
        count("*").alias("n_folds"),
        avg("rmse").alias("mean_rmse"),
        stddev_pop("rmse").alias("stddev_rmse"),
    )


def linear_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six regularisation settings and refit with the best one."""
    cv_results = _tune_linear_model(spark, data_dir, PENALTY_SEARCH).board
    rows = [
        (
            c.reg_param,
            c.elastic_net_param,
            cv_results.mean_rmse(c),
            c == cv_results.best,
        )
        for c in cv_results.search.candidates
    ]
    schema = "strength double, l1_share double, mean_rmse double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold RMSE for each of the six regularisation settings."""
    rows = [
        (s.candidate.reg_param, s.candidate.elastic_net_param, s.fold, s.n_rows, s.rmse)
        for s in _tune_linear_model(spark, data_dir, PENALTY_SEARCH).board.scores
    ]
    schema = "strength double, l1_share double, fold int, n_rows bigint, rmse double"
    return create_small_dataframe(spark, rows, schema)


def best_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the best of the six candidates, refit on the full train split."""
    tuned = _tune_linear_model(spark, data_dir, PENALTY_SEARCH)
    best = tuned.board.best
    rows = [
        (best.reg_param, best.elastic_net_param, *term) for term in tuned.model.terms()
    ]
    return create_small_dataframe(
        spark, rows, "strength double, l1_share double, term string, weight double"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by training on 25%, 50% or 75% of the claims."""
    prepared = _load_prepared_claims(spark, data_dir)
    return linear_studies.learning_curve(prepared.split(), prepared.space)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features the linear model selects as a pure L1 penalty decreases."""
    prepared = _load_prepared_claims(spark, data_dir)
    return linear_studies.lasso_path(prepared.train(), prepared.space)


def top_features_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the top 5, 10, 20 and 40 features by split gain in the production GBT model."""
    feature_counts = (5, 10, 20, 40)
    gains = aggregate_split_gains(read_table(spark, data_dir, "saved_trees")).where(
        "model_name = 'gbt'"
    )
    top_features = [
        row.feature
        for row in gains.orderBy(desc("removed"), "feature").take(max(feature_counts))
    ]
    train, test = read_inputs(spark, data_dir)
    feature_space = FeatureSpace.fit([train, test], top_features)
    return linear_studies.refit_on_top_features(
        split_claims(train), feature_space, feature_counts
    )


def segment_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the continuous columns for each segment with at least 30 claims."""
    claims = read_table(spark, data_dir, "train_claims")
    return fit_segment_models(claims, SEGMENT_COLUMN, continuous_columns(claims))


def _load_prepared_claims(spark: SparkSession, data_dir: str) -> PreparedClaims:
    return prepare_claims(spark, *read_inputs(spark, data_dir))


def _tune_linear_model(spark: SparkSession, data_dir: str, search: Search) -> Tuned:
    prepared = _load_prepared_claims(spark, data_dir)
    return tune(prepared.train(), prepared.space, search)


def _fit_pipeline(prepared: PreparedClaims) -> PipelineModel | None:
    return (
        None
        if prepared.train().isEmpty()
        else fit_stock_workflow(prepared, ElasticNet())
    )


def _transform(pipeline_model: PipelineModel | None, claims: DataFrame) -> DataFrame:
    if pipeline_model is None:
        return claims.selectExpr("*", "double(NULL) AS prediction")
    return pipeline_model.transform(claims)
