"""Batch jobs over the recorded claim and settlement feeds."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators.feeds import backtest
from claimcast.plans.maintenance import PredictionStore, retrain_linear
from claimcast.queries.scoring import load_production_linear_model
from claimcast.queries.shared_sql import (
    MAE,
    LOSS_AND_PREDICTION_MEANS,
    RMSE,
    latest_messages_sql,
    linear_predictions_sql,
    to_utc_sql,
)
from claimcast.sources.folders import scratch_path
from claimcast.sources.registry import ModelRegistry
from claimcast.sources.tables import read_table


def settled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's final loss with its prediction as of settlement, aggregated by month."""
    scored = load_production_linear_model(spark, data_dir).score(
        read_table(spark, data_dir, "claim_feed"), keep=["id", "message_id", "sent_at"]
    )
    return backtest(scored, read_table(spark, data_dir, "loss_feed"))


SETTLED_BACKTEST_SQL = f"""
    WITH paired AS (
        SELECT settled_at, loss, prediction, isfinite(loss) AND prediction IS NOT NULL AS scored
        FROM {latest_messages_sql("loss_feed", "settled_at")} AS settlement
        LEFT JOIN {linear_predictions_sql("claim_feed")} AS claim
            ON claim.id = settlement.id AND sent_at <= settled_at
        QUALIFY row_number() OVER (
            PARTITION BY settlement.id ORDER BY sent_at DESC, claim.message_id DESC) = 1)
    SELECT date_trunc('month', {to_utc_sql("settled_at")})::DATE AS month_start, count(*) AS n_settled,
           count(loss) AS n_scored, {LOSS_AND_PREDICTION_MEANS}, {RMSE}, {MAE}
    FROM (SELECT settled_at, if(scored, loss, NULL) AS loss,
                 if(scored, prediction, NULL) AS prediction FROM paired)
    GROUP BY month_start"""


def merge_corrected_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a batch run's predictions, then upsert predictions for new and corrected claims."""
    model = load_production_linear_model(spark, data_dir)
    store = PredictionStore(spark, scratch_path(spark, "prediction-store"))
    store.store_batch(read_table(spark, data_dir, "test_claims"), model)
    store.merge_feed(read_table(spark, data_dir, "claim_feed"), model)
    return store.predictions()


MERGED_PREDICTIONS_SQL = f"""
    WITH batch AS (
        SELECT id, avg(prediction) AS batch_loss FROM {linear_predictions_sql("test_claims")}
        WHERE id IS NOT NULL AND prediction IS NOT NULL GROUP BY id),
    scorable AS (FROM {linear_predictions_sql("claim_feed")} WHERE prediction IS NOT NULL)
    SELECT id, coalesce(prediction, batch_loss) AS loss, message_id,
           CASE WHEN message_id IS NULL THEN 'batch'
                WHEN batch_loss IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM batch FULL JOIN {latest_messages_sql("scorable", "sent_at")} USING (id)"""


def retrain_with_settled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the linear model with settled claims and promote it if it beats the saved model."""
    registry = ModelRegistry(spark, scratch_path(spark, "linear-models"))
    registry.publish(read_table(spark, data_dir, "saved_linear"))
    tables = (
        read_table(spark, data_dir, t)
        for t in ("train_claims", "claim_feed", "loss_feed")
    )
    return retrain_linear(*tables, registry)
