"""Streaming jobs that process all available feed data and return the persisted results."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.models.trees import TreeModels
from claimcast.queries.scoring import load_production_linear_model
from claimcast.queries.shared_sql import (
    LOSS_STATS,
    MAE,
    LOSS_AND_PREDICTION_MEANS,
    RMSE,
    unpivot_sql,
    latest_messages_sql,
    linear_input_ctes,
    linear_predictions_sql,
    tree_predictions_sql,
    to_utc_sql,
)
from claimcast.schema import (
    CATEGORICAL,
    CLAIM_FEED_SCHEMA,
    LABELLED_CLAIMS_SCHEMA,
    LOSS_FEED_SCHEMA,
    SEGMENT_COLUMN,
)
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_table, table_path
from claimcast.streaming import monitoring
from claimcast.streaming.live_metrics import live_metrics
from claimcast.streaming.online_fit import fit_online
from claimcast.streaming.runtime import read_feed
from claimcast.streaming.scoring import upsert_latest_predictions, score_messages

_DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM claim_feed)"


def stream_score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message exactly once with the production linear model."""
    model = load_production_linear_model(spark, data_dir)
    output_dir = scratch_path(spark, "scored-messages")
    return score_messages(
        _read_claim_feed(spark, data_dir), model, output_dir
    ).catch_up()


SCORED_MESSAGES_SQL = f"""
    SELECT message_id, id, {to_utc_sql("sent_at")} AS sent_at, prediction AS loss
    FROM {linear_predictions_sql(_DEDUPLICATED_MESSAGES)}"""


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest GBT prediction for each claim, handling out-of-order corrections."""
    nodes = read_table(spark, data_dir, "saved_trees").where("model_name = 'gbt'")
    model = TreeModels.from_table(nodes)
    output_dir = scratch_path(spark, "latest-predictions")
    return upsert_latest_predictions(
        _read_claim_feed(spark, data_dir), model, output_dir
    ).catch_up()


LATEST_PREDICTIONS_SQL = f"""
    SELECT id, message_id, {to_utc_sql("sent_at")} AS sent_at, gbt_loss AS loss
    FROM {tree_predictions_sql(latest_messages_sql("claim_feed", "sent_at"))}"""


def stream_daily_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean, minimum and maximum reported loss per day."""
    output_dir = scratch_path(spark, "daily-loss")
    return monitoring.daily_loss(
        _read_loss_feed(spark, data_dir), output_dir
    ).catch_up()


DAILY_LOSS_SQL = f"""
    SELECT {to_utc_sql("settled_at")}::DATE AS settled_day, count(*) AS n_messages, {LOSS_STATS},
           count(*) FILTER ({to_utc_sql("received_at")} > {to_utc_sql("settled_at")} + INTERVAL 24 HOUR) AS n_late
    FROM (SELECT DISTINCT ON (message_id) * FROM loss_feed)
    WHERE settled_at IS NOT NULL AND isfinite(loss) GROUP BY settled_day"""


def stream_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor missing values and unseen categories in 7-day sliding windows to guide retraining."""
    feature_space = load_production_linear_model(spark, data_dir).space
    output_dir = scratch_path(spark, "input-quality")
    return monitoring.input_quality(
        _read_claim_feed(spark, data_dir), feature_space, output_dir
    ).catch_up()


INPUT_QUALITY_SQL = f"""
    WITH {linear_input_ctes(_DEDUPLICATED_MESSAGES)},
    flags AS (
        SELECT row_no, bool_or(input IS NULL AND problem <> 'unlisted') AS missing,
               bool_or(input IS NULL AND problem = 'unlisted') AS unlisted
        FROM inputs GROUP BY row_no)
    SELECT window_start, count(*) AS n_messages, count(*) FILTER (missing) AS n_missing,
           count(*) FILTER (unlisted) AS n_unlisted,
           count(*) FILTER (NOT missing AND NOT unlisted) AS n_scorable
    FROM (SELECT missing, unlisted,
                 {to_utc_sql("coalesce(sent_at, received_at)")}::DATE - unnest(range(7))::INT
                     AS window_start
          FROM numbered JOIN flags USING (row_no))
    GROUP BY window_start"""


def stream_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain category counts so that vocabularies can be rebuilt without rescanning history."""
    output_dir = scratch_path(spark, "vocabulary")
    return monitoring.category_vocabulary(
        _read_claim_feed(spark, data_dir), output_dir
    ).catch_up()


FEED_VOCABULARY_SQL = f"""
    SELECT column_name, value AS category, count(*) AS n_messages,
           {to_utc_sql("min(received_at)")} AS first_received,
           (row_number() OVER (PARTITION BY column_name ORDER BY n_messages DESC, value) - 1)::INT
               AS code
    FROM {unpivot_sql(_DEDUPLICATED_MESSAGES, CATEGORICAL, "received_at")}
    WHERE value IS NOT NULL GROUP BY column_name, value"""


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the claim and settlement streams and report the linear model's error per segment."""
    model = load_production_linear_model(spark, data_dir)
    output_dir = scratch_path(spark, "live-metrics")
    job = live_metrics(
        _read_claim_feed(spark, data_dir),
        _read_loss_feed(spark, data_dir),
        model,
        output_dir,
    )
    return job.catch_up()


LIVE_METRICS_SQL = f"""
    SELECT {SEGMENT_COLUMN}, count(*) AS n_claims, {LOSS_AND_PREDICTION_MEANS}, {RMSE}, {MAE}
    FROM {linear_predictions_sql(latest_messages_sql("claim_feed", "sent_at"))}
    JOIN {latest_messages_sql("loss_feed", "settled_at")} USING (id)
    WHERE prediction IS NOT NULL AND isfinite(loss) GROUP BY {SEGMENT_COLUMN}"""


def stream_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a least-squares model as labelled claims arrive."""
    claims = read_feed(
        spark, table_path(data_dir, "train_claims"), LABELLED_CLAIMS_SCHEMA
    )
    feature_space = load_production_linear_model(spark, data_dir).space
    output_dir = scratch_path(spark, "online-fit")
    return (
        fit_online(claims, feature_space, output_dir)
        .catch_up()
        .select("term", "weight", "n_rows", "rmse")
    )


def _read_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "claim_feed"), CLAIM_FEED_SCHEMA)


def _read_loss_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "loss_feed"), LOSS_FEED_SCHEMA)
