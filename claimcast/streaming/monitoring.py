"""Streaming feed aggregates. Each message is counted once, even if late or redelivered."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    unix_micros,
    window,
)

from claimcast.functions import sql
from claimcast.functions.dates import MICROS_PER_DAY, utc_day
from claimcast.functions.metrics import loss_summary_aggregates
from claimcast.functions.missing import is_complete, is_finite
from claimcast.models.features import FeatureSpace
from claimcast.operators.categories import summarise_categories, with_category_codes
from claimcast.operators.reshape import select_columns
from claimcast.schema import categorical_columns
from claimcast.sources.incremental import IncrementalTable
from claimcast.streaming.runtime import StreamJob, deduplicate_messages


def daily_loss(losses: DataFrame, output_dir: str) -> StreamJob:
    """Aggregate finite losses by UTC settlement day and count those over 24 hours late."""
    valid_losses = losses.where(col("settled_at").isNotNull() & is_finite("loss"))
    delay_micros = unix_micros("received_at") - unix_micros("settled_at")
    daily_summary = (
        deduplicate_messages(valid_losses.drop("id"))
        .groupBy(utc_day("settled_at").alias("settled_day"))
        .agg(
            count("*").alias("n_messages"),
            *loss_summary_aggregates(),
            count_if(delay_micros > MICROS_PER_DAY).alias("n_late"),
        )
    )
    return _upsert_summary(daily_summary, ["settled_day"], output_dir)


def input_quality(
    claims: DataFrame, feature_space: FeatureSpace, output_dir: str
) -> StreamJob:
    """Count unscorable messages over 7-day sliding windows that start at each UTC midnight."""
    source, feature_exprs = feature_space.inputs(claims)
    unseen_category_conditions = [
        f"{sql.name(name)} IS NOT NULL AND {feature_expr} IS NULL"
        for name, feature_expr in zip(feature_space.names, feature_exprs)
        if name in feature_space.labels
    ]
    flags = source.select(
        "message_id",
        coalesce("sent_at", "received_at").alias("time"),
        (~is_complete(claims, feature_space.names)).alias("missing"),
        expr(sql.any_of(unseen_category_conditions)).alias("unlisted"),
    )
    windowed_counts = (
        deduplicate_messages(flags)
        .withColumn("week", window("time", "7 days", "1 day"))
        .groupBy(utc_day("week.start").alias("window_start"))
        .agg(
            count("*").alias("n_messages"),
            count_if("missing").alias("n_missing"),
            count_if("unlisted").alias("n_unlisted"),
            count_if(~col("missing") & ~col("unlisted")).alias("n_scorable"),
        )
    )
    return _upsert_summary(windowed_counts, ["window_start"], output_dir)


def category_vocabulary(claims: DataFrame, output_dir: str) -> StreamJob:
    """Track the message count and earliest arrival time of each category.

    Codes are assigned at read time because one message can re-rank all of a column's categories.
    """
    columns = categorical_columns(claims)
    messages = deduplicate_messages(
        select_columns(claims, ["message_id", "received_at", *columns])
    )
    aggregates = count("*").alias("n_messages"), F.min("received_at").alias(
        "first_received"
    )
    counts = summarise_categories(messages, columns, *aggregates, keep=["received_at"])
    job = _upsert_summary(
        counts.where("category IS NOT NULL"), ["column_name", "category"], output_dir
    )
    return replace(job, result=lambda: with_category_codes(job.result(), "n_messages"))


def _upsert_summary(
    summary: DataFrame, keys: Sequence[str], output_dir: str
) -> StreamJob:
    """Upsert each micro-batch's updated aggregate rows into the ``summary`` table."""
    metric_columns = [column for column in summary.columns if column not in keys]

    def merge_latest(versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*metric_columns), "n_messages").alias("newest")
        return versions.groupBy(*keys).agg(latest).select(*keys, "newest.*")

    schema = ", ".join(f"{column} {data_type}" for column, data_type in summary.dtypes)
    table = IncrementalTable(
        summary.sparkSession, f"{output_dir}/summary", schema, merge_latest
    )
    return StreamJob(summary, output_dir, table.add, table.read, output_mode="update")
