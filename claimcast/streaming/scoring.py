"""Streaming jobs that score incoming claims."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from claimcast.functions.records import to_json_record
from claimcast.models.linear import LinearModel
from claimcast.models.trees import TreeModels
from claimcast.operators.feeds import is_placeable, latest_messages
from claimcast.sources.incremental import IncrementalTable, message_quarantine
from claimcast.streaming.runtime import StreamJob, deduplicate_messages


def score_messages(
    claims: DataFrame, model: LinearModel | TreeModels, output_dir: str
) -> StreamJob:
    """Append one row per message to ``predictions``, with a null loss if it is unscorable.

    Unscorable messages are also copied in full to ``quarantine``. Scoring runs before the stateful
    deduplication so that only a few columns are shuffled.
    """
    spark = claims.sparkSession
    schema = "message_id bigint, id bigint, sent_at timestamp, loss double"
    predictions = IncrementalTable(spark, f"{output_dir}/predictions", schema)
    quarantine = message_quarantine(spark, f"{output_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.add(batch_df.withColumnRenamed("prediction", "loss"), batch_id)
        unscorable = batch_df.where("prediction IS NULL").withColumn(
            "reason", lit("unscorable")
        )
        quarantine.add(unscorable, batch_id)

    scored = model.score_or_record(claims, keep=["message_id", "id", "sent_at"])
    return StreamJob(
        deduplicate_messages(scored), output_dir, write_batch, predictions.read
    )


def upsert_latest_predictions(
    claims: DataFrame, model: LinearModel | TreeModels, output_dir: str
) -> StreamJob:
    """Upsert the latest prediction for each claim into ``predictions``.

    The table merges rows by event time, so an out-of-order message never overwrites a newer one and
    the stream stays stateless. Messages missing an id or event time go to ``quarantine``.
    """
    spark = claims.sparkSession
    schema = "id bigint, message_id bigint, sent_at timestamp, loss double"
    keep_latest = partial(latest_messages, event_time="sent_at")
    predictions = IncrementalTable(
        spark, f"{output_dir}/predictions", schema, merge=keep_latest
    )
    quarantine = message_quarantine(spark, f"{output_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.add(
            keep_latest(batch_df.withColumnRenamed("prediction", "loss")), batch_id
        )
        invalid = batch_df.where("record IS NOT NULL").withColumn(
            "reason", lit("no_id_or_time")
        )
        quarantine.add(invalid.dropDuplicates(["message_id"]), batch_id)

    record_if_invalid = when(~is_placeable("sent_at"), to_json_record(claims.columns))
    flagged_claims = claims.withColumn("record", record_if_invalid)
    scored = model.score(flagged_claims, keep=["id", "message_id", "sent_at", "record"])
    return StreamJob(scored, output_dir, write_batch, predictions.read)
