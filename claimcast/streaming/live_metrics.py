"""Live per-segment model error metrics, computed from the claim and settlement streams.

Segment totals are updated incrementally by subtracting retracted prediction/loss pairs and
adding new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log10, sqrt

from claimcast.models.linear import LinearModel
from claimcast.models.trees import TreeModels
from claimcast.schema import SEGMENT_COLUMN
from claimcast.sources.incremental import IncrementalTable
from claimcast.streaming.matching import pair_changes
from claimcast.streaming.runtime import StreamJob

_SUM_COLUMNS = ("n_claims", "loss", "prediction", "squared_error", "absolute_error")
_TOTALS_SCHEMA = (
    "segment string, magnitude bigint, n_claims bigint, loss double, prediction double,"
    " squared_error double, absolute_error double"
)


def live_metrics(
    claims: DataFrame,
    losses: DataFrame,
    model: LinearModel | TreeModels,
    output_dir: str,
    segment_col: str = SEGMENT_COLUMN,
) -> StreamJob:
    """Track per-segment errors for claims whose latest claim and loss messages are both valid."""
    scored = model.score(claims, keep=["id", "message_id", "sent_at", segment_col])
    changes = pair_changes(scored, losses, segment_col).withColumnRenamed(
        "group", "segment"
    )
    spark = claims.sparkSession
    totals = IncrementalTable(
        spark, f"{output_dir}/totals", _TOTALS_SCHEMA, _merge_totals
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(_aggregate_deltas(_compute_metric_deltas(batch_df)), batch_id)

    def read_metrics() -> DataFrame:
        n_claims = F.sum("n_claims")
        by_segment = totals.read().groupBy(col("segment").alias(segment_col))
        return by_segment.agg(
            n_claims.alias("n_claims"),
            (F.sum("loss") / n_claims).alias("avg_loss"),
            (F.sum("prediction") / n_claims).alias("avg_prediction"),
            sqrt(F.abs(F.sum("squared_error")) / n_claims).alias("rmse"),
            (F.abs(F.sum("absolute_error")) / n_claims).alias("mae"),
        )

    return StreamJob(changes, output_dir, write_batch, read_metrics)


def _compute_metric_deltas(changes: DataFrame) -> DataFrame:
    """Compute each change's signed contribution to the totals.

    Pairs are bucketed by order of magnitude to limit floating-point cancellation. Otherwise,
    adding and later retracting an extreme loss would destroy the precision of its segment's sums.
    """
    sign = col("sign")
    error = col("prediction") - col("loss")
    return changes.select(
        "segment",
        floor(log10(1 + F.abs("prediction") + F.abs("loss"))).alias("magnitude"),
        sign.alias("n_claims"),
        (sign * col("loss")).alias("loss"),
        (sign * col("prediction")).alias("prediction"),
        (sign * error * error).alias("squared_error"),
        (sign * F.abs(error)).alias("absolute_error"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("segment", "magnitude").agg(
        *(F.sum(c).alias(c) for c in _SUM_COLUMNS)
    )


def _merge_totals(commits: DataFrame) -> DataFrame:
    """Sum all commits, dropping empty buckets to discard their residual rounding error."""
    return _aggregate_deltas(commits).where(col("n_claims") > 0)
