"""Model evaluation. The metrics expect rows with a finite ``loss`` and a ``prediction``."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimcast.functions.draws import SEED
from claimcast.functions.missing import is_finite
from claimcast.operators.ordering import with_range_partitioned_totals
from claimcast.operators.profiling import SKETCH_ACCURACY
from claimcast.operators.skew import (
    ROWS_PER_TASK,
    count_duplicates,
    expand_duplicates,
    total_row_count,
)
from claimcast.sources.folders import materialize

# CDF of the Poisson(1) distribution at 0, 1, 2, ..., truncated at double precision.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Return the rows with a non-null prediction and a finite loss."""
    return scored.where(is_finite("loss") & col("prediction").isNotNull())


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Compare predicted and actual loss in equal-frequency prediction bins, numbered in ``group``.

    Duplicate rows are aggregated, and their count is split across bins if they span a boundary.
    """
    counts = scored.groupBy("prediction", "loss").agg(F.count("*").alias("n"))
    binned = (
        with_range_partitioned_totals(counts, [], ["prediction", "loss"], ["n"])
        .withColumn("n_before", col("n_through") - col("n"))
        .selectExpr(
            "*",
            f"explode(sequence({groups} * n_before div n_total,"
            f" {groups} * (n_through - 1) div n_total)) AS place",
        )
    )
    group_start = expr(f"(place * n_total + {groups - 1}) div {groups}")
    group_end = expr(f"((place + 1) * n_total + {groups - 1}) div {groups}")
    weight = least("n_through", group_end) - greatest("n_before", group_start)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("share")) / F.sum("share")

    return (
        binned.withColumn("share", weight)
        .where(col("share") > 0)
        .groupBy((col("place") + 1).cast("int").alias("group"))
        .agg(
            F.sum("share").alias("n_rows"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            weighted_mean(col("prediction")).alias("avg_prediction"),
            weighted_mean(col("loss")).alias("avg_loss"),
            weighted_mean(_abs_error()).alias("mae"),
        )
    )


def get_largest_errors(
    scored: DataFrame, segment: str, per_segment: int = 5
) -> DataFrame:
    """Return the top N absolute errors per segment. Each task shuffles only its local top N."""
    window = Window.partitionBy(segment).orderBy(
        desc("abs_error"), asc_nulls_last("id"), "loss"
    )
    return (
        scored.select(
            segment, "id", "loss", "prediction", _abs_error().alias("abs_error")
        )
        .withColumn("position", row_number().over(window))
        .where(col("position") <= per_segment)
        .select(segment, "position", "id", "loss", "prediction", "abs_error")
    )


def approx_error_quantiles(
    scored: DataFrame, segment: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute error per segment using mergeable sketches."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = scored.groupBy(segment).agg(
        F.count("*").alias("n_rows"),
        percentile_approx(_abs_error(), probabilities, SKETCH_ACCURACY).alias(
            "abs_error"
        ),
    )
    return (
        quantiles.withColumn("percent", lit(list(percents)))
        .select(segment, "n_rows", inline(arrays_zip("percent", "abs_error")))
        .select(segment, "percent", "n_rows", "abs_error")
    )


def bootstrap_intervals(
    scored: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute MSE and MAE with percentile confidence intervals using the Poisson bootstrap.

    Each row gets a Poisson weight per resample, so all resamples are aggregated in one pass.
    Weights are derived from a hash of the row's error and its index among equal errors, which
    makes them independent across duplicates and deterministic under any partitioning.
    """
    error_counts = materialize(
        count_duplicates(scored.select(_abs_error().alias("error")))
    )
    n_rows = total_row_count(error_counts)
    parallelism = scored.sparkSession.sparkContext.defaultParallelism
    errors = expand_duplicates(
        error_counts, max(parallelism, math.ceil(n_rows / ROWS_PER_TASK))
    )

    # Resample 0 gives every row a weight of 1, which yields the point estimate.
    resample = col("resample")
    uniform_draw = xxhash64("error", "copy_no", resample, lit(seed)) / 2.0**64 + 0.5
    weight = when(resample == 0, 1)
    for count, cumulative_prob in enumerate(_POISSON_CDF):
        weight = weight.when(col("draw") < cumulative_prob, count)
    resample_metrics = (
        errors.withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("draw", uniform_draw)
        .withColumn("times", weight.otherwise(len(_POISSON_CDF)))
        .groupBy(resample)
        .agg(
            expr("try_divide(sum(times * error * error), sum(times))").alias("mse"),
            expr("try_divide(sum(times * error), sum(times))").alias("mae"),
        )
    )
    tail_prob = (1 - confidence) / 2
    intervals = [
        struct(
            lit(metric).alias("metric"),
            lit(n_rows).cast("bigint").alias("n_rows"),
            F.max(when(resample == 0, col(metric))).alias("estimate"),
            percentile(when(resample > 0, col(metric)), tail_prob).alias("low"),
            percentile(when(resample > 0, col(metric)), 1 - tail_prob).alias("high"),
        )
        for metric in ("mse", "mae")
    ]
    return resample_metrics.agg(array(*intervals).alias("intervals")).select(
        inline("intervals")
    )


def _abs_error() -> Column:
    return F.abs(col("prediction") - col("loss"))
