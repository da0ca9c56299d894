"""Running totals, ranks and exact quantiles of groups that may be too large for one task."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from claimcast.functions import sql
from claimcast.operators.skew import broadcast_if_small, lookup_join
from claimcast.sources.folders import materialize

# Maximum group size for a plain window function, which sorts each group in a single task.
MAX_WINDOW_ROWS = 100_000
# Bucket width is 1/2048 near zero and 1/2048 of the value at large magnitudes.
_BUCKET_RESOLUTION = 2048


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    counts: Sequence[str],
) -> DataFrame:
    """Add ``<count>_through`` (inclusive running total) and ``<count>_total`` per group.

    Rows that tie on ``order`` cannot be split across partitions, so pre-aggregate them.
    """
    df = materialize(df)
    max_group_size = df.groupBy(*groups).count().agg(F.max("count")).first()[0]
    if (max_group_size or 0) <= MAX_WINDOW_ROWS:
        return _window_running_totals(df, groups, order, counts)
    return with_range_partitioned_totals(df, groups, order, counts)


def with_range_partitioned_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    counts: Sequence[str],
) -> DataFrame:
    """Add the same columns as ``with_running_totals``, for groups of any size.

    Rows are range-partitioned into similarly sized partitions. Each partition computes local
    running totals, which are then offset by the totals of the preceding partitions.
    """
    sorted_df = (
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_slice", spark_partition_id())
    )
    schema = StructType(
        [*sorted_df.schema, *(StructField(f"{c}_local", LongType()) for c in counts)]
    )
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    local_totals = materialize(
        sorted_df.mapInArrow(partial(_partition_running_totals, counts), schema)
    )

    # Each (partition, group) key has at most one partition's rows, so it always fits in a task.
    join_key = struct("_slice", *groups).alias("_part")
    partition_totals = local_totals.groupBy("_slice", *groups).agg(
        *(F.sum(c).alias(c) for c in counts),
        *(F.max(f"{c}_local").alias(f"{c}_end") for c in counts),
    )
    offsets = materialize(
        _window_running_totals(partition_totals, groups, ["_slice"], counts).select(
            join_key,
            *(
                (col(f"{c}_through") - col(f"{c}_end")).alias(f"{c}_shift")
                for c in counts
            ),
            *(f"{c}_total" for c in counts),
        )
    )
    joined = local_totals.select("*", join_key).join(
        broadcast_if_small(offsets), "_part"
    )
    return joined.select(
        *df.columns,
        *(
            (col(f"{c}_local") + col(f"{c}_shift")).alias(f"{c}_through")
            for c in counts
        ),
        *(f"{c}_total" for c in counts),
    )


def with_row_index(
    df: DataFrame, name: str, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row index within each group."""
    numbered = with_running_totals(
        df.withColumn("_row", lit(1)), groups, order, ["_row"]
    )
    return numbered.select(*df.columns, (col("_row_through") - 1).alias(name))


def running_totals_at_candidates(
    values: DataFrame, group: str, counts: Sequence[str], is_candidate: Column
) -> DataFrame:
    """Compute per-group running totals at only the finite values that can determine a statistic.

    The first pass aggregates ``value`` into narrow ordered buckets. ``is_candidate`` filters them
    on ``<count>``, ``<count>_through`` and ``<count>_total``. The second pass shuffles and sorts
    only the values in those buckets, usually a tiny fraction, and is exact for any number of them.
    """
    scaled_value = signum("value") * log1p(F.abs("value")) * _BUCKET_RESOLUTION
    bucketed = values.withColumn("_bucket", floor(scaled_value))
    sums = [F.sum(count).alias(count) for count in counts]
    bucket_key = struct(group, "_bucket").alias("_cell")

    # The range of a double limits a group to under three million buckets.
    bucket_counts = bucketed.groupBy(group, "_bucket").agg(*sums)
    bucket_offsets = struct(*((col(f"{c}_through") - col(c)).alias(c) for c in counts))
    group_totals = struct(*(col(f"{c}_total").alias(c) for c in counts))
    candidate_buckets = materialize(
        _window_running_totals(bucket_counts, [group], ["_bucket"], counts)
        .withColumn("_decisive", is_candidate)
        .where("_decisive")
        .select(bucket_key, bucket_offsets.alias("_below"), group_totals.alias("_all"))
    )
    candidates = (
        lookup_join(
            bucketed.select(bucket_key, "value", *counts), candidate_buckets, "_cell"
        )
        .groupBy("_cell", "_below", "_all", "value")
        .agg(*sums)
    )
    return with_running_totals(candidates, ["_cell"], ["value"], counts).select(
        col("_cell")[group].alias(group),
        "value",
        *(
            (col("_below")[c] + col(f"{c}_through")).alias(f"{c}_through")
            for c in counts
        ),
        *(col("_all")[c].alias(f"{c}_total") for c in counts),
    )


def exact_quantiles(
    values: DataFrame, group: str, probabilities: Sequence[Fraction]
) -> DataFrame:
    """Compute per-group ``quantiles``: for each p, the finite ``value`` at rank ceil(p * n)."""

    def reaches_quantile(rank: str, p: Fraction) -> str:
        return f"{rank} * {p.denominator} >= n_total * {p.numerator}"

    contains_quantile = sql.any_of(
        [
            f"{reaches_quantile('n_through', p)} AND NOT {reaches_quantile('(n_through - n)', p)}"
            for p in probabilities
        ]
    )
    ranked = running_totals_at_candidates(
        values.withColumn("n", lit(1)), group, ["n"], expr(contains_quantile)
    )
    quantiles = (
        f"min(value) FILTER (WHERE {reaches_quantile('n_through', p)})"
        for p in probabilities
    )
    return ranked.groupBy(group).agg(expr(sql.array(quantiles)).alias("quantiles"))


def _window_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    counts: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(count).over(running_window).alias(f"{count}_through")
            for count in counts
        ),
        *(F.sum(count).over(full_window).alias(f"{count}_total") for count in counts),
    )


def _partition_running_totals(
    counts: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute running totals within a partition, avoiding a window's extra shuffle and sort."""
    offsets = dict.fromkeys(counts, 0)
    for batch in filter(len, batches):
        for count in counts:
            running_totals = pc.cumulative_sum(
                batch[count].cast(pa.int64()), start=offsets[count]
            )
            offsets[count] = running_totals[-1].as_py()
            batch = batch.append_column(f"{count}_local", running_totals)
        yield batch
