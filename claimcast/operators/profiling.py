"""Data profiling for the loss and the continuous columns."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from claimcast.functions import sql
from claimcast.functions.metrics import loss_summary_aggregates
from claimcast.functions.missing import finite_or_null, get_float_columns, is_finite
from claimcast.operators.ordering import exact_quantiles, with_running_totals
from claimcast.operators.reshape import (
    batch_columns,
    melt_finite_values,
    fill_missing_column_summaries,
    select_columns,
    union_by_name,
    with_column_names,
)
from claimcast.operators.skew import merge_bucket_key
from claimcast.sources.tables import create_small_dataframe

# Approximate quantiles have a rank error of at most 1/2000 of the row count.
SKETCH_ACCURACY = 2000
# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14


def preview(claims: DataFrame, columns: Sequence[str], n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` sorted by ``columns`` (nulls last), numbered in ``position``."""
    sort_keys = [expr(sql.name(column)).asc_nulls_last() for column in columns]
    top_rows = select_columns(claims, columns).orderBy(*sort_keys).limit(n_rows)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )


def loss_summary(claims: DataFrame, loss_column: str = "loss") -> DataFrame:
    """Return a single row with the row count and the mean, minimum and maximum loss."""
    return claims.agg(count("*").alias("n_rows"), *loss_summary_aggregates(loss_column))


def loss_histogram(claims: DataFrame, bin_width: float = 500.0) -> DataFrame:
    """Bin the finite losses and return each bin's count, total and cumulative share of rows."""
    loss = col("loss")
    # The remainder is exact, whereas dividing and flooring can round a loss into the next bin.
    truncated = loss - loss % bin_width
    bin_start = when(truncated > loss, truncated - bin_width).otherwise(truncated)
    histogram = (
        claims.where(is_finite("loss"))
        .groupBy(bin_start.alias("band_start"))
        .agg(count("*").alias("n_rows"), F.sum(loss).alias("total_loss"))
    )
    cumulative_share = col("n_rows_through") / col("n_rows_total")
    return with_running_totals(histogram, [], ["band_start"], ["n_rows"]).select(
        *histogram.columns, cumulative_share.alias("cumulative_share")
    )


def continuous_profile(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population stddev, range and exact quartiles of finite values."""
    values = melt_finite_values(claims, columns)
    summary = values.groupBy("slot").agg(
        count("*").alias("n_values"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    profile = _with_percentiles(summary, values, "slot", (25, 50, 75))
    return fill_missing_column_summaries(
        with_column_names(profile, columns), columns, counts=["n_values"]
    )


def segment_loss_quantiles(
    claims: DataFrame, segment: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, mean, exact percentiles and maximum of the finite losses per segment."""
    values = claims.where(is_finite("loss")).select(segment, col("loss").alias("value"))
    summary = values.groupBy(segment).agg(
        count("*").alias("n_rows"),
        avg("value").alias("avg_loss"),
        F.max("value").alias("max_loss"),
    )
    return _with_percentiles(summary, values, segment, percents)


def exact_bin_edges(
    claims: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the ``n_bins - 1`` exact equal-frequency ``edges`` of each column's finite values."""
    probabilities = [Fraction(edge_no, n_bins) for edge_no in range(1, n_bins)]
    quantiles = exact_quantiles(
        melt_finite_values(claims, columns), "slot", probabilities
    )
    return with_column_names(quantiles, columns).withColumnRenamed("quantiles", "edges")


def approx_bin_edges(
    claims: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Estimate equal-frequency bin edges for several bin counts from one sketch per column."""
    edge_specs = [
        (n_bins, edge_no) for n_bins in bin_counts for edge_no in range(1, n_bins)
    ]
    probabilities = expr(
        sql.array(sql.number(edge_no / n_bins) for n_bins, edge_no in edge_specs)
    )
    quantiles = (
        melt_finite_values(claims, columns)
        .groupBy("slot")
        .agg(
            percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("edge"),
            count("*").alias("n_values"),
        )
        .withColumn(
            "max_bins", expr(sql.array(str(n_bins) for n_bins, _ in edge_specs))
        )
        .withColumn(
            "edge_no", expr(sql.array(str(edge_no) for _, edge_no in edge_specs))
        )
    )
    edges = inline(arrays_zip("max_bins", "edge_no", "edge"))
    return with_column_names(quantiles.select("slot", edges, "n_values"), columns)


def approx_cardinality(claims: DataFrame) -> DataFrame:
    """Count each column's non-null, non-NaN values and estimate their distinct count."""
    return union_by_name(
        _build_hll_sketches(select_columns(claims, batch))
        for batch in batch_columns(claims.columns)
    )


def correlations(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    Map-side aggregation means each task shuffles only a few values per pair.
    """
    last_index = lit(len(columns) - 1)
    x = col("values")[col("a")]
    y = col("values")[col("b")]
    denominator = sqrt(regr_sxx("y", "x")) * sqrt(regr_syy("y", "x"))
    ratio = try_divide(regr_sxy("y", "x"), denominator)
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = when(both_vary, signum(ratio) * least(F.abs(ratio), lit(1.0)))
    pair_stats = (
        claims.select(array(*map(finite_or_null, columns)).alias("values"))
        .withColumn("a", explode(lit(list(range(len(columns) - 1))).cast("array<int>")))
        .withColumn("b", explode(sequence(col("a") + 1, last_index)))
        .select("a", "b", x.alias("x"), y.alias("y"))
        .dropna()
        .groupBy("a", "b")
        .agg(count("*").alias("n_rows"), coefficient.alias("correlation"))
    )
    pairs = [
        (a, b, columns[a], columns[b]) for a, b in combinations(range(len(columns)), 2)
    ]
    schema = "a int, b int, column_a string, column_b string"
    joined = create_small_dataframe(claims.sparkSession, pairs, schema).join(
        pair_stats, ["a", "b"], "left"
    )
    return joined.drop("a", "b").fillna(0, ["n_rows"])


def _with_percentiles(
    summary: DataFrame, values: DataFrame, group: str, percents: Sequence[int]
) -> DataFrame:
    """Insert each group's exact percentiles before the summary's last column (the maximum)."""
    quantiles = exact_quantiles(
        values, group, [Fraction(percent, 100) for percent in percents]
    )
    join_condition = col(group).eqNullSafe(col("_group"))
    joined = summary.join(quantiles.withColumnRenamed(group, "_group"), join_condition)
    percentiles = (
        col("quantiles")[index].alias(f"p{p}") for index, p in enumerate(percents)
    )
    return joined.select(*summary.columns[:-1], *percentiles, summary.columns[-1])


def _build_hll_sketches(claims: DataFrame) -> DataFrame:
    float_columns = get_float_columns(claims)
    hashes, sketches, profiles = [], [], []
    for index, column in enumerate(claims.columns):
        value = (
            f"nanvl({sql.name(column)}, NULL)"
            if column in float_columns
            else sql.name(column)
        )
        # Hash the values first because hll_sketch_agg rejects doubles and ignores empty strings.
        hashes.append(f"IF({value} IS NULL, NULL, xxhash64({value}))")
        sketches.append(
            f"struct(count(hashes[{index}]) AS n,"
            f" hll_sketch_agg(hashes[{index}], {_HLL_PRECISION}) AS sketch)"
        )
        profiles.append(
            f"struct({sql.text(column)} AS column_name,"
            f" coalesce(sum(parts[{index}].n), 0) AS n_present,"
            f" hll_sketch_estimate(hll_union_agg(parts[{index}].sketch)) AS approx_values)"
        )
    return (
        claims.selectExpr(f"{sql.array(hashes)} AS hashes")
        .groupBy(merge_bucket_key())
        .agg(expr(sql.array(sketches)).alias("parts"))
        .selectExpr(f"{sql.array(profiles)} AS profiles")
        .select(inline("profiles"))
    )
