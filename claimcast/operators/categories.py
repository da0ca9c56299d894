"""Dictionary encoding and statistics for categorical columns.

Each column is scanned once, with partial aggregation in each task before the shuffle.
Low cardinality is not assumed: even free-text columns are ranked in parallel.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from claimcast.functions.metrics import loss_summary_aggregates
from claimcast.functions.missing import is_finite
from claimcast.operators.ordering import with_row_index
from claimcast.operators.reshape import (
    batch_columns,
    fill_missing_column_summaries,
    melt,
    select_columns,
    union_by_name,
    with_column_names,
)
from claimcast.operators.sampling import split_assignment_expr
from claimcast.schema import (
    EXCLUDED_COLUMNS,
    MAX_TREE_CATEGORIES,
    categorical_columns,
    feature_columns,
)
from claimcast.sources.tables import create_small_dataframe

DICTIONARY_SCHEMA = (
    "column_name string, category string, code int, n_rows bigint, is_new boolean"
)


def union_categorical_columns(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, keeping only the categorical columns of the first."""
    columns = categorical_columns(dfs[0])
    return union_by_name(select_columns(df, columns) for df in dfs)


def summarise_categories(
    claims: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ``keep`` columns by ``column_name`` and ``category``, including nulls."""
    grouped = melt(claims, columns, keep).groupBy(
        "slot", col("value").alias("category")
    )
    return with_column_names(grouped.agg(*aggregates), columns)


def summarise_categories_in_batches(
    claims: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Run ``summarise_categories`` in column batches, for inputs with cheap column pruning."""
    batches = batch_columns(columns)
    return union_by_name(
        summarise_categories(claims, batch, *aggregates, keep=keep) for batch in batches
    )


def category_counts(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each ``column_name`` and non-null ``category``."""
    counts_df = summarise_categories_in_batches(
        claims, columns, F.count("*").alias("n_rows")
    )
    return counts_df.where(col("category").isNotNull())


def with_category_codes(counts_df: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Add a zero-based ``code`` per column, ordered by descending count, then by code point."""
    ranked_df = with_row_index(
        counts_df, "code", ["column_name"], [desc(count_col), "category"]
    )
    return ranked_df.withColumn("code", col("code").cast("int"))


def vocabulary(claims: DataFrame) -> DataFrame:
    """Return the count and code of each non-null value in every categorical column."""
    return with_category_codes(category_counts(claims, categorical_columns(claims)))


def extend_dictionary(stored_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Upsert the current ``category_counts`` into a dictionary with ``DICTIONARY_SCHEMA``.

    Existing entries keep their codes, and new categories get their column's next codes. Counts are
    overwritten rather than incremented, so the merge is idempotent.
    """
    merged_df = stored_df.drop("n_rows").join(
        counts_df, ["column_name", "category"], "full"
    )
    order = [asc_nulls_last("code"), desc("n_rows"), "category"]
    return with_row_index(merged_df, "place", ["column_name"], order).select(
        "column_name",
        "category",
        coalesce("code", col("place").cast("int")).alias("code"),
        zeroifnull("n_rows").alias("n_rows"),
        coalesce("is_new", lit(True)).alias("is_new"),
    )


def compute_cardinalities(claims: DataFrame) -> dict[str, int]:
    """Return the exact number of distinct non-null values in each categorical column."""
    columns = categorical_columns(claims)
    cardinalities = dict(
        category_counts(claims, columns).groupBy("column_name").count().collect()
    )
    return {column: cardinalities.get(column, 0) for column in columns}


def screen_by_cardinality(
    claims: DataFrame,
    limit: int = MAX_TREE_CATEGORIES,
    excluded: Collection[str] = EXCLUDED_COLUMNS,
) -> DataFrame:
    """Flag high-cardinality and excluded input columns, and assign feature slots to the rest."""
    n_values = compute_cardinalities(claims)
    high_cardinality = {column for column, count in n_values.items() if count > limit}
    selected = [
        column
        for column in feature_columns(claims, excluded)
        if column not in high_cardinality
    ]
    slots = {column: slot for slot, column in enumerate(selected)}
    rows = [
        (
            column,
            n_values.get(column),
            column in high_cardinality,
            column in excluded,
            slots.get(column),
        )
        for column in feature_columns(claims, excluded=())
    ]
    schema = "column_name string, n_values bigint, too_many boolean, listed boolean, slot int"
    return create_small_dataframe(claims.sparkSession, rows, schema)


def drop_high_cardinality(
    claims: DataFrame,
    limit: int = MAX_TREE_CATEGORIES,
    excluded: Collection[str] = EXCLUDED_COLUMNS,
) -> DataFrame:
    """Drop the excluded columns and those with more than ``limit`` categories."""
    df = claims.drop(*excluded)
    return df.drop(
        *(
            column
            for column, count in compute_cardinalities(df).items()
            if count > limit
        )
    )


def find_unseen_categories(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the categories that occur in the unlabelled claims but not in the train split."""
    combined_df = union_by_name(
        select_columns(df.withColumn("split", split), ["split", *columns])
        for df, split in (
            (labelled, split_assignment_expr(labelled)),
            (unlabelled, lit("test")),
        )
    ).withColumns(
        {"in_train": col("split") == "train", "in_test": col("split") == "test"}
    )
    counts_df = summarise_categories(
        combined_df,
        columns,
        bool_or("in_train").alias("trained"),
        count_if("in_test").alias("n_test"),
        count_if(~col("in_test")).alias("n_held_back"),
        keep=["in_train", "in_test"],
    )
    return counts_df.where("category IS NOT NULL AND NOT trained AND n_test > 0").drop(
        "trained"
    )


def loss_by_category(claims: DataFrame) -> DataFrame:
    """Return the count, mean and range of finite losses per category, including null."""
    valid_df = claims.where(is_finite("loss"))
    aggs = (F.count("*").alias("n_rows"), *loss_summary_aggregates())
    return summarise_categories_in_batches(
        valid_df, categorical_columns(claims), *aggs, keep=["loss"]
    )


def variance_explained(claims: DataFrame) -> DataFrame:
    """Compute the share of loss variance explained by each categorical column (eta squared)."""
    columns = categorical_columns(claims)
    valid_df = claims.where(is_finite("loss"))
    # Centre the loss on its mean to avoid catastrophic cancellation in the sums of squares.
    mean_loss = valid_df.agg(zeroifnull(avg("loss"))).first()[0]
    deviation = col("loss") - mean_loss
    category_stats_df = summarise_categories_in_batches(
        valid_df,
        columns,
        F.count("*").alias("n"),
        F.sum(deviation).alias("sum"),
        F.sum(deviation * deviation).alias("squares"),
        F.min("loss").alias("lowest"),
        F.max("loss").alias("highest"),
        keep=["loss"],
    ).where(col("category").isNotNull())
    mean_correction = F.sum("sum") ** 2 / F.sum("n")
    ss_between = F.sum(col("sum") ** 2 / col("n")) - mean_correction
    share = try_divide(ss_between, F.sum("squares") - mean_correction)
    has_variance = F.max("highest") > F.min("lowest")
    shares_df = category_stats_df.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_values"),
        when(has_variance, least(greatest(share, lit(0.0)), lit(1.0))).alias(
            "variance_share"
        ),
    )
    return fill_missing_column_summaries(
        shares_df, columns, counts=["n_rows", "n_values"]
    )
