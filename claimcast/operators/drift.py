"""Measure distribution drift between labelled and unlabelled claims."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from claimcast.operators.categories import summarise_categories_in_batches
from claimcast.operators.ordering import running_totals_at_candidates
from claimcast.operators.reshape import (
    melt_finite_values,
    fill_missing_column_summaries,
    select_columns,
    union_by_name,
    with_column_names,
)

_DATASET_NAMES = ("train", "test")


def category_drift(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's total variation distance and count categories unique to one dataset."""
    combined = _union_with_indicators(labelled, unlabelled, columns)
    sums = [F.sum(dataset).alias(dataset) for dataset in _DATASET_NAMES]
    counts = summarise_categories_in_batches(
        combined, columns, *sums, keep=_DATASET_NAMES
    ).where("category IS NOT NULL")
    totals = counts.groupBy("column_name").agg(
        *(F.sum(name).alias(f"{name}_total") for name in _DATASET_NAMES)
    )
    frequency_diff = try_divide("train", "train_total") - try_divide(
        "test", "test_total"
    )
    # The totals have one row per column, so they are safe to broadcast.
    drift = (
        counts.join(broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
            count_if(col("test") == 0).alias("n_only_train"),
            count_if(col("train") == 0).alias("n_only_test"),
        )
    )
    return fill_missing_column_summaries(
        drift, columns, counts=["n_only_train", "n_only_test"]
    )


def continuous_drift(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance and per-dataset count and mean."""
    values = melt_finite_values(
        _union_with_indicators(labelled, unlabelled, columns),
        columns,
        keep=_DATASET_NAMES,
    )
    summary = values.groupBy("slot").agg(
        *(F.sum(dataset).alias(f"n_{dataset}") for dataset in _DATASET_NAMES),
        *(
            avg(when(col(dataset) == 1, col("value"))).alias(f"mean_{dataset}")
            for dataset in _DATASET_NAMES
        ),
    )
    # Within a bucket, the ECDF difference is largest if one dataset's values all sort first. Prune
    # buckets where that upper bound is below the maximum difference at any bucket boundary.
    ecdf_diff = F.abs(_ecdf_inclusive("train") - _ecdf_inclusive("test"))
    upper_bound = greatest(
        _ecdf_inclusive("train") - _ecdf_exclusive("test"),
        _ecdf_inclusive("test") - _ecdf_exclusive("train"),
    )
    is_candidate = upper_bound >= F.max(ecdf_diff).over(Window.partitionBy("slot"))
    candidates = running_totals_at_candidates(
        values, "slot", _DATASET_NAMES, is_candidate
    )
    distances = candidates.groupBy("slot").agg(F.max(ecdf_diff).alias("distance"))
    drift = with_column_names(summary.join(distances, "slot", "left"), columns)
    return fill_missing_column_summaries(drift, columns, counts=["n_train", "n_test"])


def _union_with_indicators(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both datasets, adding 0/1 indicator columns ``train`` and ``test``."""
    return union_by_name(
        select_columns(df, columns).withColumns(
            {dataset: lit(int(dataset == source)) for dataset in _DATASET_NAMES}
        )
        for source, df in zip(_DATASET_NAMES, (labelled, unlabelled))
    )


def _ecdf_inclusive(dataset: str) -> Column:
    return try_divide(f"{dataset}_through", f"{dataset}_total")


def _ecdf_exclusive(dataset: str) -> Column:
    return try_divide(col(f"{dataset}_through") - col(dataset), f"{dataset}_total")
