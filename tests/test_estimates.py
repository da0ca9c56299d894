"""Test that sketch-based and bootstrap estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from claimcast.operators.evaluation import approx_error_quantiles, bootstrap_intervals
from claimcast.operators.profiling import approx_cardinality
from claimcast.queries import exploration
from tests import by_hand
from tests.compare import assert_same_rows


def assert_near_rank(values: np.ndarray, estimate: float, probability: float) -> None:
    assert estimate in values
    assert np.mean(values < estimate) <= probability + 0.005
    assert np.mean(values <= estimate) >= probability - 0.005


def test_approx_cardinality_on_edge_case_data(spark, awkward_dir):
    all_claims = pd.concat(
        [by_hand.read(awkward_dir, name) for name in ("train_claims", "test_claims")]
    )
    rows = exploration.approx_cardinality(spark, awkward_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(all_claims.columns)
    for column, n_present, estimate in rows:
        assert n_present == all_claims[column].count()
        assert estimate == pytest.approx(all_claims[column].nunique(), rel=0.05, abs=1)


def test_approx_cardinality_of_unique_nan_and_blank_columns(spark):
    df = spark.range(300_000).selectExpr(
        "id", "double('nan') AS nothing", "'' AS blank"
    )
    actual = {
        row.column_name: row.approx_values for row in approx_cardinality(df).collect()
    }
    assert actual == {"id": pytest.approx(300_000, rel=0.05), "nothing": 0, "blank": 1}


def test_approx_bin_edges_are_within_rank_tolerance(spark, medium_dir):
    claims = by_hand.read(medium_dir, "train_claims")
    actual = exploration.approx_bin_edges(spark, medium_dir).toPandas()
    assert len(actual) == 14 * (22 + 26 + 29)
    for (column, max_bins), edges in actual.sort_values("edge_no").groupby(
        ["column_name", "max_bins"]
    ):
        values = by_hand.filter_complete_rows(claims, [column])[column].to_numpy()
        assert set(edges.n_values) == {len(values)}
        assert edges.edge.is_monotonic_increasing
        for edge_no, edge in zip(edges.edge_no, edges.edge):
            assert_near_rank(values, edge, edge_no / max_bins)


def test_approx_error_quantiles_with_skewed_segment_sizes(spark):
    scored_df = spark.range(1, 40_000).selectExpr(
        "nullif(floor(log(4, id)), 3) AS segment",
        "double(hash(id)) AS prediction",
        "0D AS loss",
    )
    errors_by_segment = scored_df.fillna(-1).toPandas().groupby("segment").prediction
    rows = approx_error_quantiles(scored_df, "segment").fillna(-1).collect()
    assert len(rows) == 3 * errors_by_segment.ngroups
    for segment, percent, n_rows, error in rows:
        segment_errors = errors_by_segment.get_group(segment).abs().to_numpy()
        assert n_rows == len(segment_errors)
        assert_near_rank(segment_errors, error, percent / 100)


def test_bootstrap_resamples_duplicates_independently_and_deterministically(spark):
    error = when(col("id") % 3 == 0, 900).otherwise(pmod(F.hash("id"), lit(500)))
    scored_df = spark.range(3000).withColumns(
        {"prediction": error * 1.0, "loss": lit(0.0)}
    )
    errors = scored_df.toPandas().prediction.to_numpy()
    intervals_df = bootstrap_intervals(scored_df)
    for metric, n_rows, estimate, low, high in intervals_df.collect():
        values = errors**2 if metric == "mse" else errors
        standard_error = values.std() / np.sqrt(len(values))
        assert (n_rows, estimate) == (3000, pytest.approx(values.mean()))
        assert 1.3 < (estimate - low) / standard_error < 2.7
        assert 1.3 < (high - estimate) / standard_error < 2.7
    assert_same_rows(bootstrap_intervals(scored_df.repartition(7)), intervals_df)
