"""Tests for category vocabularies, moment aggregation and the elastic net solver."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import array, col, lit, nullif, when

from claimcast.models.features import FeatureSpace
from claimcast.models.linear import (
    LEAST_SQUARES,
    ElasticNet,
    LinearModel,
    residual_rmse,
)
from claimcast.operators import moments
from claimcast.operators.moments import Moments
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS


def test_labels_are_ordered_by_descending_frequency_then_alphabetically(spark):
    claims_df = spark.createDataFrame(
        [[v] for v in ("B", "A", "C", "C", "AA", None)], "cat1 string"
    )
    labels = FeatureSpace.fit([claims_df], ["cat1"]).labels["cat1"]
    assert labels == ("C", "A", "AA", "B")
    assert (
        list(labels)
        == StringIndexer(inputCol="cat1", outputCol="code").fit(claims_df).labels
    )


def test_high_cardinality_columns_are_excluded(narrow_claims):
    names = ["cat1", "cat2", "cat3", "cont1"]
    assert FeatureSpace.fit([narrow_claims], names, 3).names == (
        "cat1",
        "cat3",
        "cont1",
    )


def test_fit_raises_when_vocabulary_exceeds_max_entries(narrow_claims):
    with pytest.raises(ValueError, match="more than 4 rows"):
        FeatureSpace.fit([narrow_claims], ["cat2"], max_entries=4)


@pytest.mark.parametrize(
    "n_other_labels", [0, 500], ids=["searched in place", "joined"]
)
def test_model_supports_arbitrary_string_labels(spark, n_other_labels):
    labels = (
        *EDGE_CASE_TEXTS,
        *(f"other {number}" for number in range(n_other_labels)),
    )
    model = LinearModel(
        FeatureSpace(("cat1", "cont1"), {"cat1": labels}), 0.5, (10.0, 0.0)
    )
    cases = [(text, 1.0, 0.5 + 10 * code) for code, text in enumerate(EDGE_CASE_TEXTS)]
    cases += [(None, 1.0, None), ("unlisted", 1.0, None)]
    cases += [("a", number, None) for number in EDGE_CASE_NUMBERS]
    claims_df = spark.createDataFrame(
        [case[:2] for case in cases], "cat1 string, cont1 double"
    )
    assert_same_rows(model.with_prediction(claims_df), cases)
    assert LinearModel.from_table(model.to_table(spark).repartition(3)) == model


def test_least_squares_handles_constant_and_collinear_features():
    x = np.linspace(0, 1, 50)
    summary = Moments.of(np.column_stack([x, np.full(50, 0.1), 2 * x, 3 + 8 * x]))
    intercept, weights = LEAST_SQUARES.solve(summary)
    assert weights[1] == 0
    assert (intercept, weights[0] + 2 * weights[2]) == pytest.approx((3, 8))
    assert residual_rmse(summary, intercept, weights) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("n_rows", [5, 30, 200])
@pytest.mark.parametrize(
    "strength, l1_share", [(0.001, 0.001), (0.001, 1), (30, 0.5), (1e6, 1)]
)
def test_solution_is_optimal_even_with_more_features_than_rows(
    n_rows, strength, l1_share
):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, 40))
    x[:, 1], x[:, 2] = x[:, 0], x[:, 3] + x[:, 4]
    y = 1000 * (x[:, 0] - x[:, 2] + rng.normal(size=n_rows))
    intercept, weights = ElasticNet(strength, l1_share).solve(
        Moments.of(np.column_stack([x, y]))
    )

    beta = weights * x.std(axis=0)
    l1 = strength * l1_share
    neg_gradient = (
        ((x - x.mean(axis=0)) / x.std(axis=0)).T
        @ (y - intercept - x @ weights)
        / n_rows
    )
    neg_gradient -= strength * (1 - l1_share) * beta / y.std()
    assert neg_gradient[beta != 0] == pytest.approx(
        l1 * np.sign(beta[beta != 0]), rel=1e-4
    )
    assert np.abs(neg_gradient).max() <= l1 * (1 + 1e-4)


def test_constant_target_yields_zero_weights():
    intercept, weights = ElasticNet().solve(
        Moments.of(np.array([[1, 0.1], [2, 0.1], [4, 0.1]]))
    )
    assert (intercept, list(weights)) == (0.1, [0])


@settings(database=None, deadline=None)
@given(arrays(float, (12, 3), elements=st.floats(-1e3, 1e3)), st.integers(1, 11))
def test_merging_moments_is_numerically_stable_with_large_offset(matrix, split_index):
    shifted = matrix + 1e9
    total = (
        Moments.empty(3)
        + Moments.of(shifted[:split_index])
        + Moments.of(shifted[split_index:])
    )
    assert total.n_rows == 12
    assert total.mean == pytest.approx(shifted.mean(axis=0), abs=1e-5)
    assert total.scatter == pytest.approx(np.cov(matrix.T, ddof=0) * 12, abs=0.05)


def test_grouped_moments_returns_one_row_per_group_under_low_memory_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "_NUMBERS_HELD", 3)
    df = spark.range(0, 1000, numPartitions=5)
    group = nullif(col("id") % 40, lit(0))
    values = array(when(col("id") < 800, col("id").cast("double")))
    actual_df = moments.grouped_moments(df, group, values)
    scatter = math.fsum((40 * k - 380) ** 2 for k in range(20))
    assert_same_rows(
        actual_df, [(g or None, 20, [380.0 + g], [scatter]) for g in range(40)]
    )
