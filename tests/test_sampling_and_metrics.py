"""Tests for cleaning, sampling, splitting and metrics against hand-computed expected values."""

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import lit

from claimcast.functions.metrics import REPORTED_METRICS, metric_aggregates
from claimcast.operators import sampling
from claimcast.operators.categories import drop_high_cardinality
from claimcast.operators.reshape import rename
from tests.compare import assert_same_rows


def test_infinities_pass_null_filter_but_not_completeness_filter(spark):
    rows = [
        (1, "A", 1.0),
        (2, None, 1.0),
        (3, "A", math.nan),
        (4, "", math.inf),
        (5, "A", None),
    ]
    claims = spark.createDataFrame(rows, "id int, cat1 string, cont1 double")
    assert_same_rows(sampling.drop_null_rows(claims).select("id"), [(1,), (4,)])
    assert_same_rows(sampling.drop_incomplete_rows(claims).select("id"), [(1,)])


def test_sample_split_and_fold_assignments_are_unbiased_and_independent(spark):
    sample_df = sampling.sample(spark.range(80_000), 0.5)
    folds_df = sampling.assign_folds(sampling.split_claims(sample_df), 5)
    fold_sizes = dict(folds_df.groupBy("fold_of_5").count().collect())
    assert fold_sizes == pytest.approx(
        {None: 10_000} | dict.fromkeys(range(5), 6000), rel=0.05
    )


def test_samples_are_nested_and_depend_on_seed(spark):
    claims = spark.range(2000)
    sample_df = sampling.sample(claims, 0.1)
    assert sample_df.exceptAll(sampling.sample(claims.repartition(5), 0.2)).isEmpty()
    assert sample_df.exceptAll(sampling.sample(claims, 0.1, seed=1)).count() > 100
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.sample(claims, 10)


def test_metrics_match_definitions_and_spark_ml(spark):
    pairs = [(3.0, 2.0), (1.0, 2.0), (4.0, 5.0), (8.0, 5.0)]
    scored = spark.createDataFrame(pairs, "loss double, prediction double")
    actual = list(scored.agg(*metric_aggregates(*REPORTED_METRICS)).first())
    assert actual == pytest.approx([3, math.sqrt(3), 1.5, 7 / 13, 2.5])
    metric_names = ("mse", "rmse", "mae", "r2", "var")
    evaluators = (
        RegressionEvaluator(labelCol="loss", metricName=name) for name in metric_names
    )
    assert actual == pytest.approx(
        [evaluator.evaluate(scored) for evaluator in evaluators]
    )
    assert (
        scored.withColumn("loss", lit(0.1)).agg(*metric_aggregates("r2")).first().r2
        is None
    )


def test_drops_excluded_and_high_cardinality_columns(narrow_claims):
    remaining_columns = drop_high_cardinality(narrow_claims, limit=4).columns
    assert set(narrow_claims.columns) - set(remaining_columns) == {"cat2", "cat116"}


def test_rename_raises_on_missing_column(narrow_claims):
    with pytest.raises(ValueError, match="no column 'paid'"):
        rename(narrow_claims, "paid", "label")
