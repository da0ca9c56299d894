"""Tests for physical plan properties that affect performance on large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from claimcast.models.features import FeatureSpace
from claimcast.operators.reshape import batch_columns
from claimcast.queries import categories, evaluation, exploration, preparation, scoring
from claimcast.schema import CATEGORICAL
from claimcast.sources.tables import read_table


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def count_spark_jobs(spark, job_group: str, action) -> int:
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize(
    "query",
    [
        evaluation.label_prediction_pairs,
        preparation.bernoulli_sample,
        preparation.kfold_assign,
    ],
    ids=lambda query: query.__name__,
)
def test_linear_scoring_and_sampling_avoid_shuffles_and_python_udfs(
    spark, small_dir, query
):
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_query_plan(query(spark, small_dir))
    )


def test_tree_scoring_avoids_shuffles(spark, small_dir):
    assert "Exchange" not in get_query_plan(scoring.score_saved_trees(spark, small_dir))


def test_filter_does_not_duplicate_prediction_expression(spark, small_dir):
    plan = get_query_plan(evaluation.metrics_by_segment(spark, small_dir))
    assert (
        plan.count(
            str(scoring.load_production_linear_model(spark, small_dir).intercept)
        )
        == 1
    )


def test_scans_prune_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<loss:double>" in get_query_plan(
        exploration.avg_loss(spark, small_dir)
    )
    assert "cat110" not in get_query_plan(
        evaluation.largest_errors(spark, small_dir), "formatted"
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_query_plan(evaluation.largest_errors(spark, small_dir))
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_category_drift_scans_each_column_once_per_table(spark, small_dir):
    drift_df = categories.category_drift(spark, small_dir)
    drift_df.collect()
    first_columns = re.findall(r"FileScan parquet \[(\w+)#", get_query_plan(drift_df))
    assert sorted(first_columns) == sorted(
        2 * [batch[0] for batch in batch_columns(CATEGORICAL)]
    )
    assert "Batched: false" not in get_query_plan(drift_df)


def test_job_count_is_bounded_by_column_batches(spark, small_dir):
    claims = read_table(spark, small_dir, "train_claims")
    base_jobs = count_spark_jobs(
        spark, "one column", lambda: FeatureSpace.fit([claims], ["cat1"])
    )
    n_jobs = count_spark_jobs(
        spark, "all columns", lambda: FeatureSpace.fit([claims], CATEGORICAL)
    )
    assert 0 < n_jobs <= base_jobs * len(batch_columns(CATEGORICAL))


def test_large_expressions_skip_whole_stage_codegen(spark, small_dir):
    claims = read_table(spark, small_dir, "train_claims")
    space = scoring.load_production_linear_model(spark, small_dir).space.select(
        CATEGORICAL[:60]
    )
    assert re.search(r"^Project", get_query_plan(space.assemble(claims)), re.MULTILINE)
