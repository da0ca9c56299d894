"""Test the code paths for large and skewed groups, forced by lowering the size thresholds."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from claimcast.operators import ordering, skew
from claimcast.operators.drift import continuous_drift
from claimcast.operators.evaluation import calibration
from claimcast.queries import categories, csv_files, feeds
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)


@pytest.fixture
def many_partitions(spark):
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


pytestmark = pytest.mark.usefixtures("nothing_is_small", "many_partitions")


def test_partitioned_running_totals_match_window_function(spark):
    group = when(col("id") % 10 < 7, "hot").when(col("id") % 10 < 9, "other")
    df = spark.range(1000).select(
        group.alias("group"), "id", (col("id") % 5).alias("n")
    )
    group_window = Window.partitionBy("group")
    running_window = group_window.orderBy(desc("id"))
    expected_df = df.select(
        "*", F.sum("n").over(running_window), F.sum("n").over(group_window)
    )
    assert_same_rows(
        ordering.with_running_totals(df, ["group"], [desc("id")], ["n"]), expected_df
    )


def test_quantiles_are_exact_for_extreme_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "crowded": 1e12 + rng.random(400),
        "tiny": rng.normal(size=101) * 1e-200,
        "spread": rng.choice([-1, 1], 300) * 10 ** rng.uniform(-300, 300, 300),
        "tied": rng.integers(-1, 2, 50) * 1.0,
        None: np.array([4.0]),
    }
    rows = [
        (group, value) for group, values in groups.items() for value in values.tolist()
    ]
    probabilities = [Fraction(1, 23), Fraction(1, 2), Fraction(99, 100), Fraction(1)]
    df = spark.createDataFrame(rows, "group string, value double")
    assert dict(ordering.exact_quantiles(df, "group", probabilities).collect()) == {
        group: [sorted(values)[math.ceil(p * len(values)) - 1] for p in probabilities]
        for group, values in groups.items()
    }


def test_detects_drift_within_a_single_bucket(spark):
    labelled_df = spark.range(100).selectExpr(
        "1e12 + id AS a", "double(id) AS b", "1D AS c"
    )
    unlabelled_df = labelled_df.selectExpr("a + 30 AS a", "b", "double(NULL) AS c")
    drift_df = continuous_drift(labelled_df, unlabelled_df, ["a", "b", "c"])
    assert_same_rows(
        drift_df.select("column_name", "distance"),
        [("a", 0.3), ("b", 0.0), ("c", None)],
    )


@pytest.mark.parametrize("n_rows", [3, 25])
def test_tied_rows_are_distributed_across_calibration_groups(spark, n_rows):
    scored_df = spark.range(n_rows).selectExpr("5D AS prediction", "7D AS loss")
    groups, sizes = np.unique(
        [10 * i // n_rows + 1 for i in range(n_rows)], return_counts=True
    )
    expected = [
        (group, size, 2.0) for group, size in zip(groups.tolist(), sizes.tolist())
    ]
    assert_same_rows(calibration(scored_df).select("group", "n_rows", "mae"), expected)


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 400, numPartitions=16).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS found")
    joined_df = skew.lookup_join(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_duplicate_rows_are_distributed_evenly_across_partitions(spark):
    df = spark.range(900).selectExpr("IF(id < 800, 0, id) AS value")
    expanded_df = skew.expand_duplicates(skew.count_duplicates(df), 8)
    assert_same_rows(expanded_df.select("value"), df)
    assert expanded_df.distinct().count() == 900
    partition_sizes = [
        size for _, size in expanded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 130


@pytest.mark.parametrize(
    "query, statement",
    [
        (categories.category_vocabulary, categories.CATEGORY_VOCABULARY_SQL),
        (csv_files.csv_schema_inference, csv_files.CSV_SCHEMA_INFERENCE_SQL),
        (feeds.settled_backtest, feeds.SETTLED_BACKTEST_SQL),
    ],
    ids=["vocabulary", "types", "backtest"],
)
def test_results_are_independent_of_execution_strategy(
    spark, awkward_dir, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
