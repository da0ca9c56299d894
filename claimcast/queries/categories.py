"""Queries on categorical columns: dictionaries, relationship to the loss, and drift."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators import categories, drift
from claimcast.plans.maintenance import upsert_vocabulary
from claimcast.queries.scoring import load_production_linear_model
from claimcast.queries.shared_sql import (
    ALL_CLAIMS,
    CLAIM_COLUMNS,
    LOSS_STATS,
    FINITE_LOSS_CLAIMS,
    SPLIT_OR_DROPPED_EXPR,
    USED_CATEGORICAL,
    VOCABULARY,
    unpivot_sql,
    comma_join,
    names,
)
from claimcast.schema import CATEGORICAL, EXCLUDED_COLUMNS, categorical_columns
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_inputs, read_table


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the categorical columns of the labelled claims."""
    return categories.union_categorical_columns(
        read_table(spark, data_dir, "train_claims")
    )


SELECT_CATEGORICAL_SQL = f"SELECT {comma_join(CATEGORICAL)} FROM train_claims"


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the categorical columns of the train and test claims, keeping duplicates."""
    return categories.union_categorical_columns(*read_inputs(spark, data_dir))


UNION_TRAIN_TEST_SQL = f"SELECT {comma_join(CATEGORICAL)} FROM {ALL_CLAIMS}"


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary of each categorical column from the train and test claims."""
    return categories.vocabulary(union_train_test(spark, data_dir))


CATEGORY_VOCABULARY_SQL = f"SELECT * FROM {VOCABULARY}"


def vocabulary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the train and test categories into the production model's dictionaries."""
    feature_space = load_production_linear_model(spark, data_dir).space
    claims = union_train_test(spark, data_dir)
    return upsert_vocabulary(claims, feature_space, scratch_path(spark, "dictionary"))


VOCABULARY_UPSERT_SQL = f"""
    WITH saved AS (
        SELECT term AS column_name, unnest(labels) AS category,
               unnest(range(len(labels))) AS saved_code
        FROM saved_linear)
    SELECT column_name, category,
           coalesce(saved_code, coalesce(len(labels), 0) - 1 + row_number() OVER (
               PARTITION BY column_name, saved_code IS NULL ORDER BY counts.code))::INT AS code,
           coalesce(counts.n_rows, 0) AS n_rows, saved_code IS NULL AS is_new
    FROM saved FULL JOIN {VOCABULARY} AS counts USING (column_name, category)
    JOIN saved_linear ON term = column_name"""


def cardinality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns with too many categories for tree models and index the remaining features."""
    train, test = read_inputs(spark, data_dir)
    return categories.screen_by_cardinality(train.drop("loss").unionByName(test))


CARDINALITY_SCREEN_SQL = f"""
    WITH screened AS (
        SELECT column_name, position,
               CASE WHEN column_name LIKE 'cat%' THEN count(category) END AS n_values,
               count(category) > 23 AS too_many, column_name IN {names(EXCLUDED_COLUMNS)} AS listed
        FROM (SELECT unnest({names(CLAIM_COLUMNS)}) AS column_name,
                     unnest(range({len(CLAIM_COLUMNS)})) AS position)
        LEFT JOIN {VOCABULARY} USING (column_name) GROUP BY column_name, position)
    SELECT column_name, n_values, too_many, listed,
           CASE WHEN NOT (too_many OR listed)
                THEN row_number() OVER (PARTITION BY too_many OR listed ORDER BY position) - 1
           END::INT AS slot
    FROM screened"""


def drop_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop high-cardinality categorical columns from the labelled claims."""
    return categories.drop_high_cardinality(read_table(spark, data_dir, "train_claims"))


def untrained_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test categories that are assigned a code but never appear in the train split."""
    train, test = read_inputs(spark, data_dir)
    return categories.find_unseen_categories(
        train, test, categorical_columns(test.drop(*EXCLUDED_COLUMNS))
    )


UNTRAINED_CATEGORIES_SQL = f"""
    WITH marked AS (
        SELECT *, {SPLIT_OR_DROPPED_EXPR} AS split FROM train_claims
        UNION ALL BY NAME SELECT *, 'test' AS split FROM test_claims)
    SELECT column_name, value AS category, count(*) FILTER (split = 'test') AS n_test,
           count(*) FILTER (split <> 'test') AS n_held_back
    FROM {unpivot_sql("marked", USED_CATEGORICAL, "split")} WHERE value IS NOT NULL
    GROUP BY column_name, value HAVING n_test > 0 AND NOT bool_or(split = 'train')"""


def loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum loss for each value of each categorical column."""
    return categories.loss_by_category(read_table(spark, data_dir, "train_claims"))


LOSS_BY_CATEGORY_SQL = f"""
    SELECT column_name, value AS category, count(*) AS n_rows, {LOSS_STATS}
    FROM {unpivot_sql(FINITE_LOSS_CLAIMS, CATEGORICAL, "loss")} GROUP BY column_name, value"""


def category_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of loss variance explained by each categorical column on its own."""
    return categories.variance_explained(read_table(spark, data_dir, "train_claims"))


CATEGORY_VARIANCE_EXPLAINED_SQL = f"""
    WITH present AS (
        SELECT *, avg(loss) OVER (PARTITION BY column_name, value) AS value_mean
        FROM {unpivot_sql(FINITE_LOSS_CLAIMS, CATEGORICAL, "loss")} WHERE value IS NOT NULL)
    SELECT column_name, count(value) AS n_rows, count(DISTINCT value) AS n_values,
           CASE WHEN min(loss) < max(loss) THEN var_pop(value_mean) / var_pop(loss) END
               AS variance_share
    FROM (SELECT unnest({names(CATEGORICAL)}) AS column_name) LEFT JOIN present USING (column_name)
    GROUP BY column_name"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's train/test drift as total variation distance."""
    train, test = read_inputs(spark, data_dir)
    return drift.category_drift(train, test, categorical_columns(train))


CATEGORY_DRIFT_SQL = f"""
    WITH counts AS (
        SELECT column_name, sum(labelled) AS train, sum(1 - labelled) AS test,
               train / nullif(sum(train) OVER (PARTITION BY column_name), 0)
               - test / nullif(sum(test) OVER (PARTITION BY column_name), 0) AS gap
        FROM ({unpivot_sql("train_claims", CATEGORICAL, "1 AS labelled")}
              UNION ALL {unpivot_sql("test_claims", CATEGORICAL, "0 AS labelled")})
        WHERE value IS NOT NULL GROUP BY column_name, value)
    SELECT column_name, sum(abs(gap)) / 2 AS distance, count(*) FILTER (test = 0) AS n_only_train,
           count(*) FILTER (train = 0) AS n_only_test
    FROM (SELECT unnest({names(CATEGORICAL)}) AS column_name) LEFT JOIN counts USING (column_name)
    GROUP BY column_name"""
