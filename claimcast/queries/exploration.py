"""Exploratory queries on the claims: previews, data quality audits and numeric distributions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.models.tuning import BIN_COUNTS
from claimcast.operators import audits, drift, profiling
from claimcast.operators.reshape import select_columns, rename, union_by_name
from claimcast.plans.exploration import VIEW_NAME, explore, register_claims
from claimcast.queries.shared_sql import (
    CLAIM_COLUMNS,
    FEATURES,
    LOSS_STATS,
    NUMERIC_COLUMNS,
    FINITE_LOSS_CLAIMS,
    unpivot_sql,
    comma_join,
    names,
)
from claimcast.schema import (
    CONTINUOUS,
    EXCLUDED_COLUMNS,
    SEGMENT_COLUMN,
    continuous_columns,
)
from claimcast.sources.tables import read_inputs, read_table

PREVIEW_COLUMNS = ("id", "cat1", "cat2", "cat3", "cont2", "cont3", "loss")
_INPUT_TABLES = ("train_claims", "test_claims")


def eda_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the labelled claims, register them as a SQL view and summarise their loss."""
    return explore(spark, read_table(spark, data_dir, "train_claims"))


LOSS_SUMMARY_SQL = f"SELECT count(*) AS n_rows, {LOSS_STATS} FROM train_claims"


def avg_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean loss of the raw claims."""
    return profiling.loss_summary(read_table(spark, data_dir, "train_claims")).select(
        "avg_loss"
    )


AVG_LOSS_SQL = "SELECT avg(loss) AS avg_loss FROM train_claims"


def min_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum loss of the raw claims."""
    return profiling.loss_summary(read_table(spark, data_dir, "train_claims")).select(
        "min_loss"
    )


MIN_LOSS_SQL = "SELECT min(loss) AS min_loss FROM train_claims"


def max_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum loss of the raw claims. NaN sorts above every number."""
    return profiling.loss_summary(read_table(spark, data_dir, "train_claims")).select(
        "max_loss"
    )


MAX_LOSS_SQL = "SELECT list_max(list(loss)) AS max_loss FROM train_claims"


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mean, minimum and maximum loss from the claims view with Spark SQL."""
    register_claims(read_table(spark, data_dir, "train_claims"))
    return spark.sql(
        "SELECT avg(c.label) AS avg_loss, min(c.label) AS min_loss, max(c.label) AS max_loss"
        f" FROM {VIEW_NAME} AS c"
    )


RAW_LOSS_RANGE_SQL = """
    SELECT avg(loss) AS avg_loss, min(loss) AS min_loss, list_max(list(loss)) AS max_loss
    FROM train_claims"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the preview columns from all labelled claims."""
    return select_columns(read_table(spark, data_dir, "train_claims"), PREVIEW_COLUMNS)


PROJECT_COLUMNS_SQL = f"SELECT {comma_join(PREVIEW_COLUMNS)} FROM train_claims"


def rename_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled claims with ``loss`` renamed to ``label``, as Spark ML expects."""
    return rename(read_table(spark, data_dir, "train_claims"), "loss", "label")


RENAME_LABEL_SQL = "SELECT * EXCLUDE (loss), loss AS label FROM train_claims"


def preview_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of selected columns."""
    return profiling.preview(
        read_table(spark, data_dir, "train_claims"), PREVIEW_COLUMNS
    )


PREVIEW_CLAIMS_SQL = f"""
    SELECT row_number() OVER (ORDER BY {comma_join(PREVIEW_COLUMNS)})::INT AS position,
           {comma_join(PREVIEW_COLUMNS)}
    FROM train_claims ORDER BY position LIMIT 20"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of all columns."""
    claims = read_table(spark, data_dir, "train_claims")
    return profiling.preview(claims, claims.columns)


PREVIEW_ROWS_SQL = f"""
    SELECT row_number() OVER (ORDER BY id, {comma_join(CLAIM_COLUMNS)}, loss)::INT AS position, *
    FROM train_claims ORDER BY position LIMIT 20"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, role and null and NaN counts of each column in both input tables."""
    return _audit_input_tables(spark, data_dir, audits.schema_profile)


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, position::INT AS position, data_type,
           CASE WHEN column_name = 'id' THEN 'id' WHEN column_name = 'loss' THEN 'label'
                WHEN column_name IN {names(EXCLUDED_COLUMNS)} THEN 'excluded'
                WHEN column_name LIKE 'cat%' THEN 'categorical' ELSE 'continuous' END AS role,
           n_rows, n_rows - n_present AS n_null, if(data_type = 'double', n_nan, 0) AS n_nan
    FROM (
        SELECT unnest({names(columns)}) AS column_name,
               unnest(range(1, {len(columns) + 1})) AS position,
               replace(lower(unnest([{comma_join(f"typeof(min({c}))" for c in columns)}])),
                       'varchar', 'string') AS data_type,
               count(*) AS n_rows,
               unnest([{comma_join(f"count({c})" for c in columns)}]) AS n_present,
               unnest([{comma_join(f"count(if({c}::VARCHAR LIKE '%nan', 1, NULL))" for c in columns)}])
                   AS n_nan
        FROM {table})"""
    for table, columns in zip(
        _INPUT_TABLES, (("id", *CLAIM_COLUMNS, "loss"), ("id", *CLAIM_COLUMNS))
    )
)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a null filter drops per input, and those dropped only for excluded columns."""
    return _audit_input_tables(spark, data_dir, audits.null_audit)


NULL_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) FILTER (NOT used AND NOT unused) AS n_kept,
           count(*) FILTER (used OR unused) AS n_dropped,
           count(*) FILTER (unused AND NOT used) AS n_only_excluded, n_dropped > 0 AS has_missing
    FROM (
        SELECT {" OR ".join(f"{c} IS NULL" for c in used_columns)}
                   OR {" OR ".join(f"isnan({c})" for c in used_columns if c in NUMERIC_COLUMNS)} AS used,
               {" OR ".join(f"{c} IS NULL" for c in EXCLUDED_COLUMNS)} AS unused
        FROM {table})"""
    for table, used_columns in zip(
        _INPUT_TABLES, (("id", *FEATURES, "loss"), ("id", *FEATURES))
    )
)


def id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting ids across both input tables."""
    return audits.audit_ids(*read_inputs(spark, data_dir))


ID_AUDIT_SQL = f"""
    SELECT id, count(*) FILTER (labelled) AS n_train, count(*) FILTER (NOT labelled) AS n_test,
           count(DISTINCT ({comma_join(CLAIM_COLUMNS)}, loss)) AS n_versions
    FROM (SELECT *, true AS labelled FROM train_claims
          UNION ALL BY NAME SELECT *, false AS labelled FROM test_claims)
    GROUP BY id HAVING id IS NULL OR count(*) > 1"""


def continuous_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles for each continuous column and the loss."""
    claims = read_table(spark, data_dir, "train_claims")
    return profiling.continuous_profile(claims, [*continuous_columns(claims), "loss"])


CONTINUOUS_PROFILE_SQL = f"""
    SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_pop(value) AS stddev,
           min(value) AS minimum,
           list(value ORDER BY value)[(n_values + 3) // 4] AS p25,
           list(value ORDER BY value)[(n_values + 1) // 2] AS p50,
           list(value ORDER BY value)[(3 * n_values + 3) // 4] AS p75,
           max(value) AS maximum
    FROM (SELECT unnest({names(NUMERIC_COLUMNS)}) AS column_name)
    LEFT JOIN (FROM {unpivot_sql("train_claims", NUMERIC_COLUMNS)} WHERE isfinite(value)) USING (column_name)
    GROUP BY column_name"""


def continuous_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the continuous columns and the loss."""
    claims = read_table(spark, data_dir, "train_claims")
    return profiling.correlations(claims, [*continuous_columns(claims), "loss"])


CONTINUOUS_CORRELATIONS_SQL = f"""
    WITH pairs AS (
        SELECT a, b FROM range(1, {len(NUMERIC_COLUMNS) + 1}) r(a)
        JOIN range(1, {len(NUMERIC_COLUMNS) + 1}) s(b) ON a < b)
    SELECT {names(NUMERIC_COLUMNS)}[a] AS column_a, {names(NUMERIC_COLUMNS)}[b] AS column_b, count(v) AS n_rows,
           CASE WHEN min(v[a]) < max(v[a]) AND min(v[b]) < max(v[b]) THEN corr(v[a], v[b]) END
               AS correlation
    FROM pairs LEFT JOIN (SELECT [{comma_join(NUMERIC_COLUMNS)}] AS v FROM train_claims)
        ON isfinite(v[a]) AND isfinite(v[b])
    GROUP BY a, b"""


def continuous_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each continuous column's distribution drift between the labelled and test claims."""
    train, test = read_inputs(spark, data_dir)
    return drift.continuous_drift(train, test, continuous_columns(train))


CONTINUOUS_DRIFT_SQL = f"""
    WITH shares AS (
        SELECT *, sum(labelled) OVER so_far / nullif(sum(labelled) OVER whole, 0)
                  - sum(1 - labelled) OVER so_far / nullif(sum(1 - labelled) OVER whole, 0) AS gap
        FROM ({unpivot_sql("train_claims", CONTINUOUS, "1 AS labelled")}
              UNION ALL {unpivot_sql("test_claims", CONTINUOUS, "0 AS labelled")})
        WHERE isfinite(value)
        WINDOW whole AS (PARTITION BY column_name),
               so_far AS (PARTITION BY column_name ORDER BY value))
    SELECT column_name,
           count(*) FILTER (labelled = 1) AS n_train, count(*) FILTER (labelled = 0) AS n_test,
           avg(value) FILTER (labelled = 1) AS mean_train,
           avg(value) FILTER (labelled = 0) AS mean_test, max(abs(gap)) AS distance
    FROM (SELECT unnest({names(CONTINUOUS)}) AS column_name) LEFT JOIN shares USING (column_name)
    GROUP BY column_name"""


def loss_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a loss histogram with a bin width of 500 and cumulative row shares."""
    return profiling.loss_histogram(read_table(spark, data_dir, "train_claims"))


LOSS_HISTOGRAM_SQL = f"""
    SELECT floor(loss / 500) * 500 AS band_start, count(*) AS n_rows, sum(loss) AS total_loss,
           sum(n_rows) OVER (ORDER BY band_start) / sum(n_rows) OVER () AS cumulative_share
    FROM {FINITE_LOSS_CLAIMS} GROUP BY band_start"""


def segment_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of the loss per segment."""
    return profiling.segment_loss_quantiles(
        read_table(spark, data_dir, "train_claims"), SEGMENT_COLUMN
    )


SEGMENT_LOSS_QUANTILES_SQL = f"""
    SELECT {SEGMENT_COLUMN}, count(*) AS n_rows, avg(loss) AS avg_loss,
           list(loss ORDER BY loss)[(50 * n_rows + 99) // 100] AS p50,
           list(loss ORDER BY loss)[(90 * n_rows + 99) // 100] AS p90,
           list(loss ORDER BY loss)[(99 * n_rows + 99) // 100] AS p99, max(loss) AS max_loss
    FROM {FINITE_LOSS_CLAIMS} GROUP BY {SEGMENT_COLUMN}"""


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column across both input tables."""
    train, test = read_inputs(spark, data_dir)
    return profiling.approx_cardinality(
        train.unionByName(test, allowMissingColumns=True)
    )


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bin edges per continuous column for each bin count in the tree grids."""
    claims = read_table(spark, data_dir, "train_claims")
    return profiling.approx_bin_edges(claims, continuous_columns(claims), BIN_COUNTS)


def _audit_input_tables(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        audit(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in _INPUT_TABLES
    )
