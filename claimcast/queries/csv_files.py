"""Queries that validate, load and score raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators.csv_lines import validate_headers, infer_types
from claimcast.plans.loading import ClaimStore
from claimcast.plans.scoring import score_lines
from claimcast.queries.scoring import load_production_linear_model
from claimcast.queries.shared_sql import (
    CLAIM_COLUMNS,
    NUMERIC_COLUMNS,
    linear_predictions_sql,
    comma_join,
    names,
)
from claimcast.schema import CATEGORICAL, CONTINUOUS
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_table

_UNQUOTED_FIELD_SQL = r"""regexp_replace(field, '^"(.*)"$', '\1', 's')"""
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_NUMBER_PATTERN = r"'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SPLIT_LINES_CTE = f"""
    cut AS (
        SELECT *, [nullif(replace({_UNQUOTED_FIELD_SQL}, '""', '"'), '')
                   FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)]
                  AS fields
        FROM csv_lines),
    headers AS (SELECT file_name, line_text AS header, fields AS names FROM cut WHERE line_no = 1),
    body AS (FROM cut JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> '')"""


def _field_sql(column: str) -> str:
    return f"fields[list_position(names, '{column}')]"


_PARSED_LINES_CTE = f"""{_SPLIT_LINES_CTE},
    parsed AS (
        SELECT file_name, line_no,
               CASE WHEN len(fields) <> len(names) THEN 'bad_count'
                    WHEN TRY_CAST({_field_sql("id")} AS BIGINT) IS NULL
                      OR NOT regexp_full_match({_field_sql("id")}, {_INTEGER_PATTERN}) THEN 'bad_id'
                    WHEN false IN [regexp_full_match(field, {_NUMBER_PATTERN})
                                   FOR field IN [{comma_join(map(_field_sql, NUMERIC_COLUMNS))}]] THEN 'bad_number'
                    ELSE 'loaded' END AS outcome,
               {comma_join(f"{_field_sql(c)} AS {c}" for c in CATEGORICAL)},
               {comma_join(f"TRY_CAST({_field_sql(c)} AS DOUBLE) AS {c}" for c in CONTINUOUS)}
        FROM body)"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the expected columns."""
    return validate_headers(read_table(spark, data_dir, "csv_lines"))


CSV_HEADER_CHECK_SQL = f"""
    WITH headers AS (
        SELECT file_name, [{_UNQUOTED_FIELD_SQL} FOR field IN string_split(line_text, ',')] AS names,
               {names(("id", *CLAIM_COLUMNS))} || if(file_name LIKE 'train/%', ['loss'], [])
                   AS wanted
        FROM csv_lines WHERE line_no = 1)
    SELECT file_name, len(names)::INT AS n_columns,
           [n FOR n IN wanted IF NOT list_contains(names, n)] AS missing,
           [n FOR n, i IN names IF NOT list_contains(wanted, n) OR list_position(names, n) < i]
               AS unexpected,
           CASE WHEN len(missing) + len(unexpected) > 0 THEN 'mismatch'
                WHEN names = wanted THEN 'ok' ELSE 'reordered' END AS status, n_lines
    FROM headers
    JOIN (SELECT file_name, count(*) FILTER (line_no > 1) AS n_lines FROM csv_lines GROUP BY ALL)
        USING (file_name)"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all its lines, to detect type mismatches before training."""
    return infer_types(read_table(spark, data_dir, "csv_lines"))


CSV_SCHEMA_INFERENCE_SQL = f"""
    WITH {_SPLIT_LINES_CTE},
    evidence AS (
        SELECT file_name, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
        FROM body WHERE len(fields) = len(names) AND line_text <> header)
    SELECT file_name, position::INT AS position, column_name, count(field) AS n_values,
           CASE WHEN n_values = 0 OR NOT bool_and(regexp_full_match(field, {_NUMBER_PATTERN})) THEN 'string'
                WHEN NOT bool_and(regexp_full_match(field, {_INTEGER_PATTERN})) THEN 'double'
                WHEN count(TRY_CAST(field AS INT)) = n_values THEN 'int'
                WHEN count(TRY_CAST(field AS BIGINT)) = n_values THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
          FROM headers)
    LEFT JOIN evidence USING (file_name, position) GROUP BY file_name, position, column_name"""


def csv_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file exactly once and return the manifest."""
    store = ClaimStore(spark, scratch_path(spark, "claim-store"))
    store.load(read_table(spark, data_dir, "csv_lines"))
    return store.manifest()


LOAD_MANIFEST_SQL = f"""
    WITH {_PARSED_LINES_CTE}
    SELECT file_name, count(*) FILTER (outcome = 'bad_count') AS n_bad_count,
           count(*) FILTER (outcome = 'bad_id') AS n_bad_id,
           count(*) FILTER (outcome = 'bad_number') AS n_bad_number,
           count(*) FILTER (outcome = 'loaded') AS n_loaded
    FROM headers LEFT JOIN parsed USING (file_name) GROUP BY file_name"""


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV files with the production linear model and return each line's status."""
    model = load_production_linear_model(spark, data_dir)
    lines = read_table(spark, data_dir, "csv_lines")
    return score_lines(lines, model, scratch_path(spark, "scored-files"))


SCORED_LINES_SQL = f"""
    WITH {_PARSED_LINES_CTE}
    SELECT file_name, line_no,
           CASE WHEN outcome <> 'loaded' THEN 'bad_line'
                WHEN scored.prediction IS NULL THEN 'unscorable' ELSE 'scored' END AS status,
           CASE WHEN outcome = 'loaded' THEN scored.prediction END AS prediction
    FROM {linear_predictions_sql("parsed")} AS scored"""
