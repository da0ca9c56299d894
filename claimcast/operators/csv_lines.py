"""Validate and parse raw CSV files loaded as a DataFrame of lines.

The input has ``file_name``, ``line_no`` (1 is the header) and ``line_text``. Each file has its
own header, which Spark's CSV reader does not support. Each line is joined to its file's header
and parsed independently, so parsing scales to files of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    expr,
    forall,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from claimcast.functions import sql
from claimcast.functions.csv_fields import (
    TYPES_BY_WIDTH,
    is_number,
    split_fields,
    to_bigint,
    infer_type_index,
    unquote,
)
from claimcast.operators.reshape import with_pushdown_barrier
from claimcast.operators.skew import lookup_join
from claimcast.schema import CATEGORICAL, CONTINUOUS, LABELLED_CLAIMS_SCHEMA
from claimcast.sources.folders import materialize

LABELLED_PREFIX = "train/"
# Error codes for rejected lines, in the order they are checked.
PARSE_ERRORS = ("bad_count", "bad_id", "bad_number")

_NUMERIC_COLUMNS = (*CONTINUOUS, "loss")


def validate_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing and unexpected header columns, with a validation status."""
    line_counts = lines.groupBy("file_name").agg(
        count_if(col("line_no") > 1).alias("n_lines")
    )
    all_names = _expected_column_names()
    is_labelled = col("file_name").startswith(LABELLED_PREFIX)
    headers = _get_headers(lines).select(
        "file_name",
        transform(split("header", ","), unquote).alias("names"),
        when(is_labelled, all_names)
        .otherwise(array_remove(all_names, "loss"))
        .alias("wanted"),
    )
    actual, expected = col("names"), col("wanted")

    def is_unexpected(name: Column, index: Column) -> Column:
        return ~array_contains(expected, name) | (array_position(actual, name) <= index)

    header_diff = headers.join(line_counts, "file_name").withColumns(
        {
            "missing": array_except(expected, actual),
            "unexpected": F.filter(actual, is_unexpected),
        }
    )
    status = (
        when(size("missing") + size("unexpected") > 0, "mismatch")
        .when(actual == expected, "ok")
        .otherwise("reordered")
    )
    return header_diff.select(
        "file_name",
        size(actual).alias("n_columns"),
        "missing",
        "unexpected",
        status.alias("status"),
        "n_lines",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each file and column position.

    Repeated headers and lines with the wrong number of fields are ignored.
    """
    headers = _get_headers(lines).withColumn("names", split_fields(col("header")))
    layouts = headers.select("file_name", "header", size("names").alias("n_fields"))
    type_stats = (
        with_pushdown_barrier(
            _get_data_lines(lines, layouts), "fields", split_fields(col("line_text"))
        )
        .where(
            (size("fields") == col("n_fields")) & (col("line_text") != col("header"))
        )
        .select("file_name", posexplode_outer("fields").alias("slot", "field"))
        .where(col("field") != "")
        .groupBy("file_name", "slot")
        .agg(
            count("*").alias("n_values"),
            F.max(infer_type_index(col("field"))).alias("width"),
        )
    )
    header_columns = headers.select(
        "file_name", posexplode_outer("names").alias("slot", "name")
    )
    type_name = get(lit(list(TYPES_BY_WIDTH)), "width")
    return header_columns.join(type_stats, ["file_name", "slot"], "left").select(
        "file_name",
        (col("slot") + 1).alias("position"),
        nullif("name", lit("")).alias("column_name"),
        zeroifnull("n_values").alias("n_values"),
        coalesce(type_name, lit("string")).alias("inferred_type"),
    )


def parse_claims(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed columns, keeping the raw line and adding ``fault``.

    Columns are matched by header name; missing and empty values are null. ``fault`` is the first
    of ``PARSE_ERRORS`` that applies, or null for a valid line.
    """
    field_sql = {
        name: f"get(cells, {index})"
        for index, name in enumerate(LABELLED_CLAIMS_SCHEMA.names)
    }
    claim_id = to_bigint(expr(field_sql["id"]))
    numeric_fields = expr(sql.array(field_sql[column] for column in _NUMERIC_COLUMNS))
    parse_error = (
        when(size("fields") != col("n_fields"), "bad_count")
        .when(claim_id.isNull(), "bad_id")
        .when(~forall(numeric_fields, is_number), "bad_number")
    )
    parsed = _with_parsed_fields(lines).withColumns(
        {"fault": parse_error, "id": claim_id}
    )
    return parsed.selectExpr(
        *lines.columns,
        "fault",
        "id",
        *(f"{field_sql[column]} AS {column}" for column in CATEGORICAL),
        *(
            f"try_cast({field_sql[column]} AS double) AS {column}"
            for column in _NUMERIC_COLUMNS
        ),
    )


def _get_headers(lines: DataFrame) -> DataFrame:
    return lines.where(col("line_no") == 1).selectExpr(
        "file_name", "line_text AS header"
    )


def _expected_column_names() -> Column:
    return expr(sql.array(map(sql.text, LABELLED_CLAIMS_SCHEMA.names)))


def _get_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-empty data lines, each joined to its file's column layout."""
    data_lines = lines.where((col("line_no") > 1) & (col("line_text") != ""))
    return lookup_join(data_lines, materialize(layouts), "file_name")


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Split data lines into ``fields`` (file order) and ``cells`` (schema order, null if empty)."""
    field_indices = transform(
        _expected_column_names(), lambda name: array_position("names", name) - 1
    )
    layouts = (
        _get_headers(lines)
        .withColumn("names", split_fields(col("header")))
        .select(
            "file_name",
            size("names").alias("n_fields"),
            field_indices.cast("array<int>").alias("slots"),
            (col("names") == F.slice(_expected_column_names(), 1, size("names"))).alias(
                "in_order"
            ),
        )
    )
    is_normalised = col("in_order") & ~array_contains("fields", "")
    normalised_fields = transform(
        "slots", lambda index: nullif(get("fields", index), lit(""))
    )
    return (
        _get_data_lines(lines, layouts)
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn(
            "cells", when(is_normalised, col("fields")).otherwise(normalised_fields)
        )
    )
