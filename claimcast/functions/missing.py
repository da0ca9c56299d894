"""Checks for missing and non-finite values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from claimcast.functions import sql


def get_float_columns(df: DataFrame) -> set[str]:
    """Return the names of the floating-point columns, which can contain NaN and infinity."""
    return {
        column for column, data_type in df.dtypes if data_type in ("float", "double")
    }


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return expr(sql.is_finite(column))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(sql.finite_or_null(column))


def has_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether any given column is null or NaN. Empty strings and infinity are not missing."""
    float_columns = get_float_columns(df)
    conditions = [f"{sql.name(column)} IS NULL" for column in columns]
    conditions += [
        f"isnan({sql.name(column)})" for column in columns if column in float_columns
    ]
    return expr(sql.any_of(conditions))


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    float_columns = get_float_columns(df)
    conditions = [
        (
            sql.is_finite(column)
            if column in float_columns
            else f"{sql.name(column)} IS NOT NULL"
        )
        for column in columns
    ]
    return expr(f"coalesce({sql.all_of(conditions)}, false)")
