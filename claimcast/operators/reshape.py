"""DataFrame reshaping helpers shared by the other operators."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, posexplode_outer

from claimcast.functions import sql
from claimcast.sources.tables import create_small_dataframe

_COLUMNS_PER_SCAN = 60


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the columns in the given order, quoting names so special characters are safe."""
    return df.selectExpr(*map(sql.name, columns))


def rename(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column. Unlike ``withColumnRenamed``, raise ``ValueError`` if it is missing."""
    if old_name not in df.columns:
        raise ValueError(f"There is no column {old_name!r} to rename to {new_name!r}")
    return df.withColumnRenamed(old_name, new_name)


def batch_columns(columns: Sequence[str]) -> list[Sequence[str]]:
    """Split independently aggregated columns into batches that are scanned separately.

    Spark disables vectorized reads and whole-stage codegen for scans of over 100 columns. With
    batching, each column of a Parquet table is still read only once, and three times as fast.
    """
    batch_size = math.ceil(len(columns) / math.ceil(len(columns) / _COLUMNS_PER_SCAN))
    return [
        columns[start : start + batch_size]
        for start in range(0, len(columns), batch_size)
    ]


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``slot`` (index in ``columns``) and ``value``.

    Exploding one array is twice as fast as ``unpivot`` on a hundred columns, and grouping by
    index is cheaper than by name. Use ``with_column_names`` to restore the names afterwards.
    """
    packed = df.selectExpr(*keep, f"{sql.array(map(sql.name, columns))} AS cells")
    return packed.select(*keep, posexplode_outer("cells").alias("slot", "value"))


def melt_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns with ``melt``, dropping null, NaN and infinite values."""
    return melt(df, columns, keep).where(sql.is_finite("value"))


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with ``column_name``. ``columns`` must match those passed to ``melt``."""
    name_sql = f"{sql.array(map(sql.text, columns))}[slot] AS column_name"
    return df.selectExpr(name_sql, "* EXCEPT (slot)")


def fill_missing_column_summaries(
    summary: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row with zero ``counts`` for each column missing from the summary's ``column_name``."""
    names_df = create_small_dataframe(
        summary.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(summary, "column_name", "left").fillna(0, list(counts))


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, even if it is filtered on later.

    Catalyst inlines a column's expression into pushed-down filters. Those filters cannot be pushed
    below a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, array(value)).withColumn(name, explode_outer(name))
