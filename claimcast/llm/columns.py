"""Helpers for computing columns from document text and adding them without name collisions."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 2**19


def clean_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling about ``target_size`` each. Items are never split."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = int(
            np.searchsorted(
                cumulative_sizes, cumulative_sizes[start] + target_size, side="right"
            )
        )
        yield slice(start, end)
        start = end


def apply_text_udf(
    func: Callable[..., Mapping], schema_ddl: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols``, returning a struct matching ``schema_ddl``.

    ``func`` receives Arrow arrays in slices of about ``SLICE_BYTES`` and returns a mapping from
    field name to array.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        # Add a fixed per-row overhead, since even an empty text needs memory for its results.
        for row_slice in slice_by_size(
            pc.binary_length(columns[0]).to_numpy() + 256, SLICE_BYTES
        ):
            results = func(*(column[row_slice] for column in columns))
            arrays = [
                _to_arrow_array(results[field.name], field.type)
                for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply_in_slices, return_type)(clean_text(), *extra_cols)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object via cloudpickle so executors need not install its classes."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def document_key() -> Column:
    """Return a key that distinguishes documents with null or duplicate ids.

    The key sorts by id, with nulls last.
    """
    return F.struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
