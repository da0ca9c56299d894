"""I/O helpers for Parquet and CSV claim tables and for small model tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast.functions import sql
from claimcast.schema import is_categorical, get_column_role
from claimcast.sources.folders import children, published, scratch_path

ClaimSource = DataFrame | str

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled training claims and the test claims to score from ``data_dir``."""
    return read_table(spark, data_dir, "train_claims"), read_table(
        spark, data_dir, "test_claims"
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row. Omitting the schema costs an extra pass to infer types.

    To prevent misaligned columns, a mismatched header or a row with the wrong number of fields
    raises an error, regardless of which columns are selected. Quoted line breaks require
    ``multi_line``, which makes files non-splittable.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        columnPruning=False,
    )
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, multiLine=multi_line
    )


def read_claims(
    spark: SparkSession, source: ClaimSource, multi_line: bool = False
) -> DataFrame:
    """Read claims from a DataFrame, Parquet or CSV with a header, and cast to standard types.

    For CSV input, a non-integer id also raises an error.
    """
    if isinstance(source, DataFrame):
        return with_standard_types(source)
    if _contains_parquet(spark, source):
        return with_standard_types(spark.read.parquet(source))
    # Re-read categorical columns as strings, since numeric parsing would merge "01" and "1".
    inferred = with_standard_types(read_csv(spark, source, multi_line=multi_line))
    if "id" in inferred.columns:
        inferred = inferred.withColumn("id", inferred["id"].cast("bigint"))
    return read_csv(spark, source, inferred.schema, multi_line)


def read_claims_materialized(
    spark: SparkSession, source: ClaimSource, multi_line: bool = False
) -> DataFrame:
    """Like ``read_claims``, but stage CSV as Parquet in the scratch directory to parse it once."""
    claims = read_claims(spark, source, multi_line)
    if isinstance(source, DataFrame) or _contains_parquet(spark, source):
        return claims
    path = scratch_path(spark, "parsed-claims")
    claims.write.parquet(path)
    return spark.read.schema(claims.schema).parquet(path)


def with_standard_types(claims: DataFrame) -> DataFrame:
    """Normalize inferred types: ids to bigint, categoricals to string and numerics to double."""
    current = dict(claims.dtypes)
    target = {
        column: _standard_type(column, data_type)
        for column, data_type in current.items()
    }
    if target == current:
        return claims
    return claims.selectExpr(
        *(
            f"CAST({sql.name(c)} AS {data_type}) AS {sql.name(c)}"
            for c, data_type in target.items()
        )
    )


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write predictions to a CSV directory with header ``id,loss``, failing if the path exists.

    ``single_file`` uses a repartition rather than a coalesce to keep upstream stages parallel.
    """
    df = predictions.select("id", "loss")
    with published(df.sparkSession, path) as staging_path:
        (df.repartition(1) if single_file else df).write.csv(staging_path, header=True)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_predictions``."""
    return read_csv(spark, path, "id bigint, loss double")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(name.endswith(".parquet") for name in children(spark, path))


def _standard_type(column: str, data_type: str) -> str:
    if is_categorical(column):
        return "string"
    role = get_column_role(column)
    if role == "id" and data_type in _INTEGER_TYPES:
        return "bigint"
    is_numeric = data_type in (*_INTEGER_TYPES, "float") or data_type.startswith(
        "decimal"
    )
    return "double" if is_numeric and role in ("label", "continuous") else data_type
