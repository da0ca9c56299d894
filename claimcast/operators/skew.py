"""Join and partitioning helpers that handle data skew from hot keys or heavily duplicated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Only the hottest keys are salted. Any other key has under 1/100,000 of the rows and joins as is.
_MAX_SALTED_KEYS = 100_000
_MERGE_BUCKETS = 512


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table is within the broadcast row and size limits.

    The scan stops once ``MAX_BROADCAST_ROWS`` is exceeded; byte size is measured only otherwise.
    """
    if not table.select().offset(MAX_BROADCAST_ROWS).isEmpty():
        return False
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins without hot keys."""
    return broadcast(table) if fits_broadcast(table) else table


def merge_bucket_key() -> Column:
    """Return a key for pre-merging large partial aggregates, so no single task receives all."""
    return spark_partition_id() % _MERGE_BUCKETS


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer partitions than cores. Use before multi-pass processing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join to a lookup table of any size with one row per key.

    The lookup table is broadcast if it is small enough. Otherwise each hot key is salted across
    as many tasks as its rows need, and its lookup row is replicated for every salt value.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key)
    hot_keys = broadcast(
        df.groupBy(key)
        .agg(ceil(count("*") / ROWS_PER_TASK).cast("int").alias("_tasks"))
        .where(col("_tasks") > 1)
        .orderBy(desc("_tasks"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_tasks", lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(spark_partition_id(), n_salts)
    )
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_tasks")
        .join(salted_lookup.drop("_tasks"), [key, "_salt"])
        .drop("_salt")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def total_row_count(counts_df: DataFrame) -> int:
    """Return the original row count from the output of ``count_duplicates``."""
    return counts_df.agg(zeroifnull(F.sum("copies"))).first()[0]


def expand_duplicates(counts_df: DataFrame, partitions: int) -> DataFrame:
    """Reverse ``count_duplicates`` into balanced partitions, indexing duplicates in ``copy_no``.

    Each row's partition and position depend only on the data, so position-based random sampling
    is deterministic regardless of how the input was ordered or partitioned.
    """
    columns = [column for column in counts_df.columns if column != "copies"]
    max_copy_no = col("copies") - 1
    salt = explode(sequence(lit(0), least(max_copy_no, lit(partitions - 1))))
    salted_df = counts_df.withColumn("_hash", xxhash64(*columns)).withColumn(
        "_share", salt
    )
    partition_id = pmod(
        col("_hash") % partitions + col("_share"), lit(partitions)
    ).cast("int")
    copy_no = explode(sequence("_share", max_copy_no, lit(partitions))).alias("copy_no")
    return (
        salted_df.repartitionById(partitions, partition_id)
        .sortWithinPartitions("_hash", *columns)
        .select(*columns, copy_no)
    )
