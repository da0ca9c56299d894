"""Read text files into a DataFrame with per-file line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from claimcast.functions import sql
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize, qualified_path


def read_lines(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*.csv",
    skip: DataFrame | None = None,
    max_new_files: int = 10_000,
) -> DataFrame:
    """Read files as ``file_name`` (relative to ``input_dir``), 1-based ``line_no``, ``line_text``.

    Large files are split into blocks and read in parallel. Lines are numbered within each block,
    then offset by the line count of the file's preceding blocks.

    If ``skip`` is given, only the first ``max_new_files`` files whose ``file_name`` is not in it
    are read. To process a backlog, call repeatedly until no new files remain.
    """
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    prefix = qualified_path(spark, input_dir).rstrip("/") + "/"
    file_name = substr(path, lit(len(prefix) + 1)).alias("file_name")
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    lines = spark.read.load(input_dir, "text", **options).withColumn(
        "file_name", file_name
    )
    if skip is not None:
        files = spark.read.load(input_dir, "binaryFile", **options).where("length > 0")
        new_files = (
            files.select(file_name).join(skip, "file_name", "anti").orderBy("file_name")
        )
        quoted_names = [sql.text(name) for (name,) in new_files.take(max_new_files)]
        lines = lines.where(f"file_name IN ({', '.join(quoted_names) or 'NULL'})")
    blocks = materialize(
        lines.select(
            "file_name",
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        blocks.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last"))
        .select("file_name", "block", (cumulative_lines - col("last")).alias("shift"))
    )
    return blocks.join(
        broadcast_if_small(materialize(offsets)), ["file_name", "block"]
    ).select("file_name", (col("serial") + col("shift")).alias("line_no"), "line_text")
