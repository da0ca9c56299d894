"""Shared streaming utilities: file sources, query startup and deduplication."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimcast.sources.folders import is_file

# Messages can arrive arbitrarily late, so state cannot expire. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Maximum input per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet landing directory or a single Parquet file as a stream."""
    if is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer and a reader for the stored result.

    ``write_batch`` commits by batch ID, so replaying a batch after a restart is idempotent.
    ``folder`` must be on shared storage and stay the same across runs of the job.
    """

    rows: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    # Disable only for stateless streams whose micro-batches are read once.
    cache_batches: bool = True

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Trigger a batch every ``interval``, or if ``None``, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(
                self._write_cached if self.cache_batches else self.write_batch
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        spark = self.rows.sparkSession
        # The state partition count is fixed on the first run, and AQE cannot change it.
        partitions = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with _with_default_settings(spark, _STATE_SETTINGS | partitions):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all input that arrived since the last run and return the stored result."""
        query = self.start(interval=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _write_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed when the batch is fully evaluated, even if its write is skipped.
        batch_df.persist().count()
        try:
            self.write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch on non-null keys, keeping the greatest row by ``order_by``.

    Stateful operators have no map-side combine. Deduplicating before the shuffle prevents a hot
    key from overloading the task that holds its state.
    """
    sort_keys = [(column, "descending") for column in order_by]

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(sort_keys) if sort_keys else batch
            yield ordered.filter(
                ~ordered.select(keys).to_pandas().duplicated().to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id`` without a watermark, to drop arbitrarily late redeliveries."""
    return deduplicate_within_batches(messages, ["message_id"]).dropDuplicates(
        ["message_id"]
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. Queries copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
