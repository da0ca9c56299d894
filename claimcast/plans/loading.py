"""Incrementally load raw CSV files into a typed table, each file exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from claimcast.operators.csv_lines import PARSE_ERRORS, parse_claims
from claimcast.schema import LABELLED_CLAIMS_SCHEMA
from claimcast.sources.folders import children, exists, materialize, published
from claimcast.sources.tables import create_small_dataframe

_LOAD_STATUSES = (*PARSE_ERRORS, "loaded")
_MANIFEST_SCHEMA = "file_name string, " + ", ".join(
    f"n_{name} bigint" for name in _LOAD_STATUSES
)
_CLAIM_SCHEMA = ", ".join(
    f"{c.name} {c.dataType.simpleString()}" for c in LABELLED_CLAIMS_SCHEMA
)
_LINE_SCHEMA = (
    f"file_name string, line_no bigint, line_text string, fault string, {_CLAIM_SCHEMA}"
)


@dataclass(frozen=True)
class ClaimStore:
    """A claims table, quarantine table and manifest, stored as a directory of numbered loads.

    Each load commits its lines and manifest entries atomically. A failed run commits neither,
    so the next run retries the same files. Successfully loaded files are never reloaded.
    """

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame) -> bool:
        """Load the files in ``lines`` that are not in the manifest. Return False if none is new."""
        headers = lines.where(col("line_no") == 1)
        new_headers = materialize(
            headers.join(self.manifest(), "file_name", "left_anti")
        )
        if new_headers.isEmpty():
            return False
        # Lines with no matching header are not parsed, so only the headers need the anti join.
        parsed = parse_claims(lines.where(col("line_no") > 1).unionByName(new_headers))
        is_malformed = col("fault").isNotNull()
        routed_lines = parsed.withColumns(
            {
                "line_text": when(is_malformed, col("line_text")),
                "table": when(is_malformed, "quarantine").otherwise("claims"),
            }
        )
        load_id = max(map(int, children(self.spark, self.path)), default=0) + 1
        with published(self.spark, f"{self.path}/{load_id:09d}") as staging_dir:
            routed_lines.write.partitionBy("table").parquet(f"{staging_dir}/lines")
            staged_lines = self.spark.read.schema(_LINE_SCHEMA).parquet(
                f"{staging_dir}/lines"
            )
            _count_outcomes(staged_lines, new_headers).write.parquet(
                f"{staging_dir}/manifest"
            )
        return True

    def manifest(self) -> DataFrame:
        """Return each loaded file's line counts by status: loaded, or each type of parse error."""
        return self._read("manifest", _MANIFEST_SCHEMA)

    def claims(self) -> DataFrame:
        """Return the valid lines as typed claims, with their source file and line number."""
        return self._read("lines/table=claims", _LINE_SCHEMA).drop("line_text", "fault")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their raw text and parse error (``fault``)."""
        malformed = self._read("lines/table=quarantine", _LINE_SCHEMA)
        return malformed.select("file_name", "line_no", "line_text", "fault")

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [
            f"{self.path}/{load_dir}/{table}"
            for load_dir in children(self.spark, self.path)
        ]
        paths = [path for path in paths if exists(self.spark, path)]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _count_outcomes(parsed: DataFrame, files: DataFrame) -> DataFrame:
    status = coalesce("fault", lit("loaded"))
    counts = parsed.groupBy("file_name").agg(
        *(count_if(status == name).alias(f"n_{name}") for name in _LOAD_STATUSES)
    )
    return files.select("file_name").join(counts, "file_name", "left").fillna(0)
