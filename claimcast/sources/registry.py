"""Model registry that stores numbered versions and tracks the active one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimcast.sources.folders import children, create_marker, exists, published


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only directory of versioned model tables.

    Saving and promoting are separate steps, so a run interrupted between them leaves the previous
    model active. To roll back, promote an earlier version.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the saved version numbers, starting at 1."""
        return [int(name) for name in children(self.spark, f"{self.path}/versions")]

    def save(self, model_table: DataFrame) -> int:
        """Save a new version without promoting it, and return its version number."""
        version = max(self.versions(), default=0) + 1
        with published(self.spark, self._version_path(version)) as staging_path:
            model_table.write.parquet(staging_path)
        return version

    def promote(self, version: int) -> None:
        """Make a saved version the active one."""
        if not exists(self.spark, self._version_path(version)):
            raise LookupError(f"{self.path} has no version {version}")
        sequence_number = len(self._promotions()) + 1
        create_marker(
            self.spark, f"{self.path}/promotions/{sequence_number:06d}-{version}"
        )

    def publish(self, model_table: DataFrame) -> int:
        """Save and promote a new version, and return its version number."""
        version = self.save(model_table)
        self.promote(version)
        return version

    def current_version(self) -> int | None:
        """Return the active version, or ``None`` if no version has been promoted."""
        promotions = self._promotions()
        return int(promotions[-1].partition("-")[2]) if promotions else None

    def load(self, version: int | None = None) -> DataFrame:
        """Load the model table for ``version``, defaulting to the active version."""
        version = self.current_version() if version is None else version
        if version is None:
            raise LookupError(f"{self.path} has no model in service")
        return self.spark.read.parquet(self._version_path(version))

    def _promotions(self) -> list[str]:
        return children(self.spark, f"{self.path}/promotions")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:06d}"
