"""Shared preprocessing for model jobs: load, validate, sample, clean, split and encode claims."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from claimcast.functions.draws import SEED, TRAIN_FRACTION
from claimcast.functions.missing import is_complete
from claimcast.functions.records import to_json_record
from claimcast.models.features import MAX_DICTIONARY_ENTRIES, FeatureSpace
from claimcast.operators.audits import validate_feature_schemas
from claimcast.operators.reshape import select_columns, union_by_name
from claimcast.operators.sampling import (
    sample,
    split_claims,
    split_assignment_expr,
    get_training_claims,
)
from claimcast.schema import EXCLUDED_COLUMNS, feature_columns
from claimcast.sources.folders import published
from claimcast.sources.tables import (
    ClaimSource,
    read_claims_materialized,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

USED_SPLITS = ("train", "validation", "test")
# Incomplete labelled claims are "dropped"; unlabelled claims missing a feature are "set_aside".
REMOVED_SPLITS = ("dropped", "set_aside")


@dataclass(frozen=True)
class PreparationConfig:
    """Sampling fractions, train/validation split settings and columns to exclude.

    ``multi_line`` allows line breaks inside quoted CSV fields. ``max_dictionary_entries`` caps the
    total number of categories across all features, since the dictionaries ship with the model.
    """

    train_fraction: float = 1.0
    test_fraction: float = 1.0
    train_share: float = TRAIN_FRACTION
    seed: int = SEED
    excluded: tuple[str, ...] = EXCLUDED_COLUMNS
    multi_line: bool = False
    max_dictionary_entries: int = MAX_DICTIONARY_ENTRIES


@dataclass(frozen=True)
class PreparedClaims:
    """Sampled labelled and unlabelled claims, with their shared dictionaries and feature order."""

    labelled: DataFrame
    unlabelled: DataFrame
    space: FeatureSpace
    settings: PreparationConfig
    unsampled: tuple[DataFrame, DataFrame]

    def train(self) -> DataFrame:
        """Return the complete labelled claims in the train split."""
        return get_training_claims(
            self.labelled, self.settings.train_share, self.settings.seed
        )

    def split(self) -> DataFrame:
        """Return all complete labelled claims, with ``split`` set to train or validation."""
        return split_claims(
            self.labelled, self.settings.train_share, self.settings.seed
        )

    def all_rows(self) -> DataFrame:
        """Return every row of both inputs with its ``split``, including the removed splits.

        Quarantined (``set_aside``) claims have their full row serialized as JSON in ``record``.
        """
        split = split_assignment_expr(
            self.labelled, self.settings.train_share, self.settings.seed
        )
        labelled = self.labelled.withColumns(
            {"split": split, "record": expr("string(NULL)")}
        )
        return union_by_name(
            [select_columns(labelled, self._columns()), self.rows_to_score()]
        )

    def rows_to_score(self) -> DataFrame:
        """Return the subset of ``all_rows`` that comes from the unlabelled input."""
        is_scorable = is_complete(self.unlabelled, self.space.names)
        with_split = self.unlabelled.withColumns(
            {
                "split": when(is_scorable, "test").otherwise("set_aside"),
                "record": when(~is_scorable, to_json_record(self.unlabelled.columns)),
                "loss": expr("double(NULL)"),
            }
        )
        return select_columns(with_split, self._columns())

    def _columns(self) -> list[str]:
        return ["split", "id", "loss", "record", *self.space.names]


def prepare_claims(
    spark: SparkSession,
    labelled: ClaimSource,
    unlabelled: ClaimSource,
    config: PreparationConfig = PreparationConfig(),
    max_categories: int | None = None,
) -> PreparedClaims:
    """Load, validate and sample both inputs, and fit their category dictionaries.

    The dictionaries are fitted on both unsampled inputs, so scoring sees no unknown categories.
    """
    train = read_claims_materialized(spark, labelled, config.multi_line)
    test = read_claims_materialized(spark, unlabelled, config.multi_line)
    validate_feature_schemas(train, test, config.excluded)
    feature_names = feature_columns(train, config.excluded)
    return PreparedClaims(
        sample(train, config.train_fraction, config.seed),
        sample(test, config.test_fraction, config.seed),
        FeatureSpace.fit(
            [train, test], feature_names, max_categories, config.max_dictionary_entries
        ),
        config,
        (train, test),
    )


def write_prepared(prepared: PreparedClaims, output_dir: str) -> DataFrame:
    """Write the prepared claims and return ``split``, ``id``, ``label`` and ``features``.

    The ``claims`` table is partitioned by split and includes the removed rows for auditing. The
    ``features`` table holds each feature's vector index (``slot``), name and labels in code order.
    """
    spark = prepared.labelled.sparkSession
    feature_space = prepared.space
    assembled = feature_space.assemble(
        prepared.all_rows(), keep=["split", "id", "loss", "record"]
    )
    metadata = [
        (i, name, feature_space.labels.get(name))
        for i, name in enumerate(feature_space.names)
    ]
    with published(spark, output_dir) as staging_dir:
        assembled.write.partitionBy("split").parquet(f"{staging_dir}/claims")
        features = create_small_dataframe(
            spark, metadata, "slot int, name string, labels array<string>"
        )
        features.coalesce(1).write.parquet(f"{staging_dir}/features")
    stored = spark.read.schema(assembled.schema).parquet(f"{output_dir}/claims")
    log_removed_rows(
        dict(stored.groupBy("split").count().collect()), f"{output_dir}/claims"
    )
    usable_claims = stored.where(col("split").isin(*USED_SPLITS))
    return usable_claims.selectExpr("split", "id", "loss AS label", "features")


def log_removed_rows(split_counts: dict[str, int], path: str) -> None:
    """Log warnings for dropped and quarantined rows, given the row count of each split."""
    if split_counts.get("dropped"):
        log.warning("Dropped %d incomplete labelled claims", split_counts["dropped"])
    if split_counts.get("set_aside"):
        log.warning(
            "Set %d unscorable claims aside in %s", split_counts["set_aside"], path
        )
