"""Update stored category dictionaries, predictions and models as new claims arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit, struct, when

from claimcast.functions.draws import assign_split
from claimcast.functions.records import to_json_record
from claimcast.models.features import FeatureSpace
from claimcast.models.linear import ElasticNet, LinearModel, compute_training_moments
from claimcast.operators.categories import (
    DICTIONARY_SCHEMA,
    category_counts,
    extend_dictionary,
)
from claimcast.operators.feeds import is_placeable, latest_messages, settled_claims
from claimcast.operators.reshape import union_by_name
from claimcast.sources.folders import materialize
from claimcast.sources.incremental import IncrementalTable, message_quarantine
from claimcast.sources.registry import ModelRegistry
from claimcast.sources.tables import create_small_dataframe


def upsert_vocabulary(
    claims: DataFrame, feature_space: FeatureSpace, table_dir: str
) -> DataFrame:
    """Upsert the claims' categories into the stored dictionary and return it.

    The dictionary is initialized from the production model's ``feature_space``. Existing codes
    never change.
    """
    spark = claims.sparkSession
    table = IncrementalTable(spark, table_dir, DICTIONARY_SCHEMA)
    existing = table.read()
    if table.last_version() < 0:
        entries = [
            (column, label, code, 0, False)
            for column, labels in feature_space.labels.items()
            for code, label in enumerate(labels)
        ]
        existing = create_small_dataframe(spark, entries, DICTIONARY_SCHEMA)
    table.replace(
        extend_dictionary(existing, category_counts(claims, list(feature_space.labels)))
    )
    return table.read()


@dataclass(frozen=True)
class PredictionStore:
    """The current prediction per claim, initialized by a batch run and updated from a feed.

    The latest message for each claim takes precedence, so merges are idempotent and
    order-independent. A merge writes only the claims that it changes.
    """

    spark: SparkSession
    path: str

    def store_batch(self, claims: DataFrame, model: LinearModel) -> None:
        """Initialize the table with the mean prediction per id. No-op if already initialized."""
        scored = model.score(claims, keep=["id"]).where(
            "id IS NOT NULL AND prediction IS NOT NULL"
        )
        batch_predictions = scored.groupBy("id").agg(
            avg("prediction").alias("loss"),
            lit(None).cast("bigint").alias("message_id"),
            lit(None).cast("timestamp").alias("sent_at"),
            lit(True).alias("in_batch"),
        )
        self._table().add(batch_predictions, version=0)

    def merge_feed(self, claim_feed: DataFrame, model: LinearModel) -> None:
        """Score the feed, upsert its predictions and quarantine invalid or unscorable messages."""
        if self._table().last_version() < 0:
            raise LookupError(f"{self.path} holds no batch predictions to merge into")
        reason = when(~is_placeable("sent_at"), "no_id_or_time").when(
            col("prediction").isNull(), "unscorable"
        )
        messages = materialize(
            model.with_prediction(claim_feed).select(
                "id",
                col("prediction").alias("loss"),
                "message_id",
                "sent_at",
                lit(False).alias("in_batch"),
                reason.alias("reason"),
                when(reason.isNotNull(), to_json_record(claim_feed.columns)).alias(
                    "record"
                ),
            )
        )
        self._table().add(latest_messages(messages.where("reason IS NULL"), "sent_at"))
        self._quarantine().add(
            messages.where("reason IS NOT NULL").dropDuplicates(["message_id"])
        )

    def predictions(self) -> DataFrame:
        """Return ``id``, ``loss``, ``message_id`` and ``origin`` (batch, updated or inserted)."""
        origin = (
            when(col("message_id").isNull(), "batch")
            .when(col("in_batch"), "updated")
            .otherwise("inserted")
        )
        return (
            self._table()
            .read()
            .select("id", "loss", "message_id", origin.alias("origin"))
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated quarantined messages with their rejection reason."""
        return self._quarantine().read()

    def _table(self) -> IncrementalTable:
        schema = "id bigint, sent_at timestamp, message_id bigint, loss double, in_batch boolean"
        return IncrementalTable(
            self.spark, f"{self.path}/predictions", schema, _get_latest_predictions
        )

    def _quarantine(self) -> IncrementalTable:
        return message_quarantine(self.spark, f"{self.path}/quarantine")


def _get_latest_predictions(rows: DataFrame) -> DataFrame:
    """Return the latest row per id. Batch rows have a null ``sent_at``, so they sort as oldest."""
    latest = F.max(struct("sent_at", "message_id", "loss")).alias("newest")
    merged = rows.groupBy("id").agg(latest, bool_or("in_batch").alias("in_batch"))
    return merged.select("id", "newest.*", "in_batch")


def retrain_linear(
    labelled: DataFrame,
    claim_feed: DataFrame,
    loss_feed: DataFrame,
    registry: ModelRegistry,
    penalty: ElasticNet = ElasticNet(),
) -> DataFrame:
    """Retrain the production model with newly settled claims; promote it if validation RMSE drops.

    The candidate is saved as a new version whether or not it is promoted. One pass over the
    claims computes the fit and both models' validation errors, which are returned as a single row.
    """
    spark = labelled.sparkSession
    current = LinearModel.from_table(registry.load())
    claims = union_by_name([labelled, settled_claims(claim_feed, loss_feed)]).where(
        "id IS NOT NULL"
    )
    moments = compute_training_moments(claims, current.space, assign_split())
    train = moments.total("train")
    validation = moments.total("validation")
    current_rmse = current.rmse(validation)
    candidate_rmse = None
    promoted = False
    if train.n_rows:
        candidate = LinearModel.fit(current.space, train, penalty)
        version = registry.save(candidate.to_table(spark))
        candidate_rmse = candidate.rmse(validation)
        promoted = candidate_rmse is not None and candidate_rmse < current_rmse
        if promoted:
            registry.promote(version)
    return create_small_dataframe(
        spark,
        [(train.n_rows, validation.n_rows, current_rmse, candidate_rmse, promoted)],
        "n_train bigint, n_validation bigint, saved_rmse double, new_rmse double, promoted boolean",
    )
