"""Score claims with the production models and publish the predictions.

Each job writes ``predictions`` (CSV with header ``id,loss``) and ``quarantine`` (Parquet) to a new
directory. Together they account for every input row, and both are published atomically.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from claimcast.functions import sql
from claimcast.functions.missing import is_complete
from claimcast.functions.records import to_json_record
from claimcast.models.linear import LinearModel
from claimcast.models.trees import TreeModels
from claimcast.operators.csv_lines import parse_claims
from claimcast.sources.folders import materialize, published, raise_if_exists
from claimcast.sources.tables import read_predictions, write_predictions

log = logging.getLogger(__name__)


class UnscorableClaimsError(ValueError):
    """Raised when some claims cannot be scored and ``fail_on_unscorable`` is set."""


def load_model(table: DataFrame) -> LinearModel | TreeModels:
    """Load a linear model from a table of terms, or tree models from a table of nodes."""
    return (LinearModel if "term" in table.columns else TreeModels).from_table(table)


def score_claims(
    claims: DataFrame,
    model: LinearModel | TreeModels,
    output_dir: str,
    *,
    single_file: bool = False,
    fail_on_unscorable: bool = False,
) -> DataFrame:
    """Publish the model's predictions and return them as read back from ``output_dir``."""
    spark = claims.sparkSession
    raise_if_exists(spark, output_dir)
    scored = materialize(model.score_or_record(claims, keep=["id"]))
    unscorable = scored.where("prediction IS NULL").select("id", "record")
    if fail_on_unscorable and (n_unscorable := unscorable.count()):
        raise UnscorableClaimsError(f"{n_unscorable} claims cannot be scored")
    predictions = scored.where("prediction IS NOT NULL").selectExpr(
        "id", "prediction AS loss"
    )
    _publish_predictions(predictions, unscorable, output_dir, single_file)
    return read_predictions(spark, f"{output_dir}/predictions")


def score_lines(
    lines: DataFrame, model: LinearModel, output_dir: str, *, single_file: bool = False
) -> DataFrame:
    """Score raw CSV lines and return each line's status: bad_line, unscorable or scored."""
    raise_if_exists(lines.sparkSession, output_dir)
    is_valid = col("fault").isNull()
    status = (
        when(~is_valid, "bad_line")
        .when(col("prediction").isNull(), "unscorable")
        .otherwise("scored")
    )
    scored = materialize(
        model.score(
            parse_claims(lines), keep=[*lines.columns, "fault", "id"]
        ).withColumns(
            {
                "status": status,
                "prediction": when(is_valid, col("prediction")),
                "line_text": when(status != "scored", col("line_text")),
            }
        )
    )
    predictions = scored.where("status = 'scored'").selectExpr(
        "id", "prediction AS loss"
    )
    rejected = scored.where("status != 'scored'").select(
        *lines.columns, "status", "fault"
    )
    _publish_predictions(predictions, rejected, output_dir, single_file)
    return scored.select("file_name", "line_no", "status", "prediction")


def score_blend(
    claims: DataFrame,
    linear_model: LinearModel,
    tree_models: TreeModels,
    output_dir: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Publish the mean of all models' predictions; return it with ``lowest`` and ``highest``."""
    raise_if_exists(claims.sparkSession, output_dir)
    with_linear = linear_model.with_prediction(claims)
    is_scorable = col("prediction").isNotNull() & tree_models.can_score(claims)
    with_record = with_linear.withColumn(
        "record", when(~is_scorable, to_json_record(claims.columns))
    )
    scored = materialize(
        tree_models.score_each(with_record, keep=["id", "record", "prediction"])
    )
    prediction_cols = [
        "prediction",
        *(sql.name(f"{name}_loss") for name in tree_models.names),
    ]
    averaged = scored.selectExpr(
        "id",
        "record",
        f"{sql.sum_of(prediction_cols)} / {len(prediction_cols)} AS loss",
        f"array_min({sql.array(prediction_cols)}) AS lowest",
        f"array_max({sql.array(prediction_cols)}) AS highest",
    )
    predictions = averaged.where("loss IS NOT NULL").drop("record")
    unscorable = averaged.where("loss IS NULL").select("id", "record")
    _publish_predictions(predictions, unscorable, output_dir, single_file)
    return predictions


def quarantine_incomplete_claims(
    claims: DataFrame, features: Sequence[str], quarantine_dir: str
) -> DataFrame:
    """Write claims with missing features to a new directory and return the complete claims."""
    has_all_features = is_complete(claims, features)
    incomplete = claims.where(~has_all_features).select(
        "id", to_json_record(claims.columns).alias("record")
    )
    with published(claims.sparkSession, quarantine_dir) as staging_dir:
        _write_quarantine(incomplete, staging_dir, quarantine_dir)
    return claims.where(has_all_features)


def _publish_predictions(
    predictions: DataFrame, quarantine: DataFrame, output_dir: str, single_file: bool
) -> None:
    with published(predictions.sparkSession, output_dir) as staging_dir:
        write_predictions(predictions, f"{staging_dir}/predictions", single_file)
        _write_quarantine(
            quarantine, f"{staging_dir}/quarantine", f"{output_dir}/quarantine"
        )


def _write_quarantine(df: DataFrame, staging_path: str, final_path: str) -> None:
    observation = Observation()
    df.observe(observation, count("*").alias("n_rows")).write.parquet(staging_path)
    if observation.get["n_rows"]:
        log.warning(
            "Setting %d unscorable rows aside in %s",
            observation.get["n_rows"],
            final_path,
        )
