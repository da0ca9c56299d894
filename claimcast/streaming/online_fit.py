"""Single-pass online training of a linear model on a stream of labelled claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimcast.models.features import FeatureSpace
from claimcast.models.linear import (
    LEAST_SQUARES,
    MODEL_SCHEMA,
    ElasticNet,
    LinearModel,
    compute_training_moments,
)
from claimcast.operators.moments import MOMENT_FIELDS, Moments
from claimcast.sources.incremental import IncrementalTable
from claimcast.sources.tables import create_small_dataframe
from claimcast.streaming.runtime import StreamJob


def fit_online(
    claims: DataFrame,
    space: FeatureSpace,
    output_dir: str,
    penalty: ElasticNet = LEAST_SQUARES,
) -> StreamJob:
    """Maintain a ``model`` table equivalent to a batch fit on all valid claims seen so far.

    Each micro-batch's moments are added to the ``moments`` table, which holds the sufficient
    statistics for the fit. The model table also includes the row count and RMSE, and can be loaded
    with ``LinearModel.from_table``.
    """
    spark = claims.sparkSession
    moments_table = IncrementalTable(spark, f"{output_dir}/moments", MOMENT_FIELDS)
    model_schema = f"{MODEL_SCHEMA}, n_rows bigint, rmse double"
    model_table = IncrementalTable(spark, f"{output_dir}/model", model_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = moments_table.read().first()
        moments = (
            Moments.from_fields(*stored)
            if stored
            else Moments.empty(len(space.names) + 1)
        )
        if moments_table.last_version() < batch_id:
            moments += compute_training_moments(batch_df, space, lit(0)).total(0)
            moments_df = create_small_dataframe(
                spark, [moments.to_fields()], MOMENT_FIELDS
            )
            moments_table.replace(moments_df, batch_id)
        model = LinearModel.fit(space, moments, penalty)
        metrics = {"n_rows": lit(moments.n_rows), "rmse": lit(model.rmse(moments))}
        model_table.replace(model.to_table(spark).withColumns(metrics), batch_id)

    return StreamJob(
        claims, output_dir, write_batch, model_table.read, cache_batches=False
    )
