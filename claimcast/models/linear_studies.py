"""Linear model experiments. Each fits a series of models in a single pass over the claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimcast.functions.draws import in_sample
from claimcast.models.features import FeatureSpace
from claimcast.models.linear import ElasticNet, LinearModel, compute_training_moments
from claimcast.sources.tables import create_small_dataframe


def learning_curve(
    split_df: DataFrame,
    space: FeatureSpace,
    percents: Sequence[int] = (25, 50, 75, 100),
    penalty: ElasticNet = ElasticNet(),
) -> DataFrame:
    """Return the train and validation RMSE of models fitted on nested training samples."""
    percents = sorted(percents)
    sample_bucket = when(col("split") == "validation", "validation")
    for percent in percents:
        sample_bucket = sample_bucket.when(in_sample(percent / 100), str(percent))
    moments = compute_training_moments(split_df, space, sample_bucket)
    validation = moments.total("validation")
    rows = []
    for percent in percents:
        sample = moments.total(
            *(str(bucket) for bucket in percents if bucket <= percent)
        )
        model = LinearModel.fit(space, sample, penalty)
        rows.append(
            (percent, sample.n_rows, model.rmse(sample), model.rmse(validation))
        )
    schema = "percent int, n_train bigint, train_rmse double, validation_rmse double"
    return create_small_dataframe(split_df.sparkSession, rows, schema)


def lasso_path(
    train_df: DataFrame,
    space: FeatureSpace,
    strengths: Sequence[int] = (1000, 300, 100, 30, 10, 1),
) -> DataFrame:
    """Return each term's weight at each L1 strength. Unselected features get exactly zero."""
    moments = compute_training_moments(train_df, space, lit("train")).total("train")
    rows = []
    for strength in strengths:
        penalty = ElasticNet(strength, elastic_net_param=1.0)
        rows += [
            (strength, *term)
            for term in LinearModel.fit(space, moments, penalty).terms()
        ]
    return create_small_dataframe(
        train_df.sparkSession, rows, "strength int, term string, weight double"
    )


def refit_on_top_features(
    split_df: DataFrame,
    space: FeatureSpace,
    top_k_values: Sequence[int],
    penalty: ElasticNet = ElasticNet(),
) -> DataFrame:
    """Return the train and validation RMSE using the first k features of ``space``, for each k."""
    moments = compute_training_moments(split_df, space, col("split"))
    rows = []
    for top_k in top_k_values:
        top_k_space = space.select(space.names[:top_k])
        column_indices = [*range(len(top_k_space.names)), -1]
        train, validation = (
            moments.total(s).select(column_indices) for s in ("train", "validation")
        )
        model = LinearModel.fit(top_k_space, train, penalty)
        rows.append(
            (top_k, top_k_space.names, model.rmse(train), model.rmse(validation))
        )
    schema = (
        "top_k int, features array<string>, train_rmse double, validation_rmse double"
    )
    return create_small_dataframe(split_df.sparkSession, rows, schema)
