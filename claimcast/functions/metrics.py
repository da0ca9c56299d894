"""Regression metrics as aggregate expressions, so any number can be computed in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

REPORTED_METRICS = ("mse", "rmse", "mae", "r2", "explained_variance")


def metric_aggregates(
    *names: str, label: str = "loss", prediction: str = "prediction"
) -> list[Column]:
    """Return an aggregate expression for each requested metric, aliased to the metric name.

    ``r2`` is null when all labels are equal. ``explained_variance`` is the mean squared distance
    of the predictions from the mean label: it is in squared units of the label, not a ratio.
    """
    actual = col(label)
    predicted = col(prediction)
    error = predicted - actual
    mse = avg(error * error)
    bias = avg(predicted) - avg(actual)
    aggregates = {
        "n_rows": count("*"),
        "avg_loss": avg(actual),
        "avg_prediction": avg(predicted),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(F.max(actual) > F.min(actual), 1 - try_divide(mse, var_pop(actual))),
        "explained_variance": var_pop(predicted) + bias * bias,
    }
    return [aggregates[name].alias(name) for name in names]


def loss_summary_aggregates(loss: Column | str = "loss") -> list[Column]:
    """Return the ``avg_loss``, ``min_loss`` and ``max_loss`` aggregate expressions."""
    return [
        avg(loss).alias("avg_loss"),
        F.min(loss).alias("min_loss"),
        F.max(loss).alias("max_loss"),
    ]
