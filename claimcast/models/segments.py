"""Per-segment linear regression models for claims."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from claimcast.functions.missing import finite_or_null
from claimcast.models.linear import LEAST_SQUARES, residual_rmse
from claimcast.operators.moments import grouped_moments, read_moments


def fit_segment_models(
    claims: DataFrame, segment: str, columns: Sequence[str], min_rows: int = 30
) -> DataFrame:
    """Regress loss on ``columns`` by least squares in each segment with enough finite rows.

    Each segment is aggregated to moments first, so the solver's input size does not depend on the
    row count.
    """
    values = array(*(finite_or_null(column) for column in (*columns, "loss")))
    moments_df = grouped_moments(
        claims.where(col(segment).isNotNull()), col(segment), values
    )
    schema = "group string, n_rows bigint, intercept double, weights array<double>, rmse double"
    models_df = moments_df.where(col("n_rows") >= min_rows).mapInArrow(
        _solve_segments, schema
    )
    return models_df.withColumnRenamed("group", segment)


def _solve_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        models = []
        for group, moments in read_moments(batch):
            intercept, weights = LEAST_SQUARES.solve(moments)
            models.append(
                {
                    "group": group,
                    "n_rows": moments.n_rows,
                    "intercept": intercept,
                    "weights": weights,
                    "rmse": residual_rmse(moments, intercept, weights),
                }
            )
        yield pa.RecordBatch.from_pylist(models)
