"""Shared utilities for document classifiers: bounded training sets and isotonic calibration."""

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from claimcast.llm.columns import clean_text, apply_text_udf, temp_column_name
from claimcast.llm.ragged import Ragged
from claimcast.llm.words import splitmix64, hash_text_shingles
from claimcast.sources.folders import materialize
from claimcast.sources.tables import create_small_dataframe

MAX_EXAMPLES = 50_000
NUM_FOLDS = 5

_EXAMPLE_PARTITIONS = 12
_SCORE_DIGITS = 3
# The calibration curve has flat regions. Blending in the raw score preserves ranking within them.
_RAW_SCORE_WEIGHT = 0.001


def build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Build a training set with ``text``, ``label``, ``family`` and ``fold`` columns.

    ``labels`` has ``doc_id`` and the column named by ``label_col``. At most ``max_examples`` labels
    are sampled by hash and broadcast. Rows with a null id or a label other than 0 or 1 are dropped.
    A document with both labels yields one example for each.

    Exact and near duplicates usually share the same minimum shingle hash. Each such ``family`` is
    deduplicated to one example per label and assigned to a single fold, so duplicates are neither
    overweighted nor leaked across folds.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_col).cast("double").isin(0, 1)
    )
    distinct_labels = valid_labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).distinct()
    sampled_labels = distinct_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    family = apply_text_udf(_compute_family_hashes, "family bigint")["family"].alias(
        "family"
    )
    return materialize(
        documents.select("doc_id", clean_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label", family)
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod("family", lit(NUM_FOLDS)).cast("int"))
    ).coalesce(_EXAMPLE_PARTITIONS)


def materialize_features(
    examples: DataFrame, features: Column, num_partitions: int
) -> DataFrame:
    """Materialize the examples with ``features`` in place of text, partitioned by ``family``.

    The layout depends only on the data, so training is reproducible on any cluster. If
    ``num_partitions`` is a multiple of ``NUM_FOLDS``, each partition contains a single fold.
    """
    return materialize(
        examples.select("family", "fold", "label", features)
        .repartitionById(
            num_partitions, pmod("family", lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions("family", "label")
    )


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from held-out ``raw`` scores to the rate of ``label`` 1.

    A pseudo-observation at each endpoint makes the curve the identity when the input is empty.
    """
    endpoints = create_small_dataframe(
        scored_df.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    bins = (
        scored_df.select(
            F.round(_clip_score(col("raw")), _SCORE_DIGITS).alias("raw"), "label"
        )
        .union(endpoints)
        .groupBy("raw")
        .agg(avg("label"), count("*"))
    )
    bins = create_small_dataframe(
        scored_df.sparkSession, bins.collect(), "raw double, label double, n bigint"
    )
    return IsotonicRegression(featuresCol="raw", weightCol="n").fit(bins.coalesce(1))


def with_calibrated_score(
    df: DataFrame,
    raw_score: Column,
    calibration: IsotonicRegressionModel,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the calibrated ``raw_score``, in the range [0, 1]."""
    raw_col = temp_column_name()
    calibrated_col = temp_column_name()
    calibrator = (
        calibration.copy().setFeaturesCol(raw_col).setPredictionCol(calibrated_col)
    )
    score = (1 - _RAW_SCORE_WEIGHT) * col(calibrated_col) + _RAW_SCORE_WEIGHT * col(
        raw_col
    )
    scored_df = calibrator.transform(df.withColumn(raw_col, _clip_score(raw_score)))
    return scored_df.withColumn(output_col, _clip_score(score)).drop(
        raw_col, calibrated_col
    )


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating a zero denominator as 1 so that 0 / 0 is 0."""
    return numerator / np.maximum(denominator, 1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one fixed-size list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _clip_score(score: Column) -> Column:
    return least(greatest(score, lit(0.0)), lit(1.0))


def _compute_family_hashes(texts: pa.Array) -> dict:
    min_hashes = hash_text_shingles(Ragged.from_strings(texts), 5).reduce(np.minimum)
    return {"family": splitmix64(min_hashes).view(np.int64)}
