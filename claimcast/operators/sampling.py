"""Clean, sample and split claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimcast.functions.draws import (
    SEED,
    TRAIN_FRACTION,
    assign_fold,
    in_sample,
    assign_split,
)
from claimcast.functions.metrics import loss_summary_aggregates
from claimcast.functions.missing import is_complete
from claimcast.operators.reshape import union_by_name
from claimcast.sources.tables import create_small_dataframe

SPLITS = ("train", "validation", "dropped", "test")


def drop_null_rows(claims: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Infinities and empty strings are kept."""
    return claims.na.drop("any")


def drop_incomplete_rows(claims: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any column, whether or not a model uses it."""
    return claims.where(is_complete(claims, claims.columns))


def sample(claims: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample claims with the given probability. Rows sharing an id are kept or dropped together."""
    return claims.where(in_sample(fraction, seed))


def split_assignment_expr(
    claims: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign complete rows to ``train`` or ``validation``, and all other rows to ``dropped``."""
    is_complete_row = is_complete(claims, claims.columns)
    return when(is_complete_row, assign_split(train_fraction, seed)).otherwise(
        "dropped"
    )


def split_claims(
    claims: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the complete rows, with ``split`` set to ``train`` or ``validation``."""
    return drop_incomplete_rows(claims).withColumn(
        "split", assign_split(train_fraction, seed)
    )


def get_training_claims(
    claims: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the complete rows in the train split."""
    return drop_incomplete_rows(claims).where(
        assign_split(train_fraction, seed) == "train"
    )


def assign_folds(split_df: DataFrame, *fold_counts: int, seed: int = SEED) -> DataFrame:
    """Add ``fold_of_<k>`` to split claims. Validation rows are held out of tuning and get null."""
    is_train = col("split") == "train"
    return split_df.withColumns(
        {f"fold_of_{k}": when(is_train, assign_fold(k, seed)) for k in fold_counts}
    )


def split_counts(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Count rows in each of ``SPLITS``, even if empty, and summarise train and validation loss."""
    combined = union_by_name(
        [
            labelled.select(
                split_assignment_expr(labelled).alias("split"),
                "loss",
                lit(1).alias("n"),
            ),
            unlabelled.selectExpr("'test' AS split", "double(NULL) AS loss", "1 AS n"),
            create_small_dataframe(
                labelled.sparkSession,
                [(split, None, 0) for split in SPLITS],
                "split string, loss double, n int",
            ),
        ]
    )
    valid_loss = when(col("split") != "dropped", col("loss"))
    return combined.groupBy("split").agg(
        F.sum("n").alias("n_rows"), *loss_summary_aggregates(valid_loss)
    )
