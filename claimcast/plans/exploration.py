"""Exploratory analysis of the labelled claims."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators.profiling import loss_summary
from claimcast.operators.reshape import rename
from claimcast.sources.tables import ClaimSource, read_claims

VIEW_NAME = "claims"


def register_claims(claims: DataFrame, view_name: str = VIEW_NAME) -> DataFrame:
    """Register the claims as a temporary view, with ``loss`` renamed to ``label``."""
    labelled = rename(claims, "loss", "label")
    labelled.createOrReplaceTempView(view_name)
    return labelled


def explore(
    spark: SparkSession,
    source: ClaimSource,
    view_name: str = VIEW_NAME,
    preview_rows: int = 20,
    multi_line: bool = False,
) -> DataFrame:
    """Preview the raw claims, register them as a temporary view and return a loss summary."""
    claims = read_claims(spark, source, multi_line)
    claims.show(preview_rows)
    return loss_summary(register_claims(claims, view_name), "label")
