"""Claim table schemas and name-based column role classification."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CATEGORICAL_PREFIX = "cat"
CATEGORICAL = tuple(f"cat{index}" for index in range(1, 117))
CONTINUOUS = tuple(f"cont{index}" for index in range(1, 15))
SEGMENT_COLUMN = "cat116"

# Known high-cardinality categorical columns, excluded from all models.
EXCLUDED_COLUMNS = ("cat109", "cat110", "cat112", "cat113", "cat116")
# Tree models need one bin per category, and the smallest bin count in the parameter grids is 23.
MAX_TREE_CATEGORIES = 23

# Metadata columns added to claims by the feeds and jobs.
_METADATA_COLUMNS = (
    "message_id",
    "sent_at",
    "received_at",
    "split",
    "prediction",
    "record",
)
_FIXED_ROLES = {"id": "id", "loss": "label", "label": "label"}


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_CLAIM_FIELDS = _make_fields(StringType(), *CATEGORICAL) + _make_fields(
    DoubleType(), *CONTINUOUS
)

LABELLED_CLAIMS_SCHEMA = StructType(
    _make_fields(LongType(), "id") + _CLAIM_FIELDS + _make_fields(DoubleType(), "loss")
)
CLAIM_FEED_SCHEMA = StructType(
    _make_fields(LongType(), "message_id", "id")
    + _make_fields(TimestampType(), "sent_at", "received_at")
    + _CLAIM_FIELDS
)
LOSS_FEED_SCHEMA = StructType(
    _make_fields(LongType(), "message_id", "id")
    + _make_fields(TimestampType(), "settled_at", "received_at")
    + _make_fields(DoubleType(), "loss")
)


def is_categorical(column: str) -> bool:
    """Return whether the column name has the categorical prefix (case-sensitive)."""
    return column.startswith(CATEGORICAL_PREFIX)


def get_column_role(column: str, excluded: Collection[str] = EXCLUDED_COLUMNS) -> str:
    """Return the column's role: id, label, bookkeeping, excluded, categorical or continuous."""
    if column in _FIXED_ROLES:
        return _FIXED_ROLES[column]
    if column in _METADATA_COLUMNS:
        return "bookkeeping"
    if column in excluded:
        return "excluded"
    return "categorical" if is_categorical(column) else "continuous"


def categorical_columns(claims: DataFrame) -> list[str]:
    """Return all categorical columns in schema order, including excluded ones."""
    return [column for column in claims.columns if is_categorical(column)]


def continuous_columns(claims: DataFrame) -> list[str]:
    """Return the continuous columns in schema order."""
    return [
        column for column in claims.columns if get_column_role(column) == "continuous"
    ]


def feature_columns(
    claims: DataFrame, excluded: Collection[str] = EXCLUDED_COLUMNS
) -> list[str]:
    """Return the model feature columns in schema order."""
    roles = ("categorical", "continuous")
    return [
        column
        for column in claims.columns
        if get_column_role(column, excluded) in roles
    ]
