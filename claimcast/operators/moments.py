"""Compute grouped counts, means and co-moments for many columns at once.

These are mergeable sufficient statistics for least squares and correlation, so a single pass
over the data covers every fold, sample size, penalty and feature subset.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from claimcast.operators.skew import merge_bucket_key
from claimcast.sources.tables import collect_bounded

MOMENT_FIELDS = "n_rows bigint, mean array<double>, scatter array<double>"

# A task flushes its partial aggregates once it has buffered this many values.
_NUMBERS_HELD = 4_000_000
_MAX_COLLECTED_GROUPS = 2**16


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from ``mean``).

    Centring avoids catastrophic cancellation and keeps a constant column's scatter exactly zero.
    """

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with at least one row."""
        deviations = matrix - matrix[0]
        offset = deviations.mean(axis=0)
        deviations -= offset
        return cls(len(matrix), matrix[0] + offset, deviations.T @ deviations)

    @classmethod
    def from_fields(
        cls, n_rows: int, mean: Sequence[float], scatter: Sequence[float]
    ) -> "Moments":
        """Deserialise from values matching the ``MOMENT_FIELDS`` schema."""
        return cls(
            int(n_rows), np.array(mean), np.array(scatter).reshape(len(mean), len(mean))
        )

    def to_fields(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Serialise to values matching the ``MOMENT_FIELDS`` schema."""
        return self.n_rows, self.mean, self.scatter.ravel()

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        indices = list(indices)
        return Moments(
            self.n_rows, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        if not self.n_rows or not other.n_rows:
            return self if self.n_rows else other
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        weight = other.n_rows / n_rows
        correction = np.outer(delta, delta) * (self.n_rows * weight)
        return Moments(
            n_rows,
            self.mean + delta * weight,
            self.scatter + other.scatter + correction,
        )


def grouped_moments(df: DataFrame, group: Column, values: Column) -> DataFrame:
    """Compute moments per group, returning one row of ``group`` and ``MOMENT_FIELDS`` for each.

    ``values`` must be a fixed-length array of doubles. Rows with a null element are skipped.
    """
    projected = df.select(group.alias("group"), values.alias("values"))
    group_type = projected.schema["group"].dataType
    schema = f"group {group_type.simpleString()}, {MOMENT_FIELDS}"
    partial_aggregate = partial(
        _aggregate_moments, _compute_batch_moments, to_arrow_type(group_type)
    )
    merge = partial(_aggregate_moments, read_moments, to_arrow_type(group_type))
    return (
        projected.mapInArrow(partial_aggregate, schema)
        .withColumn("lane", merge_bucket_key())
        .repartition("group", "lane")
        .mapInArrow(merge, schema)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(merge, schema)
    )


def collect_moments(
    df: DataFrame, group: Column, values: Column
) -> dict[Hashable, Moments]:
    """Collect ``grouped_moments`` into a dictionary. Use only for low-cardinality group keys."""
    moments_df = grouped_moments(df, group, values)
    rows = collect_bounded(moments_df, _MAX_COLLECTED_GROUPS, "The table of moments")
    return {key: Moments.from_fields(*fields) for key, *fields in rows}


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix, mapping null to NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def read_moments(batch: pa.RecordBatch) -> Iterator[tuple[Hashable, Moments]]:
    """Yield ``(group, moments)`` pairs from a batch of ``grouped_moments`` rows."""
    fields = zip(
        batch["n_rows"].to_pylist(),
        to_matrix(batch["mean"]),
        to_matrix(batch["scatter"]),
    )
    for group, values in zip(batch["group"].to_pylist(), fields):
        yield group, Moments.from_fields(*values)


def _compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[Hashable, Moments]]:
    matrix = to_matrix(batch["values"])
    groups = batch["group"].dictionary_encode(null_encoding="encode")
    valid_indices = np.flatnonzero(~np.isnan(matrix).any(axis=1))
    group_codes = groups.indices.to_numpy()[valid_indices]
    end_offsets = np.cumsum(np.bincount(group_codes, minlength=len(groups.dictionary)))
    indices_by_group = np.split(
        valid_indices[np.argsort(group_codes, kind="stable")], end_offsets[:-1]
    )
    for group, row_indices in zip(groups.dictionary.to_pylist(), indices_by_group):
        if len(row_indices):
            yield group, Moments.of(matrix[row_indices])


def _aggregate_moments(
    read: Callable[[pa.RecordBatch], Iterator[tuple[Hashable, Moments]]],
    group_type: pa.DataType,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the moments that ``read`` yields for each batch by group, in bounded memory.

    The buffer is flushed only before adding a new group, so sorted input emits each group once.
    """
    buffer: dict[Hashable, Moments] = {}
    for batch in filter(len, batches):
        for group, moments in read(batch):
            if (
                group not in buffer
                and len(buffer) * moments.scatter.size > _NUMBERS_HELD
            ):
                yield _to_record_batch(buffer, group_type)
                buffer = {}
            buffer[group] = buffer[group] + moments if group in buffer else moments
    if buffer:
        yield _to_record_batch(buffer, group_type)


def _to_record_batch(
    moments_by_group: dict[Hashable, Moments], group_type: pa.DataType
) -> pa.RecordBatch:
    n_rows, mean, scatter = zip(
        *(moments.to_fields() for moments in moments_by_group.values())
    )
    groups = pa.array(list(moments_by_group), group_type)
    return pa.record_batch(
        {"group": groups, "n_rows": n_rows, "mean": mean, "scatter": scatter}
    )
