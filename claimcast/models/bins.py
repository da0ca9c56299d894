"""Feature binning, with several features packed per byte to build their histograms in one step."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from claimcast.models.features import FeatureSpace
from claimcast.operators.moments import to_matrix

_BYTE_CARDINALITY = 256
# Spark ML samples this many rows to find bin boundaries, or max_bins squared if that is larger.
_MIN_BINNING_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Bins:
    """Bin counts for all features, and bin ``thresholds`` for the continuous ones.

    A packed column stores the sum of its features' bin indices, each multiplied by its stride.
    """

    sizes: np.ndarray
    thresholds: Mapping[int, np.ndarray]
    columns: np.ndarray
    strides: np.ndarray
    column_sizes: tuple[int, ...]

    @property
    def is_categorical(self) -> np.ndarray:
        """Boolean mask of the categorical features, whose bins are unordered."""
        return np.array(
            [
                feature_idx not in self.thresholds
                for feature_idx in range(len(self.sizes))
            ]
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first bin in a histogram of all features."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def data_type(self) -> np.dtype:
        """The dtype of the packed columns: uint8, unless a feature has more than 256 bins."""
        return np.min_scalar_type(max(self.column_sizes) - 1)

    def pack(self, features: np.ndarray) -> np.ndarray:
        """Bin and pack a feature matrix into an array of shape (n_packed_columns, n_rows)."""
        packed = np.zeros((len(self.column_sizes), len(features)), self.data_type)
        for feature_idx, values in enumerate(features.T):
            if feature_idx in self.thresholds:
                values = np.searchsorted(self.thresholds[feature_idx], values)
            packed[self.columns[feature_idx]] += (
                values * self.strides[feature_idx]
            ).astype(packed.dtype)
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Unpack columns into an array of bin indices of shape (n_rows, n_features)."""
        tables = self.decoding().astype(packed.dtype)
        return np.array(
            [table.take(packed[c]) for table, c in zip(tables, self.columns)]
        ).T.copy()

    def decoding(self) -> np.ndarray:
        """Return per-feature lookup tables from packed column value to bin index."""
        return (
            np.arange(max(self.column_sizes))
            // self.strides[:, None]
            % self.sizes[:, None]
        )

    def recoding(self, finer: "Bins") -> np.ndarray:
        """Return per-feature lookup tables from ``finer`` packed value to bin index * stride."""
        tables = finer.decoding()
        for feature_idx, thresholds in self.thresholds.items():
            upper_bounds = np.append(finer.thresholds[feature_idx], np.inf)
            tables[feature_idx] = np.searchsorted(thresholds, upper_bounds)[
                tables[feature_idx]
            ]
        return (tables * self.strides[:, None]).astype(self.data_type)

    def histograms(
        self,
        packed: np.ndarray,
        row_stats: np.ndarray,
        groups: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Sum ``row_stats`` by group, feature and bin, returning one histogram per group."""
        hists = np.empty((self.sizes.sum(), n_groups), row_stats.dtype)
        offsets = self.starts
        index_dtype = np.min_scalar_type(max(self.column_sizes) * n_groups)
        groups = groups.astype(index_dtype)
        for column, (values, size) in enumerate(zip(packed, self.column_sizes)):
            joint_hist = np.zeros(size * n_groups, row_stats.dtype)
            np.add.at(
                joint_hist, values.astype(index_dtype) * n_groups + groups, row_stats
            )
            column_features = np.flatnonzero(self.columns == column)
            for feature_idx in column_features[
                np.argsort(-self.strides[column_features])
            ]:
                joint_hist = joint_hist.reshape(self.sizes[feature_idx], -1, n_groups)
                hists[offsets[feature_idx] :][: len(joint_hist)] = joint_hist.sum(
                    axis=1
                )
                joint_hist = joint_hist.sum(axis=0)
        return hists.T


def fit_bins(
    vectors: DataFrame,
    n_rows: int,
    feature_space: FeatureSpace,
    max_bins: int,
    seed: int,
) -> Bins:
    """Fit one bin per category, and the same boundaries as Spark ML for continuous features."""
    return fit_bins_for_configs(vectors, n_rows, feature_space, [(max_bins, seed)])[0]


def fit_bins_for_configs(
    vectors: DataFrame,
    n_rows: int,
    feature_space: FeatureSpace,
    configs: Sequence[tuple[int, int]],
) -> list[Bins]:
    """Fit bins for each (max_bins, seed) config. Configs with the same sample share one pass."""
    get_sample = cache(partial(_sample_rows, vectors.select("features")))
    fitted_bins = []
    for max_bins, seed in configs:
        fraction = min(max(max_bins**2, _MIN_BINNING_SAMPLE_ROWS) / n_rows, 1.0)
        thresholds = {
            feature_idx: _compute_quantile_thresholds(
                get_sample(fraction, seed)[:, feature_idx], fraction * n_rows, max_bins
            )
            for feature_idx, name in enumerate(feature_space.names)
            if name not in feature_space.labels
        }
        n_categories = [
            max(len(feature_space.labels.get(name, ())), 1)
            for name in feature_space.names
        ]
        fitted_bins.append(_build_bin_layout(n_categories, thresholds))
    return fitted_bins


def merge_bin_boundaries(bin_configs: Sequence[Bins]) -> Bins:
    """Return bins with the union of all boundaries, which can be rebinned to any of the inputs."""
    thresholds = {
        feature_idx: np.unique(
            np.concatenate([bins.thresholds[feature_idx] for bins in bin_configs])
        )
        for feature_idx in bin_configs[0].thresholds
    }
    return _build_bin_layout(bin_configs[0].sizes.tolist(), thresholds)


def _build_bin_layout(
    n_categories: Sequence[int], thresholds: Mapping[int, np.ndarray]
) -> Bins:
    sizes = [
        len(thresholds[i]) + 1 if i in thresholds else n
        for i, n in enumerate(n_categories)
    ]
    columns, strides = np.zeros((2, len(sizes)), np.intp)
    column_sizes = [1] * len(sizes)
    for feature_idx in np.argsort(sizes, kind="stable")[::-1]:
        column = next(
            c
            for c, n in enumerate(column_sizes)
            if n == 1 or n * sizes[feature_idx] <= _BYTE_CARDINALITY
        )
        columns[feature_idx], strides[feature_idx] = column, column_sizes[column]
        column_sizes[column] *= sizes[feature_idx]
    return Bins(
        np.array(sizes),
        thresholds,
        columns,
        strides,
        tuple(column_sizes[: columns.max() + 1]),
    )


def _sample_rows(vectors: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Sample the same rows as Spark ML for this seed. ``DataFrame.sample`` would pick others."""
    spark = vectors.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = vectors._jdf.javaRDD().sample(False, fraction, seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, vectors._jdf.schema()), spark
    )
    return to_matrix(
        sample_df.select(vector_to_array("features")).toArrow()[0].combine_chunks()
    )


def _compute_quantile_thresholds(
    sample: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    """Return equal-frequency midpoints, counting any shortfall from ``expected_size`` as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 100 * counts.sum() * math.ulp(1):
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    cum_counts = np.cumsum(counts).tolist()
    thresholds = []
    target_count = rows_per_bin = expected_size / max_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints.tolist(), cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            thresholds.append(midpoint)
            target_count += rows_per_bin
    return np.array(thresholds)
