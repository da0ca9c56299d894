"""A language-agnostic quality classifier: kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to fixed-size normal equations. Each partition aggregates them for its fold, so a single pass
yields both the final model and the out-of-fold models whose scores are used for calibration.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, stddev_pop

from claimcast.functions.draws import SEED
from claimcast.llm.classifiers import (
    NUM_FOLDS,
    to_list_array,
    fit_calibration,
    materialize_features,
    safe_divide,
    with_calibrated_score,
)
from claimcast.llm.columns import apply_text_udf, temp_column_name
from claimcast.llm.ragged import Ragged
from claimcast.llm.words import (
    LETTERS,
    NOT_SPACE,
    Words,
    in_byte_class,
    byte_class,
    hash_shingles,
)
from claimcast.operators.moments import MOMENT_FIELDS, Moments, to_matrix, read_moments

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes([*range(9), *range(14, 32), 127]),
)
_SENTENCE_ENDS = byte_class(b".!?\"'")
_NOT_LINE_BREAK = byte_class(set(range(256)) - set(b"\r\n"))
# Floor on the standard deviation, so that scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.05
_PARTITIONS_PER_FOLD = 2


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-|(x - y) / length_scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of ``statistics`` into its Fourier features."""
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated ridge model over Fourier features. The last of ``weights`` is the intercept."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_features: int = 384,
        bandwidth: float = 1.0,
        penalty: float = 0.1,
        seed: int = SEED,
    ) -> "QualityModel":
        """Train on the output of ``build_training_examples``, where label 1 means high quality.

        At ``bandwidth`` 1 the kernel width is the examples' RMS distance from their mean. With no
        examples every score is 0.5, and with a single class every score equals that label.
        """
        stats_col = apply_text_udf(
            _compute_statistics_field, "statistics array<double>"
        )["statistics"]
        train_df = materialize_features(
            examples, stats_col.alias("statistics"), _PARTITIONS_PER_FOLD * NUM_FOLDS
        )
        n_stats = compute_document_statistics(pa.array([""])).shape[1]
        stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(n_stats))
        stddevs = np.fmax(
            np.array(train_df.agg(*stddev_exprs).first(), float), _MIN_STDDEV
        )
        features = FourierFeatures.draw(
            stddevs * bandwidth * np.sqrt(n_stats), n_features, seed
        )
        fold_moments = _compute_fold_moments(train_df, features)
        empty_moments = Moments.empty(n_features + 1)
        # Hold out each fold in turn. The last iteration holds out none and gives the final model.
        *out_of_fold_weights, weights = (
            _solve_ridge(
                sum(
                    (moments for fold, moments in fold_moments if fold != held_out),
                    empty_moments,
                ),
                penalty,
            )
            for held_out in range(NUM_FOLDS + 1)
        )

        @arrow_udf("double")
        def predict_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
            row_weights = np.array(out_of_fold_weights)[fold.to_numpy()]
            return pa.array(
                _predict_ridge(features.of(to_matrix(statistics)), row_weights)
            )

        scored_df = train_df.select(
            predict_out_of_fold("statistics", "fold").alias("raw"), "label"
        )
        return cls(features, weights, fit_calibration(scored_df))

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each ``text`` is high quality, without a shuffle.

        Null text is scored as an empty string. The score depends only on the text, so identical
        texts get equal scores, and null ids, duplicate rows and empty input need no special case.
        """
        raw_score = apply_text_udf(
            partial(_compute_raw_score_field, self.features, self.weights), "raw double"
        )["raw"]
        return with_calibrated_score(documents, raw_score, self.calibration, output_col)

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least ``min_score``, leaving their columns unchanged."""
        score_col = temp_column_name()
        return (
            self.score(documents, score_col)
            .where(col(score_col) >= min_score)
            .drop(score_col)
        )


def compute_document_statistics(strings: pa.Array) -> np.ndarray:
    """Return one row per text of length statistics and character, word and repetition ratios."""
    texts = Ragged.from_strings(strings)
    words = Words.split(texts, NOT_SPACE)
    lines = Words.split(texts, _NOT_LINE_BREAK)
    hashes = words.hashes()
    trigrams = hash_shingles(hashes, 3)
    n_words = hashes.lengths
    n_lines = lines.starts.lengths
    mean_size = safe_divide(hashes.holding(words.sizes).reduce(np.add), n_words)
    mean_square = safe_divide(hashes.holding(words.sizes**2).reduce(np.add), n_words)
    size_stddev = np.sqrt(np.maximum(mean_square - mean_size**2, 0))
    length_stats = [n_words, safe_divide(n_words, n_lines), mean_size, size_stddev]

    byte_counts = np.bincount(
        texts.owners() * 256 + texts.values, minlength=256 * len(texts)
    )
    byte_counts = byte_counts.reshape(-1, 256)
    word_masks = (
        words.sizes == 1,
        words.sizes <= 3,
        words.sizes > 24,
        ~in_byte_class(texts.values[words.starts.values], LETTERS),
        ~in_byte_class(texts.values[words.starts.values + words.sizes - 1], LETTERS),
        hashes.values == hashes.shifted(1),
    )
    ends_sentence = in_byte_class(
        texts.values[lines.starts.values + lines.sizes - 1], _SENTENCE_ENDS
    )
    ratios = [
        *(
            safe_divide(byte_counts[:, list(chars)].sum(axis=1), texts.lengths)
            for chars in _BYTE_CLASSES
        ),
        *(safe_divide(hashes.count(mask), n_words) for mask in word_masks),
        *(
            safe_divide(units.lengths - units.distinct().lengths, units.lengths)
            for units in (hashes, trigrams, lines.hashes())
        ),
        safe_divide(lines.starts.count(~ends_sentence), n_lines),
    ]
    return np.column_stack([*np.log1p(length_stats), *np.sqrt(ratios)])


def _compute_fold_moments(
    df: DataFrame, features: FourierFeatures
) -> list[tuple[int, Moments]]:
    """Return each partition's fold and the centred cross-products of its features and label."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = Moments.empty(len(features.phases) + 1)
        for batch in filter(len, batches):
            fold = batch["fold"][:1]
            feature_matrix = features.of(to_matrix(batch["statistics"]))
            total += Moments.of(np.column_stack([feature_matrix, batch["label"]]))
        if total.n_rows:
            fields = [fold, *([field] for field in total.to_fields())]
            yield pa.record_batch(fields, ["group", "n_rows", "mean", "scatter"])

    moments_table = df.mapInArrow(
        aggregate_partition, f"group int, {MOMENT_FIELDS}"
    ).toArrow()
    return [
        pair
        for batch in filter(len, moments_table.to_batches())
        for pair in read_moments(batch)
    ]


def _solve_ridge(moments: Moments, penalty: float) -> np.ndarray:
    """Regress the last column on the others and return the weights and unpenalised intercept."""
    gram = moments.scatter[:-1, :-1]
    rhs = moments.scatter[:-1, -1]
    weights = np.linalg.solve(gram + penalty * np.eye(len(gram)), rhs)
    mean_label = moments.mean[-1] if moments.n_rows else 0.5
    return np.append(weights, mean_label - moments.mean[:-1] @ weights)


def _predict_ridge(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features * weights[..., :-1]).sum(axis=1) + weights[..., -1]


def _compute_statistics_field(texts: pa.Array) -> dict:
    return {"statistics": to_list_array(compute_document_statistics(texts))}


def _compute_raw_score_field(
    features: FourierFeatures, weights: np.ndarray, texts: pa.Array
) -> dict:
    return {
        "raw": _predict_ridge(features.of(compute_document_statistics(texts)), weights)
    }
