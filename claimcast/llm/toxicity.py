"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

In addition to a fixed list of insults, it learns a lexicon from the labels, so it works in any
language that the training data covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from claimcast.functions.draws import SEED
from claimcast.llm.classifiers import (
    NUM_FOLDS,
    to_list_array,
    fit_calibration,
    materialize_features,
    with_calibrated_score,
)
from claimcast.llm.columns import broadcast_model, apply_text_udf, temp_column_name
from claimcast.llm.ragged import Ragged
from claimcast.llm.toxicity_features import (
    INSULTS,
    SECOND_PERSON_PRONOUNS,
    Lexicon,
    compute_dense_features,
    normalise_words,
    hash_word_terms,
)
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize

# Among a million terms many look toxic by chance, so a learned term needs a minimum number of toxic
# examples, and its toxic rate is estimated by the Wilson lower bound at this z-score.
_MIN_TOXIC_EXAMPLES = 3
_WILSON_Z_SCORE = 3.0
_TREE_PARTITIONS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast lexicons, a GBT model (None without training examples) and its calibration."""

    lexicons: Broadcast
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        insults: Sequence[str] = INSULTS,
        max_terms: int = 50_000,
        num_trees: int = 20,
        max_depth: int = 3,
        seed: int = SEED,
    ) -> "ToxicityModel":
        """Train on the output of ``build_training_examples``, where label 1 means toxic.

        Each example is featurised with an out-of-fold lexicon of at most ``max_terms`` terms, so
        training features match those of unseen texts. The last fold is held out from the trees and
        used for calibration. If the other folds are empty, every score is 0.
        """
        static_lexicons = Lexicon.of_words(insults), Lexicon.of_words(
            SECOND_PERSON_PRONOUNS
        )
        learned_lexicon = fit_lexicon(examples, max_terms)
        lexicons = broadcast_model(
            examples.sparkSession, (learned_lexicon, *static_lexicons)
        )
        features = _build_feature_vector(lexicons, col("fold")).alias("features")
        features_df = materialize_features(examples, features, _TREE_PARTITIONS)
        is_holdout = col("fold") == NUM_FOLDS - 1
        estimator = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=seed
        )
        if features_df.where(~is_holdout).isEmpty():
            trees, holdout_df = None, features_df.limit(0)
        else:
            trees = estimator.fit(features_df.where(~is_holdout))
            holdout_df = features_df.where(is_holdout)
        scored_df = _with_raw_score(holdout_df, col("features"), trees, "raw")
        return cls(lexicons, trees, fit_calibration(scored_df))

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each ``text`` is toxic, without a shuffle.

        Null text is scored as an empty string. The score depends only on the text, so identical
        texts get equal scores, and null ids, duplicate rows and empty input need no special case.
        """
        raw_col = temp_column_name()
        scored_df = _with_raw_score(
            documents,
            _build_feature_vector(self.lexicons, lit(NUM_FOLDS)),
            self.trees,
            raw_col,
        )
        return with_calibrated_score(
            scored_df, col(raw_col), self.calibration, output_col
        ).drop(raw_col)


def fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn toxic words and stems, with one weight per held-out fold and a last one for all data.

    Weights range from 0, for a term whose toxic rate is no higher than the base rate, to 1.
    """
    count_exprs = [
        count_if((col("fold") != fold) & (col("label") >= min_label)).alias(
            f"{name}_{fold}"
        )
        for fold in range(NUM_FOLDS + 1)
        for name, min_label in (("toxic", 1), ("all", 0))
    ]
    totals = examples.agg(*count_exprs).first()
    term = explode_outer(
        apply_text_udf(_extract_distinct_terms, "terms array<bigint>")["terms"]
    ).alias("term")
    toxic_counts_df = examples.where("label = 1").select(term).groupBy("term").count()
    candidates_df = materialize(
        toxic_counts_df.where(col("count") >= _MIN_TOXIC_EXAMPLES).select("term")
    )
    weight_exprs = (
        _term_weight(fold, totals[f"toxic_{fold}"] / (totals[f"all_{fold}"] + 1))
        for fold in range(NUM_FOLDS + 1)
    )
    top_terms = (
        examples.select("fold", "label", term)
        .join(broadcast_if_small(candidates_df), "term")
        .groupBy("term")
        .agg(*count_exprs)
        .select("term", array(*weight_exprs).alias("weights"))
        .where(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weight_matrix = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon.of_terms(top_terms["term"].to_numpy().view(np.uint64), weight_matrix)


def _term_weight(fold: int, base_rate: float) -> Column:
    """Return the normalised excess of the term's Wilson lower-bound toxic rate over the base rate."""
    n_toxic = col(f"toxic_{fold}")
    n_total = col(f"all_{fold}")
    z = _WILSON_Z_SCORE
    margin = z * sqrt(try_divide(n_toxic * (n_total - n_toxic), n_total) + z**2 / 4)
    lower_bound = (n_toxic + z**2 / 2 - margin) / (n_total + z**2)
    excess = when(
        n_toxic >= _MIN_TOXIC_EXAMPLES, (lower_bound - base_rate) / (1 - base_rate)
    )
    return greatest(excess, lit(0.0))


def _build_feature_vector(lexicons: Broadcast, left_out: Column) -> Column:
    feature_struct = apply_text_udf(
        partial(_extract_features, lexicons), "features array<double>", left_out
    )
    return array_to_vector(feature_struct["features"])


def _with_raw_score(
    df: DataFrame,
    features: Column,
    trees: GBTClassificationModel | None,
    output_col: str,
) -> DataFrame:
    if trees is None:
        return df.withColumn(output_col, lit(0.0))
    features_col = temp_column_name()
    trees = trees.copy().setFeaturesCol(features_col).setProbabilityCol(output_col)
    trees = trees.setRawPredictionCol("").setPredictionCol("")
    scored_df = trees.transform(df.withColumn(features_col, features))
    return scored_df.withColumn(output_col, vector_to_array(col(output_col))[1]).drop(
        features_col
    )


def _extract_distinct_terms(texts: pa.Array) -> dict:
    words, _ = normalise_words(texts)
    terms = np.column_stack(hash_word_terms(words)).view(np.int64)
    terms_by_text = Ragged(terms.ravel(), words.starts.offsets * terms.shape[1])
    return {"terms": terms_by_text.distinct().to_arrow()}


def _extract_features(lexicons: Broadcast, texts: pa.Array, left_out: pa.Array) -> dict:
    learned_lexicon, insults, pronouns = lexicons.value
    features = compute_dense_features(
        texts, learned_lexicon, left_out.to_numpy(), insults, pronouns
    )
    return {"features": to_list_array(features)}
