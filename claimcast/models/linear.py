"""Elastic-net linear models, fitted from moments and scored with a single SQL expression.

The objective matches Spark ML's ``LinearRegression`` with standardisation. Spark ML rescans the
data for every fit, whereas moments are computed once and shared by all the fits in a job.
"""

import logging
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, when

from claimcast.functions import sql
from claimcast.functions.missing import finite_or_null
from claimcast.functions.records import to_json_record
from claimcast.models.features import FeatureSpace
from claimcast.operators.moments import Moments, collect_moments
from claimcast.operators.reshape import select_columns, with_pushdown_barrier
from claimcast.schema import is_categorical
from claimcast.sources.tables import collect_bounded, create_small_dataframe

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
MODEL_SCHEMA = "position int, term string, weight double, labels array<string>"
# The size of the moments is quadratic in the number of terms.
MAX_TERMS = 4096


@dataclass(frozen=True)
class ElasticNet:
    """Minimise MSE/2 + reg_param * (a * sum|b| + (1 - a) * sum(b^2) / 2d).

    ``a`` is ``elastic_net_param``, ``b`` is a weight times its feature's standard deviation, and
    ``d`` is the standard deviation of the ``loss`` label. The intercept is not regularised.
    """

    reg_param: float = 0.001
    elastic_net_param: float = 0.001
    max_iter: int = 1000
    tol: float = 1e-6

    def solve(self, moments: Moments) -> tuple[float, np.ndarray]:
        """Return the intercept and weights, given moments whose last column is the label.

        Constant features get a weight of zero.
        """
        covariance = moments.scatter / max(moments.n_rows, 1)
        std = np.sqrt(covariance.diagonal())
        non_constant = np.flatnonzero(std[:-1] > 0)
        weights = np.zeros(len(std) - 1)
        if len(non_constant) and std[-1] > 0:
            feature_std = std[non_constant]
            label_std = std[-1]
            feature_corr = covariance[np.ix_(non_constant, non_constant)] / np.outer(
                feature_std, feature_std
            )
            label_corr = covariance[non_constant, -1] / (feature_std * label_std)
            standardised_weights = self._minimise(
                feature_corr, label_corr, self.reg_param / label_std
            )
            weights[non_constant] = standardised_weights * label_std / feature_std
        return float(moments.mean[-1] - moments.mean[:-1] @ weights), weights

    def _minimise(
        self, feature_corr: np.ndarray, label_corr: np.ndarray, strength: float
    ) -> np.ndarray:
        """Solve for the standardised weights by feature-sign search (Lee, Battle, Raina and Ng).

        With the signs fixed, the problem is a linear system. Each iteration either drops a weight
        that would change sign from the active set, or adds the feature that most violates the
        optimality conditions.
        """
        l1 = strength * self.elastic_net_param
        l2 = strength * (1 - self.elastic_net_param)
        # The lower bound on l2 keeps the system solvable when features are collinear.
        hessian = feature_corr + max(l2, 1e-12) * np.eye(len(feature_corr))
        ridge_weights = np.linalg.solve(hessian, label_corr)
        if not l1:
            return ridge_weights
        weights = ridge_weights - np.clip(ridge_weights, -l1, l1)
        signs = np.sign(weights)
        for _ in range(self.max_iter):
            active = np.flatnonzero(signs)
            candidate = np.zeros_like(weights)
            rhs = label_corr[active] - l1 * signs[active]
            candidate[active] = np.linalg.solve(hessian[np.ix_(active, active)], rhs)
            sign_flips = np.flatnonzero(candidate * signs < 0)
            if len(sign_flips):
                steps_to_zero = weights[sign_flips] / (weights - candidate)[sign_flips]
                weights += steps_to_zero.min() * (candidate - weights)
                drop_index = sign_flips[steps_to_zero.argmin()]
                weights[drop_index] = signs[drop_index] = 0
                continue
            weights = candidate
            neg_gradient = np.where(signs == 0, label_corr - hessian @ weights, 0)
            add_index = np.abs(neg_gradient).argmax()
            if abs(neg_gradient[add_index]) <= l1 * (1 + self.tol) + 1e-14:
                return weights
            signs[add_index] = np.sign(neg_gradient[add_index])
        log.warning("%s did not converge", self)
        return weights


LEAST_SQUARES = ElasticNet(reg_param=0.0)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. Categorical features use their numeric codes."""

    space: FeatureSpace
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, space: FeatureSpace, moments: Moments, penalty: ElasticNet = ElasticNet()
    ) -> "LinearModel":
        """Fit to summed moments from ``compute_training_moments``. Empty input gives zero weights."""
        intercept, weights = penalty.solve(moments)
        return cls(space, intercept, tuple(weights.tolist()))

    @classmethod
    def from_table(
        cls, model_df: DataFrame, max_terms: int = MAX_TERMS
    ) -> "LinearModel":
        """Load a model from a table of ``term``, ``weight``, ``labels`` and optional ``position``.

        A categorical term without labels matches no value, so no claim can be scored. The table is
        collected to the driver, so more than ``max_terms`` rows raises an error.
        """
        sort_col = "position" if "position" in model_df.columns else "term"
        rows = sorted(
            collect_bounded(model_df, max_terms, "The model"),
            key=lambda row: row[sort_col],
        )
        feature_rows = [row for row in rows if row.term != INTERCEPT]
        space = FeatureSpace(
            tuple(row.term for row in feature_rows),
            {
                row.term: tuple(row.labels or ())
                for row in feature_rows
                if is_categorical(row.term)
            },
        )
        intercept = sum(row.weight for row in rows if row.term == INTERCEPT)
        return cls(space, float(intercept), tuple(row.weight for row in feature_rows))

    def terms(self) -> list[tuple[str, float]]:
        """Return (term, weight) pairs, with the intercept first."""
        return [(INTERCEPT, self.intercept), *zip(self.space.names, self.weights)]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model, including its dictionaries and feature order, in ``MODEL_SCHEMA``."""
        rows = [
            (position, term, weight, self.space.labels.get(term))
            for position, (term, weight) in enumerate(self.terms())
        ]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    def with_prediction(self, claims: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if any feature is invalid."""
        source_df, prediction = self._prediction(claims)
        return select_columns(
            source_df.withColumn("prediction", prediction),
            [*claims.columns, "prediction"],
        )

    def score(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``prediction``, which filters do not recompute."""
        source_df, prediction = self._prediction(claims)
        return select_columns(
            with_pushdown_barrier(source_df, "prediction", prediction),
            [*keep, "prediction"],
        )

    def score_or_record(self, claims: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``score``, but add the input row as JSON in ``record`` if the prediction is null."""
        record = when(col("prediction").isNull(), to_json_record(claims.columns))
        return self.with_prediction(claims).select(
            *keep, record.alias("record"), "prediction"
        )

    def rmse(self, moments: Moments) -> float | None:
        """Return the RMSE on the rows summarised by ``moments``, or None if there are no rows."""
        return residual_rmse(moments, self.intercept, np.array(self.weights))

    def _prediction(self, claims: DataFrame) -> tuple[DataFrame, Column]:
        source_df, feature_exprs = self.space.inputs(claims)
        products = [
            f"{sql.number(w)} * {expr}" for w, expr in zip(self.weights, feature_exprs)
        ]
        sum_expr = sql.sum_of([sql.number(self.intercept), *products])
        return source_df, F.expr(sql.split_codegen_methods(sum_expr))


def residual_rmse(
    moments: Moments, intercept: float, weights: np.ndarray
) -> float | None:
    """Compute the root mean squared error of a linear function from moments alone."""
    if not moments.n_rows:
        return None
    residual_coefs = np.append(weights, -1.0)
    sum_of_squares = residual_coefs @ moments.scatter @ residual_coefs
    # For a perfect fit the terms cancel, leaving only floating-point error.
    tolerance = 1e-14 * (
        np.abs(residual_coefs) @ np.abs(moments.scatter) @ np.abs(residual_coefs)
    )
    variance = sum_of_squares / moments.n_rows if sum_of_squares > tolerance else 0.0
    return float(np.sqrt(variance + (intercept + moments.mean @ residual_coefs) ** 2))


@dataclass(frozen=True)
class GroupedMoments:
    """Moments for disjoint groups of rows, which can be merged in any combination."""

    groups: dict[Hashable, Moments]
    width: int

    def total(self, *groups: Hashable) -> Moments:
        """Merge the moments of the given groups, ignoring groups with no rows."""
        group_moments = (self.groups[group] for group in groups if group in self.groups)
        return sum(group_moments, Moments.empty(self.width))


def compute_training_moments(
    claims: DataFrame, space: FeatureSpace, group: Column
) -> GroupedMoments:
    """Compute per-group moments of the features and ``loss``, skipping rows with invalid values."""
    labelled_df = claims.withColumns({"_group": group, "loss": finite_or_null("loss")})
    assembled_df = space.assemble(labelled_df, keep=["_group", "loss"])
    moments_by_group = collect_moments(
        assembled_df, col("_group"), concat("features", array("loss"))
    )
    return GroupedMoments(moments_by_group, len(space.names) + 1)


def fit_linear(
    claims: DataFrame, space: FeatureSpace, penalty: ElasticNet = ElasticNet()
) -> LinearModel:
    """Fit a single linear model to labelled claims."""
    return LinearModel.fit(
        space, compute_training_moments(claims, space, lit(0)).total(0), penalty
    )
