"""Test the linear model queries against reference fits computed locally from the raw rows."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from claimcast.queries import feeds, linear_models, streams
from claimcast.schema import CONTINUOUS
from tests import by_hand


@dataclass
class LinearModelInputs:
    train: pd.DataFrame
    validation: pd.DataFrame
    test: pd.DataFrame
    names: list[str]
    labels: dict[str, list[str]]

    def fit(self, claims, names=None, **penalty):
        x = by_hand.build_design_matrix(claims, names or self.names, self.labels)
        return by_hand.fit_elastic_net(x, claims.loss, **penalty)

    def predict(self, claims, weights, names=None):
        return (
            by_hand.build_design_matrix(claims, names or self.names, self.labels)
            @ weights
        )

    def rmse(self, claims, weights, names=None):
        return by_hand.rmse(self.predict(claims, weights, names), claims.loss)

    def fold_errors(self, **penalty):
        fold = np.floor(by_hand.uniform("fold", self.train.id) * 10)
        fold_weights = [self.fit(self.train[fold != k], **penalty) for k in range(10)]
        return [
            self.rmse(self.train[fold == k], weights)
            for k, weights in enumerate(fold_weights)
        ]


@pytest.fixture(scope="module")
def inputs(medium_dir):
    labelled, test = (
        by_hand.read(medium_dir, name) for name in ("train_claims", "test_claims")
    )
    names = by_hand.feature_names(test)
    labels = by_hand.build_vocabularies(labelled, test)
    return LinearModelInputs(
        *by_hand.split_train_validation(labelled), test, names, labels
    )


@pytest.fixture(scope="module")
def weights(inputs):
    return inputs.fit(inputs.train)


@pytest.fixture(scope="module")
def scored_test(inputs, weights):
    return np.sort(
        inputs.predict(by_hand.filter_complete_rows(inputs.test, inputs.names), weights)
    )


def test_coefficients_match_reference(spark, medium_dir, inputs, weights):
    actual = linear_models.linear_coefficients(spark, medium_dir).toPandas()
    assert list(actual.term) == ["intercept", *inputs.names]
    assert set(actual.n_train) == {len(inputs.train)}
    assert actual.weight.to_numpy() == pytest.approx(weights, abs=0.5)


def test_job_scores_every_valid_claim(spark, medium_dir, inputs, weights, scored_test):
    by_split = dict(
        list(linear_models.linear_job(spark, medium_dir).toPandas().groupby("split"))
    )
    assert by_split["test"].label.isna().all()
    assert np.sort(by_split["test"].prediction) == pytest.approx(scored_test, abs=0.5)
    for split, claims in (("train", inputs.train), ("validation", inputs.validation)):
        actual = by_split[split].sort_values(["id", "label"])
        expected = claims.sort_values(["id", "loss"])
        assert list(actual.label) == list(expected.loss)
        assert actual.prediction.to_numpy() == pytest.approx(
            inputs.predict(expected, weights), abs=0.5
        )


def test_run_report_matches_reference(spark, medium_dir, inputs, weights):
    rows = linear_models.linear_run_report(spark, medium_dir).collect()
    expected = {
        "sample": {"train": 1, "test": 1},
        "count": {
            split: len(getattr(inputs, split))
            for split in ("train", "validation", "test")
        },
        "param": dict(
            max_iter=1000,
            num_folds=10,
            reg_param=0.001,
            elastic_net_param=0.001,
            tol=1e-6,
        ),
    }
    for split, claims in (("train", inputs.train), ("validation", inputs.validation)):
        predicted = inputs.predict(claims, weights)
        loss = claims.loss.to_numpy()
        mse = np.mean((predicted - loss) ** 2)
        expected[split] = {
            "mse": mse,
            "rmse": np.sqrt(mse),
            "mae": np.mean(np.abs(predicted - loss)),
            "r2": 1 - mse / loss.var(),
            "explained_variance": np.mean((predicted - loss.mean()) ** 2),
        }
    flattened = {
        (s, name): value
        for s, entries in expected.items()
        for name, value in entries.items()
    }
    assert {(row.section, row.name): row.figure for row in rows} == pytest.approx(
        flattened, rel=1e-5
    )


def test_reloaded_model_gives_identical_predictions(spark, medium_dir, scored_test):
    actual = linear_models.save_reload_score(spark, medium_dir).toPandas()
    assert list(actual.loss) == list(actual.fitted_loss)
    assert np.sort(actual.loss) == pytest.approx(scored_test, abs=0.5)


def test_reloaded_spark_ml_pipeline_matches_reference(spark, medium_dir, scored_test):
    actual = linear_models.score_saved_model(spark, medium_dir).toPandas()
    assert np.sort(actual.loss) == pytest.approx(scored_test, abs=25)


def test_cross_validation_matches_reference(spark, medium_dir, inputs):
    actual = (
        linear_models.linear_cross_validation(spark, medium_dir)
        .orderBy("fold")
        .toPandas()
    )
    assert actual.n_rows.sum() == len(inputs.train)
    assert list(actual.rmse) == pytest.approx(inputs.fold_errors(), rel=1e-5)
    assert list(actual.mean_rmse) == pytest.approx([actual.rmse.mean()] * 10)


def test_grid_search_flags_lowest_rmse_as_best(spark, medium_dir, inputs):
    rows = (
        linear_models.linear_grid_search(spark, medium_dir)
        .orderBy("mean_rmse")
        .collect()
    )
    assert [row.is_best for row in rows] == [True] + [False] * 5
    errors = inputs.fold_errors(strength=rows[0].strength, l1_share=rows[0].l1_share)
    assert rows[0].mean_rmse == pytest.approx(np.mean(errors), rel=1e-5)


def test_regression_reports_train_and_validation_metrics(
    spark, medium_dir, inputs, weights
):
    rows = linear_models.linear_regression(spark, medium_dir).orderBy("split").collect()
    for row, claims in zip(rows, (inputs.train, inputs.validation), strict=True):
        rmse = inputs.rmse(claims, weights)
        expected = len(claims), rmse, 1 - rmse**2 / claims.loss.var(ddof=0)
        assert (row.n_rows, row.rmse, row.r2) == pytest.approx(expected, rel=1e-5)


def test_batch_scoring_returns_every_claim(spark, medium_dir, inputs, scored_test):
    actual = linear_models.batch_score(spark, medium_dir).toPandas()
    assert len(actual) == len(inputs.test)
    assert np.sort(actual.loss.dropna()) == pytest.approx(scored_test, abs=0.5)


def test_spark_ml_pipeline_scores_validation_claims(spark, medium_dir, inputs, weights):
    actual = (
        linear_models.fit_workflow(spark, medium_dir)
        .toPandas()
        .sort_values(["id", "loss"])
    )
    claims = inputs.validation.sort_values(["id", "loss"])
    assert list(actual.loss) == list(claims.loss)
    assert actual.prediction.to_numpy() == pytest.approx(
        inputs.predict(claims, weights), abs=25
    )


def test_cross_validation_summary_matches_reference(spark, medium_dir, inputs):
    errors = inputs.fold_errors()
    actual = tuple(linear_models.cross_validate(spark, medium_dir).first())
    assert actual == pytest.approx((10, np.mean(errors), np.std(errors)), rel=1e-4)


def test_candidate_with_lowest_mean_rmse_is_refitted(spark, medium_dir, inputs):
    scores = linear_models.grid_search(spark, medium_dir).orderBy("fold").toPandas()
    by_candidate = scores.groupby(["strength", "l1_share"]).rmse
    assert list(by_candidate.size()) == [10] * 6
    strength, l1_share = best_params = by_candidate.mean().idxmin()
    errors = inputs.fold_errors(strength=strength, l1_share=l1_share)
    assert list(by_candidate.get_group(best_params)) == pytest.approx(errors, rel=1e-5)

    refitted = linear_models.best_model_refit(spark, medium_dir).toPandas()
    assert set(zip(refitted.strength, refitted.l1_share)) == {best_params}
    expected = inputs.fit(inputs.train, strength=strength, l1_share=l1_share)
    assert refitted.weight.to_numpy() == pytest.approx(expected, abs=0.5)


def test_learning_curve_matches_reference(spark, medium_dir, inputs):
    rows = linear_models.learning_curve(spark, medium_dir).collect()
    assert [row.percent for row in rows] == [25, 50, 75, 100]
    for percent, *metrics in rows:
        sample = inputs.train[
            by_hand.uniform("sample", inputs.train.id) < percent / 100
        ]
        fitted_weights = inputs.fit(sample)
        expected = (
            len(sample),
            inputs.rmse(sample, fitted_weights),
            inputs.rmse(inputs.validation, fitted_weights),
        )
        assert metrics == pytest.approx(expected, rel=1e-4)


def test_lasso_path_gives_excluded_features_exactly_zero_weight(
    spark, medium_dir, inputs
):
    path = linear_models.lasso_path(spark, medium_dir).toPandas()
    assert set(path.strength) == {1000, 300, 100, 30, 10, 1}
    for strength, actual in path.groupby("strength"):
        expected = inputs.fit(inputs.train, strength=strength, l1_share=1)
        assert list(actual.weight == 0) == list(expected == 0)
        assert actual.weight.to_numpy() == pytest.approx(expected, abs=0.01)


def test_top_features_refit_matches_reference(spark, medium_dir, inputs):
    nodes = by_hand.read(medium_dir, "saved_trees").query("model_name == 'gbt'")
    importances = (
        (nodes.gain * nodes.n_rows)
        .groupby(nodes.feature)
        .sum()
        .sort_values(ascending=False)
    )
    rows = linear_models.top_features_refit(spark, medium_dir).collect()
    assert [row.top_k for row in rows] == [5, 10, 20, 40]
    for top_k, names, *errors in rows:
        assert names == list(importances.index[:top_k])
        fitted_weights = inputs.fit(inputs.train, names)
        expected = [
            inputs.rmse(split, fitted_weights, names)
            for split in (inputs.train, inputs.validation)
        ]
        assert errors == pytest.approx(expected, rel=1e-5)


def test_segment_models_match_least_squares(spark, awkward_dir):
    claims = by_hand.read(awkward_dir, "train_claims")
    segments = by_hand.filter_complete_rows(
        claims, ["cat116", "loss", *CONTINUOUS]
    ).groupby("cat116")
    rows = linear_models.segment_linear_models(spark, awkward_dir).collect()
    assert {row.cat116: row.n_rows for row in rows} == segments.size()[
        lambda n: n >= 30
    ].to_dict()
    for row in rows:
        segment_claims = segments.get_group(row.cat116)
        x = by_hand.build_design_matrix(segment_claims, list(CONTINUOUS), {})
        for weights in (
            np.linalg.lstsq(x, segment_claims.loss)[0],
            [row.intercept, *row.weights],
        ):
            assert row.rmse == pytest.approx(
                by_hand.rmse(x @ weights, segment_claims.loss)
            )


def load_deployed_model_data(data_dir, claims):
    """Return the valid claims, their design matrix and the deployed linear model's terms."""
    names = by_hand.feature_names(claims)
    terms = (
        by_hand.read(data_dir, "saved_linear")
        .set_index("term")
        .loc[["intercept", *names]]
    )
    x = by_hand.build_design_matrix(claims, names, terms.labels.dropna().to_dict())
    is_valid = np.isfinite(x).all(axis=1) & np.isfinite(claims.loss.to_numpy())
    return claims[is_valid], x[is_valid], terms


def test_retraining_with_settled_claims(spark, medium_dir):
    def read_latest_messages(feed_name, event_time_col):
        messages = by_hand.read(medium_dir, feed_name).dropna(
            subset=["id", event_time_col]
        )
        return messages.sort_values([event_time_col, "message_id"]).drop_duplicates(
            "id", keep="last"
        )

    settled = read_latest_messages("claim_feed", "sent_at").merge(
        read_latest_messages("loss_feed", "settled_at"), on="id"
    )
    labelled = by_hand.read(medium_dir, "train_claims")
    all_claims = pd.concat([labelled, settled[labelled.columns]]).dropna(subset="id")
    claims, x, terms = load_deployed_model_data(medium_dir, all_claims)
    is_train = by_hand.uniform("split", claims.id) < 0.75
    new_weights = by_hand.fit_elastic_net(x[is_train], claims.loss[is_train])
    errors = [
        by_hand.rmse(x[~is_train] @ w, claims.loss[~is_train])
        for w in (terms.weight, new_weights)
    ]

    *metrics, promoted = feeds.retrain_with_settled_claims(spark, medium_dir).first()
    assert metrics == pytest.approx(
        [is_train.sum(), (~is_train).sum(), *errors], rel=1e-5
    )
    assert promoted == (errors[1] < errors[0])


def test_streaming_fit_matches_least_squares(spark, awkward_dir):
    claims, x, terms = load_deployed_model_data(
        awkward_dir, by_hand.read(awkward_dir, "train_claims")
    )
    expected_rmse = by_hand.rmse(x @ np.linalg.lstsq(x, claims.loss)[0], claims.loss)
    actual = streams.stream_linear_fit(spark, awkward_dir).toPandas().set_index("term")
    assert set(actual.n_rows) == {len(claims)}
    assert list(actual.rmse) == pytest.approx([expected_rmse] * len(terms))
    assert by_hand.rmse(x @ actual.weight[terms.index], claims.loss) == pytest.approx(
        expected_rmse
    )
