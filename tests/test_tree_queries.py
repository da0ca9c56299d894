"""Tests for the tree queries with full-size hyperparameters, against pandas reference results."""

import numpy as np
import pandas as pd
import pytest
from claimcast.queries import categories
from claimcast.schema import EXCLUDED_COLUMNS
from tests import by_hand


@pytest.fixture(scope="module")
def splits(medium_dir) -> dict[str, pd.DataFrame]:
    train, validation = by_hand.split_train_validation(
        by_hand.read(medium_dir, "train_claims")
    )
    test = by_hand.read(medium_dir, "test_claims")
    test = by_hand.filter_complete_rows(test, by_hand.feature_names(test))
    return {"train": train, "validation": validation, "test": test}


@pytest.fixture(scope="module")
def strongest_features(splits) -> set[str]:
    """Return the two features whose best single split gives the largest variance reduction."""
    train = splits["train"]
    centered_loss = train.loss - train.loss.mean()

    def compute_best_gain(name: str) -> float:
        stats = centered_loss.groupby(train[name]).agg(["sum", "size", "mean"])
        left = (
            (stats.sort_values("mean") if name.startswith("cat") else stats)
            .cumsum()
            .iloc[:-1]
        )
        return max(
            left["sum"] ** 2 / (left["size"] * (len(train) - left["size"])), default=0
        )

    return set(sorted(by_hand.feature_names(train), key=compute_best_gain)[-2:])


def r2(predictions, losses) -> float:
    return 1 - by_hand.rmse(predictions, losses) ** 2 / np.var(np.asarray(losses))


def predict_by_tree_traversal(nodes: list, claims: pd.DataFrame) -> np.ndarray:
    predictions = np.zeros(len(claims))
    for node in sorted(nodes):
        if node.node_no == 1:
            node_rows = {1: np.arange(len(claims))}
        rows = node_rows[node.node_no]
        if node.feature is None:
            predictions[rows] += node.tree_weight * node.node_value
        else:
            values = claims[node.feature].to_numpy()[rows]
            left_values = node.left_values
            left = (
                np.isin(values, left_values)
                if left_values
                else values <= node.threshold
            )
            node_rows[2 * node.node_no], node_rows[2 * node.node_no + 1] = (
                rows[left],
                rows[~left],
            )
    return predictions


def test_drops_high_cardinality_columns(spark, awkward_dir):
    claims = by_hand.read(awkward_dir, "train_claims")
    high_cardinality = {
        col for col in claims if col.startswith("cat") and claims[col].nunique() > 23
    }
    actual = categories.drop_high_cardinality(spark, awkward_dir)
    assert "cat5" in high_cardinality and actual.count() == len(claims)
    assert actual.columns == [
        col for col in claims if col not in {*high_cardinality, *EXCLUDED_COLUMNS}
    ]
