"""Regression tree tests, with a reference that searches all candidate splits in exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, lit

from claimcast.models.regression_tree import grow_tree
from tests import by_hand
from tests.compare import assert_same_rows


def build_reference_tree(claims: pd.DataFrame) -> list[tuple]:
    columns = {name: claims[name].to_numpy() for name in by_hand.feature_names(claims)}
    loss_cents = np.rint(claims.loss.to_numpy() * 100).astype(np.int64)
    ranks = [math.ceil(Fraction(k * len(claims), 23)) for k in range(1, 23)]

    def mean_loss(mask):
        return Fraction(int(loss_cents[mask].sum()), int(mask.sum()))

    def get_candidate_splits(name, mask):
        values = columns[name]
        if name.startswith("cont"):
            ordered = np.sort(values)
            return [
                (ordered[rank - 1], None, values <= ordered[rank - 1]) for rank in ranks
            ]
        levels = sorted(
            set(values[mask]), key=lambda v: (mean_loss(mask & (values == v)), v)
        )
        return [
            (None, sorted(levels[:k]), np.isin(values, levels[:k]))
            for k in range(1, len(levels))
        ]

    def build_subtree(node_no, mask):
        best_gain = 0
        best_split = (None, None, None)
        child_masks = ()
        for name in columns if node_no < 2**5 else ():
            for threshold, left_values, split_mask in get_candidate_splits(name, mask):
                left = mask & split_mask
                right = mask & ~split_mask
                if min(left.sum(), right.sum()) >= 20:
                    gain = (
                        int(left.sum() * right.sum())
                        * (mean_loss(left) - mean_loss(right)) ** 2
                    )
                    if gain > best_gain:
                        best_gain, child_masks = gain, (left, right)
                        best_split = name, threshold, left_values
        yield node_no, int(mask.sum()), float(mean_loss(mask)) / 100, *best_split
        for child_no, child_mask in enumerate(child_masks, start=2 * node_no):
            yield from build_subtree(child_no, child_mask)

    return list(build_subtree(1, np.ones(len(claims), bool)))


def test_split_ties_are_broken_by_feature_order(narrow_claims, narrow_space):
    tied_df = narrow_claims.withColumn("cont2", (col("cat1") == "A").cast("double"))
    for features in (["cat1", "cont2"], ["cont2", "cat1"]):
        root = grow_tree(tied_df, narrow_space.select(features), max_depth=1).first()
        assert root.feature == features[0]


def test_constant_loss_produces_single_leaf(narrow_claims, narrow_space):
    tree = grow_tree(narrow_claims.withColumn("loss", lit(0.1)), narrow_space)
    assert_same_rows(tree, [(1, 600, 0.1, None, None, None)])
