"""Tests per-source targets, unbiased pivotal sampling, and how closely a mix meets its targets."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimcast.llm import queries
from claimcast.llm.mixing import (
    assign_copies,
    mix_sources,
    pivotal_round,
    compute_source_targets,
)
from claimcast.operators import ordering
from claimcast.sources.tables import read_table, create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm import made_up

WEIGHTS = {"hot": 1, "small": 9, "repeated": 0.7, None: 0.01}
ROWS = [
    *((n, made_up.prose(n, 1 + n % 40), "hot") for n in range(400)),
    *((n, made_up.prose(n, 9), "small") for n in range(400, 405)),
    *[(500, made_up.prose(500, 20), "repeated")] * 150,
    *((None, made_up.prose(n, 10), None) for n in range(6)),
    (600, "has no weight", "unlisted"),
    (601, None, "hot"),
]


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining_words = sum(sizes.values()) - sum(capped.values())
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: Fraction(remaining_words * weights[s], remaining_weight)
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_targets_met(assigned_pdf) -> None:
    for _, group in assigned_pdf.groupby("source", dropna=False):
        target = group.target.iloc[0]
        sizes = group["size"]
        assert (group.source_size == sizes.sum()).all()
        assert abs((sizes * group.copies).sum() - target) <= sizes.max() / 2 + 1e-6
        assert (abs(group.copies[sizes > 0] - target / max(sizes.sum(), 1)) < 1).all()
        assert not group.copies[sizes == 0].any()


@given(st.lists(st.integers(0, 1000), max_size=9))
def test_targets_match_iterative_redistribution_of_excess(sizes):
    sizes = dict(enumerate(sizes))
    weights = queries.standard_weights(list(sizes))
    assert compute_source_targets(sizes, weights, 1.0, 3) == reference_mixing_targets(
        sizes, weights
    )


def test_pivotal_round_preserves_total_and_expected_values():
    fractions = [0.2, 0.9, 0.5, 0.35, 0.7]
    sizes = [40, 7, 7, 3, 1]
    draws = np.random.default_rng(1).random((20_000, 5)).tolist()
    outcomes = np.array([pivotal_round(fractions, sizes, row) for row in draws])
    assert outcomes @ sizes == pytest.approx(np.dot(fractions, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(fractions, abs=0.015)


def test_small_fan_in_meets_targets_regardless_of_partitioning(spark):
    documents_df = made_up.make_documents_df(spark, ROWS)
    assigned_df = assign_copies(documents_df, WEIGHTS, fan_in=5)
    assert assigned_df.count() == len(ROWS)
    assert_targets_met(assigned_df.toPandas())
    assert_same_rows(
        assigned_df, assign_copies(documents_df.repartition(7), WEIGHTS, fan_in=5)
    )
    assert {row.copies for row in assigned_df.where("source = 'small'").collect()} == {
        3
    }
    assert assigned_df.where("source = 'unlisted'").first().copies == 0


def test_mix_sources_replicates_rows_by_assigned_copy_count(spark):
    documents_df = made_up.with_colliding_columns(
        made_up.make_documents_df(spark, ROWS)
    )
    expected_counts = Counter()
    for row in assign_copies(documents_df, WEIGHTS).collect():
        expected_counts[row.doc_id, row.text, row.source] += row.copies
    expected_df = made_up.with_colliding_columns(
        made_up.make_documents_df(spark, list(expected_counts.elements()))
    )
    made_up.assert_input_columns_preserved(
        mix_sources(documents_df, WEIGHTS), expected_df, []
    )


def test_tie_breaking_is_independent_of_row_order_and_window_size(spark, monkeypatch):
    rows = [(None, "the same text", "web", f"page-{i}") for i in range(200)]

    def collect_sampled_urls(rows: list[tuple]) -> list[str]:
        documents_df = create_small_dataframe(
            spark, rows, "doc_id bigint, text string, source string, url string"
        )
        return sorted(
            row.url
            for row in mix_sources(documents_df, {"web": 1}, share=0.35).collect()
        )

    expected = collect_sampled_urls(rows)
    assert len(set(expected)) == len(expected) == 70
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 30)
    assert collect_sampled_urls(rows[::-1]) == expected


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assigned_df = assign_copies(odd_documents, queries.standard_weights)
    made_up.assert_input_columns_preserved(
        assigned_df, odd_documents, ["size", "source_size", "target", "copies"]
    )
    assert_targets_met(assigned_df.toPandas())
    assert mix_sources(no_documents, queries.standard_weights).isEmpty()


def test_source_mix_follows_standard_weights(spark, medium_dir):
    mixed_pdf = queries.source_mix(spark, medium_dir).toPandas()
    corpus = read_table(spark, medium_dir, "documents").collect()
    word_counts = {
        row.doc_id: len(made_up.split_on_whitespace(row.text)) for row in corpus
    }
    assert dict(zip(mixed_pdf.doc_id, mixed_pdf["size"])) == word_counts
    sizes = mixed_pdf.groupby("source")["size"].sum().to_dict()
    targets = reference_mixing_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sizes)}
    )
    assert list(mixed_pdf.target) == pytest.approx(
        [float(targets[s]) for s in mixed_pdf.source]
    )
    assert (mixed_pdf.taken == mixed_pdf["size"] * mixed_pdf.copies).all()
    assert_targets_met(mixed_pdf)
