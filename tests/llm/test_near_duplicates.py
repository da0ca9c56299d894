"""Tests near-duplicate detection against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from claimcast.llm import bucket_links, queries
from claimcast.llm.components import connected_components
from claimcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from claimcast.llm.ragged import Ragged
from claimcast.llm.sketching import (
    EMPTY_BIN,
    compute_num_bands,
    place,
    compute_minhash_signatures,
)
from claimcast.sources.tables import create_small_dataframe
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import made_up
from tests.llm.made_up import prose, replace_words


def shingle_set(text: str | None) -> set:
    words = made_up.split_on_whitespace(made_up.ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def similar_pairs(sets: list[set], threshold: Fraction):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        n_common = len(a & b)
        if n_common and n_common >= threshold * (len(a) + len(b) - n_common):
            yield i, j


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    original = prose(1, 150)
    passage = prose(2, 90)
    long_text = prose(3, 500)
    edited = [
        replace_words(original, rng.sample(range(150), 1 + n % 5), f"e{n % 7}")
        for n in range(120)
    ]
    shared_prefix = [f"{passage} {prose(100 + n, 1 + n)}" for n in range(60)]
    sliding_windows = [
        " ".join(long_text.split()[start : start + 150]) for start in range(0, 350, 10)
    ]
    # Threshold boundary: two texts of 100 shingles, with prefixes sharing exactly 80 and 79.
    boundary_cases = [
        " ".join(prose(seed, 104).split()[:n])
        for seed in (4, 5)
        for n in (104, 88 - seed)
    ]
    texts = [
        original,
        original.upper(),
        *edited,
        *shared_prefix,
        *sliding_windows,
        *boundary_cases,
        *[prose(6)] * 150,
    ]
    rng.shuffle(texts)
    document_rows = (
        made_up.make_document_rows(texts)
        + made_up.EDGE_CASE_ROWS
        + [(None, original, "web")]
    )
    return sorted(document_rows, key=lambda row: (row[0] is None, row[0]))


@pytest.fixture(scope="module")
def groups(rows) -> list[int]:
    shingle_sets = [shingle_set(text) for _, text, _ in rows]
    return reference_connected_components(
        len(rows), similar_pairs(shingle_sets, Fraction(4, 5))
    )


def test_groups_match_all_pairs_comparison(spark, rows, groups):
    documents_df = made_up.with_colliding_columns(
        made_up.make_documents_df(spark, rows)
    )
    actual_df = find_near_duplicates(documents_df).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    expected = [
        (doc_id, len(shingle_set(text)), rows[group][0], doc_id == rows[group][0])
        for (doc_id, text, _), group in zip(rows, groups)
    ]
    assert_same_rows(actual_df, expected)


def test_keeps_exactly_one_row_per_group(spark, rows, groups):
    documents_df = made_up.with_colliding_columns(
        made_up.make_documents_df(spark, rows)
    )
    expected_df = made_up.make_documents_df(
        spark, [rows[group] for group in set(groups)]
    )
    made_up.assert_input_columns_preserved(
        drop_near_duplicates(documents_df),
        made_up.with_colliding_columns(expected_df),
        [],
    )


def test_tie_breaking_on_equal_id_and_text_is_independent_of_row_order(spark):
    tied_rows = [
        (1, made_up.prose(1), source) for source in ("books", None, "web", "news")
    ]
    forward_result, reversed_result = (
        drop_near_duplicates(made_up.make_documents_df(spark, rows)).collect()
        for rows in (tied_rows, tied_rows[::-1])
    )
    assert forward_result == reversed_result
    assert len(forward_result) == 1 and tuple(forward_result[0]) in tied_rows


def test_handles_empty_input_and_rejects_zero_threshold(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(no_documents, threshold=0)


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    actual_df = queries.near_duplicates(spark, medium_dir)
    assert_matches_sql(actual_df, queries.NEAR_DUPLICATE_GROUPS_SQL, medium_dir)


def test_tiled_comparison_finds_all_components_in_multi_block_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(bucket_links, "BLOCK_SETS", 9)
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randint(6, 10))) for _ in range(90)]
    members = [(0, node, len(values), 1) for node, values in enumerate(sets)]
    components_df = bucket_links.find_similarity_components(
        create_small_dataframe(
            spark, members, "bucket long, node long, n_shingles long, centrality long"
        ),
        create_small_dataframe(
            spark, enumerate(map(sorted, sets)), "node long, shingles array<long>"
        ),
        Fraction(3, 4),
    )
    expected = reference_connected_components(
        len(sets), similar_pairs(sets, Fraction(3, 4))
    )
    assert 5 < len(set(expected)) < 70
    assert_same_rows(
        components_df, [pair for pair in enumerate(expected) if pair[0] != pair[1]]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(400), 400)
    edges = [*pairwise(nodes[:100]), *((nodes[100], node) for node in nodes[100:200])]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(120)]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "node bigint, other bigint")
    )
    expected = enumerate(reference_connected_components(400, edges))
    assert_same_rows(components_df, [pair for pair in expected if pair[0] != pair[1]])


def test_early_stopping_matches_signatures_from_all_rounds():
    set_sizes = np.array([0, 1, 2, 7, 500])
    n_bins = 24
    elements = np.random.default_rng(1).integers(0, 2**64, set_sizes.sum(), np.uint64)
    sets = Ragged.from_lengths(elements, set_sizes)
    expected = np.full((len(sets), n_bins), EMPTY_BIN)
    for bins, values in zip(expected, sets):
        for round_index in range(2 * n_bins):
            np.minimum.at(
                bins, *place(values, np.array([round_index], np.uint64), n_bins)
            )
    assert (compute_minhash_signatures(sets, n_bins) == expected).all()
    assert (expected[1:] != EMPTY_BIN).all()


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_jaccard_estimates_are_at_least_as_precise_as_classic_minhash(union):
    elements = np.random.default_rng(union).integers(0, 2**64, (300, union), np.uint64)
    subsets = elements[:, union // 10 :], elements[:, : -union // 10]
    left, right = (
        compute_minhash_signatures(
            Ragged.from_lengths(s.ravel(), [s.shape[1]] * 300), 180
        )
        for s in subsets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 180)


def test_num_bands_is_minimum_that_meets_false_negative_rate():
    n_bands = compute_num_bands(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** n_bands <= 1e-6 < (1 - 0.85**6) ** (n_bands - 1)
    assert compute_num_bands(1.0, 6, 1e-6) == 1
