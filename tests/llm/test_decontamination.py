"""Tests the benchmark-matching automaton against a brute-force n-gram search."""

import random
import re

import pytest

from claimcast.llm import queries
from claimcast.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_passages,
)
from claimcast.sources.tables import create_small_dataframe
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import made_up

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Synthetic benchmark questions and answers.
BENCHMARK_ITEMS = [
    (2, "Which río runs through the old town?", "The Ébro, of course"),
    (10, "a b a b", "c"),
    (10, None, "?!"),
    (11, "A, B; A", ""),
    (12, "c ab c ab c ab c ab c ab c ab c ab c", "é𝐀"),
    (3, "b a c", "a b a"),
]
# Size limits that produce a single automaton (1000) and a sharded index (40).
parametrize_index_sharding = pytest.mark.parametrize("max_bytes", [1000, 40])


def build_benchmark_index(spark, items, **kwargs) -> BenchmarkIndex:
    benchmark_df = create_small_dataframe(
        spark, items, "item_id bigint, question string, answer string"
    )
    return BenchmarkIndex.build(
        benchmark_df, ("question", "answer"), window=3, **kwargs
    )


def brute_force_overlap(text: str | None) -> tuple:
    matches = list(WORD_PATTERN.finditer(made_up.ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for field_words in (
            WORD_PATTERN.findall(made_up.ascii_lower(field)) for field in fields
        ):
            width = min(3, len(field_words))
            ngrams = {
                tuple(field_words[i : i + width])
                for i in range(len(field_words) - width + 1)
            }
            for start in range(len(words)) if width else ():
                if tuple(words[start : start + width]) in ngrams:
                    hit_positions.update(range(start, start + width))
                    item_ids.add(str(item_id))
    starts = [
        matches[pos].start()
        for pos in sorted(hit_positions)
        if pos - 1 not in hit_positions
    ]
    ends = [
        matches[pos].end()
        for pos in sorted(hit_positions)
        if pos + 1 not in hit_positions
    ]
    return len(words), len(hit_positions), sorted(item_ids), starts, ends


@parametrize_index_sharding
def test_hits_item_ids_and_spans_match_brute_force(spark, max_bytes):
    index = build_benchmark_index(spark, BENCHMARK_ITEMS, max_bytes=max_bytes)
    assert (len(index.parts) > 1) == (max_bytes == 40)
    rng = random.Random(1)
    fragments = ["a", "B", "c", "ab", "é𝐀", " ", " ", "--", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += ["a b", "a", "𝐀𝐁 «x» WHICH río--runs\nthrough it; the Ébro of"]
    rows = made_up.make_document_rows(texts) + made_up.EDGE_CASE_ROWS
    overlap_df = find_benchmark_passages(made_up.make_documents_df(spark, rows), index)
    actual_df = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "spans.start", "spans.end"
    )
    assert_same_rows(
        actual_df, [(doc_id, *brute_force_overlap(text)) for doc_id, text, _ in rows]
    )
    spans = overlap_df.where("doc_id = 302").first().spans
    assert [texts[-1][slice(*s)] for s in spans] == [
        "WHICH río--runs\nthrough",
        "the Ébro of",
    ]


@parametrize_index_sharding
def test_preserves_input_columns(spark, odd_documents, max_bytes):
    items = [(0, "found nowhere " * 2, "nor is this one"), (1, "one two", None)]
    index = build_benchmark_index(spark, items, max_bytes=max_bytes)
    added_columns = ["n_words", "n_hit", "item_ids", "spans"]
    made_up.assert_input_columns_preserved(
        find_benchmark_passages(odd_documents, index), odd_documents, added_columns
    )
    clean_df = odd_documents.where("doc_id IS NULL OR doc_id NOT IN (9004, 9005)")
    made_up.assert_input_columns_preserved(
        drop_contaminated(odd_documents, index), clean_df, []
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_documents, no_documents):
    assert drop_contaminated(
        odd_documents, build_benchmark_index(spark, [])
    ).count() == len(made_up.EDGE_CASE_ROWS)
    assert find_benchmark_passages(
        no_documents, build_benchmark_index(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert find_benchmark_passages(
        no_documents, build_benchmark_index(spark, BENCHMARK_ITEMS, max_bytes=80)
    ).isEmpty()


def test_raises_when_single_field_exceeds_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        build_benchmark_index(spark, BENCHMARK_ITEMS, max_bytes=20)


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    overlap_df = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, medium_dir)
    assert not overlap_df.where("contaminated").isEmpty()
