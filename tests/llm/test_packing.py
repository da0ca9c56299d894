"""Tests best-fit-decreasing packing and that every text round-trips through packed sequences."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm import queries
from claimcast.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    to_token_matrix,
    write_sequences,
)
from claimcast.sources.tables import read_table
from tests.llm import made_up


def unpack(sequences: pa.Table, tokenizer) -> Counter:
    """Validate each sequence's layout and return counts of the decoded (doc_id, text) pairs."""
    chunks_by_doc = defaultdict(dict)
    matrices = to_token_matrix(sequences), to_token_matrix(sequences, "position_ids")
    for row, ids, positions in zip(sequences.to_pylist(), *matrices):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row[
            "n_tokens"
        ] <= len(ids)
        assert set(ids[row["n_tokens"] :]) <= {tokenizer.end_of_text}
        assert not positions[row["n_tokens"] :].any()
        segments = (
            pairwise(row["cu_seqlens"]),
            row["doc_ids"],
            row["doc_nos"],
            row["doc_offsets"],
        )
        for (start, end), doc_id, doc_no, offset in zip(*segments, strict=True):
            assert positions[start:end].tolist() == list(range(end - start))
            chunks_by_doc[row["shard"], doc_no, doc_id][offset] = ids[start:end]
    document_counts = Counter()
    for (_, _, doc_id), chunks in chunks_by_doc.items():
        tokens = np.concatenate([chunks[offset] for offset in sorted(chunks)])
        assert sorted(chunks) == list(range(0, len(tokens), matrices[0].shape[1]))
        assert np.flatnonzero(tokens == tokenizer.end_of_text).tolist() == [
            len(tokens) - 1
        ]
        document_counts[doc_id, tokenizer.decode(tokens)] += 1
    return document_counts


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 33))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in bin_loads if load + size <= capacity]
        if feasible_loads:
            bin_loads.remove(max(feasible_loads))
        bin_loads.append(max(feasible_loads, default=0) + size)
    bins = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(bins.values) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(
        bin_loads
    )


@settings(deadline=None)
@given(texts=st.lists(st.text("as'é1~. \n\u00a0日", max_size=30), max_size=5))
def test_deduplicated_word_encoding_matches_encode_ordinary(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert encoded == [tokenizer.encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("length", [64, 70_000])
def test_edge_case_rows_round_trip_through_files(
    odd_documents, tokenizer, tmp_path, length
):
    packed_df = pack_documents(odd_documents, tokenizer, length, pool_tokens=500)
    written = write_sequences(packed_df, f"{tmp_path}/packed").toArrow()
    assert unpack(written, tokenizer) == Counter(
        (i, text or "") for i, text, _ in made_up.EDGE_CASE_ROWS
    )
    assert len(written.group_by(["shard", "sequence_no"]).aggregate([])) == len(written)
    with pytest.raises(FileExistsError):
        write_sequences(packed_df, f"{tmp_path}/packed")


def test_empty_input_returns_no_sequences(no_documents, tokenizer, tmp_path):
    assert write_sequences(
        pack_documents(no_documents, tokenizer), f"{tmp_path}/none"
    ).isEmpty()


def test_corpus_is_packed_losslessly_with_low_padding(spark, medium_dir, tokenizer):
    sequences = queries.packed_sequences(spark, medium_dir).toArrow()
    corpus = (
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert unpack(sequences, tokenizer) == Counter(map(tuple, corpus))
    assert np.mean(sequences["n_tokens"]) > 0.99 * 2048
