"""Tests that batch tokenization matches per-text encoding. All texts are synthetic."""

import sys
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm.tokenizer import SPLIT_PATTERN, Tokenizer

REFERENCE_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
)
REFERENCE_WHITESPACE_PATTERN = r"\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def published():
    with pytest.MonkeyPatch.context() as patch:
        pattern = f"{REFERENCE_WORD_PATTERN}|{REFERENCE_WHITESPACE_PATTERN}"
        patch.setattr("claimcast.llm.tokenizer.SPLIT_PATTERN", pattern)
        return Tokenizer.load().encoding


@settings(deadline=None)
@given(texts=st.lists(st.text("'strevmldé1~.  \n\t\0 日𝐀", max_size=40), max_size=5))
def test_encoding_matches_published_split_pattern(tokenizer, published, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert encoded == [published.encode_ordinary(text) for text in texts]


def test_split_pattern_groups_words_in_one_branch_without_lookahead():
    assert (
        SPLIT_PATTERN == f"(?:{REFERENCE_WORD_PATTERN})|{REFERENCE_WHITESPACE_PATTERN}"
    )


@pytest.mark.parametrize(
    "texts", [[], [""], ["", "a", "", "a"], ["~", " ~ ~", "a\0 日本 ~ "]]
)
def test_empty_duplicate_and_edge_case_texts_match_encode_ordinary(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert encoded == [tokenizer.encoding.encode_ordinary(text) for text in texts]


def test_encode_does_not_allocate_a_python_string_per_word(tokenizer):
    words = [f" {i}" for i in range(20_000)]
    memory_peaks = []

    def spy_encode_to_numpy(text, **kwargs):
        memory_peaks.append(tracemalloc.get_traced_memory()[1])
        return tokenizer.encoding.encode_to_numpy(text, **kwargs)

    instrumented_tokenizer = replace(
        tokenizer, encoding=SimpleNamespace(encode_to_numpy=spy_encode_to_numpy)
    )
    texts = pa.array(["".join(words)])
    tracemalloc.start()
    try:
        instrumented_tokenizer.encode(texts)
    finally:
        tracemalloc.stop()
    assert max(memory_peaks) < sum(map(sys.getsizeof, words))
