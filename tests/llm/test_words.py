"""Tests that vectorized batch operations match processing one text at a time."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm.columns import slice_by_size
from claimcast.llm.ragged import Ragged
from claimcast.llm.words import hash_text_shingles
from tests.llm.made_up import ascii_lower, split_on_whitespace

TEXTS = st.lists(st.text("aAbé\0 \n", max_size=40), max_size=6)
LISTS = st.lists(st.lists(st.integers(1, 5), max_size=6), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes_per_text = hash_text_shingles(
        Ragged.from_strings(pa.array(["x", *texts])[1:]), width
    )
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        pairs.update(
            zip((tuple(words[i : i + width]) for i in starts), hashes, strict=True)
        )
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@settings(deadline=None)
@given(LISTS)
def test_ragged_operations_respect_list_boundaries(lists):
    ragged = Ragged.from_arrow(pa.array(lists, pa.list_(pa.int64())))

    def to_pylist(result: Ragged) -> list:
        return result.to_arrow().to_pylist()

    assert to_pylist(ragged.distinct()) == [sorted(set(values)) for values in lists]
    assert ragged.reduce(np.add).tolist() == [sum(values) for values in lists]
    assert to_pylist(ragged.holding(ragged.shifted(2))) == [
        [0, 0, *v][: len(v)] for v in lists
    ]
    assert to_pylist(ragged.holding(ragged.shifted(-2))) == [
        [*v, 0, 0][2:] for v in lists
    ]


def test_slice_by_size_covers_all_items_including_oversized():
    slices = list(slice_by_size(np.array([3, 3, 3, 50, 1, 1]), 6))
    assert slices == [slice(0, 3), slice(3, 6)]
