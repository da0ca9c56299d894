"""Detect benchmark passages in documents in a single scan with an Aho-Corasick automaton.

Texts are normalised to words: runs of digits, letters and non-ASCII characters, with A-Z
lowercased. Each word is encoded as three symbols derived from its index in the benchmark
vocabulary. This halves the automaton's size and maps each match position to the word it ends on.

A benchmark too large for a single broadcast is split into parts and matched with one scan per part,
which gives the same result.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from claimcast.llm.columns import (
    broadcast_model,
    clean_text,
    apply_text_udf,
    temp_column_name,
    expand_struct,
)
from claimcast.llm.ragged import Ragged
from claimcast.llm.words import LETTERS_AND_DIGITS, Words, in_byte_class, lower_ascii
from claimcast.operators.ordering import with_running_totals
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize

_SYMBOLS_PER_WORD = 3
_COUNT_FIELDS = "n_words bigint, n_hit bigint"
_SPANS_FIELD = "spans array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark ``item_id`` and ``text`` rows, split into ``parts`` that each fit one automaton."""

    parts: Sequence[DataFrame]
    window: int

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        fields: Sequence[str] = ("text",),
        window: int = 10,
        max_bytes: int = 4 * 2**20,
    ) -> "BenchmarkIndex":
        """Index every n-gram of ``window`` words in ``fields``, such as question and answer.

        A shorter field is indexed as a single n-gram; null fields and fields without words are
        skipped. Rows with the same ``item_id``, including null, are treated as one item.

        Each automaton is broadcast and can be up to 200 times the size of its texts, so a new part
        starts once the current one reaches ``max_bytes``. Raises ``ValueError`` only if a single
        field exceeds that limit.
        """
        texts = (
            benchmark.select(
                clean_text("item_id").alias("item_id"),
                explode(array(*map(clean_text, fields))).alias("text"),
            )
            .distinct()
            .withColumn("size", octet_length("item_id") + octet_length("text"))
        )
        total_bytes, max_field_bytes = texts.agg(
            zeroifnull(F.sum("size")), F.max("size")
        ).first()
        if total_bytes <= max_bytes:
            return cls([texts], window)
        if max_field_bytes > max_bytes:
            raise ValueError(
                f"One field has {max_field_bytes:,} bytes, more than max_bytes={max_bytes:,}"
            )
        part_col = expr(f"(size_through - size) DIV {max_bytes}").alias("part")
        ordered = with_running_totals(texts, [], ["item_id", "text"], ["size"])
        partitioned = materialize(ordered.select("item_id", "text", part_col))
        n_parts = partitioned.agg(F.max("part")).first()[0] + 1
        return cls(
            [partitioned.where(col("part") == part_id) for part_id in range(n_parts)],
            window,
        )


@dataclass(frozen=True)
class _Matcher:
    """An automaton that returns n-gram ids, with each n-gram's word count and benchmark items."""

    vocabulary: pa.Array
    automaton: ahocorasick.Automaton
    widths: np.ndarray
    items: Ragged
    item_ids: pa.Array

    @classmethod
    def build(cls, part: DataFrame, window: int) -> "_Matcher":
        table = part.select("item_id", "text").toArrow().sort_by("item_id")
        items = table["item_id"].combine_chunks().dictionary_encode()
        words, word_strings = _normalise_words(
            Ragged.from_strings(table["text"].combine_chunks())
        )
        vocabulary = word_strings.unique()
        symbols = _encode_as_symbols(word_strings, vocabulary)
        bounds = words.starts.offsets * _SYMBOLS_PER_WORD

        ngram_items = defaultdict(set)
        for item, start, end in zip(items.indices.to_pylist(), bounds, bounds[1:]):
            size = min(window * _SYMBOLS_PER_WORD, end - start)
            for offset in (
                range(start, end - size + 1, _SYMBOLS_PER_WORD) if size else ()
            ):
                ngram_items[symbols[offset : offset + size]].add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, pattern in enumerate(ngram_items):
            automaton.add_word(pattern, ngram_id)
        automaton.make_automaton()
        widths = np.array(
            [len(pattern) // _SYMBOLS_PER_WORD for pattern in ngram_items], np.int64
        )
        flat_items = np.array(
            [item for item_set in ngram_items.values() for item in item_set], np.int64
        )
        items_by_ngram = Ragged.from_lengths(
            flat_items, [len(item_set) for item_set in ngram_items.values()]
        )
        return cls(vocabulary, automaton, widths, items_by_ngram, items.dictionary)


def find_benchmark_passages(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every row.

    ``n_hit`` counts the words covered by a matching benchmark n-gram. ``item_ids`` lists the items
    those n-grams come from, as sorted strings. ``spans`` holds the runs of matched words as
    ``start`` and exclusive ``end`` code point offsets into the original text. A single-part index
    needs no shuffle.

    A null text has no words. Rows are evaluated independently, so null ids, duplicate rows and
    empty input need no special handling.
    """
    if len(index.parts) == 1:
        return expand_struct(
            documents, _match_passages(_broadcast_matcher(index.parts[0], index.window))
        )
    match_col = temp_column_name()
    matches = _match_index_parts(documents, index).select(struct("*").alias(match_col))
    join_condition = _text_digest() == col(match_col)["digest"]
    joined = documents.join(broadcast_if_small(matches), join_condition, "left")
    item_ids, spans = (
        coalesce(col(match_col)[name], array()) for name in ("item_ids", "spans")
    )
    merged = apply_text_udf(_merge_spans, f"{_COUNT_FIELDS}, {_SPANS_FIELD}", spans)
    fields = merged["n_words"], merged["n_hit"], item_ids, merged["spans"]
    names = "n_words", "n_hit", "item_ids", "spans"
    return joined.withColumns(dict(zip(names, fields))).drop(match_col)


def drop_contaminated(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the rows that match no benchmark n-gram, unchanged."""
    if len(index.parts) == 1:
        return documents.where(
            _match_passages(_broadcast_matcher(index.parts[0], index.window))["n_hit"]
            == 0
        )
    digest_col = temp_column_name()
    matches = _match_index_parts(documents, index).select(
        col("digest").alias(digest_col)
    )
    return documents.join(
        broadcast_if_small(matches), _text_digest() == col(digest_col), "left_anti"
    )


def _broadcast_matcher(part: DataFrame, window: int) -> Broadcast:
    return broadcast_model(part.sparkSession, _Matcher.build(part, window))


def _match_passages(matcher: Broadcast) -> Column:
    return apply_text_udf(
        partial(_scan_texts, matcher),
        f"{_COUNT_FIELDS}, item_ids array<string>, {_SPANS_FIELD}",
    )


def _text_digest() -> Column:
    return unhex(sha2(clean_text(), 256))


def _match_index_parts(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return each matched text's ``digest``, with its ``item_ids`` and ``spans`` from all parts.

    Each part's matches are materialized before its broadcast is destroyed, so only one automaton is
    in memory at a time.
    """
    part_matches = []
    for part in index.parts:
        matcher = _broadcast_matcher(part, index.window)
        # A plain filter would be pushed below the projection, scanning each text twice.
        match_or_empty = F.filter(
            array(_match_passages(matcher)), lambda passages: passages["n_hit"] > 0
        )
        matches = documents.select(
            _text_digest().alias("digest"), inline(match_or_empty)
        )
        part_matches.append(materialize(matches))
        matcher.destroy()
    item_ids, spans = (flatten(collect_set(name)) for name in ("item_ids", "spans"))
    return materialize(
        reduce(DataFrame.union, part_matches)
        .groupBy("digest")
        .agg(
            array_sort(array_distinct(item_ids)).alias("item_ids"), spans.alias("spans")
        )
    )


def _normalise_words(texts: Ragged) -> tuple[Words, pa.Array]:
    """Split texts into words and return their positions and normalised strings."""
    words = Words.split(lower_ascii(texts), LETTERS_AND_DIGITS)
    word_bytes = words.data[in_byte_class(words.data, LETTERS_AND_DIGITS)]
    return words, Ragged.from_lengths(word_bytes, words.sizes).to_strings()


def _encode_as_symbols(words: pa.Array, vocabulary: pa.Array) -> str:
    """Encode each word's vocabulary index as a fixed-width sequence of symbols.

    Each digit position uses a disjoint symbol range, so a match cannot start inside a word.
    """
    codes = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
    base = int(len(vocabulary) ** (1 / _SYMBOLS_PER_WORD)) + 2
    digits = [
        codes // base**position % base + base * position
        for position in range(_SYMBOLS_PER_WORD)
    ]
    return (np.column_stack(digits) + 1).astype("<u2").tobytes().decode("utf-16-le")


def _scan_texts(shared: Broadcast, strings: pa.Array) -> dict:
    matcher = shared.value
    texts = Ragged.from_strings(strings)
    words, word_strings = _normalise_words(texts)
    symbols = _encode_as_symbols(word_strings, matcher.vocabulary)
    matches = matcher.automaton.iter(symbols) if len(matcher.items) else ()
    match_ends, ngram_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
    last_word = match_ends // _SYMBOLS_PER_WORD
    text_indices = words.starts.owners()
    first_word = last_word - matcher.widths[ngram_ids] + 1
    in_same_text = text_indices[first_word] == text_indices[last_word]
    first_word = first_word[in_same_text]
    last_word = last_word[in_same_text]
    ngram_ids = ngram_ids[in_same_text]

    ngrams_by_text = Ragged(
        ngram_ids, np.searchsorted(last_word, words.starts.offsets)
    ).distinct()
    items = Ragged.from_arrow(matcher.items.to_arrow().take(ngrams_by_text.values))
    items = Ragged(items.values, items.offsets[ngrams_by_text.offsets]).distinct()
    item_ids = items.holding(matcher.item_ids.take(items.values)).to_arrow()
    return _compute_coverage(texts, words, first_word, last_word + 1) | {
        "item_ids": item_ids
    }


def _merge_spans(strings: pa.Array, spans: pa.Array) -> dict:
    """Merge overlapping or adjacent spans and compute each text's coverage."""
    texts = Ragged.from_strings(strings)
    words = Words.split(texts, LETTERS_AND_DIGITS)
    text_starts, word_starts = _to_code_point_offsets(
        texts, texts.offsets[:-1], words.starts.values
    )
    text_starts = np.repeat(text_starts, spans.value_lengths().to_numpy())
    starts, ends = (
        np.searchsorted(
            word_starts, text_starts + spans.flatten().field(name).to_numpy()
        )
        for name in ("start", "end")
    )
    return _compute_coverage(texts, words, starts, ends)


def _compute_coverage(
    texts: Ragged, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Compute ``n_words``, ``n_hit`` and ``spans`` from the batch's matched word ranges."""
    n_bins = len(words.sizes) + 1
    depth = np.cumsum(
        np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
    )
    match_mask = words.starts.holding(depth[:-1] > 0)
    return {
        "n_words": match_mask.lengths,
        "n_hit": match_mask.count(match_mask.values),
        "spans": _to_original_spans(texts, words, match_mask),
    }


def _to_original_spans(texts: Ragged, words: Words, match_mask: Ragged) -> pa.Array:
    starts = words.starts.where(match_mask.values > match_mask.shifted(1))
    is_span_end = match_mask.values > match_mask.shifted(-1)
    ends = words.starts.values[is_span_end] + words.sizes[is_span_end]
    text_start, start, end = _to_code_point_offsets(
        texts, texts.offsets[starts.owners()], starts.values, ends
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    return starts.holding(spans).to_arrow()


def _to_code_point_offsets(
    texts: Ragged, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    continuation_bytes = np.flatnonzero(texts.values >> 6 == 0b10)
    return [
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in byte_offsets
    ]
