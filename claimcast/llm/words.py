"""Vectorized tokenization and hashing of words and word shingles in batches of UTF-8 text."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from claimcast.llm.ragged import Ragged

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for ``in_byte_class``."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
# All non-ASCII characters are treated as letters.
LETTERS = byte_class(byte for byte in range(256) if byte > 127 or chr(byte).isalpha())
LETTERS_AND_DIGITS = byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class`` table."""
    return translate(data, table).view(bool)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    return texts.holding(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. ``starts`` holds each text's word offsets into ``data``."""

    data: np.ndarray
    starts: Ragged
    sizes: np.ndarray

    @classmethod
    def split(cls, texts: Ragged, alphabet: bytes) -> "Words":
        """Tokenize texts into maximal runs of bytes from ``alphabet``."""
        in_word = texts.holding(in_byte_class(texts.values, alphabet))
        starts = np.flatnonzero(in_word.values > in_word.shifted(1))
        ends = np.flatnonzero(in_word.values > in_word.shifted(-1)) + 1
        starts_by_text = Ragged(starts, np.searchsorted(starts, texts.offsets))
        return cls(texts.values, starts_by_text, ends - starts)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word, packed into an integer."""
        return self._read(self.starts.values, np.minimum(self.sizes, n_bytes))

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each full word, processing it in eight-byte blocks."""
        hashes = splitmix64(
            self.beginnings(8) + self.sizes.astype(np.uint64) * _GOLDEN_RATIO
        )
        long_words = np.flatnonzero(self.sizes > 8)
        blocks = Ragged.ranges((self.sizes[long_words] - 1) // 8)
        word_idx = long_words[blocks.owners()]
        offsets = 8 * (blocks.values + 1)
        block_values = self._read(
            self.starts.values[word_idx] + offsets, self.sizes[word_idx] - offsets
        )
        hashes[long_words] += blocks.holding(
            splitmix64(block_values ^ splitmix64(offsets))
        ).reduce(np.add)
        return self.starts.holding(hashes)

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        return windows[offsets] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every window of ``width`` words. A shorter, non-empty text yields one shingle."""
    multipliers = splitmix64(np.arange(width)) | np.uint64(1)
    sums = sum(
        word_hashes.shifted(-offset) * multiplier
        for offset, multiplier in enumerate(multipliers)
    )
    is_shingle_start = word_hashes.holding(np.ones(len(sums), bool)).shifted(1 - width)
    is_shingle_start[word_hashes.offsets[:-1][word_hashes.lengths > 0]] = True
    return word_hashes.holding(splitmix64(sums)).where(is_shingle_start)


def hash_text_shingles(texts: Ragged, width: int) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and apply ``hash_shingles``."""
    return hash_shingles(Words.split(lower_ascii(texts), NOT_SPACE).hashes(), width)
