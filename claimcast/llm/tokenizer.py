"""Byte-level BPE tokenization with a published vocabulary."""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from claimcast.llm.ragged import Ragged

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the published byte-level vocabularies apply before BPE merges.
# The alternatives before the lookahead are grouped so that tiktoken matches them in a single step.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Texts are split between a visible ASCII character and a space, so no piece can contain this.
_PIECE_TERMINATOR = "~ "
# Much longer runs would exceed the regex engine's backtracking limit.
_MAX_PIECE_BYTES = 2**16


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary followed by three special token ids that no input text can produce."""

    encoding: tiktoken.Encoding
    end_of_text: int
    turn_start: int
    turn_end: int

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a tiktoken rank file, by default the one in the ``TOKENIZER_DIR`` directory.

        Operators broadcast the tokenizer, so executors do not need the file.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as rank_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file)
            }
        next_id = max(ranks.values()) + 1
        encoding = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_PIECE_TERMINATOR: next_id},
        )
        return cls(
            encoding, end_of_text=next_id, turn_start=next_id + 1, turn_end=next_id + 2
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, encoding each distinct word only once per batch.

        The ids match the vocabulary's standard encoding, except that a token boundary is forced
        every 64 KiB in a span with no word break.
        """
        text_bytes = Ragged.from_strings(texts)
        boundaries = _find_piece_boundaries(text_bytes)
        pieces = Ragged(text_bytes.values, boundaries).to_strings().dictionary_encode()
        joined_pieces = _join_pieces(pieces.dictionary)
        ids = self.encoding.encode_to_numpy(
            joined_pieces, allowed_special="all"
        ).astype(np.int32)
        is_terminator = ids == self.end_of_text
        ids_by_piece = Ragged(
            ids, np.append(0, np.flatnonzero(is_terminator) + 1)
        ).where(~is_terminator)
        ordered_ids = Ragged.from_arrow(
            pc.take(ids_by_piece.to_arrow(), pieces.indices)
        )
        return Ragged(
            ordered_ids.values,
            ordered_ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, skipping the three special tokens."""
        return self.encoding.decode(
            [int(token) for token in ids if token < self.end_of_text]
        )


def _join_pieces(pieces: pa.Array) -> str:
    """Join the pieces, each with a terminator. Using Arrow avoids a Python string per piece."""
    piece_list = pa.ListArray.from_arrays([0, len(pieces)], pieces)
    return (
        pc.binary_join(piece_list, pa.scalar(_PIECE_TERMINATOR, pieces.type))[0].as_py()
        + _PIECE_TERMINATOR
    )


def _find_piece_boundaries(texts: Ragged) -> np.ndarray:
    """Return offsets where a token always starts: text starts and spaces after visible ASCII."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    forced_boundaries = []
    for piece in np.flatnonzero(np.diff(boundaries) > _MAX_PIECE_BYTES):
        for offset in range(
            boundaries[piece] + _MAX_PIECE_BYTES,
            boundaries[piece + 1],
            _MAX_PIECE_BYTES,
        ):
            while data[offset] >> 6 == 0b10:
                offset -= 1
            forced_boundaries.append(offset)
    return (
        np.union1d(boundaries, forced_boundaries) if forced_boundaries else boundaries
    )
