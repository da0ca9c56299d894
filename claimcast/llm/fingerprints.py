"""Locality-sensitive text digests, built from quartile-encoded counts of hashed byte triplets.

The scheme follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but uses
different hash functions, so the digests are not compatible with TLSH. A digest is 68 hex-encoded
bytes: a checksum, the log-scaled length, two quartile ratios, and two bits for each of 256 buckets.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from claimcast.llm.columns import apply_text_udf
from claimcast.llm.ragged import Ragged

NUM_BUCKETS = 256
# Unrelated texts have a distance of about 420 from their buckets alone.
MAX_DISTANCE = 600
# Each byte forms a triplet with every pair of the four preceding bytes.
TRIPLET_OFFSETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))

_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + NUM_BUCKETS // 4
_LENGTH_STEP = 1.1
_RATIO_STEPS = 15
# Maximum distance contributed by the checksum, the length and each of the two ratios.
_HEADER_LIMITS = (1, 48, 12, 12)
_BIT_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def with_fingerprint(documents: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add a column with the digest of each row's full ``text``, without a shuffle.

    Every text gets a digest, however short or uniform, and null is treated as the empty string.
    Equal texts have equal digests, so null ids, duplicate rows and empty input need no special
    handling. A bucket count equal to a quartile boundary falls in the lower quartile.
    """
    return documents.withColumn(
        name, apply_text_udf(_compute_digests, "digest string")["digest"]
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``.

    The result is null if either input is null or not a valid digest. Each bucket contributes the
    absolute difference between its two quartile levels, doubled if they are at opposite extremes.
    """
    return arrow_udf(_compute_distances, "int")(left, right)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return ``difference`` rescaled to a similarity score from 0 to 1 (equal digests)."""
    return 1 - difference(left, right) / MAX_DISTANCE


def count_triplets(texts: Ragged) -> np.ndarray:
    """Return one row of triplet bucket counts per text. Texts are left-padded with zero bytes."""
    lagged = [texts.shifted(lag).astype(np.uint32) for lag in range(5)]
    row_offsets = texts.owners() * NUM_BUCKETS
    counts = np.zeros(len(texts) * NUM_BUCKETS, np.int64)
    for salt, (second_lag, third_lag) in enumerate(TRIPLET_OFFSETS, start=1):
        hashes = (
            lagged[0] | lagged[second_lag] << 8 | lagged[third_lag] << 16 | salt << 24
        )
        hashes *= 0x85EBCA6B
        hashes ^= hashes >> 13
        hashes *= 0xC2B2AE35
        counts += np.bincount(row_offsets + (hashes >> 24), minlength=len(counts))
    return counts.reshape(-1, NUM_BUCKETS)


def _compute_digests(strings: pa.Array) -> dict:
    texts = Ragged.from_strings(strings)
    counts = count_triplets(texts)
    quartiles = np.quantile(counts, [0.25, 0.5, 0.75], axis=1, method="lower")
    levels = (counts > quartiles[:, :, None]).sum(axis=0)
    digests = np.column_stack(
        [
            [zlib.crc32(text) % 256 for text in texts],
            np.log1p(texts.lengths) // np.log(_LENGTH_STEP),
            *(_RATIO_STEPS * quartiles[:2] // np.maximum(quartiles[2], 1)),
            (levels.reshape(len(texts), -1, 4) << _BIT_SHIFTS).sum(axis=2),
        ]
    )
    return {"digest": [digest.tobytes().hex() for digest in digests.astype(np.uint8)]}


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    digest_pattern = f"^[0-9a-f]{{{2 * _DIGEST_BYTES}}}$"
    matches = (pc.match_substring_regex(side, digest_pattern) for side in (left, right))
    is_valid = pc.and_(*matches).fill_null(False)
    left_values, right_values = (
        _unpack_digests(pc.if_else(is_valid, s, "00" * _DIGEST_BYTES))
        for s in (left, right)
    )
    header_diffs, bucket_diffs = np.split(
        np.abs(left_values - right_values), [_HEADER_BYTES], axis=1
    )
    costs = np.minimum(2 * header_diffs, _HEADER_LIMITS), np.where(
        bucket_diffs == 3, 6, bucket_diffs
    )
    distances = np.minimum(np.hstack(costs).sum(axis=1), MAX_DISTANCE)
    return pc.if_else(is_valid, pa.array(distances, pa.int32()), None)


def _unpack_digests(digests: pa.Array) -> np.ndarray:
    """Decode each digest into a row of header bytes followed by each bucket's quartile level."""
    data = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), np.uint8)
    header, body = np.split(data.reshape(-1, _DIGEST_BYTES), [_HEADER_BYTES], axis=1)
    levels = (body[:, :, None] >> _BIT_SHIFTS & 3).reshape(-1, NUM_BUCKETS)
    return np.hstack([header, levels]).astype(np.int16)
