"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets,
with the same concentration bounds as independent MinHashes. A sketch of t coordinates costs
O(t log t + n) hashes, compared with t * n for classic MinHash.
"""

import math

import numpy as np

from claimcast.llm.ragged import Ragged
from claimcast.llm.words import splitmix64

EMPTY_BIN = np.iinfo(np.uint64).max


def compute_minhash_signatures(sets: Ragged, num_bins: int) -> np.ndarray:
    """Compute a signature of ``num_bins`` coordinates for each set of 64-bit hashes.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the earliest round. A set is finished once all its bins are filled. Round ``num_bins + b``
    assigns all elements to bin ``b``, so only the empty set has bins left at ``EMPTY_BIN``.
    """
    bins = np.full((len(sets), num_bins), EMPTY_BIN)
    elements = sets.values
    set_ids = sets.owners()
    next_round = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can run in batches of growing size.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * num_bins),
            dtype=np.uint64,
        )
        bin_ids, values = place(elements, rounds[:, None], num_bins)
        np.minimum.at(
            bins.reshape(-1), (set_ids * num_bins + bin_ids).ravel(), values.ravel()
        )
        unfinished = (bins == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[unfinished]
        set_ids = set_ids[unfinished]
        next_round = next_round + len(rounds)
    return bins


def place(
    elements: np.ndarray, rounds: np.ndarray, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each element to a bin and a value per round. A value's high bits encode its round."""
    hashes = splitmix64(elements ^ splitmix64(rounds))
    bin_ids = (hashes & np.uint64(2**32 - 1)) * np.uint64(num_bins) >> np.uint64(32)
    if rounds.max() >= num_bins:
        bin_ids = np.where(rounds < num_bins, bin_ids, rounds % np.uint64(num_bins))
    round_bits = np.uint64((2 * num_bins).bit_length())
    return (
        bin_ids.view(np.int64),
        hashes >> round_bits | rounds << np.uint64(64) - round_bits,
    )


def compute_num_bands(threshold: float, band_size: int, miss_rate: float) -> int:
    """Return the band count that caps the false negative rate at ``threshold`` to ``miss_rate``."""
    band_mismatch_prob = 1 - threshold**band_size
    return (
        math.ceil(math.log(miss_rate, band_mismatch_prob)) if band_mismatch_prob else 1
    )


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` coordinates to a signed 64-bit key, salted by position."""
    salted_hashes = splitmix64(signatures ^ splitmix64(np.arange(signatures.shape[1])))
    return (
        salted_hashes.reshape(len(signatures), -1, band_size).sum(axis=2).view(np.int64)
    )
