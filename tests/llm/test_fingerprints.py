"""Tests digests against a byte-by-byte reference, and their similarity as text is edited."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimcast.llm.fingerprints import (
    TRIPLET_OFFSETS,
    difference,
    likeness,
    with_fingerprint,
)
from claimcast.sources.tables import create_small_dataframe
from tests.llm import made_up


def reference_digest_body(text: str | None) -> str:
    data = bytes(4) + (text or "").encode()
    counts = [0] * 256
    for pos in range(4, len(data)):
        for salt, (second_offset, third_offset) in enumerate(TRIPLET_OFFSETS, start=1):
            key = int.from_bytes(
                [salt, data[pos - third_offset], data[pos - second_offset], data[pos]]
            )
            key = key * 0x85EBCA6B % 2**32
            counts[(key ^ key >> 13) * 0xC2B2AE35 % 2**32 >> 24] += 1
    quartiles = sorted(counts)[63:192:64]
    levels = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{int(levels, 4):0128x}"


def compute_digests(spark, texts: list[str | None]) -> list[str]:
    fingerprints_df = with_fingerprint(
        made_up.make_documents_df(spark, made_up.make_document_rows(texts))
    )
    return [row.fingerprint for row in fingerprints_df.orderBy("doc_id").collect()]


def evaluate_pairs(spark, metric, pairs: list[tuple]) -> list:
    pairs_df = create_small_dataframe(spark, pairs, "left string, right string")
    return [
        row[0] for row in pairs_df.select(metric(col("left"), col("right"))).collect()
    ]


def test_digest_body_matches_bytewise_reference(spark):
    texts = [*made_up.EDGE_CASE_TEXTS[:-1], made_up.prose(1), made_up.prose(1)]
    digests = compute_digests(spark, texts)
    assert [digest[8:] for digest in digests] == [
        reference_digest_body(text) for text in texts
    ]
    assert digests[0] == digests[1] and digests[-1] == digests[-2]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = made_up.prose(1, 400)
    replacement = made_up.prose(2, 500)
    cutoffs = [
        int(len(text) * retained_fraction)
        for retained_fraction in (1, 0.98, 0.8, 0.5, 0)
    ]
    digests = compute_digests(
        spark, [text[:cutoff] + replacement[cutoff : len(text)] for cutoff in cutoffs]
    )
    scores = evaluate_pairs(
        spark, likeness, [(digests[0], digest) for digest in digests]
    )
    assert scores[0] == 1 and scores[-1] >= 0 and (np.diff(scores) < 0).all()
    assert (
        evaluate_pairs(spark, likeness, [(digest, digests[0]) for digest in digests])
        == scores
    )


@pytest.mark.parametrize(
    "other, expected",
    [
        ("00" * 67 + "1b", 1 + 2 + 6),
        ("00ff" + "00" * 66, 48),
        ("ff" * 68, 600),
        ("00", None),
    ],
)
def test_digest_distance_is_bounded(spark, other, expected):
    assert evaluate_pairs(spark, difference, [("00" * 68, other), (None, other)]) == [
        expected,
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    made_up.assert_input_columns_preserved(
        with_fingerprint(odd_documents), odd_documents, ["fingerprint"]
    )
    assert {
        len(row.fingerprint) for row in with_fingerprint(odd_documents).collect()
    } == {136}
    assert with_fingerprint(no_documents).isEmpty()
