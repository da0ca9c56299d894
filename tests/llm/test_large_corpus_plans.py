"""Tests that large-corpus query plans (shuffle joins, hot-key splitting) do not change results."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from claimcast.llm import queries
from claimcast.llm.chat import WindowConfig, format_conversations
from claimcast.llm.mixing import assign_copies
from claimcast.llm.near_duplicates import drop_near_duplicates
from claimcast.operators import skew
from claimcast.sources.tables import create_small_dataframe
from tests.llm import made_up

LARGE_CORPUS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


@contextmanager
def planned_as_large(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "fits_broadcast", lambda df: False)
        try:
            for name, value in LARGE_CORPUS_SETTINGS.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in LARGE_CORPUS_SETTINGS:
                spark.conf.unset(name)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(repr, df.collect()))


def test_keeps_one_document_per_large_duplicate_group(spark):
    original = made_up.prose(1, 200)
    duplicate = made_up.prose(2)
    variants = [
        made_up.replace_words(original, [position], "x") for position in range(150)
    ]
    texts = [
        original,
        *variants,
        *[duplicate] * 150,
        *map(made_up.prose, range(3, 100)),
        None,
    ]
    rows = made_up.make_document_rows(texts)
    documents_df = made_up.make_documents_df(spark, rows + rows[:1] * 100)
    with planned_as_large(spark):
        deduplicated_rows = drop_near_duplicates(
            made_up.with_colliding_columns(documents_df)
        ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        0,
        151,
        *range(301, len(texts)),
    ]


def test_copy_counts_for_heavily_duplicated_row_are_plan_independent(spark):
    rows = [(doc_id, made_up.prose(doc_id, 9), "books") for doc_id in range(40)]
    rows += [(99, made_up.prose(99, 300), "web")] * 701
    documents_df = made_up.make_documents_df(spark, rows).repartition(12)

    def collect_copy_counts() -> Counter:
        assigned_rows = assign_copies(
            documents_df, {"books": 1, "web": 1}, share=0.6
        ).collect()
        return Counter((row.doc_id, row.copies) for row in assigned_rows)

    expected = collect_copy_counts()
    with planned_as_large(spark):
        assert collect_copy_counts() == expected


def test_url_verdicts_are_plan_independent(spark, small_dir):
    expected = collect_row_counts(
        queries.url_verdicts(spark, small_dir).drop("block_score")
    )
    with planned_as_large(spark):
        assert (
            collect_row_counts(
                queries.url_verdicts(spark, small_dir).drop("block_score")
            )
            == expected
        )


def test_conversation_windows_are_plan_independent(spark, tokenizer):
    # The turns are synthetic test data.
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], made_up.prose(turn, 6))
        for conv_id, length in ((1, 300), (2, 3), (None, 40))
        for turn in range(length)
    ]
    turns_df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    config = WindowConfig(max_tokens=200, section_turns=16)
    expected = collect_row_counts(format_conversations(turns_df, tokenizer, config))
    with planned_as_large(spark):
        assert (
            collect_row_counts(format_conversations(turns_df, tokenizer, config))
            == expected
        )
