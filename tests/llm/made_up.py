"""Synthetic documents and reference implementations for testing the operators."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.sources.tables import create_small_dataframe

SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ñi nö".split()
)
# Names of the operators' output and intermediate columns, plus two that require quoting.
COLLIDING_COLUMN_NAMES = (
    "key node count size copies score raw features label spans row host rule draw first N_HIT"
    " prediction probability fingerprint address n section a.b `"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        " ".join(word + rng.choice(["."] + [""] * 9) for word in words).capitalize()
        + "."
    )


def replace_words(text: str, positions: Sequence[int], prefix: str) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "One two",
    "one  TWO\n",
    "nul\0inside a\u00a0b \u2003 ÄÖ 𝐀𝐁 日本語のテキスト e\u0301",
    "<|endoftext|> ~ ~  it's   \n\n  x",
    "é" * 70_000,
    prose(-1, 110_000),
]
EDGE_CASE_ROWS = [
    *((9000 + index, text, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(9100, prose(-2), "odd")] * 3,
    (9101, prose(-3), None),
    (9101, prose(-4), None),
    (None, prose(-5), "odd"),
    (None, None, None),
    (-(2**63), prose(-6), ""),
]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_input_columns_preserved(
    result: DataFrame, input_df: DataFrame, added: Sequence[str]
) -> None:
    """Assert that all input columns are unchanged, except those overwritten by ``added``."""
    preserved = [name for name in input_df.columns if name.lower() not in added]
    assert sorted(result.columns) == sorted([*preserved, *added])
    quoted = ["`" + name.replace("`", "``") + "`" for name in preserved]
    actual, expected = (
        sorted(map(repr, df.select(quoted).collect())) for df in (result, input_df)
    )
    assert actual == expected


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
