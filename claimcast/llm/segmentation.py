"""Word segmentation of concatenated names, such as host names, with a unigram language model."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    when,
)

from claimcast.sources.folders import materialize
from claimcast.sources.tables import create_small_dataframe

MAX_WORD_LENGTH = 24
# Maximum length of a DNS label. Longer runs of letters are split into several names.
MAX_NAME_LENGTH = 63
# Minimum unigram probability assigned to an explicitly listed word.
_LISTED_WORD_PROBABILITY = 1e-4
# An out-of-vocabulary word gets the probability of a word seen once, divided by this per letter.
_UNKNOWN_LETTER_PENALTY = 10


def extract_letter_runs(text: Column) -> Column:
    """Extract the runs of consecutive letters from the lowercased text."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"), 0)


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Build the unigram model of a corpus: each ``word`` and its ``count``."""
    return materialize(
        df.select(explode(extract_letter_runs(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(
    names: DataFrame, word_counts: DataFrame, listed_words: Sequence[str] = ()
) -> DataFrame:
    """Split each distinct ``name`` into its most likely ``words``, which concatenate back to it.

    Substrings of the names are joined to the word counts, so the vocabulary can be of any size. The
    Viterbi algorithm then finds the lowest-cost path through each name's word lattice. Ties go to
    the split with the longer last word. ``listed_words`` are known even if absent from the corpus.
    """
    total_count = max(
        word_counts.agg(F.sum("count")).first()[0] or 0, 1 / _LISTED_WORD_PROBABILITY
    )
    listed_costs = [
        (word, -math.log(_LISTED_WORD_PROBABILITY)) for word in listed_words
    ]
    costs_df = word_counts.select(
        "word", log(total_count / col("count")).alias("cost")
    ).union(
        create_small_dataframe(
            names.sparkSession, listed_costs, "word string, cost double"
        )
    )
    names = materialize(names.select("name").where("name != ''").distinct())
    start = col("start")
    end = col("end")
    length = F.length("name")
    lattices_df = (
        names.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn(
            "end", explode(sequence(start + 1, least(start + MAX_WORD_LENGTH, length)))
        )
        .withColumn("word", substring("name", start + 1, end - start))
        .join(costs_df, "word")
        .unionByName(names, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            collect_list(when(end > 0, struct("start", "end", "cost"))).alias("lattice")
        )
    )

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, lattices: pa.Array) -> pa.Array:
        segmentations = []
        for name, lattice in zip(names.to_pylist(), lattices):
            edges_by_cost_desc = sorted(lattice.as_py(), key=lambda edge: -edge["cost"])
            span_costs = {
                (edge["start"], edge["end"]): edge["cost"]
                for edge in edges_by_cost_desc
            }
            segmentations.append(viterbi(name, span_costs, math.log(total_count)))
        return pa.array(segmentations, pa.list_(pa.string()))

    return lattices_df.select("name", segment_batch("name", "lattice").alias("words"))


def viterbi(
    name: str, costs: Mapping[tuple[int, int], float], unknown_cost: float
) -> list[str]:
    """Return the lowest-cost segmentation of a name, given known word costs by (start, end)."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            fallback_cost = unknown_cost + (end - start) * math.log(
                _UNKNOWN_LETTER_PENALTY
            )
            candidates.append(
                (best[start][0] + costs.get((start, end), fallback_cost), start)
            )
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
