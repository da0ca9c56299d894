"""Resample whole documents to match target source weights, using pivotal dependent rounding.

A source's target implies the same fractional number of copies for each of its documents. Rounding
them independently would miss the target through sampling variance. The pivotal method (Deville and
Tillé, 1998) randomly shifts word mass between two fractions until one is an integer, preserving
each expected value and the total. It runs as a tree reduction: each node rounds all but one of its
fractions and passes the remaining one to its parent.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from claimcast.functions.draws import SEED
from claimcast.llm.columns import clean_text, document_key, temp_column_name
from claimcast.operators.ordering import with_row_index
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize
from claimcast.sources.tables import collect_bounded, create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate ``share`` of the total word count across sources in proportion to their weights.

    Each source is capped at ``max_repeats`` times its size, and any excess is redistributed to the
    others by weight. A source without a weight gets a target of zero.
    """
    if share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Neither the share nor a weight can be negative")
    weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    word_budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        targets[source] += min(
            word_budget * weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        word_budget = word_budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def assign_copies(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
    fan_in: int = 256,
    max_sources: int = 100_000,
) -> DataFrame:
    """Add ``size`` (word count), ``copies``, ``source_size`` and ``target`` to each row.

    ``weights`` maps each ``source`` to a weight, or is a callable that builds that mapping from the
    sources sorted by code point, null last. Targets come from ``compute_source_targets``, and each
    is met to within half a document. The result depends on the rows and the seed, not on row order
    or partitioning. Each tree node processes about ``fan_in`` fractions, regardless of source size.
    Only per-source totals are collected to the driver; more than ``max_sources`` raises an error.

    A null source is treated like any other. A null text has no words, and rows without words get
    zero copies. Null ids need no special handling. Rows with the same id, text and source are all
    counted, and their copies are split evenly among them in full-row hash order. Empty input
    returns no rows.
    """
    if fan_in < 2:
        raise ValueError(f"A tree node takes at least two fractions, not {fan_in}")
    key = document_key().withField(
        "source", make_valid_utf8(col("source").cast("string"))
    )
    word_count = regexp_count(clean_text(), lit(_WORD_PATTERN)).cast("long")
    units = materialize(
        documents.groupBy(key.alias("key"), word_count.alias("size")).count()
    )
    totals = units.groupBy("key.source").agg(
        F.sum(col("size") * col("count")), count("*")
    )
    totals = collect_bounded(totals, max_sources, "The list of sources")
    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: n_words for source, n_words, _ in totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(sizes, weights, share, max_repeats)
    leaf_counts = {source: math.ceil(n_units / fan_in) for source, _, n_units in totals}
    source_stats = create_small_dataframe(
        documents.sparkSession,
        [
            (source, sizes[source], float(targets[source]), leaf_counts[source])
            for source in sizes
        ],
        "source string, source_size bigint, target double, leaves bigint",
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    expected_copies = units.join(
        broadcast(source_stats), col("key.source").eqNullSafe(col("source"))
    )
    expected_copies = expected_copies.withColumn("copies", sampling_rate * col("count"))
    rounded = _round_hierarchically(
        expected_copies, max(leaf_counts.values(), default=1), fan_in, seed
    )

    key_col = temp_column_name()
    index_col = temp_column_name()
    unit_col = temp_column_name()
    unit_struct = struct(
        "key", "size", "count", "source_size", "target", "copies"
    ).alias(unit_col)
    numbered = _number_duplicates(
        documents, key, units.where("count > 1").select("key"), index_col
    )
    # Both sides grow with the corpus, so force a sort-merge join rather than trust size estimates.
    joined = numbered.withColumn(key_col, key).join(
        rounded.select(unit_struct).hint("merge"),
        col(key_col) == col(f"{unit_col}.key"),
    )
    copy_start, copy_end = (
        expr(
            f"CAST({unit_col}.copies AS DECIMAL(15)) * ({index_col} + {offset}) DIV {unit_col}.count"
        )
        for offset in (0, 1)
    )
    new_columns = {
        name: col(unit_col)[name] for name in ("size", "source_size", "target")
    }
    return joined.withColumns(new_columns | {"copies": copy_end - copy_start}).drop(
        key_col, index_col, unit_col
    )


def mix_sources(documents: DataFrame, weights: Weights, **kwargs) -> DataFrame:
    """Repeat each row, unchanged, the number of times given by ``assign_copies``.

    The output is randomly shuffled so that rows are not clustered by source or by document.
    """
    wrapped = documents.select("doc_id", "text", "source", struct("*").alias("row"))
    copy_index = posexplode(array_repeat(lit(0), col("copies").cast("int")))
    copies = assign_copies(wrapped, weights, **kwargs).select("row", copy_index)
    with_shuffle_key = copies.withColumn("draw", xxhash64("row.doc_id", "pos"))
    return (
        with_shuffle_key.hint("rebalance", "draw")
        .sortWithinPartitions("draw")
        .select("row.*")
    )


def pivotal_round(
    fractions: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but one of the fractions to 0 or 1, preserving their size-weighted sum.

    The pivot, the fraction not yet rounded, is paired with each subsequent one. A random draw
    selects which of the two receives the pair's combined word mass, up to its size, with
    probabilities that preserve both expected values.
    """
    masses = [fraction * size for fraction, size in zip(fractions, sizes)]
    pivot = 0
    for i in range(1, len(masses)):
        total = masses[pivot] + masses[i]
        lower = max(0, total - sizes[i])
        upper = min(total, sizes[pivot])
        pivot_wins = draws[i] * (upper - lower) < masses[pivot] - lower
        winner, loser = (pivot, i) if pivot_wins else (i, pivot)
        masses[winner] = min(total, sizes[winner])
        masses[loser] = min(total - masses[winner], sizes[loser])
        pivot = loser if masses[winner] == sizes[winner] else winner
    return [mass / size for mass, size in zip(masses, sizes)]


def _number_duplicates(
    documents: DataFrame, key: Column, duplicate_keys: DataFrame, name: str
) -> DataFrame:
    """Add a zero-based row index per ``key``, sorting only the rows in ``duplicate_keys``."""
    first_index = lit(0).cast("long")
    if duplicate_keys.isEmpty():
        return documents.withColumn(name, first_index)
    duplicate_keys = broadcast_if_small(duplicate_keys.toDF(name))
    join_condition = key == col(name)
    unique_rows = documents.join(
        duplicate_keys, join_condition, "left_anti"
    ).withColumn(name, first_index)
    duplicate_rows = documents.join(duplicate_keys, join_condition, "left_semi").select(
        key.alias("key"), struct("*").alias("row")
    )
    sort_keys = {
        "hash": xxhash64(to_json("row")),
        "copy": monotonically_increasing_id(),
    }
    numbered = with_row_index(
        duplicate_rows.withColumns(sort_keys), name, ["key"], list(sort_keys)
    )
    return unique_rows.union(numbered.select("row.*", name))


def _round_hierarchically(
    units: DataFrame, width: int, fan_in: int, seed: int
) -> DataFrame:
    """Round ``copies`` to integers by tree reduction. ``width`` is the largest leaf count."""
    is_integer = col("copies") == floor("copies")
    units = units.withColumn("node", pmod(xxhash64(lit(seed), "key"), "leaves"))
    schema = units.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    rounded_dfs = []
    level = 0
    while width:
        rounded_dfs.append(units.where(is_integer))
        draw = shiftrightunsigned(xxhash64(lit(seed), "key", lit(level)), 11) / 2.0**53
        sort_key = xxhash64("key", lit(seed))
        fractional = units.where(~is_integer).withColumns(
            {"draw": draw, "order": sort_key}
        )
        nodes = fractional.groupBy("source", "node")
        level_result = nodes.applyInArrow(
            lambda node: _round_tree_node(node).cast(arrow_schema), schema
        )
        units = materialize(level_result).withColumn("node", expr(f"node DIV {fan_in}"))
        width = math.ceil(width / fan_in) if width > 1 else 0
        level = level + 1
    return reduce(
        DataFrame.union, rounded_dfs, units.withColumn("copies", F.round("copies"))
    )


def _round_tree_node(units: pa.Table) -> pa.Table:
    """Apply pivotal rounding to the units of one tree node.

    The longest documents are paired first, so the leftover fraction tends to belong to a short one.
    """
    units = units.sort_by([("size", "descending"), ("order", "ascending")])
    base_copies, fractions = divmod(units["copies"].to_numpy(), 1)
    extra_copies = pivotal_round(
        fractions.tolist(), *(units[c].to_pylist() for c in ("size", "draw"))
    )
    units = units.drop_columns(["draw", "order"])
    return units.set_column(
        units.column_names.index("copies"),
        "copies",
        pa.array(base_copies + extra_copies),
    )
