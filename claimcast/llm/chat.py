"""Format conversations as token-limited training windows, using each response as a target once.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, a backslash is
inserted after every ``<`` that precedes ``|`` or a backslash, so content cannot spoof a marker.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast.llm.columns import (
    SLICE_BYTES,
    broadcast_model,
    clean_text,
    slice_by_size,
)
from claimcast.llm.ragged import Ragged
from claimcast.llm.tokenizer import Tokenizer
from claimcast.operators.ordering import with_running_totals
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, text string,"
    " loss_spans array<struct<start: int, end: int>>, input_ids array<int>,"
    " loss_mask array<boolean>, n_tokens int, over_budget boolean"
)
# Placeholder for a newline in a role, which would terminate it. Escaping never produces this.
_ROLE_LINE_BREAK = r"<\n"
# A rendered turn has six parts: start marker, role, newline, text, end marker and newline.
_N_PARTS, _TEXT_PART = 6, 3


@dataclass(frozen=True)
class WindowConfig:
    """Settings for splitting conversations into windows.

    A window contains at most ``max_tokens`` tokens. It repeats the system turn and up to
    ``history_turns`` earlier turns totalling at most ``history_tokens``. A new window also starts
    every ``section_turns`` turns, so a conversation of any length can be processed in parallel.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256
    loss_on_turn_end: bool = False

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be at least 0 and below section_turns")

    def spans(
        self, token_counts: Sequence[int], first: int, n_system: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the turn indices (history start, first new turn, exclusive end) of each window.

        ``token_counts`` has the token count of each consecutive turn, starting with ``n_system``
        (0 or 1) system turns. Turns from index ``first`` onwards are new.
        """
        offsets = list(accumulate(token_counts, initial=0))
        budget = self.max_tokens - offsets[n_system]
        while first < len(token_counts):
            new_start = max(first, n_system)
            min_end = min(new_start + 1, len(token_counts))
            history_budget = max(
                min(
                    self.history_tokens,
                    budget - (offsets[min_end] - offsets[new_start]),
                ),
                0,
            )
            earliest_start = bisect_left(offsets, offsets[new_start] - history_budget)
            history_start = max(
                earliest_start, new_start - self.history_turns, n_system
            )
            end = max(
                bisect_right(offsets, offsets[history_start] + budget) - 1, min_end
            )
            yield history_start, first, end
            first = end


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, windowing: WindowConfig = WindowConfig()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    A window's ``text`` starts with ``n_repeated`` context turns, followed by its new turns from
    position ``first_turn`` of the conversation. ``loss_spans`` (in code points) and ``loss_mask``
    (aligned with ``input_ids``) cover the text of the new assistant turns, so each is a training
    target exactly once. Only a leading system turn is treated as the system turn. Turns are never
    truncated: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``.

    A single-section conversation is shuffled once, and its windows are contiguous and ordered in
    the output. A longer one is split across tasks and flagged ``divided``. The input is scanned
    once for each of these two cases.

    A null role or text is treated as empty. Null ids form one conversation, and null turn numbers
    sort last. Ties are broken by role and text, and duplicate rows are kept as separate turns.
    Empty input produces no rows, and extra columns are ignored.
    """
    cleaned_turns = turns.select(
        col("conv_id").cast("long"),
        "turn",
        clean_text("role").alias("role"),
        clean_text().alias("text"),
    )
    turn_counts = cleaned_turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        materialize(
            turn_counts.where(col("count") > windowing.section_turns).select("long_id")
        )
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    short_df = _assign_single_section(
        cleaned_turns.join(long_ids, join_condition, "left_anti")
    )
    long_df = _assign_overlapping_sections(
        cleaned_turns.join(long_ids, join_condition, "left_semi"), windowing
    )

    broadcast_tokenizer = broadcast_model(turns.sparkSession, tokenizer)
    schema = StructType.fromDDL(WINDOW_SCHEMA)
    generate_windows = partial(
        _generate_window_batches,
        broadcast_tokenizer,
        windowing,
        to_arrow_schema(schema),
    )
    short_windows, long_windows = (
        _group_turns_by_section(df)
        .mapInArrow(generate_windows, schema)
        .withColumn("divided", lit(is_divided))
        for df, is_divided in ((short_df, False), (long_df, True))
    )
    return short_windows.union(long_windows)


def escape_markers(text: Column | str) -> Column:
    """Escape the text so that it contains no turn markers."""
    text = col(text) if isinstance(text, str) else text
    # Check with contains() first: the regex decodes the whole string, but a byte search does not.
    return when(
        text.contains("<"), regexp_replace(text, r"<(?=[|\\])", r"<\\")
    ).otherwise(text)


def unescape_markers(text: Column) -> Column:
    """Reverse ``escape_markers``."""
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(text: Column | str) -> Column:
    """Parse a window's text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        role = substring_index(rendered_turn, "\n", 1)
        text = split(rendered_turn, "\n", 2)[1]
        role = replace(role, lit(_ROLE_LINE_BREAK), lit("\n"))
        return struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        )

    # Only "<" can start the end marker. The possessive quantifier avoids a stack overflow on many.
    pattern = lit(rf"\Q{TURN_START}\E((?:[^<]+|(?!\Q{TURN_END}\E)<)*+)\Q{TURN_END}\E")
    return transform(regexp_extract_all(text, pattern, 1), parse_turn)


def extract_loss_targets(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text covered by each of a window's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape_markers(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _turn_sort_keys() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_single_section(df: DataFrame) -> DataFrame:
    """Add ``position`` and ``section`` to the turns of conversations that fit in one section."""
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*_turn_sort_keys())
    )
    return df.withColumns({"position": row_number - 1, "section": lit(0)})


def _assign_overlapping_sections(df: DataFrame, windowing: WindowConfig) -> DataFrame:
    """Add ``position`` and ``section``, replicating turns to sections that use them as context."""
    df = df.withColumns({"copy": monotonically_increasing_id(), "n": lit(1)})
    numbered_df = with_running_totals(
        df, ["conv_id"], [*_turn_sort_keys(), "copy"], ["n"]
    )
    position = col("n_through") - 1
    section_turns = windowing.section_turns
    is_system = (position == 0) & (col("role") == "system")
    context_end = least(
        col("n_total") - 1, when(~is_system, position + windowing.history_turns)
    )
    sections = sequence(
        floor(position / section_turns), floor(context_end / section_turns)
    )
    return numbered_df.withColumn("position", position).withColumn(
        "section", explode(sections)
    )


def _group_turns_by_section(df: DataFrame) -> DataFrame:
    """Return one row per section, with its sorted, escaped ``turns`` and their byte ``size``."""
    role = replace(escape_markers(col("role")), lit("\n"), lit(_ROLE_LINE_BREAK))
    turn = struct("position", role.alias("role"), escape_markers("text").alias("text"))
    return (
        df.select("conv_id", "section", turn.alias("turn"))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.sum(octet_length("turn.text") + len(TURN_START + TURN_END)).alias("size"),
        )
    )


def _generate_window_batches(
    shared: Broadcast,
    windowing: WindowConfig,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), SLICE_BYTES):
            columns = _format_sections(batch[row_slice], shared.value, windowing)
            yield pa.RecordBatch.from_pydict(columns, schema)


def _format_sections(
    sections: pa.RecordBatch, tokenizer: Tokenizer, windowing: WindowConfig
) -> dict:
    """Build the window columns for a batch of sections. All but turn selection is vectorized."""
    turns = sections["turns"].flatten()
    ids = _encode_turns(tokenizer, turns)
    token_counts = (
        ids.value_lengths().to_numpy().reshape(-1, _N_PARTS).sum(axis=1).tolist()
    )
    positions = turns.field("position").to_numpy().tolist()
    is_system = _has_role(turns, "system")
    bounds = pairwise(
        accumulate(sections["turns"].value_lengths().to_pylist(), initial=0)
    )
    windows = []
    for section, (start, end) in zip(
        sections.select(["conv_id", "section"]).to_pylist(), bounds
    ):
        n_system = int(positions[start] == 0 and is_system[start])
        n_context = bisect_left(
            positions[start:end], section["section"] * windowing.section_turns
        )
        for first, turn_indices in _split_section_into_windows(
            range(start, end), token_counts, n_context, n_system, windowing
        ):
            windows.append((section["conv_id"], positions[first], turn_indices))
    conv_ids, first_turns, turn_indices = zip(*windows)
    turn_indices = Ragged.from_arrow(pa.array(turn_indices))
    return _render_windows(
        turns, ids, turn_indices, np.array(first_turns), windowing
    ) | {"conv_id": conv_ids}


def _encode_turns(tokenizer: Tokenizer, turns: pa.StructArray) -> pa.ListArray:
    """Return the token ids for each part of each turn."""
    roles, texts = (
        tokenizer.encode(turns.field(name)).to_arrow() for name in ("role", "text")
    )
    line_break = tokenizer.encoding.encode_ordinary("\n")
    return _build_turn_parts(
        roles, texts, ([tokenizer.turn_start], line_break, [tokenizer.turn_end])
    )


def _build_turn_parts(roles: pa.Array, texts: pa.Array, delimiters: tuple) -> pa.Array:
    """Interleave roles and texts with ``delimiters``: the start marker, newline and end marker."""
    parts = pa.concat_arrays([pa.array(delimiters, texts.type), roles, texts])
    start, line_break, end = range(len(delimiters))
    role, text = np.arange(len(delimiters), len(parts)).reshape(2, -1)
    part_indices = np.broadcast_arrays(start, role, line_break, text, end, line_break)
    return parts.take(np.column_stack(part_indices).ravel())


def _split_section_into_windows(
    turn_indices: range,
    token_counts: list[int],
    n_context: int,
    n_system: int,
    windowing: WindowConfig,
) -> Iterator[tuple[int, list[int]]]:
    """Yield the index of each window's first new turn and the indices of all its turns."""
    for history_start, first, end in windowing.spans(
        [token_counts[i] for i in turn_indices], n_context, n_system
    ):
        yield turn_indices[first], [
            *turn_indices[:n_system],
            *turn_indices[history_start:end],
        ]


def _render_windows(
    turns: pa.StructArray,
    ids: pa.ListArray,
    turn_indices: Ragged,
    first_turns: np.ndarray,
    windowing: WindowConfig,
) -> dict:
    """Build the output columns from ``turn_indices``, which lists the turns in each window."""
    is_new = (
        turns.field("position").to_numpy()[turn_indices.values]
        >= first_turns[turn_indices.owners()]
    )
    is_target = is_new & _has_role(turns, "assistant")[turn_indices.values]
    target_parts = turn_indices.holding(
        np.arange(len(turn_indices.values)) * _N_PARTS + _TEXT_PART
    ).where(is_target)
    last_loss_parts = target_parts.values + int(windowing.loss_on_turn_end)
    part_indices = np.add.outer(
        turn_indices.values * _N_PARTS, np.arange(_N_PARTS)
    ).ravel()
    part_offsets = turn_indices.offsets * _N_PARTS

    strings = _build_turn_parts(
        turns.field("role"), turns.field("text"), (TURN_START, "\n", TURN_END)
    )
    strings = strings.take(part_indices)
    text = pc.binary_join(
        pa.ListArray.from_arrays(part_offsets, strings), pa.scalar("", strings.type)
    )
    char_offsets = np.append(0, np.cumsum(pc.utf8_length(strings)))
    window_starts = char_offsets[part_offsets[target_parts.owners()]]
    starts = char_offsets[target_parts.values] - window_starts
    ends = char_offsets[last_loss_parts + 1] - window_starts
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    ids_by_part = Ragged.from_arrow(ids.take(part_indices))
    input_ids = Ragged(ids_by_part.values, ids_by_part.offsets[part_offsets])
    part_loss_mask = np.zeros(len(ids_by_part), bool)
    part_loss_mask[target_parts.values] = part_loss_mask[last_loss_parts] = True
    return {
        "first_turn": first_turns,
        "n_repeated": turn_indices.count(~is_new),
        "text": text,
        "loss_spans": pa.ListArray.from_arrays(target_parts.offsets, spans),
        "input_ids": input_ids.to_arrow(),
        "loss_mask": input_ids.holding(
            np.repeat(part_loss_mask, ids_by_part.lengths)
        ).to_arrow(),
        "n_tokens": input_ids.lengths,
        "over_budget": input_ids.lengths > windowing.max_tokens,
    }


def _has_role(turns: pa.StructArray, role: str) -> np.ndarray:
    return pc.equal(turns.field("role"), role).to_numpy(zero_copy_only=False)
