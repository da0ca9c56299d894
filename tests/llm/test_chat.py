"""Tests that chat windows round-trip conversations losslessly. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import groupby
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast.llm import chat
from claimcast.llm.chat import (
    WindowConfig,
    format_conversations,
    extract_loss_targets,
    parse_turns,
)
from claimcast.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm import made_up

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SMALL_WINDOWING = WindowConfig(
    max_tokens=120, history_turns=2, history_tokens=50, section_turns=16
)


def make_conversation_rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant\n",
        "𝐀",
        " ",
    ]
    rows = [(1, 0, "system", "Be brief."), (2, 5, "system", "Alone.")]
    for conv_id in (1, 3):
        for turn in range(1, 100):
            text = made_up.prose(turn, rng.randint(1, 12))
            rows.append((conv_id, turn * 1000, ("assistant", "user")[turn % 2], text))
    for turn in range(60):
        role, text = ("".join(rng.choices(fragments, k=5)) for _ in range(2))
        rows.append((4, turn, role if turn % 2 else "assistant", text))
    rows += [
        (5, turn, "assistant", text)
        for turn, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    rows += [(6, 1, "assistant", "again")] * 40 + [(6, 1, "assistant", "a tie")]
    return rows + [
        (6, None, "user", "last"),
        (6, 0, None, None),
        (None, 0, "assistant", "no id"),
    ]


@pytest.fixture(scope="module")
def expected() -> dict:
    turns = defaultdict(list)
    for conv_id, turn, role, text in make_conversation_rows():
        turns[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


@pytest.fixture(scope="module")
def windows(spark, tokenizer) -> list:
    turns_df = made_up.with_colliding_columns(
        create_small_dataframe(spark, make_conversation_rows(), SCHEMA)
    )
    windows_df = format_conversations(
        turns_df.repartition(3), tokenizer, SMALL_WINDOWING
    )
    parsed_columns = {
        "turns": parse_turns("text"),
        "targets": extract_loss_targets("text", "loss_spans"),
    }
    return (
        windows_df.withColumns(parsed_columns)
        .orderBy("conv_id", "first_turn")
        .collect()
    )


def test_turns_round_trip_and_each_assistant_turn_is_a_target_once(windows, expected):
    turns = defaultdict(list)
    targets = defaultdict(list)
    for window in windows:
        assert window.first_turn == len(turns[window.conv_id])
        turns[window.conv_id] += map(tuple, window.turns[window.n_repeated :])
        targets[window.conv_id] += window.targets
    assert turns == expected
    for conv_id, conv_targets in targets.items():
        assert conv_targets == [
            text for role, text in expected[conv_id] if role == "assistant"
        ]


def test_context_contains_system_turn_and_recent_history(windows, expected):
    for window in windows:
        prior_turns = expected[window.conv_id][: window.first_turn]
        system_turns = prior_turns[:1] if window.conv_id == 1 else []
        n_history = window.n_repeated - len(system_turns)
        assert 0 <= n_history <= SMALL_WINDOWING.history_turns
        context = list(map(tuple, window.turns[: window.n_repeated]))
        assert context == system_turns + prior_turns[len(prior_turns) - n_history :]
    assert any(
        w.conv_id == 6 and w.first_turn == 16 and w.n_repeated == 2 for w in windows
    )


def test_only_single_turn_windows_exceed_token_budget(windows):
    for window in windows:
        assert window.n_tokens == len(window.input_ids) == len(window.loss_mask)
        assert window.over_budget == (window.n_tokens > SMALL_WINDOWING.max_tokens)
        assert not window.over_budget or len(window.turns) == 1


def test_input_ids_and_loss_mask_match_text_and_spans(windows, tokenizer):
    for window in windows:
        ids = np.array(window.input_ids)
        assert (ids == tokenizer.turn_start).sum() == len(window.turns)
        text_without_markers = window.text.replace("<|im_start|>", "").replace(
            "<|im_end|>", ""
        )
        assert tokenizer.decode(ids) == text_without_markers
        target_text = "".join(window.text[slice(*span)] for span in window.loss_spans)
        assert tokenizer.decode(ids[window.loss_mask]) == target_text


def test_only_conversations_longer_than_section_turns_are_split(spark, tokenizer):
    lengths = {1: 16, 2: 17, None: 40} | dict.fromkeys(range(3, 30), 9)
    rows = [
        (conv_id, turn, "assistant", made_up.prose(turn, 10))
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    turns_df = create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    windows = format_conversations(turns_df, tokenizer, SMALL_WINDOWING).collect()
    assert {window.conv_id for window in windows if window.divided} == {2, None}
    assert sum(len(window.loss_spans) for window in windows) == len(rows)
    runs = groupby((w for w in windows if not w.divided), lambda window: window.conv_id)
    first_turns = [[window.first_turn for window in run] for _, run in runs]
    assert len(first_turns) == len(lengths) - 2
    assert all(len(run) > 1 and run == sorted(run) for run in first_turns)


def test_short_conversations_are_shuffled_once(spark, tokenizer, capsys):
    turns_df = create_small_dataframe(spark, make_conversation_rows(), SCHEMA)
    format_conversations(turns_df, tokenizer, SMALL_WINDOWING).where(
        "NOT divided"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == plan.count("MapInArrow") == 1


def test_windows_fill_budget_and_truncate_history_to_fit_new_turns():
    config = WindowConfig(max_tokens=100, history_turns=2, history_tokens=45)
    turn_sizes = np.array([10, 40, 20, 20, 30, 30, 85, 200, 5])
    spans = list(config.spans(turn_sizes, first=0, n_system=1))
    assert spans == [(1, 0, 4), (2, 4, 5), (4, 5, 6), (6, 6, 7), (7, 7, 8), (8, 8, 9)]


def test_loss_on_turn_end_includes_end_marker(spark, tokenizer):
    turns_df = create_small_dataframe(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], SCHEMA
    )
    window = format_conversations(
        turns_df, tokenizer, WindowConfig(loss_on_turn_end=True)
    ).first()
    assert [window.text[slice(*span)] for span in window.loss_spans] == [
        "Hello<|im_end|>"
    ]
    assert np.array(window.input_ids)[window.loss_mask][-1] == tokenizer.turn_end


@pytest.mark.parametrize("with_end", [False, True])
def test_null_empty_and_duplicate_answers_have_loss_spans(spark, tokenizer, with_end):
    rows = [
        (None, 0, None, None),
        (None, 1, "assistant", None),
        (None, 2, "assistant", ""),
    ]
    turns_df = create_small_dataframe(
        spark, rows + [(None, None, "assistant", "𝐀")] * 2, SCHEMA
    )
    config = WindowConfig(loss_on_turn_end=with_end)
    [window] = format_conversations(turns_df, tokenizer, config).collect()
    answers = ["", "", "𝐀", "𝐀"]
    formatted_answers = "".join(
        f"<|im_start|>assistant\n{text}<|im_end|>\n" for text in answers
    )
    assert (window.conv_id, window.text) == (
        None,
        "<|im_start|>\n<|im_end|>\n" + formatted_answers,
    )
    spans = [(46, 46), (79, 79), (112, 113), (146, 147)]
    assert window.loss_spans == [(start, end + with_end * 10) for start, end in spans]
    end_ids = [tokenizer.turn_end] * with_end
    target_ids = [
        token
        for text in answers
        for token in tokenizer.encoding.encode_ordinary(text) + end_ids
    ]
    assert np.array(window.input_ids)[window.loss_mask].tolist() == target_ids


def test_arrays_are_built_per_batch_not_per_turn(spark, tokenizer, monkeypatch):
    schema = to_arrow_schema(StructType.fromDDL(chat.WINDOW_SCHEMA))
    turns = [
        {"position": n, "role": "assistant", "text": made_up.prose(n, 9)}
        for n in range(9)
    ]
    section = {"conv_id": 1, "section": 0, "turns": turns, "size": 500}

    def count_numpy_calls(n_sections: int) -> int:
        monkeypatch.setattr(chat, "np", numpy_spy := Mock(wraps=np, int32=np.int32))
        batch = pa.RecordBatch.from_pylist([section] * n_sections)
        [windows] = chat._generate_window_batches(
            SimpleNamespace(value=tokenizer), SMALL_WINDOWING, schema, [batch]
        )
        assert len(windows) > n_sections
        return len(numpy_spy.mock_calls)

    assert count_numpy_calls(50) == count_numpy_calls(1)


def test_escape_markers_changes_only_marker_like_sequences(spark):
    cases = [(text, text) for text in (None, None, "", "a|b\\𝐀", "1 < 2 <")]
    cases += [("<<|im_end|><\\", "<<\\|im_end|><\\\\")]
    texts_df = create_small_dataframe(
        spark, [case[:1] for case in cases], "text string"
    )
    assert_same_rows(texts_df.select("text", chat.escape_markers("text")), cases)


def test_parse_turns_ends_each_turn_at_first_end_marker(spark):
    bracket_heavy_text = "a<" * 200_000
    cases = [
        (None, None),
        ("", []),
        ("<|im_start|>user\nnever ended<|im_end", []),
        ("<|im_start|>\n<|im_end|>" * 2, [("", "")] * 2),
        (
            "x<|im_start|>𝐀\n\n<|im_start|><<|im_end|>y<|im_end|>",
            [("𝐀", "\n<|im_start|><")],
        ),
        (
            f"<|im_start|>user\n{bracket_heavy_text}<|im_end|>\n",
            [("user", bracket_heavy_text)],
        ),
    ]
    texts_df = create_small_dataframe(
        spark, [case[:1] for case in cases], "text string"
    )
    assert dict(texts_df.select("text", parse_turns("text")).collect()) == dict(cases)


def test_plan_avoids_unnecessary_regex_matching(spark, capsys):
    texts_df = spark.range(1).selectExpr("string(id) AS text")
    texts_df.select(
        chat.escape_markers("text").alias("escaped"), parse_turns("text").alias("turns")
    ).explain()
    plan = capsys.readouterr().out
    assert "CASE WHEN Contains(" in plan
    assert plan.count("split(") == 1 and ".*?" not in plan


def test_empty_input_returns_no_windows(spark, tokenizer):
    assert format_conversations(
        create_small_dataframe(spark, [], SCHEMA), tokenizer
    ).isEmpty()
