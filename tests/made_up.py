"""Synthetic claims, feed messages and malformed CSV lines for the tests."""

import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from claimcast.schema import CATEGORICAL, CONTINUOUS, LABELLED_CLAIMS_SCHEMA

EDGE_CASE_TEXTS = ["", " A", "a", "Å", "Å", "Ａ", "\U0001d400", "it's \\ ${x}", "a,b"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)


def make_narrow_claims(n_rows: int = 600, seed: int = 1) -> pa.Table:
    """Generate null-free claims with few columns, where loss depends on cat1, cat2 and cont1."""
    rng = np.random.default_rng(seed)
    cat1 = rng.choice(["A", "B"], n_rows, p=[0.6, 0.4])
    cat2 = rng.choice(list("ABCDE"), n_rows, p=[0.3, 0.25, 0.2, 0.15, 0.1])
    cont1 = rng.random(n_rows)
    loss = (
        1000 + 900 * (cat1 == "B") + 500 * np.isin(cat2, ["B", "D"]) + 2000 * cont1**2
    )
    return pa.table(
        {
            "id": 5_000_000_000 + 7 * np.arange(n_rows),
            "cat1": cat1,
            "cat2": cat2,
            "cat3": rng.choice(list("XYZ"), n_rows),
            "cat116": rng.choice(list("PQRS"), n_rows, p=[0.6, 0.25, 0.13, 0.02]),
            "cont1": cont1,
            "cont2": rng.integers(0, 6, n_rows) / 5,
            "cont3": 0.8 * cont1 + 0.2 * rng.random(n_rows),
            "loss": loss + rng.normal(0, 100, n_rows),
        }
    )


def make_scorable_claim(data_dir: str) -> dict:
    """Return the feature values of a claim that the production models can score."""
    terms = pq.read_table(f"{data_dir}/saved_linear.parquet").to_pylist()
    known_categories = {
        term["term"]: term["labels"][0] for term in terms if term["labels"]
    }
    return (
        dict.fromkeys(CATEGORICAL, "A")
        | known_categories
        | dict.fromkeys(CONTINUOUS, 0.5)
    )


def write_edge_case_tables(data_dir: str, output_dir: Path) -> None:
    """Copy the input tables to `output_dir`, appending rows that cover the queries' edge cases."""
    base_claim = make_scorable_claim(data_dir)
    claim_messages, loss_messages = _make_edge_case_messages(base_claim)
    extra_rows_by_table = {
        "train_claims": _make_edge_case_claims(base_claim),
        "test_claims": _make_edge_case_claims(base_claim)
        + [base_claim | {"id": 999, "cat7": "only to score"}],
        "csv_lines": _make_edge_case_lines(base_claim),
        "claim_feed": claim_messages,
        "loss_feed": loss_messages,
        "saved_linear": [],
        "saved_trees": [],
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(table, output_dir / f"{name}.parquet" / "given.parquet")
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            edge_case_table, output_dir / f"{name}.parquet" / "made-up.parquet"
        )


def _make_edge_case_claims(base_claim: dict) -> list[dict]:
    overrides = [
        {column: text}
        for column in ("cat2", "cat116")
        for text in [*EDGE_CASE_TEXTS, None]
    ]
    overrides += [
        {column: number} for column in ("cont2", "loss") for number in EDGE_CASE_NUMBERS
    ]
    overrides += [
        {"loss": loss}
        for loss in (0.0, -0.0, -1e-20, -500.0, 500.0, 499.99999999999994)
    ]
    overrides += [{"cat5": f"rare {number}"} for number in range(25)]
    overrides += [
        {"cat110": "note " * 1200},
        {"cat109": None},
        {"cont1": -3.5},
        {"id": None},
    ]
    overrides += [{"id": 500}] * 300
    overrides += [{"id": 501, "cont3": 0.0}, {"id": 501, "cont3": -0.0}]
    overrides += [{"id": 502, "cont3": number} for number in (None, math.nan, math.nan)]
    overrides += [{"id": 503, "cat110": None}, {"id": 503, "cat112": None}]
    losses = (
        77.0 if "id" in override else 100.0 + n for n, override in enumerate(overrides)
    )
    rows = [
        base_claim | {"id": n, "loss": loss} | overrides[n]
        for n, loss in enumerate(losses)
    ]
    return [*rows, dict.fromkeys(base_claim)]


def _make_edge_case_messages(base_claim: dict) -> tuple[list[dict], list[dict]]:
    message_ids = count(1)

    def make_message(
        claim_id: int | None,
        hours: float | None,
        event_time_col: str,
        delay_hours: float,
    ) -> dict:
        return {
            "message_id": next(message_ids),
            "id": claim_id,
            event_time_col: (
                None if hours is None else MIDNIGHT + timedelta(hours=hours)
            ),
            "received_at": MIDNIGHT + timedelta(hours=(hours or 0) + delay_hours),
        }

    def make_claim(claim_id: int | None, hours: float | None, **overrides) -> dict:
        metadata = make_message(claim_id, hours, "sent_at", delay_hours=1)
        return (
            base_claim | metadata | {"cont1": metadata["message_id"] / 100} | overrides
        )

    def make_loss(
        claim_id: int | None, hours: float | None, loss: float | None, delay_hours=1.0
    ) -> dict:
        return make_message(claim_id, hours, "settled_at", delay_hours) | {"loss": loss}

    scenarios = [
        (
            [make_claim(1, 0), make_claim(1, 0)],
            [make_loss(1, 5, 10.0), make_loss(1, 5, 20.0)],
        ),
        (
            [make_claim(2, 9), make_claim(2, 1, cat116="B")],
            [make_loss(2, 1, 30.0, delay_hours=24)],
        ),
        (
            [make_claim(3, 0), make_claim(3, 1, cat1="?")],
            [make_loss(3, 2, 40.0, delay_hours=24.0001)],
        ),
        ([make_claim(4, 0)], [make_loss(4, 1, 50.0), make_loss(4, 2, math.nan)]),
        (
            [make_claim(5, 7, cat116=None)],
            [make_loss(5, -0.0001, -60.0, delay_hours=2000)],
        ),
        ([make_claim(6, 0, cont9=math.inf, cat3="?")], [make_loss(6, 1, math.inf)]),
        (
            [make_claim(7, None), make_claim(None, 0)],
            [make_loss(7, None, 70.0), make_loss(None, 0, 80.0)],
        ),
        (
            [make_claim(-8, -500_000)],
            [make_loss(-8, -499_999, 1e18), make_loss(-8, -499_998, 90.0)],
        ),
        (
            [make_claim(2**62 + 1, 0), make_claim(500, 0)],
            [make_loss(2**62 + 1, 1, 0.0), make_loss(9, 1, None)],
        ),
    ]
    claims = [message for messages, _ in scenarios for message in messages]
    losses = [message for _, messages in scenarios for message in messages]
    return claims + claims[:1] * 120 + claims[::2], losses + losses[::2]


def _make_edge_case_lines(base_claim: dict) -> list[dict]:
    names = LABELLED_CLAIMS_SCHEMA.names
    header = ",".join(names)

    def make_line(columns: list[str] = names, **overrides) -> str:
        values = base_claim | {"id": 1, "loss": 2.5} | overrides
        return ",".join(str(values.get(column, "extra")) for column in columns)

    ids = ["", "x", " 1", "1.0", "+7", "-0", '"12"', 2**31, 2**63 - 1, 2**63, "١"]
    numbers = [
        "",
        "NaN",
        "nan",
        "1.",
        ".5",
        "-1e3",
        "1e999",
        ".",
        "1d",
        "1 ",
        '"0,5"',
        "Infinity",
    ]
    texts = ['"A"', '""', '"a,b"', '"say ""hi"", then go"', '"' + "long, " * 1000 + '"']
    files = {
        "train/ids.csv": [header, *(make_line(id=value) for value in ids)],
        "train/numbers.csv": [
            header,
            *(make_line(cont4=value) for value in numbers),
            make_line(loss="much"),
        ],
        "train/texts.csv": [
            header,
            *(make_line(cat110=value) for value in texts),
            make_line(cat1='""'),
        ],
        "train/shapes.csv": [
            header,
            "",
            header,
            make_line(),
            make_line(),
            make_line() + ",",
            "1,A",
            " ",
        ],
        "train/reversed.csv": [
            ",".join(f'"{name}"' for name in names[::-1]),
            make_line(names[::-1]),
        ],
        "train/twice.csv": [header + ",id,note,note", make_line() + ",x,y,z"],
        "train/only-a-header.csv": [header],
        "test/empty-header.csv": ["", "1"],
        "test/with-loss.csv": [header.replace("cat7,", "Cat7,"), make_line()],
        "test/types.csv": ["a,b,c,d,e", f"1,{2**31},{2**63},1,", f"-{2**31},1,1,NaN,"],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
