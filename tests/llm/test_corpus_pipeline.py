"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimcast.llm.queries import BENCHMARK_OVERLAP_SQL
from tests.compare import run_sql
from tests.llm import made_up
from tests.llm.test_near_duplicates import (
    shingle_set,
    similar_pairs,
    reference_connected_components,
)
from tests.llm.test_packing import unpack

TABLES = ("documents", "labels", "benchmark")


def run_pipeline_stages(spark, folder) -> dict[str, pa.Table]:
    """Run the pipeline on the tables in `folder` and return each stage's output by name."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "scratch_path", lambda *_: str(folder))
        packed = corpus_pipeline.run(spark, str(folder)).toArrow()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return {name: pq.read_table(folder / name) for name in stage_names[:-1]} | {
        stage_names[-1]: packed
    }


def get_sorted_texts(table: pa.Table) -> list[tuple]:
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    return sorted(rows, key=lambda row: (row[0] is None, row[0], repr(row[1])))


@pytest.fixture(scope="module")
def folder(medium_dir, tmp_path_factory):
    """Write the sample corpus with added duplicates, edge-case rows and colliding column names."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        if name == "documents":
            edge_cases = [
                dict(zip(("doc_id", "text", "source"), row))
                for row in made_up.EDGE_CASE_ROWS
            ]
            table = pa.concat_tables(
                [table, table[:30], pa.Table.from_pylist(edge_cases, table.schema)]
            )
            for column in made_up.COLLIDING_COLUMN_NAMES[:-2]:
                table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def stages(spark, folder) -> dict[str, pa.Table]:
    return run_pipeline_stages(spark, folder)


def test_stages_before_packing_preserve_input_columns(stages, folder):
    columns = pq.read_schema(folder / "documents.parquet").names
    assert [table.column_names for table in stages.values()][:-1] == [columns] * 4


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    stages, folder
):
    labels = pq.read_table(folder / "labels.parquet").to_pandas()
    is_retained = labels.doc_id.isin(stages["quality"]["doc_id"].to_pylist())
    assert (
        is_retained[labels.quality == 0].mean() < 0.05
        and is_retained[labels.quality == 1].mean() > 0.99
    )


def test_deduplication_keeps_first_document_per_group(stages):
    input_rows = get_sorted_texts(stages["quality"])
    edges = similar_pairs([shingle_set(text) for _, text in input_rows], Fraction(4, 5))
    first_indices = sorted(set(reference_connected_components(len(input_rows), edges)))
    assert get_sorted_texts(stages["near_duplicates"]) == [
        input_rows[index] for index in first_indices
    ]


def test_decontamination_drops_contaminated_documents(stages, medium_dir):
    contaminated_ids = {
        row[0] for row in run_sql(BENCHMARK_OVERLAP_SQL, medium_dir)[1] if row[-1]
    }
    input_rows = get_sorted_texts(stages["near_duplicates"])
    output_rows = get_sorted_texts(stages["decontamination"])
    assert (
        output_rows
        == [row for row in input_rows if row[0] not in contaminated_ids]
        != input_rows
    )


def test_packed_sequences_match_mixing_output(stages, tokenizer):
    mixed_counts = Counter(get_sorted_texts(stages["mixing"]))
    assert set(mixed_counts) < set(get_sorted_texts(stages["decontamination"]))
    assert 2 <= max(mixed_counts.values()) <= 3
    assert unpack(stages["packing"], tokenizer) == mixed_counts


def test_empty_input_produces_empty_stage_outputs(spark, small_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert [len(table) for table in run_pipeline_stages(spark, tmp_path).values()] == [
        0
    ] * 5
