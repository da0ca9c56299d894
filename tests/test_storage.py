"""Tests for input readers and atomic output writes."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimcast.sources.folders import published, scratch_path, get_shared_scratch_dir
from claimcast.sources.lines import read_lines
from claimcast.sources.registry import ModelRegistry
from claimcast.sources.tables import read_claims, read_predictions, write_predictions
from tests.compare import assert_same_rows


def test_scratch_paths_are_unique_and_under_configured_dir(spark):
    first = scratch_path(spark, "job")
    second = scratch_path(spark, "job")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_scratch_dir(spark))
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(InterruptedError), published(
        spark, f"{tmp_path}/out"
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        assert not (tmp_path / "out").exists()
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_predictions_round_trip_exactly_and_are_not_overwritten(spark, tmp_path):
    rows = [(2**40, 0.1 + 0.2), (None, -1e-300), (7, 1 / 3), (7, 1 / 3)]
    predictions = spark.createDataFrame(rows, "id bigint, loss double")
    path = f"{tmp_path}/out"
    write_predictions(predictions, path, single_file=True)
    (csv_file,) = Path(path).glob("*.csv")
    assert csv_file.read_text().startswith("id,loss\n")
    with pytest.raises(FileExistsError):
        write_predictions(predictions.limit(1), path)
    assert Counter(map(tuple, read_predictions(spark, path).collect())) == Counter(rows)


def test_read_claims_normalizes_column_types(spark, tmp_path):
    csv_file = tmp_path / "claims.csv"
    csv_file.write_text('id,cat1,cat2,cont1,loss\n1,01,"a,b",2,30\n2,1,"x""y",4,50\n')
    claims = read_claims(spark, str(csv_file))
    assert [dtype for _, dtype in claims.dtypes] == [
        "bigint",
        "string",
        "string",
        "double",
        "double",
    ]
    assert_same_rows(claims, [(1, "01", "a,b", 2.0, 30.0), (2, "1", 'x"y', 4.0, 50.0)])


def test_read_claims_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,cont1,cont2\n1,2,3\n")
    (tmp_path / "b.csv").write_text("id,cont2,cont1\n1,3,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_claims(spark, str(tmp_path)).collect()


# These CSV records are intentionally malformed.
@pytest.mark.parametrize(
    "line", ["2,B,0,25,200", "2,B,200", "2.5,B,0,200", '2,"a\nb",0,200']
)
def test_malformed_record_raises_despite_column_pruning(spark, tmp_path, line):
    (tmp_path / "claims.csv").write_text(f"id,cat1,cont1,loss\n1,A,0.5,100\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_claims(spark, str(tmp_path)).select("id", "loss").collect()


def test_multi_line_option_parses_quoted_newlines(spark, tmp_path):
    (tmp_path / "claims.csv").write_text('id,cat1,loss\n1,"a\nb",100\n2,c,200\n')
    claims = read_claims(spark, str(tmp_path), multi_line=True)
    assert_same_rows(claims, [(1, "a\nb", 100.0), (2, "c", 200.0)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "train/a b+c%.csv": [f"line {n}" for n in range(500)],
        "b.csv": ["header", "", "last"],
    }
    input_dir = tmp_path / "new deliveries"
    (input_dir / "train").mkdir(parents=True)
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        actual = read_lines(spark, str(input_dir))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(actual, expected)


def test_saving_model_does_not_promote_it(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(LookupError):
        registry.load()
    assert (registry.publish(spark.range(1)), registry.save(spark.range(2))) == (1, 2)
    assert registry.load().count() == 1
    for version in (2, 1):
        registry.promote(version)
        assert registry.load().count() == version
    with pytest.raises(LookupError):
        registry.promote(3)


def test_read_lines_skips_already_ingested_files(spark, tmp_path):
    for name in ("old.csv", "new.csv"):
        (tmp_path / name).write_text("header\n")
    ingested_df = spark.createDataFrame([["old.csv"]], "file_name string")
    new_df = read_lines(spark, str(tmp_path), skip=ingested_df)
    assert_same_rows(new_df, [("new.csv", 1, "header")])
    assert read_lines(
        spark, str(tmp_path), skip=ingested_df.union(new_df.select("file_name"))
    ).isEmpty()
    assert_same_rows(
        read_lines(spark, str(tmp_path), skip=ingested_df.limit(0), max_new_files=1),
        new_df,
    )
