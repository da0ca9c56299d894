"""Transform raw claims into feature vectors, as individual steps and as an end-to-end job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.operators import sampling
from claimcast.operators.reshape import select_columns, union_by_name
from claimcast.plans.preparation import prepare_claims, write_prepared
from claimcast.queries.shared_sql import (
    FEATURES,
    COMPLETE_CLAIMS,
    LOSS_STATS,
    NUMERIC_COLUMNS,
    SPLIT_OR_DROPPED_EXPR,
    USED_CATEGORICAL,
    VOCABULARY,
    unpivot_sql,
    is_complete_sql,
    draw,
    comma_join,
    names,
)
from claimcast.schema import CONTINUOUS, SEGMENT_COLUMN
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_inputs, read_table


def _encoded_table_sql(table: str) -> str:
    """Build a DuckDB subquery that adds a ``codes`` list of category indices to each row."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table})
        SELECT * EXCLUDE (row_no) FROM numbered JOIN (
            SELECT row_no,
                   list(code::DOUBLE ORDER BY list_position({names(USED_CATEGORICAL)}, column_name))
                       AS codes
            FROM (SELECT *, value AS category FROM {unpivot_sql("numbered", USED_CATEGORICAL, "row_no")})
            JOIN {VOCABULARY} USING (column_name, category) GROUP BY row_no) USING (row_no))"""


_CODE_COLUMNS = comma_join(
    f"codes[{n}] AS idx_{c}" for n, c in enumerate(USED_CATEGORICAL, start=1)
)
_FEATURE_LIST = f"codes || [{comma_join(CONTINUOUS)}] AS features"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled claims with a null or NaN in any column."""
    return sampling.drop_null_rows(read_table(spark, data_dir, "train_claims"))


DROP_NULL_ROWS_SQL = f"""
    SELECT * FROM train_claims
    WHERE COLUMNS(*) IS NOT NULL AND NOT ({" OR ".join(f"isnan({c})" for c in NUMERIC_COLUMNS)})"""


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take deterministic 10% and 100% samples of both input tables, for cheaper trial runs."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("train_claims", "test_claims")
    }
    return union_by_name(
        sampling.sample(claims, percent / 100).select(
            lit(name).alias("table_name"),
            lit(percent).alias("percent"),
            "id",
            SEGMENT_COLUMN,
        )
        for name, claims in tables.items()
        for percent in (10, 100)
    )


BERNOULLI_SAMPLE_SQL = f"""
    SELECT table_name, "percent", id, {SEGMENT_COLUMN}
    FROM (SELECT 'train_claims' AS table_name, id, {SEGMENT_COLUMN} FROM train_claims
          UNION ALL SELECT 'test_claims', id, {SEGMENT_COLUMN} FROM test_claims)
    JOIN (VALUES (10), (100)) AS samples("percent")
        ON {draw("sample")} / 4294967296 < "percent" / 100"""


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete labelled claims 75/25 into train and validation sets."""
    split = sampling.split_claims(read_table(spark, data_dir, "train_claims"))
    return split.select("id", "split", "loss")


TRAIN_VALIDATION_SPLIT_SQL = f"SELECT id, split, loss FROM {COMPLETE_CLAIMS}"


def split_and_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete claim a split, and each train claim a 10-fold and a 5-fold index."""
    split = sampling.split_claims(read_table(spark, data_dir, "train_claims"))
    return sampling.assign_folds(split.select("id", "split"), 10, 5)


SPLIT_AND_FOLD_ASSIGNMENT_SQL = f"""
    SELECT id, split,
           CASE WHEN split = 'train' THEN 10 * {draw("fold")} // 4294967296 END::INT AS fold_of_10,
           CASE WHEN split = 'train' THEN 5 * {draw("fold")} // 4294967296 END::INT AS fold_of_5
    FROM {COMPLETE_CLAIMS}"""


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each claim in the train split to one of 10 folds."""
    train = split_and_fold_assignment(spark, data_dir).where("split = 'train'")
    return train.selectExpr("id", "fold_of_10 AS fold")


KFOLD_ASSIGN_SQL = f"""
    SELECT id, fold_of_10 AS fold FROM ({SPLIT_AND_FOLD_ASSIGNMENT_SQL}) WHERE split = 'train'"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train, validation, dropped and test rows, with loss statistics for the first two."""
    return sampling.split_counts(*read_inputs(spark, data_dir))


SPLIT_COUNTS_SQL = f"""
    SELECT split, count(present) AS n_rows, {LOSS_STATS}
    FROM (VALUES ('train'), ('validation'), ('dropped'), ('test')) AS splits(split)
    LEFT JOIN (
        SELECT {SPLIT_OR_DROPPED_EXPR} AS split, if(split = 'dropped', NULL, loss) AS loss, 1 AS present
        FROM train_claims UNION ALL SELECT 'test', NULL, 1 FROM test_claims) USING (split)
    GROUP BY split"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an index column for each categorical feature of the complete labelled claims."""
    prepared = prepare_claims(spark, *read_inputs(spark, data_dir))
    return prepared.space.encode(prepared.split())


ENCODE_CATEGORIES_SQL = f"SELECT * EXCLUDE (codes), {_CODE_COLUMNS} FROM {_encoded_table_sql(COMPLETE_CLAIMS)}"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the encoded feature columns of the complete labelled claims, in vector order."""
    prepared = prepare_claims(spark, *read_inputs(spark, data_dir))
    return select_columns(
        prepared.space.encode(prepared.split()), prepared.space.encoded_names()
    )


SELECT_FEATURES_SQL = f"SELECT {_CODE_COLUMNS}, {comma_join(CONTINUOUS)} FROM {_encoded_table_sql(COMPLETE_CLAIMS)}"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the features of each complete labelled claim into a single array."""
    prepared = prepare_claims(spark, *read_inputs(spark, data_dir))
    return prepared.space.assemble(prepared.split(), keep=["id"])


ASSEMBLE_FEATURES_SQL = (
    f"SELECT id, {_FEATURE_LIST} FROM {_encoded_table_sql(COMPLETE_CLAIMS)}"
)


def prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean, split and encode both inputs; write one feature vector per usable claim."""
    prepared = prepare_claims(spark, *read_inputs(spark, data_dir))
    return write_prepared(prepared, scratch_path(spark, "prepared"))


PREPARED_CLAIMS_SQL = f"""
    WITH usable AS (
        FROM {COMPLETE_CLAIMS}
        UNION ALL BY NAME SELECT *, 'test' AS split FROM test_claims WHERE {is_complete_sql(FEATURES)})
    SELECT split, id, loss AS label, {_FEATURE_LIST} FROM {_encoded_table_sql("usable")}"""
