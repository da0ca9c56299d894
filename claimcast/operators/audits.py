"""Data quality checks for input schemas, missing values and keys."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, lit

from claimcast.functions import sql
from claimcast.functions.missing import get_float_columns, has_missing
from claimcast.operators.reshape import batch_columns, union_by_name
from claimcast.schema import (
    EXCLUDED_COLUMNS,
    feature_columns,
    is_categorical,
    get_column_role,
)


def schema_profile(
    claims: DataFrame, excluded: Collection[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Return one row per column with its position, type, role, and null and NaN counts."""
    float_columns = get_float_columns(claims)
    exprs = []
    for position, (column, data_type) in enumerate(claims.dtypes, start=1):
        n_nan = (
            f"count_if(isnan({sql.name(column)}))" if column in float_columns else "0L"
        )
        exprs.append(
            f"struct({sql.text(column)} AS column_name, {position} AS position,"
            f" {sql.text(data_type)} AS data_type, {sql.text(get_column_role(column, excluded))} AS role,"
            f" count(*) AS n_rows, count(*) - count({sql.name(column)}) AS n_null,"
            f" {n_nan} AS n_nan)"
        )
    batch_dfs = (
        claims.selectExpr(f"{sql.array(batch)} AS part")
        for batch in batch_columns(exprs)
    )
    return union_by_name(batch_dfs).select(inline("part"))


def null_audit(
    claims: DataFrame, excluded: Collection[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Count the rows with a null or NaN in any column, and those with one only in ``excluded``."""
    flags_df = claims.select(
        has_missing(claims, [c for c in claims.columns if c not in excluded]).alias(
            "in_used"
        ),
        has_missing(claims, [c for c in claims.columns if c in excluded]).alias(
            "in_excluded"
        ),
    )
    is_dropped = col("in_used") | col("in_excluded")
    return flags_df.agg(
        count("*").alias("n_rows"),
        count_if(~is_dropped).alias("n_kept"),
        count_if(is_dropped).alias("n_dropped"),
        count_if(is_dropped & ~col("in_used")).alias("n_only_excluded"),
        (count_if(is_dropped) > 0).alias("has_missing"),
    )


def audit_ids(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return null or duplicate ids, with the number of distinct rows for each.

    Rows are compared by a 128-bit hash, so 16 bytes per row are shuffled instead of every column.
    """
    combined_df = labelled.withColumn("is_labelled", lit(True)).unionByName(
        unlabelled.withColumn("is_labelled", lit(False)), allowMissingColumns=True
    )
    exprs_by_type = defaultdict(list)
    for column, data_type in combined_df.drop("id", "is_labelled").dtypes:
        exprs_by_type[data_type].append(sql.name(column))
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        exprs_by_type["is null"].append(f"{sql.name(column)} IS NULL")
    hash_args = ", ".join(map(sql.array, exprs_by_type.values()))
    hashes = [
        expr(f"xxhash64({salt}, {hash_args})").alias(f"digest_{salt}")
        for salt in (1, 2)
    ]
    versions_df = combined_df.groupBy("id", *hashes).agg(
        count_if("is_labelled").alias("n_train"),
        count_if(~col("is_labelled")).alias("n_test"),
    )
    id_counts_df = versions_df.groupBy("id").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        count("*").alias("n_versions"),
    )
    return id_counts_df.where(col("id").isNull() | (col("n_train") + col("n_test") > 1))


def validate_feature_schemas(
    labelled: DataFrame,
    unlabelled: DataFrame,
    excluded: Collection[str] = EXCLUDED_COLUMNS,
) -> None:
    """Raise ``ValueError`` listing every missing or mistyped feature, ``id`` or ``loss`` column."""
    train_types = dict(labelled.dtypes)
    test_types = dict(unlabelled.dtypes)
    features = feature_columns(labelled, excluded) + feature_columns(
        unlabelled, excluded
    )
    errors = []
    for column in dict.fromkeys(features):
        expected = "string" if is_categorical(column) else "double"
        actual = train_types.get(column, "absent"), test_types.get(column, "absent")
        if actual != (expected, expected):
            errors.append(
                f"{column} must be {expected} in both, but is {actual[0]} and {actual[1]}"
            )
    if (
        id_types := (train_types.get("id", "absent"), test_types.get("id", "absent"))
    ) != ("bigint", "bigint"):
        errors.append(
            f"id must be a whole number in both, but is {id_types[0]} and {id_types[1]}"
        )
    if train_types.get("loss") != "double":
        errors.append(
            f"loss must be double, but is {train_types.get('loss', 'absent')}"
        )
    if errors:
        raise ValueError(
            "No model can serve both of these inputs: " + "; ".join(errors)
        )
