"""DuckDB SQL fragments shared by the ``*_SQL`` statements in the query modules."""

from collections.abc import Iterable, Sequence

from claimcast.schema import CATEGORICAL, CONTINUOUS, EXCLUDED_COLUMNS

USED_CATEGORICAL = tuple(
    column for column in CATEGORICAL if column not in EXCLUDED_COLUMNS
)
FEATURES = (*USED_CATEGORICAL, *CONTINUOUS)
CLAIM_COLUMNS = (*CATEGORICAL, *CONTINUOUS)
NUMERIC_COLUMNS = (*CONTINUOUS, "loss")


def comma_join(items: Iterable[str]) -> str:
    """Join the items into a comma-separated string."""
    return ", ".join(items)


def names(columns: Iterable[str]) -> str:
    """Format column names as a DuckDB list literal."""
    return str(list(columns))


def unpivot_sql(
    table: str, columns: Sequence[str], keep: str = "NULL AS nothing"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value`` rows."""
    return f"""(
        SELECT {keep}, unnest({names(columns)}) AS column_name, unnest([{comma_join(columns)}]) AS value
        FROM {table})"""


def is_complete_sql(columns: Iterable[str]) -> str:
    """Build a predicate that is true when none of the columns is null, NaN or infinite."""
    predicates = (
        f"isfinite({c})" if c in NUMERIC_COLUMNS else f"{c} IS NOT NULL"
        for c in columns
    )
    return f"coalesce({' AND '.join(predicates)}, false)"


def draw(salt: str) -> str:
    """Build an expression for a deterministic, salted 32-bit hash of the claim id."""
    return f"('0x' || md5(concat_ws(':', '12345:{salt}', id))[:8])::BIGINT"


def to_utc_sql(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def latest_messages_sql(feed: str, event_time: str) -> str:
    """Build a subquery that selects the latest message for each claim by event time."""
    return f"""(
        SELECT * FROM {feed} WHERE id IS NOT NULL AND {event_time} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY {event_time} DESC, message_id DESC) = 1)"""


def linear_input_ctes(table: str) -> str:
    """Build the CTEs ``numbered`` (rows with row numbers) and ``inputs`` (values per model term)."""
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table}),
    inputs AS (
        SELECT row_no, term, weight, list_position(labels, value) - 1 AS input,
               CASE WHEN value IS NULL THEN 'null' ELSE 'unlisted' END AS problem
        FROM {unpivot_sql("numbered", CATEGORICAL, "row_no")} JOIN saved_linear ON term = column_name
        UNION ALL
        SELECT row_no, term, weight, CASE WHEN isfinite(value) THEN value END,
               CASE WHEN value IS NULL THEN 'null' ELSE 'not_finite' END
        FROM {unpivot_sql("numbered", CONTINUOUS, "row_no")} JOIN saved_linear ON term = column_name
        UNION ALL
        SELECT row_no, term, weight, 1, NULL
        FROM numbered JOIN saved_linear ON term = 'intercept')"""


def linear_predictions_sql(table: str) -> str:
    """Build a subquery that adds the ``saved_linear`` model's ``prediction`` to each row."""
    return f"""(
        WITH {linear_input_ctes(table)}
        SELECT * FROM numbered JOIN (
            SELECT row_no,
                   CASE WHEN count(input) = count(*) THEN sum(weight * input ORDER BY term) END
                       AS prediction
            FROM inputs GROUP BY row_no) USING (row_no))"""


def tree_output_ctes(table: str) -> str:
    """Build ``WITH RECURSIVE`` CTEs for the input rows (``claims``) and per-tree ``outputs``."""
    return f"""
    claims AS MATERIALIZED (
        SELECT row_number() OVER () AS claim_no, *,
               [{comma_join(CATEGORICAL)}] AS texts, [{comma_join(CONTINUOUS)}] AS numbers
        FROM {table}),
    visits AS (
        SELECT claim_no, node_id FROM claims JOIN saved_trees ON node_depth = 0
        WHERE {is_complete_sql(FEATURES)}
        UNION ALL
        SELECT claim_no,
               CASE WHEN numbers[list_position({names(CONTINUOUS)}, feature)] <= threshold
                      OR texts[list_position({names(CATEGORICAL)}, feature)] IN left_values
                    THEN left_id ELSE right_id END
        FROM visits JOIN saved_trees USING (node_id) JOIN claims USING (claim_no)
        WHERE feature IS NOT NULL),
    outputs AS (
        SELECT claim_no, model_name, tree_no, tree_weight, tree_weight * node_value AS output
        FROM visits JOIN saved_trees USING (node_id) WHERE feature IS NULL)"""


def tree_predictions_sql(table: str) -> str:
    """Build a subquery that adds the ``gbt_loss`` and ``rf_loss`` predictions to each row."""
    return f"""(
        WITH RECURSIVE {tree_output_ctes(table)}
        SELECT * FROM claims LEFT JOIN (
            SELECT claim_no, sum(output) FILTER (model_name = 'gbt') AS gbt_loss,
                   sum(output) FILTER (model_name = 'rf') AS rf_loss
            FROM outputs GROUP BY claim_no) USING (claim_no))"""


SPLIT_EXPR = (
    f"CASE WHEN {draw('split')} < 0.75 * 4294967296 THEN 'train' ELSE 'validation' END"
)
SPLIT_OR_DROPPED_EXPR = f"CASE WHEN {is_complete_sql(('id', *CLAIM_COLUMNS, 'loss'))} THEN {SPLIT_EXPR} ELSE 'dropped' END"
COMPLETE_CLAIMS = f"(SELECT *, {SPLIT_OR_DROPPED_EXPR} AS split FROM train_claims WHERE split <> 'dropped')"
ALL_CLAIMS = "(SELECT * FROM train_claims UNION ALL BY NAME SELECT * FROM test_claims)"
FINITE_LOSS_CLAIMS = "(SELECT * FROM train_claims WHERE isfinite(loss))"
EVALUABLE_CLAIMS = f"(SELECT * FROM {linear_predictions_sql(FINITE_LOSS_CLAIMS)} WHERE prediction IS NOT NULL)"

VOCABULARY = f"""(
    SELECT column_name, value AS category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT
               AS code
    FROM {unpivot_sql(ALL_CLAIMS, CATEGORICAL)} WHERE value IS NOT NULL GROUP BY column_name, value)"""

LOSS_STATS = "avg(loss) AS avg_loss, min(loss) AS min_loss, max(loss) AS max_loss"
LOSS_AND_PREDICTION_MEANS = "avg(loss) AS avg_loss, avg(prediction) AS avg_prediction"
MSE = "avg((prediction - loss) ** 2) AS mse"
RMSE = "sqrt(avg((prediction - loss) ** 2)) AS rmse"
MAE = "avg(abs(prediction - loss)) AS mae"
R2 = "if(min(loss) < max(loss), 1 - avg((prediction - loss) ** 2) / var_pop(loss), NULL) AS r2"
EXPLAINED_VARIANCE = "avg(prediction ** 2) - 2 * avg(prediction) * avg(loss) + avg(loss) ** 2 AS explained_variance"
