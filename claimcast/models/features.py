"""Model input features: their columns, vector order and category encodings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, posexplode_outer

from claimcast.functions import sql
from claimcast.operators.categories import category_counts
from claimcast.operators.reshape import select_columns, union_by_name, with_column_names
from claimcast.schema import is_categorical
from claimcast.sources.tables import collect_bounded, create_small_dataframe

# Category dictionaries are part of the model, so they are sent to every executor.
MAX_DICTIONARY_ENTRIES = 1_000_000
# Larger dictionaries use a broadcast hash join; smaller ones are faster as an inline map lookup.
_MAX_INLINE_LABELS = 128


@dataclass(frozen=True)
class FeatureSpace:
    """Feature ``names`` in vector order, and each categorical feature's ``labels`` in code order."""

    names: tuple[str, ...]
    labels: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        dfs: Sequence[DataFrame],
        names: Sequence[str],
        max_categories: int | None = None,
        max_entries: int = MAX_DICTIONARY_ENTRIES,
    ) -> "FeatureSpace":
        """Index categories by descending frequency across ``dfs``, breaking ties by code point.

        Columns with more than ``max_categories`` distinct values are dropped. The dictionaries are
        collected to the driver, so more than ``max_entries`` values in total raises an error.
        """
        categorical_cols = [name for name in names if is_categorical(name)]
        labels: dict[str, list[str]] = {name: [] for name in categorical_cols}
        if categorical_cols:
            counts = category_counts(
                union_by_name(select_columns(df, categorical_cols) for df in dfs),
                categorical_cols,
            )
            if max_categories is not None:
                # One value over the limit is enough to exclude a column.
                row_number = F.row_number().over(
                    Window.partitionBy("column_name").orderBy("category")
                )
                counts = counts.withColumn("place", row_number).where(
                    f"place <= {max_categories + 1}"
                )
            entries = collect_bounded(counts, max_entries, "The features' dictionary")
            for entry in sorted(
                entries, key=lambda entry: (-entry.n_rows, entry.category)
            ):
                labels[entry.column_name].append(entry.category)
        space = cls(
            tuple(names), {name: tuple(values) for name, values in labels.items()}
        )
        return space if max_categories is None else space.narrowed(max_categories)

    def narrowed(self, max_categories: int) -> "FeatureSpace":
        """Return a feature space without the features whose cardinality exceeds the limit."""
        return self.select(
            [n for n in self.names if len(self.labels.get(n, ())) <= max_categories]
        )

    def select(self, names: Sequence[str]) -> "FeatureSpace":
        """Return a feature space with only the given features."""
        return FeatureSpace(
            tuple(names), {n: self.labels[n] for n in names if n in self.labels}
        )

    def inputs(self, claims: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the claims with any lookup joins, and a numeric SQL expression for each feature.

        An expression is null where the value is null, NaN, infinite or not in the dictionary.
        """
        feature_exprs = []
        for slot, name in enumerate(self.names):
            labels = self.labels.get(name)
            if labels is None:
                feature_exprs.append(sql.finite_or_null(name))
            elif len(labels) <= _MAX_INLINE_LABELS:
                map_entries = ", ".join(
                    f"{sql.text(label)}, {code}D" for code, label in enumerate(labels)
                )
                feature_exprs.append(
                    f"map({map_entries})[{sql.name(name)}]"
                    if map_entries
                    else "double(NULL)"
                )
            else:
                code_col = f"_code_{slot}"
                label_col = f"_label_{slot}"
                schema = f"{code_col} double, {label_col} string"
                lookup_df = broadcast(
                    create_small_dataframe(
                        claims.sparkSession, enumerate(labels), schema
                    )
                )
                claims = claims.join(
                    lookup_df, F.expr(f"{sql.name(name)} = {label_col}"), "left"
                )
                feature_exprs.append(code_col)
        return claims, feature_exprs

    def encode(self, claims: DataFrame) -> DataFrame:
        """Add an ``idx_<column>`` column with the category code for each categorical feature."""
        categorical_space = self.select(list(self.labels))
        source_df, feature_exprs = categorical_space.inputs(claims)
        encoded_cols = map(sql.name, categorical_space.encoded_names())
        code_exprs = (
            f"{expr} AS {name}" for expr, name in zip(feature_exprs, encoded_cols)
        )
        return source_df.selectExpr(*map(sql.name, claims.columns), *code_exprs)

    def encoded_names(self) -> list[str]:
        """Return the model's input columns in the output of ``encode``, in vector order."""
        return [f"idx_{name}" if name in self.labels else name for name in self.names]

    def assemble(self, claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and ``features``, an array of the encoded feature values."""
        source_df, feature_exprs = self.inputs(claims)
        array_expr = f"CAST({sql.split_codegen_methods(sql.array(feature_exprs))} AS array<double>) AS features"
        return source_df.selectExpr(*map(sql.name, keep), array_expr)

    def problems(self, claims: DataFrame) -> DataFrame:
        """Count invalid values by id, column and problem type: null, not_finite or unlisted."""
        source_df, feature_exprs = self.inputs(claims)
        problem_exprs = [
            f"CASE WHEN {sql.name(name)} IS NULL THEN 'null' WHEN {expr} IS NULL"
            f" THEN '{'unlisted' if name in self.labels else 'not_finite'}' END"
            for name, expr in zip(self.names, feature_exprs)
        ]
        counts = (
            source_df.selectExpr(
                "id",
                f"{sql.split_codegen_methods(sql.array(problem_exprs))} AS findings",
            )
            .select("id", posexplode_outer("findings").alias("slot", "problem"))
            .where(col("problem").isNotNull())
            .groupBy("id", "slot", "problem")
            .agg(count("*").alias("n_rows"))
        )
        named_counts = with_column_names(counts, self.names)
        return named_counts.select("id", "column_name", "problem", "n_rows")
