"""Unoptimized reference implementations of preprocessing and linear model fitting for tests."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from claimcast.schema import EXCLUDED_COLUMNS


def read(data_dir: str, name: str) -> pd.DataFrame:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def uniform(salt: str, ids: pd.Series) -> np.ndarray:
    digests = (
        hashlib.md5(f"12345:{salt}:{claim_id}".encode()).hexdigest() for claim_id in ids
    )
    return np.array([int(digest[:8], 16) / 2**32 for digest in digests])


def filter_complete_rows(
    claims: pd.DataFrame, columns: list[str] | None = None
) -> pd.DataFrame:
    subset = claims if columns is None else claims[columns]
    is_finite = np.isfinite(subset.select_dtypes("float")).all(axis=1)
    return claims[subset.notna().all(axis=1) & is_finite]


def split_train_validation(claims: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    complete_claims = filter_complete_rows(claims)
    train_mask = uniform("split", complete_claims.id) < 0.75
    return complete_claims[train_mask], complete_claims[~train_mask]


def feature_names(claims: pd.DataFrame) -> list[str]:
    return [
        c for c in claims if c.startswith(("cat", "cont")) and c not in EXCLUDED_COLUMNS
    ]


def build_vocabularies(*tables: pd.DataFrame) -> dict[str, list[str]]:
    vocabularies = {}
    for column in feature_names(tables[0]):
        if column.startswith("cat"):
            counts = Counter(
                value for table in tables for value in table[column].dropna()
            )
            vocabularies[column] = [
                value for _, value in sorted((-n, v) for v, n in counts.items())
            ]
    return vocabularies


def build_design_matrix(
    claims: pd.DataFrame, features: list[str], vocabularies: dict
) -> np.ndarray:
    """Return an intercept column of ones followed by the numerically encoded features."""
    columns = [
        (
            claims[name].map(
                {category: code for code, category in enumerate(vocabularies[name])}
            )
            if name in vocabularies
            else claims[name]
        )
        for name in features
    ]
    return np.column_stack([np.ones(len(claims)), *columns]).astype(float)


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, strength=0.001, l1_share=0.001
) -> np.ndarray:
    """Return the intercept and coefficients, fit by coordinate descent on the design matrix."""
    y, x = np.asarray(y, float), x[:, 1:]
    has_variance = np.ptp(x, axis=0) > 0
    scale = np.where(has_variance, x.std(axis=0), 1)
    z = np.asfortranarray((x - x.mean(axis=0)) / scale)
    coef = np.linalg.lstsq(z, y - y.mean())[0] * has_variance
    residual = y - y.mean() - z @ coef
    for _ in range(5000):
        prev_coef = coef.copy()
        for j in np.flatnonzero(has_variance):
            unpenalized = coef[j] + z[:, j] @ residual / len(y)
            updated = np.sign(unpenalized) * max(
                abs(unpenalized) - strength * l1_share, 0
            )
            updated /= 1 + strength * (1 - l1_share) / y.std()
            residual -= z[:, j] * (updated - coef[j])
            coef[j] = updated
        if np.abs(coef - prev_coef).max() < 1e-6:
            break
    return np.append(y.mean() - x.mean(axis=0) @ (coef / scale), coef / scale)


def rmse(predictions, losses) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(losses)) ** 2)))
