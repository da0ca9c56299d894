"""Deterministic sampling, splitting and fold assignment based on a hash of the claim id.

Spark's samplers depend on row position, so their results change with partitioning, and duplicates
of a claim can leak across a split. Hashing the id is reproducible across clusters and task
retries. Sampling, splitting and fold assignment each use their own salt, so they are independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, floor, lit, md5, substring, when

# The default seed, and the fraction of complete claims used for training.
SEED = 12345
TRAIN_FRACTION = 0.75


def uniform(salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``seed:salt:id``."""
    key = concat_ws(":", lit(f"{seed}:{salt}"), col("id").cast("string"))
    return conv(substring(md5(key), 1, 8), 16, 10).cast("long") / float(2**32)


def in_sample(fraction: float, seed: int = SEED) -> Column:
    """Check whether the claim is in the sample. Smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction lies from 0 to 1, not at {fraction}")
    return lit(True) if fraction == 1 else uniform("sample", seed) < fraction


def assign_split(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Assign the claim to the ``train`` or ``validation`` split."""
    return when(uniform("split", seed) < train_fraction, "train").otherwise(
        "validation"
    )


def assign_fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign the claim to a zero-based cross-validation fold."""
    return floor(uniform("fold", seed) * num_folds).cast("int")
