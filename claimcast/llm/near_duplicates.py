"""Near-duplicate detection with MinHash LSH, exact Jaccard verification and connected components.

Documents with identical shingle sets are first collapsed into one *node*. Nodes whose signatures
share a band fall into the same *bucket*, and ``bucket_links`` verifies which of these candidates
meet the similarity threshold.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from claimcast.llm.bucket_links import find_similarity_components
from claimcast.llm.columns import document_key, apply_text_udf, temp_column_name
from claimcast.llm.components import with_component
from claimcast.llm.ragged import Ragged
from claimcast.llm.sketching import (
    compute_band_keys,
    compute_num_bands,
    compute_minhash_signatures,
)
from claimcast.llm.words import splitmix64, hash_text_shingles
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize

_SKETCH_FIELDS = "n_shingles bigint, digest binary, buckets array<bigint>"


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_size: int = 6,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``key`` and ``first`` per row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, as 64-bit
    hashes; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity
    is at least ``threshold``. There are no false positives. A pair exactly at the threshold is
    missed with probability ``miss_rate``, which drops steeply at higher similarities.

    ``component_id`` is the smallest id in the component, and ``kept`` is true if it equals the
    row's id. ``key`` is the row's ``document_key``, and ``first`` is the component's smallest key.

    Null texts and texts without words are never linked. Rows that share an id are each compared by
    their own text. Null ids sort last. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    bands = compute_num_bands(threshold, band_size, miss_rate)
    sketch_col = apply_text_udf(
        partial(_compute_sketches, shingle_words, bands, band_size), _SKETCH_FIELDS
    )
    keyed_texts = documents.select(document_key().alias("key"), "text")
    sketches = materialize(
        keyed_texts.select("key", sketch_col.alias("sketch")).select("key", "sketch.*")
    )
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )
    bucket_members = materialize(_find_candidate_buckets(nodes))
    candidates = materialize(
        nodes.join(bucket_members, "node", "left_semi").select("node", "key")
    )
    shingles_col = apply_text_udf(
        partial(_compute_shingle_sets, shingle_words), "shingles array<bigint>"
    )
    shingle_sets = materialize(
        keyed_texts.join(broadcast_if_small(candidates), "key")
        .dropDuplicates(["node"])
        .select("node", shingles_col["shingles"].alias("shingles"))
    )
    components = find_similarity_components(
        bucket_members, shingle_sets, Fraction(threshold).limit_denominator(10**6)
    )

    labeled_nodes = with_component(nodes.select("node", "digest", "key"), components)
    min_keys = materialize(
        labeled_nodes.groupBy("component").agg(F.min("key").alias("first"))
    )
    min_key_by_digest = labeled_nodes.join(min_keys, "component").select(
        "digest", "first"
    )
    canonical_key = coalesce("first", "key")
    return sketches.join(min_key_by_digest, "digest", "left").select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        col("key.doc_id").eqNullSafe(canonical_key["doc_id"]).alias("kept"),
        "key",
        canonical_key.alias("first"),
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns.

    The row with the smallest id is kept, once, even if it has exact duplicates. Ties are broken by
    a hash of the text and then of the full row, never by input order. Rows without words belong to
    no component and are all kept.
    """
    components = find_near_duplicates(documents, **kwargs).where("n_shingles > 0")
    key_col = temp_column_name()
    duplicate_keys = materialize(
        components.groupBy(
            col("key").alias(key_col), (col("key") == col("first")).alias("is_first")
        )
        .count()
        .where("NOT is_first OR count > 1")
    )
    join_condition = document_key() == col(key_col)
    unaffected_rows = documents.join(
        broadcast_if_small(duplicate_keys.select(key_col)), join_condition, "left_anti"
    )
    duplicate_canonical_keys = broadcast_if_small(
        duplicate_keys.where("is_first").select(key_col)
    )
    deduplicated = (
        documents.join(duplicate_canonical_keys, join_condition, "left_semi")
        .select(document_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return unaffected_rows.union(deduplicated.select("row.*"))


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, as input for ``find_similarity_components``."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    candidate_buckets = materialize(
        node_buckets.groupBy("bucket").count().where("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    bucket_members = node_buckets.join(broadcast_if_small(candidate_buckets), "bucket")
    return bucket_members.select("bucket", "node", "n_shingles", centrality)


def _compute_shingle_sets(shingle_words: int, texts: pa.Array) -> dict:
    shingle_sets = hash_text_shingles(
        Ragged.from_strings(texts), shingle_words
    ).distinct()
    return {
        "shingles": shingle_sets.holding(shingle_sets.values.view(np.int64)).to_arrow()
    }


def _compute_sketches(
    shingle_words: int, bands: int, band_size: int, texts: pa.Array
) -> dict:
    shingle_sets = hash_text_shingles(
        Ragged.from_strings(texts), shingle_words
    ).distinct()
    checksums = [
        shingle_sets.reduce(np.add),
        shingle_sets.holding(splitmix64(shingle_sets.values)).reduce(np.add),
    ]
    band_keys = compute_band_keys(
        compute_minhash_signatures(shingle_sets, bands * band_size), band_size
    )
    return {
        "n_shingles": shingle_sets.lengths,
        "digest": [pair.tobytes() for pair in np.column_stack(checksums)],
        "buckets": pa.FixedSizeListArray.from_arrays(band_keys.ravel(), bands),
    }
