"""Predefined corpus processing jobs over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from claimcast.llm.classifiers import build_training_examples
from claimcast.llm.decontamination import BenchmarkIndex, find_benchmark_passages
from claimcast.llm.mixing import Source, assign_copies
from claimcast.llm.near_duplicates import find_near_duplicates
from claimcast.llm.packing import pack_documents, write_sequences
from claimcast.llm.quality import QualityModel
from claimcast.llm.segmentation import count_words
from claimcast.llm.tokenizer import Tokenizer
from claimcast.llm.toxicity import ToxicityModel
from claimcast.llm.url_filter import UrlRule, classify_urls, extract_visible_text
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_table

# Allow and block rules that take precedence over the URL classifier.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, write them to shared storage and read back."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), Tokenizer.load()
    )
    return write_sequences(sequences, scratch_path(spark, "sequences"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 0.85 similarity and flag the document to keep in each cluster."""
    clusters_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    return _train_and_score(
        spark, data_dir, ToxicityModel, "toxic", _doc_id_hash_mod(5) == 0
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    return _train_and_score(
        spark, data_dir, QualityModel, "quality", _doc_id_hash_mod(3) == 1
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, segmenting names with all pages' vocabulary."""
    pages = read_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages, count_words(pages, extract_visible_text()), URL_RULES
    )
    host_words = array_join("host_words", " ").alias("host_words")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", host_words, "block_score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = BenchmarkIndex.build(read_table(spark, data_dir, "benchmark"))
    return find_benchmark_passages(
        read_table(spark, data_dir, "documents"), index
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with up to three copies."""
    assigned_df = assign_copies(
        read_table(spark, data_dir, "documents"), standard_weights
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return assigned_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def standard_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def _doc_id_hash_mod(divisor: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % divisor


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[QualityModel | ToxicityModel],
    label_col: str,
    is_held_out: Column,
) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored_df = model_cls.fit(
        build_training_examples(documents, labels, label_col)
    ).score(documents)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (
  SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT pairs.doc_id, other FROM pairs
  JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 85 * (a.n + b.n - common)),
reachable AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT r.doc_id, links.other FROM reachable r JOIN links ON links.doc_id = r.other),
components AS (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH
texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, {_NORMALISED_WORDS_SQL} AS w FROM documents),
items AS (
  SELECT item_id::VARCHAR AS item, {_NORMALISED_WORDS_SQL} AS w, least(len(w), 10) AS width FROM benchmark),
windows AS (
  SELECT item, width,
    unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
  FROM items WHERE width > 0),
runs AS (
  SELECT row_no, unnest(range(1, len(w) - width + 2)) AS start,
    unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
  FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
  SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS listing
  FROM (SELECT *, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (run))
  GROUP BY row_no)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(listing, '')) AS items_sha256, listing IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
