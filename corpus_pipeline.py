"""Five-stage pipeline that converts raw documents into packed token sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from claimcast.llm.classifiers import build_training_examples
from claimcast.llm.decontamination import BenchmarkIndex, drop_contaminated
from claimcast.llm.mixing import mix_sources
from claimcast.llm.near_duplicates import drop_near_duplicates
from claimcast.llm.packing import pack_documents
from claimcast.llm.quality import QualityModel
from claimcast.llm.queries import standard_weights
from claimcast.llm.tokenizer import Tokenizer
from claimcast.sources.folders import scratch_path
from claimcast.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and keep documents that score at least 0.5."""
    examples = build_training_examples(
        docs, read_table(spark, sf_dir, "labels"), "quality"
    )
    return QualityModel.fit(examples).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% 5-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the ``benchmark`` table."""
    return drop_contaminated(
        docs, BenchmarkIndex.build(read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of words."""
    return mix_sources(docs, standard_weights)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 token ids."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
