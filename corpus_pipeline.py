"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; what one
writes is what the next one reads.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.llm import exact_dedup, jobs, mixture, rule_ensemble, simhash
from voltlake.session import run_dir
from voltlake.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = rule_ensemble.learn_quality(docs, load(spark, source_dir, "labels"), jobs.is_held_out())
    return rule_ensemble.keep_good(docs, model, jobs.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, the first, of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources reads them."""
    return mixture.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_MOST)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token counts and digests of every document in the mix."""
    return jobs.encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored as Parquet in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = load(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
