"""Turns raw documents into packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Its result is written as Parquet in the shared
work folder and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import session
from dexlens.llm import decontamination, packing, quality_rules, repeated_text, similar_texts, token_ids

#: Repeated text is cut from so many bytes on, and from so many words on where they are short.
REPEATED_BYTES = 240
REPEATED_WORDS = 51


def reject_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.filter_documents(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_texts.keep_one_of_each(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    left = repeated_text.without_repeated_text(docs, REPEATED_BYTES, REPEATED_WORDS)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, token_ids.read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``base_dir``; returns the packed pieces."""
    folder = session.new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, base_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
