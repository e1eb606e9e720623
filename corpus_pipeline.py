"""From raw documents to token ids of clean, distinct text.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again before the next stage, so a lost executor or a restart
costs one stage at most. ``folder`` holds the tables ``labels`` and
``benchmark`` that some stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import benchmark_leaks, quality_rules, repeated_passages, simhash_dedup, word_bpe
from marquee.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the rule ensemble, fitted on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality_rules.keep_good_texts(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs, width=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 20 words or more that an earlier document holds, and counts the characters anew."""
    cut = repeated_passages.without_repeats(docs, window=20)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage of five words or more."""
    return benchmark_leaks.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), least_words=5)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to."""
    return word_bpe.encode_and_back(docs, word_bpe.vocabulary_text())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
