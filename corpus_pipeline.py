"""Turns a corpus of documents into token ids for training.

Bad documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, secrets are masked, and what is left is
encoded.  Each stage takes the documents that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import new_work_dir
from shoplens.llm import decontaminate, quality, secrets, simhash
from shoplens.llm.queries import rank_file, read_corpus, tokenized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass quality rules learned from the labelled ones."""
    return quality.keep_good(docs, quality.rules_from(docs, read_corpus(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints at most two bits apart."""
    return simhash.keep_one_per_group(spark, docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_leaks(spark, docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    clean = secrets.mask_secrets(docs, secrets.train(docs))
    length = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, with digests of them and their decoded text."""
    return tokenized(spark, docs, rank_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each writes a table of its own in
    the session's shared folder, which the next one reads."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    return docs
