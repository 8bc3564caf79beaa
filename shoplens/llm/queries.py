"""The corpus operations applied to the stored tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (bpe, decontaminate, hard_negatives, html_text, languages, pii, quality, secrets, simhash,
                          substring_dedup, suffix_dedup, url_filter, whitening)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 35 or more words that recur anywhere."""
    kept = substring_dedup.remove_repeated_passages(spark, read_corpus(spark, root, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by fingerprints at most two bits apart."""
    groups = simhash.near_duplicate_groups(spark, read_corpus(spark, root, "documents"), shingle_words=3,
                                           max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def rank_file(tokenizers: str | None = None) -> str:
    """The rank file in the folder ``tokenizers``, TOKENIZER_DIR if not given."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenized(spark: SparkSession, documents: DataFrame, ranks: str) -> DataFrame:
    """The token ids of every document, with digests of them and of the text
    they decode to."""
    encoded = bpe.encode(spark, documents, ranks)
    return bpe.decode(spark, encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tokenized(spark, read_corpus(spark, root, "documents"), rank_file(tokenizers)).drop("ids")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edits."""
    return decontaminate.find_leaks(spark, read_corpus(spark, root, "documents"),
                                    read_corpus(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    documents = read_corpus(spark, root, "documents")
    return quality.judge(documents, quality.rules_from(documents, read_corpus(spark, root, "labels")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked by its address.

    A page counts as good for its host if the quality rules keep its main text."""
    pages = read_corpus(spark, root, "pages")
    rules = quality.rules_from(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
    texts = html_text.extract_text(pages).select(F.col("url").alias("doc_id"), "text")
    outcomes = quality.judge(texts, rules).select(F.col("doc_id").alias("url"), F.col("kept").alias("good"))
    return url_filter.judge_urls(pages, outcomes, allow=["com/", "www.example.com/en/"],
                                 block=["example.com/en/", "net/es/", "net/fr/"])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers."""
    found = pii.find_personal_data(read_corpus(spark, root, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(kind) for kind in pii.KINDS])

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s.kind], s.start, s.end)), ",")

    def count(kind: str):
        number = pii.KINDS.index(kind)
        return F.size(F.filter("sure", lambda s: s.kind == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("sure"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_text.extract_text(read_corpus(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without strings of 400 or more bytes that recur anywhere."""
    kept = suffix_dedup.remove_repeated_bytes(spark, read_corpus(spark, root, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    documents = read_corpus(spark, root, "documents")
    found = secrets.find_secrets(documents, secrets.train(documents))
    kinds = F.array(*[F.lit(kind) for kind in secrets.KINDS])

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s.kind], s.start, s.end)), ",")

    def count(kind: str):
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("sure", lambda s: s.kind == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(listed("sure"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's 32 leading whitened components, one row for each."""
    found = whitening.whiten(spark, read_corpus(spark, root, "embeddings"), components=32, scale=64)
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")
    return found.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "entry.whitened", "entry.explained",
        "identity_error")


def near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh embedding takes the next label first, so that some of the
    closest vectors have another one, as in a set with labelling errors."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_corpus(spark, root, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(spark, vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=10, low=30, high=90,
                               scale=256)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the others, on which accuracy can be measured; documents
    without an id are among them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    documents = read_corpus(spark, root, "documents")
    model = languages.learn(documents.where(~held_out))
    return languages.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                       "sure")
