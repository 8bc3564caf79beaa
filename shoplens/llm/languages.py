"""Tells the language of a text by its nearest centroid.

A text is the vector of its letters, each with the bytes on both sides, hashed
into buckets, weighted by TF-IDF and scaled to length one.  Bucket counts
cover all texts learned from.  A bounded sample of each language is clustered
into a few centroids, as one language holds several kinds of text; a new text
gets the language of the centroid with the greatest cosine.  Each centroid
also has a reach, the distance within which nearly all of its own texts lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rolling import slices, text_buffer

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
#: Texts whose vectors are held at once.
TEXTS = 256
#: Letters in lower case; everything but letters and bytes of letters is zero.
LETTERS = np.zeros(256, dtype=np.uint32)
LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[0x80:] = np.arange(0x80, 0x100)
#: Share of a centroid's own texts that lie within its reach.
WITHIN = 0.99
#: Clusters with a smaller share of a language's sample are no kind of text.
LEAST_SHARE = 0.05
STEPS = 10
#: How many times the wanted sample is drawn before it is cut to size.
SPARE = 3


def letter_counts(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each bucket's letters occur in it."""
    data, bounds = text_buffer(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # A gap before every text keeps its letters apart from the last one's.
    letters = np.zeros(len(data) + len(texts) + 1, dtype=np.uint32)
    place = np.arange(len(data)) + text + 1
    letters[place] = LETTERS[data]
    real = letters[place] > 0
    place, text = place[real], text[real]
    code = letters[place - 1] << 16 | letters[place] << 8 | letters[place + 1]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    counts = np.bincount(text * BUCKETS + bucket, minlength=len(texts) * BUCKETS)
    return counts.reshape(-1, BUCKETS)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            for i in range(0, part.num_rows, TEXTS):
                yield part.slice(i, TEXTS)


def unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny)


@dataclass
class Model:
    rarity: np.ndarray  # Each bucket's inverse document frequency.
    languages: list[str]  # The language of each centroid.
    centroids: np.ndarray
    reach: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text its nearest centroid and the cosine to it."""
        cosines = unit_vectors(letter_counts(texts), self.rarity) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        return nearest, np.clip(cosines[np.arange(len(nearest)), nearest], 0, 1).astype(np.float64)


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, over all of them; the last entry
    is the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for part in parts(batches):
            total[:-1] += np.count_nonzero(letter_counts(part.column("text")), axis=0)
            total[-1] += part.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "texts"])

    found = np.zeros(BUCKETS + 1)
    for row in documents.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(
            F.sum("texts").alias("texts")).collect():
        found[row.bucket] = row.texts
    return found


def cluster(vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit centroids of unit vectors and their reach.  Seeds lie
    evenly from the vectors nearest to the mean to the farthest ones."""
    order = np.argsort(-(vectors @ vectors.mean(axis=0)), kind="stable")
    most = min(most, len(vectors))
    centroids = vectors[order[(2 * np.arange(most) + 1) * len(vectors) // (2 * most)]]
    for step in range(STEPS + 1):
        own = (vectors @ centroids.T).argmax(axis=1)
        sizes = np.bincount(own, minlength=len(centroids))
        if step == STEPS:
            break
        kept = np.flatnonzero(sizes >= min(LEAST_SHARE * len(vectors), sizes.max()))
        sums = np.stack([vectors[own == c].sum(axis=0) for c in kept])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    distances = 1 - (vectors @ centroids.T).max(axis=1)
    reach = [np.quantile(distances[own == c], WITHIN) if sizes[c] else 0.0 for c in range(len(centroids))]
    return centroids, np.array(reach, dtype=np.float64)


def learn(documents: DataFrame, sample: int = 400, clusters: int = 4) -> Model | None:
    """A model of the languages in ``lang``; None without any usable text.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``.  Rows with a null in
    one of them, or without a letter, are left out.  Frequencies cover all
    rows; centroids come from up to ``sample`` texts of each language, those
    with the least hash of ``doc_id``."""
    usable = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                              F.col("lang").cast("string")).dropna()
    frequencies = document_frequencies(usable)
    if not frequencies[-1]:
        return None
    rarity = np.log1p(frequencies[-1] / (1 + frequencies[:-1])).astype(np.float32)
    # Few texts pass a bound on the hash that suits the size of their language,
    # so only about the sample's texts are shuffled.
    sizes = documents.groupBy(F.col("lang").cast("string").alias("lang")).count().dropna().collect()
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row.lang, min(1.0, SPARE * sample / row["count"]))])
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = (usable.withColumn("hash", hashed).where(F.col("hash") <= shares[F.col("lang")] * float(1 << 40))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= F.lit(sample)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = unit_vectors(letter_counts(part.column("text")), rarity)
            real = found.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").filter(pa.array(real)), part.column("doc_id").filter(pa.array(real)),
                 pa.array([v.tobytes() for v in found[real]], pa.binary())], ["lang", "doc_id", "vector"])

    def centroids(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("doc_id", "ascending"), ("vector", "ascending")])
        found, reach = cluster(np.stack([np.frombuffer(v, dtype=np.float32) for v in rows["vector"].to_pylist()]),
                               clusters)
        return pa.table({"lang": [rows["lang"][0].as_py()] * len(found), "reach": reach,
                         "centroid": pa.array([c.tobytes() for c in found], pa.binary())})

    found = (chosen.mapInArrow(vectors, "lang string, doc_id long, vector binary")
             .groupBy("lang").applyInArrow(centroids, "lang string, reach double, centroid binary").collect())
    if not found:
        return None
    found.sort(key=lambda row: (row.lang, bytes(row.centroid)))
    return Model(rarity, [row.lang for row in found],
                 np.stack([np.frombuffer(row.centroid, dtype=np.float32) for row in found]),
                 np.array([row.reach for row in found]))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``sure`` for every row.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``score`` is the cosine to the nearest centroid, and ``sure`` tells whether
    the text lies within that centroid's reach.  A text that is null, empty or
    without a letter is ``und`` with score 0, and so is every text if there is
    no ``model``.  Repeated rows give repeated rows."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("sure"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts(batches):
            nearest, score = model.predict(part.column("text"))
            real = part.column("letters").to_numpy(zero_copy_only=False)
            names = [model.languages[c] if r else UNKNOWN for c, r in zip(nearest.tolist(), real.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(real, score, 0.0)),
                 pa.array(real & (1 - score <= model.reach[nearest]))], ["doc_id", "lang_pred", "score", "sure"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return rows.select("*", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double, sure boolean")
