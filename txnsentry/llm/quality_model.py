"""Text quality by logistic regression over hashed word n-grams.

The model learns from labelled documents with follow-the-regularised-leader
updates, which keep rare features at zero, and scores a text as a sparse dot
product.  N-grams run over the lower-cased words and over the words' shapes; a
word that repeats the one before it gives a feature of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from txnsentry.llm.words import mix, slices, split_words

BITS = 18
SAMPLE_ROWS = 20_000
PASSES = 3
THRESHOLD = 0.3
_REPEAT, _SHAPES, _PAIR = (np.uint64(n) for n in (0x9D1C, 0x51A9E, 0x9E3779B97F4A7C15))
_WHOLE = np.uint64(64 - BITS)


def shape(word: str) -> str:
    """Letter case and digits of a word in at most three signs; other signs as they are."""
    if word.isalpha():
        return "A" if word.isupper() and len(word) > 1 else "Aa" if word[0].isupper() else "a"
    return "0" if word.isdigit() else word[:3] if not word.isalnum() else "a0"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text in a row, with repeats, and each text's bounds."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"([^\pL\pN\s]+)", r" \1 ")
    words, bounds = split_words(spaced)
    if not len(words):
        return np.empty(0, np.int64), bounds * 0
    coded = words.dictionary_encode()
    known, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    plain = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in known), np.uint64, len(known))[at]
    shapes = np.fromiter((xxhash.xxh3_64_intdigest(shape(w)) for w in known), np.uint64, len(known))[at]
    before, shape_before = np.roll(plain, 1), np.roll(shapes, 1)
    firsts = bounds[:-1][np.diff(bounds) > 0]
    before[firsts] = shape_before[firsts] = 0
    pairs = np.where(plain == before, _REPEAT, plain * _PAIR + before)
    shape_pairs = shapes * _PAIR + shape_before + _SHAPES
    hashed = mix(np.stack([plain, pairs, shape_pairs], axis=1).ravel()) >> _WHOLE
    return hashed.astype(np.int64), bounds * 3


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features and the bias; a text's features weigh by their share of the text."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is of good quality; without words, the bias alone decides."""
        return self.score_features(*features(texts))

    def score_features(self, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The same from feature numbers and their bounds, so that several models can share them."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers], dtype=np.float64)])
        counts = np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-(self.bias + (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(counts))))


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.3, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.1, passes: int = PASSES) -> QualityModel:
    """Follow the regularised leader over (feature numbers, values, label) rows, one row at a time."""
    size = (1 << BITS) + 1  # the last weight is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        kept = np.maximum(np.abs(z[at]) - l1, 0) * np.sign(z[at])
        return -kept / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for numbers, values, label in rows:
            now = weights(numbers)
            gradient = (1 / (1 + np.exp(-np.dot(now, values))) - label) * values
            grown = n[numbers] + gradient**2
            z[numbers] += gradient - (np.sqrt(grown) - np.sqrt(n[numbers])) / alpha * now
            n[numbers] = grown
    final = weights(slice(None))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, others ignored).  The
    sample trains in one task; its size is bounded whatever the corpus holds.
    Without labelled rows the model gives every text 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part in slices(batches):
            numbers, bounds = features(part.column("text"))
            for start, end, label in zip(bounds, bounds[1:], part.column("quality").to_pylist()):
                own, counts = np.unique(numbers[start:end], return_counts=True)
                values = np.append(counts / np.sqrt(max(end - start, 1)), 1.0)
                rows.append((np.append(own, 1 << BITS), values, label))
        model = fit_rows(rows)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "quality", "text").select("text", "quality")
    model = ordered.mapInArrow(fit, "weights binary, bias double").first()
    if model is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows of ``docs`` with a ``quality_score`` from 0 to 1 (replaced if there is one); only the text counts."""
    kept = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = pa.array(shared.value.score(part.column("text")))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "quality_score"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("quality_score", DoubleType())]))


def held_out() -> F.Column:
    """Whether a document is kept from training to judge the model: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents from a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    good = F.when(F.col("quality_score") >= THRESHOLD, 1).otherwise(0)
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                                             good.alias("predicted"))
