"""Exact removal of passages that an earlier document already has.

Seeds are winnowed anchors: the least-hashed run of ``SEED`` words in each stretch
of ``length`` words, so any two equal stretches share an anchor at the same place.
Anchors that occur in one document only need no further work.  From the others,
matches extend both ways to every stretch of ``length`` words around the anchor;
stretches that an earlier document has too join up to maximal repeats.  Copies of
a whole text repeat it from end to end, so only the first of them is searched.

What many documents share doesn't meet in one task: of the documents in a slice of
texts, only the first speaks for an anchor or stretch, and the others follow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.llm.words import hash_words, slices, split_words, starts_inside, windows

LENGTH = 13
SEED = 5


def anchors(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """The anchor of each stretch of ``length`` words: the least hash of a run of ``seed`` words in it."""
    runs = windows(hashes, seed)
    return np.lib.stride_tricks.sliding_window_view(runs, length - seed + 1).min(axis=1)


def stretches_of(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed words of all texts, and place and row of every stretch that lies within one text."""
    words, bounds = split_words(texts)
    places = np.flatnonzero(starts_inside(bounds, length, len(words) - length + 1))
    return hash_words(words), places, np.searchsorted(bounds, places, side="right") - 1


def first_in_slice(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key occurs, once per document, and where the document of the least rank has that key."""
    order = np.lexsort((ranks, keys))
    new = np.diff(keys[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    once = new.copy()
    once[1:] |= np.diff(ranks[order]) != 0
    order, new = order[once], new[once]
    return order, order[np.flatnonzero(new)][np.cumsum(new) - 1]


def mark_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``copy``: whether a smaller ``doc_id`` has the very same text; without rows that have no id."""
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("whole")).where("doc_id IS NOT NULL")
    ids = texts.select("doc_id", "whole")
    first = ids.groupBy("whole").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copied = ids.join(first, "whole").where("first_id < doc_id").groupBy("doc_id").agg(F.collect_set("whole").alias("copied"))
    return texts.join(copied, "doc_id", "left").selectExpr("doc_id", "text", "coalesce(array_contains(copied, whole), false) AS copy")


def find_repeats(marked: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``doc_id`` and ``repeats``: hashes of its stretches that also occur under a smaller ``doc_id``.

    Takes the rows of ``mark_copies`` and leaves copies out.  Documents without repeats
    have no row.  Null or short texts neither have repeats nor cause them.
    """
    texts = marked.where("NOT copy").select("doc_id", "text")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, places, owners = stretches_of(part.column("text"), length)
            if len(places):
                own = anchors(hashes, length, seed)[places]
                new = np.ones(len(own), bool)
                new[1:] = (own[1:] != own[:-1]) | (owners[1:] != owners[:-1])
                own, owners = own[new], owners[new]
                ranks = pc.rank(part.column(0), tiebreaker="dense").to_numpy().astype(np.int32)[owners]
                at, first = first_in_slice(own, ranks)
                follows = at != first
                shared = follows | np.isin(at, first[follows])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owners[at])), pa.array(own[at].view(np.int64)), pa.array(np.where(follows, ranks[at], 0)), pa.array(shared)],
                    ["doc_id", "anchor", "follower", "shared"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, places, owners = stretches_of(part.column("text"), length)
            if not len(places):
                continue
            own = anchors(hashes, length, seed)[places]
            shared = part.column("anchors")
            sets, bounds = shared.flatten().to_numpy().view(np.uint64), np.asarray(shared.offsets) - shared.offsets[0].as_py()
            limits = np.searchsorted(owners, np.arange(part.num_rows + 1))
            hit = np.zeros(len(own), bool)
            for i in range(part.num_rows):
                hit[limits[i] : limits[i + 1]] = np.isin(own[limits[i] : limits[i + 1]], sets[bounds[i] : bounds[i + 1]])
            places, owners = places[hit], owners[hit]
            stretch = windows(hashes, length)[places]
            check = (windows(hashes ^ np.uint64(0x5DEECE66D), length)[places].view(np.int64) >> 32).astype(np.int32)
            ranks = pc.rank(part.column(0), tiebreaker="dense").to_numpy().astype(np.int32)[owners]
            at, first = first_in_slice(stretch, ranks)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owners[at])), pa.array(stretch[at].view(np.int64)),
                 pa.array(np.where(at != first, check[at] ^ ranks[at], check[at])), part.column(0).take(pa.array(owners[first]))],
                ["doc_id", "stretch", "check", "first_id"])

    # Sorted, so that a task that runs again after a loss cuts the same slices.
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.sortWithinPartitions("doc_id", "text").mapInArrow(seeds, f"doc_id {kind}, anchor long, follower int, shared boolean")
    same = Window.partitionBy("anchor", "follower")
    found = found.withColumn("shared", F.max("shared").over(same) | (F.min("doc_id").over(same) < F.max("doc_id").over(same)))
    wanted = found.where("shared").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    stretches = texts.join(wanted, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        extend, f"doc_id {kind}, stretch long, check int, first_id {kind}")
    first = F.min("first_id").over(Window.partitionBy("stretch", "check"))
    later = stretches.withColumn("first_id", first).where("first_id < doc_id")
    return later.groupBy("doc_id").agg(F.collect_set("stretch").alias("repeats"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Each document without the words that repeat ``length`` or more words of an earlier document.

    Returns ``doc_id, n_words, n_removed, kept`` (the other words with one space
    between them) and ``spans``: first word and number of words of each maximal
    repeat.  Which words go is judged on the texts as given, not on what is left.
    Rows that share a ``doc_id`` don't count as repeats of each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, bounds = split_words(part.column("text"))
            gone = np.zeros(len(words) + 1, np.int64)
            counts = np.diff(bounds)
            whole = part.column("copy").to_numpy(zero_copy_only=False) & (counts >= length)
            np.add.at(gone, bounds[:-1][whole], 1)
            np.add.at(gone, bounds[1:][whole], -1)
            repeats = part.column("repeats")
            partly = repeats.is_valid().to_numpy(zero_copy_only=False) & ~whole
            if partly.any():
                runs = windows(hash_words(words), length).view(np.int64)
                for i in np.flatnonzero(partly):
                    own = runs[bounds[i] : max(bounds[i], bounds[i + 1] - length + 1)]
                    starts = bounds[i] + np.flatnonzero(np.isin(own, repeats[int(i)].values.to_numpy()))
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + length, -1)
            gone = np.cumsum(gone)[:-1] > 0
            before = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            kept = pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(~gone)).cast(pa.string()))
            spans = [None] * part.num_rows
            for i in np.flatnonzero(whole | partly):
                edges = np.flatnonzero(np.diff(gone[bounds[i] : bounds[i + 1]], prepend=False, append=False))
                spans[i] = [{"first": a, "words": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), pa.array(counts - np.diff(before)), pc.binary_join(kept, " "),
                 pa.array([s or [] for s in spans], pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())])))],
                ["doc_id", "n_words", "n_removed", "kept", "spans"])

    marked = mark_copies(docs)
    kind = marked.schema["doc_id"].dataType.simpleString()
    nameless = docs.where("doc_id IS NULL").selectExpr("doc_id", "text", "false AS copy", "CAST(NULL AS array<long>) AS repeats")
    return marked.join(find_repeats(marked, length, seed), "doc_id", "left").unionByName(nameless).mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept string, spans array<struct<first:int,words:int>>")


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without repeated passages, as counts and a hash of the kept words."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
