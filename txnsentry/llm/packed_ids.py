"""Token ids in files of 64-bit words, for loaders that read a corpus in one fixed order.

Each word's top four bits are a selector: how many numbers share the other 60 bits.
As many follow each other in a word as the largest of them allows; a number of more
than 60 bits takes two escape words.  A file's rows are blocks of whole documents
with the place of the block and of every document in it, so any block can be decoded
on its own, all words of one selector at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.llm.byte_codes import text_coder
from txnsentry.llm.words import slices
from txnsentry.session import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Numbers in a word, by selector; each gets 60 // size bits.
SIZES = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
_HALF = np.uint64(32)
#: Bytes of text in a block, unless a single text is longer.
BLOCK_BYTES = 1 << 20


def pack(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers as words, each taking as many of the next numbers as fit."""
    values = values.astype(np.uint64)
    selector = np.full(len(values), ESCAPE)
    widest = values.copy()
    for number, size in enumerate(SIZES.tolist()):
        if number:
            step = size - int(SIZES[number - 1])
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
        fits = np.flatnonzero(widest < np.uint64(1 << 60 // size))
        if not len(fits):
            break
        selector[fits] = number
    taken = np.append(SIZES, [1, 1])[selector].tolist()
    starts, place = [], 0
    while place < len(taken):
        starts.append(place)
        place += taken[place]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    last = np.cumsum(np.where(chosen == ESCAPE, 2, 1)) - 1
    words = np.zeros(last[-1] + 1 if len(last) else 0, np.uint64)
    for number in np.unique(chosen).tolist():
        own, at = starts[chosen == number], last[chosen == number]
        tag = np.uint64(number << 60)
        if number == ESCAPE:
            words[at - 1], words[at] = tag | values[own] >> _HALF, tag | values[own] & np.uint64(0xFFFFFFFF)
            continue
        size = int(SIZES[number])
        total = np.full(len(own), tag)
        for k in range(size):
            total |= values[own + k] << np.uint64(k * (60 // size))
        words[at] = total
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` put into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(SIZES, [0, 0])[selector]
    escaped = np.flatnonzero(selector == ESCAPE)
    counts[escaped[1::2]] = 1
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    low = words & np.uint64((1 << 60) - 1)
    for number in np.unique(selector).tolist():
        if number == ESCAPE:
            values[starts[escaped[1::2]]] = low[escaped[::2]] << _HALF | low[escaped[1::2]]
            continue
        size = int(SIZES[number])
        own = selector == number
        for k in range(size):
            values[starts[own] + k] = low[own] >> np.uint64(k * (60 // size)) & np.uint64((1 << 60 // size) - 1)
    return values


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encodes every whole text and writes the ids to ``folder`` in ascending order of ``doc_id``.

    Each document's ids end with ``end_id``; null and empty texts have no other id.
    Rows without a ``doc_id`` come first, and rows that share one are ordered by a
    hash of their text.  Other columns are ignored.  ``vocabulary`` is a file the calling
    machine can read; Spark sends it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name, end = os.path.basename(vocabulary), np.array([end_id], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, place = text_coder(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        for part in slices(batches, limit=BLOCK_BYTES):
            codes = [x for text in part.column("text").to_pylist() for x in (coder.encode(text), end)]
            ids = np.concatenate(codes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([place], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                 pa.array([[len(c) + 1 for c in codes[::2]]], pa.list_(pa.int64())), pa.array([pack(ids).astype("<u8").tobytes()], pa.binary())],
                ["shard", "place", "n_ids", "doc_ids", "lengths", "words"])
            place += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Texts are dealt out by a hash too, so that rows of one repeated id spread over the tasks.
    ordered = docs.select("doc_id", "text").withColumn("part", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "part").sortWithinPartitions("doc_id", "part", "text").drop("part")
    ordered.mapInArrow(encode, f"shard int, place long, n_ids long, doc_ids array<{kind}>, lengths array<long>, words binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit) of each document."""
    files = spark.read.parquet(folder)
    # One row for each task that wrote, so these sums are small wherever they meet.
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(earlier, F.lit(0)).alias("before"))
    blocks = files.join(F.broadcast(shards), "shard").selectExpr("before + place AS first", "doc_ids", "lengths", "words")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, doc_ids, lengths, words = (c.slice(i, 1) for c in batch.columns)
                sizes = lengths.flatten().to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack(np.frombuffer(words[0].as_buffer(), "<u8")).astype("<u4")
                cut = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.flatten(), pa.array(first[0].as_py() + ends - sizes), pa.array(sizes), cut.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files."""
    folder = f"{new_run_dir(spark, 'token-ids')}/files"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, folder).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
