"""Which tokens of two tokenizers cover the same text, for documents encoded with both.

Tokens and the bytes they cover form sparse 0/1 matrices.  Their product links every
pair of tokens that overlap.  Places where both tokenizers end a token cut a text
into groups; products with the matrices of groups and tokens count the pairs that
share a group.  How often two ids are linked in the whole corpus tells regular
partners from chance ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txnsentry.llm.byte_codes import text_coder
from txnsentry.llm.words import slices
from txnsentry.session import new_run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: At most so many id pairs are sent to all executors; counts of rarer pairs are joined.
COMMON_PAIRS = 1 << 22
_SHIFT = 32
#: Bytes of text whose matrices are built at once, unless a single text is longer.
SLICE_BYTES = 1 << 20


class Sparse(NamedTuple):
    """A sparse matrix by rows: where each row's entries begin and end, their columns and values."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def runs(cls, lengths: np.ndarray) -> "Sparse":
        """Rows of ones that follow each other without overlap: each token's bytes, each group's tokens."""
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return cls(bounds, np.arange(bounds[-1]), np.ones(bounds[-1], np.int64))

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def transposed(self, width: int) -> "Sparse":
        order = np.argsort(self.columns, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Sparse(bounds, self.rows()[order], self.values[order])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The product with a vector."""
        total = np.concatenate([[0], np.cumsum(self.values * vector[self.columns])])
        return np.diff(total[self.bounds])


def multiply(left: Sparse, right: Sparse, width: int) -> Sparse:
    """The product, row by row: each entry of a left row brings in the right row that it names, and equal columns add up."""
    sizes = np.diff(right.bounds)[left.columns]
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.bounds[left.columns] - ends + sizes, sizes)
    keys = np.repeat(left.rows(), sizes) * width + right.columns[place]
    values = np.repeat(left.values, sizes) * right.values[place]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    rows, columns = np.divmod(keys[first], width)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(left.bounds) - 1))])
    return Sparse(bounds, columns, np.add.reduceat(values[order], first) if len(first) else values)


class Linked(NamedTuple):
    """Tokens, groups and links of several texts: counts and groups by text, and the id pairs of all links."""

    counts: np.ndarray
    groups: pa.Array
    link_bounds: np.ndarray
    pairs: np.ndarray


class PairedCoders:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.coder = text_coder(byte_vocabulary, plain=True)
        self.pieces = SentencePieceProcessor(model_file=piece_vocabulary)
        strings = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.strings = [bytes([int(s[3:5], 16)]) if self.pieces.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(strings)]
        both = (self.coder.strings, self.strings)
        self.sizes = [np.fromiter(map(len, s), np.int64, len(s)) for s in both]
        self.marked = pa.array([f"{i}{end}" for s, ends in zip(both, (",|", ",;")) for end in ends for i in range(len(s))])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text with a space before it; none where they don't give the text back."""
        for text, pieces in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            raw = f" {text}".encode()
            ids = self.coder.encode(f" {text}") if text else np.empty(0, "<u4")
            if text and b"".join(map(self.strings.__getitem__, pieces)) == raw == b"".join(map(self.coder.strings.__getitem__, ids.tolist())):
                yield ids, np.array(pieces, "<u4")
            else:
                yield ids[:0], ids[:0]

    def link(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> Linked:
        """Links and groups of texts whose tokens follow each other in ``a`` and ``b``, so many in each text."""
        left, right = (Sparse.runs(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b)))
        links = multiply(left, right.transposed(int(right.bounds[-1])), max(1, len(b)))
        cuts = np.intersect1d(left.bounds[1:], right.bounds[1:], assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, left.bounds[1:]), np.searchsorted(cuts, right.bounds[1:])
        in_a, in_b = (Sparse.runs(np.bincount(g, minlength=len(cuts))) for g in (group_a, group_b))
        # Pairs within a group are only counted: right-hand tokens of each group, summed over its left-hand ones.
        shared = in_a.transposed(len(a)).times(in_b.times(np.ones(len(b), np.int64)))

        texts = len(n_a)
        owner_a, owner_b = np.repeat(np.arange(texts), n_a), np.repeat(np.arange(texts), n_b)
        linked = links.rows()
        n_links = np.bincount(owner_a[linked], minlength=texts)
        counts = [n_a, n_b, np.bincount(owner_b[in_b.bounds[1:] - 1], minlength=texts), n_links, np.bincount(owner_a, shared, texts).astype(np.int64)]
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        marks = np.concatenate([a + last_a * len(self.sizes[0]), 2 * len(self.sizes[0]) + b + last_b * len(self.sizes[1])])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.marked.take(pa.array(marks[order]))), "")
        return Linked(np.stack(counts), pc.ascii_rtrim(groups, ";"), np.concatenate([[0], np.cumsum(n_links)]), a[linked] << _SHIFT | b[links.columns])


@lru_cache(maxsize=1)
def paired_coders(byte_vocabulary: str, piece_vocabulary: str) -> PairedCoders:
    """Coders that later tasks of the same worker use too."""
    return PairedCoders(byte_vocabulary, piece_vocabulary)


def _linked_parts(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Linked]]:
    """Slices of the token table with their links."""
    coders = paired_coders(*map(SparkFiles.get, names))
    for part in slices(batches, "a", SLICE_BYTES):
        ids = []
        for column in (part.column("a"), part.column("b")):
            ids += [np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int64), pc.binary_length(column).to_numpy().astype(np.int64) // 2]
        yield part, coders.link(*ids)


def _encoded(docs: DataFrame, names: list[str]) -> DataFrame:
    """Each row's tokens under both vocabularies, as 16-bit numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = paired_coders(*map(SparkFiles.get, names))
        for part in slices(batches, limit=SLICE_BYTES):
            pairs = [[ids.astype("<u2").tobytes() for ids in both] for both in coders.encode(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.binary()) for c in zip(*pairs))], ["doc_id", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a binary, b binary")


def count_pairs(tokens: DataFrame, names: list[str]) -> DataFrame:
    """``pair`` (both ids in one number), ``n``: its links in all texts, and ``best``: whether no pair with that second id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, linked in _linked_parts(names, batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(linked.pairs, return_counts=True)], ["pair", "n"])

    counts = tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND((1 << _SHIFT) - 1)).checkpoint()
    # As many rows as the second vocabulary has ids.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").selectExpr("pair", "n", "n = most AS best")


def align_texts(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, shown: str = "groups", common: int = COMMON_PAIRS) -> DataFrame:
    """Links between the tokens of both vocabularies in each whole text, with a space before it.

    Returns per row ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_shared`` (pairs
    within a group), ``n_best`` (links whose ids are linked as often as any with that
    second id), ``count_sum`` (over the links, how often their ids are linked in all
    texts) and ``shown``, an SQL expression over ``groups``: the ids of each group as
    ``a1,a2|b1``, with a semicolon between groups.  Null and empty texts, and those that
    either vocabulary can't give back exactly, have zeros and no groups.  Repeated rows
    count each time.  The vocabularies are files the calling machine can read, of up to
    65,536 ids each.
    """
    spark = docs.sparkSession
    for path in (byte_vocabulary, piece_vocabulary):
        spark.sparkContext.addFile(path)
    names, folder = [os.path.basename(p) for p in (byte_vocabulary, piece_vocabulary)], f"{new_run_dir(spark, 'token-links')}/tokens"
    _encoded(docs, names).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    counts = count_pairs(tokens, names).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    # No more than ``common`` pairs can have so large a share of all links.
    table = counts.where(F.col("n") >= total / common).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([np.append(table.column(c).to_numpy(), -1) for c in ("pair", "n", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for part, linked in _linked_parts(names, batches):
            at = np.searchsorted(known[:-1], linked.pairs)
            found = known[at] == linked.pairs
            by_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[linked.link_bounds])
            ends = np.concatenate([[0], np.cumsum(by_text(~found))])
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(linked.pairs[~found]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, linked.counts), *(pa.array(by_text(np.where(found, x[at], 0))) for x in (best, n)), linked.groups, rare],
                ["doc_id", *counted, "groups", "rare"])

    counted = ["n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum"]
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {' long, '.join(counted)} long, groups string, rare array<long>"
    scored = tokens.mapInArrow(score, kind).selectExpr("monotonically_increasing_id() AS row", "doc_id", *counted, shown, "rare").checkpoint()
    rare = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
    further = rare.join(counts, "pair").groupBy("row").agg(F.sum(F.expr("links * n")).alias("more"), F.sum(F.expr("if(best, links, 0)")).alias("more_best"))
    whole = scored.drop("rare").join(further, "row", "left")
    return (whole.withColumn("n_best", F.expr("n_best + coalesce(more_best, 0)")).withColumn("count_sum", F.expr("count_sum + coalesce(more, 0)"))
            .drop("row", "more", "more_best"))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens under both vocabularies, with a hash of the groups."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY))
    return align_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), *paths, shown="if(n_a > 0, sha2(groups, 256), '') AS groups_sha256")
