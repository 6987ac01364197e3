"""Byte-pair encoding and decoding with a vocabulary of lower-cased words.

The vocabulary file holds symbols, ranked merges and two kinds of control
strings.  Each word starts as a doubly linked list of byte symbols; a priority
queue yields the best-ranked merge, and entries whose symbols have changed
meanwhile are skipped.  Texts repeat their words, so a worker keeps the codes of
the words it has met, up to a bound.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from txnsentry.llm.words import slices

VOCABULARY = "word_bpe_49k.json"
#: Contractions, letters, single digits and runs of other signs; white space parts them and is lost.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
KEPT_WORDS = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Kept(dict):
    """Values made on first use.  When there are ``KEPT_WORDS``, those not used since the last time go."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.older.get(key) or self.make(key)
        return value


class WordCoder:
    """Encodes texts to ids, as the ``tokenizers`` library does with the same file, and decodes ids."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.ids = model["vocab"]
        self.ending = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.controls = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.controls.items()]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.controls)) + ")")
        self._bytes = byte_symbols()
        self._words = _Kept(self._code_word)
        self._chunks = _Kept(lambda chunk: b"".join(map(self._words.__getitem__, _WORDS.findall(chunk))))

    def merge(self, word: str) -> list[int]:
        """The ids of one word after all merges."""
        symbols = [self._bytes[b] for b in word.encode()]
        symbols[-1] += self.ending
        n, rank_of = len(symbols), self.ranks.get
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        #: Rank of the merge of each symbol with the next one; -1 if there is none.
        now = [*(rank_of(pair, -1) for pair in zip(symbols, symbols[1:])), -1]
        queue = [rank * n + left for left, rank in enumerate(now) if rank >= 0]  # ordered by rank, then by place
        heapq.heapify(queue)
        while queue:
            rank, left = divmod(heapq.heappop(queue), n)
            if now[left] != rank:
                continue
            right = after[left]
            symbols[left] += symbols[right]
            symbols[right], now[right] = "", -1
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                now[left] = rank = rank_of((symbols[left], symbols[following]), -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * n + left)
            else:
                now[left] = -1
            if (previous := before[left]) >= 0:
                now[previous] = rank = rank_of((symbols[previous], symbols[left]), -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * n + previous)
        return [self.ids[s] for s in symbols if s]

    def _code_word(self, word: str) -> bytes:
        ids = self.merge(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        parts = []
        for i, part in enumerate(self._split.split(text or "")):
            if i % 2:
                parts.append(struct.pack("<I", self.controls[part]))
            elif part:
                # Sigma has one lower-case form here, whereas lower() uses another at the end of a word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # split() also parts at the controls 28 to 31, which are ordinary signs here.
                chunks = _SPACE.split(plain) if _SEPARATORS.search(plain) else plain.split()
                parts.extend(map(self._chunks.__getitem__, chunks))
        return b"".join(parts)

    def decode(self, codes: bytes) -> str:
        """The vocabulary strings of the ids with a space between them, as the file names no decoder."""
        return " ".join(map(self.strings.__getitem__, memoryview(codes).cast("I")))


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` (little-endian 32-bit codes) and ``decoded`` of each whole text.

    Null and empty texts have no ids.  ``vocabulary`` is a file the calling machine
    can read; Spark sends it to the executors.  Repeated rows are encoded one by
    one; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(SparkFiles.get(name))
        for part in slices(batches):
            codes = [coder.encode(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(codes, pa.binary()), pa.array(map(coder.decode, codes), pa.string())],
                [key, "ids", "decoded"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded string")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and hashes of every document's ids and decoded text."""
    coded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return coded.selectExpr("doc_id", "bigint(octet_length(ids) / 4) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
                            "sha2(decoded, 256) AS decoded_sha256")
