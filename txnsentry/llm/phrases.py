"""Phrases that occur far more often than their parts would by chance.

Occurrences are stored relations, sorted by place: one of words, then one for each
length.  A phrase of one more word is two occurrences at adjacent places, so a
relation is merge-joined with itself, counted, and stored without places whose phrase
is too rare.  Which phrases are frequent reaches the tasks as a bitmap of fixed size; the few
rare ones that it lets through are dropped when the next length is counted.

Most phrases are rare, so they are first counted together with others of the same place
in a table of fixed size.  Only those of places with enough occurrences are shuffled to
be counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.llm.words import hash_words, mix, slices
from txnsentry.session import new_run_dir

LONGEST = 5
LEAST = 100
TOP = 2000
#: Frequent phrases are marked in 2 ** BITMAP_BITS places.
BITMAP_BITS = 26
#: Counts of so many of these places are added up together.
BLOCK_BITS = 19
#: Phrases are shuffled in 2 ** PART_BITS groups, by the leading bits of their numbers.
PART_BITS = 10
#: A task sends the phrases it has found when it holds so many.
MOST_HELD = 1 << 20
#: 0 for a word's bytes, 1 for space and tab, 2 for signs that end a piece.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = 1
_KINDS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 2
#: A row is a stretch of places: their distances, which of the row's different phrases stands there, and those phrases.
_RELATION = "place binary, which binary, start binary, word binary, n binary"


def words_with_places(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A-Z in lower case, and their places: adjacent numbers only within a piece."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pc.ascii_lower(pc.fill_null(texts, ""))), "\n")
    raw = np.frombuffer(joined[0].as_buffer(), np.uint8)
    kinds = _KINDS[raw]
    inside = kinds == 0
    opens = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
    places = np.arange(len(opens)) + np.cumsum(np.diff(np.cumsum(kinds == 2)[opens], prepend=0) > 0)
    before = np.concatenate([[0], np.cumsum(inside)])
    bounds = np.append(before[opens], before[-1]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(opens), [None, pa.py_buffer(bounds), pa.py_buffer(raw[inside])]), places.astype(np.int32)


def _number(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of a phrase, from those of its first words and its last word."""
    return mix(mix(start.view(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _columns(place: np.ndarray, which: np.ndarray, *groups: np.ndarray | None) -> list[pa.Array]:
    values = [np.diff(place, prepend=np.int32(0)), which.astype(np.int32), *groups]
    return [pa.array([None if v is None else v.tobytes()], pa.binary()) for v in values]


def _read(column: pa.Array, row: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), kind)


def _word_relation(docs: DataFrame, lang: str) -> DataFrame:
    """Rows of word occurrences, each of one language, with the spelling of every different word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for own in pc.unique(part.column("lang")):
                words, places = words_with_places(part.column("text").filter(pc.equal(part.column("lang"), own)))
                if not len(words):
                    continue
                coded = words.dictionary_encode()
                which, spelt = coded.indices.to_numpy(), coded.dictionary
                # The language is part of a word's number, so phrases of two languages never meet.
                numbers = hash_words(spelt, xxhash.xxh32_intdigest(own.as_py())).view(np.int64)
                spellings = pa.ListArray.from_arrays(pa.array([0, len(spelt)], pa.int32()), spelt.cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.as_py()]), spellings, *_columns(places, which, None, numbers, np.bincount(which))],
                    ["lang", "spelling", "place", "which", "start", "word", "n"])

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(split, "lang string, spelling array<string>, " + _RELATION)


def _frequent_words(relation: DataFrame, least: int) -> DataFrame:
    """``lang, text, phrase, a`` for each word with enough occurrences."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                spelt, phrase, n = batch.column(1)[i].values, _read(batch.column(2), i), _read(batch.column(3), i)
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[i].as_py()] * len(n), pa.string()), spelt, pa.array(phrase), pa.array(n)],
                                                 ["lang", "text", "phrase", "n"])

    words = relation.select("lang", "spelling", "word", "n").mapInArrow(listed, "lang string, text string, phrase long, n long")
    return words.groupBy("lang", "text", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Bits set at the leading BITMAP_BITS bits of the frequent phrases' numbers."""
    slot = F.shiftrightunsigned("phrase", 64 - BITMAP_BITS)
    blocks = (frequent.select(F.shiftright(slot, 5).alias("block"), F.expr("1L").alias("one"), slot.bitwiseAND(31).cast("int").alias("bit"))
              .groupBy("block").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow())
    bits = np.zeros(1 << BITMAP_BITS - 5, "<u4")
    bits[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return bits


def _slot(phrase: np.ndarray, bits: int = BITMAP_BITS) -> np.ndarray:
    return phrase.view(np.uint64) >> np.uint64(64 - bits)


def _marked(bits: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    slot = _slot(phrase)
    return bits[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype("<u4") & 1 > 0


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, where each is first, and the sums of their ``n``."""
    keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return keys, first, np.bincount(at, n, len(keys)).astype(np.int64)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge-joins each stretch with itself at adjacent places: place, which phrase, and the different phrases."""
    for batch in batches:
        for i in range(batch.num_rows):
            place, which = np.cumsum(_read(batch.column(0), i, np.int32), dtype=np.int32), _read(batch.column(1), i, np.int32).astype(np.int64)
            word = _read(batch.column(3), i)
            phrase = _number(_read(batch.column(2), i), word) if batch.column(2)[i].is_valid else word
            left = np.flatnonzero(place[1:] == place[:-1] + 1)
            pairs, which, n = np.unique(which[left] * len(word) + which[left + 1], return_inverse=True, return_counts=True)
            if len(left):
                first, last = np.divmod(pairs, len(word))
                yield place[left], which, phrase[first], word[last], n


def _kept(relation: DataFrame, frequent: DataFrame, longer: bool) -> DataFrame:
    """The relation, or that of phrases with one more word, without places whose phrase is rare."""
    shared = relation.sparkSession.sparkContext.broadcast(_bitmap(frequent))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, which, start, word, n in _joined(batches) if longer else _words_of(batches):
            often = _marked(shared.value, word if start is None else _number(start, word))
            new, at = np.cumsum(often) - 1, often[which]
            if at.any():
                yield pa.RecordBatch.from_arrays(_columns(place[at], new[which[at]], None if start is None else start[often], word[often], n[often]),
                                                 ["place", "which", "start", "word", "n"])

    return relation.select("place", "which", "start", "word", "n").mapInArrow(keep, _RELATION)


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray | None, ...]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield np.cumsum(_read(batch.column(0), i, np.int32), dtype=np.int32), _read(batch.column(1), i, np.int32), None, _read(batch.column(3), i), _read(batch.column(4), i)


def _crowded(relation: DataFrame, least: int) -> np.ndarray:
    """Bits set, as in ``_bitmap``, where the phrases of one more word have enough occurrences together."""
    kind = np.min_scalar_type(least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << BITMAP_BITS, kind)
        for _, _, start, word, n in _joined(batches):
            slots, _, total = _summed(_slot(_number(start, word)), n)
            held[slots] = np.minimum(held[slots] + total, least)
        for block, counts in enumerate(held.reshape(-1, 1 << BLOCK_BITS)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pa.compress(counts.tobytes(), "zstd", asbytes=True)])], ["block", "counts"])

    def added(block: pa.Table) -> pa.Table:
        total = np.zeros(1 << BLOCK_BITS, np.int64)
        for counts in block.column("counts"):
            total += np.frombuffer(pa.decompress(counts.as_py(), total.size * kind.itemsize, "zstd"), kind)
        return pa.table({"block": block.column("block")[:1], "bits": [np.packbits(total >= least, bitorder="little").tobytes()]})

    counts = relation.select("place", "which", "start", "word").mapInArrow(counted, "block long, counts binary")
    blocks = counts.groupBy("block").applyInArrow(added, "block long, bits binary").toArrow()
    bits = np.zeros((1 << BITMAP_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, own in zip(blocks.column("block").to_pylist(), blocks.column("bits").to_pylist()):
        bits[block] = np.frombuffer(own, np.uint8)
    return bits.reshape(-1).view("<u4")


def _frequent_longer(relation: DataFrame, least: int) -> DataFrame:
    """``phrase, start, word, a`` for each phrase of one more word with enough occurrences."""
    shared = relation.sparkSession.sparkContext.broadcast(_crowded(relation, least))

    def dealt(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        phrase, start, word, n = map(np.concatenate, zip(*held))
        phrase, first, n = _summed(phrase.view(np.uint64), n)
        parts, bounds = np.unique(_slot(phrase, PART_BITS), return_index=True)
        bounds = pa.array(np.append(bounds, len(phrase)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (phrase.view(np.int64), start[first], word[first], n)]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), *lists], ["part", "phrase", "start", "word", "n"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, _, start, word, n in _joined(batches):
            phrase = _number(start, word)
            often = _marked(shared.value, phrase)
            held.append((phrase[often], start[often], word[often], n[often]))
            size += len(held[-1][0])
            if size >= MOST_HELD:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    def counted(part: pa.Table) -> pa.Table:
        phrase, start, word, n = (part.column(c).combine_chunks().flatten().to_numpy() for c in ("phrase", "start", "word", "n"))
        phrase, first, a = _summed(phrase, n)
        often = a >= least
        return pa.table({"phrase": phrase[often], "start": start[first][often], "word": word[first][often], "a": a[often]})

    lists = relation.select("place", "which", "start", "word").mapInArrow(
        found, "part long, phrase array<long>, start array<long>, word array<long>, n array<long>")
    return lists.groupBy("part").applyInArrow(counted, "phrase long, start long, word long, a long")


def _stored(relation: DataFrame, path: str) -> DataFrame:
    relation.write.option("compression", "zstd").parquet(path)
    return relation.sparkSession.read.parquet(path)


def frequent_phrases(docs: DataFrame, folder: str, longest: int = LONGEST, least: int = LEAST, lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``least`` occurrences, and the number of words per language.

    The first has ``lang, words`` (how many), ``phrase`` and ``a``, its occurrences; the second ``lang, n``.
    The relations are written to ``folder``.
    """
    relation = _stored(_word_relation(docs, lang), f"{folder}/1")
    totals = relation.groupBy("lang").agg(F.sum(F.octet_length("which") / 4).cast("long").alias("n"))
    frequent = words = _frequent_words(relation, least).checkpoint()
    found = [words.withColumn("words", F.lit(1))]
    relation = _stored(_kept(relation, words, longer=False), f"{folder}/1-frequent")
    for length in range(2, longest + 1):
        frequent = _frequent_longer(relation, least).checkpoint()
        if length < longest:
            relation = _stored(_kept(relation, frequent, longer=True), f"{folder}/{length}")
        begun = found[-1].select(F.col("phrase").alias("start"), "lang", F.col("text").alias("begun"))
        ending = words.select(F.col("phrase").alias("word"), F.col("text").alias("ending"))
        found.append(frequent.join(begun, "start").join(ending, "word")
                     .select("lang", F.concat_ws(" ", "begun", "ending").alias("text"), "phrase", "a", F.lit(length).alias("words")).checkpoint())
    return reduce(DataFrame.unionByName, found).select("lang", "words", F.col("text").alias("phrase"), "a"), totals


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, contained: int = 100, lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    Texts are split at punctuation and line ends into pieces, pieces at spaces and
    tabs into words; null and empty texts have none, and a null language counts as ``und``.
    Returns ``lang, rank, phrase, a`` (its occurrences, overlaps included), ``l`` and ``r``
    (those of its two parts), ``n`` (words of the language) and ``score``: 1000 a n / (l r),
    rounded down, at the cut where it is least.  A phrase goes if a longer one around
    it occurs at least ``contained`` percent as often.  Repeated rows count each time.
    """
    counts, totals = frequent_phrases(docs, new_run_dir(docs.sparkSession, "phrases"), longest, least, lang)
    counts = counts.checkpoint()
    longer = counts.where("words > 1").withColumn("words", F.expr("words - 1"))
    # A phrase around another by more than one word has one in between that occurs as often.
    parts = F.explode(F.array(F.expr("substring_index(phrase, ' ', words)"), F.expr("substring_index(phrase, ' ', -words)")))
    around = longer.where("words > 1").select("lang", parts.alias("phrase"), F.col("a").alias("outer")).groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = counts.where("words > 1").join(around, ["lang", "phrase"], "left").where(f"outer IS NULL OR 100 * outer < {int(contained)} * a")
    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(F.broadcast(totals), "lang"))
    score = F.expr("1000 * CAST(a AS decimal(16,0)) * CAST(n AS decimal(16,0)) div (CAST(l AS decimal(16,0)) * CAST(r AS decimal(16,0)))")
    least_cut = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least_cut.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
