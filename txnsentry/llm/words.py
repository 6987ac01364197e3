"""Words of whole texts as 64-bit numbers, for the operators that compare texts.

A word is a run of characters other than space and the ASCII controls 9 to 13.
Texts are handled a slice at a time, so memory follows the slice and not the
batch that Spark hands over; only a single text is never split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` bytes of ``column``, each at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that sums and minima of them behave as random."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX[0]
    values ^= values >> np.uint64(27)
    values *= _MIX[1]
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the bounds of each text's words (null: no words)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words, bounds = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    empty = pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        bounds = bounds - np.concatenate([[0], np.cumsum(empty)])[bounds]
        words = words.filter(pa.array(~empty))
    return words, bounds


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """One 64-bit number per word; equal words have equal numbers on every machine."""
    coded = words.dictionary_encode()
    own = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return own[coded.indices.to_numpy()] if len(own) else np.empty(0, np.uint64)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` words, by the place where it starts; runs may cross texts."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total *= _ODD
        total += hashes[i : len(hashes) - length + 1 + i]
    return mix(total)


def starts_inside(bounds: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the ``n`` run starts have all ``length`` words in one text."""
    inside = np.ones(max(0, n), bool)
    for end in bounds[1:]:
        inside[max(0, end - length + 1) : end] = False
    return inside


def shingle_sets(texts: pa.Array, length: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``length`` words per text, sorted within each text, and their bounds.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words, bounds = split_words(pc.ascii_lower(texts) if lower else texts)
    hashes = hash_words(words)
    runs = windows(hashes, length)
    inside = starts_inside(bounds, length, len(runs))
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)[: len(runs)][inside]
    runs = runs[inside]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = [xxhash.xxh3_64_intdigest(hashes[bounds[i] : bounds[i + 1]].tobytes()) for i in short]
        owner, runs = np.concatenate([owner, short]), np.concatenate([runs, np.array(whole, np.uint64)])
    sizes = np.bincount(owner, minlength=len(counts))
    ends = np.cumsum(sizes)
    if len(short):
        runs = runs[np.argsort(owner, kind="stable")]
    sets = [np.unique(runs[end - size : end]) for size, end in zip(sizes, ends)]
    new_bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else runs), new_bounds
