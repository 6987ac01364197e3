"""Licence notices in documents, by a trained paragraph classifier that templates confirm.

One logistic regression per licence family scores the hashed word n-grams of each
paragraph (a line; long ones by overlapping windows).  What no family scores above its
cut-off is unknown; the cut-offs come from the ordinary lines of the whole corpus.  A
prediction stands if the words also hold most of one of the family's templates.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.quality_model import BITS, QualityModel, features, fit_rows
from txnsentry.llm.words import slices

#: How licences are named in notices, by family.
NAMES = {
    "apache": ("the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "mit": ("the MIT License", "MIT License", "the terms of the MIT license"),
    "gpl": ("the GNU General Public License, version 3", "the GNU General Public License, version 2", "GPL-3.0", "GNU GPL v3"),
    "lgpl": ("the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "bsd": ("the BSD 3-Clause License", "the BSD 2-Clause License", "a BSD-style license"),
    "mpl": ("the Mozilla Public License, version 2.0", "MPL-2.0"),
    "cc-by": ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 License"),
    "cc-by-nc": ("CC BY-NC 4.0", "CC BY-NC 3.0", "the Creative Commons Attribution-NonCommercial 4.0 License"),
}
#: How notices begin.
OPENINGS = ("Licensed under", "Released under", "This work is licensed under", "Distributed under", "This file is available under", "License:")
#: Characteristic sentences of licence texts and of the headers that point to them.
TEXTS = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
}
ORDINARY_DOCUMENTS = 200
LEAST_MATCH = 0.75
#: Lines are judged by runs of so many words and signs, each starting so many after the last.
WINDOW, STEP = 24, 8
#: So large a part of the ordinary windows of the corpus must stay below a family's cut-off.
ORDINARY_SHARE = 0.9999
_BINS = 1000
#: The words and signs that ``features`` counts.
_WORD = regex.compile(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\t-\r ]+")


def _words(text: str) -> frozenset[str]:
    return frozenset(re.findall(r"\w+", text.lower()))


def _pieces(text: str, length: int, step: int) -> list[str]:
    """Runs of ``length`` words of the text, as they stand on the lines of a wrapped copy."""
    words = text.split()
    return [" ".join(words[i : i + length]) for i in range(0, max(1, len(words) - length + step), step)]


#: What a notice of each family must mostly hold: a name of the licence, or eight words in a row of its text.
TEMPLATES = {
    family: [*(_words(name) - {"the"} for name in names), *(_words(piece) for text in TEXTS.get(family, ()) for piece in _pieces(text, 8, 4))]
    for family, names in NAMES.items()
}


@dataclass(frozen=True)
class LicenceModel:
    """A scorer and a cut-off per family."""

    scorers: dict[str, QualityModel]
    cut_offs: dict[str, float]


def _rows(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text, the bias last."""
    numbers, bounds = features(pa.array(texts, pa.string()))
    found = []
    for start, end in zip(bounds, bounds[1:]):
        own, counts = np.unique(numbers[start:end], return_counts=True)
        found.append((np.append(own, 1 << BITS), np.append(counts / np.sqrt(max(end - start, 1)), 1.0)))
    return found


def template_match(text: str, family: str) -> float:
    """The largest share of a template's words that the text has."""
    words = _words(text)
    return max(len(words & own) / len(own) for own in TEMPLATES[family])


def _fit(docs: DataFrame, ordinary_documents: int) -> dict[str, QualityModel]:
    """One scorer per family, from notices, licence texts and ordinary lines."""
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(ordinary_documents)
    lines = (docs.select("doc_id", "text").join(ids.distinct(), "doc_id").select(F.explode(F.split("text", "\n")).alias("line"))
             .select(F.substring("line", 1, 600).alias("line")).where("line rlike '\\\\S'").distinct().orderBy(F.xxhash64("line")).limit(4 * ordinary_documents))
    ordinary = [piece for r in lines.collect() for piece in _pieces(r["line"], WINDOW, WINDOW)
                if not any(template_match(piece, family) >= LEAST_MATCH for family in NAMES)]
    notices = [(family, f"{opening} {name}{end}") for family, names in NAMES.items() for opening, name, end in product(OPENINGS, names, (".", ""))]
    notices += [(family, piece) for family, texts in TEXTS.items() for text in texts for length in (8, 12, WINDOW) for piece in _pieces(text, length, 4)]
    # A notice may stand anywhere in a window of other words.
    pick, inside = random.Random(5), []
    for family, text in [*notices, *notices] if ordinary else []:
        words = pick.choice(ordinary).split()[: max(0, WINDOW - len(text.split()))]
        cut = pick.randint(0, len(words))
        inside.append((family, " ".join([*words[:cut], text, *words[cut:]])))
    notices += inside
    # Neither do words that a text repeats over and over make a notice.
    known = sorted({word for _, text in notices for word in text.split()})
    for _ in range(min(len(ordinary), 300)):
        word = pick.choice((pick.choice(known), pick.choice(pick.choice(ordinary).split())))
        ordinary.append(" ".join([word.strip(",.") + pick.choice(("", ","))] * (WINDOW // 2)))
    rows = _rows([*ordinary, *(text for _, text in notices)])
    families = [*[None] * len(ordinary), *(family for family, _ in notices)]
    order = np.random.default_rng(3).permutation(len(rows))
    return {family: fit_rows([(*rows[i], int(families[i] == family)) for i in order], passes=4) for family in NAMES}


def _windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line number, first word and end of every window, from the bounds of the lines' words."""
    sizes = np.diff(words)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    line = np.repeat(np.arange(len(sizes)), counts)
    start = words[line] + STEP * (np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts))
    return line, start, np.minimum(start + WINDOW, words[line + 1])


def _judged(texts: pa.Array, scorers: dict[str, QualityModel], least: np.ndarray) -> tuple[int, list[tuple[int, int, int, float, float, str]]]:
    """How many windows the texts have, and text, line, family, score, template match and words of those scored above ``least``."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines, bounds = lists.flatten(), np.asarray(lists.offsets, np.int64)
    bounds = bounds - bounds[0]
    numbers, edges = features(lines)
    line, start, end = _windows(edges // 3)
    if not len(line):
        return 0, []
    best, family = np.full(len(line), -1.0), np.zeros(len(line), int)
    for i, scorer in enumerate(scorers.values()):
        sums = np.concatenate([[0.0], np.cumsum(scorer.weights[numbers], dtype=np.float64)])
        score = 1 / (1 + np.exp(-(scorer.bias + (sums[3 * end] - sums[3 * start]) / np.sqrt(3 * (end - start)))))
        family, best = np.where(score > best, i, family), np.maximum(score, best)
    found, names, read = [], list(scorers), (-1, "", [])
    for i in np.flatnonzero(best > least[family]):
        at = int(line[i])
        if read[0] != at:
            whole = lines[at].as_py()
            read = at, whole, [m.span() for m in _WORD.finditer(whole)]
        first = int(edges[at] // 3)
        words = read[1][read[2][start[i] - first][0] : read[2][end[i] - first - 1][1]]
        row = int(np.searchsorted(bounds, at, side="right")) - 1
        found.append((row, at - int(bounds[row]), int(family[i]), float(best[i]), template_match(words, names[family[i]]), words))
    return len(line), found


def train_licences(docs: DataFrame, ordinary_documents: int = ORDINARY_DOCUMENTS) -> LicenceModel:
    """Fit all families, then set their cut-offs by the ordinary windows of all documents.

    The scorers learn from notices made of ``NAMES`` and ``OPENINGS``, from ``TEXTS``, and from
    ordinary lines (their first 600 characters) of at most ``ordinary_documents`` documents,
    chosen by a hash of their id.  A window is ordinary if it holds no template of the family
    that it resembles most; ``ORDINARY_SHARE`` of them stay below each cut-off.
    """
    scorers = _fit(docs, ordinary_documents)
    shared = docs.sparkSession.sparkContext.broadcast(scorers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, high = 0, Counter()
        for part in slices(batches):
            windows, found = _judged(part.column("text"), shared.value, np.full(len(shared.value), 0.5))
            total += windows
            high.update((family, int(score * _BINS)) for _, _, family, score, match, _ in found if match < LEAST_MATCH)
        keys = [(-1, 0), *high]
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                                          pa.array([total, *high.values()], pa.int64())], ["family", "bin", "n"])

    # At most a row for each family and bin.
    rows = docs.select("text").mapInArrow(count, "family int, bin int, n long").groupBy("family", "bin").agg(F.sum("n").alias("n")).collect()
    high = {(r["family"], r["bin"]): r["n"] for r in rows}
    allowed = (1 - ORDINARY_SHARE) * high.get((-1, 0), 0)
    cut_offs = {}
    for i, family in enumerate(scorers):
        above, cut = 0, _BINS
        while cut > _BINS // 2 and above + high.get((i, cut - 1), 0) <= allowed:
            cut -= 1
            above += high.get((i, cut), 0)
        cut_offs[family] = cut / _BINS
    return LicenceModel(scorers, cut_offs)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, paragraph, licence, score, template_match, notice`` for each licence notice.

    ``paragraph`` counts the lines of the text from 0; a line has one row for each family found in
    it.  ``notice`` is the line, or the best window of a line longer than ``WINDOW`` words.  Null
    and empty texts and empty tables have no notices; rows that repeat an id are scanned one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "paragraph", "licence", "score", "template_match", "notice"]
    kinds = [pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers, families = shared.value.scorers, list(shared.value.scorers)
        least = np.array([shared.value.cut_offs[f] for f in families])
        for part in slices(batches):
            best = {}
            for row, at, family, score, match, words in _judged(part.column("text"), scorers, least)[1]:
                if match >= LEAST_MATCH and score > best.get((row, at, family), (0.0,))[0]:
                    best[row, at, family] = score, match, words
            if best:
                own = part.column(0).take(pa.array([row for row, _, _ in best]))
                rest = zip(*((at, families[family], *found) for (_, at, family), found in best.items()))
                yield pa.RecordBatch.from_arrays([own, *(pa.array(c, k) for c, k in zip(rest, kinds))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, paragraph int, licence string, score double, template_match double, notice string")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_licences(docs, train_licences(docs))
