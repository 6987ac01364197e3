"""Near-duplicate documents by a forest of sorted MinHash signatures.

Each tree sorts the signatures by its own sequence of hashes.  Documents next to
each other share the longest prefixes, so neighbours are the candidates: where
the order is crowded they agree to a great depth, where it is sparse to
``LEAST_DEPTH`` hashes.  Documents in crowded places have more possible partners than
neighbours, so an exact join on their rarest shingles finds the rest.  Candidates are
confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.components import connected_components
from txnsentry.llm.words import mix, shingle_sets, slices

TREES = 24
DEPTH = 6
LEAST_DEPTH = 3
#: Places between compared neighbours.
REACH = 4
#: The same where more than REACH documents share the least depth.
CROWDED_REACH = 2
SHINGLE = 5
PERCENT = 80
#: Shingles are counted in 2 ** COUNT_BITS slots to tell rare from common ones.
COUNT_BITS = 20


def signature(shingles: np.ndarray, factors: np.ndarray) -> bytes:
    """The least value of the shingles under each of the hashes, as big-endian 32-bit numbers."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096] * factors[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _signed(docs: DataFrame, shingle: int, lower: bool) -> DataFrame:
    """Per row: id, size and 128-bit content hash of its shingle set, and the signature."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, bounds = shingle_sets(part.column("text"), shingle, lower)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (mix(runs), mix(runs ^ np.uint64(0x5DEECE66D)))]
            keys = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            signed = [signature(runs[a:b], factors) if b > a else None for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)), *map(pa.array, keys), pa.array(signed, pa.binary())],
                                             ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_a long, set_b long, signature binary")


def _sorted_neighbours(rows: DataFrame, reach: int) -> DataFrame:
    """Neighbours up to ``reach`` places apart in each tree's order of similar size.

    Takes ``tree, path, node, size`` and returns such rows with ``other``: the
    neighbour's id for a pair, null for the outermost rows of a partition (a second
    call on them finds the neighbours across partitions), and the row's own id
    where more than ``reach`` rows share the least depth.  There, only the nearest rows
    are compared.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["tree", "path", "node", "size", "other"]
        outer = lambda t: pa.RecordBatch.from_arrays([*t.columns, pa.nulls(t.num_rows, pa.int64())], names)

        def found(node: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
            n = len(node)
            return pa.RecordBatch.from_arrays([pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.array(node), pa.nulls(n, pa.int64()), pa.array(other)], names)

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                yield outer(batch.slice(0, reach))
            old = held.num_rows if held is not None else 0
            joined = pa.Table.from_batches([held, batch] if old else [batch]).combine_chunks().to_batches()[0]
            tree, node, size = (joined.column(c).to_numpy() for c in ("tree", "node", "size"))
            path = np.frombuffer(b"".join(joined.column("path").to_pylist()), ">u4").reshape(len(tree), DEPTH)[:, :LEAST_DEPTH]
            change = (tree[1:] != tree[:-1]) | (path[1:] != path[:-1]).any(axis=1)
            region = np.concatenate([[0], np.cumsum(change)])
            crowd = np.bincount(region) > reach
            for step in range(1, reach + 1):
                right = np.arange(max(old, step), len(tree))
                left = right - step
                at = (region[left] == region[right]) & ((step <= CROWDED_REACH) | ~crowd[region[right]])
                left, right = left[at], right[at]
                at = 100 * np.minimum(size[left], size[right]) >= PERCENT * np.maximum(size[left], size[right])
                left, right = left[at], right[at]
                first, second = node[left], node[right]
                if len(first):
                    yield found(np.minimum(first, second), np.maximum(first, second))
            crowded = np.unique(node[crowd[region]])
            yield found(crowded, crowded)
            held = joined.slice(max(0, len(tree) - reach))
        if held is not None:
            yield outer(held)

    return rows.mapInArrow(pairs, "tree int, path binary, node long, size long, other long")


def _neighbours(classes: DataFrame) -> DataFrame:
    """Pairs ``node, other`` to compare, and pairs of a node with itself where the order is crowded."""
    paths = F.expr(f"transform(sequence(0, {TREES - 1}), t -> struct(t AS tree, substring(signature, {4 * DEPTH} * t + 1, {4 * DEPTH}) AS path))")
    rows = classes.select(F.explode(paths).alias("p"), "node", "size").select("p.*", "node", "size")
    order = ["tree", "path", "node"]
    near = _sorted_neighbours(rows.repartitionByRange(*order).sortWithinPartitions(*order), REACH).checkpoint()
    seams = near.where("other IS NULL").drop("other").distinct().repartition(1).sortWithinPartitions(*order)
    found = near.unionByName(_sorted_neighbours(seams, REACH)).where("other IS NOT NULL")
    return found.select("node", "other").distinct().checkpoint()


def _full_sets(wanted: DataFrame, docs: DataFrame, shingle: int, lower: bool) -> DataFrame:
    """``node, crowded, shingles`` for the rows ``doc_id, crowded`` in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, bounds = shingle_sets(part.column("text"), shingle, lower)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(runs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["node", "crowded", "shingles"])

    chosen = docs.join(wanted, "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "crowded", "text")
    return chosen.mapInArrow(sets, "node long, crowded boolean, shingles array<long>")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _rarest_shingles(full: DataFrame) -> DataFrame:
    """``node, size, rare`` for the crowded nodes: so many of the rarest shingles that similar sets share one.

    All sets are cut in one order, by the count of the shingle's slot and then by the
    shingle, so counts that slots mix up cost time but no pair.
    """
    crowded = full.where("crowded").select("node", "shingles")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            np.add.at(total, _slots(batch.column(0).flatten().to_numpy()), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = crowded.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared = full.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            runs, bounds = lists.flatten().to_numpy(), np.asarray(lists.offsets, dtype=np.int64)
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            runs = runs[np.lexsort((runs, shared.value[_slots(runs)], owner))]
            place = np.arange(len(runs)) - np.repeat(bounds[:-1] - bounds[0], sizes)
            rare = 100 * (sizes[owner] - place) >= PERCENT * sizes[owner]
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(sizes)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs[rare]))],
                                             ["node", "size", "rare"])

    return crowded.mapInArrow(cut, "node long, size long, rare array<long>")


def _crowded_pairs(full: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs ``node, other`` of crowded nodes that may be similar and aren't in one component of ``found`` yet.

    If two sets are similar enough, their first common shingle comes early in both:
    after it, each set must still hold as many shingles as the pair has to share.
    Most rows of a common shingle are of one large component, its home.  Each pair has
    a member elsewhere, so the home's rows are never compared with each other.
    """
    crews = found.groupBy("component").agg(F.count("*").alias("crew"))
    rows = (_rarest_shingles(full).join(found.join(crews, "component"), "node", "left")
            .select("node", "size", F.coalesce("component", "node").alias("component"), F.coalesce("crew", F.lit(0)).alias("crew"), F.posexplode("rare").alias("place", "shingle"))
            .checkpoint())
    homes = (rows.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max(F.struct("crew", "component")).alias("top"))
             .where("least < most").select("shingle", F.col("top.component").alias("home")))
    shared = rows.drop("crew").join(homes, "shingle").withColumn("away", F.expr("component != home")).drop("home").checkpoint()
    smaller = shared.where(f"{100 + PERCENT} * (size - place) >= {2 * PERCENT} * size").alias("a")
    similar = F.expr(f"""a.shingle = b.shingle AND a.component != b.component AND (a.size < b.size OR a.size = b.size AND a.node < b.node)
                         AND {100 + PERCENT} * (a.size - a.place) >= {PERCENT} * (a.size + b.size)
                         AND {100 + PERCENT} * (b.size - b.place) >= {PERCENT} * (a.size + b.size)""")
    ids = F.least("a.node", "b.node").alias("node"), F.greatest("a.node", "b.node").alias("other")
    from_away = smaller.where("away").join(shared.alias("b"), similar).select(*ids)
    from_home = smaller.where("NOT away").join(shared.where("away").alias("b"), similar).select(*ids)
    return from_away.unionByName(from_home).distinct()


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    full = full.select("node", "shingles")
    both = pairs.select("node", "other").join(full, "node").join(full.toDF("other", "other_shingles"), "other")
    common, total = F.size(F.array_intersect("shingles", "other_shingles")), F.size("shingles") + F.size("other_shingles")
    return both.where(100 * common >= PERCENT * (total - common)).select("node", "other")


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, lower: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets of ``shingle``-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest id that links reach
    and ``kept`` marks that document.  A text with fewer words is one shingle; one
    without words, or null, is linked with nothing.  Rows without an id are grouped
    with nothing, have a null component and are kept.  Of rows that repeat an id, each
    goes by its own text.  Equal sets form one class before any comparison, so
    groups of copies cost one comparison.
    """
    texts = docs.select("doc_id", "text")
    signed = _signed(texts, shingle, lower).checkpoint()
    classes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "set_a", "set_b")
               .agg(F.min("doc_id").cast("long").alias("node"), F.any_value("signature").alias("signature")))
    near = _neighbours(classes.select("node", "signature", F.col("n_shingles").alias("size")))
    ends = F.explode(F.array("node", "other")).alias("doc_id")
    compared = near.select(ends, F.expr("node = other").alias("crowded")).groupBy("doc_id").agg(F.bool_or("crowded").alias("crowded"))
    full = _full_sets(compared, texts, shingle, lower).checkpoint()
    links = _confirmed(near.where("node != other"), full).checkpoint()
    further = _confirmed(_crowded_pairs(full, connected_components(links)), full)
    found = connected_components(links.unionByName(further))

    own = classes.select("n_shingles", "set_a", "set_b", "node").join(found, "node", "left")
    grouped = signed.drop("signature").join(own, ["n_shingles", "set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents grouped by near-equal sets of word pairs."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=2)
