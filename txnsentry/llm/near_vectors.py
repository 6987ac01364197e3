"""Near-duplicate embeddings, searched in one small-world graph per shard.

Vectors are dealt to shards of about ``SHARD_MB``, the memory that a task can spare;
all vectors query every shard's graph, which each of ``PARTS`` tasks gets once before
the queries stream in.  A beam that fills up with links is doubled for its query, and
all beams are doubled until an audited part of the queries finds everything that a
full comparison finds.  Links count only with a cosine of ``LEAST`` or more in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.components import connected_components
from txnsentry.llm.small_world import LINKS, SmallWorld

SHARD_MB = 64
PARTS = 8
QUERY_ROWS = 8192
LEAST = 0.9
BEAM = 24
AUDITED = 256
_SHARD = "shard int, size int, nodes binary, copies binary, vectors binary, layers array<binary>"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever their size."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    size = table.column("size")[0].as_py()
    own = unit(table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64))
    order = np.random.default_rng(len(own)).permutation(len(own))  # which nodes are in the upper layers
    world = SmallWorld.build(own.astype(np.float32)[order])
    packed = [table.column(c).to_numpy().astype(np.int64)[order].tobytes() for c in ("node", "copies")]
    return pa.table({"shard": pa.array([table.column("shard")[0].as_py()], pa.int32()), "size": pa.array([size], pa.int32()),
                     "nodes": [packed[0]], "copies": [packed[1]], "vectors": [own[order].tobytes()],
                     "layers": [[x.astype(np.int32).tobytes() for x in world.layers]]})


def find_linked(world: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Query and node numbers of all pairs found with a cosine of ``least`` or more."""
    rough, plain = least - 1e-4, queries.astype(np.float32)
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    wanted = [set(np.flatnonzero(column)) for a in range(0, len(audited), 32) for column in (exact @ queries[audited[a : a + 32]].T >= least).T]
    beam = BEAM
    while True:
        left, found = np.arange(len(queries)), []
        width = beam
        while len(left):
            ids, score = world.search(plain[left], width)
            full = (score >= rough).all(axis=1) & (width < len(exact))
            rows, places = np.nonzero((score >= rough) & ~full[:, None])
            found.append((left[rows], ids[rows, places]))
            left, width = left[full], 2 * width
        query, node = (np.concatenate(x) for x in zip(*found))
        close = np.concatenate([np.einsum("ij,ij->i", queries[query[a : a + 65536]], exact[node[a : a + 65536]]) >= least
                                for a in range(0, max(len(query), 1), 65536)])
        query, node = query[close], node[close]
        order = np.argsort(query, kind="stable")
        query, node = query[order], node[order]
        bounds = np.searchsorted(query, [audited, audited + 1])
        if beam >= len(exact) or all(w <= set(node[a:b]) for w, a, b in zip(wanted, *bounds)):
            return query, node
        beam *= 2


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers of the links that join what earlier ones haven't joined."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(i)
    return np.array(kept, np.int64)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the queries; the graph that they are put to comes in a row before them."""
    read = lambda value, kind: np.frombuffer(value.as_buffer(), kind)
    for batch in batches:
        for i in range(batch.num_rows):
            get = lambda name: batch.column(name)[i]
            own, vectors = read(get("nodes"), np.int64), read(get("vectors"), np.float64).reshape(-1, get("size").as_py())
            if get("block").as_py() < 0:
                nodes, exact, copies = own.copy(), vectors.copy(), read(get("copies"), np.int64).copy()
                world = SmallWorld(exact.astype(np.float32), [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in get("layers").as_py()])
                continue
            query, node = find_linked(world, exact, vectors)
            other = own[query] != nodes[node]
            query, node = query[other], node[other]
            counts = np.bincount(query, weights=copies[node], minlength=len(own)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts), pa.nulls(len(own), pa.int64())], ["node", "links", "near"])
            kept = _forest(own[query], nodes[node])
            yield pa.RecordBatch.from_arrays([pa.array(own[query][kept]), pa.array(np.zeros(len(kept), np.int64)), pa.array(nodes[node][kept])],
                                             ["node", "links", "near"])


def link_vectors(vectors: DataFrame, shard_mb: float = SHARD_MB) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    id that links reach and ``kept`` marks that row.  Vectors that are null, empty, zero
    or hold null or non-finite numbers, rows without an id, and vectors of different
    lengths aren't linked.  Equal vectors form one node that counts with all its rows.
    A task holds a shard about three times; larger shards mean fewer searches for each vector.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.expr("""vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)
                       AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    nodes = (rows.where("vector IS NOT NULL").groupBy("vector")
             .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")).checkpoint())
    stored = nodes.agg(F.sum(8 * F.size("vector").cast("long"))).first()[0] or 0
    shards = max(1, math.ceil(stored / (shard_mb * 2**20)))
    dealt = nodes.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    built = dealt.groupBy("size", "shard").applyInArrow(_build, _SHARD).checkpoint()
    blocks = built.select("size", "shard", "nodes", "vectors", F.expr(f"explode(sequence(0, int((length(nodes) / 8 - 1) / {QUERY_ROWS}))) AS block"))
    asking = blocks.select(
        "size", F.pmod(F.col("shard") + F.col("block"), F.lit(PARTS)).alias("part"), "block",
        F.expr(f"substring(nodes, {8 * QUERY_ROWS} * block + 1, {8 * QUERY_ROWS}) AS nodes"),
        F.expr(f"substring(vectors, {8 * QUERY_ROWS} * size * block + 1, {8 * QUERY_ROWS} * size) AS vectors"))
    asking = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = built.withColumn("block", F.lit(-1)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    group = ["size", "shard", "part"]
    jobs = graphs.unionByName(asking.join(built.select("size", "shard"), ["size", "shard"]), allowMissingColumns=True)
    jobs = jobs.repartition(PARTS * shards, *group).sortWithinPartitions(*group, "block")
    found = jobs.mapInArrow(_search, "node long, links long, near long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("near IS NOT NULL").select("node", "near"))
    known = nodes.join(counts, "node").join(groups, "node", "left").select(
        "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    joined = rows.join(known, "vector", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stored embeddings with their links and groups."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
