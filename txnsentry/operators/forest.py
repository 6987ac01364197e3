"""Isolation forest on Spark: sampling, tree growth, scoring and flagging.

The algorithm is that of Liu, Ting and Zhou (ICDM 2008) with the usual
defaults: each tree sees ``psi = min(256, n)`` rows drawn without replacement
and grows to depth ``ceil(log2 psi)``; a node splits on a random varying
feature at a uniform point between its minimum and maximum; the score is
``2 ** (-mean path length / c(psi))``.

Spark shape:

* randomness is a hash of stable keys, never ``rand()``, so results do not
  depend on partitioning;
* the sample is the ``trees * psi`` row occurrences with the smallest hash
  (a bounded top-k), dealt to trees in rank order;
* each tree is grown by ``applyInPandas`` over its own sample (at most
  ``psi`` rows per group);
* scoring is an Arrow UDF that walks flat node arrays one level at a time, or
  looks the path length up where many rows differ in a single feature.
  The arrays are broadcast once; their size is that of the model's node table,
  never that of the data.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.functions.features import CATEGORY, NUMERIC, feature_columns
from txnsentry.session import shared_root

# Ship this module's functions with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
#: So many rows of a batch must share a table of path lengths; the tables of a model hold so many numbers at most.
TABLE_ROWS = 256
TABLE_STEPS = 1 << 22

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("size", T.LongType()),
    ]
)


class ForestError(ValueError):
    """Raised for unusable training input or an unsound model."""


def average_path_length(m: float | np.ndarray) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search among m points."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    safe = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def c_factor(m: int) -> float:
    return float(average_path_length(m))


def depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(psi))) if psi > 1 else 0


def unit_hash(key: str) -> float:
    """A uniform number in [0, 1) from the first 8 hex digits of md5(key)."""
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16) / 4294967296.0


def usable_amount(col: Column | str = NUMERIC) -> Column:
    """True when the amount is a finite number."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


@dataclass
class ForestModel:
    """A trained forest: settings plus its node table (small, fixed size)."""

    features: list[str]
    n_trees: int
    sample_size: int
    threshold: float | None
    nodes: pd.DataFrame = field(repr=False)
    model_id: int | None = None
    contamination: float = 0.02
    training_rows: int | None = None
    random_seed: int = 42
    trained_at: object = None
    # The scoring UDF and its broadcast, made once per model and session.
    _scorer: object = field(default=None, repr=False, compare=False)

    def with_threshold(self, threshold: float) -> "ForestModel":
        return replace(self, threshold=threshold)

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_scorer"] = None
        return state

    def settings_row(self) -> dict:
        return {
            "model_id": self.model_id,
            "trained_at": self.trained_at,
            "n_trees": int(self.n_trees),
            "sample_size": int(self.sample_size),
            "contamination": float(self.contamination),
            "threshold": None if self.threshold is None else float(self.threshold),
            "features": list(self.features),
            "training_rows": None if self.training_rows is None else int(self.training_rows),
            "random_seed": int(self.random_seed),
        }

    def node_arrays(self) -> dict:
        """The trees as flat arrays over their nodes, so their size follows the nodes and not the depth.

        ``feat`` is the feature's place in the model (-1 at a leaf), ``left`` and ``right``
        are positions of the children, ``leaf_h`` is the path length credited at a leaf
        and ``isolated`` the feature that split off a leaf of a single row (else -1).
        """
        if self.nodes.empty:
            raise ForestError("the model has no nodes")
        nodes = self.nodes.drop_duplicates(["tree_id", "node_id"]).sort_values(["tree_id", "node_id"])
        index = {name: i for i, name in enumerate(self.features)}
        inner = nodes["feature"].notna().to_numpy()
        unknown = set(nodes.loc[inner, "feature"]) - set(index)
        if unknown:
            raise ForestError(f"nodes use features outside the model: {sorted(unknown)}")
        tree, trees = pd.factorize(nodes["tree_id"])
        node = nodes["node_id"].to_numpy(dtype=np.int64)
        places = pd.MultiIndex.from_arrays([tree, node])
        find = lambda of_tree, of_node: places.get_indexer(pd.MultiIndex.from_arrays([of_tree, of_node]))
        roots = find(np.arange(len(trees)), np.ones(len(trees), np.int64))
        left, right = np.full((2, len(nodes)), -1)
        left[inner], right[inner] = find(tree[inner], 2 * node[inner]), find(tree[inner], 2 * node[inner] + 1)
        if min(roots.min(), left[inner].min(initial=0), right[inner].min(initial=0)) < 0:
            raise ForestError("a tree of the model lacks nodes")
        feat = np.full(len(nodes), -1)
        feat[inner] = nodes.loc[inner, "feature"].map(index)
        sizes, depth = nodes["size"].to_numpy(dtype=np.float64), np.floor(np.log2(node))
        parent = np.full(len(nodes), -1)
        parent[left[inner]] = parent[right[inner]] = np.flatnonzero(inner)
        alone = ~inner & (sizes == 1) & (parent >= 0)
        return {"roots": roots, "tree": tree, "feat": feat, "split": nodes["split"].to_numpy(dtype=np.float64, na_value=np.nan),
                "left": left, "right": right, "leaf_h": np.where(inner, 0.0, depth + average_path_length(sizes)),
                "isolated": np.where(alone, feat[parent], -1), "c": c_factor(self.sample_size)}


def leaves(x: np.ndarray, arrays: dict) -> Iterator[np.ndarray]:
    """For each tree, the position of the leaf that each row of ``x`` (rows x features) reaches."""
    feat, split, left, right = (arrays[k] for k in ("feat", "split", "left", "right"))
    if x.shape[1] == 0:
        x = np.zeros((len(x), 1))
    rows = np.arange(len(x))
    for root in arrays["roots"]:
        at = np.full(len(x), root)
        while (inner := (f := feat[at]) >= 0).any():
            # Left only when value <= split; a null split or value goes right.
            small = x[rows, np.where(inner, f, 0)] <= split[at]
            at = np.where(inner, np.where(small, left[at], right[at]), at)
        yield at


def _swept(arrays: dict) -> dict:
    """The feature with most splits, and where each tree's path length can change along it.

    ``cuts`` are the splits of each feature, smallest first.  ``value`` has for each tree
    its own splits on the swept feature and, for what lies beyond them, NaN; ``count``
    is how many of the stretches between all trees' splits each of these stands for.
    """
    feat, split, trees = arrays["feat"], arrays["split"], len(arrays["roots"])
    used = (feat >= 0) & ~np.isnan(split)
    cuts = [np.unique(split[used & (feat == f)]) for f in range(feat.max(initial=0) + 1)]
    swept = int(np.argmax(np.bincount(feat[used], minlength=len(cuts))))
    mine = used & (feat == swept)
    tree = np.concatenate([arrays["tree"][mine], np.arange(trees)])
    value = np.concatenate([split[mine], np.full(trees, np.nan)])
    order = np.lexsort((value, tree))
    tree, value = tree[order], value[order]
    first = np.flatnonzero(np.diff(tree, prepend=-1))
    ends = np.searchsorted(cuts[swept], value)
    count = np.diff(ends, prepend=0)
    count[first] = ends[first] + 1
    return {"feature": swept, "cuts": cuts, "tree": tree, "value": value, "first": first, "count": count, "tables": {}}


def _step_table(row: np.ndarray, arrays: dict, sweep: dict) -> np.ndarray:
    """Mean path lengths between the splits on the swept feature, the others being as in ``row``."""
    at = arrays["roots"][sweep["tree"]]
    while (inner := (f := arrays["feat"][at]) >= 0).any():
        small = np.where(f == sweep["feature"], sweep["value"], row[f]) <= arrays["split"][at]
        at = np.where(inner, np.where(small, arrays["left"][at], arrays["right"][at]), at)
    # Added tree by tree, as for single rows, so that the sums are equal to the last bit.
    total = np.zeros(len(sweep["cuts"][sweep["feature"]]) + 1)
    bounds = [*sweep["first"], len(at)]
    for lo, hi in zip(bounds, bounds[1:]):
        total += np.repeat(arrays["leaf_h"][at[lo:hi]], sweep["count"][lo:hi])
    return total / len(arrays["roots"])


def _walked(x: np.ndarray, arrays: dict) -> np.ndarray:
    total = np.zeros(len(x))
    for at in leaves(x, arrays):
        total += arrays["leaf_h"][at]
    return total / len(arrays["roots"])


def mean_path_length(x: np.ndarray, arrays: dict) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees.

    Rows on the same side of all splits of every feature but one, such as those of one
    category, differ only in that feature.  If there are many, their path lengths are
    tabulated between its splits and looked up; other rows walk down the trees.  The
    tables are kept with ``arrays``.
    """
    if len(x) < TABLE_ROWS or x.shape[1] == 0 or (arrays["feat"] < 0).all():
        return _walked(x, arrays)
    if "sweep" not in arrays:
        arrays["sweep"] = _swept(arrays)
    sweep = arrays["sweep"]
    swept, tables = sweep["feature"], sweep["tables"]
    others = [(f, c) for f, c in enumerate(sweep["cuts"]) if f != swept and len(c)]
    if math.prod(len(c) + 1 for _, c in others) >= 2**62:
        return _walked(x, arrays)
    group = np.zeros(len(x), np.int64)
    for f, c in others:
        group = group * (len(c) + 1) + np.searchsorted(c, x[:, f])
    groups, example, which, n = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
    step, out, rest = np.searchsorted(sweep["cuts"][swept], x[:, swept]), np.empty(len(x)), np.ones(len(x), bool)
    for i in np.flatnonzero(n >= TABLE_ROWS):
        key = int(groups[i])
        if key not in tables and (len(tables) + 1) * len(sweep["cuts"][swept]) <= TABLE_STEPS:
            tables[key] = _step_table(x[example[i]], arrays, sweep)
        if key in tables:
            mine = which == i
            out[mine], rest[mine] = tables[key][step[mine]], False
    if rest.any():
        out[rest] = _walked(x[rest], arrays)
    return out


def _score_udf(spark: SparkSession, model: ForestModel):
    """The Arrow scoring UDF for a model; its node arrays are broadcast once.

    A long-running stream scores every micro-batch with the same model, so
    the UDF and broadcast are kept on the model rather than made per batch.
    """
    cached = model._scorer
    if cached is not None and cached[0] is spark.sparkContext:
        return cached[1]
    arrays = model.node_arrays()
    handle = spark.sparkContext.broadcast(arrays)

    @F.pandas_udf("struct<path_length double, anomaly_score double>")
    def score(x: pd.DataFrame) -> pd.DataFrame:
        a = handle.value
        mat = x.to_numpy(dtype=np.float64, na_value=np.nan)
        h = mean_path_length(mat, a)
        return pd.DataFrame({"path_length": h, "anomaly_score": np.power(2.0, -h / a["c"])})

    # Evaluate once per row even when the result is filtered afterwards.
    udf = score.asNondeterministic()
    model._scorer = (spark.sparkContext, udf)
    return udf


def score_frame(df: DataFrame, model: ForestModel, ignore_category: bool = False,
                numeric: str = NUMERIC, category: str = CATEGORY,
                prefix: str = "") -> DataFrame:
    """Add ``path_length`` and ``anomaly_score`` (null for an unusable amount)."""
    spark = df.sparkSession
    cols = feature_columns(model.features, df.columns, numeric, category, ignore_category)
    udf = _score_udf(spark, model)
    scored = df.withColumn("_score", udf(F.struct(*cols)) if cols else F.lit(None))
    ok = usable_amount(numeric)
    return scored.withColumns(
        {
            f"{prefix}path_length": F.when(ok, F.col("_score.path_length")),
            f"{prefix}anomaly_score": F.when(ok, F.col("_score.anomaly_score")),
        }
    ).drop("_score")


def flag_column(score: Column | str, threshold: float) -> Column:
    """1 when the score is strictly above the threshold; a null score gives 1."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull(), F.lit(1)).when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def flag_frame(df: DataFrame, model: ForestModel, ignore_category: bool = False,
               fail_open: bool = False, out: str = "is_anomaly", numeric: str = NUMERIC,
               category: str = CATEGORY, prefix: str = "") -> DataFrame:
    """Score and add the flag column ``out``.

    An empty feature list cannot score: with ``fail_open`` every row is
    normal (0), otherwise it is an error.  A null, NaN or infinite amount
    gives flag 1 and a null score.
    """
    if not model.features:
        if not fail_open:
            raise ForestError("the model has no features")
        return df.withColumns(
            {f"{prefix}path_length": F.lit(None).cast("double"),
             f"{prefix}anomaly_score": F.lit(None).cast("double"), out: F.lit(0)}
        )
    if model.threshold is None:
        raise ForestError("the model has no threshold")
    scored = score_frame(df, model, ignore_category, numeric, category, prefix)
    return scored.withColumn(out, flag_column(f"{prefix}anomaly_score", model.threshold))


def score_with_all(df: DataFrame, models: Sequence[ForestModel], out: str = "scores") -> DataFrame:
    """Add ``out``: the anomaly scores under several models with the same features, from one pass through Python."""
    names = models[0].features
    if any(m.features != names for m in models):
        raise ForestError("the models have different features")
    handle = df.sparkSession.sparkContext.broadcast([m.node_arrays() for m in models])

    @F.pandas_udf("array<double>")
    def score(x: pd.DataFrame) -> pd.Series:
        values = x.to_numpy(dtype=np.float64, na_value=np.nan)
        return pd.Series(list(np.stack([np.power(2.0, -mean_path_length(values, a) / a["c"]) for a in handle.value], axis=1)))

    return df.withColumn(out, score.asNondeterministic()(F.struct(*feature_columns(names, df.columns))))


def explain_flags(df: DataFrame, model: ForestModel, key: str = "transaction_id") -> DataFrame:
    """Why rows are flagged: how many trees isolated each flagged row by a split on each feature.

    A tree isolates a row whose leaf held a single training row; the feature is that
    of the split above it.  Returns ``key, rank, feature, value, trees`` with one row
    per flagged row and feature, most trees first, equal ones in the model's order.
    """
    handle, width = df.sparkSession.sparkContext.broadcast(model.node_arrays()), len(model.features)

    @F.pandas_udf("array<long>")
    def isolating(x: pd.DataFrame) -> pd.Series:
        trees, rows = np.zeros((len(x), width + 1), np.int64), np.arange(len(x))
        for at in leaves(x.to_numpy(dtype=np.float64, na_value=np.nan), handle.value):
            trees[rows, handle.value["isolated"][at]] += 1  # those that isolate nothing count in the last column
        return pd.Series(list(trees[:, :width]))

    cols = feature_columns(model.features, df.columns)
    flagged = flag_frame(df, model).where("is_anomaly = 1").select(key, F.array(*cols).alias("value"), isolating(F.struct(*cols)).alias("trees"))
    named = flagged.withColumn("feature", F.array(*map(F.lit, model.features)))
    ranked = F.expr("array_sort(transform(trees, (n, i) -> struct(-n AS fewest, i AS place, feature[i] AS feature, value[i] AS value)))")
    return named.select(key, F.posexplode(ranked).alias("at", "f")).select(
        key, (F.col("at") + 1).alias("rank"), "f.feature", "f.value", (-F.col("f.fewest")).alias("trees"))


def fallback_reasons(df: DataFrame, model: ForestModel, fail_open: bool = False,
                     numeric: str = NUMERIC) -> DataFrame:
    """Rows the model cannot score, with the flag they get and why."""
    if not model.features:
        if not fail_open:
            raise ForestError("the model has no features")
        return df.withColumns({"is_anomaly": F.lit(0), "reason": F.lit("no_features")})
    amount = F.col(numeric).cast("double")
    reason = F.when(amount.isNull(), F.lit("amount_null")).when(
        F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))), F.lit("amount_not_finite"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).withColumn(
        "is_anomaly", F.lit(1))


# --- training ---------------------------------------------------------------


def _row_hash(seed: int, cols: Sequence[str], occurrence: Column) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts, occurrence.cast("string")))


def ranked_rows(rows: DataFrame, most: int, seed: int = 42, numeric: str = NUMERIC) -> tuple[DataFrame, int]:
    """The ``most`` usable rows with the smallest hash, with their ``_rank`` from 0, and the number of all usable rows.

    Usable rows have a finite amount.  Every occurrence of a repeated row is a separate
    candidate: occurrences are numbered within each group of identical rows, the only
    shuffle of the history, and each gets ``md5(seed, row, occurrence)``.  A hash cut-off
    leaves slightly more rows than wanted to be sorted; if it ever leaves too few, all are.
    """
    shared_root(rows.sparkSession)
    cols = list(rows.columns)
    usable = rows.where(usable_amount(numeric))
    n = usable.count()
    if n < 2:
        raise ForestError(f"need at least 2 usable rows to train, found {n}")
    m = min(n, most)
    counted = usable.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    hashed = (counted.withColumn("_occ", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
              .withColumn("_h", _row_hash(seed, cols, F.col("_occ"))).drop("_copies"))
    share = (m + 8 * math.sqrt(m) + 16) / n
    order = ["_h", *cols, "_occ"]
    ranked = Window.orderBy(*order)
    if share < 1:
        few = hashed.where(F.col("_h") < f"{int(share * 16**8):08x}").checkpoint()
        if few.count() >= m:
            hashed = few
    top = hashed.orderBy(*order).limit(m)
    return top.withColumn("_rank", F.row_number().over(ranked) - 1).select("_rank", *cols).checkpoint(), n


def deal_sample(ranked: DataFrame, n: int, trees: int, size: int, ref: str = "transaction_id") -> tuple[DataFrame, int]:
    """Per-tree samples ``(tree_id, j, ...row columns)`` from ``ranked_rows``, and ``psi``, the rows in each.

    Tree ``t`` takes ranks ``(t * psi + j) mod m`` of the first ``m = min(n, trees * psi)``:
    a uniform draw without replacement per tree that depends only on the seed and the data.
    """
    psi = min(size, n)
    m = min(n, trees * psi)
    slots = ranked.sparkSession.range(trees * psi).select(
        (F.col("id") / psi).cast("int").alias("tree_id"),
        (F.col("id") % psi).cast("int").alias("j"),
        (F.col("id") % m).alias("_rank"),
    )
    # Both sides hold at most trees * psi rows.
    sample = slots.join(F.broadcast(ranked.where(F.col("_rank") < m)), "_rank").drop("_rank")
    return (sample.withColumn("row_ref", F.col(ref)) if ref in ranked.columns else sample), psi


def forest_subsample(rows: DataFrame, trees: int = 100, size: int = 256, seed: int = 42,
                     numeric: str = NUMERIC, ref: str = "transaction_id") -> tuple[DataFrame, int, int]:
    """Per-tree samples ``(tree_id, j, ...row columns)``, plus ``n`` usable rows and ``psi`` rows per tree."""
    if trees < 1 or size < 2:
        raise ForestError("need at least one tree and a sample size of at least 2")
    ranked, n = ranked_rows(rows, trees * size, seed, numeric)
    sample, psi = deal_sample(ranked, n, trees, size, ref)
    return sample, n, psi


def grow_tree(x: np.ndarray, tree_id: int, seed: int, limit: int, names: Sequence[str]) -> list[tuple]:
    """Grow one isolation tree over the rows of ``x``; returns node tuples."""
    out = []
    stack = [(1, np.arange(x.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        size = len(idx)
        if size <= 1 or depth >= limit:
            out.append((tree_id, node, None, None, size))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            out.append((tree_id, node, None, None, size))
            continue
        pick = min(int(unit_hash(f"{seed}:{tree_id}:{node}:feature") * len(varying)), len(varying) - 1)
        f = int(varying[pick])
        s = float(lo[f] + unit_hash(f"{seed}:{tree_id}:{node}:split") * (hi[f] - lo[f]))
        if not lo[f] <= s < hi[f]:
            s = float(lo[f])
        out.append((tree_id, node, names[f], s, size))
        go_left = sub[:, f] <= s
        stack.append((2 * node + 1, idx[~go_left], depth + 1))
        stack.append((2 * node, idx[go_left], depth + 1))
    return out


def forest_fit(samples: DataFrame, features: Sequence[str], psi: int, seed: int = 42,
               numeric: str = NUMERIC, category: str = CATEGORY) -> DataFrame:
    """Grow one tree per ``tree_id`` group; returns the node table."""
    names = list(features)
    limit = depth_limit(psi)
    cols = feature_columns(names, samples.columns, numeric, category)
    encoded = samples.select("tree_id", "j", *cols)
    positional = [f"f{i}" for i in range(len(names))]
    encoded = encoded.toDF("tree_id", "j", *positional)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("j")
        x = pdf[positional].to_numpy(dtype=np.float64)
        rows = grow_tree(x, int(pdf["tree_id"].iloc[0]), seed, limit, names)
        return pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "split", "size"])

    return encoded.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def node_bound(n_trees: int, sample_size: int) -> int:
    """Most nodes a forest can have: a tree over ``psi`` rows has at most ``2 psi - 1``."""
    return int(n_trees) * (2 * max(int(sample_size), 1) - 1)


def collect_nodes(nodes: DataFrame, n_trees: int, sample_size: int, extra: tuple = (),
                  bound: int | None = None) -> pd.DataFrame:
    """Bring a forest's node table to the driver, never more than its size bound.

    One row past the bound is fetched to detect an oversized table, in a
    single pass.  ``bound`` overrides the bound of one forest (for several).
    """
    bound = node_bound(n_trees, sample_size) if bound is None else bound
    cols = [*extra, "tree_id", "node_id", "feature", "split", "size"]
    frame = nodes.select(*cols).limit(bound + 1).toPandas()
    if len(frame) > bound:
        raise ForestError(f"more than {bound} nodes for {n_trees} trees of sample size {sample_size}")
    return frame
