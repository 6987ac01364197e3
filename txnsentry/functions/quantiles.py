"""Exact and approximate quantiles that scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task.  ``exact_quantiles`` instead narrows down each wanted order statistic
with a few histogram passes: every pass counts the values of the candidate
interval in ``buckets`` equal-width bins (a partial aggregate), keeps the bin
that holds the wanted rank (picked on the cluster with a running count) and
shrinks the interval to that bin's own minimum and maximum.  Only one row per
open target reaches the driver in each pass, never the values.  The interpolation matches ``percentile``: position
``(n - 1) * p`` counted from 0, linear between the neighbouring values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 2048


def _targets(stats: pd.DataFrame, probs: Sequence[float], groups: list[str]) -> pd.DataFrame:
    rows = []
    for rec in stats.to_dict("records"):
        n = int(rec["_n"])
        for p in probs:
            pos = (n - 1) * float(p)
            lo = math.floor(pos)
            for rank in {lo, min(lo + 1, n - 1)} if pos != lo else {lo}:
                rows.append({**{g: rec[g] for g in groups}, "_rank": int(rank), "_lo": rec["_min"],
                             "_hi": rec["_max"], "_below": 0, "_done": rec["_min"] == rec["_max"]})
    return pd.DataFrame(rows).drop_duplicates(subset=groups + ["_rank"], ignore_index=True)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = (), cache: bool = True) -> pd.DataFrame:
    """Exact interpolated quantiles of ``value`` per group, as a small pandas frame.

    ``df`` should hold only the group columns and finite values; null values
    are ignored.  Returns one row per group and probability with columns
    ``groups..., prob, n, quantile``.  The number of groups must be modest
    (it is the size of the result).  Pass ``cache=False`` when ``df`` is
    already cached.
    """
    requested = list(groups)
    groups = requested or ["_g"]
    spark = df.sparkSession
    if not requested:
        df = df.withColumn("_g", F.lit(0))
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if cache:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = values.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")
        ).toPandas()
        if stats.empty:
            return pd.DataFrame(columns=requested + ["prob", "n", "quantile"])
        targets = _targets(stats, probs, groups)
        key = groups + ["_rank"]
        while not (open_ := targets[~targets["_done"]]).empty:
            probe = spark.createDataFrame(open_[key + ["_lo", "_hi", "_below"]].astype({"_rank": "int64"}))
            width = (F.col("_hi") / 2 - F.col("_lo") / 2)
            bucket = F.least(
                F.floor((F.col("_v") / 2 - F.col("_lo") / 2) / width * BUCKETS), F.lit(BUCKETS - 1)
            ).cast("int")
            # The probe holds one row per open target, a size known here.
            joined = values.join(F.broadcast(probe), groups)
            hist = (
                joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                .groupBy(*key, "_below", bucket.alias("_b"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
            )
            # Pick each target's bucket on the cluster: a running count over at most BUCKETS rows per target.
            running = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
            hist = hist.withColumn("_cum", F.sum("_c").over(running))
            start = F.col("_below") + F.col("_cum") - F.col("_c")
            chosen = hist.where((start <= F.col("_rank")) & (F.col("_rank") < start + F.col("_c"))).select(
                *key, F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"), start.alias("_below"),
                (F.col("_bmin") == F.col("_bmax")).alias("_done"),
            ).toPandas()
            if len(chosen) != len(open_):
                raise RuntimeError("quantile search lost a target")
            updates = chosen.to_dict("records")
            targets = pd.concat([targets[targets["_done"]], pd.DataFrame(updates)], ignore_index=True)
    finally:
        if cache:
            values.unpersist()
    out = []
    for rec in stats.to_dict("records"):
        n = int(rec["_n"])
        mine = targets
        for g in groups:
            mine = mine[mine[g] == rec[g]]
        at = dict(zip(mine["_rank"], mine["_lo"]))
        for p in probs:
            pos = (n - 1) * float(p)
            lo = math.floor(pos)
            hi = min(lo + 1, n - 1)
            v_lo = float(at[lo])
            q = v_lo if pos == lo else v_lo + (pos - lo) * (float(at[hi]) - v_lo)
            out.append({**{g: rec[g] for g in requested}, "prob": float(p), "n": n, "quantile": q})
    return pd.DataFrame(out)
