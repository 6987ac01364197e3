"""Choosing a forest's settings: train on the earlier history, judge on the later labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.features import CATEGORY, NUMERIC, fit_feature_manifest, manifest_list
from txnsentry.functions.messages import event_time
from txnsentry.functions.quantiles import exact_quantiles
from txnsentry.operators.forest import ForestModel, collect_nodes, deal_sample, forest_fit, ranked_rows, score_with_all, usable_amount
from txnsentry.operators.model_store import ModelStore

RESULT = ("n_trees int, sample_size int, contamination double, training_rows long, holdout_rows long, planted long, "
          "flagged long, hits long, f1 double, chosen boolean")


def split_by_time(history: DataFrame, holdout_days: int = 7) -> DataFrame:
    """The usable rows with ``held_out``: whether the event is within so many days of the newest one; without a time it isn't."""
    timed = history.where(usable_amount(NUMERIC)).withColumn("_at", event_time("timestamp"))
    newest = timed.agg(F.max("_at")).first()[0]
    held = F.col("_at") >= F.lit(newest) - F.make_dt_interval(F.lit(holdout_days))
    return timed.withColumn("held_out", F.coalesce(held, F.lit(False))).drop("_at")


def tune_forest(history: DataFrame, store: ModelStore, trees: Sequence[int] = (50, 100), sizes: Sequence[int] = (128, 256),
                contaminations: Sequence[float] = (0.01, 0.02, 0.05), holdout_days: int = 7, seed: int = 42) -> DataFrame:
    """One row per combination of settings with its hits among the held-out planted rows; the best is saved to ``store``.

    All forests draw their samples from one ranking of the training rows, and all
    rows are scored with all forests in one pass.  The best has the greatest ``f1``;
    ties go to fewer trees, then smaller samples, then less contamination.
    """
    rows = split_by_time(history, holdout_days).select("transaction_id", NUMERIC, CATEGORY, "planted", "held_out")
    training = rows.where("NOT held_out").select("transaction_id", NUMERIC, CATEGORY)
    features = manifest_list(fit_feature_manifest(training))
    ranked, n = ranked_rows(training, max(trees) * max(sizes), seed)
    models = []
    for count, size in product(trees, sizes):
        sample, psi = deal_sample(ranked, n, count, size)
        nodes = collect_nodes(forest_fit(sample, features, psi, seed), count, psi)
        models.append(ForestModel(features=features, n_trees=count, sample_size=psi, threshold=None, nodes=nodes, training_rows=n, random_seed=seed))

    scored = score_with_all(rows, models).select("held_out", "planted", "scores").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_model = scored.where("NOT held_out").select(F.posexplode("scores").alias("forest", "score"))
        cuts = exact_quantiles(by_model, "score", [1.0 - c for c in contaminations], groups=["forest"])
        settings = [(forest, c, float(cuts[(cuts["forest"] == forest) & (cuts["prob"] == 1.0 - c)]["quantile"].iloc[0]))
                    for forest in range(len(models)) for c in contaminations]
        flags = [F.col("scores")[forest] > cut for forest, _, cut in settings]
        planted = F.col("planted") == 1
        totals = scored.where("held_out").agg(
            F.count("*").alias("rows"), F.count_if(planted).alias("planted"),
            *(F.count_if(f).alias(f"flagged{i}") for i, f in enumerate(flags)), *(F.count_if(f & planted).alias(f"hits{i}") for i, f in enumerate(flags))).first()
    finally:
        scored.unpersist()

    results = []
    for i, (forest, contamination, _) in enumerate(settings):
        flagged, hits = totals[f"flagged{i}"], totals[f"hits{i}"]
        f1 = 2 * hits / (flagged + totals.planted) if flagged + totals.planted else 1.0
        count, size = list(product(trees, sizes))[forest]
        results.append((count, size, contamination, n, totals.rows, totals.planted, flagged, hits, f1))
    best = min(range(len(results)), key=lambda i: (-results[i][8], *results[i][:3]))
    forest, contamination, cut = settings[best]
    chosen = models[forest].with_threshold(cut)
    chosen.contamination = contamination
    store.save(chosen)
    return history.sparkSession.createDataFrame([(*r, i == best) for i, r in enumerate(results)], RESULT)
