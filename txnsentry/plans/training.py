"""Training jobs: fit a forest on history, calibrate it and save it as a version."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.features import CATEGORY, NUMERIC, fit_feature_manifest, manifest_list, select_features
from txnsentry.functions.quantiles import exact_quantiles
from txnsentry.operators.forest import (
    ForestError, ForestModel, collect_nodes, forest_fit, forest_subsample, score_frame, usable_amount,
)
from txnsentry.operators.model_store import ModelStore


@dataclass
class Threshold:
    threshold: float
    rows_scored: int
    flagged: int


def contamination_threshold(rows: DataFrame, model: ForestModel, contamination: float = 0.02,
                            approx_accuracy: int | None = None) -> Threshold:
    """Cut-off above which about ``contamination`` of the usable rows score.

    Exact by default: the ``1 - contamination`` quantile with linear
    interpolation, found by ``exact_quantiles`` without holding every
    distinct score.  With ``approx_accuracy`` it is ``percentile_approx``
    (rank error about ``n / accuracy``).  ``flagged`` counts rows scoring
    strictly above the cut-off.
    """
    usable = rows.where(usable_amount(NUMERIC))
    scores = score_frame(usable, model).select("anomaly_score")
    if approx_accuracy:
        agg = scores.agg(
            F.percentile_approx("anomaly_score", 1.0 - contamination, approx_accuracy).alias("t"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        if agg.n == 0:
            raise ForestError("no usable rows to calibrate on")
        threshold = float(agg.t)
        n = int(agg.n)
        flagged = scores.where(F.col("anomaly_score") > F.lit(threshold)).count()
        return Threshold(threshold, n, int(flagged))
    # Scored once; the quantile passes and the final count reuse the cache.
    scores = scores.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q = exact_quantiles(scores, "anomaly_score", [1.0 - contamination], cache=False)
        if q.empty:
            raise ForestError("no usable rows to calibrate on")
        threshold, n = float(q["quantile"].iloc[0]), int(q["n"].iloc[0])
        flagged = scores.where(F.col("anomaly_score") > F.lit(threshold)).count()
    finally:
        scores.unpersist()
    return Threshold(threshold, n, int(flagged))


def train_forest(history: DataFrame, trees: int = 100, size: int = 256, seed: int = 42,
                 contamination: float = 0.02, approx_accuracy: int | None = None,
                 cache: bool = False, features: list[str] | None = None) -> ForestModel:
    """Fit and calibrate a forest on a history frame.

    With ``features`` the trees see these columns; otherwise the amount and the categories.

    Checks the feature columns, builds the manifest from every row, draws
    the per-tree samples from the usable rows, grows the trees on Spark and
    sets the threshold from the scores of all usable rows.  The history is
    read (three columns) by the manifest, the sampling and the calibration;
    ``cache`` keeps that projection between them, worth it only when it fits
    the executors comfortably.
    """
    wanted = tuple(features or (NUMERIC, CATEGORY))
    select_features(history, wanted)
    cols = [c for c in ("transaction_id", *wanted) if c in history.columns]
    rows = history.select(*cols)
    if cache:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        manifest = features or manifest_list(fit_feature_manifest(rows))
        samples, n, psi = forest_subsample(rows, trees, size, seed)
        nodes = forest_fit(samples, manifest, psi, seed)
        frame = collect_nodes(nodes, trees, psi)
        model = ForestModel(features=manifest, n_trees=trees, sample_size=psi, threshold=None, nodes=frame,
                            contamination=contamination, training_rows=n, random_seed=seed)
        cut = contamination_threshold(rows, model, contamination, approx_accuracy)
    finally:
        if cache:
            rows.unpersist()
    return model.with_threshold(cut.threshold)


def train_and_save(history: DataFrame, store: ModelStore, trained_at: dt.datetime | None = None,
                   **kwargs) -> ForestModel:
    """Train a forest and save it as the newest version in ``store``."""
    return store.save(train_forest(history, **kwargs), trained_at)


def ledger_window(ledger: DataFrame, days: int = 14) -> DataFrame:
    """Stored rows within ``days`` of the newest event time, as training history."""
    newest = ledger.agg(F.max("transaction_timestamp")).first()[0]
    if newest is None:
        raise ForestError("the ledger is empty")
    start = newest - dt.timedelta(days=days)
    return ledger.where(F.col("transaction_timestamp") >= F.lit(start)).select(
        "transaction_id", F.col("amount").cast("double").alias("amount"), "product_category")
