"""Model reports against NumPy/pandas versions built from row-level scores."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from txnsentry.operators import forest
from txnsentry.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def valid_trees(models, nodes):
    out = {}
    for m in models.itertuples():
        nd = nodes[nodes.model_id == m.model_id]
        limit = math.ceil(math.log2(m.sample_size))
        bad = 0
        for _, tree in nd.groupby("tree_id"):
            t = tree.set_index("node_id")
            ok = 1 in t.index and t.loc[1, "size"] == min(m.sample_size, m.training_rows)
            for nid, r in t.iterrows():
                leaf = r.feature is None and pd.isna(r.split)
                internal = r.feature is not None and not pd.isna(r.split)
                ok &= leaf or internal
                if r.feature is not None:
                    ok &= r.feature in list(m.features)
                    ok &= 2 * nid in t.index and 2 * nid + 1 in t.index and (
                        2 * nid not in t.index or t.loc[2 * nid, "size"] + t.loc[2 * nid + 1, "size"] == r["size"])
                if nid > 1:
                    ok &= nid // 2 in t.index and t.loc[nid // 2, "feature"] is not None
                ok &= math.floor(math.log2(nid)) <= limit
            bad += not ok
        trees = nd.tree_id.nunique()
        ids = sorted(nd.tree_id.unique())
        out[m.model_id] = (trees, len(nd), bad,
                           trees == m.n_trees and ids == list(range(m.n_trees)) and bad == 0)
    return out


def test_validate_model_tables(spark, folder):
    models = pd.read_parquet(f"{folder}/forest_models.parquet")
    nodes = pd.read_parquet(f"{folder}/forest_nodes.parquet")
    got = {r.model_id: (r.trees, r.nodes, r.bad_trees, r.valid) for r in jobs.validate_model_tables(spark, folder).collect()}
    assert got == valid_trees(models, nodes)


def history_scores(spark, folder, model_id=None):
    m = jobs.model(spark, folder, model_id)
    h = jobs.history(spark, folder).where(forest.usable_amount("amount"))
    return m, np.array([r.anomaly_score for r in forest.score_frame(h, m).select("anomaly_score").collect()])


def test_thresholds(spark, folder):
    m, scores = history_scores(spark, folder)
    exact = jobs.contamination_threshold(spark, folder).first()
    want = np.percentile(scores, 98)
    assert exact.rows_scored == len(scores) and exact.threshold == pytest.approx(want, abs=1e-12)
    assert exact.flagged == int((scores > exact.threshold).sum())
    approx = jobs.contamination_threshold_approx(spark, folder).first()
    ordered = np.sort(scores)
    rank = np.searchsorted(ordered, approx.threshold, side="right")
    assert abs(rank - 0.98 * len(scores)) <= 0.001 * len(scores) + 1
    assert approx.flagged == int((scores > approx.threshold).sum())


def test_score_quantiles_rank_error(spark, folder):
    scored = jobs.anomaly_score(spark, folder).toPandas()
    led = pd.read_parquet(f"{folder}/txn_ledger.parquet")[["transaction_id", "transaction_timestamp"]]
    df = scored.merge(led, on="transaction_id").dropna(subset=["anomaly_score"])
    df["event_date"] = df.transaction_timestamp.dt.tz_convert("UTC").dt.date
    for r in jobs.score_quantiles_approx(spark, folder).collect():
        day = np.sort(df[df.event_date == r.event_date].anomaly_score.to_numpy())
        assert r.n == len(day)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.98, r.q98), (0.99, r.q99)):
            assert v in set(day)
            lo, hi = np.searchsorted(day, v, "left"), np.searchsorted(day, v, "right")
            assert lo - 0.01 * len(day) - 1 <= q * len(day) <= hi + 0.01 * len(day) + 1


def test_detection_quality(spark, folder):
    got = {(r.model_id, r.ignore_category): (r.tp, r.fp, r.fn, r.tn) for r in jobs.detection_quality(spark, folder).collect()}
    hist = jobs.history(spark, folder).where(forest.usable_amount("amount"))
    for mid in jobs.all_model_ids(spark, folder):
        m = jobs.model(spark, folder, mid)
        for ignore in (False, True):
            rows = forest.flag_frame(hist, m, ignore).select("is_anomaly", "planted").toPandas()
            f, p = rows.is_anomaly, rows.planted
            want = (int(((f == 1) & (p == 1)).sum()), int(((f == 1) & (p == 0)).sum()),
                    int(((f == 0) & (p == 1)).sum()), int(((f == 0) & (p == 0)).sum()))
            assert got[(mid, ignore)] == want


def test_histogram_and_category_shares(spark, folder):
    m = jobs.model(spark, folder)
    flags = jobs.flag_anomalies(spark, folder).toPandas()
    scored = flags.dropna(subset=["anomaly_score"])
    bins = np.floor(scored.anomaly_score / 0.05).astype(int)
    want = {b: (int((bins == b).sum()), int(((bins == b) & (scored.anomaly_score > m.threshold)).sum()))
            for b in set(bins)}
    got = {r.bin: (r.n, r.above) for r in jobs.score_histogram(spark, folder).collect()}
    assert got == want
    led = pd.read_parquet(f"{folder}/txn_ledger.parquet")[["transaction_id", "product_category"]]
    ign = jobs.flag_anomalies(spark, folder, ignore_category=True).toPandas().rename(columns={"is_anomaly": "ig"})
    df = led.merge(flags, on="transaction_id").merge(ign[["transaction_id", "ig"]], on="transaction_id")
    df["key"] = [v if isinstance(v, str) else None for v in df.product_category]
    rows = {r.product_category: (r.n, r.flagged, r.flagged_ignoring) for r in jobs.flagged_share_by_category(spark, folder).collect()}
    assert len(rows) == df["key"].nunique(dropna=False)
    for key in rows:
        g = df[df["key"].isna()] if key is None else df[df["key"] == key]
        assert rows[key] == (len(g), int(g.is_anomaly.sum()), int(g.ig.sum()))
        if key is None or key not in [f[len("product_category_"):] for f in m.features]:
            assert (g.is_anomaly == g.ig).all()


def test_model_version_comparison(spark, folder):
    old = jobs.flag_anomalies(spark, folder, model_id=jobs.model(spark, folder, rank=2).model_id).toPandas()
    new = jobs.flag_anomalies(spark, folder).toPandas()
    df = old.merge(new, on="transaction_id", suffixes=("_o", "_n"))
    want = {k: len(g) for k, g in df.groupby(["is_anomaly_o", "is_anomaly_n"])}
    got = {(r.old_flag, r.new_flag): r.n for r in jobs.model_version_comparison(spark, folder).collect()}
    assert got == want and sum(got.values()) == len(pd.read_parquet(f"{folder}/txn_ledger.parquet"))


def test_trained_forest_catches_planted_highs(spark, sf):
    from pyspark.sql import functions as F

    from txnsentry.plans.training import train_forest

    history = jobs.history(spark, sf)
    model = train_forest(history)
    rows = history.where(forest.usable_amount("amount"))
    r = forest.flag_frame(rows, model).agg(
        F.count(F.when((F.col("is_anomaly") == 1) & (F.col("planted") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("is_anomaly") == 1) & (F.col("planted") == 0), 1)).alias("fp"),
        F.count(F.when((F.col("is_anomaly") == 0) & (F.col("planted") == 1), 1)).alias("fn"),
    ).first()
    assert r.tp / (r.tp + r.fp) >= 0.95
    assert r.tp / (r.tp + r.fn) >= 0.85
    assert model.training_rows == rows.count() and model.sample_size == 256


def test_flagged_rows_are_the_newest_flagged(spark, folder):
    rows = jobs.project_transactions(spark, folder).toPandas()
    flagged = rows[rows.is_anomalous == 1].copy()
    want = flagged.sort_values(["transaction_timestamp", "partition", "offset"], ascending=[False, True, True],
                               na_position="last").head(100)
    got = jobs.flagged_rows(spark, folder).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(zip(got.partition, got.offset)) == list(zip(want.partition, want.offset))


def test_score_drift_quantiles_are_scores_of_the_day(spark, folder):
    scored = jobs.anomaly_score(spark, folder).toPandas().dropna(subset=["anomaly_score"])
    led = pd.read_parquet(f"{folder}/txn_ledger.parquet")[["transaction_id", "transaction_timestamp", "product_category"]]
    df = scored.merge(led, on="transaction_id")
    df["event_date"] = df.transaction_timestamp.dt.tz_convert("UTC").dt.date
    df["key"] = [v if isinstance(v, str) else None for v in df.product_category]
    for r in jobs.score_drift_by_category(spark, folder).collect():
        day = df[(df.event_date == r.event_date) & ((df.key == r.product_category) if r.product_category is not None
                                                   else df.key.isna())].anomaly_score.to_numpy()
        day = np.sort(day)
        assert r.n == len(day)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in set(day)
            lo, hi = np.searchsorted(day, v, "left"), np.searchsorted(day, v, "right")
            assert lo - 0.01 * len(day) - 1 <= q * len(day) <= hi + 0.01 * len(day) + 1


def test_retrain_on_ledger_window_uses_the_window(spark, sf):
    led = pd.read_parquet(f"{sf}/txn_ledger.parquet")
    newest = led.transaction_timestamp.max()
    window = led[led.transaction_timestamp >= newest - pd.Timedelta(days=14)]
    levels = sorted({c for c in window.product_category if isinstance(c, str)})
    row = jobs.retrain_on_ledger_window(spark, sf).first()
    assert row.training_rows == len(window)
    assert row.features == ["amount"] + [f"product_category_{c}" for c in levels[1:]]
    assert row.n_trees == 100 and row.sample_size == min(256, len(window)) and 0 < row.threshold <= 1
