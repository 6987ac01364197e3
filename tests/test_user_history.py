"""Explanations, user history, tuning and repair against plain versions."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import message, topic_frame
from txnsentry.operators.forest import ForestError, deal_sample, explain_flags, forest_subsample, ranked_rows, score_frame, score_with_all
from txnsentry.operators.model_store import ModelNotFoundError, ModelStore
from txnsentry.plans import jobs
from txnsentry.plans.behaviour import add_user_history
from txnsentry.plans.reports import ledger_anomaly_reconciliation
from txnsentry.plans.training import train_forest
from txnsentry.plans.tuning import tune_forest
from txnsentry.streaming.repair import repair_lost_writes
from txnsentry.streaming.service import ServiceTables

T0 = dt.datetime(2024, 3, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_explanations_walk_the_trees(spark, folder):
    models, nodes = (pd.read_parquet(f"{folder}/forest_{name}.parquet") for name in ("models", "nodes"))
    m = models.sort_values("trained_at").iloc[-1]
    trees = [g.drop_duplicates("node_id").set_index("node_id").to_dict("index") for _, g in nodes[nodes.model_id == m.model_id].groupby("tree_id")]
    features = list(m.features)
    ledger = {r.transaction_id: r for r in pd.read_parquet(f"{folder}/txn_ledger.parquet").itertuples()}
    flagged = {r.transaction_id for r in jobs.flag_anomalies(spark, folder).where("is_anomaly = 1").collect()}
    got = {}
    for r in jobs.anomaly_explanations(spark, folder).collect():
        got.setdefault(r.transaction_id, {})[r["rank"]] = (r.feature, r.value, r.trees)
    assert set(got) == flagged and flagged
    for key in sorted(flagged)[:150]:
        row = ledger[key]
        x = {f: float(row.amount) if f == "amount" else float(row.product_category == f[len("product_category_") :]) for f in features}
        isolating = Counter()
        for tree in trees:
            node = 1
            while isinstance(tree[node]["feature"], str):
                node = 2 * node + (not x[tree[node]["feature"]] <= tree[node]["split"])
            if tree[node]["size"] == 1 and node > 1:
                isolating[tree[node // 2]["feature"]] += 1
        want = sorted(features, key=lambda f: (-isolating[f], features.index(f)))
        assert got[key] == {i: (f, x[f], isolating[f]) for i, f in enumerate(want, 1)}


@pytest.mark.parametrize("slice_hours", [1, 6, 24])
def test_user_history_counts_strictly_earlier_rows(spark, slice_hours):
    pick = random.Random(slice_hours)
    rows = [(f"t{i}", pick.choice(["hot"] * 5 + ["a", "b", None]), pick.choice([0, 0, 1250, 999, 123456]),
             T0 + dt.timedelta(seconds=pick.choice([0, 1800, 3600, 3601]) + 900 * pick.randrange(200), microseconds=pick.choice([0, 0, 1]))) for i in range(400)]
    rows.append(("t400", "a", 5, None))
    frame = spark.createDataFrame(rows, "transaction_id string, user_id string, cents long, transaction_timestamp timestamp")
    frame = frame.withColumn("amount", (F.col("cents") / 100).cast("decimal(10,2)"))
    got = {r.transaction_id: r for r in add_user_history(frame, slice_hours).collect()}
    assert len(got) == len(rows)
    for key, user, cents, at in rows:
        earlier = [(c, t) for _, u, c, t in rows if u is not None and u == user and at and t and t < at]
        total = sum(c for c, _ in earlier)
        assert got[key].past_hour == sum(at - t <= dt.timedelta(hours=1) for _, t in earlier)
        assert got[key].amount_ratio == pytest.approx(cents * len(earlier) / total if total else 1.0)


def test_behaviour_forest_flags_its_highest_scores(spark, folder):
    rows = jobs.user_behaviour_anomalies(spark, folder).toPandas()
    assert len(rows) == spark.read.parquet(f"{folder}/txn_ledger.parquet").count()
    flagged = rows[rows.is_anomaly == 1]
    assert 0 < len(flagged) <= -(-len(rows) // 50) and rows.anomaly_score.between(0, 1, inclusive="right").all()
    assert flagged.anomaly_score.min() > rows[rows.is_anomaly == 0].anomaly_score.max()


def test_tuning_judges_each_setting_on_later_rows(spark, folder, workdir):
    history = spark.read.parquet(f"{folder}/txn_history.parquet")
    store = ModelStore(spark, f"{workdir}/models")
    got = tune_forest(history, store).toPandas()
    assert len(got) == 12 and got.chosen.sum() == 1
    rows = history.toPandas()
    rows = rows[np.isfinite(rows.amount.astype(float))]
    at = pd.to_datetime(rows.timestamp, format="ISO8601", errors="coerce", utc=True)
    held = at >= at.max() - pd.Timedelta(days=7)
    assert set(got.training_rows) == {(~held).sum()} and set(got.holdout_rows) == {held.sum()} and set(got.planted) == {(rows[held].planted == 1).sum()}
    order = got.sort_values(["f1", "n_trees", "sample_size", "contamination"], ascending=[False, True, True, True])
    assert order.iloc[0].chosen
    for _, same in got.sort_values("contamination").groupby(["n_trees", "sample_size"]):
        assert same.flagged.is_monotonic_increasing and same.hits.is_monotonic_increasing
    # The chosen forest is the one that plain training on the earlier rows gives.
    best, saved = order.iloc[0], store.load()
    earlier = spark.createDataFrame(rows[~held][["transaction_id", "amount", "product_category"]])
    plain = train_forest(earlier, int(best.n_trees), int(best.sample_size), contamination=float(best.contamination))
    assert saved.threshold == pytest.approx(plain.threshold, abs=1e-12) and len(saved.nodes) == len(plain.nodes)


def test_one_ranking_serves_samples_of_all_sizes(spark):
    rows = spark.range(5000).select(F.concat(F.lit("t"), F.col("id") % 4000).alias("transaction_id"), (F.col("id") % 4000).cast("double").alias("amount"))
    ranked, n = ranked_rows(rows, 20 * 64)
    assert n == 5000 and ranked.count() == 20 * 64
    for trees, size in ((20, 64), (5, 32)):
        small, _ = deal_sample(ranked, n, trees, size)
        alone, _, _ = forest_subsample(rows, trees, size)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, alone.collect()))


def test_a_model_that_lacks_nodes_is_refused(spark, workdir):
    rows = spark.range(400).select(F.concat(F.lit("t"), "id").alias("transaction_id"), (F.col("id") * 7 % 101).cast("double").alias("amount"), F.lit("Home").alias("product_category"))
    model = train_forest(rows, trees=3, size=32)
    scores = [r.anomaly_score for r in score_frame(rows, model).orderBy("transaction_id").collect()]
    assert [r.scores for r in score_with_all(rows, [model, model]).orderBy("transaction_id").collect()] == [[s, s] for s in scores]
    model.nodes = model.nodes[model.nodes.node_id != model.nodes.node_id.max()]
    with pytest.raises(ForestError, match="lacks nodes"):
        model.node_arrays()
    store = ModelStore(spark, f"{workdir}/models")
    store.save(model)
    with pytest.raises(ModelNotFoundError, match="lacks nodes"):
        store.load()


def test_lost_writes_are_restored_once(spark, workdir):
    stored = "transaction_id string, user_id string, amount decimal(10,2), product_category string, transaction_timestamp timestamp, ip_address string, is_anomalous int, ingestion_time timestamp"
    from decimal import Decimal as D
    ledger = spark.createDataFrame([("a", "1", D("9.00"), "Home", T0, "ip", 1, T0), ("b", "2", D("5.00"), None, T0, None, 1, None), ("c", "3", D("5.00"), None, T0, None, 0, T0)], stored)
    log = spark.createDataFrame([("a", "1", D("9.00"), T0, "x"), ("d", "4821", D("7.01"), T0, None), ("e", "5", D("1.00"), T0, "x")],
                                "transaction_id string, user_id string, amount decimal(10,2), transaction_timestamp timestamp, anomaly_type string")
    # Made-up messages; the first three for "d" are too long, of another amount, and of another user.
    topic = topic_frame(spark, [message("d", amount=7.01, category="x" * 101), message("d", amount=8), message("d", user=1, amount=7.01),
                                message("d", amount=7.006, category="Toys", ip="10.0.0.1"), message("d", amount=7.01, category="Late"), message("a")])
    tables = ServiceTables.under(spark, workdir, ledger, log)
    got = {(r.table_name, r.transaction_id): tuple(r)[2:] for r in repair_lost_writes(tables.transactions, tables.anomalies, topic).collect()}
    assert got == {
        ("anomalies", "b"): ("2", D("5.00"), None, T0, None, None, "ML Prediction: Isolation Forest"),
        ("transactions", "d"): ("4821", D("7.01"), "Toys", T0, "10.0.0.1", 1, None),
        ("transactions", "e"): ("5", D("1.00"), None, T0, None, 1, None)}
    assert ledger_anomaly_reconciliation(tables.transactions.read(), tables.anomalies.read()).count() == 0
    assert repair_lost_writes(tables.transactions, tables.anomalies, topic).count() == 0
    assert tables.transactions.read().count() == 5 and tables.anomalies.read().count() == 4


def test_repair_of_the_given_tables(spark, folder):
    before = ledger_anomaly_reconciliation(jobs.ledger(spark, folder), jobs.anomaly_log(spark, folder)).groupBy("issue").count().collect()
    missing = {r.issue: r["count"] for r in before}
    got = jobs.repair_lost_writes(spark, folder).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in got} == {t: missing[i] for t, i in (("anomalies", "missing_in_anomalies"), ("transactions", "missing_in_ledger")) if i in missing}
