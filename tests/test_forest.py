import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnsentry.functions.quantiles import exact_quantiles
from txnsentry.operators import forest
from txnsentry.operators.forest import (
    ForestError, ForestModel, average_path_length, flag_frame, forest_fit, forest_subsample, grow_tree,
    score_frame,
)
from txnsentry.operators.model_store import ModelNotFoundError, ModelStore
from txnsentry.plans.training import contamination_threshold, train_forest


def hand_tree():
    """One tree over the amounts 10, 20, 30 and 9000 (psi 4, depth limit 2)."""
    nodes = pd.DataFrame({
        "tree_id": [0, 0, 0, 0, 0],
        "node_id": [1, 2, 3, 4, 5],
        "feature": ["amount", "amount", None, None, None],
        "split": [5000.0, 15.0, np.nan, np.nan, np.nan],
        "size": [4, 3, 1, 1, 2],
    })
    return ForestModel(features=["amount"], n_trees=1, sample_size=4, threshold=None, nodes=nodes)


def test_path_length_constant():
    assert average_path_length(1) == 0 and average_path_length(2) == 1
    assert abs(float(average_path_length(4)) - 1.851656) < 1e-6
    assert abs(float(average_path_length(256)) - 10.244771) < 1e-6


def test_hand_worked_tree_scores_and_threshold(spark):
    model = hand_tree()
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (9000.0,), (5000.0,)], "amount double")
    got = {r.amount: r.anomaly_score for r in score_frame(df, model).collect()}
    assert abs(got[9000.0] - 0.687744) < 1e-6
    assert abs(got[10.0] - 0.472991) < 1e-6
    assert abs(got[20.0] - 0.325297) < 1e-6 and abs(got[30.0] - 0.325297) < 1e-6
    assert abs(got[5000.0] - got[20.0]) < 1e-12
    train = df.where(F.col("amount") != 5000.0)
    cut = contamination_threshold(train, model, 0.02)
    assert abs(cut.threshold - 0.674859) < 1e-6 and cut.flagged == 1 and cut.rows_scored == 4
    flags = {r.amount: r.is_anomaly for r in flag_frame(train, model.with_threshold(cut.threshold)).collect()}
    assert flags == {10.0: 0, 20.0: 0, 30.0: 0, 9000.0: 1}


def test_unusable_amounts_flag_one_with_null_score(spark):
    model = hand_tree().with_threshold(0.6)
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (10.0,)], "amount double")
    rows = flag_frame(df, model).collect()
    assert [(r.anomaly_score is None, r.is_anomaly) for r in rows] == [(True, 1)] * 3 + [(False, 0)]


def test_empty_feature_list_fails_or_fails_open(spark):
    model = ForestModel(features=[], n_trees=1, sample_size=4, threshold=0.5, nodes=hand_tree().nodes)
    df = spark.createDataFrame([(10.0,)], "amount double")
    with pytest.raises(ForestError):
        flag_frame(df, model)
    assert flag_frame(df, model, fail_open=True).first().is_anomaly == 0


def test_identical_rows_score_half_and_flag_nothing(spark):
    rows = spark.createDataFrame([(f"id{i}", 50.0, "Home") for i in range(40)],
                                 "transaction_id string, amount double, product_category string")
    model = train_forest(rows, trees=5, size=16)
    scores = {round(r.anomaly_score, 9) for r in score_frame(rows, model).collect()}
    assert scores == {0.5}
    assert flag_frame(rows, model).where("is_anomaly = 1").count() == 0


def test_grow_tree_laws():
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.uniform(5, 1000, 64), rng.integers(0, 2, 64)])
    nodes = pd.DataFrame(grow_tree(x, 3, 42, 6, ["amount", "product_category_Home"]),
                         columns=["tree_id", "node_id", "feature", "split", "size"]).set_index("node_id")
    assert nodes.loc[1, "size"] == 64
    leaves = nodes[nodes.feature.isna()]
    assert leaves["size"].sum() == 64
    for nid, r in nodes[nodes.feature.notna()].iterrows():
        assert nodes.loc[2 * nid, "size"] + nodes.loc[2 * nid + 1, "size"] == r["size"]
    assert (np.floor(np.log2(nodes.index.to_numpy())) <= 6).all()


def history(spark, n=300, dup=20):
    rows = [(f"t{i}", float(5 + (i * 37) % 990), ["Beauty", "Home", "Toys", None][i % 4]) for i in range(n)]
    rows += [("dup", 123.0, "Home")] * dup + [("bad", None, "Home"), ("nan", float("nan"), "Toys")]
    return spark.createDataFrame(rows, "transaction_id string, amount double, product_category string")


def test_subsample_laws_and_partition_independence(spark):
    df = history(spark)
    sample, n, psi = forest_subsample(df, trees=10, size=64, seed=42)
    assert n == 320 and psi == 64
    pdf = sample.toPandas()
    assert len(pdf) == 640 and pdf.groupby("tree_id").j.nunique().eq(64).all()
    assert pdf.amount.notna().all()
    again, _, _ = forest_subsample(df.repartition(7), trees=10, size=64, seed=42)
    a = pdf.sort_values(["tree_id", "j"]).reset_index(drop=True)
    b = again.toPandas().sort_values(["tree_id", "j"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a[["tree_id", "j", "row_ref", "amount"]], b[["tree_id", "j", "row_ref", "amount"]])


def test_subsample_needs_two_rows(spark):
    df = spark.createDataFrame([("a", 1.0, "Home"), ("b", None, "Home")],
                               "transaction_id string, amount double, product_category string")
    with pytest.raises(ForestError):
        forest_subsample(df)


def test_fit_laws(spark):
    sample, n, psi = forest_subsample(history(spark), trees=8, size=32, seed=1)
    nodes = forest_fit(sample, ["amount", "product_category_Home", "product_category_Toys"], psi, 1).toPandas()
    limit = math.ceil(math.log2(psi))
    for _, tree in nodes.groupby("tree_id"):
        t = tree.set_index("node_id")
        assert t.loc[1, "size"] == psi
        assert t[t.feature.isna()]["size"].sum() == psi
        assert (t.feature.isna() == t.split.isna()).all()
        assert (np.floor(np.log2(t.index.to_numpy())) <= limit).all()


def test_train_flags_planted_highs_and_save_load(spark, workdir):
    rows = [(f"t{i}", float(5 + (i * 7919) % 995), "Home") for i in range(980)]
    rows += [(f"h{i}", float(5000 + i * 400), "Toys") for i in range(20)]
    df = spark.createDataFrame(rows, "transaction_id string, amount double, product_category string")
    model = train_forest(df, trees=50, size=128)
    assert 0 < model.threshold <= 1
    flagged = flag_frame(df, model).where("is_anomaly = 1").select("transaction_id").toPandas()
    assert len(flagged) <= 21
    assert flagged.transaction_id.str.startswith("h").mean() > 0.8
    store = ModelStore(spark, workdir + "/models")
    saved = store.save(model)
    loaded = store.load()
    assert loaded.model_id == saved.model_id and loaded.features == model.features
    a = flag_frame(df, model).select("transaction_id", "anomaly_score").toPandas().sort_values("transaction_id")
    b = flag_frame(df, loaded).select("transaction_id", "anomaly_score").toPandas().sort_values("transaction_id")
    assert (a.anomaly_score.to_numpy() == b.anomaly_score.to_numpy()).all()


def test_missing_model_part_is_fatal(spark, workdir):
    store = ModelStore(spark, workdir + "/empty")
    with pytest.raises(ModelNotFoundError, match="settings"):
        store.load()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=3000), np.repeat([0.25, 7.0], 200), rng.uniform(-1e6, 1e6, 50)])
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": vals}))
    got = exact_quantiles(df, "v", [0.0, 0.5, 0.98, 1.0], ["g"])
    for rec in got.to_dict("records"):
        expect = np.percentile(vals[groups == rec["g"]], rec["prob"] * 100)
        assert rec["quantile"] == pytest.approx(expect, rel=1e-12, abs=1e-12)
    single = exact_quantiles(spark.createDataFrame([(5.0,)], "v double"), "v", [0.98])
    assert single["quantile"].iloc[0] == 5.0


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False),
                          st.floats(0.5, 0.5000001)), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.02, 0.5, 0.98, 1.0]))
def test_exact_quantiles_property(spark, values, prob):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [prob])["quantile"].iloc[0]
    assert got == pytest.approx(float(np.percentile(values, prob * 100)), rel=1e-12, abs=1e-12)


def test_missing_nodes_or_features_are_named(spark, workdir):
    from txnsentry.operators.model_store import MODEL_SCHEMA

    model = hand_tree().with_threshold(0.6)
    row = {**model.settings_row(), "model_id": 7, "trained_at": None}
    models = spark.createDataFrame([row], MODEL_SCHEMA)
    no_nodes = spark.createDataFrame([], "model_id long, tree_id int, node_id long, feature string, split double, size long")
    store = ModelStore(spark, workdir + "/partial")
    store.save_tables(models, no_nodes)
    with pytest.raises(ModelNotFoundError, match="nodes"):
        store.load(7)
    # Settings alone, with no nodes or features folders at all.
    bare = ModelStore(spark, workdir + "/bare")
    models.select(*[c for c in models.columns if c != "features"]).write.parquet(bare.part("settings"))
    with pytest.raises(ModelNotFoundError, match="features"):
        bare.load(7)


def test_rows_of_one_category_share_a_table_of_path_lengths(monkeypatch):
    rng = np.random.default_rng(5)
    sample = np.column_stack([rng.lognormal(4, 2, 256), rng.integers(0, 2, 256)])
    nodes = [row for tree in range(20) for row in grow_tree(sample, tree, 7, 8, ["amount", "toys"])]
    nodes = pd.DataFrame(nodes, columns=["tree_id", "node_id", "feature", "split", "size"])
    model = ForestModel(features=["amount", "toys"], n_trees=20, sample_size=256, threshold=None, nodes=nodes)
    arrays = model.node_arrays()
    splits = arrays["split"][arrays["feat"] == 0]
    x = np.column_stack([np.concatenate([splits, np.nextafter(splits, np.inf), [np.nan, np.inf, -np.inf]]), np.zeros(2 * len(splits) + 3)])
    x = np.concatenate([x, x + [0, 1]])
    one_by_one = np.concatenate([forest.mean_path_length(x[i:i + 100], arrays) for i in range(0, len(x), 100)])

    def walk(*_):
        raise AssertionError("walked the trees for each row")

    monkeypatch.setattr(forest, "leaves", walk)
    assert (forest.mean_path_length(x, arrays) == one_by_one).all()
