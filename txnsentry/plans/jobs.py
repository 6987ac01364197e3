"""Ready-made jobs over a folder of input tables.

Each job takes a session and the folder holding the tables (``txn_topic``,
``txn_history``, ``txn_ledger``, ``anomaly_log``, ``forest_models``,
``forest_nodes``, each ``<name>.parquet``) and returns a DataFrame.  Jobs
that write (tables, topics, models) write under a fresh folder in the
session's shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.functions.features import (
    align_features as align, category_levels, fit_feature_manifest as manifest_frame, manifest_list,
    one_hot_encode as one_hot, select_features as select_cols,
)
from txnsentry.functions.messages import encode_messages as encode, parse_alerts
from txnsentry.functions.quality import (
    apply_defaults as defaults, check_lengths as lengths, check_not_null as not_null,
    coerce_amount as coerce, enforce_primary_key as pk, length_failure, not_null_failure, stored_amount,
)
from txnsentry.functions.messages import parse_messages as parse
from txnsentry.operators import forest as isoforest
from txnsentry.operators.model_store import ModelStore, model_from_tables, models_from_tables
from txnsentry.operators.routing import filter_anomalies as only_flagged
from txnsentry.operators.routing import project_anomalies as anomaly_rows
from txnsentry.operators.routing import project_transactions as transaction_rows
from txnsentry.plans import reports
from txnsentry.plans.behaviour import BEHAVIOUR_FEATURES, add_user_history
from txnsentry.plans.scoring import parsed_topic, routed_topic, scored_topic
from txnsentry.plans.training import contamination_threshold as threshold_of, ledger_window, train_forest
from txnsentry.plans.tuning import tune_forest
from txnsentry.schemas import ANOMALIES_TABLE, TABLE_COLUMNS, TRANSACTIONS_TABLE
from txnsentry.session import ensure_utc, new_run_dir
from txnsentry.sources.tables import read_input, table_scan as scan
from txnsentry.sources.topic import publish, read_topic
from txnsentry.sources.synthetic import synthetic_transactions as synth

KEY = ["partition", "offset"]


# --- inputs --------------------------------------------------------------------


MODEL_TABLES = ("forest_models", "forest_nodes")


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_input(spark, base, name, spread_out=name not in MODEL_TABLES)


def topic(spark, base):
    return _read(spark, base, "txn_topic")


def history(spark, base):
    return _read(spark, base, "txn_history")


def ledger(spark, base):
    return _read(spark, base, "txn_ledger")


def anomaly_log(spark, base):
    return _read(spark, base, "anomaly_log")


def model(spark, base, model_id=None, rank=1):
    return model_from_tables(_read(spark, base, "forest_models"), _read(spark, base, "forest_nodes"),
                             model_id, rank)


def all_model_ids(spark, base) -> list[int]:
    models = _read(spark, base, "forest_models").select("model_id").orderBy("model_id")
    return [int(r.model_id) for r in models.collect()]


# --- features and the forest ------------------------------------------------


def fit_feature_manifest(spark, base):
    """Ordered model features from the history: amount, then an indicator per category level except the first."""
    return manifest_frame(history(spark, base))


def one_hot_encode(spark, base, ignore_category=False):
    """Each stored transaction's category as the newest model's 0/1 indicator columns."""
    m = model(spark, base)
    names = [name for name, _ in category_levels(m.features)]
    return one_hot(ledger(spark, base), m.features, ignore_category=ignore_category).select(
        "transaction_id", *names)


def align_features(spark, base):
    """Each stored transaction's features as an array in the newest model's order."""
    m = model(spark, base)
    return align(ledger(spark, base), m.features).select("transaction_id", "features")


def forest_subsample(spark, base, trees=100, size=256, seed=42):
    """The per-tree training samples drawn from the history's usable rows."""
    rows = history(spark, base).select("transaction_id", "amount", "product_category")
    sample, _, _ = isoforest.forest_subsample(rows, trees, size, seed)
    return sample.select("tree_id", "j", "row_ref", "amount", "product_category")


def forest_fit(spark, base, trees=100, size=256, seed=42):
    """Grow isolation trees on the history's per-tree samples; returns the node table."""
    h = history(spark, base)
    features = manifest_list(manifest_frame(h))
    sample, _, psi = isoforest.forest_subsample(h.select("transaction_id", "amount", "product_category"),
                                                trees, size, seed)
    return isoforest.forest_fit(sample, features, psi, seed)


def anomaly_score(spark, base, model_id=None):
    """Mean path length and anomaly score of every stored transaction under a stored forest."""
    m = model(spark, base, model_id)
    return isoforest.score_frame(ledger(spark, base), m).select("transaction_id", "path_length", "anomaly_score")


def contamination_threshold(spark, base, model_id=None, contamination=0.02):
    """Exact score cut-off flagging the contamination share of the usable history rows."""
    m = model(spark, base, model_id)
    cut = threshold_of(history(spark, base), m, contamination)
    return spark.createDataFrame([(m.model_id, cut.threshold, cut.rows_scored, cut.flagged)],
                                 "model_id long, threshold double, rows_scored long, flagged long")


def contamination_threshold_approx(spark, base, model_id=None, contamination=0.02, accuracy=20000):
    """The contamination cut-off from an approximate quantile, for very large histories."""
    m = model(spark, base, model_id)
    cut = threshold_of(history(spark, base), m, contamination, approx_accuracy=accuracy)
    return spark.createDataFrame([(m.model_id, cut.threshold, cut.rows_scored, cut.flagged)],
                                 "model_id long, threshold double, rows_scored long, flagged long")


def flag_anomalies(spark, base, model_id=None, ignore_category=False):
    """Score and flag every stored transaction with a stored forest."""
    m = model(spark, base, model_id)
    return isoforest.flag_frame(ledger(spark, base), m, ignore_category).select(
        "transaction_id", "anomaly_score", "is_anomaly")


def anomaly_explanations(spark, base, model_id=None):
    """For each flagged stored transaction, the features ranked by how many trees isolated it with a split on them."""
    return isoforest.explain_flags(ledger(spark, base), model(spark, base, model_id))


def scoring_fallbacks(spark, base, model_id=None, fail_open=False):
    """Topic messages the model cannot score, with the flag they get and why."""
    m = model(spark, base, model_id)
    return isoforest.fallback_reasons(parse(topic(spark, base)), m, fail_open).select(
        "partition", "offset", "is_anomaly", "reason")


def model_save_load(spark, base):
    """Save every stored forest to a model location, reload each and rescore the ledger with it."""
    store = ModelStore(spark, new_run_dir(spark, "models"))
    store.save_tables(_read(spark, base, "forest_models"), _read(spark, base, "forest_nodes"))
    led = ledger(spark, base)
    out = None
    for mid in all_model_ids(spark, base):
        m = store.load(mid)
        part = isoforest.flag_frame(led, m).select(
            F.lit(mid).cast("long").alias("model_id"), "transaction_id", "anomaly_score", "is_anomaly")
        out = part if out is None else out.unionByName(part)
    return out


def validate_model_tables(spark, base):
    """Structural soundness of every stored forest, before any job scores with it."""
    models = _read(spark, base, "forest_models")
    nodes = _read(spark, base, "forest_nodes")
    return validate_forest_tables(models, nodes)


def validate_forest_tables(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Structural checks of every stored forest; one row per model."""
    kids = nodes.select("model_id", "tree_id", F.col("node_id").alias("_cid"), F.col("size").alias("_csize"))
    left = kids.withColumnRenamed("_cid", "_lid").withColumnRenamed("_csize", "_lsize")
    right = kids.withColumnRenamed("_cid", "_rid").withColumnRenamed("_csize", "_rsize")
    parents = nodes.select("model_id", "tree_id", F.col("node_id").alias("_pid"),
                           F.col("feature").isNotNull().alias("_p_internal"))
    meta = models.select("model_id", "features", "sample_size", "training_rows", "n_trees")
    joined = (
        nodes.withColumn("_lid", F.col("node_id") * 2).withColumn("_rid", F.col("node_id") * 2 + 1)
        .withColumn("_pid", F.floor(F.col("node_id") / 2).cast("long"))
        .join(left, ["model_id", "tree_id", "_lid"], "left")
        .join(right, ["model_id", "tree_id", "_rid"], "left")
        .join(parents, ["model_id", "tree_id", "_pid"], "left")
        .join(F.broadcast(meta), "model_id", "left")
    )
    internal = F.col("feature").isNotNull()
    depth = F.floor(F.log2(F.col("node_id").cast("double")))
    limit = F.ceil(F.log2(F.col("sample_size").cast("double")))
    bad = (
        (F.col("feature").isNull() != F.col("split").isNull())
        | (internal & (F.col("_lsize").isNull() | F.col("_rsize").isNull()
                       | (F.col("_lsize") + F.col("_rsize") != F.col("size"))))
        | ((F.col("node_id") > 1) & ~F.coalesce(F.col("_p_internal"), F.lit(False)))
        | (internal & ~F.coalesce(F.array_contains("features", F.col("feature")), F.lit(False)))
        | (depth > limit)
        | (F.col("node_id") < 1)
        | ((F.col("node_id") == 1) & (F.col("size") != F.least(F.col("sample_size").cast("long"),
                                                                F.col("training_rows"))))
    )
    per_tree = joined.groupBy("model_id", "tree_id").agg(
        F.count(F.lit(1)).alias("_nodes"),
        F.max(bad.cast("int")).alias("_bad"),
        F.count(F.when(F.col("node_id") == 1, 1)).alias("_roots"),
    )
    per_model = per_tree.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("trees"),
        F.sum("_nodes").alias("nodes"),
        F.count(F.when((F.col("_bad") == 1) | (F.col("_roots") != 1), 1)).alias("bad_trees"),
        F.min("tree_id").alias("_min_tree"), F.max("tree_id").alias("_max_tree"),
    )
    out = meta.join(per_model, "model_id", "left")
    trees = F.coalesce(F.col("trees"), F.lit(0)).cast("long")
    bad_trees = F.coalesce(F.col("bad_trees"), F.lit(0)).cast("long")
    valid = ((trees == F.col("n_trees")) & (F.col("_min_tree") == 0)
             & (F.col("_max_tree") == F.col("n_trees") - 1) & (bad_trees == 0))
    return out.select("model_id", trees.alias("trees"), F.coalesce(F.col("nodes"), F.lit(0)).cast("long").alias("nodes"),
                      bad_trees.alias("bad_trees"), F.coalesce(valid, F.lit(False)).alias("valid"))


def _training_row(spark, m):
    return spark.createDataFrame(
        [(m.n_trees, m.sample_size, float(m.contamination), float(m.threshold), list(m.features),
          int(m.training_rows), m.random_seed)],
        "n_trees int, sample_size int, contamination double, threshold double, features array<string>, "
        "training_rows long, random_seed int")


def _store_with_existing(spark, base) -> ModelStore:
    store = ModelStore(spark, new_run_dir(spark, "models"))
    store.save_tables(_read(spark, base, "forest_models"), _read(spark, base, "forest_nodes"))
    return store


def train_forest_model(spark, base):
    """Train, calibrate and save a forest on the history export; returns its settings."""
    store = ModelStore(spark, new_run_dir(spark, "models"))
    m = store.save(train_forest(history(spark, base)))
    return _training_row(spark, store.load(m.model_id))


def retrain_on_ledger_window(spark, base, days=14):
    """Train a forest on the most recent stored transactions and save it as a new version."""
    store = _store_with_existing(spark, base)
    m = store.save(train_forest(ledger_window(ledger(spark, base), days)))
    return _training_row(spark, store.load(m.model_id))


def tune_forest_model(spark, base, holdout_days=7):
    """Train forests with several settings on the earlier history, judge them on the later rows and save the best."""
    return tune_forest(history(spark, base), _store_with_existing(spark, base), holdout_days=holdout_days)


def user_behaviour_anomalies(spark, base):
    """Train and save a forest that also sees each user's earlier transactions, and flag the stored ones with it."""
    store, folder = _store_with_existing(spark, base), new_run_dir(spark, "behaviour")
    add_user_history(ledger(spark, base)).select("transaction_id", *BEHAVIOUR_FEATURES).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    saved = store.save(train_forest(rows, features=BEHAVIOUR_FEATURES))
    return isoforest.flag_frame(rows, saved).select("transaction_id", "amount_ratio", "past_hour", "anomaly_score", "is_anomaly")


def retrain_then_rescore(spark, base):
    """Train on the history, save as the newest model, and rescore all stored transactions."""
    store = _store_with_existing(spark, base)
    saved = store.save(train_forest(history(spark, base)))
    newest = store.load()
    assert newest.model_id == saved.model_id
    return isoforest.flag_frame(ledger(spark, base), newest).select(
        "transaction_id", F.lit(newest.model_id).cast("long").alias("model_id"),
        F.col("is_anomalous").alias("stored_flag"), "anomaly_score", "is_anomaly")


# --- model reports --------------------------------------------------------------


def detection_quality(spark, base, model_ids=None):
    """Confusion counts, precision and recall of each stored model against the planted labels."""
    h = history(spark, base).where(isoforest.usable_amount("amount"))
    stored = models_from_tables(_read(spark, base, "forest_models"), _read(spark, base, "forest_nodes"))
    ids = model_ids or sorted(stored)
    flags = []
    for mid in ids:
        m = stored[mid]
        for ignore in (False, True):
            p = f"m{mid}_{int(ignore)}_"
            h = isoforest.flag_frame(h, m, ignore, out=f"{p}flag", prefix=p)
            flags.append((mid, ignore, f"{p}flag"))
    aggs = []
    for mid, ignore, col in flags:
        for name, f, t in (("tp", 1, 1), ("fp", 1, 0), ("fn", 0, 1), ("tn", 0, 0)):
            aggs.append(F.count(F.when((F.col(col) == f) & (F.col("planted") == t), 1)).alias(f"{col}_{name}"))
    row = h.agg(*aggs).first().asDict()
    out = []
    for mid, ignore, col in flags:
        tp, fp, fn, tn = (int(row[f"{col}_{k}"]) for k in ("tp", "fp", "fn", "tn"))
        out.append((mid, ignore, tp, fp, fn, tn, tp / (tp + fp) if tp + fp else None,
                    tp / (tp + fn) if tp + fn else None))
    return spark.createDataFrame(out, "model_id long, ignore_category boolean, tp long, fp long, fn long, "
                                      "tn long, precision double, recall double")


def model_version_comparison(spark, base, old_model=None, new_model=None):
    """Where two stored models' flags on the ledger agree and disagree."""
    old = model(spark, base, old_model, rank=2)
    new = model(spark, base, new_model, rank=1)
    rows = isoforest.flag_frame(ledger(spark, base), old, out="old_flag", prefix="old_")
    rows = isoforest.flag_frame(rows, new, out="new_flag", prefix="new_")
    return rows.groupBy("old_flag", "new_flag").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("amount").cast("double")).alias("mean_amount"))


def rescore_ledger_flags(spark, base, model_id=None):
    """Stored transactions whose flag would change under a chosen model."""
    m = model(spark, base, model_id)
    rows = isoforest.flag_frame(ledger(spark, base), m, out="new_flag")
    return rows.where(F.col("new_flag") != F.col("is_anomalous")).select(
        "transaction_id", F.col("is_anomalous").alias("stored_flag"), "new_flag", "anomaly_score")


def score_quantiles_approx(spark, base, model_id=None, accuracy=10000):
    """Approximate daily quantiles of the ledger's anomaly scores, to watch for drift."""
    m = model(spark, base, model_id)
    scored = isoforest.score_frame(ledger(spark, base), m).where(F.col("anomaly_score").isNotNull())
    q = F.percentile_approx("anomaly_score", [0.5, 0.9, 0.98, 0.99], accuracy)
    return scored.groupBy(F.to_date("transaction_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_date", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q50", "q90", "q98", "q99"))])


def flagged_share_by_category(spark, base, model_id=None):
    """Flag rates per stored category with and without the category features."""
    m = model(spark, base, model_id)
    rows = isoforest.flag_frame(ledger(spark, base), m, False, out="_f", prefix="a_")
    rows = isoforest.flag_frame(rows, m, True, out="_fi", prefix="b_")
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_f").cast("long").alias("flagged"),
        F.sum("_fi").cast("long").alias("flagged_ignoring"),
    ).withColumn("rate", F.col("flagged") / F.col("n"))


def score_histogram(spark, base, model_id=None, width=0.05):
    """Stored transactions per 0.05-wide anomaly-score bin, with those above the threshold."""
    m = model(spark, base, model_id)
    scored = isoforest.score_frame(ledger(spark, base), m).where(F.col("anomaly_score").isNotNull())
    return scored.groupBy(F.floor(F.col("anomaly_score") / F.lit(width)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("anomaly_score") > F.lit(m.threshold), 1)).alias("above"))


# --- messages -------------------------------------------------------------------


def parse_messages(spark, base):
    """Every topic message decoded into the six payload fields, damaged ones flagged."""
    return parse(topic(spark, base)).select(
        *KEY, "transaction_id", "user_id", "amount", "product_category", "timestamp", "ip_address", "corrupt")


def parse_event_time(spark, base):
    """Every topic message's event time in UTC."""
    return parsed_topic(topic(spark, base)).select(*KEY, "transaction_timestamp")


def encode_messages(spark, base):
    """Each stored transaction as the producer's JSON payload."""
    return encode(ledger(spark, base)).select("transaction_id", "value")


def select_features(spark, base):
    """The history's feature columns, failing with every missing name (rows in stored order)."""
    ensure_utc(spark)
    return select_cols(read_input(spark, base, "txn_history", spread_out=False))


def project_transactions(spark, base):
    """Scored topic messages in the transactions table's seven columns."""
    return transaction_rows(scored_topic(topic(spark, base), model(spark, base)), keep=tuple(KEY))


def filter_anomalies(spark, base):
    """The scored topic messages flagged as anomalous."""
    return only_flagged(project_transactions(spark, base))


def project_anomalies(spark, base):
    """Flagged topic messages in the anomalies table's columns, tagged with the detector."""
    return anomaly_rows(filter_anomalies(spark, base), keep=tuple(KEY))


def apply_defaults(spark, base, now=None):
    """Flagged rows from a writer that supplies neither anomaly type nor insert time."""
    written = anomaly_rows(filter_anomalies(spark, base), tag=None, keep=tuple(KEY))
    filled = defaults(written, ANOMALIES_TABLE, now=now)
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    if "ingestion_time" not in filled.columns:
        filled = filled.withColumn("ingestion_time", ts)
    return filled.select(*KEY, "anomaly_type", "ingestion_time")


def corrupt_message_report(spark, base):
    """Damaged or incomplete topic messages per log day and kind."""
    return reports.corrupt_message_report(topic(spark, base))


def unseen_category_report(spark, base):
    """Category texts on the topic the current model does not know."""
    return reports.unseen_category_report(parse(topic(spark, base)), model(spark, base).features)


def late_event_report(spark, base):
    """How far event times trail or lead the log time, per log day."""
    return reports.late_event_report(parsed_topic(topic(spark, base)))


# --- constraint checks --------------------------------------------------------------


def check_not_null(spark, base):
    """Each topic message checked for the transactions table's required fields."""
    return not_null(parsed_topic(topic(spark, base))).select(*KEY, "passed", "failed_column")


def check_lengths(spark, base):
    """Each topic message checked against the stored column widths."""
    return lengths(parse(topic(spark, base))).select(*KEY, "passed", "failed_column")


def coerce_amount(spark, base):
    """Each topic message's amount as the stored two-decimal value, or rejected."""
    return coerce(parse(topic(spark, base))).select(*KEY, "amount_stored", "passed")


def _storable(spark, base):
    msgs = parsed_topic(topic(spark, base))
    return msgs.where(not_null_failure().isNull() & length_failure().isNull() & stored_amount("amount").isNotNull())


def enforce_primary_key(spark, base):
    """For messages passing the other checks, whether each is the one kept for its id."""
    return pk(_storable(spark, base), ledger(spark, base).select("transaction_id")).select(*KEY, "transaction_id", "kept")


def _routed(spark, base):
    return routed_topic(topic(spark, base), model(spark, base), ledger(spark, base).select("transaction_id"))


def quarantine_invalid_rows(spark, base):
    """Every topic message routed to storage or quarantine with its reason; writes the routing table."""
    out = new_run_dir(spark, "routing") + "/outcomes"
    routed = _routed(spark, base).select(
        *KEY, "log_timestamp", "transaction_id", "status", "reason", "failed_column", "raw_value")
    routed.write.partitionBy("status").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*KEY, "status", "reason", "failed_column", "raw_value")


def reject_reason_summary(spark, base):
    """Stored and rejected messages per log day and outcome."""
    return reports.outcome_counts(_routed(spark, base))


# --- stored tables -------------------------------------------------------------------


def service_tables(spark, base, name="tables"):
    """Fresh stored tables over the given ledger and anomaly log, with quarantine and error logs."""
    from txnsentry.streaming.service import ServiceTables

    return ServiceTables.under(spark, new_run_dir(spark, name), ledger(spark, base), anomaly_log(spark, base))


def backfill(spark, base, start=None, end=None, model_id=None, tables=None):
    """Score a log-time range of the topic as one batch into the stored tables.

    The batch id is derived from the range, so rerunning a range appends
    nothing new; rejected messages go to the outcomes (quarantine) table.
    """
    from txnsentry.streaming.service import process_batch

    tables = tables or service_tables(spark, base, "backfill")
    t = topic(spark, base)
    if start is not None:
        t = t.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        t = t.where(F.col("timestamp") < F.lit(end))
    key = f"backfill-{'' if start is None else str(start)}-{'' if end is None else str(end)}"
    key = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in key)
    process_batch(t, key, model(spark, base, model_id), tables.transactions, tables.anomalies,
                  tables.outcomes, tables)
    return tables


def transactions_sink(spark, base):
    """Rows appended to the transactions table by one pass over the topic."""
    return backfill(spark, base).transactions.appended().drop("batch")


def anomalies_sink(spark, base):
    """Rows appended to the anomalies table by one pass over the topic."""
    return backfill(spark, base).anomalies.appended().drop("batch")


def merge_new_transactions(spark, base):
    """The transactions table after inserting the topic's valid new transactions."""
    return backfill(spark, base).transactions.read()


def repair_lost_writes(spark, base):
    """Restore rows that either stored table lacks, from the other table and the topic; returns the restored rows."""
    from txnsentry.streaming.repair import repair_lost_writes as repair

    tables = service_tables(spark, base, "repair")
    return repair(tables.transactions, tables.anomalies, topic(spark, base))


def missed_topic_ranges(spark, base):
    """Stretches of the topic that never reached the transactions table, as ranges to backfill."""
    from txnsentry.streaming.repair import missed_ranges

    return missed_ranges(_storable(spark, base), ledger(spark, base))


def backfill_score_topic(spark, base, start=None, end=None, model_id=None):
    """The transactions table after reprocessing a log-time range of the topic as one batch."""
    return backfill(spark, base, start, end, model_id).transactions.read()


def table_scan(spark, base):
    """The stored transactions table, read in parallel over its file splits (no shuffle)."""
    ensure_utc(spark)
    return scan(spark, f"{base.rstrip('/')}/txn_ledger.parquet")


def create_tables(spark, base):
    """Create both stored tables if absent; returns their declared columns."""
    from txnsentry.sources.catalog import create_tables as create, describe_tables

    ensure_utc(spark)
    root = new_run_dir(spark, "catalog")
    create(spark, root, existing={TRANSACTIONS_TABLE: ledger(spark, base), ANOMALIES_TABLE: anomaly_log(spark, base)})
    return describe_tables(spark)


def export_ledger_by_day(spark, base, slices_per_day=8):
    out = new_run_dir(spark, "ledger_by_day") + "/ledger"
    write_by_event_date(ledger(spark, base), out, slices_per_day)
    back = spark.read.parquet(out)
    return back.select(*TABLE_COLUMNS_T, F.col("event_date").cast("date"))


def write_by_event_date(rows: DataFrame, path: str, slices_per_day: int = 8) -> None:
    """Write rows under ``event_date=<UTC date>`` folders.

    Each date is spread over ``slices_per_day`` hash slices of the id, so a
    day holding a large share of the rows is written by several tasks, and
    each task writes few dates (bounded file count).
    """
    dated = rows.withColumn("event_date", F.to_date("transaction_timestamp"))
    slice_ = F.pmod(F.xxhash64("transaction_id"), F.lit(slices_per_day))
    dated.repartition("event_date", slice_).write.partitionBy("event_date").parquet(path)


TABLE_COLUMNS_T = [c.name for c in TABLE_COLUMNS[TRANSACTIONS_TABLE]]


# --- topics ------------------------------------------------------------------------


def topic_sink(spark, base, name="transactions"):
    """Publish every stored transaction to a topic and read the topic back."""
    path = new_run_dir(spark, f"topic-{name}")
    publish(encode(ledger(spark, base)), path, topic=name)
    return read_topic(spark, path).select("topic", "key", "value", "partition", "offset", "timestamp")


def synthetic_transactions(spark, base, n=None, seed=42, anomaly_rate=0.02, start=None):
    """Synthetic transactions shaped like the history, with about 2% planted high amounts."""
    return synth(spark, n=n, seed=seed, anomaly_rate=anomaly_rate, start=start, like=history(spark, base))


def publish_synthetic_transactions(spark, base, n=None, seed=42):
    """Publish synthetic transactions as producer messages and parse them back."""
    rows = synthetic_transactions(spark, base, n, seed)
    path = new_run_dir(spark, "topic-synthetic")
    publish(encode(rows), path)
    return parse(read_topic(spark, path)).select(
        "transaction_id", "user_id", "amount", "product_category", "timestamp", "ip_address")


def _alerted_backfill(spark, base, name="anomalies"):
    from txnsentry.streaming.service import ServiceTables, process_batch

    root = new_run_dir(spark, "alerts")
    tables = ServiceTables.under(spark, root, ledger(spark, base), anomaly_log(spark, base))
    tables.alerts_path, tables.alerts_topic = f"{root}/topic-{name}", name
    process_batch(topic(spark, base), "backfill", model(spark, base), tables.transactions, tables.anomalies,
                  tables.outcomes, tables)
    return tables


def publish_anomaly_alerts(spark, base, name="anomalies"):
    """Backfill the topic into the tables, publishing an alert per new anomaly."""
    tables = _alerted_backfill(spark, base, name)
    return parse_alerts(read_topic(spark, tables.alerts_path))


def alert_topic_replay(spark, base, name="anomalies"):
    """Backfill with alerts, replay the same batch, and check every new anomaly was alerted exactly once."""
    from txnsentry.streaming.service import process_batch

    tables = _alerted_backfill(spark, base, name)
    process_batch(topic(spark, base), "backfill", model(spark, base), tables.transactions, tables.anomalies,
                  tables.outcomes, tables)
    alerts = parse_alerts(read_topic(spark, tables.alerts_path))
    return reports.alert_reconciliation(alerts, tables.anomalies.appended())


def topic_partition_progress(spark, base):
    """Offsets, gaps and log times per topic partition."""
    return reports.topic_partition_progress(topic(spark, base))


# --- stored-table reports -------------------------------------------------------------


def count_transactions(spark, base):
    """Rows in the transactions table."""
    return reports.count_rows(ledger(spark, base))


def count_anomalies(spark, base):
    """Rows in the anomalies table."""
    return reports.count_rows(anomaly_log(spark, base))


def amount_histogram(spark, base, width=500):
    """Stored transactions and anomalies per 500-wide amount bin."""
    return reports.amount_histogram(ledger(spark, base), width)


def key_metrics(spark, base):
    """The dashboard's headline numbers over the transactions table."""
    return reports.key_metrics(ledger(spark, base))


def key_metrics_by_category(spark, base):
    """Headline numbers per stored category."""
    return reports.key_metrics(ledger(spark, base), ["product_category"])


def key_metrics_by_local_day(spark, base, tz="Asia/Bangkok"):
    """Headline numbers per calendar day in the reporting zone."""
    return reports.key_metrics_by_local_day(ledger(spark, base), tz)


def anomaly_feed(spark, base, k=100):
    """The newest stored anomalies, ranked."""
    return reports.anomaly_feed(anomaly_log(spark, base), k)


def top_users_by_anomalies(spark, base, k=20):
    """Users ranked by flagged transactions."""
    return reports.top_users_by_anomalies(ledger(spark, base), k)


def dashboard_summary(spark, base):
    """The dashboard's top tiles in one row."""
    return reports.dashboard_summary(ledger(spark, base), anomaly_log(spark, base))


def ingestion_delay_stats(spark, base):
    """Event-to-storage delay per ingestion day."""
    return reports.ingestion_delay_stats(ledger(spark, base))


def ledger_anomaly_reconciliation(spark, base):
    """Where the anomalies table and the ledger's flags disagree."""
    return reports.ledger_anomaly_reconciliation(ledger(spark, base), anomaly_log(spark, base))


def user_velocity_report(spark, base, window="1 hour", min_count=3):
    """Users making several transactions within one hour."""
    return reports.user_velocity(ledger(spark, base), window, min_count)


def ip_sharing_report(spark, base, min_users=2):
    """Addresses used by several distinct users."""
    return reports.ip_sharing(ledger(spark, base), min_users)


def score_drift_by_category(spark, base, model_id=None, accuracy=10000):
    """Daily approximate score quantiles per stored category, to see where drift starts."""
    m = model(spark, base, model_id)
    scored = isoforest.score_frame(ledger(spark, base), m).where(F.col("anomaly_score").isNotNull())
    q = F.percentile_approx("anomaly_score", [0.5, 0.9, 0.99], accuracy)
    return scored.groupBy(F.to_date("transaction_timestamp").alias("event_date"), "product_category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_date", "product_category", "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("q50", "q90", "q99"))])


def flagged_rows(spark, base, k=100):
    """Which recent transactions look anomalous: newest ``k`` flagged topic messages."""
    rows = project_transactions(spark, base).where(F.col("is_anomalous") == 1)
    order = [F.col("transaction_timestamp").desc_nulls_last(), F.col("partition"), F.col("offset")]
    return reports.rank_top(rows, order, k)




# --- the same jobs in plain SQL (DuckDB dialect), as cross-checks ---------------------

TABLE_SCAN_SQL = """
SELECT transaction_id, user_id, amount, product_category, transaction_timestamp, ip_address,
       is_anomalous, ingestion_time
FROM txn_ledger
"""

EXPORT_LEDGER_BY_DAY_SQL = """
SELECT transaction_id, user_id, amount, product_category, transaction_timestamp, ip_address,
       is_anomalous, ingestion_time, CAST(transaction_timestamp AS DATE) AS event_date
FROM txn_ledger
"""

VALIDATE_MODEL_TABLES_SQL = """
WITH checked AS (
  SELECT n.model_id, n.tree_id, n.node_id,
         ((n.feature IS NULL) <> (n.split IS NULL))
         OR (n.feature IS NOT NULL AND (l.size IS NULL OR r.size IS NULL OR l.size + r.size <> n.size))
         OR (n.node_id > 1 AND (p.node_id IS NULL OR p.feature IS NULL))
         OR (n.feature IS NOT NULL AND NOT list_contains(m.features, n.feature))
         OR floor(log2(n.node_id)) > ceil(log2(m.sample_size))
         OR n.node_id < 1
         OR (n.node_id = 1 AND n.size <> least(m.sample_size, m.training_rows)) AS bad
  FROM forest_nodes n
  LEFT JOIN forest_models m ON m.model_id = n.model_id
  LEFT JOIN forest_nodes l ON l.model_id = n.model_id AND l.tree_id = n.tree_id AND l.node_id = 2 * n.node_id
  LEFT JOIN forest_nodes r ON r.model_id = n.model_id AND r.tree_id = n.tree_id AND r.node_id = 2 * n.node_id + 1
  LEFT JOIN forest_nodes p ON p.model_id = n.model_id AND p.tree_id = n.tree_id AND p.node_id = n.node_id // 2
), trees AS (
  SELECT model_id, tree_id, count(*) AS nodes, coalesce(bool_or(bad), false) AS bad,
         count(*) FILTER (WHERE node_id = 1) AS roots
  FROM checked GROUP BY model_id, tree_id
), per_model AS (
  SELECT model_id, count(*) AS trees, sum(nodes) AS nodes,
         count(*) FILTER (WHERE bad OR roots <> 1) AS bad_trees, min(tree_id) AS lo, max(tree_id) AS hi
  FROM trees GROUP BY model_id
)
SELECT m.model_id, coalesce(p.trees, 0) AS trees, CAST(coalesce(p.nodes, 0) AS BIGINT) AS nodes,
       coalesce(p.bad_trees, 0) AS bad_trees,
       coalesce(p.trees = m.n_trees AND p.lo = 0 AND p.hi = m.n_trees - 1 AND p.bad_trees = 0, false) AS valid
FROM forest_models m LEFT JOIN per_model p ON p.model_id = m.model_id
"""
