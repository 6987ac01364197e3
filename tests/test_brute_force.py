"""Jobs over the small tables against plain-Python versions of their rules."""

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pandas as pd
import pytest

from txnsentry.plans import jobs
from txnsentry.streaming.repair import missed_ranges

FIELDS = ["transaction_id", "user_id", "amount", "product_category", "timestamp", "ip_address"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
getcontext().prec = 60


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def topic_rows(folder):
    return pd.read_parquet(f"{folder}/txn_topic.parquet").to_dict("records")


def parse_one(value):
    """The message rules: fields as text, amount numbers or NaN/Infinity text, damage flagged."""
    out = dict.fromkeys(FIELDS)
    if value is None or len(value) == 0:
        return out, False
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return out, True
    if not isinstance(obj, dict):
        return out, True
    corrupt = False
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            continue
        if f == "amount":
            if isinstance(v, bool) or not isinstance(v, (int, float, str)):
                corrupt = True
            elif isinstance(v, str):
                if v in ("NaN", "Infinity", "-Infinity"):
                    out[f] = float(v)
                else:
                    corrupt = True
            else:
                out[f] = float(v)
        elif isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    return out, corrupt


def event_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def stored_amount(a):
    if a is None or not math.isfinite(a):
        return None
    d = Decimal(repr(float(a))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) <= Decimal("99999999.99") else None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_parse_messages(spark, folder, topic_rows):
    got = {(r.partition, r.offset): r for r in jobs.parse_messages(spark, folder).collect()}
    assert len(got) == len(topic_rows)
    for row in topic_rows:
        want, corrupt = parse_one(row["value"])
        g = got[(row["partition"], row["offset"])]
        assert all(same(want[f], getattr(g, f)) for f in FIELDS), row["value"][:120]
        assert g.corrupt == corrupt


def test_event_time_and_amounts(spark, folder, topic_rows):
    times = {(r.partition, r.offset): r.transaction_timestamp for r in jobs.parse_event_time(spark, folder).collect()}
    amounts = {(r.partition, r.offset): (r.amount_stored, r.passed) for r in jobs.coerce_amount(spark, folder).collect()}
    for row in topic_rows:
        want, _ = parse_one(row["value"])
        k = (row["partition"], row["offset"])
        assert times[k] == event_time(want["timestamp"])
        if want["amount"] is None:
            assert k not in amounts
        else:
            exp = stored_amount(want["amount"])
            assert amounts[k] == (exp, exp is not None)


def test_routing(spark, folder, topic_rows):
    ledger_ids = set(pd.read_parquet(f"{folder}/txn_ledger.parquet").transaction_id)
    msgs = []
    for row in topic_rows:
        f, _ = parse_one(row["value"])
        f["transaction_timestamp"] = event_time(f["timestamp"])
        reason = next((c and "not_null" for c in ("transaction_id", "user_id", "amount", "transaction_timestamp")
                       if f[c] is None), None)
        if reason is None and any(isinstance(f[c], str) and len(f[c]) > n for c, n in
                                  (("transaction_id", 255), ("user_id", 100), ("product_category", 100),
                                   ("ip_address", 50))):
            reason = "too_long"
        if reason is None and stored_amount(f["amount"]) is None:
            reason = "bad_amount"
        msgs.append((row["timestamp"], row["partition"], row["offset"], f["transaction_id"], reason))
    seen = set()
    want = {}
    for ts, p, o, tid, reason in sorted(msgs, key=lambda m: (m[0], m[1], m[2])):
        if reason is None:
            if tid in ledger_ids or tid in seen:
                reason = "duplicate_key"
            seen.add(tid)
        want[(p, o)] = reason
    got = {(r.partition, r.offset): r.reason for r in jobs.quarantine_invalid_rows(spark, folder).collect()}
    assert got == want


def test_scores_walk_the_trees(spark, folder):
    models = pd.read_parquet(f"{folder}/forest_models.parquet")
    nodes = pd.read_parquet(f"{folder}/forest_nodes.parquet")
    m = models.sort_values("trained_at").iloc[-1]
    trees = {t: g.set_index("node_id") for t, g in nodes[nodes.model_id == m.model_id].groupby("tree_id")}

    def c(n):
        return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def score(amount, category):
        x = {"amount": float(amount)}
        x.update({f: float(category == f[len("product_category_"):]) for f in m.features[1:]})
        total = 0.0
        for t in sorted(trees):
            g, i = trees[t], 1
            while isinstance(g.loc[i, "feature"], str):
                i = 2 * i if x[g.loc[i, "feature"]] <= g.loc[i, "split"] else 2 * i + 1
            total += math.floor(math.log2(i)) + c(g.loc[i, "size"])
        return 2 ** (-(total / len(trees)) / c(m.sample_size))

    ledger = pd.read_parquet(f"{folder}/txn_ledger.parquet").head(400)
    got = {r.transaction_id: r for r in jobs.flag_anomalies(spark, folder).collect()}
    for row in ledger.itertuples():
        s = score(row.amount, row.product_category)
        g = got[row.transaction_id]
        assert abs(g.anomaly_score - s) < 1e-12
        assert g.is_anomaly == int(s > m.threshold)


def test_message_kinds_and_lateness(spark, folder, topic_rows):
    kinds, late = {}, {}
    for row in topic_rows:
        day = row["timestamp"].date()
        value = row["value"]
        f, corrupt = parse_one(value)
        obj = None
        if value:
            try:
                obj = json.loads(value.decode("utf-8", errors="replace"))
            except ValueError:
                obj = None
        if value is None or len(value) == 0:
            kind = "empty_payload"
        elif not isinstance(obj, dict):
            kind = "not_object"
        elif not set(obj) & set(FIELDS):
            kind = "empty_object"
        elif corrupt:
            kind = "wrong_type"
        elif any(f[c] is None for c in FIELDS):
            kind = "missing_field"
        else:
            kind = None
        if kind:
            kinds[(day, kind)] = kinds.get((day, kind), 0) + 1
        t = event_time(f["timestamp"])
        if t is not None:
            log = row["timestamp"].to_pydatetime().replace(tzinfo=None)
            micros = (log - t) // dt.timedelta(microseconds=1)
            lag = micros // 1_000_000
            d = late.setdefault(day, [0, 0, 0, 0, None])
            d[0] += 1
            d[1] += lag > 3600
            d[2] += lag > 86400
            d[3] += lag < -60
            d[4] = lag if d[4] is None else max(d[4], lag)
    got = {(r.log_date, r.kind): r.n for r in jobs.corrupt_message_report(spark, folder).collect()}
    assert got == kinds
    got_late = {r.log_date: [r.n, r.late, r.very_late, r.ahead, r.max_lag_seconds]
                for r in jobs.late_event_report(spark, folder).collect()}
    assert got_late == late


def test_unseen_categories_and_daily_outcome_totals(spark, folder, topic_rows):
    known = {f[len("product_category_"):] for f in jobs.model(spark, folder).features[1:]} | {"Beauty"}
    want = {}
    for row in topic_rows:
        cat = parse_one(row["value"])[0]["product_category"]
        if cat is not None and cat not in known:
            n, first = want.get(cat, (0, None))
            ts = row["timestamp"].to_pydatetime().replace(tzinfo=None)
            want[cat] = (n + 1, ts if first is None else min(first, ts))
    got = {r.product_category: (r.n, r.first_seen) for r in jobs.unseen_category_report(spark, folder).collect()}
    assert got == want
    per_day = {}
    for row in topic_rows:
        per_day[row["timestamp"].date()] = per_day.get(row["timestamp"].date(), 0) + 1
    totals = {}
    for r in jobs.reject_reason_summary(spark, folder).collect():
        totals[r.log_date] = totals.get(r.log_date, 0) + r.n
    assert totals == per_day


def test_not_null_and_length_checks_per_message(spark, folder, topic_rows):
    nn = {(r.partition, r.offset): (r.passed, r.failed_column) for r in jobs.check_not_null(spark, folder).collect()}
    ln = {(r.partition, r.offset): (r.passed, r.failed_column) for r in jobs.check_lengths(spark, folder).collect()}
    limits = (("transaction_id", 255), ("user_id", 100), ("product_category", 100), ("ip_address", 50))
    for row in topic_rows:
        f, _ = parse_one(row["value"])
        f["transaction_timestamp"] = event_time(f["timestamp"])
        k = (row["partition"], row["offset"])
        first_null = next((c for c in ("transaction_id", "user_id", "amount", "transaction_timestamp")
                           if f[c] is None), None)
        assert nn[k] == (first_null is None, first_null)
        first_long = next((c for c, n in limits if isinstance(f[c], str) and len(f[c]) > n), None)
        assert ln[k] == (first_long is None, first_long)


def test_scoring_fallbacks_per_message(spark, folder, topic_rows):
    got = {(r.partition, r.offset): (r.is_anomaly, r.reason) for r in jobs.scoring_fallbacks(spark, folder).collect()}
    want = {}
    for row in topic_rows:
        a = parse_one(row["value"])[0]["amount"]
        if a is None:
            want[(row["partition"], row["offset"])] = (1, "amount_null")
        elif not math.isfinite(a):
            want[(row["partition"], row["offset"])] = (1, "amount_not_finite")
    assert got == want


@pytest.mark.parametrize("slice_offsets", [7, 1_000_000])
def test_missed_ranges(spark, folder, topic_rows, slice_offsets):
    ledger = pd.read_parquet(f"{folder}/txn_ledger.parquet")
    kept = {(r.partition, r.offset) for r in jobs.check_not_null(spark, folder).where("passed").collect()}
    kept &= {(r.partition, r.offset) for r in jobs.check_lengths(spark, folder).where("passed").collect()}
    kept &= {(r.partition, r.offset) for r in jobs.coerce_amount(spark, folder).where("passed").collect()}
    first = {}
    for row in topic_rows:
        at = (row["timestamp"], row["partition"], row["offset"])
        if at[1:] in kept:
            key = parse_one(row["value"])[0]["transaction_id"]
            first[key] = min(first.get(key, at), at)
    want, last, stored = [], None, set(ledger.transaction_id)
    for (time, partition, offset), key in sorted(((at, key) for key, at in first.items()), key=lambda m: m[0][1:]):
        if key in stored:
            last = None
        elif last == partition:
            start, _, n, low, high = want[-1][1:]
            want[-1] = (partition, start, offset, n + 1, min(low, time), max(high, time))
        else:
            want.append((partition, offset, offset, 1, time, time))
            last = partition
    messages = jobs.parsed_topic(jobs.topic(spark, folder)).join(spark.createDataFrame(sorted(kept), "partition int, offset long"), ["partition", "offset"])
    got = missed_ranges(messages, jobs.ledger(spark, folder), slice_offsets)
    assert sorted(map(tuple, got.collect())) == [(*w[:4], *(t.tz_localize(None).to_pydatetime() for t in w[4:])) for w in want] and want
    assert sorted(map(tuple, jobs.missed_topic_ranges(spark, folder).collect())) == sorted(map(tuple, got.collect()))


def test_indicators_and_feature_arrays(spark, folder):
    models = pd.read_parquet(f"{folder}/forest_models.parquet").sort_values("trained_at")
    features = list(models.iloc[-1].features)
    hot = {r.transaction_id: r.asDict() for r in jobs.one_hot_encode(spark, folder).collect()}
    aligned = {r.transaction_id: r.features for r in jobs.align_features(spark, folder).collect()}
    ledger = pd.read_parquet(f"{folder}/txn_ledger.parquet")
    assert len(hot) == len(aligned) == len(ledger)
    for row in ledger.itertuples():
        own = {f: float(f == f"product_category_{row.product_category}") for f in features if f != "amount"}
        assert hot[row.transaction_id] == {"transaction_id": row.transaction_id, **own}
        assert aligned[row.transaction_id] == [float(row.amount) if f == "amount" else own[f] for f in features]


def test_flagged_messages_and_changed_flags(spark, folder):
    scored = jobs.project_transactions(spark, folder).toPandas()
    flagged = jobs.filter_anomalies(spark, folder).toPandas()
    key = ["partition", "offset"]
    assert set(map(tuple, flagged[key].values)) == set(map(tuple, scored[scored.is_anomalous == 1][key].values))
    assert 0 < len(flagged) < len(scored) and set(flagged.is_anomalous) == {1}
    stored = pd.read_parquet(f"{folder}/txn_ledger.parquet").set_index("transaction_id").is_anomalous
    now = jobs.flag_anomalies(spark, folder).toPandas().set_index("transaction_id").is_anomaly
    changed = {r.transaction_id: (r.stored_flag, r.new_flag) for r in jobs.rescore_ledger_flags(spark, folder).collect()}
    assert changed == {k: (stored[k], now[k]) for k in stored.index if stored[k] != now[k]}
