import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import message, topic_frame
from txnsentry.functions.quality import (
    apply_defaults, check_lengths, check_not_null, coerce_amount, enforce_primary_key, quarantine,
)
from txnsentry.operators.forest import flag_frame
from txnsentry.plans.scoring import parsed_topic
from tests.test_forest import hand_tree


def test_not_null_order_and_nan(spark):
    df = spark.createDataFrame(
        [("a", "1", 1.0, dt.datetime(2024, 1, 1)), (None, None, None, None), ("a", "", float("nan"), None),
         ("", "1", 2.0, dt.datetime(2024, 1, 1))],
        "transaction_id string, user_id string, amount double, transaction_timestamp timestamp")
    got = [(r.passed, r.failed_column) for r in check_not_null(df).collect()]
    assert got == [(True, None), (False, "transaction_id"), (False, "transaction_timestamp"), (True, None)]


def test_lengths_count_code_points(spark):
    rows = [("a" * 255, "1", "Home", "1" * 50), ("a" * 256, "1", "Home", "x"), ("é" * 255, "1", None, None),
            ("a", "2" * 101, "Home", "1" * 51), ("a", "2", " " * 101, None), ("a", "2", "Home", "1" * 51)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, product_category string, ip_address string")
    got = [(r.passed, r.failed_column) for r in check_lengths(df).collect()]
    assert got == [(True, None), (False, "transaction_id"), (True, None), (False, "user_id"),
                   (False, "product_category"), (False, "ip_address")]


def test_coerce_amount(spark):
    vals = [7.0, 1.005, -15.0, 99999999.99, 99999999.995, 123456789.5, float("nan"), float("inf"), 0.125, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, amount double")
    got = {r.i: (r.amount_stored, r.passed) for r in coerce_amount(df).collect()}
    assert got[0] == (Decimal("7.00"), True) and got[1] == (Decimal("1.01"), True)
    assert got[2] == (Decimal("-15.00"), True) and got[3] == (Decimal("99999999.99"), True)
    assert got[4] == (None, False) and got[5] == (None, False)
    assert got[6] == (None, False) and got[7] == (None, False)
    assert got[8] == (Decimal("0.13"), True) and 9 not in got


def test_primary_key_first_arrival_and_stored_wins(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [("x", t, 0, 5), ("x", t, 0, 3), ("y", t + dt.timedelta(1), 1, 0), ("y", t, 2, 9), ("z", t, 0, 1)]
    df = spark.createDataFrame(rows, "transaction_id string, log_timestamp timestamp, partition int, offset long")
    stored = spark.createDataFrame([("z",)], "transaction_id string")
    got = {(r.partition, r.offset): r.kept for r in enforce_primary_key(df, stored).collect()}
    assert got == {(0, 5): False, (0, 3): True, (1, 0): False, (2, 9): True, (0, 1): False}


def test_quarantine_reasons_and_law(spark):
    # Made-up messages, including a deliberately cut-off payload.
    payloads = [message(tid="ok"), message(tid="ok"), message(tid="old"), "{bad", message(tid="long", ip="1" * 51),
                message(tid="nan", amount="NaN"), message(tid="big", amount=99999999.995), message(tid=None),
                message(tid="late", ts="2023-03-01T00:00:00")]
    msgs = flag_frame(parsed_topic(topic_frame(spark, payloads)), hand_tree().with_threshold(0.6))
    stored = spark.createDataFrame([("old",)], "transaction_id string")
    rows = sorted(quarantine(msgs, stored).collect(), key=lambda r: r.offset)
    got = [(r.status, r.reason, r.failed_column) for r in rows]
    assert got == [("stored", None, None), ("rejected", "duplicate_key", None), ("rejected", "duplicate_key", None),
                   ("rejected", "not_null", "transaction_id"), ("rejected", "too_long", "ip_address"),
                   ("rejected", "bad_amount", None), ("rejected", "bad_amount", None),
                   ("rejected", "not_null", "transaction_id"), ("stored", None, None)]
    assert len(rows) == len(payloads)


def test_defaults_fill_only_omitted_columns(spark):
    now = dt.datetime(2024, 5, 1, 12)
    df = spark.createDataFrame([("a",)], "transaction_id string")
    assert apply_defaults(df, "anomalies").first().anomaly_type == "Unspecified Anomaly"
    assert apply_defaults(df, "transactions", now=now).first().ingestion_time == now
    explicit = df.withColumn("anomaly_type", F.lit(None).cast("string"))
    assert apply_defaults(explicit, "anomalies").first().anomaly_type is None


def test_alert_reconciliation_issues(spark):
    from txnsentry.plans.reports import alert_reconciliation

    alerts = spark.createDataFrame([("a",), ("b",), ("b",), ("x",)], "transaction_id string")
    anomalies = spark.createDataFrame([("a",), ("b",), ("c",)], "transaction_id string")
    got = {(r.transaction_id, r.issue, r.alerts) for r in alert_reconciliation(alerts, anomalies).collect()}
    assert got == {("b", "duplicate_alert", 2), ("c", "missing_alert", 0), ("x", "alert_without_anomaly", 1)}
