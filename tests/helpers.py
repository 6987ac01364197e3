import datetime as dt
import json

from pyspark.sql import DataFrame

from txnsentry.schemas import TOPIC_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def topic_frame(spark, payloads, start=T0, partition=0) -> DataFrame:
    """A topic table with one message per payload (str, bytes or dict), one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            p = json.dumps(p)
        if isinstance(p, str):
            p = p.encode("utf-8")
        rows.append((None, p, "transactions", partition, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def message(tid="t1", user=4821, amount=249.9, category="Home", ts="2024-01-01T10:00:00.123456",
            ip="203.0.113.7", **extra):
    """A made-up transaction message for the tests."""
    out = {"transaction_id": tid, "user_id": user, "amount": amount, "product_category": category,
           "timestamp": ts, "ip_address": ip}
    out.update(extra)
    return out
