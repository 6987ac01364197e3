import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import message, topic_frame
from txnsentry.functions.messages import encode_messages, parse_messages
from txnsentry.sources.history import history_csv_scan
from txnsentry.sources.synthetic import synthetic_transactions
from txnsentry.sources.topic import publish, read_topic, topic_source
from txnsentry.streaming.service import drain, start_sink
from txnsentry.sources.tables import StoredTable
from txnsentry.schemas import TOPIC_SCHEMA


def test_publish_assigns_offsets_per_partition(spark, workdir):
    msgs = spark.createDataFrame([(f'{{"transaction_id": "t{i}"}}'.encode(),) for i in range(50)], "value binary")
    publish(msgs, workdir + "/topic", partitions=4)
    publish(msgs.limit(10), workdir + "/topic", partitions=4)
    t = read_topic(spark, workdir + "/topic").toPandas()
    assert len(t) == 60 and t.key.isna().all()
    for _, g in t.groupby("partition"):
        assert sorted(g.offset) == list(range(len(g)))


def test_topic_source_earliest_and_latest(spark, workdir):
    path = workdir + "/topic"
    # Made-up topic: one message, an empty payload and a damaged one.
    topic_frame(spark, [message(tid="a"), b"", "{x"]).write.parquet(path)
    out = StoredTable(spark, "copy", workdir + "/copy", schema=TOPIC_SCHEMA, key=["partition", "offset"])
    drain(start_sink(topic_source(spark, path, starting="earliest"), out, workdir + "/ck1"))
    assert out.read().count() == 3
    assert {bytes(r.value) for r in out.read().collect()} == {message_bytes("a"), b"", b"{x"}
    late = StoredTable(spark, "late", workdir + "/late", schema=TOPIC_SCHEMA, key=["partition", "offset"])
    q = start_sink(topic_source(spark, path, starting="latest", checkpoint=workdir + "/ck2"), late, workdir + "/ck2")
    q.processAllAvailable()
    topic_frame(spark, [message(tid="b")], start=dt.datetime(2024, 4, 1)).withColumn(
        "offset", F.col("offset") + 3).write.mode("append").parquet(path)
    q.processAllAvailable()
    q.stop()
    assert [r.offset for r in late.read().collect()] == [3]


def message_bytes(tid):
    import json
    return json.dumps(message(tid=tid)).encode()


def test_history_csv_scan(spark, workdir):
    rows = [("a", 1001, 5.5, "Home", "2024-01-01T10:00:00", "1.2.3.4", 0),
            ("b", None, float("nan"), None, "2024-01-02T10:00:00.5", None, 1)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, amount double, product_category string, "
                                     "timestamp string, ip_address string, planted int")
    df.coalesce(1).write.options(header="true", nanValue="NaN", emptyValue="").csv(workdir + "/h")
    got = history_csv_scan(spark, workdir + "/h")
    types = dict(got.dtypes)
    assert types == {"transaction_id": "string", "user_id": "bigint", "amount": "double",
                     "product_category": "string", "timestamp": "string", "ip_address": "string", "planted": "int"}
    back = sorted(got.collect(), key=lambda r: r.transaction_id)
    assert back[1].user_id is None and back[1].amount != back[1].amount and back[1].product_category is None
    spark.createDataFrame([("a", "two\nlines, one \"value\""), ("b", "plain")], "transaction_id string, product_category string").coalesce(1).write.csv(workdir + "/lines", header=True)
    assert {tuple(r) for r in history_csv_scan(spark, workdir + "/lines").collect()} == {("a", 'two\nlines, one "value"'), ("b", "plain")}
    with pytest.raises(FileNotFoundError, match="nowhere"):
        history_csv_scan(spark, workdir + "/nowhere")


def test_synthetic_is_deterministic_and_shaped(spark):
    a = synthetic_transactions(spark, n=4000, seed=7, start=dt.datetime(2024, 1, 1))
    b = synthetic_transactions(spark, n=4000, seed=7, start=dt.datetime(2024, 1, 1), partitions=3)
    assert a.exceptAll(b).count() == 0
    pdf = a.toPandas()
    assert pdf.transaction_id.nunique() == 4000
    assert pdf.transaction_id.str.match(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$").all()
    assert pdf.user_id.between(1000, 9999).all()
    share = pdf.planted.mean()
    assert abs(share - 0.02) < 4 * (0.02 * 0.98 / 4000) ** 0.5
    high = pdf[pdf.planted == 1].amount
    assert high.between(5000, 15000).all() and pdf[pdf.planted == 0].amount.between(5, 1000).all()
    assert pdf.transaction_timestamp.is_monotonic_increasing
    first = pdf.ip_address.str.split(".").str[0].astype(int)
    assert (~first.isin([0, 10, 127, 169, 172, 192])).all()


def test_publish_then_parse_synthetic(spark, workdir):
    rows = synthetic_transactions(spark, n=200, seed=1)
    publish(encode_messages(rows), workdir + "/t")
    parsed = parse_messages(read_topic(spark, workdir + "/t"))
    assert parsed.count() == 200 and parsed.where("corrupt").count() == 0
    assert parsed.where(" OR ".join(f"{c} IS NULL" for c in ("transaction_id", "user_id", "amount"))).count() == 0


def test_synthetic_defaults_follow_the_history(spark, sf):
    from txnsentry.plans import jobs

    rows = jobs.synthetic_transactions(spark, sf)
    history = jobs.history(spark, sf)
    assert rows.count() == history.count()
    latest = history.agg(F.max(F.col("timestamp").try_cast("timestamp"))).first()[0]
    assert rows.agg(F.min("transaction_timestamp")).first()[0] == latest
    again = jobs.synthetic_transactions(spark, sf)
    assert rows.exceptAll(again).count() == 0


def test_topic_sink_publishes_each_encoded_row_once(spark, data_root):
    import os

    from txnsentry.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    published = jobs.topic_sink(spark, folder)
    encoded = jobs.encode_messages(spark, folder).select("value")
    assert published.select("value").exceptAll(encoded).count() == 0
    assert encoded.exceptAll(published.select("value")).count() == 0
    assert published.where("key IS NOT NULL OR topic <> 'transactions'").count() == 0
