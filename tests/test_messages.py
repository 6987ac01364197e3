import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import message, topic_frame
from txnsentry.functions.messages import encode_messages, parse_event_time, parse_messages
from txnsentry.plans.reports import message_kinds


def parsed(spark, payloads):
    rows = parse_messages(topic_frame(spark, payloads)).orderBy("offset").collect()
    return rows


def test_parse_fields_and_types(spark):
    rows = parsed(spark, [
        message(),
        message(user="4821", amount=7, extra_key="x"),
        {"transaction_id": 5, "user_id": True, "amount": 1.5, "product_category": {"a": [1]}},
    ])
    assert rows[0].user_id == "4821" and rows[0].amount == 249.9 and rows[0].corrupt is False
    assert rows[1].user_id == "4821" and rows[1].amount == 7.0 and rows[1].corrupt is False
    assert rows[2].transaction_id == "5" and rows[2].user_id == "true"
    assert rows[2].product_category == '{"a":[1]}'


def test_parse_amount_text_and_non_finite(spark):
    rows = parsed(spark, [
        message(amount="abc"), message(amount="12.5"), message(amount="NaN"), '{"amount": NaN}',
        message(amount="Infinity"), message(amount="-Infinity"), message(amount=None),
    ])
    assert rows[0].amount is None and rows[0].corrupt and rows[0].transaction_id == "t1"
    assert rows[1].amount is None and rows[1].corrupt
    assert rows[2].amount != rows[2].amount and not rows[2].corrupt
    assert rows[3].amount != rows[3].amount
    assert rows[4].amount == float("inf") and rows[5].amount == float("-inf")
    assert rows[6].amount is None and not rows[6].corrupt


def test_parse_damaged_payloads(spark):
    # Made-up damaged payloads: empty, empty object, null, array, cut off, not JSON, invalid UTF-8.
    rows = parsed(spark, [b"", "{}", "null", "[]", '{"transact', "not json", b"\xff\xfe{"])
    for r in rows:
        assert all(getattr(r, f) is None for f in ("transaction_id", "user_id", "amount", "timestamp"))
    assert [r.corrupt for r in rows] == [False, False, True, True, True, True, True]


def test_message_kinds(spark):
    # Made-up payloads, one per kind of damage.
    payloads = [b"", "[1]", "{}", '{"channel": "web"}', message(amount="abc"),
                {"transaction_id": "a"}, message()]
    kinds = [r.kind for r in message_kinds(topic_frame(spark, payloads)).orderBy("offset").collect()]
    assert kinds == ["empty_payload", "not_object", "empty_object", "empty_object", "wrong_type",
                     "missing_field", None]


def test_event_time(spark):
    texts = ["2024-01-01T10:00:00", "2024-01-01T10:00:00.123456", "2024-01-01T10:00:00+07:00",
             "2024-01-01T10:00:00Z", "bad", "", None, "2024-02-30T10:00:00", "2024-01-01",
             "2023-03-01T00:00:00.5-02:30"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, timestamp string")
    got = [r.transaction_timestamp for r in parse_event_time(df).orderBy("i").collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 10)
    assert got[1] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got[2] == dt.datetime(2024, 1, 1, 3)
    assert got[3] == dt.datetime(2024, 1, 1, 10)
    assert got[4:9] == [None] * 5
    assert got[9] == dt.datetime(2023, 3, 1, 2, 30, 0, 500000)
    assert "timestamp" not in parse_event_time(df).columns


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00",)], "timestamp string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        micros = parse_event_time(df).select(F.unix_micros("transaction_timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


ROW = st.fixed_dictionaries({
    "transaction_id": st.one_of(st.none(), st.text(max_size=12)),
    "user_id": st.one_of(st.none(), st.from_regex(r"[1-9][0-9]{0,25}", fullmatch=True), st.text(max_size=6)),
    "amount": st.one_of(st.none(), st.decimals(min_value=-99999999, max_value=99999999, places=2,
                                                allow_nan=False)),
    "product_category": st.one_of(st.none(), st.text(max_size=8)),
    "transaction_timestamp": st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2),
                                                                max_value=dt.datetime(2100, 1, 1))),
    "ip_address": st.one_of(st.none(), st.text(max_size=8)),
})


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_encode_then_parse_round_trip(spark, rows):
    schema = ("transaction_id string, user_id string, amount decimal(10,2), product_category string, "
              "transaction_timestamp timestamp, ip_address string")
    order = ["transaction_id", "user_id", "amount", "product_category", "transaction_timestamp", "ip_address"]
    df = spark.createDataFrame([tuple(r[k] for k in order) for r in rows], schema).withColumn(
        "_i", F.monotonically_increasing_id())
    encoded = encode_messages(df).select("_i", "value", F.lit(None).cast("timestamp").alias("timestamp"))
    back = parse_event_time(parse_messages(encoded.select("_i", "value"), keep=("_i",)))
    got = {r._i: r for r in back.collect()}
    for r in df.collect():
        b = got[r._i]
        assert b.transaction_id == r.transaction_id and b.user_id == r.user_id
        assert b.product_category == r.product_category and b.ip_address == r.ip_address
        assert b.transaction_timestamp == r.transaction_timestamp
        assert (b.amount is None) == (r.amount is None)
        if r.amount is not None:
            assert abs(b.amount - float(r.amount)) < 1e-9
        assert not b.corrupt


def test_encode_user_id_number_or_text(spark):
    df = spark.createDataFrame([("a", "4821"), ("b", "0123"), ("c", "12a")], "transaction_id string, user_id string")
    df = df.selectExpr("*", "CAST(1.50 AS DECIMAL(10,2)) AS amount", "'Home' AS product_category",
                       "TIMESTAMP'2024-01-01 10:00:00' AS transaction_timestamp", "NULL AS ip_address")
    vals = {r.transaction_id: bytes(r.value).decode() for r in encode_messages(df).collect()}
    assert '"user_id":4821' in vals["a"]
    assert '"user_id":"0123"' in vals["b"] and '"user_id":"12a"' in vals["c"]
    assert '"timestamp":"2024-01-01T10:00:00"' in vals["a"] and '"ip_address":null' in vals["a"]


def test_encoded_ledger_parses_back_exactly(spark, sf):
    from txnsentry.plans import jobs

    encoded = jobs.encode_messages(spark, sf).withColumnRenamed("transaction_id", "_id")
    back = parse_event_time(parse_messages(encoded.withColumn("timestamp", F.lit(None).cast("timestamp")),
                                           keep=("_id",)))
    ledger = jobs.ledger(spark, sf).select(
        F.col("transaction_id").alias("_id"), "transaction_id", "user_id",
        F.col("amount").cast("double").alias("amount"), "product_category", "transaction_timestamp", "ip_address")
    cols = ["_id", "transaction_id", "user_id", "amount", "product_category", "transaction_timestamp", "ip_address"]
    got = back.select(*cols)
    assert got.exceptAll(ledger).count() == 0 and ledger.exceptAll(got).count() == 0
    assert back.where("corrupt").count() == 0


def test_defaults_job_uses_the_given_time(spark, sf):
    from txnsentry.plans import jobs

    now = dt.datetime(2024, 4, 1, 12, 30)
    rows = jobs.apply_defaults(spark, sf, now=now)
    assert rows.count() == jobs.project_anomalies(spark, sf).count()
    assert {(r.anomaly_type, r.ingestion_time) for r in rows.collect()} == {("Unspecified Anomaly", now)}


def test_only_one_complete_object_is_sound(spark):
    # Made-up damaged payloads around one sound object.
    sound = '{"transaction_id": "a", "amount": 5.0}'
    damaged = ["  ", sound + " x", sound + sound, sound + "]", sound + ",", "{'transaction_id': 'a'}", sound[:-3]]
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate([sound, f" {sound}\n", "", "{}", *damaged])], "offset long, value binary")
    got = {r.offset: (r.transaction_id, r.corrupt) for r in parse_messages(rows).collect()}
    assert [got[i] for i in range(4)] == [("a", False), ("a", False), (None, False), (None, False)]
    assert {got[i][1] for i in range(4, len(got))} == {True}
    assert {got[i][0] for i in range(4, len(got) - 1)} == {None}


def test_payloads_that_only_begin_like_an_object(spark):
    whole = ['{"transaction_id":"a"}', ' {"transaction_id":"a"} \n', '{"transaction_id":"a","note":{"x":"}"}}', '{"transaction_id":"a","note":"}"}']
    # Deliberately damaged payloads, made up for the test.
    damaged = ['{"transaction_id":"a"}] junk }', '{"transaction_id":"a"},"b":{}', '{"transaction_id":"a"},{"b":1}', '{"transaction_id":"a"} }', '[{"transaction_id":"a"}]',
               '{"transaction_id":"a"', '{"transaction_id":"a",}', 'x}', '{"transaction_id":"a"}]', ' ', '{"transaction_id":"a}']
    rows = parse_messages(topic_frame(spark, whole + damaged)).orderBy("offset").collect()
    assert [(r.transaction_id, r.corrupt) for r in rows] == [("a", False)] * len(whole) + [(None, True)] * len(damaged)


def test_only_two_spellings_of_infinite_amounts(spark):
    texts = ["Infinity", "-Infinity", "+Infinity", "INF", "+INF", "-INF"]
    rows = parse_messages(topic_frame(spark, [f'{{"transaction_id":"t","amount":"{t}"}}' for t in texts])).orderBy("offset").collect()
    assert [(r.amount, r.corrupt) for r in rows] == [(float("inf"), False), (float("-inf"), False)] + [(None, True)] * 4
    assert {r.transaction_id for r in rows} == {"t"}


def test_each_payload_is_decoded_once(spark):
    topic = spark.range(3).selectExpr("CAST(CAST(id AS string) AS binary) AS value", "CAST(id AS int) AS partition", "id AS offset")
    plan = parse_messages(topic)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("makevalid") + plan.lower().count("make_valid_utf8") == 1


def test_only_unusual_payloads_are_parsed_a_second_time(spark):
    plan = parse_messages(topic_frame(spark, [message()]))._jdf.queryExecution().analyzed().toString()
    assert "THEN true ELSE" in plan
