"""Reports over the stored tables and the topic for operators and the dashboard.

Every report is one or two aggregations with map-side partial aggregation;
ranked reports use a bounded top-k (``orderBy().limit(k)``) before ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.messages import parse_messages
from txnsentry.functions.quantiles import exact_quantiles
from txnsentry.schemas import MESSAGE_FIELDS


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``n``: every row counted."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def amount_histogram(ledger: DataFrame, width: int = 500) -> DataFrame:
    """Rows and anomalies per ``width``-wide amount bin (floor toward minus infinity)."""
    bin_start = (F.floor(F.col("amount") / F.lit(width)) * F.lit(width)).cast("long")
    return ledger.groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_anomalous") == 1, 1)).alias("anomalies"),
    )


def metric_columns(amount: str = "amount", flag: str = "is_anomalous") -> list[Column]:
    n = F.count(F.lit(1))
    anomalies = F.count(F.when(F.col(flag) == 1, 1))
    total = F.sum(F.col(amount).cast("decimal(10,2)")).cast("decimal(20,2)")
    return [
        n.alias("n"),
        anomalies.alias("anomalies"),
        F.when(n > 0, anomalies / n).alias("anomaly_rate"),
        total.alias("total_amount"),
        F.when(n > 0, total.cast("double") / n).alias("mean_amount"),
        F.min(F.col(amount).cast("decimal(10,2)")).alias("min_amount"),
        F.max(F.col(amount).cast("decimal(10,2)")).alias("max_amount"),
        F.count_distinct(F.col("user_id")).alias("users"),
    ]


def key_metrics(ledger: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Headline numbers (count, anomalies, rate, sum, mean, min, max, users)."""
    return ledger.groupBy(*by).agg(*metric_columns())


def local_date(ts: str = "transaction_timestamp", tz: str = "Asia/Bangkok") -> Column:
    """Calendar date of a UTC instant in ``tz`` (session zone UTC)."""
    return F.to_date(F.from_utc_timestamp(F.col(ts), tz))


def key_metrics_by_local_day(ledger: DataFrame, tz: str = "Asia/Bangkok") -> DataFrame:
    return key_metrics(ledger.withColumn("local_date", local_date(tz=tz)), ["local_date"])


def rank_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def anomaly_feed(anomalies: DataFrame, k: int = 100) -> DataFrame:
    """Newest ``k`` anomalies: time descending, then id ascending."""
    order = [F.col("transaction_timestamp").desc_nulls_last(), F.col("transaction_id").asc()]
    return rank_top(anomalies, order, k).select(
        "rank", "transaction_id", "user_id", "amount", "transaction_timestamp", "anomaly_type")


def top_users_by_anomalies(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Users with the most flagged rows (ties: flagged money, then user id)."""
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_anomalous") == 1, 1)).alias("anomalies"),
        F.coalesce(F.sum(F.when(F.col("is_anomalous") == 1, F.col("amount"))),
                   F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("flagged_amount"),
    ).where(F.col("anomalies") > 0)
    order = [F.col("anomalies").desc(), F.col("flagged_amount").desc(), F.col("user_id").asc()]
    return rank_top(per_user, order, k).select("rank", "user_id", "n", "anomalies", "flagged_amount")


def dashboard_summary(ledger: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The top tiles in one row, from one pass over both tables."""
    both = ledger.select(
        F.lit(True).alias("_ledger"), F.col("is_anomalous"), F.col("transaction_timestamp"),
        F.col("ingestion_time"), F.lit(None).cast("decimal(10,2)").alias("amount"),
    ).unionByName(anomalies.select(
        F.lit(False).alias("_ledger"), F.lit(None).cast("int").alias("is_anomalous"),
        F.col("transaction_timestamp"), F.lit(None).cast("timestamp").alias("ingestion_time"),
        F.col("amount").cast("decimal(10,2)"),
    ))
    transactions = F.count(F.when(F.col("_ledger"), 1))
    flagged = F.count(F.when(F.col("_ledger") & (F.col("is_anomalous") == 1), 1))
    return both.agg(
        transactions.alias("transactions"),
        F.count(F.when(~F.col("_ledger"), 1)).alias("anomalies"),
        flagged.alias("flagged"),
        F.when(transactions > 0, flagged / transactions).alias("anomaly_rate"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("flagged_amount"),
        F.max(F.when(F.col("_ledger"), F.col("transaction_timestamp"))).alias("last_transaction"),
        F.max(F.when(~F.col("_ledger"), F.col("transaction_timestamp"))).alias("last_anomaly"),
        F.max("ingestion_time").alias("last_ingestion"),
    )


def delay_seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def ingestion_delay_stats(ledger: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows, exact median delay, max delay, rows over an hour."""
    rows = ledger.where(F.col("ingestion_time").isNotNull()).select(
        F.to_date("ingestion_time").alias("ingest_date"),
        delay_seconds("ingestion_time", "transaction_timestamp").alias("delay"),
    )
    base = rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("over_hour"),
    )
    med = exact_quantiles(rows, "delay", [0.5], ["ingest_date"])
    spark = ledger.sparkSession
    if med.empty:
        medians = spark.createDataFrame([], "ingest_date date, median_delay double")
    else:
        medians = spark.createDataFrame(
            pd.DataFrame({"ingest_date": med["ingest_date"], "median_delay": med["quantile"].astype(float)}),
            "ingest_date date, median_delay double")
    # One row per ingestion day on each side.
    return base.join(medians, "ingest_date", "left").select(
        "ingest_date", "n", "median_delay", "max_delay", "over_hour")


def topic_partition_progress(topic: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, gaps, log-time range, empty payloads."""
    return topic.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("value").isNull() | (F.length("value") == 0), 1)).alias("empty_payloads"),
    ).select(
        "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "first_time", "last_time", "empty_payloads",
    )


def ledger_anomaly_reconciliation(ledger: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Ids where the anomalies table and the ledger's flags disagree, one row per issue."""
    l = ledger.select(
        "transaction_id", F.lit(True).alias("_l"), "is_anomalous",
        F.col("user_id").alias("l_user"), F.col("amount").cast("decimal(10,2)").alias("l_amount"),
        F.col("transaction_timestamp").alias("l_ts"),
    )
    a = anomalies.select(
        "transaction_id", F.lit(True).alias("_a"), "anomaly_type",
        F.col("user_id").alias("a_user"), F.col("amount").cast("decimal(10,2)").alias("a_amount"),
        F.col("transaction_timestamp").alias("a_ts"),
    )
    both = l.join(a, "transaction_id", "full_outer")
    in_l, in_a = F.coalesce(F.col("_l"), F.lit(False)), F.coalesce(F.col("_a"), F.lit(False))
    mismatch = ~(F.col("l_user").eqNullSafe(F.col("a_user")) & F.col("l_amount").eqNullSafe(F.col("a_amount"))
                 & F.col("l_ts").eqNullSafe(F.col("a_ts")))
    issues = F.filter(
        F.array(
            F.when(in_l & ~in_a & (F.col("is_anomalous") == 1), F.lit("missing_in_anomalies")),
            F.when(in_a & ~in_l, F.lit("missing_in_ledger")),
            F.when(in_l & in_a & (F.col("is_anomalous") == 0), F.lit("not_flagged")),
            F.when(in_l & in_a & mismatch, F.lit("value_mismatch")),
        ),
        lambda x: x.isNotNull(),
    )
    return both.select("transaction_id", F.explode(issues).alias("issue"), "is_anomalous", "anomaly_type")


def message_kinds(topic: DataFrame) -> DataFrame:
    """Parsed messages with ``kind``: why a message is damaged or incomplete, else null."""
    parsed = parse_messages(topic)
    keys = F.map_keys(F.from_json(F.col("value").cast("string"), "map<string,string>"))
    six = F.array(*[F.lit(f) for f in MESSAGE_FIELDS])
    fields_null = [F.col(f).isNull() for f in MESSAGE_FIELDS]
    all_null = fields_null[0]
    any_null = fields_null[0]
    for c in fields_null[1:]:
        all_null = all_null & c
        any_null = any_null | c
    is_object = keys.isNotNull()
    no_six = F.when(is_object, F.size(F.array_intersect(keys, six)) == 0).otherwise(all_null)
    empty = F.col("value").isNull() | (F.length("value") == 0)
    kind = (
        F.when(empty, F.lit("empty_payload"))
        .when(~is_object & (F.col("corrupt") | all_null), F.lit("not_object"))
        .when(no_six, F.lit("empty_object"))
        .when(F.col("corrupt"), F.lit("wrong_type"))
        .when(any_null, F.lit("missing_field"))
    )
    return parsed.withColumn("kind", kind)


def corrupt_message_report(topic: DataFrame) -> DataFrame:
    """Damaged or incomplete messages per UTC log day and kind.

    Clean messages are dropped after the aggregation, by a predicate on the
    count, so the parsing is not pushed below a spreading exchange.
    """
    counted = message_kinds(topic).groupBy(
        F.to_date("log_timestamp").alias("log_date"), "kind").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.when(F.col("n") > 0, F.col("kind")).isNotNull())


def unseen_category_report(messages: DataFrame, features: Sequence[str], baseline: str = "Beauty",
                           category: str = "product_category") -> DataFrame:
    """Category texts the model does not know, with counts and first log time."""
    prefix = f"{category}_"
    known = [f[len(prefix):] for f in features if f.startswith(prefix)] + [baseline]
    return messages.where(F.col(category).isNotNull() & ~F.col(category).isin(known)).groupBy(category).agg(
        F.count(F.lit(1)).alias("n"), F.min("log_timestamp").alias("first_seen"))


def late_event_report(messages: DataFrame) -> DataFrame:
    """Per UTC log day: messages, late (> 1 h), very late (> 1 day), ahead (< -60 s), max lag."""
    micros = F.unix_micros(F.col("log_timestamp")) - F.unix_micros(F.col("transaction_timestamp"))
    lag = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    rows = messages.where(F.col("transaction_timestamp").isNotNull()).select(
        F.to_date("log_timestamp").alias("log_date"), lag.alias("lag"))
    return rows.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("very_late"),
        F.count(F.when(F.col("lag") < -60, 1)).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"),
    )


def outcome_counts(routed: DataFrame, by_day: bool = True) -> DataFrame:
    """Messages per outcome (``stored`` or the reason), per UTC log day when asked."""
    outcome = F.coalesce(F.col("reason"), F.lit("stored")).alias("outcome")
    keys = [F.to_date("log_timestamp").alias("log_date"), outcome] if by_day else [outcome]
    return routed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


# --- the same reports in plain SQL (DuckDB dialect), as cross-checks ---------------

COUNT_TRANSACTIONS_SQL = "SELECT count(*) AS n FROM txn_ledger"

COUNT_ANOMALIES_SQL = "SELECT count(*) AS n FROM anomaly_log"

AMOUNT_HISTOGRAM_SQL = """
SELECT CAST(floor(amount / 500) * 500 AS BIGINT) AS bin_start,
       count(*) AS n,
       count(*) FILTER (WHERE is_anomalous = 1) AS anomalies
FROM txn_ledger
GROUP BY 1
"""

_METRICS = """
       count(*) AS n,
       count(*) FILTER (WHERE is_anomalous = 1) AS anomalies,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_anomalous = 1) / count(*) END AS anomaly_rate,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       CASE WHEN count(*) > 0 THEN CAST(CAST(sum(amount) AS DECIMAL(20,2)) AS DOUBLE) / count(*) END AS mean_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       count(DISTINCT user_id) AS users"""

KEY_METRICS_SQL = f"SELECT {_METRICS}\nFROM txn_ledger"

KEY_METRICS_BY_CATEGORY_SQL = f"SELECT product_category, {_METRICS}\nFROM txn_ledger\nGROUP BY product_category"

KEY_METRICS_BY_LOCAL_DAY_SQL = f"""
SELECT CAST(timezone('Asia/Bangkok', transaction_timestamp) AS DATE) AS local_date, {_METRICS}
FROM txn_ledger
GROUP BY 1
"""

ANOMALY_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_timestamp DESC, transaction_id) AS INTEGER) AS rank,
       transaction_id, user_id, amount, transaction_timestamp, anomaly_type
FROM anomaly_log
QUALIFY rank <= 100
"""

TOP_USERS_BY_ANOMALIES_SQL = """
WITH per_user AS (
  SELECT user_id, count(*) AS n,
         count(*) FILTER (WHERE is_anomalous = 1) AS anomalies,
         CAST(coalesce(sum(amount) FILTER (WHERE is_anomalous = 1), 0) AS DECIMAL(20,2)) AS flagged_amount
  FROM txn_ledger GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, flagged_amount DESC, user_id) AS INTEGER) AS rank,
       user_id, n, anomalies, flagged_amount
FROM per_user
WHERE anomalies > 0
QUALIFY rank <= 20
"""

DASHBOARD_SUMMARY_SQL = """
SELECT l.transactions, a.anomalies, l.flagged,
       CASE WHEN l.transactions > 0 THEN l.flagged / l.transactions END AS anomaly_rate,
       a.flagged_amount, l.last_transaction, a.last_anomaly, l.last_ingestion
FROM (SELECT count(*) AS transactions, count(*) FILTER (WHERE is_anomalous = 1) AS flagged,
             max(transaction_timestamp) AS last_transaction, max(ingestion_time) AS last_ingestion
      FROM txn_ledger) AS l,
     (SELECT count(*) AS anomalies, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS flagged_amount,
             max(transaction_timestamp) AS last_anomaly
      FROM anomaly_log) AS a
"""

TOPIC_PARTITION_PROGRESS_SQL = """
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_payloads
FROM txn_topic
GROUP BY "partition"
"""

LEDGER_ANOMALY_RECONCILIATION_SQL = """
WITH j AS (
  SELECT coalesce(l.transaction_id, a.transaction_id) AS transaction_id,
         l.transaction_id IS NOT NULL AS in_l, a.transaction_id IS NOT NULL AS in_a,
         l.is_anomalous, a.anomaly_type,
         (l.user_id IS DISTINCT FROM a.user_id OR l.amount IS DISTINCT FROM a.amount
          OR l.transaction_timestamp IS DISTINCT FROM a.transaction_timestamp) AS mismatch
  FROM txn_ledger l FULL OUTER JOIN anomaly_log a ON l.transaction_id = a.transaction_id)
SELECT transaction_id, 'missing_in_anomalies' AS issue, is_anomalous, anomaly_type FROM j
  WHERE in_l AND NOT in_a AND is_anomalous = 1
UNION ALL SELECT transaction_id, 'missing_in_ledger', is_anomalous, anomaly_type FROM j WHERE in_a AND NOT in_l
UNION ALL SELECT transaction_id, 'not_flagged', is_anomalous, anomaly_type FROM j
  WHERE in_l AND in_a AND is_anomalous = 0
UNION ALL SELECT transaction_id, 'value_mismatch', is_anomalous, anomaly_type FROM j WHERE in_l AND in_a AND mismatch
"""

INGESTION_DELAY_STATS_SQL = """
WITH d AS (
  SELECT CAST(ingestion_time AS DATE) AS ingest_date,
         (epoch_us(ingestion_time) - epoch_us(transaction_timestamp)) / 1000000.0 AS delay
  FROM txn_ledger WHERE ingestion_time IS NOT NULL)
SELECT ingest_date, count(*) AS n, quantile_cont(delay, 0.5) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 3600) AS over_hour
FROM d GROUP BY ingest_date
"""


def user_velocity(ledger: DataFrame, window: str = "1 hour", min_count: int = 3) -> DataFrame:
    """Bursts: per user and UTC time window, rows, money and flagged rows,
    for windows holding at least ``min_count`` transactions.

    Grouping is by (user, window), so one very active user is spread over
    many groups and partial aggregation keeps the shuffle small.
    """
    w = F.window("transaction_timestamp", window)
    return ledger.groupBy("user_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count(F.when(F.col("is_anomalous") == 1, 1)).alias("anomalies"),
    ).where(F.col("n") >= min_count).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "total_amount", "anomalies")

USER_VELOCITY_SQL = """
SELECT user_id, time_bucket(INTERVAL 1 HOUR, transaction_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, transaction_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE is_anomalous = 1) AS anomalies
FROM txn_ledger
GROUP BY 1, 2
HAVING count(*) >= 3
"""


def ip_sharing(ledger: DataFrame, min_users: int = 2) -> DataFrame:
    """Addresses used by at least ``min_users`` distinct users, with their traffic.

    Distinct users per address is a two-level aggregate keyed by (address,
    user) first, so one busy user or address never lands in one task whole.
    """
    return ledger.where(F.col("ip_address").isNotNull()).groupBy("ip_address").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_anomalous") == 1, 1)).alias("anomalies"),
        F.min("transaction_timestamp").alias("first_seen"),
        F.max("transaction_timestamp").alias("last_seen"),
    ).where(F.col("users") >= min_users)


IP_SHARING_SQL = """
SELECT ip_address, count(DISTINCT user_id) AS users, count(*) AS n,
       count(*) FILTER (WHERE is_anomalous = 1) AS anomalies,
       min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
FROM txn_ledger
WHERE ip_address IS NOT NULL
GROUP BY ip_address
HAVING count(DISTINCT user_id) >= 2
"""


def alert_reconciliation(alerts: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Ids where the alerts topic and the new anomalies disagree.

    ``missing_alert``: an appended anomaly with no alert; ``duplicate_alert``:
    an id alerted more than once; ``alert_without_anomaly``: an alert for an
    id with no appended anomaly.  An empty result proves exactly-once alerts.
    """
    sent = alerts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("alerts"))
    new = anomalies.select("transaction_id").distinct().withColumn("_anomaly", F.lit(True))
    both = sent.join(new, "transaction_id", "full_outer")
    issue = (
        F.when(F.col("alerts").isNull(), F.lit("missing_alert"))
        .when(F.col("_anomaly").isNull(), F.lit("alert_without_anomaly"))
        .when(F.col("alerts") > 1, F.lit("duplicate_alert"))
    )
    return both.select("transaction_id", issue.alias("issue"),
                       F.coalesce(F.col("alerts"), F.lit(0)).alias("alerts")).where(F.col("issue").isNotNull())
