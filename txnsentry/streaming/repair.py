"""Rows that one stored table lacks because its write failed unnoticed, restored from the other table and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.quality import apply_defaults, length_failure, stored_amount
from txnsentry.plans.scoring import parsed_topic
from txnsentry.schemas import DETECTOR_TAG
from txnsentry.session import shared_root
from txnsentry.sources.tables import StoredTable

_SHAPE = ("table_name string, transaction_id string, user_id string, amount decimal(10,2), product_category string, "
          "transaction_timestamp timestamp, ip_address string, is_anomalous int, anomaly_type string")


def lost_rows(transactions: DataFrame, anomalies: DataFrame, topic: DataFrame) -> DataFrame:
    """The rows that each table lacks, with the name of the table they belong to.

    A flagged transaction without an anomaly gives one.  An anomaly without a
    transaction gives one, whose category and address come from the earliest valid
    message with the same id, user and amount; without such a message they are null.
    """
    shared_root(topic.sparkSession)
    key = "transaction_id"
    shared = [key, "user_id", F.col("amount").cast("decimal(10,2)").alias("amount"), "transaction_timestamp"]
    to_anomalies = transactions.where("is_anomalous = 1").join(anomalies.select(key), key, "left_anti").select(
        F.lit("anomalies").alias("table_name"), *shared, F.lit(DETECTOR_TAG).alias("anomaly_type"))
    unknown = anomalies.join(transactions.select(key), key, "left_anti").select(*shared).checkpoint()
    messages = parsed_topic(topic).where(length_failure().isNull()).select(
        key, "user_id", stored_amount("amount").alias("amount"), F.struct("product_category", "ip_address").alias("rest"),
        F.struct("log_timestamp", "partition", "offset").alias("arrival"))
    same = [key, "user_id", "amount"]
    first = messages.join(unknown.select(*same), same, "left_semi").groupBy(*same).agg(F.min_by("rest", "arrival").alias("rest"))
    to_transactions = unknown.join(first, same, "left").select(
        F.lit("transactions").alias("table_name"), *shared, "rest.product_category", "rest.ip_address", F.lit(1).alias("is_anomalous"))
    both = to_anomalies.unionByName(to_transactions, allowMissingColumns=True)
    return both.select(*(F.col(name).cast(kind) for name, kind in (field.split(" ") for field in _SHAPE.split(", "))))


def repair_lost_writes(transactions: StoredTable, anomalies: StoredTable, topic: DataFrame) -> DataFrame:
    """Append what either table lacks and return those rows; stored rows never change.

    What is missing is settled before the first write.  A repair that stopped partway
    can simply run again, and one over complete tables restores nothing.
    """
    lost = lost_rows(transactions.read(), anomalies.read(), topic).checkpoint()
    for table in (transactions, anomalies):
        rows = lost.where(F.col("table_name") == table.name).drop("table_name")
        table.append(apply_defaults(rows, table.name), "repaired")
    return lost


def missed_ranges(messages: DataFrame, stored: DataFrame, slice_offsets: int = 1_000_000) -> DataFrame:
    """Stretches of the topic whose messages never reached the transactions table, one row each.

    ``messages`` are storable messages, of which only the first of each ``transaction_id`` counts;
    ``stored`` holds the stored ids.  A stretch ends where a partition's next counted message is
    stored.  Messages are numbered by the stored ones before them, slice by slice of
    ``slice_offsets``, so that no task holds a whole partition.
    """
    first = messages.groupBy("transaction_id").agg(F.min(F.struct("log_timestamp", "partition", "offset")).alias("first"))
    known = stored.select("transaction_id").distinct().withColumn("stored", F.lit(1))
    counted = first.join(known, "transaction_id", "left").select("first.*", F.coalesce("stored", F.lit(0)).alias("stored"))
    counted = counted.withColumn("slice", F.floor(F.col("offset") / F.lit(slice_offsets)))
    before = Window.partitionBy("partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = counted.groupBy("partition", "slice").agg(F.sum("stored").alias("in_slice")).select(
        "partition", "slice", F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("partition", "slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    numbered = counted.withColumn("here", F.sum("stored").over(within)).where("stored = 0").join(carried, ["partition", "slice"])
    return numbered.groupBy("partition", (F.col("carried") + F.col("here")).alias("stretch")).agg(
        F.min("offset").alias("start_offset"), F.max("offset").alias("end_offset"), F.count("*").alias("messages"),
        F.min("log_timestamp").alias("first_time"), F.max("log_timestamp").alias("last_time")).drop("stretch")
