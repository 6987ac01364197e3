"""The message topic as a source and a sink.

With broker servers given, Spark's Kafka source and sink are used.  Without
them, a folder of Parquet files with the Kafka source's columns stands in for
the topic: publishing appends files, subscribing is a file stream.  The
stand-in spreads messages over its partitions and numbers each partition's
offsets in sequence after its current end, as a broker would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.schemas import TOPIC_SCHEMA
from txnsentry.sources.tables import make_dirs, path_exists


def _stream_path(path: str) -> str:
    """A file-stream path for a folder, or a one-file glob for a single file."""
    if path.endswith(".parquet") and os.path.isfile(path.replace("file:", "", 1)):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def topic_source(spark: SparkSession, path: str | None = None, topic: str = "transactions",
                 starting: str = "latest", servers: str | None = None,
                 checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the topic as an unbounded table of broker columns.

    ``starting='earliest'`` reads the retained log; ``'latest'`` only what is
    published after the first start.  For the file stand-in, ``'latest'``
    records each partition's end offset under the checkpoint at the first
    start and reads only later offsets; a restart resumes from the
    checkpoint either way.

    ``min_partitions`` (broker only) splits each topic partition's offset
    range into more Spark tasks without a shuffle, so a topic with few
    partitions still parses and scores on all cores.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    if path is None:
        raise ValueError("a topic folder is needed when no broker is given")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(_stream_path(path))
    if starting == "latest":
        if checkpoint is None:
            raise ValueError("starting='latest' on a topic folder needs the checkpoint location")
        marker = f"{checkpoint.rstrip('/')}/starting_offsets"
        if not path_exists(spark, marker):
            ends = spark.read.schema(TOPIC_SCHEMA).parquet(_stream_path(path)).groupBy("partition").agg(
                F.max("offset").alias("_start"))
            ends.write.mode("errorifexists").parquet(marker)
        # One row per topic partition.
        start = F.broadcast(spark.read.parquet(marker))
        stream = stream.join(start, "partition", "left").where(
            F.col("_start").isNull() | (F.col("offset") > F.col("_start"))).drop("_start")
    return stream


def read_topic(spark: SparkSession, path: str, servers: str | None = None,
               topic: str = "transactions") -> DataFrame:
    """The retained topic as a batch table."""
    if servers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(_stream_path(path))


def publish(messages: DataFrame, path: str | None = None, topic: str = "transactions",
            servers: str | None = None, partitions: int = 8) -> None:
    """Publish ``value`` rows once each, without a key.

    For the file stand-in the messages are spread round-robin over
    ``partitions``; each partition is written by one task with offsets after
    its current end, and the log time is the time of the write.
    """
    if servers:
        (messages.select(F.col("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    spark = messages.sparkSession
    make_dirs(spark, path)
    existing = spark.read.schema(TOPIC_SCHEMA).parquet(path).groupBy("partition").agg(
        (F.max("offset") + 1).alias("_next"))
    # One task per topic partition writes it in sequence, like a broker's log.
    staged = messages.select("value").repartition(partitions).withColumn(
        "partition", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    position = F.col("_mono") - F.shiftleft(F.col("partition").cast("long"), 33)
    out = (
        staged.join(F.broadcast(existing), "partition", "left")
        .select(
            F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"),
            F.lit(topic).alias("topic"), F.col("partition").cast("int"),
            (F.coalesce(F.col("_next"), F.lit(0)) + position).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        )
    )
    out.write.mode("append").parquet(path)


def publish_alerts(flagged: DataFrame, path: str | None = None, topic: str = "anomalies",
                   servers: str | None = None) -> None:
    """Publish one JSON alert per flagged transaction not yet on the alerts topic.

    The ids already published are read back from the topic first, so a
    replayed batch or a rerun publishes no alert twice for one transaction.
    """
    from txnsentry.functions.messages import encode_alerts, parse_alerts

    spark = flagged.sparkSession
    if servers or path_exists(spark, path):
        sent = parse_alerts(read_topic(spark, path, servers, topic)).select("transaction_id").distinct()
        flagged = flagged.join(sent, "transaction_id", "left_anti")
    publish(encode_alerts(flagged.dropDuplicates(["transaction_id"])), path, topic, servers)


# The retained topic, unchanged, in plain SQL (DuckDB dialect), as a cross-check of a drained stream.
TOPIC_ROWS_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM txn_topic'
