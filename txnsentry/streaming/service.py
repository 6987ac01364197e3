"""The scoring service: topic stream in, two stored tables out.

One streaming query reads the topic, and each micro-batch is scored once and
written to the transactions table, the anomalies table and an outcomes table
(every message's routing result; the rejected ones with their raw payload
form the quarantine).  ``process_batch`` is the same code a batch backfill
runs.

Replays are safe: routing decisions for batch ``b`` are made against the
tables without ``b``'s own earlier attempt, and each append skips rows that
attempt already wrote.  So a crash between or during the writes, followed by
a restart from the checkpoint, ends as if it had never happened.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnsentry.functions.messages import payload_text
from txnsentry.functions.quality import key_number, quality_columns, quarantine, shared_numbers, with_outcomes
from txnsentry.operators.forest import ForestModel
from txnsentry.operators.routing import project_anomalies
from txnsentry.plans.scoring import scored_topic, stored_rows
from txnsentry.schemas import ANOMALIES_TABLE, DETECTOR_TAG, TRANSACTIONS_TABLE
from txnsentry.sources.tables import StoredTable, spread
from txnsentry.sources.topic import publish_alerts

#: The ids of so many rows are sent to all tasks that scan the stored ids.
SMALL_BATCH = 200_000
#: So many ids that occur again are sent, as 64-bit numbers, to all tasks that scan the batch.
MOST_SHARED = 2_000_000

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_timestamp", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("failed_column", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("is_anomaly", T.IntegerType()),
    ]
)
ERROR_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("spooled_rows", T.LongType()),
    ]
)
RECOVERED_SCHEMA = T.StructType([T.StructField("file", T.StringType())])


@dataclass
class ServiceTables:
    """Where the service writes: the two stored tables and its own logs."""

    transactions: StoredTable
    anomalies: StoredTable
    outcomes: StoredTable | None = None
    errors: StoredTable | None = None
    spool_root: str | None = None
    alerts_path: str | None = None
    alerts_servers: str | None = None
    alerts_topic: str = "anomalies"

    @classmethod
    def under(cls, spark: SparkSession, root: str, transactions_snapshot: DataFrame | None = None,
              anomalies_snapshot: DataFrame | None = None) -> "ServiceTables":
        root = root.rstrip("/")
        return cls(
            transactions=StoredTable(spark, TRANSACTIONS_TABLE, f"{root}/{TRANSACTIONS_TABLE}",
                                     transactions_snapshot),
            anomalies=StoredTable(spark, ANOMALIES_TABLE, f"{root}/{ANOMALIES_TABLE}", anomalies_snapshot),
            outcomes=StoredTable(spark, "outcomes", f"{root}/outcomes", schema=OUTCOME_SCHEMA,
                                 key=["partition", "offset"]),
            errors=StoredTable(spark, "errors", f"{root}/errors", schema=ERROR_SCHEMA,
                               key=["table_name", "batch_id"]),
            spool_root=f"{root}/spool",
        )


@dataclass
class Hooks:
    """Optional callbacks around the writes, e.g. for fault drills."""

    before_write: Callable[[str, str], None] | None = None
    after_write: Callable[[str, str], None] | None = None


def _existing_ids(table: StoredTable, batch_key: str, ids: DataFrame, since=None) -> DataFrame:
    """Stored ids that also occur in the batch."""
    return table.keys(exclude_batch=batch_key, since=since).join(ids, "transaction_id", "left_semi")


def route_batch(batch: DataFrame, batch_key: str, model: ForestModel, transactions: StoredTable,
                fail_open: bool = False, key_lookback: dt.timedelta | None = None,
                spooled: StoredTable | None = None) -> tuple[DataFrame, list[DataFrame], int]:
    """Score and route one batch of topic rows against the stored ids.

    Returns the routed rows, the frames cached for them (the caller unpersists
    these after its writes), and the batch's row count.

    ``key_lookback`` bounds the stored ids probed to events no older than the
    batch's oldest event minus that span; by default every stored id counts.  Ids in ``spooled``
    count as stored, as their rows are yet to be written.

    The ids of a small batch are sent to the stored ones.  In a large batch only the rows
    whose id occurs again, in the batch or in storage, are shuffled to find the first.
    """
    scored = scored_topic(spread(batch), model, fail_open=fail_open).drop("corrupt", "path_length", "anomaly_score")
    scored = quality_columns(scored).drop("amount").persist(StorageLevel.MEMORY_AND_DISK)
    n = scored.count()
    since = None
    if key_lookback is not None:
        oldest = scored.agg(F.min("transaction_timestamp")).first()[0]
        since = None if oldest is None else oldest - key_lookback
    existing = transactions.keys(exclude_batch=batch_key, since=since)
    if spooled is not None:
        existing = existing.unionByName(spooled.keys(exclude_batch=batch_key, since=since))
    compared, single, cached = scored, None, [scored]
    if n <= SMALL_BATCH:
        ids = scored.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
        existing = existing.join(ids, "transaction_id", "left_semi")
    else:
        shared = shared_numbers(scored.where("_early IS NULL"), existing).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(shared)
        if shared.count() <= MOST_SHARED:
            numbered, shared = scored.withColumn("_number", key_number()), F.broadcast(shared)
            single = numbered.join(shared, "_number", "left_anti").drop("_number")
            compared = numbered.join(shared, "_number", "left_semi").drop("_number")
            existing = existing.withColumn("_number", key_number()).join(shared, "_number", "left_semi").drop("_number")
    routed = _with_payload(quarantine(compared, existing, split=True)).persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(routed)
    if single is not None:
        routed = routed.unionByName(_with_payload(with_outcomes(single.withColumn("kept", F.lit(True)))))
    return routed, cached, n


def _with_payload(routed: DataFrame) -> DataFrame:
    """Only rejected messages are kept with their payload."""
    return routed.withColumn("raw_value", F.when(F.col("status") == "rejected", payload_text("value"))).drop("value")


def spool_table(name: str, table: StoredTable, tables: ServiceTables) -> StoredTable:
    """Where rows of ``table`` wait after a failed write."""
    return StoredTable(table.spark, f"spool-{name}", f"{tables.spool_root}/{name}", schema=table.schema, key=table.key)


def _spool(name: str, table: StoredTable, rows: DataFrame, batch_key: str, tables: ServiceTables) -> int:
    return spool_table(name, table, tables).append(rows, batch_key, count=True)


def recover_spooled(tables: ServiceTables) -> None:
    """Write the rows of failed writes to the tables they were meant for, as they were spooled.

    Rows whose key is stored by now are skipped, so another writer's row stays, and
    recovering again, or after a stop partway, adds only what is missing.  An anomaly
    follows only a stored, flagged transaction with the same values.

    The spool's files are noted once their rows are written, so a table without new ones is not read again.
    """
    log = StoredTable(tables.transactions.spark, "recovered", f"{tables.spool_root}/recovered", schema=RECOVERED_SCHEMA, key="file")
    done = {row.file for row in log.read().collect()}
    targets = {TRANSACTIONS_TABLE: tables.transactions, ANOMALIES_TABLE: tables.anomalies, "outcomes": tables.outcomes}
    # Anomalies are spooled after their transactions, so the files of those are listed later.
    spooled = {name: spool_table(name, table, tables).read() for name, table in reversed(targets.items()) if table is not None}
    for name, table in targets.items():
        new = [] if table is None else [file for file in spooled[name].inputFiles() if file not in done]
        if not new:
            continue
        held = spooled[name]
        if name == ANOMALIES_TABLE:
            flagged = tables.transactions.read().where("is_anomalous = 1")
            held = held.join(flagged, ["transaction_id", "user_id", "amount", "transaction_timestamp"], "left_semi")
        table.append(held.join(table.keys(), table.key, "left_anti"), "recovered")
        log.append(log.spark.createDataFrame([(file,) for file in new], RECOVERED_SCHEMA), uuid.uuid4().hex)


def _write(name: str, table: StoredTable, rows: DataFrame, batch_key: str, tables: ServiceTables | None,
           on_error: str, hooks: Hooks | None) -> bool:
    """Append rows; on failure raise, or spool them and log the error. True when written."""
    try:
        if hooks and hooks.before_write:
            hooks.before_write(name, batch_key)
        table.append(rows, batch_key)
        if hooks and hooks.after_write:
            hooks.after_write(name, batch_key)
        return True
    except Exception as exc:
        if on_error != "spool" or tables is None or tables.errors is None:
            raise
        spooled = _spool(name, table, rows, batch_key, tables)
        log = table.spark.createDataFrame(
            [(name, batch_key, f"{type(exc).__name__}: {exc}", spooled)], ERROR_SCHEMA)
        tables.errors.append(log, batch_key)
        return False


def process_batch(batch: DataFrame, batch_id, model: ForestModel, transactions: StoredTable,
                  anomalies: StoredTable, outcomes: StoredTable | None = None,
                  tables: ServiceTables | None = None, on_error: str = "raise",
                  hooks: Hooks | None = None, ingestion_time: dt.datetime | None = None,
                  tag: str = DETECTOR_TAG, key_lookback: dt.timedelta | None = None) -> None:
    """Score one batch once and append it to the tables, replay-safely.

    ``on_error='raise'`` lets a failed write fail the batch (a streaming
    query then stops and replays it on restart); ``'spool'`` saves the rows
    that write would have made to the spool, logs table, batch and error,
    and carries on.  When the transactions write is spooled, the batch's
    anomalies are spooled with it.
    """
    if on_error not in ("raise", "spool"):
        raise ValueError("on_error must be 'raise' or 'spool'")
    key = str(batch_id)
    spooled = spool_table(TRANSACTIONS_TABLE, transactions, tables) if on_error == "spool" and tables is not None else None
    routed, cached, _ = route_batch(batch, key, model, transactions, key_lookback=key_lookback, spooled=spooled)
    try:
        now = ingestion_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stored = stored_rows(routed, now)
        stored_ok = _write(TRANSACTIONS_TABLE, transactions, stored, key, tables, on_error, hooks)
        # Few rows, needed twice, so the whole batch is read for them only once.
        flagged = stored.where(F.col("is_anomalous") == 1).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(flagged)
        known = _existing_ids(anomalies, key, flagged.select("transaction_id").distinct())
        flagged = project_anomalies(flagged.join(known, "transaction_id", "left_anti"), tag)
        if stored_ok:
            _write(ANOMALIES_TABLE, anomalies, flagged, key, tables, on_error, hooks)
        else:
            # The batch's transactions went to the spool; its anomalies follow them there, so the
            # anomalies table never names a transaction the transactions table lacks.
            _spool(ANOMALIES_TABLE, anomalies, flagged, key, tables)
        if tables is not None and (tables.alerts_path or tables.alerts_servers):
            # Alerts for this batch's new anomalies, including those an earlier attempt wrote.
            publish_alerts(anomalies.appended(only_batch=key).drop("batch"), tables.alerts_path,
                           tables.alerts_topic, tables.alerts_servers)
        if outcomes is not None:
            rows = routed.select(
                "partition", "offset", "log_timestamp", "transaction_id", "status", "reason", "failed_column", "raw_value",
                F.lit(model.model_id).cast("long").alias("model_id"),
                F.col("is_anomaly").cast("int").alias("is_anomaly"),
            )
            _write("outcomes", outcomes, rows, key, tables, on_error, hooks)
    finally:
        for frame in cached:
            frame.unpersist()


def start_service(source: DataFrame, model: ForestModel, tables: ServiceTables, checkpoint: str,
                  on_error: str = "raise", hooks: Hooks | None = None, trigger: dict | None = None,
                  name: str | None = None, key_lookback: dt.timedelta | None = None) -> StreamingQuery:
    """Start the scoring service on a topic stream; the model is fixed for the run.

    A batch is known by the query's id, which lives in the checkpoint, and its number.
    So a replay after a restart is recognised, while a new checkpoint over the same
    tables starts with batches of its own.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch, f"{run}-{batch_id}", model, tables.transactions, tables.anomalies, tables.outcomes,
                      tables, on_error, hooks, key_lookback=key_lookback)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Process everything available in order, then stop each query."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def start_sink(source: DataFrame, table: StoredTable, checkpoint: str,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append a stream, optionally transformed per batch, to a stored table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        table.append(rows, str(batch_id))

    return source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()
