import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from tests.helpers import message, topic_frame
from tests.test_forest import hand_tree
from txnsentry.schemas import TOPIC_SCHEMA
from txnsentry.sources.tables import JdbcTable, StoredTable, make_dirs
from txnsentry.sources.topic import topic_source
from txnsentry.streaming import service
from txnsentry.streaming.service import Hooks, ServiceTables, drain, process_batch, recover_spooled, spool_table, start_service

COLS = ["transaction_id", "user_id", "amount", "product_category", "transaction_timestamp", "ip_address",
        "is_anomalous"]


def payloads():
    """Made-up messages: normal, high, repeated, damaged and stored ids."""
    out = [message(tid=f"n{i}", amount=10.0 + i) for i in range(6)]
    out += [message(tid="high", amount=9000.0), message(tid="n1", amount=11.0), "{cut", message(tid="seen"),
            message(tid="hi2", amount=8000.0, user="77")]
    return out


def ledger(spark):
    return spark.createDataFrame(
        [("seen", "1", Decimal("1.00"), "Home", dt.datetime(2024, 2, 1), None, 0, dt.datetime(2024, 2, 1))],
        "transaction_id string, user_id string, amount decimal(10,2), product_category string, "
        "transaction_timestamp timestamp, ip_address string, is_anomalous int, ingestion_time timestamp")


def write_topic_pieces(spark, path, topic_df, pieces):
    rows = topic_df.orderBy("offset").collect()
    size = (len(rows) + pieces - 1) // pieces
    for i in range(pieces):
        spark.createDataFrame(rows[i * size:(i + 1) * size], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def batch_result(spark, root, model):
    tables = ServiceTables.under(spark, root, ledger(spark))
    process_batch(topic_frame(spark, payloads()), "all", model, tables.transactions, tables.anomalies,
                  tables.outcomes, tables)
    return tables


def test_stream_equals_batch_and_tables_agree(spark, workdir):
    model = hand_tree().with_threshold(0.6)
    batch = batch_result(spark, workdir + "/batch", model)
    topic_dir = workdir + "/topic"
    write_topic_pieces(spark, topic_dir, topic_frame(spark, payloads()), 3)
    tables = ServiceTables.under(spark, workdir + "/stream", ledger(spark))
    source = topic_source(spark, topic_dir, starting="earliest", max_files_per_trigger=1)
    drain(start_service(source, model, tables, workdir + "/ck"))
    a = batch.transactions.read().select(*COLS)
    b = tables.transactions.read().select(*COLS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = {r.transaction_id for r in tables.anomalies.read().collect()}
    assert ids == {"high", "hi2"}
    assert tables.transactions.read().count() == 1 + 8
    out = tables.outcomes.read()
    assert out.count() == len(payloads())
    assert out.where("reason = 'duplicate_key'").count() == 2


def test_crash_between_writes_then_restart(spark, workdir):
    model = hand_tree().with_threshold(0.6)
    topic_dir = workdir + "/topic"
    write_topic_pieces(spark, topic_dir, topic_frame(spark, payloads()), 3)
    tables = ServiceTables.under(spark, workdir + "/t", ledger(spark))
    crashed = []

    def crash(table, batch):
        if table == "transactions" and batch.endswith("-2") and not crashed:
            crashed.append(batch)
            raise RuntimeError("stop between the writes")

    source = lambda: topic_source(spark, topic_dir, starting="earliest", max_files_per_trigger=1)
    q = start_service(source(), model, tables, workdir + "/ck", hooks=Hooks(after_write=crash))
    with pytest.raises(StreamingQueryException):
        q.processAllAvailable()
    q.stop()
    drain(start_service(source(), model, tables, workdir + "/ck"))
    batch = batch_result(spark, workdir + "/batch", model)
    a = batch.transactions.read().select(*COLS)
    b = tables.transactions.read().select(*COLS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert tables.anomalies.read().groupBy("transaction_id").count().where("count > 1").count() == 0
    assert {r.transaction_id for r in tables.anomalies.read().collect()} == {"high", "hi2"}
    assert tables.outcomes.read().where("reason = 'duplicate_key'").count() == 2


def test_spool_keeps_failed_rows(spark, workdir):
    model = hand_tree().with_threshold(0.6)
    tables = ServiceTables.under(spark, workdir + "/t", ledger(spark))

    def fail(table, batch):
        if table == "transactions":
            raise OSError("disk full")

    process_batch(topic_frame(spark, payloads()), 0, model, tables.transactions, tables.anomalies,
                  tables.outcomes, tables, on_error="spool", hooks=Hooks(before_write=fail))
    err = tables.errors.read().collect()
    assert len(err) == 1 and err[0].table_name == "transactions" and err[0].spooled_rows == 8
    spooled = spark.read.parquet(tables.spool_root + "/transactions")
    assert spooled.count() == 8 and tables.transactions.appended().count() == 0
    held = spark.read.parquet(tables.spool_root + "/anomalies")
    assert {r.transaction_id for r in held.collect()} == {"high", "hi2"}
    assert tables.anomalies.appended().count() == 0
    with pytest.raises(OSError):
        process_batch(topic_frame(spark, payloads()), 1, model, tables.transactions, tables.anomalies,
                      hooks=Hooks(before_write=fail))


def test_append_is_idempotent_per_batch(spark, workdir):
    table = StoredTable(spark, "transactions", workdir + "/t", ledger(spark))
    rows = ledger(spark).withColumn("transaction_id", F.lit("new"))
    assert table.append(rows, "5", count=True) == 1
    assert table.append(rows, "5", count=True) == 0
    table.append(rows, "5")
    assert table.read().count() == 2
    assert table.keys(exclude_batch="5").count() == 1


def test_alerts_published_once_across_replays(spark, workdir):
    from txnsentry.functions.messages import parse_alerts
    from txnsentry.sources.topic import read_topic

    model = hand_tree().with_threshold(0.6)
    tables = ServiceTables.under(spark, workdir + "/t", ledger(spark))
    tables.alerts_path = workdir + "/alerts"
    for _ in range(2):
        process_batch(topic_frame(spark, payloads()), 0, model, tables.transactions, tables.anomalies,
                      tables.outcomes, tables)
    process_batch(topic_frame(spark, payloads()), 1, model, tables.transactions, tables.anomalies,
                  tables.outcomes, tables)
    alerts = parse_alerts(read_topic(spark, workdir + "/alerts")).collect()
    assert sorted(a.transaction_id for a in alerts) == ["hi2", "high"]
    assert {a.anomaly_type for a in alerts} == {"ML Prediction: Isolation Forest"}
    assert all(a.amount is not None and a.transaction_timestamp is not None for a in alerts)


def test_backfill_rerun_changes_nothing(spark, data_root):
    import os

    from txnsentry.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    cols = COLS
    tables = jobs.backfill(spark, folder)
    first = tables.transactions.read().select(*cols).persist()
    anomalies = tables.anomalies.read().count()
    jobs.backfill(spark, folder, tables=tables)
    again = tables.transactions.read().select(*cols)
    assert same_rows(first, again) and tables.anomalies.read().count() == anomalies
    quarantined = tables.outcomes.read().where("status = 'rejected'")
    assert quarantined.count() > 0 and quarantined.where("raw_value IS NULL AND reason <> 'not_null'").count() == 0


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_new_checkpoint_over_the_same_tables(spark, workdir):
    """A second run's batches aren't taken for replays of the first run's."""
    model = hand_tree().with_threshold(0.6)
    tables = ServiceTables.under(spark, workdir + "/t", ledger(spark))
    runs = [[message(tid="x", amount=10.0)], [message(tid="x", amount=9000.0), message(tid="y", amount=9000.0)]]
    for i, sent in enumerate(runs):
        write_topic_pieces(spark, f"{workdir}/topic{i}", topic_frame(spark, sent, partition=i), 1)
        source = topic_source(spark, f"{workdir}/topic{i}", starting="earliest", max_files_per_trigger=1)
        drain(start_service(source, model, tables, f"{workdir}/ck{i}"))
    stored = {r.transaction_id: (float(r.amount), r.is_anomalous) for r in tables.transactions.read().collect()}
    assert stored == {"seen": (1.0, 0), "x": (10.0, 0), "y": (9000.0, 1)}
    assert {r.transaction_id for r in tables.anomalies.read().collect()} == {"y"}
    assert tables.outcomes.read().count() == 3


def test_a_long_error_is_logged_whole(spark, workdir):
    tables = ServiceTables.under(spark, workdir + "/t", ledger(spark))

    def fail(table, batch):
        if table == "transactions":
            raise RuntimeError("x" * 9000)

    process_batch(topic_frame(spark, payloads()), "all", hand_tree().with_threshold(0.6), tables.transactions, tables.anomalies,
                  tables.outcomes, tables, on_error="spool", hooks=Hooks(before_write=fail))
    assert any("x" * 9000 in str(r) for r in tables.errors.read().collect())


@pytest.mark.parametrize("most_shared", [0, 100])
def test_large_batches_are_routed_like_small_ones(spark, workdir, monkeypatch, most_shared):
    model = hand_tree().with_threshold(0.6)
    small = batch_result(spark, workdir + "/small", model)
    monkeypatch.setattr(service, "SMALL_BATCH", 0)
    monkeypatch.setattr(service, "MOST_SHARED", most_shared)
    large = batch_result(spark, workdir + "/large", model)
    for a, b in ((small.transactions, large.transactions), (small.anomalies, large.anomalies), (small.outcomes, large.outcomes)):
        assert same_rows(a.read().drop("ingestion_time"), b.read().drop("ingestion_time"))


def test_only_rows_with_repeated_ids_are_compared_in_a_large_batch(spark, workdir, monkeypatch):
    monkeypatch.setattr(service, "SMALL_BATCH", 0)
    tables = ServiceTables.under(spark, workdir, ledger(spark))
    routed, cached, n = service.route_batch(topic_frame(spark, payloads()), "0", hand_tree().with_threshold(0.6), tables.transactions)
    assert routed.count() == n == len(payloads())
    assert sorted(r.transaction_id for r in cached[-1].collect()) == ["n1", "n1", "seen"]


def test_spooled_ids_are_not_stored_again(spark, workdir):
    model = hand_tree().with_threshold(0.6)
    tables = ServiceTables.under(spark, workdir + "/t", ledger(spark))

    def fail_first(table, batch):
        if (table, batch) == ("transactions", "first"):
            raise OSError("disk full")

    for name, sent in (("first", [message(tid="x", amount=10.0)]), ("second", [message(tid="x", amount=20.0), message(tid="y")])):
        process_batch(topic_frame(spark, sent), name, model, tables.transactions, tables.anomalies, tables.outcomes, tables,
                      on_error="spool", hooks=Hooks(before_write=fail_first))
    assert {r.transaction_id for r in tables.transactions.read().collect()} == {"seen", "y"}
    spooled = spool_table("transactions", tables.transactions, tables).read()
    assert [(r.transaction_id, float(r.amount)) for r in spooled.collect()] == [("x", 10.0)]


def test_recovery_ends_as_if_no_write_had_failed(spark, workdir):
    model = hand_tree().with_threshold(0.6)
    sent = (("first", payloads()), ("second", [message(tid="high", amount=20.0), message(tid="hi3", amount=9500.0)]))

    def fail(table, batch):
        if (table, batch) in (("transactions", "first"), ("anomalies", "second")):
            raise OSError("disk full")

    ends = []
    for name, hooks in (("even", None), ("failed", Hooks(before_write=fail))):
        tables = ServiceTables.under(spark, f"{workdir}/{name}", ledger(spark))
        for batch, texts in sent:
            process_batch(topic_frame(spark, texts), batch, model, tables.transactions, tables.anomalies, tables.outcomes, tables,
                          on_error="spool", hooks=hooks)
        if hooks:
            assert tables.anomalies.read().count() == 0
            recover_spooled(tables)
            recover_spooled(tables)
        ends.append([sorted(map(str, t.read().drop("ingestion_time").collect())) for t in (tables.transactions, tables.anomalies)])
    assert ends[0] == ends[1] and len(ends[0][1]) == 3


def test_recovering_again_reads_only_tables_with_new_spooled_rows(spark, workdir, monkeypatch):
    def fail(table, batch):
        raise OSError("no write succeeds in this test")

    model, tables = hand_tree().with_threshold(0.6), ServiceTables.under(spark, workdir, ledger(spark))
    append, written = StoredTable.append, []
    monkeypatch.setattr(StoredTable, "append", lambda table, *rest, **how: (written.append(table.name), append(table, *rest, **how))[1])
    for batch, tid in enumerate(("first", "second")):
        process_batch(topic_frame(spark, [message(tid=tid, amount=9000.0)]), batch, model, tables.transactions, tables.anomalies,
                      tables=tables, on_error="spool", hooks=Hooks(before_write=fail))
        assert tables.errors.read().where(f"batch_id = '{batch}'").first().spooled_rows == 1
        for expected in (["transactions", "recovered", "anomalies", "recovered"], []):
            written.clear()
            recover_spooled(tables)
            assert written == expected
        assert tables.transactions.read().count() == batch + 2 and tables.anomalies.read().count() == batch + 1


class FileBackedTable(JdbcTable):
    """A database table whose reads and writes go to a folder."""

    def _load(self):
        return self.spark.read.schema(self.schema).parquet(self.url)

    def _save(self, rows):
        rows.write.mode("append").parquet(self.url)


def test_database_tables_take_a_replay_after_a_crash_between_the_writes(spark, workdir):
    model = hand_tree().with_threshold(0.6)
    tables = []
    for name in ("transactions", "anomalies"):
        make_dirs(spark, f"{workdir}/{name}")
        tables.append(FileBackedTable(spark, name, f"{workdir}/{name}", {}, f"{workdir}/batches/{name}"))

    def crash(table, batch):
        raise RuntimeError("stopped between the writes")

    with pytest.raises(RuntimeError):
        process_batch(topic_frame(spark, payloads()), "0", model, *tables, hooks=Hooks(after_write=crash))
    stored = tables[0].read().count()
    assert stored > 0 and tables[1].read().count() == 0
    process_batch(topic_frame(spark, payloads()), "0", model, *tables)
    assert tables[0].read().count() == stored
    assert {r.transaction_id for r in tables[1].read().collect()} == {"high", "hi2"}
    process_batch(topic_frame(spark, payloads()), "1", model, *tables)
    assert tables[0].read().count() == stored and tables[1].read().count() == 2
