"""Results do not depend on how the input is partitioned or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from txnsentry.functions.quality import quarantine
from txnsentry.plans import jobs, reports
from txnsentry.plans.scoring import scored_topic
from txnsentry.sources.tables import StoredTable, compact


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_routing_ignores_partitioning(spark, folder, parts):
    model = jobs.model(spark, folder)
    stored = jobs.ledger(spark, folder).select("transaction_id")
    topic = jobs.topic(spark, folder)
    cols = ["partition", "offset", "status", "reason", "failed_column", "anomaly_score"]
    base = quarantine(scored_topic(topic, model), stored).select(*cols)
    shuffled = topic.repartition(parts, F.rand(3)).orderBy(F.rand(5))
    other = quarantine(scored_topic(shuffled, model), stored.repartition(parts)).select(*cols)
    assert same(base, other)


def test_reports_ignore_partitioning(spark, folder):
    ledger = jobs.ledger(spark, folder)
    shuffled = ledger.repartition(3, F.rand(7))
    assert same(reports.key_metrics(ledger), reports.key_metrics(shuffled))
    assert same(reports.top_users_by_anomalies(ledger), reports.top_users_by_anomalies(shuffled))
    assert same(reports.ingestion_delay_stats(ledger), reports.ingestion_delay_stats(shuffled))


def test_compaction_keeps_every_row(spark, folder, workdir):
    ledger = jobs.ledger(spark, folder)
    table = StoredTable(spark, "transactions", workdir + "/t", ledger.limit(100))
    table.append(ledger.orderBy("transaction_id").limit(50).withColumn("transaction_id", F.concat(
        F.lit("n-"), "transaction_id")), "0")
    fresh = compact(table, workdir + "/c")
    assert same(fresh.read(), table.read()) and fresh.read().count() == 150
    assert fresh.appended().count() == 0


def test_one_date_folder_holds_exactly_that_dates_rows(spark, folder, workdir):
    from txnsentry.plans.jobs import write_by_event_date

    ledger = jobs.ledger(spark, folder)
    write_by_event_date(ledger, workdir + "/by_day", slices_per_day=3)
    day = ledger.select(F.to_date("transaction_timestamp").alias("d")).groupBy("d").count().orderBy(
        F.col("count").desc()).first().d
    alone = spark.read.parquet(f"{workdir}/by_day/event_date={day}")
    want = ledger.where(F.to_date("transaction_timestamp") == F.lit(day)).select(*alone.columns)
    assert same(alone, want)
    assert spark.read.parquet(workdir + "/by_day").count() == ledger.count()


@pytest.mark.parametrize("split_by", ["transaction_id", "ingestion_time"])
def test_table_scan_splits_keep_every_row_once(spark, folder, split_by):
    from txnsentry.sources.tables import table_scan

    path = os.path.join(folder, "txn_ledger.parquet")
    plain = table_scan(spark, path)
    split = table_scan(spark, path, split_by=split_by, partitions=7)
    assert same(plain, split)
    assert split.where(F.col("ingestion_time").isNull()).count() == plain.where(F.col("ingestion_time").isNull()).count()
