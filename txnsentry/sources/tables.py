"""Input tables and the two stored tables the service appends to.

``StoredTable`` is a table kept as Parquet: an optional read-only snapshot
(for example an export of the live table) plus an append folder written one
batch at a time under ``batch=<id>``.  Appends never rewrite or delete: a
replayed batch appends only the rows its earlier attempt did not write, so a
crash between (or during) writes neither loses nor repeats rows.
``JdbcTable`` gives the same interface over a database table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.schemas import table_schema

BATCH = "batch"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A file with a single row group scans as one task however many cores
    there are.  Large inputs have far more splits than cores and are left
    alone, so this never adds a shuffle to a big scan.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_input(spark: SparkSession, base: str, name: str, spread_out: bool = True) -> DataFrame:
    """Read ``<base>/<name>.parquet``, spread over the cores when it scans narrow."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_out else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


class StoredTable:
    """A Parquet table: read-only snapshot plus batch-partitioned appends."""

    def __init__(self, spark: SparkSession, name: str, location: str,
                 snapshot: DataFrame | None = None, schema: T.StructType | None = None,
                 key: str | Sequence[str] = "transaction_id"):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.schema = schema if schema is not None else table_schema(name)
        self.snapshot = snapshot
        self.key = [key] if isinstance(key, str) else list(key)
        make_dirs(spark, self.location)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def appended(self, exclude_batch: str | None = None, only_batch: str | None = None) -> DataFrame:
        """Rows appended by batches, with their ``batch`` id."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField(BATCH, T.StringType())])
        df = self.spark.read.schema(schema).parquet(self.location)
        if exclude_batch is not None:
            df = df.where(F.col(BATCH) != F.lit(str(exclude_batch)))
        if only_batch is not None:
            df = df.where(F.col(BATCH) == F.lit(str(only_batch)))
        return df

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """The whole table (snapshot plus appends)."""
        appended = self.appended(exclude_batch).drop(BATCH)
        if self.snapshot is None:
            return appended
        return self._conform(self.snapshot).unionByName(appended)

    def keys(self, exclude_batch: str | None = None, since=None, time_column: str = "transaction_timestamp") -> DataFrame:
        """Stored keys, leaving out one batch's own earlier attempt.

        ``since`` keeps only rows whose ``time_column`` is at or after it (a
        look-back bound; row-group statistics let the scan skip older data).
        """
        def bound(df: DataFrame) -> DataFrame:
            return df if since is None else df.where(F.col(time_column) >= F.lit(since))

        snap = [] if self.snapshot is None else [bound(self.snapshot).select(*self.key)]
        parts = snap + [bound(self.appended(exclude_batch)).select(*self.key)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame, batch: str, count: bool = False) -> int | None:
        """Append a batch's rows; rows its earlier attempt wrote are skipped.

        The rows are written in one pass.  With ``count`` their number is returned,
        from what the batch's files hold before and after.
        """
        rows = self._conform(rows)
        path = f"{self.location}/{BATCH}={batch}"
        before = 0
        if path_exists(self.spark, path):
            before = self.appended(only_batch=batch).count() if count else 0
            done = self.appended(only_batch=batch).select(*self.key).distinct()
            rows = rows.join(done, self.key, "left_anti")
        # Let adaptive execution size the files (and split skewed partitions) before writing.
        rows = rows.hint("rebalance")
        rows.write.mode("append").parquet(path)
        return self.appended(only_batch=batch).count() - before if count else None


def compact(table: StoredTable, location: str) -> StoredTable:
    """Rewrite a table (snapshot plus every batch) as one snapshot at a new location.

    Nothing is deleted: the new table reads from ``location`` and starts an
    empty append folder under it, so a service can be pointed at it while
    the old folders are retired by whoever owns them.
    """
    snapshot_path = f"{location.rstrip('/')}/snapshot"
    table.read().write.parquet(snapshot_path)
    snapshot = table.spark.read.parquet(snapshot_path)
    return StoredTable(table.spark, table.name, f"{location.rstrip('/')}/appends", snapshot, table.schema,
                       table.key)


class JdbcTable:
    """The ``StoredTable`` interface over a database table.

    A database row doesn't tell which batch wrote it, so each batch's keys are kept
    under ``batches`` (shared storage) before its rows are written.  A replayed batch
    thus knows the rows of its earlier attempt, and writes only those still missing.
    Reads split the key range over ``num_partitions`` parallel queries when bounds are given.
    """

    def __init__(self, spark: SparkSession, name: str, url: str, properties: dict, batches: str,
                 table: str | None = None, schema: T.StructType | None = None,
                 key: str = "transaction_id", num_partitions: int = 1,
                 partition_column: str | None = None, lower: object = None, upper: object = None,
                 batchsize: int = 1000):
        self.spark, self.name, self.url = spark, name, url
        self.properties = dict(properties)
        self.table = table or name
        self.schema = schema if schema is not None else table_schema(name)
        self.key = [key]
        self.batches = StoredTable(spark, f"{name}-batches", batches, schema=T.StructType([self.schema[key]]), key=key)
        self.num_partitions, self.partition_column = num_partitions, partition_column
        self.lower, self.upper, self.batchsize = lower, upper, batchsize

    def _load(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if self.partition_column and self.num_partitions > 1:
            reader = (reader.option("partitionColumn", self.partition_column)
                      .option("lowerBound", str(self.lower)).option("upperBound", str(self.upper))
                      .option("numPartitions", str(self.num_partitions)))
        return reader.load()

    def _save(self, rows: DataFrame) -> None:
        rows.write.mode("append").option("batchsize", str(self.batchsize)).jdbc(self.url, self.table, properties=self.properties)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """The whole table, on request without what one batch wrote."""
        rows = self._conform(self._load())
        return rows if exclude_batch is None else rows.join(self.batches.appended(only_batch=exclude_batch), self.key, "left_anti")

    def appended(self, only_batch: str) -> DataFrame:
        """The rows that one batch wrote."""
        return self.read().join(self.batches.appended(only_batch=only_batch), self.key, "left_semi")

    def keys(self, exclude_batch: str | None = None, since=None, time_column: str = "transaction_timestamp") -> DataFrame:
        """Stored keys, as in ``StoredTable.keys``."""
        rows = self.read(exclude_batch)
        return (rows if since is None else rows.where(F.col(time_column) >= F.lit(since))).select(*self.key)

    def append(self, rows: DataFrame, batch: str, count: bool = False) -> int | None:
        """Write a batch's rows whose keys the table doesn't have; with ``count``, returns their number."""
        rows = self._conform(rows).join(self.keys(), self.key, "left_anti").persist()
        try:
            self.batches.append(rows.select(*self.key), batch)
            self._save(rows)
            return rows.count() if count else None
        finally:
            rows.unpersist()


def table_scan(spark: SparkSession, path: str, split_by: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a stored Parquet table for reporting.

    The scan is already parallel over the files' splits.  ``split_by``
    additionally range-partitions by a column (a shuffle, for consumers that
    want ordered slices); rows are never filtered, so nulls and both ends
    are kept.
    """
    df = spark.read.parquet(path)
    if split_by and partitions:
        df = df.repartitionByRange(partitions, F.col(split_by).asc_nulls_first())
    return df
