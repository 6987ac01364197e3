"""Headed CSV exports of historical transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.sources.tables import path_exists

# Columns always read as text, whatever the values look like.
TEXT_COLUMNS = ("transaction_id", "product_category", "timestamp", "ip_address")


def history_csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     text_columns: Sequence[str] = TEXT_COLUMNS, sampling_ratio: float = 1.0,
                     multi_line: bool = True) -> DataFrame:
    """Read a headed CSV with inferred types; a missing path is an error naming it.

    Inference runs once; the named text columns are then kept as text (so an
    ISO time stays a string) and integral columns widen to 64 bits, except
    ``planted`` which stays an integer.  Empty fields are null, ``NaN`` is
    NaN, and columns keep the header's names and order.  Inference reads
    every line unless ``sampling_ratio`` is below 1; for very large exports
    pass ``schema`` or a small ratio.  Quoted values may hold line breaks, for which
    each file is read by one task; without ``multi_line`` large files are split.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"history file not found: {path}")
    options = {"header": "true", "nanValue": "NaN", "mode": "PERMISSIVE", "multiLine": str(multi_line).lower()}
    if schema is None:
        inferred = spark.read.options(**options, inferSchema="true",
                                      samplingRatio=str(sampling_ratio)).csv(path).schema
        fields = []
        for f in inferred.fields:
            dtype = f.dataType
            if f.name in text_columns:
                dtype = T.StringType()
            elif isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)) and f.name != "planted":
                dtype = T.LongType()
            fields.append(T.StructField(f.name, dtype, True))
        schema = T.StructType(fields)
    df = spark.read.options(**options).schema(schema).csv(path)
    if "planted" in df.columns:
        df = df.withColumn("planted", F.col("planted").cast("int"))
    return df
