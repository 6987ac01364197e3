"""Shaping scored messages for the two stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.schemas import DETECTOR_TAG

TRANSACTION_COLUMNS = ("transaction_id", "user_id", "amount", "product_category",
                       "transaction_timestamp", "ip_address")


def project_transactions(scored: DataFrame, flag: str = "is_anomaly", keep: tuple = ()) -> DataFrame:
    """The seven written columns, the flag renamed ``is_anomalous``."""
    return scored.select(*keep, *TRANSACTION_COLUMNS, F.col(flag).cast("int").alias("is_anomalous"))


def filter_anomalies(rows: DataFrame, flag: str = "is_anomalous") -> DataFrame:
    """Rows whose flag is 1."""
    return rows.where(F.col(flag) == 1)


def project_anomalies(rows: DataFrame, tag: str | None = DETECTOR_TAG, keep: tuple = ()) -> DataFrame:
    """Id, user, amount and time, tagged with the detector (``tag=None`` omits the tag)."""
    cols = [*keep, "transaction_id", "user_id", "amount", "transaction_timestamp"]
    out = rows.select(*cols)
    return out if tag is None else out.withColumn("anomaly_type", F.lit(tag))
