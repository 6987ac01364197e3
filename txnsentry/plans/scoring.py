"""Batch scoring plans: from topic messages or stored rows to flags and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.messages import parse_event_time, parse_messages, payload_text
from txnsentry.functions.quality import quarantine
from txnsentry.operators.forest import ForestModel, flag_frame


def parsed_topic(topic: DataFrame) -> DataFrame:
    """Messages with the six fields, the event time and the ``corrupt`` flag."""
    return parse_event_time(parse_messages(topic))


def scored_topic(topic: DataFrame, model: ForestModel, ignore_category: bool = False,
                 fail_open: bool = False) -> DataFrame:
    """Parsed messages with ``path_length``, ``anomaly_score`` and ``is_anomaly``."""
    return flag_frame(parsed_topic(topic), model, ignore_category, fail_open)


def routed_topic(topic: DataFrame, model: ForestModel, existing_keys: DataFrame | None) -> DataFrame:
    """Every message scored and routed: ``status``, ``reason``, ``failed_column``, ``raw_value``."""
    routed = quarantine(scored_topic(topic, model), existing_keys)
    return routed.withColumn("raw_value", payload_text("value"))


def stored_rows(routed: DataFrame, ingestion_time=None) -> DataFrame:
    """The transactions-table rows of the messages routed to storage."""
    ts = F.current_timestamp() if ingestion_time is None else F.lit(ingestion_time).cast("timestamp")
    return routed.where(F.col("status") == "stored").select(
        "transaction_id", "user_id", F.col("amount_stored").alias("amount"), "product_category",
        "transaction_timestamp", "ip_address", F.col("is_anomaly").cast("int").alias("is_anomalous"),
        ts.alias("ingestion_time"),
    )
