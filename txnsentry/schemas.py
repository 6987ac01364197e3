"""Message, topic and table schemas shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Payload fields, in the producer's order.
MESSAGE_FIELDS = ("transaction_id", "user_id", "amount", "product_category", "timestamp", "ip_address")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ip_address", T.StringType()),
    ]
)

# Columns of a message-broker (Kafka) source; the file stand-in uses the same.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The product categories the producer draws from.
CATEGORY_LEVELS = ("Electronics", "Fashion", "Home", "Beauty", "Toys")

# Tag written by the detector, and the anomalies table's default label.
DETECTOR_TAG = "ML Prediction: Isolation Forest"
DEFAULT_ANOMALY_TYPE = "Unspecified Anomaly"

TRANSACTIONS_TABLE = "transactions"
ANOMALIES_TABLE = "anomalies"


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str
    max_length: int | None = None
    required: bool = False
    is_key: bool = False
    default: str | None = None


# The two stored tables, in declared order.
TABLE_COLUMNS: dict[str, tuple[Column, ...]] = {
    TRANSACTIONS_TABLE: (
        Column("transaction_id", "string", 255, True, True),
        Column("user_id", "string", 100, True),
        Column("amount", "decimal(10,2)", None, True),
        Column("product_category", "string", 100),
        Column("transaction_timestamp", "timestamp", None, True),
        Column("ip_address", "string", 50),
        Column("is_anomalous", "int", None, True),
        Column("ingestion_time", "timestamp", None, False, False, "now"),
    ),
    ANOMALIES_TABLE: (
        Column("transaction_id", "string", 255, True, True),
        Column("user_id", "string", 100, True),
        Column("amount", "decimal(10,2)", None, True),
        Column("transaction_timestamp", "timestamp", None, True),
        Column("anomaly_type", "string", 50, False, False, DEFAULT_ANOMALY_TYPE),
    ),
}


_TYPES = {
    "string": T.StringType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
}


def spark_type(data_type: str) -> T.DataType:
    return _TYPES[data_type]


def table_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, spark_type(c.data_type)) for c in TABLE_COLUMNS[table]])
