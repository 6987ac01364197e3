"""Message codec: topic bytes to transaction fields and back.

All of it is built from JVM-side expressions (``from_json``, ``to_json``,
``try_cast``), so parsing and encoding run inside whole-stage code generation
and serve batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])

# ISO-8601 date-time with an optional fraction of up to six digits and an optional offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_MISSPELT_INFINITY = r'"amount"\s*:\s*"(\+Infinity|[+-]?INF)"'
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def parse_messages(topic: DataFrame, value: str = "value", log_time: str = "timestamp",
                   log_time_as: str = "log_timestamp",
                   keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each message into the six payload fields plus ``corrupt``.

    Rows are never dropped: a damaged payload gives null fields and
    ``corrupt = true`` (an empty payload or ``{}`` gives false).  So does a payload
    that is blank, single-quoted or goes on after its object.  The broker's
    ``timestamp`` column becomes ``log_time_as`` so it cannot clash with the
    payload's ``timestamp`` field; ``keep`` names the other topic columns to
    carry along (the raw ``value`` is always kept).
    """
    # The decoded text is a column of its own, so that each payload is decoded once.
    text = F.col("_text")
    parsed = F.from_json(
        text, _PARSE_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"},
    )
    # Most payloads end at their only closing brace, so nothing can follow the object that was parsed.
    # Others are complete if a list of the payload and its hash has these two elements.
    seal = F.xxhash64(text).cast("string")
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    # ``when``, unlike ``|``, has that list parsed only for payloads that need it.
    whole = F.when(F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1, F.lit(True)).otherwise(
        text.rlike(r"^\s*\{") & F.coalesce((F.size(sealed) == 2) & (F.try_element_at(sealed, F.lit(2)) == seal), F.lit(False)))
    broken = (F.length(text) > 0) & ~whole
    others = [c for c in keep if c in topic.columns and c not in (value, log_time)]
    log = [F.col(log_time).alias(log_time_as)] if log_time in topic.columns else []
    # Of the texts that the parser takes for infinite numbers, only two are amounts.
    misspelt = (F.abs("_msg.amount") == float("inf")) & text.rlike(_MISSPELT_INFINITY)
    fields = {f: F.when(~F.col("_broken"), F.col(f"_msg.{f}")) for f in MESSAGE_FIELDS}
    fields["amount"] = F.when(~F.coalesce(misspelt, F.lit(False)), fields["amount"])
    return topic.select(*others, *log, F.col(value), payload_text(value).alias("_text")).select(
        "*", parsed.alias("_msg"), F.coalesce(broken, F.lit(False)).alias("_broken"),
    ).select(
        *others, *([log_time_as] if log else []), value, *[column.alias(f) for f, column in fields.items()],
        (F.col("_broken") | F.coalesce(F.col(f"_msg.{_CORRUPT}").isNotNull() | misspelt, F.lit(False))).alias("corrupt"),
    )


def event_time(text: Column | str = "timestamp") -> Column:
    """ISO-8601 text to a UTC instant; anything else gives null, never an error.

    Text without an offset is UTC.  An explicit ``Z`` is appended before the
    cast so the result does not depend on the session time zone.
    """
    col = F.col(text) if isinstance(text, str) else text
    with_zone = F.when(col.rlike(_HAS_OFFSET), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def parse_event_time(messages: DataFrame, text: str = "timestamp",
                     out: str = "transaction_timestamp") -> DataFrame:
    """Replace the payload's time text with the parsed event time."""
    return messages.withColumn(out, event_time(text)).drop(text)


def iso_utc_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` in UTC, the fraction dropped when zero.

    Formats in the session zone, which the jobs pin to UTC.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    frac = F.date_format(col, "SSSSSS")
    return F.concat(
        F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
    )


# A JSON string literal, as written by to_json.
_JSON_STRING = r'"(?:[^"\\]|\\.)*"'


def encode_messages(rows: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Add ``value``: the producer's UTF-8 JSON payload for each transaction row.

    Keys are the six message fields; nulls are written as JSON null.
    ``user_id`` is a JSON integer when its text is a plain decimal integer
    (digits without a leading zero), otherwise a JSON string, so parsing the
    payload gives back exactly the stored text.
    """
    payload = F.to_json(
        F.struct(
            F.col("transaction_id").cast("string").alias("transaction_id"),
            F.col("user_id").cast("string").alias("user_id"),
            F.col("amount").alias("amount"),
            F.col("product_category").alias("product_category"),
            iso_utc_text(ts).alias("timestamp"),
            F.col("ip_address").alias("ip_address"),
        ),
        {"ignoreNullFields": "false"},
    )
    numeric_user = F.regexp_replace(
        payload,
        r'^(\{"transaction_id":(?:null|' + _JSON_STRING + r'),"user_id":)"([1-9][0-9]*|0)"',
        "$1$2",
    )
    return rows.withColumn("value", numeric_user.cast("binary"))


def encode_alerts(rows: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Add ``value``: a JSON alert for a flagged transaction."""
    payload = F.to_json(
        F.struct(
            F.col("transaction_id"), F.col("user_id"), F.col("amount"),
            iso_utc_text(ts).alias("transaction_timestamp"), F.col("anomaly_type"),
        ),
        {"ignoreNullFields": "false"},
    )
    return rows.withColumn("value", payload.cast("binary"))


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("transaction_timestamp", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)


def parse_alerts(topic: DataFrame, value: str = "value") -> DataFrame:
    """Decode alert messages back into their fields."""
    msg = F.from_json(payload_text(value), ALERT_SCHEMA)
    return topic.select(
        msg.transaction_id.alias("transaction_id"), msg.user_id.alias("user_id"),
        msg.amount.alias("amount"), event_time(msg.transaction_timestamp).alias("transaction_timestamp"),
        msg.anomaly_type.alias("anomaly_type"),
    )
