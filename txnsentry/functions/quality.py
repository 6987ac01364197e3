"""Table constraints as row-level checks.

Spark's Parquet tables enforce no primary key, no ``NOT NULL`` and no column
width, so each stored-table rule becomes a column expression that names the
first failing check for a row.  A bad row is routed to a quarantine with its
reason and never stops its neighbours.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.schemas import DEFAULT_ANOMALY_TYPE, TABLE_COLUMNS, TRANSACTIONS_TABLE

# Required fields of the transactions table, in check order.
NOT_NULL = ("transaction_id", "user_id", "amount", "transaction_timestamp")
# Stored widths in characters (code points), in check order.
MAX_LENGTHS = (("transaction_id", 255), ("user_id", 100), ("product_category", 100), ("ip_address", 50))
# Largest magnitude a DECIMAL(10,2) holds.
AMOUNT_TYPE = "decimal(10,2)"

# Order of arrival used to pick the first of several messages with one id.
ARRIVAL_ORDER = ("log_timestamp", "partition", "offset")


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, else null."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def not_null_failure(columns: Sequence[str] = NOT_NULL) -> Column:
    """First required column that is null (NaN and the empty string are values)."""
    return first_failure([(c, F.col(c).isNull()) for c in columns])


def length_failure(limits: Sequence[tuple[str, int]] = MAX_LENGTHS) -> Column:
    """First text column longer than its width; null values pass."""
    return first_failure([(c, F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))) for c, n in limits])


def check_not_null(df: DataFrame, columns: Sequence[str] = NOT_NULL) -> DataFrame:
    """Add ``failed_column`` (first null required column) and ``passed``."""
    return df.withColumn("failed_column", not_null_failure(columns)).withColumn(
        "passed", F.col("failed_column").isNull())


def check_lengths(df: DataFrame, limits: Sequence[tuple[str, int]] = MAX_LENGTHS) -> DataFrame:
    """Add ``failed_column`` (first over-long column) and ``passed``."""
    return df.withColumn("failed_column", length_failure(limits)).withColumn(
        "passed", F.col("failed_column").isNull())


def stored_amount(amount: Column | str = "amount") -> Column:
    """The amount as ``DECIMAL(10,2)``: rounded half away from zero from its
    shortest decimal text (so 1.005 gives 1.01); null when it is not finite
    or does not fit."""
    a = F.col(amount) if isinstance(amount, str) else amount
    d = a.cast("double")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    exact = d.cast("string").try_cast("decimal(38,20)")
    return F.when(finite, F.round(exact, 2).try_cast(AMOUNT_TYPE))


def coerce_amount(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Add ``amount_stored`` and ``passed`` for rows with a non-null amount."""
    return (
        df.where(F.col(amount).isNotNull())
        .withColumn("amount_stored", stored_amount(amount))
        .withColumn("passed", F.col("amount_stored").isNotNull())
    )


def _dedupe_key(candidate: Column, key: str) -> Column:
    """Window key that groups candidates by id and leaves every other row alone.

    Non-candidates (including null ids) get a key unique to their row, so a
    hot null or invalid id never lands in one task.
    """
    return F.when(candidate, F.concat(F.lit("1"), F.col(key))).otherwise(
        F.concat(F.lit("0"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"))
    )


def primary_key_kept(df: DataFrame, existing_keys: DataFrame | None, candidate: Column,
                     key: str = "transaction_id", order: Sequence[str] = ARRIVAL_ORDER,
                     out: str = "kept") -> DataFrame:
    """Add ``out``: true for the first candidate of each id not yet stored.

    ``existing_keys`` holds one column ``key`` (ids already stored; they
    always win).  The window and the lookup share the shuffle on the id.
    """
    marked = df.withColumn("_candidate", candidate).withColumn("_dk", _dedupe_key(F.col("_candidate"), key))
    if existing_keys is not None:
        stored = existing_keys.select(F.concat(F.lit("1"), F.col(key)).alias("_dk")).distinct().withColumn(
            "_stored", F.lit(True))
        marked = marked.join(stored, "_dk", "left")
    else:
        marked = marked.withColumn("_stored", F.lit(False))
    w = Window.partitionBy("_dk").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    ranked = marked.withColumn("_rn", F.row_number().over(w))
    return ranked.withColumn(
        out, F.col("_candidate") & (F.col("_rn") == 1) & ~F.coalesce(F.col("_stored"), F.lit(False))
    ).drop("_candidate", "_dk", "_stored", "_rn")


def quality_columns(df: DataFrame) -> DataFrame:
    """Add the three row checks ``_nn``, ``_len`` and ``amount_stored``, and ``_early``, the first that fails."""
    early = (
        F.when(F.col("_nn").isNotNull(), F.lit("not_null"))
        .when(F.col("_len").isNotNull(), F.lit("too_long"))
        .when(F.col("amount_stored").isNull(), F.lit("bad_amount"))
    )
    return df.withColumns(
        {"_nn": not_null_failure(), "_len": length_failure(), "amount_stored": stored_amount("amount")}
    ).withColumn("_early", early)


def enforce_primary_key(valid: DataFrame, existing_keys: DataFrame | None,
                        key: str = "transaction_id") -> DataFrame:
    """Add ``kept`` to rows that already passed the other checks."""
    return primary_key_kept(valid, existing_keys, F.lit(True), key)


def quarantine(messages: DataFrame, existing_keys: DataFrame | None, split: bool = False) -> DataFrame:
    """Route every message: add ``status``, ``reason``, ``failed_column``, ``amount_stored``.

    ``reason`` is the first failing check: ``not_null``, ``too_long``,
    ``bad_amount`` or ``duplicate_key``; stored rows have null reason.

    Only rows passing the first three checks need the shuffle on the id.
    With ``split`` (for a cached input) the others bypass it; otherwise they
    ride along under keys of their own, so the input is computed once.  An input
    that already has its ``quality_columns`` isn't checked again.
    """
    checked = messages if "_early" in messages.columns else quality_columns(messages)
    if split:
        candidates = primary_key_kept(checked.where(F.col("_early").isNull()), existing_keys, F.lit(True))
        others = checked.where(F.col("_early").isNotNull()).withColumn("kept", F.lit(False))
        keyed = candidates.unionByName(others)
    else:
        keyed = primary_key_kept(checked, existing_keys, F.col("_early").isNull())
    return with_outcomes(keyed)


def with_outcomes(keyed: DataFrame) -> DataFrame:
    """Name the outcome of rows that have their ``quality_columns`` and ``kept``, false for a repeated id."""
    reason = F.coalesce(F.col("_early"), F.when(~F.col("kept"), F.lit("duplicate_key")))
    return keyed.select(
        *[c for c in keyed.columns if c not in ("_nn", "_len", "_early", "kept")],
        F.when(reason.isNull(), F.lit("stored")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("_nn"), F.col("_len")).alias("failed_column"),
    )


def shared_numbers(candidates: DataFrame, existing_keys: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The ``key_number`` of each candidate id that other candidates or the stored ids have too.

    Ids are compared by 64-bit numbers, so a few others may be listed with them.
    """
    numbers = [rows.select(key_number(key).alias("_number"), F.lit(new).alias("_new"))
               for rows, new in ((candidates, 1), (existing_keys, 0))]
    counted = numbers[0].unionByName(numbers[1]).groupBy("_number").agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
    return counted.where("_n > 1 AND _new = 1").select("_number")


def key_number(key: str = "transaction_id") -> Column:
    """A 64-bit number for an id, cheaper to group by than its text."""
    return F.xxhash64(F.col(key))


def apply_defaults(df: DataFrame, table: str = TRANSACTIONS_TABLE,
                   now: dt.datetime | None = None) -> DataFrame:
    """Fill columns the writer omitted with the table's defaults.

    A column that is present, even holding nulls, is left alone.
    """
    fills = {}
    for col in TABLE_COLUMNS[table]:
        if col.default is None or col.name in df.columns:
            continue
        if col.default == "now":
            fills[col.name] = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        else:
            fills[col.name] = F.lit(col.default)
    return df.withColumns(fills) if fills else df


__all__ = [
    "DEFAULT_ANOMALY_TYPE", "NOT_NULL", "MAX_LENGTHS", "check_not_null", "check_lengths",
    "coerce_amount", "enforce_primary_key", "quarantine", "apply_defaults", "stored_amount",
]
