"""Synthetic transactions for training and load tests, generated on executors.

Every value is a hash of ``(seed, row number, purpose)``, so the same ``n``
and ``seed`` give the same rows on any cluster layout, and ``spark.range``
spreads generation over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.schemas import CATEGORY_LEVELS

# Normal and planted amount bands of the producer.
NORMAL_BAND = (5.0, 1000.0)
PLANTED_BAND = (5000.0, 15000.0)
USER_RANGE = (1000, 9999)

# First octets left out of generated IPv4 addresses because they hold private,
# loopback, link-local, shared, documentation or other reserved ranges.
RESERVED_FIRST_OCTETS = (0, 10, 100, 127, 169, 172, 192, 198, 203)
PUBLIC_FIRST_OCTETS = tuple(o for o in range(1, 224) if o not in RESERVED_FIRST_OCTETS)


def uniform(seed: int, purpose: str, row: Column | str = "id") -> Column:
    """A uniform double in [0, 1) from a 53-bit slice of ``xxhash64``."""
    r = F.col(row) if isinstance(row, str) else row
    h = F.xxhash64(F.lit(seed), F.lit(purpose), r)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def pick(values: tuple, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def uuid4_text(seed: int, row: Column | str = "id") -> Column:
    """A version-4 UUID text from md5 of the seed and row number."""
    r = F.col(row) if isinstance(row, str) else row
    h = F.md5(F.concat_ws(":", F.lit("uuid"), F.lit(str(seed)), r.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )


def synthetic_transactions(spark: SparkSession, n: int | None = None, seed: int = 42,
                           anomaly_rate: float = 0.02, start: dt.datetime | None = None,
                           step_micros: int = 1_000_000, like: DataFrame | None = None,
                           partitions: int | None = None) -> DataFrame:
    """``n`` transactions with a ``planted`` label for about ``anomaly_rate`` of them.

    ``like`` (a history frame) supplies the defaults: ``n`` its row count and
    ``start`` its greatest timestamp.  Times rise by ``step_micros`` per row.
    """
    if like is not None and (n is None or start is None):
        stats = like.agg(F.count(F.lit(1)).alias("n"),
                         F.max(F.col("timestamp").try_cast("timestamp")).alias("t")).first()
        n = int(stats.n) if n is None else n
        start = stats.t if start is None else start
    if n is None:
        raise ValueError("n is required without a history frame")
    start = start or dt.datetime(2024, 1, 1)
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    planted = uniform(seed, "planted") < F.lit(anomaly_rate)
    lo_n, hi_n = NORMAL_BAND
    lo_p, hi_p = PLANTED_BAND
    amount = F.when(planted, F.lit(lo_p) + uniform(seed, "amount") * F.lit(hi_p - lo_p)).otherwise(
        F.lit(lo_n) + uniform(seed, "amount") * F.lit(hi_n - lo_n))
    octet = lambda name, lo, hi: (F.floor(uniform(seed, name) * (hi - lo + 1)) + lo).cast("int").cast("string")
    ip = F.concat_ws(".", pick(PUBLIC_FIRST_OCTETS, uniform(seed, "ip1")).cast("string"),
                     octet("ip2", 0, 255), octet("ip3", 0, 255), octet("ip4", 1, 254))
    start_micros = int((start.replace(tzinfo=dt.timezone.utc) if start.tzinfo is None else start).timestamp() * 1e6)
    lo_u, hi_u = USER_RANGE
    return rows.select(
        uuid4_text(seed).alias("transaction_id"),
        (F.floor(uniform(seed, "user") * (hi_u - lo_u + 1)) + lo_u).cast("long").alias("user_id"),
        F.round(amount, 2).alias("amount"),
        pick(CATEGORY_LEVELS, uniform(seed, "category")).alias("product_category"),
        F.timestamp_micros(F.lit(start_micros) + F.col("id") * F.lit(step_micros)).alias("transaction_timestamp"),
        ip.alias("ip_address"),
        planted.cast("int").alias("planted"),
    )
