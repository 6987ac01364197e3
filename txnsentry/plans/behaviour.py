"""What a user did before each transaction, and a forest that sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
BEHAVIOUR_FEATURES = ["amount", "amount_ratio", "past_hour"]


def add_user_history(rows: DataFrame, slice_hours: int = 6) -> DataFrame:
    """Add ``amount_ratio`` and ``past_hour`` from the same user's strictly earlier rows.

    ``amount_ratio`` is the amount over the mean of all earlier amounts, or 1 without
    any or with a mean of 0; ``past_hour`` counts earlier rows at most an hour older.
    Rows at the same instant aren't earlier.  Rows without a user or time have no
    earlier rows.

    Each user's rows are cut into slices of ``slice_hours``, so that the busiest user is
    spread over many tasks.  Slices pass on their totals, and rows of a slice's last
    hour are repeated in the next one, where they only count towards ``past_hour``.
    """
    length = slice_hours * HOUR * 1_000_000
    known = F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    timed = rows.where(known).withColumns({
        "_at": F.unix_micros("transaction_timestamp"), "_cents": (F.col("amount").cast("decimal(20,2)") * 100).cast("long"), "_own": F.lit(True)})
    timed = timed.withColumn("_slice", F.floor(F.col("_at") / F.lit(length)))
    per_slice = timed.groupBy("user_id", "_slice").agg(F.sum("_cents").alias("_sum"), F.count("_cents").alias("_n"))
    before = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select("user_id", "_slice", F.sum("_sum").over(before).alias("_sum"), F.sum("_n").over(before).alias("_n"))

    late = timed.where(F.col("_at") >= (F.col("_slice") + 1) * length - HOUR * 1_000_000)
    late = late.withColumn("_slice", F.col("_slice") + 1).withColumn("_own", F.lit(False))
    order = Window.partitionBy("user_id", "_slice").orderBy("_at")
    earlier, recent = order.rangeBetween(Window.unboundedPreceding, -1), order.rangeBetween(-HOUR * 1_000_000, -1)
    counted = timed.unionByName(late).withColumns({
        "_here": F.sum(F.when(F.col("_own"), F.col("_cents"))).over(earlier), "_rows": F.count(F.when(F.col("_own"), F.col("_cents"))).over(earlier),
        "past_hour": F.count(F.lit(1)).over(recent)}).where("_own")
    total = F.coalesce("_here", F.lit(0)) + F.coalesce("_sum", F.lit(0))
    ratio = F.when(total != 0, F.col("amount").cast("double") / (total / 100 / (F.col("_rows") + F.coalesce("_n", F.lit(0)))))
    done = counted.join(carried, ["user_id", "_slice"], "left").withColumn("amount_ratio", F.coalesce(ratio, F.lit(1.0)))
    alone = rows.where(~known).withColumns({"amount_ratio": F.lit(1.0), "past_hour": F.lit(0).cast("long")})
    return done.select(*rows.columns, "amount_ratio", "past_hour").unionByName(alone)
