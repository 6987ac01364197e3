"""Feature manifest, one-hot encoding and feature layout for the forest.

The manifest is the ordered list of model inputs: the numeric column first,
then ``<column>_<level>`` for every distinct level except the first in
code-point order (the dropped baseline).  Encoding is plain column
expressions, so it runs JVM-side in batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC = "amount"
CATEGORY = "product_category"
REQUIRED = (NUMERIC, CATEGORY)


class MissingColumnsError(ValueError):
    """Raised when required input columns are absent."""


def select_features(history: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Keep only the required feature columns, failing with every missing name."""
    present = list(history.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(
            f"missing required columns: {missing}; available columns: {present}"
        )
    return history.select(*required)


def fit_feature_manifest(history: DataFrame, numeric: str = NUMERIC,
                         category: str = CATEGORY) -> DataFrame:
    """The manifest as a DataFrame ``(position, feature)``.

    Levels are the distinct non-null values of ``category`` (a partial
    aggregate, so only the vocabulary is shuffled), ranked by code point; the
    first is the baseline and gets no indicator.
    """
    levels = history.where(F.col(category).isNotNull()).select(F.col(category).alias("level")).distinct()
    # The window covers the vocabulary only: one row per level.
    ranked = levels.withColumn("rank", F.row_number().over(Window.orderBy("level")))
    indicators = ranked.where(F.col("rank") > 1).select(
        F.col("rank").cast("int").alias("position"),
        F.concat(F.lit(f"{category}_"), F.col("level")).alias("feature"),
    )
    first = history.sparkSession.createDataFrame([(1, numeric)], "position int, feature string")
    return first.unionByName(indicators)


def manifest_list(manifest: DataFrame) -> list[str]:
    """The manifest's features in position order (the vocabulary is small)."""
    return [r.feature for r in manifest.orderBy("position").collect()]


def category_levels(features: Sequence[str], category: str = CATEGORY) -> list[tuple[str, str]]:
    """``(feature name, level)`` for each indicator feature, in manifest order."""
    prefix = f"{category}_"
    return [(f, f[len(prefix):]) for f in features if f.startswith(prefix)]


def indicator(level: str, category: str = CATEGORY, ignore_category: bool = False) -> Column:
    """1.0 when the category equals ``level`` exactly, else 0.0 (null included)."""
    if ignore_category:
        return F.lit(0.0)
    return F.when(F.col(category) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))


def feature_columns(features: Sequence[str], available: Sequence[str], numeric: str = NUMERIC,
                    category: str = CATEGORY, ignore_category: bool = False) -> list[Column]:
    """One double column per manifest feature, in order.

    ``numeric`` is cast to double; indicators come from ``category``; a
    feature with no source column is 0.0.
    """
    prefix = f"{category}_"
    cols = []
    for name in features:
        if name == numeric and numeric in available:
            col = F.col(numeric).cast("double")
        elif name.startswith(prefix) and category in available:
            col = indicator(name[len(prefix):], category, ignore_category)
        elif name in available:
            col = F.col(name).cast("double")
        else:
            col = F.lit(0.0)
        cols.append(col.alias(name))
    return cols


def one_hot_encode(df: DataFrame, features: Sequence[str], category: str = CATEGORY,
                   ignore_category: bool = False) -> DataFrame:
    """Add one indicator column per category feature of the manifest."""
    levels = category_levels(features, category)
    return df.withColumns(
        {name: indicator(level, category, ignore_category) for name, level in levels}
    )


def align_features(df: DataFrame, features: Sequence[str], out: str = "features",
                   numeric: str = NUMERIC, category: str = CATEGORY,
                   ignore_category: bool = False) -> DataFrame:
    """Add ``out``: an array of doubles in manifest order, absent features 0.0."""
    cols = feature_columns(features, df.columns, numeric, category, ignore_category)
    return df.withColumn(out, F.array(*cols) if cols else F.array().cast("array<double>"))


# The manifest in plain SQL (DuckDB dialect), as a cross-check.
FEATURE_MANIFEST_SQL = """
SELECT 1 AS position, 'amount' AS feature
UNION ALL
SELECT CAST(rn AS INTEGER) AS position, 'product_category_' || product_category AS feature
FROM (SELECT product_category, row_number() OVER (ORDER BY product_category) AS rn
      FROM (SELECT DISTINCT product_category FROM txn_history WHERE product_category IS NOT NULL))
WHERE rn > 1
"""

SELECT_FEATURES_SQL = "SELECT amount, product_category FROM txn_history"
