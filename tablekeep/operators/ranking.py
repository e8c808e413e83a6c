"""Select the first, latest or top-k rows, globally or per key.

Each operator reduces rows map-side before the shuffle, so a hot key costs no more than any
other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order` values for each key. Null keys form their own group."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order` values (e.g. timestamp, then id) for each key."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with `rank_no` prepended. The limit applies before the ranking window."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows by `order` for each key, with their `rank_no`.

    Spark plans this as a group limit on both sides of the shuffle, for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def lowest(rows: DataFrame, column: str):
    """Return the column's minimum as a Python value, or None if it has no non-null values."""
    return rows.agg(F.min(column)).first()[0]


def highest(rows: DataFrame, column: str):
    """Return the column's maximum as a Python value, or None if it has no non-null values."""
    return rows.agg(F.max(column)).first()[0]
