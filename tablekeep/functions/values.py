"""Helpers for null handling, sort order and monetary totals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, desc_nulls_first, lit, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def ascending(column: str) -> Column:
    """Sort ascending with nulls last, the opposite of Spark's default null ordering."""
    return asc_nulls_last(column)


def descending(column: str) -> Column:
    """Sort descending with nulls first, the opposite of Spark's default null ordering."""
    return desc_nulls_first(column)


def is_true(condition: Column) -> Column:
    """Coalesce `condition` to false so that negating it does not drop rows where it is null."""
    return coalesce(condition, lit(False))


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*names, lit(None).cast("string"))
