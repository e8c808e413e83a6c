"""String predicates, value mappings and formatting helpers."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    length,
    lit,
    lower,
    raise_error,
    shiftright,
    trim,
    when,
)

# Size units, each 1024 times the previous one, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10_240


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or only spaces. Tabs and other whitespace count as content."""
    return length(trim(text)) == 0


def count_ignoring_case(array_col: Column, target: str) -> Column:
    """Count the array elements that equal `target` after lowercasing both. A null array gives 0."""
    target_lower = lower(lit(target))
    return coalesce(
        array_size(F.filter(array_col, lambda x: lower(x) == target_lower)), lit(0)
    )


def map_value(code: Column, mapping: Mapping) -> Column:
    """Look up `code` in a small mapping, returning null for unknown or null codes."""
    return coalesce(*(when(code == key, value) for key, value in mapping.items()))


def validate_enum(text: Column, allowed_values: Collection[str]) -> Column:
    """Return `text` if it is null or in `allowed_values`; otherwise fail the job."""
    error_message = concat(
        lit(f"expected one of {', '.join(allowed_values)} but found: "), text
    )
    return when(~text.isin(*allowed_values), raise_error(error_message)).otherwise(text)


def size_label(size: Column) -> Column:
    """Format a byte count as an integer in the smallest unit that keeps it below 10,240."""
    labels = []
    for power, unit in enumerate(SIZE_UNITS):
        scaled_size = shiftright(size.cast("bigint") + 1024**power // 2, 10 * power)
        label = concat(scaled_size.cast("string"), lit(f" {unit}"))
        labels.append(
            label
            if unit == SIZE_UNITS[-1]
            else when(scaled_size < SIZE_UNIT_LIMIT, label)
        )
    return coalesce(*labels)


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
