"""Casts to integer and decimal types. Values are rounded half away from zero, then range-checked."""

import re

INTEGER_TYPE = re.compile(
    r"(tiny|small|big)?int|byte|short|integer|long", re.IGNORECASE
)
DECIMAL_TYPE = re.compile(r"(dec|decimal|numeric)\s*(\(.*\))?", re.IGNORECASE)
# Casting to a decimal rounds, while casting to an integer truncates. This decimal covers every integer type's range.
WIDE_INTEGER_TYPE = "decimal(20,0)"


def is_integer(sql_type: str) -> bool:
    return bool(INTEGER_TYPE.fullmatch(sql_type))


def is_exact_numeric(sql_type: str) -> bool:
    """Return whether `sql_type` is an integer or decimal type."""
    return is_integer(sql_type) or bool(DECIMAL_TYPE.fullmatch(sql_type))


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts a value or its string form to a primitive type, yielding null if invalid or out of range."""
    rounded = (
        f"try_cast({expr} AS {WIDE_INTEGER_TYPE})" if is_integer(sql_type) else expr
    )
    return f"try_cast({rounded} AS {sql_type})"


def assignment_cast_sql(expr: str, source_type: str, sql_type: str) -> str:
    """Build SQL that casts to any type, rounding like `try_cast_sql`. Values that do not fit raise in ANSI mode."""
    is_fractional = source_type in ("float", "double") or DECIMAL_TYPE.fullmatch(
        source_type
    )
    return f"CAST({f'round({expr})' if is_fractional and is_integer(sql_type) else expr} AS {sql_type})"
