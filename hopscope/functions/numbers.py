"""Exact integer arithmetic, and exact conversion between decimal strings and nanoseconds."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expm1,
    expr,
    floor,
    length,
    lit,
    log1p,
    lpad,
    pmod,
    rpad,
    rtrim,
    signum,
    substr,
    substring_index,
    try_element_at,
    when,
)

DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# Power of ten that converts each unit to nanoseconds.
UNIT_EXPONENTS = {"ns": 0, "us": 3, "ms": 6, "s": 9}


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` without converting to floating point."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def log_bin(value: Column | str, resolution: int) -> Column:
    """Return an order-preserving bin index, with a relative bin width of about ``1 / resolution``.

    The full 64-bit range maps to fewer than ``90 * resolution`` bins.
    """
    return (signum(value) * floor(log1p(F.abs(value)) * resolution)).cast("int")


def log_bin_midpoint(bin_index: Column | str, resolution: int) -> Column:
    """Return the log-scale midpoint of a :func:`log_bin` bin, rounded to an integer."""
    magnitude = expm1((F.abs(bin_index) + 0.5) / resolution)
    return F.round(signum(bin_index) * magnitude).cast("bigint")


def parse_scaled_decimal(text: Column | str, scale: Column | int) -> Column:
    """Parse a decimal string, multiply it by ``10 ** scale`` and truncate toward zero.

    Returns null on 64-bit overflow. The decimal point is shifted within the string, so no
    precision is lost regardless of the number's length.
    """
    integer_part = substring_index(text, ".", 1)
    fractional_part = rpad(substr(text, length(integer_part) + 2), scale, "0")
    return concat(integer_part, fractional_part).try_cast("bigint")


def parse_duration_ns(text: Column | str) -> Column:
    """Parse a duration such as ``+179us`` or ``-0.5s`` into nanoseconds, or null if invalid."""
    is_duration = as_column(text).rlike(
        rf"\A{DECIMAL_PATTERN}(?:{'|'.join(UNIT_EXPONENTS)})\z"
    )
    number = rtrim(text, lit("".join(UNIT_EXPONENTS)))
    unit = substr(text, length(number) + 1)
    exponents = expr(f"map{tuple(chain.from_iterable(UNIT_EXPONENTS.items()))}")
    return when(
        is_duration, parse_scaled_decimal(number, try_element_at(exponents, unit))
    )


def seconds_text(ns: Column | str) -> Column:
    """Format nanoseconds as seconds with nine decimal places."""
    abs_ns = F.abs(ns)
    return concat(
        when(as_column(ns) < 0, "-").otherwise(""),
        floor_div(abs_ns, 10**9).cast("string"),
        lit("."),
        lpad((abs_ns % 10**9).cast("string"), 9, "0"),
    )
