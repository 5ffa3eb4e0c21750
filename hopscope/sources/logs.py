"""Parsers for chrony, w32tm and ping text logs. Malformed lines are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, expr, get, size, trim

from hopscope.functions.dates import TIME_PATTERN, parse_offset_timestamp
from hopscope.functions.numbers import (
    DECIMAL_PATTERN,
    UNIT_EXPONENTS,
    parse_duration_ns,
    parse_scaled_decimal,
)
from hopscope.functions.text import extract, null_unless_matches, tokens
from hopscope.functions.times import localize
from hopscope.operators.columns import with_columns_once
from hopscope.sources.readers import explode_lines
from hopscope.sources.tables import CLOCK_OFFSETS, DEVICE_RTTS

_SAMPLE_COLUMNS = (*CLOCK_OFFSETS.columns, *CLOCK_OFFSETS.provenance)

# A chrony line is a timestamp plus `sourcestats` and `sources` output. Shorter lines are missing
# a response.
_CHRONY_MIN_TOKENS = 11
_CHRONY_OFFSET_TOKEN = 7


def parse_chrony(logs: DataFrame) -> DataFrame:
    """Parse Linux chrony logs into one clock sample per valid line. Unparseable values are null."""
    lines = explode_lines(logs.filter("ostype = 'LINUX'"))
    lines = with_columns_once(lines, {"tokens": tokens("line")})
    lines = lines.filter(size("tokens") >= _CHRONY_MIN_TOKENS)
    samples = with_columns_once(
        lines.withColumn("bracketed", trim(extract("line", r"(?s)\A[^\[]*+\[(.*)\]"))),
        {
            "ts": parse_offset_timestamp(get("tokens", 0)),
            "offset_ns": parse_duration_ns(get("tokens", _CHRONY_OFFSET_TOKEN)),
            "offset2_ns": parse_duration_ns("bracketed"),
            "error_ns": parse_duration_ns(element_at("tokens", -1)),
        },
    )
    return samples.filter("ts is not null").selectExpr(*_SAMPLE_COLUMNS)


def parse_w32tm(logs: DataFrame, zone: str) -> DataFrame:
    """Parse Windows w32tm logs into one clock sample per valid stripchart line.

    Lines contain only a time of day, which is combined with the log date in time zone ``zone``.
    """
    lines = explode_lines(logs.filter("ostype = 'WINDOWS'")).filter(
        "not contains(line, 'error')"
    )
    lines = with_columns_once(
        lines,
        {
            "clock": extract("line", rf"\A({TIME_PATTERN}),"),
            "seconds": extract("line", f"o:({DECIMAL_PATTERN})s"),
        },
    )
    return (
        lines.filter("clock is not null and seconds is not null")
        .withColumns(
            {
                "ts": localize(expr("concat(string(log_date), ' ', clock)"), zone),
                "offset_ns": parse_scaled_decimal("seconds", UNIT_EXPONENTS["s"]),
                "offset2_ns": expr("bigint(null)"),
                "error_ns": expr("bigint(null)"),
            }
        )
        .selectExpr(*_SAMPLE_COLUMNS)
    )


def parse_clock_logs(logs: DataFrame, zone: str) -> DataFrame:
    """Parse clock samples from both log formats. Multiple samples may fall in the same second."""
    return parse_chrony(logs).unionByName(parse_w32tm(logs, zone))


def parse_ping_logs(logs: DataFrame) -> DataFrame:
    """Extract each reply line's round-trip time from its last ``time=X ms``, if X is numeric."""
    lines = with_columns_once(
        explode_lines(logs), {"millis": extract("line", r"(?s)\A.*time=([0-9.]*) ms")}
    )
    rtt_ms = null_unless_matches("millis", r"[0-9]++\.?[0-9]*+|\.[0-9]++")
    replies = with_columns_once(
        lines, {"rtt_ns": parse_scaled_decimal(rtt_ms, UNIT_EXPONENTS["ms"])}
    )
    output_cols = (
        name for name in DEVICE_RTTS.stored_columns if name in replies.columns
    )
    return replies.filter("rtt_ns is not null").select(*output_cols)
