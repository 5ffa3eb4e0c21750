"""Diagnostic views of raw sightings, for debugging incomplete or inconsistent pings."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    lit,
    struct,
    when,
)

from hopscope.functions.numbers import seconds_text
from hopscope.functions.times import (
    format_local_timestamp,
    nanoseconds,
    ns_to_timestamp,
    truncate,
)
from hopscope.operators.dedup import first_arrivals
from hopscope.operators.filters import filter_by_probes
from hopscope.operators.ordering import (
    top_n_per_group,
    with_previous_value,
    with_row_number,
)
from hopscope.operators.quantiles import exact_median
from hopscope.operators.skew import join_summary
from hopscope.path import ALL_PROBES, LINK_KEY, PATH_PROBES, PING_KEY
from hopscope.session import materialize


def compute_probe_coverage(sightings: DataFrame) -> DataFrame:
    """Flag whether two, three or all four probes saw each ping, and list the missing path probes."""
    missing_probes_sql = ", ".join(
        f"if({probe}, null, '{probe}')" for probe in sorted(PATH_PROBES)
    )
    return (
        sightings.groupBy(*PING_KEY)
        .agg(*(expr(f"bool_or(probe = '{probe}') as {probe}") for probe in ALL_PROBES))
        .selectExpr(
            *PING_KEY,
            "core and cloudlet as at_two",
            "core and cloudlet and ue as at_three",
            "core and cloudlet and ue and xran as at_four",
            f"concat_ws(',', {missing_probes_sql}) as missing",
        )
    )


def filter_seen_by_all(sightings: DataFrame, probes: Sequence[str]) -> DataFrame:
    """Keep sightings from ``probes`` for pings that all of those probes saw.

    Most pings reach every probe, so this anti-joins against the small set that did not.
    """
    sightings = filter_by_probes(sightings, *probes)
    seen_flags = array(*(bool_or(col("probe") == probe) for probe in probes))
    missed = (
        sightings.groupBy(*PING_KEY)
        .agg(array_min(seen_flags).alias("by_all"))
        .filter("not by_all")
    )
    return join_summary(sightings, missed.select(*PING_KEY), PING_KEY, "left_anti")


def get_common_first_arrivals(sightings: DataFrame, probes: Sequence[str]) -> DataFrame:
    """Return the first arrival per link and the link count for pings seen by all ``probes``.

    Sightings are deduplicated first, so each ping's window contains one row per link.
    """
    ping_window = Window.partitionBy(*PING_KEY)
    seen_flags = array(
        *(F.max(col("probe") == probe).over(ping_window) for probe in probes)
    )
    projected = filter_by_probes(sightings, *probes).select(
        *PING_KEY, *LINK_KEY, "epoch_ns", "ingest_ts"
    )
    return (
        first_arrivals(projected)
        .withColumns(
            {
                "sightings": F.count("*").over(ping_window),
                "by_all": array_min(seen_flags),
            }
        )
        .filter("by_all")
        .select(*projected.columns, "sightings")
    )


def trace_sequence(sightings: DataFrame, sequence: str, timezone: str) -> DataFrame:
    """Return all sightings of a sequence number, numbered in capture order within each run."""
    traced = sightings.filter(col("sequence") == sequence).select(
        "run_id", *LINK_KEY, "epoch_ns"
    )
    traced = materialize(traced)
    start_times = traced.groupBy("run_id").agg(expr("min(epoch_ns) as first_ns"))
    numbered = with_row_number(
        traced, ["run_id"], ["epoch_ns", *LINK_KEY], "sighting_no"
    )
    return join_summary(numbered, start_times, ["run_id"]).select(
        "run_id",
        "sighting_no",
        *LINK_KEY,
        "epoch_ns",
        expr("epoch_ns - first_ns as since_first_ns"),
        format_local_timestamp(ns_to_timestamp("epoch_ns"), timezone).alias("htime"),
    )


def build_timeline(
    sightings: DataFrame, probes: Sequence[str], resolution: timedelta
) -> DataFrame:
    """Bucket each device's sightings by ingestion time, with one capture-time column per probe.

    ``sequence`` comes from the first of ``probes`` that has a row in the bucket.
    """
    sighting_struct = struct("ingest_ts", "epoch_ns", "sequence")
    return (
        filter_by_probes(sightings, *probes)
        .groupBy("device_id", truncate("ingest_ts", resolution).alias("arrived"))
        .agg(
            *(
                F.min(when(col("probe") == probe, sighting_struct)).alias(probe)
                for probe in probes
            )
        )
        .select(
            "device_id",
            "arrived",
            coalesce(*(f"{probe}.sequence" for probe in probes)).alias("sequence"),
            *(col(f"{probe}.epoch_ns").alias(f"{probe}_epoch_ns") for probe in probes),
        )
    )


def compute_pair_delays(sightings: DataFrame) -> DataFrame:
    """Compute each ping's pairwise delays between the four probes, using their first arrivals."""
    first_arrival_exprs = (
        expr(
            f"min(if(probe = '{probe}', struct(ingest_ts, epoch_ns), null)).epoch_ns as {probe}"
        )
        for probe in ALL_PROBES
    )
    pairs = [f"'{a}', '{b}', {a} - {b}" for a, b in combinations(ALL_PROBES, 2)]
    return (
        sightings.groupBy(*PING_KEY)
        .agg(*first_arrival_exprs)
        .selectExpr(
            *PING_KEY,
            f"stack({len(pairs)}, {', '.join(pairs)}) (probe_a, probe_b, delay_ns)",
        )
        .filter("delay_ns is not null")
    )


def short_gaps(sightings: DataFrame, threshold: timedelta) -> DataFrame:
    """Count capture-time gaps below ``threshold`` between a device's consecutive arrivals, per link."""
    partition_by = ["device_id", *LINK_KEY]
    order_by = ["ingest_ts", "epoch_ns"]
    lagged = with_previous_value(
        sightings.select(*partition_by, *order_by),
        partition_by,
        order_by,
        "epoch_ns",
        "before",
    )
    gap = expr("epoch_ns - before")
    counts = materialize(
        lagged.filter("before is not null")
        .groupBy(*LINK_KEY, when(gap < nanoseconds(threshold), gap).alias("short_gap"))
        .count()
    )
    totals = counts.groupBy(*LINK_KEY).agg(expr("sum(count) as gaps"))
    return (
        exact_median(counts, LINK_KEY, "short_gap", weight="count")
        .join(totals, list(LINK_KEY))
        .selectExpr(
            *LINK_KEY, "gaps", "samples as short_gaps", "median as median_gap_ns"
        )
    )


def interleave_sightings(sightings: DataFrame, probes: Sequence[str]) -> DataFrame:
    """Return sightings of pings seen by all ``probes``, numbered in capture order."""
    common_sightings = filter_seen_by_all(
        sightings.select(*PING_KEY, *LINK_KEY, "epoch_ns"), probes
    )
    order_by = ["epoch_ns", desc("probe"), *PING_KEY, "src", "dst"]
    return with_row_number(common_sightings, [], order_by, "row_no", hot=True).select(
        "row_no",
        "probe",
        *PING_KEY,
        "src",
        "dst",
        seconds_text("epoch_ns").alias("epoch_text"),
    )


def value_counts(sightings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count sightings and runs for each column's distinct values, numbered in sort order."""
    cast_exprs = (f"string({name}) as {name}" for name in columns)
    counts = (
        sightings.selectExpr("run_id as _run", *cast_exprs)
        .unpivot("_run", list(columns), "column_name", "value_text")
        .filter("value_text is not null")
        .groupBy("column_name", "value_text")
        .agg(expr("count(*) as sightings"), expr("count(distinct _run) as runs"))
    )
    numbered = with_row_number(
        counts, ["column_name"], ["value_text"], "value_no", hot=True
    )
    return numbered.select("column_name", "value_text", "value_no", "sightings", "runs")


def ends(sightings: DataFrame, count: int) -> DataFrame:
    """Return each probe's first and last ``count`` sightings, with the tail numbered in reverse."""
    order_by = ["epoch_ns", *PING_KEY, "src", "dst"]
    head, tail = (
        top_n_per_group(
            sightings, ["probe"], [sort_fn(name) for name in order_by], count, "row_no"
        ).select("probe", lit(side).alias("side"), "row_no", *order_by)
        for side, sort_fn in (("head", asc), ("tail", desc))
    )
    return head.unionByName(tail)


def build_step_series(step_times: DataFrame, step: int) -> DataFrame:
    """Build a numbered series per device for the hop ending at ``step``, using ``e0`` to ``e7``."""
    points = materialize(
        step_times.selectExpr(
            *PING_KEY,
            "device_id",
            f"e{step} as epoch_ns",
            f"e{step} - e{step - 1} as delta_ns",
        )
    )
    return with_row_number(
        points, ["device_id"], ["epoch_ns", *PING_KEY], "point_no"
    ).select(
        *PING_KEY,
        "device_id",
        "point_no",
        ns_to_timestamp("epoch_ns").alias("ts"),
        "delta_ns",
    )
