"""Aggregate sightings into pings and their hops.

The *strict* rule keeps the first arrival on each link, and treats a ping as complete if that leaves
exactly one sighting for each of the eight steps and no others. The *lenient* rule takes the
earliest capture of each step and ignores all other sightings.

Each rule is a single aggregation with fixed-size state per ping. Sightings are therefore partially
aggregated before the only shuffle, and memory use per ping does not grow with the number of
duplicates. The streaming jobs use the same aggregates.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when, xxhash64

from hopscope.functions.numbers import floor_div
from hopscope.functions.times import nanoseconds
from hopscope.operators.filters import filter_by_probes
from hopscope.operators.labels import with_step
from hopscope.path import (
    ALL_STEPS_MASK,
    HOP_COLUMNS,
    LINK_KEY,
    PATH_PROBES,
    PING_KEY,
    RADIO_PROBE,
    STEPS,
)

# Sightings are compared in this field order. A numeric array is cheaper to aggregate than a struct.
_SIGHTING_ARRAY = "array(link, unix_micros(ingest_ts), epoch_ns, device_id)"
_LINK, _EPOCH, _DEVICE = 0, 2, 3

# Each aggregate is a min or a max, so partial results can be merged with the same function.
# A step was seen on a single link if its minimum and maximum link hashes are equal.
_PING_AGGREGATES = {
    **{f"first{n}": ("min", f"if(step = {n}, {_SIGHTING_ARRAY}, null)") for n in STEPS},
    **{f"link{n}": ("max", f"if(step = {n}, link, null)") for n in STEPS},
    "has_stray": ("max", "step is null"),
    "first_ns": ("min", "epoch_ns"),
    "last_ns": ("max", "epoch_ns"),
}
_HAS_MISSING_OR_EXTRA = f"step_mask != {ALL_STEPS_MASK} or sightings != {len(STEPS)}"

IS_COMPLETE = " and ".join(
    ["not has_stray", *(f"first{n}[{_LINK}] = link{n}" for n in STEPS)]
)
STEP_MASK = (
    f"bit_or(if(step between {STEPS[0]} and {STEPS[-1]}, shiftleft(1, step), 0))"
)
AT_ALL_PROBES = " and ".join(f"bool_or(probe = '{probe}')" for probe in PATH_PROBES)


def filter_path_probes(sightings: DataFrame) -> DataFrame:
    """Keep sightings from the three probes that capture the path's steps."""
    return filter_by_probes(sightings, *PATH_PROBES)


def prepare_for_aggregation(sightings: DataFrame, topology: DataFrame) -> DataFrame:
    """Filter to the path probes and add ``step`` and a link hash for :func:`ping_aggregates`."""
    return with_step(filter_path_probes(sightings), topology).withColumn(
        "link", xxhash64(*LINK_KEY)
    )


def ping_aggregates() -> list[Column]:
    """Return the per-ping aggregate expressions required by :func:`to_complete_hops`."""
    return [
        F.expr(f"{agg_func}({expr}) as {name}")
        for name, (agg_func, expr) in _PING_AGGREGATES.items()
    ]


def diagnostic_aggregates() -> list[Column]:
    """Return extra aggregates that let :func:`filter_incomplete_with_reason` use the same pass."""
    return [
        F.expr(f"{STEP_MASK} as step_mask"),
        F.expr(f"{AT_ALL_PROBES} as at_all_probes"),
        # These sets grow with a ping's distinct links, not with its sightings.
        F.expr("size(collect_set(link)) as sightings"),
        F.expr("size(collect_set(if(step is null, link, null))) as strays"),
    ]


def to_complete_hops(aggregated_pings: DataFrame) -> DataFrame:
    """Keep the strictly complete pings and convert their aggregates to hops."""
    step_times = aggregated_pings.filter(IS_COMPLETE).selectExpr(
        *(name for name in aggregated_pings.columns if name not in _PING_AGGREGATES),
        f"first0[{_DEVICE}] as device_id",
        *(f"first{n}[{_EPOCH}] as e{n}" for n in STEPS),
    )
    return to_hops(step_times)


def to_hops(step_times: DataFrame) -> DataFrame:
    """Replace the step times ``e0`` to ``e7`` with the start, end, RTT and seven hop latencies."""
    last_step = STEPS[-1]
    return step_times.selectExpr(
        "*",
        "e0 as start_ns",
        f"e{last_step} as end_ns",
        f"e{last_step} - e0 as rtt_ns",
        *(f"e{n + 1} - e{n} as {hop}" for n, hop in enumerate(HOP_COLUMNS)),
    ).drop(*(f"e{n}" for n in STEPS))


def get_complete_pings(
    sightings: DataFrame, topology: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Return one row of uncorrected hops per strictly complete ping.

    Sightings are grouped by ``extra_keys`` in addition to the ping key.
    """
    grouped_sightings = prepare_for_aggregation(sightings, topology).groupBy(
        *PING_KEY, *extra_keys
    )
    return to_complete_hops(grouped_sightings.agg(*ping_aggregates()))


def get_complete_ping_sessions(
    sightings: DataFrame, topology: DataFrame, gap: timedelta
) -> DataFrame:
    """Like :func:`get_complete_pings`, but inactivity exceeding ``gap`` starts a new ``use_no``."""
    return to_complete_hops(
        aggregate_ping_sessions(
            prepare_for_aggregation(sightings, topology), gap, "epoch_ns", {}
        )
    )


def aggregate_ping_sessions(
    df: DataFrame, gap: timedelta, time_col: str, count_conditions: Mapping[str, str]
) -> DataFrame:
    """Aggregate each session (``use_no``) of a ping key, with a row count per named SQL condition.

    Rows whose ``time_col`` falls in the same bucket of length ``gap`` always share a session. They
    are pre-aggregated, so the sessionization window sees one row per bucket regardless of the
    number of sightings. Buckets with no ``epoch_ns`` are dropped.
    """
    gap_ns = nanoseconds(gap)
    count_exprs = (
        F.expr(f"count_if({condition}) as {name}")
        for name, condition in count_conditions.items()
    )
    buckets = df.groupBy(*PING_KEY, floor_div(time_col, gap_ns).alias("slot")).agg(
        *ping_aggregates(), *count_exprs
    )
    window = Window.partitionBy(*PING_KEY).orderBy("slot")
    is_same_session = col("first_ns") - lag("last_ns").over(window) <= gap_ns
    merge_funcs = {
        name: agg_func for name, (agg_func, _) in _PING_AGGREGATES.items()
    } | dict.fromkeys(count_conditions, "sum")
    return (
        buckets.filter("first_ns is not null")
        .withColumn("opens_use", when(is_same_session, 0).otherwise(1))
        .withColumn("use_no", F.sum("opens_use").over(window).cast("int"))
        .groupBy(*PING_KEY, "use_no")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) as {name}")
                for name, agg_func in merge_funcs.items()
            )
        )
    )


def get_incomplete_pings(sightings: DataFrame, topology: DataFrame) -> DataFrame:
    """Return one row per ping excluded by :func:`get_complete_pings`, with the reason."""
    links = (
        filter_path_probes(sightings)
        .groupBy(*PING_KEY, *LINK_KEY)
        .agg(F.expr("min(epoch_ns) as epoch_ns"), F.expr("min(ingest_ts) as ingest_ts"))
        .join(topology, list(LINK_KEY), "left")
    )
    pings = links.groupBy(*PING_KEY).agg(
        F.expr("min(epoch_ns) as first_ns"),
        F.expr("min(ingest_ts) as first_ingest_ts"),
        F.expr(f"{STEP_MASK} as step_mask"),
        F.expr("count(*) as sightings"),
        F.expr("count_if(step is null) as strays"),
        F.expr(f"{AT_ALL_PROBES} as at_all_probes"),
    )
    return filter_incomplete_with_reason(pings)


def with_incomplete_reason(pings: DataFrame) -> DataFrame:
    """Add an incomplete ping's ``reason`` from ``at_all_probes``, ``step_mask`` and ``sightings``."""
    reason = f"""case
        when not ({_HAS_MISSING_OR_EXTRA}) then null
        when not at_all_probes then 'missing_probe'
        when step_mask != {ALL_STEPS_MASK} then 'missing_step'
        else 'extra_rows' end"""
    return pings.withColumn("reason", F.expr(reason)).drop("at_all_probes")


def filter_incomplete_with_reason(pings: DataFrame) -> DataFrame:
    """Keep the incomplete pings and label them using :func:`with_incomplete_reason`."""
    return with_incomplete_reason(pings.filter(_HAS_MISSING_OR_EXTRA))


def split_radio_hops(sightings: DataFrame, topology: DataFrame) -> DataFrame:
    """Split each radio hop at the base station, for pings the radio probe saw in both directions.

    That probe captures the links of steps 1 and 6 from the opposite end. Each result sums an uplink
    and a downlink component, so the offsets of all three clocks cancel out.
    """
    path_links = filter_path_probes(topology).filter("step in (0, 1, 6, 7)")
    base_station_links = filter_by_probes(path_links, "core").withColumn(
        "probe", lit(RADIO_PROBE)
    )
    labeled_sightings = with_step(
        sightings, path_links.unionByName(base_station_links), "inner"
    )

    def rtt_expr(probe: str, request_step: int, reply_step: int) -> Column:
        request_time, reply_time = (
            f"min(if(probe = '{probe}' and step = {n}, epoch_ns, null))"
            for n in (request_step, reply_step)
        )
        return F.expr(f"{reply_time} - {request_time} as at_{probe}")

    return (
        labeled_sightings.groupBy(*PING_KEY)
        .agg(rtt_expr("ue", 0, 7), rtt_expr(RADIO_PROBE, 1, 6), rtt_expr("core", 1, 6))
        .dropna()
        .selectExpr(
            *PING_KEY,
            "at_ue as rtt_ns",
            "at_ue - at_xran as air_ns",
            "at_xran - at_core as wired_ns",
        )
    )


def get_earliest_step_times(labeled_sightings: DataFrame) -> DataFrame:
    """Return each ping's earliest capture per ``step`` as ``e0`` to ``e7``, or null if missing."""
    return labeled_sightings.groupBy(*PING_KEY).agg(
        F.expr("min(if(step = 0, device_id, null)) as device_id"),
        *(F.expr(f"min(if(step = {n}, epoch_ns, null)) as e{n}") for n in STEPS),
    )


def get_lenient_step_times(labeled_sightings: DataFrame) -> DataFrame:
    """Return :func:`get_earliest_step_times` for the pings that have all eight steps."""
    return get_earliest_step_times(labeled_sightings.filter("step is not null")).dropna(
        subset=[f"e{n}" for n in STEPS]
    )
