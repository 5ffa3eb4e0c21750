"""Diagnostic jobs for inspecting the raw sightings reported by the probes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hopscope import defaults
from hopscope.functions.times import arrival_lag_ns
from hopscope.operators import dedup, inspection
from hopscope.operators.filters import filter_time_range
from hopscope.operators.labels import (
    with_address_names,
    with_rule_labels,
    with_step,
    with_topology,
)
from hopscope.operators.pings import get_lenient_step_times
from hopscope.path import LINK_KEY, PATH_PROBES, PING_KEY, get_step
from hopscope.sources.csv_files import write_csv
from hopscope.sources.readers import read_table
from hopscope.sources.tables import ICMP_OBSERVATIONS, NETWORK_NODES, TOPOLOGY

__all__ = [
    "collapse_double_reports",
    "distinct_values",
    "double_report_gap",
    "exact_dedup",
    "head_tail",
    "label_steps",
    "leg_series",
    "name_addresses",
    "probe_coverage",
    "probe_epoch_series",
    "probe_pair_delay",
    "probe_timeline",
    "seen_by_all_probes",
    "sequence_trace",
    "two_probe_interleave",
]

_SIGHTING = (*PING_KEY, *LINK_KEY, "epoch_ns")


def label_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sighting's step using both the topology and address rules, for comparison."""
    labelled = with_topology(
        _read_sightings(spark, data_dir), read_table(spark, data_dir, TOPOLOGY)
    )
    labelled = labelled.select(*_SIGHTING, "step", "direction", "leg")
    return with_rule_labels(labelled, read_table(spark, data_dir, NETWORK_NODES))


def name_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sightings with the role and host name of the source and destination addresses."""
    nodes = read_table(spark, data_dir, NETWORK_NODES)
    enriched = with_address_names(_read_sightings(spark, data_dir), nodes)
    return enriched.select(*_SIGHTING, "src_role", "src_host", "dst_role", "dst_host")


def probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ping reached two, three or all four probes, and which ones missed it."""
    return inspection.compute_probe_coverage(_read_sightings(spark, data_dir))


def seen_by_all_probes(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """List the first arrivals of pings seen by all three probes, optionally exporting to CSV."""
    first_arrivals = inspection.get_common_first_arrivals(
        _read_sightings(spark, data_dir), PATH_PROBES
    )
    if csv_dir:
        write_csv(first_arrivals, csv_dir)
    return first_arrivals


def collapse_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, returning the earliest, latest and first-ingested capture times."""
    return dedup.deduplicate_reports(_read_sightings(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings by ping, probe and capture time."""
    return dedup.deduplicate_exact_copies(_read_sightings(spark, data_dir))


def double_report_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: timedelta = timedelta(milliseconds=100),
) -> DataFrame:
    """Measure duplicate reporting as the median gap between near-simultaneous packets per link."""
    return inspection.short_gaps(_read_sightings(spark, data_dir), threshold)


def sequence_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence: str = "725/54530",
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Trace one sequence number through all probes, in every run that used it."""
    return inspection.trace_sequence(_read_sightings(spark, data_dir), sequence, zone)


def leg_series(
    spark: SparkSession,
    data_dir: str,
    *,
    leg: str = "ue_xran",
    direction: str = "uplink",
) -> DataFrame:
    """Return one hop's latency as a numbered time series per device, for plotting."""
    labelled = with_step(
        _read_sightings(spark, data_dir), read_table(spark, data_dir, TOPOLOGY)
    )
    return inspection.build_step_series(
        get_lenient_step_times(labelled), get_step(leg, direction)
    )


def probe_epoch_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return capture time, ingestion time and lag per probe, within an optional ingestion range."""
    sightings = filter_time_range(
        _read_sightings(spark, data_dir), "ingest_ts", start, end, prune=False
    )
    return sightings.select(
        "probe", "ingest_ts", "epoch_ns", arrival_lag_ns().alias("lag_ns")
    )


def probe_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: timedelta = timedelta(milliseconds=1),
) -> DataFrame:
    """Align each device's sightings by ingestion time, with one capture-time column per probe."""
    timeline = inspection.build_timeline(
        _read_sightings(spark, data_dir), ("core", "cloudlet", "ue"), resolution
    )
    epoch_columns = (f"{probe}_epoch_ns" for probe in PATH_PROBES)
    return timeline.select("device_id", "arrived", "sequence", *epoch_columns)


def probe_pair_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each ping's first sightings for every pair of probes."""
    return inspection.compute_pair_delays(_read_sightings(spark, data_dir))


def two_probe_interleave(
    spark: SparkSession, data_dir: str, *, probes: Sequence[str] = ("core", "cloudlet")
) -> DataFrame:
    """Merge two probes' sightings of their shared pings into one list in capture order."""
    return inspection.interleave_sightings(_read_sightings(spark, data_dir), probes)


def distinct_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("sequence", "src", "dst", "probe", "gtp_src"),
) -> DataFrame:
    """List the sorted distinct values of the given columns with their counts."""
    return inspection.value_counts(_read_sightings(spark, data_dir), columns)


def head_tail(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` sightings for each probe."""
    return inspection.ends(_read_sightings(spark, data_dir), count)


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ICMP_OBSERVATIONS)
