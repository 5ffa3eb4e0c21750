"""Health checks for the network, probes, probe clocks and configuration."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hopscope import defaults
from hopscope.operators import discovery, health, sketches
from hopscope.sources.readers import read_history, read_table, read_tables
from hopscope.sources.tables import (
    ICMP_OBSERVATIONS,
    NETWORK_NODES,
    PING_RUNS,
    TOPOLOGY,
)

__all__ = [
    "approx_ping_counts",
    "arrival_lag",
    "clock_skew_audit",
    "discover_networks",
    "loss_by_step",
    "probe_outages",
    "run_quality",
    "topology_inference",
    "unknown_address_pairs",
]


def loss_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings by site and last observed step, separating packet loss from missed captures."""
    inputs = read_tables(spark, data_dir, ICMP_OBSERVATIONS, TOPOLOGY, PING_RUNS)
    return health.loss_by_step(*inputs)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device-side packet loss, longest loss streak, median RTT and jitter per run."""
    return health.run_quality(
        *read_tables(spark, data_dir, ICMP_OBSERVATIONS, TOPOLOGY)
    )


def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a probe missed all of a device's pings that other probes captured."""
    return health.find_probe_outages(read_table(spark, data_dir, ICMP_OBSERVATIONS))


def arrival_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: timedelta = defaults.ALLOWED_LATENESS
) -> DataFrame:
    """Report ingestion lag per probe and count the late sightings that streaming jobs drop."""
    return health.arrival_lag(read_table(spark, data_dir, ICMP_OBSERVATIONS), lateness)


def approx_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct ping and device counts per probe and day."""
    return sketches.estimate_daily_counts(
        read_table(spark, data_dir, ICMP_OBSERVATIONS)
    )


def clock_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per site and day, the assumption that the core and server clocks are synchronized."""
    runs = read_table(spark, data_dir, PING_RUNS)
    return health.estimate_server_clock_skew(read_history(spark, data_dir), runs)


def unknown_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address pairs missing from the topology and how many pings each one invalidates."""
    inputs = read_tables(spark, data_dir, ICMP_OBSERVATIONS, TOPOLOGY, NETWORK_NODES)
    return health.find_unknown_links(*inputs)


def discover_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observed addresses into networks (connected components) without any configuration."""
    return discovery.find_address_networks(
        read_table(spark, data_dir, ICMP_OBSERVATIONS)
    )


def topology_inference(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.25
) -> DataFrame:
    """Infer a topology table from sightings alone, to onboard a network that has none yet."""
    return discovery.infer_topology(
        read_table(spark, data_dir, ICMP_OBSERVATIONS), min_confidence
    )
