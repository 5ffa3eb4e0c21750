"""Probe jobs that ingest dissected ``packets`` as sightings, without deduplicating frames."""

from pyspark.sql import DataFrame, SparkSession

from hopscope import defaults
from hopscope.operators.filters import filter_by_probes
from hopscope.operators.probes import (
    filter_known_addresses,
    filter_by_role,
    pair_echoes,
    extract_ping_sightings,
    count_by_protocol,
    extract_tcp_sightings,
    with_allowed_flag,
)
from hopscope.path import PATH_PROBES, RADIO_PROBE
from hopscope.sources.readers import read_table
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    ICMP_OBSERVATIONS,
    NETWORK_NODES,
    PACKETS,
    TCP_OBSERVATIONS,
)

__all__ = [
    "echo_pairing",
    "host_filter_ingest",
    "probe_icmp_ingest",
    "probe_tcp_ingest",
    "protocol_split",
    "radio_probe_ingest",
]


def read_stored_traffic(store: Store) -> DataFrame:
    """Return the union of a store's ICMP and TCP rows, with a ``protocol`` column."""
    icmp_df = (
        store.table(ICMP_OBSERVATIONS).read().selectExpr("*", "'icmp' as protocol")
    )
    tcp_df = store.table(TCP_OBSERVATIONS).read().selectExpr("*", "'tcp' as protocol")
    return icmp_df.unionByName(tcp_df, allowMissingColumns=True)


def probe_icmp_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    zone: str = defaults.TIMEZONE,
    tcp_off: bool = False,
) -> DataFrame:
    """Append pings between known addresses captured by the device, core and server probes.

    A packet with both TCP and ICMP fields counts as a ping only if ``tcp_off`` is set.
    """
    table = Store(spark, store_dir).table(ICMP_OBSERVATIONS)
    table.append(
        extract_ping_sightings(
            _read_allowed_packets(spark, data_dir), zone, tcp_off=tcp_off
        )
    )
    return filter_by_probes(table.read(), *PATH_PROBES).select(
        *(
            "run_id",
            "device_id",
            "probe",
            "frame_no",
            "src",
            "dst",
            "sequence",
            "identifier",
        ),
        *("epoch_ns", "htime", "data_time", "event_date"),
    )


def probe_tcp_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tcp_off: bool = False,
) -> DataFrame:
    """Append the counters of TCP segments between known addresses, unless ``tcp_off`` is set."""
    table = Store(spark, store_dir).table(TCP_OBSERVATIONS)
    if not tcp_off:
        table.append(extract_tcp_sightings(_read_allowed_packets(spark, data_dir)))
    return table.read().select(
        *("run_id", "probe", "frame_no", "src", "dst"),
        *("seqnum", "acknum", "tsval", "epoch_ns", "event_date"),
    )


def radio_probe_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    zone: str = defaults.TIMEZONE,
    dry_run: bool = False,
) -> DataFrame:
    """Append the radio probe's pings that involve a base station, with their tunnel endpoints.

    With ``dry_run`` the same rows are returned and no store is created or changed.
    """
    packets = filter_by_probes(read_table(spark, data_dir, PACKETS), RADIO_PROBE)
    nodes = read_table(spark, data_dir, NETWORK_NODES)
    sightings = extract_ping_sightings(filter_by_role(packets, nodes, "enb"), zone)
    if not dry_run:
        table = Store(spark, store_dir).table(ICMP_OBSERVATIONS)
        table.append(sightings)
        sightings = filter_by_probes(table.read(), RADIO_PROBE)
    return sightings.select(
        *("run_id", "frame_no", "src", "dst", "gtp_src", "gtp_dst"),
        *("sequence", "identifier", "epoch_ns", "data_time"),
    )


def host_filter_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Append pings and TCP segments from the device and core probes that involve an edge server.

    The server's address may appear in a tunneled IP layer. The core probe captures TCP traffic
    from all hosts, so its TCP segments are also filtered by the allow-list.
    """
    store = Store(spark, store_dir)
    nodes = read_table(spark, data_dir, NETWORK_NODES)
    packets = filter_by_probes(read_table(spark, data_dir, PACKETS), "ue", "core")
    packets = filter_by_role(packets, nodes, "cloudlet")
    store.table(ICMP_OBSERVATIONS).append(extract_ping_sightings(packets, zone))
    tcp_df = with_allowed_flag(extract_tcp_sightings(packets), nodes).filter(
        "probe != 'core' or allowed"
    )
    store.table(TCP_OBSERVATIONS).append(tcp_df)
    return read_stored_traffic(store).select(
        "run_id",
        "probe",
        "frame_no",
        "protocol",
        "src",
        "dst",
        "sequence",
        "seqnum",
        "epoch_ns",
    )


def protocol_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and allowed frames per probe and protocol, with TCP enabled and disabled."""
    packets = read_table(spark, data_dir, PACKETS)
    return count_by_protocol(packets, read_table(spark, data_dir, NETWORK_NODES))


def echo_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each echo reply to its request at the same probe and compute the response time.

    Frames delivered more than once are deduplicated.
    """
    replies = pair_echoes(read_table(spark, data_dir, PACKETS))
    return replies.drop("ip_layers", "epoch_ns", "data_time").distinct().drop("icmp_id")


def _read_allowed_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    packets = filter_by_probes(read_table(spark, data_dir, PACKETS), *PATH_PROBES)
    return filter_known_addresses(packets, read_table(spark, data_dir, NETWORK_NODES))
