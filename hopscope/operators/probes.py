"""Probe-side processing: filter dissected packets and convert them to rows for storage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hopscope.functions.packets import (
    identifier,
    protocol,
    sequence_text,
    tunnelled_layer,
)
from hopscope.functions.times import format_local_timestamp, ns_to_timestamp
from hopscope.operators.ordering import with_previous_value
from hopscope.operators.skew import join_summary


def with_outer_addresses(packets: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` from the first IP layer, or null if the frame has none."""
    return packets.withColumns(
        {
            address_col: expr(f"get(ip_layers, 0).{address_col}")
            for address_col in ("src", "dst")
        }
    )


def filter_known_addresses(packets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply the allowlist: keep packets whose outer addresses are both network nodes."""
    packets = with_outer_addresses(packets)
    for address_col in ("src", "dst"):
        packets = packets.join(
            nodes.selectExpr(f"address as {address_col}"), address_col, "left_semi"
        )
    return packets


def with_allowed_flag(packets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``allowed``: whether :func:`filter_known_addresses` would keep the packet."""
    packets = with_outer_addresses(packets)
    for address_col in ("src", "dst"):
        allowlist = nodes.selectExpr(
            f"address as {address_col}", f"true as {address_col}_listed"
        )
        packets = packets.join(allowlist, address_col, "left")
    is_allowed = expr("coalesce(src_listed and dst_listed, false)")
    return packets.withColumn("allowed", is_allowed).drop("src_listed", "dst_listed")


def get_layers_with_role(packets: DataFrame, nodes: DataFrame, role: str) -> DataFrame:
    """Return the distinct ``ip_layers`` in which any address, tunnelled or not, has ``role``."""
    addresses = packets.selectExpr(
        "ip_layers", "explode(concat(ip_layers.src, ip_layers.dst)) as address"
    )
    hosts = nodes.filter(col("role") == role)
    return addresses.join(hosts, "address", "left_semi").select("ip_layers").distinct()


def filter_by_role(packets: DataFrame, nodes: DataFrame, role: str) -> DataFrame:
    """Apply the host filter: keep packets to or from a node with ``role`` in any IP layer.

    The check runs once per distinct ``ip_layers`` value, as there are far fewer than packets.
    """
    return join_summary(
        packets, get_layers_with_role(packets, nodes, role), ["ip_layers"], "left_semi"
    )


def extract_ping_sightings(
    packets: DataFrame, timezone: str, *, tcp_off: bool = False
) -> DataFrame:
    """Convert ping packets that have a capture time to sightings.

    If the input has no ``ingest_ts`` column, the arrival time defaults to the capture time.
    """
    pings = with_outer_addresses(packets).filter(
        "icmp_type is not null and icmp_seq is not null and epoch_ns is not null"
    )
    if not tcp_off:
        pings = pings.filter("tcp_seq is null")
    capture_ts = ns_to_timestamp("epoch_ns")
    if "ingest_ts" not in pings.columns:
        pings = pings.withColumn("ingest_ts", capture_ts)
    tunnel = when(expr("probe = 'xran'"), tunnelled_layer())
    return pings.withColumns(
        {
            "sequence": sequence_text(),
            "identifier": identifier(),
            "htime": format_local_timestamp(capture_ts, timezone),
            "gtp_src": tunnel["src"],
            "gtp_dst": tunnel["dst"],
        }
    )


def extract_tcp_sightings(packets: DataFrame) -> DataFrame:
    """Return TCP packets that have a capture time, with their counters (0 if missing)."""
    segments = with_outer_addresses(packets).filter(
        "tcp_seq is not null and epoch_ns is not null"
    )
    return segments.selectExpr(
        "*",
        "tcp_seq as seqnum",
        "nvl(tcp_ack, 0) as acknum",
        "nvl(tcp_tsval, 0) as tsval",
    )


def count_by_protocol(packets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count total and allowed frames per probe and protocol, with TCP collection on and off."""
    protocol_counts = (
        with_allowed_flag(packets, nodes)
        .groupBy(
            "probe",
            protocol().alias("with_tcp"),
            protocol(tcp_off=True).alias("without_tcp"),
        )
        .agg(expr("count(*) as frames"), expr("count_if(allowed) as allowed"))
    )
    return (
        protocol_counts.selectExpr(
            "*", "stack(2, false, with_tcp, true, without_tcp) (tcp_off, protocol)"
        )
        .groupBy("tcp_off", "probe", "protocol")
        .agg(expr("sum(frames) as frames"), expr("sum(allowed) as allowed"))
    )


def pair_echoes(packets: DataFrame) -> DataFrame:
    """Return echo replies, with ``request_frame_no`` and ``response_ns`` where a request matches.

    The match is the latest request captured at or before the reply by the same probe, in the same
    run, with the same ID and sequence number and the addresses swapped. Sorting requests and
    replies together avoids a many-to-many join when a sequence number is reused.
    """
    echoes = (
        with_outer_addresses(packets)
        .filter("icmp_type in (0, 8)")
        .dropna(subset=["epoch_ns", "icmp_id", "icmp_seq", "src", "dst"])
        .selectExpr(
            *(
                "run_id",
                "probe",
                "icmp_id",
                "icmp_seq",
                "frame_no",
                "epoch_ns",
                "data_time",
            ),
            "icmp_type = 0 as is_reply",
            "if(icmp_type = 0, src, dst) as server",
            "if(icmp_type = 0, dst, src) as client",
            "if(icmp_type = 0, ip_layers, null) as ip_layers",
            "if(icmp_type = 8, struct(frame_no, epoch_ns), null) as sent",
        )
    )
    match_keys = ["run_id", "probe", "icmp_id", "icmp_seq", "server", "client"]
    paired_echoes = with_previous_value(
        echoes, match_keys, ["epoch_ns", "is_reply", "frame_no"], "sent", "asked"
    )
    return paired_echoes.filter("is_reply").selectExpr(
        *("run_id", "probe", "frame_no", "server as src", "client as dst", "ip_layers"),
        *("icmp_id", "icmp_seq", "epoch_ns", "data_time"),
        "asked.frame_no as request_frame_no",
        "epoch_ns - asked.epoch_ns as response_ns",
    )
