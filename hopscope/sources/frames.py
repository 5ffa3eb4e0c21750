"""Decode IPv4, GTP-U, ICMP and TCP headers from captured frames using Spark SQL expressions.

Each layer adds a ``*_at`` column: the offset of its header in ``record``, or null if the header is
missing or truncated. Null offsets propagate to all later fields, so a malformed frame keeps the
fields that could be decoded and never raises an error.
"""

from pyspark.sql import DataFrame

from hopscope.functions.times import NS_PER_US, US_PER_DAY, US_PER_SECOND
from hopscope.operators.columns import with_columns_once
from hopscope.sources.pcap import CorruptionCounters, get_metadata_columns, split_frames

_ICMP, _TCP, _UDP = 1, 6, 17
_IPV4_ETHERTYPE = 0x0800
_GTP_PORT = 2152
_GTP_DATA_MESSAGE = 255
_ECHO_TYPES = (0, 8)
_TCP_ACK_FLAG = 16
_TCP_TIMESTAMP_KIND, _TCP_TIMESTAMP_BYTES = 8, 10


def decode_captures(
    files: DataFrame, damage: CorruptionCounters | None = None
) -> DataFrame:
    """Decode capture files into one packet row per frame, keeping the file metadata columns."""
    is_ipv4 = f"{_read_uint('network_at - 2', 2)} = {_IPV4_ETHERTYPE}"
    files = files.drop("file_name", "length")
    frames = split_frames(files, damage)
    frames = frames.selectExpr("*", f"if({is_ipv4}, network_at, null) as outer_at")
    frames = _with_ipv4(frames, "outer")
    frames = _with_ipv4(_with_tunnel(frames), "inner")
    frames = _with_transport(frames)
    fields = {"ip_layers": _ip_layers(), **_icmp_fields(), **_tcp_fields()}
    passthrough_cols = [
        *get_metadata_columns(files),
        "frame_no",
        "section_no",
        "interface_id",
        "epoch_ns",
    ]
    return with_columns_once(frames, fields).selectExpr(*passthrough_cols, *fields)


def _read_byte(offset: str) -> str:
    return f"(get(record, {offset}) & 255)"


def _read_uint(offset: str, num_bytes: int, little_endian: bool = False) -> str:
    """Build SQL that reads a ``num_bytes``-byte integer, or null if any byte wasn't captured."""
    byte_shifts = range(num_bytes) if little_endian else reversed(range(num_bytes))
    shifted_bytes = (
        f"shiftleft(get(record, {offset} + {index}) & 255L, {8 * byte_shift})"
        for index, byte_shift in enumerate(byte_shifts)
    )
    return f"({' | '.join(shifted_bytes)})"


def _is_captured(end_offset: str) -> str:
    return f"{end_offset} <= size(record)"


def _with_ipv4(frames: DataFrame, layer: str) -> DataFrame:
    """Add the end offset and, for first fragments, protocol of the header at ``<layer>_at``."""
    start_col, end_col = f"{layer}_at", f"{layer}_end"
    header_end = f"{start_col} + ({_read_byte(start_col)} & 15) * 4"
    is_valid = f"{_read_byte(start_col)} between {0x45} and {0x4F} and {_is_captured(header_end)}"
    is_first_fragment = f"{end_col} is not null and ({_read_uint(f'{start_col} + 6', 2)} & {0x1FFF}) = 0"
    return frames.selectExpr(
        "*", f"if({is_valid}, {header_end}, null) as {end_col}"
    ).selectExpr(
        "*",
        f"if({is_first_fragment}, {_read_byte(f'{start_col} + 9')}, null) as {layer}_protocol",
    )


def _with_tunnel(frames: DataFrame) -> DataFrame:
    """Add ``inner_at``, the offset of the packet encapsulated in a GTP-U data message."""
    is_data_message = f"""outer_protocol = {_UDP}
        and {_GTP_PORT} in ({_read_uint("outer_end", 2)}, {_read_uint("outer_end + 2", 2)})
        and {_read_byte("outer_end + 9")} = {_GTP_DATA_MESSAGE}"""
    # An extension header starts with its length in 4-byte words and ends with the next header's
    # type, or 0 if it is the last.
    extensions_end = f"""aggregate(
        sequence(0, (size(record) - gtp_at) div 4),
        gtp_at + 12,
        (next, turn) -> if({_read_byte("next - 1")} = 0, next, next + 4 * nullif({_read_byte("next")}, 0)))"""
    inner_offset = f"""case
        when gtp_flags is null or shiftright(gtp_flags, 5) != 1 then null
        when (gtp_flags & 4) != 0 then {extensions_end}
        when (gtp_flags & 3) != 0 then gtp_at + 12
        else gtp_at + 8 end"""
    return (
        frames.selectExpr("*", f"if({is_data_message}, outer_end + 8, null) as gtp_at")
        .selectExpr("*", f"{_read_byte('gtp_at')} as gtp_flags")
        .selectExpr("*", f"{inner_offset} as inner_at")
    )


def _with_transport(frames: DataFrame) -> DataFrame:
    """Locate the innermost packet's ICMP or TCP header and decode the ping payload timestamp."""
    is_icmp = f"transport = {_ICMP} and {_is_captured('transport_at + 8')}"
    tcp_end = f"transport_at + shiftright({_read_byte('transport_at + 12')}, 4) * 4"
    is_tcp = f"tcp_end >= transport_at + 20 and {_is_captured('tcp_end')}"
    seconds, micros = (
        _read_uint(f"echo_at + {offset}", 8, little_endian=True) for offset in (8, 16)
    )
    is_timestamp_in_range = f"payload_seconds between 0 and {2**40} and payload_micros between 0 and {2**60}"
    payload_us = f"payload_seconds * {US_PER_SECOND} + payload_micros"
    return (
        frames.selectExpr(
            "*",
            "nvl(inner_end, outer_end) as transport_at",
            "if(inner_end is null, outer_protocol, inner_protocol) as transport",
        )
        .selectExpr(
            "*",
            f"if({is_icmp}, {_read_byte('transport_at')}, null) as message_type",
            f"if(transport = {_TCP}, {tcp_end}, null) as tcp_end",
        )
        .selectExpr(
            "*",
            f"if(message_type in {_ECHO_TYPES}, transport_at, null) as echo_at",
            f"if({is_tcp}, transport_at, null) as tcp_at",
        )
        .selectExpr("*", f"{seconds} as payload_seconds", f"{micros} as payload_micros")
        .selectExpr(
            "*", f"if({is_timestamp_in_range}, {payload_us}, null) as payload_us"
        )
    )


def _read_ipv4_address(offset: str) -> str:
    octets = (f"string({_read_byte(f'{offset} + {index}')})" for index in range(4))
    return f"concat_ws('.', {', '.join(octets)})"


def _ip_layers() -> str:
    outer, inner = (
        f"struct({_read_ipv4_address(f'{offset} + 12')} as src, {_read_ipv4_address(f'{offset} + 16')} as dst)"
        for offset in ("outer_at", "inner_at")
    )
    return f"""case
        when inner_end is not null then array({outer}, {inner})
        when outer_end is not null then array({outer}) end"""


def _icmp_fields() -> dict[str, str]:
    # Not every ping tool writes a payload timestamp, so accept only values within a day of capture.
    min_us = f"(epoch_ns + {NS_PER_US - 1}) div {NS_PER_US} - {US_PER_DAY}"
    max_us = f"epoch_ns div {NS_PER_US} + {US_PER_DAY}"
    is_plausible = f"payload_us between {min_us} and {max_us}"
    return {
        "icmp_type": "message_type",
        "icmp_id": f"int({_read_uint('echo_at + 4', 2)})",
        "icmp_seq": f"int({_read_uint('echo_at + 6', 2)})",
        "data_time": f"if({is_plausible}, timestamp_micros(payload_us), null)",
    }


def _tcp_fields() -> dict[str, str]:
    has_ack_flag = f"({_read_byte('tcp_at + 13')} & {_TCP_ACK_FLAG}) != 0"
    # A TCP option is NOP padding (1), end of option list (0), or a kind followed by a length.
    option_kind = _read_byte("next")
    option_length = _read_byte("next + 1")
    tsval = f"""aggregate(
        sequence(tcp_at + 20, tcp_end - {_TCP_TIMESTAMP_BYTES}),
        tcp_at + 20,
        (next, turn) -> case
            when {option_kind} = {_TCP_TIMESTAMP_KIND} and {option_length} = {_TCP_TIMESTAMP_BYTES} then next
            when {option_kind} = 1 then next + 1
            when {option_kind} != 0 and {option_length} >= 2 then next + {option_length} end,
        found -> if(found + {_TCP_TIMESTAMP_BYTES} <= tcp_end, {_read_uint("found + 2", 4)}, null))"""
    return {
        "tcp_seq": _read_uint("tcp_at + 4", 4),
        "tcp_ack": f"if({has_ack_flag}, {_read_uint('tcp_at + 8', 4)}, null)",
        "tcp_tsval": tsval,
    }
