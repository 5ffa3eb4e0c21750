"""Pcap file builders and a pure-Python reference decoder for validating the Spark decoder."""

import struct
from ipaddress import IPv4Address
from pathlib import Path

from hopscope.functions.times import ns_to_datetime
from tests.support.building import LINKS, STEP_TIMES, write_file

PACKET_FIELDS = (
    *(
        "src",
        "dst",
        "inner_src",
        "inner_dst",
        "icmp_type",
        "icmp_id",
        "icmp_seq",
        "data_time",
    ),
    *("tcp_seq", "tcp_ack", "tcp_tsval"),
)


def icmp(
    icmp_type: int, sequence: int, sent_us: int | None = None, icmp_id: int = 77
) -> bytes:
    payload = (
        b"abcd" * 4 if sent_us is None else struct.pack("<2q", *divmod(sent_us, 10**6))
    )
    return struct.pack(">2B3H", icmp_type, 0, 0, icmp_id, sequence) + payload


def tcp(seq: int, ack: int | None = None, options: bytes = b"") -> bytes:
    data_offset = 5 + len(options) // 4
    flags = 2 if ack is None else 16
    return (
        struct.pack(">2H2I2B3H", 1, 2, seq, ack or 9, data_offset << 4, flags, 0, 0, 0)
        + options
    )


def ipv4(
    src, dst, protocol: int, payload: bytes, *, options=b"", fragment: int = 0
) -> bytes:
    header_len = 20 + len(options)
    header = struct.pack(">2BH", 64 + header_len // 4, 0, header_len + len(payload))
    header += struct.pack(">2H2BH", 0, fragment, 64, protocol, 0)
    return (
        header + IPv4Address(src).packed + IPv4Address(dst).packed + options + payload
    )


def gtp_tunnel(src, dst, packet: bytes, *, flags=0x30, message=255, extra=b"") -> bytes:
    gtp = struct.pack(">2BHI", flags, message, len(extra + packet), 1) + extra + packet
    return ipv4(src, dst, 17, struct.pack(">4H", 2152, 2152, 8 + len(gtp), 0) + gtp)


def pcap(
    packets, *, order="<", nanos=False, link=1, snap=65535, ethertype=b"\x08\x00"
) -> bytes:
    """Build a pcap file from ``(epoch_ns, IP packet)`` pairs."""
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    content = struct.pack(f"{order}I2H4I", magic, 2, 4, 0, 0, snap, link)
    for epoch_ns, packet in packets:
        frame = bytes(14 if link == 113 else 12) + ethertype + packet
        seconds, subsecond_ns = divmod(epoch_ns, 10**9)
        ticks = subsecond_ns if nanos else subsecond_ns // 1000
        content += struct.pack(
            f"{order}4I", seconds, ticks, len(frame[:snap]), len(frame)
        )
        content += frame[:snap]
    return content


def write_ping_captures(capture_dir: Path, sequence: int, start_ns: int) -> None:
    """Write one pcap file per ping step, simulating file rotation after every frame."""
    for step, ((probe, src, dst), elapsed_ns) in enumerate(zip(LINKS, STEP_TIMES)):
        packet = ipv4(src, dst, 1, icmp(8 if step < 4 else 0, sequence))
        path = (
            capture_dir / f"run_id=7/device_id=3/probe={probe}/{sequence}-{step}.pcap"
        )
        write_file(path, pcap([(start_ns + elapsed_ns, packet)]), modified_ns=start_ns)


def read_pcap(content: bytes | None) -> tuple[str, list[dict]]:
    """Decode a pcap file and return its parse status and complete records."""
    if not content:
        return "empty", []
    order = "big" if content[0] == 0xA1 else "little"

    def read_uint32(data: bytes, index: int) -> int:
        return int.from_bytes(data[4 * index : 4 * index + 4], order)

    ns_per_tick = {0xA1B2C3D4: 1000, 0xA1B23C4D: 1}.get(read_uint32(content, 0))
    if len(content) < 24 or not ns_per_tick:
        return "bad_header", []
    link_header_len = {1: 14, 113: 16}.get(read_uint32(content, 5))
    if not link_header_len:
        return "bad_link", []
    remaining, frames = content[24:], []
    while len(remaining) >= 16 + read_uint32(remaining, 2):
        frame = remaining[16 : 16 + read_uint32(remaining, 2)]
        fields = dict.fromkeys(PACKET_FIELDS) | {
            "frame_no": len(frames) + 1,
            "epoch_ns": read_uint32(remaining, 0) * 10**9
            + read_uint32(remaining, 1) * ns_per_tick,
            "short": len(frame) < read_uint32(remaining, 3),
        }
        if frame[link_header_len - 2 : link_header_len] == b"\x08\x00":
            _read_ip(frame[link_header_len:], fields, "")
        frames.append(fields)
        remaining = remaining[16 + len(frame) :]
    return "cut_off" if remaining else "ok", frames


def _read_ip(data: bytes, fields: dict, prefix: str) -> None:
    header_len = data[0] % 16 * 4 if data else 0
    if not 20 <= header_len <= len(data) or data[0] // 16 != 4:
        return
    fields[f"{prefix}src"] = str(IPv4Address(data[12:16]))
    fields[f"{prefix}dst"] = str(IPv4Address(data[16:20]))
    if int.from_bytes(data[6:8]) % 8192:
        return
    if data[9] == 1:
        _read_icmp(data[header_len:], fields)
    elif data[9] == 6:
        _read_tcp(data[header_len:], fields)
    elif data[9] == 17 and not prefix:
        _read_tunnel(data[header_len:], fields)


def _read_tunnel(data: bytes, fields: dict) -> None:
    if len(data) < 16 or 2152 not in struct.unpack(">2H", data[:4]):
        return
    flags = data[8]
    message_type = data[9]
    remaining = data[16:]
    if flags // 32 != 1 or message_type != 255:
        return
    offset = 4 if flags % 8 else 0
    while flags & 4 and len(remaining) > offset and remaining[offset - 1]:
        remaining = remaining[offset:]
        offset = 4 * remaining[0]
        if not offset:
            return
    _read_ip(remaining[offset:], fields, "inner_")


def _read_icmp(data: bytes, fields: dict) -> None:
    if len(data) < 8:
        return
    fields["icmp_type"] = data[0]
    if data[0] in (0, 8):
        fields["icmp_id"], fields["icmp_seq"] = struct.unpack(">2H", data[4:8])
        if len(data) >= 24:
            seconds, micros = struct.unpack("<2Q", data[8:24])
            sent_ns = seconds * 10**9 + micros * 1000
            if abs(sent_ns - fields["epoch_ns"]) <= 86_400 * 10**9:
                fields["data_time"] = ns_to_datetime(sent_ns)


def _read_tcp(data: bytes, fields: dict) -> None:
    if len(data) < 20 or not 20 <= data[12] // 16 * 4 <= len(data):
        return
    fields["tcp_seq"], ack = struct.unpack(">2I", data[4:12])
    fields["tcp_ack"] = ack if data[13] & 16 else None
    options = data[20 : data[12] // 16 * 4]
    while (
        len(options := options.lstrip(b"\x01")) >= 10 and options[0] and options[1] >= 2
    ):
        if options[:2] == b"\x08\x0a":
            fields["tcp_tsval"] = int.from_bytes(options[2:6])
            return
        options = options[options[1] :]
