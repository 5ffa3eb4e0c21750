"""Tests for reading pcapng and large capture files. All test files are synthetic."""

import io
import struct

import pytest
from pyspark.errors import PythonException

from hopscope.plans.captures import capture_audit, capture_ingest
from hopscope.sources.readers import read_with_stored_schema
from hopscope.sources.tables import PACKETS
from tests.support import building as b
from tests.support import captures as c
from tests.support.building import NOON, SECOND, US
from tests.support.comparing import collect_sorted_rows

REQUEST = c.ipv4(b.UE, b.SERVER, 1, c.icmp(8, 725))
ETHERNET, COOKED = (bytes(length) + b"\x08\x00" + REQUEST for length in (12, 14))

# Hand-encoded to catch bugs shared by the builders below and the reader. Contains a little-endian
# section, an Ethernet interface with nanosecond timestamps, and a three-byte packet.
HANDWRITTEN_PCAPNG = bytes.fromhex(
    "0a0d0d0a 1c000000 4d3c2b1a 0100 0000 ffffffffffffffff 1c000000"
    "01000000 20000000 0100 0000 ffff0000 0900 0100 09000000 0000 0000 20000000"
    "06000000 24000000 00000000 01000000 02000000 03000000 40000000 aabbcc00 24000000"
)


def pad_to_4_bytes(content: bytes) -> bytes:
    return content + bytes(-len(content) % 4)


def block(block_type: int, body: bytes, order: str = "<") -> bytes:
    length = struct.pack(f"{order}I", 12 + len(pad_to_4_bytes(body)))
    return struct.pack(f"{order}I", block_type) + length + pad_to_4_bytes(body) + length


def option(code: int, value: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}2H", code, len(value)) + pad_to_4_bytes(value)


def section_block(order: str = "<") -> bytes:
    return block(0x0A0D0D0A, struct.pack(f"{order}I2Hq", 0x1A2B3C4D, 1, 0, -1), order)


def interface_block(
    link_type: int = 1, options: bytes = b"", order: str = "<", snaplen: int = 0
) -> bytes:
    return block(1, struct.pack(f"{order}2HI", link_type, 0, snaplen) + options, order)


def packet_block(
    ticks: int, frame=ETHERNET, number: int = 0, order: str = "<"
) -> bytes:
    header = struct.pack(
        f"{order}5I", number, *divmod(ticks, 2**32), len(frame), len(frame)
    )
    return block(
        6, header + pad_to_4_bytes(frame) + option(1, b"a comment", order), order
    )


ONE_PACKET = section_block() + interface_block() + packet_block(1)
TWO_SECTIONS = b"".join(
    [
        *(
            section_block(),
            interface_block(),
            interface_block(113),
            packet_block(NOON // US, COOKED, 1),
        ),
        *(block(0xBAD, b"custom"), packet_block(NOON // US + 1), block(5, bytes(12))),
        *(
            section_block(">"),
            interface_block(105, option(9, b"\x09", ">"), ">"),
            packet_block(NOON + 7, order=">"),
        ),
    ]
)


@pytest.mark.parametrize("streamed", [True, False], ids=["streamed", "read by Spark"])
def test_ingests_mixed_pcap_and_pcapng_files(
    spark, data_dir, store_dir, tmp_path, monkeypatch, streamed
):
    if not streamed:
        monkeypatch.setattr("hopscope.sources.readers.can_stream", lambda uri: False)
    capture_dir = tmp_path / "new é% uploads/run_id=7/device_id=3/probe=ue"
    b.write_file(capture_dir / "file_id=1/named as classic.pcap", TWO_SECTIONS)
    b.write_file(
        capture_dir / "file_id=2/named as new.pcapng", c.pcap([(NOON, REQUEST)])
    )
    capture_ingest(spark, data_dir, store_dir, capture_dir=capture_dir)
    columns = (
        "file_id",
        "frame_no",
        "section_no",
        "interface_id",
        "epoch_ns",
        "icmp_seq",
    )
    assert collect_sorted_rows(
        read_with_stored_schema(spark, store_dir, PACKETS), *columns
    ) == [
        (1, 1, 1, 1, NOON, 725),
        (1, 2, 1, 0, NOON + US, 725),
        (1, 3, 2, 0, NOON + 7, None),
        (2, 1, 1, 0, NOON, 725),
    ]
    audit_df = capture_audit(spark, data_dir, capture_dir=capture_dir)
    assert collect_sorted_rows(audit_df, "status", "frames", "last_ns") == [
        ("ok", 1, NOON),
        ("ok", 3, NOON + US),
    ]


def test_fully_reads_files_larger_than_2gb(spark, data_dir, tmp_path):
    (capture_dir := tmp_path / "captures/run_id=7/probe=ue").mkdir(parents=True)
    hole_size = 3 << 30
    block_length = struct.pack("<I", (3 << 30) + 12)
    large_record_prefix = c.pcap([]) + struct.pack("<4I", 0, 1, hole_size, hole_size)
    # Use sparse files so the skipped bytes take no disk space.
    for name, prefix, suffix in (
        ("classic", large_record_prefix, c.pcap([(2 * US, REQUEST)])[24:]),
        (
            "pcapng",
            section_block() + interface_block() + b"\xad\x0b\0\0" + block_length,
            block_length + packet_block(3),
        ),
    ):
        with open(capture_dir / name, "wb") as file:
            file.write(prefix)
            file.seek(hole_size, io.SEEK_CUR)
            file.write(suffix)
    packets_df = capture_ingest(spark, data_dir, capture_dir=capture_dir)
    assert collect_sorted_rows(packets_df, "epoch_ns", "icmp_seq") == [
        (US, None),
        (2 * US, 725),
        (3 * US, 725),
    ]


def test_frame_numbers_are_continuous_across_batches(spark, data_dir, tmp_path):
    content = (
        section_block()
        + interface_block()
        + b"".join(map(packet_block, range(1, 70_001)))
    )
    b.write_file(tmp_path / "captures/run_id=7/probe=ue/long.pcapng", content)
    packets_df = capture_ingest(spark, data_dir, capture_dir=tmp_path / "captures")
    assert (
        packets_df.filter(f"epoch_ns = frame_no * {US} and icmp_seq = 725").count()
        == 70_000
    )


def test_ingest_fails_without_run_id_partition(spark, data_dir, tmp_path):
    b.write_file(tmp_path / "captures/probe=ue/stray.pcapng", ONE_PACKET)
    with pytest.raises(PythonException, match="stray.pcapng lies in no valid run_id="):
        capture_ingest(spark, data_dir, capture_dir=tmp_path / "captures")
