"""Build small test tables for a synthetic network."""

import os
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hopscope.functions.times import ns_to_datetime, nanoseconds
from hopscope.path import HOPS, STEP_DIRECTIONS
from hopscope.sources.tables import NETWORK_NODES, TOPOLOGY, TableSpec

US, MS, SECOND = 10**3, 10**6, 10**9
MINUTE, DAY = 60 * SECOND, 86_400 * SECOND

UE = "192.0.2.10"
ENB = "192.0.2.20"
OTHER_ENB = "192.0.2.21"
S1 = "192.0.2.30"
SG1 = "198.51.100.30"
EPC = "198.51.100.40"
SERVER = "203.0.113.50"
GATEWAY = "203.0.113.1"
ROLES = {
    UE: "ue",
    ENB: "enb",
    OTHER_ENB: "enb",
    S1: "s1",
    SG1: "sg1",
    EPC: "epc",
    SERVER: "cloudlet",
    GATEWAY: "gw",
}

LINKS = [
    ("ue", UE, SERVER),
    ("core", ENB, S1),
    ("core", SG1, SERVER),
    ("cloudlet", EPC, SERVER),
    ("cloudlet", SERVER, EPC),
    ("core", SERVER, SG1),
    ("core", S1, ENB),
    ("ue", SERVER, UE),
]
SECOND_LINK_OF_STEP_6 = ("core", S1, OTHER_ENB)
LINK_OUTSIDE_THE_STEPS = ("core", GATEWAY, EPC)
UNMATCHED_LINK = ("core", GATEWAY, SERVER)

# Capture time offsets for each step of a typical ping, and the hop latencies between steps.
STEP_TIMES = [us * US for us in (0, 12400, 12700, 12820, 12850, 13030, 13380, 19980)]
HOP_TIMES = tuple(us * US for us in (12400, 300, 120, 30, 180, 350, 6600))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<struct<src:string,dst:string>>": pa.list_(
        pa.struct({"src": pa.string(), "dst": pa.string()})
    ),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_epoch_ns(text: str) -> int:
    return nanoseconds(parse_utc(text))


NOON = parse_epoch_ns("2024-10-20 12:00")


def to_arrow_table(columns: Mapping[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_table(data_dir, spec: TableSpec, rows: list[dict]) -> None:
    """Append ``rows`` as a Parquet file with the table's latest mtime. Missing values are null."""
    table_dir = Path(data_dir, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index:03}.parquet"
    pq.write_table(to_arrow_table(spec.columns, rows), path)
    set_modified(path, NOON + part_index * SECOND)


def write_file(path: Path, content: bytes, modified_ns: int = NOON) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    set_modified(path, modified_ns)


def set_modified(path: Path, modified_ns: int) -> None:
    os.utime(path, ns=(modified_ns, modified_ns))


def read_rows(data_dir, spec: TableSpec) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{spec.name}.parquet")).to_pylist()


def write_network(data_dir) -> None:
    nodes = [
        {
            "address": address,
            "role": role,
            "site": "yard",
            "host": None if role == "s1" else role,
        }
        for address, role in ROLES.items()
    ]
    steps = [*enumerate(LINKS), (6, SECOND_LINK_OF_STEP_6), (9, LINK_OUTSIDE_THE_STEPS)]
    topology = [
        dict(
            zip(
                TOPOLOGY.columns,
                (*link, n, STEP_DIRECTIONS[n % 8], ("start", *HOPS)[n % 8]),
            )
        )
        for n, link in steps
    ]
    write_table(data_dir, NETWORK_NODES, nodes)
    write_table(data_dir, TOPOLOGY, topology)


def sighting(
    sequence, link, epoch_ns, *, delay_ns=2 * MS, run_id=1, device_id=1
) -> dict:
    return {
        **dict(zip(("probe", "src", "dst"), link)),
        "run_id": run_id,
        "device_id": device_id,
        "sequence": sequence,
        "identifier": 0,
        "epoch_ns": epoch_ns,
        "ingest_ts": ns_to_datetime(epoch_ns + delay_ns),
    }


def ping(sequence, start_ns=NOON, *, without=(), **options) -> list[dict]:
    """Return a typical ping's observations in step order, excluding the steps in ``without``."""
    return [
        sighting(sequence, link, start_ns + elapsed_ns, **options)
        for step, (link, elapsed_ns) in enumerate(zip(LINKS, STEP_TIMES))
        if step not in without
    ]


def make_packet(frame_no: int, **fields) -> dict:
    layers = [{"src": UE, "dst": SERVER}]
    tags = {"run_id": 1, "device_id": 1, "probe": "ue", "frame_no": frame_no}
    return (
        tags
        | {"epoch_ns": NOON, "ip_layers": layers, "icmp_type": 8, "icmp_seq": 725}
        | fields
    )


def sample(epoch_ns, offset_ns, *, device_id=1, ntpserver="tick") -> dict:
    return {
        "device_id": device_id,
        "ts": ns_to_datetime(epoch_ns),
        "ntpserver": ntpserver,
        "ostype": "LINUX",
        "offset_ns": offset_ns,
    }


def make_archived_segment(
    start_ns, rtt_ns=20 * MS, *, run_id=1, device_id=1, **columns
) -> dict:
    return {
        "run_id": run_id,
        "device_id": device_id,
        "sequence": "1/256",
        "measurement": "segments",
        "start_ns": start_ns,
        "end_ns": start_ns + rtt_ns,
        "ingest_ts": ns_to_datetime(start_ns),
        **columns,
    }


def make_chrony_line(
    timestamp: str, offset="+400us", bracket="[ +15us]", error="2ms"
) -> str:
    source_stats = f"tick 12 7 715 +0.001 0.050 {offset} 15us"
    return f"{timestamp} {source_stats} ^* tick 1 6 377 +12us{bracket} +/- {error}"


def make_clock_log(
    log_id, *lines, ostype="LINUX", arrived_ns=NOON, device_id=1, day=None
) -> dict:
    return {
        "log_id": log_id,
        "device_id": device_id,
        "ntpserver": "tick",
        "ostype": ostype,
        "log_date": day or ns_to_datetime(NOON).date(),
        "ingest_ts": ns_to_datetime(arrived_ns),
        "body": "\n".join(lines) if lines else None,
    }


def corrupt_files(data_dir, pattern: str = "*.parquet") -> None:
    """Overwrite files with invalid data so that reads fail, preserving their size and mtime."""
    paths = [path for path in Path(data_dir).rglob(pattern) if path.is_file()]
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"x" * original_stat.st_size)
        set_modified(path, original_stat.st_mtime_ns)


def make_timed_reply(
    role, rtt_ns, *, sent_ns=NOON, arrived_ns=NOON, experiment=1
) -> dict:
    return {
        "experiment": experiment,
        "probe": "cloudlet" if role == "cloudlet" else "core",
        "src": S1 if role == "xran" else SERVER,
        "dst": UE,
        "data_time": ns_to_datetime(sent_ns),
        "rtt_ns": rtt_ns,
        "ingest_ts": ns_to_datetime(arrived_ns),
    }


def make_ping_log(log_id, *rtts_ms, experiment=1) -> dict:
    body = "".join(f"64 bytes from {SERVER}: time={rtt_ms} ms\n" for rtt_ms in rtts_ms)
    return {
        "log_id": log_id,
        "experiment": experiment,
        "file_name": "ping.txt",
        "body": body,
    }


def wait_until(condition: Callable[[], bool], *running_jobs: Future) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline and not any(
            job.done() for job in running_jobs
        )
        time.sleep(0.2)
