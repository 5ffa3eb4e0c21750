"""Generate random tables with many ties, nulls, boundary values and hard-to-parse strings.

All data is synthetic, including the corrupted lines and files.
"""

import struct
from datetime import date
from random import Random

from hopscope.functions.times import ns_to_datetime
from hopscope.path import HOP_COLUMNS
from hopscope.sources import tables
from tests.support import building as b
from tests.support import captures as c
from tests.support.building import MS, SECOND, US

# Timestamps at which a job's behaviour changes: poll cutoffs, retention limits, midnights, the end
# of the dashboard ranges, and DST transitions in New York and in the test session's time zone.
BOUNDARY_TIMES_NS = [
    b.parse_epoch_ns(text)
    for text in (
        *(
            "2023-11-13 00:00",
            "2024-03-01 05:00",
            "2024-03-31 06:30",
            "2024-10-13 00:00",
        ),
        *(
            "2024-10-15 00:00",
            "2024-10-29 00:00",
            "2024-11-03 06:00",
            "2024-11-04 05:00",
        ),
        *(
            "2024-11-11 05:00",
            "2024-11-11 23:00",
            "2024-11-11 23:55",
            "2024-11-12 00:00",
        ),
    )
]
TEXTS = [
    "",
    " ",
    "\\N",
    "\\\\N",
    'a,"b"',
    "x\ny",
    "x\r\ny\r",
    "\\",
    "#",
    "é",
    "\U0001f4f6",
    "～",
]
SEQUENCES = ["725/54530", "1/256", "10/2560", "2/512", "2/512 ", *TEXTS]
ADDRESSES = [*b.ROLES, "10.9.9.9", f"{b.SERVER} ", ""]


def write_edge_case_tables(data_dir, seed: int) -> None:
    rng = Random(seed)
    b.write_network(data_dir)
    rows_by_table = {
        tables.PING_RUNS: _random_runs(rng),
        tables.ICMP_OBSERVATIONS: _with_duplicates(rng, _random_sightings(rng)),
        tables.CLOCK_OFFSETS: _samples(rng),
        tables.SEGMENT_ARCHIVE: _with_duplicates(
            rng, [_random_archived_segment(rng) for _ in range(500)]
        ),
        tables.PACKETS: _with_duplicates(
            rng, [_random_packet(rng, frame_no) for frame_no in range(700)]
        ),
        tables.EXPERIMENT_RTTS: _with_duplicates(
            rng, [_random_probe_rtt(rng) for _ in range(90)]
        ),
        tables.CLOCK_LOGS: [_random_clock_log(rng, log_id) for log_id in range(40)],
        tables.PING_LOGS: [_random_ping_log(rng, log_id) for log_id in range(12)],
        tables.BACKUP_FILES: [
            _random_upload(rng, n) | {"body": _random_backup(rng)} for n in range(10)
        ],
        tables.CAPTURE_FILES: _random_capture_files(rng),
    }
    for spec, rows in rows_by_table.items():
        rng.shuffle(rows)
        b.write_table(data_dir, spec, rows[::2])
        b.write_table(data_dir, spec, rows[1::2])


def _biased_choice(rng: Random, common_value, *rare_values):
    return common_value if rng.random() < 0.8 else rng.choice(rare_values)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30


def _random_boundary_time(rng: Random) -> int:
    offsets_ns = (
        0,
        0,
        1,
        -1,
        -5 * MS,
        -30 * SECOND - 2 * MS,
        -30 * SECOND - 3 * MS,
        SECOND // 2,
    )
    return rng.choice(BOUNDARY_TIMES_NS) + rng.choice(offsets_ns)


def _random_runs(rng: Random) -> list[dict]:
    choices = {
        "site": ["yard", "yard", "Yard ", "quay", "", "unknown", None],
        "mobility": ["still", " STILL", "driving\t", "", None],
        "traffic": ["idle", "Heavy", "  ", None],
        "experiment": [1, 2, None],
        "started_text": [
            *(
                "2024-11-03 01:30:00",
                "2024-03-10 02:30:00",
                "2024-03-31 02:30:00",
                None,
                "",
            ),
            *("1900-01-01 00:00:00", "1899-12-31 23:59:59", "2199-12-31 23:59:59"),
            *("2023-02-29 10:00:00", "2024-02-29 24:00:00", "2024-02-29 23:59:60"),
            *(" 2024-01-01 10:00:00", "2024-01-01 10:00:00\n", "2024-1-1 10:00:00"),
        ],
        "booked_date": [
            *("3/31/2024", "03/10/2024", "1/1/1900"),
            *("2/30/2024", "1/1/24", "13/1/2024", None),
        ],
        "booked_hour": [
            *("1", "3", " 24 ", "24.5", "0.5", "1.5", "+2.50"),
            *("-1", "9" * 12, "2.", "", None),
        ],
        "booked_interval": [1, 4, 0, 5, 2**31 - 1, None, None],
        "booked_minute": [0, 59, 60, -1, None],
        "ended_serial": [
            *(
                25569.5,
                -1.25,
                0.0,
                45382.104166666664,
                45000.99999999999,
                -50000.0,
                100000.0,
            ),
            *(100000.5, 1e300, float("nan"), float("inf"), None),
        ],
        "settings": [
            *(
                '{"band": "b48", "Band": "x", "size": 56}',
                '{"band": "a", "band": null}',
                "{}",
            ),
            *(
                '{"modem": " t\\u00e9 \\"x\\"", "interval": [1, {"a": true}]}',
                ' {"size": "1"} ',
            ),
            *(
                '{"band": "a"} junk',
                '{"band": "a"},{}',
                "{'band': 'a'}",
                '{"band": "a", "si',
            ),
            *('[{"band": "a"}]', '"band"', "null", "", None),
        ],
        "note": [*TEXTS, None],
    }
    return [
        {"run_id": run_id, "device_id": 1}
        | {name: rng.choice(values) for name, values in choices.items()}
        for run_id in range(2, 200)
    ]


def _random_sightings(rng: Random) -> list[dict]:
    edge_case_links = [
        b.UNMATCHED_LINK,
        b.SECOND_LINK_OF_STEP_6,
        b.LINK_OUTSIDE_THE_STEPS,
        ("ue", "", b.EPC),
    ]
    edge_case_links += [("", "a", "a"), ("Core/1", "é", "b")]
    rows = []
    for _ in range(150):
        run_id = rng.randint(1, 25)
        sequence = _biased_choice(rng, rng.choice(SEQUENCES), SEQUENCES[0])
        device_id = _biased_choice(rng, run_id % 4, 0)
        epoch_ns = _random_boundary_time(rng)
        links = [link for link in b.LINKS if rng.random() < 0.98][
            : _biased_choice(rng, 8, 1, 3, 7)
        ]
        links += [("xran", b.ENB, b.S1), ("xran", b.S1, b.ENB)][: rng.randint(0, 2)]
        links += rng.choices(links, k=rng.randint(0, 3)) + rng.sample(
            edge_case_links, _biased_choice(rng, 0, 1, 2)
        )
        for link in links:
            edge_case_delay_ns = rng.choice(
                [30 * SECOND, -30 * SECOND, 30 * SECOND + US, 20 * b.DAY, 0]
            )
            delay_ns = 2 * MS if rng.random() < 0.93 else edge_case_delay_ns
            row = b.sighting(sequence, link, epoch_ns, delay_ns=delay_ns, run_id=run_id)
            row["device_id"] = device_id if rng.random() < 0.95 else 9
            row["data_time"] = _biased_choice(rng, ns_to_datetime(epoch_ns), None)
            if link[0] == "xran":
                row |= {
                    "gtp_src": rng.choice([*TEXTS, None]),
                    "gtp_dst": rng.choice([b.UE, None]),
                }
            rows.append(row)
            gap_ns = rng.choice([10 * SECOND, 10 * SECOND + 1, -MS, 100 * MS])
            epoch_ns += (
                rng.choice([0, 1, 999, MS, 3 * MS]) if rng.random() < 0.93 else gap_ns
            )
    return rows


def _samples(rng: Random) -> list[dict]:
    times = [
        boundary + seconds * SECOND
        for boundary in BOUNDARY_TIMES_NS
        for seconds in (-60, -1, 0, 1, 60, 61)
    ]
    offsets = [*range(-9, 10), None, None, 40 * SECOND]
    keys = {
        (rng.randint(0, 2), rng.choice(times), server)
        for server in rng.choices(["tick", "tock"], k=70)
    } | {
        (5, BOUNDARY_TIMES_NS[0], "tick"),
        (5, BOUNDARY_TIMES_NS[0], "tock"),
        (5, BOUNDARY_TIMES_NS[1], "tick"),
    }
    return [
        b.sample(epoch_ns, rng.choice(offsets), device_id=device_id, ntpserver=server)
        for device_id, epoch_ns, server in sorted(keys)
    ]


def _random_archived_segment(rng: Random) -> dict:
    def random_hop_latency() -> int | None:
        edge_case = rng.choice([None, None, -1, 0, -500 * US, 3 * SECOND, 40 * MS])
        return rng.randint(1, 12) * 250 * US if rng.random() < 0.9 else edge_case

    return b.make_archived_segment(
        _random_boundary_time(rng),
        _biased_choice(rng, rng.randint(15, 25) * MS, 0, -7, 1, 3 * SECOND),
        run_id=rng.randint(1, 12),
        device_id=rng.randint(1, 4),
        sequence=rng.choice(SEQUENCES),
        measurement=rng.choice(
            ["segments"] * 4 + ["uplink", "downlink"] * 2 + ["Uplink"]
        ),
        offset_ns=_biased_choice(rng, 250 * US, 0, None, -3),
        **{name: random_hop_latency() for name in HOP_COLUMNS},
    )


def _random_packet(rng: Random, frame_no: int) -> dict:
    icmp_type = rng.choice([0, 0, 8, 8, 3, None])
    endpoints = rng.choice([(b.ENB, b.S1), (b.SG1, b.SERVER)])[
        :: 1 if icmp_type else -1
    ]
    layers = [
        endpoints,
        *rng.choices([(b.UE, b.SERVER), endpoints, (b.UE, b.EPC)], k=rng.randint(0, 2)),
    ]
    layers = [
        {
            "src": _biased_choice(rng, src, None, *ADDRESSES),
            "dst": _biased_choice(rng, dst, None, dst),
        }
        for src, dst in layers
    ]
    return {
        "run_id": rng.randint(1, 4),
        "device_id": 1,
        "probe": rng.choice(["ue", "core", "core", "cloudlet", "xran"]),
        "frame_no": frame_no,
        "epoch_ns": _biased_choice(
            rng,
            BOUNDARY_TIMES_NS[5] + rng.randint(-2, 2) * 700,
            None,
            BOUNDARY_TIMES_NS[6],
        ),
        "ip_layers": _biased_choice(rng, layers, layers, None, []),
        "icmp_type": icmp_type,
        "icmp_id": _biased_choice(rng, 1, 1, 2, None),
        "icmp_seq": _biased_choice(rng, 725, 0, 65535, None),
        "data_time": _biased_choice(rng, ns_to_datetime(BOUNDARY_TIMES_NS[5]), None),
        "tcp_seq": _biased_choice(rng, None, 0, 2**32 - 1),
        "tcp_ack": rng.choice([None, 2**31]),
        "tcp_tsval": rng.choice([None, 5]),
    }


def _random_probe_rtt(rng: Random) -> dict:
    return {
        "experiment": rng.randint(1, 3),
        "probe": rng.choice(["core", "core", "core", "cloudlet", "ue"]),
        "src": rng.choice([b.S1, b.EPC, b.SERVER, "10.9.9.9"]),
        "dst": b.ENB,
        "data_time": ns_to_datetime(BOUNDARY_TIMES_NS[3] + rng.randint(-2, 2) * US),
        "rtt_ns": rng.randint(1, 4) * MS,
        "ingest_ts": ns_to_datetime(BOUNDARY_TIMES_NS[3] + rng.randint(-1, 1) * US),
    }


def _random_clock_log(rng: Random, log_id: int) -> dict:
    def random_duration() -> str:
        edge_cases = (
            "-0.0000000019s",
            "1.5ns",
            "12",
            "3µs",
            "5MS",
            "1e3us",
            "9999999999s",
            "1.us",
            "us",
        )
        return _biased_choice(
            rng,
            f"{rng.randint(-99, 99):+}{rng.choice(['ns', 'us', 'ms', 's'])}",
            *edge_cases,
        )

    def random_linux_line() -> str:
        edge_case_times = (
            "2024-11-03T11:30:00+05:30",
            "2024-02-30T01:00:00-05:00",
            "2024-11-03T01:00:00Z",
        )
        time = _biased_choice(
            rng, f"2024-11-03T01:00:{rng.randint(0, 61):02}-05:00", *edge_case_times
        )
        bracket = _biased_choice(
            rng, f"[ {random_duration()}]", "", "[]", "[1us] [2us]", "[\t1us]", "]1us["
        )
        line = b.make_chrony_line(time, random_duration(), bracket, random_duration())
        truncated_lines = (" ".join(line.split()[:count]) for count in (10, 11))
        return _biased_choice(
            rng, line, f"\t {line} \r", line.replace(" ", "\t"), "", *truncated_lines
        )

    def random_windows_line() -> str:
        edge_case_times = ("24:00:00", "1:30:00")
        edge_case_offsets = ("o:s o:7s o:8s", "o:+00.", "o:1s error")
        time = _biased_choice(
            rng, f"0{rng.randint(1, 2)}:30:{rng.randint(0, 20):02}", *edge_case_times
        )
        offset = _biased_choice(
            rng, f"o:{rng.uniform(-1, 1):+.11f}s", *edge_case_offsets
        )
        return f"{time}, d:+00.0312000s {offset}  [ * ]\r"

    ostype = rng.choice(["LINUX", "LINUX", "WINDOWS", "WINDOWS", "linux"])
    return b.make_clock_log(
        log_id,
        *(
            (random_windows_line if ostype == "WINDOWS" else random_linux_line)()
            for _ in range(_biased_choice(rng, 12, 0))
        ),
        ostype=ostype,
        arrived_ns=rng.choice(BOUNDARY_TIMES_NS[:2]),
        device_id=rng.randint(1, 2),
        day=rng.choice([date(2024, 11, 3), date(2024, 3, 10), date(2024, 3, 31)]),
    )


def _random_ping_log(rng: Random, log_id: int) -> dict:
    edge_cases = [
        *(
            "time=43ms",
            "time=1.2.3 ms",
            "time=. ms",
            "time=.5 ms",
            "time=7. ms\r",
            "Time=1 ms",
            "",
        ),
        *(
            "time=1 ms time=2 ms",
            "time=1 ms time= ms",
            "time=1 ms time=x ms",
            "time=0.0000019 ms",
        ),
        *("time=9223372036854.775807 ms", "time=9223372036854.775808 ms"),
    ]
    lines = [
        rng.choice([*edge_cases, *["ttl=62 time=19.98 ms"] * 6]) for _ in range(12)
    ]
    body = _biased_choice(rng, "\n".join(lines), None, "")
    return {
        "log_id": log_id,
        "experiment": rng.randint(2, 6),
        "file_name": "log",
        "body": body,
    }


def _random_upload(rng: Random, file_id: int) -> dict:
    return {
        "file_id": file_id,
        "run_id": rng.randint(1, 2),
        "device_id": 1,
        "probe": rng.choice(["core", "xran"]),
        "file_name": "upload",
        "ingest_ts": ns_to_datetime(b.NOON),
    }


def _random_backup(rng: Random) -> str | None:
    def random_csv_row() -> str:
        times = (
            "2024-03-31 02:30:00",
            "2024-02-30 01:00:00",
            "2024-01-01 01:00:00.1234567",
            "",
        )
        epochs = (
            "8999999999.999999999",
            "9000000000",
            "1.0123456789",
            "1.",
            "1e9",
            " 1",
            "07",
        )
        fields = [
            "0",
            _biased_choice(rng, "2023-11-06 16:08:57.00397", *times),
            _biased_choice(rng, '"Nov  6, 2023"', "0", "NA", "", '""', '"0"', '"open'),
            _biased_choice(rng, b.SERVER, "", ' "a,b"c'),
            _biased_choice(rng, "1699286937.000639", *epochs),
            '"Nov  6, 2023"',
            _biased_choice(rng, "256", "123456", "00001", "-1", ""),
            "1/256",
            _biased_choice(rng, b.UE, f"{b.UE}\r", f"{b.UE},", '"cut,', "\r"),
        ]
        return ",".join(fields[: _biased_choice(rng, 9, 9, 8, 0)])

    header = "Unnamed: 0,TIMESTAMP,data_time,dst,epoch,htime,identifier,sequence,src"
    return _biased_choice(
        rng, "\n".join([header, *(random_csv_row() for _ in range(40))]), None, ""
    )


def _random_frame(rng: Random) -> bytes:
    ts_option = struct.pack(">2B2I", 8, 10, 2**32 - 2, 0)
    tcp_options = [
        b"",
        b"\1\1" + ts_option,
        b"\2\4\5\xb4\4\2" + ts_option,
        b"\0\0" + ts_option,
        b"\3\0" + ts_option,
    ]
    tcp_options += [b"\5\x0c" + ts_option, b"\1" * 4 + ts_option[:8]]
    sent_us = b.NOON // US + rng.choice(
        [0, 1, 86_400 * 10**6, -86_400 * 10**6, 10**17, -(10**16)]
    )
    icmp = c.icmp(
        rng.choice([0, 8, 8, 3]),
        rng.choice([1, 65535]),
        _biased_choice(rng, sent_us, None),
    )
    tcp = c.tcp(2**32 - 1, rng.choice([None, 2**31]), rng.choice(tcp_options))
    protocol, payload = rng.choice([(1, icmp), (6, tcp)])
    packet = c.ipv4(
        *(
            _biased_choice(rng, b.UE, "255.0.0.1"),
            b.SERVER,
            _biased_choice(rng, protocol, protocol, 17),
            payload,
        ),
        options=_biased_choice(rng, b"", bytes(4), bytes(40)),
        fragment=_biased_choice(rng, 0x4000, 0x2000, 0x0001, 0x1000),
    )
    gtp_headers = [
        (0x30, b""),
        (0x32, b"\0\0\0\x85"),
        (0x34, bytes(4)),
        (0x34, b"\0\0\0\x85\0\0\0\0"),
    ]
    gtp_headers += [(0x34, b"\0\0\0\x85\1\0\0\x40\2" + bytes(7)), (0x50, b"")]
    for _ in range(rng.choice([0, 0, 1, 1, 1, 2])):
        (flags, extra), message_type = rng.choice(gtp_headers), _biased_choice(
            rng, 255, 1
        )
        packet = c.gtp_tunnel(
            b.ENB, b.S1, packet, flags=flags, extra=extra, message=message_type
        )
    return _biased_choice(
        rng, packet, packet[: rng.randrange(len(packet))], rng.randbytes(30)
    )


def _random_capture_files(rng: Random) -> list[dict]:
    contents = [
        c.pcap(
            [
                (b.NOON + rng.choice([0, 1, 1001]), _random_frame(rng))
                for _ in range(40)
            ],
            order=rng.choice("<>"),
            nanos=rng.random() < 0.5,
            link=rng.choice([1, 113]),
            snap=_biased_choice(rng, 65535, 0, 60, 90),
        )
        for _ in range(20)
    ]
    complete_pcap = contents[0]
    contents += [complete_pcap[:size] for size in (0, 23, 24, 30, -1)]
    contents += [complete_pcap] * 5 + [None, None, bytes(99)]
    for unsupported in ({"link": 147}, {"ethertype": b"\x81\0"}):
        contents.append(c.pcap([(b.NOON, _random_frame(rng))], **unsupported))
    return [
        _random_upload(rng, file_id) | {"content": content}
        for file_id, content in enumerate(contents)
    ]
