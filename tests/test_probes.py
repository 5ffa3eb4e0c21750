"""Test the probe jobs on hand-crafted packets."""

from hopscope.functions.times import ns_to_datetime
from hopscope.plans import experiments, probes
from hopscope.sources.tables import PACKETS, PING_RUNS
from tests.support.building import ENB, NOON, S1, SERVER, UE, write_table
from tests.support.comparing import collect_sorted_rows

OUT, BACK = [(UE, SERVER)], [(SERVER, UE)]


def frames(*packet_specs: tuple[list | None, dict]) -> list[dict]:
    """Build core probe packets, numbered from 1, from (IP layers, field overrides) pairs."""
    return [
        {
            "run_id": 1,
            "device_id": 1,
            "probe": "core",
            "frame_no": frame_no,
            "epoch_ns": NOON,
        }
        | {"ip_layers": layers and [{"src": src, "dst": dst} for src, dst in layers]}
        | overrides
        for frame_no, (layers, overrides) in enumerate(packet_specs, start=1)
    ]


def make_echo_packet(icmp_type: int, offset_ns: int = 0, **overrides) -> dict:
    defaults = {"icmp_id": 1, "icmp_seq": 725, "data_time": ns_to_datetime(NOON)}
    return defaults | {"icmp_type": icmp_type, "epoch_ns": NOON + offset_ns} | overrides


def test_tcp_takes_precedence_unless_disabled(spark, data_dir):
    rows = frames(
        (None, {}),
        ([], make_echo_packet(8)),
        (OUT, make_echo_packet(3, tcp_seq=0)),
        ([(None, UE)], {}),
    )
    write_table(data_dir, PACKETS, rows)
    assert collect_sorted_rows(
        probes.protocol_split(spark, data_dir).drop("probe")
    ) == [
        (False, "non_ip", 2, 0),
        (False, "other", 1, 0),
        (False, "tcp", 1, 1),
        (True, "icmp", 1, 1),
        (True, "non_ip", 2, 0),
        (True, "other", 1, 0),
    ]


def test_host_filter_matches_tunnelled_addresses(spark, data_dir):
    tunnel_layers = [("unlisted", S1), *OUT]
    rows = frames(
        (tunnel_layers, make_echo_packet(8)),
        (tunnel_layers, {"tcp_seq": 7}),
        (tunnel_layers, {"tcp_seq": 7, "probe": "ue"}),
        (BACK, make_echo_packet(3, tcp_seq=8)),
        ([(ENB, S1), (None, None)], make_echo_packet(8)),
        (OUT, make_echo_packet(8, epoch_ns=None)),
        (OUT, make_echo_packet(8, probe="cloudlet")),
    )
    write_table(data_dir, PACKETS, rows)
    filtered_df = probes.host_filter_ingest(spark, data_dir)
    assert collect_sorted_rows(
        filtered_df, "frame_no", "protocol", "src", "sequence", "seqnum"
    ) == [
        (1, "icmp", "unlisted", "725/54530", None),
        (3, "tcp", "unlisted", None, 7),
        (4, "tcp", SERVER, None, 8),
    ]


def test_reply_matches_latest_request_at_or_before_it(spark, data_dir):
    requests = [(OUT, make_echo_packet(8, offset_ns)) for offset_ns in (10, 10, 20)]
    replies = [(BACK, make_echo_packet(0, offset_ns)) for offset_ns in (9, 19, 20)]
    rows = frames(
        *requests,
        *replies,
        (OUT, make_echo_packet(0, 30)),
        (BACK, make_echo_packet(0, 30, icmp_id=None)),
    )
    write_table(data_dir, PACKETS, [*rows, rows[4]])
    paired_df = probes.echo_pairing(spark, data_dir)
    assert collect_sorted_rows(
        paired_df, "frame_no", "request_frame_no", "response_ns"
    ) == [
        (4, None, None),
        (5, 2, 9),
        (6, 3, 0),
        (7, None, None),
    ]


def test_experiment_ingest_computes_response_times_for_server_traffic(spark, data_dir):
    write_table(data_dir, PING_RUNS, [{"run_id": 1, "experiment": 9}, {"run_id": 2}])
    rows = frames(
        *[([(ENB, S1), *OUT], make_echo_packet(8))] * 2,
        ([(S1, ENB), *BACK], make_echo_packet(0, 40)),
        ([(S1, ENB)], make_echo_packet(0, 50)),
        ([(S1, ENB), *BACK], make_echo_packet(0, 60, data_time=None)),
        (BACK, make_echo_packet(0, 70)),
    )
    write_table(
        data_dir, PACKETS, [*rows, rows[2], *(row | {"run_id": 2} for row in rows)]
    )
    response_times_df = experiments.experiment_probe_ingest(spark, data_dir)
    assert (
        collect_sorted_rows(response_times_df)
        == [(9, 1, "core", 3, S1, ENB, ns_to_datetime(NOON), 40)] * 2
    )
