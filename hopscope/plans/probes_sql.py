"""DuckDB SQL reference queries for :mod:`hopscope.plans.probes`."""

from hopscope.plans.segments_sql import format_local_time_sql

PACKETS = """(
    SELECT *, ip_layers[1].src AS src, ip_layers[1].dst AS dst,
        coalesce(ip_layers[1].src IN (SELECT address FROM network_nodes)
                 AND ip_layers[1].dst IN (SELECT address FROM network_nodes), false) AS allowed,
        tcp_seq IS NULL AND icmp_type IS NOT NULL AND icmp_seq IS NOT NULL
            AND epoch_ns IS NOT NULL AS is_ping,
        tcp_seq IS NOT NULL AND epoch_ns IS NOT NULL AS is_tcp,
        (icmp_seq & 255) * 256 + ((icmp_seq >> 8) & 255) AS identifier,
        icmp_seq || '/' || identifier AS sequence,
        make_timestamp(epoch_ns // 1000)::DATE AS event_date
    FROM packets)"""


def has_role_sql(role: str) -> str:
    """Return a SQL predicate that is true if any IP layer has an address with ``role``."""
    return f"""list_has_any(
        [layer.src FOR layer IN ip_layers] || [layer.dst FOR layer IN ip_layers],
        (SELECT list(address) FROM network_nodes WHERE role = '{role}'))"""


PROBE_ICMP_INGEST = f"""
SELECT run_id, device_id, probe, frame_no, src, dst, sequence, identifier, epoch_ns,
    {format_local_time_sql("epoch_ns")} AS htime, data_time, event_date
FROM {PACKETS} WHERE probe IN ('ue', 'core', 'cloudlet') AND is_ping AND allowed"""

PROBE_TCP_INGEST = f"""
SELECT run_id, probe, frame_no, src, dst, tcp_seq AS seqnum, coalesce(tcp_ack, 0) AS acknum,
    coalesce(tcp_tsval, 0) AS tsval, epoch_ns, event_date
FROM {PACKETS} WHERE probe IN ('ue', 'core', 'cloudlet') AND is_tcp AND allowed"""

RADIO_PROBE_INGEST = f"""
SELECT run_id, frame_no, src, dst, tunnel.src AS gtp_src, tunnel.dst AS gtp_dst,
    sequence, identifier, epoch_ns, data_time
FROM (SELECT *, [layer FOR layer IN ip_layers IF layer.src <> src][1] AS tunnel FROM {PACKETS})
WHERE probe = 'xran' AND is_ping AND {has_role_sql("enb")}"""

HOST_FILTER_INGEST = f"""
SELECT run_id, probe, frame_no, if(is_tcp, 'tcp', 'icmp') AS protocol, src, dst,
    if(is_tcp, NULL, sequence) AS sequence, tcp_seq AS seqnum, epoch_ns
FROM {PACKETS}
WHERE probe IN ('ue', 'core') AND {has_role_sql("cloudlet")}
    AND (is_ping OR is_tcp AND (probe = 'ue' OR allowed))"""

PROTOCOL_SPLIT = f"""
SELECT tcp_off, probe,
    CASE WHEN coalesce(len(ip_layers), 0) = 0 THEN 'non_ip'
         WHEN tcp_seq IS NOT NULL AND NOT tcp_off THEN 'tcp'
         WHEN icmp_type IS NOT NULL THEN 'icmp' ELSE 'other' END AS protocol,
    count(*) AS frames, count(*) FILTER (allowed) AS allowed
FROM (SELECT *, unnest([false, true]) AS tcp_off FROM {PACKETS}) GROUP BY ALL"""

ECHO_JOIN_CONDITION = """
    q.icmp_type = 8 AND q.run_id = r.run_id AND q.probe = r.probe AND q.icmp_id = r.icmp_id
    AND q.icmp_seq = r.icmp_seq AND q.src = r.dst AND q.dst = r.src AND q.epoch_ns <= r.epoch_ns"""

ECHO_PAIRING = f"""
WITH echoes AS (
    SELECT * FROM {PACKETS}
    WHERE COLUMNS(['epoch_ns', 'icmp_id', 'icmp_seq', 'src', 'dst']) IS NOT NULL)
SELECT r.run_id, r.probe, r.frame_no, r.src, r.dst, r.icmp_seq,
    q.frame_no AS request_frame_no, r.epoch_ns - q.epoch_ns AS response_ns
FROM echoes r LEFT JOIN echoes q ON {ECHO_JOIN_CONDITION}
WHERE r.icmp_type = 0
QUALIFY row_number() OVER (
    PARTITION BY r.run_id, r.probe, r.frame_no ORDER BY q.epoch_ns DESC, q.frame_no DESC) = 1"""
