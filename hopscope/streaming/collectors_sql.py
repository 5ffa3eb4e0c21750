"""DuckDB reference queries for the final results of :mod:`hopscope.streaming.collectors`."""

from hopscope.plans.clocks_sql import LOGGED_SAMPLES
from hopscope.plans.probes_sql import PACKETS

STREAM_OBSERVATIONS = f"""
SELECT run_id, probe, frame_no, if(is_tcp, 'tcp', 'icmp') AS protocol, src, dst, epoch_ns,
    if(is_ping, sequence, NULL) AS sequence, tcp_seq AS seqnum,
    if(is_tcp, coalesce(tcp_ack, 0), NULL) AS acknum,
    if(is_tcp, coalesce(tcp_tsval, 0), NULL) AS tsval
FROM {PACKETS} WHERE allowed AND (is_ping OR is_tcp)"""

STREAM_DEDUP = """
SELECT DISTINCT ON (run_id, sequence, probe, src, dst)
    run_id, sequence, probe, src, dst, epoch_ns, ingest_ts
FROM icmp_observations ORDER BY ingest_ts, epoch_ns"""

STREAM_OFFSETS = LOGGED_SAMPLES

STREAM_PROBE_LIVENESS = """
SELECT device_id, probe, count(*) AS sightings,
    count(*) FILTER (abs(epoch_us(ingest_ts) * 1000 - epoch_ns) > 30000000000) AS late_sightings,
    max(ingest_ts) AS last_ingest_ts, max(epoch_ns) AS last_epoch_ns,
    last_ingest_ts >= TIMESTAMPTZ '2024-11-11 23:00:00+00' AS live
FROM icmp_observations GROUP BY device_id, probe"""
