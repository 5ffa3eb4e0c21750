"""DuckDB SQL equivalents of the jobs in :mod:`hopscope.plans.experiments`."""

from hopscope.plans.clocks_sql import lines, scaled
from hopscope.plans.probes_sql import ECHO_JOIN_CONDITION, PACKETS, has_role_sql

PING_LOG_INGEST = f"""
WITH timed AS (
    SELECT *, regexp_extract_all(line, 'time=([0-9.]*) ms', 1)[-1] AS millis,
        {scaled("millis", "1000000")} AS rtt_ns
    FROM {lines("ping_logs")})
SELECT log_id, line_no, experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY log_id, line_no) AS reply_no, rtt_ns
FROM timed WHERE regexp_matches(millis, '[0-9]') AND rtt_ns IS NOT NULL"""

EXPERIMENT_PROBE_INGEST = f"""
WITH echoes AS (
    SELECT p.*, experiment FROM {PACKETS} p JOIN ping_runs USING (run_id)
    WHERE experiment IS NOT NULL AND probe IN ('core', 'cloudlet') AND allowed),
timed AS (
    SELECT experiment, run_id, probe, frame_no, src, dst, data_time,
        epoch_ns - (SELECT max(q.epoch_ns) FROM echoes q WHERE {ECHO_JOIN_CONDITION}) AS rtt_ns
    FROM echoes r WHERE icmp_type = 0 AND (probe = 'cloudlet' OR {has_role_sql("cloudlet")}))
SELECT * FROM timed WHERE data_time IS NOT NULL AND rtt_ns IS NOT NULL"""

_REPLIES_AND_TRIPLES = f"""
replies AS ({PING_LOG_INGEST}),
roled AS (
    SELECT *, CASE WHEN probe = 'cloudlet' THEN 'cloudlet' WHEN probe <> 'core' THEN NULL
        WHEN src IN (SELECT address FROM network_nodes WHERE role IN ('s1', 'epc')) THEN 'xran'
        ELSE 'epc' END AS role
    FROM experiment_rtts),
triples AS (
    SELECT experiment, data_time, x.rtt_ns AS xran_ns, e.rtt_ns AS epc_ns, c.rtt_ns AS cloudlet_ns,
        row_number() OVER (PARTITION BY experiment ORDER BY
            x.ingest_ts, e.ingest_ts, c.ingest_ts, x.rtt_ns, e.rtt_ns, c.rtt_ns) AS row_no
    FROM roled x
    JOIN roled e USING (experiment, data_time)
    JOIN roled c USING (experiment, data_time)
    WHERE x.role = 'xran' AND e.role = 'epc' AND c.role = 'cloudlet')"""

EXPERIMENT_BREAKDOWN = f"""
WITH {_REPLIES_AND_TRIPLES}
SELECT experiment, row_no, rtt_ns - xran_ns AS ue_xran_ns, xran_ns - epc_ns AS xran_epc_ns,
    epc_ns - cloudlet_ns AS epc_cloudlet_ns,
    count(rtt_ns) OVER whole = count(xran_ns) OVER whole AS counts_match
FROM (SELECT *, reply_no AS row_no FROM replies) FULL JOIN triples USING (experiment, row_no)
WINDOW whole AS (PARTITION BY experiment)"""

EXPERIMENT_ROLE_COUNTS = f"""
WITH {_REPLIES_AND_TRIPLES},
counted AS (
    SELECT experiment, role FROM roled
    UNION ALL SELECT experiment, 'device' FROM replies
    UNION ALL SELECT experiment, 'joined' FROM triples
    UNION ALL SELECT experiment, NULL FROM ping_logs)
SELECT experiment, count(*) FILTER (role = 'device') AS device_rows,
    count(*) FILTER (role = 'xran') AS xran_rows, count(*) FILTER (role = 'epc') AS epc_rows,
    count(*) FILTER (role = 'cloudlet') AS cloudlet_rows,
    count(*) FILTER (role = 'joined') AS joined_rows,
    device_rows = xran_rows AND xran_rows = epc_rows AND epc_rows = cloudlet_rows
        AND cloudlet_rows = joined_rows AS consistent
FROM counted GROUP BY experiment"""

EXPERIMENT_RTT_JOIN = f"""
WITH {_REPLIES_AND_TRIPLES},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY experiment, data_time, role ORDER BY ingest_ts, rtt_ns) AS place
    FROM roled)
SELECT experiment, data_time, x.rtt_ns AS xran_rtt_ns, e.rtt_ns AS epc_rtt_ns,
    c.rtt_ns AS cloudlet_rtt_ns
FROM placed x
JOIN placed e USING (experiment, data_time, place)
JOIN placed c USING (experiment, data_time, place)
WHERE x.role = 'xran' AND e.role = 'epc' AND c.role = 'cloudlet'"""

_CONDITIONS = ", ".join(
    f"coalesce(nullif(lower(trim({name}, ' ')), ''), 'unknown') AS {name}"
    for name in ("site", "mobility", "traffic")
)

EXPERIMENT_CAMPAIGN = f"""
WITH shares AS MATERIALIZED ({EXPERIMENT_BREAKDOWN}),
valued AS (
    SELECT experiment, unnest(['ue_xran', 'xran_epc', 'epc_cloudlet']) AS metric,
        unnest([ue_xran_ns, xran_epc_ns, epc_cloudlet_ns]) AS ns
    FROM shares
    UNION ALL SELECT experiment, 'rtt', rtt_ns FROM ({PING_LOG_INGEST})),
first_runs AS (FROM ping_runs QUALIFY run_id = min(run_id) OVER (PARTITION BY experiment))
SELECT {_CONDITIONS}, metric, count(*) AS samples, count(DISTINCT experiment) AS experiments,
    count(DISTINCT experiment) FILTER (NOT counts_match) AS mismatched,
    median(ns::DOUBLE) / 1e6 AS median_ms, quantile_cont(ns::DOUBLE, 0.95) / 1e6 AS p95_ms
FROM valued
JOIN (SELECT DISTINCT experiment, counts_match FROM shares) USING (experiment)
LEFT JOIN first_runs USING (experiment)
WHERE ns IS NOT NULL GROUP BY ALL"""

EXPERIMENT_SUMMARY = f"""
WITH {_REPLIES_AND_TRIPLES}
SELECT experiment, median(ms) FILTER (role = 'device') AS rtt_ms,
    rtt_ms - median(ms) FILTER (role = 'xran') AS radio_ms,
    median(ms) FILTER (role = 'xran') - median(ms) FILTER (role = 'epc') AS core_ms,
    median(ms) FILTER (role = 'epc') - median(ms) FILTER (role = 'cloudlet') AS backhaul_ms,
    median(ms) FILTER (role = 'cloudlet') AS server_ms
FROM (SELECT experiment, role, rtt_ns / 1e6 AS ms FROM roled WHERE role IS NOT NULL
      UNION ALL SELECT experiment, 'device', rtt_ns / 1e6 FROM replies)
GROUP BY experiment"""
