"""DuckDB SQL equivalents of the jobs in :mod:`hopscope.plans.segments`."""

HOPS = """
    e1 - e0 AS ue_xran_ns, e2 - e1 AS xran_epc_ns, e3 - e2 AS epc_cloudlet_ns,
    e4 - e3 AS cloudlet_proc_ns,
    e5 - e4 AS cloudlet_epc_ns, e6 - e5 AS epc_xran_ns, e7 - e6 AS xran_ue_ns"""

CORRECTION = """
    coalesce(median_ns, 0) AS offset_ns,
    e1 - e0 - coalesce(median_ns, 0) AS ue_xran_adjust_ns,
    e7 - e6 + coalesce(median_ns, 0) AS xran_ue_adjust_ns"""

STEP_TIMES = ", ".join(
    f"min(epoch_ns) FILTER (step = {step}) AS e{step}" for step in range(8)
)

PATH_SIGHTINGS = (
    "(SELECT * FROM icmp_observations WHERE probe IN ('ue', 'core', 'cloudlet'))"
)

DEVICE_OFFSETS = """(
    SELECT device_id, count(offset_ns) AS samples, median(offset_ns::DOUBLE) AS median_ns
    FROM clock_offsets GROUP BY device_id)"""


def pings(
    observations: str = PATH_SIGHTINGS, group_keys: str = "run_id, sequence"
) -> str:
    """Build a subquery that checks ping completeness using the first-ingested row per link."""
    return f"""(
    SELECT {group_keys}, {STEP_TIMES},
        min(device_id) FILTER (step = 0) AS device_id,
        min(ingest_ts) AS first_ingest_ts, min(earliest_ns) AS first_ns,
        count(*) AS sightings,
        count(*) FILTER (step IS NULL) AS strays,
        coalesce(sum(DISTINCT 2 ** step) FILTER (step BETWEEN 0 AND 7), 0)::INT AS step_mask,
        sightings = 8 AND step_mask = 255 AS complete,
        CASE WHEN count(DISTINCT probe) < 3 THEN 'missing_probe'
             WHEN step_mask <> 255 THEN 'missing_step' ELSE 'extra_rows' END AS reason
    FROM (SELECT *, min(epoch_ns) OVER (PARTITION BY {group_keys}) AS earliest_ns FROM {observations}
          QUALIFY row_number() OVER (
              PARTITION BY {group_keys}, probe, src, dst ORDER BY ingest_ts, epoch_ns, device_id) = 1)
    LEFT JOIN topology USING (probe, src, dst)
    GROUP BY {group_keys})"""


def ping_sessions_sql(observations: str = PATH_SIGHTINGS) -> str:
    """Like :func:`pings`, but sessionized: a gap of over ten seconds starts a new ``use_no``."""
    sessionized = f"""(
    SELECT *, 1 + count(*) FILTER (gap_ns > 10000000000) OVER (
        PARTITION BY run_id, sequence ORDER BY epoch_ns) AS use_no
    FROM (SELECT *, epoch_ns - lag(epoch_ns) OVER (
              PARTITION BY run_id, sequence ORDER BY epoch_ns) AS gap_ns
          FROM {observations}))"""
    return pings(sessionized, "run_id, sequence, use_no")


def format_local_time_sql(epoch_ns: str, pattern: str = "%Y-%m-%d %H:%M:%S.%f") -> str:
    """Build an expression that formats epoch nanoseconds as New York local time."""
    return f"strftime(timezone('America/New_York', make_timestamptz({epoch_ns} // 1000)), '{pattern}')"


ON_TIME_SIGHTINGS = f"""(
    SELECT * FROM {PATH_SIGHTINGS}
    WHERE abs(epoch_us(ingest_ts) * 1000 - epoch_ns) <= 30000000000)"""

COMPLETE_PINGS = f"(SELECT * FROM {pings()} WHERE complete)"

LENIENT_PINGS = f"""(
    SELECT run_id, sequence, min(device_id) FILTER (step = 0) AS device_id, {STEP_TIMES}
    FROM icmp_observations JOIN topology USING (probe, src, dst)
    WHERE step BETWEEN 0 AND 7
    GROUP BY run_id, sequence HAVING count(DISTINCT step) = 8)"""

RULE_LABELS = """(
    SELECT *, CASE rule_direction || ' ' || probe
        WHEN 'uplink ue' THEN 0
        WHEN 'uplink core' THEN if(to_core, 1, 2)
        WHEN 'uplink cloudlet' THEN 3
        WHEN 'downlink cloudlet' THEN 4
        WHEN 'downlink core' THEN if(to_core, 5, 6)
        WHEN 'downlink ue' THEN 7 END AS rule_step
    FROM (SELECT o.*, d.role IN ('epc', 's1', 'sg1') AS to_core,
              CASE WHEN d.role = 'cloudlet' THEN 'uplink'
                   WHEN s.role = 'cloudlet' THEN 'downlink'
                   WHEN to_core THEN 'uplink'
                   WHEN s.role IN ('epc', 's1', 'sg1') THEN 'downlink' END AS rule_direction
          FROM icmp_observations o
          LEFT JOIN network_nodes s ON s.address = o.src
          LEFT JOIN network_nodes d ON d.address = o.dst))"""

SEGMENTS_WIDE = f"""
SELECT run_id, sequence, device_id, e0 AS start_ns, e7 AS end_ns, e7 - e0 AS rtt_ns, {HOPS},
    coalesce(samples, 0) AS offset_samples, {CORRECTION}, {format_local_time_sql("e0")} AS htime
FROM {COMPLETE_PINGS} LEFT JOIN {DEVICE_OFFSETS} USING (device_id)"""

HOP_MEDIANS = f"""
WITH medians AS (
    SELECT count(*) AS pings, [
        median(ue_xran_adjust_ns), median(xran_epc_ns), median(epc_cloudlet_ns),
        median(cloudlet_proc_ns), median(cloudlet_epc_ns), median(epc_xran_ns),
        median(xran_ue_adjust_ns), median(rtt_ns)] AS ns
    FROM ({SEGMENTS_WIDE}))
SELECT unnest(['ue_xran_adjust', 'xran_epc', 'epc_cloudlet', 'cloudlet_proc', 'cloudlet_epc',
               'epc_xran', 'xran_ue_adjust', 'rtt']) AS hop,
    pings, unnest(ns) / 1e6 AS median_ms
FROM medians"""

REJECTED_SEQUENCES = f"""
SELECT run_id, sequence, step_mask, sightings, strays, reason FROM {pings()} WHERE NOT complete"""

_TODAYS_SIGHTINGS = f"""(
    SELECT * FROM {PATH_SIGHTINGS}
    WHERE epoch_ns >= epoch_us(TIMESTAMPTZ '2024-11-11 05:00:00+00') * 1000)"""

SEGMENTS_SINCE_MIDNIGHT = f"""
SELECT run_id, sequence, e0 AS start_ns, e7 - e0 AS rtt_ns, {HOPS}
FROM {pings(_TODAYS_SIGHTINGS)} WHERE complete"""

SEGMENTS_REUSED_SEQUENCES = f"""
SELECT run_id, sequence, use_no::INT AS use_no, e0 AS start_ns, e7 - e0 AS rtt_ns, {HOPS}
FROM {ping_sessions_sql()} WHERE complete"""

SEGMENTS_RANGE_OFFSET = f"""
WITH pings AS {COMPLETE_PINGS},
spans AS (SELECT run_id, device_id, min(e0) AS lo, max(e0) AS hi FROM pings GROUP BY ALL),
medians AS (
    SELECT run_id, device_id, count(offset_ns) AS samples, median(offset_ns::DOUBLE) AS median_ns
    FROM spans JOIN clock_offsets USING (device_id)
    WHERE epoch_us(ts) * 1000 BETWEEN lo AND hi GROUP BY ALL)
SELECT run_id, sequence, device_id, coalesce(samples, 0) AS offset_samples, {CORRECTION}
FROM pings LEFT JOIN medians USING (run_id, device_id)"""

_DATED_SIGHTINGS = f"""(
    SELECT *, timezone('America/New_York', make_timestamptz(epoch_ns // 1000))::DATE AS local_date
    FROM {PATH_SIGHTINGS})"""

SEGMENTS_DAILY_BACKFILL = f"""
WITH pings AS (
    SELECT * FROM {pings(_DATED_SIGHTINGS, "run_id, sequence, local_date")} WHERE complete
    QUALIFY local_date = min(local_date) OVER (PARTITION BY run_id, sequence)),
spans AS (
    SELECT run_id, device_id, local_date, min(e0) AS lo, max(e0) AS hi FROM pings GROUP BY ALL),
medians AS (
    SELECT run_id, device_id, local_date, count(offset_ns) AS samples,
        median(offset_ns::DOUBLE) AS median_ns
    FROM spans JOIN clock_offsets USING (device_id)
    WHERE epoch_us(ts) * 1000 BETWEEN lo AND hi GROUP BY ALL)
SELECT run_id, sequence, local_date, device_id, e0 AS start_ns, e7 - e0 AS rtt_ns, {HOPS},
    coalesce(samples, 0) AS offset_samples, {CORRECTION}
FROM pings LEFT JOIN medians USING (run_id, device_id, local_date)"""

SEGMENTS_NEAREST_OFFSET = f"""
SELECT run_id, sequence, ts AS sample_ts, offset_ns,
    e1 - e0 - offset_ns AS ue_xran_adjust_ns, e7 - e6 + offset_ns AS xran_ue_adjust_ns
FROM {COMPLETE_PINGS} p
LEFT JOIN (SELECT *, epoch_us(ts) * 1000 AS ns FROM clock_offsets WHERE offset_ns IS NOT NULL) c
    ON c.device_id = p.device_id AND ns BETWEEN e0 - 60000000000 AND e0 + 60000000000
QUALIFY row_number() OVER (PARTITION BY run_id, sequence ORDER BY abs(ns - e0), ts, offset_ns) = 1
"""

SEGMENTS_LEGACY_EXPORT = f"""
SELECT run_id, sequence, start_ns // 1000 AS time_us,
    ue_xran_ns / 1e9 AS ue_xran_s, xran_epc_ns / 1e9 AS xran_epc_s,
    cloudlet_proc_ns / 1e9 AS cloudlet_epc_s, cloudlet_epc_ns / 1e9 AS epc_cloudlet_s,
    epc_xran_ns / 1e9 AS epc_xran_s, xran_ue_ns / 1e9 AS xran_ue_s,
    rtt_ns / 1e9 AS rtt_s, offset_ns / 1e9 AS offset_s,
    ue_xran_adjust_ns / 1e9 AS ue_xran_adjust_s, xran_ue_adjust_ns / 1e9 AS xran_ue_adjust_s
FROM ({SEGMENTS_WIDE})"""

SEGMENTS_DIRECTIONAL = f"""
WITH times AS (
    SELECT run_id, sequence, min(device_id) FILTER (step = 0) AS device_id, {STEP_TIMES}
    FROM (SELECT *, rule_step AS step FROM {RULE_LABELS})
    GROUP BY run_id, sequence HAVING count(DISTINCT step) = 8),
both_ways AS (
    SELECT *, unnest([true, false]) AS up FROM times LEFT JOIN {DEVICE_OFFSETS} USING (device_id))
SELECT run_id, sequence, if(up, 'uplink', 'downlink') AS direction, e0 AS start_ns,
    if(up, e1 - e0, e7 - e6) AS ue_xran_ns, if(up, e2 - e1, e6 - e5) AS xran_epc_ns,
    if(up, e3 - e2, e5 - e4) AS epc_cloudlet_ns, if(up, 0, e4 - e3) AS cloudlet_proc_ns,
    e7 - e0 AS rtt_ns, e7 - e0 AS stepsum_ns,
    coalesce(samples, 0) AS offset_samples, coalesce(median_ns, 0) AS offset_ns,
    ue_xran_ns + if(up, -offset_ns, offset_ns) AS ue_xran_adjust_ns
FROM both_ways"""

STEP_DELTAS = f"""
WITH steps AS (
    SELECT *, unnest(range(8))::INT AS step, unnest([e0, e1, e2, e3, e4, e5, e6, e7]) AS epoch_ns
    FROM {LENIENT_PINGS}),
lagged AS (
    SELECT *, lag(epoch_ns) OVER (PARTITION BY run_id, sequence ORDER BY step) AS previous_ns
    FROM steps)
SELECT run_id, sequence, step, epoch_ns, previous_ns,
    epoch_ns - coalesce(previous_ns, 0) AS delta_ns, e0 AS start_ns, e7 - e0 AS rtt_ns,
    (sum(epoch_ns - previous_ns) OVER (PARTITION BY run_id, sequence))::BIGINT AS stepsum_ns
FROM lagged"""

UNWRITTEN_SEGMENTS = f"""
SELECT run_id, sequence, e0 AS start_ns, {HOPS} FROM {COMPLETE_PINGS}
EXCEPT
SELECT run_id, sequence, e0 AS start_ns, {HOPS} FROM {pings(ON_TIME_SIGHTINGS)} WHERE complete"""

RADIO_HOP_SPLIT = f"""
WITH path AS (
    SELECT run_id, sequence, {STEP_TIMES}
    FROM {PATH_SIGHTINGS} JOIN topology USING (probe, src, dst) GROUP BY ALL),
radio AS (
    SELECT run_id, sequence, {STEP_TIMES}
    FROM icmp_observations o JOIN topology t USING (src, dst)
    WHERE o.probe = 'xran' AND t.probe = 'core' GROUP BY ALL)
SELECT run_id, sequence, p.e7 - p.e0 AS rtt_ns, (r.e1 - p.e0) + (p.e7 - r.e6) AS air_ns,
    (p.e1 - r.e1) + (r.e6 - p.e6) AS wired_ns
FROM path p JOIN radio r USING (run_id, sequence) WHERE air_ns + wired_ns IS NOT NULL"""
