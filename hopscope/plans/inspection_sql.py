"""DuckDB SQL equivalents of the jobs in :mod:`hopscope.plans.inspection`."""

from hopscope.plans.segments_sql import (
    LENIENT_PINGS,
    PATH_SIGHTINGS,
    RULE_LABELS,
    format_local_time_sql,
)

LABEL_STEPS = f"""
SELECT run_id, sequence, probe, src, dst, epoch_ns, step, direction,
    coalesce(leg, 'unknown') AS leg, rule_step, rule_direction,
    CASE WHEN rule_step = 0 THEN 'start' WHEN rule_step IN (1, 7) THEN 'ue_xran'
         WHEN rule_step IN (2, 6) THEN 'xran_epc' WHEN rule_step IN (3, 5) THEN 'epc_cloudlet'
         WHEN rule_step = 4 THEN 'cloudlet_proc' ELSE 'unknown' END AS rule_leg
FROM {RULE_LABELS} LEFT JOIN topology USING (probe, src, dst)"""

NAME_ADDRESSES = """
SELECT run_id, sequence, probe, src, dst, epoch_ns,
    s.role AS src_role, s.host AS src_host, d.role AS dst_role, d.host AS dst_host
FROM icmp_observations
LEFT JOIN network_nodes s ON s.address = src LEFT JOIN network_nodes d ON d.address = dst"""

PROBE_COVERAGE = """
SELECT run_id, sequence, list_has_all(seen, ['core', 'cloudlet']) AS at_two,
    list_has_all(seen, ['core', 'cloudlet', 'ue']) AS at_three,
    list_has_all(seen, ['core', 'cloudlet', 'ue', 'xran']) AS at_four,
    coalesce(array_to_string(
        [p FOR p IN ['cloudlet', 'core', 'ue'] IF NOT list_contains(seen, p)], ','), '') AS missing
FROM (SELECT run_id, sequence, list(probe) AS seen FROM icmp_observations GROUP BY ALL)"""

SEEN_BY_ALL_PROBES = f"""
SELECT run_id, sequence, probe, src, dst, epoch_ns, ingest_ts, count(*) OVER ping AS sightings
FROM (SELECT DISTINCT ON (run_id, sequence, probe, src, dst) *
      FROM {PATH_SIGHTINGS} ORDER BY ingest_ts, epoch_ns)
WINDOW ping AS (PARTITION BY run_id, sequence)
QUALIFY count(DISTINCT probe) OVER ping = 3"""

COLLAPSE_DOUBLE_REPORTS = """
SELECT run_id, sequence, probe, src, dst, count(*) AS reports, min(epoch_ns) AS earliest_ns,
    max(epoch_ns) AS latest_ns, first(epoch_ns ORDER BY ingest_ts, epoch_ns) AS first_arrival_ns,
    max(ingest_ts) AS last_ingest_ts, max(data_time) AS last_data_time
FROM icmp_observations GROUP BY ALL"""

EXACT_DEDUP = """
SELECT run_id, sequence, probe, epoch_ns, first(src ORDER BY ingest_ts, src, dst) AS src,
    first(dst ORDER BY ingest_ts, src, dst) AS dst, min(ingest_ts) AS ingest_ts,
    count(*) AS copies, count(DISTINCT o) AS distinct_copies
FROM icmp_observations o GROUP BY run_id, sequence, probe, epoch_ns"""

DOUBLE_REPORT_GAP = """
SELECT probe, src, dst, count(gap) AS gaps, count(*) FILTER (gap < 100000000) AS short_gaps,
    median(gap::DOUBLE) FILTER (gap < 100000000) AS median_gap_ns
FROM (SELECT *, epoch_ns - lag(epoch_ns) OVER (
          PARTITION BY device_id, probe, src, dst ORDER BY ingest_ts, epoch_ns) AS gap
      FROM icmp_observations)
GROUP BY ALL HAVING short_gaps > 0"""

SEQUENCE_TRACE = f"""
SELECT run_id, row_number() OVER run AS sighting_no, probe, src, dst, epoch_ns,
    epoch_ns - min(epoch_ns) OVER run AS since_first_ns, {format_local_time_sql("epoch_ns")} AS htime
FROM icmp_observations WHERE sequence = '725/54530'
WINDOW run AS (PARTITION BY run_id ORDER BY epoch_ns, probe, src, dst)"""

LEG_SERIES = f"""
SELECT run_id, sequence, device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY e1, run_id, sequence) AS point_no,
    make_timestamptz(e1 // 1000) AS ts, e1 - e0 AS delta_ns
FROM {LENIENT_PINGS}"""

PROBE_EPOCH_SERIES = """
SELECT probe, ingest_ts, epoch_ns, epoch_us(ingest_ts) * 1000 - epoch_ns AS lag_ns
FROM icmp_observations"""

PROBE_TIMELINE = """
WITH firsts AS (
    SELECT DISTINCT ON (device_id, arrived, probe)
        *, make_timestamptz(epoch_us(ingest_ts) // 1000 * 1000) AS arrived
    FROM icmp_observations ORDER BY ingest_ts, epoch_ns, sequence)
SELECT device_id, arrived, coalesce(k.sequence, c.sequence, u.sequence) AS sequence,
    u.epoch_ns AS ue_epoch_ns, k.epoch_ns AS core_epoch_ns, c.epoch_ns AS cloudlet_epoch_ns
FROM (SELECT * FROM firsts WHERE probe = 'core') k
FULL JOIN (SELECT * FROM firsts WHERE probe = 'cloudlet') c USING (device_id, arrived)
FULL JOIN (SELECT * FROM firsts WHERE probe = 'ue') u USING (device_id, arrived)"""

PROBE_PAIR_DELAY = """
WITH firsts AS (
    SELECT DISTINCT ON (run_id, sequence, probe)
        *, list_position(['ue', 'xran', 'core', 'cloudlet'], probe) AS place
    FROM icmp_observations ORDER BY ingest_ts, epoch_ns)
SELECT run_id, sequence, a.probe AS probe_a, b.probe AS probe_b, a.epoch_ns - b.epoch_ns AS delay_ns
FROM firsts a JOIN firsts b USING (run_id, sequence) WHERE a.place < b.place"""

TWO_PROBE_INTERLEAVE = """
SELECT row_number() OVER (ORDER BY epoch_ns, probe DESC, run_id, sequence, src, dst) AS row_no,
    probe, run_id, sequence, src, dst,
    printf('%d.%09d', epoch_ns // 1000000000, epoch_ns % 1000000000) AS epoch_text
FROM (SELECT * FROM icmp_observations WHERE probe IN ('core', 'cloudlet')
      QUALIFY count(DISTINCT probe) OVER (PARTITION BY run_id, sequence) = 2)"""

DISTINCT_VALUES = """
SELECT column_name, value_text,
    row_number() OVER (PARTITION BY column_name ORDER BY value_text) AS value_no,
    count(*) AS sightings, count(DISTINCT run_id) AS runs
FROM (UNPIVOT icmp_observations ON sequence, src, dst, probe, gtp_src
      INTO NAME column_name VALUE value_text)
GROUP BY column_name, value_text"""

HEAD_TAIL = """
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY probe) AS total,
        row_number() OVER (PARTITION BY probe ORDER BY epoch_ns, run_id, sequence, src, dst) AS n
    FROM icmp_observations),
sides AS (
    SELECT probe, unnest(['head', 'tail']) AS side, unnest([n, total + 1 - n])::INT AS row_no,
        epoch_ns, run_id, sequence, src, dst
    FROM numbered)
SELECT * FROM sides WHERE row_no <= 5"""
