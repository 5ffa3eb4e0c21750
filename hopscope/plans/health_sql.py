"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`hopscope.plans.health`."""

from hopscope.plans.dashboards_sql import ARCHIVE_WITH_SITE
from hopscope.plans.segments_sql import PATH_SIGHTINGS, STEP_TIMES

_SIGHTINGS_WITH_STEP = f"""(
    SELECT * FROM {PATH_SIGHTINGS}
    LEFT JOIN (SELECT * FROM topology WHERE step BETWEEN 0 AND 7) USING (probe, src, dst))"""

LOSS_BY_STEP = f"""
WITH pings AS (
    SELECT run_id, sequence, coalesce(max(site), 'unknown') AS site,
        coalesce(max(step), -1) AS last_step, count(DISTINCT step) AS steps
    FROM {_SIGHTINGS_WITH_STEP} LEFT JOIN ping_runs USING (run_id) GROUP BY run_id, sequence)
SELECT site, last_step, count(*) AS pings, count(*) FILTER (steps <> last_step + 1) AS with_holes,
    count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM pings GROUP BY site, last_step"""

RUN_QUALITY = f"""
WITH sent AS (
    SELECT *, e7 - e0 AS rtt_ns,
        count(e7) OVER (PARTITION BY run_id ORDER BY e0, sequence) AS answers_so_far
    FROM (SELECT run_id, sequence, {STEP_TIMES}
          FROM icmp_observations JOIN topology USING (probe, src, dst) GROUP BY ALL)
    WHERE e0 IS NOT NULL),
marked AS (
    SELECT *, count(*) FILTER (rtt_ns IS NULL) OVER (PARTITION BY run_id, answers_so_far) AS streak,
        rtt_ns - lag(rtt_ns) OVER (PARTITION BY run_id, rtt_ns IS NULL ORDER BY e0, sequence) change
    FROM sent)
SELECT run_id, count(*) AS sent, count(rtt_ns) AS answered, max(streak) AS longest_loss,
    median(rtt_ns) / 1e6 AS median_rtt_ms, avg(abs(change)) / 1e6 AS jitter_ms
FROM marked GROUP BY run_id"""

PROBE_OUTAGES = f"""
WITH checks AS (
    SELECT *, unnest(['ue', 'core', 'cloudlet']) AS probe
    FROM (SELECT device_id, run_id, sequence, min(epoch_ns) AS ns, list(probe) AS probes
          FROM {PATH_SIGHTINGS} GROUP BY ALL)),
counted AS (
    SELECT *, count(*) FILTER (list_contains(probes, probe)) OVER (
        PARTITION BY device_id, probe ORDER BY ns, run_id, sequence) AS seen_so_far
    FROM checks)
SELECT device_id, probe, first(run_id ORDER BY ns, run_id, sequence) AS first_run_id,
    first(sequence ORDER BY ns, run_id, sequence) AS first_sequence,
    min(ns) AS start_ns, max(ns) AS end_ns, count(*) AS pings
FROM counted WHERE NOT list_contains(probes, probe) GROUP BY device_id, probe, seen_so_far"""

CLOCK_SKEW_AUDIT = f"""
SELECT site, make_timestamp(start_ns // 1000)::DATE AS event_date,
    count(epc_cloudlet_ns) AS up_samples, count(cloudlet_epc_ns) AS down_samples,
    count(*) FILTER (epc_cloudlet_ns < 0) AS negative_up,
    count(*) FILTER (cloudlet_epc_ns < 0) AS negative_down,
    min(epc_cloudlet_ns) AS min_up_ns, min(cloudlet_epc_ns) AS min_down_ns,
    (min_up_ns - min_down_ns) / 2 AS server_ahead_ns
FROM {ARCHIVE_WITH_SITE} GROUP BY site, event_date HAVING up_samples > 0 AND down_samples > 0"""

UNKNOWN_ADDRESS_PAIRS = f"""
SELECT probe, src, dst, s.role AS src_role, d.role AS dst_role, count(*) AS sightings,
    count(DISTINCT (run_id, sequence)) AS pings,
    count(DISTINCT (run_id, sequence)) FILTER (steps = 8) AS otherwise_complete,
    min(epoch_ns) AS first_ns, max(epoch_ns) AS last_ns
FROM (SELECT *, count(DISTINCT step) OVER (PARTITION BY run_id, sequence) AS steps FROM {_SIGHTINGS_WITH_STEP})
ANTI JOIN topology USING (probe, src, dst)
LEFT JOIN network_nodes s ON s.address = src LEFT JOIN network_nodes d ON d.address = dst
GROUP BY ALL"""

DISCOVER_NETWORKS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT unnest([src, src, dst, dst, gtp_src, gtp_dst]) AS address,
            unnest([dst, gtp_src, gtp_dst, src, src, dst]) AS other
        FROM icmp_observations)
    WHERE address IS NOT NULL AND other IS NOT NULL),
reach AS (
    SELECT address, address AS reached FROM links
    UNION
    SELECT reach.address, other FROM reach JOIN links ON links.address = reached)
SELECT address, min(reached) AS network, count(*) AS network_size,
    (SELECT count(*) FROM links l WHERE l.address = reach.address AND other <> l.address) neighbours
FROM reach GROUP BY address"""

ARRIVAL_LAG = """
SELECT probe, count(*) AS sightings, count(*) FILTER (abs(ms) > 30000) AS late_sightings,
    min(ms) AS min_ms, median(ms) AS median_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM (SELECT probe, (epoch_us(ingest_ts) * 1000 - epoch_ns) / 1e6 AS ms FROM icmp_observations)
GROUP BY probe"""
