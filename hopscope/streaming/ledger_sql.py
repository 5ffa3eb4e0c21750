"""DuckDB reference queries for :mod:`hopscope.streaming.ledger` with no existing store."""

from hopscope.plans.segments_sql import (
    ON_TIME_SIGHTINGS,
    format_local_time_sql,
    ping_sessions_sql,
)

SIGHTING_LEDGER = f"""
WITH excused AS (
    SELECT run_id, sequence, epoch_ns,
        CASE WHEN probe NOT IN ('ue', 'core', 'cloudlet') THEN 'off_path'
             WHEN abs(epoch_us(ingest_ts) * 1000 - epoch_ns) > 30000000000 THEN 'late' END AS excuse
    FROM icmp_observations)
SELECT {format_local_time_sql("if(excuse IS NULL, first_ns, epoch_ns)", "%Y-%m-%d")}::DATE AS local_date,
    coalesce(excuse, if(complete, 'stored', 'rejected')) AS fate,
    count(*) AS sightings,
    count(DISTINCT (s.run_id, s.sequence, first_ns)) FILTER (excuse IS NULL) AS pings
FROM excused s ASOF LEFT JOIN {ping_sessions_sql(ON_TIME_SIGHTINGS)} p
    ON s.run_id = p.run_id AND s.sequence = p.sequence AND epoch_ns >= first_ns
GROUP BY ALL"""

RECONCILE_PINGS = f"""
SELECT run_id, sequence, first_ns, 'undecided' AS fate,
    if(complete, 'stored', 'rejected') AS outcome, if(complete, NULL, reason) AS reason
FROM {ping_sessions_sql(ON_TIME_SIGHTINGS)}"""
