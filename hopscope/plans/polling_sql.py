"""DuckDB SQL reference query for :mod:`hopscope.plans.polling`."""

from hopscope.plans.segments_sql import PATH_SIGHTINGS, pings

_POLLED_SIGHTINGS = f"""(
    SELECT * FROM {PATH_SIGHTINGS}
    JOIN (VALUES (1, TIMESTAMPTZ '2024-10-15 00:00:00+00'),
                 (2, TIMESTAMPTZ '2024-10-29 00:00:00+00'), (3, NULL)) polls(poll, cut)
    ON cut IS NULL OR ingest_ts < cut)"""

SEGMENTS_INCREMENTAL = f"""
SELECT run_id, sequence, if(complete, 'stored', 'rejected') AS status, poll,
    if(complete, e0, NULL) AS start_ns, if(complete, e7 - e0, NULL) AS rtt_ns
FROM {pings(_POLLED_SIGHTINGS, "run_id, sequence, poll, cut")}
WHERE complete OR cut IS NULL OR first_ingest_ts < cut - INTERVAL 30 SECOND
QUALIFY poll = min(poll) OVER (PARTITION BY run_id, sequence)"""
