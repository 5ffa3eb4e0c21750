"""DuckDB reference query for :mod:`hopscope.streaming.handover`."""

from hopscope.plans.segments_sql import (
    CORRECTION,
    DEVICE_OFFSETS,
    HOPS,
    ON_TIME_SIGHTINGS,
    PATH_SIGHTINGS,
    pings,
    ping_sessions_sql,
)


def _ingested_before(cutoff_date: str, sightings_sql: str) -> str:
    return f"(SELECT * FROM {sightings_sql} WHERE ingest_ts < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')"


STREAM_HANDOVER = f"""
SELECT run_id, sequence, e0 AS start_ns, stage, e7 - e0 AS rtt_ns, {HOPS}, {CORRECTION}
FROM (SELECT 1 AS stage, * FROM {pings(_ingested_before("2024-10-15", PATH_SIGHTINGS))}
      UNION ALL BY NAME SELECT 2 AS stage, * FROM {ping_sessions_sql(_ingested_before("2024-10-29", ON_TIME_SIGHTINGS))}
      UNION ALL BY NAME SELECT 3 AS stage, * FROM {ping_sessions_sql(ON_TIME_SIGHTINGS)})
LEFT JOIN {DEVICE_OFFSETS} USING (device_id)
WHERE complete QUALIFY stage = min(stage) OVER (PARTITION BY run_id, sequence, e0)"""
