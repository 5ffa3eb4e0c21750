"""DuckDB SQL equivalents of the final results of :mod:`hopscope.streaming.live`."""

from hopscope.plans.dashboards_sql import STATISTICS, bucket
from hopscope.plans.segments_sql import (
    CORRECTION,
    DEVICE_OFFSETS,
    HOPS,
    ON_TIME_SIGHTINGS,
    ping_sessions_sql,
)

STREAM_SEGMENTS = f"""
SELECT run_id, sequence, e0 AS start_ns, e7 - e0 AS rtt_ns, {HOPS}, {CORRECTION}
FROM {ping_sessions_sql(ON_TIME_SIGHTINGS)} LEFT JOIN {DEVICE_OFFSETS} USING (device_id) WHERE complete"""

STREAM_REJECTS = f"""
SELECT run_id, sequence, first_ns, sightings, step_mask, reason
FROM {ping_sessions_sql(ON_TIME_SIGHTINGS)} WHERE NOT complete"""

STREAM_BUCKET_STATS = f"""
SELECT {bucket(60)} AS bucket, replace(hop_column, '_ns', '') AS hop, {STATISTICS}
FROM (UNPIVOT (SELECT e0 AS start_ns, {HOPS} FROM {ping_sessions_sql(ON_TIME_SIGHTINGS)} WHERE complete)
      ON COLUMNS(* EXCLUDE (start_ns)) INTO NAME hop_column VALUE ns)
GROUP BY ALL"""
