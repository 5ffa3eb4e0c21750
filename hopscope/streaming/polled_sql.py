"""DuckDB SQL equivalents of the final results of :mod:`hopscope.streaming.polled`."""

from hopscope.plans.dashboards_sql import STATISTICS, bucket
from hopscope.plans.segments_sql import (
    CORRECTION,
    DEVICE_OFFSETS,
    HOPS,
    PATH_SIGHTINGS,
    pings,
)


def _next_poll_ts(ts_expr: str) -> str:
    return f"make_timestamptz((epoch_us({ts_expr}) // 5000000 + 1) * 5000000)"


# Each observation, repeated for every poll at which it is visible and its ping has new data.
_POLLED_SIGHTINGS = f"""(
    SELECT * FROM {PATH_SIGHTINGS}
    JOIN (SELECT DISTINCT run_id, sequence, {_next_poll_ts("ingest_ts")} AS poll_ts
          FROM {PATH_SIGHTINGS}) USING (run_id, sequence)
    WHERE ingest_ts < poll_ts)"""

_EVER_COMPLETE = f"""(
    SELECT * FROM {pings(_POLLED_SIGHTINGS, "run_id, sequence, poll_ts")} WHERE complete
    QUALIFY poll_ts = min(poll_ts) OVER (PARTITION BY run_id, sequence))"""

_COMPLETE_IN_TIME = f"""(
    SELECT * FROM {_EVER_COMPLETE}
    WHERE poll_ts <= {_next_poll_ts("first_ingest_ts + INTERVAL 30 SECOND")})"""

STREAM_FILTERED_OFFSETS = f"""
WITH pings AS {_COMPLETE_IN_TIME},
spans AS (SELECT poll_ts, device_id, min(e0) AS lo, max(e0) AS hi FROM pings GROUP BY ALL),
medians AS (
    SELECT poll_ts, device_id, count(offset_ns) AS samples, median(offset_ns::DOUBLE) AS median_ns
    FROM spans JOIN clock_offsets USING (device_id)
    WHERE epoch_us(ts) * 1000 BETWEEN lo AND hi GROUP BY ALL)
SELECT run_id, sequence, poll_ts, device_id, e0 AS start_ns, e7 - e0 AS rtt_ns, {HOPS},
    coalesce(samples, 0) AS offset_samples, {CORRECTION}
FROM pings LEFT JOIN medians USING (poll_ts, device_id)"""

STREAM_DASHBOARD_REFRESH = f"""
WITH measured AS (
    SELECT poll_ts, {bucket(60)} AS bucket, replace(hop_column, '_ns', '') AS hop, ns
    FROM (UNPIVOT (SELECT poll_ts, e0 AS start_ns, {HOPS} FROM {_COMPLETE_IN_TIME})
          ON COLUMNS(* EXCLUDE (poll_ts, start_ns, cloudlet_proc_ns))
          INTO NAME hop_column VALUE ns))
SELECT refresh_ts, bucket, hop, refresh_ts < bucket + INTERVAL 1 MINUTE AS in_progress, {STATISTICS}
FROM measured JOIN (SELECT DISTINCT poll_ts AS refresh_ts, bucket FROM measured) USING (bucket)
WHERE poll_ts <= refresh_ts GROUP BY ALL"""

DASHBOARD_VIEW = f"""
SELECT * FROM ({STREAM_DASHBOARD_REFRESH})
QUALIFY bucket >= max(bucket) OVER () - INTERVAL 5 MINUTE
    AND refresh_ts = max(refresh_ts) OVER (PARTITION BY bucket)"""

# The end-to-end pipeline's summary, computed from the observations in its capture files.
SUMMARY_OF_POLLED_SIGHTINGS = f"""
SELECT {bucket(3600)} AS bucket, replace(metric_column, '_ns', '') AS metric, count(*) AS samples,
    median(ns) / 1e6 AS median_ms, stddev_samp(ns) / 1e6 AS stddev_ms
FROM (UNPIVOT (SELECT e0 AS start_ns, e7 - e0 AS rtt_ns, {HOPS}, {CORRECTION}
               FROM {_EVER_COMPLETE} LEFT JOIN {DEVICE_OFFSETS} USING (device_id))
      ON COLUMNS(* EXCLUDE (start_ns, offset_ns, ue_xran_ns, xran_ue_ns))
      INTO NAME metric_column VALUE ns)
GROUP BY ALL"""
