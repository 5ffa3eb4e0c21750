"""DuckDB SQL reference queries for :mod:`hopscope.plans.maintenance`, run on the source tables."""

from hopscope.plans.clocks_sql import TIME_OF_DAY, lines, scaled

_MEASURED_ROWS = """(
    SELECT 'icmp_observations' AS table_name, probe AS measurement, to_json(o) AS cells, ingest_ts,
        (data_time IS NULL)::INT + 2 - list_count([gtp_src, gtp_dst]) AS null_cells
    FROM icmp_observations o
    UNION ALL
    SELECT 'segment_archive', measurement, to_json(a), ingest_ts,
        8 - list_count([ue_xran_ns, xran_epc_ns, epc_cloudlet_ns, cloudlet_proc_ns,
                        cloudlet_epc_ns, epc_xran_ns, xran_ue_ns, offset_ns])
    FROM segment_archive a
    UNION ALL
    SELECT 'clock_offsets', 'offsets', to_json(c), ts,
        3 - list_count([offset_ns, offset2_ns, error_ns])
    FROM clock_offsets c)"""

CSV_EXPORT = f"""
SELECT table_name, measurement, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows,
    sum(null_cells)::BIGINT AS null_cells, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
FROM {_MEASURED_ROWS} GROUP BY ALL"""

CSV_RESTORE = rf"""
WITH records AS (
    SELECT *, [replace(field, '"', '') FOR field IN
               regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
    FROM {lines("backup_files")})
SELECT file_id, line_no, run_id, probe, fields[9] AS src, fields[4] AS dst, fields[8] AS sequence,
    if(regexp_full_match(fields[7], '\d{{1,5}}'), fields[7], NULL)::INT AS identifier,
    {scaled("fields[5]", "1000000000")} AS epoch_ns,
    if(regexp_full_match(fields[2], '\d\d\d\d-\d\d-\d\d {TIME_OF_DAY}(\.\d{{1,6}})?'),
       timezone('UTC', TRY_CAST(fields[2] AS TIMESTAMP)), NULL) AS ingest_ts,
    if(fields[3] IN ('', '0', 'NA'), NULL, fields[3]) AS data_time_text
FROM records
WHERE len(fields) = 9 AND src <> '' AND dst <> '' AND sequence <> ''
    AND regexp_full_match(fields[5], '\d+(\.\d{{1,9}})?') AND epoch_ns < 9000000000000000000"""

STORE_SNAPSHOT = """
SELECT table_name, make_timestamp(micros)::DATE AS event_date, count(*) AS row_count,
    count(DISTINCT cells) AS distinct_rows, 0::BIGINT AS differing_rows
FROM (SELECT 'icmp_observations' AS table_name, epoch_ns // 1000 AS micros, to_json(o) AS cells
      FROM icmp_observations o
      UNION ALL SELECT 'segment_archive', start_ns // 1000, to_json(a) FROM segment_archive a
      UNION ALL SELECT 'clock_offsets', epoch_us(ts), to_json(c) FROM clock_offsets c
      UNION ALL SELECT 'experiment_rtts', epoch_us(data_time), to_json(e) FROM experiment_rtts e)
GROUP BY ALL"""

RETENTION_EXPIRE = """
WITH timed(table_name, ts, days_kept) AS (
    SELECT 'icmp_observations', ingest_ts, 30 FROM icmp_observations
    UNION ALL SELECT 'experiment_rtts', ingest_ts, 30 FROM experiment_rtts
    UNION ALL SELECT 'segment_archive', make_timestamptz(start_ns // 1000), 365 FROM segment_archive
    UNION ALL SELECT 'clock_offsets', ts, 365 FROM clock_offsets),
judged AS (
    SELECT *, ts >= TIMESTAMPTZ '2024-11-12 00:00:00+00' - to_hours(24 * days_kept) AS stays
    FROM timed)
SELECT table_name, timezone('America/New_York', ts)::DATE AS local_date, count(*) AS rows_before,
    count(*) FILTER (stays) AS rows_after, min(ts) FILTER (stays) AS oldest_kept
FROM judged GROUP BY ALL"""

TABLE_PURGE = f"""
SELECT table_name, measurement, coalesce(listed, false) AS purged,
    coalesce(held, 0) AS rows_before, if(purged, 0, held) AS rows_after
FROM (SELECT table_name, measurement, count(*) AS held FROM {_MEASURED_ROWS} GROUP BY ALL)
FULL JOIN (VALUES ('icmp_observations', 'xran', true), ('segment_archive', 'uplink', true),
                  ('segment_archive', 'downlink', true), ('tcp_observations', 'core', true)
          ) purge_list(table_name, measurement, listed) USING (table_name, measurement)"""

TABLE_COUNTS = """
WITH timed(table_name, measurement, micros) AS (
    SELECT 'icmp_observations', probe, epoch_ns // 1000 FROM icmp_observations
    UNION ALL SELECT 'segment_archive', measurement, start_ns // 1000 FROM segment_archive
    UNION ALL SELECT 'clock_offsets', 'offsets', epoch_us(ts) FROM clock_offsets
    UNION ALL SELECT 'experiment_rtts', probe, epoch_us(data_time) FROM experiment_rtts)
SELECT table_name, measurement, count(*) AS row_count,
    make_timestamp(min(micros))::DATE AS first_date, make_timestamp(max(micros))::DATE AS last_date
FROM timed GROUP BY ALL"""

MEASUREMENT_SCAN = "SELECT * FROM icmp_observations"
