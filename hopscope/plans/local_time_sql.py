"""DuckDB SQL reference queries for :mod:`hopscope.plans.local_time`."""

from hopscope.plans.segments_sql import format_local_time_sql

_LOCAL_ARCHIVE = """(
    SELECT *, timezone('America/New_York', make_timestamptz(start_ns // 1000)) AS wall
    FROM segment_archive)"""

LOCAL_TIME_COLUMNS = f"""
SELECT run_id, sequence, probe, epoch_ns, epoch_ns // 1000 AS time_us,
    make_timestamptz(time_us) AS ts, {format_local_time_sql("epoch_ns")} AS htime,
    {format_local_time_sql("epoch_ns", "%Y-%m-%d-%H-%M-%S-%f")} AS dashed,
    date_diff('minute', timezone('UTC', ts), timezone('America/New_York', ts))::INT
        AS utc_offset_minutes,
    to_timestamp(epoch_us(ingest_ts) // 1000000) AS arrived_second
FROM icmp_observations"""

CALENDAR_COLUMNS = f"""
SELECT run_id, sequence, start_ns, hour(wall)::INT AS local_hour, month(wall)::INT AS local_month,
    quarter(wall)::INT AS local_quarter, year(wall)::INT AS local_year,
    local_quarter % 4 + 1 AS shifted_quarter, local_year - (local_quarter < 4)::INT AS shifted_year
FROM {_LOCAL_ARCHIVE}"""

CALENDAR_FILTER = f"""
SELECT if(month(wall) = 3, 'month', 'day') AS selection, run_id, sequence, measurement, start_ns,
    wall::DATE AS local_date, end_ns - start_ns AS rtt_ns
FROM {_LOCAL_ARCHIVE} WHERE local_date = '2024-11-03' OR strftime(wall, '%Y-%m') = '2024-03'"""
