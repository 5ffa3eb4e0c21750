"""DuckDB SQL reference queries for :mod:`hopscope.plans.run_sheet`."""

from hopscope.plans.clocks_sql import TIME_OF_DAY, new_york_instant

PARSE_TIMESTAMPS = rf"""
SELECT run_id,
    if(regexp_full_match(started_text, '(19|20|21)\d\d-\d\d-\d\d {TIME_OF_DAY}'),
       TRY_CAST(started_text AS TIMESTAMP), NULL) AS started_local,
    {new_york_instant("started_local")} AS started_at,
    strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS started_utc_text
FROM ping_runs"""

HOUR_ENDING_TIMESTAMPS = r"""
WITH parts AS (
    SELECT run_id, round_even(booked_hour::DOUBLE, 0) - 1 AS h,
        coalesce((booked_interval::BIGINT - 1) * 15, booked_minute) AS m,
        if(regexp_full_match(booked_date, '\d\d?/\d\d?/(19|20|21)\d\d'),
           try_strptime(booked_date, '%m/%d/%Y'), NULL) AS midnight
    FROM ping_runs WHERE regexp_full_match(booked_hour, ' *[+-]?\d+(\.\d+)? *'))
SELECT run_id, if(h BETWEEN 0 AND 23, midnight + to_hours(h::BIGINT), NULL) AS hour_start,
    if(m BETWEEN 0 AND 59, hour_start + to_minutes(m), NULL) AS slot_start
FROM parts"""

SERIAL_DATES = """
SELECT run_id, CASE WHEN ended_serial BETWEEN -50000 AND 100000
    THEN TIMESTAMP '1899-12-30' + to_days(trunc(ended_serial)::INT)
        + to_seconds(floor(round((ended_serial - trunc(ended_serial)) * 86400e6) / 1e6))
    END AS ended_local
FROM ping_runs"""

_SETTINGS = ", ".join(
    f"list_reverse(texts)[list_position(list_reverse(names), '{key}')] AS settings_{key}"
    for key in ("interval", "size", "band", "modem", "firmware")
)

FLATTEN_SETTINGS = f"""
WITH objects AS (
    SELECT run_id, CASE WHEN NOT json_valid(settings) THEN NULL
        WHEN json_type(settings) = 'OBJECT' THEN settings END AS body,
        json_keys(body) AS names, json_extract_string(body, '$.*') AS texts
    FROM ping_runs)
SELECT run_id, {_SETTINGS}, len(list_distinct(names))::INT AS key_count FROM objects"""

ROW_LABELS = """
SELECT run_id, concat_ws(', ', site, mobility, traffic, booked_interval, note) AS label
FROM ping_runs"""
