"""DuckDB reference queries for the :mod:`hopscope.plans.clocks` jobs."""


def lines(table: str) -> str:
    """Build a subquery that explodes each ``body`` into one row per numbered line."""
    return rf"""(
    SELECT * EXCLUDE (body, parts), unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS parts FROM {table}))"""


def scaled(decimal_expr: str, factor: str) -> str:
    """Build SQL for a decimal string times ``factor``, truncated to BIGINT; null on overflow."""
    truncated_expr = rf"regexp_replace({decimal_expr}, '(\.[0-9]{{9}})[0-9]+', '\1')"
    return f"TRY_CAST(trunc(TRY_CAST({truncated_expr} AS DECIMAL(28, 9)) * {factor}) AS BIGINT)"


def new_york_instant(local_ts: str) -> str:
    """Build SQL converting New York local time to an instant, the earlier one in a DST overlap."""
    later = f"timezone('America/New_York', {local_ts})"
    earlier = f"({later} - INTERVAL 3600 SECOND)"
    return (
        f"if(timezone('America/New_York', {earlier}) = {local_ts}, {earlier}, {later})"
    )


def _parse_duration(text: str) -> str:
    pattern = r"'^([+-]?[0-9]+(?:\.[0-9]+)?)(ns|us|ms|s)$'"
    factor = f"""CASE regexp_extract({text}, {pattern}, 2)
        WHEN 'ns' THEN 1 WHEN 'us' THEN 1000 WHEN 'ms' THEN 1000000 WHEN 's' THEN 1000000000 END"""
    return scaled(f"regexp_extract({text}, {pattern}, 1)", factor)


TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

LOGGED_SAMPLES = rf"""
WITH linux AS (
    SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens,
        trim(regexp_extract(line, '(?s)\[(.*)\]', 1), ' ') AS bracketed
    FROM {lines("clock_logs")} WHERE ostype = 'LINUX'),
windows AS (
    SELECT *, regexp_extract(line, 'o:([+-]?[0-9]+(?:\.[0-9]+)?)s', 1) AS seconds_text,
        log_date + TRY_CAST(line[:8] AS TIME) AS wall
    FROM {lines("clock_logs")}
    WHERE ostype = 'WINDOWS' AND line NOT LIKE '%error%'
        AND regexp_matches(line, '^{TIME_OF_DAY},')),
samples AS (
    SELECT *, TRY_CAST(tokens[1] AS TIMESTAMPTZ) AS ts, {_parse_duration("tokens[8]")} AS offset_ns,
        {_parse_duration("bracketed")} AS offset2_ns, {_parse_duration("tokens[-1]")} AS error_ns
    FROM linux
    WHERE len(tokens) >= 11
        AND regexp_full_match(tokens[1], '\d\d\d\d-\d\d-\d\dT{TIME_OF_DAY}[+-][01]\d:[0-5]\d')
    UNION ALL BY NAME
    SELECT *, {new_york_instant("wall")} AS ts, {scaled("seconds_text", "1000000000")} AS offset_ns
    FROM windows WHERE seconds_text <> '')
SELECT device_id, ntpserver, ostype, ts, offset_ns, offset2_ns, error_ns
FROM samples WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, ntpserver, ostype, ts
                           ORDER BY ingest_ts DESC, log_id DESC, line_no DESC) = 1"""

CHRONY_LOG_INGEST = (
    f"SELECT * EXCLUDE (ostype) FROM ({LOGGED_SAMPLES}) WHERE ostype = 'LINUX'"
)

W32TM_LOG_INGEST = f"""
SELECT device_id, ntpserver, ts, offset_ns FROM ({LOGGED_SAMPLES}) WHERE ostype = 'WINDOWS'"""

OFFSET_UPSERT = f"""
WITH logged AS ({LOGGED_SAMPLES})
SELECT *, 'updated' AS outcome
FROM logged SEMI JOIN clock_offsets USING (device_id, ntpserver, ostype, ts)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome
FROM logged ANTI JOIN clock_offsets USING (device_id, ntpserver, ostype, ts)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome
FROM clock_offsets ANTI JOIN logged USING (device_id, ntpserver, ostype, ts)"""

MEDIAN_OFFSET = """
SELECT device_id, count(*) AS offset_samples, median(offset_ns::DOUBLE) AS offset_ns
FROM clock_offsets WHERE offset_ns IS NOT NULL GROUP BY device_id"""

OFFSET_TREND = """
WITH samples AS (
    SELECT device_id, timezone('UTC', ts)::DATE AS sample_date, offset_ns
    FROM clock_offsets WHERE offset_ns IS NOT NULL),
calendar AS (
    SELECT device_id, unnest(
        generate_series(min(sample_date), max(sample_date), INTERVAL 1 DAY))::DATE AS sample_date
    FROM samples GROUP BY device_id)
SELECT device_id, sample_date, count(offset_ns) AS samples,
    median(offset_ns) / 1e3 AS median_offset_us
FROM calendar LEFT JOIN samples USING (device_id, sample_date) GROUP BY ALL"""

CLOCK_DRIFT_FIT = """
WITH points AS (
    SELECT device_id, ts, offset_ns AS y,
        (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY device_id)) / 86400e6 AS x
    FROM clock_offsets WHERE offset_ns IS NOT NULL),
fits AS (
    SELECT device_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY device_id HAVING count(DISTINCT ts) >= 3)
SELECT device_id, count(*) AS samples, max(ts) AS last_ts, max(slope) AS drift_ns_per_day,
    max(intercept) AS fitted_last_ns, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_ns
FROM points LEFT JOIN fits USING (device_id) GROUP BY device_id"""
