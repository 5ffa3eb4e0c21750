"""DuckDB SQL equivalents of the jobs in :mod:`hopscope.plans.dashboards`."""

RAW_HOPS = (
    "['ue_xran', 'xran_epc', 'epc_cloudlet', 'cloudlet_epc', 'epc_xran', 'xran_ue']"
)
CORRECTED_HOPS = """
    ['ue_xran_adjust', 'xran_epc', 'epc_cloudlet', 'cloudlet_epc', 'epc_xran', 'xran_ue_adjust']"""

_RADIO_HOPS = "['ue_xran_adjust', 'xran_ue_adjust']"
_METRICS = f"list_concat({RAW_HOPS}, ['cloudlet_proc', 'rtt'])"
_DIRECTION = """
    if(hop IN ('ue_xran', 'ue_xran_adjust', 'xran_epc', 'epc_cloudlet'), 'uplink', 'downlink')"""

ARCHIVE_WITH_SITE = """(
    SELECT a.*, end_ns - start_ns AS rtt_ns, coalesce(site, 'unknown') AS site
    FROM segment_archive a LEFT JOIN ping_runs USING (run_id))"""

HOP_VALUES = f"""(
    SELECT *, ns / 1e6 AS ms FROM (
        UNPIVOT (SELECT site, start_ns, rtt_ns AS rtt, ue_xran_ns AS ue_xran,
                     xran_epc_ns AS xran_epc, epc_cloudlet_ns AS epc_cloudlet,
                     cloudlet_proc_ns AS cloudlet_proc, cloudlet_epc_ns AS cloudlet_epc,
                     epc_xran_ns AS epc_xran, xran_ue_ns AS xran_ue,
                     ue_xran_ns - offset_ns AS ue_xran_adjust,
                     xran_ue_ns + offset_ns AS xran_ue_adjust
                 FROM {ARCHIVE_WITH_SITE})
        ON COLUMNS(* EXCLUDE (site, start_ns)) INTO NAME hop VALUE ns))"""

STATISTICS = """
    count(*) AS samples, median(ns) / 1e6 AS median_ms, min(ns) / 1e6 AS min_ms,
    max(ns) / 1e6 AS max_ms, avg(ns) / 1e6 AS mean_ms, stddev_samp(ns) / 1e6 AS stddev_ms"""


def bucket(seconds: int) -> str:
    """Return a SQL expression that truncates ``start_ns`` to the start of its time bucket."""
    return f"to_timestamp(start_ns // {seconds * 10**9} * {seconds})"


def _bucket_stats(seconds: int) -> str:
    return f"""
SELECT {bucket(seconds)} AS bucket, hop, {_DIRECTION} AS direction, {STATISTICS}
FROM {HOP_VALUES} WHERE hop IN {RAW_HOPS} GROUP BY ALL"""


HOP_SUMMARY = f"""
SELECT hop, {_DIRECTION} AS direction, count(ms) AS samples, median(ms) AS median_ms,
    stddev_samp(ms) AS stddev_ms
FROM (SELECT unnest({CORRECTED_HOPS}) AS hop) LEFT JOIN {HOP_VALUES} USING (hop) GROUP BY ALL"""

RTT_SUMMARY = """
SELECT measurement, count(start_ns) AS measurements,
    median(end_ns - start_ns) / 1e6 AS median_rtt_ms,
    median(cloudlet_proc_ns) / 1e6 AS median_proc_ms
FROM (SELECT unnest(['segments', 'downlink']) AS measurement)
LEFT JOIN segment_archive USING (measurement) GROUP BY ALL"""

TRAILING_RANGE_MEDIANS = f"""
WITH panels AS (
    SELECT *, unnest({CORRECTED_HOPS}) AS hop,
        epoch_us(TIMESTAMPTZ '2024-11-12 00:00:00+00') * 1000 AS as_of_ns
    FROM (VALUES ('5m', 300::BIGINT), ('1h', 3600), ('24h', 86400)) ranges(time_range, length_s))
SELECT time_range, p.hop, count(ms) AS samples, median(ms) AS median_ms
FROM panels p LEFT JOIN {HOP_VALUES} v
    ON v.hop = p.hop AND start_ns BETWEEN as_of_ns - length_s * 1000000000 AND as_of_ns
GROUP BY ALL"""

BUCKETED_MEDIANS = f"""
WITH buckets AS (
    SELECT unnest(generate_series(min({bucket(3600)}), max({bucket(3600)}), INTERVAL 1 HOUR)) bucket
    FROM segment_archive),
cells AS (SELECT bucket, unnest({RAW_HOPS} || {_RADIO_HOPS}) AS hop FROM buckets)
SELECT bucket, hop, count(ms) AS samples, median(ms) AS median_ms
FROM cells LEFT JOIN (SELECT *, {bucket(3600)} AS bucket FROM {HOP_VALUES}) USING (bucket, hop)
GROUP BY ALL"""

BUCKETED_STATS = _bucket_stats(300)

LATEST_STATS = f"""
WITH per_second AS ({_bucket_stats(1)})
SELECT hop, direction, bucket, median_ms, min_ms, max_ms, mean_ms, spread.stddev_ms, stddev_bucket
FROM (SELECT DISTINCT ON (hop) * FROM per_second ORDER BY bucket DESC)
LEFT JOIN (SELECT DISTINCT ON (hop) hop, stddev_ms, bucket AS stddev_bucket
           FROM per_second WHERE samples > 1 ORDER BY bucket DESC) spread USING (hop)"""

LATENCY_HISTOGRAM = f"""
SELECT hop, ns - (ns % 500000 + 500000) % 500000 AS bin_start_ns, count(*) AS samples
FROM {HOP_VALUES} WHERE hop IN {_RADIO_HOPS} GROUP BY ALL"""

EQUAL_WIDTH_HISTOGRAM = f"""
WITH binned AS (
    SELECT site, hop AS metric, min(ns) OVER whole AS lo, max(ns) OVER whole AS hi,
        if(lo = hi, 1, least(1 + 10 * (ns::HUGEINT - lo) // nullif(hi - lo, 0), 10))::INT AS bin
    FROM {HOP_VALUES} WHERE list_contains({_METRICS}, hop)
    WINDOW whole AS (PARTITION BY site, hop)),
bins AS (
    SELECT *, unnest(generate_series(1, if(lo = hi, 1, 10)))::INT AS bin
    FROM (SELECT DISTINCT site, metric, lo, hi FROM binned))
SELECT site, metric, bin, lo + (bin - 1) * (hi - lo)::DOUBLE / 10 AS lower_ns,
    lo + bin * (hi - lo)::DOUBLE / 10 AS upper_ns, coalesce(held, 0) AS samples
FROM bins LEFT JOIN (SELECT site, metric, bin, count(*) AS held FROM binned GROUP BY ALL)
USING (site, metric, bin)"""

DESCRIBE_HOPS = f"""
SELECT hop AS metric, count(ms) AS samples, avg(ms) AS mean_ms, stddev_samp(ms) AS stddev_ms,
    min(ms) AS min_ms, quantile_cont(ms, 0.25) AS p25_ms, quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.75) AS p75_ms, max(ms) AS max_ms
FROM (SELECT unnest({_METRICS}) AS hop) LEFT JOIN {HOP_VALUES} USING (hop) GROUP BY ALL"""

PAIRED_DIRECTIONS = """
WITH uplink AS (
    SELECT *, ue_xran_ns AS radio_ns, xran_epc_ns AS core_ns, epc_cloudlet_ns AS backhaul_ns
    FROM segment_archive WHERE measurement = 'uplink'),
downlink AS (
    SELECT *, xran_ue_ns AS radio_ns, epc_xran_ns AS core_ns, cloudlet_epc_ns AS backhaul_ns
    FROM segment_archive WHERE measurement = 'downlink')
SELECT DISTINCT run_id, sequence, measurement AS direction, start_ns, end_ns - start_ns AS rtt_ns,
    radio_ns, core_ns, backhaul_ns, coalesce(cloudlet_proc_ns, 0) AS cloudlet_proc_ns, offset_ns
FROM (SELECT * FROM uplink SEMI JOIN downlink USING (run_id, sequence)
      UNION ALL SELECT * FROM downlink SEMI JOIN uplink USING (run_id, sequence))"""
