"""DuckDB reference queries for the :mod:`hopscope.plans.analysis` jobs expressible in SQL."""

from hopscope.plans.dashboards_sql import CORRECTED_HOPS, HOP_VALUES, ARCHIVE_WITH_SITE

FACTOR_COMPARISON = """
WITH levels AS (
    SELECT run_id, (end_ns - start_ns) / 1e6 AS rtt_ms, (ue_xran_ns + xran_ue_ns) / 1e6 AS radio_ms,
        unnest(['site', 'mobility', 'traffic']) AS factor,
        unnest([site, mobility, traffic]) AS typed
    FROM segment_archive LEFT JOIN ping_runs USING (run_id) WHERE measurement = 'segments')
SELECT factor, coalesce(nullif(lower(trim(typed, ' ')), ''), 'unknown') AS factor_level,
    count(*) AS samples, count(DISTINCT run_id) AS runs, median(rtt_ms) AS median_rtt_ms,
    quantile_cont(rtt_ms, 0.95) AS p95_rtt_ms, median(radio_ms) AS median_radio_ms,
    median_rtt_ms - (SELECT median(rtt_ms) FROM levels WHERE factor = 'site') AS excess_ms
FROM levels GROUP BY factor, factor_level"""

TAIL_ATTRIBUTION = f"""
WITH whole AS (
    SELECT site, rtt_ns, [ue_xran_ns - offset_ns, xran_epc_ns, epc_cloudlet_ns, cloudlet_proc_ns,
                          cloudlet_epc_ns, epc_xran_ns, xran_ue_ns + offset_ns] AS hops
    FROM {ARCHIVE_WITH_SITE} WHERE list_count(hops) = 7),
thresholds AS (
    SELECT site, list(rtt_ns ORDER BY rtt_ns)[(99 * count(*) + 99) // 100] AS threshold_ns
    FROM whole GROUP BY site),
excesses AS (
    SELECT *, ns - median(ns::DOUBLE) OVER (PARTITION BY site, place) AS excess_ns
    FROM (SELECT *, unnest(hops) AS ns, generate_subscripts(hops, 1) AS place
          FROM (SELECT *, row_number() OVER () AS ping FROM whole))),
blamed AS (SELECT DISTINCT ON (ping) * FROM excesses ORDER BY excess_ns DESC, place)
SELECT site, ['ue_xran_adjust', 'xran_epc', 'epc_cloudlet', 'cloudlet_proc', 'cloudlet_epc',
              'epc_xran', 'xran_ue_adjust'][place] AS hop,
    threshold_ns, count(*) AS slow_pings, avg(excess_ns) / 1e6 AS mean_excess_ms
FROM blamed JOIN thresholds USING (site) WHERE rtt_ns >= threshold_ns GROUP BY ALL"""

_CLIPPING_PASSES = "".join(f""",
pass{n + 1} AS (
    SELECT site, hop, ns, total, clips + bool_or(outlying) OVER (PARTITION BY site, hop)::INT clips
    FROM (SELECT *, coalesce(
              abs(ns - avg(ns) OVER whole) > 3 * stddev_samp(ns) OVER whole, false) AS outlying
          FROM pass{n} WINDOW whole AS (PARTITION BY site, hop))
    QUALIFY NOT outlying)""" for n in range(10))

CLIPPED_HOP_BASELINE = f"""
WITH pass0 AS (
    SELECT site, hop, ns, count(*) OVER (PARTITION BY site, hop) AS total, 0 AS clips
    FROM {HOP_VALUES} WHERE hop IN {CORRECTED_HOPS}){_CLIPPING_PASSES}
SELECT site, hop, clips AS rounds, count(*) AS kept, total - count(*) AS dropped,
    avg(ns) / 1e6 AS mean_ms, stddev_samp(ns) / 1e6 AS stddev_ms
FROM pass10 GROUP BY site, hop, clips, total"""

_POLISH_SWEEPS = "".join(f""",
sweep{n + 1} AS (
    SELECT *, median(ns - site_effect_ns) OVER (PARTITION BY device_id) AS device_effect_ns
    FROM (SELECT device_id, site, ns,
              median(ns - device_effect_ns) OVER (PARTITION BY site) AS site_effect_ns
          FROM sweep{n}))""" for n in range(5))

DEVICE_SITE_EFFECTS = f"""
WITH sweep0 AS (
    SELECT device_id, site, rtt_ns - median(rtt_ns::DOUBLE) OVER () AS ns, 0 AS device_effect_ns
    FROM {ARCHIVE_WITH_SITE} WHERE measurement IN ('segments', 'downlink')){_POLISH_SWEEPS}
SELECT device_id, site, count(*) AS samples, device_effect_ns, site_effect_ns
FROM sweep5 GROUP BY ALL"""
