"""DuckDB SQL equivalents of the jobs in :mod:`hopscope.plans.history`."""

from hopscope.plans.dashboards_sql import STATISTICS, bucket
from hopscope.plans.segments_sql import SEGMENTS_DIRECTIONAL

_UPLINK_COLUMNS = ("ue_xran_ns", "xran_epc_ns", "epc_cloudlet_ns")
_DOWNLINK_COLUMNS = ("cloudlet_proc_ns", "cloudlet_epc_ns", "epc_xran_ns", "xran_ue_ns")
_LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "ingest_ts",
        "offset_ns",
        "end_ns",
        "device_id",
        *_UPLINK_COLUMNS,
        *_DOWNLINK_COLUMNS,
    )
)


def _latest_versions_sql(*measurements: str) -> str:
    return f"""(
    SELECT *, count(*) OVER ping AS source_rows, count(DISTINCT measurement) OVER ping AS forms
    FROM segment_archive WHERE measurement IN {measurements}
    WINDOW ping AS (PARTITION BY run_id, sequence, start_ns)
    QUALIFY row_number() OVER (ping ORDER BY measurement <> 'segments', {_LATEST_FIRST}) = 1)"""


ARCHIVE_MIGRATION = f"""
SELECT run_id, sequence, start_ns,
    CASE WHEN a.measurement = 'segments' THEN 'segments' WHEN a.forms = 2 THEN 'paired'
         ELSE a.measurement || '_only' END AS origin,
    a.source_rows, a.device_id, a.end_ns, a.end_ns - start_ns AS rtt_ns,
    {", ".join([*(f"u.{hop}" for hop in _UPLINK_COLUMNS), *(f"d.{hop}" for hop in _DOWNLINK_COLUMNS)])}, a.offset_ns,
    u.ue_xran_ns - a.offset_ns AS ue_xran_adjust_ns, d.xran_ue_ns + a.offset_ns AS xran_ue_adjust_ns
FROM {_latest_versions_sql("segments", "uplink", "downlink")} a
LEFT JOIN {_latest_versions_sql("segments", "uplink")} u USING (run_id, sequence, start_ns)
LEFT JOIN {_latest_versions_sql("segments", "downlink")} d USING (run_id, sequence, start_ns)"""

DIRECTIONAL_DASHBOARD = f"""
WITH directed AS (
    SELECT direction, start_ns, [ue_xran_ns, xran_epc_ns, epc_cloudlet_ns, ue_xran_adjust_ns,
        cloudlet_proc_ns, rtt_ns][:if(direction = 'uplink', 4, 6)] AS metrics
    FROM ({SEGMENTS_DIRECTIONAL})
    ANTI JOIN (FROM segment_archive WHERE measurement = 'uplink') USING (run_id, sequence)
    UNION ALL
    SELECT measurement, start_ns, if(measurement = 'uplink',
        [ue_xran_ns, xran_epc_ns, epc_cloudlet_ns, ue_xran_ns - offset_ns],
        [xran_ue_ns, epc_xran_ns, cloudlet_epc_ns, xran_ue_ns + offset_ns, cloudlet_proc_ns,
         end_ns - start_ns])
    FROM segment_archive WHERE measurement IN ('uplink', 'downlink')),
unpacked AS (
    SELECT direction, start_ns, unnest(metrics) AS ns, unnest(
        ['ue_xran', 'xran_epc', 'epc_cloudlet', 'ue_xran_adjust', 'cloudlet_proc', 'rtt']) AS metric
    FROM directed)
SELECT direction, metric, {bucket(3600)} AS bucket, {STATISTICS}
FROM unpacked WHERE ns IS NOT NULL GROUP BY ALL"""
