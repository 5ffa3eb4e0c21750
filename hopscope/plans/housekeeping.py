"""End-to-end store lifecycle check that verifies all data can be restored from backups."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hopscope import defaults
from hopscope.operators.upkeep import compare_copy
from hopscope.plans import captures, experiments, maintenance, probes, segments
from hopscope.session import (
    materialize,
    default_settings,
    run_concurrently,
    materialize_as_parquet,
)
from hopscope.sources.csv_files import read_csv
from hopscope.sources.readers import read_with_stored_schema
from hopscope.sources.store import Store, file_settings
from hopscope.sources.tables import TableSpec, get_table_spec
from hopscope.streaming import collectors

__all__ = ["store_housekeeping"]

_FILLED_BY = {
    "segments": segments.segments_wide,
    "directional_segments": segments.segments_directional,
    "rejects": segments.rejected_sequences,
    "tcp_observations": probes.probe_tcp_ingest,
    "packets": captures.capture_ingest,
    "device_rtts": experiments.ping_log_ingest,
    "probe_status": collectors.stream_probe_liveness,
}


def store_housekeeping(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    later: datetime = datetime(2025, 10, 22, tzinfo=UTC),
    probe_period: timedelta = defaults.PROBE_RETENTION,
    history_period: timedelta = defaults.HISTORY_RETENTION,
) -> DataFrame:
    """Populate, back up, expire, purge and restore a new store, counting rows at each step.

    Retention is applied at ``as_of`` and again at ``later``. Because the job purges all data, it
    raises ``ValueError`` if the store already contains a table.
    """
    store = Store(spark, store_dir)
    root, table_names = store.root, list(_FILLED_BY)
    if store.table_names():
        raise ValueError(f"{root} holds tables already; name a new store")
    snapshot_dir = maintenance.get_backup_folder(store, "snapshots", as_of)
    export_dir = maintenance.get_backup_folder(store, "backups", as_of)
    reports = []

    def read_stored(spec: TableSpec) -> DataFrame:
        return read_with_stored_schema(spark, root, spec)

    def record_row_counts(
        step: str, read: Callable[[TableSpec], DataFrame] = read_stored
    ) -> None:
        row_count = count("*").alias(f"rows_{step}")
        counts = maintenance.run_per_table(
            spark, table_names, lambda spec: read(spec).agg(row_count)
        )
        reports.append(materialize(counts))

    def populate_table(name: str) -> DataFrame:
        _FILLED_BY[name](spark, data_dir, root)
        table = store.table(get_table_spec(name))
        if not table.exists():
            table.append(table.read())
        # Keep an independent copy as the baseline for validating the restored table.
        return materialize_as_parquet(read_stored(table.spec))

    with default_settings(spark, file_settings(spark)):
        baselines = dict(
            zip(table_names, run_concurrently(spark, populate_table, table_names))
        )
    record_row_counts("written")

    maintenance.store_snapshot(spark, root, root, as_of=as_of)
    maintenance.csv_export(spark, root, root, as_of=as_of)
    retention_periods = {"probe_period": probe_period, "history_period": history_period}
    for step, run_time in (("kept_first", as_of), ("kept_second", later)):
        maintenance.retention_expire(
            spark, root, root, as_of=run_time, counted=False, **retention_periods
        )
        record_row_counts(step)
    maintenance.table_purge(spark, root, root, everything=True)
    record_row_counts("after_purge")

    # Read the backups only after expiry and purge to verify that they survive both.
    record_row_counts(
        "in_snapshot", lambda spec: read_with_stored_schema(spark, snapshot_dir, spec)
    )
    record_row_counts(
        "in_csv",
        lambda spec: read_csv(spark, f"{export_dir}/{spec.name}", spec.stored_columns),
    )
    maintenance.store_restore(spark, snapshot_dir, root)
    restore_report = maintenance.run_per_table(
        spark,
        table_names,
        lambda spec: compare_copy(baselines[spec.name], read_stored(spec)),
    )
    steps = (
        "written",
        "in_snapshot",
        "in_csv",
        "kept_first",
        "kept_second",
        "after_purge",
    )
    return reduce(
        lambda left, right: left.join(right, "table_name"), reports, restore_report
    ).selectExpr(
        "table_name",
        *(f"rows_{step}" for step in steps),
        "row_count rows_restored",
        "differing_rows",
    )
