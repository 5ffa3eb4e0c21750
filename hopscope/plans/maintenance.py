"""Jobs that read, back up, restore and clean up stored tables.

A *measurement* is one probe's rows, one format of stored hops, or an entire table with no
``split_by`` column. Unless ``tables`` is set, a job covers the recorded history tables and every
table that jobs have stored. Cleanup jobs modify only the store. A table missing from the store is
first seeded from ``data_dir``; to clean a live store, pass it as both locations.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from hopscope import defaults
from hopscope.functions.times import local_date
from hopscope.operators import upkeep
from hopscope.operators.columns import clean_columns
from hopscope.operators.filters import filter_time_range
from hopscope.path import LINK_KEY, PING_KEY
from hopscope.session import default_settings, run_concurrently
from hopscope.sources.csv_files import (
    as_sightings,
    parse_backups,
    peek_csv,
    read_csv,
    write_csv,
)
from hopscope.sources.readers import (
    read_files,
    read_table,
    read_with_stored_schema,
    get_or_seed_table,
    find_table_path,
)
from hopscope.sources.store import Store, file_settings
from hopscope.sources.tables import (
    BACKUP_FILES,
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    STORED_TABLES,
    TableSpec,
    get_table_spec,
)

__all__ = [
    "csv_export",
    "csv_restore",
    "measurement_scan",
    "retention_expire",
    "store_restore",
    "store_snapshot",
    "table_counts",
    "table_purge",
]

MEASURED_TABLES = ("icmp_observations", "segment_archive", "clock_offsets")
RECORDED_TABLES = (*MEASURED_TABLES, "experiment_rtts")

# Tables subject to retention. The others hold aggregates or job state.
PROBE_DATA = (
    *("packets", "tcp_observations", "icmp_observations", "overtaken_sightings"),
    "experiment_rtts",
)
HISTORY = (
    *("segments", "directional_segments", "legacy_segments", "migrated_segments"),
    *("segment_archive", "uncounted_pings", "bucket_stats", "dashboard_pings"),
    *("dashboard_updates", "clock_offsets"),
)

# Measurements that the main job no longer reads or writes, as <table>.<measurement>.
OBSOLETE_MEASUREMENTS = (
    "icmp_observations.xran",
    "segment_archive.uplink",
    "segment_archive.downlink",
    "tcp_observations.core",
)


def measurement_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = ICMP_OBSERVATIONS.name,
    measurement: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table, optionally filtered by measurement and by the time range ``[start, end)``.

    ``order_by`` lists the sort columns. Append ``:desc`` to a name for descending order.
    """
    spec = get_table_spec(table)
    df = read_table(spark, data_dir, spec)
    if start or end:
        if not spec.dated_by:
            raise ValueError(f"{table} isn't dated, so it takes no time range")
        df = filter_time_range(df, spec.dated_by, start, end, include_end=False)
    if measurement is not None:
        df = df.filter(_measurement_column(spec) == measurement)
    if order_by:
        sort_columns = [entry.removesuffix(":desc") for entry in order_by]
        df = df.orderBy(
            sort_columns, ascending=[entry in sort_columns for entry in order_by]
        )
    return df.select(*spec.columns)


def table_counts(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and date range of each measurement without modifying any data."""

    def count_rows(spec: TableSpec) -> DataFrame:
        df = read_table(spark, data_dir, spec).withColumn(
            "event_date", spec.event_date()
        )
        return df.groupBy(_measurement_column(spec)).agg(
            expr("count(*) as row_count"),
            expr("min(event_date) as first_date"),
            expr("max(event_date) as last_date"),
        )

    return run_per_table(
        spark,
        tables or _include_stored_tables(RECORDED_TABLES, spark, data_dir),
        count_rows,
    )


def csv_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Back up each non-empty measurement as CSV, then read the files back and summarize them.

    The output path is ``backups/<as_of>/<table>/name=<measurement>``, which must not exist yet.
    """
    backup_dir = get_backup_folder(Store(spark, store_dir), "backups", as_of)

    def export_table(spec: TableSpec) -> DataFrame:
        path = f"{backup_dir}/{spec.name}"
        is_stored = Store(spark, data_dir).table(spec).exists()
        columns = spec.stored_columns if is_stored else spec.columns
        write_csv(
            read_with_stored_schema(spark, data_dir, spec).select(*columns),
            path,
            _measurement_column(spec),
        )
        exported_df = read_csv(spark, path, columns).select(*spec.columns)
        time_column = "ingest_ts" if "ingest_ts" in spec.columns else spec.dated_by
        return upkeep.fingerprint(
            exported_df, _measurement_column(spec), spec.instant(time_column)
        )

    return run_per_table(
        spark,
        tables or _include_stored_tables(MEASURED_TABLES, spark, data_dir),
        export_table,
    )


def csv_restore(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    peek: int | None = None,
) -> DataFrame:
    """Load legacy CSV backups from ``backup_files`` or ``csv_dir`` as typed sightings.

    Headers and malformed records are skipped. If ``store_dir`` is set, sightings not already in
    the store are appended to it. ``drop`` and ``rename`` apply to the returned columns.

    If ``peek`` is set, only preview that many raw rows of the file at ``csv_dir``, using the
    file's header for column names.
    """
    if peek is not None:
        if not csv_dir:
            raise ValueError("peek needs the path of a file in csv_dir")
        return peek_csv(spark, csv_dir, peek)
    files = read_files(
        spark, data_dir, BACKUP_FILES, csv_dir, assumed={"device_id": None}
    )
    records = parse_backups(files)
    if store_dir:
        table = Store(spark, store_dir).table(ICMP_OBSERVATIONS)
        table.append_new(as_sightings(records), [*PING_KEY, *LINK_KEY, "epoch_ns"])
    sightings = records.select(
        *(
            "file_id",
            "line_no",
            "run_id",
            "probe",
            "src",
            "dst",
            "sequence",
            "identifier",
        ),
        *("epoch_ns", "ingest_ts", "data_time_text"),
    )
    return clean_columns(sightings, drop, rename)


def store_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Write a Parquet snapshot of each table and compare it with its source row by row.

    The output path is ``snapshots/<as_of>``, which must not exist yet and can be used as the
    ``data_dir`` of any job.
    """
    snapshot_dir = get_backup_folder(Store(spark, store_dir), "snapshots", as_of)

    def snapshot_table(spec: TableSpec) -> DataFrame:
        is_stored = Store(spark, data_dir).table(spec).exists()
        columns = spec.stored_columns if is_stored else spec.columns
        source_df = read_with_stored_schema(spark, data_dir, spec).select(*columns)
        if find_table_path(spark, data_dir, spec):
            source_df.write.parquet(f"{snapshot_dir}/{spec.name}.parquet")
        snapshot_df = read_with_stored_schema(spark, snapshot_dir, spec).select(
            *columns
        )
        return upkeep.compare_copy(
            source_df, snapshot_df, spec.event_date().alias("event_date")
        )

    return run_per_table(
        spark,
        tables or _include_stored_tables(RECORDED_TABLES, spark, data_dir),
        snapshot_table,
    )


def store_restore(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Restore a store from the snapshot in ``data_dir`` and compare the two row by row.

    Non-empty tables are left unchanged, and the report shows how they differ. Restoring into a
    new store also compacts the small files written by polling and streaming jobs.
    """
    store = Store(spark, store_dir)

    def restore_table(spec: TableSpec) -> DataFrame:
        source_df = read_with_stored_schema(spark, data_dir, spec)
        table = store.table(spec)
        if table.read().isEmpty():
            table.append(source_df)
        restored_df = table.read().select(*source_df.columns)
        return upkeep.compare_copy(
            source_df, restored_df, spec.event_date().alias("event_date")
        )

    snapshot_tables = [
        name
        for name, spec in STORED_TABLES.items()
        if find_table_path(spark, data_dir, spec)
    ]
    return run_per_table(
        spark, tables or snapshot_tables or RECORDED_TABLES, restore_table
    )


def retention_expire(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
    as_of: datetime = defaults.AS_OF,
    probe_period: timedelta = defaults.PROBE_RETENTION,
    history_period: timedelta = defaults.HISTORY_RETENTION,
    zone: str = defaults.TIMEZONE,
    counted: bool = True,
) -> DataFrame:
    """Delete expired rows from the store and report before and after counts per local date.

    Probe data is retained for ``probe_period`` from ingestion time, so late-arriving rows still
    get processed. Hops and clock offsets are retained for ``history_period`` from event time.
    Other tables never expire. Newer dates are scanned only for the counts; if ``counted`` is
    false, the report is empty.
    """
    store = Store(spark, store_dir)
    expiring_tables = {*PROBE_DATA, *HISTORY}
    if non_expiring_tables := set(tables) - expiring_tables:
        raise ValueError(f"{', '.join(sorted(non_expiring_tables))} can't expire")

    def apply_retention(spec: TableSpec) -> DataFrame:
        table = get_or_seed_table(store, data_dir, spec)
        timestamp = spec.instant(spec.time)
        retention = probe_period if spec.name in PROBE_DATA else history_period
        return upkeep.count_before_and_after(
            lambda: table.read().filter(lit(counted)),
            partial(upkeep.expire_rows, table, as_of.astimezone(UTC) - retention),
            local_date(timestamp, zone).alias("local_date"),
            F.min(timestamp).alias("oldest_kept"),
        )

    tables = tables or _include_stored_tables(
        RECORDED_TABLES, spark, data_dir, store.root
    )
    return run_per_table(
        spark, [name for name in tables if name in expiring_tables], apply_retention
    )


def table_purge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
    measurements: Sequence[str] = (),
    everything: bool = False,
) -> DataFrame:
    """Purge ``measurements`` from the store and report all row counts before and after.

    ``everything`` truncates all of ``tables``. Listing an empty measurement is not an error. If
    ``measurements``, ``everything`` and ``store_dir`` are all unset, the job does a dry run that
    purges the obsolete measurements from a copy.
    """
    store = Store(spark, store_dir)
    if not (measurements or everything or store_dir):
        measurements = OBSOLETE_MEASUREMENTS
    tables = tables or _include_stored_tables(
        MEASURED_TABLES, spark, data_dir, store.root
    )
    measurements_by_table: dict[str, list[str]] = {name: [] for name in tables}
    for entry in measurements:
        table_name, measurement = entry.split(".", 1)
        measurements_by_table.setdefault(table_name, []).append(measurement)

    def purge_table(spec: TableSpec) -> DataFrame:
        names = measurements_by_table[spec.name]
        purge_all = everything and spec.name in tables
        table = get_or_seed_table(store, data_dir, spec)
        should_truncate = purge_all or (
            not spec.split_by and _default_measurement_name(spec) in names
        )
        delete_rows = partial(upkeep.purge, table, None if should_truncate else names)
        counts = upkeep.count_before_and_after(
            table.read, delete_rows, _measurement_column(spec)
        )
        requested_df = spark.tvf.explode(lit(names).cast("array<string>")).toDF(
            "measurement"
        )
        is_purged = lit(purge_all) | F.col("measurement").isin(names)
        return (
            counts.unionByName(requested_df, allowMissingColumns=True)
            .groupBy("measurement", is_purged.alias("purged"))
            .agg(
                *(
                    expr(f"nvl(sum({col}), 0) {col}")
                    for col in ("rows_before", "rows_after")
                )
            )
        )

    return run_per_table(spark, list(measurements_by_table), purge_table)


def run_per_table(
    spark: SparkSession, tables: Sequence[str], work: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Run ``work`` on ``tables`` concurrently and union the results, adding ``table_name``."""

    def process_table(spec: TableSpec) -> DataFrame:
        return work(spec).select(lit(spec.name).alias("table_name"), "*")

    specs = [get_table_spec(name) for name in tables]
    with default_settings(spark, file_settings(spark)):
        return reduce(
            DataFrame.unionByName, run_concurrently(spark, process_table, specs)
        )


def get_backup_folder(store: Store, kind: str, as_of: datetime) -> str:
    """Return the store's directory for the ``snapshots`` or CSV ``backups`` taken at ``as_of``."""
    return f"{store.root}/{kind}/{as_of.astimezone(UTC):%Y-%m-%d-%H-%M-%S}"


def _include_stored_tables(
    tables: Sequence[str], spark: SparkSession, *stores: str
) -> list[str]:
    stored_tables = (
        name for root in stores for name in Store(spark, root).table_names()
    )
    return list(dict.fromkeys([*tables, *stored_tables]))


def _default_measurement_name(spec: TableSpec) -> str:
    """Return the measurement name for a table with no ``split_by`` column."""
    return "offsets" if spec is CLOCK_OFFSETS else spec.name


def _measurement_column(spec: TableSpec) -> Column:
    return (
        F.col(spec.split_by) if spec.split_by else lit(_default_measurement_name(spec))
    ).alias("measurement")
