"""Test that backups round-trip losslessly and cleanup jobs delete only the targeted data."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from hopscope.operators.upkeep import compare_copy
from hopscope.plans import experiments_sql, probes_sql, segments_sql
from hopscope.plans import maintenance as jobs
from hopscope.plans.experiments import ping_log_ingest
from hopscope.plans.housekeeping import store_housekeeping
from hopscope.plans.polling import segments_incremental
from hopscope.sources.csv_files import BACKUP_FIELDS, peek_csv, read_csv
from hopscope.sources.readers import read_table, read_with_stored_schema
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    PING_LOGS,
    SEGMENTS,
)
from hopscope.streaming import collectors_sql
from tests.support import building as b
from tests.support.building import DAY, NOON, SECOND, sample, write_table
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql

SIGHTINGS = [ICMP_OBSERVATIONS.name]


def read_all_files(directory) -> dict:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_csv_backup_round_trips(spark, awkward_dir, store_dir):
    as_of = b.parse_utc("2024-01-02 03:04")
    jobs.csv_export(spark, awkward_dir, store_dir, tables=SIGHTINGS, as_of=as_of)
    backup_dir = Path(store_dir, "backups/2024-01-02-03-04-00/icmp_observations")
    restored_df = read_csv(spark, backup_dir, ICMP_OBSERVATIONS.columns)
    assert_same_rows(restored_df, read_table(spark, awkward_dir, ICMP_OBSERVATIONS))
    assert peek_csv(spark, backup_dir / "name=core").columns == list(
        ICMP_OBSERVATIONS.columns
    )


def test_snapshot_is_readable_as_input_and_never_overwritten(
    spark, awkward_dir, store_dir
):
    jobs.store_snapshot(spark, awkward_dir, store_dir, tables=SIGHTINGS)
    (snapshot_dir,) = Path(store_dir, "snapshots").iterdir()
    original_files = read_all_files(snapshot_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.store_snapshot(spark, awkward_dir, store_dir, tables=SIGHTINGS)
    assert read_all_files(snapshot_dir) == original_files
    assert_same_rows(
        *(
            read_table(spark, path, ICMP_OBSERVATIONS)
            for path in (snapshot_dir, awkward_dir)
        )
    )


def test_compare_copy_counts_missing_and_extra_rows(spark):
    source_df = spark.sql("select 1 as day, explode(array(1, 1, 1, 2, null)) as value")
    copy_df = spark.sql("select 1 as day, explode(array(1, 2, 2, null)) as value")
    assert collect_sorted_rows(compare_copy(source_df, copy_df, "day")) == [
        (1, 4, 3, 3)
    ]


def test_retention_preserves_input_and_newer_partitions_and_is_idempotent(
    spark, data_dir, store_dir
):
    timestamps = [NOON - DAY, NOON - SECOND, NOON, NOON + DAY]
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [sample(epoch_ns, n) for n, epoch_ns in enumerate(timestamps)],
    )
    input_files = read_all_files(data_dir)
    table = Store(spark, store_dir).table(CLOCK_OFFSETS)

    def apply_retention(source_dir: str, retention_days: int) -> set[tuple]:
        period = timedelta(days=retention_days)
        as_of = b.parse_utc("2024-10-22 12:00")
        tables = [CLOCK_OFFSETS.name]
        jobs.retention_expire(
            spark,
            source_dir,
            store_dir,
            tables=tables,
            as_of=as_of,
            history_period=period,
        )
        return {
            (path.parent.name, data)
            for path, data in read_all_files(table.path).items()
        }

    before = apply_retention(data_dir, 100)
    after = apply_retention(store_dir, 2)
    rerun = apply_retention(store_dir, 2)
    assert collect_sorted_rows(table.read(), "offset_ns") == [(2,), (3,)]
    assert {name for name, _ in before & after if "date" in name} == {
        "event_date=2024-10-21"
    }
    assert rerun == after
    assert read_all_files(data_dir) == input_files


def test_purge_deletes_listed_measurements_or_all_when_requested(
    spark, data_dir, store_dir
):
    write_table(data_dir, ICMP_OBSERVATIONS, b.ping("a"))
    write_table(data_dir, CLOCK_OFFSETS, [sample(NOON, 1)])
    assert jobs.table_purge(spark, data_dir, store_dir).filter("purged").isEmpty()
    measurements = ["icmp_observations.core", "icmp_observations.UE"]
    report_df = jobs.table_purge(spark, data_dir, store_dir, measurements=measurements)
    assert collect_sorted_rows(report_df.drop("table_name")) == [
        ("UE", True, 0, 0),
        ("cloudlet", False, 2, 2),
        ("core", True, 4, 0),
        ("offsets", False, 1, 1),
        ("ue", False, 2, 2),
    ]
    report_df = jobs.table_purge(spark, data_dir, store_dir, everything=True)
    assert collect_sorted_rows(report_df, "purged", "rows_after") == [(True, 0)] * 3
    assert read_table(spark, store_dir, ICMP_OBSERVATIONS).select("epoch_ns").isEmpty()
    assert read_table(spark, data_dir, ICMP_OBSERVATIONS).count() == 8


def test_retention_reads_only_cutoff_partition(spark, data_dir, store_dir):
    timestamps = [NOON - DAY, NOON - SECOND, NOON, NOON + DAY]
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [sample(epoch_ns, n) for n, epoch_ns in enumerate(timestamps)],
    )
    jobs.store_restore(spark, data_dir, store_dir)
    b.corrupt_files(store_dir, "event_date=*[19]/*.parquet")
    jobs.retention_expire(
        spark,
        store_dir,
        store_dir,
        as_of=b.parse_utc("2025-10-20 12:00"),
        counted=False,
    )
    stored_df = read_table(spark, store_dir, CLOCK_OFFSETS)
    assert collect_sorted_rows(
        stored_df.filter("event_date <= '2024-10-20'"), "offset_ns"
    ) == [(2,)]


def test_maintenance_jobs_discover_output_tables_by_default(spark, data_dir, store_dir):
    write_table(
        data_dir, ICMP_OBSERVATIONS, b.ping("old", NOON - 400 * DAY) + b.ping("new")
    )
    write_table(data_dir, PING_LOGS, [b.make_ping_log(1, 20)])
    segments_incremental(spark, data_dir, store_dir)
    ping_log_ingest(spark, data_dir, store_dir)
    original_rows = collect_sorted_rows(
        read_with_stored_schema(spark, store_dir, SEGMENTS)
    )
    in_place_args = (spark, store_dir, store_dir)
    counts = [("device_rtts", 1), ("segments", 2)]

    assert (
        collect_sorted_rows(
            jobs.table_counts(spark, store_dir), "table_name", "row_count"
        )
        == counts
    )
    assert (
        collect_sorted_rows(jobs.csv_export(*in_place_args), "table_name", "row_count")
        == counts
    )
    assert (
        collect_sorted_rows(
            jobs.store_snapshot(*in_place_args).groupBy("table_name").sum("row_count")
        )
        == counts
    )
    expired = collect_sorted_rows(
        jobs.retention_expire(*in_place_args), "table_name", "rows_before", "rows_after"
    )
    assert expired == [("segments", 1, 0), ("segments", 1, 1)]
    jobs.table_purge(*in_place_args, everything=True)
    assert jobs.table_counts(spark, store_dir).isEmpty()

    (snapshot_dir,) = Path(store_dir, "snapshots").iterdir()
    for _ in range(2):
        assert (
            jobs.store_restore(spark, snapshot_dir, store_dir)
            .filter("differing_rows > 0")
            .isEmpty()
        )
    assert (
        collect_sorted_rows(read_with_stored_schema(spark, store_dir, SEGMENTS))
        == original_rows
    )


def test_store_lifecycle_end_to_end(spark, small_dir, store_dir):
    def get_expected_counts(
        query: str, time_expr: str = "0", retention_days: int = 100_000
    ) -> tuple:
        cutoffs = (
            b.parse_epoch_ns(day) - retention_days * DAY
            for day in ("2024-11-12", "2025-10-22")
        )
        retained_sql = ", ".join(
            f"count(*) FILTER ({time_expr} >= {cutoff})" for cutoff in cutoffs
        )
        ((total, *retained_counts),) = collect_sorted_rows(
            run_sql(f"SELECT count(*), {retained_sql} FROM ({query})", small_dir)
        )
        return total, total, total, *retained_counts, 0, total, 0

    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(store_housekeeping(spark, small_dir, store_dir))
    }
    packets_query = f"FROM '{store_dir}/packets/**/*.parquet'"
    assert report == {
        "segments": get_expected_counts(segments_sql.SEGMENTS_WIDE, "start_ns", 365),
        "directional_segments": get_expected_counts(
            segments_sql.SEGMENTS_DIRECTIONAL, "start_ns", 365
        ),
        "rejects": get_expected_counts(segments_sql.REJECTED_SEQUENCES),
        "tcp_observations": get_expected_counts(
            probes_sql.PROBE_TCP_INGEST, "epoch_ns", 30
        ),
        "packets": get_expected_counts(packets_query, "epoch_ns", 30),
        "device_rtts": get_expected_counts(experiments_sql.PING_LOG_INGEST),
        "probe_status": get_expected_counts(collectors_sql.STREAM_PROBE_LIVENESS),
    }
    with pytest.raises(ValueError, match="holds tables already"):
        store_housekeeping(spark, small_dir, store_dir)


def test_csv_restore_reads_legacy_backups_and_drops_and_renames_columns(
    spark, data_dir, tmp_path
):
    # Synthetic records; the second is deliberately truncated.
    record = (
        '0,2023-11-06 16:08:57.5,NA,b,1699286937.000000001,"Nov 6, 2023",256,1/256,a'
    )
    path = tmp_path / "csv/run_id=4/probe=ue/old.csv"
    b.write_file(
        path, "\r\n".join([",".join(BACKUP_FIELDS), record, record[:30]]).encode()
    )
    restored_df = jobs.csv_restore(
        spark,
        data_dir,
        csv_dir=tmp_path / "csv",
        drop=["file_id", "absent"],
        rename={"line_no": "line", "absent": "x"},
    )
    assert restored_df.columns[:3] == ["line", "run_id", "probe"]
    assert collect_sorted_rows(restored_df) == [
        (2, 4, "ue", "a", "b", "1/256", 256, 1699286937_000000001)
        + (b.parse_utc("2023-11-06 16:08:57.5"), None)
    ]
    preview_df = jobs.csv_restore(spark, data_dir, csv_dir=path, peek=1)
    assert collect_sorted_rows(preview_df, "htime") == [("Nov 6, 2023",)]


def test_csv_restore_is_idempotent_and_stores_payload_time(spark, small_dir, store_dir):
    for _ in range(2):
        restored_df = jobs.csv_restore(spark, small_dir, store_dir)
    stored_df = jobs.measurement_scan(spark, store_dir)
    assert collect_sorted_rows(
        stored_df, "sequence", "epoch_ns"
    ) == collect_sorted_rows(restored_df, "sequence", "epoch_ns")
    valid_time_df = stored_df.filter(
        "abs(unix_seconds(data_time) - epoch_ns div 1000000000) < 60"
    )
    assert (
        valid_time_df.count()
        == restored_df.filter("data_time_text is not null").count()
        > 0
    )


def test_table_counts_report_utc_date_range_per_measurement(spark, data_dir):
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        b.ping("a", NOON + DAY // 2 - 1, without=[3, 4]) * 2,
    )
    write_table(data_dir, CLOCK_OFFSETS, [sample(NOON, None)])
    today = date(2024, 10, 20)
    tomorrow = date(2024, 10, 21)
    assert collect_sorted_rows(jobs.table_counts(spark, data_dir)) == [
        ("clock_offsets", "offsets", 1, today, today),
        ("icmp_observations", "core", 8, tomorrow, tomorrow),
        ("icmp_observations", "ue", 4, today, tomorrow),
    ]


def test_scan_applies_measurement_filter_half_open_range_and_sort_order(
    spark, data_dir
):
    write_table(
        data_dir, ICMP_OBSERVATIONS, b.ping("a") + b.ping("b") + b.ping("c", NOON + DAY)
    )
    time_range = {
        "start": b.parse_utc("2024-10-20 12:00"),
        "end": b.parse_utc("2024-10-21 12:00"),
    }
    order_by = ["sequence:desc", "epoch_ns"]
    rows = jobs.measurement_scan(
        spark, data_dir, measurement="ue", order_by=order_by, **time_range
    ).collect()
    expected = [(sequence, src) for sequence in "ba" for src in (b.UE, b.SERVER)]
    assert [(row.sequence, row.src) for row in rows] == expected
