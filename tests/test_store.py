"""Tests for table storage guarantees and shared folder configuration."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from hopscope.operators.upkeep import expire_rows, purge, rewrite_filtered, upsert
from hopscope.session import CHECKPOINT_DIR, default_settings, get_shared_folder
from hopscope.sources.files import Folder
from hopscope.sources.store import Batch, Partition, Store, Table
from hopscope.sources.tables import CLOCK_OFFSETS, ICMP_OBSERVATIONS, to_ddl
from hopscope.streaming.collectors import stream_dedup
from tests.support.building import DAY, NOON, SECOND, sample, sighting, parse_utc
from tests.support.comparing import collect_sorted_rows

TODAY = Partition(date(2024, 10, 20), None)


@pytest.fixture
def table(spark, store_dir) -> Table:
    return Store(spark, store_dir).table(CLOCK_OFFSETS)


def create_df(table: Table, *rows: dict):
    return table.spark.createDataFrame(list(rows), to_ddl(table.spec.columns))


def offsets(table: Table) -> list:
    return [
        offset for _, offset in collect_sorted_rows(table.read(), "ts", "offset_ns")
    ]


@contextmanager
def interrupt_after_renames(renames: int):
    original_move = Folder.move
    remaining_renames = iter(range(renames))

    def move_or_interrupt(*args):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_interrupt)
        yield


def test_missing_table_reads_as_empty_with_schema(table, store_dir):
    empty_df = table.read()
    assert empty_df.isEmpty() and not Path(store_dir).exists()
    table.append(create_df(table, sample(NOON, 1)))
    assert table.read().dtypes == empty_df.dtypes


def test_batch_append_is_idempotent(table):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        table.append(create_df(table, sample(NOON, 1)), batch)
    assert collect_sorted_rows(table.scan(), "offset_ns") == [(1,)] * 3


def test_batch_replay_does_not_restore_purged_rows(table):
    table.append(create_df(table, sample(NOON, 1)), Batch("a", 0))
    purge(table)
    table.append(create_df(table, sample(NOON, 1)), Batch("a", 0))
    assert offsets(table) == []


def test_table_is_readable_as_plain_parquet(table):
    table.append(create_df(table, sample(NOON, 1), sample(NOON + DAY, 2)))
    upsert(table, create_df(table, sample(NOON, 3)))
    assert collect_sorted_rows(table.spark.read.parquet(table.path), "offset_ns") == [
        (2,),
        (3,),
    ]


def test_append_does_not_scan_previous_writes(table, monkeypatch):
    table.append(create_df(table, sample(NOON, 1)), Batch("a", 0))
    with monkeypatch.context() as patch:
        for expensive_method in ("glob", "read_text", "publish"):
            patch.setattr(Folder, expensive_method, Mock(side_effect=AssertionError))
        table.append(create_df(table, sample(NOON + SECOND, 2)), Batch("a", 1))
    assert offsets(table) == [1, 2]


@pytest.mark.parametrize(("ids", "found"), [(0, []), (5, [1]), (10_001, [1, 2])])
def test_read_matching_handles_small_and_large_id_sets(table, ids, found):
    offset_by_device = {4: 1, 10_000: 2, 10_001: 3, None: 4}
    table.append(
        create_df(
            table,
            *(
                sample(NOON, offset_ns, device_id=device_id)
                for device_id, offset_ns in offset_by_device.items()
            ),
        )
    )
    matched_df = table.read_matching(
        table.spark.range(ids).toDF("device_id"), "device_id"
    )
    assert collect_sorted_rows(matched_df, "offset_ns") == [
        (offset,) for offset in found
    ]


def test_upsert_rewrites_only_affected_partitions_and_retains_old_files(
    table, store_dir
):
    table.append(create_df(table, sample(NOON, 1), sample(NOON + DAY, 2)))
    folders = table.folders()
    upsert(table, create_df(table, sample(NOON + DAY, None)))
    assert offsets(table) == [1, None]
    assert [folders[path] for path in folders.keys() & table.folders()] == [TODAY]
    assert len(list(Path(store_dir, "_retired").rglob("part-*.parquet"))) == 1


@pytest.mark.parametrize(("renames", "seen"), [(0, 1), (1, 1), (2, 1), (3, 2)])
def test_interrupted_upsert_does_not_lose_or_duplicate_rows(table, renames, seen):
    table.append(create_df(table, sample(NOON, 1)))
    with interrupt_after_renames(renames):
        upsert(table, create_df(table, sample(NOON, 2)))
    assert offsets(table) == [seen]
    upsert(table, create_df(table, sample(NOON, 3)))
    assert offsets(table) == [3]


@pytest.mark.parametrize("renames", range(3))
def test_interrupted_batch_is_written_exactly_once_on_replay(table, renames):
    with interrupt_after_renames(renames):
        table.append(create_df(table, sample(NOON, 1)), Batch("a", 0))
    assert offsets(table) == [] and not table.holds(Batch("a", 0))
    table.append(create_df(table, sample(NOON, 1)), Batch("a", 0))
    assert table.scan().count() == 1 and table.holds(Batch("a", 0))


@pytest.mark.parametrize("renames", range(3))
def test_interrupted_expiry_completes_on_retry(table, renames):
    table.append(create_df(table, sample(NOON - SECOND, 1), sample(NOON, 2)))
    with interrupt_after_renames(renames):
        expire_rows(table, parse_utc("2024-10-20 12:00"))
    expire_rows(table, parse_utc("2024-10-20 12:00"))
    assert offsets(table) == [2]


def test_expiry_retains_rows_with_null_timestamp(table):
    table.append(create_df(table, sample(NOON, 1), sample(NOON, 2) | {"ts": None}))
    expire_rows(table, parse_utc("2030-01-01"))
    assert offsets(table) == [2]


def test_rewrite_filtered_preserves_concurrent_appends(table):
    def filter_with_concurrent_append(df):
        table.append(create_df(table, sample(NOON - SECOND, -2)))
        return df.filter("offset_ns > 0")

    table.append(
        create_df(
            table, sample(NOON + SECOND, -1), sample(NOON, 1), sample(NOON + DAY, -3)
        )
    )
    rewrite_filtered(
        table, table.writes(), {TODAY.event_date}, filter_with_concurrent_append
    )
    assert offsets(table) == [-2, 1, -3]


def test_measurement_partition_supports_arbitrary_strings(spark, store_dir):
    table = Store(spark, store_dir).table(ICMP_OBSERVATIONS)
    probes = ["", " a b ", "007", "a/b=c%20+", "{x}*?[", "\\N"]
    table.append(
        create_df(table, *(sighting("a", (probe, "", ""), NOON) for probe in probes))
    )
    assert collect_sorted_rows(table.read(), "probe") == [
        (probe,) for probe in sorted(probes)
    ]
    streamed_df = stream_dedup(spark, store_dir)
    assert collect_sorted_rows(streamed_df, "probe") == collect_sorted_rows(
        table.read(), "probe"
    )
    assert {partition.measurement for partition in table.folders().values()} == set(
        probes
    )
    rewrite_filtered(
        table,
        table.writes(),
        {TODAY.event_date},
        lambda df: df.filter("probe != '007'"),
    )
    assert {probe for (probe,) in collect_sorted_rows(table.read(), "probe")} == set(
        probes
    ) - {"007"}


def test_store_defaults_to_session_checkpoint_dir(spark):
    assert Store(spark).root.startswith(spark.conf.get(CHECKPOINT_DIR))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(spark)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
