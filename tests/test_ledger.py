"""Test that the ledger reports one final status per ping, regardless of delivery order."""

from datetime import timedelta

import pytest

from hopscope.functions.times import ns_to_datetime
from hopscope.sources.store import Store, Table
from hopscope.sources.tables import (
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    REJECTS,
    REVISED_REJECTS,
    SEGMENTS,
    TableSpec,
)
from hopscope.streaming import live, live_sql
from hopscope.streaming.ledger import reconcile_pings, sighting_ledger
from tests.support import building as b
from tests.support.building import (
    DAY,
    MINUTE,
    NOON,
    SECOND,
    STEP_TIMES,
    ping,
    write_table,
)
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("few_partitions")


def append_rows(spark, store_dir: str, spec: TableSpec, rows: list[dict]) -> None:
    df = spark.createDataFrame(b.to_arrow_table(spec.columns, rows))
    Store(spark, store_dir).table(spec).append(df)


def make_reject(sequence: str, at_ns: int = NOON) -> dict:
    timestamps = {"start_ns": at_ns, "first_ns": at_ns}
    return {"run_id": 1, "sequence": sequence, "reason": "missing_step", **timestamps}


def collect_ledger_counts(
    spark, data_dir: str, store_dir: str, **options
) -> dict[str, tuple[int, int]]:
    ledger_rows = sighting_ledger(spark, data_dir, store_dir, **options).collect()
    return {row.fate: (row.pings, row.sightings) for row in ledger_rows}


def assert_as_if_delivered_in_order(spark, data_dir: str, store_dir: str) -> None:
    store = Store(spark, store_dir)
    for actual_df, query in (
        (store.table(SEGMENTS).read(), live_sql.STREAM_SEGMENTS),
        (live.read_current_rejects(store), live_sql.STREAM_REJECTS),
    ):
        expected = run_sql(query, data_dir)
        assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_stream_revises_rejects_on_out_of_order_observations(
    spark, data_dir, store_dir
):
    def ingest_and_check(observations: list[dict]) -> None:
        write_table(data_dir, ICMP_OBSERVATIONS, observations)
        rejects_df = live.stream_rejects(spark, data_dir, store_dir)
        assert_same_rows(rejects_df, run_sql(live_sql.STREAM_REJECTS, data_dir))

    completed, earlier, extended = map(ping, ("completed", "earlier", "fuller"))
    bridged = [
        b.sighting("bridged", b.LINKS[n], NOON + 8 * n * SECOND) for n in range(3)
    ]
    reused_sequence = ping("completed", NOON + DAY, without=[7])
    ingest_and_check(
        [
            *completed[2:4],
            *earlier[3:],
            *extended[:2],
            bridged[0],
            bridged[2],
            *reused_sequence,
        ]
    )
    ingest_and_check([*completed[:2], earlier[1], *extended[2:6], bridged[1]])
    ingest_and_check(completed[4:])


def test_reconcile_repairs_pings_split_by_stream_close(spark, data_dir, store_dir):
    complete = ping("whole")
    incomplete = ping("lossy", without=[7])
    for batch_slice in (slice(None, 4), slice(4, None)):
        write_table(
            data_dir, ICMP_OBSERVATIONS, complete[batch_slice] + incomplete[batch_slice]
        )
        live.stream_rejects(spark, data_dir, store_dir)
    assert collect_sorted_rows(
        reconcile_pings(spark, data_dir, store_dir), "sequence", "fate", "outcome"
    ) == [
        ("lossy", "rejected_in_parts", "rejected"),
        ("whole", "wrongly_rejected", "stored"),
    ]
    write_table(data_dir, CLOCK_OFFSETS, [])
    assert_as_if_delivered_in_order(spark, data_dir, store_dir)
    assert reconcile_pings(spark, data_dir, store_dir).isEmpty()


def test_ledger_reports_each_status_and_interrupted_reconcile_resumes(
    spark, data_dir, store_dir, monkeypatch
):
    rows = [
        row
        for sequence in ("fine", "new", "wrong", "twice", "spoilt")
        for row in ping(sequence)
    ]
    rows += [*ping("fine", NOON + MINUTE, without=[7]), *ping("parts", without=[6, 7])]
    rows += [
        rows[0],
        b.sighting("spoilt", b.UNMATCHED_LINK, NOON),
        *ping("late", delay_ns=DAY)[:3],
    ]
    rows += [b.sighting("fine", ("xran", b.ENB, b.S1), NOON, delay_ns=DAY)]
    write_table(data_dir, ICMP_OBSERVATIONS, rows)
    append_rows(
        spark,
        store_dir,
        SEGMENTS,
        [*map(make_reject, ("fine", "twice", "twice", "spoilt", "gone"))],
    )
    rejects = [
        make_reject("fine", NOON + MINUTE),
        make_reject("parts", NOON + STEP_TIMES[3]),
    ]
    append_rows(
        spark,
        store_dir,
        REJECTS,
        [*rejects, make_reject("wrong"), make_reject("parts")],
    )
    unrepairable = {
        "doubled": (1, 8),
        "spoilt": (1, 9),
        "late": (0, 3),
        "off_path": (0, 1),
    }
    repairable = {
        "undecided": (1, 8),
        "wrongly_rejected": (1, 8),
        "rejected_in_parts": (1, 6),
    }
    consistent = {"stored": (1, 9), "rejected": (1, 7)}
    assert (
        collect_ledger_counts(spark, data_dir, store_dir)
        == unrepairable | repairable | consistent
    )

    def fail_on_revised_rejects(
        table: Table, rows, original_append=Table.append
    ) -> None:
        if table.spec is REVISED_REJECTS:
            raise InterruptedError
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_revised_rejects)
        reconcile_pings(spark, data_dir, store_dir)
    reconcile_pings(spark, data_dir, store_dir)
    assert collect_ledger_counts(spark, data_dir, store_dir) == unrepairable | {
        "stored": (3, 25),
        "rejected": (2, 13),
    }


def test_daily_reconcile_skips_old_partitions_and_in_flight_pings(spark, data_dir):
    start_times = {
        "old": NOON - 2 * DAY,
        "begun": NOON,
        "due": NOON + SECOND,
        "open": NOON + MINUTE,
    }
    rows = [
        row
        for sequence, start_ns in start_times.items()
        for row in ping(sequence, start_ns)
    ]
    append_rows(spark, data_dir, ICMP_OBSERVATIONS, rows)
    b.corrupt_files(
        f"{data_dir}/{ICMP_OBSERVATIONS.name}", "event_date=2024-10-18/*/*.parquet"
    )
    since = ns_to_datetime(NOON) + timedelta(milliseconds=1)
    reconciled_df = reconcile_pings(spark, data_dir, data_dir, since=since, close=False)
    assert collect_sorted_rows(reconciled_df, "sequence") == [("due",)]
    assert collect_ledger_counts(spark, data_dir, data_dir, since=since) == {
        "stored": (1, 8),
        "undecided": (1, 8),
    }
