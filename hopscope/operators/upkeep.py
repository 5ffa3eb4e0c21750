"""Table maintenance: upserts, retention, purges, and metrics to validate a copy or a cleanup."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hopscope.functions.times import NS_PER_US, nanoseconds
from hopscope.operators.filters import filter_time_range
from hopscope.operators.skew import join_lookup
from hopscope.session import materialize
from hopscope.sources.spans import Span
from hopscope.sources.store import (
    Partition,
    Table,
    Write,
    get_index_shard,
    get_index_shard_suffix,
)

# Readers ignore files whose names start with this prefix.
_REPLACEMENT_MARKER = ".next-"


def upsert(table: Table, df: DataFrame) -> None:
    """Upsert ``df`` into a keyed table, rewriting the affected dates without superseded rows.

    The old files are removed only after the write. Until then, the new rows take precedence on read.
    """
    df, stale_paths = table.spec.conform(df), []
    if table.exists():
        df = materialize(df)
        dates = {row.event_date for row in df.select("event_date").distinct().collect()}
        stale_paths = _minimal_covering_paths(
            table.folders(), lambda partition: partition.event_date in dates
        )
        is_affected = coalesce(
            col("event_date").isin(dates - {None}), lit(None in dates)
        )
        df = df.unionByName(table.scan().filter(is_affected), allowMissingColumns=True)
    table.append(table.current(df))
    table.retire(stale_paths)


def expire_rows(table: Table, cutoff: datetime) -> None:
    """Delete the rows older than ``cutoff`` from a stored table.

    Each earlier date is dropped with a single rename of its index shard (``shelf=`` folder),
    regardless of how many writes it holds. Only writes that span the cutoff are read. Rerunning
    after an interruption completes the remaining work.
    """
    spec = table.spec
    cutoff_us = nanoseconds(cutoff) // NS_PER_US
    cutoff_shard = f"{spec.name}/{get_index_shard(cutoff_us)}"
    table.retire(
        shard
        for shard in table.root.glob(f"{spec.name}/shelf=*")
        if shard < cutoff_shard
    )
    old_writes = table.writes([Span(last_us=cutoff_us - 1)])
    retained_span = Span(first_us=cutoff_us)
    table.retire(
        write.folder for write in old_writes if not write.span.meets(retained_span)
    )

    boundary_writes = [write for write in old_writes if write.span.meets(retained_span)]
    if can_prune := spec.time == spec.dated_by:
        cutoff_partition = f"event_date={cutoff.astimezone(UTC).date()}"
        date_paths = (
            path
            for write in boundary_writes
            for path in table.root.glob(f"{write.folder}/event_date=*")
        )
        table.retire(
            path for path in date_paths if path.rpartition("/")[2] < cutoff_partition
        )
    expired_df = filter_time_range(
        table.scan(boundary_writes),
        spec.time,
        end=cutoff,
        include_end=False,
        prune=can_prune,
    )
    dates = {
        row.event_date for row in expired_df.select("event_date").distinct().collect()
    }
    rewrite_filtered(
        table,
        boundary_writes,
        dates,
        lambda df: filter_time_range(df, spec.time, cutoff, prune=False),
    )


def rewrite_filtered(
    table: Table,
    writes: Sequence[Write],
    dates: Collection[date],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given date partitions of ``writes``, keeping only rows that pass ``filter_fn``.

    Each replacement file takes the original's name, so a stream that has already read it doesn't
    reprocess its rows. Replacements are first staged next to the original under a hidden name,
    where the next call recovers them after an interruption.
    """
    root, folders = table.root, table.folders(writes)

    def commit_replacements(replacements: Sequence[str]) -> None:
        for replacement in replacements:
            original = replacement.replace(f"/{_REPLACEMENT_MARKER}", "/")
            table.retire(filter(root.exists, [original]))
            root.move(replacement, original)

    partition_glob = "/*" * len(table.spec.levels)
    commit_replacements(
        [
            file
            for write in writes
            for file in root.glob(
                f"{write.folder}{partition_glob}/{_REPLACEMENT_MARKER}*"
            )
        ]
    )
    target_folders = (
        path for path, partition in folders.items() if partition.event_date in dates
    )
    if not (
        files := [
            file for path in target_folders for file in root.glob(f"{path}/part-*")
        ]
    ):
        return
    partition_cols = ["write", *table.spec.levels, "file"]
    filtered_df = filter_fn(table.scan(writes).filter(col("event_date").isin(*dates)))
    staging_dir = table.write_aside(
        filtered_df.repartition(*partition_cols), partition_cols, maxRecordsPerFile=0
    )
    for file in files:
        folder, _, name = file.rpartition("/")
        if staged_file := root.last(
            f"{staging_dir}/{folder.split('/', 2)[2]}/file={name}/part-*"
        ):
            root.move(
                staged_file, replacement := f"{folder}/{_REPLACEMENT_MARKER}{name}"
            )
            commit_replacements([replacement])
        else:
            table.retire([file])


def purge(table: Table, measurements: Collection[str] | None = None) -> None:
    """Truncate a table or delete the given ``measurements``, without reading or writing rows.

    This takes one rename per date. Only writes that mix a listed measurement with others need
    partition-level deletes, which running one collector per probe avoids.
    """
    shards = table.root.glob(f"{table.spec.name}/shelf=*")
    if measurements is None:
        table.retire(shards)
    elif measurements:
        suffixes = tuple(map(get_index_shard_suffix, measurements))
        table.retire(shard for shard in shards if shard.endswith(suffixes))
        table.retire(
            _minimal_covering_paths(
                table.folders(), lambda partition: partition.measurement in measurements
            )
        )


def fingerprint(df: DataFrame, group_col: Column, time_col: Column) -> DataFrame:
    """Return the row, distinct row and null cell counts and the ``time_col`` range per group."""
    null_count_expr = " + ".join(f"int({name} is null)" for name in df.columns)
    row_counts = df.groupBy(*df.columns).count()
    return row_counts.groupBy(group_col).agg(
        expr("sum(count) as row_count"),
        expr("count(*) as distinct_rows"),
        expr(f"sum(count * ({null_count_expr})) as null_cells"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
    )


def compare_copy(
    source_df: DataFrame, copy_df: DataFrame, *group_cols: Column
) -> DataFrame:
    """Count, per group, the copy's total and distinct rows and the rows found on only one side.

    Counting each distinct row on both sides at once needs one shuffle, whereas two multiset
    differences and a distinct count would need three.
    """
    columns = copy_df.columns
    combined_df = source_df.selectExpr(*columns, "false as _copied").unionByName(
        copy_df.selectExpr("*", "true as _copied")
    )
    row_counts = combined_df.groupBy(*columns).agg(
        expr("count_if(_copied) as in_copy"), expr("count_if(not _copied) as in_source")
    )
    return row_counts.groupBy(*group_cols).agg(
        expr("nvl(sum(in_copy), 0) as row_count"),
        expr("count_if(in_copy > 0) as distinct_rows"),
        expr("nvl(sum(abs(in_copy - in_source)), 0) as differing_rows"),
    )


def count_before_and_after(
    read_fn: Callable[[], DataFrame],
    operation: Callable[[], None],
    group_col: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Count the rows per group that ``read_fn`` returns before and after running ``operation``.

    ``extra_aggs`` are additional aggregates over the remaining rows.
    """
    before = materialize(
        read_fn().groupBy(group_col).agg(expr("count(*) as rows_before"))
    )
    operation()
    after = (
        read_fn().groupBy(group_col).agg(expr("count(*) as rows_after"), *extra_aggs)
    )
    return join_lookup(before, after, before.columns[:1], "left").fillna(
        {"rows_after": 0}
    )


def _minimal_covering_paths(
    folders: Mapping[str, Partition], predicate: Callable[[Partition], bool]
) -> set[str]:
    """Return the fewest paths that cover exactly the folders matching ``predicate``.

    Never returns a whole index shard, because new writes may still be added to it.
    """

    def get_path_prefixes(folder: str) -> list[str]:
        parts = folder.split("/")
        return ["/".join(parts[:depth]) for depth in range(3, len(parts) + 1)]

    matched_folders = {
        folder for folder, partition in folders.items() if predicate(partition)
    }
    retained_paths = {
        path
        for folder in folders.keys() - matched_folders
        for path in get_path_prefixes(folder)
    }
    return {
        next(path for path in get_path_prefixes(folder) if path not in retained_paths)
        for folder in matched_folders
    }
