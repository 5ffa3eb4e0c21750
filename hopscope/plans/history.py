"""Jobs that combine archived and current hop measurements."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators.filters import filter_time_range
from hopscope.operators.forms import select_directional_rows, merge_history
from hopscope.operators.reports import directional_stats
from hopscope.path import PING_KEY
from hopscope.plans.segments import segments_directional
from hopscope.sources.readers import read_table, get_or_seed_table
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    DIRECTIONAL_SEGMENTS,
    MIGRATED_SEGMENTS,
    SEGMENT_ARCHIVE,
)

__all__ = ["archive_migration", "directional_dashboard"]


def archive_migration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate the archive to one row per ping, merging directions and keeping the latest version.

    The archive is not modified. Reports on the store read ``migrated_segments`` instead of the
    corresponding archive rows. Pings that have already been migrated are skipped.
    """
    table = Store(spark, store_dir).table(MIGRATED_SEGMENTS)
    merged = merge_history(read_table(spark, data_dir, SEGMENT_ARCHIVE))
    table.append_new(merged, [*PING_KEY, "start_ns"])
    return table.read().select(*MIGRATED_SEGMENTS.columns)


def directional_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    bucket: timedelta = timedelta(hours=1),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Store new uplink and downlink rows, then aggregate them with the archive by time bucket.

    A store without an archive is seeded from the one in ``data_dir``. The inclusive ``start`` and
    ``end`` bounds filter the report but do not affect what is stored.
    """
    store = Store(spark, store_dir)
    tables = get_or_seed_table(store, data_dir, SEGMENT_ARCHIVE), store.table(
        DIRECTIONAL_SEGMENTS
    )
    segments_directional(spark, data_dir, store.root)
    archive, current = (
        filter_time_range(table.read(), "start_ns", start, end) for table in tables
    )
    historical = select_directional_rows(archive)
    return directional_stats(
        historical.unionByName(current.select(*historical.columns)), bucket
    )
