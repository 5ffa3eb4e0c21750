"""Deduplication strategies for sightings.

All use aggregations, so duplicates are combined before the shuffle and ties are broken
deterministically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from hopscope.path import LINK_KEY, PING_KEY

SIGHTING_KEY = (*PING_KEY, *LINK_KEY)

_ARRIVAL_ORDER = ("ingest_ts", "epoch_ns")


def first_arrivals(sightings: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each ping and link."""
    other_columns = [
        name
        for name in sightings.columns
        if name not in (*SIGHTING_KEY, *_ARRIVAL_ORDER)
    ]
    first_row = F.min(struct(*_ARRIVAL_ORDER, *other_columns)).alias("first")
    return (
        sightings.groupBy(*SIGHTING_KEY).agg(first_row).select(*SIGHTING_KEY, "first.*")
    )


def deduplicate_reports(sightings: DataFrame) -> DataFrame:
    """Deduplicate by ping and link, keeping earliest, latest and first-ingested capture times."""
    return sightings.groupBy(*SIGHTING_KEY).agg(
        expr("count(*) as reports"),
        expr("min(epoch_ns) as earliest_ns"),
        expr("max(epoch_ns) as latest_ns"),
        F.min(struct(*_ARRIVAL_ORDER))["epoch_ns"].alias("first_arrival_ns"),
        expr("max(ingest_ts) as last_ingest_ts"),
        expr("max(data_time) as last_data_time"),
    )


def deduplicate_exact_copies(sightings: DataFrame) -> DataFrame:
    """Deduplicate by ping, probe and capture time, adding total and distinct row counts."""
    dedup_key = (*PING_KEY, "probe", "epoch_ns")
    row_counts = sightings.groupBy(*sightings.columns).count()
    return (
        row_counts.groupBy(*dedup_key)
        .agg(
            expr("min(struct(ingest_ts, src, dst)) as first"),
            expr("sum(count) as copies"),
            expr("count(*) as distinct_copies"),
        )
        .select(
            *dedup_key,
            "first.src",
            "first.dst",
            "first.ingest_ts",
            "copies",
            "distinct_copies"
        )
    )
