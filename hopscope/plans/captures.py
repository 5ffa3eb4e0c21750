"""Jobs that process capture files from the ``capture_files`` table or a ``capture_dir``.

The table holds classic pcap. A folder may contain both pcap and pcapng files of any size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hopscope import defaults
from hopscope.operators.probes import filter_known_addresses, extract_ping_sightings
from hopscope.operators.skew import join_summary, with_join_hint
from hopscope.session import materialize
from hopscope.sources.frames import decode_captures
from hopscope.sources.pcap import CorruptionCounters, inspect_files
from hopscope.sources.readers import read_files, read_table
from hopscope.sources.store import Batch, Store
from hopscope.sources.tables import (
    CAPTURE_FILES,
    ICMP_OBSERVATIONS,
    LOADED_CAPTURES,
    NETWORK_NODES,
    PACKETS,
    TableSpec,
)

__all__ = ["capture_audit", "capture_ingest", "capture_replay"]

# Decoded header fields of a stored frame, with its addresses flattened into top-level columns.
HEADER_FIELDS = (
    *(f"get(ip_layers, 0).{field} as {field}" for field in ("src", "dst")),
    *(f"get(ip_layers, 1).{field} as inner_{field}" for field in ("src", "dst")),
    *(
        "icmp_type",
        "icmp_id",
        "icmp_seq",
        "data_time",
        "tcp_seq",
        "tcp_ack",
        "tcp_tsval",
    ),
)

_BYTES_PER_TASK = 128 << 20


def decode_sightings(
    files: DataFrame,
    nodes: DataFrame,
    zone: str,
    damage: CorruptionCounters | None = None,
) -> DataFrame:
    """Decode the echo requests and replies between known addresses from capture files."""
    return extract_ping_sightings(
        filter_known_addresses(decode_captures(files, damage), nodes), zone
    )


def load_captures(
    store: Store,
    spec: TableSpec,
    files: DataFrame,
    decode: Callable[[DataFrame, CorruptionCounters], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Decode and append the ``files`` that haven't been loaded into the table yet.

    The ``loaded_captures`` manifest tracks loaded files, so new ones are found by a join on IDs
    before any content is read. Only writes missing from the manifest, such as after a restore or a
    failure between the two appends, are scanned for the new files' runs. A truncated table reloads
    all files. Corruption counts are logged.
    """
    table = store.table(spec)
    manifest = store.table(LOADED_CAPTURES)
    batch = batch or Batch.single()
    damage = CorruptionCounters(store.spark)
    # Record files that belong to no run under run 0, so they aren't reopened either.
    manifest_cols = {"run_id": expr("nvl(run_id, 0)"), "loaded_into": lit(spec.name)}
    new_files = files.drop("content").withColumns(manifest_cols)
    if table.writes():
        new_files = materialize(
            manifest.absent(new_files, list(LOADED_CAPTURES.columns))
        )
        files = _select_files(
            files, table.absent(new_files, ["run_id", "file_id"], unless=manifest.holds)
        )
    table.append(decode(files, damage), batch)
    manifest.append(new_files, batch)
    damage.log()


def replay_captures(
    store: Store,
    files: DataFrame,
    nodes: DataFrame,
    zone: str,
    batch: Batch | None = None,
) -> None:
    """Incrementally load ping sightings from capture files with :func:`load_captures`."""

    def decode(new_files: DataFrame, damage: CorruptionCounters) -> DataFrame:
        return decode_sightings(new_files, nodes, zone, damage)

    load_captures(store, ICMP_OBSERVATIONS, files, decode, batch)


def capture_audit(
    spark: SparkSession, data_dir: str, *, capture_dir: str | None = None
) -> DataFrame:
    """Check for corrupt, truncated or duplicate capture files before loading.

    ``copy_of`` is the first file with the same run, probe and content. Files are compared by
    SHA-256 digest, so their content is never shuffled.
    """
    dedup_keys = ["run_id", "probe", "digest"]
    files = read_files(spark, data_dir, CAPTURE_FILES, capture_dir, with_empty=True)
    inspected_df = inspect_files(
        files.drop("device_id", "file_name", "ingest_ts", "length")
    )
    inspected_df = materialize(inspected_df)
    originals = (
        inspected_df.filter("status != 'empty'")
        .groupBy(*dedup_keys)
        .agg(expr("min(file_id) as original"), expr("count(*) as uploads"))
        .filter("uploads > 1")
    )
    return join_summary(inspected_df, originals, dedup_keys, "left").selectExpr(
        *inspected_df.drop(*dedup_keys).columns, "nullif(original, file_id) as copy_of"
    )


def capture_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    capture_dir: str | None = None,
) -> DataFrame:
    """Decode capture files into the store's ``packets`` table, one row per frame.

    Corrupt files and frames are counted and logged without failing the job. Previously loaded
    files aren't opened. If a path doesn't identify a device, its frames get a null ``device_id``.
    The table also stores each frame's ``section_no`` and ``interface_id``.
    """
    store = Store(spark, store_dir)
    files = read_files(
        spark, data_dir, CAPTURE_FILES, capture_dir, assumed={"device_id": None}
    )
    load_captures(store, PACKETS, files, decode_captures)
    packets = store.table(PACKETS).read()
    return packets.selectExpr(
        "file_id", "frame_no", "run_id", "probe", "epoch_ns", *HEADER_FIELDS
    )


def capture_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    capture_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Store the ping sightings from capture files, skipping files that were already replayed."""
    store = Store(spark, store_dir)
    files = read_files(spark, data_dir, CAPTURE_FILES, capture_dir)
    replay_captures(store, files, read_table(spark, data_dir, NETWORK_NODES), zone)
    sightings = store.table(ICMP_OBSERVATIONS).read()
    return sightings.select(
        *("file_id", "frame_no", "run_id", "device_id", "probe", "src", "dst"),
        *("sequence", "identifier", "epoch_ns"),
    )


def _select_files(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Restrict ``files`` to ``selected_files`` so that no task reads the other files."""
    selected_files = materialize(selected_files)
    if "content" in files.columns:
        file_count, min_id, max_id = selected_files.selectExpr(
            "count(*)", "min(file_id)", "max(file_id)"
        ).first()
        file_ids = with_join_hint(selected_files.select("file_id"), file_count)
        return files.filter(col("file_id").between(min_id, max_id)).join(
            file_ids, "file_id", "left_semi"
        )
    file_count, total_bytes = selected_files.selectExpr(
        "count(*)", "nvl(sum(length), 0)"
    ).first()
    num_tasks = max(
        total_bytes // _BYTES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return selected_files.select(*files.columns).repartition(
        max(min(file_count, num_tasks), 1), "file_id"
    )
