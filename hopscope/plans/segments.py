"""Core jobs that compute per-hop ping latencies from ICMP observations.

A ping is complete if, after deduplication, it has exactly one observation for each of the eight
steps and no others. Jobs that tolerate extra observations note this in their docstrings.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from hopscope import defaults
from hopscope.functions.times import local_date, midnight, is_on_time, ns_to_timestamp
from hopscope.operators import clock, forms, reports
from hopscope.operators.filters import filter_time_range, filter_since_midnight
from hopscope.operators.labels import with_rule_labels, with_step
from hopscope.operators.ordering import top_n_per_group
from hopscope.operators.pings import (
    get_complete_pings,
    get_complete_ping_sessions,
    get_incomplete_pings,
    get_lenient_step_times,
    filter_path_probes,
    split_radio_hops,
    to_hops,
)
from hopscope.path import (
    CORRECTION_COLUMNS,
    HOP_COLUMNS,
    PATH_PROBES,
    PING_KEY,
    TIME_COLUMNS,
)
from hopscope.plans.captures import decode_sightings
from hopscope.session import materialize
from hopscope.sources.readers import (
    read_files,
    read_parquet,
    read_probe_tables,
    read_table,
)
from hopscope.sources.store import Store, Table
from hopscope.sources.tables import (
    CAPTURE_FILES,
    CLOCK_OFFSETS,
    DIRECTIONAL_SEGMENTS,
    ICMP_OBSERVATIONS,
    LEGACY_SEGMENTS,
    NETWORK_NODES,
    REJECTS,
    SEGMENT_ARCHIVE,
    SEGMENTS,
    TOPOLOGY,
)

__all__ = [
    "capture_to_segments",
    "hop_medians",
    "radio_hop_split",
    "rejected_sequences",
    "segments_daily_backfill",
    "segments_directional",
    "segments_legacy_export",
    "segments_nearest_offset",
    "segments_range_offset",
    "segments_reused_sequences",
    "segments_since_midnight",
    "segments_wide",
    "step_deltas",
    "unwritten_segments",
]

# Clock samples used for offset correction: all of the device's, or only those taken during the run.
Correction = Literal["device", "run"]


def segments_wide(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    topology_path: str | None = None,
    probe_paths: Mapping[str, str] | None = None,
    correction: Correction = "device",
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Split each complete ping into seven hops, correct for clock offset, and store the result.

    Pings already in the ``segments`` table are skipped. Only observations captured in
    ``[start, end)`` are used. ``correction`` selects whether the median offset is computed over
    all of the device's clock samples or only those taken during the run. ``topology_path`` and
    ``probe_paths`` (one observation table per probe) override those inputs in ``data_dir``.
    """
    if probe_paths:
        observations = read_probe_tables(spark, probe_paths)
    else:
        observations = read_table(spark, data_dir, ICMP_OBSERVATIONS)
    if topology_path:
        topology = read_parquet(spark, topology_path, TOPOLOGY)
    else:
        topology = read_table(spark, data_dir, TOPOLOGY)
    pings = get_complete_pings(
        filter_time_range(observations, "epoch_ns", start, end, include_end=False),
        topology,
    )
    return store_segments(pings, data_dir, store_dir, zone, correction).select(
        *SEGMENTS.columns
    )


def segments_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    correction: Correction = "run",
    first_day: date | None = None,
    last_day: date | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Backfill the ``segments`` table as if the main job had run once per local day, oldest first.

    Observations from different days are never combined, and each ping is stored for the first day
    on which it is complete. The ``run`` correction uses the samples taken during that day's part
    of the run. All days are processed in a single plan, with the date as an extra grouping key.
    """
    observations, topology = _read_inputs(spark, data_dir)
    start = first_day and midnight(first_day, zone)
    end = last_day and midnight(last_day + timedelta(days=1), zone)
    observations = filter_time_range(
        observations, "epoch_ns", start, end, include_end=False
    )
    date_col = local_date(ns_to_timestamp("epoch_ns"), zone).alias("local_date")
    pings = top_n_per_group(
        get_complete_pings(observations, topology, date_col),
        PING_KEY,
        ["local_date"],
        1,
        "day_no",
    )
    segments = store_segments(
        pings, data_dir, store_dir, zone, correction, ["local_date"]
    )
    return segments.withColumn(
        "local_date", local_date(ns_to_timestamp("start_ns"), zone)
    ).select(
        *PING_KEY,
        "local_date",
        "device_id",
        *TIME_COLUMNS,
        "offset_samples",
        *CORRECTION_COLUMNS,
    )


def hop_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median latency of each hop directly from raw observations."""
    return reports.hop_medians(
        _apply_correction(get_complete_pings(*_read_inputs(spark, data_dir)), data_dir)
    )


def capture_to_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    capture_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Decode raw capture files and store clock-corrected hop latencies in a single pass.

    Deduplication keeps the earliest captured observation, so upload order doesn't matter.
    """
    files = read_files(spark, data_dir, CAPTURE_FILES, capture_dir).drop("ingest_ts")
    # Keep captures with no probe in their path so that the error is reported downstream.
    files = files.filter(files.probe.isNull() | files.probe.isin(*PATH_PROBES))
    observations = decode_sightings(
        files, read_table(spark, data_dir, NETWORK_NODES), zone
    )
    pings = get_complete_pings(observations, read_table(spark, data_dir, TOPOLOGY))
    return store_segments(pings, data_dir, store_dir, zone).select(
        *PING_KEY, *TIME_COLUMNS, *CORRECTION_COLUMNS
    )


def rejected_sequences(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Idempotently quarantine incomplete pings in the ``rejects`` table, each with a reason."""
    rejects_table = Store(spark, store_dir).table(REJECTS)
    rejects_table.append_new(
        get_incomplete_pings(*_read_inputs(spark, data_dir)), PING_KEY
    )
    return rejects_table.read().select(
        *PING_KEY, "step_mask", "sightings", "strays", "reason"
    )


def segments_since_midnight(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Return uncorrected hop latencies for pings captured entirely since local midnight."""
    observations, topology = _read_inputs(spark, data_dir)
    todays_observations = filter_since_midnight(observations, "epoch_ns", as_of, zone)
    return get_complete_pings(todays_observations, topology).select(
        *PING_KEY, *TIME_COLUMNS
    )


def segments_reused_sequences(
    spark: SparkSession, data_dir: str, *, gap: timedelta = defaults.REUSE_GAP
) -> DataFrame:
    """Return hop latencies per use of a sequence number, for runs whose counter wraps or resets."""
    return get_complete_ping_sessions(*_read_inputs(spark, data_dir), gap).select(
        *PING_KEY, "use_no", *TIME_COLUMNS
    )


def segments_range_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each run's radio hops using only the clock samples taken during that run."""
    pings = get_complete_pings(*_read_inputs(spark, data_dir))
    radio_hops = pings.select(
        *PING_KEY, "device_id", "start_ns", "ue_xran_ns", "xran_ue_ns"
    )
    corrected = clock.correct_by_run(
        radio_hops, read_table(spark, data_dir, CLOCK_OFFSETS)
    )
    return corrected.select(
        *PING_KEY, "device_id", "offset_samples", *CORRECTION_COLUMNS
    )


def segments_nearest_offset(
    spark: SparkSession, data_dir: str, *, reach: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Correct each ping's radio hops using the nearest clock sample to account for clock drift."""
    pings = get_complete_pings(*_read_inputs(spark, data_dir))
    corrected = clock.correct_by_nearest(
        pings, read_table(spark, data_dir, CLOCK_OFFSETS), reach
    )
    return corrected.select(*PING_KEY, "sample_ts", *CORRECTION_COLUMNS)


def segments_legacy_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store hop latencies in seconds under legacy column names, for dashboard compatibility.

    In the legacy schema, ``cloudlet_epc`` is the server processing time and ``epc_cloudlet`` is
    the downlink backhaul hop.
    """
    legacy_table = Store(spark, store_dir).table(LEGACY_SEGMENTS)
    segments = _apply_correction(
        get_complete_pings(*_read_inputs(spark, data_dir)), data_dir
    )
    legacy_table.append_new(forms.to_legacy_format(segments), PING_KEY)
    return legacy_table.read().drop("start_ns", "event_date")


def segments_directional(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store an uplink and a downlink row per ping, inferring steps from address roles.

    Requires no topology and tolerates extra observations. Pings that already have an uplink row
    in the target table or the archive are skipped.
    """
    store = Store(spark, store_dir)
    directional_table = store.table(DIRECTIONAL_SEGMENTS)
    observations = filter_path_probes(read_table(spark, data_dir, ICMP_OBSERVATIONS))
    labelled = with_rule_labels(
        observations, read_table(spark, data_dir, NETWORK_NODES)
    )
    pings = to_hops(
        get_lenient_step_times(labelled.withColumnRenamed("rule_step", "step"))
    )
    for table in filter(
        Table.exists, (directional_table, store.table(SEGMENT_ARCHIVE))
    ):
        pings = materialize(pings)
        existing_uplinks = table.read_matching(pings, *PING_KEY).filter(
            f"{table.spec.split_by} = 'uplink'"
        )
        pings = pings.join(existing_uplinks, list(PING_KEY), "left_anti")
    directional_table.append(forms.to_directional(_apply_correction(pings, data_dir)))
    return directional_table.read().select(*DIRECTIONAL_SEGMENTS.columns)


def step_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per step with its delta and ping totals, tolerating extra observations."""
    return forms.to_step_rows(
        get_lenient_step_times(with_step(*_read_inputs(spark, data_dir)))
    )


def radio_hop_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate over-the-air from base-station-to-core latency for pings seen by a radio probe."""
    return split_radio_hops(*_read_inputs(spark, data_dir))


def unwritten_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Return segments to backfill because late-arriving observations completed or changed them.

    The ``segments`` table is first updated from the on-time observations.
    """
    observations, topology = _read_inputs(spark, data_dir)
    on_time_pings = get_complete_pings(
        observations.filter(is_on_time(lateness)), topology
    )
    stored_segments = store_segments(on_time_pings, data_dir, store_dir, zone)
    join_keys = [*PING_KEY, "start_ns", *HOP_COLUMNS]
    return (
        get_complete_pings(observations, topology)
        .select(*join_keys)
        .join(stored_segments, join_keys, "left_anti")
    )


def store_segments(
    pings: DataFrame,
    data_dir: str,
    store_dir: str | None,
    zone: str,
    correction: Correction = "device",
    extra_group_keys: Sequence[str] = (),
) -> DataFrame:
    """Clock-correct new ``pings``, append them to ``segments``, and return the full table."""
    segments_table = Store(pings.sparkSession, store_dir).table(SEGMENTS)
    new_segments = _apply_correction(
        segments_table.absent(pings, PING_KEY), data_dir, correction, extra_group_keys
    )
    segments_table.append(forms.with_start_text(new_segments, zone))
    return segments_table.read()


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ICMP_OBSERVATIONS), read_table(
        spark, data_dir, TOPOLOGY
    )


def _apply_correction(
    pings: DataFrame,
    data_dir: str,
    correction: Correction = "device",
    extra_group_keys: Sequence[str] = (),
) -> DataFrame:
    offsets = read_table(pings.sparkSession, data_dir, CLOCK_OFFSETS)
    if correction == "device":
        return clock.correct_by_median(pings, offsets)
    if correction == "run":
        return clock.correct_by_run(pings, offsets, extra_group_keys)
    raise ValueError(
        f"the correction is by 'device' or by 'run', not by {correction!r}"
    )
