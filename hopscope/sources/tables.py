"""Schema and storage layout definitions for all tables.

``*_ns`` columns are nanoseconds, timestamps are instants, and ``ingest_ts`` is the ingestion time.
"""

from collections.abc import Collection, Mapping, Sequence, Set
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from hopscope.functions.numbers import floor_div
from hopscope.functions.times import NS_PER_US, ns_to_timestamp, utc_date
from hopscope.path import HOP_COLUMNS, PING_KEY
from hopscope.sources.spans import span_aggregates

_ID_BUCKETS = 64
_ID_BLOCK_SIZE = 1024


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage layout.

    A store partitions rows by ``event_date``, the UTC date of the ``dated_by`` column, and then by
    the ``split_by`` column, whose values are the table's *measurements*. Row age is based on
    ``aged_by`` if set, otherwise on ``dated_by``. ``found_by`` lists the lookup key columns, the
    first of which is a numeric id. Tables queried only by that id are ``bucketed`` by it.

    Rows are deduplicated by ``key``, keeping the one with the greatest ``newest_by``. In addition
    to ``columns``, a store persists nullable ``provenance`` columns that record each row's source.
    """

    name: str
    columns: Mapping[str, str]
    dated_by: str | None = None
    aged_by: str | None = None
    split_by: str | None = None
    found_by: Sequence[str] = ()
    bucketed: bool = False
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    provenance: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """The data columns and provenance columns."""
        return {**self.columns, **self.provenance}

    @property
    def time(self) -> str | None:
        """The time column used to determine row age."""
        return self.aged_by or self.dated_by

    @property
    def levels(self) -> dict[str, str]:
        """The partition columns within a write and their types, outermost first."""
        return {
            **({"event_date": "date"} if self.dated_by else {}),
            **({"id_bucket": "int"} if self.bucketed else {}),
            **({self.split_by: "string"} if self.split_by else {}),
        }

    def instant(self, column: str | None) -> Column:
        """Return a time column as a timestamp, or a null timestamp if ``column`` is None."""
        if column is None:
            return lit(None).cast("timestamp")
        return (
            col(column)
            if self.columns[column] == "timestamp"
            else ns_to_timestamp(column)
        )

    def event_date(self) -> Column:
        """Return the expression for a row's UTC partition date."""
        return utc_date(self.instant(self.dated_by))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the stored schema and add partition columns. Only provenance may be missing."""
        missing_columns = self.provenance.keys() - df.columns
        df = df.selectExpr(
            *(
                f"cast({'null' if name in missing_columns else name} as {data_type}) as {name}"
                for name, data_type in self.stored_columns.items()
            )
        )
        if self.bucketed:
            # Consecutive ids share a bucket, so active runs touch only a few buckets.
            id_block = floor_div(self.found_by[0], _ID_BLOCK_SIZE)
            df = df.withColumn(
                "id_bucket", pmod(id_block, lit(_ID_BUCKETS)).cast("int")
            )
        return df.withColumn("event_date", self.event_date()) if self.dated_by else df

    def span_measures(self, available_columns: Collection[str]) -> list[Column]:
        """Return the key and time span aggregates computable from ``available_columns``."""
        key_exprs = [
            f"cast({name} as {self.columns[name]})"
            for name in self.found_by
            if name in available_columns
        ]
        if (time_column := self.time) not in available_columns:
            micros_expr = None
        elif self.columns[time_column] == "timestamp":
            micros_expr = f"unix_micros({time_column})"
        else:
            micros_expr = (
                f"({time_column} - pmod({time_column}, {NS_PER_US})) div {NS_PER_US}"
            )
        full_key_exprs = key_exprs if len(key_exprs) == len(self.found_by) else []
        return span_aggregates(
            key_exprs[0] if key_exprs else None, full_key_exprs, micros_expr
        )

    def has_id(self, ids: Set[int | None]) -> str:
        """Build a SQL predicate for a small set of ``ids`` that can be pushed down to the scan."""
        filter_values = {self.found_by[0]: ids - {None}}
        if self.bucketed:
            filter_values["id_bucket"] = {
                id_ // _ID_BLOCK_SIZE % _ID_BUCKETS for id_ in ids - {None}
            }
        in_lists = {
            name: ", ".join(map(str, values)) or "null"
            for name, values in filter_values.items()
        }
        return " and ".join(
            f"{name} in ({in_list})" for name, in_list in in_lists.items()
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _columns(schema: str) -> dict[str, str]:
    return dict(column.split() for column in schema.split(", "))


_PING_COLUMNS = _columns("run_id bigint, sequence string")
_HOP_COLUMN_TYPES = dict.fromkeys(HOP_COLUMNS, "bigint")
_UPLOAD_COLUMNS = _columns(
    "file_id bigint, run_id bigint, device_id bigint, probe string, file_name string"
)
_FRAME_COLUMNS = _columns("file_id bigint, frame_no bigint")
_POLL_COLUMNS = _columns("poll int, poll_ts timestamp")
_STATISTICS_COLUMNS = _columns(
    "samples bigint, median_ms double, min_ms double, max_ms double, mean_ms double, "
    "stddev_ms double"
)

# Configuration

NETWORK_NODES = TableSpec(
    "network_nodes", _columns("address string, role string, site string, host string")
)
TOPOLOGY = TableSpec(
    "topology",
    _columns(
        "probe string, src string, dst string, step int, direction string, leg string"
    ),
)
PING_RUNS = TableSpec(
    "ping_runs",
    _columns(
        "run_id bigint, device_id bigint, site string, experiment bigint, mobility string, "
        "traffic string, started_text string, booked_date string, booked_hour string, "
        "booked_interval int, booked_minute int, ended_serial double, settings string, note string"
    ),
)

# Raw files, one row per file

CAPTURE_FILES = TableSpec(
    "capture_files", _UPLOAD_COLUMNS | _columns("ingest_ts timestamp, content binary")
)
BACKUP_FILES = TableSpec("backup_files", _UPLOAD_COLUMNS | _columns("body string"))
CLOCK_LOGS = TableSpec(
    "clock_logs",
    _columns(
        "log_id bigint, device_id bigint, ntpserver string, ostype string, log_date date, "
        "ingest_ts timestamp, body string"
    ),
)
PING_LOGS = TableSpec(
    "ping_logs",
    _columns("log_id bigint, experiment bigint, file_name string, body string"),
    provenance=_columns("path string"),
)

# Probe and collector output

PACKETS = TableSpec(
    "packets",
    _columns(
        "run_id bigint, device_id bigint, probe string, frame_no bigint, epoch_ns bigint, "
        "ip_layers array<struct<src:string,dst:string>>, icmp_type int, icmp_id int, "
        "icmp_seq int, data_time timestamp, tcp_seq bigint, tcp_ack bigint, tcp_tsval bigint"
    ),
    dated_by="epoch_ns",
    split_by="probe",
    found_by=["run_id"],
    provenance=_columns("file_id bigint, section_no int, interface_id int"),
)
ICMP_OBSERVATIONS = TableSpec(
    "icmp_observations",
    _columns(
        "run_id bigint, device_id bigint, probe string, src string, dst string, sequence string, "
        "identifier int, epoch_ns bigint, ingest_ts timestamp, data_time timestamp, "
        "gtp_src string, gtp_dst string"
    ),
    dated_by="epoch_ns",
    aged_by="ingest_ts",
    split_by="probe",
    found_by=["run_id"],
    provenance=_FRAME_COLUMNS | _columns("htime string"),
)
TCP_OBSERVATIONS = TableSpec(
    "tcp_observations",
    _columns(
        "run_id bigint, device_id bigint, probe string, src string, dst string, seqnum bigint, "
        "acknum bigint, tsval bigint, epoch_ns bigint"
    ),
    dated_by="epoch_ns",
    split_by="probe",
    found_by=["run_id"],
    provenance=_FRAME_COLUMNS,
)
FIRST_ARRIVALS = TableSpec(
    "first_arrivals",
    ICMP_OBSERVATIONS.columns,
    split_by="probe",
    found_by=PING_KEY,
    bucketed=True,
)
OVERTAKEN_SIGHTINGS = TableSpec(
    "overtaken_sightings",
    ICMP_OBSERVATIONS.columns | _columns("job string"),
    dated_by="ingest_ts",
    split_by="job",
    found_by=PING_KEY,
)
LOADED_CAPTURES = TableSpec(
    "loaded_captures",
    _columns("run_id bigint, file_id bigint, loaded_into string"),
    split_by="loaded_into",
    found_by=["run_id", "file_id"],
)
CLOCK_OFFSETS = TableSpec(
    "clock_offsets",
    _columns(
        "device_id bigint, ts timestamp, ntpserver string, ostype string, offset_ns bigint, "
        "offset2_ns bigint, error_ns bigint"
    ),
    dated_by="ts",
    found_by=["device_id"],
    key=["device_id", "ntpserver", "ostype", "ts"],
    newest_by=["ingest_ts", "log_id", "line_no"],
    provenance=_columns("ingest_ts timestamp, log_id bigint, line_no bigint"),
)
EXPERIMENT_RTTS = TableSpec(
    "experiment_rtts",
    _columns(
        "experiment bigint, probe string, src string, dst string, data_time timestamp, "
        "rtt_ns bigint, ingest_ts timestamp"
    ),
    dated_by="data_time",
    aged_by="ingest_ts",
    split_by="probe",
    provenance=_columns("run_id bigint, frame_no bigint"),
)
DEVICE_RTTS = TableSpec(
    "device_rtts",
    _columns("log_id bigint, line_no bigint, experiment bigint, rtt_ns bigint"),
    found_by=["experiment"],
    bucketed=True,
    provenance=PING_LOGS.provenance,
)

# Hops

SEGMENTS = TableSpec(
    "segments",
    _PING_COLUMNS
    | _columns("device_id bigint, start_ns bigint, end_ns bigint, rtt_ns bigint")
    | _HOP_COLUMN_TYPES
    | _columns(
        "offset_samples bigint, offset_ns double, ue_xran_adjust_ns double, "
        "xran_ue_adjust_ns double, htime string"
    ),
    dated_by="start_ns",
    found_by=PING_KEY,
    provenance=_POLL_COLUMNS | _columns("stage int"),
)
REJECTS = TableSpec(
    "rejects",
    _PING_COLUMNS
    | _columns(
        "first_ns bigint, step_mask int, sightings bigint, strays bigint, reason string"
    ),
    dated_by="first_ns",
    found_by=PING_KEY,
    provenance=_POLL_COLUMNS,
)
REVISED_REJECTS = TableSpec(
    "revised_rejects",
    REJECTS.columns | _columns("last_ns bigint"),
    dated_by="first_ns",
    found_by=PING_KEY,
)
DIRECTIONAL_SEGMENTS = TableSpec(
    "directional_segments",
    _PING_COLUMNS
    | _columns(
        "direction string, start_ns bigint, ue_xran_ns bigint, xran_epc_ns bigint, "
        "epc_cloudlet_ns bigint, cloudlet_proc_ns bigint, rtt_ns bigint, stepsum_ns bigint, "
        "offset_samples bigint, offset_ns double, ue_xran_adjust_ns double"
    ),
    dated_by="start_ns",
    split_by="direction",
    found_by=PING_KEY,
    provenance=_columns("device_id bigint"),
)
LEGACY_SEGMENTS = TableSpec(
    "legacy_segments",
    _PING_COLUMNS
    | _columns(
        "start_ns bigint, time_us bigint, ue_xran_s double, xran_epc_s double, "
        "cloudlet_epc_s double, epc_cloudlet_s double, epc_xran_s double, xran_ue_s double, "
        "rtt_s double, offset_s double, ue_xran_adjust_s double, xran_ue_adjust_s double"
    ),
    dated_by="start_ns",
    found_by=PING_KEY,
)
SEGMENT_ARCHIVE = TableSpec(
    "segment_archive",
    _columns(
        "run_id bigint, device_id bigint, sequence string, measurement string, start_ns bigint, "
        "end_ns bigint"
    )
    | _HOP_COLUMN_TYPES
    | _columns("offset_ns bigint, ingest_ts timestamp"),
    dated_by="start_ns",
    split_by="measurement",
    found_by=PING_KEY,
)
MIGRATED_SEGMENTS = TableSpec(
    "migrated_segments",
    _PING_COLUMNS
    | _columns(
        "start_ns bigint, origin string, source_rows bigint, device_id bigint, end_ns bigint, "
        "rtt_ns bigint"
    )
    | _HOP_COLUMN_TYPES
    | _columns("offset_ns bigint, ue_xran_adjust_ns bigint, xran_ue_adjust_ns bigint"),
    dated_by="start_ns",
    found_by=PING_KEY,
    provenance=_columns("ingest_ts timestamp"),
)

# Summaries

DAILY_RTT = TableSpec(
    "daily_rtt",
    _columns(
        "device_id bigint, month_ts timestamp, day date, samples bigint, min_ns bigint, "
        "max_ns bigint, bins map<int,bigint>"
    ),
    dated_by="month_ts",
    key=["device_id", "day"],
    newest_by=["samples"],
)
BUCKET_STATS = TableSpec(
    "bucket_stats",
    _columns("bucket timestamp, hop string") | _STATISTICS_COLUMNS,
    dated_by="bucket",
)
UNCOUNTED_PINGS = TableSpec(
    "uncounted_pings",
    _PING_COLUMNS | _columns("start_ns bigint") | _HOP_COLUMN_TYPES,
    dated_by="start_ns",
)
BUCKET_PINGS = TableSpec(
    "bucket_pings",
    UNCOUNTED_PINGS.columns | _columns("due_ns string"),
    split_by="due_ns",
    found_by=PING_KEY,
)
DASHBOARD_PINGS = TableSpec(
    "dashboard_pings",
    UNCOUNTED_PINGS.columns | _columns("poll_ts timestamp"),
    dated_by="start_ns",
    found_by=PING_KEY,
)
DASHBOARD_REJECTS = replace(REJECTS, name="dashboard_rejects")
DASHBOARD_UPDATES = TableSpec(
    "dashboard_updates",
    _columns("refresh_ts timestamp, bucket timestamp, hop string, in_progress boolean")
    | _STATISTICS_COLUMNS,
    dated_by="bucket",
)
PROBE_STATUS = TableSpec(
    "probe_status",
    _columns(
        "device_id bigint, probe string, sightings bigint, late_sightings bigint, "
        "last_ingest_ts timestamp, last_epoch_ns bigint"
    ),
    key=["device_id", "probe"],
    newest_by=["last_ingest_ts", "sightings"],
)

STORED_TABLES = {
    spec.name: spec
    for spec in (
        *(PACKETS, ICMP_OBSERVATIONS, TCP_OBSERVATIONS, FIRST_ARRIVALS, CLOCK_OFFSETS),
        *(
            EXPERIMENT_RTTS,
            DEVICE_RTTS,
            SEGMENTS,
            REJECTS,
            DIRECTIONAL_SEGMENTS,
            LEGACY_SEGMENTS,
        ),
        *(SEGMENT_ARCHIVE, MIGRATED_SEGMENTS, DAILY_RTT, BUCKET_STATS, BUCKET_PINGS),
        *(UNCOUNTED_PINGS, PROBE_STATUS, OVERTAKEN_SIGHTINGS, LOADED_CAPTURES),
        *(DASHBOARD_PINGS, DASHBOARD_REJECTS, DASHBOARD_UPDATES, REVISED_REJECTS),
    )
}


def get_table_spec(name: str) -> TableSpec:
    """Return the spec of a stored table by name, raising ``ValueError`` if it is unknown."""
    if name not in STORED_TABLES:
        raise ValueError(f"{name!r} is none of {', '.join(STORED_TABLES)}")
    return STORED_TABLES[name]
