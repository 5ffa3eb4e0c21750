"""A folder of partitioned Parquet tables that supports both batch and streaming reads.

A table consists solely of the files under its folder::

    <store>/<table>/shelf=2024-10-01/write=<name>~<span>/event_date=2024-10-01/probe=ue/*.parquet

Spark writes to ``_staging``, which readers ignore, and a single rename commits the result. Each
write goes in the index shard (``shelf=``) for its latest row's date, so expiring a date is also a
single rename. A write's :class:`~hopscope.sources.spans.Span` lets lookups skip it. Rows are
soft-deleted by moving their files to ``_retired``. The library never deletes those files.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, replace, when
from pyspark.sql.streaming import DataStreamReader

from hopscope.functions.text import extract_partition_value, percent_decode
from hopscope.functions.times import NS_PER_US, ns_to_datetime
from hopscope.operators.skew import with_join_hint
from hopscope.session import materialize, new_shared_path, default_settings
from hopscope.sources.files import Folder
from hopscope.sources.spans import Span, merge_spans, compute_spans
from hopscope.sources.tables import STORED_TABLES, TableSpec, to_ddl

# The folder name that Spark uses for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """The id of a unit of work that must be committed exactly once."""

    job: str
    number: int

    @classmethod
    def single(cls) -> "Batch":
        """Return a unique batch id for a one-off write."""
        return cls(uuid.uuid4().hex, 0)


class Write(NamedTuple):
    """A committed batch and its span. ``folder`` is relative to the store root."""

    folder: str
    batch: Batch
    span: Span

    @classmethod
    def at(cls, folder: str) -> "Write":
        """Parse a write's batch id and span from the name of ``folder``."""
        name, span = folder.rpartition("write=")[2].split("~", 1)
        job, number = name.rsplit("_", 1)
        return cls(folder, Batch(job, int(number)), Span.parse(span))


class Partition(NamedTuple):
    """A partition's date and measurement. Either is None if the table isn't partitioned by it."""

    event_date: date | None
    measurement: str | None


def file_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for listing and writing partitioned tables."""
    return {
        # Unlike Spark's default type, this one has statistics, so time filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Small writes are dominated by opening files, so they should still use all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        # One listing task per core, rather than per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    null_exprs = (
        f"cast(null as {dtype}) as `{name}`" for name, dtype in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def get_index_shard(last_us: int | None) -> str:
    """Return the shard name for a write with this latest timestamp. Shard names sort by date."""
    return f"shelf={'undated' if last_us is None else _micros_to_date(last_us)}"


def get_index_shard_suffix(measurement: str) -> str:
    """Return the shard name suffix for writes that contain only this measurement."""
    return "~" + hashlib.sha256(measurement.encode()).hexdigest()[:32]


class Table:
    """A table in a store. It is created by its first write, and reads as empty until then.

    Any number of jobs may append concurrently. Only one application at a time may merge or remove
    rows, and doing so invalidates DataFrames that were read earlier.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.root = Folder(spark, root)
        self.path = f"{root}/{spec.name}"
        self._columns = [
            *spec.stored_columns,
            *(["event_date"] if spec.dated_by else []),
        ]

    def exists(self) -> bool:
        """Return whether the table was ever written, even if it is empty now."""
        return self.root.exists(self.spec.name)

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` was committed, even if it was empty or its rows were removed."""
        marker_path = self._receipt(batch)
        return self.root.exists(marker_path) and not self.root.glob(
            f"{marker_path}/*/write=*"
        )

    def writes(self, spans: Sequence[Span] = (Span(),)) -> list[Write]:
        """Return the writes that overlap any of ``spans``, without listing older shards."""
        if not spans:
            return []
        merged_span, shards = merge_spans(spans), [f"{self.spec.name}/shelf=*"]
        if merged_span.first_us is not None:
            min_shard = f"{self.spec.name}/{get_index_shard(merged_span.first_us)}"
            shards = [
                shard for shard in self.root.glob(shards[0]) if shard >= min_shard
            ]
        candidates = (
            Write.at(name) for shard in shards for name in self.root.glob(f"{shard}/w*")
        )
        return [
            w
            for w in candidates
            if w.span.meets(merged_span) and any(map(w.span.meets, spans))
        ]

    def newest_us(self) -> int | None:
        """Return the latest stored timestamp, parsed from the folder names in the latest shards."""
        for shard in reversed(self.root.glob(f"{self.spec.name}/shelf=[0-9]*")):
            if folders := self.root.glob(f"{shard.partition('~')[0]}*/write=*"):
                return max(Write.at(folder).span.last_us for folder in folders)
        return None

    def folders(self, writes: Sequence[Write] | None = None) -> dict[str, Partition]:
        """Map each leaf folder of ``writes`` (default: all) to its partition."""
        prefixes = (
            [f"{self.spec.name}/*/write=*"]
            if writes is None
            else [w.folder for w in writes]
        )
        partition_glob = "".join(f"/{name}=*" for name in self.spec.levels)
        return {
            path: self._partition(path)
            for prefix in prefixes
            for path in self.root.glob(prefix + partition_glob)
        }

    def scan(self, writes: Sequence[Write] | None = None) -> DataFrame:
        """Read ``writes`` (default: all) with their partition columns, without deduplicating."""
        columns = {**self.spec.stored_columns, **self.spec.levels, "write": "string"}
        paths = (
            [self.path]
            if writes is None
            else [f"{self.root.path}/{w.folder}" for w in writes]
        )
        if not paths or not self.exists():
            return create_empty_df(
                self.spark, {**columns, "_written": "timestamp", "file": "string"}
            )
        with default_settings(self.spark, file_settings(self.spark)):
            reader = self.spark.read.schema(to_ddl({**columns, "shelf": "string"}))
            df = reader.option("basePath", self.path).parquet(*paths)
        file_columns = (
            "_metadata.file_modification_time as _written",
            "_metadata.file_name as file",
        )
        df = df.selectExpr(*columns, *file_columns)
        return df.fillna("", [self.spec.split_by]) if self.spec.split_by else df

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate a keyed table to the latest row per key. Ties go to the last write."""
        if key := self.spec.key:
            # The key determines the date, but grouping by the date too enables predicate pushdown.
            key = [name for name in self._columns if name in (*key, "event_date")]
            tiebreakers = (
                ["_written is null", "_written"] if "_written" in df.columns else []
            )
            value_columns = ", ".join(name for name in self._columns if name not in key)
            order_by = ", ".join([*self.spec.newest_by, *tiebreakers])
            latest_row = expr(
                f"max_by(struct({value_columns}), struct({order_by})) as newest"
            )
            df = df.groupBy(*key).agg(latest_row).select(*key, "newest.*")
        return df.select(*self._columns)

    def read(self, writes: Sequence[Write] | None = None) -> DataFrame:
        """Read the current snapshot of the table, optionally restricted to ``writes``."""
        return self.current(self.scan(writes))

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by ``batch``."""
        return self.read(
            [
                *map(
                    Write.at,
                    self.root.glob(f"{self.spec.name}/*/*={_batch_name(batch)}~*"),
                )
            ]
        )

    def read_matching(
        self,
        lookup_df: DataFrame,
        *key: str,
        each: Sequence[str] = (),
        unless: Callable[[Batch], bool] = lambda batch: False,
    ) -> DataFrame:
        """Read a superset of the stored rows that match ``lookup_df`` on ``key``.

        Only the table's ``found_by`` and time columns in ``key`` are used for pruning. A timestamp
        matches if it is within the time range of ``lookup_df`` for an id, or for an ``each`` group.
        Only writes with an overlapping span are opened, excluding batches where ``unless`` is true.
        """
        spec = self.spec
        id_columns = [name for name in self.spec.found_by if name in key]
        if not self.exists() or not (
            spans := compute_spans(
                lookup_df, each or id_columns, spec.span_measures(key)
            )
        ):
            return self.read([])
        stored_df = self.scan(
            [write for write in self.writes(spans) if not unless(write.batch)]
        )
        low, high, first_us, last_us, _ = merge_spans(spans)
        if id_columns and all(span.low == span.high for span in spans):
            stored_df = stored_df.filter(spec.has_id({span.low for span in spans}))
        elif id_columns:
            ids_df = with_join_hint(
                lookup_df.select(id_columns[0]).distinct(), high - low + 1
            )
            stored_df = stored_df.filter(col(id_columns[0]).between(low, high)).join(
                ids_df, id_columns[0], "semi"
            )
        if spec.time == spec.dated_by and last_us is not None:
            stored_df = stored_df.filter(
                col("event_date").between(
                    _micros_to_date(first_us), _micros_to_date(last_us)
                )
            )
        return self.current(stored_df)

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream the table's existing rows and any that are appended later."""
        # Partition discovery needs the table to exist, so the measurement is read from the path.
        reader = reader.schema(to_ddl(self.spec.columns)).option(
            "ignoreMissingFiles", True
        )
        df = reader.parquet(f"{self.path}/shelf=*", recursiveFileLookup=True)
        if self.spec.split_by:
            measurement = extract_partition_value(
                "_metadata.file_path", self.spec.split_by
            )
            unescaped = replace(percent_decode(measurement), lit(_NULL_PARTITION))
            df = df.withColumn(self.spec.split_by, unescaped)
        return df.selectExpr(*self.spec.columns)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``. This is idempotent for a given ``batch``.

        After the write is moved into the table, the staged folder remains as the commit marker.
        """
        batch = batch or Batch.single()
        if self.root.exists(marker_path := self._receipt(batch)):
            pending_writes = Folder(self.spark, f"{self.root.path}/{marker_path}").glob(
                "*/write=*"
            )
        else:
            staging_path, pending_writes = self._stage(df, batch)
            self.root.move(staging_path, marker_path)
        for name in pending_writes:
            self.root.move(f"{marker_path}/{name}", f"{self.spec.name}/{name}")
        self.root.make(self.spec.name)

    def absent(self, df: DataFrame, key: Sequence[str], **options) -> DataFrame:
        """Anti-join ``df`` on ``key`` against the stored rows from :meth:`read_matching`."""
        if not self.exists():
            return df
        df = materialize(df)
        return df.join(self.read_matching(df, *key, **options), list(key), "left_anti")

    def append_new(
        self, df: DataFrame, key: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Append the rows whose ``key`` is not in the table yet. See :meth:`absent`."""
        self.append(self.absent(df, key), batch)

    def retire(self, paths: Iterable[str]) -> None:
        """Soft-delete files or folders, given their paths relative to the store root."""
        retired_path = f"_retired/{self.spec.name}/{uuid.uuid4().hex}"
        for path in paths:
            self.root.move(path, retired_path + path.removeprefix(self.spec.name))

    def retirements(self) -> list[str]:
        """List the folders of soft-deleted files, one per :meth:`retire` call."""
        return self.root.glob(f"_retired/{self.spec.name}/*")

    def write_aside(
        self, df: DataFrame, partition_columns: Iterable[str], **options
    ) -> str:
        """Write ``df`` to a staging folder and return its path relative to the store root."""
        staging_path = f"_staging/{uuid.uuid4().hex}/rows"
        with default_settings(df.sparkSession, file_settings(self.spark)):
            df.write.options(**options).partitionBy(*partition_columns).parquet(
                f"{self.root.path}/{staging_path}"
            )
        return staging_path

    def _stage(self, df: DataFrame, batch: Batch) -> tuple[str, list[str]]:
        """Stage ``df``, rebalanced for even file sizes. Return the folder and its write, if any."""
        spec, observation = self.spec, Observation()
        measurement = (
            coalesce(spec.split_by, lit(""))
            if spec.split_by
            else lit(None).cast("string")
        )
        single_measurement = when(
            F.min(measurement) == F.max(measurement), F.min(measurement)
        ).alias("only")
        df = spec.conform(df).hint("rebalance", *spec.levels)
        df = df.observe(
            observation, single_measurement, *spec.span_measures(spec.columns)
        )
        staging_path = self.write_aside(df, spec.levels).removesuffix("/rows")
        stats = observation.get
        if not stats["rows"]:
            return staging_path, []
        suffix = "" if stats["only"] is None else get_index_shard_suffix(stats["only"])
        write_path = f"{get_index_shard(stats['last_us'])}{suffix}/write={_batch_name(batch)}~{Span.of(stats)}"
        self.root.move(f"{staging_path}/rows", f"{staging_path}/{write_path}")
        return staging_path, [write_path]

    def _receipt(self, batch: Batch) -> str:
        return f"_receipts/{self.spec.name}/{batch.job}/{batch.number // 1000}/{batch.number}"

    def _partition(self, folder: str) -> Partition:
        pairs = (part.split("=", 1) for part in folder.split("/")[1:])
        values = {
            name: unquote(text).replace(_NULL_PARTITION, "") for name, text in pairs
        }
        day = values.get("event_date")
        return Partition(
            date.fromisoformat(day) if day else None, values.get(self.spec.split_by)
        )


class Store:
    """A folder of tables. ``root`` defaults to a new path in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "store")

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return Table(self.spark, self.root, spec)

    def table_names(self) -> list[str]:
        """List the names of the tables that have been written to this store."""
        return [
            name
            for name in Folder(self.spark, self.root).glob("*")
            if name in STORED_TABLES
        ]


def _batch_name(batch: Batch) -> str:
    return f"{batch.job}_{batch.number}"


def _micros_to_date(micros: int) -> date:
    return ns_to_datetime(micros * NS_PER_US).date()
