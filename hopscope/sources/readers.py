"""Batch and streaming readers for input tables and folders of raw files."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    raise_error,
    regexp_replace,
    split,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from hopscope import defaults
from hopscope.functions.numbers import floor_div
from hopscope.functions.text import extract_partition_value
from hopscope.functions.times import NS_PER_US, local_date, to_ns
from hopscope.operators.forms import from_directional
from hopscope.operators.skew import with_join_hint
from hopscope.path import PING_KEY
from hopscope.session import materialize, default_settings
from hopscope.sources.files import Folder
from hopscope.sources.pcap import can_stream
from hopscope.sources.store import Store, Table, create_empty_df, file_settings
from hopscope.sources.tables import (
    DIRECTIONAL_SEGMENTS,
    ICMP_OBSERVATIONS,
    MIGRATED_SEGMENTS,
    SEGMENT_ARCHIVE,
    SEGMENTS,
    TableSpec,
    to_ddl,
)

_HOP_TABLES = (MIGRATED_SEGMENTS, SEGMENTS, DIRECTIONAL_SEGMENTS)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MODIFIED_TIME_COLUMN = "_metadata.file_modification_time"
_MAX_MODIFIED_TIME_RANGES = 64


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or folder with the declared schema. A missing path reads as empty."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, spec.columns)
    return spark.read.schema(to_ddl(spec.columns)).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` or, if ``data_dir`` is a store, its table of that name.

    A missing table reads as empty. Store tables keep ``event_date`` to allow partition pruning.
    """
    folder = Folder(spark, data_dir)
    if folder.exists(f"{spec.name}.parquet"):
        return spark.read.schema(to_ddl(spec.columns)).parquet(
            f"{folder.path}/{spec.name}.parquet"
        )
    return Store(spark, data_dir).table(spec).read().drop(*spec.provenance)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables with :func:`read_table`."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_with_stored_schema(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Like :func:`read_table`, but return exactly the columns in ``spec.stored_columns``."""
    if Folder(spark, path := f"{data_dir}/{spec.name}.parquet").exists():
        return spark.read.schema(to_ddl(spec.stored_columns)).parquet(path)
    return Store(spark, data_dir).table(spec).read().select(*spec.stored_columns)


def find_table_path(spark: SparkSession, data_dir: str, spec: TableSpec) -> str | None:
    """Return the path that :func:`read_table` reads, or None if the table is missing."""
    folder = Folder(spark, data_dir)
    names = filter(folder.exists, (f"{spec.name}.parquet", spec.name))
    return next((f"{folder.path}/{name}" for name in names), None)


def file_version(uri: Column | str, modified_time: Column | str) -> Column:
    """Return a ``file`` id column whose value changes whenever the file is rewritten."""
    return xxhash64(_normalize_uri(uri), modified_time).alias("file")


def read_new_files(
    spark: SparkSession, data_dir: str, spec: TableSpec, known_files_df: DataFrame
) -> DataFrame:
    """Read a table's files that are not in ``known_files_df``, adding ``file`` and ``file_modified``.

    An anti-join on the file listing finds the new files. The scan is then filtered to a few
    modification time ranges that cover them, so a known file is opened only if it falls in one.
    """
    df = read_table(spark, data_dir, spec)
    if not (path := find_table_path(spark, data_dir, spec)):
        return df.selectExpr(
            "*", "bigint(null) as file", "timestamp(null) as file_modified"
        )
    file_columns = file_version("_metadata.file_path", _MODIFIED_TIME_COLUMN), col(
        _MODIFIED_TIME_COLUMN
    ).alias("file_modified")
    with default_settings(spark, file_settings(spark)):
        listing_df = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
    new_files_df = materialize(
        listing_df.select(*file_columns).join(known_files_df, "file", "left_anti")
    )

    file_count, min_us, max_us = new_files_df.selectExpr(
        "count(*)", *_min_max_micros_exprs("file_modified")
    ).first()
    ranges = [(min_us, max_us)] if file_count else []
    if min_us != max_us:
        bucket = floor_div(
            unix_micros("file_modified"),
            (max_us - min_us) // _MAX_MODIFIED_TIME_RANGES + 1,
        )
        ranges = (
            new_files_df.groupBy(bucket)
            .agg(*map(expr, _min_max_micros_exprs("file_modified")))
            .collect()
        )
    predicates = (
        f"unix_micros(file_modified) between {low} and {high}"
        for *_, low, high in ranges
    )
    candidates_df = df.select("*", *file_columns).filter(
        " or ".join(predicates) or "false"
    )
    return candidates_df.join(
        with_join_hint(new_files_df.select("file"), file_count), "file", "left_semi"
    )


def read_pruned_by_key(
    spark: SparkSession, data_dir: str, spec: TableSpec, lookup_df: DataFrame, *key: str
) -> DataFrame:
    """Like :func:`read_table`, but a store prunes data that can't match ``lookup_df`` on ``key``."""
    if Folder(spark, data_dir).exists(f"{spec.name}.parquet"):
        return read_table(spark, data_dir, spec)
    return (
        Store(spark, data_dir)
        .table(spec)
        .read_matching(lookup_df, *key)
        .drop(*spec.provenance)
    )


def newest_ns(spark: SparkSession, data_dir: str, spec: TableSpec) -> int | None:
    """Return a table's latest timestamp, at microsecond precision. A store reads only metadata."""
    if Folder(spark, data_dir).exists(f"{spec.name}.parquet"):
        max_ns = to_ns(F.max(spec.instant(spec.time)))
        return read_table(spark, data_dir, spec).agg(max_ns).first()[0]
    max_us = Store(spark, data_dir).table(spec).newest_us()
    return max_us and max_us * NS_PER_US


def read_history(
    spark: SparkSession, data_dir: str, *, as_archived: bool = False
) -> DataFrame:
    """Read the hop history used by reports, with the ``segment_archive`` schema.

    Unions the archive with the whole and directional segments written by the main jobs. By default,
    a migrated ping replaces its archived rows. Reports on the stored formats pass ``as_archived``
    to prefer the archived rows and include a migrated ping only if the archive lacks it.
    """
    store = Store(spark, data_dir)
    history_df = read_table(spark, data_dir, SEGMENT_ARCHIVE)
    for spec in _HOP_TABLES:
        if not store.table(spec).exists():
            continue
        df = store.table(spec).read()
        if spec is not MIGRATED_SEGMENTS:
            df = from_directional(df) if spec is DIRECTIONAL_SEGMENTS else df
            df = df.withColumn("ingest_ts", SEGMENTS.instant("end_ns"))
        elif as_archived:
            df = df.join(history_df, [*PING_KEY, "start_ns"], "left_anti")
        else:
            history_df = history_df.join(df, [*PING_KEY, "start_ns"], "left_anti")
        archive_columns = {
            "measurement": col(spec.split_by) if spec.split_by else lit("segments"),
            "offset_ns": expr("bigint(bround(offset_ns))"),
        }
        if "event_date" not in history_df.columns:
            history_df = history_df.withColumn(
                "event_date", SEGMENT_ARCHIVE.event_date()
            )
        history_df = history_df.unionByName(
            df.withColumns(archive_columns).select(*history_df.columns)
        )
    return history_df


def list_history_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the sorted partition dates of the store tables that :func:`read_history` reads."""
    tables = map(Store(spark, data_dir).table, (SEGMENT_ARCHIVE, *_HOP_TABLES))
    return sorted(
        {
            partition.event_date
            for table in tables
            for partition in table.folders().values()
        }
        - {None}
    )


def get_or_seed_table(store: Store, data_dir: str, spec: TableSpec) -> Table:
    """Return a table of ``store``, seeding it from ``data_dir`` if it does not exist yet."""
    table = store.table(spec)
    if not table.exists() and find_table_path(store.spark, data_dir, spec):
        table.append(read_with_stored_schema(store.spark, data_dir, spec))
    return table


def read_probe_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the per-probe ICMP observation tables by name, tagging each row with its probe."""
    probe_dfs = (
        read_parquet(spark, path, ICMP_OBSERVATIONS)
        .withColumn("probe", lit(probe))
        .select(*ICMP_OBSERVATIONS.columns)
        for probe, path in paths.items()
    )
    return reduce(DataFrame.unionByName, probe_dfs)


def read_folder(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    *,
    zone: str = defaults.TIMEZONE,
    assumed: Mapping[str, object] | None = None,
    with_empty: bool = False,
) -> DataFrame:
    """Return one row per file under ``folder``, with the schema of the raw-file table ``spec``.

    Columns such as the run or probe are parsed from ``name=value`` partition folders, as in
    ``run_id=7/device_id=3/probe=ue/0001.pcap``. If absent from the path, the id in the first column
    defaults to a hash of the path, and times and dates are derived from the modification time. Any
    other column must be in the path or in ``assumed``, or the job fails and reports the file.

    Capture files include their ``uri`` and ``length``, and omit the content if tasks can stream
    them. Their path error is deferred to the ``misplaced`` column, so that unrelated non-capture
    files don't fail the job. Zero-byte files are included only if ``with_empty`` is set.
    """
    listing_df = spark.read.format("binaryFile").load(
        str(folder), recursiveFileLookup=True
    )
    files_df = _with_normalized_uri(listing_df)
    if with_empty:
        # Spark lists zero-byte files but never assigns them to a task.
        uris_df = spark.createDataFrame(
            pa.table({"uri": pa.array(listing_df.inputFiles(), pa.string())})
        )
        uris_df = uris_df.select(_normalize_uri("uri"))
        empty_files_df = uris_df.join(files_df.select("uri"), "uri", "left_anti")
        files_df = files_df.unionByName(
            empty_files_df.withColumn("content", lit(b"")), allowMissingColumns=True
        )
    return _files_to_table(files_df, Folder(spark, folder), spec, zone, assumed or {})


def read_files(
    spark: SparkSession, data_dir: str, spec: TableSpec, folder: str | None, **options
) -> DataFrame:
    """Read raw files from ``folder`` if given, otherwise from their table in ``data_dir``."""
    if folder:
        return read_folder(spark, folder, spec, **options)
    return read_with_stored_schema(spark, data_dir, spec)


def stream_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_table`. Reads files as they arrive, oldest first."""
    if Folder(spark, data_dir).exists(f"{spec.name}.parquet"):
        return stream_parquet(spark, data_dir, spec, max_files)
    return Store(spark, data_dir).table(spec).follow(_stream_reader(spark, max_files))


def stream_parquet(
    spark: SparkSession, data_dir: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, a file or folder that need not exist yet."""
    reader = _stream_reader(spark, max_files).schema(to_ddl(spec.columns))
    # Spark requires an existing folder unless the path is a glob.
    return reader.parquet(f"{data_dir}/{{{spec.name}.parquet}}")


def stream_files(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    folder: str | None,
    max_files: int | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Streaming version of :func:`read_files`.

    Each file is read once, so it must be complete when it appears: write it elsewhere, or under a
    name that starts with a dot, and then move it into place.
    """
    if not folder:
        return stream_table(spark, data_dir, spec, max_files)
    reader = (
        _stream_reader(spark, max_files)
        .schema(_BINARY_FILE_SCHEMA)
        .format("binaryFile")
    )
    files_df = reader.load(str(folder), recursiveFileLookup=True)
    return _files_to_table(
        _with_normalized_uri(files_df), Folder(spark, folder), spec, zone, {}
    )


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per ``line``, with a 1-based ``line_no``."""
    lines_df = files_df.select(
        "*", posexplode(split("body", r"\r?\n")).alias("line_no", "line")
    )
    return lines_df.drop("body").withColumn("line_no", expr("bigint(line_no) + 1"))


def _stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop late uploads.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _min_max_micros_exprs(column: str) -> list[str]:
    return [f"unix_micros({agg_func}({column}))" for agg_func in ("min", "max")]


def _normalize_uri(column: Column | str) -> Column:
    return regexp_replace(column, r"\A(\w+):///", "$1:/").alias("uri")


def _with_normalized_uri(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        _normalize_uri("_metadata.file_path"), "modificationTime", "length", "content"
    )


def _files_to_table(
    files_df: DataFrame,
    folder: Folder,
    spec: TableSpec,
    zone: str,
    assumed: Mapping[str, object],
) -> DataFrame:
    id_column = next(iter(spec.columns))
    file_columns = {
        "content": col("content"),
        "body": make_valid_utf8(col("content").cast("string")),
        "file_name": col("uri"),
        "path": when(extract_partition_value("uri", id_column).isNull(), col("uri")),
    }
    fallbacks = {
        id_column: xxhash64("uri"),
        "ingest_ts": col("modificationTime"),
        "log_date": local_date("modificationTime", zone),
        **{name: lit(value) for name, value in assumed.items()},
    }
    columns, path_errors = {}, []
    for name, dtype in spec.stored_columns.items():
        partition_value = extract_partition_value("uri", name).try_cast(dtype)
        message = concat("uri", lit(f" lies in no valid {name}=<value> folder"))
        if name in file_columns:
            columns[name] = file_columns[name]
        elif name in fallbacks or "content" not in spec.columns:
            columns[name] = coalesce(
                partition_value, fallbacks.get(name, raise_error(message))
            )
        else:
            columns[name] = partition_value
            path_errors.append(when(partition_value.isNull(), message))
    if "content" in spec.columns:
        columns |= {
            "uri": files_df.uri,
            "length": files_df.length,
            "misplaced": coalesce(*path_errors),
        }
        if can_stream(folder.uri):
            del columns["content"]
    return files_df.select(*(column.alias(name) for name, column in columns.items()))
