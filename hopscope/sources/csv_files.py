"""Lossless CSV export and import, and parsing of legacy CSV backups of probe data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    regexp_replace,
    size,
    to_json,
    try_to_timestamp,
    when,
)

from hopscope.functions.dates import parse_utc_timestamp
from hopscope.functions.numbers import UNIT_EXPONENTS, parse_scaled_decimal
from hopscope.functions.text import null_unless_matches, split_quoted_fields
from hopscope.functions.times import NS_PER_SECOND, ns_to_timestamp
from hopscope.operators.columns import clean_columns, with_columns_once
from hopscope.sources.readers import explode_lines
from hopscope.sources.tables import to_ddl

# Nulls are written as \N to distinguish them from empty strings. Strings that look like the null
# marker are escaped with an extra backslash.
_EXPORT_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Spark writes only millisecond precision by default. Reading this format needs no extra option.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Legacy backup header, payload timestamp format, and sentinels for a missing payload timestamp.
BACKUP_FIELDS = (
    "Unnamed: 0",
    "TIMESTAMP",
    "data_time",
    "dst",
    "epoch",
    "htime",
    "identifier",
    "sequence",
    "src",
)
_PAYLOAD_TIME_FORMAT = "MMM d, yyyy HH:mm:ss.SSSSSSSSS z"
_NO_PAYLOAD_TIME = ("", "0", "NA")

_MAX_EPOCH_SECONDS = 9_000_000_000


def write_csv(df: DataFrame, path: str, partition_col: Column | None = None) -> None:
    """Write CSV files with headers to a new directory, optionally partitioned by ``partition_col``.

    Array, map and struct columns are serialized as JSON.
    """
    json_cols = {name: to_json(name) for name in _nested_column_names(dict(df.dtypes))}
    escaped = _replace_in_string_columns(df.withColumns(json_cols), r"(\\+N)", r"\\$1")
    if partition_col is None:
        writer = escaped.write
    else:
        writer = escaped.withColumn("name", partition_col).write.partitionBy("name")
    writer.options(**_EXPORT_FORMAT).csv(str(path), timestampFormat=_TIMESTAMP_FORMAT)


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on records that don't match ``schema``."""
    nested_cols = _nested_column_names(schema)
    reader = spark.read.schema(
        to_ddl({**schema, **dict.fromkeys(nested_cols, "string")})
    )
    df = reader.options(**_EXPORT_FORMAT).csv(
        str(path), mode="FAILFAST", recursiveFileLookup=True
    )
    df = _replace_in_string_columns(df, r"\\(\\+N)", "$1")
    return df.withColumns({name: from_json(name, schema[name]) for name in nested_cols})


def peek_csv(spark: SparkSession, path: str, num_rows: int = 5) -> DataFrame:
    """Preview the first rows of any CSV file as strings, using its header for column names."""
    return spark.read.csv(str(path), header=True, escape='"').limit(num_rows)


def parse_backups(files: DataFrame) -> DataFrame:
    """Parse legacy backups into typed observations with file metadata, skipping malformed rows."""
    lines = with_columns_once(
        explode_lines(files), {"fields": split_quoted_fields("line")}
    )
    records = lines.filter(size("fields") == len(BACKUP_FIELDS)).selectExpr(
        *files.drop("body").columns,
        "line_no",
        *(
            f"replace(get(fields, {index}), '\"') as `{name}`"
            for index, name in enumerate(BACKUP_FIELDS)
        ),
    )
    epoch = null_unless_matches("epoch", r"[0-9]+(?:\.[0-9]{1,9})?")
    observations = (
        with_columns_once(
            records, {"epoch_ns": parse_scaled_decimal(epoch, UNIT_EXPONENTS["s"])}
        )
        .filter(F.col("epoch_ns") < _MAX_EPOCH_SECONDS * NS_PER_SECOND)
        .filter("'' not in (src, dst, sequence)")
        .withColumns(
            {
                "TIMESTAMP": parse_utc_timestamp("TIMESTAMP"),
                "identifier": null_unless_matches("identifier", "[0-9]{1,5}").cast(
                    "int"
                ),
                "data_time": expr(
                    f"if(data_time in {_NO_PAYLOAD_TIME}, null, data_time)"
                ),
            }
        )
    )
    return clean_columns(
        observations,
        ["epoch", "htime"],
        {"TIMESTAMP": "ingest_ts", "data_time": "data_time_text"},
    )


def as_sightings(records: DataFrame) -> DataFrame:
    """Prepare :func:`parse_backups` output for storage. ``ingest_ts`` defaults to capture time."""
    single_spaced = regexp_replace("data_time_text", " +", " ")
    return records.withColumns(
        {
            "data_time": try_to_timestamp(single_spaced, lit(_PAYLOAD_TIME_FORMAT)),
            "ingest_ts": coalesce("ingest_ts", ns_to_timestamp("epoch_ns")),
            "gtp_src": expr("string(null)"),
            "gtp_dst": expr("string(null)"),
        }
    )


def _nested_column_names(schema: Mapping[str, str]) -> list[str]:
    return [name for name, dtype in schema.items() if "<" in dtype]


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    def replace_full_match(col: Column) -> Column:
        replaced = regexp_replace(col, rf"\A{pattern}\z", replacement)
        return when(col.startswith("\\"), replaced).otherwise(col)

    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: replace_full_match(F.col(f"`{name}`")) for name in string_cols}
    )
