"""Inspect a streaming checkpoint to determine the stream's progress and backlog."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, timestamp_millis

from hopscope.functions.times import to_ns
from hopscope.sources.files import Folder
from hopscope.sources.readers import file_version, read_new_files
from hopscope.sources.store import create_empty_df
from hopscope.sources.tables import TableSpec

_SOURCE_LOG_SCHEMA = "path string, timestamp bigint, batchId bigint"


class Checkpoint(Folder):
    """A Structured Streaming checkpoint directory, written by Spark and only read here."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark

    def last_committed(self) -> int:
        """Return the id of the last committed micro-batch, or -1 if there is none."""
        batch_ids = (
            int(commit_file.rpartition("/")[2])
            for commit_file in self.glob("commits/[0-9]*")
        )
        return max(batch_ids, default=-1)

    def is_interrupted(self) -> bool:
        """Return whether an uncommitted micro-batch will be replayed on restart."""
        return self.exists(f"offsets/{self.last_committed() + 1}")

    def watermark_us(self, batch_id: int) -> int:
        """Return a micro-batch's watermark in microseconds, or 0 if the batch does not exist."""
        if not self.exists(offset_file := f"offsets/{batch_id}"):
            return 0
        return (
            1000
            * json.loads(self.read_text(offset_file).splitlines()[1])[
                "batchWatermarkMs"
            ]
        )

    def backlog(self, data_dir: str, spec: TableSpec) -> DataFrame:
        """Return the table rows that the stream has not yet processed, with their source ``file``.

        Spark records files in the source log before processing them, so after an interruption the
        files of the last logged batch are still pending.
        """
        processed_files = create_empty_df(self._spark, {"file": "bigint"})
        if self.last_committed() >= 0:
            source_log = self._spark.read.json(
                f"{self.path}/sources/*", _SOURCE_LOG_SCHEMA
            )
            source_log = source_log.filter(col("path").contains(f"/{spec.name}"))
            if self.is_interrupted():
                source_log = source_log.filter(
                    col("batchId") < source_log.agg(F.max("batchId")).first()[0]
                )
            processed_files = source_log.select(
                file_version("path", timestamp_millis("timestamp"))
            )
        return read_new_files(self._spark, data_dir, spec, processed_files)


def max_file_overlap_ns(backlog: DataFrame) -> int | None:
    """Return the maximum lag of a file's earliest ``ingest_ts`` behind the latest in earlier files.

    Spark reads files in modification-time order, and a store partitions each write by date and
    probe, so a stream with a per-batch file limit receives rows out of ingestion order. The result
    bounds how far any row can lag behind the latest ingestion time seen so far. None means that no
    two files have overlapping or touching time ranges.
    """
    ingest_ns = to_ns("ingest_ts")
    file_ranges = backlog.groupBy("file_modified").agg(
        F.min(ingest_ns).alias("first_ns"),
        F.max(ingest_ns).alias("last_ns"),
        expr("min(file) != max(file) as is_tie"),
    )
    # This unpartitioned window processes at most one row per file.
    preceding_window = Window.orderBy("file_modified").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_ingest_ns = greatest(
        F.max("last_ns").over(preceding_window), expr("if(is_tie, last_ns, null)")
    )
    overlaps = file_ranges.select((max_ingest_ns - col("first_ns")).alias("ns")).filter(
        "ns >= 0"
    )
    return overlaps.agg(F.max("ns")).first()[0]
