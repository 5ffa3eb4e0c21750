"""Helpers for running Python on executors: code shipping, batch sizing and shared file I/O."""

import io
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from hopscope.session import create_scratch_folder
from hopscope.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS = 10_000
_BUFFER_BYTES = 1 << 20
_PACKAGE_ARCHIVE = "hopscope-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package = Path(__file__).parents[1]
    with _SHIP_LOCK:
        shipped = any(
            name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        )
        if shipped or not package.is_dir():
            return
        content = io.BytesIO()
        with ZipFile(content, "w", strict_timestamps=False) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.publish(_PACKAGE_ARCHIVE, content.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_PACKAGE_ARCHIVE}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema | StructType
) -> DataFrame:
    """Run ``mapInArrow``, splitting multi-row input batches that exceed :data:`BATCH_BYTES`.

    Spark keeps several off-heap copies of each batch, so this also lowers the session's Arrow
    batch size limit unless it is explicitly set.
    """

    def apply_to_bounded_batches(batches: Batches) -> Batches:
        return func(part for batch in batches for part in _split_oversized_batch(batch))

    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES // 2)
    if isinstance(schema, pa.Schema):
        schema = from_arrow_schema(schema)
    return df.mapInArrow(apply_to_bounded_batches, schema)


def batched_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. Intended for a few narrow columns."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), return_type
        )

    return arrow_udf(on_batch, from_arrow_type(return_type))


def require_worker_memory(spark: SparkSession, required_bytes: int, hint: str) -> None:
    """Fail fast if the cluster limits each Python worker to less than ``required_bytes``."""
    conf = spark.sparkContext._jsc.sc().conf()
    executor_limit = conf.getSizeAsMb("spark.executor.pyspark.memory", "0") << 20
    if (
        0
        < (worker_limit := executor_limit // conf.getInt("spark.executor.cores", 1))
        < required_bytes
    ):
        raise MemoryError(
            f"a worker needs {required_bytes >> 20} MB and gets {worker_limit >> 20} MB; {hint}"
        )


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Convert tuples to Arrow record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from buffers. The inverse of :func:`to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def atomic_write(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries never expose partial output.

    A failed attempt leaves only a hidden temporary file, which readers skip.
    """
    filesystem, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _split_oversized_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
        # Arrow's memory pool would otherwise retain the memory freed while processing this batch.
        pa.default_memory_pool().release_unused()
