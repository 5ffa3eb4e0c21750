"""Split capture files into frames, in parallel across files. Spark then decodes the frames.

Each input row either holds a file's ``content`` or references the file by ``uri``. A referenced
file is streamed by the task that processes the row, so it can be any size and can also be pcapng.
"""

import hashlib
import io
import logging
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from hopscope.sources import capture_formats
from hopscope.sources.capture_formats import (
    BrokenCapture,
    Frame,
    any_frames,
    classic_frames,
)
from hopscope.sources.tables import to_ddl

# Serialize this code with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(capture_formats)

# Columns that hold or locate a file's bytes, plus the path error to raise if it is a capture.
_SOURCE_COLUMNS = ("content", "uri", "misplaced")
_BATCH_FRAMES, _BATCH_BYTES = 1 << 15, 1 << 22
_BUFFER_BYTES = 1 << 20


class CorruptionCounters:
    """Accumulators for corrupt files and truncated frames. Task retries may double-count."""

    def __init__(self, spark: SparkSession):
        kinds = (
            "empty",
            "bad_header",
            "bad_link",
            "bad_block",
            "cut_off",
            "short_frames",
        )
        self._counters = {kind: spark.sparkContext.accumulator(0) for kind in kinds}

    def note(self, status: str, short_frames: int) -> None:
        """Record a file's error status, if any, and its number of truncated frames."""
        if status != "ok":
            self._counters[status].add(1)
        self._counters["short_frames"].add(short_frames)

    def counts(self) -> dict[str, int]:
        """Return the nonzero counts of files per error status and of truncated frames."""
        return {
            kind: counter.value
            for kind, counter in self._counters.items()
            if counter.value
        }

    def log(self) -> None:
        """Log a warning if any corruption was recorded."""
        if self.counts():
            logging.getLogger(__name__).warning("damaged captures: %s", self.counts())


def split_frames(
    files_df: DataFrame, damage: CorruptionCounters | None = None
) -> DataFrame:
    """Return one row per complete frame in each file, with the file's metadata columns.

    Adds ``frame_no``, ``section_no``, ``interface_id``, ``epoch_ns``, the raw ``record`` and
    ``network_at``, the offset where its link header ends. A corrupt file is read up to the error.
    ``record`` is a byte array because Spark can only extract numbers from binary data via strings.
    """
    added_ddl = (
        "frame_no bigint, section_no int, interface_id int, epoch_ns bigint, network_at int, "
        "record array<tinyint>"
    )
    return files_df.mapInArrow(
        partial(_iter_frame_batches, damage=damage),
        _build_output_schema(files_df, added_ddl),
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Compute each file's SHA-256 ``digest``, ``status``, frame counts and time range."""
    added_ddl = (
        "digest string, status string, frames bigint, short_frames bigint, first_ns bigint, "
        "last_ns bigint"
    )
    return files_df.mapInArrow(
        _iter_inspection_batches, _build_output_schema(files_df, added_ddl)
    )


def get_metadata_columns(files_df: DataFrame) -> list[str]:
    """Return the columns of ``files_df`` that are passed through to each frame."""
    return [name for name in files_df.columns if name not in _SOURCE_COLUMNS]


def can_stream(folder_uri: str) -> bool:
    """Return whether PyArrow can access the folder, so that tasks can open its files directly."""
    try:
        filesystem, path = _resolve_uri(folder_uri)
        return filesystem.get_file_info(path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


class _FrameReader:
    """An iterable over one file's frames. ``status`` is final only after iteration completes."""

    def __init__(self, file_batch: pa.RecordBatch, row: int):
        self._source = {
            name: file_batch[name][row].as_py() for name in _sources(file_batch)
        }
        self.status, self.short_frames = "ok", 0

    @contextmanager
    def opened(self) -> Iterator[tuple[BinaryIO, int]]:
        """Open the file and yield a binary stream and its size in bytes."""
        if "content" in self._source:
            content = self._source["content"] or b""
            yield io.BytesIO(content), len(content)
            return
        filesystem, path = _resolve_uri(self._source["uri"])
        with filesystem.open_input_file(path) as file:
            yield io.BufferedReader(file, _BUFFER_BYTES), file.size()

    def __iter__(self) -> Iterator[Frame]:
        parse_frames = any_frames if "uri" in self._source else classic_frames
        path_error = self._source.get("misplaced")
        with self.opened() as (stream, size):
            try:
                for frame in parse_frames(stream, size):
                    if path_error:
                        raise ValueError(path_error)
                    self.short_frames += frame.is_short
                    yield frame
            except BrokenCapture as exc:
                self.status = str(exc)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@")))


def _build_output_schema(files_df: DataFrame, added_ddl: str) -> str:
    return f"{to_ddl(dict(files_df.select(get_metadata_columns(files_df)).dtypes))}, {added_ddl}"


def _sources(file_batch: pa.RecordBatch) -> list[str]:
    return [name for name in file_batch.schema.names if name in _SOURCE_COLUMNS]


def _iter_frame_batches(
    batches: Iterator[pa.RecordBatch], damage: CorruptionCounters | None
) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        buffer, buffered_bytes = [], 0
        for row in range(file_batch.num_rows):
            for frame_no, frame in enumerate(
                reader := _FrameReader(file_batch, row), start=1
            ):
                buffer.append((row, frame_no, *frame))
                buffered_bytes += len(frame.record)
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_FRAMES:
                    yield _build_frame_batch(file_batch, buffer)
                    buffer, buffered_bytes = [], 0
            if damage:
                damage.note(reader.status, reader.short_frames)
        if buffer:
            yield _build_frame_batch(file_batch, buffer)


def _build_frame_batch(
    file_batch: pa.RecordBatch, frames: list[tuple]
) -> pa.RecordBatch:
    row_indices, frame_nos, times, network_offsets, records, _, sections, interfaces = (
        zip(*frames)
    )
    offsets = pa.array(np.cumsum([0, *map(len, records)]), pa.int32())
    return _append_columns(
        file_batch.drop_columns(_sources(file_batch)).take(pa.array(row_indices)),
        frame_no=pa.array(frame_nos, pa.int64()),
        section_no=pa.array(sections, pa.int32()),
        interface_id=pa.array(interfaces, pa.int32()),
        epoch_ns=pa.array(times, pa.int64()),
        network_at=pa.array(network_offsets, pa.int32()),
        record=pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(records), np.int8)
        ),
    )


def _inspect_file(reader: _FrameReader) -> tuple:
    with reader.opened() as (stream, _):
        digest = hashlib.file_digest(stream, "sha256").hexdigest()
    frame_count, time_range = 0, ()
    for frame_count, frame in enumerate(reader, start=1):
        if frame.epoch_ns is not None:
            time_range = min((*time_range, frame.epoch_ns)), max(
                (*time_range, frame.epoch_ns)
            )
    return (
        digest,
        reader.status,
        frame_count,
        reader.short_frames,
        *(time_range or (None, None)),
    )


def _iter_inspection_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file_batch in filter(len, batches):
        results = (
            _inspect_file(_FrameReader(file_batch, i))
            for i in range(file_batch.num_rows)
        )
        digests, statuses, *stats = zip(*results)
        names = ("frames", "short_frames", "first_ns", "last_ns")
        yield _append_columns(
            file_batch.drop_columns(_sources(file_batch)),
            digest=pa.array(digests),
            status=pa.array(statuses),
            **{
                name: pa.array(values, pa.int64()) for name, values in zip(names, stats)
            },
        )


def _append_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
