"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A data file is a sequence of frames, with all numbers stored little-endian::

    uint64 length | uint32 masked length checksum | payload | uint32 masked payload checksum

A payload contains a flag for whether ``doc_id`` is non-null, that id as an int64, the token id
width, and the token ids: two bytes each if they all fit, otherwise four. The checksum is CRC-32,
masked with a rotation and an offset so that it stays reliable on data with embedded checksums.

A folder contains ``data/``, the ``index`` table and the ``files`` table, which is written last.
Readers locate files through these tables, so they never see the output of an incomplete write.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id, xxhash64

from hopscope.llm.columns import ROW_KEY, row_key, text
from hopscope.llm.tasks import Batches, map_batches, open_file, atomic_write, to_batches
from hopscope.llm.tokenizing import ID_TYPE, encode_documents
from hopscope.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.int32(),
        "offset": pa.int64(),
        "start_in_file": pa.int64(),
        "n_tokens": pa.int64(),
    }
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<?qB")
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """A file is cut off, or a frame doesn't match its checksums."""


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize ``docs`` and write one record per row to a new ``folder``, sorted by ``doc_id``.

    Each record ends with ``end_id``; a null or empty text produces only that token. Ids sort
    ascending with nulls first, and ties are broken by a hash of the text. Duplicate rows produce
    duplicate records, and long texts are never split. Empty input produces a folder with no data
    files. Other columns are ignored. Each task writes one id range to one file, and task retries
    produce identical output.
    """
    spark = docs.sparkSession
    Folder(spark, folder).create()
    data_folder = Folder(spark, f"{folder}/data")
    data_folder.create()
    data_uri = data_folder.uri

    def tokenize_batches(batches: Batches) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in batches:
            token_ids = encode_documents(batch["text"], tokenizer_path, end_id)
            yield from zip(
                batch["file"].to_pylist(), batch["doc_id"].to_pylist(), token_ids
            )

    def write_partition(batches: Batches) -> Iterator[tuple]:
        for file_id, rows in groupby(tokenize_batches(batches), itemgetter(0)):
            with atomic_write(data_uri, _file_name(file_id)) as stream:
                offset = start = 0
                for _, doc_id, token_ids in rows:
                    n_tokens = len(token_ids) // ID_TYPE.itemsize
                    yield doc_id, file_id, offset, start, n_tokens
                    offset += stream.write(
                        encode_frame(_serialize_record(doc_id, token_ids))
                    )
                    start += n_tokens

    # Break ties by input partition id so that large groups of identical rows don't cause skew.
    sorted_docs = (
        docs.select(
            *row_key(), text().alias("text"), spark_partition_id().alias("origin")
        )
        .repartitionByRange(*ROW_KEY, "origin")
        .sortWithinPartitions(*ROW_KEY)
        .select("doc_id", "text", spark_partition_id().alias("file"))
    )
    index = map_batches(
        sorted_docs,
        lambda batches: to_batches(write_partition(batches), _INDEX_SCHEMA),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")

    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{folder}/index")
        .groupBy("file")
        .agg(expr("count(*) as records"), expr("sum(n_tokens) as tokens"))
        .withColumn(
            "first_token", coalesce(F.sum("tokens").over(preceding_files), lit(0))
        )
        .write.parquet(f"{folder}/files")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file sequentially, verifying its checksums and record count.

    Returns ``doc_id``, ``start`` (the token count of all preceding records), ``n_tokens``, and
    ``token_ids`` as little-endian 32-bit integers.
    """
    data_uri = Folder(spark, f"{folder}/data").uri

    def scan_files(batches: Batches) -> Iterator[tuple]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            uri = f"{data_uri}/{_file_name(file['file'])}"
            start = file["first_token"]
            count = 0
            with io.BufferedReader(open_file(uri), 1 << 20) as stream:
                while (payload := read_frame(stream)) is not None:
                    doc_id, n_tokens, token_ids = _deserialize_record(payload)
                    yield doc_id, start, n_tokens, token_ids
                    start, count = start + n_tokens, count + 1
            if count != file["records"]:
                raise CorruptRecordError(
                    f"{uri} holds {count} of {file['records']} records"
                )

    files = spark.read.parquet(f"{folder}/files")
    partitioned_files = files.repartitionById(max(files.count(), 1), "file")
    return map_batches(
        partitioned_files,
        lambda batches: to_batches(scan_files(batches), RECORD_SCHEMA),
        RECORD_SCHEMA,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: ``doc_id``, ``file``, byte ``offset``, ``start`` and ``n_tokens``."""
    return (
        spark.read.parquet(f"{folder}/index")
        .join(spark.read.parquet(f"{folder}/files"), "file")
        .selectExpr(
            "doc_id",
            "file",
            "offset",
            "first_token + start_in_file as start",
            "n_tokens",
        )
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by the given :func:`read_index` rows, preserving row order."""
    data_uri = Folder(index.sparkSession, f"{folder}/data").uri

    def read_at_offsets(batches: Batches) -> Iterator[tuple]:
        index_rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, rows in groupby(index_rows, itemgetter("file")):
            with open_file(f"{data_uri}/{_file_name(file_id)}") as stream:
                for row in rows:
                    stream.seek(row["offset"])
                    if (payload := read_frame(stream)) is None:
                        raise CorruptRecordError(
                            f"{_file_name(file_id)} ends before {row['offset']}"
                        )
                    doc_id, n_tokens, token_ids = _deserialize_record(payload)
                    yield doc_id, row["start"], n_tokens, token_ids

    locations = index.select("file", "offset", "start")
    return map_batches(
        locations,
        lambda batches: to_batches(read_at_offsets(batches), RECORD_SCHEMA),
        RECORD_SCHEMA,
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index is sorted, not the token ids."""
    return fetch_records(
        read_index(spark, folder).orderBy(xxhash64(lit(seed), "start"), "start"), folder
    )


def encode_frame(payload: bytes) -> bytes:
    """Frame ``payload`` with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def read_frame(stream: BinaryIO) -> bytes | None:
    """Return the next payload, or None at EOF. The length prefix is verified before use."""
    header = stream.read(_LENGTH.size + _CHECKSUM.size)
    if not header:
        return None
    (length,) = _LENGTH.unpack(_verify_checksum(header, _LENGTH.size))
    return _verify_checksum(stream.read(length + _CHECKSUM.size), length)


def _verify_checksum(buffer: bytes, length: int) -> bytes:
    if len(buffer) != length + _CHECKSUM.size:
        raise CorruptRecordError("the file ends within a frame")
    if _masked_checksum(data := buffer[:length]) != buffer[length:]:
        raise CorruptRecordError("a frame doesn't match its checksum")
    return data


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def _serialize_record(doc_id: int | None, token_ids: bytes) -> bytes:
    values = np.frombuffer(token_ids, ID_TYPE)
    width = 2 if values.max() < 1 << 16 else ID_TYPE.itemsize
    header = _HEADER.pack(doc_id is not None, doc_id or 0, width)
    return header + values.astype(f"<u{width}").tobytes()


def _deserialize_record(payload: bytes) -> tuple[int | None, int, bytes]:
    has_id, doc_id, width = _HEADER.unpack_from(payload)
    values = np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)
    return doc_id if has_id else None, len(values), values.astype(ID_TYPE).tobytes()


def _file_name(file_id: int) -> str:
    return f"part-{file_id:07}.records"
