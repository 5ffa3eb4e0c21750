"""Write web pages to WARC archives and read archives record by record.

Each task streams whole files and holds one record in memory at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    spark_partition_id,
)

from hopscope.llm.tasks import Batches, map_batches, open_file, atomic_write, to_batches
from hopscope.llm.warc_format import (
    CorruptRecordError,
    Record,
    gzip_record,
    read_archive,
)
from hopscope.operators.skew import join_summary
from hopscope.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, folder: str, fetched_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Create ``folder`` and write one WARC record per ``(page_id, url, html)`` row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response and the others as revisit records with no payload. A page with a
    null ID can be a revisit but never the original. Duplicate rows produce duplicate records.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Other
    columns are ignored, empty input produces an empty folder, and pages are never split.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    uri = target.uri
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, file_pages in groupby(rows, itemgetter("file")):
            with atomic_write(uri, f"part-{file_id:07}.warc.gz") as stream:
                for page in file_pages:
                    stream.write(_build_page_record(page, date))
            yield pa.record_batch({"file": [file_id]})

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(expr("min(page_id) as original_id"), expr("count(*) as copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = join_summary(hashed_pages, originals, ["digest"], "left")
    files = map_batches(
        joined.withColumn("file", spark_partition_id()),
        write_partition,
        pa.schema({"file": pa.int64()}),
    )
    files.write.format("noop").mode("append").save()


def read_archives(
    spark: SparkSession, folder: str, *, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder`` into one row per record, verifying digests.

    ``offset`` is the byte offset of the record's gzip member. For a revisit, ``payload`` is null,
    while ``payload_bytes`` and the hex ``payload_digest`` describe the original payload.
    With ``strict``, a corrupt record fails the job. Otherwise it produces a row with only
    ``file``, ``offset`` and ``problem`` set, and reading resumes at the next member.
    """

    def read_rows(batches: Batches) -> Iterator[tuple]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with open_file(uri) as stream:
                for offset, record in read_archive(stream):
                    if isinstance(record, Record):
                        yield uri, offset, None, *_record_to_row(record)
                    elif strict:
                        raise CorruptRecordError(f"{uri} at byte {offset}: {record}")
                    else:
                        yield uri, offset, str(record), *[None] * (
                            len(RECORD_SCHEMA) - 3
                        )

    # Spark lists the files and partitions them by size. The content column is pruned, so not read.
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    uris = files.selectExpr("_metadata.file_path as uri")
    return map_batches(
        uris,
        lambda batches: to_batches(read_rows(batches), RECORD_SCHEMA),
        RECORD_SCHEMA,
    )


def _build_page_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original_id"]
    digest = page["digest"]
    is_revisit = original_id not in (None, page_id)
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if not is_revisit:
        block += page["payload"]
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest)
        headers["Refers-To-Page-ID"] = original_id
    return gzip_record(headers, block)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _record_to_row(record: Record) -> tuple:
    def parse_int(value: str | None) -> int | None:
        return int(value) if re.fullmatch("-?[0-9]{1,19}", value or "") else None

    headers, payload = record.headers, record.payload
    return (
        headers.get("warc-type"),
        headers.get("warc-target-uri"),
        parse_int(headers.get("page-id")),
        parse_int(headers.get("refers-to-page-id")),
        payload,
        (
            parse_int(record.http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        record.payload_digest,
    )
