"""Incremental exact deduplication of a corpus against immutable snapshots.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
A snapshot buckets its texts by digest and stores a binary fuse filter per bucket. The filters take
about one byte per document and rule out nearly all new digests. Only filter hits have their texts
fetched and joined to the stored texts for a byte-for-byte comparison.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    expr,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hopscope.llm.columns import ROW_KEY, SPACE, filter_kept_documents, row_key, text
from hopscope.llm.fuse_filter import FuseFilter
from hopscope.llm.tasks import ship_package
from hopscope.operators.skew import prepare_lookup, join_summary, join_lookup
from hopscope.session import create_scratch_folder, materialize_as_parquet
from hopscope.sources.files import Folder

_ENTRIES = "key bigint, doc_id bigint, body string, bucket int, shelf int"
# Buckets (one file each) per `shelf` partition directory. Gives about 6,000 directories for 50 TB.
_SHELF_BUCKETS = 256
_FILTERS = pa.schema(
    {
        "bucket": pa.int32(),
        "seed": pa.int32(),
        "segment_length": pa.int32(),
        "cells": pa.binary(),
    }
)
# Written last, so it also serves as the snapshot's commit marker.
_BUCKET_COUNT = "buckets.txt"
# Estimated overhead per entry, excluding its text. This bounds the number of keys per filter.
_ENTRY_BYTES = 64
# Fall back to a full snapshot scan if a batch has filter hits in more buckets than this.
_MAX_NAMED_BUCKETS = 10_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of distinct texts stored in ``folder``."""

    spark: SparkSession
    folder: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Open the snapshot that :meth:`write` created in ``folder``."""
        return cls(spark, folder, int(Folder(spark, folder).read_text(_BUCKET_COUNT)))

    @classmethod
    def write(
        cls,
        batch: DataFrame,
        folder: str,
        matches: DataFrame | None = None,
        bucket_bytes: int = 32 << 20,
    ) -> "Snapshot":
        """Write a batch to a new ``folder``, filtered to the rows kept by ``matches`` if given."""
        spark = batch.sparkSession
        target = Folder(batch.sparkSession, folder)
        target.create()
        # Size the buckets from the unfiltered batch to avoid an extra join on the texts.
        total_bytes = (
            batch.agg(F.sum(octet_length(text()) + _ENTRY_BYTES)).first()[0] or 1
        )
        snapshot = cls(spark, folder, math.ceil(total_bytes / bucket_bytes))
        docs = batch if matches is None else filter_kept_documents(batch, matches)
        (
            docs.select(col("doc_id").cast("bigint"), normalised_text().alias("body"))
            .withColumn("key", _key(sha2("body", 256)))
            .withColumn("bucket", snapshot._bucket())
            .repartitionById(snapshot.buckets, "bucket")
            .withColumn("shelf", expr(f"int(bucket div {_SHELF_BUCKETS})"))
            .sortWithinPartitions("shelf", "key")
            .write.parquet(f"{folder}/entries", partitionBy="shelf", compression="zstd")
        )

        def build_filter(keys: pa.Table) -> pa.Table:
            fields = FuseFilter.build(keys["key"].to_numpy())._asdict()
            return pa.Table.from_pylist(
                [{"bucket": keys["bucket"][0].as_py(), **fields}], _FILTERS
            )

        ship_package(spark)
        by_bucket = snapshot._entries().select("bucket", "key").groupBy("bucket")
        by_bucket.applyInArrow(build_filter, from_arrow_schema(_FILTERS)).write.parquet(
            f"{folder}/filters"
        )
        target.publish(_BUCKET_COUNT, str(snapshot.buckets).encode())
        return snapshot

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct ``text_sha256`` rows to possible matches; add ``key`` and ``bucket``."""

        def probe(keys: pa.Table, filters: pa.Table) -> pa.Table:
            if not (len(keys) and len(filters)):
                return keys.slice(0, 0)
            fuse_filter = FuseFilter(**filters.drop_columns("bucket").to_pylist()[0])
            return keys.filter(fuse_filter.may_contain(keys["key"].to_numpy()))

        ship_package(self.spark)
        keyed = digests.withColumn("key", _key("text_sha256")).withColumn(
            "bucket", self._bucket()
        )
        # A batch may be far larger than the snapshot, so salt its keys and replicate the filters.
        n_salts = math.ceil(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) / self.buckets
        )
        filters = self.spark.read.parquet(f"{self.folder}/filters").withColumn(
            "part", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return (
            keyed.groupBy("bucket", pmod(F.hash("key"), lit(n_salts)))
            .cogroup(filters.groupBy("bucket", "part"))
            .applyInArrow(
                lambda left, right: probe(left, right.drop_columns("part")),
                keyed.schema,
            )
        )

    def find(self, batch: DataFrame, representatives: DataFrame) -> DataFrame:
        """Look up the ``stored_id`` for each ``text_sha256`` whose text is in the snapshot.

        ``representatives`` has one row per distinct text in ``batch``. Its ``witness`` column is
        the hash of a row containing that text. An id is not a usable join key here, because it may
        be null or shared by any number of texts.
        """
        candidates = prepare_lookup(
            self.screen(representatives.select("text_sha256", "witness")), reused=True
        )
        texts = batch.select(*row_key(), "text").select(
            _row_hash().alias("witness"), "text"
        )
        incoming = (
            texts.join(candidates, "witness")
            .select("text_sha256", "key", normalised_text().alias("body"))
            .where("sha2(body, 256) = text_sha256")
        )
        stored = self._entries()
        candidate_buckets = candidates.select("bucket").distinct()
        if candidate_buckets.count() <= _MAX_NAMED_BUCKETS:
            stored = stored.where(
                _bucket_filter({row.bucket for row in candidate_buckets.collect()})
            )
        stored = join_lookup(stored, candidates.select("key"), ["key"], "semi")
        matches = incoming.join(stored, ["key", "body"])
        return matches.groupBy("text_sha256").agg(expr("min(doc_id) as stored_id"))

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(_ENTRIES).parquet(f"{self.folder}/entries")

    def _bucket(self) -> Column:
        return pmod("key", lit(self.buckets)).cast("int")


def normalised_text() -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces."""
    return regexp_replace(text(), rf"{SPACE}(?:{SPACE}+|(?<! ))", " ")


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return each row's key, ``text_sha256``, canonical id (``keep_id``) and ``kept`` flag.

    A text found in ``snapshots`` maps to the stored document. The remaining texts are grouped by
    SHA-256 and the smallest id is kept, with nulls sorting last. All rows with the same id and
    text as the kept row are also marked as kept.
    """
    digests = materialize_as_parquet(
        batch.select(*row_key(), sha2(normalised_text(), 256).alias("text_sha256"))
    )
    groups = digests.groupBy("text_sha256").agg(
        expr("min(doc_id) as doc_id"),
        expr("count(*) as copies"),
        F.min(_row_hash()).alias("witness"),
    )
    matches = groups.where("copies > 1").selectExpr(
        "text_sha256", "false as old", "doc_id as id"
    )
    for snapshot in snapshots:
        stored_matches = snapshot.find(batch, groups)
        matches = matches.union(
            stored_matches.selectExpr("text_sha256", "true", "stored_id")
        )
    canonical_ids = matches.groupBy("text_sha256").agg(
        expr("bool_or(old) as old"),
        expr("if(bool_or(old), min(id) filter (where old), min(id)) as owner"),
    )
    return join_summary(digests, canonical_ids, ["text_sha256"], "left").selectExpr(
        *ROW_KEY,
        "text_sha256",
        "if(old is null, doc_id, owner) as keep_id",
        "old is null or not old and doc_id <=> owner as kept",
    )


def find_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Run :func:`match_batch` over a whole corpus and add ``group_size``.

    The corpus is split into ``n_batches`` ascending id ranges, each matched against snapshots of
    the earlier ones. The smallest id in each duplicate group is therefore kept regardless of the
    batch count. Null text is treated as empty, long texts are compared in full, and every row
    counts towards the group size. Empty input gives empty output, and other columns are ignored.
    """
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        docs.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = docs.select("doc_id", "text")
    snapshots = []
    matches = []
    for bound in sorted(set(bounds or ())):
        batch = remaining.where(col("doc_id") <= bound)
        remaining = remaining.where(col("doc_id").isNull() | (col("doc_id") > bound))
        matches.append(match_batch(batch, snapshots))
        folder = f"{create_scratch_folder(docs.sparkSession, 'snapshot')}/sealed"
        snapshots.append(Snapshot.write(batch, folder, matches[-1]))
    matched = reduce(DataFrame.unionByName, matches, match_batch(remaining, snapshots))

    group_sizes = matched.groupBy("text_sha256").agg(expr("count(*) as group_size"))
    with_sizes = join_summary(
        matched, group_sizes.where("group_size > 1"), ["text_sha256"], "left"
    )
    return with_sizes.fillna({"group_size": 1})


def drop_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group found by :func:`find_exact_duplicates`."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, n_batches))


def _bucket_filter(buckets: set[int]) -> Column:
    """Build a predicate on ``buckets`` for partition pruning and statistics-based file skipping.

    Snapshots partitioned directly by bucket have a null ``shelf`` and are also supported.
    """
    shelf_col = col("shelf")
    shelf_ids = {bucket // _SHELF_BUCKETS for bucket in buckets}
    return (shelf_col.isNull() | shelf_col.isin(shelf_ids)) & col("bucket").isin(
        buckets
    )


def _row_hash() -> Column:
    """Hash the row key, which covers both id and text, to a 64-bit integer."""
    return xxhash64(*ROW_KEY)


def _key(digest: Column | str) -> Column:
    """Return the first 60 bits of a digest. Collisions are resolved by comparing the full texts."""
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint")
