"""Test fuse filters and snapshots, and check exact deduplication against a dict-based reference."""

import hashlib
import re
import shutil
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hopscope.llm import exact_duplicates
from hopscope.llm.exact_duplicates import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from hopscope.llm.fuse_filter import FuseFilter
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    make_documents,
    generate_text,
)
from tests.support.comparing import collect_sorted_rows

VARIANTS = (
    "a b",
    "a\tb",
    "a \r\n b",
    " a b",
    "a b ",
    "\na\x0bb",
    "A b",
    "a\xa0b",
    " ",
    "a  b",
    "ab",
)
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (100 * sign + n, text, "a")
        for n, text in enumerate(VARIANTS)
        for sign in (-1, 1)
    ),
    (None, "a b", "a"),
]


def reference_exact_duplicates(rows: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (
            doc_id,
            hashlib.sha256(body.encode()).hexdigest(),
            keep_id,
            doc_id == keep_id,
            len(ids),
        )
        for body, ids in groups.items()
        for keep_id in [min(set(ids) - {None}, default=None)]
        for doc_id in ids
    )


@pytest.mark.parametrize("size", [*range(12), 100, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    stored_keys = keys[:size]
    absent_keys = keys[size:]
    fuse = FuseFilter.build(np.tile(stored_keys, 2))
    assert fuse.may_contain(stored_keys).all()
    assert fuse.may_contain(absent_keys).mean() == pytest.approx(1 / 256, rel=0.25)
    assert size < 100_000 or 8 * len(fuse.cells) < 9.5 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_groups_are_independent_of_batch_count(spark, batches):
    result = find_exact_duplicates(documents(spark, CORPUS), batches)
    assert collect_sorted_rows(
        result.drop("fingerprint")
    ) == reference_exact_duplicates(CORPUS)


def test_key_collisions_are_resolved_by_comparing_bytes(
    spark, monkeypatch, large_scale_plans
):
    monkeypatch.setattr(
        exact_duplicates, "_key", lambda digest: F.ascii(digest).cast("bigint") % 2
    )
    result = find_exact_duplicates(documents(spark, CORPUS))
    assert collect_sorted_rows(
        result.drop("fingerprint")
    ) == reference_exact_duplicates(CORPUS)


def test_snapshot_is_self_contained_and_deduplicates_later_batch(spark, tmp_path):
    existing_docs = documents(
        spark, [(5000 + n, generate_text(n, 8), "a") for n in range(1000)]
    )
    Snapshot.write(existing_docs, folder := f"{tmp_path}/monday", bucket_bytes=20_000)
    with pytest.raises(FileExistsError):
        Snapshot.write(existing_docs, folder)
    snapshot = Snapshot.open(spark, folder)
    assert snapshot.buckets > 3

    texts = [generate_text(n, 8) for n in range(990, 3000)]
    matched = match_batch(
        documents(spark, make_documents(*texts, texts[0], texts[-1])), [snapshot]
    )
    expected_duplicates = [
        *((n, 5990 + n) for n in range(10)),
        (2010, 5990),
        (2011, 2009),
    ]
    assert (
        collect_sorted_rows(matched.filter("not kept"), "doc_id", "keep_id")
        == expected_duplicates
    )
    assert 10 <= snapshot.screen(matched.select("text_sha256").distinct()).count() < 30


def test_buckets_share_partitions_and_both_layouts_are_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "_SHELF_BUCKETS", 4)
    existing_docs = spark.range(100, 400).selectExpr(
        "id as doc_id", "concat('text ', id) as text"
    )
    grouped_snapshot = Snapshot.write(
        existing_docs, f"{tmp_path}/shelved", bucket_bytes=2160
    )
    partition_dirs = sorted(tmp_path.glob("shelved/entries/shelf=*"))
    assert [
        len([*partition_dir.glob("part-*")]) for partition_dir in partition_dirs
    ] == [4, 4, 2]

    shutil.copytree(
        grouped_snapshot.folder,
        tmp_path / "plain",
        ignore=shutil.ignore_patterns("entries"),
    )
    entries = spark.read.parquet(f"{grouped_snapshot.folder}/entries").drop("shelf")
    entries.write.parquet(f"{tmp_path}/plain/entries", partitionBy="bucket")
    duplicate_docs = entries.filter("bucket in (3, 8)").selectExpr(
        "-doc_id as doc_id", "body as text"
    )
    expected = [
        (doc_id, -doc_id, False)
        for (doc_id,) in collect_sorted_rows(duplicate_docs, "doc_id")
    ]
    assert len(expected) > 30
    for snapshot in (grouped_snapshot, Snapshot.open(spark, f"{tmp_path}/plain")):
        assert (
            collect_sorted_rows(
                match_batch(duplicate_docs, [snapshot]), "doc_id", "keep_id", "kept"
            )
            == expected
        )


def test_empty_snapshot_does_not_affect_matches(odd_docs, no_docs, tmp_path):
    snapshot = Snapshot.write(no_docs, f"{tmp_path}/empty")
    assert collect_sorted_rows(
        match_batch(odd_docs, [snapshot])
    ) == collect_sorted_rows(match_batch(odd_docs))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    expected = {
        row for row in EDGE_CASE_DOCUMENTS if row[0] not in (1, 23) and any(row)
    }
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "source") == sort_rows(
        expected
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_texts_sharing_one_doc_id_each_match_snapshot(spark, tmp_path, doc_id):
    # Joining on doc_id alone would produce a Cartesian product of 2.5 billion rows.
    existing_docs = spark.range(50_000).selectExpr(
        "id as doc_id", "concat('text ', id) as text"
    )
    snapshot = Snapshot.write(existing_docs, f"{tmp_path}/old")
    matched = match_batch(
        existing_docs.withColumn("doc_id", lit(doc_id).cast("bigint")), [snapshot]
    )
    assert collect_sorted_rows(matched, "keep_id", "kept") == [
        (n, False) for n in range(50_000)
    ]
