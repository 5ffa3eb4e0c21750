"""Test shard balance, hash ring placement and stability when rows or shards are added."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from hopscope.llm.sharding import SlotRange, assign_shards, build_ring, walk_ring
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows
from tests.support.comparing import collect_sorted_rows


def ids(spark, count: int):
    return spark.range(count).toDF("doc_id")


def validate_shard_loads(assigned) -> list[int]:
    shard_slots = collect_sorted_rows(assigned, "shard", "slot")
    loads = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    return sorted(loads.values())


def test_overflow_skips_full_shards_clockwise_and_wraps_around():
    assert walk_ring(
        owners=[0, 1, 2, 1], counts={0: 1, 1: 1, 3: 4}, room=[2, 2, 2]
    ) == [
        SlotRange(arc=0, first=0, length=1, shard=0, first_slot=0),
        SlotRange(arc=1, first=0, length=1, shard=1, first_slot=0),
        SlotRange(arc=3, first=0, length=1, shard=1, first_slot=1),
        SlotRange(arc=3, first=1, length=1, shard=0, first_slot=1),
        SlotRange(arc=3, first=2, length=2, shard=2, first_slot=0),
    ]


def test_assignment_matches_per_key_ring_walk(spark):
    positions, owners = build_ring(5, 3)
    keys_df = ids(spark, 1003).withColumn("hash", xxhash64("doc_id"))
    pending = sorted(
        (bisect_left(positions, key_hash) % 15, key_hash, key)
        for key, key_hash in keys_df.collect()
    )
    capacity, expected = [201, 201, 201, 200, 200], {}
    for distance in range(15):
        for arc, _, key in pending:
            if key not in expected and capacity[shard := owners[(arc + distance) % 15]]:
                expected[key] = shard
                capacity[shard] -= 1
    assert (
        dict(
            collect_sorted_rows(
                assign_shards(keys_df, 5, virtual_nodes=3), "doc_id", "shard"
            )
        )
        == expected
    )


def test_adding_shards_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows: int, num_shards: int, slack: float) -> dict:
        return dict(
            collect_sorted_rows(
                assign_shards(ids(spark, num_rows), num_shards, slack=slack),
                "doc_id",
                "shard",
            )
        )

    for slack, max_churn in ((0.0, 0.06), (0.25, 0.005)):
        baseline, more_shards = get_assignments(20_000, 16, slack), get_assignments(
            20_000, 17, slack
        )
        more_rows = get_assignments(22_000, 16, slack)
        assert max(Counter(baseline.values()).values()) <= 1250 * (1 + slack)
        assert (
            sum(more_shards[key] not in (shard, 16) for key, shard in baseline.items())
            < max_churn * 20_000
        )
        assert (
            sum(more_rows[key] != shard for key, shard in baseline.items())
            < max_churn * 20_000
        )


def test_edge_case_documents_are_balanced_regardless_of_partitioning(odd_docs, request):
    assigned = assign_shards(odd_docs, 4).toArrow()
    assert validate_shard_loads(assigned) == [5, 6, 6, 6]
    assert collect_sorted_rows(assigned, "doc_id", "text", "source") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )
    assert assigned.column_names == [
        name.replace("Slot", "slot") for name in odd_docs.columns
    ]
    request.getfixturevalue("large_scale_plans")
    assert collect_sorted_rows(
        assign_shards(odd_docs.repartition(7), 4)
    ) == collect_sorted_rows(assigned)


def test_skewed_key_overflows_into_balanced_shards(spark, large_scale_plans):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, null, id) as doc_id")
    assert validate_shard_loads(assign_shards(skewed_df, 16)) == [187] * 8 + [188] * 8


def test_fewer_rows_than_shards(spark):
    assert validate_shard_loads(assign_shards(ids(spark, 3), 16)) == [1, 1, 1]
    with pytest.raises(ValueError):
        assign_shards(ids(spark, 3), 0)
