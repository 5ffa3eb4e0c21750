"""Test apportionment against sequential seat allocation, and source mixes against their targets."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm.apportionment import allocate_capped_shares, sainte_lague
from hopscope.llm.mixing import mix_sources
from hopscope.llm.queries import rotating_weights
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support.comparing import collect_sorted_rows

WEIGHTS = {"web": 1, "books": 3, "rare": 4}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus with 8,000 words from web, 3,000 from books, 500 from rare and 500 with no weight."""
    counts = {"web": 160, "books": 60, "rare": 10, "unwanted": 10}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 30 + 40 * (n % 2)), name) for n, name in enumerate(sources)
    ]
    return documents(spark, rows)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 60),
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 30)), max_size=6),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(seats, parties):
    allocation = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            n for n, (votes, cap) in enumerate(parties) if votes and allocation[n] < cap
        ]:
            allocation[
                max(
                    eligible,
                    key=lambda n: Fraction(parties[n][0], 2 * allocation[n] + 1),
                )
            ] += 1
    assert (
        sainte_lague(
            seats, [votes for votes, _ in parties], [cap for _, cap in parties]
        )
        == allocation
    )


def test_sainte_lague_scales_to_trillions_of_seats():
    allocation = sainte_lague(6 * 10**12 + 1, [1, 2, 3], [10**13] * 3)
    assert allocation == [10**12, 2 * 10**12, 3 * 10**12 + 1]


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [3, 2, 1, 0], [10, 50, 1000, 1000]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [0, 30]) == [0, 30]


def test_sources_reach_targets_and_are_upsampled_evenly(docs):
    shares = mix_sources(docs, WEIGHTS, block_words=25).shares().toPandas()
    totals = shares.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    assert totals.T.to_dict("list") == {
        "books": [3000, 7875, 7875],
        "rare": [500, 1500, 1500],
        "unwanted": [500, 0, 0],
        "web": [8000, 2625, 2625],
    }
    epochs = (shares.taken / shares["size"]).groupby(shares.source)
    assert (epochs.max() - epochs.min() <= 1).all()
    assert (epochs.agg(lambda doc_epochs: (doc_epochs % 1 > 0).sum()) <= 1).all()


def test_shards_match_their_quotas_of_fixed_size_blocks(docs):
    mix = mix_sources(docs, WEIGHTS, shards=7, block_words=64)
    shard_word_counts = Counter()
    position_counts = defaultdict(Counter)
    for span in mix.spans().collect():
        shard_word_counts[span.source, span.shard] += span.words
        position_counts[span.doc_id].update(
            range(span.first_word, span.first_word + span.words)
        )
    quotas = {(source, shard): blocks for source, shard, blocks in mix.quotas.collect()}
    assert shard_word_counts == Counter(
        {key: 64 * blocks for key, blocks in quotas.items()}
    )
    assert {sum(quotas[name, shard] for name in WEIGHTS) for shard in range(7)} == {
        26,
        27,
    }
    assert {quotas["rare", shard] for shard in range(7)} == {3, 4}
    for doc_id, size, n_words in collect_sorted_rows(
        mix.shares(), "doc_id", "size", "taken"
    ):
        assert position_counts[doc_id] == Counter(
            position % size for position in range(n_words)
        )


def test_sampling_depends_on_seed_and_not_on_partitioning(docs):
    def sample_documents(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            mix_sources(df, WEIGHTS, share=0.25, seed=seed).documents(),
            "doc_id",
            "text",
        )

    sampled = sample_documents(docs, 1)
    assert (
        sampled == sample_documents(docs.repartition(5), 1) != sample_documents(docs, 2)
    )
    assert sum(len(split_words(text)) for _, text in sampled) == pytest.approx(
        3000, abs=3 * 35
    )
    assert set(sampled) <= set(collect_sorted_rows(docs, "doc_id", "text"))


def test_edge_case_documents_are_mixed_with_null_source_last(
    odd_docs, large_scale_plans
):
    sizes = Counter()
    source_order = ["", "a", "b", "odd", "É", None]
    for _, text, source in EDGE_CASE_DOCUMENTS:
        sizes[source] += len(split_words(text))
    caps = [3 * sizes[name] for name in source_order]
    targets = dict(
        zip(
            source_order,
            allocate_capped_shares(0.02 * sizes.total(), [1, 2, 3, 1, 2, 3], caps),
        )
    )

    shares = mix_sources(odd_docs, rotating_weights, share=0.02).shares()
    expected = [
        (doc_id, len(split_words(text)), targets[name])
        for doc_id, text, name in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_rows(shares, "doc_id", "size", "target") == sort_rows(
        expected
    )
    assert dict(shares.groupBy("source").sum("taken").collect()) == pytest.approx(
        targets, abs=1
    )
    assert shares.where("taken > 3 * size").isEmpty()


def test_duplicate_rows_at_cutoff_are_selected_sequentially(spark, either_plan):
    docs = documents(
        spark, [(1, generate_text(1, 10), "web")] * 40 + [(2, None, "blank")]
    )
    mix = mix_sources(docs, {"web": 1, "blank": 1}, share=1.34, block_words=1)
    assert Counter(collect_sorted_rows(mix.shares(), "taken")) == {
        (20,): 13,
        (16,): 1,
        (10,): 26,
        (0,): 1,
    }
    assert collect_sorted_rows(mix.documents(), "doc_id") == [(1,)] * 54
    assert sum(span.words for span in mix.spans().collect()) == 536


def test_texts_are_selected_without_a_shuffle(docs, capsys):
    mix_sources(docs, WEIGHTS).documents().explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "partitioning" not in plan


def test_each_shard_matches_source_quotas_without_duplicates(docs):
    mix = mix_sources(docs, WEIGHTS, shards=4, block_words=25)
    rows = mix.in_shards().collect()
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert [row.doc_id for row in rows] == [
        row.doc_id for row in mix.in_training_order().collect()
    ]
    assert sorted((row.doc_id,) for row in rows) == collect_sorted_rows(
        mix.documents(), "doc_id"
    )
    assert len({(row.shard, row.doc_id) for row in rows}) == len(rows)
    for source, shard, blocks in mix.quotas.collect():
        texts = (row.text for row in rows if (row.source, row.shard) == (source, shard))
        assert sum(len(split_words(text)) for text in texts) == pytest.approx(
            25 * blocks, abs=105
        )
