"""Test near-duplicate groups against an all-pairs comparison, and check sketch accuracy."""

from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from hopscope.llm import near_duplicates
from hopscope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hopscope.llm.odd_sketches import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    lower_ascii,
    make_documents,
    generate_text,
    split_words,
)
from tests.support.comparing import collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_near_duplicates(rows: list, threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text, _ in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and id_b not in groups[id_a]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in sorted(shingle_sets)
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_text_with_shingles(start: int, n_shingles: int) -> str:
    """Return a text of consecutive integers from ``start`` with ``n_shingles`` shingles."""
    return " ".join(map(str, range(start, start + n_shingles + 4)))


@pytest.fixture(scope="module")
def crowd() -> list:
    """Build rows with a large cluster spanning the threshold, a long chain, duplicates and a shared passage."""
    rng, original = Random(5), generate_text(1, 150)
    variants = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(120)
    ]
    variants += [apply_random_edits(rng, text, 1) for text in variants[:60]]
    chain = [make_text_with_shingles(6 * step, 100) for step in range(60)]
    shared_prefix_texts = [
        f"{generate_text(2, 80)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(100, 140)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *[original.upper()] * 20,
        None,
        "",
        "a b",
        "A\nb",
        "b a",
    ]
    rng.shuffle(texts)
    return make_documents(*texts)


def test_groups_match_all_pairs_reference(spark, crowd):
    groups_df = find_near_duplicates(documents(spark, crowd), SimilarityConfig(0.8))
    assert collect_sorted_rows(
        groups_df.drop("fingerprint")
    ) == reference_near_duplicates(crowd, 80)


def test_groups_match_reference_with_small_blocks_and_shuffle_joins(
    spark, crowd, large_scale_plans
):
    groups_df = find_near_duplicates(
        documents(spark, crowd), SimilarityConfig(0.85), block_size=6
    )
    assert collect_sorted_rows(
        groups_df.drop("fingerprint")
    ) == reference_near_duplicates(crowd, 85)


def test_templates_and_large_clusters_are_resolved_without_tiling(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_link_tiles", Mock(side_effect=AssertionError)
    )
    monkeypatch.setattr(near_duplicates, "_TILES_PER_PASS", 0)
    template = make_text_with_shingles(0, 200)
    prefix = make_text_with_shingles(500, 60)
    pages = [
        f"{template} {make_text_with_shingles(1000 * n, 60 - n % 60)}"
        for n in range(1, 150)
    ]
    rows = make_documents(*pages, *(f"{prefix} {template} copy{n}" for n in range(60)))
    groups_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), block_size=8
    )
    assert collect_sorted_rows(
        groups_df.drop("fingerprint")
    ) == reference_near_duplicates(rows, 85)


def test_text_is_not_loaded_for_candidates_pruned_by_sketches(spark, monkeypatch):
    spies = {
        name: Mock(wraps=getattr(near_duplicates, name))
        for name in ("_screened", "_loaded")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(near_duplicates, name, spy)
    pages = [
        f"{make_text_with_shingles(0, 100)} {make_text_with_shingles(1000 * n, 50)}"
        for n in range(1, 100)
    ]
    rows = make_documents(*pages, f"{pages[7]} more")
    groups_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(0.85))
    assert collect_sorted_rows(
        groups_df.drop("fingerprint")
    ) == reference_near_duplicates(rows, 85)
    candidates, loaded = (
        set(collect_sorted_rows(spy.call_args.args[0], "doc_id"))
        for spy in spies.values()
    )
    assert len(candidates) > 50 and loaded == {(7,), (99,)}


def test_skewed_doc_id_is_split_across_blocks(spark, monkeypatch):
    merge_roots = near_duplicates.merge_roots

    def merge_with_size_limit(members, *args):
        if len(members) > 60:
            raise MemoryError(f"a task got {len(members)} documents")
        return merge_roots(members, *args)

    monkeypatch.setattr(near_duplicates, "merge_roots", merge_with_size_limit)
    rows = [
        (max(n - 200, 0), f"{make_text_with_shingles(0, 100)} copy{n}", "a")
        for n in range(220)
    ]
    groups_df = find_near_duplicates(documents(spark, rows), block_size=10)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (doc_id, 0) for doc_id, _, _ in rows
    ]


def test_similarity_threshold_is_exact_and_inclusive(spark):
    text_specs = [
        (start, size)
        for start in range(0, 200_000, 1000)
        for size in (100, 85 - start // 1000 % 2)
    ]
    rows = make_documents(*(make_text_with_shingles(*spec) for spec in text_specs))
    groups_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(0.85))
    assert collect_sorted_rows(groups_df.filter("not kept"), "doc_id") == [
        (n,) for n in range(1, 400, 4)
    ]


def test_returns_one_row_per_edge_case_document(odd_docs):
    groups_df = find_near_duplicates(odd_docs)
    assert collect_sorted_rows(groups_df.drop("fingerprint")) == sort_rows(
        (doc_id, len(shingles(text)), 22 if doc_id == 23 else doc_id, doc_id != 23)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    unrelated_text = generate_text(2)
    rows = [
        (7, text + " more", "a"),
        *[(3, text, "b")] * 2,
        (None, text, "c"),
        (None, unrelated_text, "d"),
    ]
    docs = documents(spark, [*rows, (8, None, "e"), (9, None, "e")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "source") == [
        (None, "d"),
        (3, "b"),
        (8, "e"),
        (9, "e"),
    ]


@pytest.mark.parametrize("shared", [170, 190, 200])
def test_odd_sketch_error_is_close_to_sampling_error_at_high_similarity(shared):
    config = SimilarityConfig(0.85)
    true_jaccard = shared / 200

    def build_sketches(n_shingles: int) -> np.ndarray:
        texts = (
            make_text_with_shingles(1000 * pair, n_shingles).encode()
            for pair in range(400)
        )
        return config.fold(np.stack([config.sample(config.shingles(t)) for t in texts]))

    estimates = config.estimate(build_sketches(200), build_sketches(shared))
    pair_estimates = estimates.diagonal()
    assert pair_estimates.mean() == pytest.approx(true_jaccard, abs=0.004)
    assert (
        pair_estimates.std()
        <= 1.2 * (true_jaccard * (1 - true_jaccard) / config.samples) ** 0.5
    )
    assert pair_estimates.min() > config.least_estimate > np.triu(estimates, 1).max()
