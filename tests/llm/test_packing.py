"""Test sum-of-squares bin packing against brute force, and check that packing is lossless."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hopscope.llm.packing import Piece, SumOfSquaresPacker, pack_documents, to_sequences
from hopscope.llm.queries import packed_pieces
from hopscope.llm.tokenizing import ID_TYPE, vocabulary_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_documents
from tests.support.comparing import collect_sorted_rows


def piece(length: int) -> Piece:
    return Piece(0, length, 0, bytes(4 * length))


def packed_lengths(
    lengths: list[int], min_cut: int, max_open: int = 1000
) -> list[list[int]]:
    windows = SumOfSquaresPacker(10).pack(map(piece, lengths), min_cut, max_open)
    return [[part.length for part in window] for window in windows]


def test_placement_minimizes_sum_of_squares():
    rng, capacity = Random(1), 17
    packer, open_fills = SumOfSquaresPacker(capacity), []

    def simulate_placement(level: int, length: int) -> list[int]:
        fill_counts = Counter(open_fills) - Counter([level]) + Counter([level + length])
        return [fill for fill in fill_counts.elements() if fill < capacity]

    def sum_of_squares(level: int, length: int) -> int:
        return sum(
            count**2 for count in Counter(simulate_placement(level, length)).values()
        )

    for length in (rng.randint(1, capacity) for _ in range(2000)):
        feasible_levels = [
            level for level in {0, *open_fills} if level + length <= capacity
        ]
        best_level = min(
            feasible_levels, key=lambda level: (sum_of_squares(level, length), -level)
        )
        assert packer.best_level(length) == best_level
        assert bool(packer.place(piece(length))) == (best_level + length == capacity)
        open_fills = simulate_placement(best_level, length)
    assert packer.levels.tolist() == [
        open_fills.count(level) for level in range(capacity + 1)
    ]


def test_final_windows_are_split_to_fill_large_gaps():
    assert packed_lengths([6, 7, 9], min_cut=10) == [[9], [7], [6]]
    assert packed_lengths([6, 7, 9], min_cut=2) == [[9], [7, 3], [3]]


def test_open_windows_stay_bounded_when_pieces_never_fit_together():
    packer = SumOfSquaresPacker(10)
    windows = packer.pack(map(piece, iter(lambda: 6, None)), min_cut=1, max_open=5)
    assert [sum(part.length for part in next(windows)) for _ in range(30)] == [10] * 30


@pytest.mark.parametrize("window", [7, 2048])
def test_every_token_is_packed_exactly_once_without_gaps(odd_docs, window):
    path = vocabulary_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids = [*tokenizer.encode(text or "").ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in (
        pack_documents(odd_docs, path, 1, window, min_cut=2).orderBy("offset").collect()
    ):
        ids = np.frombuffer(row.token_ids, ID_TYPE).tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, row.start)
        )
        assert (row.offset, row.length) == (
            sequence_lengths[row.sequence_id],
            len(ids),
        ) and ids
        sequence_lengths[row.sequence_id] += row.length
    assert actual == expected
    assert max(sequence_lengths.values()) == window


def test_packing_is_independent_of_row_order_within_partition(odd_docs):
    path = vocabulary_file("byte_bpe_50k.json")
    coalesced_df = odd_docs.coalesce(1)
    reordered_df = coalesced_df.orderBy(coalesced_df.text.desc()).limit(1000)
    assert collect_sorted_rows(
        pack_documents(coalesced_df, path, 1, 64)
    ) == collect_sorted_rows(pack_documents(reordered_df, path, 1, 64))


def test_sequences_are_assembled_and_padded(spark):
    docs = documents(spark, make_documents("Hello world", None), partitions=1)
    pieces = pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), 1, window=6)
    (sequence,) = to_sequences(pieces, pad_id=70_000, window=6).collect()
    assert (sequence.n_tokens, sequence.offsets) == (4, [0, 3])
    assert np.frombuffer(sequence.token_ids, ID_TYPE).tolist() == [
        15496,
        995,
        1,
        1,
        70_000,
        70_000,
    ]


def test_sample_corpus_packs_with_little_padding_few_splits_and_no_shuffle(
    spark, medium_dir
):
    pieces = packed_pieces(spark, medium_dir)
    assert "Exchange" not in pieces._jdf.queryExecution().executedPlan().toString()
    pieces_pdf = pieces.toPandas()
    assert pieces_pdf.length.sum() > 0.99 * 2048 * pieces_pdf.sequence_id.nunique()
    assert len(pieces_pdf) < 1.4 * (pieces_pdf.start % 2048 == 0).sum()
