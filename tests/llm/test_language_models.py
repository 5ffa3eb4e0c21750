"""Test the unigram and context-mixing models against reference implementations and baselines."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hopscope.llm import context_mixing as mixing
from hopscope.llm.cell_counts import CellCounts
from hopscope.llm.hashing import GOLDEN_GAMMA
from hopscope.llm.language_model import LanguageModel, train_language_model
from hopscope.llm.logistic import NewtonFit, log_likelihood_derivatives
from hopscope.llm.queries import language_model_scores
from hopscope.llm.tallies import unpack_entries, count_values
from hopscope.llm.tasks import require_worker_memory
from hopscope.llm.unigrams import train_unigram_model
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

SMALL_PREDICTORS = mixing.Predictors(orders=(1, 3), slot_bits=12)
UNTRAINED_START = mixing.Start.untrained(len(SMALL_PREDICTORS))


def tokens(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def to_normalized_bytes(text: str | None) -> bytes:
    return " ".join(tokens(text)).encode() + b"\n"


def iter_bit_contexts(text: bytes):
    """Yield (byte offset, weight set index, predictor contexts, bit) for each bit of the text."""
    padded = b" " * 8 + text
    for offset, byte in enumerate(text):
        history = padded[offset : offset + 8]
        depth = min(len(history.rpartition(b" ")[2]), 7)
        contexts = [
            int.from_bytes(history[-n:], "little")
            for n in (*SMALL_PREDICTORS.orders, depth + 1)
        ]
        slots = [
            context * int(GOLDEN_GAMMA) % 2**64 >> 64 - SMALL_PREDICTORS.slot_bits
            for context in contexts
        ]
        bits = f"{byte:08b}"
        for n, bit in enumerate(bits):
            xor_mask, prefix = (0, bits[:n]) if n < 4 else ((byte >> 4) + 1, bits[4:n])
            yield offset, (depth, n), [
                (k, s ^ xor_mask, prefix) for k, s in enumerate(slots)
            ], int(bit)


def reference_mixing_score(
    training: list[bytes], text: bytes, initial_params: mixing.Start
) -> float:
    """Return the code length in bits using a sequential coder that predicts P(1) before each bit."""
    counts = Counter(
        (node, bit)
        for train_text in training
        for _, _, nodes, bit in iter_bit_contexts(train_text)
        for node in nodes
    )

    def stretch(node) -> float:
        zeros, ones = (counts[node, bit] + mixing.PRIOR_COUNT for bit in (0, 1))
        return np.clip(round(12 * math.log(ones / zeros)), -127, 127) / 12

    def squash(log_odds: float) -> float:
        steps = round(np.clip(log_odds, -12, 12) * mixing.SQUASH_STEPS)
        return 1 / (1 + math.exp(-steps / mixing.SQUASH_STEPS))

    weights = np.moveaxis(initial_params.weights, 0, 2).copy()
    slope_deltas = initial_params.slopes - UNTRAINED_START.slopes
    weight_updates = np.zeros_like(weights)
    slope_updates = np.zeros(3)
    total_bits = 0.0
    for offset, gate, nodes, bit in iter_bit_contexts(text):
        inputs = np.array([stretch(node) for node in nodes])
        segments = np.clip(
            weights[gate] @ inputs, np.negative(mixing.KNOTS), mixing.KNOTS
        )
        prob_one = squash(segments[-1] + slope_deltas @ segments)
        total_bits -= math.log2(prob_one if bit else 1 - prob_one)
        slope_updates += mixing.REFINER_RATE * (bit - prob_one) * segments
        weight_updates[gate] += (
            mixing.MIXER_RATE * (bit - squash(segments[-1])) * inputs
        )
        if (offset + 1) % mixing.CHUNK == 0 and gate[1] == 7:
            for params, updates in (
                (weights, weight_updates),
                (slope_deltas, slope_updates),
            ):
                params += updates.clip(-mixing.MAX_STEP, mixing.MAX_STEP)
                updates[:] = 0
    return total_bits


def test_context_mixing_matches_bitwise_reference_coder(spark):
    training = [generate_text(seed) for seed in range(24)] + [None, "x" * 600]
    texts = [
        None,
        " \n",
        "ONE\ttwo É",
        generate_text(1),
        generate_text(99, 200),
        "x" * 254,
        "y" * 700,
    ]
    model = mixing.train_context_model(
        documents(spark, make_documents(*training)), SMALL_PREDICTORS
    )
    scores = collect_sorted_rows(
        model.score(documents(spark, make_documents(*texts))),
        "doc_id",
        "n_bytes",
        "bits",
    )
    training_bytes = [*map(to_normalized_bytes, training)]
    assert model.start.weights.std() > 0.01
    assert scores == [
        (
            n,
            len(text),
            pytest.approx(
                reference_mixing_score(training_bytes, text, model.start), abs=0.01
            ),
        )
        for n, text in enumerate(map(to_normalized_bytes, texts))
    ]


@pytest.fixture(scope="module")
def table() -> np.ndarray:
    counts = CellCounts(SMALL_PREDICTORS.cells)
    mixing.add_counts(
        [to_normalized_bytes(generate_text(seed)) for seed in range(200)],
        SMALL_PREDICTORS,
        counts,
    )
    return mixing.build_odds_table(
        next(counts.slices(SMALL_PREDICTORS.cells)).astype(np.uint64)
    )


@pytest.mark.parametrize("hot", [0, 32_767, 32_768, 65_535, 65_536, 1_000_000])
def test_cell_counts_stay_exact_past_16_bit_overflow(hot):
    rng = np.random.default_rng(hot)
    counts = CellCounts(64)
    batches = [
        np.full(hot, 16),
        rng.zipf(1.5, 300_000) % 15,
        np.full(hot, 63),
        np.full(hot, 16),
    ]
    for cells in batches:
        counts.add(cells)
    expected = np.bincount(np.concatenate(batches), minlength=64)
    assert np.concatenate([*counts.slices(16)]).tolist() == expected.tolist()


def test_odds_lookup_recovers_all_cells_from_even_cells():
    counts = np.random.default_rng(0).zipf(1.2, 4096).clip(max=10**12) - 1
    cells = np.arange(len(counts), dtype=np.uint32).reshape(2, -1)
    actual = mixing.look_up_odds(mixing.build_odds_table(counts), cells)
    assert actual.tobytes() == mixing.log_odds(counts).tobytes()


def test_next_byte_probabilities_sum_to_one(table):
    prefix = to_normalized_bytes(generate_text(500, 200))[:700]
    prefix_bits, *extended_bits = mixing.code_lengths(
        [prefix, *(prefix + bytes([n]) for n in range(256))],
        SMALL_PREDICTORS,
        table,
        UNTRAINED_START,
    )
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        1, abs=1e-3
    )


def test_held_out_text_beats_shuffled_text_and_online_learning_reduces_bits(
    table, monkeypatch
):
    held_out = generate_text(500, 2000)
    shuffled = "".join(Random(1).sample(held_out, len(held_out)))
    texts = mixing.texts_to_bytes(pa.array([held_out, shuffled]))
    adaptive_bits = mixing.code_lengths(texts, SMALL_PREDICTORS, table, UNTRAINED_START)
    assert adaptive_bits[0] < 2 * len(texts[0]) < 0.5 * adaptive_bits[1]
    monkeypatch.setattr(mixing, "MAX_STEP", 0)
    assert (
        adaptive_bits
        < mixing.code_lengths(texts, SMALL_PREDICTORS, table, UNTRAINED_START)
    ).all()


def test_fitted_initial_params_compress_short_held_out_texts_better(spark):
    train_df = documents(spark, make_documents(*map(generate_text, range(300))))
    held_out_df = documents(
        spark, make_documents(*(generate_text(seed, 20) for seed in range(500, 550)))
    )
    model = mixing.train_context_model(train_df, SMALL_PREDICTORS)
    fitted_bits, untrained_bits = (
        variant.score(held_out_df).groupBy().sum("bits").first()[0]
        for variant in (model, replace(model, start=UNTRAINED_START))
    )
    assert fitted_bits < 0.97 * untrained_bits


def fit_reference_start(training: list[bytes]) -> mixing.Start:
    """Fit initial mixer parameters that minimize the leave-one-out code length of all training bits."""
    samples = [sample[1:] for text in training for sample in iter_bit_contexts(text)]
    counts = Counter((node, bit) for _, nodes, bit in samples for node in nodes)

    def stretch(node, bit: int) -> float:
        same_count = counts[node, bit] - 1
        opposite_count = counts[node, 1 - bit]
        return round(
            12
            * math.log(
                (same_count + mixing.PRIOR_COUNT)
                / (opposite_count + mixing.PRIOR_COUNT)
            )
        )

    def fit(inputs: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights = prior.copy()
        for _ in range(60):
            errors = 1 / (1 + np.exp(inputs @ weights))
            hessian = inputs.T * errors * (1 - errors) @ inputs + 20 * np.eye(
                len(prior)
            )
            weights += (
                np.linalg.solve(hessian, errors @ inputs - 20 * (weights - prior)) / 4
            )
        return weights

    logits = (
        np.clip(
            [[stretch(n, bit) for n in nodes] for _, nodes, bit in samples], -127, 127
        )
        / 12
    )
    gates = np.array([gate for gate, _, _ in samples])
    weights = UNTRAINED_START.weights.copy()
    mixed_logits = np.empty(len(samples))
    for gate, bit in np.ndindex(mixing.GATES, 8):
        mask = (gates == (gate, bit)).all(axis=1)
        weights[:, gate, bit] = fit(logits[mask], weights[:, gate, bit])
        mixed_logits[mask] = logits[mask] @ weights[:, gate, bit]
    segments = mixed_logits[:, None].clip(np.negative(mixing.KNOTS), mixing.KNOTS)
    return mixing.Start(weights, fit(segments, UNTRAINED_START.slopes))


@pytest.mark.filterwarnings("error:the mixer's start")
@pytest.mark.parametrize(
    "training",
    [
        [generate_text(seed, 3) for seed in range(1200)],
        [generate_text(1, 900), generate_text(2, 900)],
        [
            None,
            "",
            " \n",
            "ONE\ttwo É \x00\x00 漢字",
            "x" * 5000,
            *[generate_text(3)] * 3,
        ],
    ],
    ids=["many", "long", "odd"],
)
def test_initial_params_are_fitted_on_all_training_bits(spark, training):
    actual = mixing.train_context_model(
        documents(spark, make_documents(*training)), SMALL_PREDICTORS
    ).start
    expected = fit_reference_start([*map(to_normalized_bytes, training)])
    assert actual.weights == pytest.approx(expected.weights, abs=0.002)
    assert actual.slopes == pytest.approx(expected.slopes, abs=0.002)


def test_newton_fit_converges_quickly_with_large_weights_and_correlated_inputs():
    rng = np.random.default_rng(0)
    true_weights = np.array([9.0, -8.0])
    inputs = rng.normal(0, 2, 500) + rng.normal(0, 0.05, (2, 500))
    inputs = np.hstack([inputs, -inputs])
    counts = 1e8 / (1 + np.exp(-true_weights @ inputs))
    fit = NewtonFit(np.full(2, 0.5))
    for _ in range(8):
        fit.advance(log_likelihood_derivatives(inputs, fit.weights @ inputs, counts))
    assert fit.rounded() == pytest.approx(true_weights, abs=0.002)


def test_count_values_is_exact_when_values_exceed_task_capacity(spark):
    def generate_values(batch):
        for row_id in batch["id"].to_pylist():
            yield row_id % 2, np.arange(1_200_000, dtype=np.uint64) % 1_100_000

    totals = np.zeros((2, 1_100_000), np.int64)
    value_counts = count_values(
        spark.range(0, 5, 1, 2), generate_values, buckets=3
    ).toArrow()
    for kind, entries in unpack_entries(value_counts.to_batches()):
        np.add.at(totals[kind], entries["value"], entries["count"])
    assert set(value_counts["bucket"].to_pylist()) == {0, 1, 2}
    assert (totals == np.outer([3, 2], np.repeat([2, 1], [100_000, 1_000_000]))).all()


def test_score_is_independent_of_other_scored_documents(spark, odd_docs):
    model = mixing.train_context_model(odd_docs, SMALL_PREDICTORS)
    batch_scores = collect_sorted_rows(model.score(odd_docs).filter("doc_id = 22"))
    assert (
        batch_scores
        == collect_sorted_rows(model.score(odd_docs.filter("doc_id = 22").limit(1))) * 3
    )


def test_untrained_model_scores_eight_bits_per_byte(odd_docs, no_docs):
    model = mixing.train_context_model(no_docs, SMALL_PREDICTORS)
    rates = [
        rate for (rate,) in collect_sorted_rows(model.score(odd_docs), "bits_per_byte")
    ]
    assert rates == pytest.approx([8] * len(EDGE_CASE_DOCUMENTS), abs=1e-3)


def reference_unigram_scores(training: list) -> list[tuple]:
    counts = Counter(token for _, text, _ in training for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = (
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts),
        )
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        for token_counts in [[counts[token] for token in tokens(text)]]
    )
    return [(*row[:3], pytest.approx(row[3])) for row in sort_rows(scores)]


@pytest.mark.parametrize("max_common", [0, 20])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    odd_docs, max_common
):
    model = train_unigram_model(odd_docs.filter("source = 'a'"), max_common=max_common)
    assert len(model.common.value) <= max_common
    expected = reference_unigram_scores(
        [row for row in EDGE_CASE_DOCUMENTS if row[2] == "a"]
    )
    scored_df = LanguageModel(
        mixing.train_context_model(odd_docs, SMALL_PREDICTORS), model
    ).score(odd_docs)
    assert (
        collect_sorted_rows(scored_df, "doc_id", "n_tokens", "n_known", "unigram_score")
        == expected
    )


@pytest.mark.parametrize("max_common", [0, 10, 1000])
def test_blended_score_interpolates_unigram_and_context_probabilities_per_word(
    spark, max_common
):
    training = [generate_text(1, 40), generate_text(2, 40), "x" * 70]
    texts = [
        None,
        generate_text(1, 45),
        generate_text(9, 10),
        f"{'x' * 70} {'z' * 300}",
    ]
    counts = Counter(token for text in training for token in tokens(text))

    def compute_expected_scores(text: str | None) -> tuple[float, float]:
        end, context_bits, blended_bits = 0, 0.0, 0.0
        for token in tokens(text):
            end += len(token.encode()) + 1
            prefix = to_normalized_bytes(text)[:end]
            bits = (
                reference_mixing_score(
                    [*map(to_normalized_bytes, training)], prefix, model.contexts.start
                )
                - context_bits
            )
            context_bits += bits
            if frequency := counts[token] / counts.total():
                blended_bits -= math.log2(0.25 * frequency + 0.75 * 2**-bits)
            else:
                blended_bits += bits - math.log2(0.75)
        return blended_bits, context_bits / end

    train_df = documents(spark, make_documents(*training))
    unigram_model = train_unigram_model(train_df, max_common=max_common)
    model = LanguageModel(
        mixing.train_context_model(train_df, SMALL_PREDICTORS),
        unigram_model,
        word_share=0.25,
    )
    scored_df = model.score(documents(spark, make_documents(*texts)))
    scored_df = scored_df.selectExpr(
        "*", "blended_bits_per_byte * bits / bits_per_byte as blended_bits"
    )
    assert collect_sorted_rows(
        scored_df, "doc_id", "blended_bits", "bits_per_byte"
    ) == [
        pytest.approx((n, *compute_expected_scores(text)), abs=0.005)
        for n, text in enumerate(texts)
    ]


def test_blended_model_learns_words_when_hash_tables_are_saturated(spark):
    def generate_docs(count: int):
        words_expr = (
            "transform(sequence(1, 100), n -> left(md5(string(100 * id + n)), 16))"
        )
        return spark.range(count).selectExpr(
            "id as doc_id", f"array_join({words_expr}, ' ') as text"
        )

    (row,) = (
        train_language_model(generate_docs(1000), SMALL_PREDICTORS)
        .score(generate_docs(1))
        .collect()
    )
    assert row.blended_bits_per_byte < 1.1 < 3.5 < row.bits_per_byte


def test_hash_tables_grow_with_corpus_size(spark):
    # Use synthetic words so that long contexts rarely repeat.
    words_expr = "transform(sequence(1, 100), n -> left(md5(string(100 * id + n)), 16))"
    docs = spark.range(0, 300, 1, 1).selectExpr(
        "id doc_id", f"array_join({words_expr}, ' ') text"
    )
    first_doc_df = docs.filter("doc_id = 0")
    small_model, large_model = (
        train_language_model(df).contexts for df in (first_doc_df, docs)
    )
    assert (small_model.predictors.slot_bits, large_model.predictors.slot_bits) == (
        18,
        20,
    )
    undersized_model = mixing.train_context_model(docs, small_model.predictors)
    untrained_params = mixing.Start.untrained(len(large_model.predictors))
    large_score, undersized_score = (
        replace(model, start=untrained_params).score(first_doc_df).first()
        for model in (large_model, undersized_model)
    )
    assert large_score.bits < 0.9 * undersized_score.bits


def test_table_growth_is_limited_only_by_memory_budget_and_warns_when_capped():
    assert mixing.Predictors().grown_for(1 << 23, 1 << 40).slot_bits == 24
    with pytest.warns(UserWarning, match="share their counts"):
        assert 4 * mixing.Predictors().grown_for(1 << 23, 300 << 20).cells == 256 << 20


def test_scores_are_independent_of_memory_and_partitioning_and_low_memory_raises(spark):
    def compute_scores(worker_memory: str, partitions: int) -> list[tuple]:
        conf.set("spark.executor.pyspark.memory", worker_memory)
        docs = documents(
            spark, make_documents(*map(generate_text, range(50))), partitions
        )
        return collect_sorted_rows(
            train_language_model(docs).score(docs), "doc_id", "bits"
        )

    conf = spark.sparkContext._jsc.sc().conf()
    try:
        assert compute_scores("256g", 1) == compute_scores("512g", 2)
        with pytest.raises(
            MemoryError, match="needs 64 MB and gets 32 MB; lower table_bytes"
        ):
            conf.set("spark.executor.pyspark.memory", "32m")
            require_worker_memory(
                spark, 4 * mixing.Predictors().cells, "lower table_bytes"
            )
    finally:
        conf.remove("spark.executor.pyspark.memory")


def test_empty_vocabulary_falls_back_to_context_model(odd_docs, no_docs):
    scored_df = train_language_model(no_docs, SMALL_PREDICTORS).score(odd_docs)
    expected = [pytest.approx((0, 8), abs=1e-3)] * len(EDGE_CASE_DOCUMENTS)
    assert collect_sorted_rows(scored_df, "n_known", "bits_per_byte") == expected


def test_report_excludes_held_out_documents_from_training(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    training = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] is not None and zlib.crc32(b"%d" % row[0]) % 10
    ]
    report = language_model_scores(spark, tmp_path).toArrow()
    base_scores = collect_sorted_rows(
        report, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert base_scores == reference_unigram_scores(training)
    assert (
        report["held_out"].to_pylist().count(False)
        == len(training)
        < len(EDGE_CASE_DOCUMENTS) - 2
    )
    assert set(report["train_tokens"].to_pylist()) == {
        sum(len(tokens(row[1])) for row in training)
    }
    reference_df = train_language_model(documents(spark, training)).score(odd_docs)
    expected = sorted(
        -bits * math.log10(2) for (bits,) in collect_sorted_rows(reference_df, "bits")
    )
    assert sorted(report["score"].to_pylist()) == pytest.approx(expected)
