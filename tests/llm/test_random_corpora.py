"""Compare query results on random synthetic corpora with pure Python reference implementations."""

import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from hopscope.llm import queries
from tests.llm.corpus import Document, documents, generate_text, split_words
from tests.support.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def corpus() -> list[Document]:
    """Generate a corpus with skewed source sizes, shared lines and duplicate texts."""
    rng, rows = Random(11), []
    shared_lines = [
        f"{generate_text(900 + n, rng.randint(2, 40))} page 7" for n in range(25)
    ]
    for doc_id in range(400):
        (source,) = rng.choices(
            ["web", "Wiki", "books", "é", "", None], [40, 9, 9, 3, 4, 9]
        )
        lines = [
            generate_text(rng.randrange(600), rng.randint(0, 60)),
            *rng.choices(shared_lines, k=doc_id % 3),
        ]
        lines = [
            rng.choice([line, line.upper(), line.replace("7", "12 ")]) for line in lines
        ]
        duplicate_text = rng.choice(rows)[1] if rows else None
        rows.append(
            (
                doc_id,
                rng.choices(["\n".join(lines), duplicate_text, None], [20, 3, 1])[0],
                source,
            )
        )
    return [*rows, (400, None, "web")]


@pytest.fixture(scope="module")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    documents(spark, corpus).write.parquet(f"{directory}/documents.parquet")
    return str(directory)


def reference_mix_targets(sizes: Counter) -> dict:
    sources = [*sorted(sizes.keys() - {None}), None]
    weights = {name: index % 3 + 1 for index, name in enumerate(sources)}
    capped = {}
    while True:
        scale = Fraction(sizes.total() - sum(capped.values()), sum(weights.values()))
        if not (
            over_cap := [
                name for name in weights if scale * weights[name] > 3 * sizes[name]
            ]
        ):
            return {name: capped.get(name) or scale * weights[name] for name in sources}
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def test_source_mix_matches_sequential_block_allocation(spark, corpus, corpus_dir):
    sizes = Counter()
    block_counts = Counter()
    quotas = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
    targets = reference_mix_targets(sizes)
    block_size = max(int(min(targets.values()) / 256), 1)
    num_blocks = round(sizes.total() / block_size)
    for shard in range(16):
        while block_counts.total() < num_blocks * (shard + 1) // 16:
            eligible = [
                name
                for name in targets
                if (block_counts[name] + 1) * block_size <= 3 * sizes[name]
            ]
            selected = max(
                eligible, key=lambda name: targets[name] / (2 * block_counts[name] + 1)
            )
            block_counts[selected] += 1
            quotas[selected, shard] += block_size

    allocated, sampled = Counter(), Counter()
    for row in queries.source_mix(spark, corpus_dir).collect():
        _, text, source = corpus[row.doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(float(targets[source]))
            and row.taken <= 3 * row.size
        )
        sampled[source] += row.taken
        for shard, word_count in (
            map(int, span.split(":")) for span in row.shard_words.split()
        ):
            allocated[source, shard] += word_count
    assert (
        sampled == {name: block_size * count for name, count in block_counts.items()}
        and allocated == quotas
    )


def test_quality_verdicts_account_for_frequent_lines(spark, corpus, corpus_dir):
    def normalize_lines(text: str | None) -> tuple:
        normalized = re.sub("[0-9]+", "0", (text or "").lower())
        return tuple(
            filter(None, (tuple(split_words(line)) for line in normalized.split("\n")))
        )

    docs_by_line, outcomes = defaultdict(set), set()
    for _, text, source in corpus:
        for line in normalize_lines(text):
            docs_by_line[source, line].add(normalize_lines(text))
    for row in queries.quality_verdicts(spark, corpus_dir).collect():
        _, text, source = corpus[row.doc_id]
        remaining_words = sum(
            len(line)
            for line in normalize_lines(text)
            if len(docs_by_line[source, line]) <= 5
        )
        meets_thresholds = remaining_words >= 10 and 100 * remaining_words >= 30 * len(
            split_words(text)
        )
        assert row.kept == (meets_thresholds and not row.base_failed)
        outcomes.add((row.base_failed, row.kept))
    assert len(outcomes) == 3


def test_null_text_is_treated_as_empty(spark, corpus_dir):
    counts_df = queries.token_counts(spark, corpus_dir).filter("doc_id = 400")
    shards_df = queries.document_shards(spark, corpus_dir).filter("doc_id = 400")
    assert collect_sorted_rows(counts_df, "n_bytes", "n_tokens") == [(0, 0)]
    assert collect_sorted_rows(shards_df, "size", "text_crc32") == [
        (1, zlib.crc32(b""))
    ]


def test_pipeline_distributes_repeated_documents_across_sequences(spark, corpus_dir):
    chunks_df = corpus_pipeline.run(spark, corpus_dir)
    starts = collect_sorted_rows(chunks_df.filter("start = 0"), "doc_id", "sequence_id")
    repeated = {
        doc_id
        for doc_id, count in Counter(row[0] for row in starts).items()
        if count > 1
    }
    repeated_in_sequence = {
        doc_id for (doc_id, _), count in Counter(starts).items() if count > 1
    }
    assert len(repeated) > 30 and len(repeated_in_sequence) <= len(repeated) // 20


def test_revisit_records_refer_to_first_page_with_same_payload(spark, tmp_path):
    rng = Random(5)
    expected = []
    first_id_by_payload = {}
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        *(generate_text(n, 9 + n) for n in range(20)),
    ]
    page_ids = rng.sample(range(999), 150)
    pages = [(n, f"http://example.org/{n}", rng.choice(payloads)) for n in page_ids]
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_rows(queries.archived_pages(spark, tmp_path)) == expected
