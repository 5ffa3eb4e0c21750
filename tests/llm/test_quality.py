"""Test quality metrics against a reference implementation, and boilerplate removal on synthetic hosts."""

from collections import Counter
from random import Random

import pytest

from hopscope.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    assess_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    make_documents,
    generate_text,
    split_words,
)
from tests.support.comparing import collect_sorted_rows

FOOTER = "Page 12 of our made-up site"


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_chars = len("".join(words))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(2)
    parts = ["a ", "a ", "b ", "b ", "ab ", "#😀 ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        f"v w x y z {generate_text(1, n_filler_words)} v w x y z"
        for n_filler_words in (39, 40)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_documents(
            *texts,
            "a a a a a",
            "a a a a a a",
            generate_text(1, 9),
            generate_text(1, 10),
        ),
    ]
    actual = collect_sorted_rows(
        assess_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows
    )


@pytest.fixture(scope="module")
def hosts(spark):
    def make_host_rows(
        host: str | None, first_id: int, n_with_footer: int, n_without_footer: int = 0
    ) -> list:
        footers = [
            FOOTER,
            f" {FOOTER.upper()}\r",
            FOOTER.replace("12 ", "7\t"),
        ] * n_with_footer
        texts = [
            f"{generate_text(n)}\n\n{footers[n]}\nlast{'t' * n}"
            for n in range(n_with_footer)
        ]
        texts += [generate_text(1000 + n) for n in range(n_without_footer)]
        return [(first_id + n, text, host) for n, text in enumerate(texts)]

    short_rows = [
        (10, f"{FOOTER}\n{generate_text(20, 9)}", None),
        (11, f"{FOOTER}\n{generate_text(20, 10)}", None),
    ]
    duplicate_rows = [
        (300 + n, f"{generate_text(1)}\n{FOOTER}{' ' * n}", "copies") for n in range(20)
    ]
    rows = [
        *make_host_rows(None, 0, 4),
        *short_rows,
        short_rows[1],
        *make_host_rows("few", 100, 5),
        *duplicate_rows,
    ]
    return documents(
        spark,
        [
            *rows,
            *make_host_rows("large", 1000, 6, 594),
            *make_host_rows("smaller", 2000, 6, 593),
        ],
    )


def test_removes_lines_shared_by_many_distinct_documents_of_a_host(hosts, either_plan):
    assessed_df = assess_quality(hosts).filter("n_removed_lines > 0 or not kept")
    affected_ids = (0, 1, 2, 3, 10, 11, 11, *range(1000, 1006), *range(2000, 2006))
    assert collect_sorted_rows(
        assessed_df, "doc_id", "n_removed_lines", "n_removed_words", "kept"
    ) == [(doc_id, 1, 6, doc_id != 10) for doc_id in affected_ids]


@pytest.mark.parametrize("unrelated", [0, 2000])
def test_unrelated_documents_do_not_affect_boilerplate_removal(spark, unrelated):
    bodies = [generate_text(0, 9), *(generate_text(n) for n in range(1, 6))]
    unrelated_texts = [generate_text(1000 + n, 12) for n in range(unrelated)]
    docs = documents(
        spark,
        make_documents(*(f"{body}\n{FOOTER}" for body in bodies), *unrelated_texts),
    )
    assessed_df = assess_quality(docs).filter("n_removed_lines > 0 or not kept")
    assert collect_sorted_rows(assessed_df, "doc_id", "n_removed_lines", "kept") == [
        (n, 1, n > 0) for n in range(6)
    ]
    cleaned_df = apply_quality_rules(docs).filter("doc_id < 6")
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text") == list(enumerate(bodies))[1:]
    )


def test_rejects_documents_below_min_remaining_word_percent(hosts):
    for percent, rejected_ids in ((62.5, [10]), (63, [10, 11, 11])):
        assessed_df = assess_quality(hosts, QualityRules(min_left_percent=percent))
        assert collect_sorted_rows(assessed_df.filter("not kept"), "doc_id") == [
            (n,) for n in rejected_ids
        ]


def test_only_boilerplate_lines_are_removed_from_retained_documents(hosts):
    cleaned_df = apply_quality_rules(hosts)
    assert (
        cleaned_df.columns == hosts.columns and cleaned_df.count() == hosts.count() - 1
    )
    assert collect_sorted_rows(
        cleaned_df.filter("doc_id in (1, 11, 300)"), "doc_id", "text", "kept"
    ) == [
        (1, f"{generate_text(1)}\n\nlastt", "extra"),
        *[(11, generate_text(20, 10), "extra")] * 2,
        (300, f"{generate_text(1)}\n{FOOTER}", "extra"),
    ]
