"""Quality filters for repetitive text and boilerplate lines, using built-in Spark functions.

Boilerplate such as menus, cookie notices and footers appears in many documents from the same host.
These lines are removed, and documents with too little remaining text are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hopscope.llm.columns import (
    ROW_KEY,
    WORD,
    bind_once,
    pack_row,
    unpack_row,
    text,
    words,
)
from hopscope.operators.skew import join_summary, join_lookup, with_join_hint
from hopscope.session import materialize_as_parquet

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "n_removed_lines", "n_removed_words")

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words are in repeated n-grams. A line is removed if it appears in
    more than ``max_line_documents`` documents from one host, regardless of the host's total count.
    A document is also rejected if line removal leaves fewer than ``min_words`` words, or less than
    ``min_left_percent`` of its original word count.
    """

    min_words: int = 10
    max_repeat_percent: float = 20
    max_line_documents: int = 5
    min_left_percent: float = 30


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, full-text :data:`METRIC_COLUMNS` and :data:`VERDICT_COLUMNS`.

    Lines are compared by their words, ignoring case and numeric values; lines with no words are
    always kept. Documents with identical lines are counted once, so duplicate documents and rows
    don't cause their own text to be flagged as boilerplate. A null ``host`` is treated as a
    separate host. Null or empty texts score 0 on every metric and fail. Values exactly at a
    threshold pass. Null ids pass through, empty input returns no rows, and other columns are
    ignored.
    """
    keyed_df = docs.select(*_keyed_text(host))
    return _evaluate_rules(keyed_df, rules).select(
        "doc_id", *METRIC_COLUMNS, *VERDICT_COLUMNS
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return documents that pass :func:`assess_quality`, with boilerplate removed from ``text``."""
    valid_df = _evaluate_rules(pack_row(docs, *_keyed_text(host)), rules).filter("kept")
    cleaned_df = valid_df.withColumn(
        "text", _remove_lines(col("row.text"), col("removed"))
    )
    return unpack_row(cleaned_df, ["text"])


def _keyed_text(host: Column | str) -> list[Column]:
    """Return key, host and text columns. The key includes the host, which affects the verdict."""
    return [
        col("doc_id").cast("bigint"),
        xxhash64(xxhash64(host), text()).alias("fingerprint"),
        xxhash64(host).alias("host"),
        text().alias("text"),
    ]


def _evaluate_rules(keyed_df: DataFrame, rules: QualityRules) -> DataFrame:
    # Use a generator so downstream filters don't recompute the metrics for every reference.
    metrics_df = keyed_df.select(
        "*", inline(array(_compute_text_metrics(col("text"))))
    ).drop("text")
    n_remaining = col("n_words") - col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    is_too_short = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_left_percent * col("n_words")
    )
    return (
        join_lookup(metrics_df, _find_lines_to_remove(keyed_df, rules), ROW_KEY, "left")
        .fillna({"n_removed_lines": 0, "n_removed_words": 0})
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & ~is_too_short)
    )


def _find_lines_to_remove(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line numbers, with line and word counts, for each affected document.

    Lines are hashed first to avoid shuffling their text.
    """

    def summarise_line(line: Column) -> Column:
        return bind_once(
            words(regexp_replace(lower(line), "[0-9]+", "0")),
            lambda tokens: struct(
                xxhash64(tokens).alias("line"), size(tokens).alias("words")
            ),
        )

    line_summaries = explode(
        array(transform(split("text", "\n"), summarise_line))
    ).alias("lines")
    lines = materialize_as_parquet(
        docs.select(*ROW_KEY, "host", line_summaries)
        .withColumn("content", expr("xxhash64(filter(lines, line -> line.words > 0))"))
        .selectExpr(
            *ROW_KEY, "host", "content", "posexplode(lines) as (number, described)"
        )
        .select(*ROW_KEY, "host", "content", "number", "described.*")
        .filter("words > 0")
    )
    boilerplate = (
        lines.groupBy("host", "line")
        .agg(expr("count(distinct content) as documents"))
        .filter(col("documents") > rules.max_line_documents)
    )
    removals = materialize_as_parquet(
        join_summary(
            lines, boilerplate.select("host", "line"), ["host", "line"], "semi"
        )
        .groupBy(*ROW_KEY)
        .agg(expr("collect_set(struct(number, words)) as lost"))
        .selectExpr(
            *ROW_KEY,
            "lost.number as removed",
            "bigint(size(lost)) as n_removed_lines",
            "aggregate(lost.words, 0L, (total, words) -> total + words) as n_removed_words",
        )
    )
    return with_join_hint(
        removals, removals.agg(F.sum("n_removed_lines")).first()[0] or 0
    )


def _remove_lines(text_col: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda idx: lines[idx]), "\n")

    return when(line_numbers.isNull(), text_col).otherwise(
        bind_once(split(text_col, "\n"), join_remaining)
    )


def _compute_text_metrics(text_col: Column) -> Column:
    lines = F.filter(split(text_col, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(tokens: Column) -> Column:
        metrics = (
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text_col, lit(_SYMBOL)),
            bind_once(lines, _count_duplicates),
            _count_repeated_words(tokens),
        )
        return struct(
            *(
                metric.cast("bigint").alias(name)
                for metric, name in zip(metrics, METRIC_COLUMNS)
            )
        )

    return bind_once(words(text_col), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts have no repeated n-grams, so a cheap hash check short-circuits that case.
    """
    starts = sequence(lit(0), size(tokens) - _WINDOW_WORDS)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(_WINDOW_WORDS)]

    def to_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(tokens, start)).alias("text"),
            start.alias("start"),
        )

    def find_repeats(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, idx + step)["text"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered(repeat_starts: Column) -> Column:
        spans = transform(
            repeat_starts,
            lambda start, idx: least(
                get(repeat_starts, idx + 1) - start, lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(spans, lit(0), lambda acc, span: acc + span)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(tokens, start)))
    return (
        when(size(tokens) <= _WINDOW_WORDS, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(transform(starts, to_struct)), find_repeats),
                count_covered,
            )
        )
    )
