"""Fuzz the text parsers against Python reference implementations on corrupted synthetic lines."""

import json
import re
from datetime import UTC, datetime
from fractions import Fraction
from random import Random

from hopscope.functions.dates import parse_timestamp_ntz
from hopscope.functions.numbers import parse_duration_ns
from hopscope.functions.text import split_quoted_fields
from hopscope.operators.columns import flatten_json
from hopscope.sources.logs import parse_chrony, parse_ping_logs
from hopscope.sources.readers import read_table
from hopscope.sources.tables import CLOCK_LOGS, PING_LOGS, PING_RUNS
from tests.support.building import make_chrony_line, make_clock_log, write_table
from tests.support.comparing import collect_sorted_rows

# Punctuation, plus non-ASCII digits, spaces and line terminators that permissive regexes accept.
NOISE = [*'0123456789.,+-:"[]{}\\ \t\rmnus', "٣", " ", " ", "9" * 18]


def generate_corrupted_texts(*seed_texts: str, count: int = 3000) -> list[str]:
    rng, texts = Random(5), list(seed_texts)
    while len(texts) < count:
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *NOISE])
                + text[position + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def texts_to_df(spark, data_dir, texts: list[str]):
    write_table(
        data_dir,
        PING_RUNS,
        [{"run_id": n, "note": text} for n, text in enumerate(texts)],
    )
    return read_table(spark, data_dir, PING_RUNS).select("run_id", "note")


def scaled(number: str, factor: int) -> int | None:
    value = int(Fraction(number) * factor)
    return value if -(2**63) <= value < 2**63 else None


def reference_parse_duration(text: str) -> int | None:
    match = re.fullmatch(r"([+-]?\d+(?:\.\d+)?)([num]?s)", text, re.ASCII)
    return match and scaled(
        match[1], {"ns": 1, "us": 10**3, "ms": 10**6, "s": 10**9}[match[2]]
    )


def reference_parse_time(text: str, format_masks: list[str]) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if re.sub("[0-9]", "9", text) in format_masks
            else None
        )
    except ValueError:
        return None


def test_parses_durations(spark, tmp_path):
    texts = generate_corrupted_texts(
        "+179us", "-0.000183s", "12.5ms", "9223372036854775807ns"
    )
    parsed_df = texts_to_df(spark, tmp_path, texts).select(
        "run_id", parse_duration_ns("note").alias("ns")
    )
    assert collect_sorted_rows(parsed_df) == list(
        enumerate(map(reference_parse_duration, texts))
    )


def test_parses_ntz_timestamps(spark, tmp_path):
    def reference_parse(text: str) -> datetime | None:
        timestamp = reference_parse_time(text, ["9999-99-99 99:99:99"])
        return timestamp if timestamp and 1900 <= timestamp.year <= 2199 else None

    texts = generate_corrupted_texts("2024-02-29 23:59:59", "1900-12-31 00:00:00")
    parsed_df = texts_to_df(spark, tmp_path, texts).select(
        "run_id", parse_timestamp_ntz("note").alias("at")
    )
    assert collect_sorted_rows(parsed_df) == list(
        enumerate(map(reference_parse, texts))
    )


def test_splits_quoted_csv_fields(spark, tmp_path):
    def reference_split(record: str) -> list[str]:
        fields, in_quotes = [""], False
        for character in record:
            in_quotes ^= character == '"'
            if character == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        return fields

    texts = [
        *generate_corrupted_texts('0,"Nov 6, 2023",,a"b"c,""'),
        '"x",' * 50_000,
        'a"b"' * 50_000,
    ]
    parsed_df = texts_to_df(spark, tmp_path, texts).select(
        "run_id", split_quoted_fields("note").alias("fields")
    )
    assert collect_sorted_rows(parsed_df) == list(
        enumerate(map(reference_split, texts))
    )


def test_flattens_json_objects(spark, tmp_path):
    def reference_flatten(text: str) -> tuple:
        try:
            entries = json.loads(text)
        except ValueError:
            return None, None
        return entries.get("band"), len(entries)

    texts = generate_corrupted_texts(
        '{"band": "b\\u00e9\\"", "n": [1, {}]}', '{"band": "", "size": null}'
    )
    flattened_df = flatten_json(
        texts_to_df(spark, tmp_path, texts), "note", ["band"]
    ).drop("note")
    assert collect_sorted_rows(flattened_df) == [
        (n, *reference_flatten(text)) for n, text in enumerate(texts)
    ]


def test_parses_chrony_lines(spark, tmp_path):
    lines = generate_corrupted_texts(make_chrony_line("2024-10-21T13:19:55-04:00"))
    expected = []
    for line_no, line in enumerate(lines, start=1):
        tokens = re.findall(r"[^ \t]+", line.removesuffix("\r"))
        timestamp = reference_parse_time(
            tokens[0], [f"9999-99-99T99:99:99{sign}99:99" for sign in "+-"]
        )
        is_valid_offset = tokens[0][-5:] <= "18:00" and tokens[0][-2:] < "60"
        if len(tokens) >= 11 and timestamp and is_valid_offset:
            bracketed = line.partition("[")[2].rpartition("]")[0].strip(" ")
            durations = map(
                reference_parse_duration, (tokens[7], bracketed, tokens[-1])
            )
            expected.append((line_no, timestamp.astimezone(UTC), *durations))
    write_table(tmp_path, CLOCK_LOGS, [make_clock_log(1, *lines, "")])
    samples_df = parse_chrony(read_table(spark, tmp_path, CLOCK_LOGS))
    assert (
        collect_sorted_rows(
            samples_df, "line_no", "ts", "offset_ns", "offset2_ns", "error_ns"
        )
        == expected
    )


def test_parses_ping_lines(spark, tmp_path):
    lines = generate_corrupted_texts(
        "ttl=62 time=43.1 ms", "time=1 ms time=2 ms (DUP!)"
    )
    expected = []
    for line_no, line in enumerate(lines, start=1):
        rtt_text = ["", *re.findall(r"time=([0-9.]*) ms", line)][-1]
        if (
            rtt_text.strip(".")
            and rtt_text.count(".") < 2
            and scaled(rtt_text, 10**6) is not None
        ):
            expected.append((line_no, scaled(rtt_text, 10**6)))
    write_table(
        tmp_path, PING_LOGS, [{"log_id": 1, "experiment": 1, "body": "\n".join(lines)}]
    )
    replies_df = parse_ping_logs(read_table(spark, tmp_path, PING_LOGS))
    assert collect_sorted_rows(replies_df, "line_no", "rtt_ns") == expected
