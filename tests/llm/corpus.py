"""Small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hopscope.session import materialize_as_parquet

Document = tuple[int | None, str | None, str | None]

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use or add, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "fingerprint",
        "kept",
        "size",
        "start",
        "shard",
        "Slot",
        "count",
        "host",
        "block",
    ),
    *(
        "position",
        "arc",
        "weight",
        "key",
        "lane",
        "file",
        "prefix_counts",
        "removed",
        "a.`b",
    ),
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "ix",
    "pol",
    "un",
    "qua",
    "zet",
)


def generate_text(seed: int, length: int = 60) -> str:
    """Generate a deterministic text of ``length`` synthetic words."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    " leading and trailing ",
    "ÉCOLE École école Σ İ ß e\u0301 \u0301x",
    "no\xa0break\u2003em\u3000wide \x85 next\x1c\x00 \xa0  end",
    "漢字だけの文。😀 👩\u200d🔬 ▁mark▁ \ufffd \uffff",
    "<|endoftext|> a<|startoftext|>b </s> <s> <0x0A> it's they'LL, ok.,. 3.14",
    "a\n\n\n  b   \n c\r\n" + " " * 40 + "d",
    "x" * 3000,
    "again " * 700,
)

# Edge-case texts, a very long text, nulls in every column, a duplicate id, and duplicate rows.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), generate_text(1), "b"),
    (2**63 - 1, generate_text(2, 30_000), "a"),
    (20, generate_text(3), None),
    (None, generate_text(4), "a"),
    (None, None, None),
    (21, generate_text(5), "a"),
    (21, generate_text(6), ""),
    *[(22, generate_text(7), "b")] * 3,
    (23, generate_text(7), "É"),
]


def documents(
    spark: SparkSession, rows: list[Document], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``rows``, with an extra column for each of :data:`CLASHING_NAMES`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return materialize_as_parquet(spark.createDataFrame(table).repartition(partitions))


def make_documents(*texts: str | None, source: str = "a") -> list[Document]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
