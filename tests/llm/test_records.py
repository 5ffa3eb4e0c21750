"""Test token record round trips, shuffled reads and corruption detection."""

import io
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hopscope.llm import records
from hopscope.llm.tasks import atomic_write
from hopscope.llm.tokenizing import ID_TYPE, vocabulary_file
from hopscope.session import default_settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, make_documents
from tests.support.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return vocabulary_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def folder(spark, odd_docs, vocabulary, tmp_path_factory) -> str:
    output_dir = f"{tmp_path_factory.mktemp('records')}/with space"
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records.write_records(odd_docs, output_dir, vocabulary, end_id=2)
    return output_dir


def test_frame_matches_documented_layout():
    def masked_crc(data: bytes) -> int:
        crc = f"{zlib.crc32(data):032b}"
        return (int(crc[-15:] + crc[:-15], 2) + 0xA282EAD8) % 2**32

    expected = struct.pack(
        "<QI3sI", 3, masked_crc(struct.pack("<Q", 3)), b"abc", masked_crc(b"abc")
    )
    assert records.encode_frame(b"abc") == expected


def test_detects_every_bit_flip_and_truncation():
    frame = records.encode_frame(b"payload")
    frame_bits = int.from_bytes(frame)
    flipped = [
        (frame_bits ^ 1 << bit).to_bytes(len(frame)) for bit in range(8 * len(frame))
    ]
    for corrupted in (*flipped, *(frame[:end] for end in range(1, len(frame)))):
        with pytest.raises(records.CorruptRecordError):
            records.read_frame(io.BytesIO(corrupted))


def test_token_ids_round_trip_in_document_order(spark, folder, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 2], ID_TYPE).tobytes())
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    actual = records.read_records(spark, folder).toArrow()
    assert collect_sorted_rows(actual, "doc_id", "token_ids") == sort_rows(expected)
    starts, counts, doc_ids = zip(
        *collect_sorted_rows(actual, "start", "n_tokens", "doc_id")
    )
    assert starts == (0, *accumulate(counts[:-1]))
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_rows(expected)]
    assert len(list(Path(folder, "data").iterdir())) > 3


def test_index_supports_random_access_and_seeded_shuffles(spark, folder):
    records_df = records.read_records(spark, folder)
    fetched_df = records.fetch_records(
        records.read_index(spark, folder).filter("doc_id = 21"), folder
    )
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(
        records_df.filter("doc_id = 21")
    )
    shuffled, same_seed, other_seed = (
        records.read_shuffled(spark, folder, seed).toArrow() for seed in (1, 1, 2)
    )
    assert (
        collect_sorted_rows(shuffled)
        == collect_sorted_rows(other_seed)
        == collect_sorted_rows(records_df)
    )
    assert shuffled["start"] == same_seed["start"] != other_seed["start"]


def test_detects_truncation_at_record_boundary(spark, vocabulary, tmp_path):
    records.write_records(
        documents(spark, make_documents("", "")), f"{tmp_path}/out", vocabulary, 2
    )
    (file,) = (tmp_path / "out/data").iterdir()
    file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    with pytest.raises(PythonException, match="holds 1 of 2 records"):
        records.read_records(spark, f"{tmp_path}/out").collect()


@pytest.mark.parametrize(("end_id", "width"), [(65_535, 2), (65_536, 4)])
def test_token_ids_use_two_bytes_when_they_fit(
    spark, vocabulary, tmp_path, end_id, width
):
    records.write_records(
        documents(spark, make_documents("a")), f"{tmp_path}/out", vocabulary, end_id
    )
    (file,) = (tmp_path / "out/data").iterdir()
    assert file.stat().st_size == 26 + 2 * width
    ((ids,),) = collect_sorted_rows(
        records.read_records(spark, f"{tmp_path}/out"), "token_ids"
    )
    assert np.frombuffer(ids, ID_TYPE).tolist() == [320, end_id]


def test_write_fails_if_output_exists(odd_docs, folder, vocabulary):
    with pytest.raises(FileExistsError):
        records.write_records(odd_docs, folder, vocabulary, 2)


def test_failed_atomic_write_leaves_no_visible_partial_file(tmp_path):
    with pytest.raises(InterruptedError), atomic_write(
        tmp_path.as_uri(), "part"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    for _ in range(2):
        with atomic_write(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
