import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopgauge.errors import MalformedFileError
from stopgauge.llm.queries import WORD_TOKENIZER, tokenizer_file
from stopgauge.llm.seekable import SeekableReader, SeekableWriter
from stopgauge.llm.text_encoder import TextEncoder
from stopgauge.llm.token_shards import read_token_shards, write_token_shards
from stopgauge.session import temporary_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, id_order, generate_prose

CHARACTERS = st.sampled_from(
    " \n\xa0\u2003'sre.,!Σİệ한\u0301\u0323\u1100\u1161"
) | st.characters(codec="utf-8")
RECORDS = [b"first" * 50, b"", bytes(range(256))]


def make_seekable_file() -> bytes:
    writer = SeekableWriter(stream := io.BytesIO())
    for key, record in zip((-1, 5, 2**40), RECORDS):
        writer.add(key, record)
    writer.finish()
    return stream.getvalue()


def test_standard_zstd_decoder_reads_seekable_file():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_seekable_file(), read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(RECORDS)
    assert make_seekable_file().endswith(bytes.fromhex("04000000 80 b1ea928f"))


def test_corruption_is_detected_only_in_accessed_frames():
    # Simulate corruption by swapping two bytes.
    corrupted = make_seekable_file().replace(bytes([100, 101]), bytes([101, 100]))
    reader = SeekableReader(io.BytesIO(corrupted), "shard")
    assert reader.keys.tolist() == [-1, 5, 2**40]
    assert list(reader.records(np.array([0, 1]))) == RECORDS[:2]
    with pytest.raises(MalformedFileError, match="frame 2 fails its checksum"):
        list(reader.records(np.array([2])))
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(MalformedFileError):
            SeekableReader(io.BytesIO(truncated), "shard")


@pytest.fixture(scope="module")
def word_tokenizer() -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = tokenizer_file(WORD_TOKENIZER).read_text()
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


@given(texts=st.lists(st.text(CHARACTERS)))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    reference_tokenizer, encoder = word_tokenizer
    assert encoder.by_word
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_shards_store_full_text_token_ids_in_doc_id_order(
    spark, tmp_path, name, end_id
):
    corpus = [
        *EDGE_CASE_ROWS,
        *((-3 * n, generate_prose(n, 30)) for n in range(4, 60)),
        (1, "It's <|endoftext|>12 ́x\x1c's"),
    ]
    folder = f"{tmp_path}/my tokens"
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            documents(spark, corpus),
            folder,
            tokenizer_file(name),
            end_id,
            documents_per_shard=7,
        )
    (tmp_path / "my tokens/shards/lost-attempt.zst").write_bytes(b"half a file")

    rows = sorted(read_token_shards(spark, folder).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in corpus
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in corpus), key=id_order
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.token_ids) for row in rows)
    )
    filtered_df = read_token_shards(spark, folder, doc_ids=[9005, -30, 77])
    assert_same_rows(filtered_df, [row for row in rows if row.doc_id in (9005, -30)])


def test_empty_table_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    write_args = (
        documents(spark, []),
        f"{tmp_path}/tokens",
        tokenizer_file(WORD_TOKENIZER),
        2,
    )
    write_token_shards(*write_args)
    assert read_token_shards(spark, f"{tmp_path}/tokens").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(*write_args)
