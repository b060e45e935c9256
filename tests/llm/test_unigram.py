import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stopgauge.llm import unigram
from stopgauge.llm.queries import PIECE_MODEL, tokenizer_file
from stopgauge.llm.trie import DoubleArrayTrie
from stopgauge.llm.unigram import UnigramModel, decode_pieces, encode_pieces
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    assert_handles_empty_input,
    documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_file(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces() -> dict[str, int]:
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    return {
        processor.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in range(259, len(processor))
    }


@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4).map(str.encode)),
    st.text("ab\x00ÿ").map(str.encode),
)
@settings(deadline=None)
def test_trie_finds_all_key_occurrences(keys, text):
    values = {key: index for index, key in enumerate(keys)}
    matches = DoubleArrayTrie.of(values).matches(
        np.frombuffer(text, np.uint8), np.arange(len(text), 0, -1)
    )
    expected = [
        (start, values[key])
        for key in keys
        for start in range(len(text))
        if text.startswith(key, start)
    ]
    assert sorted(pair for batch in matches for pair in zip(*batch)) == sorted(expected)


def test_encoding_prefers_highest_scoring_path_over_longest_match():
    surfaces = [bytes([byte]) for byte in range(256)] + [b" ab", b" a", b"bc", b"c"]
    small_model = UnigramModel(
        surfaces, {256: -1.0, 257: -2.0, 258: -2.0, 259: -4.0}, range(256)
    )
    assert small_model.encode(pa.array(["abc", "", "abé"])).to_pylist() == [
        [257, 258],
        [],
        [256, 0xC3, 0xA9],
    ]


def test_segmentation_score_is_optimal(model, pieces):
    texts = [
        generate_prose(1, 200),
        "  indented\tcode(x)    y ",
        "The international community 中文 😀𓀀",
        "a" * 300,
        "▁ ▁x",
    ]
    fallback_score = model.scores[3]
    for text, token_ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        prefixed_text, best_scores = f" {text}", [0.0]
        for end in range(1, len(prefixed_text) + 1):
            match_starts = [
                start
                for start in range(max(0, end - 32), end)
                if prefixed_text[start:end] in pieces
            ]
            best_scores.append(
                max(
                    [
                        best_scores[-1] + fallback_score,
                        *(
                            best_scores[i] + model.scores[pieces[prefixed_text[i:end]]]
                            for i in match_starts
                        ),
                    ]
                )
            )
        assert math.isclose(model.scores[token_ids].sum(), best_scores[-1])


def test_token_ids_are_unchanged_when_segment_exceeds_lattice_size(model, monkeypatch):
    texts = pa.array(["international" * 40, "a" * 333, " " * 99, generate_prose(3, 5)])
    expected = model.encode(texts)
    monkeypatch.setattr(unigram, "LATTICE_BYTES", 7)
    assert model.encode(texts).equals(expected)


def test_token_ids_are_compatible_with_sentencepiece(model):
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    texts = [generate_prose(2, 100), "two  spaces\n𓀀 "]
    assert processor.decode(model.encode(pa.array(texts)).to_pylist()) == texts
    assert (
        model.decode(pa.array(processor.encode(texts, add_bos=True, add_eos=True)))
        == texts
    )


@given(texts=st.lists(st.text(), max_size=4))
@settings(deadline=None)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))) == texts


def test_edge_case_rows_round_trip_on_spark(spark, model):
    result = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), model), model
    )
    expected = [(doc_id, text or "", bool(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(result.selectExpr("doc_id", "decoded", "n_tokens > 0"), expected)
    assert_preserves_extra_columns(result)
    assert_handles_empty_input(
        spark, lambda df: decode_pieces(encode_pieces(df, model), model)
    )


def test_decode_handles_nulls_and_invalid_utf8(spark, model):
    tokens_df = frame(
        spark, "token_ids array<int>", [(None,), ([None, 3 + ord("a")],), ([3 + 0xC3],)]
    )
    assert_same_rows(
        decode_pieces(tokens_df, model).select("decoded"), [("",), ("a",), ("�",)]
    )
