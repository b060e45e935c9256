"""Compare report queries on the sample tables with brute-force reference implementations."""

import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stopgauge.llm import queries
from tests.compare import assert_same_rows
from tests.llm import by_hand
from tests.llm.by_hand import sha256


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def corpus(folder) -> list[tuple]:
    return sorted(read_rows(folder, "documents", "doc_id", "text"))


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_sentencepiece_round_trip(spark, folder, corpus):
    result = queries.sentencepiece_round_trip(spark, folder).select(
        "doc_id", "decoded_sha256", "round_trip"
    )
    assert_same_rows(result, [(doc_id, sha256(text), True) for doc_id, text in corpus])


def test_token_shards(spark, folder, corpus):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.WORD_TOKENIZER)))
    encoded_docs = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in corpus
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), start, token_ids in zip(corpus, starts, encoded_docs)
    ]
    assert_same_rows(queries.token_shards(spark, folder), expected)


def test_near_dedup(spark, folder, corpus):
    assert_same_rows(
        queries.near_dedup(spark, folder), by_hand.find_near_duplicate_groups(corpus, 2)
    )


def test_pii_surrogates(spark, folder, corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    replaced_texts = dict(
        queries.pii_surrogates(spark, folder, b"a made-up key")
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, text in corpus:
        assert not set(pii_pattern.findall(text)) & set(
            pii_pattern.findall(replaced_texts[doc_id])
        )
        assert pii_pattern.split(replaced_texts[doc_id]) == pii_pattern.split(text)


def test_quality_rules(spark, folder, corpus):
    result = queries.quality_rules(spark, folder).collect()
    expected = [
        (doc_id, *by_hand.compute_quality_metrics(text)) for doc_id, text in corpus
    ]
    assert_same_rows([row[:7] for row in result], expected)
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in result
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(label_matches) > 0.97


def test_decontamination(spark, folder, corpus):
    reference_rows = by_hand.contamination(
        corpus, read_rows(folder, "benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(items), sha256(",".join(items)), counts[-1] > 0)
        for *counts, items in reference_rows
    ]
    assert_same_rows(queries.decontamination(spark, folder).drop("n_near"), expected)


def test_line_dedup(spark, folder, corpus):
    expected = [
        (*counts, sha256(text))
        for *counts, text in by_hand.without_shared_lines(corpus)
    ]
    assert_same_rows(queries.line_dedup(spark, folder), expected)


def test_substring_dedup(spark, folder, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            corpus, by_hand.without_repeats(corpus, 200, keep_first=False)
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, folder), expected)
