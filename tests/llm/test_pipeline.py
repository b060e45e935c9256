from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    documents,
    generate_prose,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_lines string"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows: list[tuple]):
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
        )
        benchmark = make_arrow_table(
            "item_id long, text string", [(1, generate_prose(99, 12)), (2, None)]
        )
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_pipeline_applies_every_stage(run):
    footer = "This footer is in three documents."
    corpus = [
        (1, f"Home | News | Contact\n{generate_prose(1, 100)}"),
        (2, "spam " * 50),
        (3, None),
        (4, f"{generate_prose(4, 100)}\n{footer}"),
        (5, f"{footer}\n{generate_prose(5, 100)}"),
        (6, f"{generate_prose(6, 100)}\n{footer}"),
        (7, f"{generate_prose(4, 100)} One more."),
        (8, f"{generate_prose(8, 50)} {generate_prose(99, 12)}"),
        (9, generate_prose(9, 20_000)),
        (9, generate_prose(9, 20_000)),
        (None, generate_prose(10, 100)),
    ]
    result = run(
        [(doc_id, text, None, "web", None, "own", "own") for doc_id, text in corpus]
    )
    expected_texts = {n: generate_prose(n, 100) for n in (1, 4, 5)} | {
        6: corpus[5][1],
        9: corpus[8][1],
        None: corpus[10][1],
    }
    expected = [
        (doc_id, text, None, "web", len(text), "own", "own")
        for doc_id, text in expected_texts.items()
    ]
    encoded_df = result.filter("n_tokens = size(token_ids) AND n_tokens > 100")
    assert_same_rows(encoded_df.drop("token_ids", "n_tokens"), expected)


@pytest.mark.parametrize(
    ("name", "ids_lost"),
    [
        ("quality_rules", [9000, 9001, 9002, 9003, None, -9]),
        ("line_dedup", []),
        ("near_dedup", [9004]),
        ("decontamination", []),
        ("sentencepiece", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, data_root, name, ids_lost):
    input_df = documents(spark, EDGE_CASE_ROWS)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, input_df, str(data_root / "sf0.001")
    )
    assert result.drop("token_ids", "n_tokens").dtypes == input_df.dtypes
    ids = result.toArrow()["doc_id"].to_pylist()
    assert Counter(ids + ids_lost) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    assert_preserves_extra_columns(result)


def test_empty_table(run):
    assert run([]).isEmpty()
