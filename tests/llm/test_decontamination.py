import pytest

from stopgauge.llm.decontamination import drop_contaminated, find_contamination
from stopgauge.llm.phrase_index import build_index, find_phrases
from stopgauge.sources.scratch import MAX_BROADCAST_BYTES
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm import by_hand, corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose

ITEMS_SCHEMA = "item_id long, text string"
BENCHMARK = [
    (2, generate_prose(1, 40)),
    (10, generate_prose(1, 15)),
    (10, "Two Words"),
    (11, "solo"),
    (12, "la " * 12),
    (13, generate_prose(2, 200, vocabulary=2)),
    (None, generate_prose(3, 12)),
    (14, None),
    (15, "?!"),
    (16, "É x"),
    (17, generate_prose(900, 11)),
]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_hits_match_brute_force(spark, max_broadcast_bytes):
    leaked_words = generate_prose(1, 40).split()
    texts = [
        f"{generate_prose(50 + n, 55 + n)} {'_'.join(leaked_words[n : 2 * n + 7])}, more"
        for n in range(12)
    ]
    texts += [
        "two, WORDS solo",
        "two other words",
        "la " * 9,
        "la " * 3000,
        generate_prose(3, 10),
        "é x",
        "É X",
    ]
    corpus = [
        *enumerate(
            texts + [generate_prose(n, 90, vocabulary=2) for n in range(20, 30)]
        ),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = frame(spark, ITEMS_SCHEMA, BENCHMARK)
    result = find_contamination(
        documents(spark, corpus), benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [(*row, row[2] > 0) for row in by_hand.contamination(corpus, BENCHMARK)]
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "items", "contaminated"), expected
    )
    corpora.assert_preserves_extra_columns(result)
    corpora.assert_no_python_udfs(result)


def test_phrase_search_matches_within_slop(spark):
    texts = [
        "x rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b x x c d",
        "b c d b c d",
    ]
    index = build_index(documents(spark, list(enumerate(texts))))
    phrases_df = frame(
        spark,
        "phrase long, terms array<string>",
        [(7, ["rare", "b", "c", "d"]), (8, ["b", "absent"])],
    )
    matches_df = find_phrases(index, phrases_df, slop=1).select(
        "doc", "phrase", "start", "exact"
    )
    assert_same_rows(matches_df, [(0, 7, 1, True), (1, 7, 0, False), (2, 7, 0, False)])


def test_only_contaminated_rows_are_dropped(spark):
    corpus = [
        (1, generate_prose(1, 10)),
        (1, generate_prose(1, 9)),
        (2, None),
        (None, "solo"),
        (3, "clean"),
        (3, "clean"),
    ]
    result = drop_contaminated(
        documents(spark, corpus), frame(spark, ITEMS_SCHEMA, BENCHMARK)
    )
    assert_same_rows(
        result.select("doc_id", "text"), [corpus[1], corpus[2], *corpus[4:]]
    )


def test_empty_tables(spark):
    corpora.assert_handles_empty_input(
        spark, lambda df: find_contamination(df, frame(spark, ITEMS_SCHEMA, BENCHMARK))
    )
    result = find_contamination(
        documents(spark, [(1, "two words")]), frame(spark, ITEMS_SCHEMA, [])
    )
    assert_same_rows(result.select("n_words", "contaminated"), [(2, False)])
