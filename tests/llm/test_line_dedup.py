from stopgauge.llm.line_dedup import remove_shared_lines
from tests.compare import assert_same_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    assert_handles_empty_input,
    documents,
)

FOOTER = "Twenty code points é"


def test_shared_line_is_kept_only_for_max_doc_id(spark):
    short_line = FOOTER[1:]
    infrequent_line = "A line in just two documents"
    corpus = [
        (1, f"{FOOTER}\n{short_line}\n{infrequent_line}\n{infrequent_line}"),
        (
            2,
            f"one\n \t{FOOTER.replace('code', 'CODE')}\r\n\n{short_line}\n{infrequent_line}",
        ),
        (3, FOOTER),
        (7, f"{FOOTER}\n{short_line}\n{FOOTER}\n"),
        (8, FOOTER.upper()),
        (None, FOOTER),
    ]
    result = remove_shared_lines(documents(spark, corpus)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )
    expected = [
        (1, 4, 1, f"{short_line}\n{infrequent_line}\n{infrequent_line}"),
        (2, 5, 1, f"one\n\n{short_line}\n{infrequent_line}"),
        (3, 1, 1, ""),
        (7, 4, 0, corpus[3][1]),
        (8, 1, 0, FOOTER.upper()),
        (None, 1, 1, ""),
    ]
    assert_same_rows(result, expected)


def test_handles_edge_cases_and_high_frequency_line(spark):
    corpus = [
        *EDGE_CASE_ROWS,
        *(
            (n // 2, f"{FOOTER}\nline {n % 7} of a few more words\n{n // 4}")
            for n in range(200)
        ),
    ]
    corpus += [(500, "\n".join([FOOTER, "kept"] * 20_000)), (501, FOOTER)]
    corpus += [(502, "the same row three times over")] * 3
    result = remove_shared_lines(documents(spark, corpus))
    assert_same_rows(
        result.select("doc_id", "n_lines", "n_dropped", "text"),
        by_hand.without_shared_lines(corpus),
    )
    assert_preserves_extra_columns(result)


def test_empty_table(spark):
    assert_handles_empty_input(spark, remove_shared_lines)
