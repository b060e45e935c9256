from pyspark.sql.functions import col, lit

from stopgauge.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm import by_hand, corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# These lines are synthetic test data.
EXPECTED_FAILURE_REASONS = {
    "A plain sentence.": None,
    "She said “go.” And then a tail without a mark": None,
    "The steps are:\r": None,
    "这是一个句子。": None,
    " \t": None,
    "The sign | stands for a pipe in every shell.": None,
    "Home | News | About us.": "navigation",
    "» Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "a heading with 3.5 in it": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
}


def test_each_line_rule(spark):
    lines_df = frame(
        spark, "line string", [(line,) for line in EXPECTED_FAILURE_REASONS]
    )
    assert (
        dict(lines_df.select("line", QualityRules().fault(col("line"))).collect())
        == EXPECTED_FAILURE_REASONS
    )


def test_metrics_match_brute_force(spark):
    text_at_repeat_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    corpus = [
        *EDGE_CASE_ROWS,
        *((n, generate_prose(n, 10 * n, vocabulary=4)) for n in range(30)),
    ]
    corpus += [
        (40, "a a a a a"),
        (41, "a a a a a a"),
        (42, "x\n\nx\n \n \nx \n#<é>"),
        (43, "ha " * 50_000),
    ]
    corpus += [
        (44, text_at_repeat_threshold),
        (45, text_at_repeat_threshold.removesuffix(" 39")),
    ]
    result = assess_quality(documents(spark, corpus))
    expected = [
        (doc_id, *by_hand.compute_quality_metrics(text)) for doc_id, text in corpus
    ]
    assert [row[-1] for row in expected[-2:]] == [False, True]
    assert_same_rows(result.select("doc_id", *METRIC_COLUMNS), expected)
    assert result.filter("kept AND base_failed OR kept IS NULL").isEmpty()
    corpora.assert_preserves_extra_columns(result)
    corpora.assert_no_python_udfs(result)


def test_document_is_dropped_when_removed_text_exceeds_threshold(spark):
    valid_line = "One two three four five six seven eight nine ten and eleven."
    assert len(valid_line) == 60
    corpus = [
        (1, f"{valid_line}\n{'x' * 40}"),
        (2, f"{'x' * 41}\n{valid_line}"),
        (3, generate_prose(1, 300)),
        (4, "Too short."),
        (5, None),
    ]
    input_df = documents(spark, corpus).withColumn("kept", lit("own"))
    result = filter_by_quality(input_df)
    assert result.columns == input_df.columns
    assert_same_rows(
        result.select("doc_id", "text", "kept"),
        [(1, valid_line, "own"), (3, generate_prose(1, 300), "own")],
    )


def test_empty_table(spark):
    corpora.assert_handles_empty_input(spark, assess_quality)
