"""Line-level quality filtering: remove low-quality lines, then filter documents by the fraction removed.

All metrics are computed per row with built-in Spark functions, so there is no shuffle. The most
expensive step is sorting the words of a single document.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    length,
    lit,
    regexp_count,
    size,
    split,
    transform,
    when,
)

from stopgauge.frames import with_column_no_pushdown
from stopgauge.llm.documents import (
    WHITESPACE,
    unwrap_documents,
    wrap_documents,
    input_text,
    rewrite_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]|:\s*+$"""
PUNCTUATION_RUN_PATTERN = r"[#*$%&<>!?~^=]{2,}"
MENU_SEPARATOR_PATTERN = r"[|›•·]"

# Lines consisting only of one of these phrases are treated as site navigation links.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines containing one of these phrases are treated as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_length: int = 160
    min_words_per_separator: int = 5
    min_words_per_punctuation_run: int = 3
    max_lost_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def fault(self, line: Column) -> Column:
        """Return the first rule that the line violates, or null if it passes. Blank lines always pass.

        ``navigation``   a menu of short items or a standalone link label
        ``boilerplate``  a short legal or technical notice
        ``punctuation``  no sentence terminator, or too many punctuation runs for its word count
        """

        def exceeds_density(pattern: str, min_words_per_match: int) -> Column:
            required_words = regexp_count(line, lit(pattern)) * min_words_per_match
            return line.rlike(pattern) & (
                regexp_count(line, lit(WORD_PATTERN)) < required_words
            )

        is_short = length(line) <= self.max_notice_length
        is_link = is_short & line.rlike(
            rf"(?iU)^\W*+{_alternation_pattern(self.navigation_phrases)}\W*+$"
        )
        is_boilerplate = is_short & line.rlike(
            rf"(?iU)\b{_alternation_pattern(self.boilerplate_phrases)}\b"
        )
        has_excess_punctuation = exceeds_density(
            PUNCTUATION_RUN_PATTERN, self.min_words_per_punctuation_run
        )
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(
                is_link
                | exceeds_density(MENU_SEPARATOR_PATTERN, self.min_words_per_separator),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(SENTENCE_END_PATTERN) | has_excess_punctuation,
                "punctuation",
            )
        )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add cleaned text, quality metrics and a ``kept`` flag to each document.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line), ``n_repeat_words`` (words covered by repeated n-grams) and
    ``base_failed`` (too few words or too many repeated words).

    Cleaning results: ``clean_text``, the number of lines removed by each rule (``n_navigation_lines``,
    ``n_boilerplate_lines``, ``n_punctuation_lines``) and ``removed_chars``. A document is kept unless
    ``base_failed`` is true or ``removed_chars`` is too large a fraction of its non-newline characters.

    Null or empty texts get zero counts and an empty ``clean_text``, and are not kept. Each row is
    evaluated independently, regardless of its ID. See the ``documents`` module for other edge cases.
    """
    line_chars = length(input_text()).cast("long") - (size("lines") - 1)
    non_blank_lines = F.filter("lines", lambda line: line.rlike(WORD_PATTERN))
    derived_columns = {
        "lines": split(input_text(), "\n"),
        "faults": transform("lines", lambda line: rules.fault(line)),
        "good_lines": F.expr("filter(lines, (line, i) -> faults[i] IS NULL)"),
        "words": array_remove(split(input_text(), f"[{WHITESPACE}]"), ""),
        **_repetition_columns(rules.repeat_window),
    }
    df = wrap_documents(documents)
    for name, expr in derived_columns.items():
        df = with_column_no_pushdown(df, name, expr)

    n_words = size("words").cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * col("repeated") > rules.max_repeat_percent * n_words
    )
    removed_chars = line_chars - length(concat_ws("", "good_lines"))
    return unwrap_documents(
        df,
        n_words=n_words,
        word_chars=length(concat_ws("", "words")).cast("long"),
        n_symbols=regexp_count(input_text(), lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(
            size(non_blank_lines) - size(array_distinct(non_blank_lines))
        ).cast("long"),
        n_repeat_words=col("repeated"),
        base_failed=base_failed,
        kept=~base_failed
        & (100 * removed_chars <= rules.max_lost_percent * line_chars),
        **{
            f"n_{rule}_lines": F.expr(
                f"bigint(size(filter(faults, fault -> fault = '{rule}')))"
            )
            for rule in ("navigation", "boilerplate", "punctuation")
        },
        removed_chars=removed_chars,
        clean_text=concat_ws("\n", "good_lines"),
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns and cleaned ``text``."""
    return rewrite_text(
        documents,
        lambda df: assess_quality(df, rules)
        .filter("kept")
        .withColumn("text", col("clean_text")),
    )


def _repetition_columns(ngram_size: int) -> dict[str, Column]:
    """Build the columns that compute ``repeated``, the number of ``words`` covered by repeated n-grams.

    Most texts have no repeated n-grams, so the sort is skipped when all n-gram hashes are distinct.
    Otherwise, the n-grams themselves are sorted to make duplicates adjacent.
    """
    ngram_sql = ", ".join(f"words[i + {offset}]" for offset in range(ngram_size))
    sql_by_column = {
        "starts": f"if(size(words) > {ngram_size}, sequence(0, size(words) - {ngram_size}), array())",
        "windows": f"""
            if(size(array_distinct(transform(starts, i -> xxhash64({ngram_sql})))) = size(starts),
               array(),
               sort_array(transform(starts, i -> struct(concat_ws(' ', {ngram_sql}) AS phrase, i AS start))))""",
        "repeats": """
            sort_array(filter(windows, (w, i) ->
                w.phrase = get(windows, i - 1).phrase OR w.phrase = get(windows, i + 1).phrase).start)""",
        "repeated": f"""
            aggregate(transform(repeats, (start, i) -> least({ngram_size}, start - get(repeats, i - 1))),
                      0L, (total, fresh) -> total + fresh)""",
    }
    return {name: F.expr(sql) for name, sql in sql_by_column.items()}


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
