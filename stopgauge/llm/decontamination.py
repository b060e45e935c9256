"""Detect benchmark passages that have leaked into a training corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    transform,
)

from stopgauge.frames import with_column_no_pushdown
from stopgauge.llm.documents import (
    DOC_KEY,
    ascii_lower,
    unwrap_documents,
    wrap_documents,
    join_document_results,
)
from stopgauge.llm.intermediates import store
from stopgauge.llm.phrase_index import build_index, find_phrases, tokenize_words
from stopgauge.sources.scratch import MAX_BROADCAST_BYTES, release


def build_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Materialize each distinct n-gram of ``window`` words with its ``phrase`` id, ``terms`` and ``items``.

    An item shorter than ``window`` words produces one phrase, and an item with no words produces none.
    """
    terms = transform(tokenize_words(col("text")), lambda word: ascii_lower(word))
    items = with_column_no_pushdown(
        benchmark.selectExpr("string(item_id) AS item", "text"), "words", terms
    )
    ngrams_sql = f"transform(sequence(1, greatest(1, size(words) - {window - 1})), i -> slice(words, i, {window}))"
    return store(
        items.filter("size(words) > 0")
        .selectExpr("item", f"explode({ngrams_sql}) AS terms")
        .groupBy("terms")
        .agg(collect_set("item").alias("items"))
        .withColumn("phrase", monotonically_increasing_id()),
        "phrases",
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    ``n_words`` is the document's word count, and ``n_hit`` counts the words covered by an exact match of
    a benchmark phrase. ``items`` lists the ids of the items with an exact match as sorted strings, and
    ``contaminated`` is true if there is any exact match. ``n_near`` counts the additional proximity
    matches, whose words are up to ``slop`` positions off, for example after a light edit.

    In both tables, a null text has no words. An item with a null id counts as contamination but is not
    listed, and duplicate item ids are listed once. See the ``documents`` module for other edge cases.
    """
    index = build_index(documents)
    phrases = build_benchmark_phrases(benchmark, window)
    matches = find_phrases(index, phrases, slop, max_broadcast_bytes).join(
        phrases, "phrase"
    )
    matches_by_document = matches.groupBy(*DOC_KEY).agg(
        expr(
            "collect_set(sequence(start, start + length - 1)) FILTER (WHERE exact) AS runs"
        ),
        expr("collect_set(items) FILTER (WHERE exact) AS items"),
        expr("count_if(NOT exact) AS n_near"),
    )
    contamination_stats = store(
        index.postings.filter("position = 0")
        .select(*DOC_KEY, "n_words")
        .distinct()
        .join(matches_by_document, DOC_KEY, "left")
        .selectExpr(
            *DOC_KEY,
            "n_words",
            "n_near",
            "array_size(array_distinct(flatten(runs))) AS n_hit",
            "sort_array(array_distinct(flatten(items))) AS items",
        ),
        "contamination",
    )
    release(index.postings)
    return unwrap_documents(
        join_document_results(documents, contamination_stats),
        **{
            name: coalesce(name, lit(0)).cast("long")
            for name in ("n_words", "n_hit", "n_near")
        },
        items=coalesce("items", array()),
        contaminated=coalesce("n_hit", lit(0)) > 0,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents with an exact match of any benchmark phrase, leaving the other rows unchanged."""
    index = build_index(documents)
    phrases = build_benchmark_phrases(benchmark, window)
    contaminated_keys = find_phrases(index, phrases).select(*DOC_KEY).hint("merge")
    release(index.postings)
    return unwrap_documents(
        wrap_documents(documents).join(contaminated_keys, DOC_KEY, "left_anti")
    )
