"""A positional inverted index over a corpus, with phrase and proximity search."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    expr,
    posexplode,
    size,
    sort_array,
    split,
    struct,
)

from stopgauge.frames import prepare_skew_join, with_column_no_pushdown
from stopgauge.llm.documents import DOC_KEY, ascii_lower, select_keyed_texts
from stopgauge.llm.intermediates import store
from stopgauge.sources.scratch import MAX_BROADCAST_BYTES, materialize_lookup, release

# Matches any non-alphanumeric ASCII character.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORDS_PER_CELL = 64

# Size the Parquet dictionary to hold a file's whole vocabulary, so a posting takes about four bytes.
_INDEX_WRITE_OPTIONS = {
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.block.size": str(32 << 20),
}


def tokenize_words(text: Column) -> Column:
    """Split a text into words, preserving order and case."""
    return array_remove(split(text, SEPARATOR_PATTERN), "")


@dataclass(frozen=True)
class PositionalIndex:
    """The indexed ``texts`` and their materialized ``postings``.

    There is one posting per word occurrence, with ``DOC_KEY``, ``n_words``, ``position`` and ``term``.
    """

    texts: DataFrame
    postings: DataFrame


def build_index(documents: DataFrame) -> PositionalIndex:
    """Index every word of a corpus, with ASCII letters lowercased. The index is reusable across searches.

    Postings keep the partitioning of their documents, so the build needs no shuffle and a frequent term
    is spread across all files.
    """
    texts = select_keyed_texts(documents)
    return PositionalIndex(
        texts, store(_build_postings(texts), "postings", _INDEX_WRITE_OPTIONS)
    )


def find_phrases(
    index: PositionalIndex,
    phrases: DataFrame,
    slop: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find all matches of ``phrases``, each with a unique ``phrase`` id and a non-empty array of ``terms``.

    A match is anchored on an occurrence of the phrase's rarest term, with every other term within
    ``slop`` words of its expected position. Each result row has ``DOC_KEY``, ``phrase``, the ``start``
    implied by the anchor, the phrase's ``length``, and ``exact``, which is true if every term is at its
    expected position.

    The posting lists of the two rarest terms are intersected first, once for all phrases that share them.
    Posting lists of common terms are several times the size of the texts, so they are never shuffled in
    full. Instead, they are rebuilt for just the remaining candidate documents.
    """

    def filter_postings(
        query_terms: DataFrame, postings: DataFrame = index.postings
    ) -> DataFrame:
        return postings.join(
            materialize_lookup(query_terms.distinct(), "terms", max_broadcast_bytes),
            "term",
            "left_semi",
        )

    terms = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
    frequencies = filter_postings(terms.select("term")).groupBy("term").count()
    plans = materialize_lookup(
        _order_terms_by_frequency(terms, frequencies), "plans", max_broadcast_bytes
    )

    pairs = plans.selectExpr(
        "pair", "steps[0].term AS term", "second.term AS next_term", "second.gap"
    ).distinct()
    pair_probes = index.postings.join(
        materialize_lookup(pairs, "pairs", max_broadcast_bytes), "term"
    ).selectExpr(
        *DOC_KEY,
        "pair",
        "position AS anchor",
        "next_term AS term",
        "position + gap AS expected",
    )
    second_postings = filter_postings(plans.select("second.term"))
    anchors = store(
        _intersect_postings(pair_probes, second_postings, slop, "left_semi")
        .select(*DOC_KEY, "pair", "anchor")
        .distinct(),
        "anchors",
    )

    probes = (
        anchors.join(plans, "pair")
        .selectExpr(
            *DOC_KEY,
            "phrase",
            "anchor",
            "anchor - lead AS start",
            "size(steps) AS length",
            "inline(steps)",
        )
        .selectExpr(
            *DOC_KEY, "phrase", "start", "length", "term", "anchor + gap AS expected"
        )
    )
    candidate_postings = _build_postings(
        index.texts.join(anchors.select(*DOC_KEY).hint("merge"), DOC_KEY, "left_semi")
    )
    matches = store(
        _intersect_postings(
            probes,
            filter_postings(terms.select("term"), candidate_postings),
            slop,
            "inner",
        )
        .groupBy(*DOC_KEY, "phrase", "start", "length")
        .agg(
            expr("size(collect_set(expected)) AS near"),
            expr(
                "size(collect_set(expected) FILTER (WHERE position = expected)) AS in_place"
            ),
        )
        .filter("near = length")
        .selectExpr(
            *DOC_KEY, "phrase", "start", "length", "in_place = length AS exact"
        ),
        "matches",
    )
    release(anchors)
    return matches


def _build_postings(texts: DataFrame) -> DataFrame:
    return (
        with_column_no_pushdown(texts, "words", tokenize_words(col("text")))
        .withColumn("n_words", size("words"))
        .select(*DOC_KEY, "n_words", posexplode("words").alias("position", "term"))
        .withColumn("term", ascii_lower(col("term")))
    )


def _order_terms_by_frequency(terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Sort each phrase's terms rarest first, dropping phrases with a term that is not in the corpus.

    ``steps`` lists each term with its ``gap`` from the rarest term. ``lead`` is the rarest term's offset
    in the phrase, and ``pair`` is a hash of the first two steps.
    """
    return (
        terms.join(prepare_skew_join(frequencies), "term", "left")
        .groupBy("phrase")
        .agg(
            sort_array(collect_list(struct("count", "term", "offset"))).alias("ranked")
        )
        .filter("ranked[0].count IS NOT NULL")
        .selectExpr(
            "phrase",
            "ranked[0].offset AS lead",
            "transform(ranked, t -> struct(t.term, t.offset - ranked[0].offset AS gap)) AS steps",
        )
        .selectExpr(
            "*",
            "coalesce(get(steps, 1), steps[0]) AS second",
            "xxhash64(slice(steps, 1, 2)) AS pair",
        )
    )


def _intersect_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join probes to postings with the same document and term, within ``slop`` positions of ``expected``.

    The join key includes a position bin (``cell``), so a term repeated throughout a long document cannot
    cause a join explosion.
    """
    cells_sql = f"sequence((expected - {slop}) DIV {WORDS_PER_CELL}, (expected + {slop}) DIV {WORDS_PER_CELL})"
    left = probes.withColumn("cell", expr(f"explode({cells_sql})"))
    right = postings.selectExpr(
        *(f"{name} AS its_{name}" for name in (*DOC_KEY, "term")), "position"
    )
    key_condition = " AND ".join(f"{name} = its_{name}" for name in (*DOC_KEY, "term"))
    range_condition = (
        f"cell = position DIV {WORDS_PER_CELL} AND abs(position - expected) <= {slop}"
    )
    return left.join(right, expr(f"{key_condition} AND {range_condition}"), how)
