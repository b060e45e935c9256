"""Remove boilerplate lines duplicated across many documents, such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    nullif,
    posexplode,
    size,
    split,
    transform,
    when,
)

from stopgauge.frames import with_column_no_pushdown
from stopgauge.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    WHITESPACE,
    ascii_lower,
    unwrap_documents,
    fingerprint,
    input_text,
    select_keyed_texts,
    join_document_results,
)
from stopgauge.llm.intermediates import store
from stopgauge.salting import SaltedGroups
from stopgauge.sources.scratch import release


def remove_shared_lines(
    documents: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on line feeds and normalized for comparison by trimming ASCII whitespace and
    lowercasing ASCII letters. A normalized line is shared if it has at least ``min_length`` code points
    and occurs under at least ``min_documents`` distinct ids. It is kept only under the largest non-null id.

    A null or empty text counts as one line and is returned unchanged. Duplicate rows count as one
    document. See the ``documents`` module for other edge cases.

    Only line fingerprints are counted, with partial aggregation, so a line that is in every document
    costs one row per task. A salted join spreads its occurrences across many tasks. Texts are shuffled
    at most once, for the join with the positions to drop.
    """
    lines = store(_line_fingerprints(documents, min_length), "lines")
    drop_positions = store(_positions_to_drop(lines, min_documents), "dropped-lines")
    release(lines)

    joined = with_column_no_pushdown(
        join_document_results(documents, drop_positions),
        "lines",
        split(input_text(), "\n"),
    )
    deduplicated_text = expr(
        r"""
        array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n')"""
    )
    return unwrap_documents(
        joined,
        text=when(col("dropped").isNull(), col("input.text")).otherwise(
            deduplicated_text
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def _line_fingerprints(documents: DataFrame, min_length: int) -> DataFrame:
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )
    return (
        select_keyed_texts(documents)
        .select(*DOC_KEY, posexplode(trimmed_lines).alias("position", "line"))
        .filter(length("line") >= min_length)
        .withColumn("line", fingerprint(ascii_lower(col("line"))))
    )


def _positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    by_line = SaltedGroups(["line"], dealt_by=["doc"])
    doc_frequencies = by_line.aggregate(
        lines.select("line", "doc").distinct(),
        holders=count("*"),
        owner=F.max(nullif("doc", lit(NULL_ID_SENTINEL))),
    )
    return (
        by_line.join(lines, doc_frequencies.filter(col("holders") >= min_documents))
        .filter("doc != owner")
        .groupBy(*DOC_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
