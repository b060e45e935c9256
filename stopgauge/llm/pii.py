"""Replace PII with realistic surrogates while preserving referential integrity across the corpus."""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from stopgauge.frames import union_all, with_column_no_pushdown
from stopgauge.llm.batches import slice_outside_spans
from stopgauge.llm.documents import (
    DOC_KEY,
    unwrap_documents,
    input_text,
    select_keyed_texts,
    join_document_results,
)
from stopgauge.llm.entities import (
    MENTION_PATTERN,
    NAME_KINDS,
    ENTITY_PATTERNS,
    WORD_END,
    WORD_START,
)
from stopgauge.llm.intermediates import store
from stopgauge.llm.surrogates import NUMBER_KINDS, lay_out_like, generate_surrogate
from stopgauge.salting import SaltedGroups
from stopgauge.sources.scratch import release


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``entities`` (``start``, ``end``, ``kind``, ``surrogate``).

    Entity kinds are defined by ``entities.ENTITY_PATTERNS``. Offsets are in code points of the original
    text. Each entity maps to one unique surrogate across the corpus, regardless of the spacing of its
    mentions. Surrogates never collide with real values in the corpus, except for given names, which
    are swapped with one another. If a document mentions a person by full name or with a title, the name
    alone is also replaced in that document. The result is deterministic for a secret ``key`` and corpus.

    Texts with no entities, including null texts, are returned unchanged. See the ``documents`` module
    for other edge cases.
    """
    if not key:
        raise ValueError("the key must not be empty")

    @arrow_udf("string")
    def format_surrogates(
        kinds: pa.Array, surrogates: pa.Array, mentions: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                lay_out_like,
                kinds.to_pylist(),
                surrogates.to_pylist(),
                mentions.to_pylist(),
            ),
            pa.string(),
        )

    mentions = store(find_mentions(documents), "mentions")
    by_entity = SaltedGroups(["kind", "value"], dealt_by=[*DOC_KEY, "start"])
    attempt_dfs = _assign_surrogates(by_entity.aggregate(mentions), key)
    replacements = store(
        by_entity.join(mentions, union_all(attempt_dfs).filter("accepted"))
        .withColumn("surrogate", format_surrogates("kind", "surrogate", "mention"))
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end", "kind", "surrogate"))).alias(
                "found"
            )
        ),
        "replacements",
    )
    # These tables contain raw PII, so release them now rather than at application shutdown.
    release(mentions, *attempt_dfs)

    joined_df = join_document_results(documents, replacements)
    replaced_text_sql = "array_join(zip_with(gaps, found.surrogate, (gap, new) -> concat_ws('', gap, new)), '')"
    return unwrap_documents(
        joined_df.withColumn(
            "gaps", slice_outside_spans(input_text(), col("found"), "string")
        ),
        text=coalesce(F.expr(replaced_text_sql), "input.text"),
        entities=coalesce("found", array()),
    )


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention: ``DOC_KEY``, ``start``, ``end``, ``kind``, ``mention`` and normalized ``value``."""
    initial_matches = regexp_extract_all(
        "text", lit(f"{WORD_START}(?:{MENTION_PATTERN}){WORD_END}"), 0
    )
    df = with_column_no_pushdown(
        select_keyed_texts(documents), "seen", initial_matches
    ).filter("size(seen) > 0")
    names = F.filter(
        array_distinct("seen"),
        lambda mention: _classify_mention(mention).isin(*NAME_KINDS),
    )
    pattern = concat(
        lit(f"{WORD_START}(?:"),
        concat_ws("|", lit(MENTION_PATTERN), names),
        lit(f"){WORD_END}"),
    )
    derived_columns = {
        "pattern": pattern,
        "mentions": regexp_extract_all("text", col("pattern"), 0),
        "strides": F.expr(
            "zip_with(split(text, pattern), mentions, (gap, mention) -> length(gap) + length(mention))"
        ),
    }
    for name, expr in derived_columns.items():
        df = with_column_no_pushdown(df, name, expr)
    exploded_df = df.selectExpr(
        *DOC_KEY, "posexplode(arrays_zip(mentions, strides)) AS (number, found)"
    )
    end_offset = F.expr(
        "int(sum(found.strides) OVER (PARTITION BY doc, variant ORDER BY number))"
    )
    return (
        exploded_df.filter("found.mentions IS NOT NULL")
        .distinct()
        .select(
            *DOC_KEY, end_offset.alias("end"), col("found.mentions").alias("mention")
        )
        .withColumns(
            {
                "start": col("end") - length("mention"),
                "kind": _classify_mention(col("mention")),
            }
        )
        .withColumn(
            "value",
            when(
                col("kind").isin(*NUMBER_KINDS),
                regexp_replace("mention", "[^A-Z0-9+]", ""),
            )
            .when(col("kind") == "email", lower("mention"))
            .otherwise(col("mention")),
        )
    )


def _classify_mention(mention: Column) -> Column:
    return coalesce(
        *(
            when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in ENTITY_PATTERNS.items()
        )
    )


def _assign_surrogates(entities: DataFrame, key: bytes) -> list[DataFrame]:
    """Return one materialized table of candidates per attempt, with one ``accepted`` surrogate per entity overall.

    A candidate is rejected if it collides with a real value, a previously accepted surrogate, or the
    candidate for a value that sorts earlier. Only entities with rejected candidates are retried.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    is_accepted_sql = "row_number() OVER (PARTITION BY kind, surrogate ORDER BY value NULLS FIRST) = 1"
    pending, attempt_dfs = entities, []
    reserved = entities.filter("kind != 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    for attempt in itertools.count():
        candidates = pending.select(
            *entities.columns,
            generate_candidates("kind", "value", lit(attempt)).alias("surrogate"),
        )
        attempt_df = store(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .selectExpr("*", f"{is_accepted_sql} AS accepted")
            .filter("value IS NOT NULL"),
            "proposals",
        )
        attempt_dfs.append(attempt_df)
        pending = attempt_df.filter("NOT accepted")
        reserved = reserved.union(
            attempt_df.filter("accepted").select("kind", "surrogate")
        )
        if pending.isEmpty():
            return attempt_dfs
