"""Format conversations as training windows that fit a token budget, and parse those windows.

The chat template renders a turn as ``<turn>ROLE<body>TEXT</turn>`` followed by a line feed. If a role
or text contains one of the three markers, with any number of backslashes after its ``<``, it is escaped
with one more backslash. Every unescaped marker in the output therefore comes from the template, and
all other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from stopgauge.frames import prepare_skew_join, with_column_no_pushdown
from stopgauge.sources.scratch import materialize_lookup

OPEN = "<turn>"
BODY = "<body>"
CLOSE = "</turn>\n"
MARKER_TOKENS = 4
BLOCK_TURNS = 256
SECTION_WIDTH = 4096

_MARKER_SUFFIX_PATTERN = r"(\\*(?:turn|body|/turn)>)"
_TOKEN_ESTIMATE_PATTERN = r"[A-Za-z]{1,4}|\S"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 2,
    tokens: Column | None = None,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Pack turns (``conv_id``, ``turn``, ``role``, ``text``) into training windows, one row per window.

    A window contains as many new turns as fit in ``budget`` tokens. They are preceded by the leading
    system turn, if any, and by up to ``history`` earlier turns if those leave room for a new one. Turns
    are never truncated: one that cannot fit gets its own window, flagged ``over_budget``. ``tokens``
    gives a row's token count and defaults to an estimate from its text.

    The output columns are ``conv_id``, ``first_turn`` (the number of turns before the new ones),
    ``n_repeated``, ``n_tokens``, ``over_budget``, ``formatted`` and ``loss_spans``. Loss spans are the
    code point offsets (``start``, ``end``) of the new assistant texts, so each text is a training target
    exactly once.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Other columns
    are ignored, and empty input produces no windows. No row or task holds more than ``block_turns`` turns
    of a conversation plus their history, so a new window also starts at each block boundary.
    """
    if not 0 <= history <= block_turns:
        raise ValueError("history must lie between 0 and block_turns")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    n_tokens = (
        regexp_count(text, lit(_TOKEN_ESTIMATE_PATTERN))
        if tokens is None
        else coalesce(tokens, lit(0))
    )
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        (n_tokens.cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    long_convs = materialize_lookup(
        normalized.groupBy("conversation").count().filter(col("count") > block_turns),
        "long",
    )
    blocks = _build_single_blocks(
        normalized.join(long_convs, "conversation", "left_anti")
    ).unionByName(
        _split_blocks(
            _number_turns(normalized.join(long_convs, "conversation", "left_semi")),
            history,
            block_turns,
        )
    )
    return _render_windows(_compute_window_spans(blocks, budget, history), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each formatted window and add its new ``turns`` (``role``, ``text``) and its ``targets``."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(substring_index(rendered, BODY, 1), OPEN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(rendered, BODY, -1)).alias("text"),
        )

    def extract_target(span: Column) -> Column:
        return unescape(
            substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        split("formatted", CLOSE),
        lambda turn, i: (i >= col("n_repeated")) & (turn != ""),
    )
    return windows.withColumns(
        {
            "turns": transform(new_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def _build_single_blocks(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into one block of numbered ``turns``, using a single shuffle."""
    sorted_sql = (
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text, tokens)))"
    )
    numbered_sql = f"transform({sorted_sql}, (t, i) -> struct(bigint(i) AS number, t.role, t.text, t.tokens))"
    return turns.groupBy("conversation").agg(
        lit(0).alias("block_start"), expr(numbered_sql).alias("turns")
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``number`` and its conversation's ``n_turns``.

    Turns are partitioned into sections (ranges of turn numbers) and sorted within each, so only the
    per-section counts of a conversation are shuffled to a single task.
    """
    turns = turns.withColumn(
        "section", expr(f"struct(conversation, turn DIV {SECTION_WIDTH} AS part)")
    )
    conv_window = Window.partitionBy("section.conversation")
    section_offsets = (
        turns.groupBy("section")
        .count()
        .select(
            "section",
            (
                F.sum("count").over(conv_window.orderBy(asc_nulls_last("section.part")))
                - col("count")
            ).alias("before"),
            F.sum("count").over(conv_window).alias("n_turns"),
        )
    )
    section_window = Window.partitionBy("section").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turn_number = col("before") + row_number().over(section_window) - 1
    return turns.join(prepare_skew_join(section_offsets), "section").withColumn(
        "number", turn_number
    )


def _split_blocks(
    numbered_turns: DataFrame, history: int, block_turns: int
) -> DataFrame:
    """Split conversations into blocks of sorted ``turns``, prefixed with the system turn (if any) and history."""
    is_system = expr("number = 0 AND role = 'system'")
    needed_until = when(is_system, col("n_turns") - 1).otherwise(
        expr(f"least(n_turns - 1, number + {history})")
    )
    block_ids = sequence(
        floor(col("number") / block_turns), floor(needed_until / block_turns)
    )
    return (
        numbered_turns.withColumn("block", explode(block_ids))
        .groupBy("conversation", (col("block") * block_turns).alias("block_start"))
        .agg(
            sort_array(collect_list(struct("number", "role", "text", "tokens"))).alias(
                "turns"
            )
        )
    )


def _compute_window_spans(blocks: DataFrame, budget: int, history: int) -> DataFrame:
    """Extract the ``system`` turn and add ``spans``, one per window.

    A span holds the start indices of the window's history (``context``) and new turns (``fresh``).
    ``sums`` holds prefix sums of the token counts, so the size of any span takes one subtraction.
    """
    context_start = f"array_min(filter(sequence(greatest(0, i - {history}), i), j -> sums[i + 1] - sums[j] <= room))"
    is_system = "turn.number = 0 AND turn.role = 'system'"
    column_exprs = {
        "system": f"filter(turns, turn -> {is_system})",
        "turns": "slice(turns, size(system) + 1, size(turns))",
        "room": f"{budget} - coalesce(get(system, 0).tokens, 0)",
        "sums": "aggregate(turns, array(0L), (sums, turn) -> sums || array(element_at(sums, -1) + turn.tokens))",
        "spans": f"""
            aggregate(
                filter(transform(turns, (turn, i) -> i), i -> turns[i].number >= block_start),
                CAST(array() AS array<struct<context: int, fresh: int>>),
                (spans, i) -> if(
                    sums[i + 1] - sums[try_element_at(spans, -1).context] <= room,
                    spans,
                    spans || array(struct(coalesce({context_start}, i) AS context, i AS fresh))),
                spans -> if(size(spans) > 0, spans, array(struct(0 AS context, 0 AS fresh))))""",
    }
    for name, sql in column_exprs.items():
        blocks = with_column_no_pushdown(blocks, name, expr(sql))
    return blocks


def _render_windows(blocks: DataFrame, budget: int) -> DataFrame:
    windows = blocks.selectExpr(
        "conversation.conv_id",
        """inline(transform(spans, (span, i) -> struct(
            if(block_start + i = 0, 0, turns[span.fresh].number) AS first_turn,
            if(block_start + i = 0, 0, size(system) + span.fresh - span.context) AS n_repeated,
            system || slice(turns, span.context + 1, coalesce(get(spans, i + 1).fresh, size(turns)) - span.context)
                AS shown)))""",
    )
    escaped = transform(
        "shown",
        lambda t: t.withField("role", escape(t.role)).withField("text", escape(t.text)),
    )
    windows = with_column_no_pushdown(windows, "shown", escaped)
    rendered = transform(
        "shown",
        lambda t: concat(lit(OPEN), t["role"], lit(BODY), t["text"], lit(CLOSE)),
    )
    windows = with_column_no_pushdown(windows, "written", rendered)
    text_ends_sql = f"""
        aggregate(written, array(-{len(CLOSE)}), (ends, turn) -> ends || array(element_at(ends, -1) + length(turn)))"""
    return with_column_no_pushdown(windows, "ends", expr(text_ends_sql)).selectExpr(
        "conv_id",
        "first_turn",
        "n_repeated",
        "aggregate(shown, 0L, (total, turn) -> total + turn.tokens) AS n_tokens",
        f"n_tokens > {budget} AS over_budget",
        "concat_ws('', written) AS formatted",
        """transform(
            filter(sequence(n_repeated, size(shown) - 1), i -> shown[i].role = 'assistant'),
            i -> struct(ends[i + 1] - length(shown[i].text) AS start, ends[i + 1] AS end)) AS loss_spans""",
    )
