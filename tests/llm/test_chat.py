"""All chat turns in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from stopgauge.llm.chat import MARKER_TOKENS, format_conversations, parse_windows
from stopgauge.llm.queries import conversation_digests
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm import by_hand
from tests.llm.corpora import assert_no_python_udfs

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    token_counts = {
        "system": 10,
        "u1": 10,
        "a1": 10,
        "u2": 10,
        "a2": 20,
        "u3": 31,
        "a3": 10,
    }
    roles = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        (1, 5000 * n, roles[text[0]], text, count)
        for n, (text, count) in enumerate(token_counts.items())
    ]
    turns_df = frame(spark, f"{TURNS_SCHEMA}, tokens long", rows[::-1])
    windows_df = format_conversations(
        turns_df, budget=40, history=2, tokens=col("tokens") - MARKER_TOKENS
    )

    def format_window(*texts: str) -> str:
        return "".join(
            f"<turn>{roles[text[0]]}<body>{text}</turn>\n"
            for text in ("system", *texts)
        )

    assert_same_rows(
        parse_windows(windows_df).select(
            "first_turn",
            "n_repeated",
            "n_tokens",
            "over_budget",
            "formatted",
            "targets",
        ),
        [
            (0, 0, 40, False, format_window("u1", "a1", "u2"), ["a1"]),
            (4, 2, 40, False, format_window("u2", "a2"), ["a2"]),
            (5, 1, 41, True, format_window("u3"), []),
            (6, 1, 20, False, format_window("a3"), ["a3"]),
        ],
    )
    assert_no_python_udfs(windows_df)


@pytest.mark.parametrize("block_turns", [3, 256])
def test_every_turn_is_new_in_exactly_one_window(spark, block_turns):
    rng = random.Random(3)
    rows = [
        (1, n, "assistant" if n else "system", f"{n} " * rng.randrange(1, 6))
        for n in range(700)
    ]
    windows_df = format_conversations(
        frame(spark, TURNS_SCHEMA, rows), budget=70, block_turns=block_turns
    )
    windows = sorted(
        parse_windows(windows_df).collect(), key=lambda window: window.first_turn
    )
    assert [tuple(turn) for window in windows for turn in window.turns] == [
        row[2:] for row in rows
    ]
    assert [text for window in windows for text in window.targets] == [
        row[3] for row in rows[1:]
    ]
    assert all(
        window.n_tokens <= 70 and window.formatted.startswith("<turn>system")
        for window in windows
    )
    assert {window.n_repeated for window in windows[1:]} == {3}


def test_control_strings_and_edge_cases_round_trip(spark):
    rng = random.Random(4)
    parts = [
        "<",
        "\\",
        "/",
        "turn>",
        "body>",
        "</turn>\n",
        "<turn>",
        "<body>",
        "<\\/turn>",
        "\n",
        "$1",
        "😀",
        "### ",
    ]
    roles = ["user", "assistant", "system", "<body>\n"]
    rows = [
        (
            n % 40,
            rng.randrange(-2, 9),
            rng.choice(roles),
            "".join(rng.choices(parts, k=9)),
        )
        for n in range(300)
    ]
    rows += [
        (None, None, None, None),
        (None, 1, "assistant", None),
        (None, 1, "assistant", ""),
    ]
    rows += [(50, 0, "system", "alone"), *[(51, 0, "assistant", "again")] * 600]
    rows += [(52, 2**63 - 1, "assistant", "long " * 100_000), (52, None, "user", "x")]
    turns_df = frame(spark, TURNS_SCHEMA, rows).withColumns(
        {name: lit(0) for name in ("number", "section", "turns", "tokens")}
    )
    digests_df = conversation_digests(turns_df).drop("formatted_chars", "n_windows")
    assert_same_rows(digests_df, by_hand.compute_conversation_digests(rows))


def test_empty_table(spark):
    assert conversation_digests(frame(spark, TURNS_SCHEMA, [])).isEmpty()
