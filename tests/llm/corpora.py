"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.compare import assert_same_rows

Corpus = Sequence[tuple[int | None, str | None]]

# Column names that operators use internally. Input columns may collide with any of them.
INTERNAL_COLUMN_NAMES = (
    "input",
    "doc",
    "variant",
    "lines",
    "words",
    "size",
    "found",
    "spans",
    "ids",
    "copy",
    "a.b",
)


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words, with a line break after every 40 words."""
    rng = random.Random(seed)
    syllables = ("ta", "ri", "on", "sé", "ku", "Mi", "lo", "ñu", "ve", "sh")

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocabulary))
        )

    return (
        "".join(
            generate_word() + (".\n" if n % 40 == 39 else " ") for n in range(n_words)
        ).rstrip(". \n")
        + "."
    )


EDGE_CASE_ROWS: Corpus = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c\n"),
    (9003, "İ ẞ K 😀 é \x00 ▁ 中文，ΣΑΣ x\x85y"),
    (9004, generate_prose(900, 60)),
    (9004, generate_prose(900, 60)),
    (9005, generate_prose(901, 60)),
    (9005, generate_prose(902, 60)),
    (None, generate_prose(903, 60)),
    (None, None),
    (-9, "x" * 70_000),
    (9006, generate_prose(904, 30_000)),
]


def documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Build a multi-partition DataFrame from the corpus, with extra columns to test name collisions."""
    df = frame(spark, "doc_id long, text string", corpus)
    return df.select("*", *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_preserves_extra_columns(result_df: DataFrame) -> None:
    """Assert that the extra columns added by ``documents`` are unchanged."""
    assert_same_rows(
        result_df.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)).distinct(),
        [INTERNAL_COLUMN_NAMES],
    )


def assert_handles_empty_input(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    assert operator(documents(spark, [])).toArrow().num_rows == 0


def assert_no_python_udfs(result_df: DataFrame) -> None:
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
