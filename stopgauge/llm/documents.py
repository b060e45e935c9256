"""Schema conventions and helpers shared by all operators on document tables.

A document table has an integer ``doc_id``, a string ``text`` and any other columns. Unless an operator
documents otherwise:

- It returns one row per input row, so empty input produces empty output.
- A null text is treated as an empty string.
- A null ``doc_id`` is treated as a single distinct id that sorts last.
- Duplicate rows get the same result, and rows that share only their id get separate results.
- Other columns pass through, unless a result column with the same name overwrites them.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

# Composite key: the non-null id, plus a hash of the text to distinguish rows that share an id.
DOC_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1
WHITESPACE = " \t\n\x0b\x0c\r"


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Nest each row in an ``input`` struct to avoid column name collisions, and add ``DOC_KEY``."""
    return documents.select(struct("*").alias("input")).withColumns(
        {
            "doc": coalesce(col("input.doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
            "variant": xxhash64(input_text()),
        }
    )


def input_text() -> Column:
    """Return the text of a wrapped row, with null replaced by an empty string."""
    return coalesce(col("input.text").cast("string"), lit(""))


def unwrap_documents(wrapped: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the original columns of wrapped rows in order, overwriting or appending ``result_cols``."""
    input_names = wrapped.schema["input"].dataType.names
    input_cols = [
        result_cols.pop(name.lower(), col("input")[name]).alias(name)
        for name in input_names
    ]
    return wrapped.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` columns and ``text``."""
    return wrap_documents(documents).select(*DOC_KEY, input_text().alias("text"))


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap the documents and left join ``results``, which must have at most one row per ``DOC_KEY``.

    Results grow with the corpus, so they are never broadcast, however small their files are.
    """
    return wrap_documents(documents).join(results.hint("merge"), DOC_KEY, "left")


def rewrite_text(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return its rows with only the original columns and the updated ``text``."""
    passthrough = col("input").withField("text", lit("")).alias("input")
    result = operator(
        wrap_documents(documents).select(passthrough, "input.doc_id", "input.text")
    )
    return unwrap_documents(result, text=col("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def fingerprint(value: Column) -> Column:
    """Return a 16-byte hash of a string or binary value, for use as a compact shuffle key."""
    return unhex(substring(sha2(value, 256), 1, 32))
