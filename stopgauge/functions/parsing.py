"""Strict parsers for numbers, times and dates in string columns.

Null or empty text is *missing*. Any other text that does not match the format, ignoring surrounding
spaces, is *malformed*. Both parse to null, so one bad value never fails a job; malformed values are
reported separately. Spark's casts are more permissive (tabs, ``NaN``, ``1d``), hence the regexes.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class TextParser:
    """A validation regex and a SQL template that converts a matching ``{text}``.

    ``always_converts`` means every match converts successfully, so validation can skip the conversion.
    """

    pattern: str
    conversion: str
    always_converts: bool = False

    def sql(self, column: str) -> str:
        """Return the parsing expression as SQL text, for use in a persistent view."""
        value = self.conversion.format(text=f"`{column}`")
        return f"CASE WHEN {self._matches_sql(column)} THEN {value} END"

    def __call__(self, column: str) -> Column:
        """Parse the column, returning null for missing or malformed text."""
        return expr(self.sql(column))

    def is_malformed(self, column: str) -> Column:
        """Return whether the text is present but cannot be parsed."""
        if self.always_converts:
            return ~is_missing(column) & ~expr(self._matches_sql(column))
        return ~is_missing(column) & self(column).isNull()

    def _matches_sql(self, column: str) -> str:
        return rf"`{column}` RLIKE r'^ *{self.pattern} *\z'"


def is_missing(column: str) -> Column:
    """Return whether the text is null or empty."""
    return col(column).isNull() | (col(column) == "")


parse_int = TextParser("[+-]?[0-9]+", "try_cast({text} AS INT)")

parse_double = TextParser(
    "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?",
    "if(abs(try_cast({text} AS DOUBLE)) < double('Infinity'), try_cast({text} AS DOUBLE), NULL)",
)

# Parses yyyyMMdd, rejecting year zero.
parse_compact_date = TextParser(
    "(?!0000)[0-9]{8}", "try_to_date(trim({text}), 'yyyyMMdd')"
)

# Parses H:M:S as seconds since the start of the service day. A night bus at 24:40:00 still belongs
# to the day on which its service started, so the value never wraps at midnight.
parse_service_seconds = TextParser(
    "[0-9]{1,4}:[0-9]{1,4}:[0-9]{1,4}",
    "try_cast(substring_index({text}, ':', 1) AS INT) * 3600"
    " + try_cast(substring_index(substring_index({text}, ':', 2), ':', -1) AS INT) * 60"
    " + try_cast(substring_index({text}, ':', -1) AS INT)",
    always_converts=True,
)
