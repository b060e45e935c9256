"""Fixed-point arithmetic for weekly metrics.

Weekly rates have two decimal places. Sums of doubles depend on the order in which partitions finish,
so values are summed as integer hundredths and then converted back to doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint


def to_hundredths(value: Column | str) -> Column:
    """Convert a two-decimal value to integer hundredths."""
    return rint(_to_column(value) * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths back to the nearest double."""
    return hundredths.cast("double") / 100


def exact_sum(value: Column | str, times: Column | str | None = None) -> Column:
    """Sum a two-decimal column exactly, optionally weighting each row by ``times``."""
    hundredths = to_hundredths(value)
    return from_hundredths(
        F.sum(hundredths if times is None else hundredths * _to_column(times))
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
