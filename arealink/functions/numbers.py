"""Numeric parsing and aggregation expressions with missing-value semantics.

Spark runs with ANSI mode on, so a bad ``cast`` throws and ``try_cast`` accepts
Java literals such as ``1d``.  The parsers below guard the cast with a decimal
pattern so that anything that is not a plain decimal number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arealink.functions.text import trimmed

# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def to_number(text: Column) -> Column:
    """Lenient number: trimmed decimal text as a double, anything else null."""
    t = trimmed(text)
    return F.when(is_decimal(t), t.try_cast("double"))


def parse_count(cell: Column) -> Column:
    """Census cell to a double.

    Empty and ``NA`` are missing, a lone ``-`` is zero, thousands separators
    are removed, and any other text that is not a decimal number is null.
    """
    t = trimmed(cell)
    no_commas = F.replace(t, F.lit(","), F.lit(""))
    return (
        F.when((t == "") | (t == "NA"), F.lit(None).cast("double"))
        .when(t == "-", F.lit(0.0))
        .otherwise(to_number(no_commas))
    )


def strict_sum(col: Column | str) -> Column:
    """Sum that is null as soon as one summand is null (or there are none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
