"""Numeric coercion of amount, rate and count text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and fraction,
# optional exponent.  Anything else (such as '12d', 'NaN', '(5)') is not one.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z|^[+-]?\.[0-9]+([eE][+-]?[0-9]+)?\z"


_PLAIN_INTEGER = r"^-?[0-9]{1,15}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: Column | str, to: str = "double") -> Column:
    """Delete ``$``, ``%``, ``,`` and ASCII white space, then read a number.

    Percentages are not divided by 100 and thousands separators are simply
    removed, so ``'1.234,56'`` reads as 1.23456.  Text that is not a plain
    number, or is empty after stripping, gives NULL.
    """
    raw = _col(c).cast("string")
    text = F.regexp_replace(raw, r"[$%,\s]", "")
    # Plain integers, the common case, need no stripping.
    return (
        F.when(raw.rlike(_PLAIN_INTEGER), raw.try_cast(to))
        .when(text.rlike(PLAIN_NUMBER), text.try_cast(to))
    )


# Numeric coercion in DuckDB SQL; ``{col}`` is the text column.
COERCE_NUMERIC_SQL = (
    "(CASE WHEN regexp_full_match(regexp_replace({col}, '[$%,\\s]', '', 'g'), "
    "'[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?|[+-]?\\.[0-9]+([eE][+-]?[0-9]+)?') "
    "THEN CAST(regexp_replace({col}, '[$%,\\s]', '', 'g') AS DOUBLE) END)"
)
