"""Column naming and typing rules.

Source systems spell the customer key in several ways and carry numeric
values as text.  These helpers resolve names from a DataFrame's schema, so a
job works on any extract that follows the conventions; all of them only build
projections and never touch the data themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from featuremart.functions.numeric import coerce_numeric

CUSTOMER_ID = "Customer_ID"
SNAPSHOT = "snapshot_date"
KEYS = [CUSTOMER_ID, SNAPSHOT]


def loose_id_rule(name: str) -> bool:
    """``customerid`` after lower-casing and removing ``_`` (Customer_Id, CUSTOMERID...)."""
    return name.lower().replace("_", "") == "customerid"


def strict_id_rule(name: str) -> bool:
    """``customer_id`` in any case."""
    return name.lower() == "customer_id"


def canonical_id(df: DataFrame, rule: Callable[[str], bool] | None = loose_id_rule) -> DataFrame:
    """Rename the one column matching ``rule`` to ``Customer_ID``.

    An existing ``Customer_ID`` column wins and nothing is renamed.  Two
    candidate columns without a canonical one are ambiguous and rejected.
    """
    if rule is None or CUSTOMER_ID in df.columns:
        return df
    candidates = [c for c in df.columns if rule(c)]
    if len(candidates) > 1:
        raise ValueError(f"ambiguous customer id columns: {candidates}")
    if candidates:
        return df.withColumnRenamed(candidates[0], CUSTOMER_ID)
    return df


# Spellings of the snapshot date column, in order of preference.
DATE_ALIASES = ["Snapshot_Date", "date", "Date"]


def canonical_date_column(df: DataFrame, aliases: list[str] = DATE_ALIASES) -> DataFrame:
    """Rename the first present alias to ``snapshot_date`` unless that column exists."""
    if SNAPSHOT in df.columns:
        return df
    for alias in aliases:
        if alias in df.columns:
            return df.withColumnRenamed(alias, SNAPSHOT)
    return df


def standardize_keys(df: DataFrame) -> DataFrame:
    """Customer key as text and snapshot date as a date, so join keys agree across tables."""
    exprs = {}
    if CUSTOMER_ID in df.columns:
        exprs[CUSTOMER_ID] = F.col(CUSTOMER_ID).cast("string")
    if SNAPSHOT in df.columns:
        exprs[SNAPSHOT] = F.col(SNAPSHOT).cast("string").try_cast("date")
    return df.withColumns(exprs) if exprs else df


def drop_undated(df: DataFrame) -> DataFrame:
    """Rows whose snapshot date is known."""
    return df.where(F.col(SNAPSHOT).isNotNull())


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL with a per-column constant in the listed columns that exist."""
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if c in df.columns}
    return df.withColumns(exprs) if exprs else df


def find_column(columns: Iterable[str], name: str) -> str | None:
    """The column holding ``name``: exact, or for the customer key by the loose rule."""
    columns = list(columns)
    if name in columns:
        return name
    if name == CUSTOMER_ID:
        matches = [c for c in columns if loose_id_rule(c)]
        return matches[0] if matches else None
    return None


def prefix_rule(prefix: str) -> Callable[[str], bool]:
    """Columns whose name starts with ``prefix`` (case-sensitive)."""
    return lambda name: name.startswith(prefix)


def suffix_rule(suffixes: Iterable[str]) -> Callable[[str], bool]:
    """Columns whose name ends with one of ``suffixes``, ignoring case."""
    ends = tuple(s.lower() for s in suffixes)
    return lambda name: name.lower().endswith(ends)


# Name suffixes that mark numeric columns in the attribute captures.
ATTRIBUTE_NUMERIC_SUFFIXES = ["age", "num", "count", "score"]
# Name suffixes that mark numeric columns in the financial captures.
FINANCIAL_NUMERIC_SUFFIXES = [
    "amount", "amt", "income", "expense", "spend", "balance",
    "ratio", "rate", "limit", "num", "count", "score",
]
# Prefix that marks the clickstream activity features.
CLICKSTREAM_FEATURE_PREFIX = "fe_"


def numeric_columns(df: DataFrame, rule: Callable[[str], bool],
                    exclude: Iterable[str] = KEYS) -> list[str]:
    """Columns selected by a naming rule, in schema order, keys excluded."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip and rule(c)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def coerce_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Make ``cols`` double: text through :func:`coerce_numeric`, numbers by cast."""
    exprs = {}
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, StringType):
            exprs[c] = coerce_numeric(c)
        elif isinstance(dtype, NumericType):
            exprs[c] = F.col(c).cast("double")
        else:
            exprs[c] = F.col(c).cast("string").try_cast("double")
    return df.withColumns(exprs) if exprs else df


def cast_existing(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``try_cast`` the listed columns that exist; other columns pass through."""
    exprs = {c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns}
    return df.withColumns(exprs) if exprs else df


def shared_columns(frames: dict[str, DataFrame], keys: Iterable[str] = KEYS) -> dict[str, list[str]]:
    """Non-key column names that appear in more than one input."""
    seen: dict[str, list[str]] = {}
    skip = set(keys)
    for name, frame in frames.items():
        for c in frame.columns:
            if c not in skip:
                seen.setdefault(c, []).append(name)
    return {c: owners for c, owners in seen.items() if len(owners) > 1}
