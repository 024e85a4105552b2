"""Date parsing rules and month arithmetic.

Raw extracts write ``snapshot_date`` in several ways.  Two parsing rules are
offered, each a single native column expression (no UDF):

* :func:`bronze_date` -- the lenient ingest rule: ``/`` (or, when there is no
  ``/``, ``.``) becomes ``-``, then the text must be a whole year-month-day date
  with a four-digit year, or else a month-day-year date.
* :func:`silver_date` -- the strict rule: year first only, with ``-`` or ``/``
  used for both separators.

Both return NULL for anything else (times, two-digit years, impossible days),
whatever the session's ANSI setting is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole-text shapes accepted after separators are unified to "-" (\z is the true end of the text).
_YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_MONTH_FIRST = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
# Year first with the same separator twice, '-' or '/'.
_STRICT_YEAR_FIRST = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bronze_date(c: Column | str) -> Column:
    """Parse date text with the ingest rule; NULL when it does not parse."""
    text = _col(c).cast("string")
    unified = (
        F.when(text.contains("/"), F.regexp_replace(text, "/", "-"))
        .otherwise(F.regexp_replace(text, r"\.", "-"))
    )
    return (
        F.when(unified.rlike(_YEAR_FIRST), F.try_to_date(unified, "yyyy-M-d"))
        .when(unified.rlike(_MONTH_FIRST), F.try_to_date(unified, "M-d-yyyy"))
    )


def silver_date(c: Column | str) -> Column:
    """Parse date text with the strict year-first rule; NULL otherwise."""
    text = _col(c).cast("string")
    return F.when(
        text.rlike(_STRICT_YEAR_FIRST),
        F.try_to_date(F.regexp_replace(text, "/", "-"), "yyyy-M-d"),
    )


def dash_date(c: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text written with '-' only; NULL otherwise."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_YEAR_FIRST), F.try_to_date(text, "yyyy-M-d"))


def is_month_start(c: Column | str) -> Column:
    """True when a date is the first day of its month (NULL stays NULL)."""
    return F.dayofmonth(_col(c)) == 1


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_instant(text: str) -> Column:
    """A point in time given as ISO text; UTC unless the text names another zone."""
    moment = _dt.datetime.fromisoformat(text)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=_dt.timezone.utc))


def _as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def month_list(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """First-of-month dates from ``start``'s month through ``end`` inclusive.

    Empty when ``end`` is earlier than the first of ``start``'s month.  The list
    is bounded by the two parameters, never by the data.
    """
    s, e = _as_date(start), _as_date(end)
    cur = s.replace(day=1)
    months = []
    while cur <= e:
        months.append(cur)
        cur = cur.replace(year=cur.year + 1, month=1) if cur.month == 12 else cur.replace(month=cur.month + 1)
    return months


def month_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The requested months as a one-column DataFrame ``snapshot_date``."""
    months = month_list(start, end)
    return spark.createDataFrame([(m,) for m in months], "snapshot_date date")


def months_filter(c: Column | str, months: list[_dt.date]) -> Column:
    """Predicate keeping rows whose date is one of ``months``.

    An empty list yields a false literal, so an empty range selects nothing.
    """
    if not months:
        return F.lit(False)
    return _col(c).isin([F.lit(m) for m in months])


# The ingest date rule in DuckDB SQL, for the reference queries of the reports
# that parse raw snapshot dates; ``{col}`` is the text column.
BRONZE_DATE_SQL = """(CASE
  WHEN regexp_full_match(CASE WHEN {col} LIKE '%/%' THEN replace({col}, '/', '-') ELSE replace({col}, '.', '-') END,
                         '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
    THEN CAST(try_strptime(CASE WHEN {col} LIKE '%/%' THEN replace({col}, '/', '-') ELSE replace({col}, '.', '-') END,
                           '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(CASE WHEN {col} LIKE '%/%' THEN replace({col}, '/', '-') ELSE replace({col}, '.', '-') END,
                         '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
    THEN CAST(try_strptime(CASE WHEN {col} LIKE '%/%' THEN replace({col}, '/', '-') ELSE replace({col}, '.', '-') END,
                           '%m-%d-%Y') AS DATE)
END)"""

# The strict year-first rule in DuckDB SQL; ``{col}`` is the text column.
SILVER_DATE_SQL = """(CASE
  WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
    THEN CAST(try_strptime(replace({col}, '/', '-'), '%Y-%m-%d') AS DATE)
END)"""
