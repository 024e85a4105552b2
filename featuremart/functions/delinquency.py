"""Loan delinquency measures as column expressions.

All measures are row-local: they read one instalment row only, so they run
inside whole-stage code generation and never need a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days-past-due buckets, in reporting order.
DPD_BUCKETS = ["negative", "current", "1-29", "30-59", "60-89", "90+", "unknown"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def installments_missed(overdue: Column | str, due: Column | str) -> Column:
    """``ceil(overdue / due)`` when ``due > 0``, else 0; NULL gives 0.

    The division is done in double precision from whatever type the inputs
    have (32-bit floats in the silver loan table), so float error can add an
    instalment, exactly as the source system's own computation does.  A
    negative overdue amount gives a negative count.
    """
    o, d = _col(overdue).cast("double"), _col(due).cast("double")
    ratio = F.when(d > 0, F.ceil(o / d).try_cast("int"))
    return F.coalesce(ratio, F.lit(0))


def first_missed_date(snapshot: Column | str, missed: Column | str) -> Column:
    """The snapshot date moved back ``missed`` months (day clamped); NULL unless missed > 0.

    NULL also where that would be before year 1, as after an absurd amount.
    """
    m, s = _col(missed), _col(snapshot)
    known = F.year(s) * 12 + F.month(s) - 13
    return F.when((m > 0) & (m <= known), F.add_months(s, -m))


def days_past_due(overdue: Column | str, snapshot: Column | str, first_missed: Column | str) -> Column:
    """Days from the first missed date to the snapshot when overdue > 0, else 0.

    NULL when there are arrears but no first missed date (the instalment due
    was 0, negative or unknown).
    """
    return (
        F.when(_col(overdue) > 0, F.datediff(_col(snapshot), _col(first_missed)))
        .otherwise(F.lit(0))
    )


def dpd_bucket(dpd: Column | str) -> Column:
    """Reporting bucket of a days-past-due value."""
    d = _col(dpd)
    return (
        F.when(d.isNull(), "unknown")
        .when(d < 0, "negative")
        .when(d == 0, "current")
        .when(d < 30, "1-29")
        .when(d < 60, "30-59")
        .when(d < 90, "60-89")
        .otherwise("90+")
    )


def with_delinquency(df, overdue="overdue_amt", due="due_amt", snapshot="snapshot_date",
                     installment="installment_num"):
    """Append ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``."""
    return df.withColumns({
        "mob": F.col(installment).try_cast("int"),
        "installments_missed": installments_missed(overdue, due),
    }).withColumns({
        "first_missed_date": first_missed_date(snapshot, "installments_missed"),
    }).withColumns({
        "dpd": days_past_due(overdue, snapshot, "first_missed_date"),
    })
