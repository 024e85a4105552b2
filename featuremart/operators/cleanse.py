"""Whole-table cleansing with the silver string rule.

The rule is applied in two projections: the regular-expression chain, then
the empty-to-NULL step that reads the chain's result twice.  Keeping them as
separate projections stops the optimizer from inlining the chain twice, which
keeps generated code small for wide tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuremart.functions.text import empty_to_null, silver_text_fast


def clean_string_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Apply the silver string rule to ``cols``; other columns pass through."""
    cols = list(cols)
    if not cols:
        return df
    stripped = df.withColumns({c: silver_text_fast(c) for c in cols})
    return stripped.withColumns({c: empty_to_null(F.col(c)) for c in cols})
