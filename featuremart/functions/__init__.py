"""Column-level rules: date parsing, text and numeric cleansing, delinquency."""

from featuremart.functions.dates import (
    bronze_date,
    dash_date,
    is_month_start,
    month_list,
    month_spine,
    months_filter,
    silver_date,
)
from featuremart.functions.delinquency import (
    DPD_BUCKETS,
    days_past_due,
    dpd_bucket,
    first_missed_date,
    installments_missed,
    with_delinquency,
)
from featuremart.functions.numeric import coerce_numeric
from featuremart.functions.text import clean_text, clean_underscores, silver_text

__all__ = [
    "DPD_BUCKETS",
    "bronze_date",
    "clean_text",
    "clean_underscores",
    "coerce_numeric",
    "dash_date",
    "days_past_due",
    "dpd_bucket",
    "first_missed_date",
    "installments_missed",
    "is_month_start",
    "month_list",
    "month_spine",
    "months_filter",
    "silver_date",
    "silver_text",
    "with_delinquency",
]
