"""Delimited-text extracts read with a declared schema.

Source systems deliver extracts as comma-separated text with a header row.
Reading them with a declared schema (never by type inference) keeps
identifiers and date texts as text, so ``007`` keeps its zeros, and costs one
pass over the file instead of two.  Quoting follows RFC 4180: fields are
quoted where needed and a quote inside a field is doubled.  An empty unquoted
field is NULL; ``""`` is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# ISO-8601 timestamps with microseconds and a UTC offset, as extracts write them.
EXTRACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "timestampFormat": EXTRACT_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Stands for a quoted empty field while a file is read, which would pass for NULL
# otherwise; a private character that extracts do not use.
_EMPTY = "\ue000"


def read_csv_extract(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read a header-row CSV extract with ``schema``; a malformed row fails the read.

    Fields that hold line breaks keep a file in one task.  Say that there are
    none, and Spark splits large files.
    """
    rows = (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("emptyValue", _EMPTY)
            .option("multiLine", line_breaks).schema(schema).csv(path))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts}) if texts else rows


def infer_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-row CSV extract with inferred types (two passes over the file).

    Inference reads identifiers such as ``007`` as numbers; prefer
    :func:`read_csv_extract` with a declared schema.
    """
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "true").csv(path)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header-row CSV extract in the same dialect."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
