"""Customer records that may be one person entered twice.

Two values with at most one typing error between them have a text in common
once a character is deleted: the same position from both if one was replaced,
or from the longer one if one was added.  So values meet on hashes of their
texts without one character, and no value is compared with all others.  Each
value takes part once, however many customers hold it: a frequent name costs
one row, and pairs of its holders are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremart.functions.text import silver_text
from featuremart.operators.schema import CUSTOMER_ID, canonical_id, strict_id_rule
from featuremart.plans.customers import SSN_PATTERN
from featuremart.sources import raw
from featuremart.sources.storage import new_store, table_path

FIELDS = ("Name", "SSN")


def field_values(people: DataFrame) -> DataFrame:
    """``(field, value, other)`` with the first and last ID that holds them together.

    ``other`` is the same row's value of the other field, NULL when absent.
    """
    name, ssn = (F.col(c) for c in FIELDS)
    both = F.explode(F.array(
        F.struct(F.lit("Name").alias("field"), name.alias("value"), ssn.alias("other")),
        F.struct(F.lit("SSN").alias("field"), ssn.alias("value"), name.alias("other")),
    ))
    return people.select(CUSTOMER_ID, both.alias("v")).where(F.col("v.value").isNotNull()).groupBy(
        "v.field", "v.value", "v.other").agg(F.min(CUSTOMER_ID).alias("first_id"), F.max(CUSTOMER_ID).alias("last_id"))


def near_pairs(values: DataFrame) -> DataFrame:
    """Pairs of different values ``(field, value)`` that one edit turns into each other."""
    place = F.sequence(F.lit(1), F.length("value"))
    without = F.transform(place, lambda i: F.xxhash64(F.concat(
        F.substring("value", F.lit(1), i - 1), F.substring("value", i + 1, F.length("value")))))
    shorter = values.select("field", "value", F.posexplode(without).alias("place", "print"))

    def pair(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        other = b.withColumnRenamed("value", "value_b")
        return a.withColumnRenamed("value", "value_a").join(other, on)

    replaced = pair(shorter, shorter, ["field", "place", "print"]).where(F.col("value_a") < F.col("value_b"))
    whole = values.select("field", "value", F.xxhash64("value").alias("print"))
    added = pair(shorter.drop("place"), whole, ["field", "print"])
    found = replaced.select("field", "value_a", "value_b").union(added.select(
        "field", F.least("value_a", "value_b").alias("value_a"), F.greatest("value_a", "value_b").alias("value_b")))
    # Hashes may agree by chance, so the edit itself is checked too.
    return found.distinct().where(F.levenshtein("value_a", "value_b") == 1)


def _two_holders(a: str, b: str) -> F.Column:
    """Whether two different IDs hold one side each, given the first and last ID of both."""
    ids = [F.col(f"{side}.{end}") for side in (a, b) for end in ("first_id", "last_id")]
    return F.least(*ids) < F.greatest(*ids)


def fuzzy_links(people: DataFrame, store: str) -> DataFrame:
    """Close values of people ``(Customer_ID, Name, SSN)`` held by different IDs."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        path = table_path(store, "links", name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    people = stored(people.distinct(), "people")
    held = stored(field_values(people), "values")
    counts = people.select(CUSTOMER_ID, F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in FIELDS])).alias("v")).select(
        CUSTOMER_ID, "v.*").where(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count_distinct(CUSTOMER_ID).alias("customers"))
    ranges = held.groupBy("field", "value").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.count("other").alias("others"),
        F.bool_or(F.col("other").isNotNull() & (F.col("first_id") < F.col("last_id"))).alias("agrees"))
    values = stored(ranges.join(counts, ["field", "value"]), "holders")

    equal = values.where(F.col("first_id") < F.col("last_id")).select(
        "field", F.col("value").alias("value_a"), F.col("value").alias("value_b"), F.lit(0).alias("edits"),
        F.col("customers").alias("customers_a"), F.col("customers").alias("customers_b"),
        F.col("agrees").alias("other_field_agrees"))

    side = lambda s: values.select("field", F.col("value").alias(f"value_{s}"), F.struct(
        "first_id", "last_id", "customers", "others").alias(s))
    near = stored(near_pairs(values.select("field", "value")).join(side("a"), ["field", "value_a"]).join(
        side("b"), ["field", "value_b"]).where(_two_holders("a", "b")), "near")
    # The value with fewer partners in the other field is looked up first.
    few = F.col("a.others") <= F.col("b.others")
    probes = near.select("field", "value_a", "value_b", F.when(few, F.col("value_a")).otherwise(F.col("value_b")).alias("few"),
                         F.when(few, F.col("value_b")).otherwise(F.col("value_a")).alias("many"))
    known = lambda value, s: held.where(F.col("other").isNotNull()).select(
        "field", F.col("value").alias(value), "other", F.struct("first_id", "last_id").alias(s))
    agreeing = probes.join(known("few", "x"), ["field", "few"]).join(known("many", "y"), ["field", "many", "other"]).where(
        _two_holders("x", "y")).select("field", "value_a", "value_b", F.lit(True).alias("agrees")).distinct()
    edited = near.join(agreeing, ["field", "value_a", "value_b"], "left").select(
        "field", "value_a", "value_b", F.lit(1).alias("edits"), F.col("a.customers").alias("customers_a"),
        F.col("b.customers").alias("customers_b"), F.coalesce("agrees", F.lit(False)).alias("other_field_agrees"))
    return equal.union(edited)


def customer_fuzzy_links(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Names and SSNs of different customers that are equal or one typing error apart."""
    captures = canonical_id(raw.read_raw(spark, source_dir, raw.ATTRIBUTES), strict_id_rule)
    ssn = silver_text("SSN")
    people = captures.select(silver_text(CUSTOMER_ID).alias(CUSTOMER_ID), silver_text("Name").alias("Name"),
                             F.when(ssn.rlike(SSN_PATTERN), ssn).alias("SSN"))
    return fuzzy_links(people.where(F.col(CUSTOMER_ID).isNotNull()), store or new_store(spark, "links"))
