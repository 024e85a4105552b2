"""Close names and SSNs compared with a check of every pair."""

from __future__ import annotations

import random
import tempfile

from featuremart.plans import customers, matching

PEOPLE = "Customer_ID string, Name string, SSN string"


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one character turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def every_pair(rows: list[tuple]) -> set[tuple]:
    found = set()
    for field, own, other in (("Name", 1, 2), ("SSN", 2, 1)):
        values = sorted({r[own] for r in rows if r[own] is not None}, key=lambda v: v.encode())
        holding = {v: [r for r in rows if r[own] == v] for v in values}
        ids = {v: {r[0] for r in holding[v]} for v in values}
        for i, a in enumerate(values):
            for b in values[i:]:
                if (a == b or one_edit(a, b)) and len(ids[a] | ids[b]) > 1:
                    agrees = any(x[0] != y[0] and x[other] is not None and x[other] == y[other]
                                 for x in holding[a] for y in holding[b])
                    found.add((field, a, b, int(a != b), len(ids[a]), len(ids[b]), agrees))
    return found


def test_equals_a_check_of_every_pair(spark):
    rng = random.Random(8)  # made-up people with typing errors
    names = ["Ana", "Anna", "Ann", "Jöhn Doe", "John Doe", "Jhn Doe", "aab", "ab", "aa", "b", "", "Ωmega 😀", "Ωmega 😁", "x" * 300, "x" * 299]
    ssns = [f"123-45-678{d}" for d in range(6)] + ["923-45-6780", None]
    rows = [(f"C{rng.randint(1, 40)}", rng.choice([*names[:10], *names[11:], None]), rng.choice(ssns)) for _ in range(150)]
    rows += [(f"D{i}", "Very Common", f"555-00-{i:04d}") for i in range(1, 200, 9)]
    found = matching.fuzzy_links(spark.createDataFrame(rows, PEOPLE), tempfile.mkdtemp(prefix="links-"))
    collected = list(map(tuple, found.collect()))
    assert len(collected) == len(set(collected))
    assert set(collected) == every_pair(rows)


def test_job_on_the_extract(spark, sf_small):
    found = matching.customer_fuzzy_links(spark, sf_small)
    shared = customers.ssn_shared_customers(spark, sf_small).count()
    assert found.where("field = 'SSN' and edits = 0").count() == shared > 0


def test_no_records(spark):
    assert matching.fuzzy_links(spark.createDataFrame([], PEOPLE), tempfile.mkdtemp(prefix="links-")).count() == 0
