"""Jobs without a SQL statement, checked against brute-force versions on small data."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featuremart.plans import customers, features, merge, portfolio
from featuremart.plans.features import cleaned_financials, financial_numeric_columns
from featuremart.plans.merge import attribute_captures


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_identity_groups_match_union_find(spark, folder):
    pairs = [(r.Customer_ID, r.SSN) for r in customers.id_ssn_pairs(spark, folder).collect()
             if r.Customer_ID is not None]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_ssn = defaultdict(list)
    for cid, ssn in pairs:
        find(cid)
        if ssn is not None and re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", ssn):
            by_ssn[ssn].append(cid)
    for ids in by_ssn.values():
        for other in ids[1:]:
            union(ids[0], other)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    want = {cid: (min(members), len(members)) for members in groups.values() for cid in members}
    got = {r.Customer_ID: (r.person_id, r.group_size)
           for r in customers.customer_identity_resolution(spark, folder).collect()}
    assert got == want


def test_distinct_customer_estimate_is_within_five_percent(spark, folder):
    est = {r.snapshot_date: r.customers_estimate for r in features.approx_distinct_customers(spark, folder).collect()}
    from featuremart.functions.dates import bronze_date, is_month_start
    from featuremart.functions.text import silver_text
    from featuremart.sources import raw

    exact = (
        raw.read_raw(spark, folder, raw.CLICKSTREAM)
        .select(silver_text("Customer_ID").alias("c"), bronze_date("snapshot_date").alias("m"))
        .where(is_month_start("m") & F.col("c").isNotNull())
        .groupBy("m").agg(F.count_distinct("c").alias("n")).collect()
    )
    assert set(est) == {r.m for r in exact}
    for r in exact:
        assert abs(est[r.m] - r.n) <= 0.05 * r.n


def test_quantiles_are_values_within_rank_tolerance(spark, folder):
    fin = cleaned_financials(spark, folder)
    cols = financial_numeric_columns(fin)
    values = defaultdict(list)
    for r in fin.select("snapshot_date", *cols).collect():
        for c in cols:
            if r[c] is not None:
                values[(c, r.snapshot_date)].append(r[c])
    got = features.approx_feature_quantiles(spark, folder).collect()
    assert {(r.column_name, r.snapshot_date) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.column_name, r.snapshot_date)])
        n = len(vs)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in vs
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_psi_matches_brute_force(spark, folder):
    months = [dt.date(2023, m, 1) for m in range(1, 13)]
    fin = cleaned_financials(spark, folder, months)
    cols = financial_numeric_columns(fin)
    values = defaultdict(list)
    for r in fin.select("snapshot_date", *cols).collect():
        for c in cols:
            if r[c] is not None:
                values[(c, r.snapshot_date)].append(r[c])

    def cuts(vs):
        vs = sorted(vs)
        n = len(vs)
        return [next(v for i, v in enumerate(vs) if (i + 1) * 10 >= k * n) for k in range(1, 10)]

    def shares(vs, cut):
        counts = [0] * 10
        for v in vs:
            counts[sum(1 for c in cut if v > c)] += 1
        return [max(c / len(vs), 0.0001) for c in counts]

    want = {}
    for c in cols:
        for prev, cur in zip(months, months[1:]):
            a, b = values.get((c, prev)), values.get((c, cur))
            if a and b:
                cut = cuts(a)
                p, q = shares(a, cut), shares(b, cut)
                want[(c, cur)] = sum((qi - pi) * math.log(qi / pi) for pi, qi in zip(p, q))
    got = {(r.column_name, r.snapshot_date): r.psi for r in features.feature_drift_psi(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_as_of_join_matches_brute_force(spark, folder):
    fin = cleaned_financials(spark, folder).select("Customer_ID", "snapshot_date").distinct().collect()
    dates = defaultdict(list)
    for r in fin:
        dates[r.Customer_ID].append(r.snapshot_date)
    got = features.as_of_feature_join(spark, folder).collect()
    for r in got:
        before = [d for d in dates.get(r.Customer_ID, []) if d <= r.snapshot_date]
        assert r.features_date == (max(before) if before else None)
    labels = features.label_keys(spark, folder)
    assert len(got) == labels.count()


def test_steady_state_sums_to_one_and_is_stationary(spark, folder):
    moves = portfolio.bucket_transitions(portfolio.read_instalments(spark, folder))
    pooled = {(r.from_bucket, r.to_bucket): r.n for r in
              moves.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = {r.bucket: r.share for r in portfolio.delinquency_steady_state(spark, folder).collect()}
    assert sum(shares.values()) == pytest.approx(1.0)
    out = defaultdict(int)
    for (a, _), n in pooled.items():
        out[a] += n
    for b in shares:
        inflow = sum(shares[a] * pooled.get((a, b), 0) / out[a] for a in shares if out[a])
        inflow += shares[b] if out[b] == 0 else 0.0
        assert inflow == pytest.approx(shares[b], abs=1e-9)


def test_current_loans_keep_highest_instalment(spark, folder):
    inst = portfolio.read_instalments(spark, folder)
    want = {r.loan_id: r.m for r in inst.groupBy("loan_id").agg(F.max("installment_num").alias("m")).collect()}
    got = {r.loan_id: r.installment_num for r in merge.current_loans(spark, folder).collect()}
    assert got == want


def test_attribute_history_matches_brute_force(spark, folder):
    rows = attribute_captures(spark, folder).select("Customer_ID", "snapshot_date", "Occupation", "Segment").collect()
    per = defaultdict(dict)
    for r in rows:
        per[r.Customer_ID].setdefault(r.snapshot_date, set()).add((r.Occupation, r.Segment))
    got = defaultdict(list)
    for r in merge.attribute_history(spark, folder).collect():
        got[r.Customer_ID].append((r.valid_from, r.valid_to, r.Occupation, r.Segment, r.is_current))
    assert set(got) == set(per)
    for cid, months in per.items():
        if any(len(v) > 1 for v in months.values()):
            continue  # two different captures in one month leave the order open
        seq = [(d, next(iter(months[d]))) for d in sorted(months)]
        starts = [seq[0]] + [b for a, b in zip(seq, seq[1:]) if a[1] != b[1]]
        want = [(d, (starts[i + 1][0] if i + 1 < len(starts) else None), v[0], v[1], i + 1 == len(starts))
                for i, (d, v) in enumerate(starts)]
        assert sorted(got[cid], key=lambda x: x[0]) == want
