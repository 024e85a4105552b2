"""Physical plans: no Python evaluation, pruned partitions, one scan per profile."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from featuremart.operators.profile import null_counts
from featuremart.plans import gold, portfolio, quality, rules, silver
from featuremart.sources import raw
from featuremart.sources.snapshots import read_snapshots, write_snapshots


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    silver.silver_feature_clickstream, portfolio.loan_delinquency, portfolio.roll_rate_matrix,
    quality.exact_duplicate_rows, rules.normalize_dates, gold.label_coverage,
])
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_month_read_prunes_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="prune-"), "t")
    months = [dt.date(2023, m, 1) for m in (1, 2, 3)]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(months)], "v int, snapshot_date date")
    write_snapshots(df, path, months)
    pruned = read_snapshots(spark, path, months[:1], like=df)
    plan = _plan(pruned)
    assert "PartitionFilters: [" in plan and "snapshot_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert pruned.count() == 1


def test_label_month_filter_reaches_the_scan(spark, folder):
    plan = _plan(gold.label_store_load(spark, folder))
    assert "PushedFilters: [In(snapshot_date" in plan or "PushedFilters: [IsNotNull(snapshot_date), In(snapshot_date" in plan


def test_null_profile_scans_each_table_once(spark, folder):
    df = raw.read_raw(spark, folder, raw.FINANCIALS)
    plan = _plan(null_counts(df, raw.FINANCIALS))
    assert plan.count("FileScan") == 1
