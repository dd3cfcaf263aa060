"""Stored reports: commit markers, skipped reruns, resumed and refreshed years."""

import datetime as dt
import os

import pytest

from fleetspark.operators import sinks
from fleetspark.plans.reports import brand_daily_report


def _snapshot(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            p = os.path.join(d, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_write_once_skips_committed_and_redoes_unmarked(spark, scratch_dir):
    df = spark.createDataFrame([("2020-01-01", 3, 1)], "date string, drive_count bigint, total_failures bigint")
    path = os.path.join(scratch_dir, "daily")
    assert sinks.write_daily_summary(df, path)
    assert not sinks.write_daily_summary(df.limit(0), path)
    assert _rows(sinks.read_daily_summary(spark, path)) == [("2020-01-01", 3, 1)]
    os.remove(os.path.join(path, "_SUCCESS"))
    assert sinks.write_daily_summary(df, path)
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as f:
        assert f.read() == "2020-01-01,3,1\n"


def test_quarantine_writes_two_tables_and_rule_counts(spark, scratch_dir):
    from fleetspark.operators.cleaning import write_quarantine

    # Made-up drive lines for the test.
    rows = spark.createDataFrame(
        [("f.csv", "2020-01-01", "s1", "ST1", 0, "2020-01-01"),
         ("f.csv", "2020-01-01", None, "ST1", 0, "2020-01-01"),
         ("f.csv", "12/31/19", "s2", None, 2, "2020-01-01"),
         ("f.csv", "bad", "s3", "ST1", None, "2020-01-01"),
         ("f.csv", "bad", "s3", "ST1", None, "2020-01-01")],
        "source_file string, date string, serial_number string, model string, failure int, file_label string")
    acc, quar = os.path.join(scratch_dir, "accepted"), os.path.join(scratch_dir, "quarantined")
    counts = {r["rule"]: r["rows"] for r in write_quarantine(rows, acc, quar).collect()}
    assert counts == {"null_serial": 1, "date_mismatch": 1, "null_model": 1, "bad_failure": 3, "bad_date": 2}
    assert spark.read.parquet(acc).count() == 1
    reasons = sorted(r["reasons"] for r in spark.read.parquet(quar).collect())
    assert reasons == ["bad_date,bad_failure", "bad_date,bad_failure", "date_mismatch,null_model,bad_failure",
                       "null_serial"]


def test_report_jobs_store_and_reuse_their_output(spark, sf001, scratch_dir):
    from fleetspark.plans import quality, reports

    out = os.path.join(scratch_dir, "stored")
    jobs = (reports.daily_failure_report, reports.brand_daily_report, reports.brand_yearly_report)
    first = [sorted(map(tuple, job(spark, sf001, out).collect()), key=repr) for job in jobs]
    assert all(first)
    for name in ("daily_summary", "brand_yearly", "brand_daily/source_year=2020"):
        parts = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(parts) == 1 and sinks.is_committed(spark, os.path.join(out, name))
    # Committed output is read back: a folder without tables is never looked at.
    assert sorted(map(tuple, jobs[0](spark, "nowhere", out).collect()), key=repr) == first[0]
    assert sorted(map(tuple, jobs[2](spark, "nowhere", out).collect()), key=repr) == first[2]
    os.remove(os.path.join(out, "brand_daily/source_year=2020/_SUCCESS"))
    assert sorted(map(tuple, jobs[1](spark, sf001, out).collect()), key=repr) == first[1]

    bad = quality.quarantine_bad_rows(spark, sf001, os.path.join(scratch_dir, "rules"))
    counts = {r.rule: r["rows"] for r in spark.read.parquet(os.path.join(scratch_dir, "rules/rule_counts")).collect()}
    assert counts["null_model"] == bad.where("reasons like '%null_model%'").count() > 0
