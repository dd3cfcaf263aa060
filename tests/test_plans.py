"""Physical-plan checks that guard the scale properties of the report jobs."""

import pytest

from fleetspark.plans import brand_reports, quality, reliability, reports

JOBS = [reports.daily_rows, quality.clean_drive_days, reliability.drive_lifetimes, brand_reports.brand_failure_rollup]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_raw_rows_meet_only_the_listing(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    # The listing's path rules must not be copied onto the raw-row scan through the join key.
    assert "regexp_extract(source_file" not in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(brand_reports.brand_failure_rollup(spark, sf001))
    scan = next(line for line in plan.splitlines() if "drive_snapshots.parquet" in line)
    # Totals per quarter need no row date, so even `date` is pruned from the scan.
    assert "ReadSchema: struct<model:string,failure:int,source_file:string>" in scan


def test_large_tables_are_read_in_small_shares(spark, scratch_dir):
    path = f"{scratch_dir}/drive_snapshots.parquet"
    with open(path, "wb") as file:
        file.truncate(1 << 30)  # an empty gigabyte: only planned, never read
    assert spark.read.schema("serial_number string").parquet(path).rdd.getNumPartitions() >= 32
