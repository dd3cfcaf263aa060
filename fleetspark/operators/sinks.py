"""Writing the reports, with commit markers and per-year resumption.

* The daily report is one CSV without header; the brand-yearly report one
  CSV with header. Both are skipped when committed output exists.
* The brand-daily report is one headered CSV per quarter-folder year, each
  year written as its own Spark job into ``<out>/source_year=<y>/``. A year
  counts as committed only when its ``_SUCCESS`` marker exists, which Spark's
  output committer writes after all of the year's files are in place; a
  half-written year has no marker and is rewritten.

Output without a marker is treated as absent. Rows are sorted by key so
reruns produce the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.reports import BRAND_DAILY_COLUMNS, BRAND_YEARLY_COLUMNS, DAILY_SUMMARY_COLUMNS
from fleetspark.sources import fs

MARKER = "_SUCCESS"
YEAR_DIR = "source_year={year}"

BRAND_DAILY_SCHEMA = (
    "date_time DATE, model_prefix STRING, counts BIGINT, total_failures BIGINT, year INT, month INT, day INT"
)
BRAND_YEARLY_SCHEMA = "model_prefix STRING, counts BIGINT, total_failures BIGINT, year INT"
DAILY_SUMMARY_SCHEMA = "date STRING, drive_count BIGINT, total_failures BIGINT"


def is_committed(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path.rstrip('/')}/{MARKER}")


def _write_csv(df: DataFrame, path: str, header: bool) -> None:
    df.coalesce(1).write.mode("overwrite").option("header", header).csv(path)


def write_daily_summary(df: DataFrame, path: str, replace: bool = False) -> bool:
    """Write the daily report (no header) unless committed output exists or is to be replaced; True when written."""
    if not replace and is_committed(df.sparkSession, path):
        return False
    _write_csv(df.select(*DAILY_SUMMARY_COLUMNS).orderBy("date"), path, header=False)
    return True


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SUMMARY_SCHEMA).option("header", False).csv(path)


def committed_years(spark: SparkSession, path: str) -> list[int]:
    """Years of a brand-daily output folder whose write completed."""
    years = []
    for name in fs.list_names(spark, path):
        if name.startswith("source_year="):
            y = int(name.split("=", 1)[1])
            if is_committed(spark, f"{path}/{name}"):
                years.append(y)
    return sorted(years)


def write_brand_daily_years(daily: DataFrame, path: str, years=None, replace: bool = False) -> list[int]:
    """Write brand-daily rows (with ``source_year``) as one headered CSV per folder year.

    ``years``: the years to write (default: every year in ``daily``). Committed
    years are skipped unless ``replace``; each year is marked committed only
    after its own write completes. Returns the years written. ``daily``
    should be a small materialized table: each year's write scans it.
    """
    spark = daily.sparkSession
    if years is None:
        years = sorted(r["source_year"] for r in daily.select("source_year").distinct().collect())
    done = set() if replace else set(committed_years(spark, path))
    written = []
    for y in years:
        if y in done:
            continue
        part = daily.where(F.col("source_year") == y).select(*BRAND_DAILY_COLUMNS)
        _write_csv(part.orderBy("date_time", "model_prefix", "counts"), f"{path}/{YEAR_DIR.format(year=y)}",
                   header=True)
        written.append(y)
    return written


def read_brand_daily(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Stored brand-daily rows of committed years (all committed years by default), with ``source_year``."""
    done = committed_years(spark, path)
    wanted = [y for y in done if years is None or y in set(years)]
    if not wanted:
        return spark.createDataFrame([], BRAND_DAILY_SCHEMA + ", source_year INT")
    paths = [f"{path}/{YEAR_DIR.format(year=y)}" for y in wanted]
    return (
        spark.read.schema(BRAND_DAILY_SCHEMA + ", source_year INT")
        .option("header", True)
        .option("basePath", path)
        .csv(paths)
    )


def write_brand_yearly(df: DataFrame, path: str, replace: bool = False) -> bool:
    """Write the brand-yearly report (one headered CSV) unless committed or to be replaced; True when written."""
    if not replace and is_committed(df.sparkSession, path):
        return False
    _write_csv(df.select(*BRAND_YEARLY_COLUMNS).orderBy("year", "model_prefix"), path, header=True)
    return True


def read_brand_yearly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRAND_YEARLY_SCHEMA).option("header", True).csv(path)
