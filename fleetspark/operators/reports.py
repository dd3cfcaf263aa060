"""The three fleet reports and the per-file, per-brand base aggregate they share.

* daily summary: one row per eligible file: its label, drives with a serial
  and the failure total;
* brand daily: one row per eligible file and brand: rows, failures and the
  earliest parseable row date with its parts;
* brand yearly: one row per quarter-folder year and brand: drive-days and
  failures, summed from brand daily.

All three follow from one aggregate of the raw rows grouped by file and brand
(at most files x 7 rows), so the raw data is scanned once. The aggregate is
partial (map-side) first, which also absorbs the skew of the largest brand.
Only the small aggregate is joined with the file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.brands import brand_case_sql, brand_of
from fleetspark.functions.dates import date_parts, parse_date_sql, parse_snapshot_date
from fleetspark.functions.paths import eligible_files_sql
from fleetspark.operators.joins import join_small

DAILY_SUMMARY_COLUMNS = ("date", "drive_count", "total_failures")
BRAND_DAILY_COLUMNS = ("date_time", "model_prefix", "counts", "total_failures", "year", "month", "day")
BRAND_YEARLY_COLUMNS = ("model_prefix", "counts", "total_failures", "year")


def file_brand_aggregate(snapshots: DataFrame) -> DataFrame:
    """Rows grouped by source file and brand: the base every report derives from."""
    return (
        snapshots.select(
            "source_file",
            brand_of("model").alias("model_prefix"),
            "serial_number",
            "failure",
            parse_snapshot_date("date").alias("parsed_date"),
        )
        .groupBy("source_file", "model_prefix")
        .agg(
            F.count(F.lit(1)).alias("counts"),
            F.count("serial_number").alias("serials"),
            F.sum("failure").cast("bigint").alias("total_failures"),
            F.min("parsed_date").alias("date_time"),
        )
    )


def _with_listing(base: DataFrame, files: DataFrame, how: str) -> DataFrame:
    listing = files.select(
        F.col("path").alias("source_file"), "file_label", "source_year", "source_quarter"
    )
    if how == "inner":
        return join_small(base, listing, "source_file", "inner")
    return join_small(listing, base, "source_file", how)


def daily_summary(files: DataFrame, base: DataFrame) -> DataFrame:
    """One row per eligible file, header-only files included (drive_count 0, failures null)."""
    per_file = base.groupBy("source_file").agg(
        F.sum("serials").alias("serials"), F.sum("total_failures").alias("total_failures")
    )
    joined = _with_listing(per_file, files, "left")
    return joined.select(
        F.col("file_label").alias("date"),
        F.coalesce(F.col("serials"), F.lit(0)).cast("bigint").alias("drive_count"),
        F.col("total_failures").cast("bigint").alias("total_failures"),
    )


def file_brands(rows: DataFrame) -> DataFrame:
    """Lines, lines with a serial and failures per brand of single snapshot files, told by their names."""
    name = F.regexp_extract("source_file", r"([^/]*?)(?:\.csv)?$", 1)
    return rows.groupBy(name.alias("date"), brand_of("model").alias("model_prefix")).agg(
        F.count(F.lit(1)).alias("counts"),
        F.count("serial_number").alias("drive_count"),
        F.sum("failure").alias("total_failures"),
    )


def brand_daily(files: DataFrame, base: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per eligible file and brand with rows; files without rows give nothing."""
    joined = _with_listing(base, files, "inner")
    out = date_parts(joined, "date_time")
    cols = [F.col(c) for c in BRAND_DAILY_COLUMNS]
    cols[2] = F.col("counts").cast("bigint").alias("counts")
    if keep_source:
        cols += [F.col("source_file"), F.col("source_year"), F.col("source_quarter")]
    return out.select(*cols)


def brand_yearly(brand_daily_with_year: DataFrame, year_col: str = "source_year") -> DataFrame:
    """Drive-days and failures per folder year and brand, summed from brand daily rows."""
    return (
        brand_daily_with_year.groupBy(F.col(year_col).cast("int").alias("year"), "model_prefix")
        .agg(
            F.sum("counts").cast("bigint").alias("counts"),
            F.sum("total_failures").cast("bigint").alias("total_failures"),
        )
        .select(*BRAND_YEARLY_COLUMNS)
    )


# SQL statements of the same reports, used to cross-check the DataFrame plans.
ELIGIBLE_ROWS_CTE = f"""
eligible AS ({eligible_files_sql()}),
rows_in AS (
  SELECT s.*, e.file_label, e.source_year, e.source_quarter
  FROM drive_snapshots s JOIN eligible e ON s.source_file = e.path
)"""

DAILY_FAILURE_REPORT_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE},
per_file AS (
  SELECT source_file, COUNT(serial_number) AS n, SUM(failure) AS f FROM rows_in GROUP BY source_file
)
SELECT e.file_label AS date, CAST(COALESCE(p.n, 0) AS BIGINT) AS drive_count,
       CAST(p.f AS BIGINT) AS total_failures
FROM eligible e LEFT JOIN per_file p ON p.source_file = e.path
"""

BRAND_DAILY_REPORT_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE},
g AS (
  SELECT source_file, {brand_case_sql('model')} AS model_prefix,
         COUNT(*) AS counts, SUM(failure) AS total_failures, MIN({parse_date_sql('date')}) AS date_time
  FROM rows_in GROUP BY 1, 2
)
SELECT date_time, model_prefix, CAST(counts AS BIGINT) AS counts,
       CAST(total_failures AS BIGINT) AS total_failures,
       CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
       CAST(day(date_time) AS INTEGER) AS day
FROM g
"""

BRAND_YEARLY_REPORT_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE}
SELECT {brand_case_sql('model')} AS model_prefix, CAST(COUNT(*) AS BIGINT) AS counts,
       CAST(SUM(failure) AS BIGINT) AS total_failures, CAST(source_year AS INTEGER) AS year
FROM rows_in GROUP BY 1, 4
"""

DISCOVER_SNAPSHOT_FILES_SQL = f"""
SELECT path, file_label, CAST(source_year AS INTEGER) AS source_year,
       CAST(source_quarter AS INTEGER) AS source_quarter, layout, modified_at
FROM ({eligible_files_sql()}) e
"""

CLASSIFY_BRAND_SQL = f"""
SELECT model, {brand_case_sql('model')} AS model_prefix, CAST(COUNT(*) AS BIGINT) AS rows
FROM drive_snapshots GROUP BY model
"""

NORMALIZE_SNAPSHOT_DATES_SQL = f"""
SELECT date AS date_text, {parse_date_sql('date')} AS date, CAST(COUNT(*) AS BIGINT) AS rows
FROM drive_snapshots GROUP BY date
"""
