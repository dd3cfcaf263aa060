"""Brand-level reports: rollups, wide per-file counts, shares and distinct drives.

Rollup, pivot and share work on the per-file, per-brand base aggregate
(files x 7 rows), never on raw rows. Distinct-drive counts first reduce rows
to (year, brand, serial) with a partial aggregate; the sketch variant keeps
a fixed-size HyperLogLog++ buffer per group instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.brands import BRAND_LABELS, brand_case_sql, brand_of
from fleetspark.operators.reports import ELIGIBLE_ROWS_CTE

# Relative standard deviation of the distinct-count sketch (about 1%).
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def brand_failure_rollup(daily: DataFrame) -> DataFrame:
    """Drive-days and failures by folder year, quarter and brand with all subtotals."""
    d = daily.select(
        F.col("source_year").alias("year"), F.col("source_quarter").alias("quarter"),
        "model_prefix", "counts", "total_failures",
    )
    r = d.rollup("year", "quarter", "model_prefix").agg(
        F.sum("counts").cast("bigint").alias("counts"),
        F.sum("total_failures").cast("bigint").alias("total_failures"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    ).cast("int")
    return r.select(
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        "model_prefix", level.alias("level"), "counts", "total_failures",
    )


def brand_daily_wide(daily: DataFrame) -> DataFrame:
    """One row per file with rows and one row-count column per brand."""
    wide = (
        daily.groupBy("source_file", "file_label")
        .pivot("model_prefix", list(BRAND_LABELS))
        .agg(F.sum("counts"))
    )
    cols = [F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("bigint").alias(b.lower()) for b in BRAND_LABELS]
    out = wide.select(F.col("file_label").alias("date"), *cols)
    total = sum((F.col(b.lower()) for b in BRAND_LABELS), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def brand_share_by_year(daily: DataFrame) -> DataFrame:
    """Each brand's percent share of its folder year's drive-days."""
    per = daily.groupBy(F.col("source_year").cast("int").alias("year"), "model_prefix").agg(
        F.sum("counts").cast("bigint").alias("counts")
    )
    year_total = F.sum("counts").over(Window.partitionBy("year"))
    return per.withColumn("share_pct", (F.lit(100.0) * F.col("counts") / year_total).cast("double"))


def distinct_drives_by_brand_year(rows: DataFrame) -> DataFrame:
    """Exact distinct serials and drive-days per folder year and brand."""
    per = (
        rows.where(F.col("serial_number").isNotNull())
        .groupBy(F.col("source_year").cast("int").alias("year"), brand_of("model").alias("model_prefix"),
                 "serial_number")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per.groupBy("year", "model_prefix").agg(
        F.count(F.lit(1)).alias("drives"), F.sum("n").cast("bigint").alias("drive_days")
    )


def approx_distinct_drives_by_brand_year(rows: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Sketch estimate of distinct serials per folder year and brand, with exact drive-days."""
    return (
        rows.where(F.col("serial_number").isNotNull())
        .groupBy(F.col("source_year").cast("int").alias("year"), brand_of("model").alias("model_prefix"))
        .agg(
            F.approx_count_distinct("serial_number", rsd).cast("bigint").alias("drives_estimate"),
            F.count(F.lit(1)).alias("drive_days"),
        )
    )


def approx_drive_age_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of power-on hours per folder year and brand."""
    q = F.percentile_approx("smart_9_raw", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("smart_9_raw").isNotNull())
        .groupBy(F.col("source_year").cast("int").alias("year"), brand_of("model").alias("model_prefix"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "year", "model_prefix", "n",
            F.col("q")[0].cast("bigint").alias("p50_hours"),
            F.col("q")[1].cast("bigint").alias("p90_hours"),
            F.col("q")[2].cast("bigint").alias("p99_hours"),
        )
    )


def datacenter_failure_report(rows: DataFrame) -> DataFrame:
    """Drive-days, drives and failures per datacenter and brand."""
    return rows.groupBy("datacenter", brand_of("model").alias("model_prefix")).agg(
        F.count("serial_number").alias("drive_days"),
        F.count_distinct("serial_number").alias("drives"),
        F.sum("failure").cast("bigint").alias("failures"),
    )


def report_reconciliation(files: DataFrame, base: DataFrame, rows: DataFrame) -> DataFrame:
    """Per folder year: raw rows, serials and failures, and whether the three reports agree.

    The raw side is an independent count over eligible rows; the report side
    is derived from the base aggregate the reports are built from.
    """
    from fleetspark.operators import reports

    raw = rows.groupBy(F.col("source_year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("serial_number").alias("serials"),
        F.sum("failure").cast("bigint").alias("failures"),
    )
    daily = reports.brand_daily(files, base, keep_source=True)
    per_file = base.groupBy("source_file").agg(
        F.sum("serials").alias("serials"), F.sum("total_failures").alias("total_failures")
    )
    listing = files.select(F.col("path").alias("source_file"), F.col("source_year").cast("int").alias("year"))
    ds = listing.join(per_file, "source_file", "left").groupBy("year").agg(
        F.coalesce(F.sum("serials"), F.lit(0)).cast("bigint").alias("ds_serials"),
        F.sum("total_failures").cast("bigint").alias("ds_failures"),
    )
    bd = daily.groupBy(F.col("source_year").cast("int").alias("year")).agg(
        F.sum("counts").cast("bigint").alias("bd_rows"), F.sum("total_failures").cast("bigint").alias("bd_failures")
    )
    by = reports.brand_yearly(daily).groupBy("year").agg(
        F.sum("counts").cast("bigint").alias("by_rows"), F.sum("total_failures").cast("bigint").alias("by_failures")
    )
    years = listing.select("year").distinct()
    j = years.join(raw, "year", "left").join(ds, "year", "left").join(bd, "year", "left").join(by, "year", "left")
    rows_n = F.coalesce("rows", F.lit(0)).cast("bigint")
    serials_n = F.coalesce("serials", F.lit(0)).cast("bigint")
    ok = (
        (F.col("ds_serials") == serials_n)
        & F.col("ds_failures").eqNullSafe(F.col("failures"))
        & (F.coalesce("bd_rows", F.lit(0)) == rows_n)
        & F.col("bd_failures").eqNullSafe(F.col("failures"))
        & (F.coalesce("by_rows", F.lit(0)) == rows_n)
        & F.col("by_failures").eqNullSafe(F.col("failures"))
    )
    return j.select("year", rows_n.alias("rows"), serials_n.alias("serials"), "failures",
                    F.coalesce(ok, F.lit(False)).alias("consistent"))


# SQL statements of the same reports, used to cross-check the DataFrame plans.
_BRAND = brand_case_sql("model")

BRAND_FAILURE_ROLLUP_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE},
b AS (SELECT CAST(source_year AS INTEGER) AS year, CAST(source_quarter AS INTEGER) AS quarter, {_BRAND} AS model_prefix, failure FROM rows_in)
SELECT year, quarter, model_prefix, 3 AS level, CAST(COUNT(*) AS BIGINT) AS counts, CAST(SUM(failure) AS BIGINT) AS total_failures FROM b GROUP BY 1, 2, 3
UNION ALL SELECT year, quarter, NULL, 2, COUNT(*), SUM(failure) FROM b GROUP BY 1, 2
UNION ALL SELECT year, NULL, NULL, 1, COUNT(*), SUM(failure) FROM b GROUP BY 1
UNION ALL SELECT NULL, NULL, NULL, 0, COUNT(*), SUM(failure) FROM b
"""

BRAND_DAILY_WIDE_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE},
b AS (SELECT source_file, file_label, {_BRAND} AS p FROM rows_in)
SELECT file_label AS date,
       {', '.join(f"CAST(SUM(CASE WHEN p = '{lb}' THEN 1 ELSE 0 END) AS BIGINT) AS {lb.lower()}" for lb in BRAND_LABELS)},
       CAST(COUNT(*) AS BIGINT) AS total
FROM b GROUP BY source_file, file_label
"""

BRAND_SHARE_BY_YEAR_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE},
g AS (SELECT CAST(source_year AS INTEGER) AS year, {_BRAND} AS model_prefix, COUNT(*) AS counts FROM rows_in GROUP BY 1, 2)
SELECT year, model_prefix, CAST(counts AS BIGINT) AS counts, 100.0 * counts / SUM(counts) OVER (PARTITION BY year) AS share_pct FROM g
"""

DISTINCT_DRIVES_BY_BRAND_YEAR_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE}
SELECT CAST(source_year AS INTEGER) AS year, {_BRAND} AS model_prefix,
       CAST(COUNT(DISTINCT serial_number) AS BIGINT) AS drives, CAST(COUNT(*) AS BIGINT) AS drive_days
FROM rows_in WHERE serial_number IS NOT NULL GROUP BY 1, 2
"""

DATACENTER_FAILURE_REPORT_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE}
SELECT r.datacenter, {brand_case_sql('r.model')} AS model_prefix, CAST(COUNT(r.serial_number) AS BIGINT) AS drive_days,
       CAST(COUNT(DISTINCT r.serial_number) AS BIGINT) AS drives, CAST(SUM(r.failure) AS BIGINT) AS failures
FROM rows_in r JOIN eligible e ON e.path = r.source_file
WHERE list_contains(string_split(e.header_line, ','), 'datacenter')
GROUP BY 1, 2
"""

REPORT_RECONCILIATION_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE}
SELECT CAST(e.source_year AS INTEGER) AS year, CAST(COUNT(r.source_file) AS BIGINT) AS rows,
       CAST(COUNT(r.serial_number) AS BIGINT) AS serials, CAST(SUM(r.failure) AS BIGINT) AS failures, TRUE AS consistent
FROM eligible e LEFT JOIN rows_in r ON r.source_file = e.path GROUP BY 1
"""
