"""Completeness of the archive tree: quarters, calendar days and archives.

The calendar of the report range (about 1,700 days, 19 quarters) is built
with ``sequence`` from the range parameters; everything it is compared with
is derived from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.dates import file_day
from fleetspark.functions.paths import (
    ARCHIVE_PATTERN, FIRST_QUARTER, LAST_QUARTER, eligible_files_sql, quarter_index,
)


def quarter_calendar(spark: SparkSession, first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """One row per quarter of the range: source_year, source_quarter, first and last day."""
    lo, hi = quarter_index(*first), quarter_index(*last)
    q = spark.range(lo, hi + 1).select(
        (F.col("id") / 4).cast("int").alias("source_year"),
        (F.col("id") % 4 + 1).cast("int").alias("source_quarter"),
    )
    start = F.make_date("source_year", (F.col("source_quarter") - 1) * 3 + 1, F.lit(1))
    return q.withColumn("q_start", start).withColumn("q_end", F.date_sub(F.add_months(start, 3), 1))


def day_calendar(spark: SparkSession, first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """One row per calendar day of the range, with its quarter."""
    q = quarter_calendar(spark, first, last)
    return q.select("source_year", "source_quarter",
                    F.explode(F.sequence("q_start", "q_end")).alias("day"))


def files_with_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct source files that have at least one row (a partial aggregate)."""
    return snapshots.select(F.col("source_file").alias("path")).distinct().withColumn("has_rows", F.lit(True))


def _file_days(files: DataFrame, with_rows: DataFrame) -> DataFrame:
    return files.join(with_rows, "path", "left").select(
        "path", "source_year", "source_quarter", file_day("file_label").alias("fday"),
        F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
    )


def quarter_completeness(spark: SparkSession, files: DataFrame, snapshots: DataFrame,
                         first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """Per quarter: calendar days, files, header-only files, days with rows, days without a file."""
    from fleetspark.session import materialize

    # Used twice below: written once (one row per file) so the raw rows are scanned once.
    fd = materialize(_file_days(files, files_with_rows(snapshots)), "file-days")
    per_folder = fd.groupBy("source_year", "source_quarter").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(~F.col("has_rows"), 1).otherwise(0)).cast("bigint").alias("header_only_files"),
        F.count_distinct(F.when(F.col("has_rows"), F.col("fday"))).alias("days_with_rows"),
    )
    days = day_calendar(spark, first, last)
    covered = fd.select(F.col("fday").alias("day")).where(F.col("day").isNotNull()).distinct()
    missing = (
        days.join(covered, "day", "left_anti")
        .groupBy("source_year", "source_quarter")
        .agg(F.count(F.lit(1)).alias("missing"))
    )
    cal = quarter_calendar(spark, first, last).select(
        "source_year", "source_quarter", (F.datediff("q_end", "q_start") + 1).cast("int").alias("days")
    )
    return (
        cal.join(per_folder, ["source_year", "source_quarter"], "left")
        .join(missing, ["source_year", "source_quarter"], "left")
        .select(
            "source_year", "source_quarter", "days",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("header_only_files", F.lit(0)).cast("bigint").alias("header_only_files"),
            F.coalesce("days_with_rows", F.lit(0)).cast("bigint").alias("days_with_rows"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing_days"),
        )
    )


def missing_snapshot_days(spark: SparkSession, files: DataFrame, snapshots: DataFrame,
                          first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """Calendar days of the range with no eligible file holding rows, and why."""
    fd = _file_days(files, files_with_rows(snapshots))
    per_day = fd.where(F.col("fday").isNotNull()).groupBy(F.col("fday").alias("day")).agg(
        F.max(F.col("has_rows").cast("int")).alias("any_rows")
    )
    days = day_calendar(spark, first, last).select("day")
    return (
        days.join(per_day, "day", "left")
        .where(F.coalesce(F.col("any_rows"), F.lit(0)) == 0)
        .select("day", F.when(F.col("any_rows").isNull(), F.lit("no_file")).otherwise(F.lit("header_only")).alias("reason"))
    )


def archive_inventory(spark: SparkSession, archives: DataFrame, listing: DataFrame, files: DataFrame,
                      first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """Per quarter of the range: its archive row, listed and eligible entries, and a status."""
    cal = quarter_calendar(spark, first, last).select(
        "source_year", "source_quarter",
        F.format_string("data_Q%d_%d.zip", F.col("source_quarter"), F.col("source_year")).alias("name"),
    )
    arch = archives.where(F.col("archive").rlike(ARCHIVE_PATTERN)).select(
        F.col("archive").alias("name"), F.col("archive"), F.col("member_count").cast("int").alias("member_count")
    )
    listed = listing.groupBy(F.col("archive").alias("name")).agg(F.count(F.lit(1)).alias("listed_entries"))
    elig = (
        files.select("path").join(listing.select("path", "archive"), "path")
        .groupBy(F.col("archive").alias("name")).agg(F.count(F.lit(1)).alias("eligible_files"))
    )
    out = cal.join(arch, "name", "left").join(listed, "name", "left").join(elig, "name", "left")
    listed_n = F.coalesce("listed_entries", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("archive").isNull(), F.lit("missing"))
        .when(F.col("member_count").isNull(), F.lit("unreadable"))
        .when(F.col("member_count") != listed_n, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "source_year", "source_quarter", "archive", "member_count",
        listed_n.alias("listed_entries"),
        F.coalesce("eligible_files", F.lit(0)).cast("bigint").alias("eligible_files"),
        status.alias("status"),
    )


def _quarters_sql(first=FIRST_QUARTER, last=LAST_QUARTER) -> str:
    lo, hi = quarter_index(*first), quarter_index(*last)
    return f"""quarters AS (
  SELECT CAST(i // 4 AS INTEGER) AS source_year, CAST(i % 4 + 1 AS INTEGER) AS source_quarter,
         make_date(CAST(i // 4 AS INTEGER), CAST((i % 4) * 3 + 1 AS INTEGER), 1) AS q_start
  FROM range({lo}, {hi + 1}) t(i)
),
days AS (
  SELECT source_year, source_quarter, CAST(d AS DATE) AS day FROM quarters,
         unnest(generate_series(CAST(q_start AS TIMESTAMP), CAST(q_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY)) u(d)
)"""


_FILE_DAYS_SQL = f"""
eligible AS ({eligible_files_sql()}),
with_rows AS (SELECT DISTINCT source_file AS path FROM drive_snapshots),
fd AS (
  SELECT e.path, e.source_year, e.source_quarter, TRY_CAST(substr(e.file_label, 1, 10) AS DATE) AS fday,
         w.path IS NOT NULL AS has_rows
  FROM eligible e LEFT JOIN with_rows w ON w.path = e.path
)"""

QUARTER_COMPLETENESS_SQL = f"""
WITH {_quarters_sql()}, {_FILE_DAYS_SQL},
per_folder AS (
  SELECT source_year, source_quarter, COUNT(*) AS files,
         SUM(CASE WHEN NOT has_rows THEN 1 ELSE 0 END) AS header_only_files,
         COUNT(DISTINCT CASE WHEN has_rows THEN fday END) AS days_with_rows
  FROM fd GROUP BY 1, 2
),
missing AS (
  SELECT source_year, source_quarter, COUNT(*) AS missing FROM days
  WHERE day NOT IN (SELECT fday FROM fd WHERE fday IS NOT NULL) GROUP BY 1, 2
),
ndays AS (SELECT source_year, source_quarter, COUNT(*) AS days FROM days GROUP BY 1, 2)
SELECT n.source_year, n.source_quarter, CAST(n.days AS INTEGER) AS days,
       CAST(COALESCE(p.files, 0) AS BIGINT) AS files,
       CAST(COALESCE(p.header_only_files, 0) AS BIGINT) AS header_only_files,
       CAST(COALESCE(p.days_with_rows, 0) AS BIGINT) AS days_with_rows,
       CAST(COALESCE(m.missing, 0) AS BIGINT) AS missing_days
FROM ndays n LEFT JOIN per_folder p USING (source_year, source_quarter)
LEFT JOIN missing m USING (source_year, source_quarter)
"""

MISSING_SNAPSHOT_DAYS_SQL = f"""
WITH {_quarters_sql()}, {_FILE_DAYS_SQL},
per_day AS (SELECT fday AS day, MAX(CAST(has_rows AS INTEGER)) AS any_rows FROM fd WHERE fday IS NOT NULL GROUP BY 1)
SELECT d.day, CASE WHEN p.any_rows IS NULL THEN 'no_file' ELSE 'header_only' END AS reason
FROM days d LEFT JOIN per_day p ON p.day = d.day
WHERE COALESCE(p.any_rows, 0) = 0
"""

ARCHIVE_INVENTORY_SQL = f"""
WITH {_quarters_sql()},
eligible AS ({eligible_files_sql()}),
q AS (SELECT source_year, source_quarter, printf('data_Q%d_%d.zip', source_quarter, source_year) AS name FROM quarters),
listed AS (SELECT archive AS name, COUNT(*) AS n FROM snapshot_files GROUP BY 1),
elig AS (SELECT s.archive AS name, COUNT(*) AS n FROM eligible e JOIN snapshot_files s ON s.path = e.path GROUP BY 1)
SELECT q.source_year, q.source_quarter, a.archive, CAST(a.member_count AS INTEGER) AS member_count,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS listed_entries, CAST(COALESCE(el.n, 0) AS BIGINT) AS eligible_files,
       CASE WHEN a.archive IS NULL THEN 'missing' WHEN a.member_count IS NULL THEN 'unreadable'
            WHEN a.member_count <> COALESCE(l.n, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM q LEFT JOIN archives a ON a.archive = q.name
LEFT JOIN listed l ON l.name = q.name LEFT JOIN elig el ON el.name = q.name
"""
