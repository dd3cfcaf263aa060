"""Parsing of the date text written in snapshot lines.

Two formats are accepted, everything else is null:

* ``yyyy-MM-dd`` with exactly 4, 2 and 2 digits;
* ``M/d/yy`` with one or two digits of month and day and exactly two of year,
  where years 69-99 mean 19yy and 00-68 mean 20yy (the usual two-digit pivot).

Impossible calendar dates are null. The text is not trimmed. Everything is
built from built-in expressions so the parse stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
# Two-digit years from this value up belong to the 1900s.
PIVOT_YEAR = 69


def parse_snapshot_date(text: Column | str) -> Column:
    """DATE parsed from snapshot date text, null when it does not parse.

    The US branch parses with Spark's ``yy`` (2000-2099) and moves years from
    the pivot up back one century; 19yy and 20yy agree on leap days for every
    yy the pivot moves, so impossible dates stay null either way.
    """
    c = F.col(text) if isinstance(text, str) else text
    us = F.try_to_date(c, "M/d/yy")
    us = F.when(F.year(us) >= 2000 + PIVOT_YEAR, F.add_months(us, -1200)).otherwise(us)
    # ISO shape by length, dashes and last digit (cheap; almost every line takes this branch). The
    # cast trims, and takes shorter days with text behind them; neither fits that shape. The regex
    # guard of the US branch (whose M and d would accept more digits) runs only on the other lines.
    iso_shape = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return (
        F.when(iso_shape & F.substring(c, 10, 1).between("0", "9"), c.try_cast("date"))
        .when(c.rlike(US_PATTERN), us)
        .otherwise(F.lit(None).cast("date"))
    )


def file_day(file_label: Column | str) -> Column:
    """Day a snapshot file describes: the first 10 characters of its label as yyyy-MM-dd."""
    c = F.col(file_label) if isinstance(file_label, str) else file_label
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(ISO_PATTERN), head.try_cast("date"))


def date_parts(df, column: str = "date_time"):
    """Add INT year, month and day columns taken from a DATE column."""
    c = F.col(column)
    return (
        df.withColumn("year", F.year(c).cast("int"))
        .withColumn("month", F.month(c).cast("int"))
        .withColumn("day", F.dayofmonth(c).cast("int"))
    )


def parse_date_sql(text: str = "date") -> str:
    """The same parse as a SQL expression, for SQL cross-checks."""
    us = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$'"
    yy = f"CAST(regexp_extract({text}, {us}, 3) AS INTEGER)"
    mm = f"CAST(regexp_extract({text}, {us}, 1) AS INTEGER)"
    dd = f"CAST(regexp_extract({text}, {us}, 2) AS INTEGER)"
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN TRY_CAST({text} AS DATE) "
        f"WHEN regexp_matches({text}, {us}) THEN TRY_CAST(printf('%04d-%02d-%02d', "
        f"CASE WHEN {yy} >= {PIVOT_YEAR} THEN 1900 ELSE 2000 END + {yy}, {mm}, {dd}) AS DATE) END"
    )
