"""Where drives sit: the placement register joined to drive-days, and what it tells about failures.

The register holds one entry per change: from its first day on, an entry
replaces what earlier ones say about a drive. ``place_days`` finds the entry
that holds on each drive-day by sorting both together, so no range of days is
ever joined. Everything else here starts from placed drive-days; text is
compared exactly, and a null site, chassis or slot never matches anything
unless a function says so.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.dates import parse_date_sql, parse_snapshot_date
from fleetspark.functions.special import gamma_p, poisson_quantile
from fleetspark.operators.cleaning import CLEAN_DRIVE_DAYS_CTE
from fleetspark.operators.reliability import lifetimes_cte

PLACE = ("entry_id", "datacenter", "chassis", "slot", "firmware")
PLACED_COLUMNS = ("serial_number", "day", "model_prefix", "failure", *PLACE)
BURST_GAP_DAYS = 7
STOCK_DAYS = 90
STOCK_CERTAINTY = 0.95
RATE_DAYS = 365


def place_days(days: DataFrame, placements: DataFrame) -> DataFrame:
    """Drive-days with the register entry that holds on each: the latest that starts no later.

    Of entries that start on one day the largest ``entry_id`` counts. Its nulls
    stay null; a drive without an entry yet has nulls throughout. Entries
    without serial or first day are ignored. ``days`` has ``serial_number``
    and ``day``, and keeps its other columns.
    """
    entries = (
        placements.where(F.col("serial_number").isNotNull() & F.col("valid_from").isNotNull())
        .groupBy("serial_number", F.col("valid_from").alias("day"))
        .agg(F.max(F.struct(*PLACE)).alias("entry"))
        .withColumn("is_day", F.lit(False))
    )
    rows = days.withColumn("is_day", F.lit(True)).unionByName(entries, allowMissingColumns=True)
    # An entry sorts before the drive-day on which it starts.
    so_far = Window.partitionBy("serial_number").orderBy("day", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("is_day")
    return placed.select(*[F.col(c) for c in days.columns], "entry.*")


def placed_drive_days(clean: DataFrame, placements: DataFrame) -> DataFrame:
    """Every drive-day with the site, chassis, slot and firmware that the register gives for it."""
    return place_days(clean.select("serial_number", "day", "model_prefix", "failure"), placements).select(*PLACED_COLUMNS)


def failure_hotspots(placed: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Failures per datacenter, chassis and firmware against those that the drive models there explain.

    A model fails at its rate over the whole fleet; drives without a known
    model count as one more. ``p_value`` is the chance of at least as many
    failures if only the models mattered. Rows are first counted by model and
    place, so the rates meet counts and not drive-days.
    """
    places = ("datacenter", "chassis", "firmware")
    models = lifetimes.select("serial_number", "model")
    counts = (
        placed.join(models, "serial_number")
        .groupBy("model", *places)
        .agg(F.count(F.lit(1)).alias("drive_days"), F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failures"))
    )
    fleet = counts.groupBy("model").agg((F.sum("failures") / F.sum("drive_days")).alias("rate"))
    fleet = fleet.withColumnRenamed("model", "rated")
    kinds = F.array(*[F.struct(F.lit(p).alias("kind"), F.col(p).alias("value")) for p in places])
    found = (
        counts.join(fleet, F.col("model").eqNullSafe(F.col("rated")))
        .select("drive_days", "failures", (F.col("drive_days") * F.col("rate")).alias("expected"), F.explode(kinds).alias("at"))
        .where("at.value is not null")
        .groupBy("at.kind", "at.value")
        .agg(
            F.sum("drive_days").alias("drive_days"),
            F.sum("failures").alias("failures"),
            F.sum("expected").alias("expected_failures"),
        )
    )

    @F.pandas_udf("double")
    def at_least(failures: pd.Series, expected: pd.Series) -> pd.Series:
        return pd.Series([gamma_p(k, m) if k else 1.0 for k, m in zip(failures, expected)], dtype="float64")

    return found.withColumn("p_value", at_least("failures", "expected_failures"))


def failure_bursts(events: DataFrame, placements: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Runs of two or more failures in one chassis, each at most ``gap_days`` after the one before.

    ``events`` holds each failed drive once. Failures are counted per chassis,
    day and model before the runs are told apart.
    """
    failures = (
        place_days(events.select("serial_number", F.col("failure_day").alias("day"), "model"), placements)
        .where("chassis is not null")
        .groupBy("chassis", "day", "model")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("chassis").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(in_order))
    return (
        failures.withColumn("starts", F.when(gap <= gap_days, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(in_order))  # failures of one day share the sum
        .groupBy("chassis", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("n").alias("failures"),
            F.count_distinct("model").alias("models"),
        )
        .where("failures >= 2")
        .drop("run")
    )


def replacement_lag(lifetimes: DataFrame, placements: DataFrame) -> DataFrame:
    """Days from a failure to the next new drive of the same model at the same datacenter.

    Failures and arrivals of a model at a site are sorted together, latest
    first, so each failure sees the first arrival behind it. One new drive may
    replace several.
    """
    ends = F.array_distinct(F.array("first_day", "failure_day"))
    drives = lifetimes.where("model is not null").select("serial_number", "model", "first_day", "failure_day", F.explode(ends).alias("day"))
    at = place_days(drives.where("day is not null"), placements).where("datacenter is not null")
    place = ["datacenter", "model"]
    arrivals = at.where("day = first_day").groupBy(*place, "day").agg(F.max("day").alias("arrival"))
    failures = at.where("day = failure_day").groupBy(*place, "day").agg(F.count(F.lit(1)).alias("n"))
    # On one day failures come first: a drive that arrives that day is no replacement.
    later = Window.partitionBy(*place).orderBy(F.desc("day"), F.col("n").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    lag = F.datediff(F.last("arrival", ignorenulls=True).over(later), "day")
    return (
        failures.unionByName(arrivals, allowMissingColumns=True)
        .withColumn("lag", lag)
        .where("n is not null")
        .groupBy("datacenter")
        .agg(
            F.sum("n").alias("failures"),
            F.sum(F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)).alias("replaced"),
            F.percentile("lag", F.lit(0.5), F.col("n")).alias("median_lag_days"),
            F.min("lag").alias("min_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def reported_sites(rows: DataFrame) -> DataFrame:
    """The smallest and largest datacenter that raw snapshot rows give for a drive-day."""
    return (
        rows.where(F.col("serial_number").isNotNull() & F.col("datacenter").isNotNull())
        .groupBy("serial_number", parse_snapshot_date("date").alias("day"))
        .agg(F.min("datacenter").alias("lowest_site"), F.max("datacenter").alias("highest_site"))
        .where("day is not null")
    )


def register_audit(placed: DataFrame, placements: DataFrame, sites: DataFrame) -> DataFrame:
    """Where the placement register and the snapshots disagree, per drive and issue.

    ``unregistered``: days without an entry; ``site_conflict``: days on which a
    snapshot row names another datacenter; ``shared_slot``: days on which
    another drive has the same site, chassis and slot; ``never_reported``:
    drives of the register that no drive-day shows. ``sites`` comes from
    ``reported_sites``.
    """
    slot = ["day", "datacenter", "chassis", "slot"]
    drives = F.count(F.lit(1)).over(Window.partitionBy(*slot))
    shared = placed.where("datacenter is not null and chassis is not null and slot is not null").withColumn("drives", drives)
    conflicts = placed.join(sites, ["serial_number", "day"]).where("lowest_site <> datacenter or highest_site <> datacenter")
    found = {
        "unregistered": placed.where("entry_id is null"),
        "site_conflict": conflicts,
        "shared_slot": shared.where("drives > 1"),
    }
    issues = None
    for issue, days in found.items():
        rows = days.select("serial_number", F.lit(issue).alias("issue"), "day")
        issues = rows if issues is None else issues.unionByName(rows)
    counted = issues.groupBy("serial_number", "issue").agg(
        F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    nowhere = F.lit(None).cast("date")
    missing = (
        placements.where("serial_number is not null")
        .select("serial_number")
        .distinct()
        .join(placed.select("serial_number"), "serial_number", "left_anti")
        .select(
            "serial_number", F.lit("never_reported").alias("issue"), F.lit(0).cast("long").alias("days"),
            nowhere.alias("first_day"), nowhere.alias("last_day"),
        )
    )
    return counted.unionByName(missing)


def spare_stock(placed: DataFrame, lifetimes: DataFrame, days: int = STOCK_DAYS, certainty: float = STOCK_CERTAINTY) -> DataFrame:
    """Spare drives per datacenter and model that cover the failures to expect in the next ``days`` days.

    A model's failure rate comes from its drive-days of the last year in the
    whole fleet; the drives to cover are those of the latest day that have not
    failed. ``spares`` is the smallest number that failures stay within with
    the given certainty. A null datacenter is a group of its own.
    """
    latest = placed.agg(F.max("day")).first()[0]
    known = lifetimes.where("model is not null").select("serial_number", "model", "failed")
    year = placed.where(F.col("day") > F.date_sub(F.lit(latest), RATE_DAYS)).join(known, "serial_number")
    rates = year.groupBy("model").agg(
        (F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)) / F.count(F.lit(1))).alias("rate")
    )
    running = year.where((F.col("day") == F.lit(latest)) & ~F.col("failed"))

    @F.pandas_udf("long")
    def stock(expected: pd.Series) -> pd.Series:
        return expected.map(lambda m: poisson_quantile(certainty, m)).astype("int64")

    return (
        running.groupBy("datacenter", "model")
        .agg(F.count(F.lit(1)).alias("drives"))
        .join(rates, "model")
        .withColumn("expected_failures", F.col("drives") * days * F.col("rate"))
        .select("datacenter", "model", "drives", "expected_failures", stock("expected_failures").alias("spares"))
    )


# SQL statements of the same results, used to cross-check the DataFrame plans.
PLACED_CTE = f"""
{CLEAN_DRIVE_DAYS_CTE},
entries AS (
  SELECT serial_number, valid_from, entry_id, datacenter, chassis, slot, firmware FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, valid_from
      ORDER BY entry_id DESC, datacenter DESC NULLS LAST, chassis DESC NULLS LAST, slot DESC NULLS LAST, firmware DESC NULLS LAST) AS rn
    FROM drive_placements WHERE serial_number IS NOT NULL AND valid_from IS NOT NULL) t WHERE rn = 1
),
placed AS (
  SELECT c.serial_number, c.day, c.model_prefix, c.failure, e.entry_id, e.datacenter, e.chassis, e.slot, e.firmware
  FROM clean c ASOF LEFT JOIN entries e ON c.serial_number = e.serial_number AND c.day >= e.valid_from
)"""

PLACED_DRIVE_DAYS_SQL = f"WITH {PLACED_CTE}\nSELECT * FROM placed"

PLACEMENT_REGISTER_AUDIT_SQL = f"""
WITH {PLACED_CTE},
issues AS (
  SELECT serial_number, 'unregistered' AS issue, day FROM placed WHERE entry_id IS NULL
  UNION ALL
  SELECT p.serial_number, 'site_conflict', p.day FROM placed p WHERE EXISTS (
    SELECT 1 FROM rows_in r WHERE r.serial_number = p.serial_number AND {parse_date_sql('r.date')} = p.day AND r.datacenter <> p.datacenter)
  UNION ALL
  SELECT p.serial_number, 'shared_slot', p.day FROM placed p WHERE EXISTS (
    SELECT 1 FROM placed o WHERE o.day = p.day AND o.datacenter = p.datacenter AND o.chassis = p.chassis AND o.slot = p.slot
      AND o.serial_number <> p.serial_number)
)
SELECT serial_number, issue, COUNT(*) AS days, MIN(day) AS first_day, MAX(day) AS last_day FROM issues GROUP BY 1, 2
UNION ALL
SELECT DISTINCT serial_number, 'never_reported', 0, CAST(NULL AS DATE), CAST(NULL AS DATE) FROM drive_placements
WHERE serial_number IS NOT NULL AND serial_number NOT IN (SELECT serial_number FROM clean)
"""

REPLACEMENT_LAG_BY_DATACENTER_SQL = f"""
WITH {PLACED_CTE},
{lifetimes_cte()},
sites AS (SELECT l.*, p.day, p.datacenter FROM lifetimes l JOIN placed p USING (serial_number) WHERE l.model IS NOT NULL AND p.datacenter IS NOT NULL),
lags AS (
  SELECT f.serial_number, f.datacenter, MIN(n.first_day) - f.failure_day AS lag
  FROM sites f LEFT JOIN sites n
    ON n.day = n.first_day AND n.model = f.model AND n.datacenter = f.datacenter AND n.first_day > f.failure_day
  WHERE f.day = f.failure_day GROUP BY f.serial_number, f.datacenter, f.failure_day
)
SELECT datacenter, COUNT(*) AS failures, COUNT(lag) AS replaced, CAST(quantile_cont(lag, 0.5) AS DOUBLE) AS median_lag_days,
       CAST(MIN(lag) AS INTEGER) AS min_lag_days, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY datacenter
"""
