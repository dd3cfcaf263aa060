"""Proportional-hazards regression of drive lifetimes, stratified by brand.

A drive's hazard is that of its brand at its time in service, times
``exp(b . x)`` for its covariates ``x``. The coefficients maximize the partial
likelihood: at each failure, the failed drive's share of the summed risk of all
drives of the brand that have lasted as long. Drives that fail after the same
time each use the full sum.

Newton's method needs those sums and their first and second moments at every
failure time. Executors add them up per brand and duration, so a step's running
sums go over calendar days and not over drives, and a few totals reach the
driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.reliability import HOURS_PER_YEAR

COVARIATES = ("age_years", "capacity_tb")
MOST_STEPS = 50
PRECISION = 1e-8  # of a coefficient, in standard errors


def drive_covariates(clean: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Per drive: brand, days in service, whether it failed, and age and capacity on its first day.

    Drives without power-on hours or a positive capacity on that day are left out.
    """
    first = clean.where("smart_9_raw is not null and capacity_bytes > 0").select(
        "serial_number",
        F.col("day").alias("first_day"),
        (F.col("smart_9_raw") / HOURS_PER_YEAR).alias("age_years"),
        (F.col("capacity_bytes") / 1e12).alias("capacity_tb"),
    )
    end = F.coalesce("failure_day", "last_day")
    return lifetimes.join(first, ["serial_number", "first_day"]).select(
        F.col("model_prefix").alias("stratum"), (F.datediff(end, "first_day") + 1).alias("duration"), "failed", *COVARIATES
    )


def likelihood(drives: DataFrame, names: list[str], b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The logarithm of the partial likelihood at ``b``, its gradient, and its negative second derivatives."""
    n = len(names)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    x = [F.col(name) for name in names]
    score = sum((float(w) * c for w, c in zip(b, x)), F.lit(0.0))
    risk = {"s": F.exp(score)} | {f"s{i}": F.exp(score) * x[i] for i in range(n)}
    risk |= {f"s{i}_{j}": F.exp(score) * x[i] * x[j] for i, j in pairs}
    own = {"d": F.lit(1.0), "l": score} | {f"d{i}": x[i] for i in range(n)}
    at_time = drives.groupBy("stratum", "duration").agg(
        *[F.sum(c).alias(name) for name, c in risk.items()],
        *[F.sum(F.when(F.col("failed"), c).otherwise(0.0)).alias(name) for name, c in own.items()],
    )
    lasting = Window.partitionBy("stratum").orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, 0)
    sums = at_time.select(*own, *[F.sum(name).over(lasting).alias(name) for name in risk]).where("d > 0")
    mean = [F.col(f"s{i}") / F.col("s") for i in range(n)]
    totals = sums.agg(
        F.sum(F.col("l") - F.col("d") * F.log("s")),
        *[F.sum(F.col(f"d{i}") - F.col("d") * mean[i]) for i in range(n)],
        *[F.sum(F.col("d") * (F.col(f"s{i}_{j}") / F.col("s") - mean[i] * mean[j])) for i, j in pairs],
    ).first()
    information = np.zeros((n, n))
    for (i, j), value in zip(pairs, totals[1 + n :]):
        information[i, j] = information[j, i] = value
    return totals[0], np.array(totals[1 : 1 + n], float), information


def fit(drives: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors, or None if the data do not fix them."""
    b = np.zeros(len(names))
    value, gradient, information = likelihood(drives, names, b)
    for _ in range(MOST_STEPS):
        if np.linalg.matrix_rank(information, tol=1e-9, hermitian=True) < len(b):
            return None
        errors = np.sqrt(np.diag(np.linalg.inv(information)))
        step = np.linalg.solve(information, gradient)
        if np.abs(step / errors).max() < PRECISION:
            return b + step, errors
        # A whole step can overshoot where the likelihood is far from a parabola.
        while True:
            found = likelihood(drives, names, b + step)
            if found[0] >= value - 1e-9 * abs(value):
                break
            step /= 2
        b, (value, gradient, information) = b + step, found
    return None


def proportional_hazards(drives: DataFrame, covariates: tuple[str, ...]) -> DataFrame:
    """One row per covariate: coefficient, standard error, hazard ratio, and the drives and failures used.

    ``drives`` has ``stratum``, ``duration``, ``failed`` and the covariates,
    and is read once per step, so it should be a stored table. The estimates
    are null where the data do not fix them: without failures, with a covariate
    that does not vary, or one that separates failed drives from all others.
    """
    spread = drives.agg(
        F.count(F.lit(1)), F.sum(F.col("failed").cast("long")), *[f(c) for c in covariates for f in (F.avg, F.stddev_pop)]
    ).first()
    count, failures = spread[0], spread[1] or 0
    means, scales = spread[2::2], spread[3::2]
    found = None
    if failures and all(scales):
        scaled = drives.select(
            "stratum", "duration", "failed", *[((F.col(c) - m) / s).alias(c) for c, m, s in zip(covariates, means, scales)]
        )
        found = fit(scaled, list(covariates))
    rows = []
    for i, name in enumerate(covariates):
        coefficient, error = (float(found[0][i] / scales[i]), float(found[1][i] / scales[i])) if found else (None, None)
        rows.append((name, coefficient, error, math.exp(coefficient) if found else None, count, failures))
    return drives.sparkSession.createDataFrame(
        rows, "covariate string, coefficient double, std_error double, hazard_ratio double, drives long, failures long"
    )
