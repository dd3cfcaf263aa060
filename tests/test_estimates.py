"""Sketch estimates against exact counts, and model scores against a brute-force AUC."""

import math

from pyspark.sql import functions as F

from fleetspark.operators import prediction
from fleetspark.plans import brand_reports, reliability


def test_distinct_drive_sketch_within_tolerance(spark, sf01):
    exact = {(r["year"], r["model_prefix"]): r["drives"]
             for r in brand_reports.distinct_drives_by_brand_year(spark, sf01).collect()}
    est = brand_reports.approx_distinct_drives_by_brand_year(spark, sf01).collect()
    assert {(r["year"], r["model_prefix"]) for r in est} == set(exact)
    for r in est:
        n = exact[(r["year"], r["model_prefix"])]
        tol = 0.1 * n if n >= 100 else 10
        assert abs(r["drives_estimate"] - n) <= tol


def test_age_quantiles_within_rank_tolerance(spark, sf01):
    from fleetspark.plans.context import Fleet

    rows = Fleet.load(spark, sf01).eligible_rows("smart_9_raw", "model").where(F.col("smart_9_raw").isNotNull())
    from fleetspark.functions.brands import brand_of

    values = {}
    for r in rows.select(F.col("source_year").alias("y"), brand_of("model").alias("b"), "smart_9_raw").collect():
        values.setdefault((r["y"], r["b"]), []).append(r["smart_9_raw"])
    for r in brand_reports.approx_drive_age_quantiles(spark, sf01).collect():
        v = sorted(values[(r["year"], r["model_prefix"])])
        n = len(v)
        assert r["n"] == n
        for p, got in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(spark):
    pairs = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.5, 0), (0.7, 0), (0.2, 1)]
    df = spark.createDataFrame([(float(s), float(y)) for s, y in pairs], "risk double, label double")
    assert math.isclose(prediction.area_under_roc(df), _brute_auc(pairs), rel_tol=1e-12)


def test_afr_bounds_bracket_the_rate(spark, sf001):
    rows = reliability.afr_confidence_by_model(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["afr_low_pct"] <= r["afr_pct"] <= r["afr_high_pct"]
        if r["failures"] == 0:
            assert r["afr_low_pct"] == 0.0
            years = r["drive_days"] / 365.0
            assert math.isclose(r["afr_high_pct"], 100 * -2 * math.log(0.025) / (2 * years), rel_tol=1e-9)


def test_labels_look_thirty_days_ahead(spark):
    clean = spark.createDataFrame(
        [("s", "2020-01-01", 0), ("s", "2020-01-31", 0), ("s", "2020-02-01", 1), ("s", "2020-02-05", 1),
         ("t", "2020-01-01", 0)],
        "serial_number string, day string, failure int").withColumn("day", F.to_date("day"))
    got = {(r["serial_number"], str(r["day"])): r["label"] for r in prediction.labeled_examples(clean).collect()}
    assert got == {("s", "2020-01-01"): 0.0, ("s", "2020-01-31"): 1.0, ("s", "2020-02-01"): 1.0,
                   ("s", "2020-02-05"): 0.0, ("t", "2020-01-01"): 0.0}


def test_gamma_p_converges_for_very_large_counts():
    from fleetspark.functions.special import gamma_p

    assert abs(gamma_p(1e8, 1e8) - 0.5) < 1e-3
