"""Fair comparisons of failure rates, replacement thresholds and training features, on rows made up for the tests."""

import datetime as dt
import math

import pytest

from fleetspark.functions.special import binomial_tail
from fleetspark.operators import fair_rates, replacement

LIFE = "serial_number string, model string, model_prefix string, first_day date, last_day date, failed boolean, failure_day date"


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(n)


@pytest.mark.parametrize("k,n,p", [(0, 5, 0.3), (1, 1, 0.25), (3, 10, 0.2), (9, 10, 0.97), (40, 60, 0.5), (60, 60, 0.9), (12, 400, 0.01)])
def test_binomial_tail_equals_its_sum(k, n, p):
    exact = math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))
    assert binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-11)


def test_binomial_tail_of_many_trials():
    # Half the trials or more of an even number: one half, and half the middle term.
    n = 2_000_000
    middle = math.exp(math.lgamma(n + 1) - 2 * math.lgamma(n // 2 + 1) - n * math.log(2))
    assert binomial_tail(n // 2, n, 0.5) == pytest.approx((1 + middle) / 2, rel=1e-7)
    assert binomial_tail(n, n, 0.5) == 0.0


def test_brands_against_like_drives(spark):
    year, tb = 8760, 10**12
    rows = [("X", 10, tb, 1), ("X", year - 1, tb, 0), ("Y", 0, tb + 5, 0), ("Y", 20, tb, None),  # one class: 1 failure in 4 days
            ("Y", year, tb, 1), ("Y", year, 2 * tb, 0),  # Y alone in two classes
            ("Z", 5 * year, tb, 0), ("X", None, tb, 1), ("X", 5, -1, 1), ("X", 5, None, 1)]
    clean = spark.createDataFrame(rows, "model_prefix string, smart_9_raw long, capacity_bytes long, failure int")
    found = {r.model_prefix: r for r in fair_rates.brand_comparison(clean).collect()}
    assert {b: tuple(r)[1:5] for b, r in found.items()} == {"X": (2, 1, 0.5, 2.0), "Y": (4, 1, 1.5, 1 / 1.5), "Z": (1, 0, 0.0, None)}
    # Textbook bounds of one event: 0.0253 to 5.572.
    assert (found["X"].ratio_low, found["X"].ratio_high) == (pytest.approx(0.0253 / 0.5, rel=1e-3), pytest.approx(5.5716 / 0.5, rel=1e-4))
    assert found["Z"].ratio_low is None and found["Z"].ratio_high is None
    assert fair_rates.brand_comparison(clean.limit(0)).count() == 0


def test_models_against_their_own_past(spark):
    clean = spark.createDataFrame(
        [("a", day(0), 0), ("a", day(1), 0), ("b", day(2), 1), ("a", day(95), 1), ("b", day(370), 1), ("n", day(0), 0), ("n", day(100), 0)],
        "serial_number string, day date, failure int")
    life = spark.createDataFrame([("a", "M"), ("b", "M"), ("n", None)], "serial_number string, model string")
    found = sorted(tuple(r) for r in fair_rates.rising_rates(clean, life).collect())
    assert [r[:7] for r in found] == [("M", 2023, 2, 1, 1, 3, 1), ("M", 2024, 1, 1, 1, 4, 2)]
    # At least one of two failures in a quarter of the days; at least one of three in a fifth.
    assert [r[7] for r in found] == [pytest.approx(1 - 0.75**2), pytest.approx(1 - 0.8**3)]


def test_workload_bands(spark):
    tb = 10**12 // 512
    clean = spark.createDataFrame(
        [("a", day(0), 0, 0), ("a", day(100), None, 99 * tb), ("a", day(365), 5 * tb, 6 * tb), ("a", day(366), 90 * tb, 90 * tb),  # 11 TB until it fails
         ("b", day(0), 5, 5), ("b", day(1), 4, 500), ("c", day(0), 1, 1), ("d", day(0), 7, 7), ("d", day(9), 7, 7)],
        "serial_number string, day date, smart_241_raw long, smart_242_raw long")
    life = spark.createDataFrame(
        [("a", "M", "X", day(0), day(366), True, day(365)), *[(s, "M", "X", day(0), day(9), False, None) for s in "bcd"]], LIFE)
    found = {tuple(r) for r in fair_rates.workload_rates(clean, life).collect()}
    assert found == {("X", 10, 1, 3, 1, 100 * 365 / 3), ("X", None, 2, 3, 0, 0.0), ("X", 0, 1, 2, 0, 0.0)}


def test_firmware_upgrade_against_the_old_version(spark):
    placed = spark.createDataFrame(
        [("a", day(0), 0, "v1"), ("a", day(1), 0, None), ("a", day(2), 0, "v2"), ("a", day(3), 1, "v2"), ("a", day(4), 0, "v2"),
         ("b", day(2), 0, "v1"), ("b", day(5), 1, "v1"), ("c", day(40), 0, "v1"), ("d", day(2), 0, "v1"), ("d", day(3), 0, "v3"), ("d", day(4), 0, "v1")],
        "serial_number string, day date, failure int, firmware string")
    life = spark.createDataFrame(
        [("a", "M", "X", day(0), day(4), True, day(3)), ("b", "M", "X", day(2), day(5), True, day(5)), ("c", "M", "X", day(40), day(40), False, None),
         ("d", "N", "X", day(2), day(4), False, None)], LIFE)
    effect = fair_rates.upgrade_effect(fair_rates.firmware_counts(placed, life))
    found = {tuple(r) for r in effect.selectExpr("* except (rate_ratio)", "round(rate_ratio, 9)").collect()}
    # Model M, January: 2 days and 1 failure after the upgrade, 3 days and 1 failure on the old version.
    assert found == {("M", "v1", "v2", 2, 1, 3, 1, 1.5), ("N", "v1", "v3", 1, 0, 2, 0, None), ("N", "v3", "v1", 1, 0, 1, 0, None)}


def test_replacement_at_a_threshold(spark):
    clean = spark.createDataFrame(
        [("a", day(0), 0, None), ("a", day(5), 3, None), ("a", day(10), 20, None), ("a", day(11), 500, 1),  # fails on day 10
         ("b", day(0), 1, None), ("b", day(4), 12, None), ("c", day(0), None, None)],
        "serial_number string, day date, smart_5_raw long, smart_187_raw long").selectExpr("*", "cast(null as long) smart_197_raw")
    life = spark.createDataFrame(
        [("a", "M", "X", day(0), day(11), True, day(10)), ("b", "M", "X", day(0), day(4), False, None), ("c", "M", "X", day(0), day(0), False, None)], LIFE)
    found = {tuple(r) for r in replacement.replacement_backtest(clean, life).collect()}
    expected = {(1, "X", 1, 1, 1, 5.0, 1, 4), (10, "X", 1, 1, 0, None, 1, 0), (100, "X", 1, 1, 0, None, 0, 0)}
    assert found == {(counter, *rest) for counter in ("smart_5_raw", "any") for rest in expected}


def test_features_know_only_the_past(spark):
    values = [("a", day(0), 9), ("a", day(5), 2), ("a", day(7), None), ("a", day(12), 4), ("a", day(13), 10), ("a", day(40), 11), ("a", day(41), 99)]
    failing = {day(40), day(41)}
    clean = spark.createDataFrame(
        [(s, "X", d, int(d in failing), v) for s, d, v in values], "serial_number string, model_prefix string, day date, failure int, smart_5_raw long"
    ).selectExpr("*", "1L capacity_bytes", "2L smart_9_raw", "cast(null as long) smart_187_raw", "smart_5_raw smart_197_raw")
    rows = sorted(replacement.training_features(clean).collect(), key=lambda r: r.day)
    assert [(r.days_seen, r.smart_5_rise_7d, r.smart_5_rise_30d, r.smart_187_rise_7d, r.label) for r in rows] == [
        (0, 0, 0, None, 0), (5, 0, 0, None, 0), (7, None, None, None, 0), (12, 2, 2, None, 1), (13, 6, 8, None, 1), (40, 0, 7, None, 1)]
