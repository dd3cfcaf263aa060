"""Placement jobs on a small fleet made up for the tests, with results worked out by hand."""

import datetime as dt
import math

import pytest

from fleetspark.functions.special import gamma_p, poisson_quantile
from fleetspark.operators import placement, reliability

REGISTER = "entry_id long, serial_number string, valid_from date, datacenter string, chassis string, slot int, firmware string"
CLEAN = "serial_number string, day date, model string, model_prefix string, failure int, capacity_bytes long, smart_9_raw long"


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(n)


@pytest.fixture(scope="module")
def register(spark):
    rows = [
        (1, "a", day(0), "east", "e1", 1, "f1"),
        (2, "a", day(5), "west", "w1", None, "f2"),
        (3, "a", day(5), "west", "w2", 4, None),  # corrects entry 2
        (4, "b", day(3), "east", "e1", 1, "f1"),  # takes the slot of a while a still has it
        (5, "c", None, "east", "e1", 2, "f1"),
        (6, None, day(0), "east", "e1", 3, "f1"),
        (7, "spare", day(0), "east", "e1", 9, "f1"),
        (8, "c", day(2), None, "e1", 5, "f1"),
        (9, "d", day(-400), "east", "e1", 6, "f1"),
        (10, "A", day(0), "east", "e1", 1, "f1"),
    ]
    return spark.createDataFrame(rows, REGISTER)


def fleet(spark, *drives):
    """Drive-days from (serial, model, first, last, failed): all days between, failing on the last if at all."""
    rows = [
        (serial, day(n), model, "X", int(failed and n == last), 1, 1)
        for serial, model, first, last, failed in drives for n in range(first, last + 1)
    ]
    return spark.createDataFrame(rows, CLEAN)


def test_the_latest_entry_that_has_started_holds(spark, register):
    clean = fleet(spark, ("a", "m", 0, 6, True), ("b", "m", 2, 3, False), ("c", "m", 1, 2, False), ("new", "m", 0, 0, False))
    placed = placement.placed_drive_days(clean, register)
    assert placed.columns == list(placement.PLACED_COLUMNS)
    found = {(r.serial_number, (r.day - day(0)).days): tuple(r)[4:] for r in placed.collect()}
    east, west, none = (1, "east", "e1", 1, "f1"), (3, "west", "w2", 4, None), (None,) * 5
    assert found == {
        ("a", 0): east, ("a", 1): east, ("a", 2): east, ("a", 3): east, ("a", 4): east, ("a", 5): west, ("a", 6): west,
        ("b", 2): none, ("b", 3): (4, "east", "e1", 1, "f1"), ("c", 1): none, ("c", 2): (8, None, "e1", 5, "f1"), ("new", 0): none,
    }


def test_register_audit(spark, register):
    clean = fleet(spark, ("a", "m", 0, 6, False), ("b", "m", 2, 4, False), ("c", "m", 1, 2, False), ("new", "m", 0, 0, False))
    raw = spark.createDataFrame(
        [("a", "2023-01-01", "east"), ("a", "1/1/23", "West"), ("a", "2023-01-02", None), ("a", "2023-01-03", "east"),
         ("c", "2023-01-03", "east"), (None, "2023-01-01", "west"), ("a", "never", "west")],
        "serial_number string, date string, datacenter string")
    placed = placement.placed_drive_days(clean, register)
    found = {tuple(r) for r in placement.register_audit(placed, register, placement.reported_sites(raw)).collect()}
    assert found == {
        ("b", "unregistered", 1, day(2), day(2)), ("c", "unregistered", 1, day(1), day(1)), ("new", "unregistered", 1, day(0), day(0)),
        ("a", "site_conflict", 1, day(0), day(0)),
        ("a", "shared_slot", 2, day(3), day(4)), ("b", "shared_slot", 2, day(3), day(4)),
        ("spare", "never_reported", 0, None, None), ("d", "never_reported", 0, None, None), ("A", "never_reported", 0, None, None),
    }


def test_hotspots_weigh_models(spark, register):
    # Model m fails on 1 of 10 days, drives without a model on 1 of 2.
    clean = fleet(spark, ("a", "m", 0, 4, True), ("d", "m", 0, 4, False), ("b", None, 3, 4, True))
    found = placement.failure_hotspots(placement.placed_drive_days(clean, register), reliability.drive_lifetimes(clean))
    rows = {(r.kind, r.value): (r.drive_days, r.failures, r.expected_failures, r.p_value) for r in found.collect()}
    assert set(rows) == {("datacenter", "east"), ("chassis", "e1"), ("firmware", "f1")}
    two = 1 - math.exp(-2) * (1 + 2)
    assert all(r == (12, 2, pytest.approx(2.0), pytest.approx(two)) for r in rows.values())


def test_bursts_chain_failures_of_a_chassis(spark, register):
    events = [("a", 0, "m"), ("b", 7, "n"), ("d", 14, None), ("A", 14, "m"), ("c", 30, "m"), ("x", 31, "m")]
    rows = spark.createDataFrame([(s, day(n), m) for s, n, m in events], "serial_number string, failure_day date, model string")
    # a, b, d and A fail in e1 a week apart each; c follows alone, and x has no place.
    assert [tuple(r) for r in placement.failure_bursts(rows, register).collect()] == [("e1", day(0), day(14), 4, 2)]


def test_lag_to_the_next_new_drive(spark):
    register = spark.createDataFrame(
        [(i, s, day(-1), site, None, None, None) for i, (s, site) in enumerate(
            [("f1", "east"), ("f2", "east"), ("f3", "east"), ("n1", "east"), ("n2", "east"), ("n3", "west"), ("f4", "west"), ("f5", None)])],
        REGISTER)
    clean = fleet(
        spark, ("f1", "m", 0, 2, True), ("f2", "m", 0, 4, True), ("f3", "k", 0, 1, True), ("n1", "m", 4, 9, False),
        ("n2", "m", 9, 9, False), ("n3", "m", 3, 9, False), ("f4", "m", 0, 9, True), ("f5", "m", 0, 1, True))
    found = placement.replacement_lag(reliability.drive_lifetimes(clean), register).collect()
    # f1 is replaced by n1 after two days and f2, which fails on the day n1 arrives, by n2 after five.
    assert {tuple(r) for r in found} == {("east", 3, 2, 3.5, 2, 5), ("west", 1, 0, None, None, None)}


def test_spares_cover_expected_failures(spark, register):
    drives = [(f"s{i}", "m", 0, 9, i == 0) for i in range(4)] + [("a", "k", 9, 9, False), ("z", None, 9, 9, False), ("gone", "k", 0, 5, False)]
    clean = fleet(spark, *drives)
    found = placement.spare_stock(placement.placed_drive_days(clean, register), reliability.drive_lifetimes(clean)).collect()
    rows = {(r.datacenter, r.model): (r.drives, r.expected_failures, r.spares) for r in found}
    # 3 drives for 90 days at 1 failure in 40 days: 6.75, and 11 is the 95 % quantile.
    assert rows == {(None, "m"): (3, pytest.approx(6.75), 11), ("west", "k"): (1, 0.0, 0)}


def test_poisson_quantile_is_the_smallest_count():
    for mean in (0.0, 0.05, 0.0513, 1.0, 6.75, 80.0):
        chance, n, total = math.exp(-mean), 0, math.exp(-mean)
        while total < 0.95:
            n += 1
            chance *= mean / n
            total += chance
        assert poisson_quantile(0.95, mean) == n
    n = poisson_quantile(0.95, 1e6)
    assert 1 - gamma_p(n + 1, 1e6) >= 0.95 > 1 - gamma_p(n, 1e6)
