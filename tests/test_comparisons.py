"""Statistics that compare drives, months and files, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from fleetspark.operators import counter_trends, fleet_flow, hazard, redelivery


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(n)


def negative_log_likelihood(b, rows):
    total = 0.0
    for stratum, duration, failed, *x in rows:
        if failed:
            at_risk = [np.exp(np.dot(b, o[3:])) for o in rows if o[0] == stratum and o[1] >= duration]
            total += np.dot(b, x) - np.log(sum(at_risk))
    return -total


def test_hazard_coefficients_maximize_the_likelihood(spark):
    chance = np.random.default_rng(3)
    rows = []
    for i in range(400):
        x, y = chance.random() * 4, float(chance.integers(1, 9))
        time = chance.exponential(30 / np.exp(0.5 * x - 0.2 * y)) + 1
        rows.append((["A", "B", None][i % 3], int(min(time, 40)), bool(time < 40), float(x), y))
    drives = spark.createDataFrame(rows, "stratum string, duration int, failed boolean, age_years double, capacity_tb double")
    found = hazard.proportional_hazards(drives, hazard.COVARIATES).collect()
    assert [r.covariate for r in found] == ["age_years", "capacity_tb"]
    b = np.array([r.coefficient for r in found])
    assert found[0].drives == 400 and found[0].failures == sum(r[2] for r in rows)
    # Slopes and curvature by finite differences of the likelihood as defined.
    h, unit = 1e-4, np.eye(2)
    f = lambda v: negative_log_likelihood(v, rows)
    assert all(abs(f(b + h * e) - f(b - h * e)) / (2 * h) < 1e-3 for e in unit)
    curve = [[(f(b + h * (d + e)) - f(b + h * (d - e)) - f(b - h * (d - e)) + f(b - h * (d + e))) / (4 * h * h) for e in unit] for d in unit]
    errors = np.sqrt(np.diag(np.linalg.inv(curve)))
    assert [r.std_error for r in found] == pytest.approx(errors, rel=1e-3)
    assert [r.hazard_ratio for r in found] == pytest.approx(np.exp(b))


@pytest.mark.parametrize("rows", [
    [],
    [("A", 3, False, 1.0, 2.0), ("A", 4, False, 2.0, 3.0)],
    [("A", 3, True, 1.0, 2.0), ("A", 4, False, 2.0, 2.0)],
    [("A", n + 1, n < 3, float(n), float(n % 2)) for n in range(6)],  # the young all fail first: no finite maximum
])
def test_hazard_without_an_answer_is_null(spark, rows):
    drives = spark.createDataFrame(rows, "stratum string, duration int, failed boolean, age_years double, capacity_tb double")
    found = hazard.proportional_hazards(drives, hazard.COVARIATES).collect()
    assert [(r.coefficient, r.std_error, r.hazard_ratio, r.drives) for r in found] == [(None, None, None, len(rows))] * 2


def test_drives_of_the_regression(spark):
    clean = spark.createDataFrame(
        [("a", day(0), 8760, 10**12), ("a", day(1), 8784, 10**12), ("b", day(0), None, 10**12), ("b", day(1), 5, 10**12),
         ("c", day(0), 0, -1), ("d", day(3), 4380, 2 * 10**12)],
        "serial_number string, day date, smart_9_raw long, capacity_bytes long")
    life = spark.createDataFrame(
        [("a", "X", day(0), day(9), True, day(4)), ("b", "X", day(0), day(1), False, None), ("c", "X", day(0), day(0), False, None),
         ("d", "Y", day(3), day(5), False, None)],
        "serial_number string, model_prefix string, first_day date, last_day date, failed boolean, failure_day date")
    found = {tuple(r) for r in hazard.drive_covariates(clean, life).collect()}
    assert found == {("X", 5, True, 1.0, 1.0), ("Y", 3, False, 0.5, 2.0)}


def test_counter_changes_before_failures(spark):
    columns = "serial_number string, day date, " + ", ".join(f"{c} long" for c in counter_trends.COUNTERS)

    def row(serial, n, value, other=None):
        return (serial, day(n), value, other, *[None] * 6)

    clean = spark.createDataFrame([
        row("f", 0, 900), row("f", 10, 10, 1), row("f", 30, None, 2), row("f", 40, 70), row("f", 41, 500),  # counts from day 10 to 40
        row("h1", 0, 0), row("h1", 100, 100), row("h2", 0, 4, 7), row("h2", 2, 8), row("h3", 5, 1), row("g", 3, 6), row("g", 4, 4),
    ], columns)
    life = spark.createDataFrame(
        [("f", "X", True, day(40)), ("h1", "X", False, None), ("h2", "X", False, None), ("h3", "X", False, None), ("g", "Y", True, day(4))],
        "serial_number string, model_prefix string, failed boolean, failure_day date")
    found = {tuple(r) for r in counter_trends.compare_changes(counter_trends.counter_changes(clean, life)).collect()}
    assert found == {
        ("smart_1_raw", "X", 1, 2, 2.0, 1.5, 0.75),  # 2 a day against 1 and 2
        ("smart_1_raw", "Y", 1, 0, -2.0, None, None),
        ("smart_5_raw", "X", 1, 0, 0.05, None, None),
    }


def test_strength_equals_comparing_all_pairs(spark):
    chance = np.random.default_rng(5)
    rows = [("c", "X", bool(chance.random() < 0.3), float(chance.integers(0, 12))) for _ in range(300)]
    changes = spark.createDataFrame(rows, "counter string, model_prefix string, failed boolean, change double")
    failed, healthy = [[r[3] for r in rows if r[2] == kind] for kind in (True, False)]
    wins = [(a > b) + (a == b) / 2 for a in failed for b in healthy]
    assert counter_trends.compare_changes(changes).first().strength == pytest.approx(np.mean(wins))


def test_fleet_flow_has_every_month(spark):
    life = spark.createDataFrame(
        [("X", day(0), day(100), True, day(40)),  # fails in February, reported until April
         ("X", day(1), day(5), False, None),  # gone since January
         ("X", day(95), day(93 + 7), False, None),
         ("Y", day(60), day(107), False, None),
         ("Y", day(60), day(99), False, None)],  # eight days silent
        "model_prefix string, first_day date, last_day date, failed boolean, failure_day date")
    assert sorted(tuple(r) for r in fleet_flow.fleet_flow_by_month(life).collect()) == [
        (2023, 1, "X", 2, 0, 1, 1), (2023, 2, "X", 0, 1, 0, 0), (2023, 3, "X", 0, 0, 0, 0), (2023, 3, "Y", 2, 0, 0, 2),
        (2023, 4, "X", 1, 0, 0, 1), (2023, 4, "Y", 0, 0, 1, 1)]
    assert fleet_flow.fleet_flow_by_month(life.limit(0)).count() == 0


def test_redelivered_file_against_the_one_before(spark):
    files = spark.createDataFrame(
        [("d/2023-01-01.csv", "2023-01-01", 1), ("d/2023-01-01 (1).csv", "2023-01-01 (1)", 2), ("e/2023-01-01.csv", "2023-01-01", 2),
         ("d/2023-01-02.csv", "2023-01-02", 1)], "path string, file_label string, modified_at int")
    first, second, third = "d/2023-01-01.csv", "d/2023-01-01 (1).csv", "e/2023-01-01.csv"
    pairs = redelivery.redelivered_files(files)
    assert {tuple(r) for r in pairs.collect()} == {(second, first), (third, second)}
    rows = spark.createDataFrame(
        [(first, "a", 1), (first, "a", 1), (first, "b", None), (first, None, 5), (first, "old", 1),
         (second, "a", 1), (second, "b", None), (second, "b", 2), (second, None, 6), (second, "new", 1),
         ("d/2023-01-02.csv", "a", 1)],
        "source_file string, serial_number string, smart_5_raw long")
    found = {tuple(r) for r in redelivery.redelivered_file_diff(rows, pairs).collect()}
    assert found == {(second, first, 2, 3, 3, 2), (third, second, 0, 0, 5, 0)}
