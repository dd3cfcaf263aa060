import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.functions.brands import brand_of
from fleetspark.functions.dates import parse_snapshot_date
from fleetspark.functions.paths import quarters_in_range
from fleetspark.functions.special import chi2_ppf, gamma_p, weibull_censored_mle
from fleetspark.sources.listing import discover_snapshot_files


@pytest.mark.parametrize("model,brand", [
    ("CT250MX500SSD1", "CT"), ("DELLBOSS VD", "DELLBOSS"), ("HGST HMS5C4040ALN", "HGST"),
    ("Seagate BarraCuda", "Seagate"), ("ST4000DM000", "Seagate"), ("TOSHIBA MG07ACA14TA", "TOSHIBA"),
    ("WDC WUH721414ALE6L4", "WDC"), ("st14000", "Others"), (" ST8000", "Others"), ("Toshiba X", "Others"),
    ("Hitachi X", "Others"), ("WD Blue", "Others"), (None, "Others"), ("", "Others"),
])
def test_brand_rules(spark, model, brand):
    df = spark.createDataFrame([(model,)], "model string")
    assert df.select(brand_of("model")).first()[0] == brand


@pytest.mark.parametrize("text,expected", [
    ("2020-01-02", dt.date(2020, 1, 2)), ("1/2/20", dt.date(2020, 1, 2)), ("01/02/20", dt.date(2020, 1, 2)),
    ("2/29/20", dt.date(2020, 2, 29)), ("2/29/00", dt.date(2000, 2, 29)), ("12/31/68", dt.date(2068, 12, 31)),
    ("1/1/69", dt.date(1969, 1, 1)), ("1/1/99", dt.date(1999, 1, 1)), ("2/29/72", dt.date(1972, 2, 29)),
    ("2/29/19", None), ("2/30/20", None), ("00/00/00", None), ("2019-13-45", None), ("1/2/2020", None),
    ("unknown", None), ("1/2/3", None), (None, None), (" 2020-01-02", None), ("2020-1-02", None),
    ("001/2/20", None), ("20200-01-02", None),
])
def test_date_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_snapshot_date("d")).first()[0] == expected


def test_eligible_paths(spark):
    # Made-up tree entries covering every path rule.
    rows = [
        ("data_Q1_2019/2019-01-05.csv", "h", "flat"),
        ("data_Q1_2022/data_Q1_2022/2022-01-05.csv", "h", "nested"),
        ("data_Q2_2022/data_Q2_2022 /2022-04-05.csv", "h", "nested_space"),
        ("data_Q3_2020/2020-08-11 (1).csv", "h", "flat"),
        ("data_Q1_2020/data_Q1_2020/2020-01-05.csv", "h", "nested"),
        ("data_Q1_2022/data_Q2_2022/2022-01-05.csv", "h", None),
        ("data_Q2_2019/2019-05-20.CSV", "h", None),
        ("data_Q4_2020/2020-12-31.csv.tmp", "h", None),
        ("data_Q2_2021/.2021-05-02.csv", "h", None),
        ("data_Q3_2019/old/2019-07-05.csv", "h", None),
        ("__MACOSX/data_Q1_2022/._2022-01-04.csv", "h", None),
        ("data_Q4_2018/2018-10-01.csv", "h", None),
        ("data_Q4_2023/data_Q4_2023/2023-10-01.csv", "h", None),
        ("data_Q3_2023/data_Q3_2023/2023-09-30.csv", "h", "nested"),
        ("data_Q1_2021/2021-01-06.csv", None, None),
        ("data_Q5_2021/2021-01-06.csv", "h", None),
    ]
    listing = spark.createDataFrame(
        [(p, h, dt.datetime(2024, 1, 1)) for p, h, _ in rows], "path string, header_line string, modified_at timestamp")
    got = {r["path"]: r["layout"] for r in discover_snapshot_files(listing).collect()}
    assert got == {p: lay for p, _, lay in rows if lay}
    label = {r["path"]: r["file_label"] for r in discover_snapshot_files(listing).collect()}
    assert label["data_Q3_2020/2020-08-11 (1).csv"] == "2020-08-11 (1)"


def test_quarter_range():
    qs = quarters_in_range((2019, 1), (2023, 3))
    assert len(qs) == 19 and qs[0] == (2019, 1) and qs[-1] == (2023, 3)


def test_chi2_quantiles():
    # Textbook chi-square table values.
    assert math.isclose(chi2_ppf(0.975, 2), -2 * math.log(0.025), rel_tol=1e-12)
    assert math.isclose(chi2_ppf(0.025, 2), -2 * math.log(0.975), rel_tol=1e-12)
    assert math.isclose(chi2_ppf(0.975, 10), 20.48317735080739, rel_tol=1e-9)
    assert math.isclose(chi2_ppf(0.025, 10), 3.246972780236841, rel_tol=1e-9)
    for p, v in [(0.025, 1.0), (0.5, 7.0), (0.975, 400.0)]:
        assert math.isclose(gamma_p(v / 2, chi2_ppf(p, v) / 2), p, rel_tol=1e-10)


def _loglik(k, s, t, f, w):
    return float(np.sum(w * f * (math.log(k) - k * math.log(s) + (k - 1) * np.log(t))) - np.sum(w * (t / s) ** k))


def test_weibull_mle_is_the_maximum():
    rng = np.random.default_rng(3)
    life = 900 * rng.weibull(1.4, 400)
    cens = rng.uniform(100, 1500, 400)
    t = np.ceil(np.minimum(life, cens))
    f = (life <= cens).astype(float)
    w = np.ones_like(t)
    k, s = weibull_censored_mle(t, f, w)
    best = _loglik(k, s, t, f, w)
    for dk in (0.999, 1.001):
        for ds in (0.999, 1.001):
            assert _loglik(k * dk, s * ds, t, f, w) < best
    grid = max(_loglik(kk, ss, t, f, w) for kk in np.linspace(0.8, 2.5, 60) for ss in np.linspace(500, 1800, 60))
    assert best >= grid


def test_weibull_weights_equal_repeats():
    t = np.array([5.0, 9.0, 9.0, 20.0, 31.0, 31.0, 40.0])
    f = np.array([1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 0.0])
    k1, s1 = weibull_censored_mle(t, f, np.ones_like(t))
    k2, s2 = weibull_censored_mle(np.array([5.0, 9.0, 20.0, 31.0, 40.0]), np.array([1.0, 1.0, 0.0, 1.0, 0.0]),
                                  np.array([1.0, 2.0, 1.0, 2.0, 1.0]))
    assert math.isclose(k1, k2, rel_tol=1e-9) and math.isclose(s1, s2, rel_tol=1e-9)


def test_parse_stays_in_codegen(spark):
    df = spark.range(5).select(F.lit("1/2/20").alias("d")).select(parse_snapshot_date("d"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
