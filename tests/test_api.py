"""The public operators on small made-up inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetspark import api
from fleetspark.operators import sinks


def _tree(root):
    # Made-up daily files for the test.
    files = {
        "data_Q1_2020/2020-02-29.csv": "model,failure,date,serial_number\nCT1,0,2/29/20,s6\nST100,1,2/29/20,s8\n",
        "data_Q1_2020/2020-03-01.csv": "date,serial_number,model,failure\n",
        "data_Q1_2020/old/2020-01-05.csv": "date,serial_number,model,failure\n2020-01-05,s9,ST100,1\n",
        "data_Q1_2020/notes.txt": "not a table\n",
    }
    for rel, text in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w") as f:
            f.write(text)
    return root


def test_read_snapshot_and_snapshots(spark, scratch_dir):
    root = _tree(scratch_dir)
    one = api.read_snapshot(spark, os.path.join(root, "data_Q1_2020/2020-02-29.csv"))
    place = ("data_Q1_2020/2020-02-29.csv", 2020, 1)
    assert one.columns == [
        "date", "serial_number", "model", "failure", "source_file", "source_year", "source_quarter"]
    assert {tuple(r) for r in one.collect()} == {
        ("2/29/20", "s6", "CT1", 0, *place), ("2/29/20", "s8", "ST100", 1, *place)}
    rows = api.read_snapshots(spark, [os.path.join(root, "data_Q1_2020")])
    assert {(r["source_file"], r["serial_number"]) for r in rows.collect()} == {
        ("data_Q1_2020/2020-02-29.csv", "s6"), ("data_Q1_2020/2020-02-29.csv", "s8")}


def test_projections_and_aggregates(spark):
    rows = spark.createDataFrame(
        [("2/29/20", "s6", "CT1", 0, "data_Q1_2020/2020-02-29.csv", 2020, 1),
         ("2/29/20", None, "ST100", None, "data_Q1_2020/2020-02-29.csv", 2020, 1),
         ("2020-03-02", "s8", "st100", 1, "data_Q1_2020/2020-03-02.csv", 2020, 1),
         ("2018-12-01", "s9", "HGST H", 1, "data_Q4_2018/2018-12-01.csv", 2018, 4)],
        "date string, serial_number string, model string, failure int, source_file string, "
        "source_year int, source_quarter int")
    assert api.filter_quarters(rows).count() == 3
    labels = {r["date"] for r in api.file_date(rows).collect()}
    assert labels == {"2020-02-29", "2020-03-02", "2018-12-01"}
    assert {r["model_prefix"] for r in api.classify_brand(rows).collect()} == {"CT", "Seagate", "Others", "HGST"}
    assert api.normalize_dates(rows).where(F.col("date") == dt.date(2020, 2, 29)).count() == 2
    inrange = api.filter_quarters(rows)
    assert {tuple(r) for r in api.daily_summary(inrange).collect()} == {("2020-02-29", 1, 0), ("2020-03-02", 1, 1)}
    assert {tuple(r) for r in api.daily_failures(inrange).collect()} == {
        ("data_Q1_2020/2020-02-29.csv", 0), ("data_Q1_2020/2020-03-02.csv", 1)}
    assert {tuple(r) for r in api.daily_drive_count(inrange).collect()} == {
        ("data_Q1_2020/2020-02-29.csv", 1), ("data_Q1_2020/2020-03-02.csv", 1)}
    bd = api.brand_daily(inrange)
    assert {tuple(r) for r in api.project_report(bd, "brand_daily").collect()} == {
        (dt.date(2020, 2, 29), "CT", 1, 0, 2020, 2, 29), (dt.date(2020, 2, 29), "Seagate", 1, None, 2020, 2, 29),
        (dt.date(2020, 3, 2), "Others", 1, 1, 2020, 3, 2)}
    assert {tuple(r) for r in api.brand_yearly(bd).collect()} == {
        ("CT", 1, 0, 2020), ("Seagate", 1, None, 2020), ("Others", 1, 1, 2020)}


def test_union_preview_and_listing_filter(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    u = api.union_batches(a, b, a)
    assert sorted(map(tuple, u.collect()), key=repr) == [(1, "x"), (1, "x"), (2, None)]
    assert [tuple(r) for r in api.preview(u, 2).collect()] == [(1, "x"), (1, "x")]
    listing = spark.createDataFrame(
        [("data_Q1_2020/2020-01-01.csv", "h"), ("data_Q1_2020/x.CSV", "h"), ("data_Q1_2020/e.csv", None)],
        "path string, header_line string")
    assert [r["path"] for r in api.filter_snapshot_files(listing).collect()] == ["data_Q1_2020/2020-01-01.csv"]


def test_write_once_and_missing_partitions(spark, scratch_dir):
    df = spark.createDataFrame([("a", 2019, 1), ("b", 2020, 2), ("c", 2020, 3)], "k string, year int, n int")
    path = os.path.join(scratch_dir, "parts")
    assert api.write_missing_partitions(df, path, "year") == [2019, 2020]
    assert sinks.is_committed(spark, os.path.join(path, "year=2019"))
    os.remove(os.path.join(path, "year=2020", "_SUCCESS"))
    assert api.write_missing_partitions(df, path, "year") == [2020]
    odd = spark.createDataFrame([("b", 1), (None, 2), ("", 3)], "k string, n int")
    assert api.write_missing_partitions(odd.where("k = 'b'"), os.path.join(scratch_dir, "odd"), "k") == ["b"]
    assert api.write_missing_partitions(odd, os.path.join(scratch_dir, "odd"), "k") == ["", None]
    assert api.write_missing_partitions(odd, os.path.join(scratch_dir, "odd"), "k") == []
    paths = spark.createDataFrame([("a/b", 1), ("50%: x", 2), ("é", 3)], "k string, n int")
    assert api.write_missing_partitions(paths, os.path.join(scratch_dir, "paths"), "k") == ["50%: x", "a/b", "é"]
    assert api.write_missing_partitions(paths, os.path.join(scratch_dir, "paths"), "k") == []
    read = spark.read.option("header", True).csv(os.path.join(scratch_dir, "paths"))
    assert {tuple(r) for r in read.collect()} == {("1", "a/b"), ("2", "50%: x"), ("3", "é")}
    calls = []
    out = os.path.join(scratch_dir, "once")
    assert api.write_once(lambda: calls.append(1) or df, out, lambda d, p: d.write.csv(p))
    assert not api.write_once(lambda: calls.append(1) or df, out, lambda d, p: d.write.csv(p))
    assert calls == [1]


def test_report_of_a_single_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "2020-02-29 (1).csv")
    with open(path, "w") as f:
        f.write("model,failure,date,serial_number\nCT1,,2/29/20,s6\nST100,1,2/29/20,s8\nST1,0,never,\nST1,0,,s8\n")
    assert {tuple(r) for r in api.single_file_report(spark, path).collect()} == {
        ("2020-02-29 (1)", "CT", 1, 1, None), ("2020-02-29 (1)", "Seagate", 3, 2, 1)}
    for text in ("", "model,failure,date,serial_number\n"):
        with open(path, "w") as f:
            f.write(text)
        assert api.single_file_report(spark, path).count() == 0
