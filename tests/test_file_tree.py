"""The hand-worked edge-case tree: three layouts, reordered columns, both date
formats, nulls, a repeated row, a header-only file and files to ignore."""

import datetime as dt
import os
import zipfile

import pytest

# Made-up drive lines for the test.
TREE = {
    "data_Q4_2019/2019-12-31.csv": "date,serial_number,model,extra_1,failure\n"
    "2019-12-31,s1,ST100,7,1\n2019-12-31,s2,Seagate X,7,0\n2019-12-31,,HGST H1,7,0\n"
    "2019-12-31,s4,st100,7,1\n2019-12-31,s5,,7,0\n",
    "data_Q1_2020/2020-02-29.csv": "model,failure,date,serial_number\n"
    "CT1,0,2/29/20,s6\nDELLBOSS D,,2/29/20,s7\nST100,0,2/29/20,s8\nST100,0,2/29/20,s8\n",
    "data_Q1_2020/2020-03-01.csv": "date,serial_number,model,failure\n",
    "data_Q1_2020/2020-03-02.csv": "date,serial_number,model,failure\n2020-03-02,s8,ST100,1\n",
    "data_Q1_2020/notes.txt": "not a table\n",
    "data_Q1_2020/old/2020-01-05.csv": "date,serial_number,model,failure\n2020-01-05,s9,ST100,1\n",
    "data_Q1_2022/data_Q1_2022/2022-01-01.csv": "date,serial_number,model,failure,extra_1,extra_2\n"
    "2022-01-01,s10,TOSHIBA T,1,7,7\n2022-01-01,s11,WDC W1,0,7,7\n",
    "data_Q2_2022/data_Q2_2022 /2022-04-01.csv": "date,serial_number,model,failure\n"
    "2022-04-01,s11,WDC W1,1\n2022-04-01,s12,WD Blue,0\n",
    "data_Q4_2023/data_Q4_2023/2023-10-01.csv": "date,serial_number,model,failure\n2023-10-01,s13,ST100,1\n",
}

DAILY = {("2019-12-31", 4, 2), ("2020-02-29", 4, 0), ("2020-03-01", 0, None), ("2020-03-02", 1, 1),
         ("2022-01-01", 2, 1), ("2022-04-01", 2, 1)}
D = dt.date
BRAND_DAILY = {
    (D(2019, 12, 31), "HGST", 1, 0, 2019, 12, 31), (D(2019, 12, 31), "Others", 2, 1, 2019, 12, 31),
    (D(2019, 12, 31), "Seagate", 2, 1, 2019, 12, 31), (D(2020, 2, 29), "CT", 1, 0, 2020, 2, 29),
    (D(2020, 2, 29), "DELLBOSS", 1, None, 2020, 2, 29), (D(2020, 2, 29), "Seagate", 2, 0, 2020, 2, 29),
    (D(2020, 3, 2), "Seagate", 1, 1, 2020, 3, 2), (D(2022, 1, 1), "TOSHIBA", 1, 1, 2022, 1, 1),
    (D(2022, 1, 1), "WDC", 1, 0, 2022, 1, 1), (D(2022, 4, 1), "Others", 1, 0, 2022, 4, 1),
    (D(2022, 4, 1), "WDC", 1, 1, 2022, 4, 1),
}
BRAND_YEARLY = {("HGST", 1, 0, 2019), ("Others", 2, 1, 2019), ("Seagate", 2, 1, 2019), ("CT", 1, 0, 2020),
                ("DELLBOSS", 1, None, 2020), ("Seagate", 3, 1, 2020), ("Others", 1, 0, 2022),
                ("TOSHIBA", 1, 1, 2022), ("WDC", 2, 1, 2022)}


def _write_tree(root):
    for rel, text in TREE.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w") as f:
            f.write(text)
    return root


def _zip_tree(tree, dest):
    os.makedirs(dest, exist_ok=True)
    tops = sorted({rel.split("/")[0] for rel in TREE})
    for top in tops:
        with zipfile.ZipFile(os.path.join(dest, f"{top}.zip"), "w") as zf:
            for rel in TREE:
                if rel.startswith(top + "/"):
                    zf.write(os.path.join(tree, rel), arcname=rel)
    with open(os.path.join(dest, "data_Q1_2021 (1).zip"), "wb") as f:
        f.write(b"not a zip, made up for the test")
    return dest


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_build_reports_picks_archives_or_tree(spark, scratch_dir):
    from fleetspark import api

    tree = _write_tree(os.path.join(scratch_dir, "tree"))
    zips = _zip_tree(tree, os.path.join(scratch_dir, "zips"))
    from_zips = api.build_reports(spark, zips, os.path.join(scratch_dir, "out-zips"))
    from_tree = api.build_reports(spark, tree, os.path.join(scratch_dir, "out-tree"), require_all=False)
    assert _rows(from_zips) == _rows(from_tree) == BRAND_YEARLY
    assert api.read_archives(spark, zips).count() == api.read_quarters(spark, tree, require_all=False).count() == 14


def _files_below(root):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(root) for n in names}


def test_one_file_alone_feeds_the_counts(spark, scratch_dir):
    from fleetspark import api

    tree = _write_tree(os.path.join(scratch_dir, "tree"))
    rows = api.read_snapshot(spark, os.path.join(tree, "data_Q1_2022/data_Q1_2022/2022-01-01.csv"))
    assert _rows(api.daily_failures(rows)) == {("data_Q1_2022/data_Q1_2022/2022-01-01.csv", 1)}
    assert _rows(api.daily_summary(rows)) == {("2022-01-01", 2, 1)}
    assert {(r["source_year"], r["source_quarter"]) for r in rows.collect()} == {(2022, 1)}
