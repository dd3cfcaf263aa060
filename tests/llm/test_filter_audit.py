"""The filter audit against running every order of the filters one after another."""

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetspark.llm.filter_audit import audit_filters

ROWS = [
    (1, "plain words only", "web"),
    (2, "plain words only", "web"),
    (2, "plain words only", "web"),
    (3, " ".join(f"w{i}" for i in range(250)), "web"),
    (4, " ".join(f"w{i}" for i in range(250)), "books"),
    (5, "again " * 300, "books"),
    (6, "AB\x0bAB  AB $", "books"),
    (7, " ".join(f"W{i}" for i in range(220)) + " #", None),
    (8, None, None),
    (9, "", ""),
    (None, "plain words only", "web"),
    (None, None, "web"),
    (10, "É" * 60 + "AB", "web"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (2, 1, 0), (4, 1, 1), (6, 0, 1), (None, 1, 1), (99, 1, 1), (8, None, None)]


def run_every_order() -> set[tuple]:
    order = {row: (row[0] is None, row[0] or 0) for row in ROWS}
    good = {i for i, quality, _ in LABELS if quality == 1} - {None}
    toxic = {i for i, _, bad in LABELS if bad == 1} - {None}
    fails, parts = [], Counter()
    for row in ROWS:
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text),
            any((other[1] or "") == text and order[other] < order[row] for other in ROWS),
        ]
        fails.append({letter for letter, failed in zip("ABCDE", checks) if failed})
        parts[row[2] or ""] += 1
    found, whole = [], Counter()
    for part, size in parts.items():
        here = [(row[0], failed) for row, failed in zip(ROWS, fails) if (row[2] or "") == part]
        for letters in itertools.permutations("ABCDE"):
            left = here
            for step, letter in enumerate(letters, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                whole[part, letter] += len(gone)
                failing = sum(letter in failed for _, failed in here)
                found.append((
                    part, "".join(letters), step, len(left), len(gone), failing - len(gone),
                    sum(failed == {letter} for _, failed in here), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ))
    return {(*row, whole[row[0], row[1][row[2] - 1]]) for row in found}


def audit(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, good string").withColumn("docs", F.lit("x"))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    return audit_filters(
        documents, F.col("doc_id"), F.col("text"), F.col("good"), labels, F.col("quality") == 1, F.col("toxic") == 1
    )


def test_audit_equals_running_every_order(spark):
    found = [tuple(row) for row in audit(spark, ROWS).collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == run_every_order()


def test_no_documents_give_no_rows(spark):
    assert audit(spark, []).count() == 0


def test_a_very_long_text_is_read_whole(spark):
    rows = [(1, " ".join(f"w{i}" for i in range(400_000)) + " |", "web")]
    found = {r.filter_order: r for r in audit(spark, rows).where("step = 1").collect()}
    assert found["DABCE"].removed == 1 and found["ABCDE"].removed == found["BACDE"].removed == 0
