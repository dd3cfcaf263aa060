"""Near-duplicate groups against comparing all pairs. The texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import near_dedup


def groups(texts: list[str | None]) -> list[int]:
    """The smallest place that links reach from each text, by comparing all pairs of full sets."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and root[i] != root[j] and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def crowd(chance: np.random.Generator, copies: int, changed: int) -> list[str]:
    """Texts that share a long passage and differ in some words at its end."""
    shared = [f"s{chance.integers(10**9)}" for _ in range(64)]
    return [" ".join(shared[: 64 - changed] + [f"x{chance.integers(10**9)}" for _ in range(changed)]) for _ in range(copies)]


def test_groups_equal_comparing_all_pairs(spark):
    chance = np.random.default_rng(8)
    texts = ["", None, "one two", "one two", "One  two", "three"]
    texts += crowd(chance, 60, 4) + crowd(chance, 60, 12)  # linked throughout, and not at all
    whole = " ".join(f"w{i}" for i in range(32))  # 28 shingles
    texts += [whole, whole.rsplit(" ", 7)[0], whole.rsplit(" ", 8)[0]]  # 21 of 28 is 75 %, 20 is less
    texts += [f"{t} tail" for t in texts[6:20]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(rows, F.col("doc_id"), F.col("text")).collect()}
    assert [found[i].component_id for i in range(len(texts))] == groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


@pytest.mark.parametrize("similar", [True, False])
def test_stragglers_of_a_crowd_are_linked(spark, monkeypatch, similar):
    monkeypatch.setattr(near_dedup, "BLOCK", 300)
    texts = crowd(np.random.default_rng(9), 40, 3 if similar else 12)
    sets = [(near_dedup.set_key(s), len(s), s.view(np.int64).tolist(), near_dedup.sketch(s)[1].tolist()) for s in near_dedup.shingle_sets(pa.array(texts))]
    table = spark.createDataFrame(sets, "set_key long, n_shingles long, shingles array<long>, bits array<long>")
    crowds = table.select(F.lit(1).cast("long").alias("node"), "set_key")
    # Half of the crowd is one component so far, and the others are on their own.
    low = min(s[0] for s in sets[:20])
    known = spark.createDataFrame([(s[0], low) for s in sets[:20]], "node long, root long")
    links = near_dedup.stragglers(crowds, known, table.drop("shingles"), table.select("set_key", "shingles"), 75).collect()
    joined = {r.a for r in links} | {r.b for r in links}
    assert joined >= {s[0] for s in sets[20:]} if similar else not links


def test_a_crowd_is_joined_by_few_pairs(spark, monkeypatch):
    compared, likely_pairs = [], near_dedup.likely_pairs
    monkeypatch.setattr(near_dedup, "likely_pairs", lambda pairs, *more: compared.append(pairs.count()) or likely_pairs(pairs, *more))
    rows = spark.createDataFrame(list(enumerate(crowd(np.random.default_rng(10), 150, 3))), "doc_id long, text string")
    found = near_dedup.near_duplicates(rows, F.col("doc_id"), F.col("text"))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(compared) < 6 * 150


def test_pairs_next_to_a_crowd_are_gone_through_once(spark, monkeypatch):
    sizes, saved = [], near_dedup.saved

    def counted(rows, name):
        found = saved(rows, name)
        sizes.extend([found.count()] if name == "near-pairs" else [])
        return found

    monkeypatch.setattr(near_dedup, "saved", counted)
    chance = np.random.default_rng(11)
    texts = crowd(chance, 80, 3)
    # Each shares about two thirds of its shingles with all of the crowd, and fewer with one another.
    texts += [" ".join(texts[0].split()[:50] + [f"y{chance.integers(10**9)}" for _ in range(12)]) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(rows, F.col("doc_id"), F.col("text"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == groups(texts)
    assert sizes[0] > 500 and sum(sizes[1:]) < sizes[0]


def test_nothing_has_no_groups(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(rows, F.col("doc_id"), F.col("text")).count() == 0


def test_of_two_components_only_the_closest_pairs_are_ranked(spark):
    # A text next to a crowd of 50, and one pair of two other texts.
    pairs = [(i, 100, i, 1, 100) for i in range(50)] + [(200, 201, 5, 200, 201)]
    pairs += [(101, i, 60 + i, 100, 1) for i in range(2, 50)]  # the other way round
    rows = spark.createDataFrame(pairs, "a long, b long, apart int, root_a long, root_b long")
    found = near_dedup.closest_of_two(rows, 3).select("a", "b").collect()
    assert sorted(map(tuple, found)) == [(0, 100), (1, 100), (2, 100), (200, 201)]
