"""The prefix trie against one built from whole sequences. All chat turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetspark.llm import prefix_trie as trie


def whole_sequences(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    found = set()
    for key, members in nodes.items():
        under = [k for k in nodes if k[: len(key)] == key]
        childless = [k for k in under if not any(len(o) == len(k) + 1 and o[:-1] == k for o in nodes)]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(key))
        found.add((
            min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members),
            sum(len(k) == len(key) + 1 for k in under), len(childless),
            sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in under if k), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def build(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    return trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def some_conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    chance, found = random.Random(5), {}
    for c in range(-3, n):
        turns = [(chance.choice("ua"), chance.choice(["", "é", "long text", "b"])) for _ in range(chance.randrange(6))]
        found[c * 7] = turns if chance.random() < 0.8 else [("u", "common"), ("a", "reply")] + turns
    return found


def test_trie_equals_one_of_whole_sequences(spark):
    conversations = some_conversations(300)
    conversations |= {9000 + i: [("u", "hot")] for i in range(0, 9000, 31)}  # ids of many chunks end at one node
    found = [tuple(r) for r in build(spark, conversations).collect()]
    assert len(found) == len(set(found)) and set(found) == whole_sequences(conversations)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    conversations = some_conversations(60)
    monkeypatch.setattr(trie, "count_min", lambda prefixes: np.full((trie.ROWS, 4096), 2, np.uint8))
    assert {tuple(r) for r in build(spark, conversations).collect()} == whole_sequences(conversations)


def test_nulls_ties_and_nothing(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 0, None, None), (2, None, "", ""), (None, 0, "u", "lost"), (3, 0, "u", "x"), (3, 0, "u", "x"), (4, 0, "u", "x")]
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(1, 0), (1, 1), (3, 1), (3, 2)}
    assert found[1, 0].n_convs == 4 and found[1, 1].n_convs == 2 and found[3, 1].n_convs == 2
    assert trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_long_texts_differ_by_their_end(spark):
    text = F.concat(F.repeat(F.lit("word "), 1_000_000), F.when(F.col("id") > 1, "b").otherwise("a"))
    turns = spark.range(3).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("u").alias("role"), text.alias("text"))
    found = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in trie.prefix_trie(turns).collect()}
    assert found == {(0, 0): (3, 5_000_001), (0, 1): (2, 5_000_001), (2, 1): (1, 0)}


def test_names_do_not_depend_on_batches():
    chance = np.random.default_rng(2)
    ids = np.repeat(np.arange(40), chance.integers(1, 9, 40))
    hashes = chance.integers(0, 256, (len(ids), 16), np.uint8)
    hashes[np.append(True, ids[1:] != ids[:-1])] = 0
    rows = pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array([h.tobytes() for h in hashes]), pa.array(chance.integers(0, 50, len(ids)))], ["conv_id", "hash", "bytes"]
    )
    whole = pa.Table.from_batches(trie.name_prefixes([rows])).to_pylist()
    for size in (1, 2, 7):
        cut = [rows.slice(at, size) for at in range(0, len(rows), size)]
        assert pa.Table.from_batches(trie.name_prefixes(cut)).to_pylist() == whole
