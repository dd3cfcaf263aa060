"""Corpus operators on small rows made up for these tests, nulls and repeated rows included."""

import gzip
import hashlib
import itertools
import os
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import classifier, hmm, line_dedup, perfect_hash, top_k, url_rules, warc
from fleetspark.llm.decontaminate import find_benchmark_passages
from fleetspark.llm.mixing import mix_to_weights, word_count
from fleetspark.llm.near_dedup import near_duplicates
from fleetspark.llm.token_store import Encoder

PASSAGE = " ".join(f"w{i}" for i in range(60))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (1, PASSAGE, "a", "x"),
        (2, PASSAGE + " more", "a", "x"),
        (3, PASSAGE.upper(), None, "x"),
        (4, None, "b", "x"),
        (5, "", "b", "x"),
        (6, "one two", "b", "x"),
        (6, "one two", "b", "x"),
        (None, "quite another text", "b", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_near_duplicates_share_the_smallest_id(documents):
    rows = near_duplicates(documents, F.col("doc_id"), F.col("text")).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(rows) == 8
    assert found[1] == (56, 1, True) and found[2] == (57, 1, False) and found[3] == (56, 1, False)
    assert found[4] == (0, 4, True) and found[5] == (0, 5, True) and found[6] == (1, 6, True)


def test_mix_keeps_every_row_and_its_limits(documents):
    rows = mix_to_weights(documents, size=word_count(F.col("text")), source=F.col("source")).collect()
    assert len(rows) == 8 and all(0 <= r.copies <= 3 for r in rows)
    targets = {r.row.source: (r.source_size, r.target) for r in rows}
    assert targets["b"] == (7, 21.0) and sum(t for _, t in targets.values()) == pytest.approx(188)
    assert mix_to_weights(documents.limit(0), F.length("text"), F.col("source")).count() == 0


def test_benchmark_passages_point_into_the_original(spark):
    docs = spark.createDataFrame([(1, "É, B-c; d e! " + "x"), (2, None)], "doc_id int, text string")
    items = spark.createDataFrame([(7, "b C d"), (8, None), (9, "nothing here")], "item_id int, text string")
    found = find_benchmark_passages(docs, "text", items, F.col("item_id"), F.col("text"), keep=["doc_id"]).collect()
    one, other = sorted(found, key=lambda r: r.row.doc_id)
    assert (one.n_words, one.n_hit, one.item_ids) == (6, 3, ["7"])
    assert "É, B-c; d e! x"[one.passages[0].first_char : one.passages[0].end_char] == "B-c; d"
    assert (other.n_words, other.n_hit, other.item_ids) == (0, 0, [])


def test_longest_url_rule_wins(spark):
    urls = ["http://A.net/en/1", "https://x.example.net/en/", "http://example.net", "x", None, "http://notexample.com/de/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    rules = url_rules.rule_table(spark, url_rules.RULES)
    found = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.apply_rules(pages, F.col("url"), rules).collect()}
    assert found[0] == ("a.net", "/en/1", "net/", "block")
    assert found[1] == ("x.example.net", "/en/", "example.net/en/", "allow")
    assert found[2] == ("example.net", "", None, "allow")
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5][2] is None


def test_repeated_passage_goes_from_the_later_document(spark):
    rows = [(1, "head\n" + PASSAGE), (2, PASSAGE + "\nown end"), (3, "head"), (4, None), (5, "head")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r for r in line_dedup.repeated_passages(docs, F.col("doc_id"), F.col("text")).collect()}
    assert [found[i].n_removed_lines for i in range(1, 6)] == [0, 1, 0, 0, 1]
    assert found[2].holders == [1] and found[2].removed[0][:2] == (0, len(PASSAGE))


def test_passage_goes_though_short_lines_cross_it(spark):
    rows = [(1, "menu\n" + PASSAGE), (2, PASSAGE + "\nmenu")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.repeated_passages(docs, F.col("doc_id"), F.col("text")).collect()}
    assert [(r.first_char, r.end_char) for r in found[2].removed] == [(0, len(PASSAGE))]
    assert found[1].n_removed_lines == 0


def test_no_common_passage_stays_in_any_order():
    chance = np.random.default_rng(3)
    for _ in range(300):
        words = chance.integers(0, 6, 12)
        later, earlier = (chance.integers(0, 12, n).tolist() for n in (14, 18))
        blocks = line_dedup.common_blocks(later, words[later].tolist(), earlier, 8)
        gone = {i for a, b in blocks for i in range(a, b)}
        rows = {tuple(earlier[a:b]) for a in range(18) for b in range(a + 1, 19)}
        for a, b in itertools.combinations(range(15), 2):
            common = tuple(later[a:b]) in rows and words[later[a:b]].sum() >= 8
            assert not common or gone & set(range(a, b))
        for a, b in blocks:
            assert words[later[a:b]].sum() >= 8


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(perfect_hash.number(perfect_hash.build(keys), keys)) == list(range(len(keys)))


def test_encoder_agrees_with_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encoder = Encoder(f.read())
    parts = ["a", "b ", "  ", "\n", "\t", "'s", "é", "\u00d7", "ŝ", "<|endoftext|>", "a\nb", " x", ".", " (", "7", "\u2014", "\x1c", "\xa0", "\u0301"]
    texts = ["".join(p) for p in itertools.product(parts, repeat=4)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_counts_the_memory_of_the_words_it_remembers():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encoder = Encoder(f.read())
    list(encoder.encode([" ".join(f"q{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(5000))]))
    assert len(encoder) > 4000
    assert encoder.held >= sys.getsizeof(encoder) + sum(sys.getsizeof(x) for pair in encoder.items() for x in pair)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_recovers_records_around_damage(pack):
    # The archive is corrupted on purpose: its second record is overwritten near the end.
    payloads = [b"page %d" % i * 30 for i in range(4)]
    rows = [
        {"refers_to": None, "payload": p, "digest": hashlib.sha1(p).hexdigest(), "bytes": len(p),
         "record_id": f"urn:page:{i}", "date": "2020-01-01T00:00:00Z", "url": "http://a/"}
        for i, p in enumerate(payloads)
    ]
    members = [pack(warc.record(r)) for r in rows]
    data = bytearray(b"".join(members))
    end = len(members[0]) + len(members[1])
    data[end - 20 : end - 12] = b"########"
    found = list(warc.salvage(pa.BufferReader(bytes(data))))
    assert [r.get("record_id") for r in found] == ["urn:page:0", None, "urn:page:2", "urn:page:3"]
    assert (found[1]["position"], found[1]["gap_bytes"]) == (len(members[0]), len(members[1]))


def test_forward_recursion_sums_over_all_state_paths():
    chance = np.random.default_rng(2)
    model = hmm.Model(chance.dirichlet([1, 1]), chance.dirichlet([1, 1], 2), chance.dirichlet([1] * 3, 2).T)
    text = np.array([0, 2, 1, 1])
    total = 0.0
    for path in itertools.product((0, 1), repeat=4):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
        total += p
    assert hmm.forward(model, text, np.array([0]), np.array([4]))[0][0] == pytest.approx(np.log10(total))


@pytest.mark.parametrize("block", [1, 3, 8])
def test_expected_counts_do_not_depend_on_blocks(monkeypatch, block):
    chance = np.random.default_rng(6)
    model = hmm.Model(chance.dirichlet([1] * 3), chance.dirichlet([1] * 3, 3), chance.dirichlet([1] * 5, 3).T)
    lengths = np.array([17, 8, 8, 3, 1])
    symbols, starts = chance.integers(0, 5, lengths.sum()), np.cumsum(lengths) - lengths
    found = []
    for size in (100, block):
        monkeypatch.setattr(hmm, "BLOCK", size)
        counts = hmm.Counts.zero(model)
        hmm.expect(model, symbols, starts, lengths, counts)
        found.append(np.concatenate([counts.start, counts.move.ravel(), counts.emit.ravel(), [counts.likelihood]]))
        # Every sequence starts once, every symbol is emitted once, and every other symbol follows a move.
        assert (counts.start.sum(), counts.move.sum(), counts.emit.sum()) == pytest.approx((5, 37 - 5, 37))
        assert counts.emit.sum(axis=1) == pytest.approx(np.bincount(symbols, minlength=5))
    assert found[0] == pytest.approx(found[1])


def test_url_rules_on_hosts_of_many_labels(spark):
    hosts = ["a." * 40_000 + "net", "a." * 40_000 + "example.net", "net", "x.net."]
    pages = spark.createDataFrame([(i, f"http://{h}/en/") for i, h in enumerate(hosts)], "page_id int, url string")
    rules = url_rules.rule_table(spark, url_rules.RULES)
    judged = url_rules.apply_rules(pages, F.col("url"), rules).select("row.page_id", "rule").collect()
    assert dict(map(tuple, judged)) == {0: "net/", 1: "example.net/en/", 2: "net/", 3: None}


def test_top_k_equals_brute_force(spark):
    vectors = np.round(np.random.default_rng(4).normal(size=(120, 6)), 2)
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (300, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.search(table, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(vectors * 1024).astype(int)
    wanted = []
    for q in range(0, 120, 20):
        order = sorted((-int(whole[i] @ whole[q]), i) for i in range(120) if i != q)[:5]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert sorted(tuple(r) for r in found) == wanted


def test_few_labels_in_a_large_corpus_still_teach(spark):
    bad = F.col("doc_id") % 3 == 0
    text = F.concat_ws(" ", F.lit("some text"), F.when(bad, "rubbish").otherwise("prose"), F.col("doc_id") % 100)
    docs = spark.range(120_000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source"), F.lit("en").alias("lang")
    ).withColumn("text", text)
    labels = spark.range(0, 120_000, 2000).select(F.col("id").alias("doc_id"))
    scored = classifier.score_quality(docs, labels, ~bad, keep=["doc_id"])
    rows = scored.groupBy((F.col("row.doc_id") % 3 == 0).alias("bad")).agg(
        F.min("quality_score").alias("low"), F.max("quality_score").alias("high")
    )
    found = {r.bad: r for r in rows.collect()}
    assert found[True].high < 0.5 < found[False].low


def test_training_sample_stays_bounded_without_ids(spark, monkeypatch):
    sizes = []
    train = classifier.co_train
    monkeypatch.setattr(classifier, "co_train", lambda rows, *more: sizes.append(len(rows)) or train(rows, *more))
    named = F.when(F.col("id") < 200, F.col("id"))
    docs = spark.range(80_000).select(
        named.alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("web").alias("source"), F.lit("en").alias("lang")
    )
    labels = spark.range(200).withColumnRenamed("id", "doc_id")
    assert classifier.score_quality(docs, labels, F.col("doc_id") % 2 == 0, keep=["doc_id"]).count() == 80_000
    assert len(sizes) == 1 and sizes[0] <= 200


def test_perfect_hash_of_few_and_unknown_keys():
    for n in (0, 1, 2, 65):
        keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
        found = perfect_hash.build(keys)
        assert sorted(perfect_hash.number(found, keys)) == list(range(n))
        assert all(-1 <= i < max(n, 1) for i in perfect_hash.number(found, keys + np.uint64(5)))


def test_stored_tokens_read_back_as_the_tokenizer_gives_them(spark, scratch_dir):
    from pyspark.sql import functions as F
    from tokenizers import Tokenizer

    from fleetspark.llm import token_store

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    # Made up for the test: odd ids, an id given twice, null and empty texts, and a long one.
    rows = [(7, "two words"), (None, "no id"), (-3, None), (9, ""), (4, "naïve  café\n" * 5000), (7, "two words more")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    store = token_store.write_tokens(documents, F.col("doc_id"), F.col("text"), path, f"{scratch_dir}/tokens")
    found = token_store.read_tokens(store, documents.select("doc_id").union(spark.sql("select 12345L")), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]
    assert sorted((r.doc_id is not None, r.doc_id, r.ids) for r in found) == sorted((i is not None, i, ids) for i, ids in expected)
    in_order, start = sorted(found, key=lambda r: r.start), 0
    assert [r.doc_id for r in in_order] == [None, -3, 4, 7, 7, 9]
    for row in in_order:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens
