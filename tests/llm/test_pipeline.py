"""The corpus pipeline from raw documents to token ids. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which seven rivers meet below the old glass bridge at night"


def prose(seed: int, words: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghilmnoprstu", k=chance.randrange(3, 9))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i) + (" zorgblat" * 3 if i % 4 == 0 else ""), "web" if i % 3 else None) for i in range(400)]
    rows += [(1000 + i, prose(i) + " copied", "web") for i in range(1, 100, 4)]  # near copies of good documents
    rows += [(2000 + i, prose(5000 + i) + " " + ITEM, "books") for i in range(20)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(0, 400) if i % 5 < 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_whole_pipeline(spark, folder):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        ids[name] = [r.doc_id for r in docs.collect()]
    good = set(texts) - {i for i in range(0, 400, 4)}
    assert set(ids["quality"]) == good
    # Of a document and its near copy one stays; the rest has no copies.
    copies = {i - 1000 for i in good if 1000 <= i < 2000}
    left = ids["near_duplicates"]
    assert len(left) == len(set(left)) == len(good) - len(copies)
    assert {i % 1000 for i in left if i < 2000} == {i % 1000 for i in good if i < 2000}
    assert set(ids["decontamination"]) == {i for i in left if i < 2000}
    assert set(ids["mixing"]) <= set(ids["decontamination"]) and ids["mixing"]
    tokens = corpus_pipeline.store_tokens(spark, docs, folder).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        tokenizer = Tokenizer.from_str(f.read())
    assert sorted(r.doc_id for r in tokens) == sorted(ids["mixing"])
    for r in tokens[:50]:
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1


def test_near_duplicates_without_ids(spark):
    one, other = prose(1), prose(2)
    rows = [(None, one, "a"), (None, one + " more", "a"), (None, other, "a"), (7, other + " more", "a"), (7, prose(3), "a"),
            (7, prose(3), "a"), (None, None, "a"), (None, "", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    starts = sorted((r.text or "")[:20] for r in kept)
    assert starts == sorted([one[:20], other[:20], prose(3)[:20], "", ""])


def test_nothing_goes_through(spark, folder):
    docs = documents(spark, []).where(F.lit(True))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
