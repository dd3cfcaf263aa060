"""The secret scanner. All credentials in this file are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import secrets
from fleetspark.llm.words import NOT_ALPHANUMERIC, hash_words


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The known shapes by their definition."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def scan(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "row int, text string, spans string")
    found = {r.row.row: [tuple(s) for s in r.spans] for r in secrets.find_secrets(rows, F.col("text"), ["row"]).collect()}
    return [found[i] for i in range(len(texts))]


def test_known_shapes_equal_their_definition(spark):
    chance = random.Random(3)
    parts = ["secret", "TOKEN", "api_key", "Key", "=", ":", " ", '"', "é", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "cafe", "x9", "\n"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(1, 30))) for _ in range(3000)]
    order = {kind: i for i, kind in enumerate(secrets.KINDS)}
    for text, spans in zip(texts, scan(spark, texts)):
        known = [s[:3] for s in spans if s[0] != "guess"]
        assert known == sorted(plain_spans(text), key=lambda s: (s[1], order[s[0]]))
        for _, a, b, _ in (s for s in spans if s[0] == "guess"):
            assert all(b <= start or stop <= a for _, start, stop in known)


def test_hard_values_in_credential_contexts(spark):
    prose = ["the password must be changed after the holidays, said the summerhouse owner"] * 20
    texts = [
        "my passphrase is qV7#kd!92xLmz.",
        "the password must be changed",
        "passcode -> summerhouse2019",
        "pwd: qwertyuiop12345",
        "a token of appreciation, the secret sauce",
        "é bearer zR8_vv-Qm31pLk0x yes",
        None, "", "credentials",
    ]
    found = scan(spark, texts + prose)
    spans = [[(kind, t[a:b]) for kind, a, b, _ in row] for t, row in zip(texts, found)]
    assert spans[0] == [("guess", "qV7#kd!92xLmz")] and spans[5] == [("guess", "zR8_vv-Qm31pLk0x")]
    assert all(row == [] for i, row in enumerate(spans) if i not in (0, 5))


def test_a_secret_does_not_vouch_for_itself(spark):
    found = scan(spark, ["pwd -> zufallswortgebilde" for _ in range(50)])
    assert all([s[0] for s in row] == ["guess"] for row in found)


def test_cheapest_cut_equals_trying_all():
    chance = random.Random(1)

    def cheapest(value, spans):
        if not value:
            return 0.0
        best = float("inf")
        for n in range(1, len(value) + 1):
            ways = [sum(map(secrets.by_brute_force, value[:n]))] + [g for a, b, g in spans if (a, b) == (0, n)]
            rest = [(a - n, b - n, g) for a, b, g in spans if a >= n]
            best = min(best, min(ways) + secrets.NEW_SPAN + cheapest(value[n:], rest))
        return best

    for _ in range(150):
        value = "".join(chance.choices("ab1#é2019", k=chance.randrange(1, 10)))
        edges = [sorted(chance.sample(range(len(value) + 1), 2)) for _ in range(5)]
        spans = [(a, b, chance.random() * 4) for a, b in edges] + list(secrets.patterns(value))
        assert secrets.guess_cost(value, spans) == pytest.approx(cheapest(value, spans))


def test_patterns_and_words_inside_a_value():
    found = {(a, b) for a, b, _ in secrets.patterns("İx2019-05-17qwertzabab")}
    assert {(2, 12), (2, 6), (12, 17), (18, 22)} <= found
    hashes = np.sort(hash_words(pa.array(["summer", "größe"]), NOT_ALPHANUMERIC)[0])
    words = secrets.Dictionary(hashes, np.array([1.0, 2.0])).words("xSummergrößeé")
    assert sorted((a, b) for a, b, _ in words) == [(1, 7), (7, 12)]


def test_a_long_text_is_scanned_to_its_end(spark):
    text = "word " * 400_000 + "secret=" + "k3" * 50_000 + " pwd " + "hJ7%" * 20_000 + "x"
    (spans,) = scan(spark, [text])
    assert [s[:3] for s in spans] == [("assign", 2_000_000, 2_100_007), ("guess", 2_100_012, 2_180_013)]
    assert scan(spark, []) == []
