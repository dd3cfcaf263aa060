"""Secrets in texts: patterns of known shape, and values in credential contexts that would be hard to guess.

The patterns find assignments, access keys and long hexadecimal strings. A
password in other words ("the passphrase is ...") has no shape of its own, and
most of what follows such words is prose. What tells them apart is the number
of guesses a value stands: it is cut into dictionary words, dates, repeats,
keyboard walks and spans to be tried out by brute force, in the way that costs
the least, and reported if even that costs too much to guess.

The dictionary is the corpus itself. Every word that makes up at least
``LEAST_SHARE`` of all words is in it, whatever the size of the corpus, so it
has at most ``1 / LEAST_SHARE`` words. Values in credential contexts don't
count, so a secret never vouches for itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import LOWER, UPPER, saved, table
from fleetspark.llm.words import NOT_ALPHANUMERIC, VALUES, hash_words, mix, powers, text_bytes

KINDS = ("assign", "access", "hex", "guess")  # spans with one start are listed in this order
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_DIGIT = np.isin(np.arange(256), list(b"0123456789abcdef"))

# A word for a credential, what may link it to a value, and the value up to white space or a quote.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|credentials?|token|bearer|(?:api|access|private)[_\x20-]?key)\b"""
    r"""["']?(\s{0,3}(?:[:=]|=>|->)\s{0,3}|\s{1,3}(?:(?:is|was)\s{1,3})?)["'`]?([^\s"'`<>]{6,})""",
    re.I | re.A,
)
HINTS = ("pass", "pwd", "secret", "credential", "token", "bearer", "key")  # each match has one of them
AROUND = ".,;:!?()[]{}"  # punctuation of the sentence, not of the value

LEAST_SHARE = 1e-6
LONGEST_WORD = 24
HARD = 10.0  # decimal logarithm of the guesses that make a secret
NEW_SPAN = log10(2)
DAYS, YEARS = log10(366 * 200), log10(200)
DATE = re.compile(r"(?=((?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:[0-2]\d|3[01])|(?:[0-2]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\3(?:19|20)\d\d))")
YEAR = re.compile(r"(?=((?:19|20)\d\d))")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
# Rows and slanting columns of a keyboard, and the alphabet.
LINES = (
    "1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz",
    "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm",
)
TO_LOWER = str.maketrans(UPPER, LOWER)
NEXT = {pair for line in LINES for way in (line, line[::-1]) for pair in zip(way, way[1:])}


class Dictionary:
    """Hashes of common words, ascending, and the guesses that find each one (decimal logarithm)."""

    def __init__(self, hashes: np.ndarray, guesses: np.ndarray):
        self.hashes, self.guesses = hashes, guesses

    def words(self, value: str) -> Iterator[tuple[int, int, float]]:
        """First character, the one behind the last, and guesses, of all words inside a value."""
        if not len(self.hashes):
            return
        data = np.frombuffer(value.encode(), np.uint8)
        edges = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        up, down = powers(len(data) + 1)
        running = np.append(np.uint64(0), np.cumsum(VALUES[data] * up[: len(data)], dtype=np.uint64))
        for size in range(3, min(LONGEST_WORD, len(value)) + 1):
            first, stop = edges[:-size], edges[size:]
            hashes = mix((running[stop] - running[first]) * down[first])
            at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
            for i in np.flatnonzero(self.hashes[at] == hashes).tolist():
                yield i, i + size, float(self.guesses[at[i]])


def by_brute_force(char: str) -> float:
    """Guesses for one character (decimal logarithm): it may be any of its kind."""
    if not char.isascii():
        return 2.0
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def patterns(value: str) -> Iterator[tuple[int, int, float]]:
    """Dates, repeats and keyboard walks in a value, as first character, the one behind the last, and guesses."""
    for pattern, guesses in ((DATE, DAYS), (YEAR, YEARS)):
        for found in pattern.finditer(value):
            yield *found.span(1), guesses
    for found in REPEAT.finditer(value):
        times = (found.end() - found.start()) // len(found[1])
        yield *found.span(), sum(map(by_brute_force, found[1])) + log10(times)
    lower, begin = value.translate(TO_LOWER), 0
    for i in range(1, len(lower) + 1):
        if i == len(lower) or (lower[i - 1], lower[i]) not in NEXT:
            if i - begin >= 3:
                yield begin, i, log10(len(NEXT) * (i - begin))
            begin = i


def guess_cost(value: str, spans: list[tuple[int, int, float]]) -> float:
    """The cheapest way to cut a value into some of the spans, and others to be guessed by brute force.

    The guesses of all parts multiply; every part costs twice as much for being one more.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for first, stop, guesses in spans:
        ending.setdefault(stop, []).append((first, guesses))
    best, brute = [0.0], float("inf")
    for i, char in enumerate(value, 1):
        brute = min(brute, best[-1] + NEW_SPAN) + by_brute_force(char)
        best.append(min([brute, *(best[first] + guesses + NEW_SPAN for first, guesses in ending.get(i, ()))]))
    return best[-1]


def known_shapes(text: str) -> list[tuple[str, int, int]]:
    """Assignments, access keys and hexadecimal strings: kind, first character and the one behind the last."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def context_values(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Values in credential contexts outside of known spans. In prose, without a sign between, letters alone are words."""
    for found in CONTEXT.finditer(text):
        value = found[2].strip(AROUND)
        first = found.start(2) + found[2].find(value)
        stop = first + len(value)
        if len(value) < 6 or (value.isalpha() and not found[1].strip(" \t\n\r\f\v").startswith((":", "=", "-"))):
            continue
        if all(stop <= a or b <= first for _, a, b in known):
            yield first, stop


def has_long_hex(texts: pa.Array) -> np.ndarray:
    """Texts that may hold a hexadecimal string of 24 characters; some others too."""
    data, edges = text_bytes(texts)
    other = np.concatenate([[edges[0] - 1], np.flatnonzero(~HEX_DIGIT[data[edges[0] : edges[-1]]]) + edges[0], [edges[-1]]])
    runs = np.flatnonzero(np.diff(other) > 24)
    marks = np.zeros(len(edges) + 1, np.int64)
    np.add.at(marks, np.searchsorted(edges, other[runs] + 1, "right") - 1, 1)
    np.add.at(marks, np.searchsorted(edges, other[runs + 1] - 1, "right"), -1)
    return np.cumsum(marks)[: len(edges) - 1] > 0


SPAN = "struct<kind: string, start: long, stop: long, guesses: double>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("guesses", pa.float64())]))


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of known shape, and those of values still to be weighed, with the text of the latter."""
    for batch in batches:
        spans, values = [], []
        for text, hexed in zip(batch["text"], has_long_hex(batch["text"])):
            text = text.as_py() or ""
            lower = text.lower()
            hinted = any(hint in lower for hint in HINTS)
            known = known_shapes(text) if hinted or hexed or "AKIA" in text else []
            open_ = list(context_values(text, known)) if hinted else []
            values.append([text[a:b] for a, b in open_])
            spans.append([(kind, a, b, None) for kind, a, b in known] + [("guess", a, b, None) for a, b in open_])
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"],
                pa.array([[dict(zip(("kind", "start", "stop", "guesses"), s)) for s in row] for row in spans], SPANS),
                pa.array(values, pa.list_(pa.string())),
            ],
            ["row", "spans", "open"],
        )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, times = np.unique(hash_words(batch["text"], NOT_ALPHANUMERIC)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])


def common_words(texts: DataFrame, values: DataFrame) -> Dictionary:
    """The words of all ``texts`` that are common enough, without those of ``values``."""
    counts = (
        texts.mapInArrow(count_words, "word long, n long")
        .unionByName(values.mapInArrow(count_words, "word long, n long").withColumn("n", -F.col("n")))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    counts = saved(counts, "secret-words")
    total = counts.agg(F.sum("n")).first()[0] or 1
    found = counts.where(F.col("n") >= LEAST_SHARE * total).toArrow()
    hashes, n = np.asarray(found["word"]).view(np.uint64), np.asarray(found["n"])
    order = np.argsort(hashes)
    return Dictionary(hashes[order], np.log10(total / n[order]))


def weigh(dictionary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the open values that are hard to guess, and put all spans of a text in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans, values in zip(batch["spans"].to_pylist(), batch["open"].to_pylist()):
                values = iter(values)
                for span in spans:
                    if span["kind"] == "guess":
                        value = next(values)
                        span["guesses"] = guess_cost(value, [*dictionary.value.words(value), *patterns(value)])
                hard = [s for s in spans if s["kind"] != "guess" or s["guesses"] >= HARD]
                rows.append(sorted(hard, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(rows, SPANS)], ["row", "spans"])

    return run


def find_secrets(documents: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """The secrets in every text.

    Kinds of spans: ``assign``, a value of six characters or more given to a
    password, secret, token or API key; ``access``, an access key id; ``hex``,
    24 or more hexadecimal digits; ``guess``, a value in another credential
    context that takes at least ten to the power of ``HARD`` guesses. Spans of
    the first three are whole matches and may overlap each other; a ``guess``
    is the value alone and overlaps none of them.

    A null text is empty. Texts of any length are read whole; rows that repeat
    are scanned alike; no documents give no rows.

    Returns one row per input row: ``row`` (its columns named in ``keep``, as a
    struct) and ``spans``: ``kind``, ``start`` and ``stop`` (characters, the
    end exclusive) and ``guesses`` (decimal logarithm; only for ``guess``).
    """
    texts = documents.select(F.struct(*[F.col(f"`{name}`") for name in keep]).alias("row"), text.alias("text"))
    row = f"row {texts.schema['row'].dataType.simpleString()}"
    scanned = saved(texts.mapInArrow(scan, f"{row}, spans array<{SPAN}>, open array<string>"), "secret-spans")
    dictionary = common_words(texts.select("text"), scanned.select(F.explode("open").alias("text")))
    shared = documents.sparkSession.sparkContext.broadcast(dictionary)
    return scanned.mapInArrow(weigh(shared), f"{row}, spans array<{SPAN}>")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers of the known shapes, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, folder, "documents"), F.col("text"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[of_kind(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


ship_by_value(__name__)
