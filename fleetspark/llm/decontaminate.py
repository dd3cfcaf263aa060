"""Finding passages of benchmark items in documents.

Every run of ten consecutive words of an item is a pattern of one Aho-Corasick
automaton over word numbers. Each document is scanned once. Words that no item
has would send the automaton back to its start, so it only steps through runs
of known words that are long enough to hold a pattern.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import carried, struct_type, table
from fleetspark.llm.words import NOT_ALPHANUMERIC, hash_words, text_bytes, word_spans

WINDOW = 10
# Bytes of item text in one automaton. A larger benchmark is split, and each document scanned once per part.
PART_BYTES = 16 << 20

PASSAGES = "array<struct<first_char:int,end_char:int,first_word:int,end_word:int>>"
FOUND = f"n_words long, n_hit long, item_ids array<string>, passages {PASSAGES}"


class Patterns:
    """The automaton of some items, with the word hashes it knows."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words, starts = hash_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        self.known = np.unique(words)
        numbers = np.searchsorted(self.known, words).tolist()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        self.shortest = window
        for (item, _), start, end in zip(items, starts[:-1], starts[1:]):
            size = min(window, int(end - start))
            if size:
                self.shortest = min(self.shortest, size)
                for at in range(start, end - size + 1):
                    pattern = tuple(numbers[at : at + size])
                    _, owners = self.automaton.get(pattern, (size, set()))
                    self.automaton.add_word(pattern, (size, owners | {item}))
        if len(self.automaton):
            self.automaton.make_automaton()

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """First word, word after the last, and items of every occurring pattern."""
        if not len(self.automaton) or not len(words):
            return
        numbers = np.searchsorted(self.known, words).clip(max=len(self.known) - 1)
        edges = np.diff(np.concatenate([[False], self.known[numbers] == words, [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = ends - starts >= self.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            for last, (size, owners) in self.automaton.iter(tuple(numbers[start:end].tolist())):
                yield start + last + 1 - size, start + last + 1, owners


def passages(text: pa.Array, spans: list[tuple[int, int]]) -> list[dict]:
    """Where runs of words lie in the original text, in characters."""
    data, edges = text_bytes(text)
    firsts, ends = [], []
    for at, _, first, end in word_spans(data, edges, NOT_ALPHANUMERIC):
        firsts.append(first + at)
        ends.append(end + at)
    firsts, ends = np.concatenate(firsts), np.concatenate(ends)
    # Bytes that continue a character don't count.
    before = np.concatenate([[0], np.cumsum((data[edges[0] : edges[-1]] & 0xC0) != 0x80)])
    return [
        {
            "first_char": int(before[firsts[a] - edges[0]]),
            "end_char": int(before[ends[b - 1] - edges[0]]),
            "first_word": a,
            "end_word": b,
        }
        for a, b in spans
    ]


def scan(parts: list, window: int, text: str, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = Patterns(parts[0].value, window) if len(parts) == 1 else None
        for batch in batches:
            texts = batch[text]
            words, starts = hash_words(texts, NOT_ALPHANUMERIC)
            spans, items = {}, {}
            for part in parts:
                some = patterns or Patterns(part.value, window)
                for first, end, owners in per_text(some, words, starts):
                    row = int(np.searchsorted(starts, first, "right")) - 1
                    items.setdefault(row, set()).update(owners)
                    spans.setdefault(row, []).append((first - int(starts[row]), end - int(starts[row])))
            merged = {row: merge(found) for row, found in spans.items()}
            n = range(len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    carried(batch, keep),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array([sum(b - a for a, b in merged.get(i, ())) for i in n], pa.int64()),
                    pa.array([sorted(x for x in items.get(i, ()) if x is not None) for i in n], pa.list_(pa.string())),
                    pa.array(
                        [passages(texts.slice(i, 1), merged[i]) if i in merged else [] for i in n],
                        pa.list_(pa.struct([(k, pa.int32()) for k in ("first_char", "end_char", "first_word", "end_word")])),
                    ),
                ],
                ["row", "n_words", "n_hit", "item_ids", "passages"],
            )

    return run


def per_text(patterns: Patterns, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, set]]:
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        for first, last, owners in patterns.find(words[start:end]):
            yield start + first, start + last, owners


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjoining spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark_passages(
    documents: DataFrame,
    text: str,
    items: DataFrame,
    item_id: Column,
    item_text: Column,
    keep: list[str],
    window: int = WINDOW,
) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Words are runs of letters and digits, A-Z in lower case; every character
    outside ASCII counts as a letter. A passage is ``window`` consecutive words
    of an item, or all words of a shorter one. Null texts and texts without
    words hold nothing and match nothing. A passage of an item without an id
    still counts as hit, but the item is not listed.

    Returns one row per input row: ``row`` (its columns named in ``keep``, as a
    struct), ``n_words``, ``n_hit``, ``item_ids`` (as text,
    sorted) and ``passages`` (where the hit words lie: characters of the
    original text and word numbers).
    """
    session = documents.sparkSession
    wanted = items.select(item_id.cast("string").alias("item"), item_text.alias("text")).where("text is not null")
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // PART_BYTES + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    parts = [
        session.sparkContext.broadcast([tuple(r) for r in wanted.where(part == i).collect()]) for i in range(count)
    ]
    return documents.mapInArrow(scan(parts, window, text, keep), f"row {struct_type(documents, keep)}, {FOUND}")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hit words and occurring benchmark items of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    items = table(spark, folder, "benchmark")
    found = find_benchmark_passages(documents, "text", items, F.col("item_id"), F.col("text"), keep=["doc_id"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


ship_by_value(__name__)
