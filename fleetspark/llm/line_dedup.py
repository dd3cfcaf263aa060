"""Removing passages that an earlier document already has, line by line.

Single lines can be short and very common, so documents meet through runs:
from every line on, as many lines as it takes to reach a minimum of words. A
run is rare where a line is not, and two documents that share a passage of the
minimum length share its first run. Each run leads only to the first document
that holds it, so the number of pairs stays below the number of runs however
many documents repeat a passage. Each pair is aligned by patience diff, and the
aligned blocks go from the later document. An alignment keeps one order, so
short common lines can hide a passage that crosses them; the runs that both
still share then go too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import saved, table
from fleetspark.llm.words import BASE, INVERSE, WHITE_SPACE, mix, place_words, text_bytes

LEAST_WORDS = 50
LINE_BREAKS = np.isin(np.arange(256), [0x0A, 0x0D])


def split_lines(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash, words and place of every line that isn't empty, and a hash of the run from each line on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = text_bytes(batch["text"])
            lines, starts, ends = place_words(batch["text"], LINE_BREAKS)
            words = np.searchsorted(place_words(batch["text"], WHITE_SPACE)[1], np.append(starts, edges[-1]))
            before = np.concatenate([[0], np.cumsum((data[edges[0] : edges[-1]] & 0xC0) != 0x80)])
            first = np.searchsorted(starts, edges)
            rows = []
            for text, (a, b) in enumerate(zip(first[:-1], first[1:])):
                counts = np.diff(words[a : b + 1]) if b > a else np.zeros(0, int)
                offset = before[edges[text] - edges[0]]
                rows.append(
                    (
                        lines[a:b].view(np.int64),
                        counts,
                        before[starts[a:b] - edges[0]] - offset,
                        before[ends[a:b] - edges[0]] - offset,
                        runs(lines[a:b], counts, least).view(np.int64),
                    )
                )
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["number"], batch["doc_id"], *[pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds)]],
                ["number", "doc_id", "lines", "words", "starts", "ends", "runs"],
            )

    return run


def runs(lines: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """For each line, a hash of it and those after it up to ``least`` words; a shorter text is one run as a whole."""
    n = len(lines)
    if not n:
        return lines
    starts, ends = spans(words, least)
    whole = not len(starts)
    if whole:
        starts, ends = np.zeros(1, int), np.full(1, n)
    return np.unique(mix(span_hashes(lines, starts, ends) + np.uint64(whole)))


def spans(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First line of each run of ``least`` words, and the line after its last."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.flatnonzero(ends <= len(words))
    return starts, ends[starts]


def span_hashes(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = np.cumprod(np.full(len(lines), BASE)), np.cumprod(np.full(len(lines), INVERSE))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * up)])
    return (running[ends] - running[starts]) * down[starts]


def align(one: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Patience diff: places of equal lines, ascending in both lists.

    Lines that occur once on both sides are anchors, of which the longest
    ascending chain counts; the stretches between anchors are aligned in turn.
    Where no line is unique, its first, second, ... occurrences are anchors.
    """
    found, todo = [], [(0, len(one), 0, len(other))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and one[a] == other[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and one[b - 1] == other[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        left, right = Counter(one[a:b]), Counter(other[c:d])
        unique = {x for x, n in left.items() if n == 1 and right.get(x) == 1}
        if unique:
            places = {other[j]: j for j in range(c, d) if other[j] in unique}
            pairs = [(i, places[one[i]]) for i in range(a, b) if one[i] in unique]
        else:
            places, seen = {}, Counter()
            for j in range(c, d):
                places[other[j], seen[other[j]]] = j
                seen[other[j]] += 1
            seen, pairs = Counter(), []
            for i in range(a, b):
                if (j := places.get((one[i], seen[one[i]]))) is not None:
                    pairs.append((i, j))
                seen[one[i]] += 1
        chain = ascending(pairs)
        found += chain
        for (i, j), (k, m) in zip([(a - 1, c - 1), *chain], [*chain, (b, d)]):
            if chain and k > i + 1 and m > j + 1:
                todo.append((i + 1, k, j + 1, m))
    return sorted(found)


def ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of pairs that ascends on the second place too."""
    tops: list[int] = []
    ends: list[int] = []
    back = []
    for at, (_, j) in enumerate(pairs):
        k = bisect_left(tops, j)
        back.append(ends[k - 1] if k else -1)
        tops[k : k + 1], ends[k : k + 1] = [j], [at]
    chain, at = [], ends[-1] if ends else -1
    while at >= 0:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def shared_runs(later: list[int], words: list[int], earlier: list[int], least: int, gone: set[int]) -> list[tuple[int, int]]:
    """Blocks of the later document's remaining lines that lie in a run of ``least`` words of both documents.

    Runs are taken from every line on and up to every line, which together
    cover each common passage to both its ends.
    """
    known = dict(zip(later, words))
    one, other = (np.array(x, np.int64).view(np.uint64) for x in (later, earlier))
    # A line that only the earlier document has keeps its run from matching, whatever its length.
    counts, counts_other = np.array(words, int), np.array([known.get(x, least) for x in earlier], int)
    lost = np.isin(np.arange(len(later)), list(gone))
    shared = np.zeros(len(later), bool)
    for way in (slice(None), slice(None, None, -1)):
        starts, ends = spans(counts[way], least)
        before = np.concatenate([[0], np.cumsum(lost[way])])
        whole = before[starts] == before[ends]
        starts, ends = starts[whole], ends[whole]
        if not len(starts):
            break
        hit = np.isin(span_hashes(one[way], starts, ends), span_hashes(other[way], *spans(counts_other[way], least)))
        change = np.zeros(len(later) + 1, int)
        np.add.at(change, starts[hit], 1)
        np.add.at(change, ends[hit], -1)
        shared[way] |= np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]])))
    return [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]


def common_blocks(later: list[int], words: list[int], earlier: list[int], least: int) -> list[tuple[int, int]]:
    """Blocks of the later document's lines to delete, as first line and line after the last.

    A block is a row of lines that the earlier document has in a row too, with
    ``least`` words or making up the whole text. What is left is aligned again
    until nothing more is found, so passages in another order go too; then the
    runs that are still shared go, which short lines in another order had hidden.
    """
    gone: set[int] = set()
    out: list[tuple[int, int]] = []
    while True:
        left = [i for i in range(len(later)) if i not in gone]
        pairs = [(left[i], j) for i, j in align([later[i] for i in left], earlier)]
        blocks: list[list[int]] = []
        for i, j in pairs:
            if blocks and (i, j) == (blocks[-1][1], blocks[-1][2]):
                blocks[-1][1:] = [i + 1, j + 1]
            else:
                blocks.append([i, i + 1, j + 1])
        new = [(a, b) for a, b, _ in blocks if sum(words[a:b]) >= least or b - a == len(later)]
        if not new:
            return sorted(out + shared_runs(later, words, earlier, least, gone))
        out += new
        for a, b in new:
            gone.update(range(a, b))


def delete_blocks(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                later, words, earlier = (batch[c][i].as_py() for c in ("lines", "words", "earlier"))
                rows.append([{"first": a, "end": b} for a, b in common_blocks(later, words, earlier, least)])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["number"], batch["holder_id"], pa.array(rows, kind)], ["number", "holder_id", "blocks"]
            )

    return run


def repeated_passages(documents: DataFrame, doc_id: Column, text: Column, least: int = LEAST_WORDS) -> DataFrame:
    """Lines of each document that repeat a passage of an earlier one.

    Documents are ordered by ``doc_id``, null last; rows that repeat an id
    follow each other in any fixed order. Lines end at line breaks; empty lines
    don't count, and A-Z count as a-z. Passages have at least ``least`` words,
    or are all of a shorter text. The first document with a passage keeps it.
    Null and empty texts have no lines.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_words``,
    ``n_removed_lines``, ``n_removed_words``, ``removed`` (``first_char`` and
    ``end_char`` of each line to delete) and ``holders`` (ids of the documents
    that keep the passages).
    """
    lines = saved(
        documents.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("number", F.monotonically_increasing_id())
        .mapInArrow(
            split_lines(least),
            "number long, doc_id long, lines array<long>, words array<int>, starts array<int>, ends array<int>, "
            "runs array<long>",
        ),
        "dedup-lines",
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    held = lines.select(F.explode("runs").alias("run"), order.alias("place"))
    firsts = (
        held.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    )
    pairs = (
        held.join(firsts, "run")
        .select(F.col("place.number").alias("number"), F.col("first.number").alias("holder"))
        .where("number <> holder")
        .distinct()
    )
    holders = lines.select(
        F.col("number").alias("holder"), F.col("doc_id").alias("holder_id"), F.col("lines").alias("earlier")
    )
    found = (
        pairs.join(holders, "holder")
        .join(lines.select("number", "lines", "words"), "number")
        .select("number", "holder_id", "lines", "words", "earlier")
        .mapInArrow(
            delete_blocks(least), "number long, holder_id long, blocks array<struct<first:int,end:int>>"
        )
        .where(F.size("blocks") > 0)
        .select(
            "number",
            "holder_id",
            F.explode(F.flatten(F.transform("blocks", lambda b: F.sequence(b["first"], b["end"] - 1)))).alias("line"),
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_set("line")).alias("gone"), F.sort_array(F.collect_set("holder_id")).alias("holders"))
    )

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, x: s + x)

    gone = F.coalesce("gone", F.array().cast("array<int>"))
    return (
        lines.drop("lines", "runs")
        .join(found, "number", "left")
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_lines"),
            total(F.col("words")).alias("n_words"),
            F.size(gone).cast("long").alias("n_removed_lines"),
            total(F.transform(gone, lambda i: F.get("words", i))).alias("n_removed_words"),
            F.transform(
                gone, lambda i: F.struct(F.get("starts", i).alias("first_char"), F.get("ends", i).alias("end_char"))
            ).alias("removed"),
            F.coalesce("holders", F.array().cast("array<bigint>")).alias("holders"),
        )
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of every document."""
    return repeated_passages(table(spark, folder, "documents"), F.col("doc_id"), F.col("text"))


ship_by_value(__name__)
