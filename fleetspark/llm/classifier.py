"""A document quality classifier trained by co-training two views.

The content view sees which words a document has. The metadata view sees its
source, language, length and surface: shares of capitals, symbols, digits and
repeated words. Each view learns from labelled documents. Then it rates all
unlabelled ones, and those that it is sure about teach the other view, over
several rounds. Both views are calibrated on documents kept aside, and a last
small model combines them.

Executors choose the vocabulary, reduce every document to its views and find
the documents that a view is sure about. The driver fits weights from a bounded
number of them (``LABELLED`` and ``TAUGHT`` of either kind), so labels count
however few they are in a large corpus; scores are corrected for the shares
drawn. Scoring reads every document whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import carried, saved, struct_type, table
from fleetspark.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, hash_words, text_bytes

LABELLED = 8000  # most labelled documents to learn from, of either kind
TAUGHT = 1000  # most documents of either kind that one view teaches the other in a round
DRAWS = 1 << 40
SLICE = 1024  # documents worked on at once, to save memory
LEAST_LABELS = 8  # of either kind
VOCABULARY = 1000  # most words that the content view weighs
LEAST_GAIN = 16  # half of the G statistic; chance reaches it for one word in a hundred million
GROUPS = 32  # sources and languages share so many indicators
ROUNDS = 3
SURE = 0.995
PENALTY = 0.1

BYTE_KINDS = np.zeros(256, np.int64)  # 0 other letters, 1 capital, 2 digit, 3 symbol, 4 white space
BYTE_KINDS[0x41:0x5B], BYTE_KINDS[0x30:0x3A] = 1, 2
BYTE_KINDS[[b for b in range(128) if NOT_ALPHANUMERIC[b]]] = 3
BYTE_KINDS[WHITE_SPACE] = 4


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def metadata(batch: pa.RecordBatch, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Surface statistics and indicators of source and language, one row per document."""
    data, edges = text_bytes(batch["text"])
    size = np.maximum(1, np.diff(edges))
    columns = [np.log1p(size)]
    for kind in (1, 2, 3):
        total = np.concatenate([[0], np.cumsum(BYTE_KINDS[data[edges[0] : edges[-1]]] == kind)])
        share = (total[edges[1:] - edges[0]] - total[edges[:-1] - edges[0]]) / size
        columns += [share, np.log(share + 1e-3)]
    count = np.diff(starts)
    repeats = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
    share = (repeats[starts[1:]] - repeats[starts[:-1]]) / np.maximum(1, count)
    columns += [share, np.log(share + 1e-3), np.log(size / (count + 1.0))]
    groups = np.zeros((len(batch), GROUPS))
    for name in ("source", "lang"):
        values = hash_words(pa.array([f"{name}={v}".replace(" ", "_") for v in batch[name].to_pylist()], pa.string()), WHITE_SPACE)[0]
        groups[np.arange(len(batch)), (values % np.uint64(GROUPS)).astype(int)] = 1
    return np.column_stack([*columns, groups])


def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each document, one row each."""
    for batch in slices(batches):
        words, starts = hash_words(batch["text"], NOT_ALPHANUMERIC)
        found = [np.unique(words[a:b]).view(np.int64) for a, b in zip(starts[:-1], starts[1:])]
        good = np.repeat(np.asarray(batch["y"]), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found])), pa.array(good)], ["word", "y"])


def telling_words(sample: DataFrame, good: int, bad: int) -> np.ndarray:
    """The words whose presence differs most between good and bad documents, by G-test, ascending."""
    n = {"good": float(good), "bad": float(bad)}
    counts = sample.mapInArrow(word_sets, "word long, y int").groupBy("word").agg(
        F.sum("y").alias("good"), F.sum(1 - F.col("y")).alias("bad")
    )
    gain = F.lit(0.0)
    for kind, size in n.items():
        expected = (F.col("good") + F.col("bad")) * (size / (good + bad))
        for have, wanted in ((F.col(kind), expected), (size - F.col(kind), size - expected)):
            gain += have * F.log((have + 1e-9) / (wanted + 1e-9))
    best = counts.select("word", gain.alias("gain")).orderBy(F.desc("gain"), "word").limit(VOCABULARY).collect()
    # Differences that chance explains would only blur the view; at least one word stays.
    words = [row["word"] for row in best[: max(1, sum(row["gain"] > LEAST_GAIN for row in best))]]
    return np.sort(np.array(words, np.int64).view(np.uint64))


def known_words(batch: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which document has which word of the vocabulary: pairs of places, in order and without repeats."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words, starts = hash_words(batch["text"], NOT_ALPHANUMERIC)
    at = np.searchsorted(vocabulary, words).clip(max=len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == words)
    pairs = np.unique((np.searchsorted(starts, hit, "right") - 1) * len(vocabulary) + at[hit])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def reduce_to_views(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Both views of each document: places of its words in the vocabulary, and its metadata."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, word = known_words(batch, vocabulary)
            starts = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            facts = metadata(batch, *hash_words(batch["text"], WHITE_SPACE)).astype(np.float32)
            edges = np.arange(len(batch) + 1, dtype=np.int32) * facts.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["draw"],
                    pa.ListArray.from_arrays(pa.array(starts), pa.array(word.astype(np.int16))),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(facts.ravel())),
                ],
                ["doc_id", "draw", "words", "facts"],
            )

    return run


class Views:
    """Both views of some documents, as matrices of a few rows at a time."""

    def __init__(self, words: pa.Array, facts: pa.Array, width: int):
        self.starts = np.append(0, np.cumsum(np.asarray(words.value_lengths(), np.int64)))
        self.words, self.width = np.asarray(words.flatten(), np.int64), width
        self.facts = np.asarray(facts.flatten(), np.float32).reshape(len(facts), -1)

    def content(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), self.width), np.float32)
        for row, i in zip(out, at):
            row[self.words[self.starts[i] : self.starts[i + 1]]] = 1
        return out

    def metadata(self, at: np.ndarray) -> np.ndarray:
        return self.facts[at]

    def scores(self, weights: list[np.ndarray]) -> list[np.ndarray]:
        """The logit of every document in both views."""
        count = np.diff(self.starts)
        content = np.bincount(np.repeat(np.arange(len(count)), count), weights[0][self.words], minlength=len(count))
        return [np.clip(content + weights[0][-1], -30, 30), logit(self.facts, weights[1])]


def logistic(x: Callable[[np.ndarray], np.ndarray], y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the last one for the constant.

    ``x`` gives the rows of some places as a matrix; sums go over slices of it.
    """
    pieces = [np.arange(at, min(at + SLICE, len(y))) for at in range(0, len(y), SLICE)]
    width = x(pieces[0][:1]).shape[1] + 1
    weights, ridge = np.zeros(width), np.full(width, penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        slope, curve = -ridge * weights, np.diag(ridge)
        for at in pieces:
            rows = np.column_stack([x(at), np.ones(len(at), np.float32)])
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope += rows.T @ (y[at] - p)
            curve += (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def sure_limits(found: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scores up to which, and from which on, nearly all documents kept aside are bad, and good.

    A view that cannot tell some bad documents from good ones is never sure of
    a good one, and so does not mislead the other view.
    """
    order = np.argsort(found)
    found, y = found[order], y[order]
    n = np.arange(1, len(y) + 1)
    bad = np.flatnonzero((np.cumsum(1 - y) / n >= SURE) & (n >= 20))
    good = np.flatnonzero((np.cumsum(y[::-1]) / n >= SURE) & (n >= 20))
    return (found[bad[-1]] if len(bad) else -np.inf), (found[::-1][good[-1]] if len(good) else np.inf)


def sure_documents(weights, limits: list[tuple[float, float]], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that one view is sure about: whom it teaches, and whether it takes them for good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Views(batch["words"], batch["facts"], width).scores(weights.value)
            for pupil, score, (bad, good) in zip((1, 0), found, limits):
                at = np.flatnonzero((score <= bad) | (score >= good))
                some = batch.take(pa.array(at))
                yield some.append_column("pupil", pa.array(np.full(len(at), pupil, np.int32))).append_column(
                    "taken", pa.array((score[at] >= good).astype(np.int32))
                )

    return run


def taught_documents(unlabelled: DataFrame, weights: list[np.ndarray], limits: list[tuple[float, float]]) -> pa.Table:
    """A bounded number of the documents that a view is sure about, drawn evenly from all of them."""
    shared = unlabelled.sparkSession.sparkContext.broadcast(weights)
    schema = "draw long, words array<smallint>, facts array<float>, pupil int, taken int"
    sure = saved(unlabelled.mapInArrow(sure_documents(shared, limits, len(weights[0]) - 1), schema), "quality-sure")
    kinds = ["pupil", "taken"]
    limit = F.least(F.lit(1.0), F.lit(TAUGHT) / F.count("*")) * DRAWS
    return (
        sure.join(F.broadcast(sure.groupBy(*kinds).agg(limit.alias("limit"))), kinds)
        .where(F.pmod("draw", F.lit(DRAWS)) < F.col("limit"))
        .dropDuplicates(["draw", "pupil"])
        .orderBy("draw")
        .select("words", "facts", *kinds)
        .toArrow()
    )


def usual_facts(views: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each metadata column over all documents."""
    rows = (
        views.select(F.posexplode("facts").alias("at", "fact"))
        .groupBy("at").agg(F.avg("fact").alias("mean"), F.stddev_pop("fact").alias("spread")).orderBy("at").collect()
    )
    return np.array([r["mean"] for r in rows]), np.array([r["spread"] for r in rows]) + 1e-6


def co_train(labelled: pa.Table, unlabelled: DataFrame, vocabulary: np.ndarray, center: np.ndarray, spread: np.ndarray) -> dict:
    """A model from labelled documents, with ``y`` 1 for good and 0 for bad, and all unlabelled ones.

    Metadata are scaled by their usual ``center`` and ``spread``.
    """
    width, y = len(vocabulary), np.asarray(labelled["y"])
    own = Views(labelled["words"].combine_chunks(), labelled["facts"].combine_chunks(), width)
    place = np.arange(len(y))
    aside, learn = place[::4], place[place % 4 > 0]
    taught = [None, None]
    for turn in range(ROUNDS):
        weights = []
        for view, more in enumerate(taught):
            sources = [(own, learn)] + ([(more[0], np.arange(len(more[1])))] if more else [])
            to = np.concatenate([y[learn], *([more[1]] if more else [])])

            def rows(at: np.ndarray) -> np.ndarray:
                parts, begin = [], 0
                for source, places in sources:
                    inside = at[(at >= begin) & (at < begin + len(places))] - begin
                    parts.append(source.metadata(places[inside]) if view else source.content(places[inside]))
                    begin += len(places)
                return (np.concatenate(parts) - center) / spread if view else np.concatenate(parts)

            weights.append(logistic(rows, to, PENALTY))
        # The metadata view learnt from scaled values; from here on it takes them as they are.
        plain = weights[1][:-1] / spread
        weights[1] = np.append(plain, weights[1][-1] - plain @ center)
        found = [x[aside] for x in own.scores(weights)]
        scales = [logistic(lambda at, x=x: x[at, None], y[aside], 1e-3) for x in found]
        if turn < ROUNDS - 1:
            more = taught_documents(unlabelled, weights, [sure_limits(x, y[aside]) for x in found])
            for pupil in (0, 1):
                some = more.filter(pc.equal(more["pupil"], pupil)).combine_chunks()
                if len(some):
                    views = Views(some["words"].combine_chunks(), some["facts"].combine_chunks(), width)
                    taught[pupil] = (views, np.asarray(some["taken"]))
    both = np.column_stack([logit(x[:, None], s) for x, s in zip(found, scales)])
    return {
        "vocabulary": vocabulary, "weights": weights, "scales": scales,
        "combined": logistic(lambda at: both[at], y[aside], 1e-2),
    }


def score(model: dict, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        content, facts = known["weights"]
        for batch in slices(batches):
            owner, word = known_words(batch, known["vocabulary"])
            one = np.bincount(owner, content[word], minlength=len(batch)) + content[-1]
            other = logit(metadata(batch, *hash_words(batch["text"], WHITE_SPACE)), facts)
            views = [logit(np.clip(x, -30, 30)[:, None], s) for x, s in zip((one, other), known["scales"])]
            both = logit(np.column_stack(views), known["combined"])
            chances = [pa.array(1 / (1 + np.exp(-x - known["shift"])), pa.float64()) for x in (*views, both)]
            yield pa.RecordBatch.from_arrays(
                [carried(batch, keep), *chances], ["row", "content_score", "metadata_score", "quality_score"]
            )

    return run


def drawn_labels(documents: DataFrame, known: DataFrame) -> tuple[DataFrame, dict[int, int], dict[int, float]]:
    """``draw`` and ``y`` of the labelled documents to learn from, and the number and the drawn share of each kind.

    A document is drawn by its id and text; rows that repeat both count as one.
    """
    kinds = documents.select("doc_id", "draw").join(known, "doc_id")
    counts = {0: 0, 1: 0} | {r["y"]: r["count"] for r in kinds.groupBy("y").count().collect()}
    shares = {kind: min(1.0, LABELLED / max(1, n)) for kind, n in counts.items()}
    limit = F.when(F.col("y") == 1, int(shares[1] * DRAWS)).otherwise(int(shares[0] * DRAWS))
    drawn = kinds.where(F.pmod("draw", F.lit(DRAWS)) < limit).groupBy("draw").agg(F.max("y").alias("y"))
    return saved(drawn, "quality-drawn"), counts, shares


def score_quality(documents: DataFrame, labels: DataFrame, good: Column, keep: list[str]) -> DataFrame:
    """The chance that each document is good.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels``
    has ``doc_id``, and ``good`` is a boolean expression over it. Null labels
    and labels of unknown documents are ignored. Null texts are empty; null
    sources and languages are values of their own. With fewer than
    ``LEAST_LABELS`` good or bad documents nothing can be learnt, and all
    chances are the share of good labels (1 without any).

    Returns one row per input row: ``row`` (its columns named in ``keep``, as
    a struct), ``content_score``, ``metadata_score`` and ``quality_score``.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), good.cast("int").alias("y")).where("y is not null")
    known = known.groupBy("doc_id").agg(F.min("y").alias("y"))
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("draw"), "text", "source", "lang"
    )
    drawn, counts, shares = drawn_labels(texts, known)
    used = {0: 0, 1: 0} | {r["y"]: r["count"] for r in drawn.groupBy("y").count().collect()}
    scores = ("content_score", "metadata_score", "quality_score")
    if min(used.values()) < LEAST_LABELS:
        labelled = counts[0] + counts[1]
        chance = F.lit(counts[1] / labelled if labelled else 1.0)
        return documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *[chance.alias(name) for name in scores])
    # The bound keeps the drawn labels small, so no text is shuffled to meet them.
    learning = texts.select("draw", "text").join(F.broadcast(drawn), "draw").dropDuplicates(["draw"]).select("text", "y")
    vocabulary = telling_words(learning, used[1], used[0])
    views = saved(
        texts.mapInArrow(reduce_to_views(vocabulary), "doc_id long, draw long, words array<smallint>, facts array<float>"), "quality-views"
    )
    labelled = views.join(F.broadcast(drawn), "draw").dropDuplicates(["draw"]).orderBy("draw").select("words", "facts", "y").toArrow()
    model = co_train(labelled, views.join(known, "doc_id", "left_anti").select("draw", "words", "facts"), vocabulary, *usual_facts(views))
    model["shift"] = float(np.log(shares[0] / shares[1]))
    return documents.mapInArrow(
        score(documents.sparkSession.sparkContext.broadcast(model), keep),
        f"row {struct_type(documents, keep)}, " + ", ".join(f"{name} double" for name in scores),
    )


def good_label() -> Column:
    """Labelled as good quality and not toxic."""
    return (F.col("quality") == 1) & (F.col("toxic") == 0)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, and whether to keep each."""
    documents = table(spark, folder, "documents")
    scored = score_quality(documents, table(spark, folder, "labels"), good_label(), keep=["doc_id"])
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        "content_score",
        "metadata_score",
        "quality_score",
        (F.col("quality_score") >= 0.5).alias("kept"),
    )


ship_by_value(__name__)
