"""Scoring texts with a hidden Markov language model.

Words belong to a fixed number of classes: the most frequent ones have a class
of their own, the others share classes by hash. A hidden Markov model learns
the sequence of classes by Baum-Welch: every task adds up expected counts over
its documents, Spark sums them, and the driver only holds tables of fixed size.
The probability of a word is that of its class in the model, times its share of
the class in the training words. Scores therefore cover the whole vocabulary,
however large.

Word counts stay distributed. Words that make up a fixed share of the corpus
are few by definition, so their counts go to every task; all other words meet
their counts in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import saved, table
from fleetspark.llm.hmm import Counts, Model, expect, fit, forward
from fleetspark.llm.words import WHITE_SPACE, hash_words

STATES = 6
# A word with at least this share of all tokens is frequent; there are at most 2**21 of them.
FREQUENT = 2.0**-21
OWN_CLASS = 1 << 14  # class 0 is the end of a text, the next ones are single words
SHARED = 1 << 14
CLASSES = OWN_CLASS + SHARED
START_ROUNDS, ROUNDS = 12, 3
START_DOCUMENTS = 600
TOKENS_AT_ONCE = 1 << 18


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(hash_words(batch["text"], WHITE_SPACE)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def encode(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Classes of every document's words, the score of its frequent words, and its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, classes = frequent.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                words, starts = hash_words(rows["text"], WHITE_SPACE)
                place = np.searchsorted(known, words).clip(max=max(0, len(known) - 1))
                common = known[place] == words if len(known) else np.zeros(len(words), bool)
                shared = (OWN_CLASS + (words & np.uint64(SHARED - 1))).astype(np.uint16)
                symbols = np.where(common, classes[place], shared) if len(known) else shared
                symbols = np.where(symbols == 0, shared, symbols).astype("<u2")
                owner = np.repeat(np.arange(len(rows)), np.diff(starts))
                score = np.bincount(owner[common], logs[place[common]], minlength=len(rows))
                rare = words[~common].view(np.int64)
                edges = np.concatenate([[0], np.cumsum(~common)])[starts]
                ends = np.zeros(1, "<u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["number"],
                        rows["input"],
                        rows["held_out"],
                        pa.array(np.diff(starts) + 1, pa.int64()),
                        pa.array(np.bincount(owner[common], minlength=len(rows)), pa.int64()),
                        pa.array(score, pa.float64()),
                        pa.array([symbols[a:b].tobytes() + ends for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(rare)),
                    ],
                    ["number", "input", "held_out", "n_tokens", "known", "common_score", "symbols", "rare"],
                )

    return run


def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of documents of similar length: rows, symbols, and order, starts and lengths by falling length."""
    for batch in batches:
        lengths = np.asarray(batch["n_tokens"])
        cuts, size = [0], 0
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > TOKENS_AT_ONCE:
                cuts.append(i)
                size = 0
            size += n
        for start, end in zip(cuts, [*cuts[1:], len(batch)]):
            rows, n = batch.slice(start, end - start), lengths[start:end]
            order = np.argsort(-n, kind="stable")
            symbols = np.frombuffer(b"".join(rows["symbols"].to_pylist()), "<u2")
            yield rows, symbols, order, (np.cumsum(n) - n)[order], n[order]


def add_counts(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task's expected counts: per class, then one row per state's moves, the start and the likelihood."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*model.value)
        counts = Counts.zero(known)
        for _, symbols, _, starts, lengths in sequences(batches):
            expect(known, symbols, starts, lengths, counts)
        states = len(counts.start)
        rows = np.concatenate([counts.emit, counts.move, [counts.start], [[counts.likelihood] * states]])
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(rows[used, k]) for k in range(states)]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *columns], ["line", *[f"s{k}" for k in range(states)]])

    return run


def score_sequences(model: Broadcast, mass: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How much more likely the model makes each document's classes than their frequencies do, in log10."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, symbols, order, starts, lengths in sequences(batches):
            gain = np.zeros(len(rows))
            gain[order] = forward(Model(*model.value), symbols, starts, lengths)[0]
            owner = np.repeat(np.arange(len(rows)), np.asarray(rows["n_tokens"]))
            gain -= np.bincount(owner, mass.value[symbols], minlength=len(rows))
            yield pa.RecordBatch.from_arrays([rows["number"], pa.array(gain)], ["number", "gain"])

    return run


def parts(model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain arrays, which tasks can load without this package."""
    return model.start, model.move, model.emit


def first_model(sample: list[bytes], mass: np.ndarray) -> Model:
    """A start for Baum-Welch from a few hundred documents, whose states stay on for long stretches."""
    chance = np.random.default_rng(3)
    move = np.full((STATES, STATES), 0.02 / (STATES - 1)) + np.eye(STATES) * (0.98 - 0.02 / (STATES - 1))
    emit = mass[:, None] * chance.uniform(0.5, 1.5, (len(mass), STATES))
    model = Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))
    texts = sorted((np.frombuffer(s, "<u2") for s in sample), key=len, reverse=True)
    lengths = np.array([len(t) for t in texts], np.int64)
    for _ in range(START_ROUNDS if texts else 0):
        counts = Counts.zero(model)
        expect(model, np.concatenate(texts), np.cumsum(lengths) - lengths, lengths, counts)
        model = fit(counts, mass)
    return model


def score_texts(documents: DataFrame, text: Column, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of those that are not held out.

    Tokens are the words between white space, A-Z in lower case, and one end. A
    null text has only its end. Repeated rows count as often as they occur.
    Without any training text all scores rest on the reserve for unseen words.

    Returns one row per input row: ``row`` (the input row's columns but
    ``text``, as a struct), ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score`` (tokens
    drawn one by one by their smoothed frequency) and ``score``.
    """
    session = documents.sparkSession
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    texts = documents.select(others.alias("input"), text.alias("text"), held_out.alias("held_out"))
    training = texts.where("not held_out").select("text")
    counts = saved(
        training.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm-counts"
    )
    ends = training.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    whole = tokens + 0.5 * (distinct + 1)

    least = max(1, tokens * FREQUENT)
    top = counts.where(F.col("n") >= least).toArrow()
    words, n = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    order = np.argsort(words)
    words, n = words[order], n[order]
    classes = np.zeros(len(words), np.uint16)
    own = np.lexsort((words, -n))[: OWN_CLASS - 1]
    classes[own] = np.arange(1, len(own) + 1)
    # Share of each class in the training tokens; one unseen word is reserved in every shared class.
    mass = np.zeros(CLASSES)
    mass[0] = ends + 0.5
    mass[classes[own]] = n[own] + 0.5
    mass[OWN_CLASS:] = 0.5
    grouped = classes == 0
    np.add.at(mass, OWN_CLASS + (words[grouped] & np.uint64(SHARED - 1)).astype(int), n[grouped] + 0.5)
    rare = counts.where(F.col("n") < least)
    by_class = rare.groupBy(F.col("word").bitwiseAND(F.lit(SHARED - 1))).agg(F.sum(F.col("n") + F.lit(0.5)).cast("double"))
    for place, more in by_class.collect():
        mass[OWN_CLASS + place] += more
    mass = np.maximum(mass, 1e-3) / whole  # classes without a word stay possible

    frequent = session.sparkContext.broadcast((words, np.log10((n + 0.5) / whole), classes))
    kept = f"number long, input {texts.schema['input'].dataType.simpleString()}, held_out boolean"
    encoded = saved(
        texts.withColumn("number", F.monotonically_increasing_id())
        .mapInArrow(
            encode(frequent),
            f"{kept}, n_tokens long, known long, common_score double, symbols binary, rare array<long>",
        )
        # Documents of similar length are then handled together.
        .sortWithinPartitions("n_tokens"),
        "lm-texts",
    )
    model = train(encoded.where("not held_out").select("number", "n_tokens", "symbols"), mass)

    others = (
        encoded.select("number", F.explode("rare").alias("word"))
        .join(rare, "word", "left")
        .groupBy("number")
        .agg(
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / whole)).alias("rare_score"),
            F.count("n").alias("rare_known"),
        )
    )
    gains = encoded.select("number", "n_tokens", "symbols").mapInArrow(
        score_sequences(session.sparkContext.broadcast(parts(model)), session.sparkContext.broadcast(np.log10(mass))),
        "number long, gain double",
    )
    end = float(np.log10((ends + 0.5) / whole))
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + F.lit(end)
    return (
        encoded.select("number", "input", "held_out", "n_tokens", "known", "common_score")
        .join(others, "number", "left")
        .join(gains, "number")
        .select(
            F.col("input").alias("row"),
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            base.alias("base_score"),
            (base + F.col("gain")).alias("score"),
        )
    )


def train(texts: DataFrame, mass: np.ndarray) -> Model:
    """Baum-Welch over all training texts, from a start that a few hundred of them give."""
    context = texts.sparkSession.sparkContext
    some = texts.where("n_tokens <= 2000").orderBy(F.xxhash64("number"), "number").limit(START_DOCUMENTS)
    model = first_model([bytes(r[0]) for r in some.select("symbols").collect()], mass)
    names = [f"s{k}" for k in range(STATES)]
    lines = ", ".join(f"{name} double" for name in names)
    for _ in range(ROUNDS):
        summed = (
            texts.mapInArrow(add_counts(context.broadcast(parts(model))), f"line long, {lines}")
            .groupBy("line")
            .agg(*[F.sum(name).alias(name) for name in names])
            .toArrow()
        )
        table_ = np.zeros((CLASSES + STATES + 2, STATES))
        table_[np.asarray(summed["line"])] = np.column_stack([np.asarray(summed[name]) for name in names])
        emit, move, start = np.split(table_[:-1], [CLASSES, CLASSES + STATES])
        model = fit(Counts(start[0], move, emit), mass)
    return model


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a hash of the id, is held out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 1
    scored = score_texts(documents, F.col("text"), held_out)
    return scored.select(F.col("row.doc_id").alias("doc_id"), *[c for c in scored.columns if c != "row"])


ship_by_value(__name__)
