"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. Documents with the same set
are one class, and only classes are compared. Crowds are joined first, by a
few pairs for each member; then only pairs between different components are
looked for. In each of several independent trees, a class goes to the node of one of its minwise shingles. Small nodes are
compared exhaustively. Large nodes compare every member with a few pivots and
branch again by further minwise shingles, chosen by the path so far. Pairs that
a 256-bit sketch rules out are dropped; the rest are confirmed on full sets.
Confirmed links give connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import saved, table
from fleetspark.llm.components import connected_components
from fleetspark.llm.words import BASE, WHITE_SPACE, hash_words, mix

SHINGLE = 5
TREES = 12
TOKENS = 24  # minwise shingles kept per class: a root for each tree, the others for branching
SKETCH = 256  # bits
SMALL_NODE = 8
PIVOTS = 3
CLOSEST = 4  # pairs of each component that are confirmed before all others
DEPTH = 5
BLOCK = 1 << 17  # shingles of members of a crowd that are compared at once

SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * BASE)
FLIPS, FACTORS = (SEEDS >> np.uint64(32)).astype(np.uint32), SEEDS.astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; fewer words than a shingle count as one."""
    words, starts = hash_words(texts, WHITE_SPACE)
    joined = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        joined += words[i : i + len(joined)] * SEEDS[i]
    joined = mix(joined)
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start >= SHINGLE:
            yield np.unique(joined[start : end - SHINGLE + 1])
        elif end > start:
            yield mix((words[start:end] * SEEDS[: end - start]).sum(keepdims=True) + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mix(mix(shingles ^ BASE).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minwise shingles, and one bit of each of the minima of many hash functions."""
    low, best, where = shingles.astype(np.uint32), np.full(SKETCH, 2**32 - 1, np.uint32), np.zeros(TOKENS, np.int64)
    for at in range(0, len(low), 1024):
        ranks = (low[at : at + 1024] ^ FLIPS[:, None]) * FACTORS[:, None]
        ranks ^= ranks >> np.uint32(15)
        found = ranks.min(axis=1)
        better = np.flatnonzero(found[:TOKENS] < best[:TOKENS])
        where[better] = at + ranks[better].argmin(axis=1)
        np.minimum(best, found, out=best)
    bits = np.packbits((best * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(bool))
    return shingles[where].view(np.int64), bits.view(np.int64)


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), set_key(s), *sketch(s)) if len(s) else (0, None, None, None) for s in shingle_sets(batch["text"])]
        sizes, keys, tokens, bits = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(tokens, pa.list_(pa.int64())),
                pa.array(bits, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_key", "tokens", "bits"],
        )


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            sets = [s for s in shingle_sets(batch["text"].slice(at, 256)) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([set_key(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["set_key", "shingles"],
            )


def root_nodes(classes: DataFrame) -> DataFrame:
    """``node`` and ``set_key``: the node of every class in each tree."""
    return classes.select("set_key", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "set_key"
    )


def seed_pairs(classes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the members of large nodes with the smallest and largest key in them.

    A crowd of near-duplicates mostly has the same two in all trees, so that it
    is joined by about two pairs for each member.
    """
    entries = root_nodes(classes)
    ends = entries.groupBy("node").agg(F.count("*").alias("members"), F.min("set_key").alias("low"), F.max("set_key").alias("high"))
    large = entries.join(ends.where(F.col("members") > SMALL_NODE), "node").select("set_key", "low", "high").distinct()
    pairs = large.select("set_key", F.explode(F.array("low", "high")).alias("end")).where("set_key <> end")
    return pairs.select(F.least("set_key", "end").alias("a"), F.greatest("set_key", "end").alias("b")).distinct()


def candidate_pairs(classes: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of classes that meet in a small node, or with a pivot of a large one.

    ``found`` has the components known so far (``node``, ``root``). Only pairs
    between different ones are returned, with both (``root_a``, ``root_b``), and
    nodes within one are left out.
    Also returns ``node`` and ``set_key`` of the nodes that are still large at the last level.
    """
    roots = found.select(F.col("node").alias("set_key"), "root")
    entries = root_nodes(classes).join(roots, "set_key", "left").select("node", "set_key", F.coalesce("root", "set_key").alias("root"))
    pairs = []
    for depth in range(DEPTH):
        # A class's key is a random number, so the smallest after a flip is a random member. Members that
        # are joined already come first: the others then meet them, and not each of them the others.
        flipped = [F.shiftrightunsigned(F.col("set_key").bitwiseXOR(F.xxhash64("node", F.lit(i))), 1) for i in range(PIVOTS)]
        order = [F.when(F.col("root") == F.col("set_key"), x).otherwise(-1 - x) for x in flipped]
        pivots = [F.struct(F.min_by("set_key", x).alias("b"), F.min_by("root", x).alias("root_b")) for x in order]
        nodes = entries.groupBy("node").agg(
            F.count("*").alias("members"), F.min("root").alias("first"), F.max("root").alias("last"), F.array(*pivots).alias("pivots")
        )
        members = saved(entries.join(nodes.where("first <> last").drop("first", "last"), "node"), "near-nodes")
        together = (
            members.where(F.col("members") <= SMALL_NODE)
            .groupBy("node")
            .agg(F.collect_list(F.struct(F.col("set_key").alias("b"), F.col("root").alias("root_b"))).alias("others"))
            .select("others", F.explode("others").alias("one"))
            .select("one", F.explode(F.filter("others", lambda x: x["root_b"] != F.col("one.root_b"))).alias("other"))
        )
        large = members.where(F.col("members") > SMALL_NODE)
        starred = large.select(
            F.struct(F.col("set_key").alias("b"), F.col("root").alias("root_b")).alias("one"),
            F.explode(F.filter("pivots", lambda x: x["root_b"] != F.col("root"))).alias("other"),
        )
        for some in (together, starred):
            two = some.select(F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high"))
            pairs.append(two.select(F.col("low.b").alias("a"), F.col("high.b"), F.col("low.root_b").alias("root_a"), F.col("high.root_b")))
        if large.isEmpty():
            break
        # One further minwise shingle, and for every third node a second one.
        chosen = [F.pmod(F.xxhash64("node", F.lit(-1 - i)), F.lit(TOKENS)).cast("int") for i in range(2)]
        second = F.pmod(F.xxhash64("node", F.lit(-3)), F.lit(3)) == 0
        branches = F.when(second, F.array(*chosen)).otherwise(F.array(chosen[0]))
        entries = (
            large.select("node", "set_key", "root", F.explode(F.array_distinct(branches)).alias("i"))
            .join(classes.select("set_key", "tokens"), "set_key")
            .select(F.xxhash64("node", "i", F.get("tokens", F.col("i"))).alias("node"), "set_key", "root")
        )
    every = pairs[0]
    for more in pairs[1:]:
        every = every.unionByName(more)
    return every.distinct(), large.select("node", "set_key")


def different_bits(one: str, other: str) -> Column:
    parts = [F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH // 64)]
    return sum(parts[1:], parts[0])


def blocks(members: DataFrame, name: str) -> DataFrame:
    """``crowd``, ``block`` and the members in it, as lists named with ``name``.

    A block has about ``BLOCK`` shingles, or one larger member.
    """
    sizes = members.groupBy("crowd").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    lists = [F.collect_list(c).alias(f"{name}_{c}") for c in ("set_key", "root", "bits", "shingles")]
    spread = F.pmod(F.xxhash64("set_key"), F.col("blocks")).alias("block")
    return members.join(sizes, "crowd").groupBy("crowd", "blocks", spread).agg(*lists)


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, and where each list starts (one more at the end)."""
    return np.asarray(lists.flatten()), np.append(0, np.cumsum(np.asarray(lists.value_lengths(), np.int64)))


def link_blocks(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between components that two blocks hold; one for each two components that they join."""
    most = most_apart(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            one, other = ({c: row[f"{side}_{c}"][0].values for c in ("set_key", "root", "bits", "shingles")} for side in ("one", "other"))
            keys, keys_b = np.asarray(one["set_key"]), np.asarray(other["set_key"])
            roots, roots_b = np.asarray(one["root"]).copy(), np.asarray(other["root"]).copy()
            bits, bits_b = (flat(x["bits"])[0].view(np.uint64).reshape(-1, SKETCH // 64) for x in (one, other))
            (sets, starts), (sets_b, starts_b) = flat(one["shingles"]), flat(other["shingles"])
            sizes_b, links = np.diff(starts_b), []
            for i, key in enumerate(keys):
                own = np.sort(sets[starts[i] : starts[i + 1]])
                near = (np.bitwise_count(bits_b ^ bits[i]).sum(axis=1, dtype=np.int64) <= most) & (roots_b != roots[i])
                near &= np.minimum(sizes_b, len(own)) * 100 >= np.maximum(sizes_b, len(own)) * percent
                for j in np.flatnonzero(near).tolist():
                    if roots_b[j] == roots[i]:
                        continue  # joined by now
                    found = sets_b[starts_b[j] : starts_b[j + 1]]
                    shared = int((own[np.searchsorted(own, found).clip(max=len(own) - 1)] == found).sum())
                    if shared * 100 >= (len(own) + len(found) - shared) * percent:
                        links.append((key, keys_b[j]))
                        gone = roots_b[j]
                        roots_b[roots_b == gone], roots[roots == gone] = roots[i], roots[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(x)) for x in zip(*links)], ["a", "b"])

    return run


def stragglers(crowds: DataFrame, found: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of each crowd's members outside its main component to all its other members.

    What stays large to the last level is a crowd of near-duplicates, which the
    pivots have joined by now; only the few that they missed are left to
    compare. Nodes with the same main component count as one crowd. Blocks are
    compared on full sets where they lie, and only links are written out.
    """
    rooted = crowds.join(found.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    main = rooted.groupBy("node").agg(F.mode("root", deterministic=True).alias("crowd"))
    members = saved(
        rooted.join(main, "node").select("crowd", "set_key", "root").distinct()
        .join(classes.select("set_key", "n_shingles", "bits"), "set_key"),
        "near-crowds",
    )
    outside = members.where("root <> crowd")
    members = members.join(outside.select("crowd").distinct(), "crowd", "left_semi")
    everyone = blocks(members.join(sets, "set_key"), "other").withColumnRenamed("blocks", "all_blocks")
    counts = everyone.select("crowd", "all_blocks").distinct()
    apart = blocks(outside.join(sets, "set_key"), "one").drop("block", "blocks").join(counts, "crowd")
    # Every block of outsiders meets every block of the crowd, each meeting under a key of its own.
    meeting = apart.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1))).drop("all_blocks")
    return everyone.drop("all_blocks").join(meeting, ["crowd", "block"]).mapInArrow(link_blocks(percent), "a long, b long")


def most_apart(percent: int) -> float:
    """Bits in which the sketches of two sets of the wanted similarity may differ.

    They differ in half of the rest of the bits; five standard deviations more are allowed.
    """
    differing = (100 - percent) / 200
    return SKETCH * differing + 5 * (SKETCH * differing * (1 - differing)) ** 0.5


def likely_pairs(candidates: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that sizes and sketches leave open, with the bits that differ."""
    features = classes.select("set_key", "n_shingles", "bits")
    other = features.select(F.col("set_key").alias("b"), F.col("n_shingles").alias("n_b"), F.col("bits").alias("bits_b"))
    return (
        candidates.join(features.withColumnRenamed("set_key", "a"), "a")
        .join(other, "b")
        .withColumn("apart", different_bits("bits", "bits_b"))
        .where(F.col("apart") <= most_apart(percent))
        .where(F.least("n_shingles", "n_b") * 100 >= F.greatest("n_shingles", "n_b") * percent)
        .select(*candidates.columns, "n_shingles", "n_b", "apart")
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    shared = F.size(F.array_intersect("shingles", "shingles_b"))
    return (
        pairs.join(sets.withColumnRenamed("set_key", "a"), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .withColumn("shared", shared)
        .where(F.col("shared") * 100 >= (F.col("n_shingles") + F.col("n_b") - F.col("shared")) * percent)
        .select("a", "b")
    )


def closest_of_two(pairs: DataFrame, most: int) -> DataFrame:
    """Of the pairs between the same two components, the closest few.

    A document next to a crowd has likely pairs with very many of its members,
    and none but these can be among the closest pairs of either component.
    """
    two = Window.partitionBy(F.least("root_a", "root_b"), F.greatest("root_a", "root_b")).orderBy("apart", "a", "b")
    return pairs.withColumn("rank", F.row_number().over(two)).where(F.col("rank") <= most)


def closest_pairs(pairs: DataFrame, most: int) -> DataFrame:
    """The closest few pairs of every component."""
    ends = closest_of_two(pairs, most).select("*", F.explode(F.array("root_a", "root_b")).alias("end"))
    # Ranked within slices of a component first, so that no task sorts all pairs of a large one.
    slices = Window.partitionBy("end", F.pmod(F.xxhash64("a", "b"), F.lit(64))).orderBy("apart", "a", "b")
    whole = Window.partitionBy("end").orderBy("apart", "a", "b")
    ends = ends.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= most)
    return ends.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= most).select(pairs.columns).distinct()


def joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components (``node``, ``root``) after further links between them."""
    return connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def class_components(pairs: DataFrame, sets: DataFrame, percent: int, found: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all classes with a confirmed link, from those known so far.

    Only links between different components matter. The most promising pairs
    of every component are therefore confirmed first; of the others, only
    those that still lie between two components. A text next to a crowd has
    likely pairs with hundreds of its members, so the pairs are gone through once.
    """
    chosen = saved(closest_pairs(pairs, CLOSEST), "near-chosen")
    if chosen.isEmpty():
        return found
    found = joined(found, saved(confirmed(chosen, sets, percent), "near-links"))
    roots = found.select("node", "root")
    between = (
        pairs.drop("root_a", "root_b")
        .join(chosen.select("a", "b"), ["a", "b"], "left_anti")
        .join(roots.withColumnsRenamed({"node": "a", "root": "root_a"}), "a", "left")
        .join(roots.withColumnsRenamed({"node": "b", "root": "root_b"}), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    rest = saved(between.select("a", "b", "n_shingles", "n_b"), "near-pairs")
    return found if rest.isEmpty() else joined(found, saved(confirmed(rest, sets, percent), "near-links"))


def near_duplicates(documents: DataFrame, doc_id: Column, text: Column, percent: int = 75) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked when the shingles they share are at least
    ``percent`` of those that either has. Words are separated by white space,
    and A-Z count as a-z. A text of one to four words is one shingle; a null
    text or one without words has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id that links reach from it, itself included)
    and ``kept`` (true for the document with that id). Rows that repeat an id
    are compared by their own text. A null id is larger than any other; rows
    without an id are kept where no row of their group has one.
    """
    texts = documents.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    prints = saved(
        texts.mapInArrow(
            fingerprints, "doc_id long, n_shingles long, set_key long, tokens array<long>, bits array<long>"
        ),
        "near-prints",
    )
    members = prints.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    classes = saved(prints.where("set_key is not null").drop("doc_id").distinct(), "near-classes")

    def sets_of(keys: DataFrame, name: str) -> DataFrame:
        # Stored first: Spark then knows how few there are, and can leave the texts where they lie.
        holders = saved(members.join(keys.distinct(), "set_key").select("first_id").distinct(), "near-holders")
        return saved(
            texts.join(holders, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
            .mapInArrow(full_sets, "set_key long, shingles array<long>")
            .dropDuplicates(["set_key"]),
            name,
        )

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("set_key")).distinct().unionByName(pairs.select(F.col("b").alias("set_key")).distinct())

    seeds = saved(likely_pairs(seed_pairs(classes), classes, percent), "near-seeds")
    sets = sets_of(ends(seeds), "near-seed-sets")
    found = connected_components(saved(confirmed(seeds, sets, percent), "near-links"))
    candidates, crowds = candidate_pairs(classes, found)
    pairs = saved(likely_pairs(candidates, classes, percent), "near-pairs")
    wanted = ends(pairs).unionByName(crowds.select("set_key"))
    sets = sets_of(wanted, "near-sets")
    found = class_components(pairs, sets, percent, found)
    if not crowds.isEmpty():
        missed = saved(stragglers(crowds, found, classes, sets, percent), "near-missed")
        found = found if missed.isEmpty() else joined(found, missed)
    roots = members.join(found.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key")
    )
    firsts = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = saved(roots.join(firsts, "root").select("set_key", "component_id"), "near-groups")
    return (
        prints.select("doc_id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), F.col("doc_id"), F.col("text"))


ship_by_value(__name__)
