"""The prefix trie of conversations: which of them begin alike, and what sharing saves.

Every conversation is a path from the root, one node per turn. A running hash
over its turns names each node, so equal beginnings get equal names wherever
they are computed.

Most nodes belong to one conversation only. A count-min sketch of all names
finds them: it never counts too little, so an estimate of one proves that
nobody else has the node. Such nodes are finished where they are. Only names
that may be shared are grouped, and counts combine before they move. A sketch
that is too small for the corpus proves less and lets more names through; the
result stays the same.

Sums over a subtree need no walk down the trie. A conversation owns the nodes
in which it has the smallest id: all from some depth on. Each of its turns
before that depth repeats a turn that another conversation has, and counts as
saved in the node itself and in all nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import saved
from fleetspark.llm.words import BASE, mix

ROWS = 2  # of the sketch
MOST_CELLS = 1 << 25  # of a row, a byte each
SLICE = 1 << 16  # cells that move together
CHUNK_BITS = 12  # ids that can be joined into one text before they are hashed, as a power of two
NO_IDS = hashlib.sha256(b"").hexdigest()

NODE = ["key", "parent", "depth", "before"]  # name, the parent's name, turns, and bytes of text above its own turn
PREFIXES = "conv_id long, key binary, parent binary, depth long, before long, bytes long, last boolean"


def power(exponents: np.ndarray) -> np.ndarray:
    """An odd base to each power, modulo 2**64."""
    out, base, left = np.ones(len(exponents), np.uint64), np.array([BASE]), exponents.astype(np.uint64)
    while left.any():
        out *= np.where(left & np.uint64(1), base, np.uint64(1))
        base, left = base * base, left >> np.uint64(1)
    return out


def binary(lanes: np.ndarray) -> pa.Array:
    """Rows of 16 bytes as binary values."""
    offsets = np.arange(0, 16 * len(lanes) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lanes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(lanes))])


def lanes(keys: pa.Array) -> np.ndarray:
    """Binary values of 16 bytes as rows of two numbers."""
    _, offsets, data = keys.buffers()
    start = int(np.frombuffer(offsets, np.int32)[keys.offset]) if len(keys) else 0
    return np.frombuffer(data, np.uint8)[start : start + 16 * len(keys)].view(np.uint64).reshape(-1, 2) if data else np.zeros((0, 2), np.uint64)


def name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of each conversation, from turns in order; a row with zeros for its hash begins a conversation.

    A name sums the hashes of its turns times powers of a base. Batches end
    anywhere, so the state of the last row goes on to the next batch; the row
    itself waits too, as it may end its conversation.
    """
    held, conv, depth, total, size = None, None, -1, np.zeros(2, np.uint64), 0
    for batch in batches:
        if not len(batch):
            continue
        ids, hashes, sizes = np.asarray(batch["conv_id"]), lanes(batch["hash"]), np.asarray(batch["bytes"])
        at = np.arange(len(ids))
        new = np.append(held is None or ids[0] != conv, ids[1:] != ids[:-1])
        begin = np.maximum.accumulate(np.where(new, at, -1))
        depths = np.where(begin < 0, depth + 1 + at, at - begin)
        sums = np.cumsum(hashes * power(depths)[:, None], axis=0, dtype=np.uint64)
        text = np.cumsum(sizes)
        # What was summed up before a conversation began is taken off; the first one may go on from the last batch.
        above = np.where(begin > 0, begin - 1, 0)
        sums -= np.where((begin > 0)[:, None], sums[above], np.uint64(0))
        text -= np.where(begin > 0, text[above], 0)
        sums += np.where((begin < 0)[:, None], total, np.uint64(0))
        text += np.where(begin < 0, size, 0)
        parents = np.where(new[:, None], np.uint64(0), np.concatenate([total[None], sums[:-1]]))
        rows = pa.RecordBatch.from_arrays(
            [batch["conv_id"], binary(sums), binary(parents), *[pa.array(x.astype(np.int64)) for x in (depths, text - sizes, sizes)]],
            ["conv_id", "key", "parent", "depth", "before", "bytes"],
        )
        if held is not None:
            yield held.append_column("last", pa.array([bool(new[0])]))
        yield rows.slice(0, len(rows) - 1).append_column("last", pa.array(new[1:]))
        held, conv, depth, total, size = rows.slice(len(rows) - 1), ids[-1], depths[-1], sums[-1].copy(), text[-1]
    if held is not None:
        yield held.append_column("last", pa.array([True]))


def cells(names: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each name in every row of the sketch."""
    return [(mix(names[:, i]) & np.uint64(width - 1)).astype(np.int64) for i in range(ROWS)]


def sketch_names(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of one task, up to two, in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, width), np.uint8)
        for batch in batches:
            for row, found in zip(counts, cells(lanes(batch["key"]), width)):
                at, times = np.unique(found, return_counts=True)
                row[at] = np.minimum(row[at] + np.minimum(times, 2), 2)
        for i, part in enumerate(counts.reshape(-1, min(width, SLICE))):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part.tobytes()])], ["slice", "counts"])

    return run


def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all counts of each slice, up to two; equal slices follow each other."""
    number, total = None, None
    for batch in batches:
        for i, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            part = np.frombuffer(counts.as_buffer(), np.uint8)
            if i != number:
                if total is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([total.tobytes()])], ["slice", "counts"])
                number, total = i, np.zeros(len(part), np.uint8)
            total = np.minimum(total + part, 2)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([total.tobytes()])], ["slice", "counts"])


def count_min(prefixes: DataFrame) -> np.ndarray:
    """The sketch of all names. Its size is bounded by ``MOST_CELLS``."""
    width = 1 << max(12, min((4 * prefixes.count()).bit_length(), MOST_CELLS.bit_length() - 1))
    slices = (
        prefixes.select("key")
        .mapInArrow(sketch_names(width), "slice long, counts binary")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(merge_slices, "slice long, counts binary")
    )
    counts = np.zeros((ROWS * width // min(width, SLICE), min(width, SLICE)), np.uint8)
    for row in slices.toLocalIterator():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return counts.reshape(ROWS, width)


def prove_single(sketch) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whether a node, and its parent, certainly belong to one conversation."""

    def single(keys: pa.Array) -> pa.Array:
        counts = sketch.value
        return pa.array(np.min([row[at] for row, at in zip(counts, cells(lanes(keys), counts.shape[1]))], axis=0) == 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("single", single(batch["key"])).append_column("parent_single", single(batch["parent"]))

    return run


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of a node, comma-joined, from its pieces in order; only one piece is held at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if k == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = k, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def ending_ids(prefixes: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` of the nodes at which some of ``prefixes`` end."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return (
        prefixes.where("last")
        .groupBy("key", F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
        .agg(F.array_join(ids, ",").alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "chunk")
        .select("key", "ids")
        .mapInArrow(hash_ids, "key binary, ends_sha256 string")
    )


def all_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every node of every conversation, the root included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("kind"),
        "turn",
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("hash"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    roots = ids.distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(bytes(16)).alias("hash"), F.lit(0).cast("long").alias("bytes"),
    )
    return (
        said.unionByName(roots)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "kind", "turn", "hash")
        .select("conv_id", "hash", "bytes")
        .mapInArrow(name_prefixes, PREFIXES)
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of conversations.

    ``turns`` has ``conv_id``, ``turn`` (any type that sorts; null comes
    first), ``role`` and ``text``. Null roles and texts are empty. Turns that
    tie are ordered by a hash of role and text, so repeated rows are repeated
    turns and reruns agree. Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name (``conv_id``) those that have no turns; they end
    at the root. Texts of any length count whole. Nothing gives no rows.

    Returns one row per node, that is per distinct sequence of first turns:

    - ``conv_id``, the smallest id of its conversations, and ``depth``, its turns;
    - ``parent_conv_id``, the parent's ``conv_id``, null for the root;
    - ``n_convs``, ``n_children``, and ``n_leaves``, the childless nodes in its subtree, itself included;
    - ``saved_tokens``: summed over its subtree, the bytes of a node's last text for each conversation but one;
    - ``ends_sha256``, the hash of the ids that end here, ascending and comma-joined.
    """
    spark = turns.sparkSession
    prefixes = saved(all_prefixes(turns, conversations), "trie-prefixes")
    sketch = spark.sparkContext.broadcast(count_min(prefixes))
    prefixes = saved(
        prefixes.mapInArrow(prove_single(sketch), PREFIXES + ", single boolean, parent_single boolean"), "trie-screened"
    )
    alone, shared = prefixes.where("single"), prefixes.where("not single")

    # A name fixes the turns behind it, so grouping by them too changes nothing.
    nodes = saved(
        shared.groupBy(*NODE, "parent_single").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-shared"
    )
    below = "depth > 0 and not parent_single"
    children = (
        nodes.where(below).select("parent").unionByName(alone.where(below).select("parent"))
        .groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    )
    nodes = saved(nodes.join(children, "key", "left").na.fill(0, ["n_children"]), "trie-counted")

    # Bytes of a conversation above the first node that it owns, and whether it owns a leaf.
    owned = (
        nodes.select("conv_id", F.col("before").alias("repeated"), (F.col("n_children") == 0).alias("leaf"))
        .unionByName(alone.where("not parent_single or depth = 0").select("conv_id", F.col("before").alias("repeated"), F.lit(False).alias("leaf")))
        .unionByName(prefixes.where("last").select("conv_id", (F.col("before") + F.col("bytes")).alias("repeated"), F.col("single").alias("leaf")))
        .groupBy("conv_id")
        .agg(F.min("repeated").alias("repeated"), F.max(F.col("leaf").cast("long")).alias("leaf"))
    )
    sums = (
        shared.select("conv_id", "key", "before")
        .join(owned, "conv_id")
        .groupBy("key")
        .agg(
            F.sum(F.greatest(F.col("repeated") - F.col("before"), F.lit(0))).alias("saved_tokens"),
            F.sum("leaf").alias("n_leaves"),
        )
    )
    facts = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = nodes.join(sums, "key").join(ending_ids(shared), "key", "left").na.fill(NO_IDS, ["ends_sha256"])
    own = alone.withColumns({
        "n_convs": F.lit(1).cast("long"),
        "n_children": F.when(F.col("last"), 0).otherwise(1).cast("long"),
        "n_leaves": F.lit(1).cast("long"),
        "saved_tokens": F.lit(0).cast("long"),
        "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NO_IDS)),
    })
    # The root is the parent of very many nodes, and its smallest id is one number.
    first = prefixes.agg(F.min("conv_id")).first()[0]
    grouped = saved(grouped.select("parent", "parent_single", *facts), "trie-grouped")
    known = F.when(F.col("depth") == 1, F.lit(first)).when(F.col("depth") > 1, F.col("conv_id")).cast("long")
    near = [rows.where("depth < 2 or parent_single").select(*facts, known.alias("parent_conv_id")) for rows in (grouped, own)]
    far = [rows.where("depth > 1 and not parent_single").select(*facts, "parent") for rows in (grouped, own)]
    found = far[0].unionByName(far[1]).join(
        nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"
    )
    return near[0].unionByName(near[1]).unionByName(found.drop("parent")).select("conv_id", "depth", "parent_conv_id", *facts[2:])


ship_by_value(__name__)
