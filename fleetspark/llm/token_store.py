"""Token ids of whole documents in binary shards, with constant-time access by document key.

A store has three kinds of files:

- ``ids-*.bin``: the ids of the shard's documents one after the other, little
  endian, 2 bytes each where the vocabulary allows it, else 4. Then one 8-byte
  offset per document and one for the end, counted in ids, and last the number
  of documents and the bytes per id, 8 bytes each.
- ``index-*.npz``: for some of the keys, a minimal perfect hash, and by its
  numbers a fingerprint of the key, its first record and its number of records.
- the table ``shards``: path, and the records and ids of all shards before.

Shards follow each other in ascending key order. A key's bucket names its index
file, the hash its place there, and the fingerprint tells keys that were never
stored.
"""

from __future__ import annotations

import io
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import reading_tasks, saved, table
from fleetspark.llm.files import create, open_input
from fleetspark.llm.perfect_hash import Hash, build, number
from fleetspark.llm.words import mix
from fleetspark.session import work_dir

END_ID = 0
CACHED = 1 << 26  # bytes of memory for the words that an encoder remembers
ENTRY = 150  # bytes that a word takes there besides its letters and ids
PARTS = re.compile(
    r" ?[A-Za-z]++(?![^\x00-\x7F])"  # letters that no other letter follows
    r"| ?[!-&(-/:-@\[-`{-~]++(?=[\t\n\r 0-9A-Za-z]|\Z)"  # symbols, but apostrophes can start a word's ending
    r"|\n(?=[!-~])"
    r"|[^\S\x1C-\x1F]*+[\S\x1C-\x1F]++|\s++"  # anything else up to the next white space
)
KEYS_PER_INDEX = 1 << 20
NO_KEY = -(1 << 63)  # stands for a null id


class Encoder(dict[str, bytes]):
    """Encodes texts with a byte-level tokenizer, and remembers the ids of each distinct part.

    Such a tokenizer first splits a text into words (with the space before
    them), numbers, symbols and white space, and encodes each piece on its own.
    ``PARTS`` cuts only where it splits too, whatever comes before or after. A
    text with a special token is encoded as a whole.

    A broadcast encoder stays in its Python worker, so later tasks there know
    the words of earlier ones.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.json = tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        self.model = self.tokenizer.model
        self.held, self.older = 0, {}

    def __reduce__(self) -> tuple:
        return Encoder, (self.json,)

    def __missing__(self, part: str) -> bytes:
        self[part] = found = self.older.pop(part, None) or self.look_up(part)
        self.held += len(part) + len(found) + ENTRY
        return found

    def look_up(self, part: str) -> bytes:
        if part.isascii() and part.removeprefix(" ").isalpha():
            # Letters stand for themselves in the model's alphabet, and a space is written as one too.
            ids = [token.id for token in self.model.tokenize(part.replace(" ", "\u0120"))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, self.kind).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for text in texts:
            if self.held > CACHED // 2:
                # Words not met since the last time are forgotten; frequent ones stay.
                self.older = dict(self)
                self.clear()
                self.held = 0
            parts = [text] if self.special.search(text) else PARTS.findall(text)
            yield b"".join(map(self.__getitem__, parts))


def write_shard(shared: Broadcast, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the task's documents as one shard; returns a row per key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes = shared.value, [], []
        path, out = create(folder, "ids", "bin")
        end = np.array([END_ID], encoder.kind).tobytes()
        with out:
            for batch in batches:
                keys.append(np.asarray(batch["key"]))
                for ids in encoder.encode(batch["text"].to_pylist()):
                    out.write(ids + end)
                    sizes.append(len(ids + end) // encoder.kind.itemsize)
            out.write(np.concatenate([[0], np.cumsum(sizes)]).astype("<i8").tobytes())
            out.write(np.array([len(sizes), encoder.kind.itemsize], "<i8").tobytes())
        if sizes:
            found, first, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            ids = np.add.reduceat(np.array(sizes, np.int64), np.sort(first))
            n, shard = len(found), TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * n, pa.int32()), pa.array([path] * n, pa.string())]
                + [pa.array(x, pa.int64()) for x in (found, first, count, ids)],
                ["shard", "path", "key", "first", "records", "ids"],
            )

    return run


def write_index(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes one index file per bucket; a bucket's rows come one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            buckets = np.asarray(batch["bucket"])
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end > start:
                    if held and held[0]["bucket"][0].as_py() != buckets[start]:
                        yield index(held)
                        held = []
                    held.append(batch.slice(start, end - start))
        if held:
            yield index(held)

    def index(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        key, first, records = (np.concatenate([np.asarray(b[c]) for b in held]) for c in ("key", "first", "records"))
        key = key.view(np.uint64)
        places = build(key)
        order = np.argsort(number(places, key))
        data = io.BytesIO()
        np.savez(data, **places._asdict(), prints=fingerprint(key[order]), first=first[order], records=records[order])
        path, out = create(folder, "index", "npz")
        with out:
            out.write(data.getvalue())
        return pa.RecordBatch.from_arrays([held[0]["bucket"].slice(0, 1), pa.array([path])], ["bucket", "path"])

    return run


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class TokenStore:
    shards: DataFrame  # shard, path, before_records, before_ids
    index: DataFrame  # bucket, path
    buckets: int


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets))


def write_tokens(documents: DataFrame, doc_id: Column, text: Column, tokenizer: str, folder: str) -> TokenStore:
    """Encode every whole text and store the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file. Each
    document ends with id 0. A null text is empty; a null id comes first and
    shares its key with the smallest long. Rows that repeat an id are separate
    records of one key. An empty table gives an empty store.
    """
    session = documents.sparkSession
    with open(tokenizer) as f:
        shared = session.sparkContext.broadcast(Encoder(f.read()))
    rows = documents.select(
        F.coalesce(doc_id.cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    keys = saved(
        rows.repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
        .mapInArrow(
            write_shard(shared, folder), "shard int, path string, key long, first long, records long, ids long"
        ),
        "token-keys",
    )
    # One row per shard: sums over file listings, not over documents.
    earlier = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = saved(
        keys.groupBy("shard", "path")
        .agg(F.sum("records").alias("records"), F.sum("ids").alias("ids"))
        .withColumn("before_records", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
        .withColumn("before_ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0))),
        "token-shards",
    )
    buckets = keys.count() // KEYS_PER_INDEX + 1
    places = (
        keys.join(shards.select("shard", "before_records"), "shard")
        .groupBy("key")
        .agg(F.min(F.col("first") + F.col("before_records")).alias("first"), F.sum("records").alias("records"))
        .withColumn("bucket", bucket_of(buckets))
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
    )
    index = saved(places.mapInArrow(write_index(folder), "bucket long, path string"), "token-index")
    return TokenStore(shards, index, buckets)


def find_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First record and number of records of each key that the store has."""
    path, places, data = None, None, {}
    for batch in batches:
        paths = batch["path"].to_pylist()
        cuts = [0, *[i for i in range(1, len(paths)) if paths[i] != paths[i - 1]], len(paths)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if paths[start] != path:
                path = paths[start]
                with open_input(path) as f:
                    loaded = np.load(io.BytesIO(f.read()))
                data = {name: loaded[name] for name in loaded.files}
                places = Hash(*[data[name] for name in Hash._fields])
            keys = np.asarray(batch["key"])[start:end]
            at = number(places, keys.view(np.uint64))
            known = (at >= 0) & (data["prints"][at] == fingerprint(keys.view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[known]), pa.array(data["first"][at[known]]), pa.array(data["records"][at[known]])],
                ["key", "first", "records"],
            )


def read_shards(with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, offsets, kind = None, None, None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, file = row["path"], open_input(row["path"])
                    end = file.size()
                    n, width = np.frombuffer(file.read_at(16, end - 16), "<i8").tolist()
                    offsets = np.frombuffer(file.read_at(8 * (n + 1), end - 16 - 8 * (n + 1)), "<i8").tolist()
                    kind = np.dtype(f"<u{width}")
                at = row["record"] - row["before_records"]
                first, last = offsets[at], offsets[at + 1]
                ids = np.frombuffer(file.read_at((last - first) * kind.itemsize, first * kind.itemsize), kind).astype("<u4")
                rows.append((row["key"], row["before_ids"] + first, len(ids), zlib.crc32(ids), ids if with_ids else None))
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "start", "n_tokens", "ids_crc32", "ids"]
            )

    return run


def read_tokens(store: TokenStore, doc_ids: DataFrame, with_ids: bool = False) -> DataFrame:
    """The stored documents with the ids in the only column of ``doc_ids``.

    Returns one row per record: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` (of its ids as unsigned 32-bit
    numbers) and ``ids`` (null unless asked for). Ids that are not stored
    return nothing.
    """
    keys = doc_ids.select(F.coalesce(F.col(doc_ids.columns[0]).cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    found = (
        keys.withColumn("bucket", bucket_of(store.buckets))
        .join(store.index, "bucket")
        .select("key", "path")
        .sortWithinPartitions("path")
        .mapInArrow(find_records, "key long, first long, records long")
        .select("key", F.explode(F.sequence("first", F.col("first") + F.col("records") - 1)).alias("record"))
    )
    # Every run of so many records has a few shards, which gives the range an equality to join on.
    shards = store.shards.select("path", "before_records", "before_ids", "records")
    run = 1 << 12
    runs = F.sequence(
        F.floor(F.col("before_records") / run), F.floor((F.col("before_records") + F.col("records") - 1) / run)
    )
    placed = found.withColumn("run", F.floor(F.col("record") / run)).join(shards.withColumn("run", F.explode(runs)), "run")
    inside = (F.col("record") >= F.col("before_records")) & (
        F.col("record") < F.col("before_records") + F.col("records")
    )
    return (
        placed.where(inside)
        .select("key", "record", "path", "before_records", "before_ids")
        .repartition(reading_tasks(store.shards), "path")
        .sortWithinPartitions("path", "record")
        .mapInArrow(read_shards(with_ids), "key long, start long, n_tokens long, ids_crc32 long, ids array<long>")
        .select(F.when(F.col("key") != NO_KEY, F.col("key")).alias("doc_id"), "start", "n_tokens", "ids_crc32", "ids")
    )


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's stored ids.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json``; by default
    ``TOKENIZER_DIR`` names it.
    """
    return store_and_read(table(spark, folder, "documents"), tokenizers)


def store_and_read(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    target = work_dir(documents.sparkSession, "tokens")
    store = write_tokens(documents, F.col("doc_id"), F.col("text"), path, target)
    return read_tokens(store, documents.select("doc_id")).drop("ids")


ship_by_value(__name__)
