"""Web archives: writing pages as WARC files, and a reader that survives damage.

Each record is a gzip member of its own. The reader checks every record: that
it unpacks, that its length is what its header says, and that the payload has
the digest that the header gives. After a failed check it looks for the next
place where a record can start (a gzip member, or a version line in a file that
is not compressed) and goes on from the first one that passes. The bytes
between are reported as a gap with the reason.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import reading_tasks, saved, table
from fleetspark.llm.files import create, open_input
from fleetspark.session import work_dir

READ = 1 << 20
FILE_BYTES = 1 << 28
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = [
    ("path", pa.string()),
    ("position", pa.int64()),
    ("gap_bytes", pa.int64()),
    ("reason", pa.string()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("refers_to", pa.string()),
    ("url", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload", pa.binary()),
]
RECORDS_SQL = (
    "path string, position long, gap_bytes long, reason string, record_type string, record_id string, "
    "refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
)


class Damaged(Exception):
    """A record that fails a check."""


def record(row: dict) -> bytes:
    """One WARC record; a revisit keeps the digest and length of its payload but not the payload."""
    payload = b"" if row["refers_to"] else row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
        + payload
    )
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        # A URL ends at a line break or space in a header; those are escaped.
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c <= " " else c for c in row["url"] or ""),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Length": str(len(block)),
    }
    if row["refers_to"]:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{row['refers_to']}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_files(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the task's records to files of bounded size and returns their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, paths, size = None, [], 0
        for batch in batches:
            for i in range(len(batch)):
                if out is None or size > FILE_BYTES:
                    if out:
                        out.close()
                    path, out = create(folder, "pages", "warc.gz")
                    paths.append(path)
                    size = 0
                packer = zlib.compressobj(5, wbits=31)
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                member = packer.compress(record(row)) + packer.flush()
                out.write(member)
                size += len(member)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return run


def parse(data: bytes) -> tuple[dict, int]:
    """The record at the start of ``data``, and how many bytes it takes."""
    if not data.startswith(VERSION):
        raise Damaged("no version line")
    head, found, _ = data.partition(b"\r\n\r\n")
    if not found:
        raise Damaged("header does not end")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no length")
    start, size = len(head) + 4, int(fields["content-length"])
    if data[start + size : start + size + 4] != b"\r\n\r\n":
        raise Damaged("length does not fit")
    block = data[start : start + size]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in top.decode("latin-1").split("\r\n"))}
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if digest.startswith("sha1:"):
        text = digest.removeprefix("sha1:")
        digest = text.lower() if len(text) == 40 else base64.b32decode(text).hex()
        if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise Damaged("payload does not match its digest")
    elif kind != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
    length = http.get("content-length", "") if kind == "revisit" else ""
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(length) if length.isdigit() else len(payload),
        "payload_digest": digest,
        "payload": payload,
    }, start + size + 4


def unpack(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at a place, and where it ends."""
    member, out, position = zlib.decompressobj(31), [], at
    while not member.eof:
        data = file.read_at(min(READ, 1 << 16) if position == at else READ, position)
        if not data:
            raise Damaged("file ends inside a record")
        try:
            out.append(member.decompress(data))
        except zlib.error as error:
            raise Damaged("record does not unpack") from error
        if position == at and not b"".join(out)[: len(VERSION)].startswith(VERSION[: len(out[0])]):
            raise Damaged("no version line")
        position += len(data)
    return b"".join(out), position - len(member.unused_data)


def plain(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """Bytes of the uncompressed record at a place, read as far as its header says."""
    data = file.read_at(1 << 16, at)
    while b"\r\n\r\n" not in data:
        more = file.read_at(len(data), at + len(data)) if data.startswith(VERSION) else b""
        if not more:
            raise Damaged("header does not end" if data.startswith(VERSION) else "no version line")
        data += more
    head = data[: data.index(b"\r\n\r\n") + 4]
    for line in head.split(b"\r\n"):
        if line.lower().startswith(b"content-length:") and line[15:].strip().isdigit():
            size = len(head) + int(line[15:]) + 4
            if at + size > file.size():
                raise Damaged("file ends inside a record")
            return data[:size] if len(data) >= size else file.read_at(size, at), at + size
    raise Damaged("no length")


def next_start(file: pa.NativeFile, at: int, mark: bytes) -> int:
    """The next place from ``at`` on that looks like a record's start, or the end of the file."""
    while data := file.read_at(READ, at):
        if (found := data.find(mark)) >= 0:
            return at + found
        if len(data) < len(mark):
            break
        at += len(data) - len(mark) + 1
    return file.size()


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """All records of a file that pass their checks, and the gaps between them."""
    size, at, gap, reason = file.size(), 0, None, ""
    packed = next_start(file, 0, MEMBER) < next_start(file, 0, VERSION)
    mark = MEMBER if packed else VERSION
    while at < size:
        try:
            data, end = unpack(file, at) if packed else plain(file, at)
            found, used = parse(data)
            if used != len(data):
                raise Damaged("more than one record in a member")
        except (Damaged, ValueError) as error:
            if gap is None:
                gap, reason = at, str(error)
            at = next_start(file, at + 1, mark)
            continue
        if gap is not None:
            yield {"position": gap, "gap_bytes": at - gap, "reason": reason}
            gap = None
        yield {"position": at, **found}
        at = end
    if gap is not None:
        yield {"position": gap, "gap_bytes": size - gap, "reason": reason}


def read_files(with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(RECORDS)
        for batch in batches:
            for path in batch["path"].to_pylist():
                held, size = [], 0
                with open_input(path) as file:
                    for row in salvage(file):
                        size += len(row.get("payload", b""))
                        held.append({"path": path, **row, "payload": row.get("payload") if with_payload else None})
                        if len(held) >= 5000 or size > 1 << 25:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return run


def page_name(column: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("null")))


def page_number(column: str) -> Column:
    return F.substring_index(column, ":", -1).try_cast("long")


def write_warc(pages: DataFrame, page_id: Column, url: Column, html: Column, folder: str) -> DataFrame:
    """Write one record per row; returns the paths of the files.

    The payload is the html in UTF-8; null is empty. Of records with equal
    payloads of at least 1,000 bytes, those with the largest ``page_id`` hold
    it, and the others are revisits that refer to it. Rows without an id are
    written under the id ``null``, and never referred to.
    """
    rows = pages.select(
        page_id.cast("long").alias("page_id"), url.alias("url"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload")
    ).select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("bytes"))
    copies = (
        rows.where(F.col("bytes") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("rows"))
        .where("rows > 1 and holder is not null")
        .select("digest", "holder")
    )
    records = rows.join(copies, "digest", "left").select(
        page_name("page_id").alias("record_id"),
        "url",
        "payload",
        "digest",
        "bytes",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id")), page_name("holder")).alias("refers_to"),
    )
    return saved(records.mapInArrow(write_files(folder), "path string"), "archive-files")


def read_warc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all files in the column ``path``.

    A record has ``record_type``; a gap has ``gap_bytes`` and ``reason``. Both
    have ``position``, their first byte in the file.
    """
    return files.select("path").repartition(reading_tasks(files)).mapInArrow(read_files(with_payload), RECORDS_SQL)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Type, payload length and digest of every page's record, read back from the archives."""
    pages = table(spark, folder, "pages")
    files = write_warc(pages, F.col("page_id"), F.col("url"), F.col("html"), work_dir(spark, "archives"))
    return (
        read_warc(files, with_payload=False)
        .where("record_type is not null")
        .select(
            page_number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page_number("refers_to").alias("refers_to"),
        )
    )


ship_by_value(__name__)
