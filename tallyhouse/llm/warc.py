"""Writing and reading web archives (WARC 1.1, each record a gzip member).

Archives are read in byte ranges. A task looks for the bytes that open a gzip
member from its range's start, and takes a place for one only if whole records
follow from there, also where payloads hold archives. From there it reads record after record, and owns those
that start inside its range. So a large archive is read by many tasks, and every
record by exactly one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import textarrays

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"
STORED_BYTES = 65535  # the most that gzip stores unpacked in one piece
READ_BYTES = 1 << 20
SPLIT_BYTES = 32 << 20
LEVEL = 4
BATCH_BYTES = 8 << 20
SLICES = 16  # tasks that may share the writing of one page's copies
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0) -> list[str]:
    """Write a record for each page into new archives in ``folder``; returns their addresses.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads
    of at least ``min_revisit_bytes`` the one with the largest id is a response;
    the others are revisits that refer to it and hold its HTTP header only. Rows
    that share that largest id are all responses. A null url becomes
    ``about:blank``. One archive per task; only archives of tasks that ended well
    are returned, so a task that ran twice leaves no record twice.
    """
    payload = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{url}`").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = (rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def page_record(page: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
        digest = "sha1:" + sha1_base32(payload)
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n")
        revisit = original is not None and original != page
        return record({
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Refers-To": f"<urn:page:{original}>" if revisit else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }, http.encode() + (b"" if revisit else payload))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if batch.num_rows and out is None:
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                  "WARC-Date": date, "WARC-Filename": name,
                                  "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "original"))):
                out.write(page_record(*(x.as_py() for x in row)))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    # One page may have very many copies: they are dealt over slices, each with its own row of ``first``.
    dealt = rows.withColumn("slice", F.pmod(F.hash("id", "url"), F.lit(SLICES)))
    sliced = first.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    joined = dealt.join(sliced, ["digest", "slice"], "left").select("id", "url", "payload", "original")
    return [r.file for r in textarrays.map_arrow(joined, write, "file string").collect()]


class _Window:
    """A file's bytes from any place on, read as they are needed and let go once they are behind."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        got = self.file.read(READ_BYTES)
        self.held += got
        return bool(got)

    def drop(self, n: int) -> None:
        self.held, self.at = self.held[n:], self.at + n


def _records_follow(window: _Window, at: int) -> bool:
    """Whether whole records follow one another from this place of the window on.

    A payload may hold web archives itself. Packing leaves them as they are in
    pieces of ``STORED_BYTES`` at most, so longer runs of records are the archive's own.
    """
    begin = at
    while at - begin <= STORED_BYTES:
        if at >= len(window.held) and not window.more():
            return at > begin  # the archive ends with this record
        unpacker, head = zlib.decompressobj(wbits=31), b""
        try:
            while not unpacker.eof:
                if at >= len(window.held) and not window.more():
                    return False
                piece = window.held[at:at + 4096]  # shorter where the bytes read so far end
                head = (head + unpacker.decompress(piece))[:len(VERSION)]
                if not VERSION.startswith(head):
                    return False
                at += len(piece) - len(unpacker.unused_data)
        except zlib.error:
            return False
        if head != VERSION:
            return False
    return True


def _find_record(window: _Window, end: int) -> bool:
    """Move the window to the first record that starts in it before ``end``; false if there is none."""
    while True:
        at = window.held.find(MAGIC)
        if at < 0:
            window.drop(max(0, len(window.held) - len(MAGIC) + 1))
            if window.at >= end or not window.more():
                return False
        elif window.at + at >= end:
            return False
        elif _records_follow(window, at):
            window.drop(at)
            return True
        else:
            window.drop(at + 1)


def _members(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start from ``begin`` to before ``end``.

    Fails if the range after this one would not go on where this one ends, as in a
    damaged archive. So no record is left out in silence.
    """
    window, size = _Window(file, begin), file.size()
    if begin and not _find_record(window, end):
        return
    while window.at < end and (window.held or window.more()):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not window.held and not window.more():
                raise EOFError(f"the archive ends inside a record that starts before byte {window.at}")
            parts.append(unpacker.decompress(window.held))
            window.drop(len(window.held) - len(unpacker.unused_data))
        yield b"".join(parts)
    if end < size:
        ends, after = window.at, _Window(file, end)
        if (after.at if _find_record(after, size) else size) != ends:
            raise ValueError(f"the archive is damaged near byte {ends}")


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in
            (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def parse(member: bytes) -> tuple:
    """A record's columns. A revisit has the size that its HTTP header states, and no payload."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[:int(fields.get("content-length", 0))]
    kind, payload, size = fields.get("warc-type"), block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if kind == "revisit":
            size, payload = int(_headers(http).get("content-length", 0)), None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if payload is None else sha1_base32(payload)
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest,
            len(payload) if payload is not None else size, payload)


def read_archives(spark: SparkSession, files: list[str], split_bytes: int = SPLIT_BYTES,
                  payloads: bool = True) -> DataFrame:
    """All records of the archives, a row each, read in ranges of ``split_bytes``.

    Digests are taken from the payloads read, for revisits from their header.
    Without ``payloads`` that column is null.
    """
    schema = RECORD
    if not files:
        return spark.createDataFrame([], schema)

    def ranges(file: str) -> list[tuple[str, int, int]]:
        store, path = fs.FileSystem.from_uri(file)
        size = store.get_file_info(path).size
        return [(file, a, min(a + split_bytes, size)) for a in range(0, size, split_bytes)]

    parts = [r for f in files for r in ranges(f)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [re.match(r"\w+", c.strip())[0] for c in schema.split(",")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["file"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for member in _members(file, part["begin"], part["end"]):
                        row = parse(member)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(member) if payloads else 512
                        if size > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    table = spark.createDataFrame(parts, "file string, begin long, end long").repartition(len(parts))
    return textarrays.map_arrow(table, read, schema)
