"""Write web pages as WARC archives and read them back as a table of chunks.

Payloads move as rows of a record number, a chunk number and at most one
chunk, both on the way into an archive and out of it, so no task holds a whole
record.  When read, each chunk carries the digest of its record so far; that of
the last chunk is the payload's.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import stored

CHUNK_BYTES = 1 << 18
#: An archive is closed once it is this large.
ARCHIVE_BYTES = 1 << 30
#: Smaller payloads are written again instead of referring to an earlier record.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = "page_id long, chunk_no long, chunk binary, payload_bytes long, digest string, is_last boolean, record_type string, refers_to long"


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def repeats(pages: DataFrame) -> DataFrame:
    """``page_id``, payload ``digest`` and ``refers_to`` of pages whose payload a page with a smaller id has too."""
    digests = pages.filter(F.length("payload") >= LEAST_REVISIT).select("page_id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return digests.join(first, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def _head(page: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP header of one record; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    record = f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{page}"
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record}>",
        f"WARC-Target-URI: {uri}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record for each of ``pages`` below ``folder``, a shared folder.

    ``pages`` has ``page_id``, ``url``, ``html``.  Different payloads under one
    id are each kept.  A page without an id gets a random record id, is always
    written whole, and has a null ``page_id`` when read.  Each record is a gzip
    member of its own.  Returns ``path``, ``offset``, ``size`` of the records.  A task
    that runs again writes new archives; only those of the attempt that
    succeeded are in the result.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    earlier = stored(repeats(pages), "revisits")
    rows = pages.join(earlier, ["page_id", "digest"], "left").withColumn("size", F.length("payload").cast("long"))
    chunks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("size") / chunk_bytes) - 1)),
        lambda i: F.substring("payload", (i * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)),
    )
    none = F.array(F.lit(b""))
    rows = rows.select(
        "page_id", "url", "size", "digest", "refers_to",
        F.posexplode(F.when(F.col("refers_to").isNull(), chunks).otherwise(none)).alias("chunk_no", "chunk"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        out = path = packer = None
        at = start = 0
        index: list[tuple[str, int, int]] = []

        def put(data: bytes) -> None:
            nonlocal at
            out.write(data)
            at += len(data)

        def close_record() -> None:
            put(packer.compress(b"\r\n\r\n") + packer.flush())
            index.append((path, start, at - start))

        for batch in batches:
            for page, url, size, digest, refers_to, number, chunk in zip(*(batch.column(i) for i in range(7))):
                if number.as_py() == 0:
                    if packer:
                        close_record()
                    if out and at > ARCHIVE_BYTES:
                        out.close()
                        out = None
                    if not out:
                        path, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(path, compression=None)
                    start, packer = at, zlib.compressobj(4, wbits=31)
                    put(packer.compress(_head(page.as_py(), url.as_py(), size.as_py(), digest.as_py(), refers_to.as_py(), date)))
                put(packer.compress(chunk.as_py()))
        if packer:
            close_record()
        if out:
            out.close()
        columns = [*zip(*index)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], names=["path", "offset", "size"]
        )

    return stored(rows.mapInArrow(write, "path string, offset long, size long"), "archive-index")


def _members(stream, size: int, chunk_bytes: int) -> Iterator[Iterator[bytes]]:
    """The gzip members in the next ``size`` bytes, each as pieces of at most ``chunk_bytes``."""
    rest = b""

    def member() -> Iterator[bytes]:
        nonlocal rest, size
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            if not rest:
                rest = stream.read(min(size, chunk_bytes))
                size -= len(rest)
                if not rest:
                    raise EOFError("an archive ends within a record")
            piece = unpacker.decompress(rest, chunk_bytes)
            rest = unpacker.unconsumed_tail or unpacker.unused_data
            if piece:
                yield piece

    while rest or size:
        yield member()


def _chunks(member: Iterator[bytes], chunk_bytes: int) -> Iterator[tuple]:
    """Rows of the chunk table for one record."""
    data = b""
    while data.count(b"\r\n\r\n") < 2:
        data += next(member)
    head, http, data = data.split(b"\r\n\r\n", 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    named = re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Record-ID"])
    page = int(named[1]) if named else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, earlier = fields["WARC-Type"], fields.get("WARC-Refers-To")
    if kind == "revisit":
        for _ in member:
            pass
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        yield page, 0, b"", size, digest, True, kind, int(earlier.removeprefix("<urn:page:").removesuffix(">"))
        return
    so_far, seen, number = hashlib.sha256(), 0, 0
    while True:
        while len(data) < chunk_bytes and (piece := next(member, None)) is not None:
            data += piece
        chunk, data = data[: min(chunk_bytes, size - seen)], data[min(chunk_bytes, size - seen) :]
        so_far.update(chunk)
        seen += len(chunk)
        if seen < size and not chunk:
            raise EOFError("a record is shorter than its header says")
        yield page, number, chunk, seen, so_far.copy().hexdigest(), seen == size, kind, None
        number += 1
        if seen == size:
            for _ in member:
                pass
            return


def read_archives(index: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, part_bytes: int = 32 << 20) -> DataFrame:
    """Chunk table of the records below ``folder`` that ``index`` lists by ``path``, ``offset`` and ``size``.

    Each record has chunks from 0 on, with ``payload_bytes`` and ``digest``
    (SHA-256 in hex) up to and with that chunk.  A revisit has one empty chunk
    with both of the payload that it refers to.
    """
    ranges = index.groupBy("path", F.floor(F.col("offset") / part_bytes).alias("part")).agg(
        F.min("offset").alias("start"), F.max(F.col("offset") + F.col("size")).alias("end")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("payload_bytes", pa.int64()),
            ("digest", pa.string()), ("is_last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ])
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for part in batch.to_pylist():
                with files.open_input_file(part["path"]) as stream:
                    stream.seek(part["start"])
                    for member in _members(stream, part["end"] - part["start"], chunk_bytes):
                        for row in _chunks(member, chunk_bytes):
                            rows.append(row)
                            held += len(row[2]) + 200
                            if held > 8 << 20:
                                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    # Its rows are tiny, so Spark would merge them into one task if it chose the number.
    parts = 1 + (index.agg(F.sum("size")).first()[0] or 0) // part_bytes
    return ranges.repartition(parts, "path", "part").mapInArrow(read, CHUNK)
