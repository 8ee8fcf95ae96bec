"""Web archives of page tables: WARC records compressed one by one with a shared Zstandard dictionary.

Each task writes its pages to an archive of its own. It trains a dictionary on the first records it
holds, puts it in a skippable frame at the head of the file, and compresses every record as a frame,
so that any record can be read alone and short pages still compress well. Pages whose payload was
archived under a smaller key become revisit records without a payload.

An archive counts only once its task has ended and its name stands in the table of archives; what a
lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import broadcast_if_small, content, stored
from beatline.session import fresh_dir, ship_package

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()

    def name(key) -> str:
        return f"<urn:page:{'' if key is None else key}:{digest}>"

    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%''')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http + payload if refers_to is None else http
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary of up to ``size`` bytes; too few or too small records give the records themselves."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:] or b"WARC/1.1\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, dictionary_bytes: int,
           sample_bytes: int) -> Iterator[pa.RecordBatch]:
    records = (_record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"], date)
               for batch in batches for r in batch.to_pylist())
    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= sample_bytes:
            break
    if not sample:
        return
    trained = _dictionary(sample, dictionary_bytes)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    path, count = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
    with fs.open_output_stream(path) as out:
        packed = zstandard.ZstdCompressor().compress(trained)
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
        for rows in (sample, records):
            for record in rows:
                out.write(packer.compress(record))
                count += 1
    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{path.rpartition('/')[2]}"], "records": [count]})


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html",
                   smallest: int = 0, dictionary_bytes: int = 64 << 10, sample_bytes: int = 2 << 20) -> DataFrame:
    """Archive every row of ``pages`` below ``folder``; one row per archive: its address and number of records.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the smallest key is a response
    and the others revisit it. A null page has an empty payload. Rows that repeat the smallest key are all
    responses; rows without a key revisit a page that has one. An empty table gives no archive.
    """
    ship_package(pages.sparkSession)
    payload = content(F.col(html))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("html"))
    digest = F.unhex(F.sha1(F.col("html").cast("binary")))
    first = (rows.where(F.octet_length("html") >= smallest).groupBy(digest.alias("digest"))
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    first = broadcast_if_small(stored(first, "repeated_pages"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.join(first, digest == F.col("digest"), "left").select("page_id", "url", "html", refers.alias("refers_to"))
    return stored(marked.mapInArrow(lambda b: _write(b, folder, date, dictionary_bytes, sample_bytes),
                                    "archive string, records long"), "archives")


def _frames(source) -> Iterator[bytes]:
    """The records of an open archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    trained = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(source.read(size)))
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    data = source.read(_READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(_READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(_READ_BYTES)


def _parse(record: bytes, as_key) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def key(name: str):
        value = fields.get(name, "").removeprefix("<urn:page:").rpartition(":")[0]
        return as_key(value) if value else None

    return {"page_id": key("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": key("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
            "payload": payload if kind == "response" else None}


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema, as_key) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for address in batch.column(0).to_pylist():
            fs, path = pafs.FileSystem.from_uri(address)
            rows, held = [], 0
            with fs.open_input_stream(path) as source:
                for record in _frames(source):
                    row = _parse(record, as_key)
                    rows.append({c: row[c] for c in schema.names})
                    held += len(record)
                    if held >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame, columns: list[str] | None = None, key_type: str = "bigint") -> DataFrame:
    """One row per record of the archives that ``write_archives`` has listed.

    ``payload`` is null for revisits, whose size and digest come from their headers. Payloads are checked
    against their digests. ``key_type`` is the type of the page keys, ``bigint`` or ``string``.
    """
    ship_package(archives.sparkSession)
    kinds = {"page_id": key_type, "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string",
             "refers_to": key_type, "url": "string", "payload": "binary"}
    columns = columns or list(kinds)
    arrow = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c, arrow[kinds[c]]) for c in columns])
    as_key = int if key_type == "bigint" else str
    names = archives.select("archive")
    return names.repartition(max(1, names.count()), F.xxhash64("archive")).mapInArrow(lambda b: _read(b, schema, as_key), ", ".join(f"{c} {kinds[c]}" for c in columns))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the shared folder."""
    return fresh_dir(pages.sparkSession, "corpus", "archives")
