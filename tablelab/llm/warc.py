"""WARC archives whose records are compressed one by one with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import new_work_dir
from tablelab.sources.tables import read_table

#: An empty skippable frame. It ends every record, as Spark's text writer needs a separator.
SEPARATOR = b"P*M\x18\0\0\0\0"
_DICTIONARY_FRAME = b"]*M\x18"
_RECORD = "<urn:page:{}>"


def build_dictionary(pages: DataFrame, id_col: str, html_col: str, rows: int = 400, chars: int = 20_000,
                     size: int = 64 << 10) -> bytes:
    """A dictionary trained on the starts of up to ``rows`` payloads, chosen by a hash of id and payload.

    It only affects how small records get.  Too few or too short payloads give
    an empty dictionary.
    """
    hashed = pages.where(F.length(html_col) > 0).select(F.xxhash64(F.col(id_col).cast("string"), F.col(html_col)).alias("h"),
                                                        F.substring(html_col, 1, chars).alias("t"))
    # Only hashes compete for a place; texts are read once the places are taken.
    last = hashed.select("h").orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    texts = [] if last is None else sorted(hashed.where(F.col("h") <= last).limit(rows).collect())
    try:
        return zstandard.train_dictionary(size, [r.t.encode() for r in texts]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: object, url: str | None, payload: bytes, digest: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record: the payload as an HTTP response, or a revisit without it that names the response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_RECORD.format('' if page_id is None else page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_RECORD.format(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_revisit: int = 1000, date: str = "2024-01-01T00:00:00Z", partitions: int | None = None) -> None:
    """Write one record per row to new archive files below ``path``, one file per partition.

    Of rows with equal payloads of at least ``min_revisit`` bytes, the one with
    the largest id is the response and the others are revisits of it.  Null
    payloads are empty, and a null URL is left out.  Rows without an id have records without
    a number and are never referred to; rows that repeat the response's id are responses too.  Each file starts with the
    dictionary in a skippable frame, and any record can be read on its own.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    firsts = (rows.where(F.octet_length("html") >= min_revisit).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count("digest").alias("copies")).where("copies > 1").select("digest", "first"))
    rows = (rows.join(firsts, "digest", "left")
            .select("id", "url", "html", "digest", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to")))
    dictionary = build_dictionary(pages, id_col, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        frames, held = [_DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary], 0
        for b in batches:
            for page_id, url, text, digest, refers_to in zip(*(c.to_pylist() for c in b.columns)):
                frames.append(packer.compress(record(page_id, url, text.encode(), digest, refers_to, date)))
                held += len(frames[-1])
                if held > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    if partitions:
        rows = rows.repartition(partitions)
    (rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR.decode("latin-1")).text(path))


def records_in(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive file."""
    size = struct.unpack_from("<I", data, 4)[0]
    assert data[:4] == _DICTIONARY_FRAME, "the archive has no dictionary frame"
    shared = zstandard.ZstdCompressionDict(data[8:8 + size]) if size else None
    at, reader = 8 + size, zstandard.ZstdDecompressor(dict_data=shared)
    while at < len(data):
        if data.startswith(SEPARATOR, at):
            at += len(SEPARATOR)
            continue
        one = reader.decompressobj()
        text = one.decompress(memoryview(data)[at:at + (1 << 16)])
        step, fed = 1 << 16, min(at + (1 << 16), len(data))
        parts = [text]
        while not one.eof:
            parts.append(one.decompress(memoryview(data)[fed:fed + step]))
            fed = min(fed + step, len(data))
        at = fed - len(one.unused_data)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield fields, body[:int(fields["Content-Length"])]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``.

    Returns ``(record_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload)``; a revisit has no payload but the size and the
    digest of the one it stands for.  A payload that doesn't match its digest
    raises an error.  Each file is read by one task.
    """
    def run(batches):
        for b in batches:
            for data in b.column(0):
                rows, held = [], 0
                for head, block in records_in(data.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
                    digest = base64.b32decode(head["WARC-Payload-Digest"][5:])
                    response = head["WARC-Type"] == "response"
                    if response and (hashlib.sha1(payload).digest() != digest or len(payload) != length):
                        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                    rows.append({"record_id": head["WARC-Record-ID"][10:-1] or None, "url": head.get("WARC-Target-URI"),
                                 "record_type": head["WARC-Type"], "refers_to": head.get("WARC-Refers-To", "")[10:-1] or None,
                                 "payload_bytes": length, "payload_digest": digest.hex(),
                                 "payload": payload if response else None})
                    held += len(payload)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, "record_id string, url string, record_type string, refers_to string, "
                                 "payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page in the shared folder, read the archives back and list their records."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, base, "pages", ["page_id", "url", "html"]), path)
    return read_archive(spark, path).select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", F.col("refers_to").cast("long").alias("refers_to"))
