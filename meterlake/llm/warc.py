"""Zstandard-compressed WARC archives: one frame per record, a dictionary in front.

An archive starts with a skippable frame holding the compression dictionary,
followed by one Zstandard frame for each record.  Payloads that occur several
times are stored once: the other records are ``revisit`` records that name the
stored one and keep only the HTTP headers.

Archives are written by the tasks straight into the target folder through
``pyarrow.fs`` (local and shared mounts, HDFS, S3, GCS).  Every attempt of a
task writes files of its own and the returned list names only the files of
attempts that finished, so a lost executor leaves no half archive in the list.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.store import stored
from meterlake.plans.lake import fresh_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32_768
#: The dictionary of an archive is trained on at most this many of its first payloads.
DICTIONARY_SAMPLES = 200
#: An archive is closed once it holds this many bytes of payload.
ARCHIVE_BYTES = 256 * 2**20
CHUNK = 1 << 20
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

MANIFEST = "path string, n_records long, n_bytes long"
RECORDS = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def sha1_base32(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as in the WARC digest headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_type: str, record_id: str, date: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if record_type == "response":
        block += payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.insert(4, "WARC-Target-URI: " + UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.insert(4, f"WARC-Refers-To: <{refers_to}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the payloads, or none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:CHUNK] for p in payloads if p])
    except zstandard.ZstdError:
        return None


def _write_archives(batches: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root, recursive=True)

    def rows():
        for batch in batches:
            yield from batch.itertuples(index=False)

    source = rows()
    ended = False
    while not ended:
        first = []
        for row in source:
            first.append(row)
            if len(first) == DICTIONARY_SAMPLES:
                break
        else:
            ended = True
        if not first:
            return
        name = f"{uuid.uuid4().hex}.warc.zst"
        dictionary = train_dictionary([r.payload for r in first])
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        n = payload_bytes = 0
        with target.open_output_stream(posixpath.join(root, name)) as out:
            if dictionary:
                frame = zstandard.ZstdCompressor(level=3).compress(dictionary.as_bytes())
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(frame)) + frame)

            def write(r) -> int:
                kind = "revisit" if isinstance(r.refers_to, str) else "response"
                digest = base64.b32encode(bytes.fromhex(r.sha1)).decode()
                record_id = r.record_id if isinstance(r.record_id, str) else f"urn:uuid:{uuid.uuid4()}"
                refers_to = r.refers_to if kind == "revisit" else None
                out.write(packer.compress(record_bytes(kind, record_id, date, r.url, r.payload, digest, refers_to)))
                return len(r.payload)

            for r in first:
                payload_bytes += write(r)
                n += 1
            while not ended and payload_bytes < ARCHIVE_BYTES:
                r = next(source, None)
                if r is None:
                    ended = True
                    break
                payload_bytes += write(r)
                n += 1
            size = out.tell()
        yield pd.DataFrame({"path": [posixpath.join(folder, name)], "n_records": [n], "n_bytes": [size]})


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` and return the archives: path, n_records, n_bytes.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Null
    html is an empty payload, a null url leaves out the target header.  Of equal
    payloads of at least ``min_revisit_bytes`` the row with the largest page_id is
    the response and the others revisit it; rows that repeat that id are
    responses too.  A null page_id gets a random record id; it revisits like the
    rest.  Without ``folder`` the archives go to a new folder under
    ``spark.checkpoint.dir``.  An empty table gives no archive.
    """
    folder = folder or fresh_run_dir(pages.sparkSession, "archives")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    shared = stored(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.count("*").alias("n"), F.max("page_id").alias("first_id"))
        .filter("n > 1")
        .select(F.col("sha1").alias("shared_sha1"), "first_id"),
        "shared-payloads",
    )
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    linked = records.join(shared, F.col("sha1") == F.col("shared_sha1"), "left").select(
        urn("page_id").alias("record_id"),
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), urn("first_id")).alias("refers_to"),
        "url",
        "payload",
        "sha1",
    )
    return stored(linked.mapInPandas(lambda batches: _write_archives(batches, folder, date), MANIFEST), "archive-list")


def read_frames(source) -> Iterator[bytes]:
    """The content of each record frame of an open archive, with the dictionary of a leading skippable frame."""
    data = source.read(8)
    unpacker = zstandard.ZstdDecompressor()
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise ValueError("the dictionary frame is cut short")
        if dictionary[:4] == FRAME_MAGIC:
            dictionary = unpacker.decompress(dictionary, max_output_size=1 << 27)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        data = b""
    while True:
        data = data or source.read(CHUNK)
        if not data:
            return
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(CHUNK)
            if not data:
                raise ValueError("the last record frame is cut short")
        data = frame.unused_data
        yield b"".join(parts)


def _headers(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> dict:
    """The fields of a record; raises ValueError if its version, lengths or digest are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not record.startswith(b"WARC/1.") or not gap:
        raise ValueError("not a WARC record")
    headers = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: Content-Length {size}, but {len(rest) - 4} bytes follow")
    http_head, _, payload = rest[:size].partition(b"\r\n\r\n")
    payload_bytes = int(_headers(http_head).get("content-length", len(payload)))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response" and (len(payload) != payload_bytes or sha1_base32(payload) != digest):
        raise ValueError(f"{headers['warc-record-id']}: the payload differs from its length or digest")
    unwrap = lambda name: headers[name].strip("<>") if name in headers else None
    return {
        "record_type": headers["warc-type"],
        "record_id": unwrap("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": unwrap("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``path``, one task for each archive.

    Returns record_type, record_id, target_uri, refers_to, payload_digest,
    payload_bytes and payload (null for revisits, or for all if ``payloads`` is
    false).  A broken frame, header, length or digest stops the job with an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                source, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with source.open_input_stream(name) as stream:
                    for frame in read_frames(stream):
                        row = parse_record(frame)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 16 * CHUNK:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORDS)
