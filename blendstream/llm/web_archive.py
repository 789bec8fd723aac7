"""Write and read Zstandard-compressed web archives (``.warc.zst``).

An archive starts with a skippable frame that holds a compression dictionary;
then every record is a frame of its own, so readers can start at any record.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendstream.llm.common import file_system, new_file, read_table, text_slices, written
from blendstream.session import new_run_dir

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
DICTIONARY_BYTES = 64 << 10
# Records from which each archive's dictionary is learned.
SAMPLE_RECORDS, SAMPLE_BYTES = 500, 1 << 20
LEVEL = 3
READ_BYTES = 256 << 10
SMALLEST_REVISIT = 100
PAGE_URI = "urn:page:"


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in headers.items()], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that keeps only the response's own headers."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    name = f"{PAGE_URI}{'' if page_id is None else page_id}"
    address = "".join(c for c in url or "" if c > " ") or name
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
               "WARC-Date": date, "WARC-Target-URI": address,
               "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
               "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<{PAGE_URI}{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return record(headers, http if refers_to is not None else http + payload)


class ArchiveWriter:
    """Writes records to one archive; learns its dictionary from the first of them."""

    def __init__(self, folder: str) -> None:
        self.system, self.inner, self.name = new_file(folder, ".warc.zst")
        self.sink = self.system.open_output_stream(self.inner, compression=None)
        self.waiting, self.held, self.compressor, self.records = [], 0, None, 0

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.compressor:
            self.sink.write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.held += len(data)
        if len(self.waiting) >= SAMPLE_RECORDS or self.held >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        samples = [w[:DICTIONARY_BYTES] for w in self.waiting]
        try:
            learned = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
        except zstandard.ZstdError:  # too few or too small records to learn from
            learned = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1\r\n",
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content = learned.as_bytes()
        self.sink.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_checksum=True)
        for data in self.waiting:
            self.sink.write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.sink.close()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers (names in lower case) and block of one record; an error if it is malformed."""
    head, found, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not found or not first.startswith("WARC/1.") or missing:
        raise ValueError(f"not a WARC record: {first[:40]!r} lacks {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['warc-record-id']} has {len(rest) - 4} bytes, not {length}")
    return headers, rest[:length]


def payload_of(headers: dict[str, str], block: bytes) -> tuple[bytes, int, str]:
    """A record's payload, the full payload's length and its digest, as far as the record states them.

    The payload of an HTTP message is its body; other records are payload as a whole.
    """
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block, len(block), headers.get("warc-payload-digest", f"sha256:{hashlib.sha256(block).hexdigest()}")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = HTTP_LENGTH.search(http)
    digest = headers.get("warc-payload-digest")
    if digest is None:
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    return payload, int(length[1]) if length else len(payload), digest


def frames(path: str) -> Iterator[bytes]:
    """The content of each frame after the dictionary, reading a little at a time."""
    system, inner = file_system(path)
    with system.open_input_stream(inner, compression=None) as source:
        data, learned = source.read(8), None
        if int.from_bytes(data[:4], "little") == DICTIONARY_FRAME:
            content = source.read(int.from_bytes(data[4:], "little"))
            if content.startswith(ZSTD_FRAME):  # the dictionary may be compressed itself
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            data, learned = source.read(READ_BYTES), zstandard.ZstdCompressionDict(content)
        decompressor = zstandard.ZstdDecompressor(dict_data=learned) if learned else zstandard.ZstdDecompressor()
        while data:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(READ_BYTES)
            yield b"".join(parts)
            data = data or source.read(READ_BYTES)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` and return one row (path, records) per archive.

    The payload is ``html`` in UTF-8, empty if null.  Of equal payloads of at
    least 100 bytes, the one with the smallest ``page_id`` becomes the response
    and the others revisit it; rows that repeat that id are responses too, and
    so are rows without an id.  Null addresses are replaced by the record's name.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when((F.octet_length(html) >= SMALLEST_REVISIT) & F.col("page_id").isNotNull(), F.sha2(html, 256))
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("digest"))
    # Only payloads that occur twice take part in the join; their digests are found without the texts.
    repeated = keyed.where(F.col("digest").isNotNull()).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where(F.col("first") < F.col("last"))
    placed = keyed.join(repeated.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch, texts in text_slices(batches, "html"):
            writer = writer or ArchiveWriter(folder)
            for page_id, url, text, refers_to in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(),
                                                     texts, batch.column("refers_to").to_pylist()):
                writer.add(page_record(page_id, url, (text or "").encode("utf-8", "surrogatepass"), refers_to, date))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [writer.name], "records": [writer.records]})

    return written(placed.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``, with its checked headers and payload.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest (as
    stated), payload_bytes (the full payload's, also for revisits) and payload (null
    for revisits).  Archives of other writers may hold any type of record, leave out
    lengths and digests, and compress their dictionary or have none; digests of other
    kinds than SHA-256 are given as stated, unchecked.  A malformed record, a wrong length or a payload that does not
    have its stated digest raises an error.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            for data in frames(path):
                headers, block = parse_record(data)
                payload, stated, digest = payload_of(headers, block)
                revisit, whole = headers["warc-type"] == "revisit", "warc-truncated" not in headers
                checked, digest = digest.startswith("sha256:"), digest.removeprefix("sha256:")
                if not revisit and whole and (len(payload) != stated or checked and hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"the payload of {headers['warc-record-id']} is not the stated one")
                rows.append((headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-target-uri"),
                             headers.get("warc-refers-to", "").strip("<>") or None, digest, stated,
                             None if revisit else payload))
                size += len(data)
                if size > 4 << 20:
                    yield as_batch(rows)
                    rows, size = [], 0
            yield as_batch(rows)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and say what each page's record holds."""
    target = new_run_dir(spark, "web-archives")
    number = lambda c: F.expr(f"try_cast(substr({c}, {len(PAGE_URI) + 1}) as bigint)")
    return read_archives(write_archives(read_table(spark, folder, "pages"), target)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
