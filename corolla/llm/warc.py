"""Archives of web pages: WARC records compressed one by one with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from the
archive's own records, and every record is a frame of its own, so a reader can
start at any record.  Spark writes and reads the files, on any storage it knows.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.llm.arrow import map_batches
from corolla.session import ship_package

DICTIONARY_FRAME, FILLER_FRAME = 0x184D2A5D, 0x184D2A50
#: Payload bytes of one archive, and what its dictionary is built from and may take.
ARCHIVE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 16_000_000, 2_000_000, 64_000
LEVEL = 3
#: What a server sends before a page; readers of archives expect it before the payload.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record_id(page_id: str, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def record_bytes(
    date: str, page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, refers_to_url: str | None
) -> bytes:
    """One WARC/1.1 record; a revisit carries no payload, but names the record that does."""
    revisit = refers_to is not None
    body = b"" if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-ID": page_id,
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(refers_to, refers_to_url)
        fields["X-Refers-To-Page-ID"] = refers_to
    else:
        fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(body))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; the digest of a stored payload is taken anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {fields['X-Page-ID']} does not have its digest")
    return {"page_id": fields["X-Page-ID"], "record_type": fields["WARC-Type"],
            "refers_to": fields.get("X-Refers-To-Page-ID"), "payload_digest": digest,
            "payload_bytes": int(fields["X-Payload-Length"]), "payload": None if revisit else payload}


def dictionary_sample(records: list[bytes]) -> list[bytes]:
    """First bytes of records from all over the archive, SAMPLE_BYTES at most."""
    heads = [record[:16_000] for record in records]
    share = min(1.0, SAMPLE_BYTES / max(1, sum(map(len, heads))))
    sample, seen, taken = [], 0, 0
    for head in heads:
        seen += len(head)
        if taken + len(head) <= seen * share:
            sample.append(head)
            taken += len(head)
    return sample


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from the records' first bytes; of few or alike records, their text itself."""
    sample = dictionary_sample(records)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=LEVEL)
    except zstandard.ZstdError:
        text = b"".join(sample)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(text.ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: list[bytes]) -> bytes:
    """A whole archive; it ends with a filler frame whose only byte is a line break."""
    dictionary = build_dictionary(records)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=True).compress
    embedded = dictionary.as_bytes()
    frames = [struct.pack("<II", DICTIONARY_FRAME, len(embedded)), embedded, *map(compress, records),
              struct.pack("<II", FILLER_FRAME, 1), b"\n"]
    return b"".join(frames)


def read_archive(archive: bytes) -> Iterator[bytes]:
    """The records of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size]))
    rest = memoryview(archive)[8 + size :]
    while len(rest):
        if int.from_bytes(rest[:4], "little") & 0xFFFFFFF0 == FILLER_FRAME:
            rest = rest[8 + int.from_bytes(rest[4:8], "little") :]
            continue
        frame = reader.decompressobj()
        yield frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data) :]


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    shortest_revisit: int = 100,
) -> None:
    """Write every page as a record to archives in ``folder``, which must be new.

    Of pages with equal payloads of at least ``shortest_revisit`` bytes, the one with
    the smallest id holds the payload, and the others refer to it; rows that repeat
    that id hold it too, and so do pages without an id.  A null payload or address counts as empty.
    Every record is dated with the time of this call.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = pages.where(F.length("payload") >= shortest_revisit).groupBy("digest").agg(
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url"))).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select("digest", F.col("first.id").alias("first"), F.col("first.url").alias("first_url"))
    records = pages.join(first, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", "digest",
        F.when(F.col("id") != F.col("first"), F.col("first").cast("string")).alias("refers_to"), "first_url")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for values in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to", "first_url")), strict=True):
                held.append(record_bytes(date, *(v.as_py() for v in values)))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": [write_archive(held)[:-1]]})
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"archive": [write_archive(held)[:-1]]})

    ship_package(pages.sparkSession)
    # the text writer puts bytes down as they are, one archive to a file, and ends each with the line break left out above
    archives = records.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives of ``folder``; the payload of a revisit is null."""
    def unpack(batch: pa.RecordBatch) -> dict:
        records = [parse_record(r) for archive in batch.column("content") for r in read_archive(archive.as_py())]
        return {name: [r[name] for r in records] for name in records[0]}

    files = spark.read.format("binaryFile").load(folder).select("content")
    return map_batches(files, unpack, RECORD)
