"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block whose number tells the fields of the
URL line before each record; that line ends with the record's declared length.
The converter reads the records by these lengths and synthesises what WARC
needs and ARC lacks: record ids, timestamps, types and payload digests. Of
records with equal payloads one becomes the ``response`` and the others
``revisit`` records, which refer to it and leave the payload out.

Archives are handled as rows of (path, content), the columns that Spark's
binary-file reader gives. WARC files are written by Spark's text writer, whose
line separator is the WARC record end.

Defined cases: an empty archive or payload is fine (an empty payload has the
digest of no bytes and can be revisited); records equal in all fields stay
separate; an archive that breaks off gives its records before the damage, and
``damaged_archives`` lists it with the reason; an empty table gives no records;
further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import texts

# Fields of the URL line by the version that the archive's first record declares.
URL_LINE = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"


class ArchiveError(ValueError):
    """An archive does not hold what its headers declare."""


@dataclass
class ArcRecord:
    fields: dict[str, str]
    offset: int
    block: bytes


def arc_records(content: bytes, path: str = "") -> Iterator[ArcRecord]:
    """The records after an archive's version block."""
    names, at = URL_LINE["1"], 0
    while at < len(content):
        end = content.find(b"\n", at)
        values = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rsplit(" ", len(names) - 1)  # URLs can hold spaces
        first = at == 0
        size = values[-1]
        if end < 0 or not size.isdigit() or (not first and len(values) != len(names)) or end + 1 + int(size) > len(content):
            raise ArchiveError(f"{path}: no whole record at byte {at}")
        block = content[end + 1 : end + 1 + int(size)]
        if first and values[0].startswith("filedesc://"):
            version = block.split(b" ", 1)[0].decode("ascii", "replace").strip()
            if version not in URL_LINE:
                raise ArchiveError(f"{path}: unknown version {version!r}")
            names = URL_LINE[version]
        else:
            yield ArcRecord(dict(zip(names, values)), at, block)
        at = end + 1 + int(size)
        while content[at : at + 1] == b"\n":
            at += 1


def _whole_records(content: bytes, path: str) -> Iterator[ArcRecord]:
    """The records before any damage."""
    try:
        yield from arc_records(content, path)
    except ArchiveError:
        return


def damaged_archives(archives: DataFrame) -> DataFrame:
    """(path, records, reason) of archives that cannot be read to their end; ``records`` counts those before the damage."""

    def run(batches):
        for batch in batches:
            found = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                records = 0
                try:
                    for _ in arc_records(content.as_py() or b"", path):
                        records += 1
                except ArchiveError as error:
                    found.append((path, records, str(error)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.string()))], names=["path", "records", "reason"]
            )

    return archives.select("path", "content").mapInArrow(run, "path string, records long, reason string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


_HTTP_END = re.compile(rb"\r?\n\r?\n")
_RECORD = [
    ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("number", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("http", pa.binary()), ("payload", pa.binary()),
]
_RECORD_SQL = "url string, ip string, date string, number long, payload_bytes long, payload_digest string, http binary, payload binary"


def read_arc(archives: DataFrame, number_header: str | None = None) -> DataFrame:
    """Records of ARC archives given as (path, content).

    ``number`` orders the records of equal payloads. It is the value of the
    HTTP header ``number_header`` or, without one, a hash of path and offset,
    and must be unique. See ``damaged_archives`` for those that break off.
    """
    schema = pa.schema(_RECORD)
    wanted = re.compile(rb"(?im)^" + re.escape((number_header or "").encode()) + rb": *(-?\d+)")

    def run(batches):
        for big in batches:
            for batch in texts.bounded_batches(big, "content"):
                for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                    rows, held = [], 0
                    for record in _whole_records(content or b"", path):
                        head = _HTTP_END.search(record.block) if record.block.startswith(b"HTTP/") else None
                        http, payload = (record.block[: head.end()], record.block[head.end() :]) if head else (b"", record.block)
                        given = wanted.search(http) if number_header else None
                        number = int(given[1]) if given else int.from_bytes(hashlib.sha1(f"{path} {record.offset}".encode()).digest()[:7], "big")
                        f = record.fields
                        rows.append((f["url"], f["ip"], f["date"], number, len(payload), payload_digest(payload), http, payload))
                        held += len(payload)
                        if held > texts.SLICE_BYTES:
                            yield texts.arrow_rows(dict(zip(schema.names, map(list, zip(*rows)))), schema)
                            rows, held = [], 0
                    if rows:
                        yield texts.arrow_rows(dict(zip(schema.names, map(list, zip(*rows)))), schema)

    return archives.select("path", "content").mapInArrow(run, _RECORD_SQL)


def record_id(number: int) -> str:
    """A UUID of version 8 that holds the record's number."""
    h = f"{number & (1 << 64) - 1:016x}"
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15]}00-000000000000>"


def record_number(identifier: str) -> int:
    """The number that ``record_id`` put into an identifier."""
    h = identifier[10:46].replace("-", "")
    number = int(h[:12] + h[13:16] + h[17], 16)
    return number - (1 << 64) if number >> 63 else number


def _warc_date(date: str) -> str:
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(url: str, ip: str, date: str, number: int, digest: str, http: bytes, payload: bytes, original: int | None) -> bytes:
    """One WARC record without its end mark; ``original``: number of the response that a revisit refers to."""
    block = http + payload if original is None else http
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(number)}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {_warc_date(date)}",
        f"WARC-IP-Address: {ip}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        f"Content-Type: {'application/http; msgtype=response' if http else 'application/octet-stream'}",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines[2:2] = [f"WARC-Refers-To: {record_id(original)}", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(records: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write records as gzipped WARC files.

    Records with equal payloads of at least ``revisit_from`` bytes revisit the
    one with the largest number; smaller ones are all responses.
    """
    shared = (
        records.where(F.col("payload_bytes") >= revisit_from)
        .groupBy("payload_digest")
        .agg(F.max("number").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    typed = records.join(shared, "payload_digest", "left").withColumn(
        "original", F.when((F.col("original") != F.col("number")) & (F.col("payload_bytes") >= revisit_from), F.col("original"))
    )

    def run(batches):
        for big in batches:
            for batch in texts.bounded_batches(big, "payload"):
                columns = [batch.column(c).to_pylist() for c in ("url", "ip", "date", "number", "payload_digest", "http", "payload", "original")]
                yield pa.RecordBatch.from_arrays([pa.array(list(map(warc_record, *columns)), pa.binary())], names=["record"])

    written = typed.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _inflated(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """Parts of a gzip file, which may have several members."""
    while content:
        unzip = zlib.decompressobj(31)
        data = unzip.decompress(content, step)
        while data or not unzip.eof:
            yield data
            if not data and not unzip.unconsumed_tail:
                raise ArchiveError("a compressed archive breaks off")
            data = unzip.decompress(unzip.unconsumed_tail, step)
        content = unzip.unused_data


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (in lower case) and block of each record of a gzipped WARC file."""
    parts, held, at = _inflated(content), b"", 0

    def upto(size: int) -> bool:
        nonlocal held, at
        while len(held) - at < size:
            more = next(parts, None)
            if more is None:
                return False
            held, at = held[at:] + more, 0
        return True

    while upto(1):
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not upto(len(held) - at + 1):
                raise ArchiveError("a record header breaks off")
        lines = held[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        head, size = end + 4 - at, int(fields["content-length"])
        if not upto(head + size + len(RECORD_END)):
            raise ArchiveError("a record breaks off")
        yield fields, held[at + head : at + head + size]
        at += head + size + len(RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzipped WARC files in a folder.

    number, record_type, original (number of the record a revisit refers to),
    url, date, payload_digest, http and payload (null for revisits).
    """
    schema = pa.schema(
        [("number", pa.int64()), ("record_type", pa.string()), ("original", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()), ("http", pa.binary()), ("payload", pa.binary())]
    )

    def row(fields: dict[str, str], block: bytes) -> tuple:
        refers = fields.get("warc-refers-to")
        head = _HTTP_END.search(block) if block.startswith(b"HTTP/") else None
        cut = head.end() if head else 0
        number, original = record_number(fields["warc-record-id"]), record_number(refers) if refers else None
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        return number, fields["warc-type"], original, fields["warc-target-uri"], fields["warc-date"], digest, block[:cut], None if refers else block[cut:]

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in warc_records(content.as_py()):
                    rows.append(row(fields, block))
                    held += len(block)
                    if held > texts.SLICE_BYTES:
                        yield texts.arrow_rows(dict(zip(schema.names, map(list, zip(*rows)))), schema)
                        rows, held = [], 0
                if rows:
                    yield texts.arrow_rows(dict(zip(schema.names, map(list, zip(*rows)))), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    columns = "number long, record_type string, original long, url string, date string, payload_digest string, http binary, payload binary"
    return files.mapInArrow(run, columns)
