"""Convert legacy ARC web archives to WARC, and read WARC files back.

An ARC file begins with a description of itself, which names the version. Version 1
has five fields per record line, version 2 has ten; both end in the length of what
follows. The converter takes records by that length, and makes up what WARC asks for and
ARC lacks: record ids (from the archive's path and the record's place in it, so that a rerun
gives the same), ISO dates, record types and SHA-1 digests. Records whose payload another one has become ``revisit`` records,
which keep the HTTP headers and refer to the record with the payload.

Only where an archive is damaged does the converter look for the next record line. A record
with a wrong length ends there, and bytes that belong to no record become a ``metadata``
record without a URL, so nothing is lost. A file without any record line is an error.
HTTP headers may end their lines with or without a carriage return; they are kept byte
for byte, as a text with one character (ISO 8859-1) for each byte.

Archives may be compressed with gzip. One task reads each of them whole, so keep them to
some tens of megabytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.session import materialize

#: Fields of a record line, by ARC version.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}
# A record line, for finding the next one in a damaged archive: URL, address, date, more fields, length.
RECORD_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9A-Fa-f.:]+ \d{4,14} [^\n]*\d\r?$", re.MULTILINE)
HEADER_END = re.compile(rb"\r?\n\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records per WARC file at most, which bounds what a reading task holds.
FILE_RECORDS = 5_000

CAPTURES = ("record_id string, url string, ip string, date string, http_head string, payload binary, "
            "payload_bytes long, payload_digest string")
WARC_ROWS = ("record_id string, record_type string, refers_to string, url string, date string, "
             "http_head string, payload_bytes long, payload_digest string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(digits: str, default: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO date; shorter dates start at the missing part's lowest
    value, and what is no date gives ``default``."""
    digits = re.match(r"\d*", digits)[0][:14]
    if len(digits) < 4 or digits[:4] == "0000":
        return default
    year, rest = digits[:4], digits[4:] + "0101000000"[len(digits) - 4:]
    month, day, hour, minute, second = (rest[i:i + 2] for i in range(0, 10, 2))
    if not ("01" <= month <= "12" and "01" <= day <= "31" and hour < "24" and minute < "60" and second < "61"):
        return default
    return f"{year}-{month}-{day}T{hour}:{minute}:{second}Z"


def split_http(block: bytes) -> tuple[str, bytes]:
    """The HTTP headers up to the first empty line, and the payload behind it."""
    if not block.startswith(b"HTTP/"):
        return "", block
    gap = HEADER_END.search(block)
    end = gap.end() if gap else len(block)
    return block[:end].decode("latin-1"), block[end:]


def _line_fields(line: bytes, names: list[str]) -> dict[str, str] | None:
    """The fields of a record line, null if it isn't one. Bytes that aren't UTF-8 are percent-encoded."""
    text = re.sub("[\udc80-\udcff]", lambda c: f"%{ord(c[0]) - 0xDC00:02X}", line.decode("utf-8", "surrogateescape"))
    # A space inside a URL would shift the other fields, so these count from the end.
    parts = text.rstrip("\r").rsplit(" ", len(names) - 1)
    return dict(zip(names, parts)) if len(parts) == len(names) and re.fullmatch("[0-9]+", parts[-1]) else None


def read_arc(content: bytes) -> Iterator[tuple[dict[str, str] | None, int, bytes]]:
    """Header fields, offset and content of each record; null fields for bytes outside of records."""
    def next_line(start: int) -> int:
        found = RECORD_LINE.search(content, start)
        return found.start() if found else len(content)

    at, names = 0, ARC_FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end]
        if line in (b"", b"\r"):
            at = end + 1
            continue
        about = at == 0 and line.startswith(b"filedesc:")
        # The description's own line has the fields of its version, which only its content tells.
        fields = _line_fields(line, ["url", "length"] if about else names)
        if fields is None:
            start, stop = at, next_line(end)
            if at == 0 and stop == len(content):
                raise ValueError("the file has no ARC record line")
        else:
            start = min(end + 1, len(content))
            stop = start + int(fields["length"])
            if stop != len(content) and content[stop:stop + 1] not in (b"\n", b"\r"):
                stop = next_line(start)
                stop -= content[start:stop].endswith(b"\n") and stop < len(content)
        body = content[start:stop]
        if about:
            names = ARC_FIELDS.get(body.split(b" ", 1)[0].decode("latin-1"), names)
            fields = dict(zip(ARC_FIELDS["1"], line.decode("latin-1").split(" ")))
        yield fields, at, body
        at = stop


def captures_of(path: str, content: bytes) -> Iterator[dict]:
    """The archive's records with all that WARC needs."""
    made = "1970-01-01T00:00:00Z"
    for fields, offset, body in read_arc(content):
        if fields and fields["url"].startswith("filedesc:"):
            made = iso_date(fields["date"], made)
            continue
        head, payload = split_http(body) if fields else ("", body)
        fields = fields or {"url": None, "ip": None, "date": ""}
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}",
               "url": fields["url"], "ip": fields["ip"], "date": iso_date(fields["date"], made),
               "http_head": head, "payload": payload,
               "payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}


def _records(read: Callable[[str, bytes], Iterator[dict]], schema: str):
    """A map over rows of archive files; a few hundred records at a time leave the task."""
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, data = [], content.as_py()
                data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
                for row in read(path.as_py(), data):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of the files in a folder that hold anything."""
    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")


def convert_arc(archives: DataFrame) -> DataFrame:
    """Captures of ARC archives, given as ``path`` and ``content``."""
    return archives.mapInArrow(_records(captures_of, CAPTURES), CAPTURES)


def mark_revisits(captures: DataFrame, order, min_bytes: int = 0) -> DataFrame:
    """``captures`` with ``refers_to``: the record with the same payload that comes last in
    ``order`` (nulls first, then by record id); null for that record itself and for
    payloads of fewer than ``min_bytes`` bytes or without a URL. ``captures`` must be a written table."""
    keys = captures.where((F.col("payload_bytes") >= min_bytes) & F.col("url").isNotNull()).select(
        "record_id", "payload_digest", "payload_bytes", order.alias("place"))
    last = keys.groupBy("payload_digest", "payload_bytes").agg(
        F.max(F.struct(F.col("place").isNotNull().alias("known"), "place", "record_id")).alias("last"))
    refers = keys.join(last, ["payload_digest", "payload_bytes"]).where(
        "record_id <> last.record_id").select("record_id", F.col("last.record_id").alias("refers_to"))
    return captures.join(refers, "record_id", "left")


def warc_record(row: dict) -> bytes:
    """One WARC 1.1 record, a ``revisit`` if ``refers_to`` is given."""
    revisit = row["refers_to"] is not None
    head = (row["http_head"] or "").encode("latin-1")
    block = head if revisit else head + row["payload"]
    kind = "revisit" if revisit else "metadata" if row["url"] is None else "response" if head else "resource"
    fields = [("WARC-Type", kind),
              ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"]),
              ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]),
              ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
              ("WARC-Payload-Length", row["payload_bytes"]),
              ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
              ("Content-Type", "application/http;msgtype=response" if head else "application/octet-stream"),
              ("Content-Length", len(block))]
    if revisit:
        fields[1:1] = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{row['refers_to']}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write WARC files, compressed with gzip."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                records = [warc_record(r)[:-1] for r in batch.slice(row, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    # The text writer puts the last line feed of each record; the cast keeps the bytes as they are.
    captures.mapInArrow(write, "record binary").select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", FILE_RECORDS).text(folder, compression="gzip")


def warc_rows(path: str, content: bytes) -> Iterator[dict]:
    """The records of a WARC file, taken by their declared lengths. Where a record holds its
    payload, length and digest are worked out from it, else the header gives them."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start, length = end + 4, int(fields["content-length"])
        block = content[start:start + length]
        head, payload = split_http(block) if fields["warc-type"] != "metadata" else ("", block)
        kept = fields["warc-type"] != "revisit"
        refers = fields.get("warc-refers-to")
        yield {"record_id": fields["warc-record-id"][1:-1], "record_type": fields["warc-type"],
               "refers_to": refers and refers[1:-1], "url": fields.get("warc-target-uri"),
               "date": fields["warc-date"], "http_head": head,
               "payload_bytes": len(payload) if kept else int(fields["warc-payload-length"]),
               "payload_digest": sha1_base32(payload) if kept
               else fields["warc-payload-digest"].removeprefix("sha1:")}
        at = start + length + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder, without the payloads."""
    return read_archives(spark, folder).mapInArrow(_records(warc_rows, WARC_ROWS), WARC_ROWS)


def arc_to_warc(archives: DataFrame, folder: str, order, min_bytes: int = 0) -> DataFrame:
    """Convert ARC archives, such as :func:`read_archives` returns, to WARC files in ``folder``
    and return the records read back from there.

    ``order`` is a column over the captures; of equal payloads, the last one stays whole.
    """
    captures = materialize(convert_arc(archives), "captures")
    write_warc(mark_revisits(captures, order, min_bytes), folder)
    return read_warc(archives.sparkSession, folder)
