"""Web archives: writing pages as WARC records, and reading damaged files.

Every record is written as a gzip member of its own.  A reader can thus go on after
damage: it looks for the next place where a member, or in plain files and inside
members a version line, begins, and reports what it had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.session import shared_dir, ship_package
from almanac.sources.tables import read_table

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 1000
RECORDS_PER_FILE = 2000

# Spark's text writer puts a separator of plain characters after each row.  The
# head of an empty gzip member ends every row, and the separator completes it.
EMPTY_HEAD = MEMBER + bytes(6) + b"\x03"
EMPTY_REST = "\x03" + "\0" * 9


@dataclass
class Record:
    """A record as found in a file; `gap` marks bytes that hold no sound record."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    gap: str = ""


def _parsed(data: bytes, at: int) -> tuple[Record | None, int, str]:
    """The record at `at`, where it ends, and what is wrong with it."""
    if not VERSION.match(data, at):
        return None, at, "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None, at, "headers do not end"
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = headers.get("content-length", "")
    if not re.fullmatch(r"\d{1,18}", size):
        return None, at, "no length"
    end = head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    block = data[head + 4:end]
    said = headers.get("warc-block-digest", "")
    if said.startswith("sha1:") and said != digest(block):
        return None, at, "wrong digest"
    return Record(at, end + 4 - at, headers, block), end + 4, ""


def _unzipped(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int, str]:
    """Content of the gzip member at `at`, where it ends, and what is wrong with it.

    A damaged member gives what can be unpacked before the break.
    """
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and end < len(data):
            parts.append(unzip.decompress(data[end:end + step]))
            end += step
    except zlib.error:
        # The step that failed gave nothing: take it again byte by byte.
        unzip = zlib.decompressobj(31)
        for k in range(at, end, step):
            unzip.decompress(data[k:k + step])
        try:
            while True:
                parts.append(unzip.decompress(data[end:end + 1]))
                end += 1
        except zlib.error:
            return b"".join(parts), end, "broken member"
    if not unzip.eof:
        return b"".join(parts), len(data), "member does not end"
    return b"".join(parts), min(end, len(data)) - len(unzip.unused_data), ""


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unpacked_records(inside: bytes) -> tuple[list[Record], str]:
    """The sound records in a member's content, and the first thing wrong there."""
    found, at, first_fault = [], 0, ""
    while at < len(inside):
        record, end, fault = _parsed(inside, at)
        if record:
            found.append(record)
            at = end
        else:
            first_fault = first_fault or fault
            line = VERSION.search(inside, at + 1)
            at = line.start() if line else len(inside)
    return found, first_fault


def read_records(data: bytes) -> Iterator[Record]:
    """All sound records of a file, and a gap for every stretch between them.

    Plain and compressed records may alternate.  Where a check fails, reading
    resumes at the next place that begins a sound member or record.  Records of
    one member share its offset and length; what is damaged beside them is a gap
    of length 0 at the same offset.
    """
    at, bad_from, why = 0, None, ""
    searched, line = 0, -1  # the first version line from a place on, kept until it is passed

    def next_line(start: int) -> int:
        nonlocal searched, line
        if not searched <= start <= line:
            match = VERSION.search(data, start)
            searched, line = start, match.start() if match else len(data)
        return line

    while at < len(data):
        if data.startswith(MEMBER, at):
            inside, end, broken = _unzipped(data, at)
            found, fault = _unpacked_records(inside)
            fault = broken or fault
        else:
            record, end, broken = _parsed(data, at)
            found, fault = [record] if record else [], broken
        if broken:
            # Unpacking may have run on into the next record; a member can also hold its records as plain text.
            place, member = next_line(at + 1), data.find(MEMBER, at + 1)
            while found and place < len(data) and data[place:place + 300] in inside:
                place = next_line(place + 1)
            end = min(place, member) if member >= 0 else place
        if fault and not found:
            if bad_from is None:
                bad_from, why = at, fault
            at = end
            continue
        if bad_from is not None:
            yield Record(bad_from, at - bad_from, gap=why)
            bad_from = None
        for record in found:
            yield Record(at, end - at, record.headers, record.block)
        if fault:
            yield Record(at, 0, gap=fault)
        at = end
    if bad_from is not None:
        yield Record(bad_from, len(data) - bad_from, gap=why)


def page_record(page: dict) -> bytes:
    """A response record, or a revisit that names an earlier equal response."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = page["refers_to"] is not None
    block = http.encode() + (b"" if revisit else payload)
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Target-URI: {url}",
               f"WARC-Date: {page['date']}", f"WARC-Payload-Digest: {digest(payload)}",
               f"WARC-Block-Digest: {digest(block)}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    head = "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode()
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([page_record(r) + EMPTY_HEAD for r in rows], pa.binary())],
                                             ["member"])


def write_archive(pages: DataFrame, path: str, date: str) -> None:
    """Write pages (page_id, url, html) as compressed WARC files under `path`.

    Of pages with equal content of at least `SMALLEST_REVISIT` bytes, that with
    the largest id is a response and the others revisit it; smaller pages are
    responses.  A null html is empty.  Ids must not be null.  `date` is when the
    pages were fetched, such as 2024-05-01T00:00:00Z.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    content = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.when(
        F.octet_length(content) >= SMALLEST_REVISIT, F.unhex(F.sha1(content))).alias("same"))
    newest = (known.where("same is not null").groupBy("same").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = (known.join(newest, "same", "left")
            .select("page_id", "url", "html", F.when(F.col("page_id") < F.col("newest"), F.col("newest")).alias("refers_to"),
                    F.lit(date).alias("date")))
    (rows.mapInArrow(_members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", EMPTY_REST).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


RECORD_SCHEMA = ("path string, offset long, length long, gap string, type string, record_id string, refers_to string, "
                 "url string, payload_digest string, http_length long, payload binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])

    def row(path: str, r: Record) -> dict:
        h = r.headers.get
        http, payload = b"", r.block
        if re.match(r"(?i)application/http\s*(;|$)", h("content-type", "")):
            http, _, payload = r.block.partition(b"\r\n\r\n")
        said = re.search(rb"(?i)\r\ncontent-length: *(\d{1,18})", http)
        return {"path": path, "offset": r.offset, "length": r.length, "gap": r.gap or None, "type": h("warc-type"),
                "record_id": h("warc-record-id"), "refers_to": h("warc-refers-to"), "url": h("warc-target-uri"),
                "payload_digest": h("warc-payload-digest"), "http_length": int(said[1]) if said else None,
                "payload": None if r.gap else payload}

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            held, size = [], 0
            for record in read_records(content.as_py()):
                held.append(row(path, record))
                size += len(record.block)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def read_archive(spark, path: str) -> DataFrame:
    """Records of all WARC files under `path`, and the gaps between them.

    `payload` is what follows the HTTP head in records of HTTP messages, and the
    whole block in others.  A gap has only its path, offset, length and, in `gap`,
    the first check that failed.  A file is read by one task and must fit its memory.
    """
    ship_package(spark)
    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(_read_files, RECORD_SCHEMA))


def archived_pages(spark, root: str) -> DataFrame:
    """Write all pages to an archive and list what a reader finds in it."""
    path = f"{shared_dir(spark)}/corpus/warc-{uuid.uuid4().hex}"
    write_archive(read_table(spark, root, "pages"), path, "2024-05-01T00:00:00Z")

    def page(column: str):
        return F.regexp_extract(column, "<urn:page:(-?\\d+)>", 1).cast("long")

    revisit = F.col("type") == "revisit"
    # Revisits have no payload; their headers tell of it.
    return read_archive(spark, path).where("gap is null").select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, _hex_of_base32(F.substring("payload_digest", 6, 32))).otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(revisit, page("refers_to")).alias("refers_to"))


def _hex_of_base32(text):
    """Four characters of five bits each make five hexadecimal digits."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

    def digits(i):
        value = F.lit(0)
        for k in range(4):
            value = value * 32 + F.position(F.substring(text, 4 * i + k + 1, 1), F.lit(alphabet)) - 1
        return F.lpad(F.lower(F.hex(value)), 5, "0")

    return F.concat(*(digits(i) for i in range(8)))
