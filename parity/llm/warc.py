"""Writing pages to WARC archives and reading them back.

Records in an archive follow each other without an index.  Text that looks
like the beginning of a record may also stand inside a page, so the reader
takes every such place as a candidate only, with the place where its record
would end.  Starting from the beginning of the file, pointer jumping marks
the candidates that a chain of complete records reaches; all others are
payload.  The jumps are joins over small rows of places, so one archive may
be read by many tasks.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.storage import stored
from parity.session import fresh_work_path

_MAGIC = b"WARC/1.1\r\n"
_HEADER = re.compile(rb"WARC/1\.1\r\n((?:[!-9;-~]+:[^\r\n]*\r\n)+)\r\n")
# More than the headers of a record take without its address.
_HEADER_BYTES = 1000
# Payload that a task hands to Spark at once.
_BATCH_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: Column, url: Column, payload: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """One record as text, but for the line feed that ends it."""
    full, line = refers_to.isNull(), F.lit("\r\n")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), line, line)
    block = F.when(full, F.concat(http, payload)).otherwise(http)
    urn = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.when(full, F.lit("response")).otherwise(F.lit("revisit"))),
        field("WARC-Record-ID", urn(page_id)), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20\x7F]", "")),
        F.when(~full, field("WARC-Refers-To", urn(refers_to))), F.when(~full, field("WARC-Profile", F.lit(_PROFILE))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(header, line, line, block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 2000, least_bytes: int = 100,
                   date: str = "2024-01-01T00:00:00Z", file_bytes: int = 64 << 20) -> None:
    """Write one record for each row of ``pages(page_id, url, html)`` to
    archives of at most ``records_per_file`` records and ``file_bytes`` bytes
    below ``path``.  A record that is larger has an archive of its own.

    Of pages with equal html of at least ``least_bytes`` bytes the one with
    the smallest page_id is a response (all of them, if several rows have
    that id); the others are revisits without payload that refer to it.  Null
    html is an empty payload.  A page without an id is always a response.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    # Only digests that repeat are kept, so the payloads seldom need a shuffle.
    copies = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "page-copies")
    rows = rows.join(copies, "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    text = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), refers_to, date)
    # Spark limits files by records only, so larger pages go to archives of fewer records.
    size = F.octet_length("html") + F.coalesce(F.octet_length("url"), F.lit(0)) + _HEADER_BYTES
    least = -1
    for count in sorted({records_per_file, min(records_per_file, 64), 1}, reverse=True):
        most = file_bytes // count
        own = rows.where((size > least) & (size <= most) if count > 1 else size > least)
        own.select(text).write.mode("error" if least < 0 else "append").option("lineSep", "\n").option("maxRecordsPerFile", count).text(path)
        least = most


def _open(path: str) -> io.BufferedReader:
    """A file as Spark names it, on any file system that pyarrow knows."""
    if path.startswith("file:"):
        target, name = fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    else:
        target, name = fs.FileSystem.from_uri(path)
    return io.BufferedReader(target.open_input_file(name), 1 << 20)


def _read(file: io.BufferedReader, at: int, length: int) -> bytes:
    file.seek(at)
    return file.read(length)


def _header(file: io.BufferedReader, at: int, size: int, data: bytes = b"") -> tuple[dict[str, str], int, int] | None:
    """Fields of the record header at ``at``, where its block begins and where
    the next record would begin; None if no whole header stands there.
    ``data`` may hold what is already known of the file from there."""
    length = _HEADER_BYTES
    while True:
        data = data or _read(file, at, min(length, size - at))
        match = _HEADER.match(data)
        if match:
            field = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in match[1].decode("utf-8", "replace").splitlines())}
            block = field.get("content-length", "")
            follow = at + match.end() + int(block) + 4 if block.isascii() and block.isdigit() and len(block) < 19 else size + 1
            return (field, at + match.end(), follow) if follow <= size else None
        # The empty line that ends a header may come later, but no header goes on behind it.
        if not data.startswith(_MAGIC) or b"\r\n\r\n" in data or at + len(data) >= size:
            return None
        data, length = b"", length * 4


def _candidates(path: str, size: int, start: int, stop: int) -> list[tuple[int, int]]:
    """Places from ``start`` to ``stop`` where a record may begin, each with
    the first place at or behind ``stop`` that the records from there lead to.
    Places that lead to none inside the range are left out."""
    with _open(path) as file:
        data = _read(file, start, min(stop + len(_MAGIC) - 1, size) - start)
        follow, at = {}, data.find(_MAGIC)
        while at >= 0:
            found = _header(file, start + at, size, data[at:at + _HEADER_BYTES])
            if found:
                follow[start + at] = found[2]
            at = data.find(_MAGIC, at + 1)
    for at in reversed(follow):  # the last places first, so that successors are known
        follow[at] = follow[at] if follow[at] >= stop else follow.get(follow[at], -1)
    return [(at, end) for at, end in follow.items() if end >= 0]


def _entries(hops: DataFrame, files: DataFrame, rounds: int) -> DataFrame:
    """The places ``start`` of ``hops(path, start, follow)`` that the chain from
    the start of each file visits, and the file's size.

    In every round the visited places jump, and then the jumps double their
    length.  Raises ValueError if a chain does not reach the end of its file."""
    seen, jumps = files.where("size > 0").select("path", F.lit(0).cast("long").alias("start")), hops
    for _ in range(rounds):
        reached = seen.join(jumps, ["path", "start"]).select("path", F.col("follow").alias("start"))
        seen = stored(seen.union(reached).distinct(), "archive-entries")
        onward = jumps.select("path", F.col("start").alias("follow"), F.col("follow").alias("next"))
        jumps = stored(jumps.join(onward, ["path", "follow"]).select("path", "start", F.col("next").alias("follow")), "archive-jumps")
    damaged = files.where("size > 0").join(seen.withColumnRenamed("start", "size"), ["path", "size"], "left_anti").first()
    if damaged:
        raise ValueError(f"the archive {damaged['path']} is damaged: its records do not reach the end")
    return seen.join(files, "path").where("start < size")


def _records(path: str, size: int, at: int, stop: int) -> Iterator[tuple]:
    """The records of one archive that begin from ``at``, where one does, to
    before ``stop``."""
    with _open(path) as file:
        while at < stop:
            field, begin, follow = _header(file, at, size)
            block = _read(file, begin, follow - begin)
            if not block.endswith(b"\r\n\r\n"):
                raise ValueError(f"the archive {path} is damaged: no record ends at {follow}")
            http, _, payload = block[:-4].partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\ncontent-length: *(\d+)", http.lower() + b"\r\n")[1])
            digest = field["warc-payload-digest"].removeprefix("sha256:")
            response = field["warc-type"] == "response"
            if response and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{field['warc-record-id']}: the payload does not match its digest")
            page, first = (re.sub(r"^<urn:page:|>$", "", field.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
            yield (int(page) if page else None, length, digest, field["warc-type"], int(first) if first else None, payload if response else None)
            at = follow


def read_archives(spark, path: str, range_bytes: int = 16 << 20) -> DataFrame:
    """One row for each record of the archives below ``path``: page_id,
    payload_bytes, payload_digest, record_type, refers_to and payload (null
    for revisits).  A response whose payload does not have the digest in its
    header, and an archive whose records do not fill it, raise an error.

    Archives of any size are read in ranges of ``range_bytes``.  Tasks list the
    places where records may begin, with their successors; pointer jumping from
    the start of each file keeps the true ones, and the payloads are then read
    from there.  A task holds one range and one record at a time."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = stored(listed.select("path", F.col("length").alias("size")), "archive-files")
    total, largest = files.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    tasks = max(total // range_bytes, min(files.count(), spark.sparkContext.defaultParallelism), 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = _candidates(r["path"], r["size"], r["start"], min(r["start"] + range_bytes, r["size"]))
                yield pa.record_batch([pa.array([r["path"]] * len(found), pa.string()), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                                      names=["path", "start", "follow"])

    ranges = files.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    hops = stored(ranges.repartitionByRange(tasks, "path", "start").mapInArrow(scan, "path string, start long, follow long"), "archive-hops")
    entries = _entries(hops, files, (-(-largest // range_bytes)).bit_length())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        pack = lambda rows: pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
        for batch in batches:
            for r in batch.to_pylist():
                rows, held = [], 0
                for row in _records(r["path"], r["size"], r["start"], min((r["start"] // range_bytes + 1) * range_bytes, r["size"])):
                    rows.append(row)
                    held += row[1]
                    if held > _BATCH_BYTES:
                        yield pack(rows)
                        rows, held = [], 0
                yield pack(rows)

    return entries.repartitionByRange(tasks, "path", "start").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_round_trip(pages: DataFrame, records_per_file: int = 2000) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read them back."""
    path = fresh_work_path(pages.sparkSession, "archives")
    write_archives(pages, path, records_per_file)
    return read_archives(pages.sparkSession, path)
