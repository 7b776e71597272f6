"""Web archives packaged as ZIP files: writing, and reading by range.

A package holds WARC records in one stored member, each record compressed by
itself, and an index of them in another. A reader needs the end of the file,
its central directory and the index; from there every record can be read by its
byte range, so a large package is read by many tasks and never unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as stores
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runs import run_folder, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: About how many bytes of records, once decompressed, one read fetches.
BLOCK_BYTES = 8_000_000
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Name to (start of data, length) of the stored members, from the central directory."""
    tail_at = max(0, size - 66_000)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":  # ZIP64
        record = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, out = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:  # fields that do not fit 32 bits follow here, in this order
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            n_name_here, n_extra_here = struct.unpack_from("<HH", file.read_at(30, header), 26)
            out[name] = (header + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return out


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit that keeps the headers and leaves the payload to the page it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[10:-1]
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": length,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as one package per task; returns the stored list of packages.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest ``page_id`` is stored in full and the others refer to it. A null
    html is an empty payload. Rows that repeat the largest id and its payload
    are all stored in full, and so is a page without an id. Pages without any
    row give no packages. Other columns are ignored. Tasks that run again write
    new files, and only listed packages count.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")).withColumn("_sha", F.sha1("payload"))
    equal = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("_sha").agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")).filter("_n > 1")
    rows = rows.join(equal, "_sha", "left").select("page_id", "url", "payload", F.expr("if(page_id < _last and _n > 1, _last, null)").alias("refers_to"))
    fs, root = stores.FileSystem.from_uri(folder)
    fs.create_dir(root + "/packages")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, package, entries, at = stores.FileSystem.from_uri(folder)[0], None, [], 0
        name = f"packages/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.wacz"
        for batch in batches:
            for row in batch.to_pylist():
                if package is None:
                    out = fs.open_output_stream(f"{root}/{name}")
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    data = package.open(RECORDS, "w", force_zip64=True)
                record = warc_record(**row)
                packed = gzip.compress(record, mtime=0)
                data.write(packed)
                entries.append((at, len(packed), len(record)))
                at += len(packed)
        if package is None:
            return
        data.close()
        package.writestr(INDEX, "\n".join(json.dumps({"offset": a, "length": n, "plain": p}) for a, n, p in entries))
        package.close()
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(entries)]})

    return stored(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, n_records long"), folder + "/list")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages (column ``path``), in the columns of ``RECORD``; revisits have no payload."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, name = stores.FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    found = members(file, file.size())
                    base, _ = found[RECORDS]
                    index, n = found[INDEX]
                    out, lengths, size = [], [], 0
                    for line in io.BytesIO(file.read_at(n, index)):
                        entry = json.loads(line)
                        if lengths and size + entry["plain"] > BLOCK_BYTES:
                            out.append((path, start, lengths))
                            lengths, size = [], 0
                        if not lengths:
                            start = base + entry["offset"]
                        lengths.append(entry["length"])
                        size += entry["plain"]
                    out.append((path, start, lengths))
                yield pa.RecordBatch.from_pylist([dict(zip(("path", "start", "lengths"), x, strict=True)) for x in out])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for block in batch.to_pylist():
                fs, name = stores.FileSystem.from_uri(block["path"])
                with fs.open_input_file(name) as file:
                    data = io.BytesIO(file.read_at(sum(block["lengths"]), block["start"]))
                yield pa.RecordBatch.from_pylist([parse_record(gzip.decompress(data.read(n))) for n in block["lengths"]], schema=types)

    # a stated number of partitions, since rows this small would otherwise be merged into one task
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = packages.select("path").repartition(tasks, "path").mapInArrow(blocks, "path string, start long, lengths array<long>")
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives in a new shared folder and list the records read back."""
    packages = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), run_folder(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
