"""Web pages as WARC records in ZIP packages, written and read in place.

A package stores archives of separately compressed records beside an index of
them. Both are stored in the ZIP file as they are, so a reader finds a
record's bytes from the ZIP directory and the index and reads just that range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import Files

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 256 << 20
# Neighbouring records that one task reads at once.
RANGE_BYTES = 8 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark writes it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None) -> tuple[bytes, dict]:
    """A response record, or a revisit record without payload, and what the index says of it."""
    digest = f"sha1:{_sha1(payload)}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{record_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": digest}
    if url is not None:
        url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
        fields["WARC-Target-URI"] = url
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"]), {"url": url, "digest": digest}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class _Package:
    """A package being written; its index stays in memory until the end."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, name = _storage(self.path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(name)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.size, self.lines = 0, []

    def add(self, record: bytes, about: dict, date: str) -> None:
        packer = zlib.compressobj(wbits=31)
        data = packer.compress(record) + packer.flush()
        self.archive.write(data)
        entry = about | {"filename": ARCHIVE.rpartition("/")[2], "offset": self.size, "length": len(data)}
        self.lines.append(f"{about['url'] or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
        self.size += len(data)

    def close(self) -> pa.RecordBatch:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(self.lines))
        self.zip.close()
        self.file.close()
        return pa.RecordBatch.from_pydict({"package": [self.path], "records": [len(self.lines)]})


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, package_bytes: int) -> Iterator[pa.RecordBatch]:
    package = None
    for batch in batches:
        for record_id, url, payload, refers_to in zip(*batch.columns):
            package = package or _Package(folder)
            package.add(*warc_record(record_id.as_py(), url.as_py(), date, payload.as_py(), refers_to.as_py()), date)
            if package.size >= package_bytes:
                yield package.close()
                package = None
    if package:
        yield package.close()


def mark_revisits(pages: DataFrame) -> DataFrame:
    """(record_id, url, payload, refers_to): of equal payloads the one with the greatest record_id stays whole.

    Only ids and digests are compared, and the payloads then meet their
    decision by record_id, so many copies of one payload never meet in a task.
    """
    pages = pages.select("record_id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    digests = pages.select("record_id", F.sha1("payload").alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(kept, "digest").where("record_id <> refers_to").select("record_id", "refers_to").distinct()
    return pages.join(revisits, "record_id", "left")


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write one WARC record per row into packages below `folder`; returns (package, records).

    `pages` has record_id, url, payload (text or bytes) and other columns, which
    are ignored. A NULL payload is empty, a NULL url is left out, and repeated
    rows have a record each. Tasks name their packages themselves; the returned
    table lists those of finished tasks only, so repeated tasks add nothing.
    `folder` must be one that all executors reach.
    """
    spark = pages.sparkSession
    folder = Files(spark).qualified(folder)
    write = partial(_write, folder=f"{folder}/packages", date=date, package_bytes=package_bytes)
    rows = mark_revisits(pages).select(F.col("record_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    rows.mapInArrow(write, "package string, records long").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every member that a ZIP file stores uncompressed."""
    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    size = file.size()
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack("<II", tail[end + 12:end + 20])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        length, start = struct.unpack("<QQ", read(int.from_bytes(locator[8:16], "little"), 56)[40:56])
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, packed, unpacked, names, extras, comments, header = struct.unpack("<10xH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                unpacked, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header))
            extra = extra[4 + width:]
        if method == 0:
            local = read(header, 30)
            members[name] = (header + 30 + sum(struct.unpack("<HH", local[26:30])), packed)
        at += 46 + names + extras + comments
    return members


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of each package, found through its directory and indexes."""
    for batch in batches:
        for package in batch.column("package").to_pylist():
            system, name = _storage(package)
            with system.open_input_file(name) as file:
                members, entries = stored_members(file), []
                for index in (m for m in members if m.startswith("indexes/")):
                    file.seek(members[index][0])
                    text = file.read(members[index][1])
                    for line in (gzip.decompress(text) if index.endswith(".gz") else text).splitlines():
                        entry = json.loads(line[line.index(b"{"):])
                        entries.append((members[f"archive/{entry['filename']}"][0] + int(entry["offset"]), int(entry["length"])))
            runs = []
            for offset, length in sorted(entries):
                if not runs or offset != sum(runs[-1][-1]) or offset - runs[-1][0][0] >= RANGE_BYTES:
                    runs.append([])
                runs[-1].append((offset, length))
            yield pa.RecordBatch.from_pydict({
                "package": pa.array([package] * len(runs), pa.string()), "start": pa.array([r[0][0] for r in runs], pa.int64()),
                "lengths": pa.array([[length for _, length in r] for r in runs], pa.list_(pa.int64()))})


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in _RECORDS.split(", ")] + ["payload"]
    for batch in batches:
        for package, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            system, name = _storage(package)
            with system.open_input_file(name) as file:
                file.seek(start)
                rows = [_row(*parse_record(gzip.decompress(file.read(length)))) for length in lengths]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns[:len(names) - (not payloads)], names[:len(names) - (not payloads)])


def _row(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    def page(field):
        return fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None

    about = page("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        return *about, int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), page("WARC-Refers-To"), None
    return *about, len(payload), _sha1(payload), None, payload


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per indexed record of the packages listed in the column `package`.

    Columns: record_id, record_type, url, payload_bytes, payload_digest,
    refers_to and, unless switched off, payload (NULL for revisits). Size and
    digest are computed from the payload; a revisit states those of the
    payload it refers to. A large package is read by many tasks.
    """
    ranges = packages.select("package").mapInArrow(_ranges, "package string, start long, lengths array<long>")
    # A stated number of partitions: the rows are few and small, what they point to is not.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (ranges.repartition(tasks, "package", "start")
            .mapInArrow(partial(_read, payloads=payloads), _RECORDS + (", payload binary" if payloads else "")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages in packages in the shared checkpoint folder, and list what the packages hold."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    packages = write_packages(pages, f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4()}")
    return read_packages(packages, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
