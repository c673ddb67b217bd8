"""Round trips through packages; all pages are made up for the test."""

import base64
import hashlib
import zipfile

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from strata.llm import warc_packages
from strata.llm.warc_packages import read_packages, stored_members, write_packages

PAGES = "page_id long, url string, html string, payload string"
ROWS = [(1, "http://a/", "same", "x"), (2, "http://b/ c\r\nd", "same", "x"), (10, None, "same", "x"), (3, "http://c/", None, "x"),
        (4, "http://d/", "", "x"), (5, "http://é/", "ünï\r\n\r\ncode", "x"), (6, "http://e/", "long " * 200_000, "x")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back(spark, tmp_path):
    spark.createDataFrame(ROWS, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc_packages.archived_pages(spark, str(tmp_path)).collect()}
    refers = {1: 10, 2: 10, 3: 4}
    assert got == {i: (len((html or "").encode()), digest(html), "revisit" if i in refers else "response", refers.get(i))
                   for i, _, html, _ in ROWS}


def test_payloads_urls_and_package_size(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, PAGES).select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    packages = write_packages(rows.unionByName(rows.where("record_id = 5")).repartition(1), f"{tmp_path}/out", package_bytes=100)
    assert packages.count() > 3 and packages.agg(F.sum("records")).first()[0] == len(ROWS) + 1
    got = sorted((int(r.record_id), r.url, None if r.payload is None else bytes(r.payload).decode())
                 for r in read_packages(packages).collect())
    refers = {1, 2, 3}
    urls = {2: "http://b/%20c%0D%0Ad"}
    assert got == sorted((i, urls.get(i, url), None if i in refers else html or "") for i, url, html, _ in [*ROWS, ROWS[5]])


@pytest.mark.parametrize("wide", [False, True])
def test_zip_directories(tmp_path, monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 0)
    path = f"{tmp_path}/some.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("first.txt", "one")
        package.writestr("packed.txt", "x" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("länger/name.txt", "PK\5\6 three")
        package.comment = b"PK\5\6 a comment"
    with fs.LocalFileSystem().open_input_file(path) as file:
        found = stored_members(file)
    whole = open(path, "rb").read()
    assert {n: whole[at:at + size] for n, (at, size) in found.items()} == {"first.txt": b"one", "länger/name.txt": b"PK\5\6 three"}


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "record_id long, url string, payload string")
    assert read_packages(write_packages(empty, f"{tmp_path}/out")).isEmpty()
