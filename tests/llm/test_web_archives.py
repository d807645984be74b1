"""Tests for web archive round trips and read/write compatibility with the standard library's zipfile and gzip.

All pages, URLs and file corruption are synthetic.
"""

import gzip
import hashlib
import json
import random
import shutil
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithspark.llm import web_archives, zip_files
from kithspark.llm.storage import settle
from kithspark.llm.web_archives import (
    list_archives,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from kithspark.plans.small import create_small_df
from tests.helpers import as_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"


class CountingFile:
    """A file wrapper that records the size of each read request."""

    def __init__(self, path):
        self._file = pa.OSFile(str(path))
        self.requests = []
        self.size = self._file.size

    def read_at(self, length: int, offset: int) -> bytes:
        self.requests.append(length)
        return self._file.read_at(length, offset)


def write_third_party_archive(
    path,
    payloads,
    compress=gzip.compress,
    index_name="all.cdxj",
    method=zipfile.ZIP_STORED,
):
    """Write a third-party-style archive: two WARC files, a deflated index and a ZIP comment with fake signatures."""
    warcs = {"a.warc": b"", "é.warc": b""}
    lines = [b'!meta 0 {"format": "cdxj"}']
    for n, payload in enumerate(payloads):
        name = list(warcs)[n % 2]
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload
        header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://site.test/{n}\r\n"
        header += (
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        data = compress(header.encode() + block + b"\r\n\r\n")
        location = {"filename": name, "offset": len(warcs[name]), "length": len(data)}
        lines.append(f"test,site)/{n} 20250101000000 {json.dumps(location)}".encode())
        warcs[name] += data
    index = b"\n".join(lines)
    if index_name.endswith(".gz"):
        index = b"".join(map(gzip.compress, index.splitlines(keepends=True)))
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"PK\5\6 is not where the directory ends " * 9
        archive.writestr(f"indexes/{index_name}", index, zipfile.ZIP_DEFLATED)
        for name, data in warcs.items():
            archive.writestr(f"archive/{name}", data, method)


def read_all_records(spark, archive_dir):
    return read_records(read_index(list_archives(spark, str(archive_dir))))


def test_written_archives_are_readable_by_standard_library(spark, tmp_path):
    pages = create_small_df(
        spark,
        [(n, f"http://{'ba'[n % 2]}.test/{n}", f"<p>{n}") for n in range(6)],
        PAGE_SCHEMA,
    )
    write_archives(pages.coalesce(1), str(tmp_path))
    with zipfile.ZipFile(*tmp_path.glob("*.wacz")) as archive:
        assert archive.testzip() is None
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
            )
        warc = archive.read("archive/data.warc.gz")
        lines = (
            gzip.decompress(archive.read("indexes/index.cdx.gz")).decode().splitlines()
        )
    assert [line.split()[0] for line in lines] == [
        f"test,{'ba'[n % 2]})/{n}" for n in (1, 3, 5, 0, 2, 4)
    ]
    for entry in (json.loads(line.split(" ", 2)[2]) for line in lines):
        record = gzip.decompress(
            warc[int(entry["offset"]) :][: int(entry["length"])]
        ).decode()
        assert record.startswith("WARC/1.1\r\n") and record.endswith(
            f"\r\n\r\n<p>{entry['url'][-1]}\r\n\r\n"
        )


def test_ignores_failed_task_output_and_rejects_existing_output_dir(spark, tmp_path):
    pages = create_small_df(spark, [(1, "u", "a")], PAGE_SCHEMA)
    write_archives(pages, str(tmp_path))
    shutil.copy(*tmp_path.glob("*.wacz"), tmp_path / "first-attempt.wacz")
    assert as_multiset(read_pages(spark, str(tmp_path))) == as_multiset(pages)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_reads_third_party_archives_with_and_without_zip64(
    spark, tmp_path, monkeypatch
):
    payloads = [b"", b"\xff\r\n\r\n", *(b"page %d" % n for n in range(30))]
    write_third_party_archive(tmp_path / "plain.wacz", payloads, compress=bytes)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    write_third_party_archive(
        tmp_path / "wide.wacz", payloads, index_name="index.cdx.gz"
    )
    assert b"PK\6\6" in (tmp_path / "wide.wacz").read_bytes()
    expected = [
        (f"http://site.test/{n}", payload, None) for n, payload in enumerate(payloads)
    ]
    assert as_multiset(
        read_all_records(spark, tmp_path).select("url", "payload", "fault")
    ) == as_multiset(expected * 2)


def test_reads_zip_members_at_offsets_beyond_4_gib(tmp_path):
    """The file is sparse, so the gap before the member uses no disk space."""
    with open(tmp_path / "far.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as archive:
            archive.writestr("far", b"content")
    with zip_files.open_random_access(f"file:{tmp_path}/far.zip") as file:
        member = zip_files.read_directory(file)["far"]
        assert (
            member.header_offset == 5 << 30
            and b"".join(zip_files.read_member(file, member)) == b"content"
        )


def test_fetch_reads_only_requested_bytes_and_coalesces_adjacent_ranges(tmp_path):
    payloads = [random.Random(n).randbytes(50_000) for n in range(60)]
    write_third_party_archive(tmp_path / "a.wacz", payloads)
    file = CountingFile(tmp_path / "a.wacz")
    entries = list(web_archives.iter_index_entries(file))
    assert sum(file.requests) < file.size() / 30
    for indices, n_requests in [([7], 1), ([0, 2, 4], 1), ([0, 40], 2)]:
        file.requests.clear()
        records = web_archives.fetch_records(file, [entries[n] for n in indices])
        assert [record["payload"] for record in records] == [
            payloads[n] for n in indices
        ]
        assert len(file.requests) == n_requests
        assert sum(file.requests) == sum(entries[n]["length"] for n in indices)


def test_single_archive_is_split_across_partitions(spark, tmp_path):
    write_third_party_archive(tmp_path / "a.wacz", [b"x"] * 90)
    partition_sizes = (
        read_all_records(spark, tmp_path).groupBy(F.spark_partition_id()).count()
    )
    assert max(row[1] for row in partition_sizes.collect()) < 45


def test_corruption_is_reported_without_affecting_other_records(spark, tmp_path):
    payloads = [b"first", b"second", b"third"]
    write_third_party_archive(tmp_path / "good.wacz", payloads)
    write_third_party_archive(
        tmp_path / "deflated.wacz", payloads, method=zipfile.ZIP_DEFLATED
    )
    write_third_party_archive(
        tmp_path / "unindexed.wacz", payloads, index_name="notes.txt"
    )
    write_third_party_archive(
        tmp_path / "flipped.wacz",
        payloads,
        compress=lambda data: gzip.compress(data, 0),
    )
    data = (tmp_path / "flipped.wacz").read_bytes()
    (tmp_path / "flipped.wacz").write_bytes(data.replace(b"second", b"sec0nd"))
    (tmp_path / "cut.wacz").write_bytes(data[:500])
    actual = read_all_records(spark, tmp_path).selectExpr(
        "substring_index(archive, '/', -1)", "fault IS NULL"
    )
    counts = {
        ("good", True): 3,
        ("deflated", False): 3,
        ("unindexed", False): 1,
        ("cut", False): 1,
    }
    counts |= {("flipped", True): 2, ("flipped", False): 1}
    assert as_multiset(actual) == {
        (f"{name}.wacz", is_valid): n for (name, is_valid), n in counts.items()
    }
