"""Reading and writing WACZ web archives: ZIP files containing WARC files and their record indexes.

WARC files are stored in the ZIP uncompressed, with each record gzipped individually. An index line and the
ZIP central directory therefore give a record's byte range, so archives never need extracting. Reading has
two steps: :func:`read_index` lists all ranges, and :func:`read_records` fetches those that remain after
filtering. The ranges are repartitioned in between, so many tasks can read one large archive in parallel.

Tasks open files through Arrow, which supports shared mounts, HDFS and the common object stores.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithspark import filesystem
from kithspark.llm import warc_records, zip_files
from kithspark.llm.corpus import doc_key, join_findings
from kithspark.llm.storage import settle
from kithspark.llm.warc_records import GZIP_BITS, Capture
from kithspark.llm.zip_files import ArchiveError, open_random_access, read_range
from kithspark.plans.parallel import get_shuffle_partitions
from kithspark.plans.scratch import save_with_metrics
from kithspark.plans.skew import skew_join

# A task rolls over to a new archive after this many bytes, which bounds the size of its in-memory index.
ARCHIVE_BYTES = 256 << 20
# Target bytes read per task, and the maximum gap between two records fetched in a single request.
BYTES_PER_TASK = 64 << 20
GAP_BYTES = 16 << 10
# Revisit records have their own overhead, so payloads smaller than this are cheaper to store again.
MIN_REVISIT_BYTES = 1000

MANIFEST = "_manifest"
WARC_NAME = "data.warc.gz"
_ENTRIES_SCHEMA = "archive string, url string, timestamp string, mime string, offset long, length long, fault string"
_RECORDS_SCHEMA = "archive string, offset long, headers map<string, string>, http_head string, payload binary, fault string"
_CORRUPT_RECORD_ERRORS = (ValueError, zlib.error)


def _find_revisits(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate's ``doc_key`` to its ``original`` (highest id) without shuffling payloads."""
    large_docs = docs.where(F.octet_length("text") >= min_bytes)
    large_docs = settle(
        large_docs.select(
            doc_key(), "url", F.unhex(F.sha2("text", 256)).alias("content")
        )
    )
    originals = large_docs.groupBy("content").agg(
        F.expr("max(struct(doc_key.doc_id AS page_id, url)) AS original"),
        F.count("*").alias("n"),
    )
    pairs = skew_join(large_docs, originals.where("n > 1"), "content")
    return (
        pairs.where("NOT doc_key.doc_id <=> original.page_id")
        .select("doc_key", "original")
        .distinct()
    )


def _write_archive(path: str, captures: Iterator[Capture], time: datetime) -> int:
    """Stream captures into a new archive until it is full or the input ends; return the record count."""
    index, resources = [], []
    pages = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def iter_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for capture in captures:
            index.append(
                warc_records.format_index_line(capture, time, WARC_NAME, offset)
            )
            pages.append(
                json.dumps(
                    {"url": capture.url, "ts": warc_records.format_warc_date(time)}
                )
            )
            yield capture.data
            offset = offset + len(capture.data)
            index_bytes = index_bytes + len(index[-1])
            if offset + index_bytes >= ARCHIVE_BYTES:
                return

    def add_resource(name: str, blocks: Iterable[bytes]) -> None:
        digest = hashlib.sha256()
        size = writer.add(name, (digest.update(block) or block for block in blocks))
        metadata = {"path": name, "hash": f"sha256:{digest.hexdigest()}", "bytes": size}
        resources.append({"name": name.rpartition("/")[2], **metadata})

    arrow_fs, fs_path = zip_files.resolve_filesystem(path)
    arrow_fs.create_dir(fs_path.rpartition("/")[0])
    with arrow_fs.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = zip_files.ZipWriter(stream)
        add_resource(f"archive/{WARC_NAME}", iter_records())
        add_resource(
            "indexes/index.cdx.gz",
            [zlib.compress(b"".join(sorted(index)), wbits=GZIP_BITS)],
        )
        add_resource("pages/pages.jsonl", ["\n".join([*pages, ""]).encode()])
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        writer.add("datapackage.json", [json.dumps(package).encode()])
        writer.finish()
    return len(index)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    time: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return ``archive`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored in
    full and the others become revisits of it. Rows that tie for that id, such as duplicate rows, are all
    stored, and null ids sort lowest. Null html is treated as empty, a null or empty URL becomes
    ``about:blank``, and other columns are ignored. ``time`` is the UTC capture time and defaults to now.

    Each task attempt writes to unique file names. The manifest is written last and lists only files from
    successful attempts, so orphaned files from a lost executor are never read. ``output_dir`` must be new
    or empty.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir, time = filesystem.qualify_path(spark, output_dir), time or datetime.now(
        UTC
    ).replace(tzinfo=None)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            warc_records.encode(**row, time=time)
            for batch in batches
            for row in batch.to_pylist()
        )
        for first in captures:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            n_records = _write_archive(path, chain([first], captures), time)
            yield pa.record_batch(
                {"name": [path.rpartition("/")[2]], "n_records": [n_records]}
            )

    docs = pages.selectExpr("bigint(page_id) AS doc_id", "url", "nvl(html, '') AS text")
    rows = join_findings(
        docs, _find_revisits(docs, min_revisit_bytes), "left"
    ).selectExpr(
        "doc.doc_id AS page_id", "doc.url", "binary(doc.text) AS payload", "original"
    )
    manifest = settle(rows.mapInArrow(write_partition, "name string, n_records long"))
    filesystem.writer_with_success_marker(manifest).parquet(f"{output_dir}/{MANIFEST}")
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ``archive`` paths from the manifest or, if there is none, all ``.wacz`` files recursively."""
    input_dir = filesystem.qualify_path(spark, input_dir)
    if not filesystem.exists(spark, f"{input_dir}/{MANIFEST}"):
        files = spark.read.load(
            input_dir, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup="true"
        )
        return files.selectExpr("path AS archive", "bigint(NULL) AS n_records")
    if not filesystem.is_write_complete(spark, f"{input_dir}/{MANIFEST}"):
        raise FileNotFoundError(f"{input_dir} holds no finished run")
    manifest = spark.read.schema("name string, n_records long").parquet(
        f"{input_dir}/{MANIFEST}"
    )
    return manifest.select(
        F.concat(F.lit(f"{input_dir}/"), "name").alias("archive"), "n_records"
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload", b"")) + 1000
        if n_bytes >= zip_files.READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_partitions(rows: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func``, which takes and returns an iterator of dicts, to each partition."""
    to_batches = partial(
        _to_record_batches, schema=to_arrow_schema(StructType.fromDDL(schema))
    )
    return rows.mapInArrow(
        lambda batches: to_batches(
            func(row for batch in batches for row in batch.to_pylist())
        ),
        schema,
    )


def _iter_index_lines(
    file: pa.NativeFile, member: zip_files.ZipMember
) -> Iterator[bytes]:
    blocks = zip_files.read_member(file, member)
    remainder = b""
    if member.name.endswith(".gz"):
        blocks = zip_files.decompress_blocks(blocks, GZIP_BITS)
    for block in chain(blocks, [b"\n"]):
        *lines, remainder = (remainder + block).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Yield the entries of all indexes in an open archive, with ``offset`` relative to the archive start."""
    members = zip_files.read_directory(file)
    warc_ranges = {
        name.removeprefix("archive/"): (
            zip_files.read_data_offset(file, member),
            member.size,
        )
        for name, member in members.items()
        if name.startswith("archive/") and member.method == zip_files.STORED
    }
    indexes = [
        member
        for name, member in members.items()
        if name.startswith("indexes/")
        and name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ArchiveError("no index")

    def resolve_entry(line: bytes) -> dict:
        entry = warc_records.parse_index_line(line)
        start, size = warc_ranges.get(entry["filename"], (0, 0))
        if not 0 <= entry["offset"] < entry["offset"] + entry["length"] <= size:
            raise ArchiveError(
                f"the record of {entry['url']!a} lies in no uncompressed member"
            )
        return entry | {"offset": start + entry["offset"]}

    for line in chain.from_iterable(
        _iter_index_lines(file, member) for member in indexes
    ):
        try:
            yield resolve_entry(line)
        except ArchiveError as error:
            yield {"fault": str(error)}


def read_index(archives: DataFrame) -> DataFrame:
    """Return ``url``, ``timestamp``, ``mime``, ``offset`` and ``length`` for each record per ``archive``.

    Only central directories and indexes are read. An invalid index line produces a row with only
    ``archive`` and ``fault`` set, as does an archive whose directory or index is corrupt or missing.
    """

    def read_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            with open_random_access(row["archive"]) as file:
                try:
                    yield from (row | entry for entry in iter_index_entries(file))
                except _CORRUPT_RECORD_ERRORS as error:
                    yield row | {"fault": str(error)}

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession))
    )
    return _map_partitions(paths, read_partition, _ENTRIES_SCHEMA)


def _coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries so each group can be fetched in one request. Input must be sorted by offset."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP_BYTES
            or entry["offset"] > group[0]["offset"] + zip_files.READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def fetch_records(file: pa.NativeFile, entries: Iterable[dict]) -> Iterator[dict]:
    """Fetch and decode records from an open archive. ``entries`` must be sorted by offset."""
    for group in _coalesce_ranges(entries):
        start = group[0]["offset"]
        data = read_range(
            file,
            start,
            max(entry["offset"] + entry["length"] for entry in group) - start,
        )
        for entry in group:
            pos = entry["offset"] - start
            try:
                yield entry | warc_records.decode(data[pos : pos + entry["length"]])
            except _CORRUPT_RECORD_ERRORS as error:
                yield entry | {"fault": str(error)}


def read_records(entries: DataFrame) -> DataFrame:
    """Read the full record for each row of :func:`read_index`. Duplicate entries produce duplicate rows.

    Columns: ``record_type``, ``record_id``, ``url``, ``page_id``, ``original_id`` (the record that a
    revisit refers to), ``archive``, ``offset``, all ``headers``, ``http_head`` and ``payload``. An invalid
    entry or corrupt record produces a row with ``fault`` set and does not affect other records.
    """
    entries = entries.select("archive", "offset", "length", "fault")
    entries, metrics = save_with_metrics(settle, entries, n_bytes=F.sum("length"))
    n_tasks = max(
        get_shuffle_partitions(entries.sparkSession),
        (metrics["n_bytes"] or 0) // BYTES_PER_TASK,
    )
    ranges = entries.where("fault IS NULL").repartitionByRange(
        n_tasks, "archive", "offset"
    )

    def read_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for path, archive_entries in groupby(rows, itemgetter("archive")):
            with open_random_access(path) as file:
                yield from fetch_records(file, archive_entries)

    records = _map_partitions(
        ranges.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )
    invalid_entries = entries.where("fault IS NOT NULL").drop("length")
    return records.unionByName(invalid_entries, allowMissingColumns=True).selectExpr(
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['warc-page-id'] AS long) AS page_id",
        "headers['warc-refers-to'] AS original_id",
        "*",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, adding the original's ``page_id`` as ``refers_to``.

    These are null if the original is not in ``records``. All columns are materialized and shuffled, so
    first replace the payload with just the values you need from it.
    """
    records = settle(records)
    is_revisit = F.expr("record_type <=> 'revisit'")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max(F.struct(F.col("page_id").alias("refers_to"), *columns)).alias(
            "_original"
        )
    )
    revisits = skew_join(records.where(is_revisit), originals, "original_id", "left")
    revisits = revisits.withColumns(
        {name: F.col("_original")[name] for name in ("refers_to", *columns)}
    )
    return revisits.drop("_original").unionByName(
        non_revisits.drop("refers_to"), allowMissingColumns=True
    )


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for every response and revisit in a directory of archives."""
    records = read_records(read_index(list_archives(spark, input_dir)))
    records = records.where("record_type IN ('response', 'revisit')").drop(
        "headers", "http_head", "archive"
    )
    return resolve_revisits(records, "payload").selectExpr(
        "page_id", "url", "make_valid_utf8(string(payload)) AS html"
    )
