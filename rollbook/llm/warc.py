"""Write web pages to WARC archives, and read archives as a DataFrame of records.

Executors stream the files through ``pyarrow.fs``, so memory use does not depend on archive size.
The folder must be accessible to all executors: a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import arrow_schema, clean_text, slice_by_bytes
from rollbook.llm.frames import stored, with_group_value
from rollbook.llm.warc_format import (
    CorruptRecordError,
    GzipMember,
    encode_record,
    labelled_digest,
    parse_record,
    read_members,
)
from rollbook.sources import folders

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_BUFFER_BYTES = 4 << 20
_RECORDS_SCHEMA = (
    "path string, offset long, length long, record_type string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), "/:@")
    )


def _record_id_and_uri(page: dict) -> tuple[str, str]:
    """Return a page's WARC record id and target URI."""
    uri = quote(page["url"] or f"urn:page:{page['page_id']}", _URL_SAFE_CHARS)
    name = f"{uri} {page['page_id']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_response = (page["page_id"], page["url"]) == (
        original["page_id"],
        original["url"],
    )
    record_id, uri = _record_id_and_uri(page)
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if is_response:
        return encode_record(headers, http_head + payload)
    original_id, original_uri = _record_id_and_uri(original)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers, http_head)


@contextmanager
def _open_atomic(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success."""
    filesystem, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives. Names and bytes are deterministic, so retries are safe."""
    parts = (
        batch[part] for batch in batches for part in slice_by_bytes(batch["payload"])
    )
    records = (
        _encode_page_record(page, date) for part in parts for page in part.to_pylist()
    )
    for file_idx, first_record in enumerate(records):
        path = (
            f"{folder}/pages-{TaskContext.get().partitionId():05}-{file_idx:05}.warc.gz"
        )
        with _open_atomic(path) as archive:
            bytes_written = 0
            for count, record in enumerate(chain([first_record], records), 1):
                bytes_written += archive.write(record)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "records": [count], "bytes": [bytes_written]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` into a new folder.

    Payloads are deduplicated: the page with the largest id is a response record and the others are
    revisit records that refer to it. Returns ``path``, ``records`` and ``bytes`` for each archive.

    Null html becomes an empty payload, a missing URL becomes ``urn:page:<id>``, and null ids sort
    first. Duplicate rows are each written. Other columns are ignored. Empty input writes no files.
    """
    spark = pages.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    page_key = F.struct("page_id", "url")
    write_partition = partial(
        _write_partition,
        folder=folders.create(spark, folder),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    manifest = (
        with_group_value(payloads, "digest", "page_id", "original", F.max, page_key)
        .sortWithinPartitions("page_id", "url", "digest")
        .mapInArrow(write_partition, "path string, records long, bytes long")
    )
    return stored(manifest, "archive-list")


def _member_to_row(member: GzipMember) -> dict:
    row = {"offset": member.offset, "length": member.length, "error": member.error}
    if member.error:
        return row
    try:
        record = parse_record(member.content)
    except CorruptRecordError as exc:
        return row | {"error": str(exc)}
    return row | record._asdict() | {"record_type": record.headers.get("warc-type")}


def _read_files(paths: Iterator[str], max_bytes: int) -> Iterator[list[dict]]:
    """Yield rows from the given files in batches of a few megabytes."""
    rows, buffered_bytes = [], 0
    for path in paths:
        filesystem, source_path = _resolve_filesystem(path)
        with filesystem.open_input_file(source_path) as stream:
            for member in read_members(
                BufferedReader(stream, _BUFFER_BYTES), max_bytes
            ):
                rows.append({"path": path, **_member_to_row(member)})
                buffered_bytes += 256 + len(member.content or b"")
                if buffered_bytes >= _BUFFER_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
    yield rows


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` as one row per gzip member.

    Returns ``path``, the member's ``offset`` and ``length``, ``record_type``, ``headers`` and
    ``http_headers`` keyed by lowercase name, and ``payload``. A member that is corrupt, truncated,
    oversized, malformed or fails a digest check has only its location and an ``error``, and reading
    resumes at the next member. Files are not split across tasks.
    """
    schema = arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in _read_files(paths, max_record_bytes):
            yield pa.RecordBatch.from_pylist(rows, schema)

    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select("path").mapInArrow(read_partition, _RECORDS_SCHEMA)


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from records written by :func:`write_archives`; fail on corrupt ones."""
    error_message = F.format_string("%s at byte %d: %s", "path", "offset", "error")
    valid_records = records.where(
        F.assert_true(F.col("error").isNull(), error_message).isNull()
    )
    return valid_records.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        """if(record_type = 'revisit', bigint(http_headers['content-length']), length(payload))
           AS payload_bytes""",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        "headers['warc-target-uri'] AS url",
    )
