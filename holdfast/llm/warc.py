"""Write pages to WARC archives and read archives back, tolerating corruption.

Tasks stream files through Arrow file systems, so a folder can be on a mounted disk, HDFS, S3 or
GCS, and files do not need to fit in memory.
"""

import io
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct

from holdfast.llm.tables import deduplicate_by_id, stage
from holdfast.llm.tasks import CHUNK_BYTES, Columns, map_batches, prepare_workers
from holdfast.llm.warc_records import (
    Gap,
    Record,
    digest,
    encode_record,
    recover_records,
)
from holdfast.operators.joins import lookup_join
from holdfast.sources.files import Files

GAP = "gap"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COLUMNS = {
    "file": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "url": "string",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
    "damage": "string",
}
_CONTENT_LENGTH_PATTERN = re.compile(r"(?im)^content-length:\s*([0-9]{1,18})\s*$")
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")
_BATCH_ROWS = 256

_log = logging.getLogger(__name__)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each page (``page_id``, ``url``, ``html``) as one gzip member, in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    is written as a response record and the rest as revisit records that refer to it. IDs are stored
    in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. Files roll over once they reach
    ``file_bytes``, and are published only when complete, under names that task retries reuse.
    Returns one row per ``file`` with its ``records`` and ``bytes`` counts.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A missing ``url``
    becomes ``urn:page:<page_id>``. Rows with a null ID are dropped, and duplicate IDs are resolved
    by keeping the row with the greatest ``html``. Other columns are ignored. Empty input produces
    no files.
    """
    files = Files(pages_df.sparkSession, folder)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    write_partition = partial(
        _write_files,
        folder=files.create_folder(folder),
        file_bytes=file_bytes,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    prepare_workers(pages_df.sparkSession)
    records_df = _with_originals(pages_df, min_revisit_bytes).sortWithinPartitions(
        "page_id"
    )
    return stage(
        records_df.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read ``*.warc`` and ``*.warc.gz`` files under ``path``, with one row per record or gap.

    Every row has its source ``file`` and its byte range, from ``start`` to ``end``. A gap
    (``record_type`` "gap") is a range that failed the validation check named in ``damage``; gaps
    are also logged. Records and gaps within a gzip member share that member's byte range.
    Records have ``headers`` keyed by lowercase name, an optional ``http_head``, the stored
    ``payload``, and the ``payload_bytes`` and Base32 SHA-1 ``payload_digest`` of the full payload.
    Revisit records store no payload, so these two values come from their headers. Empty files and
    folders produce no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in _COLUMNS.items())
    read_batch = partial(_read_files, max_bytes=max_record_bytes)
    return map_batches(reader.load(path).select("path"), read_batch, schema)


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    pages_df = pages_df.select(col("page_id").cast("long"), "url", "html")
    payload = coalesce("html", lit("")).cast("binary")
    pages_df = deduplicate_by_id(pages_df, "page_id", "html").select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    originals_df = stage(
        pages_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    return lookup_join(pages_df, originals_df, ["content"], "left").drop(
        "content", "pages"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(folder)
    members = (
        zlib.compress(_encode_page_record(page, date), level=3, wbits=31)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
        for page in batch.slice(offset, _BATCH_ROWS).to_pylist()
    )
    for file_idx, first_member in zip(count(), members):
        name = f"pages-{TaskContext.get().partitionId():06}-{file_idx:04}.warc.gz"
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
        num_records = 0
        size = 0
        with filesystem.open_output_stream(
            temp_path, buffer_size=CHUNK_BYTES
        ) as stream:
            for member in chain([first_member], members):
                num_records, size = num_records + 1, size + stream.write(member)
                if size >= file_bytes:
                    break
        filesystem.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch(
            {"file": [f"{folder}/{name}"], "records": [num_records], "bytes": [size]}
        )


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"] or page
    payload_digest = f"sha1:{digest(payload)}"

    def make_record_id(target_page: dict) -> str:
        name = f"{target_page['page_id']} {payload_digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original["page_id"] == page["page_id"]:
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers | revisit_headers, http_head)


def _target_uri(page: dict) -> str:
    url = page["url"] or f"urn:page:{page['page_id']}"
    return _UNSAFE_HEADER_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)


def _read_files(batch: pa.RecordBatch, max_bytes: int) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for file in batch["path"].to_pylist():
        filesystem, path = _resolve_filesystem(file)
        with io.BufferedReader(filesystem.open_input_file(path), CHUNK_BYTES) as stream:
            for item in recover_records(stream, max_bytes):
                if isinstance(item, Gap):
                    _log.warning("%s: bytes %d to %d quarantined: %s", file, *item)
                    fields = {"record_type": GAP, "damage": item.reason}
                else:
                    fields = _record_fields(item)
                    buffered_bytes += len(item.block)
                rows.append(
                    {"file": file, "start": item.start, "end": item.end, **fields}
                )
                if buffered_bytes >= CHUNK_BYTES or len(rows) >= _BATCH_ROWS:
                    yield _as_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _as_columns(rows)


def _as_columns(rows: list[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in _COLUMNS}


def _record_fields(record: Record) -> dict:
    headers = record.headers
    http_head = None
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = record.block.partition(b"\r\n\r\n")
        http_head = http_head.decode("latin-1")
    size = len(payload)
    payload_digest = digest(payload)
    if headers["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_head or "")
        size = int(length_match[1]) if length_match else None
        payload_digest = (
            headers.get("warc-payload-digest", "").partition("sha1:")[2] or None
        )
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": payload_digest,
    }


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not URI-encoded, to an Arrow file system and path."""
    root, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(/.*)", location, re.DOTALL).groups()
    return fs.FileSystem.from_uri(root.replace("s3a:", "s3:") + quote(path))
