"""WARC I/O: a writer that deduplicates payloads and a reader that reassembles segmented records."""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import warc_format as framing
from postpulse.llm.batches import split_batches, sanitize_text
from postpulse.operators.joins import with_group_aggregates
from postpulse.shipping import Batches, map_batches
from postpulse.sources import folders
from postpulse.sources.task_files import create_file, open_file

# Values defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

# Map column names to WARC headers. Page-ID is a custom header added by this writer.
_TEXT_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_HEADERS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("file", "status", *_TEXT_HEADERS)]
    + [(name, pa.int64()) for name in _NUMBER_HEADERS]
    + [("payload", pa.binary())]
)
_RECORD_DDL = ", ".join(
    f"{f.name} {f.type}".replace("int64", "long") for f in _RECORD_SCHEMA
)

_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class WarcLayout:
    """Size limits: files roll over at ``file_bytes``, and blocks over ``segment_bytes`` are split.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    file_bytes: int = 2**30
    segment_bytes: int = 2**15
    chunk_bytes: int = 2**13
    min_revisit_bytes: int = 0


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    date: datetime | None = None,
) -> None:
    """Write ``page_id, url, html`` rows as HTTP responses to ``*.warc.gz`` files in a new folder.

    Among pages with identical payloads, the lowest id becomes a response record and the rest become
    revisit records. Null html is written as an empty payload, a null url or id omits that header,
    and a page without an id is always a response. Duplicate rows produce duplicate records. The
    hidden ``_files`` manifest is written last and lists the archive files.
    """
    spark = pages.sparkSession
    folder = folders.make_empty_folder(spark, folder)
    df = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("html")
    )
    df = df.withColumn("content", F.unhex(F.sha2("html", 256)))

    candidates = df.filter(F.octet_length("html") >= layout.min_revisit_bytes)
    hashes = folders.materialize(
        candidates.select("page_id", "content"), "page-contents"
    )
    id_bounds = {"original": F.min("page_id"), "last": F.max("page_id")}
    revisits = (
        with_group_aggregates(
            hashes, "content", "page_id", id_bounds, F.expr("original < last")
        )
        .filter(F.col("page_id") > F.col("original"))
        .select("page_id", "content", "original")
        .distinct()
    )
    captures = df.join(revisits, ["page_id", "content"], "left")
    captures = captures.sortWithinPartitions("page_id", "content", "url").select(
        "page_id",
        "url",
        "original",
        payload_digest(F.col("html")).alias("digest"),
        F.col("html").cast("binary").alias("payload"),
    )
    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    files = map_batches(
        captures, partial(_write_files, folder, layout, warc_date), "file string"
    )
    files.write.parquet(folders.join(folder, "_files"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``*.warc`` and ``*.warc.gz`` files, returning one row per logical record.

    The columns are ``file, status, record_id, record_type, url, date, content_type, stated_digest,
    refers_to_record, page_id, payload``. Segments can appear in any file and in any order, and are
    deduplicated. Files are scanned twice so that only segmented records need to be shuffled.

    ``payload`` is null unless ``status`` is ``ok``. The error statuses are ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_chunking`` and ``unreadable``. A single
    ``unreadable`` row represents the remainder of a corrupt file.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(folder, pathGlobFilter="*.{warc,warc.gz}").select("path")
    unsegmented = map_batches(files, _read_unsegmented_records, _RECORD_DDL)
    segments = map_batches(files, _read_segments, _RECORD_DDL)
    reassembled = map_batches(
        _group_segments(segments), _reassemble_segments, _RECORD_DDL
    )
    return unsegmented.union(reassembled).drop("origin_id", "segment", "total_length")


def describe_captures(records: DataFrame) -> DataFrame:
    """Return the payload size and digest for each response and revisit record.

    Both are computed from the stored bytes. A revisit inherits them from the response it
    references, whose page id is returned as ``refers_to``. All three are null if that response is
    missing. Duplicate records are reported once.
    """
    captures = records.filter(F.col("record_type").isin("response", "revisit")).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        F.coalesce("refers_to_record", "record_id", F.lit("")).alias("response_id"),
        "status",
    )
    is_response = F.col("record_type") == "response"
    metadata = F.struct("payload_bytes", "payload_digest", "page_id")
    aggregates = {"response": F.max(F.when(is_response, metadata))}
    deduplicated = folders.materialize(captures.distinct(), "captures")
    resolved_metadata = F.when(is_response, metadata).otherwise(F.col("response"))
    return with_group_aggregates(
        deduplicated, "response_id", "record_id", aggregates
    ).select(
        "page_id",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
        "status",
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, converting five bytes at a time."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda g: F.lpad(F.conv(g, 16, 32), 8, "0")), ""
    )
    # Map Spark's base-32 digits to the RFC 4648 alphabet.
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _write_files(
    folder: str, layout: WarcLayout, date: str, batches: Batches
) -> Batches:
    pages = (
        p
        for b in split_batches(batches, _BATCH_BYTES, "payload")
        for p in b.to_pylist()
    )
    records = (
        record for page in pages for record in _format_page_records(page, layout, date)
    )
    for file_index, first_record in enumerate(records):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        with create_file(folders.join(folder, file_name)) as file:
            for record in chain([first_record], records):
                file.write(gzip.compress(record, compresslevel=3, mtime=0))
                if file.tell() >= layout.file_bytes:
                    break
        yield pa.record_batch({"file": [file_name]})


def _format_page_records(page: dict, layout: WarcLayout, date: str) -> Iterator[bytes]:
    """Serialize a page as a revisit record, or as a response plus any continuation records."""

    def make_record_id(page_id: int | None, segment: int = 1) -> str:
        name = f"{page['url'] if page_id is None else page_id}/{page['digest']}/{date}/{segment}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def make_headers(record_type: str, segment: int = 1) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page["page_id"], segment),
            "WARC-Date": date,
            "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        }

    capture_headers = {
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": _HTTP_RESPONSE,
        "Page-ID": page["page_id"],
    }
    if page["original"] is not None:
        ref_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
        yield framing.format_record(
            make_headers("revisit") | capture_headers | ref_headers, _HTTP_HEADER
        )
        return

    block = _HTTP_HEADER + framing.encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment, offset in enumerate(offsets, 1):
        if segment == 1:
            headers = make_headers("response") | capture_headers
        else:
            headers = make_headers("continuation", segment)
            headers["WARC-Segment-Origin-ID"] = make_record_id(page["page_id"])
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment == len(offsets) else None
            )
        headers["WARC-Segment-Number"] = segment if len(offsets) > 1 else None
        yield framing.format_record(
            headers, block[offset : offset + layout.segment_bytes]
        )


def _read_raw_records(files: Batches) -> Iterator[dict]:
    """Yield the undecoded records in each file, with the full content block as ``payload``."""
    for path in (path for batch in files for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 2**20) as file:
            stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
            try:
                for headers, block in framing.parse_records(stream):
                    yield _headers_to_columns(headers) | {
                        "file": path,
                        "status": "ok",
                        "payload": block,
                    }
            except (framing.FramingError, gzip.BadGzipFile, zlib.error, EOFError):
                yield {"file": path, "status": "unreadable", "segment": None}


def _headers_to_columns(headers: dict[str, str]) -> dict:
    text_columns = {name: headers.get(key) for name, key in _TEXT_HEADERS.items()}
    return text_columns | {
        name: framing.parse_numeric_header(headers.get(key))
        for name, key in _NUMBER_HEADERS.items()
    }


def _read_unsegmented_records(files: Batches) -> Batches:
    return _batch_records(
        _decode_record(r) for r in _read_raw_records(files) if r["segment"] is None
    )


def _read_segments(files: Batches) -> Batches:
    return _batch_records(
        r for r in _read_raw_records(files) if r["segment"] is not None
    )


def _group_segments(segments: DataFrame) -> DataFrame:
    """Group by origin id and return the first segment's headers, ordered blocks and a status."""
    header_columns = [
        name for name in _RECORD_SCHEMA.names if name not in ("status", "payload")
    ]
    grouped = segments.groupBy(F.coalesce("origin_id", "record_id")).agg(
        F.min_by(F.struct(*header_columns), F.struct("segment", "file")).alias("head"),
        F.sort_array(F.collect_set(F.struct("segment", "payload"))).alias("parts"),
        F.max("total_length").alias("total"),
    )
    segment_nums = F.col("parts.segment")
    blocks = F.col("parts.payload")
    length = F.aggregate(
        blocks, F.lit(0).cast("long"), lambda acc, x: acc + F.octet_length(x)
    )
    has_gap = (segment_nums != F.sequence(F.lit(1), F.size(segment_nums))) | F.col(
        "total"
    ).isNull()
    status = (
        F.when(
            F.size(F.array_distinct(segment_nums)) < F.size(segment_nums),
            "conflicting_segments",
        )
        .when(has_gap, "missing_segment")
        .when(length != F.col("total"), "wrong_length")
        .otherwise("ok")
    )
    return grouped.select("head.*", status.alias("status"), blocks.alias("payload"))


def _reassemble_segments(batches: Batches) -> Batches:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return _batch_records(
        _decode_record(row | {"payload": b"".join(row["payload"])}) for row in rows
    )


def _decode_record(record: dict) -> dict:
    """Return the record with its content block replaced by the decoded payload."""
    if record["status"] != "ok":
        return record | {"payload": None}
    if not (record["content_type"] or "").startswith("application/http"):
        return record
    try:
        return record | {"payload": framing.extract_http_payload(record["payload"])}
    except framing.FramingError:
        return record | {"payload": None, "status": "bad_chunking"}


def _batch_records(records: Iterable[dict]) -> Batches:
    rows, total_bytes = [], 0
    for record in records:
        rows.append(record)
        total_bytes += len(record["payload"] or b"")
        if total_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, total_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
