"""Write web pages to WARC archives and read archives back into complete pages.

A large response is stored as a first segment plus continuation records, possibly across files.
The reader groups segments by origin id, sorts them by segment number and validates their total
length. Chunked transfer encoding is decoded last, because chunks can span segments. Unsegmented
records are not shuffled.

Tasks stream files through ``pyarrow.fs``, so files can be of any size.
"""

from __future__ import annotations

import io
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_format
from tallyhouse.llm.tasks import (
    DEFAULT_BATCH_BYTES,
    Batches,
    map_batches,
    rebatch_by_size,
    store,
)
from tallyhouse.llm.warc_format import WarcFormatError, parse_int64
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources import files

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

# Maps string columns to the WARC header fields they are read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_METADATA_FIELDS = {
    "page_id": pa.int64(),
    **dict.fromkeys([*_TEXT_FIELDS, "file", "fault"], pa.string()),
}
_SEGMENT_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "block": pa.binary(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"segments": pa.int64(), "status": pa.int32(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Size thresholds, in bytes, for HTTP chunks, WARC segments, compressed files and revisits."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    folder: str,
    config: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new or empty folder.

    Returns ``file``, ``records`` and ``bytes`` for each file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as the response
    and the others as revisit records. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and null ids rank last. Duplicate input rows are all written. Each file is
    committed atomically, and a retried task overwrites its own files.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_folder(spark, folder)
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    writer = _WarcWriter(
        files.uri(spark, folder),
        config,
        f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        uuid.uuid4(),
    )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    digests = store(
        rows.select("page_id", "digest", F.length("payload").alias("size"))
    ).rows
    by_digest = digests.where(F.col("size") >= config.min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = store(originals.where("copies > 1").drop("copies")).rows
    # Sort so that a retried task writes the same records to the same files.
    rows = lookup_join(rows, originals, ["digest"], weighed_on=digests)
    rows = rows.sortWithinPartitions("page_id", "digest", "url")
    return store(
        map_batches(rows, writer.write, "file string, records bigint, bytes bigint")
    ).rows


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``content_type``, ``declared_digest``, ``refers_to_record``, ``file``, ``segments``, the HTTP
    ``status`` and the ``payload``, which is null for a revisit.

    Corrupt data never fails the job. A record with missing segments, an incorrect total length,
    invalid framing or a digest mismatch has ``fault`` set and a null payload. The unparseable
    remainder of a file is reported as one such row. Continuation records are deduplicated.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archive_files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    paths = archive_files.select(F.col("_metadata.file_path").alias("path"))

    def read_unsegmented(batches: Batches) -> Batches:
        records = (
            record for record in _read_records(batches) if record["origin"] is None
        )
        return _batch_rows(
            (_build_capture([record]) for record in records), _CAPTURE_SCHEMA, "payload"
        )

    def read_segments(batches: Batches) -> Batches:
        records = (
            record for record in _read_records(batches) if record["origin"] is not None
        )
        return _batch_rows(records, _SEGMENT_SCHEMA, "block")

    def reassemble(batches: Batches) -> Batches:
        by_origin = groupby(_iter_rows(batches, "block"), itemgetter("origin"))
        captures = (
            capture
            for _, segments in by_origin
            for capture in _reassemble_segments(segments)
        )
        return _batch_rows(captures, _CAPTURE_SCHEMA, "payload")

    segments = _map_arrow_batches(paths, read_segments, _SEGMENT_SCHEMA)
    sort_keys = ["origin", F.expr("number <=> 1"), "number", "file"]
    sorted_segments = segments.repartition("origin").sortWithinPartitions(*sort_keys)
    return _map_arrow_batches(paths, read_unsegmented, _CAPTURE_SCHEMA).unionByName(
        _map_arrow_batches(sorted_segments, reassemble, _CAPTURE_SCHEMA)
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, adding that page id as ``refers_to``.

    These are null if the response is missing. Only revisits and responses are joined, so
    deriving small columns from the payloads first keeps the payloads out of the shuffle.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = captures.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.min("page_id").alias("refers_to"),
        *(F.any_value(c, True).alias(c) for c in columns),
    )
    revisits = captures.where(is_revisit).drop("refers_to", *columns)
    non_revisits = captures.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(
        lookup_join(revisits, responses, ["refers_to_record"])
    )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    layout: ArchiveConfig
    date: str
    crawl: uuid.UUID

    def write(self, batches: Batches) -> Batches:
        filesystem, folder = _resolve_filesystem(self.folder)
        partition_id = TaskContext.get().partitionId()
        # Revisits reference a response by page id and payload digest. Duplicates of that key within
        # a task get unique record ids, so the reader does not group them all under one origin.
        records = chain.from_iterable(
            self._records(page, f"{partition_id}.{occurrence}" if occurrence else "")
            for _, duplicates in groupby(
                _iter_rows(batches, "payload"), itemgetter("page_id", "digest")
            )
            for occurrence, page in enumerate(duplicates)
        )
        for file_index, members in groupby(
            self._dealt_to_files(records), itemgetter(0)
        ):
            name = f"part-{partition_id:06}-{file_index:04}.warc.gz"
            temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
            count = 0
            with filesystem.open_output_stream(
                temp_path, None, DEFAULT_BATCH_BYTES
            ) as file:
                for count, (_, member) in enumerate(members, 1):
                    file.write(member)
                size = file.tell()
            filesystem.move(temp_path, f"{folder}/{name}")
            yield pa.record_batch({"file": [name], "records": [count], "bytes": [size]})

    def _dealt_to_files(self, records: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
        """Yield ``(file index, gzip member)`` pairs. WARC readers expect one member per record."""
        bytes_written = 0
        for record in records:
            compressor = zlib.compressobj(1, wbits=31)
            member = compressor.compress(record) + compressor.flush()
            yield bytes_written // self.layout.file_bytes, member
            bytes_written += len(member)

    def _records(self, page: dict, salt: str) -> Iterator[bytes]:
        digest = page["digest"]
        segment_bytes = self.layout.segment_bytes
        url = re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        )
        common_fields = {"WARC-Date": self.date, "WARC-Target-URI": url}
        origin_id = self._record_id(page["page_id"], digest, salt)
        fields = {"WARC-Type": "response", "WARC-Record-ID": origin_id, **common_fields}
        fields["WARC-Payload-Digest"] = f"sha256:{digest}"
        fields |= {
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }

        if page["original"] not in (None, page["page_id"]):
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            }
            fields["WARC-Refers-To"] = self._record_id(page["original"], digest)
            yield warc_format.format_record(fields, _HTTP_RESPONSE_HEADER)
            return
        block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
            page["payload"], self.layout.chunk_bytes
        )
        for segment_number, start in enumerate(range(0, len(block), segment_bytes), 1):
            if segment_number > 1:
                record_id = self._record_id(
                    page["page_id"], digest, salt, segment_number
                )
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": record_id,
                    **common_fields,
                }
                fields["WARC-Segment-Origin-ID"] = origin_id
                if start + segment_bytes >= len(block):
                    fields["WARC-Segment-Total-Length"] = len(block)
            fields["WARC-Segment-Number"] = (
                segment_number if len(block) > segment_bytes else None
            )
            yield warc_format.format_record(
                fields, block[start : start + segment_bytes]
            )

    def _record_id(
        self, page_id: int | None, digest: str, salt: str = "", segment_number: int = 1
    ) -> str:
        return f"<{uuid.uuid5(self.crawl, f'{page_id}/{digest}/{salt}/{segment_number}').urn}>"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), string.punctuation)
    )


def _read_records(paths: Batches) -> Iterator[dict]:
    for uri in (uri for batch in paths for uri in batch["path"].to_pylist()):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_stream(path, compression=None) as file:
            stream = io.BufferedReader(
                _GzipMemberReader(file) if path.endswith(".gz") else file, 1 << 16
            )
            try:
                for fields, block in warc_format.parse_records(stream):
                    yield _build_record_row(fields, block, uri)
            except WarcFormatError as error:
                yield _build_record_row({}, b"", uri) | {"fault": str(error)}


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members, distinguishing corruption from filesystem errors."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._member = None
        self._waiting = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (compressed := self._waiting or self._file.read(1 << 16)) or self._member:
            decompressor = self._member or zlib.decompressobj(wbits=31)
            try:
                content = decompressor.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcFormatError("broken compression") from error
            self._waiting = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed and self._member:
                raise WarcFormatError("the file ends inside a record")
        return 0


def _build_record_row(fields: dict[str, str], block: bytes, file: str) -> dict:
    record = {column: fields.get(field) for column, field in _TEXT_FIELDS.items()}
    segment_number = parse_int64(fields.get("warc-segment-number"))
    return record | {
        "file": file,
        "fault": None,
        "page_id": parse_int64(fields.get("page-id")),
        "origin": fields.get(
            "warc-segment-origin-id", record["record_id"] if segment_number else None
        ),
        "number": segment_number,
        "total": parse_int64(fields.get("warc-segment-total-length")),
        "block": block,
    }


def _reassemble_segments(segments: Iterable[dict]) -> Iterator[dict]:
    """Yield a reassembled record for each first segment of a single origin.

    The input must list the continuations in order, followed by the first segments.
    """
    continuations = []
    for segment_number, duplicates in groupby(segments, itemgetter("number")):
        if segment_number == 1:
            yield from (_build_capture([first, *continuations]) for first in duplicates)
            return
        continuations.append(next(duplicates))
    yield _build_capture(continuations)


def _build_capture(segments: list[dict]) -> dict:
    first = segments[0]
    capture = first | {"segments": len(segments), "status": None, "payload": None}
    if first["fault"] or first["record_type"] == "revisit":
        return capture
    try:
        status, payload = None, b"".join(segment["block"] for segment in segments)
        if first["origin"] is not None:
            segment_numbers = [segment["number"] for segment in segments]
            total_length = segments[-1]["total"]
            if (
                segment_numbers != list(range(1, len(segment_numbers) + 1))
                or total_length is None
            ):
                raise WarcFormatError("a segment is missing")
            if total_length != len(payload):
                raise WarcFormatError(
                    "the segments do not add up to their total length"
                )
        is_http = (first["content_type"] or "").startswith("application/http")
        if is_http and first["record_type"] == "response":
            status, payload = warc_format.parse_response(payload)
            warc_format.check_digest(payload, first["declared_digest"])
    except WarcFormatError as error:
        return capture | {"fault": str(error)}
    return capture | {"status": status, "payload": payload}


def _map_arrow_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    return map_batches(rows, func, from_arrow_schema(schema).toDDL())


def _iter_rows(batches: Batches, binary_column: str) -> Iterator[dict]:
    return (
        row
        for batch in rebatch_by_size(batches, binary_column)
        for row in batch.to_pylist()
    )


def _batch_rows(rows: Iterable[dict], schema: pa.Schema, binary_column: str) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row[binary_column] or b"")
        if buffered_bytes >= DEFAULT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
