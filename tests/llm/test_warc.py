"""WARC archives round-trip losslessly, and corruption is reported."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections import Counter

import pytest

from tallyhouse.llm import queries, warc_format
from tallyhouse.llm.warc import (
    ArchiveConfig,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_sample_folder

TINY_LAYOUT = ArchiveConfig(chunk_bytes=37, segment_bytes=500, file_bytes=3000)


def pages(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, page_id="bigint", url="string", html="string")
    )


def round_trip(spark, folder, rows, config=TINY_LAYOUT):
    write_archives(pages(spark, rows), str(folder), config)
    return resolve_revisits(read_archives(spark, str(folder)))


def test_payloads_round_trip_across_chunk_segment_and_file_boundaries(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 20]
    rows = [
        (n, f"http://example.org/{n} ü\r\nX: y", text) for n, text in enumerate(texts)
    ]
    captures = collect_sorted_by_id(
        round_trip(spark, tmp_path / "crawl 100% ü", rows), "page_id"
    )
    assert [row.payload for row in captures] == [
        (text or "").encode() for text in texts
    ]
    assert {(r.record_type, r.status, r.fault) for r in captures} == {
        ("response", 200, None)
    }
    assert captures[1].url == "http://example.org/1%20ü%0D%0AX:%20y"
    assert max(row.segments for row in captures) > 100
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 20


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, as_if_large, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_text = "y" * 2000
    html = [
        (7, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (1, below_threshold),
        (2, below_threshold),
        (5, long_text),
    ]
    html += [(5, long_text), *((page, long_text) for page in range(10, 60))]
    captures = round_trip(
        spark, tmp_path, [(page, None, text) for page, text in html]
    ).collect()
    originals = {7: 3, None: 3} | dict.fromkeys(range(10, 60), 5)
    actual = [
        (r.page_id, r.payload.decode(), r.record_type, r.refers_to) for r in captures
    ]
    assert to_multiset(actual) == to_multiset(
        (
            page,
            text,
            "revisit" if page in originals else "response",
            originals.get(page),
        )
        for page, text in html
    )


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    config = ArchiveConfig(chunk_bytes=100, segment_bytes=200)
    page_df = pages(spark, [(1, None, "z" * 300)])
    (file_stats,) = write_archives(page_df, str(tmp_path), config).collect()
    compressed = (tmp_path / file_stats.file).read_bytes()
    assert (file_stats.records, file_stats.bytes) == (
        compressed.count(b"\x1f\x8b\x08"),
        len(compressed),
    )
    headers, blocks = zip(
        *warc_format.parse_records(io.BytesIO(gzip.decompress(compressed)))
    )
    assert [header["warc-type"] for header in headers] == [
        "response",
        "continuation",
        "continuation",
    ]
    assert [header["warc-segment-number"] for header in headers] == ["1", "2", "3"]
    assert headers[2]["warc-segment-origin-id"] == headers[0]["warc-record-id"]
    assert int(headers[2]["warc-segment-total-length"]) == sum(map(len, blocks))
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))


def segment(origin_id, number, block, total_length=None):
    fields = {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total_length}
    if number == 1:
        fields |= {"WARC-Type": "response", "WARC-Record-ID": origin_id}
        return warc_format.format_record(
            fields | {"Content-Type": "application/http"}, block
        )
    return warc_format.format_record(
        fields | {"WARC-Segment-Origin-ID": origin_id}, block
    )


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    # These records and their defects are synthetic test data.
    head = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding:\r\n Chunked\r\n\r\n5;note=1\r\nhe"
    middle = b"llo\r\n"
    tail = b"1\r\n!\r\n0\r\nTrailer: x\r\n\r\n"
    total_length = len(head + middle + tail)
    first_segments = [
        segment(name, 1, head) for name in ("whole", "gap", "open", "length", "framing")
    ]
    (tmp_path / "b.warc").write_bytes(
        b"".join(first_segments) + segment("whole", 2, middle)
    )
    continuations = [
        segment("whole", 3, tail, total_length),
        segment("whole", 2, middle),
        segment("gap", 3, tail, total_length),
        segment("open", 2, middle),
        segment("length", 2, middle + tail, total_length + 1),
        segment("framing", 2, b"l\r\n", len(head) + 3),
        segment("headless", 2, tail, total_length),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, continuations)))
    actual_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "status", "payload", "fault"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            ("whole", 404, b"hello!", None),
            ("gap", None, None, "a segment is missing"),
            ("open", None, None, "a segment is missing"),
            (None, None, None, "a segment is missing"),
            ("length", None, None, "the segments do not add up to their total length"),
            ("framing", None, None, "broken chunk framing"),
        ]
    )


def test_corrupt_file_yields_valid_records_and_one_fault(spark, tmp_path):
    # The corruption is synthetic.
    valid_record = warc_format.format_record({"WARC-Type": "resource"}, b"fine")
    fields = {"WARC-Type": "response", "Content-Type": "application/http"}
    bad_digest_record = warc_format.format_record(
        fields | {"WARC-Payload-Digest": "sha1:AAAA"}, b"HTTP/1.0 200 OK\r\n\r\nother"
    )
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-6])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "noise.warc.gz").write_bytes(
        gzip.compress(valid_record + bad_digest_record) + b"noise"
    )
    assert Counter(
        row.fault for row in read_archives(spark, str(tmp_path)).collect()
    ) == {
        None: 3,
        "the file ends inside a record": 2,
        "broken compression": 1,
        "the payload does not match its digest": 1,
    }


def test_sample_pages_round_trip(spark):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_sample_rows("pages")
    }
    actual_df = queries.archived_pages(spark, get_sample_folder("sf0.001"))
    assert to_multiset(
        actual_df.select("page_id", "payload_bytes", "payload_digest")
    ) == to_multiset(
        (page, len(html), hashlib.sha256(html).hexdigest())
        for page, html in payloads.items()
    )


@pytest.mark.parametrize("page_id", [4, None])
def test_long_pages_with_same_id_and_payload_keep_urls_without_record_id_skew(
    spark, tmp_path, page_id
):
    html = "<p>the same long page</p>" * 2000
    rows = [
        (page_id, f"https://example.org/{number // 2}", html) for number in range(60)
    ]
    write_archives(pages(spark, rows).repartition(3), str(tmp_path))
    captures = read_archives(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.page_id, row.url, row.payload.decode()) for row in captures
    ) == to_multiset(rows)
    assert max(to_multiset((row.record_id,) for row in captures).values()) <= 3
