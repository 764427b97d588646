"""Tests for exact WARC round trips and for reading third-party or corrupt archives."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postpulse.llm import queries, warc_format
from postpulse.llm.tables import SCHEMAS
from postpulse.llm.warc import WarcLayout, describe_captures, read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_multiset, make_df, read_table_rows

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


def expected_captures(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    first_id_by_payload = {}
    for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None):
        first_id_by_payload.setdefault(payload, page_id)

    def build_capture(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            page_id not in (None, first_id_by_payload.get(payload))
            and len(payload) >= min_revisit_bytes
        )
        type_and_original = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        return page_id, len(payload), digest, *type_and_original, "ok"

    return Counter(build_capture(*pair) for pair in set(payloads))


def round_trip(spark, pages, folder, layout):
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], pages), "content", "original"
    )
    write_warc(pages_df, str(folder), layout)
    warc_df = read_warc(spark, str(folder))
    assert collect_multiset(describe_captures(warc_df)) == expected_captures(
        pages, layout.min_revisit_bytes
    )
    return warc_df


def segment(origin_id, segment_number, block, total_length=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "<x>",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_format.format_record(
        (response_headers if segment_number in (1, None) else continuation_headers)
        | segment_headers,
        block,
    )


def test_query_describes_every_page(spark, large_dir):
    pages = [tuple(row.values()) for row in read_table_rows(large_dir, "pages")]
    assert collect_multiset(
        queries.archived_pages(spark, large_dir)
    ) == expected_captures(pages)


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    framing_cases = [
        "0\r\n\r\n",
        "WARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(1, 40_000),
    ]
    texts = [*EDGE_CASE_TEXTS, *framing_cases] * 2
    pages = [
        (100 - i, f"http://example.org/ü {i}\r\nX: y", text)
        for i, text in enumerate(texts)
    ]
    pages += [
        pages[5],
        pages[-1],
        (None, None, "one"),
        (200, None, "new"),
        (201, "", "newer"),
    ]
    folder = tmp_path / "a 100% odd name"
    warc_df = round_trip(
        spark, pages, folder, WarcLayout(5000, segment_bytes=300, chunk_bytes=70)
    )
    responses = collect_multiset(
        warc_df.filter("record_type = 'response'").select("payload")
    )
    assert set(responses) == {((html or "").encode(),) for *_, html in pages}
    archives = list(folder.glob("*.warc.gz"))
    assert len(archives) > 10
    assert any(
        b"WARC-Type: continuation" in gzip.decompress(path.read_bytes())[:40]
        for path in archives
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "http://example.org/", "x" * size)
        for page_id, size in enumerate([4, 4, 5, 5, 5])
    ]
    round_trip(spark, pages, tmp_path, WarcLayout(min_revisit_bytes=5))


def test_empty_table_round_trips_and_overwrite_raises(spark, tmp_path):
    round_trip(spark, [], tmp_path, WarcLayout())
    with pytest.raises(FileExistsError):
        round_trip(spark, [], tmp_path, WarcLayout())


def test_reassembles_segments_and_reports_corrupt_records(spark, tmp_path):
    # These records are synthetic, and most are deliberately corrupt.
    block = (
        CHUNKED_RESPONSE_HEADER
        + b"3;note=x\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n"
    )
    head = block[:20]
    middle = block[20:58]
    tail = block[58:]
    total_length = len(block)
    early_records = [
        segment("<ok>", 3, tail, total_length),
        segment("<gap>", 1, head),
        segment("<long>", 1, head),
    ]
    early_records += [
        segment("<open>", 1, head),
        segment("<clash>", 1, head),
        segment("<ok>", 2, middle),
    ]
    late_records = [
        segment("<ok>", 2, middle),
        segment("<ok>", 1, head),
        segment("<gap>", 3, tail, total_length),
    ]
    late_records += [
        segment("<long>", 2, middle + tail, total_length + 1),
        segment("<chunks>", None, CHUNKED_RESPONSE_HEADER + b"9\r\nabc"),
    ]
    late_records += [
        segment("<clash>", 2, middle + tail, total_length),
        segment("<clash>", 2, tail + middle, total_length),
    ]
    late_records += [segment("<plain>", None, b"HTTP/1.0 200 OK\n\n3\r\nabc")]
    (tmp_path / "early.warc").write_bytes(
        b"".join(early_records) + segment("<cut>", None, block)[:-30]
    )
    (tmp_path / "late.warc.gz").write_bytes(b"".join(map(gzip.compress, late_records)))
    (tmp_path / "junk.warc.gz").write_bytes(b"not an archive")
    assert collect_multiset(
        read_warc(spark, str(tmp_path)).select("record_id", "status", "payload")
    ) == {
        ("<ok>", "ok", b"abc0123456789"): 1,
        ("<plain>", "ok", b"3\r\nabc"): 1,
        ("<gap>", "missing_segment", None): 1,
        ("<open>", "missing_segment", None): 1,
        ("<long>", "wrong_length", None): 1,
        ("<clash>", "conflicting_segments", None): 1,
        ("<chunks>", "bad_chunking", None): 1,
        (None, "unreadable", None): 2,
    }


@given(st.binary(), st.integers(1, 40))
def test_framing_round_trips(payload, chunk_bytes):
    block = CHUNKED_RESPONSE_HEADER + warc_format.encode_chunked(payload, chunk_bytes)
    stream = io.BytesIO(
        warc_format.format_record({"Note": "folded\r\n\tline"}, block) * 2
    )
    parsed = list(warc_format.parse_records(stream))
    assert (
        parsed
        == [({"note": "folded line", "content-length": str(len(block))}, block)] * 2
    )
    assert warc_format.extract_http_payload(block) == payload
