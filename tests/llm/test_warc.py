"""Tests for WARC I/O: lossless round trips, files from other crawlers and corrupt input."""

import gzip
import hashlib
import zlib

import pytest

from queuelens.llm.queries import archive_round_trip
from queuelens.llm.warc.captures import assemble_captures
from queuelens.llm.warc.reader import read_records
from queuelens.llm.warc.writer import format_record, write_archives
from tests.llm.corpora import index_by, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(kind, record_id, *links, block=b"", **more):
    fields = {
        "WARC-Type": kind,
        "warc-record-id": f"<{record_id}>",
        "Content-Type": "application/http",
    }
    link_headers = "".join(
        f"WARC-Concurrent-To:\r\n <{link}>\r\n" for link in links
    ).encode()
    return format_record(fields | more, block).replace(
        b"\r\n", b"\r\n" + link_headers, 1
    )


def test_round_trip_preserves_pages(session, tmp_path):
    # Synthetic payload that mimics the start of another WARC record.
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n😀" * 40
    pages = [
        (1, "http://a/x y\r\nWARC-Type: z", fake_headers),
        (2, None, fake_headers),
        (3, "u", None),
    ]
    pages += [(4, "http://b?q#f", "é" * 3_000_000), (5, "", "")]
    pages_df = make_df(
        session, [*pages, pages[0], pages[1], (None, "u", fake_headers)], PAGES_SCHEMA
    )
    archive_dir = write_archives(pages_df, str(tmp_path / "a+b c"))
    captures = assemble_captures(read_records(session, archive_dir)).collect()
    captures_by_page = {
        int(capture.metadata[0].fields["page-id"]): capture for capture in captures
    }
    assert len(captures) == len(pages)
    for page_id, _, html in pages:
        assert captures_by_page[page_id].response.payload == (html or "").encode()
        assert (
            len(captures_by_page[page_id].requests),
            len(captures_by_page[page_id].metadata),
        ) == (1, 1)
    assert captures_by_page[1].response.refers_to == captures_by_page[2].capture_id
    assert (
        captures_by_page[1].requests[0].start_line
        == "GET /x%20y%0D%0AWARC-Type:%20z HTTP/1.1"
    )
    assert captures_by_page[2].response.target_uri == "about:blank"
    gzip_member = zlib.decompressobj(31).decompress(
        next((tmp_path / "a+b c").iterdir()).read_bytes()
    )
    assert gzip_member.count(b"WARC-Record-ID") == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_only_large_duplicate_payloads_become_revisit_records(session, tmp_path):
    large, small = "é" * 500, "a" * 999
    pages = [
        (page_id, "u", html)
        for page_id, html in enumerate([large, small, large, small, large])
    ]
    make_df(session, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(archive_round_trip(session, str(tmp_path)).collect()) == [
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        + (("revisit", 4) if page_id in (0, 2) else ("response", None))
        for page_id, _, html in pages
    ]


def test_joins_concurrent_records_in_either_direction_across_files(session, tmp_path):
    http_response = b"HTTP/1.1 200 OK\nSet-Cookie: a\nset-cookie: b\n\nbody"
    first_records = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("request", "q"),
        make_warc_record("metadata", "m1", "r", "s"),
    ]
    second_records = [
        make_warc_record("response", "r", "q", block=http_response),
        make_warc_record("metadata", "m0", "q"),
    ]
    second_records += [
        make_warc_record("revisit", "s", **{"WARC-Refers-To": "<gone>"}),
        make_warc_record("request", "o", "x"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))
    captures = index_by(
        "capture_id", assemble_captures(read_records(session, str(tmp_path)))
    )
    record_ids_by_capture = {
        capture_id: [record.record_id for record in row.requests + row.metadata]
        for capture_id, row in captures.items()
    }
    assert record_ids_by_capture == {
        "<r>": ["<q>", "<m0>", "<m1>"],
        "<s>": ["<m1>"],
        "<o>": ["<o>"],
    }
    response = captures["<r>"].response
    assert (response.fields, response.payload) == ({"set-cookie": "a, b"}, b"body")
    assert (
        captures["<s>"].response.payload_bytes is None
        and captures["<o>"].response is None
    )


def test_corrupt_records_are_reported_and_skipped(session, tmp_path):
    # These files are intentionally corrupt.
    valid_record = make_warc_record("response", "good", block=b"\r\n\r\nx")
    (tmp_path / "a.warc").write_bytes(
        b"noise\nWARC/1.0\r\nX: y\r\n\r\nlost\n" + valid_record + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-30]
    )
    rows = read_records(session, str(tmp_path)).collect()
    assert sorted(row.error or row.record_id for row in rows) == [
        *["<good>"] * 2,
        "broken compression",
        "data outside a record",
        "no valid Content-Length",
        "truncated record",
    ]


def test_empty_input_produces_no_captures(session):
    records_df = read_records(
        session, write_archives(make_df(session, [], PAGES_SCHEMA))
    )
    assert assemble_captures(records_df).count() == 0
