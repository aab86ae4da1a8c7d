"""Tests for WARC archives: payload deduplication, the on-disk format and round trips."""

import gzip
import io
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import broadcast, lit

from tests.llm import plain
from tests.llm.corpus import PAGES_SCHEMA, frame, prose
from tests.support.compare import assert_rows
from tomekin.llm import warc, warc_format

FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
# Synthetic pages: duplicate payloads, duplicate rows, nulls, and content that mimics WARC syntax.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>größer</p>"),
    (7, "http://b.example/", "<p>größer</p>"),
    (None, "http://c.example/", "<p>größer</p>"),
    (2, None, None),
    (3, "", ""),
    *[(4, "http://d.example/", "ab")] * 5,
    (
        5,
        "http://e.example/a b\r\nWARC-Type: evil",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (6, "http://f.example/", prose(1, 200_000)),
    (6, "http://f.example/", "another"),
]
# Synthetic third-party archive: an older WARC version, a folded header, no digests, and a dangling revisit record.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI: http://g.example/\r\nContent-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nab\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Refers-To: <urn:x:gone>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


@pytest.fixture
def records(spark):
    return warc.pages_to_records(
        frame(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), FETCHED_AT
    )


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_round_trip_restores_every_payload(
    spark, records, output, monkeypatch, min_bytes
):
    monkeypatch.setattr(warc, "COPIES_PER_BLOCK", 2)
    index = warc.write_archives(warc.deduplicate(records, min_bytes), output).collect()
    rows = warc.resolve_revisits(warc.read_archives(spark, output)).collect()
    assert_rows(
        [tuple(row[name] for name in REPORT_COLUMNS) for row in rows],
        plain.build_warc_report(EDGE_CASE_PAGES, min_bytes),
    )
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert_rows([(row.page_id, bytes(row.payload)) for row in rows], payloads)

    rows_by_id = {row.record_id: row for row in rows}
    assert len(rows_by_id) == len(index) == len(EDGE_CASE_PAGES)
    for entry in index:
        record_bytes = gzip.decompress(
            Path(output, entry.file_name).read_bytes()[entry.offset :][: entry.length]
        )
        row = rows_by_id[entry.record_id]
        assert record_bytes.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in record_bytes
        if row.record_type == "revisit":
            original = rows_by_id[row.original_id]
            assert (original.record_type, original.url) == (
                "response",
                row.original_url,
            )
            assert record_bytes.endswith(
                b"Content-Length: %d\r\n\r\n\r\n\r\n" % row.payload_bytes
            )


@pytest.mark.parametrize("most_payloads", [0, 1, 2])
def test_early_deduplication_of_heavy_payloads_preserves_results(
    spark, monkeypatch, most_payloads
):
    monkeypatch.setattr(warc, "MAX_HEAVY_PAYLOADS", most_payloads)
    bodies = [prose(1, 200)] * 20 + ["light"] * 3 + ["single"]
    pages = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    with patch.object(warc.F, "broadcast", wraps=broadcast) as broadcast_spy:
        rows = warc.deduplicate(
            warc.pages_to_records(frame(spark, pages, PAGES_SCHEMA), FETCHED_AT)
        ).collect()
    responses = sorted(
        (row.page_id, bytes(row.payload), row.record_id)
        for row in rows
        if row.payload is not None
    )
    assert len(rows) == len(pages)
    assert [response[:2] for response in responses] == [
        (last_id, bodies[last_id].encode()) for last_id in (19, 22, 23)
    ]
    canonical_ids = {row.keeper for row in broadcast_spy.call_args.args[0].collect()}
    assert canonical_ids == {record_id for *_, record_id in responses[:most_payloads]}


def test_existing_archives_are_deduplicated_into_new_ones(spark, records, tmp_path):
    source_dir = str(tmp_path / "old crawl")
    target_dir = str(tmp_path / "new")
    warc.write_archives(records.where("page_id = 4").distinct(), source_dir)
    Path(source_dir, "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    colliding_columns = {
        name: lit(name) for name in ("copies", "original", "salt", "refers_to")
    }
    warc.write_archives(
        warc.deduplicate(
            warc.read_archives(spark, source_dir).withColumns(colliding_columns)
        ),
        target_dir,
    )
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, target_dir).withColumns(colliding_columns)
    )
    expected = [
        ("http://d.example/", "response", b"ab", None),
        ("http://g.example/", "revisit", b"ab", 4),
        (None, "revisit", None, None),
    ]
    assert_rows(
        resolved_df.select("url", "record_type", "payload", "refers_to"), expected
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(records, target_dir)


def test_parser_rejects_corrupt_records(records):
    data = warc_format.serialize_record(
        records.where("page_id = 1").toArrow().to_pylist()[0]
    )
    assert [record["url"] for record in warc_format.parse(io.BytesIO(data))] == [
        "http://a.example/"
    ]
    for corrupted in (
        data[:-9],
        data.replace(b"<p>", b"<b>"),
        b"junk\r\n" + data,
        data[:40],
    ):
        with pytest.raises(warc_format.MalformedArchiveError):
            list(warc_format.parse(io.BytesIO(corrupted)))
