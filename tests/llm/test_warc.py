"""The web archive: every record comes back byte for byte, and every payload is stored once."""

from __future__ import annotations

import hashlib
import re
import tempfile
from pathlib import Path

import pytest

from feedlens.llm.warc import read_archive, write_archive, write_warc_files

# Made-up pages: copies, small copies, odd addresses, line breaks like those of the format, and repeated rows.
LONG = "<p>" + "page é " * 40
PAGES = [
    (5, "http://a.example/5", LONG, 1), (3, "http://a.example/3", LONG, 1), (9, None, LONG, 1), (3, "http://a.example/3", LONG, 1),
    (None, "http://a.example/none", LONG, 1), (None, "x", "only without an id " * 9, 1), (1, "http://b.example/\r\nWARC-Type: x", "tiny", 1), (2, "", "tiny", 1), (4, "u", None, 1),
    (6, "u", "", 1), (7, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 9, 1), (8, "u", "z" * 300_000, 1), (10, "u", "x" * 99, 1), (11, "u", "x" * 99, 1),
    (12, "u", "y" * 100, 1), (13, "u", "y" * 100, 1),
]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = f"{tempfile.mkdtemp(prefix='feedlens-warc-')}/archive"
    write_archive(spark.createDataFrame(PAGES, "page_id bigint, url string, html string, digest int"), path)
    return path


def _expected(page_id: int | None, html: str | None) -> tuple:
    payload = (html or "").encode()
    same = [p for p, _, h, _ in PAGES if (h or "").encode() == payload and p is not None]
    revisit = len(payload) >= 100 and bool(same) and page_id != min(same)
    return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", min(same) if revisit else None


def test_records_come_back_with_their_payload(spark, folder):
    rows = read_archive(spark, folder).collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=repr) == sorted((_expected(p, h) for p, _, h, _ in PAGES), key=repr)
    assert sorted(bytes(r.payload) for r in rows) == sorted((h or "").encode() for _, _, h, _ in PAGES)


def test_every_payload_is_stored_once(spark, folder):
    stored = [bytes(r.payload) for r in spark.read.parquet(f"{folder}/payloads").collect()]
    assert sorted(stored) == sorted({(h or "").encode() for _, _, h, _ in PAGES})


def test_files_hold_whole_records(spark, folder):
    # Reads the files by the lengths that the heads state, as other WARC tools do.
    target = f"{folder}-files"
    write_warc_files(spark, folder, target)
    bodies = []
    for file in Path(target).glob("part-*"):
        data = file.read_bytes()
        while data:
            assert data.startswith(b"WARC/1.1\r\n")
            head, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert rest[length : length + 4] == b"\r\n\r\n"
            http, _, payload = rest[:length].partition(b"\r\n\r\n")
            revisit = b"WARC-Type: revisit\r\n" in head.partition(b"WARC-Target-URI")[0]
            assert revisit == (b"WARC-Refers-To" in head)
            if not revisit:
                assert len(payload) == int(re.search(rb"Content-Length: (\d+)", http)[1])
                bodies.append(payload)
            data = rest[length + 4 :]
    assert sorted(bodies) == sorted((h or "").encode() for p, _, h, _ in PAGES if _expected(p, h)[3] == "response")


def test_a_damaged_payload_is_noticed(spark, folder):
    path = f"{tempfile.mkdtemp(prefix='feedlens-warc-')}/damaged"
    spark.read.parquet(f"{folder}/heads").write.parquet(f"{path}/heads")
    spark.read.parquet(f"{folder}/payloads").selectExpr("digest", "cast('other' AS binary) AS payload").write.parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, path).collect()


def test_no_pages_make_an_empty_archive(spark):
    path = f"{tempfile.mkdtemp(prefix='feedlens-warc-')}/empty"
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert read_archive(spark, path).count() == 0
