"""Archives: round trips, revisits and damage."""

import hashlib
import io

from eventlake.llm import warc

BIG = "<p>" + "x" * 1200
# Made-up pages: NULLs, equal long and short payloads, a repeated row, odd addresses.
PAGES = [(1, "http://a.example/ b\r\nX: 1", BIG), (2, None, BIG), (7, "u", BIG), (3, "u", "tiny"),
         (4, "u", "tiny"), (5, "u", None), (6, "u", ""), (None, "u", "ünï\r\n\r\nx"), (8, "u", "y" * 3_000_000),
         (9, "u", BIG + "!"), (9, "u", BIG + "!")]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = warc.archive_folder(pages)
    back = warc.read_archives(warc.write_archives(warc.mark_revisits(pages), folder)).collect()
    assert len(back) == len(PAGES) and all(r["error"] is None for r in back)
    kinds = sorted((r["record_type"], r["record_id"], r["refers_to"]) for r in back
                   if r["record_type"] == "revisit")
    assert kinds == [("revisit", "urn:page:1", "urn:page:7"), ("revisit", "urn:page:2", "urn:page:7")]
    html = {f"urn:page:{k}": (h or "").encode() for k, _, h in PAGES if k}
    for r in back:
        want = html.get(r["record_id"], "ünï\r\n\r\nx".encode())
        assert r["payload_digest"] == hashlib.sha1(want).hexdigest()
        assert r["payload_bytes"] == len(want)
        assert r["payload"] == (want if r["record_type"] == "response" else None)


def record(i, body, digest=None):
    return warc.record_bytes(f"urn:page:{i}", "u", body, len(body), digest or hashlib.sha1(body).hexdigest(),
                             None, "2026-01-01T00:00:00Z")


def test_damage_is_reported():
    good, bad = record(1, b"abc"), record(2, b"abc", hashlib.sha1(b"abd").hexdigest())
    rows = list(warc.read_records(io.BytesIO(good + bad + good[:-30])))
    assert [r["error"] for r in rows[:2]] == [None, "wrong digest"]
    assert rows[2]["error"].startswith("damaged archive") and len(rows) == 3


def test_empty_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(none), warc.archive_folder(none))).count() == 0
