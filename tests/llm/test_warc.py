"""Archives: an exact round trip with repeated, empty and odd payloads, and filters that reach the reader."""

import hashlib
import tempfile

from tesoro.llm import warc

BIG = "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 60
# Made-up pages for the test; one has text that looks like a record, one an address with a line break.
PAGES = [(1, "http://a.example/1", BIG, "x"), (5, "http://a.example/5", BIG, "x"), (3, "http://a.example/3", BIG, None),
         (7, "http://a.example/7", "short", "x"), (8, "http://a.example/8\nX: y", "short", "x"), (9, None, None, "x"),
         (None, "http://a.example/n", BIG, "x"), (10, "http://a.example/10", "", "x"), (5, "http://a.example/5", BIG, "x")]


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/pages"
    warc.write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string").repartition(3), folder)
    records = warc.read_warc(spark, folder)
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_length"],
            None if r["payload"] is None else bytes(r["payload"])) for r in records.collect()}
    want = set()
    for page, _, html, _ in PAGES:
        data = (html or "").encode()
        again = html == BIG and page != 5
        want.add((f"<urn:page:{'none' if page is None else page}>", "revisit" if again else "response",
                  "<urn:page:5>" if again else None, "sha1:" + hashlib.sha1(data).hexdigest(), len(data), None if again else data))
    assert got == want and records.count() == len(PAGES)
    assert records.where("record_type = 'revisit' and record_id in ('<urn:page:1>', '<urn:page:7>')").count() == 1
    assert warc.read_warc(spark, folder, payload=False).where("payload is not null").count() == 0


def test_reader_takes_header_filters_only():
    reader = warc.WarcReader({"path": "/none"})
    left = list(reader.pushFilters([warc.EqualTo(("record_type",), "response"), warc.In(("target_uri",), ("a", "b")),
                                    warc.EqualTo(("payload_length",), 5)]))
    assert len(left) == 1 and reader.wanted == [("warc-type", {"response"}), ("warc-target-uri", {"a", "b"})]


def test_no_pages(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/none"
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_warc(spark, folder).count() == 0


def test_packed_archives_and_broken_http_headers(spark):
    """Made-up crawl records, each packed on its own as crawlers do; HTTP lengths are missing, wrong or no number."""
    import gzip
    import os

    def record(name, kind, http, body):
        block = f"HTTP/1.1 200 OK\r\n{http}\r\n".encode() + body
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    records = [("a", "response", "Content-Length: many\r\n", b"x" * 300_000), ("b", "response", "", b"<p>"),
               ("c", "revisit", "Content-Length: 77\r\n", b""), ("d", "response", "Content-Length: 9\r\n", b"\r\n\r\nWARC/1.0\r\n"),
               ("e", "revisit", "Content-Length: -\r\n", b"")]
    folder = tempfile.mkdtemp(prefix="warc-")
    with open(os.path.join(folder, "crawl.warc.gz"), "wb") as packed, open(os.path.join(folder, "crawl.warc"), "wb") as plain:
        for r in records:
            packed.write(gzip.compress(record(*r)))
            plain.write(record(*r))
    want = {(name, 77 if name == "c" else len(body), None if kind == "revisit" else body) for name, kind, _, body in records}
    got = [(r["record_id"], r["payload_length"], None if r["payload"] is None else bytes(r["payload"])) for r in warc.read_warc(spark, folder).collect()]
    assert len(got) == 2 * len(records) and set(got) == want
    assert warc.read_warc(spark, folder).where("record_type = 'revisit'").count() == 4
