"""Web archives (WARC 1.1): a writer built from column expressions, and a data source that reads them back.

The source ``warc`` plans one partition for each archive file. Filters on the record
type and on header columns are pushed into the reader, which parses a record's
headers first and seeks past the payload of a record that no one asked for. Archives
whose name ends in ``.gz`` are unpacked while they are read. An HTTP length that is
missing or no number does not matter: a payload ends where its record ends.

A page whose payload equals another one's, and is long enough, is stored as a
``revisit`` record that refers to the other and repeats only the HTTP headers. Null
pages have an empty payload. Pages without an id are stored, but nothing refers to
them.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from ..session import fresh_dir, materialize
from .store import locate

#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, "
          "payload_length long, headers map<string,string>, payload binary")
#: Columns that come straight from a header, so that filters on them need no payload.
HEADER_COLUMNS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
                  "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
_BATCH_BYTES = 4 << 20


def _lines(*parts: tuple[str, Column]) -> Column:
    """Header lines, each ended; a header without a value is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in parts))


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page. Of equal payloads the one with the largest key is stored, the others revisit it."""
    page = pages.select(F.col(key).alias("id"), F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20").alias("url"),
                        F.coalesce(html, F.lit("")).alias("payload"))
    page = page.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "n": F.octet_length("payload").cast("long")})
    stored = materialize(page.where(F.col("n") >= REVISIT_BYTES).groupBy("digest")
                         .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("copies"))
                         .where((F.col("copies") > 1) & F.col("stored").isNotNull()).select("digest", "stored"), "repeated_payloads")
    page = page.join(stored, "digest", "left")
    page = page.withColumn("revisit", F.col("stored").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n"), F.lit("\r\n\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    again = lambda value: F.when(F.col("revisit"), value)
    head = _lines(("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), ("WARC-Record-ID", urn("id")),
                  ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")),
                  ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("WARC-Refers-To", again(urn("stored"))),
                  ("WARC-Profile", again(F.lit(PROFILE))), ("Content-Type", F.lit("application/http;msgtype=response")),
                  ("Content-Length", (F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("n"))).cast("string")))
    body = F.when(F.col("revisit"), "").otherwise(F.col("payload"))
    page.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), http, body).alias("value")).write.option(
        "lineSep", "\r\n\r\n").text(folder)


class ArchiveFile(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.folder = options["path"]
        self.with_payload = str(options.get("payload", "true")).lower() == "true"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list) -> Iterator:
        """Keep equality filters on header columns; Spark applies the others."""
        for f in filters:
            name = HEADER_COLUMNS.get(f.attribute[0]) if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if name and isinstance(f, EqualTo):
                self.wanted.append((name, frozenset([f.value])))
            elif name and isinstance(f, In):
                self.wanted.append((name, frozenset(f.value)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, place = locate(self.folder)
        found = files.get_file_info(place)
        if found.type == fs.FileType.Directory:
            names = [x.path for x in files.get_file_info(fs.FileSelector(place, recursive=True))
                     if x.is_file and x.size and not x.base_name.startswith((".", "_"))]
        else:
            names = [place]
        scheme = re.match(r"\w+://[^/]*(?=/)", self.folder)
        prefix = scheme[0] if scheme and not isinstance(files, fs.LocalFileSystem) else ""
        return [ArchiveFile(prefix + n) for n in sorted(names)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, place = locate(partition.path)
        rows, size = [], 0
        with io.BufferedReader(files.open_input_file(place), 1 << 18) as stored, self._unpacked(stored, place) as file:
            while line := file.readline():
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path}: no record begins before byte {file.tell()}")
                head = self._headers(file)
                length = int(head["content-length"])
                end = file.tell() + length
                if all(head.get(name) in values for name, values in self.wanted):
                    row = self._row(file, head, end)
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                file.seek(end)
                if size >= _BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _unpacked(stored: io.BufferedReader, place: str) -> io.BufferedIOBase:
        return io.BufferedReader(gzip.GzipFile(fileobj=stored), 1 << 18) if place.endswith(".gz") else stored

    @staticmethod
    def _headers(file: io.BufferedReader) -> dict[str, str]:
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        return head

    def _row(self, file: io.BufferedReader, head: dict[str, str], end: int) -> tuple:
        length = end - file.tell()
        if "application/http" in head.get("content-type", ""):
            file.readline()
            http = self._headers(file)
            length = end - file.tell()
            if head.get("warc-type") == "revisit" and re.fullmatch("[0-9]{1,18}", http.get("content-length", "")):
                length = int(http["content-length"])
        payload = file.read(end - file.tell()) if self.with_payload and head.get("warc-type") != "revisit" else None
        return (*(head.get(name) for name in HEADER_COLUMNS.values()), length, list(head.items()), payload)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * len(HEADER_COLUMNS) + [pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          names=[*HEADER_COLUMNS, "payload_length", "headers", "payload"])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option ``payload=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all archives in a folder, or of one file."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archived_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and read them back: size and digest of each payload, and what a revisit refers to."""
    folder = folder or fresh_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, 'urn:page:(-?[0-9]+)', 1) as long)")
    full = read_warc(spark, folder).where(F.col("record_type") == "response").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = read_warc(spark, folder, payload=False).where(F.col("record_type") == "revisit").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
    return full.unionByName(again)
