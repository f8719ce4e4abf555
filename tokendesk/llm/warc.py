"""WARC archives of web pages with a two-level capture index.

Captures are indexed by URL keys with the host reversed, so that a site's pages lie together. The sorted
index is cut into compressed blocks; each index file ends with a sparse directory that holds the first
key of each of its blocks. A lookup finds the index file and then the block by binary search, reads that
block only, and then reads only the records it names.

Archives and index files are written and read through Arrow's file systems, so their folder must be one
that all executors share (``file:`` on a shared mount, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokendesk.operators.lineage import materialize

ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 3000
SEGMENT_BYTES = 16 << 20
GZIP_LEVEL = 4
END = b"\r\n\r\n"
CAPTURE = "url_key string, page_id long, file string, offset long, length long"


def url_key(url: Column) -> Column:
    """``https://www.example.com:80/a?b#c`` as ``com,example,www)/a?b``; a null URL has the key ')'."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*", ""), "#.*$", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def with_originals(pages: DataFrame) -> DataFrame:
    """``(url_key, page_id, url, html, sha1, refers_to)``; ``refers_to`` is the page with the same payload
    and the smallest id, or null if that is the page itself."""
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(url_key(F.col("url")).alias("url_key"), "page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    shared = hashed.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    return hashed.join(shared.hint("shuffle_hash"), "sha1", "left").select(*hashed.columns, refers_to)


def record(page_id: int | None, url: str | None, html: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with the page, or a revisit with only its HTTP header."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%s" % (len(html), END)
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
    }
    if refers_to is None:
        block += html
    else:
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        header["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s%s" % (lines.encode(), len(block), block, END)


def parse_record(raw: bytes) -> tuple[int | None, int, str, str, int | None, str, bytes | None]:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload)`` of a record."""
    head, _, rest = raw.partition(END)
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(header["Content-Length"])].partition(END)
    page = lambda name: int(header[name][10:-1]) if header.get(name, "<urn:page:>") != "<urn:page:>" else None
    kind, digest = header["WARC-Type"], header["WARC-Payload-Digest"][5:]
    size = int(http.rsplit(b": ", 1)[1])
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (len(payload), found) != (size, digest):
            raise ValueError(f"damaged record {header['WARC-Record-ID']}")
    return page("WARC-Record-ID"), size, digest, kind, page("WARC-Refers-To"), header["WARC-Target-URI"], payload if kind == "response" else None


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files below ``folder``; returns the captures.

    A task writes files under new names and only finished tasks report theirs, so a repeated task leaves
    no capture twice.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        for batch in batches:
            places = []
            _, ids, urls, pages_html, digests, originals = (column.to_pylist() for column in batch.columns)
            for row in zip(ids, urls, pages_html, digests, originals, strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, html, sha1, refers_to = row
                packed = gzip.compress(record(page_id, url, html.encode(), sha1, refers_to, date), GZIP_LEVEL, mtime=0)
                out.write(packed)
                places.append((name, at, len(packed)))
                at += len(packed)
            if places:
                columns = [pa.array(values) for values in zip(*places, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["url_key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    return materialize(with_originals(pages).mapInArrow(written, CAPTURE))


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write the sorted captures as index files; returns ``(first_key, last_key, file)`` of each, in key order.

    There is one file for each partition of the sort, so the list stays short.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        name, directory, at, rows = f"{uuid.uuid4().hex}.cdx", [], 0, []
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush(block: list) -> int:
                packed = gzip.compress(json.dumps(block).encode(), GZIP_LEVEL, mtime=0)
                directory.append((block[0][0], at, len(packed)))
                return out.write(packed)

            last = None
            for batch in batches:
                rows += zip(*(column.to_pylist() for column in batch.columns), strict=True)
                while len(rows) >= BLOCK_CAPTURES:
                    last = rows[BLOCK_CAPTURES - 1][0]
                    at += flush(rows[:BLOCK_CAPTURES])
                    del rows[:BLOCK_CAPTURES]
            if rows:
                last = rows[-1][0]
                at += flush(rows)
            packed = gzip.compress(json.dumps(directory).encode(), GZIP_LEVEL, mtime=0)
            out.write(packed + len(packed).to_bytes(8, "little"))
        if directory:
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "last": [last], "file": [name]})

    ordered = captures.orderBy("url_key", "page_id", "file", "offset")
    files = materialize(ordered.mapInArrow(written, "first string, last string, file string"))
    return sorted(tuple(row) for row in files.collect())


def look_up(keys: DataFrame, index: list[tuple[str, str, str]], folder: str) -> DataFrame:
    """All captures whose key is in ``keys(url_key)``.

    Keys are sent to the index files that can hold them; a key with very many captures goes to each of
    the files that they fill.
    """
    firsts, lasts, files = ([row[i] for row in index] for i in range(3))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent = [(key, n) for key in batch.column(0).to_pylist() for n in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([key for key, _ in sent], pa.string()), pa.array([n for _, n in sent], pa.int32())], ["url_key", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        opened, block_at = None, None
        for batch in batches:
            found = []
            for key, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if opened != n:
                    source = system.open_input_file(f"{root}/{files[n]}")
                    size = source.size()
                    length = int.from_bytes(source.read_at(8, size - 8), "little")
                    directory = json.loads(gzip.decompress(source.read_at(length, size - 8 - length)))
                    starts, opened, block_at = [entry[0] for entry in directory], n, None
                for k in range(max(bisect_left(starts, key) - 1, 0), bisect_right(starts, key)):
                    if block_at != k:
                        block = json.loads(gzip.decompress(source.read_at(directory[k][2], directory[k][1])))
                        block_keys, block_at = [row[0] for row in block], k
                    found += block[bisect_left(block_keys, key) : bisect_right(block_keys, key)]
            if found:
                columns = [pa.array(values) for values in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["url_key", "page_id", "file", "offset", "length"])

    sent = keys.select("url_key").distinct().mapInArrow(routed, "url_key string, n int")
    return sent.repartition(max(len(index), 1), "n").sortWithinPartitions("n", "url_key").mapInArrow(read, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records that ``captures(file, offset, length)`` name, read in the order of the archives.

    A task gets whole segments of SEGMENT_BYTES, so its reads follow each other.
    """
    captures = materialize(captures.select("file", "offset", "length"))
    segments = -(-(captures.agg(F.sum("length")).first()[0] or 1) // SEGMENT_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        archive, name = None, None
        for batch in batches:
            for part in (batch.slice(start, 1000) for start in range(0, batch.num_rows, 1000)):
                rows = []
                for file, offset, length in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    if file != name:
                        archive, name = system.open_input_file(f"{root}/{file}"), file
                    rows.append(parse_record(gzip.decompress(archive.read_at(length, offset))))
                columns = zip(zip(*rows, strict=True), KINDS, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], NAMES)

    segment = F.floor(F.col("offset") / SEGMENT_BYTES)
    return captures.repartition(segments, "file", segment).sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


NAMES = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` below ``folder``, index them, and read every record back through the index.

    One record per row: of the pages with equal payloads the one with the smallest ``page_id`` is the
    response and the others revisit it. A null page is empty; a null URL, repeated URLs and repeated rows
    keep a record each; an empty table gives no records.
    """
    captures = write_archives(pages, folder)
    index = write_index(captures, folder)
    return read_records(look_up(captures, index, folder), folder)
