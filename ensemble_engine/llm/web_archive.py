"""Web pages in WARC files, with a two-level index for lookups by URL.

Each page becomes a record of its own gzip member. Of pages with equal payloads, the one with
the largest id keeps its payload (a `response`); the others only refer to it (`revisit`).

The index holds one line for each record, sorted by a key that starts with the reversed host,
in compressed blocks; a directory keeps each block's first key. A lookup finds the blocks by
binary search in the directory, reads those blocks, and then reads only the records' ranges of
the archives, neighbours in one piece.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.batches import text_blocks
from ensemble_engine.llm.shared_files import fixed, new_file, open_file, work_folder
from ensemble_engine.tables import read_table

#: Index lines in a compressed block.
BLOCK_LINES = 2_000
#: Bytes of an archive that one read covers.
READ_BYTES = 8 << 20
RECORDS = "key string, page_id bigint, file string, offset bigint, length bigint"
BLOCKS = "part int, first_key string, last_key string, file string, offset bigint, length bigint"
CAPTURES = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
            "payload_digest string, payload binary")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """A URL as its index key: host labels from the last to the first, then the rest. A null is
    the empty key; a text that is no URL stays as it is."""
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?[^/?#]*([\s\S]*)$", 1)
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.coalesce(F.when(host == "", url).otherwise(F.concat(turned, F.lit(")"), rest)), F.lit(""))


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             # JSON keeps line breaks and other odd characters of a URL on its line.
             f"WARC-Target-URI: {json.dumps(url)[1:-1] if url is not None else ''}",
             f"WARC-Payload-Digest: {digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines[4:4] = [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = {k: fields.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To")}
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if not revisit and (size != len(payload)
                        or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
            "url": json.loads(f'"{fields["WARC-Target-URI"]}"'), "record_type": fields["WARC-Type"],
            "refers_to": int(number["WARC-Refers-To"]) if revisit else None, "payload_bytes": size,
            "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write `pages` (`page_id`, `url`, `html`) as archives under `folder`, and their index.

    Payloads below `least_bytes` are never replaced by a reference. A null page is an empty
    payload. A page without an id is stored in full; equal rows are each stored. An empty table
    gives an index without lines.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url_key(F.col("url")).alias("key"),
                        "url", F.coalesce("html", F.lit("")).alias("text"))
    rows = rows.withColumn("sha", F.sha1(F.col("text").cast("binary")))
    copies = (rows.where(F.octet_length("text") >= least_bytes).groupBy("sha")
              .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n"))
              .where("n > 1").select("sha", "kept_id"))
    refers = F.when((F.octet_length("text") >= least_bytes) & F.col("page_id").isNotNull()
                    & (F.col("page_id") != F.col("kept_id")), F.col("kept_id"))
    rows = (rows.join(fixed(copies, "page-copies"), "sha", "left")
            .select("key", "page_id", "url", "text", refers.alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for block in text_blocks(batches):
            if out is None:
                address, out = new_file(folder, ".warc.gz")
            found = []
            for row in block.to_pylist():
                member = gzip.compress(_record(row["page_id"], row["url"], row["text"].encode(),
                                               row["refers_to"], date), 4, mtime=0)
                out.write(member)
                found.append({"key": row["key"], "page_id": row["page_id"], "file": address,
                              "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(found, _schema(RECORDS))
        if out is not None:
            out.close()

    rows.mapInArrow(write, RECORDS).write.parquet(f"{folder}/records")
    _write_index(pages.sparkSession.read.schema(RECORDS).parquet(f"{folder}/records"), folder)


def _schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (x.split() for x in text.split(", "))])


def _write_index(records: DataFrame, folder: str) -> None:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, lines = None, 0, []

        def block() -> pa.RecordBatch:
            nonlocal offset, lines
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), mtime=0)
            out.write(data)
            row = {"part": TaskContext.get().partitionId(), "first_key": lines[0][0],
                   "last_key": lines[-1][0], "file": address, "offset": offset, "length": len(data)}
            offset, lines = offset + len(data), []
            return pa.RecordBatch.from_pylist([row], _schema(BLOCKS))

        for batch in batches:
            if out is None and batch.num_rows:
                address, out = new_file(folder, ".index.gz")
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    yield block()
        if lines:
            yield block()
        if out is not None:
            out.close()

    # The id spreads the captures of one URL over several parts.
    ordered = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(write, BLOCKS).write.parquet(f"{folder}/directory")


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Where the captures of `urls` (column `url`) lie: rows of `key`, `page_id`, `file`,
    `offset` and `length`. A URL asked for twice is answered once; unknown ones give no row."""
    spark = urls.sparkSession
    directory = spark.read.schema(BLOCKS).parquet(f"{folder}/directory")
    # One row for each part of the index: its span of keys.
    parts = sorted((r.first, r.last, r.part) for r in directory.groupBy("part").agg(
        F.min("first_key").alias("first"), F.max("last_key").alias("last")).collect())
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]

    def to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, parts[i][2]) for key in batch.column(0).to_pylist()
                    for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int32())],
                                             ["key", "part"])

    def search(keys: pa.Table, blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by([("first_key", "ascending"), ("offset", "ascending")])
        first, last = (blocks.column(c).to_pylist() for c in ("first_key", "last_key"))
        wanted = set(keys.column("key").to_pylist())
        hit = {i for key in wanted for i in range(bisect_left(last, key), bisect_right(first, key))}
        places, found = blocks.select(["file", "offset", "length"]).to_pylist(), []
        for i in sorted(hit) if wanted else ():
            with open_file(places[i]["file"]) as f:
                f.seek(places[i]["offset"])
                lines = gzip.decompress(f.read(places[i]["length"])).decode().split("\n")
            found += [row for row in map(json.loads, lines) if row[0] in wanted]
        names = _schema(RECORDS)
        return pa.Table.from_arrays([pa.array([r[i] for r in found], f.type)
                                     for i, f in enumerate(names)], schema=names)

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct().mapInArrow(to_parts, "key string, part int")
    return keys.groupBy("part").cogroup(directory.groupBy("part")).applyInArrow(search, RECORDS)


def read_captures(places: DataFrame) -> DataFrame:
    """The archive records at `places` (`file`, `offset`, `length`), parsed and checked. A
    revisit has the size and digest of the full payload, and no payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            i = 0
            while i < len(files):
                j, end = i + 1, offsets[i] + lengths[i]
                while (j < len(files) and files[j] == files[i] and offsets[j] == end
                       and end + lengths[j] - offsets[i] <= READ_BYTES):
                    end, j = end + lengths[j], j + 1
                with open_file(files[i]) as f:
                    f.seek(offsets[i])
                    data = f.read(end - offsets[i])
                found = [_parsed(zlib.decompress(data[a - offsets[i]:a - offsets[i] + n], 31))
                         for a, n in zip(offsets[i:j], lengths[i:j], strict=True)]
                yield pa.RecordBatch.from_pylist(found, _schema(CAPTURES))
                i = j

    piece = F.floor(F.col("offset") / READ_BYTES)
    placed = (places.select("file", "offset", "length").repartition("file", piece)
              .sortWithinPartitions("file", "offset"))
    return placed.mapInArrow(read, CAPTURES)


def archived_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in a new shared folder, look all URLs up in the index, and describe
    the records read back."""
    pages, folder = read_table(spark, tables_dir, "pages"), work_folder(spark, "web-archive")
    write_archives(pages, folder)
    return read_captures(find_captures(pages, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
