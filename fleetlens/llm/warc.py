"""Web archives with segmented records: writing, reading and reassembly.

Pages are written as WARC records whose payloads carry chunked transfer framing.
A payload beyond the segment size is continued in further records that name the
first one as their origin.  Reading puts such segments back in order, verifies
the total length and removes the framing.  Archives are gzip files written and
read by Spark's own text source, so any store that Spark reaches will do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import slices
from fleetlens.operators.barrier import store
from fleetlens.session import fresh_dir
from fleetlens.sources.tables import table_path

BREAK = b"\r\n\r\n"
VERSION = b"WARC/1.1\r\n"
#: Tasks over which the pages of one key are spread at most.
SHARES = 64
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
FIELDS = ("page_id long, record_type string, refers_to long, digest string, origin string, segment int, total long, body binary")


def chunked(payload: bytes, size: int = 16384) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload without its framing; a broken frame is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:at])
        at += 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A whole record but for its last character, the line feed that the text writer adds."""
    head = "\r\n".join(f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))])
    return VERSION + head.encode() + BREAK + block + BREAK[:-1]


def page_records(name: str, kind: str, refers_to: str, digest: str, payload: bytes, segment_bytes: int) -> list[bytes]:
    """The records of one page, of which the first has this name: a revisit, or a response with its continuations."""
    common = [("WARC-Record-ID", f"<{name}>"), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if kind == "revisit":
        return [_record([("WARC-Type", "revisit"), *common, ("WARC-Refers-To", f"<{refers_to}>")], b"")]
    block = HTTP_HEAD + BREAK + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record([("WARC-Type", "response"), *common], block)]
    records = [_record([("WARC-Type", "response"), *common, ("WARC-Segment-Number", 1)], parts[0])]
    for number, part in enumerate(parts[1:], 2):
        fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{number}>"),
                  ("WARC-Segment-Origin-ID", f"<{name}>"), ("WARC-Segment-Number", number)]
        last = [("WARC-Segment-Total-Length", len(block))] if number == len(parts) else []
        records.append(_record(fields + last, part))
    return records


def _look_up(pages: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """All pages with the columns of a table of one row per key, where a large part of the pages may have the same key.

    Pages are dealt into shares by page_id; the table's row goes to those
    shares that hold its key.
    """
    dealt = pages.withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(SHARES)))
    return dealt.join(dealt.select(key, "share").distinct().join(table, key), [key, "share"], "left").drop("share")


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 65536, least_revisit_bytes: int = 1000) -> None:
    """Write a record per row of ``pages`` (page_id, html) into a new folder of gzip files.

    The payload is the html in UTF-8, null counting as empty.  Of rows with
    equal payloads of at least ``least_revisit_bytes``, the one with the
    largest page_id is the response and the others revisit it.  Rows with a
    null page_id are an error; rows that repeat one are written each; an empty
    table gives archives without records; other columns are not stored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.raise_error(F.lit("page_id is null")).cast("long")).alias("page_id"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Which pages are revisits is settled on ids; payloads then meet by page, so copies spread over all tasks.
    large = store(rows.where(F.octet_length("payload") >= least_revisit_bytes).select("page_id", "digest"), "page-digests")
    latest = large.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = _look_up(large, latest, "digest").where("page_id < latest").distinct()
    same = Window.partitionBy("page_id", "digest").orderBy("page_id")
    named = rows.join(revisits, ["page_id", "digest"], "left").withColumn("copy", F.row_number().over(same))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload"):
            records = []
            for page_id, content, digest, last, copy in zip(*(column.to_pylist() for column in batch.columns)):
                kind = "response" if last is None else "revisit"
                records += page_records(f"urn:page:{page_id}:{digest}:{copy}", kind, f"urn:page:{last}:{digest}:1",
                                        digest, content, segment_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    records = named.select("page_id", "payload", "digest", "latest", "copy").mapInArrow(run, "value binary")
    records.select(F.col("value").cast("string")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives: header fields and the block of each.

    The text source cuts a file at version lines.  A payload may hold such a
    line too, so parts are put together until they have the stated length; any
    other length is an error.  A gzip file is read by one task as a stream.
    """
    def parse(record: bytes, fields: dict[str, str]) -> tuple:
        number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
        return (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"),
                fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
                fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                int(fields.get("WARC-Segment-Number", 0)), int(fields.get("WARC-Segment-Total-Length", 0)) or None,
                record[record.index(BREAK) + len(BREAK):-len(BREAK)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, fields, missing = [], {}, 0
        for batch in batches:
            rows = []
            for value in batch.column("value").to_pylist():
                if parts:
                    parts += [VERSION, value]
                    missing -= len(VERSION) + len(value)
                elif value:
                    head = value[:value.index(BREAK)]
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                    parts, missing = [value], len(head) + 2 * len(BREAK) + int(fields["Content-Length"]) - len(value)
                else:
                    continue  # what is before a file's first version line
                if missing < 0:
                    raise ValueError("a record is longer than it says")
                if not missing:
                    rows.append(parse(b"".join(parts), fields))
                    parts = []
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [f.split()[0] for f in FIELDS.split(", ")])
        if parts:
            raise ValueError("an archive ends within a record")

    lines = spark.read.option("lineSep", VERSION.decode()).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, FIELDS)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per response or revisit: page_id, record_type, refers_to, digest and the decoded ``payload``.

    Only segmented records are grouped, by their origin; segments are ordered by
    number, and a missing one or a wrong total length is an error.  A revisit
    has no payload of its own.
    """
    head = ["page_id", "record_type", "refers_to", "digest"]
    whole = records.where("segment = 0").select(*head, F.array("body").alias("parts"), F.octet_length("body").cast("long").alias("total"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in head]
    segments = F.array_sort(F.collect_list(F.struct("segment", "body")))
    joined = (records.where("segment > 0").groupBy("origin").agg(*first, segments.alias("parts"), F.max("total").alias("total"))
                     .select(*head, F.col("parts.body").alias("parts"), "total"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for parts, total in zip(batch.column("parts"), batch.column("total").to_pylist()):
                body = b"".join(parts.as_py())
                if len(body) != total:
                    raise ValueError("segments do not add up to the total length")
                payloads.append(unchunked(body.partition(BREAK)[2]) if body else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(payloads, pa.binary())], [*head, "payload"])

    return whole.unionByName(joined).mapInArrow(
        run, "page_id long, record_type string, refers_to long, digest string, payload binary")


def restore_revisits(pages: DataFrame) -> DataFrame:
    """Length and digest of every page's full payload, a revisit's taken from the response it refers to.

    A revisit whose response is not among the pages keeps its row, with both null.
    """
    figures = store(pages.select("page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                 F.sha1("payload").alias("payload_digest")), "page-figures")
    responses, revisits = figures.where("record_type = 'response'"), figures.where("record_type = 'revisit'")
    # A page that is archived twice with different payloads has two responses; the digest tells them apart.
    contents = (responses.select(F.struct(F.col("page_id").alias("page"), "digest").alias("response"), "payload_bytes", "payload_digest")
                         .dropDuplicates(["response"]))
    referring = revisits.select("page_id", "record_type", "refers_to", F.struct(F.col("refers_to").alias("page"), "digest").alias("response"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(_look_up(referring, contents, "response").select(columns))


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record holds."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return restore_revisits(reassemble(read_records(spark, path)))
