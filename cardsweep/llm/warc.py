"""WARC archives of web pages: written with segments and revisit records, read back whole.

A page is stored as the HTTP response that carried it, in chunked transfer
framing.  Records longer than a segment are cut into continuation records,
which may lie in other files; the reader groups them by the record they
continue, puts them in order, checks the total length and takes the framing
off.  Pages with equal payloads are stored once and revisited by the others.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.storage import fresh_folder, prepare_workers, stored

END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
#: Longest record block, records per file (so a file's size is bounded), bytes per HTTP chunk, shortest revisited payload.
SEGMENT_BYTES, FILE_RECORDS, CHUNK_BYTES, REVISIT_BYTES = 1 << 16, 1000, 1 << 13, 1000


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP/1.1 chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0" + END


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP message, its transfer framing taken off."""
    head, _, body = block.partition(END)
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "\r\n".join(f"{k}: {v}" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + END + block


def record_id(run: uuid.UUID, name: object, part: int = 1) -> str:
    """Identifier of a part of the page that has this name in this run."""
    return f"<urn:uuid:{uuid.uuid5(run, f'{name}/{part}')}>"


def _uri(url: str | None) -> str | None:
    return None if url is None else "".join(url.split())


def page_records(name: object, key: object, url: str | None, payload: bytes, digest: str, original: dict[str, object] | None,
                 segment_bytes: int, run: uuid.UUID, date: str) -> Iterator[bytes]:
    """The page's records: a response and its continuations, or a revisit with the fields ``original`` that lead to its response."""
    def identifier(part: int) -> str:
        return record_id(run, name, part)

    common = {"WARC-Date": date}
    about = {"WARC-Target-URI": _uri(url), "Page-Key": key, "Payload-Length": len(payload),
             "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
             "Content-Type": "application/http; msgtype=response"}
    if original is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": identifier(1), **common, **about, **original,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number_of_part, part in enumerate(parts, 1):
        segment = {"WARC-Segment-Number": number_of_part if len(parts) > 1 else None,
                   "WARC-Segment-Total-Length": len(block) if number_of_part == len(parts) > 1 else None}
        if number_of_part == 1:
            yield _record({"WARC-Type": "response", "WARC-Record-ID": identifier(1), **common, **about, **segment}, part)
        else:
            yield _record({"WARC-Type": "continuation", "WARC-Record-ID": identifier(number_of_part), **common,
                           "WARC-Segment-Origin-ID": identifier(1), **segment}, part)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                  segment_bytes: int = SEGMENT_BYTES, file_records: int = FILE_RECORDS) -> None:
    """Write every row as records into gzipped WARC files below ``path``.

    Of rows with equal payloads of at least 1000 bytes, the one with the
    largest key is stored and the others revisit it; rows that repeat that key
    are all stored.  A revisit names address and date of the stored page, and
    its record if there is just one.  A null html is an empty payload.
    """
    prepare_workers()
    run, date = uuid.uuid4(), datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digests = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    repeated = stored(digests.filter(F.col("size") >= REVISIT_BYTES)
                      .groupBy("sha1", "key").agg(F.count(F.lit(1)).alias("copies"), F.max("url").alias("url"))
                      .groupBy(F.col("sha1").alias("_sha1"))
                      .agg(F.max(F.struct("key", "copies", "url")).alias("first"), F.sum("copies").alias("rows"))
                      .filter("rows > 1").select("_sha1", F.col("first.key").alias("original"), (F.col("first.copies") == 1).alias("single"),
                                                 F.col("first.url").alias("original_url")), "repeated-pages")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("key"))
    rows = (pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
            .join(repeated, F.col("sha1") == F.col("_sha1"), "left")
            # A page that others refer to is named by its digest, so that they know its record without seeing it.
            .select(F.when(~revisit & F.col("single"), F.col("sha1")).otherwise(F.monotonically_increasing_id().cast("string")).alias("name"),
                    F.col("key").cast("string").alias("key"), "url", "payload", "sha1",
                    F.when(revisit, F.col("original")).cast("string").alias("original"), "original_url", "single"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for row in batch.itertuples(index=False):
                original = None if row.original is None else {
                    "WARC-Refers-To": record_id(run, row.sha1) if row.single else None, "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Target-URI": _uri(row.original_url), "Refers-To-Page-Key": row.original}
                for record in page_records(row.name, row.key, row.url, row.payload, row.sha1, original, segment_bytes, run, date):
                    held.append(record)
                    size += len(record)
                if size > 1 << 23:
                    yield pd.DataFrame({"value": held})
                    held, size = [], 0
            yield pd.DataFrame({"value": held})

    # A record ends with two empty lines, so it is written as one "line" of text with that separator.
    (rows.mapInPandas(build, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path))


def parse_records(compressed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzipped file.

    The file may be compressed as a whole or, as is usual, record by record.
    """
    data, at = gzip.GzipFile(fileobj=io.BytesIO(compressed)).read(), 0
    while at < len(data):
        head = data.index(END, at)
        lines = (line.partition(":") for line in data[at:head].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        fields = {name.lower(): value.removeprefix(" ") for name, _, value in lines}
        start = head + len(END)
        end = start + int(fields["content-length"])
        yield fields, data[start:end]
        at = end + len(END)


PAGE_TYPES = ("response", "revisit")
_FIELDS = {"key": "page-key", "url": "warc-target-uri", "record_type": "warc-type", "digest": "warc-payload-digest",
           "length": "payload-length", "refers_to": "refers-to-page-key"}
_SEGMENT = {"origin": "warc-segment-origin-id", "segment": "warc-segment-number", "total": "warc-segment-total-length"}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: key, url, record_type, digest (as labelled), length, refers_to, payload and complete.

    Records that hold no page, such as requests, are skipped.  Key and
    refers_to are null in archives that other programs wrote.
    ``payload`` is null for revisits, and for records whose segments are
    missing or do not add up to their total length; these have complete false.
    """
    prepare_workers()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    named = ", ".join(f"{n} string" for n in _FIELDS)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [[*(f.get(n) for n in _FIELDS.values()), None if f["warc-type"] == "revisit" else http_payload(block)]
                        for f, block in parse_records(content) if f["warc-type"] in PAGE_TYPES and "warc-segment-number" not in f]
                yield pd.DataFrame(rows, columns=[*_FIELDS, "payload"])

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [[*(f.get(n) for n in _FIELDS.values()), f.get(_SEGMENT["origin"], f["warc-record-id"]),
                         int(f[_SEGMENT["segment"]]), int(f.get(_SEGMENT["total"], 0)), block]
                        for f, block in parse_records(content) if "warc-segment-number" in f]
                yield pd.DataFrame(rows, columns=[*_FIELDS, *_SEGMENT, "block"])

    @F.pandas_udf("binary")
    def unframed(blocks: pd.Series) -> pd.Series:
        return blocks.map(lambda b: None if b is None else http_payload(b))

    segments = files.mapInPandas(parts, f"{named}, origin string, segment int, total long, block binary")
    first = [F.max(F.when(F.col("segment") == 1, F.col(n))).alias(n) for n in _FIELDS]
    joined = segments.groupBy("origin").agg(
        *first, F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("segment", "block")))["block"].alias("blocks"))
    block = F.aggregate("blocks", F.lit(b""), lambda a, b: F.concat(a, b))
    reassembled = joined.select(*_FIELDS, "total", block.alias("block")).select(
        *_FIELDS, unframed(F.when(F.length("block") == F.col("total"), F.col("block"))).alias("payload"))
    records = files.mapInPandas(whole, f"{named}, payload binary").union(
        reassembled.filter(F.col("record_type").isNull() | F.col("record_type").isin(*PAGE_TYPES)))
    return records.withColumns({"complete": F.col("payload").isNotNull() | (F.col("record_type") == "revisit"),
                                 "length": F.coalesce(F.col("length").cast("long"), F.length("payload").cast("long"))})


def hex_digest(label: str | None) -> str | None:
    """The digest of a WARC field such as ``sha1:...`` in lower-case hex."""
    return None if label is None else base64.b32decode(label.partition(":")[2]).hex()


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list size, digest and type of each page's record."""
    path = fresh_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    records = read_archive(spark, path)

    @F.pandas_udf("string")
    def hexed(labels: pd.Series) -> pd.Series:
        return labels.map(hex_digest)

    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.col("key").cast("long").alias("page_id"),
        F.when(revisit, F.col("length")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, hexed("digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
