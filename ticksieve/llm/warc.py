"""Write web pages to WARC 1.1 archives with a capture index, and read them back by byte range.

Each record is a separate gzip member. Payloads are deduplicated: a payload shared by several pages
is stored once, in a ``response`` record, and the other pages get ``revisit`` records that refer
to it.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    shiftright,
    struct,
    when,
)

from ticksieve.llm.capture_index import CaptureIndex
from ticksieve.llm.range_files import MemberWriter, read_members
from ticksieve.llm.scratch import materialize, workspace
from ticksieve.llm.tasks import Columns, map_batches
from ticksieve.operators.joins import Lookup, shuffle_partitions
from ticksieve.sources.storage import Folder

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload_digest string,"
    " refers_to long, refers_to_record string, refers_to_url string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_NO_URL = "about:blank"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;=~"
_BYTES_PER_BATCH = 4 * 2**20


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive write options. ``date`` is the capture time written to every record."""

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    max_file_bytes: int = 2**30
    compression_level: int = 3
    block_lines: int = 1000


@dataclass(frozen=True)
class Archive:
    """WARC files under ``records``, and their capture index under ``index``."""

    index: CaptureIndex

    @classmethod
    def write(
        cls, pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()
    ) -> "Archive":
        """Write one record per ``page_id``, ``url`` and ``html`` row to a new archive at ``path``.

        Among identical payloads of at least ``min_revisit_bytes``, the row with the smallest
        ``page_id`` becomes the response record. Tied rows all become responses, and null ids sort
        last. A null ``html`` is written as an empty payload, and a null or empty ``url`` as
        ``about:blank``. Executors access ``path`` through pyarrow, so it may be on a shared disk,
        HDFS or an object store.
        """
        spark = pages.sparkSession
        records_uri = Folder(spark, f"{path}/records").create().uri()
        payload = coalesce(col("html").cast("binary"), lit(b""))
        hashed_df = pages.select(
            col("page_id").cast("long"),
            _normalized_url().alias("url"),
            sha2(payload, 256).alias("digest"),
            payload.alias("payload"),
        )
        originals_lookup = Lookup(
            _find_dedup_originals(hashed_df, config.min_revisit_bytes), ["digest"]
        )
        is_revisit = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
            col("page_id")
        )
        records_df = originals_lookup.join(hashed_df, "left").withColumn(
            "payload", when(~is_revisit, col("payload"))
        )
        with workspace(spark, "captures") as checkpoint:
            captures = checkpoint(
                map_batches(
                    records_df,
                    lambda batches: _write_records(batches, records_uri, config),
                    "url string, file string, offset long, length long",
                )
            )
            return cls(
                CaptureIndex.build(captures, f"{path}/index", config.block_lines)
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Archive":
        return cls(CaptureIndex.open(spark, f"{path}/index"))

    def records(self, urls: DataFrame) -> DataFrame:
        """Look up each ``url`` in the index and read its records. Revisits have a null payload."""
        return read_records(
            self.index.find(urls.select(_normalized_url().alias("url")))
        )

    def pages(self, urls: DataFrame) -> DataFrame:
        """Like ``records``, with each revisit's payload fetched from the record it refers to."""
        records_df = materialize(self.records(urls), "records")
        revisits_df = records_df.where("record_type = 'revisit'")
        originals_df = self.records(
            revisits_df.select(col("refers_to_url").alias("url"))
        )
        payloads_df = originals_df.select(
            col("record_id").alias("refers_to_record"), "payload"
        )
        # The join key can be skewed: a third of all pages may share a payload, e.g. an error page.
        payload_lookup = Lookup(
            payloads_df.dropDuplicates(["refers_to_record"]), ["refers_to_record"]
        )
        resolved_df = payload_lookup.join(revisits_df.drop("payload"))
        return records_df.where("record_type = 'response'").unionByName(resolved_df)


def read_records(captures: DataFrame) -> DataFrame:
    """Read the record at each ``file``, ``offset`` and ``length`` into ``RECORD_SCHEMA``."""
    locations_df = captures.select("file", "offset", "length")
    # Keep adjacent records in one partition while splitting large files across many. Fix the
    # partition count, or Spark would size partitions by the locations, not the much larger records.
    partitioned_df = locations_df.repartition(
        shuffle_partitions(captures), "file", shiftright("offset", 20)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("file", "offset"),
        _parse_batches,
        RECORD_SCHEMA,
    )


def _normalized_url() -> Column:
    return make_valid_utf8(coalesce(nullif(col("url"), lit("")), lit(_NO_URL)))


def _find_dedup_originals(hashed_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``first_id`` and ``first_url`` per duplicated payload of at least ``min_bytes``."""
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    return (
        hashed_df.where(F.length("payload") >= min_bytes)
        .select("digest", "page_id", "url")
        .groupBy("digest")
        .agg(first_page.alias("first"), count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )


def _write_records(
    batches: Iterator[pa.RecordBatch], records_uri: str, config: ArchiveConfig
) -> Iterator[Columns]:
    writer = None
    for batch in batches:
        locations = []
        page_metadata = batch.drop_columns("payload").to_pylist()
        for page, payload in zip(page_metadata, batch["payload"]):
            if writer is None or writer.size >= config.max_file_bytes:
                if writer is not None:
                    writer.close()
                writer = MemberWriter(records_uri, ".warc.gz", config.compression_level)
                writer.append(_build_warcinfo_record(config.date))
            locations.append(
                writer.append(_build_page_record(page, payload.as_py(), config.date))
            )
        if locations:
            columns = zip(["file", "offset", "length"], map(list, zip(*locations)))
            yield {"url": batch["url"], **dict(columns)}
    if writer is not None:
        writer.close()


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    all_headers = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def _build_warcinfo_record(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: ticksieve\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    """Return a deterministic id, so a revisit can refer to a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _build_page_record(page: dict, payload: bytes | None, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        **_uri_headers("WARC-Target-URI", "Page-URL", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is not None:
        return _serialize_record(
            headers,
            f"{http_headers}Content-Length: {len(payload)}\r\n\r\n".encode() + payload,
        )
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            page["first_id"], page["first_url"], page["digest"]
        ),
        **_uri_headers(
            "WARC-Refers-To-Target-URI", "Refers-To-Page-URL", page["first_url"]
        ),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["first_id"],
    }
    return _serialize_record(
        {**headers, **revisit_headers}, f"{http_headers}\r\n".encode()
    )


def _uri_headers(
    uri_header: str, original_url_header: str, url: str
) -> dict[str, str | None]:
    """Return a header with the URL as a valid URI, plus a lossless one if escaping changed it."""
    uri = quote(url, safe=_URL_PUNCTUATION)
    return {
        uri_header: uri,
        original_url_header: None if uri == url else quote(url, safe=""),
    }


def parse_record(record: bytes) -> dict[str, object]:
    """Parse one uncompressed response or revisit record into the fields of ``RECORD_SCHEMA``."""
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")

    def get_int(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    def get_url(uri_header: str, original_url_header: str) -> str | None:
        return (
            unquote(headers[original_url_header])
            if original_url_header in headers
            else headers.get(uri_header)
        )

    is_response = headers["WARC-Type"] == "response"
    return {
        "page_id": get_int("Page-ID"),
        "url": get_url("WARC-Target-URI", "Page-URL"),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": get_int("Refers-To-Page-ID"),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "refers_to_url": get_url("WARC-Refers-To-Target-URI", "Refers-To-Page-URL"),
        "payload": body[:length].partition(b"\r\n\r\n")[2] if is_response else None,
    }


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        parsed, buffered_bytes = [], 0
        for row_number, record in enumerate(
            read_members(zip(*batch.to_pydict().values())), 1
        ):
            parsed.append(parse_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= _BYTES_PER_BATCH or row_number == batch.num_rows:
                yield {name: [fields[name] for fields in parsed] for name in parsed[0]}
                parsed, buffered_bytes = [], 0
