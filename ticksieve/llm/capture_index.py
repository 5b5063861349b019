"""A two-level index from URLs to the locations of their captures in web archives.

Captures are sorted by a SURT-style key that reverses the host's labels, so a site's pages are
adjacent. Each key range becomes a *shard*: a file of compressed blocks of index lines, followed by
a sparse index holding the first and last key of every block. A lookup binary searches for its
shards and then their blocks, and reads only those byte ranges. The shard manifest is a Parquet
table with one row per sort task.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    trim,
    when,
)

from ticksieve.llm.range_files import MemberReader, MemberWriter
from ticksieve.llm.scratch import write_table
from ticksieve.llm.tasks import Columns, map_batches
from ticksieve.sources.storage import Folder

CAPTURE_SCHEMA = "url_key string, file string, offset long, length long"

_CAPTURE_COLUMNS = ["url_key", "file", "offset", "length"]
_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_MAX_UNICODE_CHAR = chr(0x10FFFF)
_ROWS_PER_BATCH = 10_000
# Skips the optional scheme and user info, then captures the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """The sort key: ``https://www.Example.org/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``.

    Case, scheme, user, ``www.``, a default port, the order of parameters and the fragment don't
    count. Null is taken as the empty URL.
    """
    normalized_url = lower(trim(coalesce(url, lit(""))))
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    return concat(
        array_join(reverse(labels), ","),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(array_sort(split(query, "&")), "&"))
        ),
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A URL index whose lookups return one ``CAPTURE_SCHEMA`` row per capture and distinct matching request."""

    shards: DataFrame

    @classmethod
    def build(
        cls, captures: DataFrame, path: str, block_lines: int = 1000
    ) -> "CaptureIndex":
        """Write an index of ``captures`` (``url``, ``file``, ``offset``, ``length``) under ``path``."""
        blocks_uri = Folder(captures.sparkSession, f"{path}/blocks").create().uri()
        keyed_captures = captures.select(
            url_key(col("url")).alias("url_key"), *_CAPTURE_COLUMNS[1:]
        )
        # File and offset break ties, so that even a single URL's captures can span many shards.
        sorted_captures = keyed_captures.repartitionByRange(
            *_CAPTURE_COLUMNS[:3]
        ).sortWithinPartitions(*_CAPTURE_COLUMNS[:3])
        manifest = map_batches(
            sorted_captures,
            lambda batches: _write_shard(batches, blocks_uri, block_lines),
            _SHARD_SCHEMA,
        )
        return cls(write_table(manifest, f"{path}/shards"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CaptureIndex":
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"))

    def find(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key equals the key of any ``url``."""
        key = url_key(col("url"))
        return self._between(urls.select(key.alias("low"), key.alias("high")))

    def find_under(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key starts with the key of any ``url``, e.g. all for one host."""
        key = url_key(col("url"))
        upper_bound = concat(key, lit(_MAX_UNICODE_CHAR))
        return self._between(urls.select(key.alias("low"), upper_bound.alias("high")))

    def _between(self, requests: DataFrame) -> DataFrame:
        shards = sorted(map(tuple, self.shards.collect()))
        broadcast_shards = requests.sparkSession.sparkContext.broadcast(shards)
        routed_requests = map_batches(
            requests.distinct(),
            lambda batches: _route_to_shards(batches, broadcast_shards.value),
            "shard int, low string, high string",
        )
        sorted_requests = routed_requests.repartition("shard").sortWithinPartitions(
            "shard", "low"
        )
        return map_batches(
            sorted_requests,
            lambda batches: _lookup_captures(batches, broadcast_shards.value),
            CAPTURE_SCHEMA,
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _write_shard(
    batches: Iterator[pa.RecordBatch], blocks_uri: str, block_lines: int
) -> Iterator[Columns]:
    captures = _iter_rows(batches)
    block = list(islice(captures, block_lines))
    if not block:
        return
    block_index = []
    with closing(MemberWriter(blocks_uri, ".cdx.gz", level=6)) as writer:
        while block:
            _, *byte_range = writer.append(
                "".join(f"{json.dumps(line)}\n" for line in block).encode()
            )
            block_index.append((block[0][0], block[-1][0], *byte_range))
            block = list(islice(captures, block_lines))
        index_location = writer.append(json.dumps(block_index).encode())
    shard = (block_index[0][0], block_index[-1][1], *index_location)
    yield {
        name: [value]
        for name, value in zip(["first_key", "last_key", *_CAPTURE_COLUMNS[1:]], shard)
    }


def _find_overlapping_entries(entries: list, low: str, high: str) -> range:
    """Return the indices of sorted ``(first_key, last_key, ...)`` entries overlapping ``[low, high]``."""
    start = bisect_left(entries, low, key=lambda entry: entry[1])
    return range(start, bisect_right(entries, high, start, key=lambda entry: entry[0]))


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], shards: list
) -> Iterator[Columns]:
    routed_requests = (
        (shard, low, high)
        for low, high in _iter_rows(batches)
        for shard in _find_overlapping_entries(shards, low, high)
    )
    return _batch_rows(routed_requests, ["shard", "low", "high"])


def _lookup_captures(
    batches: Iterator[pa.RecordBatch], shards: list
) -> Iterator[Columns]:
    requests_by_shard = groupby(_iter_rows(batches), lambda request: request[0])
    matches = (
        _search_shard(*shards[shard][2:], requests)
        for shard, requests in requests_by_shard
    )
    return _batch_rows(chain.from_iterable(matches), _CAPTURE_COLUMNS)


def _search_shard(
    uri: str, offset: int, length: int, requests: Iterator[tuple]
) -> Iterator[list]:
    with closing(MemberReader(uri)) as reader:
        block_index = json.loads(reader.read(offset, length))

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[list]:
            return list(
                map(json.loads, reader.read(*block_index[block_id][2:]).splitlines())
            )

        for _, low, high in requests:
            for lines in map(
                read_block, _find_overlapping_entries(block_index, low, high)
            ):
                start = bisect_left(lines, low, key=lambda line: line[0])
                yield from lines[
                    start : bisect_right(lines, high, key=lambda line: line[0])
                ]


def _batch_rows(rows: Iterator, column_names: list[str]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield dict(zip(column_names, map(list, zip(*batch))))
