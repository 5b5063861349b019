import gzip
import hashlib

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_text, sort_rows
from ticksieve.llm import queries
from ticksieve.llm.capture_index import url_key
from ticksieve.llm.warc import Archive, ArchiveConfig, parse_record
from ticksieve.operators import joins

DUPLICATE_HTML = "<p>" + "é" * 47 + "</p"
PAGES = [
    *(
        (n, f"http://site{n % 3}.example.org/{n}", generate_text(n, 40))
        for n in range(30)
    ),
    *((n, "https://busy.example.org/", DUPLICATE_HTML) for n in range(140, 100, -1)),
    (200, "http://example.org/small", DUPLICATE_HTML[:-1]),
    (201, "http://example.org/small", DUPLICATE_HTML[:-1]),
    (202, None, None),
    (203, "", ""),
    (204, "http://example.org/a b\r\nWARC-Type: x%20é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (205, "http://example.org/long", generate_text(0, 100_000)),
    *[(206, "http://example.org/twice", generate_text(206, 40))] * 2,
    (None, "http://example.org/no-id", DUPLICATE_HTML),
]


def table(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        {name: lit(1) for name in ("digest", "payload", "first_id", "file")}
    )


def expected_revisit_target(page_id: int | None, html: str | None) -> int | None:
    return 101 if html == DUPLICATE_HTML and page_id != 101 else None


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive_path(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive with space")
    Archive.write(
        table(spark, PAGES),
        str(path),
        ArchiveConfig(max_file_bytes=2000, block_lines=3),
    )
    return path


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, -1])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, archive_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    pages = Archive.open(spark, str(archive_path)).pages(table(spark, PAGES)).collect()
    expected = [
        (
            page_id,
            url or "about:blank",
            html or "",
            expected_revisit_target(page_id, html),
        )
        for page_id, url, html in PAGES
    ]
    actual = [
        (row.page_id, row.url, row.payload.decode(), row.refers_to) for row in pages
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(
        (row.record_type == "revisit") == (row.refers_to is not None) for row in pages
    )
    assert all(
        row.payload_digest == hashlib.sha256(row.payload).hexdigest() for row in pages
    )


def test_multi_megabyte_page_round_trips_and_is_deduplicated(spark, tmp_path):
    html = generate_text(1, 60_000) * 10
    pages_df = table(spark, [(n, f"http://example.org/{n}", html) for n in (1, 2)])
    Archive.write(pages_df, str(tmp_path))
    actual = Archive.open(spark, str(tmp_path)).pages(pages_df).collect()
    assert sort_rows((row.page_id, row.refers_to) for row in actual) == [
        (1, None),
        (2, 1),
    ]
    assert len(html) > 4 * 10**6 and all(row.payload.decode() == html for row in actual)


def test_output_files_use_standard_warc_format(archive_path):
    record_types = []
    for file in (archive_path / "records").glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                header_lines = iter(stream.readline, b"\r\n")
                headers = dict(line.rstrip().split(b": ", 1) for line in header_lines)
                stream.read(int(headers[b"Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"
                record_types.append(headers[b"WARC-Type"])
    assert record_types.count(b"revisit") == 40
    assert record_types.count(b"response") == len(PAGES) - 40
    assert record_types[0] == b"warcinfo"


def test_index_lookup_by_url_and_host(spark, archive_path):
    index = Archive.open(spark, str(archive_path)).index
    equivalent_urls_df = make_urls_df(
        spark, "busy.example.org", "HTTP://www.busy.example.org:80/#x"
    )
    assert index.find(equivalent_urls_df).count() == 40
    assert index.find(
        make_urls_df(spark, "a.example", "http://example.org/sm", "z.test")
    ).isEmpty()
    assert (
        index.find_under(make_urls_df(spark, "http://site1.example.org/")).count() == 10
    )


def test_url_key_canonicalizes_urls(spark):
    urls = [
        "https://u:p@www2.Example.org:8080/A?y=1&x=2#top",
        "example.org",
        "http://[::1]/",
    ]
    keys = [
        row[0]
        for row in make_urls_df(spark, *urls, None)
        .select(url_key(col("url")))
        .collect()
    ]
    assert keys == ["org,example:8080)/a?x=2&y=1", "org,example)/", "[::1])/", ")/"]


def test_rejects_truncated_record():
    with pytest.raises(ValueError):
        parse_record(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort\r\n\r\n")


def test_empty_input(spark, tmp_path):
    assert (
        Archive.write(table(spark, []), str(tmp_path))
        .pages(make_urls_df(spark, "a.org"))
        .isEmpty()
    )


def test_archive_round_trip_report(spark, tmp_path):
    table(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = expected_revisit_target(page_id, html)
        record_fields = ("revisit" if refers_to else "response", refers_to)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    actual = queries.archive_round_trip(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(expected)
