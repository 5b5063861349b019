"""Tests for secret scanning and redaction. All credentials are dummy values."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import tracemalloc
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from ticksieve.llm import decoders, escapes, queries, secret_layers, secret_scan
from ticksieve.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

SECRET = 'password = "made-up-value"'
# Long enough that codecs compress it instead of storing it verbatim.
PADDED_SECRET = f"{generate_text(0, 200)} {SECRET}"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_reference_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignments = (
        match
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 8
    )
    candidates = [
        ("assign", [match.span(group) for match in assignments], 8),
        ("access", [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text)], 16),
        ("hex", [match.span() for match in re.finditer("[0-9a-f]+", text)], 32),
    ]
    findings = [
        (kind, a, b)
        for kind, spans, min_length in candidates
        for a, b in spans
        if b - a >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def encode_base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "0123abcd",
    "ZZZZ0000",
    "😀",
]


@given(st.lists(st.sampled_from([*FRAGMENTS, "0" * 24, "%3D", "\n"]), max_size=14))
def test_plaintext_findings_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("blob", "encodings"),
    [
        (encode_base64(SECRET.encode()), ("base64",)),
        ("path/" + encode_base64(SECRET.encode()), ("base64",)),
        (encode_base64(SECRET.encode("utf-16-le")), ("base64", "utf-16")),
        (
            base64.encodebytes(f"{'.' * 50}{SECRET}".encode()).decode().strip(),
            ("base64",),
        ),
        (
            encode_base64(gzip.compress(b"first") + gzip.compress(SECRET.encode())),
            ("base64", "gzip"),
        ),
        (
            encode_base64(zlib.compress(bz2.compress(SECRET.encode()))),
            ("base64", "zlib", "bzip2"),
        ),
        (
            encode_base64(lzma.compress(quote(PADDED_SECRET).encode())),
            ("base64", "xz", "escape"),
        ),
        (encode_base64(zstandard.compress(PADDED_SECRET.encode())), ("base64", "zstd")),
    ],
    ids=lambda value: "-".join(value) if isinstance(value, tuple) else "",
)
def test_encoded_secret_span_covers_entire_blob(blob, encodings):
    assert ("assign", 4, 4 + len(blob), encodings) in find_secrets(f"😀 a {blob} b")


@pytest.mark.parametrize(
    ("before", "value"),
    [
        ("token%253D", "made%252Dup%252Dvalue"),
        ("p\\u0061ssword: ", "made-up-valu\\x65"),
        ("secret&#61;&quot;", "made-up-value"),
        ("ｔｏｋｅｎ=", "made​-up-value"),
    ],
)
def test_escaped_secret_span_maps_to_source_offsets(before, value):
    (finding,) = find_secrets(f"é {before}{value} z")
    assert finding[:3] == ("assign", 2 + len(before), 2 + len(before) + len(value))


def test_deeply_nested_blob_is_reported_at_each_occurrence():
    blob = SECRET
    for _ in range(25):
        blob = encode_base64(zlib.compress(blob.encode()))
    findings = find_secrets(f"{blob} {blob}")
    depths = [(finding.start, len(finding.encodings)) for finding in findings]
    assert depths == [(0, 50), (len(blob) + 1, 50)]


def test_scan_terminates_on_self_referential_layer(monkeypatch):
    def unpack_with_cycle(layer):
        yield layer.inner("gzip", layer.chunks, lambda start, end: (start, end))
        yield layer.inner("gzip", lambda: iter(["and another"]))

    monkeypatch.setattr(secret_scan, "unpacked", unpack_with_cycle)
    monkeypatch.setattr(secret_scan, "_REMEMBERED_LAYERS", 1)
    assert len(find_secrets(SECRET)) == 1


@pytest.mark.parametrize(
    "equals_sign",
    [
        "&" + "amp;" * 44 + "#61;",
        "&" + "amp;#37;26" * 20_000 + "#61;",
        "%" + "%3" * 300 + "3D",
    ],
    ids=["short chain", "long chain", "nested"],
)
def test_detects_deeply_escaped_secret_in_long_text(equals_sign):
    text = f"{PADDED_SECRET[:1000] * 1000} token{equals_sign}made-up-value"
    assert [finding[:3] for finding in find_secrets(text)] == [
        ("assign", len(text) - 13, len(text))
    ]


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "%20", "%25", "3D", "a b", "\u200b"]), max_size=16
    )
)
def test_windowed_unescaping_matches_full_text_unescaping(fragments):
    text = "some more words " + "".join(fragments) + "0123abcd"
    windowed_spans = [finding[:3] for finding in find_secrets(text)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(escapes, "windows", lambda content: [(0, len(content))])
        assert windowed_spans == [finding[:3] for finding in find_secrets(text)]


def test_large_stream_is_fully_scanned_in_bounded_memory():
    access_key = "AKIA" + "0" * 16
    blob = encode_base64(
        gzip.compress(f"{SECRET}\n{'.' * 34 * 2**20} {access_key}".encode(), 1)
    )
    tracemalloc.start()
    findings = find_secrets(f"a {blob} b")
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [finding[:3] for finding in findings] == [
        (kind, 2, 2 + len(blob)) for kind in ("assign", "access")
    ]
    assert peak_bytes < 24 * 2**20


@pytest.mark.parametrize(
    "wrap",
    [
        lambda payload: payload,
        lambda payload: payload.replace(b" = ", b" " * 9000 + b"="),
        lambda payload: payload.decode().encode("utf-16-le"),
        lambda payload: bz2.compress(lzma.compress(zstandard.compress(payload))),
        lambda payload: b"the key\n"
        + base64.encodebytes(zlib.compress(payload))
        + b"and more",
        lambda payload: quote(encode_base64(gzip.compress(payload)), safe="").encode(),
    ],
)
def test_detects_secrets_across_stream_chunk_boundaries(monkeypatch, wrap):
    monkeypatch.setattr(secret_layers, "PIECE", 1000)
    monkeypatch.setattr(secret_layers, "OVERLAP", 200)
    monkeypatch.setattr(decoders, "_CHUNK", 500)
    for length in range(19_975, 20_001, 5):
        blob = encode_base64(
            gzip.compress(
                wrap(f"{generate_text(1, 4000)[:length]} {SECRET} end".encode())
            )
        )
        assert ("assign", 0, len(blob)) in [
            finding[:3] for finding in find_secrets(blob)
        ]


def test_scans_readable_prefix_of_corrupt_stream():
    # Intentionally corrupt inputs: a truncated stream, and a gzip header followed by invalid bytes.
    assert (
        len(
            find_secrets(
                encode_base64(gzip.compress(f"{SECRET} {PADDED_SECRET}".encode())[:-99])
            )
        )
        == 1
    )
    assert find_secrets(encode_base64(b"\x1f\x8b" + bytes(range(200, 240)))) == []


def test_scans_and_redacts_dataframe(spark):
    key = "0123456789abcdef" * 2
    secret_rows = [
        (1, f"{generate_text(1, 30_000)} token='{key}' end"),
        (2, f"a {encode_base64(SECRET.encode())} b"),
    ]
    escaped_prefix = f"{generate_text(1, 30_000) * 15} token&{'amp;' * 44}#61;"
    secret_rows.append((3, f"{escaped_prefix}made-up-value"))
    docs_df = documents(spark, [*secret_rows, *make_edge_case_rows()])
    findings_df = (
        scan_secrets(docs_df)
        .where("size(findings) > 0")
        .selectExpr("doc_id", "findings.kind")
    )
    assert sort_rows(findings_df.collect()) == [
        (1, ["assign", "hex"]),
        (2, ["assign"]),
        (3, ["assign"]),
    ]

    redacted_df = redact_secrets(docs_df)
    expected = [
        (1, secret_rows[0][1].replace(key, "[REDACTED]")),
        (2, "a [REDACTED] b"),
        *make_edge_case_rows(),
    ]
    expected.append((3, f"{escaped_prefix}[REDACTED]"))
    assert redacted_df.columns == docs_df.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_report_assignment_span_includes_key_name(spark, tmp_path):
    text = f"😀 Token = '{'0a' * 16}' secret=short apikey:AKIA{'Z' * 12}"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:43,hex:11:43,assign:58:81,access:65:81"
    assert row == (
        1,
        2,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )


def test_report_matches_reference_on_recorded_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    texts_by_id = dict(
        queries.table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.secret_findings(spark, corpus_dir).collect():
        spans = find_reference_spans(texts_by_id[row.doc_id] or "", group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(formatted_spans) <= set(row.spans.split(","))
