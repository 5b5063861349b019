"""Detect and redact credentials in texts, including those under nested layers of encoding.

A worklist is seeded with the document. Each layer is scanned, and anything that can be decoded from
it (escapes, base64, compressed streams) is added to the worklist, until no new layers remain.
Findings are mapped back to character spans in the original document. No shuffle is needed, and a
single-pass regex prefilter over each batch lets most texts skip the worklist.
"""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from ticksieve.llm.documents import select_texts, sanitize_text
from ticksieve.llm.escapes import ESCAPE_PATTERN
from ticksieve.llm.secret_layers import (
    BASE64_RUN,
    OVERLAP,
    Fingerprint,
    Layer,
    decode_base64_layers,
    pieces,
    decode_escape_layers,
    unpacked,
)
from ticksieve.llm.tasks import Columns, map_texts, ship_library

# Maximum number of fingerprints cached to avoid rescanning layers. Eviction does not lose findings.
_REMEMBERED_LAYERS = 100_000

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each kind to its pattern (group 1 captures the secret) and the minimum secret length.
_DETECTORS = {
    "assign": (
        re.compile(
            rf"""(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
# Content nested beyond Python's recursion limit is reported as "opaque". That takes on the order of
# a hundred nested streams of several megabytes each.
KINDS = (*_DETECTORS, "opaque")
_PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS})|AKIA|{BASE64_RUN}|{ESCAPE_PATTERN}"
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A secret at code points ``[start, end)``, with its ``encodings`` listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def find_secrets(text: str, with_names: bool = False) -> list[Finding]:
    """Return the findings in one text, sorted by start and then kind.

    Findings are deduplicated by kind and span, keeping the one with the fewest encoding layers. An
    assignment's span covers its value or, if ``with_names`` is set, starts at its name.

    Depth and size are unlimited, so run time grows with the decoded size. Memory use does not: only
    the windows around escapes are copied, scanned layers are released, and long streams are scanned
    one window at a time. A layer identical to one of its ancestors is skipped, which breaks cycles
    such as an archive that decompresses to itself.
    """
    findings_by_key: dict[tuple[int, int, int], Finding] = {}
    seen: set[Fingerprint] = set()
    worklist: list[Layer | Iterator[Layer]] = [Layer(text)]

    def record_finding(kind: str, layer: Layer, span: tuple[int, int]) -> None:
        start, end = layer.origin(*span)
        encodings = tuple(step.encoding for step in layer.steps())[::-1]
        key = start, KINDS.index(kind), end
        if key not in findings_by_key or len(encodings) < len(
            findings_by_key[key].encodings
        ):
            findings_by_key[key] = Finding(kind, start, end, encodings)

    def is_new(layer: Layer) -> bool:
        if not layer.text or layer.fingerprint in seen:
            return False
        if len(seen) >= _REMEMBERED_LAYERS:
            seen.clear()
        seen.add(layer.fingerprint)
        return all(step.source != layer.fingerprint for step in layer.steps())

    def expand_stream(layer: Layer) -> Iterator[Layer]:
        try:
            yield from filter(is_new, unpacked(layer))
            yield from (
                part
                for part in pieces(layer)
                if part.step is layer.step or is_new(part)
            )
        except RecursionError:
            record_finding("opaque", layer, (0, len(layer.text)))

    while worklist:
        entry = worklist.pop()
        if not isinstance(entry, Layer):
            if next_layer := next(entry, None):
                worklist += [entry, next_layer]
        elif entry.stream:
            worklist.append(expand_stream(entry))
        elif len(entry.text) > OVERLAP and not any(
            _prefilter_batch(pa.array([entry.text]))
        ):
            worklist += filter(is_new, unpacked(entry))
        else:
            for kind, span in _iter_detector_matches(entry.text, with_names):
                record_finding(kind, entry, span)
            children = chain(
                decode_escape_layers(entry),
                decode_base64_layers(entry),
                unpacked(entry),
            )
            worklist += filter(is_new, children)
    return [findings_by_key[key] for key in sorted(findings_by_key)]


def _iter_detector_matches(
    text: str, with_names: bool
) -> Iterator[tuple[str, tuple[int, int]]]:
    for kind, (pattern, min_length) in _DETECTORS.items():
        for match in pattern.finditer(text):
            if match.end(1) - match.start(1) >= min_length:
                yield kind, match.span(0 if with_names else 1)


def _prefilter_batch(batch: pa.Array) -> list[bool]:
    return pc.match_substring_regex(batch, _PREFILTER_PATTERN).to_pylist()


def _scan_batch(batch: pa.Array, with_names: bool = False) -> list[list[Finding]]:
    return [
        find_secrets(text.as_py(), with_names) if is_candidate else []
        for text, is_candidate in zip(batch, _prefilter_batch(batch))
    ]


def scan_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Scan each full text and return ``doc_id``, ``text_hash`` and an array of ``findings``.

    Each finding has the fields of ``Finding``; ``encodings`` is empty for a plaintext secret.
    Findings at the same offset follow the order of ``KINDS``. Null and empty texts have no
    findings, and empty input gives an empty result. See ``find_secrets`` for ``with_names``.
    """

    def scan(batch: pa.Array) -> Columns:
        return {"findings": _scan_batch(batch, with_names)}

    return map_texts(select_texts(docs), scan, f"findings {_FINDINGS_SCHEMA}")


def _redact_text(placeholder: str) -> Column:
    """Replace each merged span of findings in ``text`` with ``placeholder``, preserving nulls."""

    @arrow_udf("string")
    def redact_batch(batch: pa.Array) -> pa.Array:
        batch_findings = _scan_batch(batch)
        redacted = [
            _replace_findings(text.as_py(), findings, placeholder) if findings else None
            for text, findings in zip(batch, batch_findings)
        ]
        return pa.array(redacted, pa.string())

    return coalesce(redact_batch(sanitize_text()), col("text"))


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Redact the secrets in the ``text`` column, preserving all rows and columns of ``docs``."""
    ship_library(docs.sparkSession)
    return docs.withColumn("text", _redact_text(placeholder))


def _replace_findings(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], placeholder]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
