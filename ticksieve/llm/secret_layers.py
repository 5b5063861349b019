"""Decode a text one encoding layer at a time, mapping decoded spans back to their source."""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

from ticksieve.llm import decoders, escapes
from ticksieve.llm.escapes import Span

# The shortest secret, "token=" plus eight characters, is 19 characters long in base64.
BASE64_RUN = r"[A-Za-z0-9+/_-]{19,}"
# Decoded content larger than this is never fully loaded; it is scanned in overlapping windows.
PIECE = 2**22
OVERLAP = 2**16

_BASE64_RUNS = re.compile(BASE64_RUN + r"={0,2}")
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}"
)
_BASE64_CONTINUATION = re.compile(r"[A-Za-z0-9+/_\r\n-]*")
_PRINTABLE_RUN = re.compile(r"[\x20-\x7e]{14}")
_SPACES = re.compile("  +")
_MAGIC_PREFIXES = tuple(
    magic for prefixes, _ in decoders.COMPRESSION_FORMATS.values() for magic in prefixes
)

Chunks = Callable[[], Iterator[str]]
Fingerprint = tuple[bytes, Span]


@dataclass(frozen=True, eq=False, slots=True)
class Step:
    """A decoding step. Retains only the source layer's fingerprint and the span mapping to it."""

    encoding: str
    source: Fingerprint
    to_source: Callable[[int, int], Span] | None
    before: "Step | None"

    def back_to_the_document(self) -> Iterator["Step"]:
        step = self
        while step is not None:
            yield step
            step = step.before


@dataclass(frozen=True, eq=False)
class Layer:
    """A ``text`` and the last decoding ``step`` that produced it.

    If the layer is too large to hold in memory, ``text`` is only a prefix, and each call to
    ``stream`` decodes the full content again.
    """

    text: str
    step: Step | None = None
    stream: Chunks | None = None

    def chunks(self) -> Iterator[str]:
        return self.stream() if self.stream else iter([self.text])

    def steps(self) -> Iterator[Step]:
        return self.step.back_to_the_document() if self.step else iter(())

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to the span of the original document that contains it."""
        for step in self.steps():
            if step.to_source is None:
                return step.source[1]
            start, end = step.to_source(start, end)
        return start, end

    @cached_property
    def fingerprint(self) -> Fingerprint:
        digest = hashlib.sha256()
        for chunk in self.chunks():
            digest.update(chunk.encode())
        return digest.digest(), self.origin(0, len(self.text))

    def inner(
        self,
        encoding: str,
        chunks: Chunks,
        to_source: Callable[[int, int], Span] | None = None,
    ) -> "Layer":
        """Build a child layer from decoded ``chunks``.

        Without ``to_source``, every span of the child maps to the whole of this layer.
        """
        step = Step(encoding, self.fingerprint, to_source, self.step)
        buffered = []
        length = 0
        for chunk in chunks():
            if length >= PIECE:
                return Layer("".join(buffered), step, chunks)
            buffered.append(chunk)
            length += len(chunk)
        return Layer("".join(buffered), step)


def decode_escape_layers(layer: Layer) -> Iterator[Layer]:
    """Yield the windows around escape sequences, unescaped once. Spans map back exactly."""
    for window in escapes.windows(layer.text):
        text, to_source = escapes.unescape(layer.text, *window)
        yield Layer(text, Step("escape", layer.fingerprint, to_source, layer.step))


def decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Yield the decoded content of each base64 run. Every span maps back to the whole run."""
    for pattern in (_BASE64_RUNS, _WRAPPED_BASE64):
        for match in pattern.finditer(layer.text):
            chunks = partial(iter, [match.group()])
            yield from _decode_alignments(
                layer, chunks, 0, lambda *_, span=match.span(): span
            )


def unpacked(layer: Layer) -> Iterator[Layer]:
    """Yield the decoded content of a layer that is compressed or is ASCII encoded as UTF-16."""
    if layer.step and layer.text.count("\0") * 3 >= len(layer.text):
        yield layer.inner("utf-16", lambda: decoders.decode_utf16(layer.chunks()))
    for codec, (prefixes, _) in decoders.COMPRESSION_FORMATS.items():
        if layer.text.startswith(prefixes):
            yield layer.inner(
                codec, lambda codec=codec: decoders.decompress(layer.chunks(), codec)
            )


def pieces(layer: Layer) -> Iterator[Layer]:
    """Split a streamed layer into overlapping windows, and decode runs longer than the overlap.

    Such a run can only be spaces, which are collapsed, or base64, which may itself be escaped.
    """

    def collapse_spaces() -> Iterator[str]:
        return (_SPACES.sub(" ", chunk) for chunk in layer.chunks())

    window = ""
    offset = 0
    may_have_escaped_run = False
    for chunk in collapse_spaces():
        if len(window) >= PIECE:
            yield Layer(window, layer.step)
            run_length = _BASE64_CONTINUATION.match(window[::-1]).end()
            if run_length >= OVERLAP and (run_length < len(window) or not offset):
                for start in _candidate_start_offsets(window, len(window) - run_length):
                    yield from _decode_alignments(
                        layer, collapse_spaces, offset + start
                    )
            window, offset = window[-OVERLAP:], offset + len(window) - OVERLAP
            may_have_escaped_run |= " " not in window and bool(
                escapes.ESCAPE_REGEX.search(window)
            )
        window += chunk
    yield Layer(window, layer.step)
    if may_have_escaped_run:
        yield layer.inner("escape", lambda: decoders.decode_escapes(collapse_spaces()))


def _candidate_start_offsets(text: str, run_start: int) -> set[int]:
    """Return the offsets at which the base64 payload may start.

    A run of base64 characters and line breaks may begin with the last words of earlier lines.
    """
    first_line = _BASE64_RUNS.search(text, run_start)
    return {run_start, first_line.start() if first_line else run_start}


def _decode_alignments(
    layer: Layer,
    chunks: Chunks,
    start: int,
    to_source: Callable[[int, int], Span] | None = None,
) -> Iterator[Layer]:
    """Decode the base64 at ``start`` and yield the results that are printable or compressed.

    A run may begin with unrelated characters from the base64 alphabet, such as a path, so all four
    alignments are tried.
    """
    for offset in range(start, start + 4):
        decoded = layer.inner(
            "base64", lambda n=offset: decoders.decode_base64(chunks(), n), to_source
        )
        printable_matches = (
            _PRINTABLE_RUN.search(text.replace("\0", "")) for text in decoded.chunks()
        )
        if decoded.text.startswith(_MAGIC_PREFIXES) or any(printable_matches):
            yield decoded
