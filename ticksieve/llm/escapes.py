"""Decode one level of URL, backslash, HTML and Unicode escapes, tracking source offsets."""

import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator

Span = tuple[int, int]

# Invisible characters and Unicode lookalikes of ASCII characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_OBFUSCATION_CHARS = f"{_INVISIBLE_CHARS}\u00a0\uff01-\uff5e"
ESCAPE_PATTERN = (
    r"%[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}"
    r"|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\[\x22'/]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:quot|apos|amp);"
    f"|[{_OBFUSCATION_CHARS}]"
)
ESCAPE_REGEX = re.compile(ESCAPE_PATTERN)
MAX_ESCAPE_LENGTH = 10

_ESCAPE_PREFIXES = ("%", "\\", "&")
_HTML_ENTITIES = {"&quot;": '"', "&apos;": "'", "&amp;": "&"}
# Secrets contain spaces only next to a colon or an equals sign. It is therefore safe to split at a
# space between a word of plain characters and another plain character, at any unescaping depth.
_PLAIN_CHAR_PATTERN = rf"[^ :=%\\&{_OBFUSCATION_CHARS}]"
_SAFE_SPLIT_REGEX = re.compile(
    f"(?<![^ ]){_PLAIN_CHAR_PATTERN}++ (?={_PLAIN_CHAR_PATTERN})"
)


def windows(text: str) -> Iterator[Span]:
    """Yield disjoint spans that cover every escape and any secret that unescaping could reveal."""
    end = 0
    while escape := ESCAPE_REGEX.search(text, end):
        next_split = _SAFE_SPLIT_REGEX.search(text, escape.end())
        start = _find_split_before(text, escape.start(), end)
        end = next_split.end() if next_split else len(text)
        yield start, end


def _find_split_before(text: str, offset: int, min_offset: int) -> int:
    lookback, splits = 16, []
    while not splits and offset - lookback > min_offset:
        lookback *= 4
        splits = [
            match.end()
            for match in _SAFE_SPLIT_REGEX.finditer(
                text, max(offset - lookback, min_offset), offset
            )
        ]
    return splits[-1] if splits else min_offset


def unescape(text: str, start: int, end: int) -> tuple[str, Callable[[int, int], Span]]:
    """Return ``text[start:end]`` unescaped, and a function mapping its spans back to ``text``."""
    parts: list[str] = []
    # Offsets of each escape in the output and in ``text``. The first entry is an empty sentinel.
    output_starts, output_ends, source_starts, source_ends = (
        array("q", [offset]) for offset in (0, 0, start, start)
    )
    while escape := ESCAPE_REGEX.search(text, source_ends[-1], end):
        character, escape_end = _decode_escape_chain(text, escape, end)
        parts += [text[source_ends[-1] : escape.start()], character]
        output_starts.append(output_ends[-1] + escape.start() - source_ends[-1])
        output_ends.append(output_starts[-1] + len(character))
        source_starts.append(escape.start())
        source_ends.append(escape_end)

    def to_source_span(offset: int) -> Span:
        escape_index = bisect_right(output_starts, offset) - 1
        if offset < output_ends[escape_index]:
            return source_starts[escape_index], source_ends[escape_index]
        source_offset = source_ends[escape_index] + offset - output_ends[escape_index]
        return source_offset, source_offset + 1

    result = "".join([*parts, text[source_ends[-1] : end]])
    return result, lambda span_start, span_end: (
        to_source_span(span_start)[0],
        to_source_span(span_end - 1)[1],
    )


def _decode_escape_chain(text: str, escape: re.Match, end: int) -> tuple[str, int]:
    """Return the decoded character and end offset, treating a chain like ``&amp;amp;`` as one."""
    character = _decode_escape(escape.group())
    escape_end = escape.end()
    while character in _ESCAPE_PREFIXES:
        next_escape = ESCAPE_REGEX.match(
            character + text[escape_end : min(escape_end + MAX_ESCAPE_LENGTH, end)]
        )
        if (
            not next_escape
            or _decode_escape(next_escape.group()) not in _ESCAPE_PREFIXES
        ):
            break
        character = _decode_escape(next_escape.group())
        escape_end = escape_end + next_escape.end() - 1
    return character, escape_end


def _decode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            "" if escape in _INVISIBLE_CHARS else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    if escape in _HTML_ENTITIES:
        return _HTML_ENTITIES[escape]
    if escape[0] != "&":
        code_point = int(escape[1:].lstrip("uUx"), 16)
    else:
        code_point = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
    return (
        chr(code_point)
        if code_point < 0xD800 or 0xDFFF < code_point <= 0x10FFFF
        else "\ufffd"
    )
