"""Decode source file bytes. Invalid bytes yield null, so the file is rejected without failing the job."""

from __future__ import annotations

import codecs
from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError

# Supported source encodings and their aliases.
ENCODINGS = {
    "latin1": ("iso-8859-1", "latin-1"),
    "utf-8": ("utf8",),
    "utf-16": (),
    "cp1250": ("windows-1250",),
    "cp1251": ("windows-1251",),
    "cp1252": ("windows-1252",),
    "iso-8859-2": (),
    "iso-8859-15": (),
}

_CANONICAL_NAMES = {
    alias: name for name, aliases in ENCODINGS.items() for alias in (name, *aliases)
}
_BOMS = {
    "utf-8": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}
# Byte-level patterns for well-formed UTF-16: non-surrogate code units and high-low surrogate pairs.
_VALID_UTF16_PATTERNS = {
    "utf-16le": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "utf-16be": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}


def normalize_encoding(encoding: str) -> str:
    """Return the canonical ``ENCODINGS`` key for a case-insensitive encoding name or alias."""
    if encoding.lower() not in _CANONICAL_NAMES:
        raise ConfigError(
            f"source.encoding must be one of {', '.join(_CANONICAL_NAMES)}, not {encoding!r}"
        )
    return _CANONICAL_NAMES[encoding.lower()]


def try_normalize_encoding(encoding: Column) -> Column:
    """Column version of :func:`normalize_encoding` that returns null for unsupported names."""
    return F.create_map(*map(F.lit, chain.from_iterable(_CANONICAL_NAMES.items())))[
        F.lower(encoding)
    ]


def resolve_charset(encoding: Column, first_byte: Column) -> Column:
    """Resolve a canonical encoding to a charset. UTF-16 byte order follows the BOM and defaults to big-endian."""
    utf16_charset = F.when(first_byte == codecs.BOM_UTF16_LE[:1], "utf-16le").otherwise(
        "utf-16be"
    )
    return F.when(encoding == "utf-16", utf16_charset).otherwise(encoding)


def strip_bom(content: Column, charset: Column) -> Column:
    """Remove the byte order mark from the start of a file, if present."""
    bom_cases = (
        F.when(
            (charset == name) & F.startswith(content, F.lit(bom)),
            F.substr(content, F.lit(len(bom) + 1)),
        )
        for name, bom in _BOMS.items()
    )
    return F.coalesce(*bom_cases, content)


def decode_text(
    content: Column, charset: Column, encodings: Collection[str] = tuple(ENCODINGS)
) -> Column:
    """Decode ``content``, returning null if its bytes are invalid or its encoding is not in ``encodings``."""
    charsets = chain.from_iterable(
        _VALID_UTF16_PATTERNS if name == "utf-16" else [name]
        for name in dict.fromkeys(encodings)
    )
    return F.coalesce(
        *(F.when(charset == name, decode_as(content, name)) for name in charsets)
    )


def decode_as(content: Column, charset: str) -> Column:
    """Decode ``content`` with a fixed charset, returning null if its bytes are invalid in that charset."""
    if charset == "utf-8":
        return F.try_validate_utf8(content.cast("string"))
    latin1_text = F.decode(content, "ISO-8859-1")
    if charset in _VALID_UTF16_PATTERNS:
        return F.when(
            latin1_text.rlike(_VALID_UTF16_PATTERNS[charset]),
            F.decode(content, charset.upper()),
        )
    return (
        latin1_text if charset == "latin1" else _decode_code_page(latin1_text, charset)
    )


def trailing_partial_line(
    content: Column, charset: Column, offset: Column, after_line_feed: bool = False
) -> Column:
    """Return the bytes after the last line break in ``content``, or all of them if there is no line break.

    ``offset`` is the byte offset of ``content`` in its file. ``after_line_feed`` indicates that the preceding
    byte is 0x0A, so the first byte of ``content`` may complete a UTF-16LE line break.
    """
    latin1_text = F.decode(content, "ISO-8859-1")
    line_break = F.when(charset == "utf-16le", r"\n\x00").otherwise(r"\x00\n")
    full_lines_regex = F.format_string(
        r"(?s)\A.{%d}(?:(?:..)*?%s)++", offset % 2, line_break
    )
    if after_line_feed:
        full_lines_regex = F.concat_ws(
            "|",
            full_lines_regex,
            F.when((charset == "utf-16le") & (offset % 2 == 1), r"\A\x00"),
        )
    utf16_tail = F.when(
        charset.isin(*_VALID_UTF16_PATTERNS),
        F.regexp_replace(latin1_text, full_lines_regex, F.lit("")),
    )
    return F.encode(
        utf16_tail.otherwise(F.substring_index(latin1_text, "\n", -1)), "ISO-8859-1"
    )


def _decode_code_page(latin1_text: Column, charset: str) -> Column:
    """Decode a code page by translating characters that differ from latin1, as Spark has no built-in support."""
    char_map = {
        chr(byte): bytes([byte]).decode(charset, "ignore") for byte in range(256)
    }
    replacements = {
        byte: char for byte, char in char_map.items() if char not in ("", byte)
    }
    text = F.translate(
        latin1_text, "".join(replacements), "".join(replacements.values())
    )
    invalid_bytes = "".join(byte for byte, char in char_map.items() if not char)
    return (
        F.when(~latin1_text.rlike(f"[{invalid_bytes}]"), text)
        if invalid_bytes
        else text
    )
