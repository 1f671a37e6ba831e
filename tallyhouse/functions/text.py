"""Strict parsing of delimited text using built-in Spark expressions.

Spark's CSV reader is lenient with malformed input: it replaces undecodable bytes, closes open
quotes and accepts ``1e3`` as an amount. A bank must reject such lines with a reason, so these
parsers return null for input that does not exactly match the expected format.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

_QUOTE = '"'
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = rf"([0-9]{{1,2}})([.-])([0-9]{{1,2}})\2({_YEAR_PATTERN})"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def decode(raw_bytes: Column, encoding: str) -> Column:
    """Decode UTF-8 or a single-byte code page; return null for invalid bytes.

    Spark supports few code pages unless a session-wide legacy option is enabled. Latin-1 maps each
    byte to the same code point, so we decode as Latin-1 and translate to the target code page.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return try_validate_utf8(raw_bytes.cast("string"))
    code_page = {
        chr(byte): bytes([byte]).decode(encoding, errors="ignore")
        for byte in range(256)
    }
    translations = {
        latin: decoded
        for latin, decoded in code_page.items()
        if decoded and decoded != latin
    }
    undefined = "".join(
        rf"\x{ord(latin):02x}" for latin, decoded in code_page.items() if not decoded
    )
    latin_text = F.decode(raw_bytes, "ISO-8859-1")
    text = translate(latin_text, "".join(translations), "".join(translations.values()))
    return when(~latin_text.rlike(f"[{undefined}]"), text) if undefined else text


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields; return null if the quoting is malformed."""
    sep_pattern = re.escape(separator)
    # Possessive quantifiers prevent a regex stack overflow on long fields.
    field = f'(?:"(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+)'
    raw_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field}){sep_pattern}")
    )
    return when(~line.contains(_QUOTE), split(line, sep_pattern)).when(
        line.rlike(rf"\A{field}(?:{sep_pattern}{field})*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    unescaped = replace(inner, lit(_QUOTE * 2), lit(_QUOTE))
    return when(field.startswith(_QUOTE), unescaped).otherwise(field)


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``d.M.yyyy`` or ``d-M-yyyy``; return null for invalid dates."""
    year_first = when(_is_full_match(text, _ISO_DATE_PATTERN), text).when(
        _is_full_match(text, _DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$4-$3-$1"),
    )
    return year_first.try_cast("date")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, trimming spaces for non-string types; return null if invalid."""
    if data_type == "date":
        return parse_date(text)
    if data_type in ("int", "bigint"):
        text = when(_is_full_match(text, _INTEGER_PATTERN), text)
    elif data_type.startswith("decimal"):
        text = when(_is_full_match(text, _NUMBER_PATTERN), text)
    return text.try_cast(data_type)


def replace_placeholders(
    text: Column, placeholders: tuple[str, ...], replacement: str | None
) -> Column:
    """Replace values that exactly match one of ``placeholders``; substrings are not replaced."""
    return when(text.isin(*placeholders), replacement).otherwise(text)


def normalize_code(text: Column) -> Column:
    """Normalize a numeric code to its integer part (``643.0`` to ``643``, ``036`` to ``36``).

    Uses string operations, so long codes cannot overflow. Returns null for non-numeric text.
    """
    digits = regexp_extract(text, "0*([0-9]+)", 1)
    sign = when(text.contains("-") & (digits != "0"), "-").otherwise("")
    return when(_is_full_match(text, _NUMBER_PATTERN), concat(sign, digits))
