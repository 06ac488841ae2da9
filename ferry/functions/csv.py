"""CSV records held in one text value, parsed with built-in expressions.

Fields are separated by ``,``; a field may be wrapped in double quotes, which
protect commas, and ``""`` inside quotes stands for one quote; spaces and tabs
around a field are dropped; an empty unquoted field is null.  Everything runs
as JVM expressions inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive loops never step back, so a field of any length takes one pass and no stack.
_FIELD = r'[ \t]*+(?:"(?:[^"]++|"")*+"|[^,"]*+)[ \t]*+'
WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
PLAIN_INT = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_break(text) -> Column:
    """Drop one trailing line break (LF or CR LF)."""
    return F.regexp_replace(_col(text), r"\r?\n\z", "")


def csv_fields(line) -> Column:
    """Raw fields of a CSV line, or null when the line is not well-formed CSV."""
    c = _col(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(f",({_FIELD})"), F.lit(1))
    return F.when(c.rlike(WELL_FORMED), fields)


def field_value(raw) -> Column:
    """Field text with surrounding spaces dropped and quotes removed; an empty
    unquoted field gives null."""
    t = F.regexp_replace(_col(raw), r"\A[ \t]+|[ \t]+\z", "")
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    return F.when(quoted, inner).when(t == "", F.lit(None).cast("string")).otherwise(t)


def strict_integer(text, type_name: str) -> Column:
    """Integer of ``type_name`` for an optionally signed run of ASCII digits
    that fits the type, else null."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INT), c.try_cast(type_name))


def is_strict_integer(text, type_name: str) -> Column:
    """True when ``text`` is null or a plain integer that fits ``type_name``."""
    c = _col(text)
    return c.isNull() | strict_integer(c, type_name).isNotNull()


# A well-formed record of two integer-or-empty fields.  Each field may be
# wrapped in quotes (the back-reference demands the closing one) and padded
# with spaces or tabs; group 2 is the first field's digits, group 4 the second's.
_INT_FIELD = r'[ \t]*("?)([+-]?[0-9]+)?\{q}[ \t]*'
TWO_INT_FIELDS = r"\A" + _INT_FIELD.format(q=1) + "," + _INT_FIELD.format(q=3) + r"\z"


def two_int_fields(text, type_name: str = "bigint") -> tuple[Column, Column, Column]:
    """``(first, second, malformed)`` for a two-field record of integers.

    An empty text gives two nulls and is well formed; another field count, a
    field that is not an optionally signed integer, or one beyond the type's
    range makes the record malformed (both values null).  One regular
    expression decides the shape, so the parse is a handful of expressions.
    """
    c = _col(text)
    shaped = c.rlike(TWO_INT_FIELDS)
    raw1 = F.regexp_extract(c, TWO_INT_FIELDS, 2)
    raw2 = F.regexp_extract(c, TWO_INT_FIELDS, 4)
    v1 = F.when(raw1 != "", raw1.try_cast(type_name))
    v2 = F.when(raw2 != "", raw2.try_cast(type_name))
    ok = (c == "") | (shaped & ((raw1 == "") | v1.isNotNull()) & ((raw2 == "") | v2.isNotNull()))
    return F.when(ok, v1), F.when(ok, v2), ~ok
