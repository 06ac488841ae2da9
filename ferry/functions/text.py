"""Text columns: UTF-8 decoding, token splitting, integer cleaning, buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder-name patterns of the time-bucketed sinks: hourly Parquet folders and
# the default hourly folders of the rolling text sink.
PARQUET_BUCKET_PATTERN = "yyyyMMddHH"
TEXT_BUCKET_PATTERN = "yyyy-MM-dd--HH"
MINUTE_BUCKET_PATTERN = "yyyy-MM-dd-HH-mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value) -> Column:
    """Bytes as UTF-8 text, each maximal ill-formed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def split_keep_empty(text, sep: str) -> Column:
    """Split at every ``sep`` keeping empty tokens; a null text stays null.

    ``sep`` is a regular expression, as in Java's ``String.split``; the
    single characters used here (``:`` and ``,``) match themselves.
    """
    return F.split(_col(text), sep, -1)


def strip_one_cr(line) -> Column:
    """Drop one CR at the very end of a line (the CR of a CR LF pair)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def lines_of(text) -> Column:
    """Array of a text's lines: cut at each LF, together with one CR before it.

    A final line without LF counts and keeps its CR, a final LF does not start
    an empty line, and an empty text has no lines.
    """
    parts = F.split(_col(text), "\r?\n", -1)
    return F.when(F.try_element_at(parts, F.lit(-1)) == F.lit(""),
                  F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))).otherwise(parts)


def int_or_zero(text) -> Column:
    """32-bit integer value of an optionally signed run of ASCII digits, else 0.

    Spaces, fractions, letters, empty text, overflow and null all give 0.
    """
    c = _col(text)
    plain = c.rlike(r"\A[+-]?[0-9]+\z")
    return F.coalesce(F.when(plain, c.try_cast("int")), F.lit(0))


def hour_bucket(ts, pattern: str = PARQUET_BUCKET_PATTERN) -> Column:
    """Folder name of a timestamp's hour, formatted in the session time zone (UTC)."""
    return F.date_format(_col(ts), pattern)
