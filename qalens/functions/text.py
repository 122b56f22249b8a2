"""String expressions with the semantics of plain Python string handling.

Spark's ``trim`` only removes spaces, and Java's ``\\s`` is ASCII unless the
UNICODE flag is set, so white space is spelled out here as the full set of
characters that Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() treats as white space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip(col: Column | str) -> Column:
    """Remove white space at both ends, as ``str.strip()`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip(c) == F.lit(""))


def clean_line_array(text: Column) -> Column:
    """Split on newline, strip every piece and keep the non-empty ones, in order."""
    return F.filter(F.transform(F.split(text, "\n"), lambda s: strip(s)),
                    lambda s: s != F.lit(""))


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(col, 256)
