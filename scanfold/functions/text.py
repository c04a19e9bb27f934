"""Text clean-up expressions shared by every scanner's normalization.

All helpers return native Column expressions so they stay inside whole-stage
codegen; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: the set Python's str.strip() and Java's
# (?U)\s agree on, as a plain string for trim(), which strips them without
# a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (tabs, ideographic space, NBSP, ...) at both ends.

    Plain trim() removes only spaces, which leaves the padding that scanner
    exports carry around risk levels and headers. Trimming by a character
    set touches only the ends of the text, so long texts cost nothing extra.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def trim_header(c: Column | str) -> Column:
    """Trim white space and byte-order marks, then lower-case a header cell."""
    return F.lower(F.trim(_col(c), F.lit(WHITE_SPACE_CHARS + BOM)))




def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty or white-space-only values turned into null."""
    t = utrim(c)
    return F.when(t != "", t)


def blank_or_na_to_null(c: Column | str) -> Column:
    """Like blank_to_null, but also treats 'N/A' (any case) as missing."""
    t = utrim(c)
    return F.when((t != "") & (F.lower(t) != "n/a"), t)


def normalize_plugin_id(c: Column | str) -> Column:
    """Plugin id as a join key: trimmed, a trailing '.0' removed, blank is null.

    Workbook round trips turn the numeric id 10028 into '10028.0'.
    """
    t = F.regexp_replace(utrim(c), r"\.0$", "")
    return F.when(t != "", t)


def file_name(path: Column | str) -> Column:
    """Last '/' segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def source_label(scanner: Column | str, path: Column | str) -> Column:
    """Report 'source' value: scanner name, ':', and the file name."""
    scanner_col = F.lit(scanner) if isinstance(scanner, str) else scanner
    return F.concat(scanner_col, F.lit(":"), file_name(path))
