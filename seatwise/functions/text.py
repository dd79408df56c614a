"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters treated as white space when trimming: the Unicode White_Space set
# plus the ASCII separators 0x1C-0x1F, i.e. exactly what Python's str.strip()
# removes.  Spark's trim() only removes the ASCII space unless told otherwise.
UNICODE_SPACES = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL and
    inner text and case are kept."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_SPACES))


def is_blank(c: str | Column) -> Column:
    """True when a non-null string is empty after trimming."""
    return trim_unicode(c) == F.lit("")


def format_code(number: str | Column, prefix: str, width: int = 3) -> Column:
    """Prefix plus a zero-padded number ("CUR" and 7 give "CUR007"); numbers
    wider than `width` keep all their digits."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(number).cast("long")))
