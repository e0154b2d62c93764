"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
# Spark's plain trim() only removes the ASCII space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Distributor placeholder that means "no distributor" (compared case-sensitively).
MISSING_DISTRIBUTOR = "N/A"
UNKNOWN_NAME = "Unknown"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (a character-set trim, no regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or empty after stripping whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_unicode(c) == "")


def clean_distributor(col: Column | str) -> Column:
    """Stripped distributor name; '' and exactly 'N/A' become NULL ('n/a' stays)."""
    stripped = strip_unicode(col)
    return F.when((stripped == "") | (stripped == MISSING_DISTRIBUTOR), F.lit(None).cast("string")).otherwise(stripped)


def distributor_label(cleaned: Column | str) -> Column:
    """Display name of a cleaned distributor: NULL is shown as 'Unknown'."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.coalesce(c, F.lit(UNKNOWN_NAME))
