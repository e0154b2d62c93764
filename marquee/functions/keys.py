"""Deterministic 64-bit keys.

A key is the first 16 hex digits of the MD5 of the compact JSON text of a
named struct, read as a signed two's-complement 64-bit integer. NULL fields
are written as JSON null, so NULL inputs still give a non-NULL key and the
position of a NULL changes the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def key_json(**fields: Column) -> Column:
    """Compact JSON of the named fields in the given order, nulls kept."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), _JSON_OPTIONS)


def surrogate_key(**fields: Column) -> Column:
    """Signed 64-bit key of the named fields (see module docstring)."""
    digest = F.md5(F.encode(key_json(**fields), "UTF-8"))
    # conv with a negative target base reads the 64 bits as a signed number.
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint")


def movie_key(title: Column, first_revenue_date: Column, first_distributor: Column) -> Column:
    """Identity key of a title: its text, first revenue date and raw first distributor."""
    return surrogate_key(title=title, first_revenue_date=first_revenue_date, first_distributor=first_distributor)


def distributor_key(cleaned_distributor: Column) -> Column:
    """Key of a cleaned distributor name (NULL hashes as JSON null)."""
    return surrogate_key(distributor=cleaned_distributor)
