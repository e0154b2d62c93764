"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from marquee.functions.keys import surrogate_key
from marquee.functions.text import clean_distributor, is_blank, strip_unicode

__all__ = ["surrogate_key", "clean_distributor", "is_blank", "strip_unicode"]
