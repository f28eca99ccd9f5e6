"""Small column helpers for the tables' notion of an unknown value.

Strings use both NULL and '' for "unknown"; these helpers keep the two
treated alike wherever a value is tested or chosen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Go-style whitespace trimming removes at either end.
WHITESPACE_CLASS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL or ''."""
    c = col_(c)
    return c.isNull() | (c == "")


def has_text(c: Column | str) -> Column:
    """Neither NULL nor ''."""
    c = col_(c)
    return c.isNotNull() & (c != "")


def nonblank(c: Column | str) -> Column:
    """The value, or NULL when it is ''."""
    return F.nullif(col_(c), F.lit(""))


def or_empty(c: Column | str) -> Column:
    """The value, or '' when it is NULL."""
    return F.coalesce(col_(c), F.lit(""))


def first_text(*cols: Column | str) -> Column:
    """The first argument that is neither NULL nor '', else ''."""
    return F.coalesce(*[nonblank(c) for c in cols], F.lit(""))


def fill_empty(current: Column | str, patch: Column | str) -> Column:
    """Keep a non-empty current value; otherwise take a non-empty patch; otherwise keep current."""
    current, patch = col_(current), col_(patch)
    return F.when(has_text(current), current).when(has_text(patch), patch).otherwise(current)


def trim_space(c: Column | str) -> Column:
    """Trim all Unicode white space (tabs, newlines, no-break spaces) from both ends."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(col_(c), pattern, "")


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def ts(value) -> Column:
    """A timestamp literal from an aware datetime."""
    return F.lit(value).cast("timestamp")
