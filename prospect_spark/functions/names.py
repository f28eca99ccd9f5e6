"""Company-name matching key.

Two spellings of one employer ("STALMET spółka z ograniczoną odpowiedzialnością",
"Stalmet Sp. z o.o.") must meet on one key, while two different firms must not.
The key is: lower case, Polish letters folded to ASCII, every run of other
characters collapsed to one space, then trailing legal-form words removed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Polish lower-case letters and their ASCII foldings, position by position.
POLISH_LETTERS = "ąćęłńóśźż"
ASCII_LETTERS = "acelnoszz"

# Legal-form suffixes after folding, removed as whole trailing words.  The order
# matters: one pass walks the list once, and passes repeat until nothing changes.
LEGAL_SUFFIXES = (
    "spolka z ograniczona odpowiedzialnoscia spolka komandytowa",
    "spolka z ograniczona odpowiedzialnoscia",
    "spolka komandytowo akcyjna",
    "spolka komandytowa",
    "spolka akcyjna",
    "spolka jawna",
    "spolka cywilna",
    "sp z o o sp k",
    "sp z o o",
    "sp k",
    "sp j",
    "s c",
    "s a",
    "z o o",
)


def _suffix_walk_pattern(suffixes: tuple[str, ...]) -> str:
    # On the reversed name (plus one trailing space) a trailing suffix becomes a
    # leading "xiffus " token.  One optional group per suffix, in list order, is
    # one pass of the walk; the outer star repeats passes until one removes nothing.
    groups = "".join(f"(?:{re.escape(s[::-1])} )?" for s in suffixes)
    return f"^(?:{groups})*"


SUFFIX_WALK = _suffix_walk_pattern(LEGAL_SUFFIXES)


def folded(name: Column) -> Column:
    """Lower-cased, Polish-folded name with non-alphanumeric runs collapsed; no suffix removal."""
    lowered = F.lower(F.replace(name, F.lit("İ"), F.lit("i")))
    ascii_ = F.translate(lowered, POLISH_LETTERS, ASCII_LETTERS)
    return F.trim(F.regexp_replace(ascii_, r"[^a-z0-9]+", " "))


def normalized_name(name: Column) -> Column:
    """The matching key of a company name; NULL stays NULL and the key may be ''."""
    reversed_ = F.concat(F.reverse(folded(name)), F.lit(" "))
    stripped = F.regexp_replace(reversed_, SUFFIX_WALK, "")
    return F.trim(F.reverse(stripped))


def normalize_names(df: DataFrame, name_col: str = "company_name") -> DataFrame:
    """One row per distinct non-NULL name with its matching key."""
    names = df.select(F.col(name_col).alias("company_name")).where(F.col("company_name").isNotNull())
    return names.distinct().withColumn("normalized_name", normalized_name(F.col("company_name")))


def name_key_sql(column: str) -> str:
    """The matching key of ``column`` as a DuckDB SQL expression (for the equivalent SQL used in tests)."""
    walk = SUFFIX_WALK.replace("'", "''")
    return (
        f"trim(reverse(regexp_replace(reverse(trim(regexp_replace(translate(lower(replace({column}, 'İ', 'i')), "
        f"'{POLISH_LETTERS}', '{ASCII_LETTERS}'), '[^a-z0-9]+', ' ', 'g'))) || ' ', '{walk}', '')))"
    )


# Equivalent SQL (DuckDB): the matching key of every distinct landed company name.
NAME_KEYS_SQL = (
    f"SELECT company_name, {name_key_sql('company_name')} AS normalized_name "
    "FROM (SELECT DISTINCT company_name FROM feed_offers WHERE company_name IS NOT NULL)"
)
