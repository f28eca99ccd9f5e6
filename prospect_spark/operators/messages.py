"""Digest text: lead cards, whole digests and byte-limited message parts.

Everything is a column expression over a table of leads or messages, so a
day's digests for many recipients are rendered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import has_text
from prospect_spark.operators.ordering import with_sequence

# Digest layout, in Polish for the sales team.  Optional lines are left out when their value is missing.
HEADER = "Nowe firmy do kontaktu, "
VERIFIED_COUNT = "Potwierdzone firmy: "
UNVERIFIED_COUNT = "; do sprawdzenia: "
RULE = "-----"
VERIFIED_TITLE = "FIRMY POTWIERDZONE W REJESTRZE"
UNVERIFIED_TITLE = "FIRMY DO SPRAWDZENIA"
FOOTER = "Wczytane oferty: cbop %d, olx %d. Wydatki na zapytania dzisiaj: %.2f z %.2f PLN.\n"
WARNING = "Uwaga: "
INDENT = "  - "
VERIFIED_CARD_LINES = [
    # (label, view column, always printed)
    ("siedziba: ", "location", False),
    ("praca w: ", "work_location", False),
    ("stanowiska: ", "_positions", True),
    ("numer podatkowy: ", "nip", True),
    ("osoba: ", "contact_person", False),
    ("telefon: ", "phone", False),
    ("e-mail: ", "email", False),
    ("strona: ", "website", False),
    ("forma prawna: ", "legal_form", False),
    ("liczba pracowników: ", "employment", False),
    ("kapitał zakładowy: ", "share_capital", False),
    ("branża: ", "pkd", False),
    ("data rejestracji: ", "registered_since", False),
    ("ocena: ", "_score", False),
]
UNVERIFIED_CARD_LINES = [("telefon: ", "phone"), ("e-mail: ", "email"), ("ogłoszenie: ", "url")]


def _line(label: str, value: Column, always: bool = False) -> Column:
    text = F.concat(F.lit(INDENT + label), value, F.lit("\n"))
    return text if always else F.when(has_text(value), text).otherwise(F.lit(""))


def verified_card(view: DataFrame) -> Column:
    lines = [F.concat(F.col("ordinal").cast("string"), F.lit(". "), F.col("company"), F.lit("\n"))]
    for label, col, always in VERIFIED_CARD_LINES:
        lines.append(_line(label, F.col(col), always))
    lines.append(F.lit("\n"))
    return F.concat(*lines)


def unverified_card(view: DataFrame) -> Column:
    head = F.concat(
        F.col("ordinal").cast("string"), F.lit(". "), F.col("company"), F.lit(": "),
        F.col("_positions"),
        F.when(has_text("location"), F.concat(F.lit(", "), F.col("location"))).otherwise(F.lit("")),
        F.lit("\n"),
    )
    return F.concat(head, *[_line(label, F.col(col)) for label, col in UNVERIFIED_CARD_LINES])


def render_lead_cards(numbered: DataFrame) -> DataFrame:
    """One card per routed, numbered lead (``section``, ``ordinal`` and lead-view columns)."""
    staged = numbered.withColumn(
        "_positions", F.array_join(F.coalesce(F.col("positions"), F.array().cast("array<string>")), "; ")
    ).withColumn("_score", F.col("score").cast("string"))
    card = F.when(F.col("section") == "verified", verified_card(staged)).when(
        F.col("section") == "unverified", unverified_card(staged)
    )
    return staged.withColumn("card", card).drop("_positions", "_score")


def assemble_digests(cards: DataFrame, summary: DataFrame, page_size: int = 500) -> DataFrame:
    """Digest texts per (digest_key, page).

    ``cards``: digest_key, section, ordinal, card (dropped leads have no card).
    ``summary``: digest_key, date, cbop, olx, spent, cap, warnings (array of text).
    Cards of one key are paged by ordinal so that no text grows without bound;
    every page repeats the header counts and the footer.
    """
    shown = cards.where(F.col("section").isin("verified", "unverified"))
    shown = shown.withColumn("page", F.floor((F.col("ordinal") - 1) / page_size).cast("bigint"))
    counts = shown.groupBy("digest_key").agg(
        F.count_if(F.col("section") == "verified").alias("n_verified"),
        F.count_if(F.col("section") == "unverified").alias("n_unverified"),
    )
    sections = shown.groupBy("digest_key", "page").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("section") == "verified", F.struct("ordinal", "card")))),
                lambda x: x.getField("card"),
            ), "",
        ).alias("verified_text"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("section") == "unverified", F.struct("ordinal", "card")))),
                lambda x: x.getField("card"),
            ), "",
        ).alias("unverified_text"),
    )
    # A key with no shown lead still gets one page with the header and footer.
    pages = summary.select("digest_key").join(sections, "digest_key", "left").withColumn(
        "page", F.coalesce(F.col("page"), F.lit(0)).cast("bigint")
    )
    rows = pages.join(summary, "digest_key").join(counts, "digest_key", "left")
    n_v = F.coalesce(F.col("n_verified"), F.lit(0))
    n_u = F.coalesce(F.col("n_unverified"), F.lit(0))
    v_text = F.coalesce(F.col("verified_text"), F.lit(""))
    u_text = F.coalesce(F.col("unverified_text"), F.lit(""))
    header = F.concat(
        F.lit(HEADER), F.col("date"), F.lit("\n"),
        F.lit(VERIFIED_COUNT), n_v.cast("string"), F.lit(UNVERIFIED_COUNT), n_u.cast("string"), F.lit("\n"),
    )
    v_block = F.when(v_text != "", F.concat(F.lit(f"\n{RULE}\n{VERIFIED_TITLE}\n{RULE}\n\n"), v_text)).otherwise(F.lit(""))
    u_block = F.when(u_text != "", F.concat(F.lit(f"{RULE}\n{UNVERIFIED_TITLE}\n{RULE}\n\n"), u_text, F.lit("\n"))).otherwise(F.lit(""))
    footer = F.concat(
        F.format_string(
            FOOTER,
            F.col("cbop"), F.col("olx"), F.col("spent").cast("double"), F.col("cap").cast("double"),
        ),
        F.array_join(F.transform(F.coalesce(F.col("warnings"), F.array().cast("array<string>")), lambda w: F.concat(F.lit(WARNING), w, F.lit("\n"))), ""),
    )
    return rows.select("digest_key", "page", F.concat(header, v_block, u_block, footer).alias("text"))


def rejection_pages(rejected: DataFrame, digest_key: str, first_page: int, page_size: int = 500) -> DataFrame:
    """Further digest pages that list rejected feed files with their faults.

    ``rejected``: feed_file, warning.  Pages count on from ``first_page`` and
    hold ``page_size`` lines each; without a rejected file there is none.
    """
    numbered = with_sequence(rejected, ["feed_file"], "_n")
    paged = numbered.withColumn("page", (F.floor((F.col("_n") - 1) / page_size) + first_page).cast("bigint"))
    lines = F.transform(F.array_sort(F.collect_list(F.struct("_n", "warning"))), lambda x: F.concat(F.lit(WARNING), x["warning"], F.lit("\n")))
    return paged.groupBy("page").agg(F.concat(F.lit(f"{HEADER}{digest_key}\n"), F.array_join(lines, "")).alias("text")).select(
        F.lit(digest_key).alias("digest_key"), "page", "text"
    )


# --- splitting into message parts ------------------------------------------------------

PREFIX_RESERVE = 12  # room for a "(i/n)\n" prefix up to "(999/999)\n"


def _continuation(bytes_col: str, pos: str) -> str:
    # True when the byte at 0-based position ``pos`` is a UTF-8 continuation byte (10xxxxxx).
    return f"(cast(conv(hex(substring({bytes_col}, {pos} + 1, 1)), 16, 10) as int) between 128 and 191)"


def split_messages(messages: DataFrame, text_col: str = "text", max_bytes: int = 4000) -> DataFrame:
    """Split each message into numbered parts of at most ``max_bytes`` UTF-8 bytes.

    A message within the limit is one part, unchanged.  Otherwise each cut lies
    ``max_bytes - 12`` bytes after the previous one, moved back to the start of
    a character, and every part gets an ``(i/n)`` line in front.  Adds ``part``,
    ``parts`` and replaces ``text_col`` with the part's text.
    """
    chunk = max_bytes - PREFIX_RESERVE if max_bytes - PREFIX_RESERVE >= 1 else max_bytes
    b = "_bytes"
    staged = messages.where(F.col(text_col).isNotNull()).withColumn(b, F.encode(F.col(text_col), "UTF-8")).withColumn("_len", F.octet_length(F.col(b)))
    c = f"(element_at(acc, -1) + {chunk})"
    back = (
        f"(CASE WHEN {_continuation(b, c)} THEN "
        f"(CASE WHEN {_continuation(b, c + ' - 1')} THEN "
        f"(CASE WHEN {_continuation(b, c + ' - 2')} THEN 3 ELSE 2 END) ELSE 1 END) ELSE 0 END)"
    )
    cut = f"(CASE WHEN {c} - {back} <= element_at(acc, -1) THEN {c} ELSE {c} - {back} END)"
    starts = F.expr(
        f"aggregate(sequence(1, cast(_len / {max(chunk - 3, 1)} as int) + 2), array(0), "
        f"(acc, i) -> CASE WHEN _len - element_at(acc, -1) <= {chunk} THEN acc "
        f"ELSE concat(acc, array({cut})) END)"
    )
    staged = staged.withColumn("_starts", F.when(F.col("_len") <= max_bytes, F.array(F.lit(0))).otherwise(starts))
    staged = staged.withColumn("parts", F.size("_starts").cast("bigint"))
    end = lambda i: F.coalesce(F.try_element_at(F.col("_starts"), i + 2), F.col("_len"))
    pieces = F.transform("_starts", lambda start, i: F.decode(F.substring(F.col(b), start + 1, end(i) - start), "UTF-8"))
    staged = staged.withColumn("_pieces", F.when(F.col("parts") == 1, F.array(text_col)).otherwise(pieces))
    # Every message has a piece.  The outer form keeps Spark from checking that by a filter, which would encode the text anew for each cut.
    exploded = staged.drop(text_col, b, "_len", "_starts").select("*", F.posexplode_outer("_pieces").alias("_i", "_piece"))
    number = F.col("_i") + 1
    text = F.when(F.col("parts") == 1, F.col("_piece")).otherwise(
        F.concat(F.lit("("), number.cast("string"), F.lit("/"), F.col("parts").cast("string"), F.lit(")\n"), F.col("_piece"))
    )
    return exploded.select(*(text.alias(c) if c == text_col else c for c in messages.columns), "parts", number.cast("bigint").alias("part"))
