"""Quality rules whose cutoffs are certified on labelled documents, in DataFrame functions only.

Fixed base rules reject very short and very repetitive documents.  For the
other rules (share of symbols, of repeated lines and of repeated words) each
language gets its own cutoff.  A cutoff may be used only if an exact binomial
test on the labelled good documents shows that it rejects less than its share
of the allowed rate.  The risk of error is divided by the number of languages
and rules.  Within a rule the cutoffs are tested from the highest down; as lower
ones reject more, those that pass are the ones above the first failure, and
such a fixed order needs no further correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Good documents that may be rejected in a language, and the risk that this limit does not hold.
FALSE_REJECTION = 0.01
RISK = 0.05
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)
#: Measures that have cutoffs, each a share of the document.
SHARES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

# The row number keeps the optimiser from copying these expressions into later filters, where
# they would run once for each use and, inside lambda functions, once for each word.
_MEASURES = """named_struct(
    'row', monotonically_increasing_id(),
    'n_words', size({words}),
    'word_chars', char_length(array_join({words}, '')),
    'n_symbols', regexp_count({text}, '[#*$%&|<>]'),
    'n_lines', size({lines}),
    'n_dup_lines', size({lines}) - size(array_distinct({lines})),
    'n_repeat_words', if({places} is null, 0, aggregate({places}, named_struct('last', -3L, 'n', 0L),
        (so_far, at) -> named_struct('last', at, 'n', so_far.n + least(3L, at - so_far.last)), so_far -> so_far.n)))"""


def _unused(df: DataFrame, *names: str) -> list[str]:
    taken = {c.lower() for c in df.columns}
    prefix = "_"
    while any(prefix + n in taken for n in names):
        prefix += "_"
    return [prefix + n for n in names]


def with_measures(docs: DataFrame, text_column: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct of measures of the whole text, and that column's name.

    Words are separated by ASCII white space.  Repeated words are those in runs
    of three words that occur twice or more, the first occurrence included.  To
    find them, each run's hash and place are packed into one number and sorted,
    so that equal runs become neighbours.
    """
    words, lines, runs, mask, packed, places, measures, text = _unused(
        docs, "words", "lines", "runs", "mask", "packed", "places", "measures", "text")
    same = f"{runs}[int({packed}[at] & {mask})] <=> get({runs}, int(get({packed}, at {{step}}) & {mask}))"
    measured = (
        docs.withColumn(text, F.coalesce(F.col(text_column), F.lit("")))
        .withColumn(words, F.expr(rf"filter(split({text}, '[\\x20\\x09-\\x0D]+'), word -> word != '')"))
        .withColumn(lines, F.expr(rf"filter(split({text}, '\\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn(runs, F.expr(
            f"if(size({words}) < 3, array(), transform(sequence(0, size({words}) - 3), at -> xxhash64({words}[at], {words}[at + 1], {words}[at + 2])))"))
        .withColumn(mask, F.expr(f"shiftleft(1L, length(bin(size({runs})))) - 1"))  # the bits that hold a place
        .withColumn(packed, F.expr(
            f"if(size(array_distinct({runs})) = size({runs}), null, sort_array(transform({runs}, (run, at) -> (run & ~{mask}) | at)))"))
        .withColumn(places, F.expr(
            f"sort_array(transform(filter({packed}, (x, at) -> {same.format(step='- 1')} or {same.format(step='+ 1')}), x -> x & {mask}))"))
        .withColumn(measures, F.expr(_MEASURES.format(words=words, lines=lines, places=places, text=text)))
    )
    return measured.drop(words, lines, runs, mask, packed, places, text), measures


def base_failed(measures: str) -> Column:
    """Fewer than 50 words, or more than half of the words repeated."""
    return F.expr(f"{measures}.n_words < 50 or 100 * {measures}.n_repeat_words > 50 * {measures}.n_words")


def binomial_tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n * p, else 1: the largest term from logarithms, the others by their ratios."""
    log_term = (f"aggregate(if({k} = 0, array(0D), transform(sequence(1L, {k}), i -> ln(({n} - {k} + i) / i))), 0D, (s, x) -> s + x)"
                f" + {k} * ln({p}D) + ({n} - {k}) * ln(1 - {p}D)")
    ratios = (f"if({k} = 0, 1D, aggregate(sequence({k}, 1L, -1L), named_struct('term', 1D, 'sum', 1D), (s, i) -> named_struct("
              f"'term', s.term * i / ({n} - i + 1) * (1 - {p}D) / {p}D, 'sum', s.sum + s.term * i / ({n} - i + 1) * (1 - {p}D) / {p}D), s -> s.sum))")
    return F.expr(f"if({k} >= {n} * {p}D, 1D, exp({log_term}) * {ratios})")


def certified_cutoffs(labelled: DataFrame, measures: str, stratum: str, quality: str,
                      false_rejection: float = FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """(stratum, cutoffs): a map from rule to cutoff for each stratum of the labelled documents.

    Of the cutoffs that pass the test, the one that rejects most poor documents
    is used, the highest of equals, and only if it rejects more poor documents than good ones.
    """
    shares = F.array(*[F.struct(F.lit(rule).alias("rule"), F.expr(
        _of(measures, share)).alias("share")) for rule, share in SHARES.items()])
    tried = (labelled.where(~base_failed(measures)).select(F.col(stratum).alias("stratum"), F.col(quality).alias("quality"), F.explode(shares).alias("s"))
             .select("stratum", "quality", "s.*", F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff")))
    rejected = F.col("share") > F.col("cutoff")
    counted = tried.groupBy("stratum", "rule", "cutoff").agg(
        F.count_if(F.col("quality") == 1).alias("n_good"), F.count_if((F.col("quality") == 1) & rejected).alias("good_rejected"),
        F.count_if((F.col("quality") == 0) & rejected).alias("poor_rejected"))
    tests = counted.agg(F.count_distinct("stratum", "rule").alias("n_tests"))
    passed = counted.crossJoin(F.broadcast(tests)).where(  # one row
        (binomial_tail("good_rejected", "n_good", false_rejection / len(SHARES)) <= risk / F.col("n_tests"))
        & (F.col("poor_rejected") > F.col("good_rejected")))
    best = passed.groupBy("stratum", "rule").agg(F.max(F.struct("poor_rejected", "cutoff"))["cutoff"].alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def _of(measures: str, share: str) -> str:
    for name in ("n_symbols", "word_chars", "n_dup_lines", "n_lines", "n_repeat_words", "n_words"):
        share = share.replace(name, f"{measures}.{name}")
    return share


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang",
          quality_column: str = "quality", false_rejection: float = FALSE_REJECTION, risk: float = RISK) -> tuple[DataFrame, str, str]:
    """``docs`` with two more columns, whose names follow: the measures, and whether the document is kept.

    ``labels`` has a quality of 1 (good) or 0 for some ids; a repeated id counts
    with its lowest.  A null text has no words and fails the base rules.  Null
    strata are one stratum, and a stratum without enough labels has no cutoffs,
    so only the base rules reject there.
    """
    graded = labels.groupBy(F.col(id_column).alias("_label_id")).agg(F.min(quality_column).alias("_quality"))
    holdout = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(stratum_column), F.lit("")).alias("_stratum"), F.col(text_column).alias("_text"))
    holdout, measures = with_measures(holdout, "_text")  # before the join, which then moves no texts
    holdout = holdout.drop("_text").join(graded, F.col("_id") == F.col("_label_id"))
    cutoffs = certified_cutoffs(holdout, measures, "_stratum", "_quality", false_rejection, risk)

    measured, measures = with_measures(docs, text_column)
    stratum, limits, kept = _unused(measured, "stratum", "limits", "kept")
    cutoffs = cutoffs.select(F.col("stratum").alias(stratum), F.col("cutoffs").alias(limits))
    # A row for each stratum with enough labelled documents to certify a cutoff.
    joined = measured.withColumn(stratum, F.coalesce(F.col(stratum_column), F.lit(""))).join(cutoffs, stratum, "left")
    fine = ~base_failed(measures)
    for rule, share in SHARES.items():
        fine &= F.expr(f"not coalesce({_of(measures, share)} > {limits}['{rule}'], false)")
    return joined.withColumn(kept, fine).drop(stratum, limits), measures, kept


def kept_documents(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that all rules keep, with their own columns."""
    judged, _, kept = judge(docs, labels, **columns)
    return judged.where(F.col(kept)).select(docs.columns)
