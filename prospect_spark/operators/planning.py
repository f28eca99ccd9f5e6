"""What other settings would do: lead policies replayed on past offers, and the backlog of lookups under daily caps."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospect_spark.functions.values import or_empty
from prospect_spark.operators.ordering import with_running_sum
from prospect_spark.schemas import MONEY
from prospect_spark.session import cut_lineage


def past_leads(stored: DataFrame, companies: DataFrame, first_run: date, last_run: date, excluded: tuple[str, ...]) -> DataFrame:
    """(company_id, verified, run, score): the leads of one run a day at midnight UTC, numbered by day.

    A run takes the offers ingested since the run before, the first one all
    earlier offers.  The score is the highest of them, NULL if none has one.
    """
    day = F.to_date("ingested_at")
    run = F.datediff(F.when(F.col("ingested_at") == day.cast("timestamp"), day).otherwise(F.date_add(day, 1)), F.lit(first_run))
    offers = stored.where(F.col("company_id").isNotNull()).select("company_id", F.greatest(run, F.lit(0)).alias("run"), "score")
    # Offers of a busy employer are reduced to a row a day before they are joined.
    daily = offers.where(F.col("run") <= (last_run - first_run).days).groupBy("company_id", "run").agg(F.max("score").alias("score"))
    industry = F.replace(or_empty("pkd_main"), F.lit("."), F.lit(""))
    kept = companies.where(~F.substring(industry, 1, 2).isin(*excluded))
    return daily.join(kept.select(F.col("id").alias("company_id"), (F.col("nip_status") == "verified").alias("verified")), "company_id")


def lead_policy_replay(
    stored: DataFrame, companies: DataFrame, thresholds: list[int], suppression_days: list[int],
    first_run: date, last_run: date, excluded: tuple[str, ...],
) -> DataFrame:
    """One row per policy (score threshold and suppression period): its leads by outcome, and the companies it reached.

    A company's leads are gone through in order, as a delivery suppresses later
    ones: they are at most one a day, so the list stays short.
    """
    leads = past_leads(stored, companies, first_run, last_run, excluded)
    by_company = leads.groupBy("company_id", "verified").agg(F.array_sort(F.collect_list(F.struct("run", "score"))).alias("leads"))
    policies = by_company.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds)))).withColumn(
        "days", F.explode(F.array(*map(F.lit, suppression_days))))
    start = F.struct(F.lit(None).cast("int").alias("last"), *[F.lit(0).alias(c) for c in ("delivered", "suppressed", "unqualified")])

    def step(state, lead):
        suppressed = F.coalesce(lead["run"] - state["last"] < F.col("days"), F.lit(False))
        passes = lead["score"].isNull() | (lead["score"] >= F.col("threshold")) | ~F.col("verified")
        delivered = ~suppressed & passes
        return F.struct(
            F.when(delivered, lead["run"]).otherwise(state["last"]).alias("last"), (state["delivered"] + delivered.cast("int")).alias("delivered"),
            (state["suppressed"] + suppressed.cast("int")).alias("suppressed"), (state["unqualified"] + (~suppressed & ~passes).cast("int")).alias("unqualified"))

    ended = policies.select("threshold", "days", F.size("leads").alias("leads"), F.aggregate("leads", start, step).alias("r"))
    return ended.groupBy(F.col("threshold").cast("bigint").alias("threshold"), F.col("days").cast("bigint").alias("days")).agg(
        F.sum("leads").alias("leads"), *[F.sum(f"r.{c}").alias(c) for c in ("delivered", "suppressed", "unqualified")],
        F.count_if(F.col("r.delivered") > 0).alias("companies"))


def resolution_calendar(
    backlog: DataFrame, billed: DataFrame, caps: list[Decimal], price: Decimal, reserve: Decimal, most_rows: int, first_day: date,
) -> DataFrame:
    """How the backlog spreads over days when each day has a spending cap: one row per cap and day.

    ``backlog``: id, seq (1, 2, ... in the order of resolution).  ``billed``:
    company_id, paid_rows (at most ``most_rows``).  A day takes companies while
    its cost so far plus ``reserve`` is within the cap.

    A day is known by the rows paid before it.  Where the day after each possible
    day starts is worked out for all of them at once; then the number of known
    days doubles in each round, so a year takes nine rounds.
    """
    rows = backlog.join(billed.select(F.col("company_id").alias("id"), "paid_rows"), "id", "left").select(
        "seq", F.coalesce("paid_rows", F.lit(0)).cast("bigint").alias("paid_rows"))
    before = with_running_sum(rows, ["seq"], "paid_rows", "before")
    places = cut_lineage(before.groupBy("before").agg(F.count(F.lit(1)).alias("companies"), F.sum("paid_rows").alias("paid_rows"), F.max("seq").alias("last")))
    total = places.agg(F.max("last").alias("n"), F.max("before").alias("end")).first()
    budgets = [(cap, int((cap - reserve) / price)) for cap in caps if cap >= reserve]
    per_cap = F.array(*[F.struct(F.lit(cap).cast(MONEY).alias("cap"), F.lit(rows).cast("bigint").alias("rows")) for cap, rows in budgets])

    # The next day starts at the first place beyond the budget, and places are at most ``most_rows`` apart.
    options = places.select(F.col("before").alias("start"), F.inline(per_cap))
    first = options.where("start = 0").select("cap", "start", F.lit(0).alias("day"))
    beyond = options.withColumn(
        "before", F.explode(F.sequence(F.col("start") + F.col("rows") + 1, F.col("start") + F.col("rows") + most_rows)))
    jumps = cut_lineage(beyond.join(places.select("before"), "before").groupBy("cap", "start").agg(F.min("before").alias("next")))
    days, known = first, 1
    while True:
        later = cut_lineage(days.join(jumps, ["cap", "start"]).select("cap", F.col("next").alias("start"), (F.col("day") + known).alias("day")))
        if later.isEmpty():
            break
        days, known = cut_lineage(days.unionByName(later)), 2 * known
        onward = jumps.select("cap", F.col("start").alias("next"), F.col("next").alias("_then"))
        jumps = cut_lineage(jumps.join(onward, ["cap", "next"]).select("cap", "start", F.col("_then").alias("next")))

    ends = days.select("cap", (F.col("day") - 1).alias("day"), F.col("start").alias("end"))
    spans = days.join(ends, ["cap", "day"], "left").withColumn("end", F.coalesce("end", F.lit((total.end or 0) + 1)))
    held = spans.select("cap", "day", F.explode(F.sequence("start", F.col("end") - 1)).alias("before")).join(places, "before")
    by_day = held.groupBy("cap", "day").agg(F.sum("companies").alias("companies"), F.sum("paid_rows").alias("paid_rows"), F.max("last").alias("_last"))
    return by_day.select(
        "cap", F.date_add(F.lit(first_day), F.col("day")).alias("day"), "companies", "paid_rows",
        (F.col("paid_rows") * F.lit(price)).cast(MONEY).alias("pln"), (F.lit(total.n or 0) - F.col("_last")).cast("bigint").alias("waiting"))
