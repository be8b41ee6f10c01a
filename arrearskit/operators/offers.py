"""Recovery offers: the built-in offer matrix, user rule tables, expected recovery.

The matrix has at most 12 cells and the offer catalogue 5 entries, so both
are looked up with literal maps inside the projection (no join, no shuffle).
A user-maintained rule set is reduced to at most one row per known cell
before it is joined, which bounds the broadcast side at 12 rows.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearskit.functions.columns import money_sum, rnd
from arrearskit.operators.profile import BUCKETS, TIERS

FALLBACK_OFFER = ("Payment Reminder", 0, False)

# Offer matrix: (bucket, tier) -> (offer, discount %, urgent).
OFFER_MATRIX: dict[tuple[str, str], tuple[str, int, bool]] = {
    ("Current", "Low"): ("Payment Reminder", 0, False),
    ("Current", "Medium"): ("Payment Reminder", 0, False),
    ("Current", "High"): ("Early Intervention", 0, True),
    ("DPD_1_30", "Low"): ("Payment Reminder", 0, False),
    ("DPD_1_30", "Medium"): ("Settlement Offer", 5, False),
    ("DPD_1_30", "High"): ("Settlement Offer", 8, True),
    ("DPD_31_60", "Low"): ("Settlement Offer", 5, False),
    ("DPD_31_60", "Medium"): ("Settlement Offer", 10, True),
    ("DPD_31_60", "High"): ("Restructuring Proposal", 0, True),
    ("DPD_61_90", "Low"): ("Settlement Offer", 12, True),
    ("DPD_61_90", "Medium"): ("Restructuring Proposal", 0, True),
    ("DPD_61_90", "High"): ("Legal Warning + Offer", 15, True),
}

# Offer catalogue: offer -> (base response rate, recovery rate if responded).
OFFER_RATES: dict[str, tuple[float, float]] = {
    "Payment Reminder": (0.45, 1.00),
    "Early Intervention": (0.55, 0.90),
    "Settlement Offer": (0.38, 0.85),
    "Restructuring Proposal": (0.30, 0.60),
    "Legal Warning + Offer": (0.22, 0.50),
}

OFFER_COLUMNS_ADDED = ["offer_type", "discount_pct", "urgency_flag", "base_response_rate",
                       "recovery_rate_if_responded", "expected_recovery_amt"]


def _cell_key(bucket: Column, tier: Column) -> Column:
    return F.concat_ws("|", bucket, tier)


def _matrix_map(matrix: dict[tuple[str, str], tuple[str, int, bool]]) -> Column:
    entries = chain.from_iterable(
        (F.lit(f"{b}|{t}"), F.struct(F.lit(o).alias("offer"), F.lit(d).cast("int").alias("discount"),
                                     F.lit(u).alias("urgent")))
        for (b, t), (o, d, u) in matrix.items())
    return F.create_map(*entries)


def _rates_map(rates: dict[str, tuple[float, float]]) -> Column:
    entries = chain.from_iterable(
        (F.lit(o), F.struct(F.lit(float(r)).alias("base"), F.lit(float(v)).alias("recovery")))
        for o, (r, v) in rates.items())
    return F.create_map(*entries)


def expected_recovery(credit: Column, recovery_rate: Column, discount: Column) -> Column:
    """Amount collected if the borrower responds, net of the discount, to 2 dp."""
    return rnd(credit * recovery_rate * (F.lit(1) - discount / F.lit(100)), 2)


def with_offer_rates(df: DataFrame, rates: dict[str, tuple[float, float]] = OFFER_RATES) -> DataFrame:
    """Attach the offer's rates (NULL for an unknown offer) and expected recovery."""
    rate = F.try_element_at(_rates_map(rates), F.col("offer_type"))
    with_rates = df.withColumns({
        "base_response_rate": rate.getField("base"),
        "recovery_rate_if_responded": rate.getField("recovery"),
    })
    return with_rates.withColumn("expected_recovery_amt", expected_recovery(
        F.col("AMT_CREDIT"), F.col("recovery_rate_if_responded"), F.col("discount_pct")))


def with_offers(profiles: DataFrame,
                matrix: dict[tuple[str, str], tuple[str, int, bool]] = OFFER_MATRIX,
                rates: dict[str, tuple[float, float]] = OFFER_RATES) -> DataFrame:
    """Append offer, discount, urgency, the offer's rates and expected recovery.

    Unknown (bucket, tier) pairs get the fallback: Payment Reminder, 0, no.
    """
    cell = F.try_element_at(_matrix_map(matrix), _cell_key(F.col("dpd_bucket"), F.col("risk_tier")))
    fb_offer, fb_discount, fb_urgent = FALLBACK_OFFER
    offered = profiles.withColumns({
        "offer_type": F.coalesce(cell.getField("offer"), F.lit(fb_offer)),
        "discount_pct": F.coalesce(cell.getField("discount"), F.lit(fb_discount)).cast("int"),
        "urgency_flag": F.coalesce(cell.getField("urgent"), F.lit(fb_urgent)),
    })
    return with_offer_rates(offered, rates)


def assign_offer(profiles: DataFrame) -> DataFrame:
    """Key, segment and the offer columns only."""
    return with_offers(profiles).select("SK_ID_CURR", "dpd_bucket", "risk_tier", *OFFER_COLUMNS_ADDED)


# ---------------------------------------------------------------- rule tables

def _norm(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _canonical(c: Column, labels: list[str]) -> Column:
    """Map a label to its canonical spelling ignoring case and padding; else NULL."""
    expr = None
    for label in labels:
        cond = _norm(c) == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def known_cells(spark) -> DataFrame:
    rows = [(b, t) for b in BUCKETS for t in TIERS]
    return spark.createDataFrame(rows, "dpd_bucket string, risk_tier string")


def validate_offer_rules(rules: DataFrame) -> DataFrame:
    """One row per rule set: label, offer and discount problems, conflicts, coverage.

    ``valid`` requires no unknown labels, missing offers, bad discounts or
    uncovered cells; conflicting duplicates alone do not invalidate a set.
    """
    labelled = rules.withColumns({
        "_bucket": _canonical(F.col("dpd_bucket"), BUCKETS),
        "_tier": _canonical(F.col("risk_tier"), TIERS),
    })
    known = F.col("_bucket").isNotNull() & F.col("_tier").isNotNull()
    per_set = labelled.groupBy("rule_set").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~known).alias("unknown_labels"),
        F.count_if(F.col("offer_type").isNull()).alias("missing_offers"),
        F.count_if(F.col("discount_pct").isNull() | (F.col("discount_pct") < 0)
                   | (F.col("discount_pct") > 100)).alias("bad_discounts"),
    )
    cells = labelled.where(known).groupBy("rule_set", "_bucket", "_tier").agg(
        F.count_distinct(F.struct("offer_type", "discount_pct", "urgency_flag")).alias("_variants"),
        F.count(F.struct("offer_type", "discount_pct", "urgency_flag")).alias("_n"),
        F.count_if(F.col("offer_type").isNotNull()).alias("_with_offer"),
    )
    per_cell = cells.groupBy("rule_set").agg(
        F.count_if(F.col("_variants") > 1).alias("conflicting_cells"),
        F.count_if(F.col("_with_offer") > 0).alias("covered_cells"),
    )
    out = per_set.join(per_cell, "rule_set", "left").select(
        "rule_set",
        F.col("rows").cast("bigint"),
        F.col("unknown_labels").cast("bigint"),
        F.col("missing_offers").cast("bigint"),
        F.col("bad_discounts").cast("bigint"),
        F.coalesce("conflicting_cells", F.lit(0)).cast("bigint").alias("conflicting_cells"),
        F.coalesce("covered_cells", F.lit(0)).cast("bigint").alias("covered_cells"),
    ).withColumn("missing_cells", (F.lit(12) - F.col("covered_cells")).cast("bigint"))
    valid = ((F.col("unknown_labels") == 0) & (F.col("missing_offers") == 0)
             & (F.col("bad_discounts") == 0) & (F.col("missing_cells") == 0))
    return out.withColumn("valid", valid).orderBy("rule_set")


def rule_set_matrix(rules: DataFrame, rule_set: str) -> DataFrame:
    """The effective cells of one rule set: at most one row per known cell.

    Labels match ignoring case and padding; rows with other labels or no offer
    are ignored; of several rows for a cell the latest ``updated_at`` wins,
    ties to the highest ``rule_id``.  NULL discount reads as 0, NULL urgency as
    false.
    """
    labelled = (rules.where(F.col("rule_set") == F.lit(rule_set))
                .withColumns({"_bucket": _canonical(F.col("dpd_bucket"), BUCKETS),
                              "_tier": _canonical(F.col("risk_tier"), TIERS)})
                .where(F.col("_bucket").isNotNull() & F.col("_tier").isNotNull()
                       & F.col("offer_type").isNotNull()))
    best = labelled.groupBy("_bucket", "_tier").agg(
        F.max(F.struct("updated_at", "rule_id", "offer_type", "discount_pct", "urgency_flag")).alias("r"))
    return best.select(
        F.col("_bucket").alias("dpd_bucket"), F.col("_tier").alias("risk_tier"),
        F.col("r.offer_type").alias("rule_offer"),
        F.coalesce(F.col("r.discount_pct"), F.lit(0)).cast("int").alias("rule_discount"),
        F.coalesce(F.col("r.urgency_flag"), F.lit(False)).alias("rule_urgent"))


def offers_from_rule_table(profiles: DataFrame, rules: DataFrame, rule_set: str) -> DataFrame:
    """Offer, discount and urgency per borrower from one user rule set.

    The effective matrix has at most 12 rows, so it is broadcast.
    """
    matrix = rule_set_matrix(rules, rule_set)
    fb_offer, fb_discount, fb_urgent = FALLBACK_OFFER
    joined = profiles.join(F.broadcast(matrix), ["dpd_bucket", "risk_tier"], "left")
    return joined.select(
        "SK_ID_CURR", "dpd_bucket", "risk_tier",
        F.coalesce("rule_offer", F.lit(fb_offer)).alias("offer_type"),
        F.coalesce("rule_discount", F.lit(fb_discount)).cast("int").alias("discount_pct"),
        F.coalesce("rule_urgent", F.lit(fb_urgent)).alias("urgency_flag"))


def offer_matrix_coverage(offers: DataFrame) -> DataFrame:
    """Every matrix cell (plus other pairs present) with its offer, borrowers, expected recovery."""
    spark = offers.sparkSession
    per_pair = offers.groupBy("dpd_bucket", "risk_tier").agg(
        F.count(F.lit(1)).alias("borrowers"),
        money_sum("expected_recovery_amt").alias("expected_recovery_total"))
    cells = known_cells(spark)
    allpairs = cells.join(per_pair, ["dpd_bucket", "risk_tier"], "full_outer")
    cell = F.try_element_at(_matrix_map(OFFER_MATRIX), _cell_key(F.col("dpd_bucket"), F.col("risk_tier")))
    fb_offer, fb_discount, fb_urgent = FALLBACK_OFFER
    return allpairs.select(
        "dpd_bucket", "risk_tier",
        F.coalesce(cell.getField("offer"), F.lit(fb_offer)).alias("offer_type"),
        F.coalesce(cell.getField("discount"), F.lit(fb_discount)).cast("int").alias("discount_pct"),
        F.coalesce(cell.getField("urgent"), F.lit(fb_urgent)).alias("urgency_flag"),
        F.coalesce("borrowers", F.lit(0)).cast("bigint").alias("borrowers"),
        F.coalesce("expected_recovery_total", F.lit(0.0)).alias("expected_recovery_total"),
    ).orderBy("dpd_bucket", "risk_tier")


def expected_recovery_by_segment(offers: DataFrame) -> DataFrame:
    """Credit and expected net recovery per (bucket, tier, offer)."""
    g = offers.groupBy("dpd_bucket", "risk_tier", "offer_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("borrowers"),
        money_sum("AMT_CREDIT").alias("credit_total"),
        money_sum("expected_recovery_amt").alias("expected_recovery_total"))
    return g.withColumn("recovery_ratio", F.try_divide("expected_recovery_total", "credit_total")).orderBy(
        F.col("expected_recovery_total").desc(), "dpd_bucket", "risk_tier", "offer_type")

