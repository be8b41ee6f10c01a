"""Choosing and comparing risk cutoffs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearskit.functions.columns import money_sum
from arrearskit.operators.offers import (FALLBACK_OFFER, OFFER_MATRIX, OFFER_RATES,
                                         expected_recovery, with_offers)
from arrearskit.operators.profile import TIERS, risk_tier
from arrearskit.operators.quantiles import order_statistics
from arrearskit.operators.risk_config import RiskCutoffs, validate_cutoffs


def cutoff_calibration(cleaned: DataFrame, low_share: float = 0.3, high_share: float = 0.3) -> DataFrame:
    """Cutoffs putting about ``low_share`` of scores in Low and ``high_share`` in High.

    With v(1) <= ... <= v(n) the non-NULL scores, high = v(floor(n*high)+1)
    and low = v(n - floor(n*low) + 1), found with the exact distributed
    order statistics; then the borrowers each cutoff actually selects.
    """
    if not (0 <= low_share and 0 <= high_share and low_share + high_share < 1):
        raise ValueError("shares must be non-negative and sum below 1")

    def value_at(share: float, rank_of: Callable[[int], int]) -> float | None:
        # One search per cutoff keeps the values looked at one by one few.
        stats, counts = order_statistics(cleaned, ["ext_score_avg"], lambda n: [rank_of(n)], fractions=[share])
        return stats["ext_score_avg"].get(rank_of(counts["ext_score_avg"]))

    high = value_at(high_share, lambda n: math.floor(n * high_share) + 1)
    low = value_at(1.0 - low_share, lambda n: n - math.floor(n * low_share) + 1)
    s = F.col("ext_score_avg")
    return cleaned.agg(
        F.lit(low).cast("double").alias("low_min_ext_score"),
        F.lit(high).cast("double").alias("high_max_ext_score"),
        F.count_if(s >= F.lit(low)).cast("bigint").alias("low_borrowers") if low is not None
        else F.lit(0).cast("bigint").alias("low_borrowers"),
        F.count_if(s < F.lit(high)).cast("bigint").alias("high_borrowers") if high is not None
        else F.lit(0).cast("bigint").alias("high_borrowers"),
    )


def approx_score_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of ``ext_score_avg`` (rank error at most 0.01% of n)."""
    qs = [round(0.1 * k, 1) for k in range(1, 10)]
    vals = cleaned.agg(F.percentile_approx("ext_score_avg", F.array(*[F.lit(q) for q in qs]),
                                           accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return vals.where(F.col("v").isNotNull()).select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("value").cast("double"))


def tier_migration(cleaned: DataFrame, custom: RiskCutoffs) -> DataFrame:
    """Borrowers per (default tier, custom tier); all nine pairs, zeros included."""
    custom = validate_cutoffs(custom)
    s = F.col("ext_score_avg")
    counts = cleaned.groupBy(risk_tier(s, RiskCutoffs()).alias("default_tier"),
                             risk_tier(s, custom).alias("custom_tier")).count()
    grid = [F.struct(F.lit(d).alias("default_tier"), F.lit(c).alias("custom_tier"))
            for d in TIERS for c in TIERS]
    pairs = counts.sparkSession.range(1).select(F.inline(F.array(*grid)))
    return pairs.join(counts, ["default_tier", "custom_tier"], "left").select(
        "default_tier", "custom_tier", F.coalesce("count", F.lit(0)).cast("bigint").alias("borrowers"))


def cutoff_sensitivity(offers_base: DataFrame, cutoff_sets: list[tuple[int, RiskCutoffs]]) -> DataFrame:
    """Borrowers and expected recovery per tier under each set of cutoffs, in one pass.

    A borrower's tier depends only on where its score falls among the
    cutoffs of all sets.  Borrowers are therefore aggregated once per score
    interval (between consecutive cutoff values), carrying the expected
    recovery the borrower would have under each of the three tiers; each
    cutoff set then reads its totals off that small interval table.  The
    input needs ``dpd_bucket``, ``ext_score_avg`` and ``AMT_CREDIT``.
    """
    sets = [(cid, validate_cutoffs(c)) for cid, c in cutoff_sets]
    points = sorted({v for _, c in sets for v in (c.low_min_ext_score, c.high_max_ext_score)})
    s = F.col("ext_score_avg")
    idx = F.when(s.isNull(), F.lit(-1)).otherwise(
        sum((F.when(s >= F.lit(p), F.lit(1)).otherwise(F.lit(0)) for p in points), F.lit(0)))

    def amount_for(tier: str):
        expr = None
        for (b, t), (offer, disc, _urgent) in OFFER_MATRIX.items():
            if t != tier:
                continue
            rate = OFFER_RATES[offer][1]
            amt = expected_recovery(F.col("AMT_CREDIT"), F.lit(rate), F.lit(disc))
            cond = F.col("dpd_bucket") == F.lit(b)
            expr = F.when(cond, amt) if expr is None else expr.when(cond, amt)
        fb_offer, fb_disc, _ = FALLBACK_OFFER
        fallback = expected_recovery(F.col("AMT_CREDIT"), F.lit(OFFER_RATES[fb_offer][1]), F.lit(fb_disc))
        return expr.otherwise(fallback)
    intervals = offers_base.groupBy(idx.alias("idx")).agg(
        F.count(F.lit(1)).alias("n"),
        *[money_sum(amount_for(t)).alias(f"amt_{t}") for t in TIERS])
    pos = {v: i for i, v in enumerate(points)}
    config_rows = F.array(*[F.struct(F.lit(cid).cast("bigint").alias("config_id"),
                                     F.lit(pos[c.low_min_ext_score]).alias("lo_pos"),
                                     F.lit(pos[c.high_max_ext_score]).alias("hi_pos"))
                            for cid, c in sets])
    spread = intervals.select("*", F.inline(config_rows))
    tier = (F.when(F.col("idx") < 0, F.lit("Medium"))
            .when(F.col("lo_pos") < F.col("idx"), F.lit("Low"))
            .when(F.col("idx") <= F.col("hi_pos"), F.lit("High"))
            .otherwise(F.lit("Medium")))
    amount = (F.when(tier == "Low", F.col("amt_Low")).when(tier == "High", F.col("amt_High"))
              .otherwise(F.col("amt_Medium")))
    totals = spread.groupBy("config_id", tier.alias("risk_tier")).agg(
        F.sum("n").alias("borrowers"), money_sum(amount).alias("expected_recovery_total"))
    grid = F.array(*[F.struct(F.lit(cid).cast("bigint").alias("config_id"), F.lit(t).alias("risk_tier"))
                     for cid, _ in sets for t in TIERS])
    cells = offers_base.sparkSession.range(1).select(F.inline(grid))
    return cells.join(totals, ["config_id", "risk_tier"], "left").select(
        "config_id", "risk_tier", F.coalesce("borrowers", F.lit(0)).cast("bigint").alias("borrowers"),
        F.coalesce("expected_recovery_total", F.lit(0.0)).alias("expected_recovery_total"),
    ).orderBy("config_id", "risk_tier")
