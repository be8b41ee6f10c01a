"""Slowly changing history of each borrower's segment across application loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.operators.current import current_applications
from arrearskit.operators.offers import with_offers
from arrearskit.operators.profile import (clean_applications, imputation_medians, risk_tier,
                                          with_dpd_bucket)
from arrearskit.operators.risk_config import RiskCutoffs, validate_cutoffs
from arrearskit.sources.readers import application_loads
from arrearskit.sources.schemas import APPLICATION_COLUMNS

LABELS = ["dpd_bucket", "risk_tier", "offer_type"]


def application_versions(loads: DataFrame) -> DataFrame:
    """Each borrower's distinct rows, one per load time; a load time holding
    different rows of the same borrower is skipped."""
    typed = application_loads(loads)
    values = [c for c in APPLICATION_COLUMNS if c != "SK_ID_CURR"]
    per_load = typed.groupBy("SK_ID_CURR", "loaded_at").agg(
        F.max(F.struct(*values)).alias("hi"), F.min(F.struct(*values)).alias("lo"))
    single = per_load.where(F.col("hi").eqNullSafe(F.col("lo")))
    return single.select("SK_ID_CURR", *[F.col(f"hi.{c}").alias(c) for c in values], "loaded_at")


def borrower_segment_history(loads: DataFrame, thresholds: dict | RiskCutoffs | None = None,
                             medians: dict[str, float | None] | None = None) -> DataFrame:
    """Spans of unchanged (bucket, tier, offer) per borrower, valid_from to valid_to.

    Every version is profiled with the medians of the final current table.
    The spans are built with windows per borrower ordered by load time; a
    borrower has one version per load it appears in.
    """
    cutoffs = validate_cutoffs(thresholds)
    if medians is None:
        medians = imputation_medians(current_applications(loads))
    versions = clean_applications(application_versions(loads), medians)
    labelled = with_offers(with_dpd_bucket(versions).withColumn(
        "risk_tier", risk_tier(F.col("ext_score_avg"), cutoffs))).select("SK_ID_CURR", "loaded_at", *LABELS)
    by_time = Window.partitionBy("SK_ID_CURR").orderBy("loaded_at")
    same = None
    for c in LABELS:
        e = F.col(c).eqNullSafe(F.lag(c).over(by_time))
        same = e if same is None else same & e
    starts = labelled.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    spans = starts.withColumn("_span", F.sum("_new").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = spans.groupBy("SK_ID_CURR", "_span").agg(
        F.min("loaded_at").alias("valid_from"),
        *[F.first(c).alias(c) for c in LABELS])
    by_from = Window.partitionBy("SK_ID_CURR").orderBy("valid_from")
    out = merged.withColumn("valid_to", F.lead("valid_from").over(by_from))
    return out.select("SK_ID_CURR", "valid_from", "valid_to", *LABELS,
                      F.col("valid_to").isNull().alias("is_current"))
