"""Borrower profiling: cleaning, imputation, delinquency bucket, channel
affinity, contact window and risk tier.

Every rule is a column expression over one row; the only whole-table inputs
are the imputation medians, computed once and folded in as literals.  A
comparison with a missing value is false throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearskit.functions.columns import clip, first_max_label, nan_to_null, rnd
from arrearskit.operators.quantiles import approx_medians, exact_medians
from arrearskit.operators.risk_config import RiskCutoffs, validate_cutoffs
from arrearskit.sources.schemas import PROFILE_COLUMNS

# Columns whose gaps are filled with the whole-table median.
IMPUTED_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
                   "CNT_FAM_MEMBERS", "AMT_GOODS_PRICE"]
SCORE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Delinquency bucket labels.
CURRENT, DPD_1_30, DPD_31_60, DPD_61_90 = "Current", "DPD_1_30", "DPD_31_60", "DPD_61_90"
BUCKETS = [CURRENT, DPD_1_30, DPD_31_60, DPD_61_90]
TIERS = ["Low", "Medium", "High"]
# Contact window labels.
EVENING, MORNING, AFTERNOON = "Evening (6-8 PM)", "Morning (9-11 AM)", "Afternoon (2-4 PM)"


def fill_values(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULL/NaN in each column by its fill value (no-op for None)."""
    return df.withColumns({
        c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(v).cast("double"))
        if v is not None else nan_to_null(F.col(c).cast("double"))
        for c, v in fills.items()})


def imputation_medians(current: DataFrame, columns: list[str] = IMPUTED_COLUMNS,
                       exact: bool = True) -> dict[str, float | None]:
    """Median of each column over all rows that have a value.

    ``exact=False`` uses mergeable quantile sketches (rank error at most 0.01%
    of the count) for very large tables.
    """
    return exact_medians(current, columns) if exact else approx_medians(current, columns)


def impute_median(current: DataFrame, columns: list[str] = IMPUTED_COLUMNS,
                  exact: bool = True, medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill gaps with each column's whole-table median; present values unchanged."""
    if medians is None:
        medians = imputation_medians(current, columns, exact)
    return fill_values(current, {c: medians.get(c) for c in columns})


def age_years(days_birth: Column) -> Column:
    return rnd(-days_birth / F.lit(365), 1)


def employment_years(days_employed: Column) -> Column:
    # Positive day counts (the 365243 "not employed" sentinel) mean no tenure.
    return F.when(days_employed > 0, F.lit(0.0)).otherwise(rnd(-days_employed / F.lit(365), 1))


def score_average(scores: list[Column]) -> Column:
    """Mean of the non-NULL scores, added left to right; NULL if none."""
    total = None
    for s in scores:
        term = F.coalesce(s, F.lit(0.0))
        total = term if total is None else total + term
    present = sum((F.when(s.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for s in scores[1:]),
                  F.when(scores[0].isNotNull(), F.lit(1)).otherwise(F.lit(0)))
    return F.when(present > 0, total / present)


def debt_to_income(annuity: Column, income: Column) -> Column:
    """Annuity over income to 4 dp; zero income gives a signed infinity (NULL for 0/0)."""
    return (F.when(income == 0,
                   F.when(annuity > 0, F.lit(float("inf")))
                   .when(annuity < 0, F.lit(float("-inf"))))
            .otherwise(rnd(F.try_divide(annuity, income), 4)))


def with_clean_columns(df: DataFrame) -> DataFrame:
    """age_years, employment_years, ext_score_avg and dti (scores already imputed)."""
    return df.withColumns({
        "age_years": age_years(F.col("DAYS_BIRTH")),
        "employment_years": employment_years(F.col("DAYS_EMPLOYED")),
        "ext_score_avg": score_average([F.col(c) for c in SCORE_COLUMNS]),
        "dti": debt_to_income(nan_to_null(F.col("AMT_ANNUITY")), nan_to_null(F.col("AMT_INCOME_TOTAL"))),
    })


def dpd_bucket(target: Column, score: Column, dti: Column) -> Column:
    """Delinquency bucket from the default flag, mean score and DTI.

    Its cutoffs (0.60, 0.50 and 0.35) are fixed and independent of the risk tiers.
    """
    return (F.when((target == 0) & (score >= 0.60), F.lit(CURRENT))
            .when((target == 0) & (score < 0.60), F.lit(DPD_1_30))
            .when((target == 1) & (score >= 0.50), F.lit(DPD_1_30))
            .when((target == 1) & (score < 0.50) & (dti <= 0.35), F.lit(DPD_31_60))
            .when((target == 1) & (score < 0.50) & (dti > 0.35), F.lit(DPD_61_90))
            .otherwise(F.lit(DPD_1_30)))


def with_dpd_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("dpd_bucket", dpd_bucket(F.col("TARGET"), F.col("ext_score_avg"), F.col("dti")))


def with_channel_affinity(df: DataFrame) -> DataFrame:
    """Call, SMS and e-mail affinity, normalised per row, and the preferred channel.

    Raw scores (terms added left to right, each rounded to 4 dp):
    call = 0.40*(age/70) + 0.30*(1-s) + 0.30*clip(dti);
    sms = 0.50*(1-age/70) + 0.30*s + 0.20*(1-clip(dti));
    email = 0.40*clip(income/200000) + 0.40*s + 0.20*clip(tenure/20).
    Each is then divided by the sum of the non-NULL raw scores and rounded
    again.  Ties in the preferred channel go to CALL, then SMS.
    """
    a, s, t = F.col("age_years"), F.col("ext_score_avg"), F.col("employment_years")
    d, y = F.col("dti"), F.col("AMT_INCOME_TOTAL")
    call = rnd(F.lit(0.40) * (a / F.lit(70)) + F.lit(0.30) * (F.lit(1) - s)
               + F.lit(0.30) * clip(d, 0.0, 1.0), 4)
    sms = rnd(F.lit(0.50) * (F.lit(1) - a / F.lit(70)) + F.lit(0.30) * s
              + F.lit(0.20) * (F.lit(1) - clip(d, 0.0, 1.0)), 4)
    email = rnd(F.lit(0.40) * clip(y / F.lit(200000), 0.0, 1.0) + F.lit(0.40) * s
                + F.lit(0.20) * clip(t / F.lit(20), 0.0, 1.0), 4)
    raw = df.withColumns({"_call": call, "_sms": sms, "_email": email})
    total = (F.coalesce(F.col("_call"), F.lit(0.0)) + F.coalesce(F.col("_sms"), F.lit(0.0))
             + F.coalesce(F.col("_email"), F.lit(0.0)))
    norm = raw.withColumns({
        "call_affinity_score": rnd(F.try_divide(F.col("_call"), total), 4),
        "sms_affinity_score": rnd(F.try_divide(F.col("_sms"), total), 4),
        "email_affinity_score": rnd(F.try_divide(F.col("_email"), total), 4),
    }).drop("_call", "_sms", "_email")
    return norm.withColumn("preferred_channel", first_max_label([
        ("CALL", F.col("call_affinity_score")),
        ("SMS", F.col("sms_affinity_score")),
        ("EMAIL", F.col("email_affinity_score")),
    ]))


def contact_window(tenure: Column, rating: Column) -> Column:
    return (F.when((tenure > 3) & (rating <= 2), F.lit(EVENING))
            .when((tenure <= 3) | (rating == 3), F.lit(MORNING))
            .otherwise(F.lit(AFTERNOON)))


def with_contact_window(df: DataFrame) -> DataFrame:
    return df.withColumn("optimal_contact_window",
                         contact_window(F.col("employment_years"), F.col("REGION_RATING_CLIENT")))


def risk_tier(score: Column, cutoffs: RiskCutoffs) -> Column:
    """Low at or above the low cutoff, High below the high cutoff, else Medium."""
    return (F.when(score >= F.lit(cutoffs.low_min_ext_score), F.lit("Low"))
            .when(score < F.lit(cutoffs.high_max_ext_score), F.lit("High"))
            .otherwise(F.lit("Medium")))


def with_risk_tier(df: DataFrame, thresholds: dict | RiskCutoffs | None = None) -> DataFrame:
    """Tier a frame that needs nothing but an ``ext_score_avg`` column."""
    cutoffs = validate_cutoffs(thresholds)
    return df.withColumn("risk_tier", risk_tier(F.col("ext_score_avg"), cutoffs))


def clean_applications(current: DataFrame, medians: dict[str, float | None] | None = None,
                       exact: bool = True) -> DataFrame:
    """Imputed and derived columns for every current borrower."""
    imputed = impute_median(current, exact=exact, medians=medians)
    return with_clean_columns(imputed)


def build_profiles(current: DataFrame, thresholds: dict | RiskCutoffs | None = None,
                   medians: dict[str, float | None] | None = None,
                   exact: bool = True) -> DataFrame:
    """The 20-column profile of every current borrower.

    Cutoffs are validated before any Spark job runs.  Medians are taken over
    the whole current table unless given.
    """
    cutoffs = validate_cutoffs(thresholds)
    cleaned = clean_applications(current, medians, exact)
    profiled = (cleaned.transform(with_dpd_bucket)
                .transform(with_channel_affinity)
                .transform(with_contact_window)
                .withColumn("risk_tier", risk_tier(F.col("ext_score_avg"), cutoffs)))
    return profiled.select(*PROFILE_COLUMNS)
