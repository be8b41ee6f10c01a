"""Observed experiment outcomes from the outreach log and the payments.

Each borrower's observed response is whether any accepted attempt got a
response; the observed recovery is the sum of its settled, positive
payments.  Attempts and payments are aggregated per borrower first, so every
join below is between tables with one row per borrower (or per borrower and
channel), whatever the skew of the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import money_sum, rnd, utc_date
from arrearskit.functions.stats import chi_square_p_value, yates_chi_square
from arrearskit.operators.experiment import CONTROL, TREATMENT
from arrearskit.operators.hotkeys import dealt_by_key
from arrearskit.operators.outreach import hour_window
from arrearskit.operators.payments import settled_by_borrower
from arrearskit.sources.schemas import RESULT_COLUMNS


def attempts_by_borrower(accepted: DataFrame) -> DataFrame:
    """Per borrower: accepted attempts and whether any got a response (0/1)."""
    return accepted.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.coalesce(F.col("responded"), F.lit(False)).cast("int")).alias("responded"))


def observed_outcomes(current: DataFrame, attempts: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """Per current borrower: accepted attempts, responded (0/1) and recovered amount.

    ``attempts`` is what ``attempts_by_borrower`` gives.
    """
    ids = dealt_by_key(current.select("SK_ID_CURR"), "SK_ID_CURR")
    out = (ids.join(attempts, "SK_ID_CURR", "left")
           .join(settled_by_borrower(latest_payments), "SK_ID_CURR", "left"))
    return out.select(
        "SK_ID_CURR",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("responded", F.lit(0)).cast("int").alias("responded"),
        F.coalesce("amount_recovered", F.lit(0.0)).alias("amount_recovered"))


def observed_results(results: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Results with observed response and recovery in place of sampled ones."""
    obs = outcomes.select("SK_ID_CURR", F.col("responded").alias("_obs_resp"),
                          F.col("amount_recovered").alias("_obs_amt"))
    joined = dealt_by_key(results, "SK_ID_CURR").join(obs, "SK_ID_CURR", "left")
    return joined.withColumns({
        "responded": F.coalesce("_obs_resp", F.lit(0)).cast("int"),
        "amount_recovered": F.coalesce("_obs_amt", F.lit(0.0)),
    }).select(*RESULT_COLUMNS)


def _arms(results: DataFrame) -> DataFrame:
    return results.where(F.col("arm").isNotNull()).select("SK_ID_CURR", "arm")


def observed_attempt_breakdown(accepted: DataFrame, results: DataFrame, by: str,
                               key_expr=None) -> DataFrame:
    """Attempts, borrowers, responded attempts and rate per (arm, ``by``)."""
    key = F.col(by) if key_expr is None else key_expr
    per = accepted.groupBy("SK_ID_CURR", key.alias(by)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("responded")).alias("yes"))
    joined = per.join(_arms(results), "SK_ID_CURR", "inner")
    g = joined.groupBy("arm", by).agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.count(F.lit(1)).cast("bigint").alias("borrowers"),
        F.sum("yes").cast("bigint").alias("responded_attempts"))
    return g.withColumn("response_rate_pct", rnd(
        F.col("responded_attempts") / F.col("attempts") * F.lit(100), 2)).orderBy("arm", by)


def observed_channel_performance(accepted: DataFrame, results: DataFrame) -> DataFrame:
    return observed_attempt_breakdown(accepted, results, "channel")


def observed_timing_analysis(accepted: DataFrame, results: DataFrame) -> DataFrame:
    return observed_attempt_breakdown(accepted, results, "contact_window", hour_window(F.col("attempted_at")))


def recovery_per_attempt(observed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Recovered amount per contact attempt and attempts per borrower, per arm."""
    joined = observed.where(F.col("arm").isNotNull()).select("SK_ID_CURR", "arm", "amount_recovered").join(
        outcomes.select("SK_ID_CURR", "attempts"), "SK_ID_CURR", "left")
    g = joined.groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("borrowers"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(money_sum("amount_recovered"), F.lit(0.0)).alias("amount_recovered"))
    return g.select(
        "arm", "borrowers", "attempts", "amount_recovered",
        rnd(F.try_divide(F.col("amount_recovered"), F.col("attempts").cast("double")), 2).alias(
            "recovery_per_attempt"),
        rnd(F.col("attempts") / F.col("borrowers"), 4).alias("attempts_per_borrower"),
    ).orderBy("arm")


def contact_days(accepted: DataFrame) -> DataFrame:
    """Per borrower: the UTC dates of the first response (NULL if none), the first and the last attempt."""
    date = utc_date(F.col("attempted_at"))
    return accepted.groupBy("SK_ID_CURR").agg(F.min(F.when(F.col("responded"), date)).alias("day"),
                                              F.min(date).alias("lo"), F.max(date).alias("hi"))


def sequential_readout(results: DataFrame, contacted: DataFrame) -> DataFrame:
    """Day-by-day cumulative responders per arm and the test on those counts.

    A borrower counts from the UTC date of its first accepted attempt with a
    response, as ``contact_days`` gives it.  The day table has one row per calendar day of the log, so the
    running sums run over a few hundred rows.
    """
    arms = _arms(results)
    sizes = arms.agg(F.count_if(F.col("arm") == CONTROL).alias("c"),
                     F.count_if(F.col("arm") == TREATMENT).alias("t")).first()
    first = contacted.where(F.col("day").isNotNull()).select("SK_ID_CURR", "day")
    new = dealt_by_key(arms, "SK_ID_CURR").join(first, "SK_ID_CURR", "inner").groupBy("day").agg(
        F.count_if(F.col("arm") == CONTROL).alias("c_new"),
        F.count_if(F.col("arm") == TREATMENT).alias("t_new"))
    span = contacted.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (days.join(new, "day", "left")
           .withColumn("control_responded", F.sum(F.coalesce("c_new", F.lit(0))).over(running).cast("bigint"))
           .withColumn("treatment_responded", F.sum(F.coalesce("t_new", F.lit(0))).over(running).cast("bigint"))
           .withColumns({"control_borrowers": F.lit(sizes["c"]).cast("bigint"),
                         "treatment_borrowers": F.lit(sizes["t"]).cast("bigint")}))
    a = F.col("control_responded")
    b = F.col("control_borrowers") - a
    c = F.col("treatment_responded")
    d = F.col("treatment_borrowers") - c
    chi2 = yates_chi_square(a, b, c, d)
    return cum.select(
        "day", "control_borrowers", "treatment_borrowers", "control_responded", "treatment_responded",
        rnd(chi2, 4).alias("chi2_statistic"), rnd(chi_square_p_value(chi2), 6).alias("p_value"),
    ).orderBy("day")
