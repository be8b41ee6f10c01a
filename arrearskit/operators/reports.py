"""Experiment readouts over a results table.

Every report is a grouped aggregation with partial (map-side) aggregation,
so the borrower-level rows are combined before they are shuffled and the
outputs are tiny.  Money and rates are added up as decimals, so a report is the
same to the last digit however its rows are partitioned.  Groups with a NULL key
are dropped, and sums treat NULL as 0.  Any results table with the 33 result columns works, whether its
outcomes were sampled or observed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import exact, money_sum, rnd, sum_or_zero
from arrearskit.functions.stats import chi_square_columns, chi_square_p_value, yates_chi_square
from arrearskit.operators.experiment import CONTROL, TREATMENT


COMBINED_BY = ["arm", "dpd_bucket", "risk_tier", "strategy_channel", "strategy_offer", "strategy_window"]
_MEANS = {"AMT_CREDIT": 4, "strategy_response_rate": 12}  # columns that reports give the mean of, and their decimals
_BORROWERS = "_borrowers"  # in a combined table, how many borrowers a row stands for


def combine_results(results: DataFrame) -> DataFrame:
    """Results summed up over everything the reports group by: a few hundred rows from which all of them can be made.

    ``arm_summary``, ``chi_square_test``, the breakdowns and ``pareto_segments`` take
    either this table or the results themselves.
    """
    return results.groupBy(*COMBINED_BY).agg(
        F.count(F.lit(1)).alias(_BORROWERS), F.sum("responded").alias("responded"), money_sum("amount_recovered").alias("amount_recovered"),
        *[money_sum(c, digits).alias(c) for c, digits in _MEANS.items()], *[F.count(c).alias(f"_n_{c}") for c in _MEANS])


def _borrowers(results: DataFrame) -> Column:
    return F.sum(_BORROWERS) if _BORROWERS in results.columns else F.count(F.lit(1))


def _mean(results: DataFrame, name: str) -> Column:
    rows = F.sum(f"_n_{name}") if _BORROWERS in results.columns else F.count(name)
    return F.try_divide(money_sum(name, _MEANS[name]), rows)


def _recovered() -> Column:
    return F.coalesce(money_sum("amount_recovered"), F.lit(0.0))


def _not_null(*cols: str) -> Column:
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def distribution(df: DataFrame, by: str | list[str], order: str = "count") -> DataFrame:
    """Rows per value (NULL dropped); largest first, or by key when ``order='key'``."""
    by = [by] if isinstance(by, str) else list(by)
    counts = df.where(_not_null(*by)).groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    if order == "count":
        return counts.orderBy(F.col("count").desc(), *[F.col(c).asc() for c in by])
    return counts.orderBy(*by)


def bucket_distribution(profiles: DataFrame) -> DataFrame:
    return distribution(profiles, "dpd_bucket")


def offer_distribution(offers: DataFrame) -> DataFrame:
    return distribution(offers, ["dpd_bucket", "offer_type"], order="key")


def arm_distribution(results: DataFrame) -> DataFrame:
    return distribution(results, "arm")


def arm_summary(results: DataFrame) -> DataFrame:
    """Per arm: totals, means, response rate, recovery per borrower and per responder.

    ``contact_efficiency`` divides by 1 when an arm has no responders.
    """
    g = results.where(F.col("arm").isNotNull()).groupBy("arm").agg(
        _borrowers(results).cast("bigint").alias("total_borrowers"),
        sum_or_zero(F.col("responded")).cast("bigint").alias("total_responded"),
        _recovered().alias("total_recovered_inr"),
        _mean(results, "AMT_CREDIT").alias("avg_credit_amt"),
        _mean(results, "strategy_response_rate").alias("avg_response_rate"),
    )
    responders = F.when(F.col("total_responded") == 0, F.lit(1)).otherwise(F.col("total_responded"))
    return g.select(
        "arm", "total_borrowers", "total_responded", "total_recovered_inr",
        "avg_credit_amt", "avg_response_rate",
        rnd(F.col("total_responded") / F.col("total_borrowers") * F.lit(100), 2).alias("actual_response_rate_pct"),
        rnd(F.col("total_recovered_inr") / F.col("total_borrowers"), 2).alias("avg_recovery_per_borrower"),
        rnd(F.col("total_recovered_inr") / responders, 2).alias("contact_efficiency"),
    ).orderBy("arm")


def _relative_change(t: Column, c: Column) -> Column:
    return F.try_divide(t - c, c) * F.lit(100)


def arm_lift(summary: DataFrame) -> DataFrame:
    """Treatment versus Control from an arm summary; one row even if an arm is absent."""
    def pick(arm: str, col: str) -> Column:
        return F.max(F.when(F.col("arm") == F.lit(arm), F.col(col)))
    wide = summary.agg(
        pick(CONTROL, "actual_response_rate_pct").alias("c_rate"),
        pick(TREATMENT, "actual_response_rate_pct").alias("t_rate"),
        pick(CONTROL, "total_recovered_inr").alias("c_tot"),
        pick(TREATMENT, "total_recovered_inr").alias("t_tot"),
        pick(CONTROL, "contact_efficiency").alias("c_eff"),
        pick(TREATMENT, "contact_efficiency").alias("t_eff"),
    )
    return wide.select(
        rnd(F.col("t_rate") - F.col("c_rate"), 2).alias("response_rate_lift_pct"),
        rnd(_relative_change(F.col("t_tot"), F.col("c_tot")), 2).alias("recovery_lift_pct"),
        rnd(_relative_change(F.col("t_eff"), F.col("c_eff")), 2).alias("efficiency_lift_pct"),
        rnd(F.col("t_tot") - F.col("c_tot"), 2).alias("incremental_recovery_inr"),
    )


def _cells(results: DataFrame, *group: str) -> DataFrame:
    whole = _BORROWERS in results.columns
    rows = F.col(_BORROWERS) if whole else F.lit(1)
    yes = F.coalesce(F.col("responded") if whole else (F.col("responded") == 1).cast("int"), F.lit(0))

    def total(arm: str, count: Column) -> Column:
        return F.sum(F.when(F.col("arm") == arm, count).otherwise(0))

    return results.groupBy(*group).agg(*[F.coalesce(total(arm, count), F.lit(0)).cast("bigint").alias(name) for arm, count, name in (
        (CONTROL, yes, "a"), (CONTROL, rows - yes, "b"), (TREATMENT, yes, "c"), (TREATMENT, rows - yes, "d"))])


def _arm_rate(resp: Column, rows: Column) -> Column:
    return rnd(F.try_divide(resp.cast("double"), rows.cast("double")) * F.lit(100), 2)


def chi_square_test(results: DataFrame) -> DataFrame:
    """Continuity-corrected 2x2 test of arm against response (NULL counts as no)."""
    cells = _cells(results)
    a, b, c, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    return cells.select(
        *chi_square_columns(a, b, c, d),
        _arm_rate(a, a + b).alias("control_response_rate_pct"),
        _arm_rate(c, c + d).alias("treatment_response_rate_pct"),
    )


def breakdown(results: DataFrame, by: list[str], arm: str | None = None,
              per_head: str = "recovery_per_contact") -> DataFrame:
    """Core measures per group: borrowers, responded, amount, rate and amount per head."""
    rows = results if arm is None else results.where(F.col("arm") == F.lit(arm))
    g = rows.where(_not_null(*by)).groupBy(*by).agg(
        _borrowers(results).cast("bigint").alias("borrowers"),
        sum_or_zero(F.col("responded")).cast("bigint").alias("responded"),
        _recovered().alias("amount_recovered"),
    )
    return g.select(
        *by, "borrowers", "responded", "amount_recovered",
        rnd(F.col("responded") / F.col("borrowers") * F.lit(100), 2).alias("response_rate_pct"),
        rnd(F.col("amount_recovered") / F.col("borrowers"), 2).alias(per_head),
    ).orderBy(*by)


def recovery_by_dpd(results: DataFrame) -> DataFrame:
    return breakdown(results, ["arm", "dpd_bucket"], per_head="avg_recovered")


def channel_performance(results: DataFrame) -> DataFrame:
    return breakdown(results, ["strategy_channel"], arm=TREATMENT)


def offer_effectiveness(results: DataFrame) -> DataFrame:
    return breakdown(results, ["arm", "strategy_offer"])


def timing_analysis(results: DataFrame) -> DataFrame:
    return breakdown(results, ["strategy_window"], arm=TREATMENT)


def pareto_segments(results: DataFrame, top: int | None = None) -> DataFrame:
    """Treatment segments by recovery with share and cumulative share.

    The cumulative share adds the rounded shares.  The ranked table holds one
    row per (bucket, tier) segment, at most a few dozen, so the running-sum
    window over it runs on a single small partition by design.
    """
    seg = (results.where((F.col("arm") == TREATMENT) & _not_null("dpd_bucket", "risk_tier"))
           .groupBy("dpd_bucket", "risk_tier").agg(
               _borrowers(results).cast("bigint").alias("borrowers"),
               _recovered().alias("amount_recovered")))
    order = [F.col("amount_recovered").desc(), F.col("dpd_bucket").asc(), F.col("risk_tier").asc()]
    total = F.sum(exact("amount_recovered")).over(Window.partitionBy()).cast("double")
    shared = seg.withColumn("recovery_share_pct",
                            rnd(F.try_divide(F.col("amount_recovered"), total) * F.lit(100), 2))
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = shared.withColumn("cumulative_pct", F.sum(exact("recovery_share_pct")).over(running).cast("double")).orderBy(*order)
    return out.limit(top) if top else out


CUBE = {"arm": "all_arms", "dpd_bucket": "all_buckets", "risk_tier": "all_tiers", "preferred_channel": "all_channels"}


def experiment_cube(results: DataFrame) -> DataFrame:
    """Response and recovery for every combination of arm, bucket, tier and preferred channel, with all subtotals.

    A flag per dimension tells a subtotal (true) from a real NULL value.  The
    borrowers are summed up once; all subtotals come from that small table.
    """
    figures = ["borrowers", "responded"]
    cells = results.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("borrowers"), sum_or_zero(F.col("responded")).alias("responded"),
                                       _recovered().alias("amount_recovered"))
    sums = cells.cube(*CUBE).agg(*[(F.grouping(c) == 1).alias(flag) for c, flag in CUBE.items()],
                                 *[F.sum(c).cast("bigint").alias(c) for c in figures], _recovered().alias("amount_recovered"))
    return sums.where("borrowers > 0").select(
        *CUBE, *CUBE.values(), *figures, "amount_recovered",
        rnd(F.col("responded") / F.col("borrowers") * F.lit(100), 2).alias("response_rate_pct"),
        rnd(F.col("amount_recovered") / F.col("borrowers"), 2).alias("recovery_per_borrower"))


def covariate_balance(results: DataFrame,
                      covariates: tuple[str, ...] = ("age_years", "AMT_CREDIT", "AMT_INCOME_TOTAL",
                                                     "ext_score_avg", "dti")) -> DataFrame:
    """Arm means and standardised mean difference per covariate (finite values only)."""
    aggs = []
    for i, c in enumerate(covariates):
        v = F.col(c).cast("double")
        finite = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
        for arm, tag in ((CONTROL, "c"), (TREATMENT, "t")):
            x = F.when(F.col("arm") == F.lit(arm), finite)
            aggs += [F.avg(x).alias(f"{tag}m{i}"), F.var_samp(x).alias(f"{tag}v{i}"),
                     F.count(x).alias(f"{tag}n{i}")]
    wide = results.agg(*aggs)
    rows = []
    for i, c in enumerate(covariates):
        den = F.sqrt((F.col(f"cv{i}") + F.col(f"tv{i}")) / F.lit(2.0))
        ok = (F.col(f"cn{i}") >= 2) & (F.col(f"tn{i}") >= 2) & (den != 0)
        rows.append(F.struct(
            F.lit(c).alias("covariate"),
            F.col(f"cm{i}").alias("control_mean"),
            F.col(f"tm{i}").alias("treatment_mean"),
            F.when(ok, (F.col(f"tm{i}") - F.col(f"cm{i}")) / den).alias("std_diff")))
    return wide.select(F.inline(F.array(*rows)))


def lift_by_segment(results: DataFrame, segment: str = "dpd_bucket") -> DataFrame:
    """Response lift and its significance within each segment."""
    cells = _cells(results.where(F.col(segment).isNotNull()), segment)
    a, b, c, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    chi2 = yates_chi_square(a, b, c, d)
    c_rate = _arm_rate(a, a + b)
    t_rate = _arm_rate(c, c + d)
    return cells.select(
        segment,
        (a + b).cast("bigint").alias("control_borrowers"),
        (c + d).cast("bigint").alias("treatment_borrowers"),
        c_rate.alias("control_rate_pct"),
        t_rate.alias("treatment_rate_pct"),
        rnd(t_rate - c_rate, 2).alias("response_rate_lift_pp"),
        rnd(chi2, 4).alias("chi2_statistic"),
        rnd(chi_square_p_value(chi2), 6).alias("p_value"),
    ).orderBy(segment)


def expected_lift(offers: DataFrame) -> DataFrame:
    """Expected response and recovery per borrower under both strategies, no sampling."""
    from arrearskit.operators.experiment import (CONTROL_RATE, CONTROL_RECOVERY_SHARE,
                                                 treatment_rate)
    p_t = treatment_rate(F.col("preferred_channel"), F.col("urgency_flag"))
    g = offers.agg(
        F.count(F.lit(1)).cast("bigint").alias("borrowers"),
        F.avg(F.lit(CONTROL_RATE)).alias("control_response_rate"),
        F.avg(p_t).alias("treatment_response_rate"),
        F.avg(F.lit(CONTROL_RATE) * (F.col("AMT_CREDIT") * F.lit(CONTROL_RECOVERY_SHARE))).alias(
            "control_recovery_per_borrower"),
        F.avg(p_t * F.col("expected_recovery_amt")).alias("treatment_recovery_per_borrower"),
    )
    c, t = F.col("control_recovery_per_borrower"), F.col("treatment_recovery_per_borrower")
    return g.withColumn("recovery_lift_pct", F.try_divide(t - c, c) * F.lit(100))
