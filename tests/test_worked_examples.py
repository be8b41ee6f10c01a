"""Small hand-built inputs with known answers, including edge rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arrearskit.operators import reports
from arrearskit.operators.current import current_applications
from arrearskit.operators.experiment import treatment_rate
from arrearskit.operators.offers import OFFER_MATRIX, with_offers
from arrearskit.operators.profile import build_profiles, with_risk_tier
from arrearskit.plans.sql_reports import run_report
from arrearskit.sources.schemas import APPLICATION_LOADS

LOADED = dt.datetime(2026, 1, 5, 2, 0, 0)


def _app(i, target, credit, annuity, income, birth, employed, region, s1, s2, s3):
    return (i, target, float(credit), None if annuity is None else float(annuity), float(income), birth,
            employed, "F", "Cash loans", float(credit) * 0.9, 2.0, region, s1, s2, s3, LOADED)


SIX = [
    _app(1, 0, 100000, 10000, 200000, -10950, -3650, 1, 0.8, 0.8, 0.8),
    _app(2, 0, 200000, 15000, 50000, -23725, 365243, 2, 0.5, 0.5, 0.5),
    _app(3, 1, 300000, 35000, 100000, -9125, -1095, 1, 0.25, 0.25, 0.25),
    _app(4, 1, 400000, 40000, 100000, -14600, -7300, 3, 0.25, 0.25, 0.25),
    _app(5, 1, 500000, None, 100000, -14600, -1825, None, 0.25, 0.25, 0.25),
    _app(6, 1, 600000, 10000, 0, -18250, -1825, 2, None, 0.5, 0.625),
]
INF = float("inf")
# id: dti, (call, sms, email), channel, window, bucket, tier, offer, expected recovery, treatment rate
EXPECTED = {
    1: (0.05, (0.1383, 0.4016, 0.4601), "EMAIL", "Evening (6-8 PM)", "Current", "Low", "Payment Reminder", 100000, 0.5016),
    2: (0.3, (0.4942, 0.2633, 0.2425), "CALL", "Morning (9-11 AM)", "DPD_1_30", "Medium", "Settlement Offer", 161500, 0.5244),
    3: (0.35, (0.3558, 0.3960, 0.2483), "SMS", "Morning (9-11 AM)", "DPD_31_60", "High", "Restructuring Proposal", 180000, 0.56072),
    4: (0.4, (0.3868, 0.2760, 0.3372), "CALL", "Morning (9-11 AM)", "DPD_61_90", "High", "Legal Warning + Offer", 170000, 0.5744),
    5: (None, (None, None, 1.0), "EMAIL", "Afternoon (2-4 PM)", "DPD_1_30", "High", "Settlement Offer", 391000, 0.5516),
    6: (INF, (0.5929, 0.2222, 0.1849), "CALL", "Evening (6-8 PM)", "DPD_61_90", "Medium", "Restructuring Proposal", 360000, 0.5744),
}


def test_six_worked_borrowers(spark):
    loads = spark.createDataFrame(SIX, APPLICATION_LOADS)
    offers = with_offers(build_profiles(current_applications(loads)))
    scored = offers.withColumn("rate", treatment_rate(F.col("preferred_channel"), F.col("urgency_flag")))
    rows = {r["SK_ID_CURR"]: r for r in scored.collect()}
    assert set(rows) == set(EXPECTED)
    for i, (dti, aff, channel, window, bucket, tier, offer, recovery, rate) in EXPECTED.items():
        r = rows[i]
        assert r["dti"] == dti or (dti is not None and math.isclose(r["dti"], dti)), i
        assert (r["call_affinity_score"], r["sms_affinity_score"], r["email_affinity_score"]) == aff, i
        assert r["preferred_channel"] == channel, i
        assert r["optimal_contact_window"] == window, i
        assert r["dpd_bucket"] == bucket, i
        assert r["risk_tier"] == tier, i
        assert r["offer_type"] == offer, i
        assert r["expected_recovery_amt"] == recovery, i
        assert math.isclose(r["rate"], rate, rel_tol=1e-12), i


def test_reference_unit_cutoffs_need_only_the_score(spark):
    df = spark.createDataFrame([(0.62,), (0.50,), (0.43,)], "ext_score_avg double")
    tiers = [r["risk_tier"] for r in with_risk_tier(df, {"low_min_ext_score": 0.60,
                                                        "high_max_ext_score": 0.45}).collect()]
    assert tiers == ["Low", "Medium", "High"]


def test_cutoff_boundaries(spark):
    df = spark.createDataFrame([(0.45,), (0.65,), (0.449999,), (None,)], "ext_score_avg double")
    assert [r["risk_tier"] for r in with_risk_tier(df).collect()] == ["Medium", "Low", "High", "Medium"]


def test_all_matrix_cells_and_unknown_pair(spark):
    pairs = list(OFFER_MATRIX) + [("DPD_91_PLUS", "High"), (None, "Low")]
    df = spark.createDataFrame([(i, b, t, 1000.0) for i, (b, t) in enumerate(pairs)],
                               "SK_ID_CURR long, dpd_bucket string, risk_tier string, AMT_CREDIT double")
    got = {(r["dpd_bucket"], r["risk_tier"]): (r["offer_type"], r["discount_pct"], r["urgency_flag"])
           for r in with_offers(df).collect()}
    for cell, value in OFFER_MATRIX.items():
        assert got[cell] == value
    assert got[("DPD_91_PLUS", "High")] == ("Payment Reminder", 0, False)
    assert got[(None, "Low")] == ("Payment Reminder", 0, False)


EIGHT = [
    (1, "Control", "Current", "Low", 1, 900.0),
    (2, "Control", "Current", "Medium", 0, 0.0),
    (3, "Control", "DPD_1_30", "Medium", 0, 0.0),
    (4, "Control", "DPD_1_30", "High", 0, 0.0),
    (5, "Treatment", "Current", "Low", 1, 1000.0),
    (6, "Treatment", "DPD_1_30", "Low", 1, 1000.0),
    (7, "Treatment", "DPD_31_60", "High", 1, 1000.0),
    (8, "Treatment", "DPD_61_90", "High", 0, 0.0),
]


def _results(spark, rows):
    df = spark.createDataFrame(rows, "SK_ID_CURR long, arm string, dpd_bucket string, risk_tier string, "
                                     "responded int, amount_recovered double")
    return df.withColumns({"AMT_CREDIT": F.lit(1000.0), "strategy_response_rate": F.lit(0.4),
                           "strategy_channel": F.lit("CALL"), "strategy_window": F.lit("w"),
                           "strategy_offer": F.lit("o")})


def test_arm_summary_and_lift(spark):
    summary = reports.arm_summary(_results(spark, EIGHT))
    got = {r["arm"]: r for r in summary.collect()}
    assert (got["Control"]["actual_response_rate_pct"], got["Treatment"]["actual_response_rate_pct"]) == (25.0, 75.0)
    assert (got["Control"]["avg_recovery_per_borrower"], got["Treatment"]["avg_recovery_per_borrower"]) == (225.0, 750.0)
    assert (got["Control"]["contact_efficiency"], got["Treatment"]["contact_efficiency"]) == (900.0, 1000.0)
    lift = reports.arm_lift(summary).first()
    assert (lift["response_rate_lift_pct"], lift["recovery_lift_pct"], lift["efficiency_lift_pct"],
            lift["incremental_recovery_inr"]) == (50.0, 233.33, 11.11, 2100.0)


def test_pareto_cumulative_rounding(spark):
    res = _results(spark, EIGHT)
    pareto = [r["cumulative_pct"] for r in reports.pareto_segments(res).collect()]
    assert pareto == [33.33, 66.66, 99.99, 99.99]
    top = [r["cumulative_pct"] for r in run_report("sql_pareto_top10", res).collect()]
    assert top == [33.33, 66.67, 100.0, 100.0]


def test_no_control_responders_efficiency_vs_sql(spark):
    res = _results(spark, EIGHT[1:])
    summary = {r["arm"]: r for r in reports.arm_summary(res).collect()}
    assert summary["Control"]["contact_efficiency"] == 0.0
    sql = {r["arm"]: r for r in run_report("sql_arm_summary", res).collect()}
    assert sql["Control"]["recovery_per_response"] is None


def test_missing_arm_gives_null_lift_and_no_sql_row(spark):
    res = _results(spark, [r for r in EIGHT if r[1] == "Treatment"])
    lift = reports.arm_lift(reports.arm_summary(res)).first()
    assert lift["recovery_lift_pct"] is None and lift["response_rate_lift_pct"] is None
    assert run_report("sql_lift", res).count() == 0


def _cells(spark, a, b, c, d):
    rows, i = [], 0
    for arm, yes, no in (("Control", a, b), ("Treatment", c, d)):
        for flag, n in ((1, yes), (0, no)):
            for _ in range(n):
                i += 1
                rows.append((i, arm, "Current", "Low", flag, 0.0))
    return _results(spark, rows)


@pytest.mark.parametrize("cells,stat,p,sig95", [
    ((1, 3, 3, 1), 0.5, 0.4795, False),
    ((38, 62, 52, 48), 3.4141, 0.06464, False),
    ((10, 11, 11, 10), 0.0, 1.0, False),
    ((380, 620, 523, 477), 40.7111, 0.0, True),
])
def test_chi_square_cases(spark, cells, stat, p, sig95):
    r = reports.chi_square_test(_cells(spark, *cells)).first()
    assert r["chi2_statistic"] == stat
    assert math.isclose(r["p_value"], p, abs_tol=5e-5)
    assert r["significant_at_95"] is sig95
    assert r["degrees_of_freedom"] == 1


def test_chi_square_zero_margin_is_null(spark):
    r = reports.chi_square_test(_cells(spark, 0, 5, 0, 5)).first()
    assert r["chi2_statistic"] is None and r["p_value"] is None and r["significant_at_95"] is None
