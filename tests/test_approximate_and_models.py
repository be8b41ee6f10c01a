"""Queries without an exact statement: brute-force bounds, held-out accuracy, recomputation."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from arrearskit.operators.calibration import cutoff_sensitivity
from arrearskit.operators.offers import with_offers
from arrearskit.operators.profile import IMPUTED_COLUMNS, build_profiles, clean_applications, with_dpd_bucket
from arrearskit.operators.risk_config import RiskCutoffs, validate_risk_configs
from arrearskit.plans import jobs
from arrearskit.operators import models
from arrearskit.sources.readers import read_table


def _sorted_present(df, col):
    vals = np.array([r[0] for r in df.select(col).collect() if r[0] is not None and not math.isnan(r[0])])
    return np.sort(vals)


def test_approximate_median_fill_within_rank_bounds(spark, medium_dir):
    current = jobs.load_current(spark, medium_dir)
    filled = jobs.impute_median_approx_job(spark, medium_dir)
    for c in IMPUTED_COLUMNS:
        vals = _sorted_present(current, c)
        n = len(vals)
        lo = vals[max(1, min(n, math.floor(0.499 * n))) - 1]
        hi = vals[max(1, min(n, math.ceil(0.501 * n))) - 1]
        missing_ids = [r[0] for r in current.where(F.col(c).isNull() | F.isnan(c)).select("SK_ID_CURR").collect()]
        if not missing_ids:
            continue
        fills = {r[0] for r in filled.where(F.col("SK_ID_CURR").isin(missing_ids)).select(c).collect()}
        assert len(fills) == 1
        assert lo <= fills.pop() <= hi, c


def test_approximate_score_deciles(spark, medium_dir):
    cleaned = clean_applications(jobs.load_current(spark, medium_dir))
    vals = _sorted_present(cleaned, "ext_score_avg")
    n = len(vals)
    rows = jobs.approx_score_quantiles_job(spark, medium_dir).collect()
    assert [r["quantile"] for r in rows] == [round(0.1 * k, 1) for k in range(1, 10)]
    prev = -math.inf
    for r in rows:
        lo_rank = np.searchsorted(vals, r["value"], side="left") + 1
        hi_rank = np.searchsorted(vals, r["value"], side="right")
        target = r["quantile"] * n
        assert min(abs(k - target) for k in (lo_rank, hi_rank)) <= 0.001 * n + 1 or lo_rank <= target <= hi_rank
        assert r["value"] >= prev
        prev = r["value"]


def test_approximate_distinct_within_five_percent(spark, medium_dir):
    exact = {(r["attempt_date"], r["channel"]): r["borrowers"]
             for r in jobs.daily_contact_funnel_job(spark, medium_dir).collect()}
    approx = {(r["attempt_date"], r["channel"]): r["borrowers_approx"]
              for r in jobs.approx_distinct_contacted_job(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _auc(df, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y")
    return ev.evaluate(df.withColumn("y", F.col(label).cast("double")))


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_default_risk_model_holdout_and_quality(spark, large_dir):
    current = jobs.load_current(spark, large_dir)
    scored = models.default_risk_model(current).cache()
    n, held = current.count(), scored.count()
    assert abs(held / n - 0.2) <= 0.01
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert held >= 1000 and _auc(scored, "TARGET") >= 0.68


def test_response_propensity_model_quality(spark, large_dir):
    scored = models.response_propensity_model_job(spark, large_dir).cache()
    assert scored.count() >= 10_000
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert _auc(scored, "responded") >= 0.58


def test_uplift_model_scores_every_experiment_borrower(spark, small_dir):
    out = models.uplift_model_job(spark, small_dir).cache()
    assert out.count() == jobs.load_current(spark, small_dir).count()
    bad = out.where((F.abs(F.col("uplift") - (F.col("p_treatment") - F.col("p_control"))) > 1e-12)
                    | (F.col("p_treatment") < 0) | (F.col("p_treatment") > 1))
    assert bad.count() == 0


def test_uplift_finds_who_gains_from_treatment(spark):
    # Made-up borrowers: treatment helps those in the High tier and nobody else.
    chance = F.when((F.col("arm") == "Treatment") & (F.col("risk_tier") == "High"), 0.8).otherwise(0.2)
    rows = spark.range(4000).select(
        F.col("id").alias("SK_ID_CURR"), F.when(F.col("id") % 2 == 0, "Treatment").otherwise("Control").alias("arm"),
        F.when(F.floor(F.col("id") / 2) % 2 == 0, "High").otherwise("Low").alias("risk_tier"),
        *[F.rand(i).alias(c) for i, c in enumerate(models.PROFILE_NUMERIC_FEATURES)],
        *[F.lit("x").alias(c) for c in models.PROFILE_CATEGORICAL_FEATURES if c != "risk_tier"])
    observed = rows.withColumn("responded", (F.rand(99) < chance).cast("int"))
    out = models.uplift_model(observed)
    gain = {r["risk_tier"]: r["g"] for r in out.join(rows.select("SK_ID_CURR", "risk_tier"), "SK_ID_CURR")
            .groupBy("risk_tier").agg(F.avg("uplift").alias("g")).collect()}
    assert out.count() == 4000 and gain["High"] > 0.45 and abs(gain["Low"]) < 0.1


def _valid_configs(spark, data_dir):
    checked = validate_risk_configs(read_table(spark, data_dir, "risk_configs"))
    return [(r["config_id"], RiskCutoffs(r["low_min_ext_score"], r["high_max_ext_score"]))
            for r in checked.where("valid").orderBy("config_id").collect()]


def test_tier_migration_matches_crosstab(spark, small_dir):
    cid, cut = _valid_configs(spark, small_dir)[0]
    got = {(r["default_tier"], r["custom_tier"]): r["borrowers"]
           for r in jobs.tier_migration_job(spark, small_dir, cid).collect()}
    assert len(got) == 9
    current = jobs.load_current(spark, small_dir)
    a = {r["SK_ID_CURR"]: r["risk_tier"] for r in build_profiles(current).collect()}
    b = {r["SK_ID_CURR"]: r["risk_tier"] for r in build_profiles(current, cut).collect()}
    for (d, c), n in got.items():
        assert n == sum(1 for k in a if a[k] == d and b[k] == c)


def test_cutoff_sensitivity_matches_direct_runs(spark, small_dir):
    sets = [(0, RiskCutoffs())] + _valid_configs(spark, small_dir)
    cleaned = with_dpd_bucket(clean_applications(jobs.load_current(spark, small_dir)))
    got = {(r["config_id"], r["risk_tier"]): (r["borrowers"], r["expected_recovery_total"])
           for r in cutoff_sensitivity(cleaned, sets).collect()}
    current = jobs.load_current(spark, small_dir)
    for cid, cut in sets:
        direct = {r["risk_tier"]: (r["n"], r["amt"]) for r in with_offers(build_profiles(current, cut))
                  .groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("expected_recovery_amt").alias("amt")).collect()}
        for tier in ("Low", "Medium", "High"):
            n, amt = direct.get(tier, (0, 0.0))
            assert got[(cid, tier)][0] == n
            assert math.isclose(got[(cid, tier)][1], amt, rel_tol=1e-9, abs_tol=1e-6)


def test_write_reports_counts_match_queries(spark, small_dir):
    counts = {r["report"]: r["rows"] for r in jobs.write_reports_job(spark, small_dir).collect()}
    assert counts["arm_summary"] == jobs.arm_summary_job(spark, small_dir).count()
    assert counts["pareto_segments"] == jobs.pareto_segments_job(spark, small_dir).count()
    assert set(counts) == {"arm_summary", "recovery_by_dpd", "channel_performance", "offer_effectiveness",
                           "pareto_segments", "timing_analysis"}


def test_fit_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_FIT_TASK", 100)
    dealt = models._dealt_for_fit(spark.range(5000).coalesce(1), "id")
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 5000 and max(r["count"] for r in sizes) < 200
