"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``applications.parquet``, ``contact_attempts.parquet``, ...) and
returns its result as a DataFrame.

Jobs that write files (stage tables, reports, extracts) write them to
``output_dir``, by default a fixed folder per job and input under the session's
shared work folder (``spark.checkpoint.dir``), overwrite what an earlier run left
there and return what they wrote.  Default parameters are the portfolio defaults:
risk cutoffs 0.65/0.45, treatment share 0.5, seed 42.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arrearskit.operators import collections, contact_history, inference, reports
from arrearskit.operators.current import (application_conflicts, current_applications,
                                          duplicate_applications_report)
from arrearskit.operators.experiment import (experiment_results, probability_sample,
                                             stratified_split)
from arrearskit.operators.history import borrower_segment_history
from arrearskit.operators.offers import (assign_offer, expected_recovery_by_segment,
                                         offer_matrix_coverage, with_offers)
from arrearskit.operators.profile import (IMPUTED_COLUMNS, build_profiles, clean_applications,
                                          impute_median, with_channel_affinity,
                                          with_contact_window, with_dpd_bucket, with_risk_tier)
from arrearskit.operators.risk_config import RiskCutoffs, validate_cutoffs
from arrearskit.plans import pipeline
from arrearskit.plans.sql_reports import run_report
from arrearskit.session import job_dir, reuse
from arrearskit.sources.readers import read_table, scan_applications
from arrearskit.sources.schemas import RESULTS
from arrearskit.sources.writers import read_stage, write_bi_export, write_report, write_stage

FRACTION = 0.5
SEED = 42


# ------------------------------------------------------------------ building blocks

def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications, kept for the several passes (medians, profiles) that read them."""
    return reuse(current_applications(read_table(spark, data_dir, "applications")))


def load_profiles(spark: SparkSession, data_dir: str,
                  thresholds: dict | RiskCutoffs | None = None) -> DataFrame:
    cutoffs = validate_cutoffs(thresholds)
    return build_profiles(load_current(spark, data_dir), cutoffs)


def load_offers(spark: SparkSession, data_dir: str,
                thresholds: dict | RiskCutoffs | None = None) -> DataFrame:
    return with_offers(load_profiles(spark, data_dir, thresholds))


def load_results(spark: SparkSession, data_dir: str,
                 thresholds: dict | RiskCutoffs | None = None) -> DataFrame:
    """Sampled experiment results over the (checkpointed) current applications."""
    return experiment_results(load_offers(spark, data_dir, thresholds), FRACTION, SEED)


# ------------------------------------------------------------------ applications

def scan_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_applications(read_table(spark, data_dir, "applications"))


def applications_upsert_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current table and, beside it, the borrowers left out for conflicting rows."""
    root = output_dir or job_dir(spark, "applications_upsert", data_dir)
    loads = read_table(spark, data_dir, "applications")
    write_stage(current_applications(loads), f"{root}/current")
    write_stage(application_conflicts(loads), f"{root}/quarantine")
    return read_stage(spark, f"{root}/current")


def application_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_conflicts(read_table(spark, data_dir, "applications"))


def duplicate_applications_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_applications_report(read_table(spark, data_dir, "applications"))


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = load_current(spark, data_dir)
    return impute_median(current).select("SK_ID_CURR", *IMPUTED_COLUMNS)


def impute_median_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = load_current(spark, data_dir)
    return impute_median(current, exact=False).select("SK_ID_CURR", *IMPUTED_COLUMNS)


def clean_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_applications(load_current(spark, data_dir))
    return cleaned.select("SK_ID_CURR", "age_years", "employment_years", "ext_score_avg", "dti")


def dpd_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_applications(load_current(spark, data_dir))
    return with_dpd_bucket(cleaned).select("SK_ID_CURR", "dpd_bucket")


def channel_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_applications(load_current(spark, data_dir))
    return with_channel_affinity(cleaned).select(
        "SK_ID_CURR", "call_affinity_score", "sms_affinity_score", "email_affinity_score",
        "preferred_channel")


def contact_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_applications(load_current(spark, data_dir))
    return with_contact_window(cleaned).select("SK_ID_CURR", "optimal_contact_window")


def risk_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_applications(load_current(spark, data_dir))
    return with_risk_tier(cleaned).select("SK_ID_CURR", "ext_score_avg", "risk_tier")


# ------------------------------------------------------------------ stages

def borrower_profiles_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profiles, written to a stage table (overwriting) and returned as written."""
    out = output_dir or job_dir(spark, "borrower_profiles", data_dir)
    write_stage(load_profiles(spark, data_dir), out)
    from arrearskit.sources.schemas import PROFILES
    return read_stage(spark, out, PROFILES)


def borrower_offers_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or job_dir(spark, "borrower_offers", data_dir)
    write_stage(load_offers(spark, data_dir), out)
    from arrearskit.sources.schemas import OFFERS
    return read_stage(spark, out, OFFERS)


def assign_offer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_offer(load_profiles(spark, data_dir))


def experiment_results_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Results written (overwriting) with the arm summary and lift beside them."""
    root = output_dir or job_dir(spark, "experiment_results", data_dir)
    write_stage(load_results(spark, data_dir), f"{root}/results")
    results = read_stage(spark, f"{root}/results", RESULTS)
    summary = reports.arm_summary(results)
    write_report(summary, f"{root}/arm_summary")
    write_report(reports.arm_lift(summary), f"{root}/arm_lift")
    return results


def experiment_run_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    loads = read_table(spark, data_dir, "applications")
    results, _ = pipeline.run_experiment(spark, loads, output_dir or job_dir(spark, "experiment_run", data_dir))
    return results


def stage_roundtrip_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the three stage tables, then read the results back by schema."""
    root = output_dir or job_dir(spark, "stage_roundtrip", data_dir)
    current = load_current(spark, data_dir)
    paths = pipeline.write_stages(spark, current, root, validate_cutoffs(None), FRACTION, SEED)
    return read_stage(spark, paths["results"], RESULTS)


def write_reports_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "write_reports", data_dir)
    write_stage(load_results(spark, data_dir), f"{root}/results")
    results = read_stage(spark, f"{root}/results", RESULTS)
    written = pipeline.write_reports(results, f"{root}/reports")
    return pipeline.report_row_counts(spark, written)


def bi_export_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "bi_export", data_dir)
    return write_bi_export(load_results(spark, data_dir), root)


def experiment_analytics_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "experiment_analytics", data_dir)
    write_stage(load_results(spark, data_dir), f"{root}/results")
    results = read_stage(spark, f"{root}/results", RESULTS)
    chi, _ = pipeline.write_analytics(results, f"{root}/reports")
    return chi


# ------------------------------------------------------------------ experiment

def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = reuse(load_profiles(spark, data_dir))
    return stratified_split(profiles, "dpd_bucket", "SK_ID_CURR", FRACTION, SEED).select(
        "SK_ID_CURR", "dpd_bucket", "arm")


def probability_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return probability_sample(load_offers(spark, data_dir), "base_response_rate", "SK_ID_CURR", SEED)


# ------------------------------------------------------------------ reports

def bucket_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bucket_distribution(load_profiles(spark, data_dir))


def offer_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offer_distribution(load_offers(spark, data_dir))


def arm_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arm_distribution(load_results(spark, data_dir))


def arm_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arm_summary(load_results(spark, data_dir))


def arm_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arm_lift(reports.arm_summary(load_results(spark, data_dir)))


def chi_square_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chi_square_test(load_results(spark, data_dir))


def recovery_by_dpd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recovery_by_dpd(load_results(spark, data_dir))


def channel_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_performance(load_results(spark, data_dir))


def offer_effectiveness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offer_effectiveness(load_results(spark, data_dir))


def timing_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_analysis(load_results(spark, data_dir))


def pareto_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pareto_segments(load_results(spark, data_dir))


def covariate_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.covariate_balance(load_results(spark, data_dir))


def lift_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lift_by_segment(load_results(spark, data_dir))


def expected_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expected_lift(load_offers(spark, data_dir))


def expected_recovery_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_recovery_by_segment(load_offers(spark, data_dir))


def offer_matrix_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_matrix_coverage(load_offers(spark, data_dir))


# ------------------------------------------------------------------ SQL reports

def _sql(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return run_report(name, load_results(spark, data_dir))
    job.__name__ = f"{name}_job"
    job.__doc__ = f"Spark SQL report ``{name}`` over the sampled experiment results."
    return job


sql_arm_summary_job = _sql("sql_arm_summary")
sql_lift_job = _sql("sql_lift")
sql_recovery_by_dpd_job = _sql("sql_recovery_by_dpd")
sql_channel_performance_job = _sql("sql_channel_performance")
sql_offer_effectiveness_job = _sql("sql_offer_effectiveness")
sql_pareto_top10_job = _sql("sql_pareto_top10")
sql_timing_effectiveness_job = _sql("sql_timing_effectiveness")
sql_risk_tier_breakdown_job = _sql("sql_risk_tier_breakdown")


# ------------------------------------------------------------------ outreach and payments

def load_accepted(spark: SparkSession, data_dir: str,
                  per_borrower: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Accepted outreach attempts (one per attempt_id) without the free-text note, or their grouping ``per_borrower``."""
    from arrearskit.operators.outreach import REPORT_COLUMNS, accepted_attempts
    return accepted_attempts(read_table(spark, data_dir, "contact_attempts"),
                             read_table(spark, data_dir, "applications"), REPORT_COLUMNS, per_borrower)


def load_latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.payments import latest_payments
    return latest_payments(read_table(spark, data_dir, "payments"))


def load_outcomes(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    from arrearskit.operators.observed import attempts_by_borrower, observed_outcomes
    current = load_current(spark, data_dir) if current is None else current
    return observed_outcomes(current, load_accepted(spark, data_dir, attempts_by_borrower), load_latest_payments(spark, data_dir))


def load_observed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.observed import observed_results
    current = load_current(spark, data_dir)
    offers = reuse(with_offers(build_profiles(current)))
    results = experiment_results(offers, FRACTION, SEED)
    return observed_results(results, load_outcomes(spark, data_dir, current=current))


def contact_log_quarantine_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the rejected attempts to a quarantine table and return it."""
    from arrearskit.operators.outreach import quarantined_attempts
    root = output_dir or job_dir(spark, "contact_log_quarantine", data_dir)
    write_stage(quarantined_attempts(read_table(spark, data_dir, "contact_attempts"),
                                     read_table(spark, data_dir, "applications")), root)
    return read_stage(spark, root)


def accepted_attempts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.outreach import accepted_attempts
    return accepted_attempts(read_table(spark, data_dir, "contact_attempts"),
                             read_table(spark, data_dir, "applications"))


def latest_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_latest_payments(spark, data_dir)


def daily_contact_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.outreach import daily_contact_funnel
    return daily_contact_funnel(load_accepted(spark, data_dir))


def approx_distinct_contacted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.outreach import approx_distinct_contacted
    return approx_distinct_contacted(load_accepted(spark, data_dir))


def late_event_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.outreach import late_event_report
    return late_event_report(read_table(spark, data_dir, "contact_attempts"),
                             read_table(spark, data_dir, "payments"))


def channel_affinity_from_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.outreach import channel_affinity_from_logs
    return channel_affinity_from_logs(load_accepted(spark, data_dir), load_current(spark, data_dir))


def recovery_totals_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.payments import recovery_totals_by_date
    return recovery_totals_by_date(load_latest_payments(spark, data_dir))


def observed_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_outcomes(spark, data_dir)


def experiment_results_observed_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Observed results, written to a table (overwriting) and returned as written."""
    out = output_dir or job_dir(spark, "experiment_results_observed", data_dir)
    write_stage(load_observed_results(spark, data_dir), out)
    return read_stage(spark, out, RESULTS)


def observed_arm_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arm_summary(load_observed_results(spark, data_dir))


def observed_chi_square_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chi_square_test(load_observed_results(spark, data_dir))


def observed_channel_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.observed import observed_channel_performance
    return observed_channel_performance(load_accepted(spark, data_dir), load_results(spark, data_dir))


def observed_timing_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.observed import observed_timing_analysis
    return observed_timing_analysis(load_accepted(spark, data_dir), load_results(spark, data_dir))


def recovery_per_attempt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.observed import observed_results, recovery_per_attempt
    current = load_current(spark, data_dir)
    offers = reuse(with_offers(build_profiles(current)))
    outcomes = reuse(load_outcomes(spark, data_dir, current=current))
    observed = observed_results(experiment_results(offers, FRACTION, SEED), outcomes)
    return recovery_per_attempt(observed, outcomes)


def sequential_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.observed import contact_days, sequential_readout
    return sequential_readout(load_results(spark, data_dir), load_accepted(spark, data_dir, contact_days))


# ------------------------------------------------------------------ how collection work pays off

def _accepted_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.outreach import REPORT_COLUMNS, accepted_attempts
    return accepted_attempts(read_table(spark, data_dir, "contact_attempts"),
                             read_table(spark, data_dir, "applications"), [*REPORT_COLUMNS, "outcome"])


def agent_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.agent_performance(_accepted_with_outcome(spark, data_dir))


def promise_to_pay_kept_job(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return collections.promise_to_pay_kept(_accepted_with_outcome(spark, data_dir),
                                           load_latest_payments(spark, data_dir), days)


def payment_method_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.payment_method_mix(load_latest_payments(spark, data_dir), load_results(spark, data_dir))


def reversal_rate_by_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.reversal_rate_by_method(read_table(spark, data_dir, "payments"))


def response_by_attempt_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.response_by_attempt_number(reuse(load_accepted(spark, data_dir)))


def recovery_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.recovery_significance(load_observed_results(spark, data_dir))


def recovery_bootstrap_job(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    return inference.recovery_bootstrap(load_observed_results(spark, data_dir), replicates, seed)


def adjusted_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.adjusted_lift(load_observed_results(spark, data_dir))


def time_to_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.time_to_payment(reuse(load_accepted(spark, data_dir)), reuse(load_latest_payments(spark, data_dir)),
                                     load_results(spark, data_dir))


def experiment_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.experiment_cube(load_observed_results(spark, data_dir))


def contact_fatigue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_history.contact_fatigue(load_accepted(spark, data_dir))


def response_by_segment_at_contact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = reuse(borrower_segment_history(read_table(spark, data_dir, "applications")))
    return contact_history.response_by_segment_at_contact(load_accepted(spark, data_dir), history)


def contact_plan_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The contact plan, written to a table (overwriting) and returned as written."""
    out = output_dir or job_dir(spark, "contact_plan", data_dir)
    write_stage(collections.contact_plan(_accepted_with_outcome(spark, data_dir), load_offers(spark, data_dir)), out)
    return read_stage(spark, out)


def plan_adherence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.plan_adherence(load_accepted(spark, data_dir, collections.contacts_made), load_results(spark, data_dir))


def recovery_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collections.recovery_attribution(reuse(load_accepted(spark, data_dir)), load_latest_payments(spark, data_dir))


# ------------------------------------------------------------------ quality and validation

def applications_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.quality import applications_quality_report
    return applications_quality_report(read_table(spark, data_dir, "applications"))


def applications_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.quality import applications_column_profile
    return applications_column_profile(load_current(spark, data_dir))


def risk_config_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.risk_config import validate_risk_configs
    return validate_risk_configs(read_table(spark, data_dir, "risk_configs")).orderBy("config_id")


def offer_rules_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.offers import validate_offer_rules
    return validate_offer_rules(read_table(spark, data_dir, "offer_rules"))


def first_rule_set(spark: SparkSession, data_dir: str) -> str:
    """The alphabetically first rule set name (the default choice of a rule set)."""
    from pyspark.sql import functions as F
    row = read_table(spark, data_dir, "offer_rules").agg(F.min("rule_set")).first()
    return row[0]


def offers_from_rule_table_job(spark: SparkSession, data_dir: str, rule_set: str | None = None) -> DataFrame:
    from arrearskit.operators.offers import offers_from_rule_table
    rules = read_table(spark, data_dir, "offer_rules")
    chosen = rule_set if rule_set is not None else first_rule_set(spark, data_dir)
    return offers_from_rule_table(load_profiles(spark, data_dir), rules, chosen)


def first_valid_config(spark: SparkSession, data_dir: str) -> int:
    """The lowest config_id among valid submitted risk configurations."""
    from pyspark.sql import functions as F
    from arrearskit.operators.risk_config import validate_risk_configs
    checked = validate_risk_configs(read_table(spark, data_dir, "risk_configs"))
    row = checked.where(F.col("valid")).agg(F.min("config_id")).first()
    if row[0] is None:
        raise ValueError("no valid risk configuration")
    return int(row[0])


def risk_tier_custom_job(spark: SparkSession, data_dir: str, config_id: int | None = None) -> DataFrame:
    from arrearskit.operators.risk_config import cutoffs_for_config
    configs = read_table(spark, data_dir, "risk_configs")
    cid = first_valid_config(spark, data_dir) if config_id is None else config_id
    cutoffs = cutoffs_for_config(configs, cid)
    cleaned = clean_applications(load_current(spark, data_dir))
    return with_risk_tier(cleaned, cutoffs).select("SK_ID_CURR", "ext_score_avg", "risk_tier")


def tier_migration_job(spark: SparkSession, data_dir: str, config_id: int | None = None) -> DataFrame:
    from arrearskit.operators.calibration import tier_migration
    from arrearskit.operators.risk_config import cutoffs_for_config
    configs = read_table(spark, data_dir, "risk_configs")
    cid = first_valid_config(spark, data_dir) if config_id is None else config_id
    cutoffs = cutoffs_for_config(configs, cid)
    return tier_migration(clean_applications(load_current(spark, data_dir)), cutoffs)


def cutoff_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier totals under the defaults (config 0) and every valid submitted config.

    The validated configuration table is small and does not grow with the
    portfolio, so its valid rows are read to the driver to build the plan.
    """
    from pyspark.sql import functions as F
    from arrearskit.operators.calibration import cutoff_sensitivity
    from arrearskit.operators.risk_config import validate_risk_configs
    checked = validate_risk_configs(read_table(spark, data_dir, "risk_configs"))
    valid = checked.where(F.col("valid")).select(
        "config_id", "low_min_ext_score", "high_max_ext_score").collect()
    sets = [(0, RiskCutoffs())] + [
        (int(r["config_id"]), RiskCutoffs(r["low_min_ext_score"], r["high_max_ext_score"])) for r in valid]
    cleaned = with_dpd_bucket(clean_applications(load_current(spark, data_dir)))
    return cutoff_sensitivity(cleaned, sets)


def cutoff_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.calibration import cutoff_calibration
    return cutoff_calibration(reuse(clean_applications(load_current(spark, data_dir))))


def approx_score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.operators.calibration import approx_score_quantiles
    return approx_score_quantiles(clean_applications(load_current(spark, data_dir)))


def experiment_run_with_risk_config_job(spark: SparkSession, data_dir: str,
                                        config_id: int | None = None, output_dir: str | None = None) -> DataFrame:
    """The whole run with cutoffs from one submitted config, checked before any work."""
    from arrearskit.operators.risk_config import cutoffs_for_config
    configs = read_table(spark, data_dir, "risk_configs")
    cid = first_valid_config(spark, data_dir) if config_id is None else config_id
    cutoffs = cutoffs_for_config(configs, cid)
    loads = read_table(spark, data_dir, "applications")
    root = output_dir or job_dir(spark, "experiment_run_config", data_dir)
    results, _ = pipeline.run_experiment(spark, loads, root, thresholds=cutoffs)
    return results
