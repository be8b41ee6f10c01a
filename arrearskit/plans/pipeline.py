"""The whole collections experiment, from raw application loads to reports.

Stages (each written as a Parquet table and read back, which cuts the
lineage and lets every later stage scan a compact columnar file):

1. profiles  current applications -> 20-column borrower profiles
2. offers    + offer, discount, urgency, offer rates, expected recovery
3. results   + arm, strategy, response chance, response, recovery

followed by the arm summary and lift, the five breakdowns, the significance
test and the flat BI extract.  Cutoffs are validated before anything is
written; every output is overwritten, and keyed hashing makes a rerun
reproduce every file exactly, whatever the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearskit.operators import reports
from arrearskit.operators.current import current_applications
from arrearskit.operators.experiment import experiment_results
from arrearskit.operators.offers import with_offers
from arrearskit.operators.profile import build_profiles, imputation_medians
from arrearskit.operators.risk_config import RiskCutoffs, read_cutoffs_json, validate_cutoffs
from arrearskit.session import reuse
from arrearskit.sources.readers import read_applications_csv
from arrearskit.sources.schemas import OFFERS, PROFILES, RESULTS
from arrearskit.sources.writers import (read_report, read_stage, write_bi_export,
                                        write_report, write_stage)

BREAKDOWNS = {
    "recovery_by_dpd": reports.recovery_by_dpd,
    "channel_performance": reports.channel_performance,
    "offer_effectiveness": reports.offer_effectiveness,
    "pareto_segments": reports.pareto_segments,
    "timing_analysis": reports.timing_analysis,
}


@dataclass
class ExperimentOutputs:
    """Where one run wrote its tables and files."""

    root: str
    tables: dict[str, str] = field(default_factory=dict)
    reports: dict[str, str] = field(default_factory=dict)


def stage_paths(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in ("profiles", "offers", "results")}


def write_stages(spark: SparkSession, current: DataFrame, root: str,
                 cutoffs: RiskCutoffs, fraction: float, seed: int,
                 exact_medians: bool = True) -> dict[str, str]:
    """Write profiles, offers and results; each stage reads the previous one back."""
    paths = stage_paths(root)
    medians = imputation_medians(current, exact=exact_medians)
    write_stage(build_profiles(current, cutoffs, medians), paths["profiles"])
    profiles = read_stage(spark, paths["profiles"], PROFILES)
    write_stage(with_offers(profiles), paths["offers"])
    offers = read_stage(spark, paths["offers"], OFFERS)
    write_stage(experiment_results(offers, fraction, seed), paths["results"])
    return paths


def write_reports(results: DataFrame, root: str) -> dict[str, str]:
    """Arm summary and the five breakdowns, one headered CSV each."""
    combined = reuse(reports.combine_results(results))
    written = {"arm_summary": f"{root}/arm_summary"}
    write_report(reports.arm_summary(combined), written["arm_summary"])
    for name, build in BREAKDOWNS.items():
        written[name] = f"{root}/{name}"
        write_report(build(combined), written[name])
    return written


def report_row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written report file with the number of data rows in it."""
    counts = [(name, read_report(spark, path).count()) for name, path in written.items()]
    return spark.createDataFrame(counts, "report string, rows bigint")


def write_analytics(results: DataFrame, root: str, combined: DataFrame | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Significance plus the five breakdowns and the BI extract, as files; only the extract reads single borrowers."""
    combined = reuse(reports.combine_results(results)) if combined is None else combined
    written = {}
    for name, build in BREAKDOWNS.items():
        written[name] = f"{root}/{name}"
        write_report(build(combined), written[name])
    written["chi_square_test"] = f"{root}/chi_square_test"
    chi = reports.chi_square_test(combined)
    write_report(chi, written["chi_square_test"])
    written["bi_export"] = f"{root}/bi_export"
    write_bi_export(results, written["bi_export"])
    return chi, written


def run_experiment_from_files(spark: SparkSession, applications_csv: str, root: str,
                              cutoffs_json: str | None = None, fraction: float = 0.5,
                              seed: int = 42) -> tuple[DataFrame, ExperimentOutputs]:
    """Run everything from one headered applications CSV and, if given, one JSON file of cutoffs.

    The CSV needs no load times: it counts as a single load.  Its columns and
    the cutoffs are checked before anything is written.
    """
    cutoffs = read_cutoffs_json(spark, cutoffs_json) if cutoffs_json else None
    loads = read_applications_csv(spark, applications_csv).withColumn("loaded_at", F.timestamp_seconds(F.lit(0)))
    return run_experiment(spark, loads, root, cutoffs, fraction, seed)


def run_experiment(spark: SparkSession, loads: DataFrame, root: str,
                   thresholds: dict | RiskCutoffs | None = None,
                   fraction: float = 0.5, seed: int = 42,
                   exact_medians: bool = True) -> tuple[DataFrame, ExperimentOutputs]:
    """Run every stage and report; returns the results table as written."""
    cutoffs = validate_cutoffs(thresholds)
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    out = ExperimentOutputs(root)
    current = reuse(current_applications(loads))
    out.tables = write_stages(spark, current, f"{root}/tables", cutoffs, fraction, seed, exact_medians)
    results = read_stage(spark, out.tables["results"], RESULTS)
    combined = reuse(reports.combine_results(results))
    summary = reports.arm_summary(combined)
    out.reports["arm_summary"] = f"{root}/reports/arm_summary"
    write_report(summary, out.reports["arm_summary"])
    out.reports["arm_lift"] = f"{root}/reports/arm_lift"
    write_report(reports.arm_lift(summary), out.reports["arm_lift"])
    _, analytics = write_analytics(results, f"{root}/reports", combined)
    out.reports.update(analytics)
    return results, out
