"""Ready-to-run streaming and incremental jobs: (session, data folder) -> result.

Each call takes in what is new in the input tables since the last call with the
same ``output_dir`` (by default a fixed folder per job and input), and returns the
resulting table.  A table that has been rewritten since is read afresh.  The functions in ``ingest`` keep running on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrearskit.operators.contact_history import contact_sessions
from arrearskit.operators.history import borrower_segment_history
from arrearskit.session import job_dir, stream_dir
from arrearskit.sources.readers import read_table, table_path
from arrearskit.sources.writers import write_stage
from arrearskit.streaming import ingest, reach
from arrearskit.streaming.incremental import incremental_arm_assignment


def _root(spark: SparkSession, data_dir: str, job: str, output_dir: str | None, *tables: str) -> str:
    return stream_dir(spark, output_dir or job_dir(spark, job, data_dir), *[table_path(data_dir, t) for t in tables])


def contact_log_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, data_dir, "contact_log_ingest", output_dir, "contact_attempts")
    apps = read_table(spark, data_dir, "applications")
    ingest.run_to_end(ingest.contact_log_ingest(spark, table_path(data_dir, "contact_attempts"), root))
    return ingest.publish_contact_log(spark, root, apps)


def contact_log_quarantine_stream_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, data_dir, "contact_log_quarantine", output_dir, "contact_attempts")
    apps = read_table(spark, data_dir, "applications")
    ingest.run_to_end(ingest.contact_log_ingest(spark, table_path(data_dir, "contact_attempts"), root))
    return ingest.ContactLogTables(root).quarantined_rows(spark, apps)


def payments_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, data_dir, "payments_ingest", output_dir, "payments")
    ingest.run_to_end(ingest.payments_ingest(spark, table_path(data_dir, "payments"), root))
    return ingest.publish_payments(spark, root)


def streaming_contact_counts_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, data_dir, "streaming_contact_counts", output_dir, "contact_attempts")
    apps = read_table(spark, data_dir, "applications")
    ingest.run_to_end(ingest.contact_log_ingest(spark, table_path(data_dir, "contact_attempts"), root))
    return ingest.contact_counts_table(spark, root, apps)


def contact_sessions_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, gap_hours: int = 24) -> DataFrame:
    """Bursts of contact per borrower over everything that has arrived, without attempts that came over 48 hours late."""
    root = _root(spark, data_dir, "contact_sessions", output_dir, "contact_attempts")
    apps = read_table(spark, data_dir, "applications")
    ingest.run_to_end(ingest.contact_log_ingest(spark, table_path(data_dir, "contact_attempts"), root))
    return contact_sessions(ingest.timely_attempts(spark, root, apps), gap_hours)


def reach_over_ranges_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, spans: DataFrame | None = None) -> DataFrame:
    root = _root(spark, data_dir, "reach_over_ranges", output_dir, "contact_attempts")
    reach.update_summaries(spark, read_table(spark, data_dir, "contact_attempts"), read_table(spark, data_dir, "applications"), root)
    summaries = reach.read_summaries(spark, root)
    return reach.reach_over_ranges(summaries, reach.default_spans(summaries) if spans is None else spans)


def streaming_recovery_totals_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, data_dir, "streaming_recovery_totals", output_dir, "payments")
    ingest.run_to_end(ingest.payments_ingest(spark, table_path(data_dir, "payments"), root))
    return ingest.recovery_totals_table(spark, root)


def streaming_observed_readout_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Live readout: both streams joined to the saved arm assignment."""
    from arrearskit.plans.jobs import load_results
    root = _root(spark, data_dir, "streaming_observed_readout", output_dir, "contact_attempts", "payments")
    arms_path = f"{root}/arms"
    write_stage(load_results(spark, data_dir).select("SK_ID_CURR", "arm"), arms_path)
    arms = spark.read.parquet(arms_path)
    apps = read_table(spark, data_dir, "applications")
    ingest.run_to_end(ingest.contact_log_ingest(spark, table_path(data_dir, "contact_attempts"), root))
    ingest.run_to_end(ingest.payments_ingest(spark, table_path(data_dir, "payments"), root))
    return ingest.live_readout_table(spark, arms, apps, root, root)


def applications_incremental_profiles_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, data_dir, "applications_incremental_profiles", output_dir, "applications")
    ingest.run_to_end(ingest.applications_stream_profiles(spark, table_path(data_dir, "applications"), root))
    return ingest.rebuild_profiles(spark, root)


def incremental_arm_assignment_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "incremental_arm_assignment", data_dir)
    return incremental_arm_assignment(spark, read_table(spark, data_dir, "applications"), root)


def borrower_segment_history_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "borrower_segment_history", data_dir)
    write_stage(borrower_segment_history(read_table(spark, data_dir, "applications")), root)
    return spark.read.parquet(root)
