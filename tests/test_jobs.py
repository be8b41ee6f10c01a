"""Jobs as users run them: repeated, after new loads, from files, and in any time zone."""

import json
import os

import pytest

from arrearskit.operators import reports
from arrearskit.operators.models import default_risk_model
from arrearskit.operators.risk_config import InvalidRiskConfig
from arrearskit.plans import jobs, pipeline
from arrearskit.sources.readers import read_table, scan_applications
from oracle_check import compare


def test_new_loads_change_the_next_job(spark, small_dir, scratch):
    folder = f"{scratch}/applications.parquet"
    loads = read_table(spark, small_dir, "applications")
    loads.where("SK_ID_CURR % 2 = 0").write.parquet(folder)
    before = jobs.bucket_distribution_job(spark, scratch).toPandas().iloc[:, 1].sum()
    results = jobs.experiment_results_job(spark, scratch).count()
    loads.where("SK_ID_CURR % 2 = 1").write.mode("append").parquet(folder)
    after = jobs.bucket_distribution_job(spark, scratch).toPandas().iloc[:, 1].sum()
    assert before == results < after == jobs.applications_upsert_job(spark, scratch).count()
    assert jobs.experiment_results_job(spark, scratch).count() == after


def test_a_second_run_leaves_one_copy(spark, small_dir, scratch):
    for _ in range(2):
        written = jobs.bi_export_job(spark, small_dir, output_dir=f"{scratch}/extract")
    assert spark.read.csv(f"{scratch}/extract", header=True).count() == written.count()


def test_reports_on_disk_equal_their_queries(spark, small_dir, scratch):
    jobs.write_reports_job(spark, small_dir, output_dir=scratch)
    for name in ("arm_summary", *pipeline.BREAKDOWNS):
        written = spark.read.csv(f"{scratch}/reports/{name}", header=True, inferSchema=True)
        problems = compare(written, getattr(jobs, f"{name}_job")(spark, small_dir).toPandas())
        assert not problems, (name, problems)


def test_experiment_from_csv_and_json(spark, small_dir, scratch):
    current = scan_applications(jobs.applications_upsert_job(spark, small_dir))
    current.select(*reversed(current.columns)).write.csv(f"{scratch}/csv", header=True)
    with open(f"{scratch}/cutoffs.json", "w") as file:
        json.dump({"low_min_ext_score": 0.62, "high_max_ext_score": 0.42}, file)
    found, _ = pipeline.run_experiment_from_files(spark, f"{scratch}/csv", f"{scratch}/a", f"{scratch}/cutoffs.json")
    want, _ = pipeline.run_experiment(spark, read_table(spark, small_dir, "applications"), f"{scratch}/b",
                                      {"low_min_ext_score": 0.62, "high_max_ext_score": 0.42})
    problems = compare(found, want.toPandas())
    assert not problems, problems


def test_invalid_cutoffs_write_nothing(spark, small_dir, scratch):
    with open(f"{scratch}/cutoffs.json", "w") as file:
        file.write('{"low_min_ext_score": ' + "9" * 400 + "}")
    jobs.applications_upsert_job(spark, small_dir).write.csv(f"{scratch}/csv", header=True)
    with pytest.raises(InvalidRiskConfig):
        pipeline.run_experiment_from_files(spark, f"{scratch}/csv", f"{scratch}/out", f"{scratch}/cutoffs.json")
    with pytest.raises(InvalidRiskConfig):
        jobs.experiment_run_with_risk_config_job(spark, small_dir, config_id=-1, output_dir=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


@pytest.mark.parametrize("name", ["daily_contact_funnel", "late_event_report", "observed_timing_analysis", "recovery_totals_by_date"])
def test_dates_and_hours_are_utc_in_every_session(spark, small_dir, name):
    job = getattr(jobs, f"{name}_job")
    want = job(spark, small_dir).toPandas()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        problems = compare(job(spark, small_dir), want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert not problems, problems


def test_held_out_borrowers_fall_in_both_arms(spark, small_dir):
    held = default_risk_model(jobs.load_current(spark, small_dir)).select("SK_ID_CURR")
    arms = jobs.stratified_split_job(spark, small_dir).join(held, "SK_ID_CURR").groupBy("arm").count().collect()
    assert len(arms) == 2 and min(r["count"] for r in arms) * 4 > max(r["count"] for r in arms)


def test_reports_from_the_combined_table_equal_those_from_borrowers(spark, small_dir):
    results = jobs.experiment_results_job(spark, small_dir)
    combined = reports.combine_results(results)
    for build in (reports.arm_summary, reports.chi_square_test, *pipeline.BREAKDOWNS.values()):
        problems = compare(build(combined), build(results).toPandas(), ordered=True)
        assert not problems, (build.__name__, problems)
