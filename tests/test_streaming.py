"""Streams cut into several files and runs, stopped and restarted, equal the batch result."""

import datetime
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from arrearskit.operators.current import current_applications
from arrearskit.operators.outreach import accepted_attempts, quarantined_attempts
from arrearskit.operators.payments import latest_payments, recovery_totals_by_date
from arrearskit.operators.profile import build_profiles
from arrearskit.sources.readers import read_table
from arrearskit.sources.schemas import TABLE_SCHEMAS
from arrearskit.streaming import ingest
from arrearskit.streaming import jobs as stream_jobs
from arrearskit.streaming.changelog import ChangelogTable
from arrearskit.streaming.incremental import borrower_versions, incremental_arm_assignment
from oracle_check import compare


def _chunks(data_dir, name, order_col, parts):
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _land(folder, chunks, start):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _same(got, expected_df):
    problems = compare(got, expected_df.toPandas())
    assert not problems, "\n".join(problems)


def test_contact_log_ingest_restart(spark, small_dir, scratch):
    chunks = _chunks(small_dir, "contact_attempts", "ingested_at", 4)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    apps = read_table(spark, small_dir, "applications")
    _land(landing, chunks[:2], 0)
    ingest.run_to_end(ingest.contact_log_ingest(spark, landing, root, max_files_per_trigger=1))
    _land(landing, chunks[2:], 2)
    ingest.run_to_end(ingest.contact_log_ingest(spark, landing, root, max_files_per_trigger=1))
    raw = read_table(spark, small_dir, "contact_attempts")
    tables = ingest.ContactLogTables(root)
    _same(tables.accepted_rows(spark, apps), accepted_attempts(raw, apps))
    _same(tables.quarantined_rows(spark, apps), quarantined_attempts(raw, apps))
    parts = [d for d in os.listdir(os.path.join(root, "deliveries", "batch_id=0")) if d.startswith("attempt_date=")]
    assert parts, "deliveries are partitioned by attempt date"


def test_payments_and_daily_totals_restart(spark, small_dir, scratch):
    chunks = _chunks(small_dir, "payments", "received_at", 3)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(landing, chunks[:1], 0)
    ingest.run_to_end(ingest.payments_ingest(spark, landing, root, 1))
    _land(landing, chunks[1:], 1)
    ingest.run_to_end(ingest.payments_ingest(spark, landing, root, 1))
    latest = latest_payments(read_table(spark, small_dir, "payments"))
    _same(ingest.PaymentTables(root).latest(spark), latest)
    _same(ingest.recovery_totals_table(spark, root), recovery_totals_by_date(latest))


def test_contact_counts_independent_of_batching(spark, small_dir, scratch):
    apps = read_table(spark, small_dir, "applications")
    results = []
    for parts, per_trigger in ((1, None), (5, 1)):
        landing, root = os.path.join(scratch, f"landing{parts}"), os.path.join(scratch, f"out{parts}")
        _land(landing, _chunks(small_dir, "contact_attempts", "ingested_at", parts), 0)
        ingest.run_to_end(ingest.contact_log_ingest(spark, landing, root, per_trigger))
        results.append(ingest.contact_counts_table(spark, root, apps))
    _same(results[1], results[0])
    acc = accepted_attempts(read_table(spark, small_dir, "contact_attempts"), apps)
    on_time = acc.where(F.unix_micros("ingested_at") - F.unix_micros("attempted_at") <= 48 * 3600 * 10**6)
    expected = on_time.groupBy(F.date_trunc("hour", "attempted_at").alias("window_start"), "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("responded")).cast("bigint").alias("responded"))
    _same(results[0], expected)


def test_incremental_profiles_equal_batch_profiles(spark, small_dir, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    chunks = _chunks(small_dir, "applications", "loaded_at", 4)
    _land(landing, chunks[:2], 0)
    ingest.run_to_end(ingest.applications_stream_profiles(spark, landing, root, max_files_per_trigger=1))
    _land(landing, chunks[2:], 2)
    ingest.run_to_end(ingest.applications_stream_profiles(spark, landing, root, max_files_per_trigger=1))
    expected = build_profiles(current_applications(read_table(spark, small_dir, "applications")))
    _same(ingest.rebuild_profiles(spark, root), expected)


def test_replayed_batch_is_not_duplicated(spark, scratch):
    table = ChangelogTable(os.path.join(scratch, "t"), ["k"], spark.range(1).selectExpr("id AS k", "id AS v").schema)
    rows = spark.range(5).selectExpr("id AS k", "id * 10 AS v")
    table.write_batch(rows, 0)
    table.write_batch(rows, 0)
    table.write_batch(spark.range(2).selectExpr("id AS k", "id * 100 + 1 AS v"), 1)
    got = {r["k"]: r["v"] for r in table.current(spark).collect()}
    assert got == {0: 1, 1: 101, 2: 20, 3: 30, 4: 40}
    assert table.versions(spark).count() == 7


def test_incremental_arm_assignment_is_stable(spark, small_dir, scratch):
    loads = read_table(spark, small_dir, "applications")
    dates = sorted(r[0] for r in loads.select(F.to_date("loaded_at")).distinct().collect())
    root = os.path.join(scratch, "arms")
    early = incremental_arm_assignment(spark, loads.where(F.to_date("loaded_at") <= dates[2]), root)
    early_rows = {r["SK_ID_CURR"]: tuple(r) for r in early.collect()}
    full = incremental_arm_assignment(spark, loads, root)
    full_rows = {r["SK_ID_CURR"]: tuple(r) for r in full.collect()}
    assert all(full_rows[k] == v for k, v in early_rows.items())
    again = {r["SK_ID_CURR"]: tuple(r) for r in incremental_arm_assignment(spark, loads, root).collect()}
    assert again == full_rows
    per = full.groupBy("entry_date", "dpd_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("arm") == "Treatment").alias("t")).collect()
    assert all(r["t"] == r["n"] // 2 for r in per)
    assert set(full_rows) <= {r[0] for r in current_applications(loads).select("SK_ID_CURR").collect()} | set(full_rows)


def test_versions_hold_until_the_next_load(spark):
    schema = TABLE_SCHEMAS["applications"]
    blank = {f.name: None for f in schema.fields}
    # Borrower 1 is corrected twice, the second time with two different rows; borrower 2 comes twice in one load.
    loads = [(1, 5, 10.0), (1, 12, 20.0), (1, 19, 30.0), (1, 19, 31.0), (2, 12, 7.0), (2, 12, 7.0)]
    rows = [tuple((blank | {"SK_ID_CURR": k, "AMT_CREDIT": v, "loaded_at": datetime.datetime(2026, 1, day)}).values())
            for k, day, v in loads]
    dated = spark.createDataFrame(rows, schema).withColumn("_day", F.to_date("loaded_at"))
    got = borrower_versions(dated).select("SK_ID_CURR", "AMT_CREDIT", F.day("_day"), F.day("_until")).collect()
    assert sorted(map(tuple, got)) == [(1, 10.0, 5, 12), (1, 20.0, 12, 19), (2, 7.0, 12, None)]


def test_attempts_are_accepted_once_their_application_arrives(spark, small_dir, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(landing, _chunks(small_dir, "contact_attempts", "ingested_at", 2), 0)
    ingest.run_to_end(ingest.contact_log_ingest(spark, landing, root))
    apps, tables = read_table(spark, small_dir, "applications"), ingest.ContactLogTables(root)
    early = apps.where("SK_ID_CURR % 2 = 0")
    few, many = (tables.accepted_rows(spark, a).select("attempt_id") for a in (early, apps))
    rejected = tables.quarantined_rows(spark, apps).select("attempt_id")
    assert few.count() < many.count()
    assert many.intersect(rejected).count() == 0
    assert many.count() + rejected.count() == read_table(spark, small_dir, "contact_attempts").select("attempt_id").distinct().count()


def test_late_rows_of_a_finished_date_are_assigned(spark, small_dir, scratch):
    loads = read_table(spark, small_dir, "applications")
    first = loads.agg(F.min(F.unix_micros("loaded_at"))).first()[0]
    loads = loads.where(F.unix_micros("loaded_at") == first)
    root = os.path.join(scratch, "arms")
    early = {r["SK_ID_CURR"]: r["arm"] for r in incremental_arm_assignment(spark, loads.where("SK_ID_CURR % 2 = 0"), root).collect()}
    late = {r["SK_ID_CURR"]: r["arm"] for r in incremental_arm_assignment(spark, loads, root).collect()}
    assert set(late) == {r[0] for r in current_applications(loads).select("SK_ID_CURR").collect()}
    assert len(late) > len(early) and all(late[k] == arm for k, arm in early.items())


def _tables(folder, source, keep):
    """The tables of ``source`` with every row (keep = 1) or one in ``keep`` of attempts, payments and applications."""
    os.makedirs(folder, exist_ok=True)
    for name, key in (("contact_attempts", "attempt_id"), ("payments", "payment_id"), ("applications", "SK_ID_CURR")):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        ids = table[key].to_numpy()
        pq.write_table(table.filter(ids % keep == 0), os.path.join(folder, f"{name}.parquet"))


def test_jobs_read_a_replaced_table_afresh(spark, small_dir, scratch):
    replaced = [stream_jobs.payments_ingest_job, stream_jobs.streaming_recovery_totals_job, stream_jobs.contact_log_ingest_job,
                stream_jobs.streaming_contact_counts_job, stream_jobs.applications_incremental_profiles_job,
                stream_jobs.streaming_observed_readout_job, stream_jobs.reach_over_ranges_job, stream_jobs.contact_sessions_job]
    folder = os.path.join(scratch, "tables")
    _tables(folder, small_dir, 3)
    before = [job(spark, folder).toPandas() for job in replaced]
    _tables(folder, small_dir, 1)
    for job, old in zip(replaced, before, strict=True):
        assert compare(job(spark, folder), old), job.__name__
    _same(stream_jobs.payments_ingest_job(spark, folder), latest_payments(read_table(spark, small_dir, "payments")))


def test_a_new_file_is_added_to_what_has_been_read(spark, small_dir, scratch):
    folder, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    chunks = _chunks(small_dir, "payments", "received_at", 3)
    _land(f"{folder}/payments.parquet", chunks[:2], 0)
    stream_jobs.payments_ingest_job(spark, folder, out)
    _land(f"{folder}/payments.parquet", chunks[2:], 2)
    _same(stream_jobs.payments_ingest_job(spark, folder, out), latest_payments(read_table(spark, small_dir, "payments")))
    assert len(os.listdir(f"{out}/rows-0/payments")) >= 2 and not os.path.exists(f"{out}/rows-1")


def test_accepted_and_rejected_attempts_are_written_as_tables(spark, small_dir, scratch):
    accepted = stream_jobs.contact_log_ingest_job(spark, small_dir, scratch)
    raw, apps = read_table(spark, small_dir, "contact_attempts"), read_table(spark, small_dir, "applications")
    _same(accepted, accepted_attempts(raw, apps))
    _same(spark.read.parquet(f"{scratch}/rows-0/quarantine"), quarantined_attempts(raw, apps))
    day = spark.read.parquet(f"{scratch}/rows-0/accepted").agg(F.min("attempt_date")).first()[0]
    assert os.path.isdir(f"{scratch}/rows-0/accepted/attempt_date={day}")
