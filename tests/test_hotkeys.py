"""The hot-key split join equals a plain left join, whatever the key spread."""

import os

from pyspark.sql import functions as F

from arrearskit.operators import hotkeys
from arrearskit.operators.current import current_applications
from arrearskit.operators.hotkeys import dealt_by_key, heaviest_keys, hot_key_left_join
from arrearskit.operators.observed import contact_days
from arrearskit.operators.outreach import accepted_attempts, first_deliveries, quarantined_attempts
from arrearskit.operators.payments import latest_payments
from arrearskit.plans.jobs import (experiment_results_observed_job, load_current, load_observed_results, load_outcomes,
                                   plan_adherence_job)
from arrearskit.sources.readers import read_table


def _rows(spark):
    # Key 1 owns most rows, key 2 a few, NULL keys and a key absent from the lookup.
    data = ([(i, 1) for i in range(40)] + [(100 + i, 2) for i in range(6)]
            + [(200, None), (201, None), (202, 9), (203, 3), (203, 3)])
    return spark.createDataFrame(data, "row_id long, k long")


def _lookup(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, v string")


def test_heaviest_keys_orders_and_bounds(spark):
    rows = _rows(spark)
    assert heaviest_keys(rows, "k", min_rows=5) == [1, 2]
    assert heaviest_keys(rows, "k", min_rows=5, max_keys=1) == [1]
    assert heaviest_keys(rows, "k", min_rows=1000) == []


def test_split_join_equals_plain_join(spark):
    rows, lookup = _rows(spark), _lookup(spark)
    expected = sorted(rows.join(lookup, "k", "left").select("row_id", "k", "v").collect())
    for min_rows, max_keys in [(5, 10), (5, 1), (1, 100), (1000, 10)]:
        got = hot_key_left_join(rows, lookup, "k", min_rows=min_rows, max_keys=max_keys)
        assert sorted(got.select("row_id", "k", "v").collect()) == expected


def test_hot_rows_are_not_shuffled(spark):
    got = hot_key_left_join(_rows(spark), _lookup(spark), "k", min_rows=5)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_accepted_log_unchanged_by_split(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    attempts = read_table(spark, data, "contact_attempts")
    apps = read_table(spark, data, "applications")
    known = apps.select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull()).distinct()
    # Count attempts per borrower: the hottest one is split out at a low bar.
    hot = heaviest_keys(attempts, "SK_ID_CURR", min_rows=100)
    assert hot
    split = (hot_key_left_join(attempts.select("attempt_id", "SK_ID_CURR"),
                               known.withColumn("known", F.lit(True)), "SK_ID_CURR", min_rows=100)
             .select("attempt_id", "known"))
    plain = (attempts.select("attempt_id", "SK_ID_CURR")
             .join(known.withColumn("known", F.lit(True)), "SK_ID_CURR", "left")
             .select("attempt_id", "known"))
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    accepted = accepted_attempts(attempts, apps)
    rejected = quarantined_attempts(attempts, apps)
    assert accepted.count() + rejected.count() == attempts.select("attempt_id").distinct().count()


def test_rows_pass_the_lookup_without_being_sorted(spark):
    got = hot_key_left_join(_rows(spark), _lookup(spark), "k", min_rows=1000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_merges_take_more_tasks_as_tables_grow(spark, monkeypatch):
    rows = _rows(spark)
    assert dealt_by_key(rows, "k").rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 3)
    assert dealt_by_key(rows, "k").rdd.getNumPartitions() == 17
    assert sorted(dealt_by_key(rows, "k").collect(), key=str) == sorted(rows.collect(), key=str)


def test_dealt_merges_return_the_same_rows(spark, medium_dir, monkeypatch):
    attempts, apps, payments = (read_table(spark, medium_dir, t) for t in ("contact_attempts", "applications", "payments"))

    def merged():
        return [current_applications(apps), latest_payments(payments), accepted_attempts(attempts, apps)]

    whole = merged()
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 1000)
    for before, after in zip(whole, merged()):
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    plan = first_deliveries(attempts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Exchange ") == 1


def test_lookup_takes_more_tasks_as_tables_grow(spark, monkeypatch):
    rows, lookup = _rows(spark), _lookup(spark)
    expected = sorted(rows.join(lookup, "k", "left").select("row_id", "k", "v").collect(), key=str)
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 3)
    for min_rows in (5, 1000):
        got = hot_key_left_join(rows, lookup, "k", min_rows=min_rows)
        assert sorted(got.select("row_id", "k", "v").collect(), key=str) == expected
        assert got._jdf.queryExecution().executedPlan().toString().count(", 17), REPARTITION_BY_NUM") == 2


def test_borrowers_are_grouped_where_they_were_looked_up(spark, medium_dir, monkeypatch):
    attempts, apps = (read_table(spark, medium_dir, t) for t in ("contact_attempts", "applications"))
    expected = contact_days(accepted_attempts(attempts, apps))
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 1000)
    grouped = accepted_attempts(attempts, apps, per_borrower=contact_days)
    assert grouped.exceptAll(expected).isEmpty() and expected.exceptAll(grouped).isEmpty()
    # No more shuffles than for the attempts themselves: grouping takes none.
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
                for df in (accepted_attempts(attempts, apps), grouped)]
    assert shuffles[0] == shuffles[1]


def test_grouping_per_key_is_whole_on_both_sides_of_the_split(spark):
    rows, lookup = _rows(spark), _lookup(spark)
    expected = sorted(rows.join(lookup, "k", "left").groupBy("k", "v").count().collect(), key=str)
    for min_rows in (5, 1000):
        got = hot_key_left_join(rows, lookup, "k", min_rows=min_rows, then=lambda joined: joined.groupBy("k", "v").count())
        assert sorted(got.collect(), key=str) == expected


def test_plan_adherence_is_the_same_in_many_tasks(spark, medium_dir, monkeypatch):
    whole = plan_adherence_job(spark, medium_dir).collect()
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 100)
    dealt = plan_adherence_job(spark, medium_dir)
    assert sorted(dealt.collect(), key=str) == sorted(whole, key=str)
    # The planned contacts are dealt by borrower too, besides the log, its lookup and the known borrowers.
    assert dealt._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 4


def test_observed_outcomes_are_the_same_in_many_tasks(spark, medium_dir, scratch, monkeypatch):
    whole = experiment_results_observed_job(spark, medium_dir, f"{scratch}/whole")
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 100)
    dealt = experiment_results_observed_job(spark, medium_dir, f"{scratch}/dealt")
    assert whole.exceptAll(dealt).isEmpty() and dealt.exceptAll(whole).isEmpty()
    # Outcomes meet the results in as many tasks as the borrowers need, not in the session's eight.
    current = load_current(spark, medium_dir)
    outcomes = load_outcomes(spark, medium_dir, current=current)
    assert outcomes.rdd.getNumPartitions() == -(-current.count() // 100)


def test_rows_for_uplift_take_more_tasks_as_borrowers_are_added(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(hotkeys, "ROWS_PER_MERGE_TASK", 100)
    learned_from = load_observed_results(spark, medium_dir).select("SK_ID_CURR", "arm", "responded", "risk_tier")
    assert learned_from.rdd.getNumPartitions() == -(-learned_from.count() // 100)
