"""Intervals, adjustment, time to payment and exact sums against plain versions. All rows are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrearskit.functions.columns import money_sum
from arrearskit.operators import inference, reports
from arrearskit.plans import jobs, pipeline
from arrearskit.plans.sql_reports import SQL_REPORTS, run_report
from arrearskit.sources.readers import MissingColumnsError, read_applications_csv
from arrearskit.sources.schemas import APPLICATION_COLUMNS

START = dt.datetime(2026, 1, 1)


def at(day: float) -> dt.datetime:
    return START + dt.timedelta(days=day)


# ---- sums of money ----

def test_money_adds_up_to_the_same_total_in_any_order(spark):
    rng = np.random.default_rng(1)
    amounts = spark.createDataFrame([(float(a),) for a in np.round(rng.lognormal(9, 3, 5000), 2)], "amount double")
    totals = {amounts.repartition(n).agg(money_sum("amount")).first()[0] for n in (1, 7, 64)}
    assert len(totals) == 1
    odd = spark.createDataFrame([(0.1,), (0.2,), (None,)], "amount double")
    assert odd.agg(money_sum("amount")).first()[0] == 0.3
    assert odd.where("amount is null").agg(money_sum("amount")).first()[0] is None
    assert odd.union(spark.createDataFrame([(float("inf"),)], "amount double")).agg(money_sum("amount")).first()[0] == float("inf")


def test_reports_do_not_depend_on_partitioning(spark, medium_dir, scratch):
    results = jobs.experiment_results_job(spark, medium_dir, output_dir=f"{scratch}/run")
    builds = [reports.arm_summary, reports.chi_square_test, reports.experiment_cube, *pipeline.BREAKDOWNS.values()]
    builds += [lambda r, name=name: run_report(name, r) for name in SQL_REPORTS]
    for build in builds:
        one, many = (sorted(map(str, build(results.repartition(n)).collect())) for n in (1, 64))
        assert one == many
    combined = reports.combine_results(results.repartition(64))
    assert reports.arm_summary(combined).collect() == reports.arm_summary(results).collect()


# ---- applications from CSV ----

def write_csv(path: str, header: list[str], rows: list[dict]) -> str:
    with open(path, "w", encoding="utf-8") as file:
        file.write(",".join(header) + "\n")
        file.writelines(",".join(str(row.get(name, "")) for name in header) + "\n" for row in rows)
    return path


def test_csv_columns_that_differ_in_case_and_values_with_line_breaks(spark, scratch):
    row = {name: "1" for name in APPLICATION_COLUMNS} | {"target": "9", "note": "x"}
    rows = [row | {"SK_ID_CURR": 1, "NAME_CONTRACT_TYPE": '"Cash\nloans, ""new"" "'}, row | {"SK_ID_CURR": 2, "note": '"two\r\nlines"'}]
    path = write_csv(os.path.join(scratch, "own.csv"), ["target", "﻿note", *APPLICATION_COLUMNS, "TARGET"], rows)
    found = read_applications_csv(spark, path).orderBy("SK_ID_CURR").collect()
    assert [r["SK_ID_CURR"] for r in found] == [1, 2] and {r["TARGET"] for r in found} == {1}
    assert found[0]["NAME_CONTRACT_TYPE"] == 'Cash\nloans, "new" '
    short = write_csv(os.path.join(scratch, "short.csv"), ["target", *APPLICATION_COLUMNS[2:]], [row])
    with pytest.raises(MissingColumnsError, match="SK_ID_CURR, TARGET"):
        read_applications_csv(spark, short)


# ---- bootstrap ----

def outcome_rows(count: int) -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = []
    for i in range(count):
        responded = int(rng.random() < 0.4)
        amount = float(np.round(rng.lognormal(5, 1) * (1.2 if i % 2 else 1), 2)) if responded else None
        rows.append((i, ("Control", "Treatment")[i % 2], responded, amount))
    return rows


def test_bootstrap_intervals_equal_plain_resampling(spark):
    rows = outcome_rows(1500)
    results = spark.createDataFrame(rows, "SK_ID_CURR long, arm string, responded int, amount_recovered double")
    found = {r["metric"]: r for r in inference.recovery_bootstrap(results).collect()}
    again = {r["metric"]: r for r in inference.recovery_bootstrap(results.repartition(13)).collect()}
    assert found == again
    rng = np.random.default_rng(3)
    arms = {arm: np.array([(r[2], r[3] or 0) for r in rows if r[1] == arm]) for arm in ("Control", "Treatment")}

    def lift(picked, metric):
        means = [(s[:, 1].sum() / (len(s) if metric == "recovery_per_borrower" else s[:, 0].sum())) for s in picked]
        return (means[1] / means[0] - 1) * 100

    for metric, r in found.items():
        assert r["lift_pct"] == pytest.approx(lift(arms.values(), metric))
        plain = [lift([a[rng.integers(len(a), size=len(a))] for a in arms.values()], metric) for _ in range(4000)]
        low, high = np.percentile(plain, [2.5, 97.5])
        assert abs(r["ci_low_pct"] - low) < 0.15 * (high - low) and abs(r["ci_high_pct"] - high) < 0.15 * (high - low)


def test_bootstrap_without_an_arm_or_responders(spark):
    schema = "arm string, responded int, amount_recovered double"
    for rows in ([], [("Control", 1, 5.0)], [("Control", 0, 0.0), ("Treatment", 0, None), (None, 1, 3.0)]):
        found = inference.recovery_bootstrap(spark.createDataFrame(rows, schema), replicates=50).collect()
        assert sorted(map(tuple, found)) == [("recovery_per_borrower", None, None, None), ("recovery_per_responder", None, None, None)]


# ---- regression adjustment ----

def test_adjusted_lift_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    n = 400
    arm, credit, income, score = rng.integers(0, 2, n), rng.lognormal(12, 1, n), rng.lognormal(11, 1, n), rng.random(n)
    responded = (rng.random(n) < 0.2 + 0.2 * arm + 0.3 * score).astype(int)
    amount = responded * credit * (0.5 + 0.1 * arm)
    rows = [(("Control", "Treatment")[arm[i]], float(credit[i]), float(income[i]), float(score[i]), int(responded[i]), float(amount[i])) for i in range(n)]
    rows += [("Control", None, 1.0, 0.5, 1, 1e9), ("Treatment", 1.0, float("inf"), 0.5, 1, 1e9), ("Treatment", 1.0, 1.0, float("nan"), 1, 1e9), (None, 1.0, 1.0, 0.5, 1, 1e9)]
    schema = "arm string, AMT_CREDIT double, AMT_INCOME_TOTAL double, ext_score_avg double, responded int, amount_recovered double"
    results = spark.createDataFrame(rows, schema)
    found = {r["outcome"]: r for r in inference.adjusted_lift(results).collect()}
    x = np.column_stack([np.ones(n), arm, credit, income, score])
    for name, y in (("responded", responded), ("amount_recovered", amount)):
        slopes, rest, *_ = np.linalg.lstsq(x / np.abs(x).max(0), y, rcond=None)
        slope = slopes[1]
        scaled = x / np.abs(x).max(0)
        error = np.sqrt(rest[0] / (n - 5) * np.linalg.inv(scaled.T @ scaled)[1, 1])
        r = found[name]
        assert r["borrowers"] == n and r["plain_difference"] == pytest.approx(y[arm == 1].mean() - y[arm == 0].mean())
        assert r["adjusted_difference"] == pytest.approx(slope) and r["std_error"] == pytest.approx(error)
        assert r["ci_high"] - r["ci_low"] == pytest.approx(3.92 * error)
    cents = results.withColumn("AMT_CREDIT", F.col("AMT_CREDIT") * 1e6)
    assert inference.adjusted_lift(cents).first()["adjusted_difference"] == pytest.approx(found["responded"]["adjusted_difference"])
    same = results.withColumn("AMT_INCOME_TOTAL", F.col("AMT_CREDIT") * 2)
    assert [inference.adjusted_lift(same).first()[c] is None for c in ("plain_difference", "adjusted_difference")] == [False, True]
    assert tuple(inference.adjusted_lift(results.where("arm = 'Control'")).first())[2:] == (None,) * 5
    assert tuple(inference.adjusted_lift(results.limit(0)).first()) == ("responded", 0, None, None, None, None, None)


# ---- time to payment ----

def test_paid_share_of_a_worked_example(spark):
    attempts = spark.createDataFrame([(1, at(0)), (2, at(0)), (2, at(1)), (3, at(2.5)), (4, at(0)), (9, at(5.5))], "SK_ID_CURR long, attempted_at timestamp")
    payments = spark.createDataFrame([(1, at(2.4), "SETTLED", 5.0), (1, at(1), "FAILED", 5.0), (2, at(5.2), "SETTLED", 1.0), (3, at(1), "SETTLED", 1.0),
                                      (3, at(3), "SETTLED", -1.0)], "SK_ID_CURR long, paid_at timestamp, status string, amount double")
    results = spark.createDataFrame([(1, "Control"), (2, "Control"), (3, "Control"), (4, None), (5, "Treatment")], "SK_ID_CURR long, arm string")
    found = [tuple(r) for r in inference.time_to_payment(attempts, payments, results).collect()]
    assert found == [("Control", 2, 3, 1, pytest.approx(1 / 3)), ("Control", 5, 1, 1, pytest.approx(1.0))]


# ---- reach ----
