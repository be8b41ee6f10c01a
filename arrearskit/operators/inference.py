"""How sure the difference between the arms is: resampling, adjustment for covariates, and time to payment.

Each figure comes from sums that Spark gathers in one pass over the borrowers;
what is left to solve is a handful of numbers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import exact
from arrearskit.operators.experiment import CONTROL, TREATMENT
from arrearskit.operators.hotkeys import hot_key_left_join
from arrearskit.operators.payments import is_settled_recovery

COVARIATES = ["AMT_CREDIT", "AMT_INCOME_TOTAL", "ext_score_avg"]
DAY = 86_400_000_000  # microseconds
_UNITS = 10_000       # amounts are resampled in ten-thousandths, as whole numbers
_HIGH = 1_000_000_000

# Functions that run inside tasks are sent along, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ------------------------------------------------------------------ bootstrap

def _resample(replicates: int):
    """Sums over one partition for every replicate; replicate 0 holds the data as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {arm: np.zeros((4, replicates + 1), np.int64) for arm in (CONTROL, TREATMENT)}
        for batch in batches:
            for arm, responded, amount, borrowers, key in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                # The sum of Poisson weights of equal borrowers is Poisson again, so each kind of borrower is drawn once.
                drawn = np.random.Generator(np.random.Philox(key=key % 2**64)).poisson(borrowers, replicates)
                weight = np.concatenate(([borrowers], drawn)).astype(np.int64)
                high, low = divmod(amount, _HIGH)
                sums[arm] += np.array([[1], [responded], [high], [low]]) * weight
        for arm, (rows, responded, high, low) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([arm] * (replicates + 1)), pa.array(np.arange(replicates + 1)), *map(pa.array, (rows, responded, high, low))],
                names=["arm", "replicate", "borrowers", "responded", "high", "low"])
    return run


def recovery_bootstrap(results: DataFrame, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Relative lift in recovery per borrower and per responder, with 95% intervals from a Poisson bootstrap.

    All replicates are drawn in one pass.  A borrower's weights depend on the seed
    and its own figures alone, so the intervals don't change with partitioning.
    """
    amount = (F.coalesce(exact("amount_recovered"), F.lit(0)) * _UNITS).cast("long")
    kinds = (results.where(F.col("arm").isin(CONTROL, TREATMENT))
             .groupBy("arm", F.coalesce("responded", F.lit(0)).cast("long").alias("responded"), amount.alias("amount"))
             .agg(F.count("*").alias("borrowers"))
             .withColumn("key", F.xxhash64(F.lit(seed), "arm", "responded", "amount")))
    drawn = kinds.mapInArrow(_resample(replicates), "arm string, replicate long, borrowers long, responded long, high long, low long")
    whole = F.sum(F.col("high").cast("decimal(28, 0)") * _HIGH + F.col("low")).cast("double") / _UNITS
    sums = drawn.groupBy("replicate", "arm").agg(whole.alias("total"), F.sum("borrowers").alias("recovery_per_borrower"),
                                                 F.sum("responded").alias("recovery_per_responder"))
    each = sums.unpivot(["replicate", "arm", "total"], ["recovery_per_borrower", "recovery_per_responder"], "metric", "heads")
    mean = F.try_divide("total", F.col("heads").cast("double"))
    arms = each.groupBy("metric", "replicate").agg(*[F.max(F.when(F.col("arm") == arm, mean)).alias(arm) for arm in (CONTROL, TREATMENT)])
    lifts = arms.select("metric", "replicate", ((F.try_divide(TREATMENT, CONTROL) - 1) * 100).alias("lift"))
    found = F.when(F.col("replicate") == 0, F.col("lift"))
    others = F.when(F.col("replicate") > 0, F.col("lift"))
    figures = lifts.groupBy("metric").agg(F.max(found).alias("lift_pct"), F.percentile(others, F.lit(0.025)).alias("low"),
                                          F.percentile(others, F.lit(0.975)).alias("high"))
    names = results.sparkSession.createDataFrame([("recovery_per_borrower",), ("recovery_per_responder",)], "metric string")
    known = F.col("lift_pct").isNotNull()
    return names.join(figures, "metric", "left").select("metric", "lift_pct", F.when(known, F.col("low")).alias("ci_low_pct"),
                                                        F.when(known, F.col("high")).alias("ci_high_pct"))


# ------------------------------------------------------------------ regression adjustment

_OUTCOMES = ["responded", "amount_recovered"]
_FEATURES = ["treated", *COVARIATES]
_LIFT = ("outcome string, borrowers bigint, plain_difference double, adjusted_difference double, std_error double, "
         "ci_low double, ci_high double")


def _fit(borrowers: int, moments: np.ndarray, outcome: int) -> list[float | None]:
    """Plain and adjusted difference, error and interval from the covariances of features and outcomes."""
    count = len(_FEATURES)
    scale = np.sqrt(np.diag(moments)[:count])
    if borrowers < 2 or not scale[0] > 0:
        return [None] * 5
    plain = moments[0, outcome] / moments[0, 0]
    free = borrowers - count - 1
    if free < 1 or not (scale > 0).all():
        return [plain] + [None] * 4
    related = moments[:count, :count] / np.outer(scale, scale)  # the same for any unit of a covariate
    if np.linalg.eigvalsh(related)[0] < 1e-10:
        return [plain] + [None] * 4
    inverse = np.linalg.inv(related)
    slopes = inverse @ (moments[:count, outcome] / scale)
    residual = max(0.0, moments[outcome, outcome] - slopes @ (moments[:count, outcome] / scale))
    difference, error = slopes[0] / scale[0], np.sqrt(residual / free * inverse[0, 0]) / scale[0]
    return [plain, difference, error, difference - 1.96 * error, difference + 1.96 * error]


def adjusted_lift(results: DataFrame) -> DataFrame:
    """Difference between the arms in response and recovery per borrower, corrected for credit, income and score.

    Least squares of each outcome on the arm and the covariates.  One pass gathers
    the covariances of all columns; the fit needs nothing else.  Borrowers without
    a finite value in every covariate are left out.
    """
    columns = {"treated": (F.col("arm") == TREATMENT).cast("double")}
    columns |= {c: F.col(c).cast("double") for c in COVARIATES}
    columns |= {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in _OUTCOMES}
    rows = results.where(F.col("arm").isin(CONTROL, TREATMENT)).select(*[c.alias(name) for name, c in columns.items()])
    for name in COVARIATES:
        rows = rows.where(F.abs(name) < float("inf"))  # neither NULL nor NaN
    names = list(columns)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(F.count("*").alias("borrowers"), *[F.covar_pop(names[i], names[j]).alias(f"m{i}_{j}") for i, j in pairs])

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                moments = np.zeros((len(names), len(names)))
                for i, j in pairs:
                    moments[i, j] = moments[j, i] = row[f"m{i}_{j}"] if row["borrowers"] else 0
                made = [[outcome, row["borrowers"], *_fit(row["borrowers"], moments, names.index(outcome))] for outcome in _OUTCOMES]
                yield pd.DataFrame(made, columns=[c.split()[0] for c in _LIFT.split(", ")])

    return sums.mapInPandas(solve, _LIFT)


# ------------------------------------------------------------------ time to payment

def time_to_payment(accepted: DataFrame, latest: DataFrame, results: DataFrame) -> DataFrame:
    """Share of contacted borrowers who have paid by each day since their first contact, per arm (Kaplan-Meier).

    A borrower is followed from its first attempt to its first settled payment
    after that, or to the last event on record.  Days are whole spans of 24 hours.
    The borrowers of a day are counted first, so the running product goes over
    one row per arm and day.
    """
    first = accepted.groupBy("SK_ID_CURR").agg(F.min(F.unix_micros("attempted_at")).alias("start"))
    settled = latest.where(is_settled_recovery()).select("SK_ID_CURR", F.unix_micros("paid_at").alias("paid_at"))
    ends = [accepted.agg(F.max(F.unix_micros("attempted_at"))).first()[0], settled.agg(F.max("paid_at")).first()[0]]
    end = max([e for e in ends if e is not None], default=0)
    paid = (hot_key_left_join(settled, first, "SK_ID_CURR").where("paid_at >= start")
            .groupBy("SK_ID_CURR").agg(F.min("paid_at").alias("paid_at")))
    followed = (results.where(F.col("arm").isNotNull()).select("SK_ID_CURR", "arm").join(first, "SK_ID_CURR")
                .join(paid, "SK_ID_CURR", "left"))
    day = F.floor((F.coalesce("paid_at", F.lit(end)) - F.col("start")) / DAY).cast("int")
    days = followed.groupBy("arm", day.alias("day")).agg(F.count("*").alias("ending"), F.count("paid_at").alias("paid"))
    at_risk = F.sum("ending").over(Window.partitionBy("arm").orderBy(F.desc("day")))
    unpaid = F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.partitionBy("arm").orderBy("day"))
    return (days.withColumn("at_risk", at_risk).where("paid > 0").withColumn("paid_share", 1 - unpaid)
            .select("arm", "day", "at_risk", "paid", "paid_share").orderBy("arm", "day"))
