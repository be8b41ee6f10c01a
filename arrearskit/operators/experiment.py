"""The outreach experiment: arm split, contact strategy, response chance,
sampled response and recovered amount.

Every random choice is a keyed hash of (seed, salt, borrower id), so the
same input and seed give the same arms and outcomes under any partitioning
or row order.  The arm split and the response draw use different salts and
are therefore independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import clip, keyed_uniform

CONTROL, TREATMENT = "Control", "Treatment"
ARM_SALT, RESPONSE_SALT = "arm", "response"

# The flat plan every Control borrower gets.
CONTROL_CHANNEL = "CALL"
CONTROL_WINDOW = "Morning (9-11 AM)"
CONTROL_OFFER = "Payment Reminder"
CONTROL_RATE = 0.38
# Control recovers this share of the credit when the borrower responds.
CONTROL_RECOVERY_SHARE = 0.90
# Treatment propensity: control rate x channel match x optimal timing + urgency.
CHANNEL_MULTIPLIER = {"CALL": 1.15, "SMS": 1.12, "EMAIL": 1.10}
DEFAULT_CHANNEL_MULTIPLIER = 1.10
OPTIMAL_TIMING_MULTIPLIER = 1.20
URGENCY_BOOST = 0.05
MAX_RESPONSE_RATE = 0.95

# Bins per stratum for the two-level ranking: only one bin per stratum is ever
# sorted, so a stratum of n rows sorts about n / 4096 of them in one task.
DEFAULT_BINS = 4096
# Largest number of strata whose split plan is broadcast to the rows.
_BROADCAST_STRATA = 100_000


def stratified_split(df: DataFrame, strata: str | list[str] = "dpd_bucket",
                     key: str = "SK_ID_CURR", fraction: float = 0.5, seed: int = 42,
                     arm_col: str = "arm", bins: int = DEFAULT_BINS, salt: str = ARM_SALT) -> DataFrame:
    """Exactly ``floor(n * fraction)`` Treatment rows in each stratum of n rows.

    Treatment is the set of rows with the smallest keyed draws (ties by key),
    a uniform choice without replacement that depends only on the seed and
    the stratum's keys.  ``salt`` names the purpose: draws for different
    purposes are independent.  NULL strata form their own group.

    A window over a whole stratum would put each stratum on one task, so the
    ranking runs in two levels and stays lazy (no driver round trip):

    1. rows are binned by their draw and counted per (stratum, bin), a table
       of at most strata x ``bins`` rows;
    2. a running sum over that small table finds, per stratum, the bin that
       holds the last Treatment row and how many of its rows are needed;
    3. only that boundary bin is ranked row by row, giving one threshold
       (draw, key) per stratum;
    4. every row is then decided by comparing its bin, and in the boundary
       bin its (draw, key), with its stratum's one-row plan.

    The joins in steps 3 and 4 are against tables with one row per stratum;
    the plan of up to 100,000 strata is broadcast, so the rows themselves are
    not shuffled.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    strata = [strata] if isinstance(strata, str) else list(strata)
    # Non-null encoding of the stratum (NULL flag plus value as text), so the
    # per-stratum tables join back with plain equi-joins and NULL is a group.
    skey = {}
    for i, c in enumerate(strata):
        skey[f"_n{i}"] = F.col(c).isNull()
        skey[f"_v{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
    keys = list(skey)
    u = keyed_uniform(F.col(key), seed, salt)
    with_bin = df.withColumns({**skey, "_u": u,
                               "_bin": F.least(F.floor(u * F.lit(bins)).cast("int"), F.lit(bins - 1))})

    counts = with_bin.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    by_bin = Window.partitionBy(*keys).orderBy("_bin")
    cum = (counts
           .withColumn("_upto", F.sum("_cnt").over(by_bin.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys)))
           .withColumn("_quota", F.floor(F.col("_n") * F.lit(float(fraction))).cast("bigint")))
    # The boundary bin holds the quota-th row: before < quota <= before + cnt.
    boundary = (cum.where((F.col("_upto") - F.col("_cnt") < F.col("_quota")) & (F.col("_quota") <= F.col("_upto")))
                .select(*keys, F.col("_bin").alias("_bbin"),
                        (F.col("_quota") - (F.col("_upto") - F.col("_cnt"))).alias("_need")))

    in_boundary = (with_bin.select(*keys, "_bin", "_u", key).join(boundary, keys, "inner")
                   .where(F.col("_bin") == F.col("_bbin")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_u", key))
    thresholds = (in_boundary.select(*keys, "_bbin", "_u", key, "_need", rank.alias("_rank"))
                  .where(F.col("_rank") == F.col("_need"))
                  .select(*keys, "_bbin", F.struct(F.col("_u").alias("u"), F.col(key).alias("k")).alias("_last")))

    # One row per stratum.  When the strata are few (checked, with one pass
    # over the key columns) the plan is read once and broadcast, so the
    # borrower rows are never shuffled; otherwise it stays a distributed join.
    small = thresholds.limit(_BROADCAST_STRATA + 1).collect()
    if len(small) <= _BROADCAST_STRATA:
        thresholds = F.broadcast(df.sparkSession.createDataFrame(small, thresholds.schema))
    decided = with_bin.join(thresholds, keys, "left")
    mine = F.struct(F.col("_u").alias("u"), F.col(key).alias("k"))
    treated = (F.col("_bbin").isNotNull()
               & ((F.col("_bin") < F.col("_bbin"))
                  | ((F.col("_bin") == F.col("_bbin")) & (mine <= F.col("_last")))))
    arm = F.when(treated, F.lit(TREATMENT)).otherwise(F.lit(CONTROL))
    return decided.select(*df.columns, arm.alias(arm_col))


def treatment_rate(channel: Column, urgent: Column) -> Column:
    """Modelled response chance under the segmented strategy."""
    expr = None
    for name, m in CHANNEL_MULTIPLIER.items():
        expr = (F.when(channel == F.lit(name), F.lit(m)) if expr is None
                else expr.when(channel == F.lit(name), F.lit(m)))
    mult = expr.otherwise(F.lit(DEFAULT_CHANNEL_MULTIPLIER))
    boost = F.when(urgent, F.lit(URGENCY_BOOST)).otherwise(F.lit(0.0))
    return clip(F.lit(CONTROL_RATE) * mult * F.lit(OPTIMAL_TIMING_MULTIPLIER) + boost,
                0.0, MAX_RESPONSE_RATE)


def with_strategy(df: DataFrame, arm_col: str = "arm") -> DataFrame:
    """Control gets the flat plan; Treatment its own channel, window and offer."""
    treated = F.col(arm_col) == F.lit(TREATMENT)
    control = F.col(arm_col) == F.lit(CONTROL)
    return df.withColumns({
        "strategy_channel": F.when(control, F.lit(CONTROL_CHANNEL)).when(treated, F.col("preferred_channel")),
        "strategy_window": F.when(control, F.lit(CONTROL_WINDOW)).when(treated, F.col("optimal_contact_window")),
        "strategy_offer": F.when(control, F.lit(CONTROL_OFFER)).when(treated, F.col("offer_type")),
        "strategy_response_rate": F.when(control, F.lit(CONTROL_RATE)).when(
            treated, treatment_rate(F.col("preferred_channel"), F.col("urgency_flag"))),
    })


def probability_flag(key: Column, p: Column, seed: int = 42, salt: str = RESPONSE_SALT) -> Column:
    """1 with probability ``p`` (clipped to [0, 1], NULL as 0), independently per key."""
    prob = F.coalesce(clip(p, 0.0, 1.0), F.lit(0.0))
    return (keyed_uniform(key, seed, salt) < prob).cast("int")


def probability_sample(df: DataFrame, p_col: str = "base_response_rate", key: str = "SK_ID_CURR",
                       seed: int = 42) -> DataFrame:
    """Poisson sampling: each row flagged with its own probability."""
    p = F.coalesce(clip(F.col(p_col).cast("double"), 0.0, 1.0), F.lit(0.0))
    return df.select(key, p.alias("p"), probability_flag(F.col(key), p, seed).alias("flag"))


def with_sampled_outcomes(df: DataFrame, seed: int = 42, key: str = "SK_ID_CURR",
                          arm_col: str = "arm") -> DataFrame:
    """Sampled response and the amount recovered from it."""
    responded = probability_flag(F.col(key), F.col("strategy_response_rate"), seed)
    with_resp = df.withColumn("responded", responded)
    return with_resp.withColumn("amount_recovered", recovered_amount(F.col("responded"), F.col(arm_col)))


def recovered_amount(responded: Column, arm: Column) -> Column:
    """0 without a response; otherwise 90% of credit (Control) or the offer's
    expected recovery (Treatment)."""
    return (F.when(responded != 1, F.lit(0.0))
            .when(arm == F.lit(CONTROL), F.col("AMT_CREDIT") * F.lit(CONTROL_RECOVERY_SHARE))
            .when(arm == F.lit(TREATMENT), F.col("expected_recovery_amt"))
            .otherwise(F.lit(0.0)))


def experiment_results(offers: DataFrame, fraction: float = 0.5, seed: int = 42,
                       strata: str = "dpd_bucket") -> DataFrame:
    """Split, apply each arm's strategy, score, sample response and recovery."""
    split = stratified_split(offers, strata=strata, fraction=fraction, seed=seed)
    return with_sampled_outcomes(with_strategy(split), seed)
