"""How collection work pays off: agents, promises, payment methods, reversals, repeated contact and the arms' difference.

Every report first combines rows per borrower (or per borrower and week), so a
borrower who owns a large share of the log or of the payments is a few small rows
before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import exact, money_sum, rnd, utc_date
from arrearskit.operators.hotkeys import dealt_by_key
from arrearskit.operators.outreach import hour_window
from arrearskit.operators.payments import is_settled_recovery, latest_payments

REACHED = ["CONNECTED", "PROMISE_TO_PAY", "REFUSED"]
LAST_NUMBER = 10  # this attempt number stands for all later ones too
UNREACHABLE = ["OPTED_OUT", "WRONG_NUMBER", "BOUNCED"]  # outcomes that close a channel to a borrower
HOUR = 3_600_000_000  # microseconds


def _pct(part: str, whole: str) -> Column:
    return rnd(F.col(part) / F.col(whole) * F.lit(100), 2)


def _count_if(condition: Column) -> Column:
    return F.count_if(condition).cast("bigint")


def agent_performance(accepted: DataFrame) -> DataFrame:
    """Per calling agent: attempts, borrowers reached, responses and promises, with their rates."""
    calls = accepted.where((F.col("channel") == "CALL") & F.col("agent_id").isNotNull())
    counts = calls.groupBy("agent_id").agg(
        F.count("*").alias("attempts"), _count_if(F.col("outcome").isin(*REACHED)).alias("connected"),
        _count_if(F.col("responded")).alias("responded"), _count_if(F.col("outcome") == "PROMISE_TO_PAY").alias("promises"))
    return counts.select("*", _pct("connected", "attempts").alias("connect_rate_pct"),
                         _pct("responded", "attempts").alias("response_rate_pct"), _pct("promises", "attempts").alias("promise_rate_pct"))


def promise_to_pay_kept(accepted: DataFrame, latest: DataFrame, days: int = 7) -> DataFrame:
    """Share of promises that a settled payment followed within ``days``, per channel and offer.

    Time is cut into periods of that length.  A payment in time lies in the
    promise's own period or in the next one, so the last payment of the one and
    the first of the other decide, and no promise is paired with every payment.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    span = F.lit(days * 86_400_000_000)

    def period(micros: Column) -> Column:
        return F.floor((micros - F.pmod(micros, span)) / span)

    paid = latest.where(is_settled_recovery()).select("SK_ID_CURR", F.unix_micros("paid_at").alias("at"))
    paid = paid.groupBy("SK_ID_CURR", period(F.col("at")).alias("period")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    promised = (accepted.where(F.col("outcome") == "PROMISE_TO_PAY")
                .select("SK_ID_CURR", "channel", "offer_type", F.unix_micros("attempted_at").alias("at"))
                .withColumn("period", period(F.col("at"))))
    own = paid.select("SK_ID_CURR", "period", "last")
    following = paid.select("SK_ID_CURR", (F.col("period") - 1).alias("period"), "first")
    met = promised.join(own, ["SK_ID_CURR", "period"], "left").join(following, ["SK_ID_CURR", "period"], "left")
    in_time = (F.col("last") >= F.col("at")) | (F.col("first") <= F.col("at") + span)
    counts = met.groupBy("channel", "offer_type").agg(F.count("*").alias("promises"), _count_if(in_time).alias("kept"))
    return counts.withColumn("kept_rate_pct", _pct("kept", "promises"))


def payment_method_mix(latest: DataFrame, results: DataFrame) -> DataFrame:
    """Settled recovery per arm and payment method, with the method's share of the arm's recovery."""
    each = latest.where(is_settled_recovery()).groupBy("SK_ID_CURR", "method").agg(
        F.count("*").alias("payments"), money_sum("amount").alias("amount"))
    arms = results.where(F.col("arm").isNotNull()).select("SK_ID_CURR", "arm")
    mix = each.join(arms, "SK_ID_CURR").groupBy("arm", "method").agg(
        F.sum("payments").cast("bigint").alias("payments"), F.count("*").alias("borrowers"), money_sum("amount").alias("recovered_amount"))
    total = F.sum(exact("recovered_amount")).over(Window.partitionBy("arm")).cast("double")
    return mix.withColumn("share_pct", rnd(F.col("recovered_amount") / total * F.lit(100), 2))


def reversal_rate_by_method(payments: DataFrame) -> DataFrame:
    """Share of payments that settled and were reversed later, per payment method and UTC date of payment."""
    settled = payments.where(F.col("status") == "SETTLED").select("payment_id").distinct()
    final = latest_payments(payments).join(settled, "payment_id", "left_semi")
    counts = final.groupBy(utc_date(F.col("paid_at")).alias("paid_date"), "method").agg(
        F.count("*").alias("settled_payments"), _count_if(F.col("status") == "REVERSED").alias("reversed_payments"))
    return counts.withColumn("reversal_rate_pct", _pct("reversed_payments", "settled_payments"))


def response_by_attempt_number(accepted: DataFrame) -> DataFrame:
    """Response to a borrower's first, second and later attempts; the last number stands for all after it.

    Only each borrower's first attempts are ranked.  The rest is what the totals
    leave over, so a borrower with very many attempts is never sorted whole.
    """
    responded = F.coalesce(F.col("responded"), F.lit(False))
    rows = accepted.select("SK_ID_CURR", "attempted_at", "attempt_id", responded.alias("responded"))
    order = Window.partitionBy("SK_ID_CURR").orderBy("attempted_at", "attempt_id")
    early = rows.withColumn("attempt_number", F.row_number().over(order)).where(F.col("attempt_number") < LAST_NUMBER)
    before = F.max("responded").over(order.rowsBetween(Window.unboundedPreceding, -1))
    early = early.withColumn("first", F.col("responded") & ~F.coalesce(before, F.lit(False)))
    ranked = early.groupBy("attempt_number").agg(F.count("*").alias("attempts"), _count_if(F.col("responded")).alias("responded"),
                                                 _count_if(F.col("first")).alias("first_responses"))
    borrowers = rows.groupBy("SK_ID_CURR").agg(F.count("*").alias("n"), _count_if(F.col("responded")).alias("r"))
    names = ["attempts", "responded", "first_responses"]
    whole = borrowers.agg(F.sum("n").alias("attempts"), F.sum("r").alias("responded"), _count_if(F.col("r") > 0).alias("first_responses"))
    left = ranked.select(*[(-F.col(c)).alias(c) for c in names]).union(whole.select(*names)).agg(*[F.sum(c).alias(c) for c in names])
    both = ranked.union(left.where(F.col("attempts") > 0).select(F.lit(LAST_NUMBER), *names))
    return both.withColumn("response_rate_pct", _pct("responded", "attempts")).orderBy("attempt_number")


def recovery_significance(results: DataFrame) -> DataFrame:
    """Difference in recovery per borrower between the arms, with its standard error and 95% interval."""
    amount = F.coalesce("amount_recovered", F.lit(0.0))
    columns = []
    for arm in ("Control", "Treatment"):
        own, name = F.when(F.col("arm") == arm, amount), arm.lower()
        columns += [F.count(own).alias(f"{name}_borrowers"), F.avg(own).alias(f"{name}_mean"), F.var_samp(own).alias(f"{name}_var")]
    error = F.sqrt(F.try_divide("control_var", "control_borrowers") + F.try_divide("treatment_var", "treatment_borrowers"))
    figures = (results.agg(*columns).withColumn("difference", F.col("treatment_mean") - F.col("control_mean"))
               .withColumn("std_error", error)
               .withColumn("ci_low", F.col("difference") - 1.96 * F.col("std_error"))
               .withColumn("ci_high", F.col("difference") + 1.96 * F.col("std_error")))
    return figures.select("control_borrowers", "treatment_borrowers", "control_mean", "treatment_mean", "difference", "std_error",
                          "ci_low", "ci_high", ((F.col("ci_low") > 0) | (F.col("ci_high") < 0)).alias("significant_at_95"))


def contact_plan(accepted: DataFrame, offers: DataFrame) -> DataFrame:
    """Next channel, window and offer of every borrower in ``offers``.

    The channel is the one of highest affinity that no earlier attempt has closed
    (opted out, wrong number, bounced), and NULL when all are closed.
    """
    failed = accepted.where(F.col("outcome").isin(*UNREACHABLE))
    closed = failed.groupBy("SK_ID_CURR").agg(F.collect_set("channel").alias("closed"))
    ranked = [F.when(~F.coalesce(F.array_contains("closed", channel), F.lit(False)),
                     F.struct(F.col(f"{channel.lower()}_affinity_score").alias("score"), F.lit(-i).alias("order"),
                              F.lit(channel).alias("channel")))
              for i, channel in enumerate(("CALL", "SMS", "EMAIL"))]
    return offers.join(closed, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", F.array_max(F.array(*ranked))["channel"].alias("channel"), F.col("optimal_contact_window").alias("contact_window"),
        "offer_type", "discount_pct", "urgency_flag", "expected_recovery_amt")


def contacts_made(accepted: DataFrame) -> DataFrame:
    """Attempts and responses per borrower, channel, window and offer."""
    return accepted.groupBy("SK_ID_CURR", "channel", hour_window(F.col("attempted_at")).alias("window"), "offer_type").agg(
        F.count("*").alias("n"), F.count_if("responded").alias("yes"))


def plan_adherence(made: DataFrame, results: DataFrame) -> DataFrame:
    """Attempts and responses per arm, by whether channel, window and offer were those planned for the borrower.

    ``made`` is what ``contacts_made`` gives.
    """
    planned = results.where(F.col("arm").isNotNull()).select("SK_ID_CURR", "arm", "strategy_channel", "strategy_window", "strategy_offer")

    def match(actual: str, plan: str) -> Column:
        return F.coalesce(F.col(actual) == F.col(plan), F.lit(False))

    counts = dealt_by_key(planned, "SK_ID_CURR").join(made, "SK_ID_CURR").groupBy(
        "arm", match("channel", "strategy_channel").alias("channel_match"), match("window", "strategy_window").alias("window_match"),
        match("offer_type", "strategy_offer").alias("offer_match")).agg(
        F.sum("n").alias("attempts"), F.sum("yes").alias("responded_attempts"))
    return counts.withColumn("response_rate_pct", _pct("responded_attempts", "attempts"))


def recovery_attribution(accepted: DataFrame, latest: DataFrame) -> DataFrame:
    """Settled recovery per channel and offer, each payment credited to the borrower's last attempt before it.

    Time is cut into hours.  A payment's attempt is the last one before it within
    the hour or else the last one of the hours before, which are one row each, so
    a borrower who owns much of the log is never sorted whole.  Payments without
    an attempt stand in the row whose channel and offer are NULL.
    """
    tried = accepted.select("SK_ID_CURR", F.unix_micros("attempted_at").alias("at"), F.struct(
        F.unix_micros("attempted_at").alias("at"), "attempt_id", "channel", "offer_type").alias("attempt"), F.lit(None).cast("double").alias("amount"))
    paid = latest.where(is_settled_recovery()).select(
        "SK_ID_CURR", F.unix_micros("paid_at").alias("at"), F.lit(None).cast(tried.schema["attempt"].dataType).alias("attempt"), "amount")
    events = tried.union(paid).withColumn("hour", F.floor(F.col("at") / HOUR))
    hours = events.groupBy("SK_ID_CURR", "hour").agg(F.max("attempt").alias("newest"))
    before = Window.partitionBy("SK_ID_CURR").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("SK_ID_CURR", "hour", F.max("newest").over(before).alias("earlier"))
    # By default a window reaches to the last row of the same time, so an attempt at the moment of payment counts.
    so_far = F.max("attempt").over(Window.partitionBy("SK_ID_CURR", "hour").orderBy("at"))
    credited = (events.withColumn("own", so_far).where(F.col("amount").isNotNull())
                .join(earlier, ["SK_ID_CURR", "hour"], "left").withColumn("credit", F.coalesce("own", "earlier")))
    groups = accepted.groupBy("channel", "offer_type").agg(F.count("*").alias("attempts"), F.lit(0).cast("long").alias("payments"),
                                                           F.lit(0.0).alias("recovered_amount"))
    payments = credited.groupBy(F.col("credit.channel").alias("channel"), F.col("credit.offer_type").alias("offer_type")).agg(
        F.lit(0).cast("long").alias("attempts"), F.count("*").alias("payments"), money_sum("amount").alias("recovered_amount"))
    nobody = accepted.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("string").alias("offer_type"),
        F.lit(0).cast("long").alias("attempts"), F.lit(0).cast("long").alias("payments"), F.lit(0.0).alias("recovered_amount"))
    figures = ["attempts", "payments", "recovered_amount"]
    total = groups.union(payments).union(nobody).groupBy("channel", "offer_type").agg(*[F.sum(c).alias(c) for c in figures])
    return total.withColumn("recovery_per_contact", rnd(F.try_divide("recovered_amount", "attempts"), 2))
