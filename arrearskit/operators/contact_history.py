"""What came before a contact: the time since the last one, bursts of contact, and the borrower's segment at the time.

Attempts are first summed up per borrower and hour (or load), so a borrower who
owns a large share of the log is a few rows for each day when its history is put
in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import rnd

HOUR = 3_600_000_000  # microseconds
MAX_LOADS = 500       # load times that attempts are binned by


def hourly_contacts(accepted: DataFrame) -> DataFrame:
    """Per borrower and hour: the first attempt, the time of the last one, attempts, responses and channels."""
    at = F.unix_micros("attempted_at")
    yes = F.coalesce(F.col("responded"), F.lit(False)).cast("long")
    return accepted.groupBy("SK_ID_CURR", F.floor(at / HOUR).alias("hour")).agg(
        F.min(F.struct(at.alias("at"), "attempt_id", yes.alias("yes"))).alias("first"), F.max(at).alias("last"),
        F.count("*").alias("attempts"), F.sum(yes).alias("responded"), F.collect_set("channel").alias("channels"))


def contact_fatigue(accepted: DataFrame) -> DataFrame:
    """Response by whole days since the borrower's previous attempt; NULL stands for first attempts.

    Only the first attempt of an hour can lie a day or more after the one before;
    the others follow within the hour.
    """
    hours = hourly_contacts(accepted)
    before = F.lag("last").over(Window.partitionBy("SK_ID_CURR").orderBy("hour"))
    firsts = hours.select(F.floor((F.col("first.at") - before) / (24 * HOUR)).alias("days"), F.lit(1).cast("long").alias("attempts"),
                          F.col("first.yes").alias("responded"))
    others = hours.where("attempts > 1").select(F.lit(0).cast("long"), F.col("attempts") - 1, F.col("responded") - F.col("first.yes"))
    counts = firsts.union(others).groupBy(F.col("days").cast("int").alias("days_since_previous")).agg(
        F.sum("attempts").alias("attempts"), F.sum("responded").alias("responded"))
    return counts.withColumn("response_rate_pct", rnd(F.col("responded") / F.col("attempts") * F.lit(100), 2)).orderBy("days_since_previous")


def contact_sessions(accepted: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Bursts of contact per borrower: attempts that each come at most ``gap_hours`` after the one before, on any channel."""
    if gap_hours < 1:
        raise ValueError("gap_hours must be at least 1")
    by_hour = Window.partitionBy("SK_ID_CURR").orderBy("hour")
    pause = F.col("first.at") - F.lag("last").over(by_hour) > gap_hours * HOUR
    started = hourly_contacts(accepted).withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int"))
    numbered = started.withColumn("session", F.sum("starts").over(by_hour))
    return numbered.groupBy("SK_ID_CURR", "session").agg(
        F.timestamp_micros(F.min("first.at")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("attempts").alias("attempts"), F.sum("responded").alias("responded"),
        F.size(F.array_distinct(F.flatten(F.collect_list("channels")))).alias("channels")).drop("session")


def response_by_segment_at_contact(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Response per delinquency bucket and risk tier as they stood when the borrower was contacted.

    Segments change only when a load runs.  Attempts are summed up per borrower and
    the last load before them, and these few rows meet the borrower's spans.
    """
    at = F.unix_micros("attempted_at")
    loads = [r[0] for r in history.select(F.unix_micros("valid_from")).distinct().limit(MAX_LOADS + 1).collect()]
    if len(loads) <= MAX_LOADS:
        times = F.array(*[F.lit(t) for t in sorted(loads)]).cast("array<bigint>")
        at = F.array_max(F.filter(times, lambda t: t <= F.unix_micros("attempted_at")))
    tried = accepted.groupBy("SK_ID_CURR", at.alias("at")).agg(F.count("*").alias("attempts"), F.count_if("responded").alias("responded"))
    spans = history.select("SK_ID_CURR", F.unix_micros("valid_from").alias("begin"), F.unix_micros("valid_to").alias("end"), "dpd_bucket", "risk_tier")
    within = ((tried["SK_ID_CURR"] == spans["SK_ID_CURR"]) & (F.col("at") >= F.col("begin"))
              & (F.col("end").isNull() | (F.col("at") < F.col("end"))))
    counts = tried.join(spans, within, "left").groupBy("dpd_bucket", "risk_tier").agg(
        F.sum("attempts").alias("attempts"), F.sum("responded").alias("responded"))
    return counts.withColumn("response_rate_pct", rnd(F.col("responded") / F.col("attempts") * F.lit(100), 2)).orderBy("dpd_bucket", "risk_tier")
