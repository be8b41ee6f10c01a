"""The outreach (contact) log: one accepted row per attempt, quarantine,
and the daily funnel and lateness reports built on it.

An attempt can be delivered more than once (exact repeats, redeliveries
with a later ``ingested_at``).  Each attempt is kept once, from its earliest
delivery, chosen by a ``min`` over a struct led by ``ingested_at``; the
aggregation is keyed by ``attempt_id``, whose values are spread evenly even
when one borrower owns a large share of the log.

The check against known borrowers splits the heaviest borrowers out of the
shuffle join (see ``hotkeys``).  Per-borrower reports pre-aggregate attempts per borrower (map-side) before
they join anything, so a hot borrower becomes one small row per group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearskit.functions.columns import first_max_label, rnd, utc_date, utc_hour
from arrearskit.operators.hotkeys import dealt_by_key, hot_key_left_join
from arrearskit.sources.schemas import CONTACT_ATTEMPTS

CHANNELS = ["CALL", "SMS", "EMAIL"]
LATE_AFTER_HOURS = 48
_ATTEMPT_VALUES = [f.name for f in CONTACT_ATTEMPTS.fields if f.name not in ("attempt_id", "ingested_at")]


def clean_channel(c: Column) -> Column:
    return F.upper(F.trim(c))


def first_deliveries(attempts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per attempt_id, from its delivery with the earliest ingested_at.

    ``columns`` limits the carried columns (the earliest delivery is the same
    whichever are kept), so reports that do not need the free-text note never
    shuffle it.
    """
    keep = set(columns or [f.name for f in CONTACT_ATTEMPTS.fields]) | {"attempt_id", "ingested_at"}
    values = [c for c in _ATTEMPT_VALUES if c in keep]
    first = dealt_by_key(attempts, "attempt_id").groupBy("attempt_id").agg(F.min(F.struct("ingested_at", *values)).alias("r"))
    out = first.select("attempt_id", *[F.col(f"r.{c}").alias(c) for c in values],
                       F.col("r.ingested_at").alias("ingested_at"))
    return out.select(*[f.name for f in CONTACT_ATTEMPTS.fields if f.name in keep])


def known_borrowers(applications: DataFrame) -> DataFrame:
    """Distinct borrower ids present anywhere in the application loads."""
    return applications.select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull()).distinct()


def with_rejection_reason(first: DataFrame, known: DataFrame, counted: DataFrame | None = None,
                          then: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``reason``: missing_borrower, unknown_borrower, bad_channel or NULL.

    The lookup of known borrowers is a left join on the borrower id.  On a
    static table the heaviest borrowers (counted in ``counted``, default
    ``first``) are split out and joined against a broadcast slice of the
    known ids, so a borrower owning a large share of the log is never one
    task's work.  A streaming input keeps the plain join, applied per
    micro-batch.  ``then`` is further work on the checked rows that looks at one
    borrower at a time.
    """
    flagged = known.select("SK_ID_CURR", F.lit(True).alias("_known"))
    channel = clean_channel(F.col("channel"))
    reason = (F.when(F.col("SK_ID_CURR").isNull(), F.lit("missing_borrower"))
              .when(F.col("_known").isNull(), F.lit("unknown_borrower"))
              .when(channel.isNull() | ~channel.isin(*CHANNELS), F.lit("bad_channel")))

    def checked(joined: DataFrame) -> DataFrame:
        rows = joined.withColumn("reason", reason).drop("_known")
        return rows if then is None else then(rows)

    if first.isStreaming:
        return checked(first.join(flagged, "SK_ID_CURR", "left"))
    return hot_key_left_join(first, flagged, "SK_ID_CURR", counted, then=checked)


# Columns the outreach reports read; the note is left behind.
REPORT_COLUMNS = ["attempt_id", "SK_ID_CURR", "attempted_at", "ingested_at", "channel", "offer_type",
                  "responded", "agent_id"]


def accepted_attempts(attempts: DataFrame, applications: DataFrame,
                      columns: list[str] | None = None,
                      per_borrower: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Accepted attempts: deduplicated, known borrower, clean channel.

    All values are as first delivered except ``channel``, which is trimmed
    and upper-cased.  The note text is kept exactly.  ``columns`` narrows
    the output (and everything shuffled on the way) to what a caller needs.

    ``per_borrower`` is a grouping by borrower (and other columns, if any) to
    return instead of the attempts.  It runs in the tasks that looked the
    borrowers up, which stay small however many borrowers there are.
    """
    needed = None if columns is None else sorted(set(columns) | {"SK_ID_CURR", "channel"})
    out_cols = [f.name for f in CONTACT_ATTEMPTS.fields if columns is None or f.name in set(columns)]

    def accepted(checked: DataFrame) -> DataFrame:
        rows = (checked.where(F.col("reason").isNull())
                .withColumn("channel", clean_channel(F.col("channel")))
                .select(*out_cols))
        return rows if per_borrower is None else per_borrower(rows)

    return with_rejection_reason(first_deliveries(attempts, needed), known_borrowers(applications),
                                 attempts.select("SK_ID_CURR"), accepted)


def quarantined_attempts(attempts: DataFrame, applications: DataFrame) -> DataFrame:
    """Rejected attempts, one per attempt_id, with the channel as delivered."""
    checked = with_rejection_reason(first_deliveries(attempts, ["attempt_id", "SK_ID_CURR", "channel"]),
                                    known_borrowers(applications), attempts.select("SK_ID_CURR"))
    return checked.where(F.col("reason").isNotNull()).select("attempt_id", "SK_ID_CURR", "channel", "reason")


def daily_contact_funnel(accepted: DataFrame) -> DataFrame:
    """Per attempt date (UTC) and channel: attempts, borrowers, responses, unknowns."""
    g = accepted.groupBy(utc_date(F.col("attempted_at")).alias("attempt_date"), "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_distinct("SK_ID_CURR").cast("bigint").alias("borrowers"),
        F.count_if(F.col("responded")).cast("bigint").alias("responded"),
        F.count_if(F.col("responded").isNull()).cast("bigint").alias("unknown_response"))
    return g.withColumn("response_rate_pct",
                        rnd(F.col("responded") / F.col("attempts") * F.lit(100), 2)).orderBy(
        "attempt_date", "channel")


def approx_distinct_contacted(accepted: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct borrowers per attempt date and channel (HyperLogLog++).

    Sketches are merged map-side, so no (group, borrower) pairs are shuffled.
    At the default precision (2^16 registers per group) small groups are
    counted almost exactly and large ones within about 0.5% (one standard
    error), well inside a 5% tolerance.
    """
    return accepted.groupBy(utc_date(F.col("attempted_at")).alias("attempt_date"), "channel").agg(
        F.approx_count_distinct("SK_ID_CURR", rsd).cast("bigint").alias("borrowers_approx")
    ).orderBy("attempt_date", "channel")


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def late_event_report(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Lateness per source and event date: events, events over 48 h late, worst delay."""
    contact_events = attempts.groupBy("attempt_id").agg(
        F.min(F.struct("ingested_at", "attempted_at")).alias("e")).select(
        F.lit("contact_attempts").alias("source"), F.col("e.attempted_at").alias("event_at"),
        F.col("e.ingested_at").alias("arrived_at"))
    payment_events = payments.groupBy("payment_id", "status").agg(
        F.min(F.struct("received_at", "paid_at")).alias("e")).select(
        F.lit("payments").alias("source"), F.col("e.paid_at").alias("event_at"),
        F.col("e.received_at").alias("arrived_at"))
    events = contact_events.unionByName(payment_events)
    delay = _hours(F.col("arrived_at"), F.col("event_at"))
    return events.groupBy("source", utc_date(F.col("event_at")).alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(delay > F.lit(float(LATE_AFTER_HOURS))).cast("bigint").alias("late_events"),
        F.max(delay).alias("max_delay_hours"),
    ).orderBy("source", "event_date")


def per_borrower_channel(accepted: DataFrame) -> DataFrame:
    """Attempts with a known response and responses, per borrower and channel."""
    known = accepted.where(F.col("responded").isNotNull())
    return known.groupBy("SK_ID_CURR", "channel").agg(
        F.count(F.lit(1)).alias("known"), F.count_if(F.col("responded")).alias("yes"))


def channel_affinity_from_logs(accepted: DataFrame, current: DataFrame) -> DataFrame:
    """Observed response rate per channel and the best observed channel, per borrower."""
    per = per_borrower_channel(accepted)
    wide = per.groupBy("SK_ID_CURR").agg(*[
        F.try_divide(F.sum(F.when(F.col("channel") == ch, F.col("yes"))).cast("double"),
                     F.sum(F.when(F.col("channel") == ch, F.col("known"))).cast("double"))
        .alias(f"{ch.lower()}_rate") for ch in CHANNELS])
    out = current.select("SK_ID_CURR").join(wide, "SK_ID_CURR", "left")
    return out.withColumn("observed_channel", first_max_label(
        [(ch, F.col(f"{ch.lower()}_rate")) for ch in CHANNELS]))


def hour_window(ts: Column) -> Column:
    """Contact window of an actual attempt from its UTC hour."""
    h = utc_hour(ts)
    return (F.when(h.isin(9, 10), F.lit("Morning (9-11 AM)"))
            .when(h.isin(14, 15), F.lit("Afternoon (2-4 PM)"))
            .when(h.isin(18, 19), F.lit("Evening (6-8 PM)"))
            .otherwise(F.lit("Other")))
