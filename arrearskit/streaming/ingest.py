"""Restart-safe Structured Streaming jobs over the outreach log, the payment
events and the application loads.

Every job reads its source with a declared schema and writes what each
micro-batch brings to a ``ChangelogTable``.  What wins among several versions of
a key is decided by minima and maxima, which do not depend on how the input was
cut into batches, so the streams keep no state of their own.  Stopping a job and
starting it again with the same root resumes from the saved offsets; a replayed
batch overwrites its own output, so nothing is lost or counted twice.

``available_now=True`` processes everything present and stops (a scheduled
incremental run); ``False`` keeps the query running on new files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from arrearskit.functions.columns import money_sum, utc_date
from arrearskit.operators.current import current_from_state, merge_state, merge_structs
from arrearskit.operators.outreach import LATE_AFTER_HOURS, accepted_attempts, first_deliveries, quarantined_attempts
from arrearskit.operators.payments import latest_payments, recovery_totals_by_date
from arrearskit.operators.profile import build_profiles
from arrearskit.operators.risk_config import RiskCutoffs, validate_cutoffs
from arrearskit.session import reuse
from arrearskit.sources.readers import read_stream_table
from arrearskit.sources.schemas import APPLICATIONS, CONTACT_ATTEMPTS, PAYMENTS, PROFILES
from arrearskit.sources.writers import read_stage, write_stage
from arrearskit.streaming.changelog import WRITERS, ChangelogTable


def _start(df: DataFrame, checkpoint: str, handler, available_now: bool = True,
           output_mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ outreach log

DELIVERY_SCHEMA = StructType(CONTACT_ATTEMPTS.fields + [StructField("attempt_date", DateType())])


@dataclass
class ContactLogTables:
    """The deliveries that the stream has kept, and what follows from them.

    Acceptance is decided when the table is read, against the applications
    known by then: an attempt whose borrower's application arrives later moves
    from the quarantine to the accepted attempts, and never stands in both.
    """

    root: str

    @property
    def deliveries(self) -> ChangelogTable:
        return ChangelogTable(f"{self.root}/deliveries", ["attempt_id"], DELIVERY_SCHEMA, ["attempt_date"])

    def accepted_rows(self, spark: SparkSession, applications: DataFrame, columns: list[str] | None = None) -> DataFrame:
        return accepted_attempts(self.deliveries.versions(spark), applications, columns)

    def quarantined_rows(self, spark: SparkSession, applications: DataFrame) -> DataFrame:
        return quarantined_attempts(self.deliveries.versions(spark), applications)


def contact_log_ingest(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Ingest the outreach log: the first delivery of every attempt in each micro-batch.

    The earliest of several deliveries is the same whether they are compared at
    once or batch by batch, so the stream keeps no state; readers compare what
    the batches have kept.  A micro-batch costs what its own rows cost.
    """
    deliveries = ContactLogTables(root).deliveries

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliveries.write_batch(first_deliveries(batch).withColumn("attempt_date", utc_date(F.col("attempted_at"))), batch_id)

    stream = read_stream_table(spark, source, "contact_attempts", max_files_per_trigger)
    return _start(stream, f"{root}/_checkpoints/contact_log", handle, available_now)


def publish_contact_log(spark: SparkSession, root: str, applications: DataFrame) -> DataFrame:
    """Write the accepted attempts, by attempt date, and the rejected ones with a reason as tables; returns the accepted ones.

    ``accepted`` and ``quarantine`` under ``root`` are for readers who don't know
    the stream's own tables.  Both are replaced, since an application that arrives
    later can accept an attempt of any date.
    """
    tables = ContactLogTables(root)
    accepted = tables.accepted_rows(spark, applications).withColumn("attempt_date", utc_date(F.col("attempted_at")))
    spread = accepted.repartition("attempt_date", F.pmod(F.xxhash64("attempt_id"), F.lit(WRITERS)))
    write_stage(spread, f"{root}/accepted", ["attempt_date"])
    write_stage(tables.quarantined_rows(spark, applications), f"{root}/quarantine")
    return read_stage(spark, f"{root}/accepted", CONTACT_ATTEMPTS)


def timely_attempts(spark: SparkSession, root: str, applications: DataFrame) -> DataFrame:
    """The accepted attempts of ``contact_log_ingest``, without those that arrived over 48 h late."""
    accepted = ContactLogTables(root).accepted_rows(
        spark, applications, ["attempt_id", "SK_ID_CURR", "attempted_at", "ingested_at", "channel", "responded"])
    late = F.unix_micros("ingested_at") - F.unix_micros("attempted_at") > F.lit(LATE_AFTER_HOURS * 3600 * 10**6)
    return accepted.where(~late)


def contact_counts_table(spark: SparkSession, root: str, applications: DataFrame) -> DataFrame:
    """Hourly attempts and responses per channel, leaving out attempts that arrived over 48 h late.

    Each attempt counts from its earliest delivery, so redeliveries and late
    applications correct the table.
    """
    hourly = timely_attempts(spark, root, applications).groupBy(F.window("attempted_at", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("responded")).cast("bigint").alias("responded"))
    return hourly.select(F.col("w.start").alias("window_start"), "channel", "attempts", "responded").orderBy(
        "window_start", "channel")


# ------------------------------------------------------------------ payments

PAYMENT_SCHEMA = StructType(PAYMENTS.fields + [StructField("paid_date", DateType())])


@dataclass
class PaymentTables:
    """Payment events as kept by the stream; the latest status is found when they are read."""

    root: str

    @property
    def events(self) -> ChangelogTable:
        return ChangelogTable(f"{self.root}/payments", ["payment_id"], PAYMENT_SCHEMA, ["paid_date"])

    def latest(self, spark: SparkSession) -> DataFrame:
        return latest_payments(self.events.versions(spark))


def payments_ingest(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the payment events, without exact repeats within a micro-batch.

    No state is kept and no earlier event is read again while ingesting.
    """
    events = PaymentTables(root).events

    def handle(batch: DataFrame, batch_id: int) -> None:
        events.write_batch(batch.distinct().withColumn("paid_date", utc_date(F.col("paid_at"))), batch_id)

    return _start(read_stream_table(spark, source, "payments", max_files_per_trigger),
                  f"{root}/_checkpoints/payments", handle, available_now)


def publish_payments(spark: SparkSession, root: str) -> DataFrame:
    """Write each payment with its latest status to the table ``latest`` under ``root`` and return it."""
    write_stage(PaymentTables(root).latest(spark), f"{root}/latest")
    return read_stage(spark, f"{root}/latest")


def recovery_totals_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily settled recovery by each payment's latest status and date, so later reversals correct it."""
    return recovery_totals_by_date(PaymentTables(root).latest(spark))


# ------------------------------------------------------------------ live readout

def live_readout_table(spark: SparkSession, arms: DataFrame, applications: DataFrame, root: str,
                       payments_root: str) -> DataFrame:
    """Per arm: borrowers, contacted, responded, recovered amount and response rate.

    Reads the accepted attempts kept by ``contact_log_ingest`` under ``root``
    (each attempt once, from its earliest delivery) and the payments kept by
    ``payments_ingest`` under ``payments_root``.  Attempts and payments are
    rolled up per borrower (combined map-side, so a borrower owning a large
    share of the log is one row per task) before they meet the arms, which
    hold one row per borrower; borrowers without an arm are left out.
    """
    from arrearskit.functions.columns import rnd
    from arrearskit.operators.payments import settled_by_borrower
    contacts = ContactLogTables(root).accepted_rows(
        spark, applications, ["attempt_id", "SK_ID_CURR", "channel", "responded"]).groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.coalesce(F.col("responded"), F.lit(False)).cast("bigint")).alias("responded"))
    recovered = settled_by_borrower(PaymentTables(payments_root).latest(spark))
    per = (arms.select("SK_ID_CURR", "arm").where(F.col("arm").isNotNull())
           .join(contacts, "SK_ID_CURR", "left")
           .join(recovered, "SK_ID_CURR", "left"))
    g = per.groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("borrowers"),
        F.count_if(F.col("attempts") > 0).cast("bigint").alias("contacted"),
        F.count_if(F.col("responded") == 1).cast("bigint").alias("responded"),
        F.coalesce(money_sum("amount_recovered"), F.lit(0.0)).alias("recovered_amount"))
    return g.withColumn("response_rate_pct", rnd(
        F.col("responded") / F.col("borrowers") * F.lit(100), 2)).orderBy("arm")


# ------------------------------------------------------------------ application loads

def _load_states(root: str) -> ChangelogTable:
    values = StructType([f for f in APPLICATIONS.fields if f.name not in ("SK_ID_CURR", "loaded_at")])
    schema = StructType([
        StructField("SK_ID_CURR", LongType()),
        StructField("newest_high", StructType([StructField("t", TimestampType()), StructField("v", values)])),
        StructField("newest_low", StructType([StructField("t", LongType()), StructField("v", values)]))])
    return ChangelogTable(f"{root}/load_states", ["SK_ID_CURR"], schema)


def applications_stream_profiles(spark: SparkSession, source: str, root: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Take in application loads as they arrive.

    Each batch adds the merged state of its own loads; merging is associative,
    so ``rebuild_profiles`` gets the current table from all batches at once.
    Call it when a run has ended: the imputation medians, and so any borrower's
    profile, can move with every load.
    """
    table = _load_states(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(merge_state(batch), batch_id)

    return _start(read_stream_table(spark, source, "applications", max_files_per_trigger),
                  f"{root}/_checkpoints/applications", handle, available_now)


def rebuild_profiles(spark: SparkSession, root: str, thresholds: dict | RiskCutoffs | None = None) -> DataFrame:
    """Write the profiles of all borrowers received so far, replacing the table, and return it."""
    cutoffs = validate_cutoffs(thresholds)
    current = reuse(current_from_state(merge_structs(_load_states(root).versions(spark))))
    write_stage(build_profiles(current, cutoffs), f"{root}/profiles")
    return read_stage(spark, f"{root}/profiles", PROFILES)
