"""Payment events: each payment's latest status and the settled recovery.

A payment's status changes arrive as new rows with the same ``payment_id``
and a later ``received_at``.  The winning row has the greatest
``received_at``; among rows sharing it the first of REVERSED, SETTLED,
FAILED, PENDING wins.  The choice is a ``max`` over a struct, so exact
repeats, arrival order and batching do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearskit.functions.columns import money_sum, utc_date
from arrearskit.operators.hotkeys import dealt_by_key

# Tie-break among statuses received at the same instant: earlier wins.
STATUS_PRECEDENCE = ["REVERSED", "SETTLED", "FAILED", "PENDING"]


def status_rank(status: Column) -> Column:
    expr = None
    for i, s in enumerate(STATUS_PRECEDENCE):
        rank = F.lit(len(STATUS_PRECEDENCE) - i)
        expr = F.when(status == s, rank) if expr is None else expr.when(status == s, rank)
    return expr.otherwise(F.lit(0))


def latest_payments(payments: DataFrame) -> DataFrame:
    """One row per payment with its final status; method trimmed and upper-cased."""
    best = dealt_by_key(payments, "payment_id").groupBy("payment_id").agg(F.max(F.struct(
        F.col("received_at"), status_rank(F.col("status")).alias("rank"), F.col("status"),
        F.col("SK_ID_CURR"), F.col("paid_at"), F.col("amount"), F.col("method"))).alias("w"))
    return best.select(
        "payment_id",
        F.col("w.SK_ID_CURR").alias("SK_ID_CURR"),
        F.col("w.paid_at").alias("paid_at"),
        F.col("w.amount").alias("amount"),
        F.upper(F.trim(F.col("w.method"))).alias("method"),
        F.col("w.status").alias("status"),
        F.col("w.received_at").alias("status_at"),
    )


def is_settled_recovery() -> Column:
    return (F.col("status") == "SETTLED") & (F.col("amount") > 0)


def settled_by_borrower(latest: DataFrame) -> DataFrame:
    """Recovered amount per borrower from settled, positive payments."""
    return latest.where(is_settled_recovery()).groupBy("SK_ID_CURR").agg(
        money_sum("amount").alias("amount_recovered"))


def recovery_totals_by_date(latest: DataFrame) -> DataFrame:
    """Per payment date: settled payments and amount, and reversed payments."""
    return latest.groupBy(utc_date(F.col("paid_at")).alias("paid_date")).agg(
        F.count_if(is_settled_recovery()).cast("bigint").alias("settled_payments"),
        F.coalesce(money_sum(F.when(is_settled_recovery(), F.col("amount"))), F.lit(0.0)).alias("settled_amount"),
        F.count_if(F.col("status") == "REVERSED").cast("bigint").alias("reversed_payments"),
    ).orderBy("paid_date")
