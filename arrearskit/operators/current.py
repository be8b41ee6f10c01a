"""The current borrower table: merging weekly application loads.

A borrower's current row is its row with the greatest ``loaded_at``.  Exact
repeats count once, NaN is read as NULL before rows are compared, and when
different rows share a borrower's greatest ``loaded_at`` the borrower is left
out of the current table and quarantined instead.

The merge is a single aggregation keyed by ``SK_ID_CURR`` built from ``max``
and ``min`` of structs, both associative, commutative and idempotent.  So
replaying a load changes nothing, loads can be applied in any order, and an
older row never replaces a newer one.  Large tables are first dealt by borrower
to tasks of bounded size; a borrower has only a few rows for each load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearskit.operators.hotkeys import dealt_by_key
from arrearskit.sources.readers import application_loads
from arrearskit.sources.schemas import APPLICATION_COLUMNS

_VALUE_COLUMNS = [c for c in APPLICATION_COLUMNS if c != "SK_ID_CURR"]


def load_structs(loads: DataFrame, *kept: str) -> DataFrame:
    """Each load row as the two merge structs (newest-high and newest-low), beside the columns ``kept``."""
    typed = application_loads(loads, *kept)
    values = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    # ``newest_high`` orders by loaded_at, then by the row values; ``newest_low``
    # orders by the negated load time, so its minimum is at the same greatest
    # loaded_at but with the smallest row values.  Equal values mean exactly one
    # distinct row shares the greatest loaded_at.
    neg_time = -F.unix_micros(F.col("loaded_at"))
    return typed.where(F.col("SK_ID_CURR").isNotNull()).select(
        "SK_ID_CURR", *kept,
        F.struct(F.col("loaded_at").alias("t"), values.alias("v")).alias("newest_high"),
        F.struct(neg_time.alias("t"), values.alias("v")).alias("newest_low"))


def merge_structs(rows: DataFrame, *by: str) -> DataFrame:
    """Merge rows (or earlier merge states) into one state row per borrower, or per borrower and ``by``."""
    return dealt_by_key(rows, "SK_ID_CURR").groupBy("SK_ID_CURR", *by).agg(
        F.max("newest_high").alias("newest_high"), F.min("newest_low").alias("newest_low"))


def merge_state(loads: DataFrame) -> DataFrame:
    """Per borrower: the largest and smallest row at its greatest loaded_at."""
    return merge_structs(load_structs(loads))


def current_from_state(state: DataFrame, *kept: str) -> DataFrame:
    """The current table from merge states, beside the columns ``kept``: conflicting borrowers left out."""
    return state.where(~is_conflict()).select(
        "SK_ID_CURR",
        *[F.col(f"newest_high.v.{c}").alias(c) for c in _VALUE_COLUMNS],
        F.col("newest_high.t").alias("loaded_at"), *kept,
    )


def is_conflict() -> F.Column:
    return ~F.col("newest_high.v").eqNullSafe(F.col("newest_low.v"))


def current_applications(loads: DataFrame) -> DataFrame:
    """One row per borrower: the 15 known columns plus the chosen ``loaded_at``."""
    return current_from_state(merge_state(loads))


def application_conflicts(loads: DataFrame) -> DataFrame:
    """Borrowers quarantined because different rows share their newest load."""
    state = merge_state(loads)
    return state.where(is_conflict()).select(
        "SK_ID_CURR", F.col("newest_high.t").alias("loaded_at"),
        F.lit("conflicting_rows_in_newest_load").alias("reason"))


def duplicate_applications_report(loads: DataFrame) -> DataFrame:
    """Borrowers delivered more than once.

    rows, distinct rows over all 16 columns (NaN equal to NULL), distinct
    loads, first and last load, and whether different rows share the newest
    load (which keeps the borrower out of the current table).  Three
    partially aggregated steps: distinct rows, rows per load, rows per
    borrower.
    """
    typed = application_loads(loads)
    all_cols = APPLICATION_COLUMNS + ["loaded_at"]
    per_row = typed.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
    per_load = per_row.groupBy("SK_ID_CURR", "loaded_at").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_borrower = per_load.groupBy("SK_ID_CURR").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.struct("loaded_at", (F.col("distinct_rows") > 1).alias("c"))).alias("newest"),
    )
    return (per_borrower.where(F.col("rows") > 1)
            .select("SK_ID_CURR", "rows", "distinct_rows", "loads", "first_loaded_at",
                    "last_loaded_at", F.col("newest.c").alias("conflict"))
            .orderBy(F.col("rows").desc(), F.col("SK_ID_CURR").asc()))
