"""Arm assignment for borrowers arriving in weekly loads, resumable.

One pass over the loads gives each borrower's row after each date it was loaded
on, and until when it holds.  Load dates are then processed in order: the
delinquency buckets are profiled over the rows that hold on that date, and only
borrowers not yet assigned are split, per bucket, with the exact stratified split.
Assignments and the number of rows seen per date are saved.  A rerun skips dates
whose rows are all known; when more rows of an earlier date have arrived, that date
and the later ones are processed again.  Saved arms never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from arrearskit.functions.columns import utc_date
from arrearskit.operators.current import current_from_state, load_structs, merge_structs
from arrearskit.operators.experiment import stratified_split
from arrearskit.operators.profile import SCORE_COLUMNS, clean_applications, imputation_medians, with_dpd_bucket
from arrearskit.session import reuse
from arrearskit.streaming.changelog import BATCH_COLUMN, ChangelogTable

ASSIGNMENT_SCHEMA = StructType([
    StructField("SK_ID_CURR", LongType()), StructField("entry_date", DateType()),
    StructField("dpd_bucket", StringType()), StructField("arm", StringType())])


PROGRESS_SCHEMA = StructType([StructField("day", DateType()), StructField("rows", LongType())])


def assignment_table(root: str) -> ChangelogTable:
    return ChangelogTable(f"{root}/assignments", ["SK_ID_CURR"], ASSIGNMENT_SCHEMA)


def borrower_versions(dated: DataFrame) -> DataFrame:
    """The current row of each borrower after each date ``_day`` on which it was loaded.

    It holds from ``_day`` up to ``_until``, the borrower's next load date (NULL: none).
    A later date's rows always replace earlier ones, so no date needs the rows of another.
    """
    merged = merge_structs(load_structs(dated, "_day"), "_day")
    later = F.lead("_day").over(Window.partitionBy("SK_ID_CURR").orderBy("_day"))
    return current_from_state(merged.withColumn("_until", later), "_day", "_until")


def incremental_arm_assignment(spark: SparkSession, loads: DataFrame, root: str,
                               fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Assign arms date by date; returns every saved assignment."""
    dated = loads.withColumn("_day", utc_date(F.col("loaded_at"))).where(F.col("_day").isNotNull())
    # One row per load date: a few dozen per year of weekly loads.
    days = [tuple(r) for r in dated.groupBy("_day").count().orderBy("_day").collect()]
    table, progress = assignment_table(root), ChangelogTable(f"{root}/progress", ["day"], PROGRESS_SCHEMA)
    known, batch = {}, 0
    if progress.exists(spark):
        known = {r["day"]: r["rows"] for r in progress.current(spark).collect()}
        batch = 1 + progress.versions(spark).agg(F.max(BATCH_COLUMN)).first()[0]
    # From the first date with new rows on, the current table has changed.
    first = next((i for i, (day, count) in enumerate(days) if known.get(day) != count), len(days))
    versions = reuse(borrower_versions(dated)) if first < len(days) else None
    for day, count in days[first:]:
        current = versions.where((F.col("_day") <= F.lit(day)) & (F.col("_until").isNull() | (F.col("_until") > F.lit(day))))
        # Buckets depend on the scores alone, so no other column's median is needed.
        medians = imputation_medians(current, SCORE_COLUMNS)
        entrants = with_dpd_bucket(clean_applications(current, medians)).select("SK_ID_CURR", "dpd_bucket")
        if batch:
            saved = table.versions(spark).where(F.col(BATCH_COLUMN) < batch).select("SK_ID_CURR")
            entrants = entrants.join(saved, "SK_ID_CURR", "left_anti")
        split = stratified_split(reuse(entrants), "dpd_bucket", "SK_ID_CURR", fraction, seed)
        table.write_batch(split.select("SK_ID_CURR", F.lit(day).alias("entry_date"), "dpd_bucket", "arm"), batch)
        progress.write_batch(spark.createDataFrame([(day, count)], PROGRESS_SCHEMA), batch)
        batch += 1
    return table.current(spark) if table.exists(spark) else spark.createDataFrame([], ASSIGNMENT_SCHEMA)
