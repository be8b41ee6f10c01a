"""Data-quality and summary reports over the application loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from arrearskit.functions.columns import nan_to_null
from arrearskit.operators.quantiles import exact_medians
from arrearskit.sources.readers import require_columns
from arrearskit.sources.schemas import APPLICATION_COLUMNS

# Day-count sentinel meaning "not employed".
EMPLOYMENT_SENTINEL = 365243
NUMERIC_PROFILE_COLUMNS = ["TARGET", "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "DAYS_BIRTH",
                           "DAYS_EMPLOYED", "AMT_GOODS_PRICE", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT",
                           "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def applications_quality_report(raw: DataFrame) -> DataFrame:
    """Per column of the raw loads: rows, missing, NaN, distinct, range, sentinels.

    Each column's values are counted once as text, combined where they lie, and
    all figures follow from these counts.  Distinct counts are exact.
    """
    columns = APPLICATION_COLUMNS + ["loaded_at"]
    require_columns(raw, columns, "applications")
    types = {c: raw.schema[c].dataType for c in columns}
    doubles = [c for c in columns if isinstance(types[c], DoubleType)]
    numeric = [c for c in columns if isinstance(types[c], (DoubleType, IntegerType, LongType))]

    def text(c: str) -> F.Column:
        # Adding zero makes one value of 0.0 and -0.0.
        value = F.col(c) + F.lit(0.0) if c in doubles else F.unix_micros(c) if isinstance(types[c], TimestampType) else F.col(c)
        return value.cast("string").alias(c)

    name, value = F.col("column_name"), F.col("value")
    counts = raw.select(*[text(c) for c in columns]).unpivot([], columns, "column_name", "value").groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_nan = name.isin(*doubles) & (value == "NaN")
    present = value.isNotNull() & ~is_nan
    number = F.when(name.isin(*numeric) & present, value.try_cast("double"))
    sentinel = (((name == "DAYS_EMPLOYED") & (value.try_cast("double") == EMPLOYMENT_SENTINEL))
                | ((name == "AMT_INCOME_TOTAL") & (value.try_cast("double") == 0)))

    def rows_with(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    figures = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), rows_with(~F.coalesce(present, F.lit(False))).alias("missing"), rows_with(is_nan).alias("nan_values"),
        F.count_if(present).alias("distinct_values"), F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        rows_with(sentinel).alias("sentinel_values"))
    # An empty table still has one row for each column.
    every = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(figures, "column_name", "left").fillna(0, ["rows", "missing", "nan_values", "distinct_values", "sentinel_values"])


def applications_column_profile(current: DataFrame,
                                columns: list[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min, exact median and max per numeric column."""
    medians = exact_medians(current, columns)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = current.agg(*aggs)
    rows = [F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"mean{i}").alias("mean"),
        F.col(f"sd{i}").alias("stddev"),
        F.col(f"lo{i}").alias("min_value"),
        F.lit(medians[c]).cast("double").alias("median"),
        F.col(f"hi{i}").alias("max_value")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))
