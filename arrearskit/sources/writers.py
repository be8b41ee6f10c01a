"""Writers for stage tables, report files and the flat BI extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrearskit.sources.schemas import BI_EXPORT_COLUMNS


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a stage table as Parquet, replacing what is there.

    Parquet keeps names, order and types (integers, booleans, NULLs and
    infinite doubles survive), and the write is partition-parallel.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stage table back, optionally enforcing its declared schema."""
    df = spark.read.parquet(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_report(df: DataFrame, path: str) -> None:
    """Save a small, already ordered report as one headered CSV file.

    Reports have a handful of rows, so they are written by a single task to
    keep the row order and give BI tools one file.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def bi_export(results: DataFrame) -> DataFrame:
    """The 24 BI columns in fixed order; listed columns absent from the input are skipped."""
    present = set(results.columns)
    return results.select(*[c for c in BI_EXPORT_COLUMNS if c in present])


def write_bi_export(results: DataFrame, path: str) -> DataFrame:
    """Write the flat extract as headered CSV, partition-parallel, overwriting.

    Returns the extract that was written.
    """
    extract = bi_export(results)
    extract.write.mode("overwrite").option("header", True).csv(path)
    return extract
