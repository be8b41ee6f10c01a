"""Readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from arrearskit.functions.columns import nan_to_null
from arrearskit.sources.schemas import (APPLICATION_FIELDS, TABLE_SCHEMAS)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; names all of them."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, names: list[str], what: str = "input") -> None:
    """Fail at once, naming every required column that is absent.

    Names are compared exactly, case included, although Spark itself resolves
    columns case-insensitively.
    """
    _require(names, df.columns, what)


def _require(names: list[str], present: list[str], what: str) -> None:
    missing = [n for n in names if n not in set(present)]
    if missing:
        raise MissingColumnsError(
            f"{what} is missing required column(s): {', '.join(missing)}")


def _typed(df: DataFrame, name: str, dtype) -> F.Column:
    col = df[f"`{name}`"]
    if isinstance(dtype, (IntegerType, LongType)):
        # Text such as "1.0" does not cast straight to an integer under ANSI
        # rules, so integers go through double first.
        src = df.schema[name].dataType
        if not isinstance(src, (IntegerType, LongType)):
            col = col.cast("double")
        return col.cast(dtype).alias(name)
    if isinstance(dtype, DoubleType):
        return nan_to_null(col.cast("double")).alias(name)
    return col.cast(dtype).alias(name)


def select_typed(df: DataFrame, fields: list[tuple[str, object]], what: str) -> DataFrame:
    """Keep exactly ``fields`` by name, in order and typed; NaN becomes NULL."""
    require_columns(df, [n for n, _ in fields], what)
    return df.select(*[_typed(df, n, t) for n, t in fields])


def scan_applications(df: DataFrame) -> DataFrame:
    """The 15 known application columns, by name, typed, NaN read as NULL.

    Any other column (the load timestamp included) is ignored; every input row
    is kept.
    """
    return select_typed(df, APPLICATION_FIELDS, "applications")


def application_loads(df: DataFrame, *kept: str) -> DataFrame:
    """The 15 known columns plus ``loaded_at``, typed, NaN read as NULL, then the columns ``kept`` as they are."""
    from pyspark.sql.types import TimestampType
    return select_typed(df, APPLICATION_FIELDS + [("loaded_at", TimestampType())] + [(c, df.schema[c].dataType) for c in kept],
                        "applications")


def read_applications_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headered applications CSV by exact column name, whatever the order.

    Other columns are ignored, also one whose name differs only in case; of
    columns with the same name the first counts.  A quoted value may hold line
    breaks, so a file is read by one task; give a large portfolio as a folder of
    files with equal headers, or pass ``multi_line=False`` when no value has any.
    """
    options = {"quote": '"', "escape": '"', "multiLine": multi_line}
    header = spark.read.csv(path, header=False, **options).first()
    names = [(name or "").removeprefix("\ufeff") for name in header or ()]
    wanted = [name for name, _ in APPLICATION_FIELDS]
    _require(wanted, names, "applications")
    # Spark matches names regardless of case, so columns are read by their place in the header.
    places = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
    rows = spark.read.csv(path, schema=places, header=True, **options)
    return scan_applications(rows.select(*[F.col(f"_{names.index(name)}").alias(name) for name in wanted]))


def stream_source(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder (or glob); a single local Parquet file is
    turned into a one-file glob so a table delivered as one file can also be
    replayed as a stream.
    """
    import os
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Open an input table as a file stream with its declared schema.

    ``path`` is a landing folder of Parquet files (or one file); files are
    taken oldest first, ``max_files_per_trigger`` at a time.
    """
    schema: StructType = TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))
