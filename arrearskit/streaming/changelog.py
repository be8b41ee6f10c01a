"""A keyed table kept current by a stream's micro-batches.

Each micro-batch's upserts are written to their own folder,
``<path>/batch_id=<n>/``, in overwrite mode.  A batch replayed after a
failure (``foreachBatch`` is at-least-once) therefore replaces its own
earlier, possibly partial, output and never duplicates it; together with the
stream's checkpoint this makes the table exactly-once.  The current table is
the newest version of each key.

Each batch writes only the keys it touched.  Tables whose winner is not the
newest version read all ``versions()`` and merge them by their own rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arrearskit.session import path_exists

BATCH_COLUMN = "batch_id"
WRITERS = 8  # tasks that may write one partition value


class ChangelogTable:
    """Upserts by micro-batch into ``path``; ``current()`` gives one row per key."""

    def __init__(self, path: str, keys: list[str], schema: StructType,
                 partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = list(partition_by or [])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows (replacing a previous attempt of the same batch)."""
        rows = rows.select(*[f.name for f in self.schema.fields])
        if self.partition_by:
            # Each value goes to a few writer tasks: most of a live batch has
            # today's date, and fewer files are written than tasks x values.
            rows = rows.repartition(*[F.col(c) for c in self.partition_by], F.pmod(F.xxhash64(*self.keys), F.lit(WRITERS)))
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has been written."""
        return path_exists(spark, self.path)

    def _read_schema(self) -> StructType:
        fields = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [f for f in self.schema.fields if f.name in self.partition_by]
        return StructType(fields + [StructField(BATCH_COLUMN, LongType())] + parts)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Every written version, with its batch id."""
        return (spark.read.schema(self._read_schema()).option("basePath", self.path)
                .parquet(self.path))

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest version of each key."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = self.versions(spark).groupBy(*self.keys).agg(
            F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(v) for v in values])).alias("_r"))
        return latest.select(*[F.col(f.name) if f.name in self.keys else F.col(f"_r.{f.name}").alias(f.name)
                               for f in self.schema.fields])
