"""Shards along a Hilbert curve, so that files can be skipped by several metadata columns at once.

Each metadata column is quantised into cells holding about equally many rows.
The cells' coordinates give a place on a Hilbert curve; rows are sorted by it
and the order is cut into runs.  Neighbours on the curve are close in every
dimension, so each run covers narrow ranges of all columns.

Defined results: nulls fall into the lowest cell; rows on the same place are
ordered by the given tie columns; shard sizes differ by one row at most,
however many rows share a place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from arrearskit.session import materialize

BITS = 4  # cells per dimension: 2 ** BITS


def _number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column; of text the first six bytes count."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    padded = F.rpad(F.hex(F.encode(F.col(name).cast("string"), "UTF-8")), 12, "0")
    return F.conv(padded, 16, 10).cast("double")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of coordinates (0 to 2 ** bits - 1), by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] = x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> b) & 1)
    return index


def assign_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot``, the row's gapless place in its shard."""
    df = df.drop("shard", "slot")
    numbers = [F.coalesce(_number(df, d), F.lit(float("-inf"))) for d in dimensions]
    levels = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    edges = df.agg(*[F.percentile_approx(F.when(n > float("-inf"), n), levels, 10_000).alias(str(i))
                     for i, n in enumerate(numbers)]).first()
    cells = [sum([(n > F.lit(float(edge))).cast("int") for edge in edges[i] or []], F.lit(0)) for i, n in enumerate(numbers)]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(columns), BITS))

    # Sorted runs are written once; counting them gives every row its place in the whole order.
    order = ["_place", *ties]
    placed = materialize(df.withColumn("_place", place(*cells)), "curve")
    runs = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("*", F.spark_partition_id().alias("_run"), F.monotonically_increasing_id().alias("_row")), "runs")
    counts = runs.groupBy("_run").agg(F.count("*").alias("n"), F.min("_row").alias("low")).orderBy("_run").collect()
    total = sum(r["n"] for r in counts)
    before = np.cumsum([0, *(r["n"] for r in counts)]).tolist()
    starts = df.sparkSession.createDataFrame([(r["_run"], b - r["low"]) for r, b in zip(counts, before)], "_run int, _shift long")
    rank = F.col("_row") + F.col("_shift")
    ranked = runs.join(F.broadcast(starts), "_run").withColumn("_rank", rank)
    exact = F.expr(f"cast((_rank * {shards}L) div {max(total, 1)}L as int)")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return ranked.withColumn("shard", exact).withColumn("slot", F.col("_rank") - first).drop("_run", "_row", "_shift", "_rank", "_place")


def write_shards(df: DataFrame, path: str) -> None:
    """Write each shard of ``assign_shards`` as one folder of files sorted by slot."""
    (df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("overwrite").partitionBy("shard").parquet(path))
