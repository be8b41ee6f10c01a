"""Exact and approximate order statistics that scale out.

Spark's exact ``median``/``percentile`` merges every distinct value of a
column into a single task.  ``order_statistics`` finds exact ranks instead in
two distributed passes:

1. one aggregation gives each column's count and an approximate bracket
   around every requested rank (Greenwald-Khanna sketches, bounded size);
2. one aggregation counts the values below each bracket and histograms the
   few distinct values inside it; a running sum over that small histogram
   pins each rank to its exact value.

A bracket that misses its rank (which the sketch error bound rules out) is
widened and the second pass repeated, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.functions.columns import nan_to_null


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), nan_to_null(F.col(c).cast("double")).alias("v"))
                      for i, c in enumerate(columns)])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def order_statistics(df: DataFrame, columns: list[str],
                     ranks_for: Callable[[int], list[int]],
                     fractions: list[float] | None = None,
                     accuracy: int = 10_000) -> tuple[dict[str, dict[int, float]], dict[str, int]]:
    """Exact values at 1-based ranks of each column's non-missing values.

    ``ranks_for(n)`` gives the ranks wanted for a column with ``n`` values;
    ranks outside ``1..n`` are skipped.  ``fractions`` are the approximate
    positions of those ranks (for example 0.5 for a median); they let the
    first pass compute the counts and the brackets together.  NaN counts as
    missing.  Returns ``({column: {rank: value}}, {column: n})``.
    """
    values = [nan_to_null(F.col(c).cast("double")) for c in columns]
    slack = 3.0 / accuracy
    if fractions is None:
        counts = {c: int(v) for c, v in zip(columns, df.agg(*[F.count(v) for v in values]).first())}
        spots = {c: [r / max(counts[c], 1) for r in ranks_for(counts[c])] for c in columns}
        row = df.agg(*[F.percentile_approx(v, F.array(
            F.lit(max(0.0, min(spots[c], default=0.0) - slack)),
            F.lit(min(1.0, max(spots[c], default=1.0) + slack))), accuracy).alias(f"b{i}")
            for i, (c, v) in enumerate(zip(columns, values))]).first()
    else:
        lo_q, hi_q = max(0.0, min(fractions) - slack), min(1.0, max(fractions) + slack)
        aggs = []
        for i, v in enumerate(values):
            aggs += [F.count(v).alias(f"n{i}"),
                     F.percentile_approx(v, F.array(F.lit(lo_q), F.lit(hi_q)), accuracy).alias(f"b{i}")]
        row = df.agg(*aggs).first()
        counts = {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}
    wanted = {c: sorted({r for r in ranks_for(counts[c]) if 1 <= r <= counts[c]}) for c in columns}
    brackets = {c: list(row[f"b{i}"] or [None, None]) for i, c in enumerate(columns)}
    result: dict[str, dict[int, float]] = {c: {} for c in columns}
    pending = [c for c in columns if wanted[c]]
    for _ in range(4):
        if not pending:
            break
        found, retry = _resolve(df, pending, wanted, brackets)
        for c in pending:
            result[c].update(found.get(c, {}))
        pending = []
        for c, side in retry.items():
            # Widen the side that missed; the next attempt is unbounded there.
            if side in ("lo", "both"):
                brackets[c][0] = None
            if side in ("hi", "both"):
                brackets[c][1] = None
            pending.append(c)
    return result, counts


def _resolve(df, columns, wanted, brackets):
    long = _long_values(df, columns)
    lo_of = F.element_at(F.array(*[F.lit(brackets[c][0]).cast("double") for c in columns]),
                         F.col("i") + 1)
    hi_of = F.element_at(F.array(*[F.lit(brackets[c][1]).cast("double") for c in columns]),
                         F.col("i") + 1)
    below = lo_of.isNotNull() & (F.col("v") < lo_of)
    above = hi_of.isNotNull() & (F.col("v") > hi_of)
    # Values below the bracket collapse into one NULL-keyed count per column.
    hist = (long.where(~above)
            .select("i", F.when(below, F.lit(None)).otherwise(F.col("v")).alias("v"))
            .groupBy("i", "v").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("i").orderBy(F.col("v").asc_nulls_first())
    cum = hist.withColumn("upto", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    targets = F.element_at(
        F.array(*[F.array(*[F.lit(r) for r in wanted[c]]) for c in columns]), F.col("i") + 1)
    picked = (cum.select("i", "v", "cnt", "upto", F.explode(targets).alias("rank"))
              .where((F.col("upto") - F.col("cnt") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
              .select("i", "v", "rank").collect())
    found: dict[str, dict[int, float]] = {c: {} for c in columns}
    below_hit: dict[str, set[int]] = {c: set() for c in columns}
    for r in picked:
        c = columns[r["i"]]
        if r["v"] is None:
            below_hit[c].add(int(r["rank"]))
        else:
            found[c][int(r["rank"])] = float(r["v"])
    retry: dict[str, str] = {}
    for c in columns:
        above_miss = [k for k in wanted[c] if k not in found[c] and k not in below_hit[c]]
        if below_hit[c] and above_miss:
            retry[c] = "both"
        elif below_hit[c]:
            retry[c] = "lo"
        elif above_miss:
            retry[c] = "hi"
    return found, retry


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median per column (mean of the two middle values for an even count)."""
    def ranks(n: int) -> list[int]:
        return [(n + 1) // 2, n // 2 + 1] if n else []
    stats, counts = order_statistics(df, columns, ranks, fractions=[0.5])
    out: dict[str, float | None] = {}
    for c in columns:
        n = counts[c]
        out[c] = None if n == 0 else (stats[c][(n + 1) // 2] + stats[c][n // 2 + 1]) / 2.0
    return out


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate median per column from mergeable sketches.

    With the default accuracy the rank error is at most 0.01% of the count.
    """
    row = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), F.lit(0.5), accuracy)
                   .alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: (None if row[f"m{i}"] is None else float(row[f"m{i}"]))
            for i, c in enumerate(columns)}


