"""Merges and lookups by key whose tasks stay small, however large the table or a single key is.

``dealt_by_key`` prepares a merge of each key's rows: the larger the table, the
more tasks share it.

A shuffle join sends every row of a key to one task.  When a single borrower
holds, say, a third of the outreach log, that task does a third of the work.
``hot_key_left_join`` finds the heaviest keys first (a map-side combined
count per key, then a distributed top-k of bounded size), joins their rows
against a broadcast slice of the lookup table without shuffling them, and
leaves every other key to an ordinary shuffle join.  No row is dropped: the
two branches partition the input and are unioned back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is split out of the shuffle once it has this many rows.
HOT_KEY_ROWS = 10_000
# At most this many keys are split out (their ids and lookup rows are
# broadcast).  Keys left in the shuffle then hold at most total / MAX_HOT_KEYS
# rows each, since the split-out keys are the largest ones.
MAX_HOT_KEYS = 10_000
# A merge sorts a task's rows in memory, so its tasks are cut by rows and not by file size.
ROWS_PER_MERGE_TASK = 500_000


def dealt_by_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt by ``key`` to tasks of bounded size; what fits one task, or a stream, as it is.

    Grouping by ``key`` then needs no further shuffle, and the rows are sorted
    once, in these tasks, instead of before and after a shuffle.
    """
    tasks = 1 if rows.isStreaming else _merge_tasks(rows)
    return rows if tasks == 1 else rows.repartition(tasks, key)


def _merge_tasks(rows: DataFrame) -> int:
    """One task for up to ``ROWS_PER_MERGE_TASK`` rows, otherwise at least as many as run at once."""
    tasks = -(-rows.count() // ROWS_PER_MERGE_TASK)
    return 1 if tasks <= 1 else max(tasks, rows.sparkSession.sparkContext.defaultParallelism)


def heaviest_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS,
                  max_keys: int = MAX_HOT_KEYS) -> list:
    """Up to ``max_keys`` non-NULL keys with at least ``min_rows`` rows, largest first.

    The count per key is a partial (map-side) aggregate, so a hot key is one
    row per task before the shuffle; the top-k keeps ``max_keys`` rows per
    task, and only that bounded list reaches the driver.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    top = (counts.where(F.col("_rows") >= F.lit(min_rows))
           .orderBy(F.col("_rows").desc(), F.col(key)).limit(max_keys).collect())
    return [r[key] for r in top]


def hot_key_left_join(rows: DataFrame, lookup: DataFrame, key: str,
                      counted: DataFrame | None = None, min_rows: int = HOT_KEY_ROWS,
                      max_keys: int = MAX_HOT_KEYS,
                      then: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``rows`` left-joined to ``lookup`` (at most one row per key) on ``key``.

    ``counted`` is the table whose rows per key decide which keys are hot
    (default ``rows``); pass a cheaper superset, such as the raw input of a
    de-duplicating step, to avoid computing ``rows`` twice.

    Hot keys' rows are filtered by an in-set test and joined to the matching
    lookup rows, at most one per hot key, which are broadcast; the rest,
    NULL keys included, take a shuffle join in which no key holds more than
    ``min_rows`` rows or one ``max_keys``-th of the table.  There each task
    holds its share of the lookup table, one row per key, and streams the rows
    past it, so its memory does not depend on how many rows it reads.  Both
    sides are dealt to about one task for every ``ROWS_PER_MERGE_TASK`` counted rows,
    so that share does not grow with the tables either.

    ``then`` is further work on the joined rows that looks at one key at a time,
    such as a grouping by ``key``.  It is done before the two branches are
    united, so the many ordinary keys are grouped in the tasks of the lookup,
    without another shuffle, and only the hot ones are summed up across tasks.
    """
    then = then or (lambda joined_rows: joined_rows)
    counted = rows if counted is None else counted
    tasks = _merge_tasks(counted)

    def joined(part: DataFrame) -> DataFrame:
        if tasks == 1:
            return part.join(lookup.hint("shuffle_hash"), key, "left")
        return part.repartition(tasks, key).join(lookup.repartition(tasks, key).hint("shuffle_hash"), key, "left")

    hot = heaviest_keys(counted, key, min_rows, max_keys)
    if not hot:
        return then(joined(rows))
    is_hot = F.col(key).isin(hot)
    hot_side = rows.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, "left")
    cold_side = joined(rows.where(F.coalesce(~is_hot, F.lit(True))))
    return then(hot_side).unionByName(then(cold_side))
