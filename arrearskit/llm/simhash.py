"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ.

Equal fingerprints are one row from the start.  Two fingerprints that differ in
at most ``radius`` bits agree in two of ``radius + 2`` blocks of bits at least,
so comparing those that share two blocks finds every link.  What shares two
blocks is compared exactly: sorted by population count, cut into tiles, tile
against tile with exclusive-or and bit counts, leaving out tiles whose
population counts differ by more than the radius.  A large set is spread over
several tasks by pairs of its parts.  Tasks return one link per fingerprint, not
all pairs, and the links are joined up into components.

Defined results: null and blank texts have fingerprint zero and are linked like
others; a row whose id is null gets the component of its fingerprint and never
names one; rows of one id count as separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from arrearskit.llm.arrow_map import append_columns, text_bytes
from arrearskit.llm.components import connected_components, local_components
from arrearskit.session import materialize

SEED = 42
TILE = 256
PART = 4096  # fingerprints of one set that go to a task in one part

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACE = (np.arange(8) * 256)[None, :]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set when it is in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle_words + 1)].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(((seen @ _BITS) * 2 > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row of ``docs`` with its ``fingerprint`` as a long (the 64 bits in two's complement)."""
    def compute(text: pa.Array) -> list:
        data, bounds = text_bytes(text)
        raw, at = data.tobytes(), bounds.tolist()
        return [np.array([fingerprint(raw[a:b], shingle_words) for a, b in zip(at, at[1:])], np.uint64).view(np.int64)]

    return append_columns(docs, ["text"], [StructField("fingerprint", LongType())], compute)


def _block_keys(radius: int) -> Column:
    """For each pair of blocks a key that holds which pair it is and both blocks' bits."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    block = [F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    pairs = combinations(range(len(block)), 2)
    return F.array(*[F.struct(F.lit(n).alias("pair"), block[i].alias("x"), block[j].alias("y"))
                     for n, (i, j) in enumerate(pairs)])


def _tile_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """Component of each fingerprint of one set, by tiled exact comparison."""
    ones = np.bitwise_count(prints).astype(int)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    label = np.arange(len(prints))
    for a in range(0, len(prints), TILE):
        for b in range(a, len(prints), TILE):
            if ones[b] > ones[min(a + TILE, len(ones)) - 1] + radius:
                break
            la, lb = label[a:a + TILE], label[b:b + TILE]
            if la[0] == lb[0] and (la == la[0]).all() and (lb == lb[0]).all():
                continue
            near = np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius
            i, j = np.nonzero(near & (la[:, None] != lb[None, :]))
            if len(i):
                label = local_components(len(label), la[i], lb[j])[label]
    found = np.empty_like(label)
    found[order] = order[label]
    return found


def _links(prints: np.ndarray, first: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the sets that start at ``first``: small sets side by side, large ones in tiles."""
    sizes = np.diff(np.r_[first, len(prints)])
    owner = np.repeat(np.arange(len(first)), sizes)
    small = sizes[owner] <= 64
    left, right, gap = [], [], 1
    at = np.flatnonzero(small)
    while len(at):
        at = at[at + gap < len(prints)]
        at = at[owner[at] == owner[at + gap]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= radius]
        left.append(near)
        right.append(near + gap)
        gap += 1
    label = local_components(len(prints), np.concatenate([*left, []]).astype(int), np.concatenate([*right, []]).astype(int))
    for g in np.flatnonzero(sizes > 64):
        part = slice(first[g], first[g] + sizes[g])
        label[part] = first[g] + _tile_links(prints[part], radius)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that join up all of the distinct values of ``print`` differing in at most ``radius`` bits."""
    keyed = prints.select(F.explode(_block_keys(radius)).alias("key"), "print")
    large = keyed.groupBy("key").count().where(F.col("count") > PART).select(
        "key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    split = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = (split.withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "print")
             .withColumn("set", F.xxhash64("key", "low", "high")).select("set", "print"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                sets = np.concatenate([sets, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(sets):
                continue
            # The last set may go on in the next batch.
            whole = len(sets) if batch is None else int(np.searchsorted(sets, sets[-1]))
            if whole:
                first = np.flatnonzero(np.r_[True, sets[1:whole] != sets[:whole - 1]])
                a, b = _links(prints[:whole], first, radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
            sets, prints = sets[whole:], prints[whole:]

    return (dealt.repartition("set").sortWithinPartitions("set").mapInArrow(compare, "a long, b long").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; the component is the smallest doc_id reachable over links."""
    prints = materialize(add_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"),
                         "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(link_fingerprints(distinct.select(F.col("fingerprint").alias("print")), radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
