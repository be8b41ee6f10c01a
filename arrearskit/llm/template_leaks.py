"""Benchmark leaks found by templates: questions that return with other numbers, names or units.

Texts become templates: numbers, capitalised names and units of measure turn
into typed placeholders.  Windows of template words are hashed, documents are
joined with benchmark items on the hashes, and the placeholders' values are
compared: one value of the item must always stand for one value of the
document.  An item has leaked into a document when enough of its windows are
found in places whose values are consistent.  Places count together as long as
they agree with one another, else the best place counts alone.

Windows that are mostly placeholders say too little as templates: they are hashed
with their literal words, so arithmetic and table questions are found when they
return unchanged.

The capital of a sentence's first word does not tell whether it is a name.  Windows
with such words are hashed in both forms, and an item has leaked when enough of it
is found either with these words as they stand or with some taken for names.

Only document windows that may be in the benchmark leave their task.  They are
chosen by a bit table of fixed size (``FILTER_BITS``), which lets some others
through but never loses one; the join decides.

Defined results: null and empty texts match nothing; items of fewer than
``MIN_WORDS`` words match only the same words in the same order, and those of fewer
than ``WHOLE_BELOW`` words only as a whole sentence or line;
items with equal text are reported under their smallest id; rows without an id
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearskit.llm.arrow_map import text_bytes
from arrearskit.llm.word_table import find_words, hash_word, mix
from arrearskit.session import materialize

WINDOW = 8
MIN_WORDS = 5
WHOLE_BELOW = 3  # items of fewer words are found as whole sentences or lines only
COVERAGE = 0.5
FILTER_BITS = 24
BLOCK = 1 << 21  # bytes of text handled at once

# Words for numbers, and units of measure as written after a number.
NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty "
                         "sixty seventy eighty ninety hundred thousand million".split())
UNITS = frozenset("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre "
                  "kilometres kilometer kilometers mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce "
                  "ounces ton tons ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h "
                  "hour hours day days week weeks month months year years dollar dollars euro euros cent cents usd eur inr "
                  "rupee rupees percent degree degrees".split())

_NUMBER, _UNIT, _NAME = 1, 2, 3
_PLACEHOLDERS = np.array([0, 0x1F3D5B79A2C4E687, 0x2B4D6F81C3A5E709, 0x3C5E7091D2B4F685], np.uint64)
_FACTORS = np.random.default_rng(11).integers(1 << 62, size=WINDOW).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_NUMBER_HASHES = np.array([hash_word(w) for w in NUMBER_WORDS])
_UNIT_HASHES = np.array([hash_word(w) for w in UNITS])


def _text_windows(data: np.ndarray, bounds: np.ndarray, sizes: list[int], wanted: np.ndarray | None) -> list[tuple]:
    """(text, position, size, words in the text, hash, literal, named, placeholder values) of all windows.

    A window is ``literal`` when placeholders make up more than half of it or it
    has fewer than ``MIN_WORDS`` words.  Windows with capitals that start a
    sentence come once more as ``named``, with these words taken for names, unless
    they would be literal then.  Windows that the bit table ``wanted`` rules out
    are left out.
    """
    found = find_words(data)
    owner = np.searchsorted(bounds, found.start, side="right") - 1
    length = np.bincount(owner, minlength=len(bounds) - 1)
    first = np.cumsum(length) - length
    slot = np.where(found.number | np.isin(found.hash, _NUMBER_HASHES), _NUMBER, np.where(found.capital & ~found.after_end, _NAME, 0))
    follows = np.r_[False, slot[:-1] == _NUMBER] & ~found.after_end if len(slot) else np.zeros(0, bool)
    units = np.flatnonzero(follows)
    slot[units[np.isin(found.hash[units], _UNIT_HASHES)]] = _UNIT
    opening = found.capital & (slot == 0)
    opened = np.r_[0, np.cumsum(opening)]
    rows = []
    for named, slots in ((False, slot), (True, np.where(opening, _NAME, slot))):
        words = np.where(slots > 0, _PLACEHOLDERS[slots], found.hash)
        filled = np.r_[0, np.cumsum(slots > 0)]
        for size in sizes:
            count = max(0, len(words) - size + 1)
            literal = (filled[size:size + count] - filled[:count]) * 2 > size if size >= MIN_WORDS else np.ones(count, bool)
            keep = owner[:count] == owner[size - 1:size - 1 + count]
            if named:
                keep &= ~literal & (opened[size:size + count] > opened[:count])
            if size < WHOLE_BELOW and wanted is not None:
                keep &= found.after_end[:count] & np.r_[found.after_end, True][size:size + count]
            at = np.flatnonzero(keep)
            total = _window_hashes(words, at, size)
            total[literal[at]] = _window_hashes(found.hash, at[literal[at]], size)
            if wanted is not None:
                bit = total >> np.uint64(64 - FILTER_BITS)
                passed = (wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                at, total = at[passed], total[passed]
            values = [[data[found.start[j]:found.end[j]].tobytes().decode("utf-8", "replace").lower()
                       for j in range(i, i + size) if slots[j]] if filled[i + size] > filled[i] and not literal[i] else [] for i in at.tolist()]
            rows.append((owner[at], at - first[owner[at]], np.full(len(at), size), length[owner[at]], total.view(np.int64), literal[at],
                         np.full(len(at), named), values))
    return rows


def _window_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` words that start at the places ``at``."""
    total = np.uint64(size)
    for k in range(size):
        total = total + words[at + k] * _FACTORS[k]
    return mix(total)


def _template_windows(df: DataFrame, sizes: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """The template windows of every row (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            _, bounds = text_bytes(text)
            begin = 0
            while begin < batch.num_rows:
                end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK, side="right")) - 1)
                for of, at, size, words, hashed, literal, named, values in _text_windows(*text_bytes(text[begin:end]), sizes, wanted):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(of + begin)), pa.array(at, pa.int32()), pa.array(size, pa.int32()),
                         pa.array(words, pa.int32()), pa.array(hashed), pa.array(literal), pa.array(named), pa.array(values, pa.list_(pa.string()))],
                        names=["id", "at", "size", "words", "hash", "literal", "named", "vals"])
                begin = end

    # A line break after each text keeps texts apart.
    ended = df.select("id", F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    return ended.mapInArrow(run, "id long, at int, size int, words int, hash long, literal boolean, named boolean, vals array<string>")


def _bit_table(windows: DataFrame) -> np.ndarray:
    """Which leading ``FILTER_BITS`` bits occur among the hashes, 64 to a number: 2 MB whatever the benchmark's size."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    packed = windows.select(F.shiftright(bit, 6).alias("place"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    rows = packed.groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, same_values): benchmark items that leaked into documents.

    ``coverage`` is the share of the item's windows found in the document, of all
    or of those that are templates, whichever is larger: literal windows are not
    expected to return with other values.
    ``same_values`` tells a literal copy from one with other numbers or names.
    """
    items = (benchmark.where("item_id is not null and text is not null").groupBy("text")
             .agg(F.min("item_id").cast("long").alias("id")))
    windows = materialize(_template_windows(items.select("id", "text"), list(range(1, WINDOW + 1)))
                          .where(F.col("size") == F.least(F.lit(WINDOW), "words")), "benchmark_windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    total = windows.where("not named").groupBy("id").agg(F.count("*").alias("windows"), F.count_if(~F.col("literal")).alias("templates"))
    item = windows.join(total, "id").select(F.col("id").alias("item_id"), F.struct("at", "literal").alias("window"), "hash",
                                            F.col("vals").alias("item_vals"), F.col("named").alias("item_named"), "windows", "templates")
    document = _template_windows(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text"),
                                 sizes, _bit_table(windows)).drop("literal")
    # Windows without names at the start of sentences count in both readings, the others in the second one only.
    reading = F.explode(F.when(F.col("named") | F.col("item_named"), F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1))))
    # A copied passage keeps one distance between its places in the item and in the document.
    places = (document.join(item, "hash").withColumn("reading", reading)
              .groupBy(F.col("id").alias("doc_id"), "item_id", "reading", "windows", "templates", (F.col("at") - F.col("window.at")).alias("shift"))
              .agg(F.collect_set("window").alias("found"),
                   F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_vals", "vals")))).alias("pairs")))
    def consistent(pairs: Column) -> Column:
        return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_vals"])))

    def share(windows: Column) -> Column:
        """Share of the item's windows, or of its templates, among those found."""
        found = F.size(F.array_distinct(F.transform(windows, lambda w: w["at"])))
        templates = F.size(F.array_distinct(F.transform(F.filter(windows, lambda w: ~w["literal"]), lambda w: w["at"])))
        return F.greatest(found / F.col("windows"), F.least(F.lit(1.0), templates / F.nullif(F.col("templates"), F.lit(0))))

    key = ["doc_id", "item_id", "reading", "windows", "templates"]
    together = (places.where(consistent(F.col("pairs"))).withColumn("alone", share(F.col("found")))
                .withColumn("same_values", F.forall("pairs", lambda p: p["item_vals"] == p["vals"])).groupBy(*key)
                .agg(F.flatten(F.collect_list("found")).alias("found"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
                     F.max("alone").alias("alone"), F.max("same_values").alias("same_values")))
    leaks = together.withColumn("coverage", F.when(consistent(F.col("pairs")), share(F.col("found"))).otherwise(F.col("alone")))
    best = F.max(F.struct("coverage", "same_values"))
    return (leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*").where(F.col("coverage") >= coverage))
