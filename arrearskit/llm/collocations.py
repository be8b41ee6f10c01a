"""Phrases whose words stand together far more often than chance would have it, per language.

Every word opens one window of the longest phrase length: the word lists shifted
by one, two and more places lie side by side as lead columns, padded where a piece
of text ends.  Only these windows are counted.  A ``rollup`` over their columns
then sums them up to ever shorter prefixes, which gives the count of every phrase
of every length, of single words and of all words at once.

Most long windows occur once.  So that they need no shuffle, a window ends early
where two or three neighbouring words are too rare to be in any result.  Pairs and
triples are looked up by hash in sets of at most ``SLOTS`` numbers; a collision lets
a window go on for longer and never changes a count of a phrase that is frequent
enough.

Defined results: null texts are empty, a null language is ``und``; words differ by
case outside A-Z; repeated rows count each time.  A phrase's score is that of its
weakest cut, 1000 times the count over what chance predicts, rounded down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearskit.session import materialize

SLOTS = 1 << 21
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_windows(docs: DataFrame, longest: int) -> DataFrame:
    """(lang, w1, w2, ...): one row per word with the words that follow it in its piece; after the last stand empty ones."""
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(text, r"[.,;:!?\n-\r]")).alias("piece"))
    lists = pieces.select("lang", F.array_remove(F.split("piece", r"[ \t]+"), "").alias("words"))
    leads = F.arrays_zip(*[F.slice("words", k, F.greatest(F.size("words"), F.lit(0))).alias(f"w{k}") for k in range(1, longest + 1)])
    names = [f"w{k}" for k in range(1, longest + 1)]
    return (lists.select("lang", F.inline(leads).alias(*names))
            .select("lang", *[F.coalesce(w, F.lit("")).alias(w) for w in names]))


def _slot(words: list[str]) -> Column:
    return F.pmod(F.xxhash64("lang", *words), F.lit(SLOTS))


def _frequent_slots(windows: DataFrame, words: list[str], min_count: int) -> DataFrame:
    """Slots of the runs of words, one run a window, that occur ``min_count`` times: at most ``SLOTS`` rows."""
    runs = windows.where(F.col(words[-1]) != "").groupBy(F.xxhash64("lang", *words).alias("run")).count()
    return materialize(runs.where(F.col("count") >= min_count).select(F.pmod("run", F.lit(SLOTS)).alias("slot")).distinct(), "frequent_words")


def _end_at_rare_words(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """The windows of ``docs``, each ending before the first word that makes a rare pair or triple with the words before it."""
    names = [f"w{k}" for k in range(1, longest + 1)]
    pairs = _frequent_slots(word_windows(docs, 2), names[:2], min_count)
    slots = {2: pairs}
    if longest > 2:
        triples = word_windows(docs, 3)
        for run in (names[:2], names[1:3]):
            triples = triples.join(F.broadcast(pairs), _slot(run) == F.col("slot"), "left_semi")
        slots[3] = _frequent_slots(triples, names[:3], min_count)
    windows, kept, going = word_windows(docs, longest), [F.col("w1")], F.lit(True)
    for k in range(2, longest + 1):
        run = names[max(0, k - 3):k]
        known = F.broadcast(slots[len(run)].select(F.col("slot").alias(f"_slot{k}")))
        windows = windows.join(known, _slot(run) == F.col(f"_slot{k}"), "left")
        going = going & F.col(f"_slot{k}").isNotNull()
        kept.append(F.when(going, F.col(f"w{k}")).otherwise("").alias(f"w{k}"))
    return windows.select("lang", *kept)


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, phrase, words, f): phrases of up to ``longest`` words that occur ``min_count`` times; with 0 words, all words of a language."""
    names = [f"w{k}" for k in range(1, longest + 1)]
    windows = _end_at_rare_words(docs, longest, min_count)
    counted = windows.groupBy("lang", *names).agg(F.count("*").alias("f"))
    summed = counted.rollup("lang", *names).agg(F.sum("f").alias("f"), F.grouping_id().alias("rolled"))
    words = F.lit(longest) - F.bit_count("rolled")
    last = F.coalesce(*reversed(names), F.lit("all"))  # the last word that is not summed over; empty in padding
    return (summed.where((words >= 0) & (last != "") & ((F.col("f") >= min_count) | (words == 0)))
            .select("lang", F.concat_ws(" ", *names).alias("phrase"), words.cast("int").alias("words"), "f"))


def _weakest_cuts(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """The phrases with l, r and score of their lowest-scoring cut in two; of equal ones, the first."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = (cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)")))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    whole = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}  # products can pass 64 bits
    score = F.expr(f"(1000 * {whole['a']} * {whole['n']}) div ({whole['l']} * {whole['r']})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "words", "a", "n").agg(weakest).select("lang", "phrase", "words", "a", "n", "weakest.*")


def _inner_phrases(known: DataFrame) -> DataFrame:
    """(lang, phrase, covered): phrases inside longer ones, with the highest count among these."""
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    return (known.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f")
            .groupBy("lang", "phrase").agg(F.max("f").alias("covered")))


def find_collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000, covered_pct: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language in ``docs`` (lang, text).

    ``a`` is a phrase's count, ``l`` and ``r`` those of its two parts, ``n`` that of all
    words.  A phrase goes when a longer one that holds it has ``covered_pct`` percent
    of its count.
    """
    known = materialize(count_phrases(docs, longest, min_count), "phrases")
    totals = known.where("words = 0").select("lang", F.col("f").alias("n"))
    phrases = known.where("words > 1").withColumnRenamed("f", "a").join(totals, "lang")
    own = (phrases.join(_inner_phrases(known), ["lang", "phrase"], "left")
           .where(F.coalesce(F.col("covered") * 100 < F.col("a") * covered_pct, F.lit(True))).drop("covered"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (_weakest_cuts(own, known).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
