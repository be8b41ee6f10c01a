"""URL verdicts: fixed rules first, character language models of accepted and rejected URLs for the rest.

URLs that a rule decides teach two Markov models of variable order, one of
accepted and one of rejected URLs.  A character's probability after the longest
context seen is smoothed with that after the next shorter one, down to a single
character.  A URL's score is the mean log-likelihood difference over its
characters, and the threshold is the one that separates the rule-decided URLs of
a held-out part best.  Everything runs as DataFrame operations.

The models see a URL in lower case with every digit as ``0``.  Their table grows
with the URLs, so it stays distributed: all endings of each distinct n-gram are
looked up in one join, and only the most common n-grams (``COMMON`` at most) are
broadcast to the URLs.

Defined results: a null URL, or one without ``://``, has empty host and path; a
null or empty URL is blocked, since it leads nowhere; repeated URLs count and are
judged each time; without rule-decided URLs of both kinds everything else is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearskit.session import materialize

CHARACTERS = 256  # a character has one chance in so many before any is seen
ORDER = 6        # characters of the longest n-gram: the last one and five of context
COMMON = 1000    # an n-gram is common when it makes up one in so many
SHARED_LENGTH, SHARES = 2, 32  # parts of an n-gram that are so short are joined in so many places
SMOOTHING = 4.0  # weight of the shorter context, in characters seen
BINS = 200       # steps of the threshold per unit of log-likelihood

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): A-Z of the host in lower case, the path up to query or fragment."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3))
    host = F.coalesce(F.regexp_extract(rest, "^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits host, or a domain above it, and the start of the path."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``seen`` with the n-gram that ends there; the URL starts after ``ORDER`` - 1 marks."""
    marked = F.concat(F.lit("^" * (ORDER - 1)), F.col("seen"))
    return (urls.select(*keep, marked.alias("_text"), F.explode(F.sequence(F.lit(1), F.length("seen"))).alias("_at"))
            .select(*keep, F.expr(f"substr(_text, _at, {ORDER})").alias("gram")))


def _endings(grams: DataFrame, *keep: str) -> DataFrame:
    """Every n-gram once per ``place``: at 2n the ending of n + 1 characters, at 2n + 1 the context of its last one.

    Each n-gram has the shortest endings, so their rows are dealt to ``SHARES``
    places of their own.
    """
    keys = []
    for n in range(1, ORDER + 1):
        keys += [F.concat(F.lit("g"), F.substring("gram", ORDER + 1 - n, n)), F.concat(F.lit("c"), F.substring("gram", ORDER + 1 - n, n - 1))]
    share = F.when(F.length("key") <= SHARED_LENGTH, F.pmod(F.xxhash64("gram"), F.lit(SHARES))).otherwise(0)
    return grams.select("gram", *keep, F.posexplode(F.array(*keys)).alias("place", "key")).withColumn("share", share.cast("int"))


def score_ngrams(grams: DataFrame) -> DataFrame:
    """(gram, n, ratio) of the n-grams with ``n`` > 0: log P(accepted) - log P(rejected) of the last character after the rest.

    ``a`` and ``b`` say how often accepted and rejected URLs have an n-gram.  The
    chance after a context is smoothed with that after the next shorter one.
    """
    counts = (_endings(grams.where("a + b > 0"), "a", "b").groupBy("key").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.when(F.length("key") <= SHARED_LENGTH, SHARES - 1).otherwise(0)))))
    found = _endings(grams.where("n > 0"), "n").join(counts, ["key", "share"], "left")
    seen = [F.coalesce(F.max(F.when(F.col("place") == place, F.col(c))), F.lit(0)).alias(f"{c}{place}")
            for place in range(2 * ORDER) for c in "ab"]
    wide = found.groupBy("gram", "n").agg(*seen)
    accepted = rejected = F.lit(1 / CHARACTERS)
    for place in range(0, 2 * ORDER, 2):
        accepted = (F.col(f"a{place}") + SMOOTHING * accepted) / (F.col(f"a{place + 1}") + SMOOTHING)
        rejected = (F.col(f"b{place}") + SMOOTHING * rejected) / (F.col(f"b{place + 1}") + SMOOTHING)
    return wide.select("gram", "n", F.log(accepted / rejected).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """(url, score) of the URLs that have characters and teach nothing: the mean ratio over all their characters.

    ``urls`` has the columns url (a number), seen and teaches (``allow``, ``block`` or null).
    """
    kinds = [F.sum(F.when(F.col("teaches") == kind, 1).otherwise(0)).alias(name) for kind, name in (("allow", "a"), ("block", "b"))]
    grams = materialize(_grams(urls, "teaches").groupBy("gram").agg(*kinds, F.sum(F.col("teaches").isNull().cast("long")).alias("n")), "url_grams")
    ratios = materialize(score_ngrams(grams), "url_ratios")
    asked = _grams(urls.where("teaches is null"), "url")
    total = grams.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON >= total
    common = F.broadcast(ratios.where(is_common).select("gram", "ratio"))  # COMMON rows at most
    found = (asked.join(common, "gram").select("url", "ratio")
             .union(asked.join(common, "gram", "left_anti").join(ratios.where(~is_common), "gram").select("url", "ratio")))
    return found.groupBy("url").agg(F.avg("ratio").alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that separates the URLs best, both kinds weighing the same: the middle of the gap found."""
    step = F.floor(F.greatest(F.lit(-8.0), F.least(F.lit(8.0), "score")) * BINS)  # 16 * BINS + 1 rows at most
    counts = (scored.groupBy(step.alias("step")).agg(F.sum((F.col("verdict") == "allow").cast("long")).alias("a"),
                                                     F.sum((F.col("verdict") == "block").cast("long")).alias("b"))
              .orderBy("step").collect())
    accepted, rejected = sum(r["a"] for r in counts), sum(r["b"] for r in counts)
    if not accepted or not rejected:
        return float("-inf")
    best, threshold, a, b, below = 0.0, 0.0, 0, 0, 0
    for r in counts:
        if b / rejected - a / accepted > best:
            best, threshold = b / rejected - a / accepted, (below + 1 + r["step"]) / 2 / BINS
        a, b, below = a + r["a"], b + r["b"], r["step"]
    return threshold


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row; the score is null where a rule decides."""
    host, path = split_url(F.col("url"))
    seen = F.translate(F.translate(F.col("url"), _UPPER, _LOWER), "123456789", "000000000")
    split = (pages.select("page_id", "url").withColumn("host", host).withColumn("path", path)
             .withColumn("seen", F.lower(seen)))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = materialize(split.withColumn("rule", rule).withColumn("decided", verdict)
                         .withColumn("url", F.monotonically_increasing_id()), "urls")
    held_out = F.pmod(F.xxhash64("seen"), F.lit(5)) == 0
    named = judged.where(F.length("seen") > 0)
    scored = materialize(score_urls(named.select("url", "seen", F.when(~held_out, F.col("decided")).alias("teaches"))), "url_scores")
    all_urls = judged.join(scored, "url", "left")
    threshold = _threshold(all_urls.where("decided is not null and score is not null").select(F.col("decided").alias("verdict"), "score"))
    wanted = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return all_urls.select("page_id", "host", "path", "rule", F.coalesce("decided", wanted).alias("verdict"),
                           F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
