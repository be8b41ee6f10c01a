"""Column helpers shared by every operator.

All helpers build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2 ** 52)


def rnd(c: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, in double.

    Scales, rounds to the nearest integer with ties to even (``rint``) and
    unscales, which is how the profile and report figures are defined.  Spark's
    ``round``/``bround`` work on the decimal expansion instead and disagree on
    values such as ``x * 0.9``.
    """
    if digits == 0:
        return F.rint(c)
    scale = F.lit(float(10 ** digits))
    return F.rint(c * scale) / scale


def clip(c: Column, lo: float, hi: float) -> Column:
    """Bound ``c`` to ``[lo, hi]``; NULL stays NULL (unlike least/greatest)."""
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """Read a floating NaN as a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def keyed_uniform(key: Column, seed: int, salt: str) -> Column:
    """A uniform draw on [0, 1) that depends only on (seed, salt, key).

    The first 13 hex digits (52 bits) of ``md5('<seed>:<salt>:<key>')`` divided
    by 2^52.  The value is the same under any partitioning or row order, and
    different salts give independent draws for the same key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(_TWO_POW_52)


_HOUR = 3_600_000_000  # microseconds


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(24 * _HOUR))) / F.lit(24 * _HOUR)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the day in UTC, whatever the session's time zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(24 * _HOUR)) / F.lit(_HOUR)).cast("int")


def erfc(z: Column) -> Column:
    """Complementary error function, evaluated by commons-math3 on the JVM."""
    call = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
        z.cast("double"))
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(call.cast("double"))


def first_max_label(scores: list[tuple[str, Column]]) -> Column:
    """Label of the largest non-NULL score; ties go to the earliest entry.

    NULL when every score is NULL.
    """
    top = F.greatest(*[c for _, c in scores])
    expr = None
    for label, c in scores:
        cond = c >= top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def exact(c: Column | str, digits: int = 4) -> Column:
    """``c`` as a decimal, which adds up to the same total in any order; NULL when it has no such form (NaN, infinite, 10^20 and more)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(f"decimal({20 + digits}, {digits})")


def money_sum(c: Column | str, digits: int = 4) -> Column:
    """Sum of a double column that doesn't depend on the order of the rows, as a double.

    Every value counts with ``digits`` decimals.  Values without a decimal form are
    added as doubles, so one infinite amount still makes the sum infinite.
    """
    c = F.col(c) if isinstance(c, str) else c
    total = F.sum(exact(c, digits)).cast("double")
    others = F.sum(F.when(exact(c, digits).isNull(), c.cast("double")))
    return F.when(others.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + others)


def sum_or_zero(c: Column) -> Column:
    """Sum that treats NULL as 0 and gives 0 for an empty or all-NULL group."""
    return F.coalesce(F.sum(c), F.lit(0))
