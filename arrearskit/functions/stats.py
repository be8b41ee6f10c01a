"""Statistics expressed as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearskit.functions.columns import erfc, rnd


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Continuity-corrected chi-square statistic of a 2x2 table.

    ``a, b`` are the first row (responded, did not), ``c, d`` the second.
    ``N * max(0, |ad - bc| - N/2)^2 / ((a+b)(c+d)(a+c)(b+d))`` in double; NULL
    when any margin is 0.  Counts are cast to double first so products of large
    counts cannot overflow.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    excess = F.greatest(F.lit(0.0), F.abs(a * d - b * c) - n / F.lit(2.0))
    den = (a + b) * (c + d) * (a + c) * (b + d)
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        n * excess * excess / den)


def chi_square_p_value(chi2: Column) -> Column:
    """Upper tail probability of chi-square with one degree of freedom."""
    return erfc(F.sqrt(chi2 / F.lit(2.0)))


def chi_square_columns(a: Column, b: Column, c: Column, d: Column) -> list[Column]:
    """The statistic (4 dp), p-value (6 dp), degrees of freedom and flags.

    Flags compare the unrounded p-value, strictly.
    """
    chi2 = yates_chi_square(a, b, c, d)
    p = chi_square_p_value(chi2)
    return [
        rnd(chi2, 4).alias("chi2_statistic"),
        rnd(p, 6).alias("p_value"),
        F.lit(1).cast("int").alias("degrees_of_freedom"),
        (p < F.lit(0.05)).alias("significant_at_95"),
        (p < F.lit(0.01)).alias("significant_at_99"),
    ]
