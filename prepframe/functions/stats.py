"""Two-proportion z-test as column expressions over aggregated counts.

With group sums x1, x2 of a 0/1 target and group sizes n1, n2, the pooled
proportion is p = (x1 + x2) / (n1 + n2) and
z = (x1/n1 - x2/n2) / sqrt(p (1 - p) (1/n1 + 1/n2)); the two-sided p-value is
erfc(|z| / sqrt(2)). Spark SQL has no erfc, so it is called from the Apache
Commons Math library that ships with Spark. z and the p-value are null when a
group is empty or p is 0 or 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(x: Column) -> Column:
    return F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double")).cast("double")


def ztest_columns(x1: Column, n1: Column, x2: Column, n2: Column) -> tuple[Column, Column]:
    """(z, p_value) for the pooled two-sided two-proportion test."""
    x1, n1, x2, n2 = (c.cast("double") for c in (x1, n1, x2, n2))
    p = (x1 + x2) / (n1 + n2)
    defined = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
    z = F.when(defined, (x1 / n1 - x2 / n2) / F.sqrt(p * (1 - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    pval = F.when(defined, erfc(F.abs(z) / F.lit(math.sqrt(2.0))))
    return z, pval
