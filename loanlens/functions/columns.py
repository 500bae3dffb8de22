"""Null-safe column expressions shared by the operators.

Spark runs with ANSI mode, where ``1/0`` raises and NaN compares greater
than every number. These helpers keep missing values missing: ratios with a
null operand or a zero divisor are null, NaN and infinities become null on
entry, and clipping never turns a null into a value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """Double value, or null when the input is null, NaN or infinite."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(math.inf)), x)


def is_nonfinite(c: str | Column) -> Column:
    """True when a double is NaN or infinite (false for null)."""
    x = col(c).cast("double")
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(math.inf)), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; null when an operand is null or the divisor is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Limit a column to ``[lo, hi]``; null stays null."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNotNull(), out)


def clip_prob(c: str | Column, eps: float = EPS) -> Column:
    """Probability clipped to ``[eps, 1 - eps]``."""
    return clip(finite(c), eps, 1.0 - eps)


def logit(c: str | Column, eps: float = EPS) -> Column:
    """Log-odds of a probability after clipping to ``[eps, 1 - eps]``."""
    p = clip_prob(c, eps)
    return F.ln(p / (F.lit(1.0) - p))


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, timestamp or ``YYYY-MM`` string."""
    return F.trunc(col(c).cast("date"), "month")


def pct_text(c: str | Column, digits: int = 2) -> Column:
    """Rate as percent text, e.g. 0.12345 -> '12.35%'; null -> ''."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    x = col(c) * F.lit(100.0)
    text = F.call_function("format_number", x, F.lit(pattern))
    return F.coalesce(F.concat(text, F.lit("%")), F.lit(""))


def wmean(value: str | Column, weight: str | Column) -> Column:
    """Weighted mean over rows where value and weight are both finite."""
    v, w = finite(value), finite(weight)
    ok = v.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(ok, v * w)), F.sum(F.when(ok, w)))


def clean_label(c: str | Column) -> Column:
    """Category text reduced to its letters and capitalised, so that spelling
    variants meet: ' online', 'On-line' and 'ONLINE' all become 'Online',
    'Rewards+' becomes 'Rewards'; null stays null."""
    return F.initcap(F.regexp_replace(F.lower(F.trim(col(c))), "[^a-z]", ""))
