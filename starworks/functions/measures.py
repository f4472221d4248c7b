"""Measure expressions: derived fact measures, exact rounding and the delay-risk class.

Two kinds of rounding are in play.  Derived fact measures that are computed in doubles
(utilization) round half to even, as float arithmetic libraries do.  Report figures are
computed on exact decimals and round half away from zero; ``ratio_half_up`` does that
with integer arithmetic, so no intermediate quotient is rounded first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: Column | str, precision: int, scale: int) -> Column:
    """Narrow a value to a decimal; values that do not fit become NULL, never an error."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def schedule_variance(actual: Column, planned: Column) -> Column:
    """Actual minus planned progress, in percentage points; negative is behind plan."""
    return (dec(actual, 6, 2) - dec(planned, 6, 2)).try_cast(T.DecimalType(7, 2))


def completion_ratio(actual: Column) -> Column:
    """Actual progress as a fraction of 1, four places."""
    return (dec(actual, 6, 2) / F.lit(100)).try_cast(T.DecimalType(6, 4))


def budget_variance(planned: Column, actual: Column) -> Column:
    """Planned minus actual cost; negative is an overrun.  NULL if either is NULL.

    The difference has room for more digits than the warehouse column that it is narrowed to.
    """
    return dec(planned, 30, 2) - dec(actual, 30, 2)


def utilization_pct(operating: Column, available: Column) -> Column:
    """operating / available * 100 in doubles, clamped to [0, 100] and rounded to two
    places half to even; 0 when available is NULL or not above 0."""
    raw = _col(operating).cast("double") / _col(available).cast("double") * F.lit(100.0)
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    rounded = F.rint(clamped * 100.0) / 100.0
    value = F.when(_col(available) > 0, rounded).otherwise(F.lit(0.0))
    return value.try_cast(T.DecimalType(6, 2))


def ratio_half_up(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    precision: int = 20,
    operand_scale: int = 2,
) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, exactly.

    Operands are exact values with at most ``operand_scale`` places (money, hours,
    counts).  The rounded quotient is formed with an exact remainder, so no digit is lost
    before rounding.  NULL when the denominator is 0 or either operand is NULL.
    """
    wide = T.DecimalType(38, operand_scale)
    n = _col(numerator).cast(wide)
    d = F.nullif(_col(denominator).cast(wide), F.lit(0).cast(wide))
    factor = F.lit(10**scale)
    top = F.abs(n) * factor * F.lit(2) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast(T.DecimalType(38, 0))
    signed = quotient * (F.signum(n) * F.signum(d)).cast(T.DecimalType(2, 0))
    return (signed / factor).try_cast(T.DecimalType(precision, scale))


def delay_risk(variance: Column, delay_hours: Column) -> Column:
    """High when variance <= -10 or hours >= 500; else Medium when variance <= -5 or
    hours >= 250; else Low.  A comparison with NULL counts as false."""
    v, h = _col(variance), _col(delay_hours)
    high = F.coalesce(v <= -10, F.lit(False)) | F.coalesce(h >= 500, F.lit(False))
    medium = F.coalesce(v <= -5, F.lit(False)) | F.coalesce(h >= 250, F.lit(False))
    return F.when(high, "High").when(medium, "Medium").otherwise("Low")
