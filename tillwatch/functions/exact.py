"""Exact decimal ratios, rounded half up.

Spark's decimal division keeps a bounded number of fraction digits before a
later ``round``, so a true 12.344999999999 can come out as 12.35. These helpers
turn both operands into integers of the same scale and take the rounded quotient
with exact integer arithmetic: q = floor((2·|n|·10^k + |d|) / (2·|d|)), sign
restored, which is round-half-up (away from zero) of n/d at k decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def _unscaled(col: Column, scale: int) -> Column:
    """``col`` × 10^scale as decimal(38,0); exact for any column with at most ``scale`` decimals."""
    return (col.cast(T.DecimalType(38, scale)) * F.lit(10**scale)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """Integer a div b for non-negative decimal(38,0) operands, with no rounding step."""
    return ((a - (a % b)) / b).cast(_INT)


def exact_ratio(num: Column, den: Column, decimals: int, operand_scale: int = 2) -> Column:
    """num / den rounded half up to ``decimals`` places, as decimal(38, decimals).

    Null when either side is null or ``den`` is 0. Operands may carry up to
    ``operand_scale`` decimals (money has 2; counts have 0).
    """
    n = _unscaled(num, operand_scale)
    d = _unscaled(den, operand_scale)
    an, ad = F.abs(n), F.abs(d)
    two_d = (ad * F.lit(2)).cast(_INT)
    scaled = (an * F.lit(2 * 10**decimals).cast(_INT) + ad).cast(_INT)
    q = _floor_div(scaled, two_d)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = signed.cast(T.DecimalType(38, decimals)) / F.lit(10**decimals).cast(_INT)
    return F.when(d == 0, F.lit(None)).otherwise(value.cast(T.DecimalType(38, decimals)))
