"""Exact money arithmetic.

Money is integer microcredits (1 credit = 1,000,000). Conversions to credits
and cost go through decimals, never doubles, so every cent is exact; rounding
is half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROCREDITS_PER_CREDIT = 1_000_000
COST_PER_CREDIT = 50

_MICRO = Decimal("0.000001")


def credits_exact(microcredits: Column) -> Column:
    """Microcredits as credits, exact to 6 decimals (decimal(38,6))."""
    return (microcredits.cast("decimal(20,0)") * F.lit(_MICRO)).cast("decimal(38,6)")


def credits_rounded(microcredits: Column, scale: int = 3) -> Column:
    """Credits rounded half away from zero to ``scale`` decimals."""
    return F.round(credits_exact(microcredits), scale).cast(f"decimal(38,{scale})")


def cost_rounded(microcredits: Column, per_credit: int = COST_PER_CREDIT, scale: int = 2) -> Column:
    """Cost of the unrounded credits at ``per_credit`` each, rounded to ``scale`` decimals."""
    cost = credits_exact(microcredits) * F.lit(Decimal(per_credit))
    return F.round(cost, scale).cast(f"decimal(38,{scale})")


def price_amount(rate: Column, value: Column, unit: Column) -> Column:
    """``rate * value / unit`` truncated toward zero, in bigint.

    Multiplication first, then integer division, per measurement. Overflow and
    a zero unit raise under ANSI mode rather than producing a wrong charge.
    """
    return F.call_function("div", rate * value, unit).cast("long")
