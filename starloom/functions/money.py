"""Exact decimal arithmetic for money measures and report ratios.

Money never passes through floating point. Percentages are applied by
multiplying with the literal 0.01 instead of dividing by 100, which keeps
every intermediate result exact and well inside decimal(38).
Rounding is half away from zero, which is Spark's ``round`` on decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType



def hundredth() -> Column:
    return F.lit(Decimal("0.01"))


def hundred() -> Column:
    return F.lit(Decimal("100.00"))


def zero_money() -> Column:
    """0.00 as a decimal literal (for money defaults)."""
    return F.lit(Decimal("0.00"))


def dec(precision: int, scale: int = 2) -> DecimalType:
    return DecimalType(precision, scale)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_measures(quantity: Column | str, unit_price: Column | str, discount_pct: Column | str,
                  tax_pct: Column | str, unit_cost: Column | str) -> dict[str, Column]:
    """The seven sales-line money measures, each rounded from unrounded inputs.

    With q quantity, p unit price, d discount percent (NULL counts as 0),
    t tax percent and c unit cost (NULL counts as 0) and the unrounded net
    ``N = q*p*(1 - d/100)``:

    gross = q*p, discount = round(q*p*d/100, 2), net = round(N, 2),
    tax = round(N*t/100, 2), total = round(N*(1 + t/100), 2), line_cost = q*c,
    line_margin = round(N - q*c, 2). Because each is rounded on its own, net can
    differ from gross - discount by a cent. ``net_unrounded`` is N itself.
    """
    q, p, t = _c(quantity), _c(unit_price), _c(tax_pct)
    d = F.coalesce(_c(discount_pct), zero_money())
    c = F.coalesce(_c(unit_cost), zero_money())
    gross = (q * p).cast(dec(12))
    net_exact = gross * (hundred() - d) * hundredth()
    line_cost = (q * c).cast(dec(12))
    return {
        "net_unrounded": net_exact.cast(dec(38, 6)),
        "gross": gross,
        "discount": F.round(gross * d * hundredth(), 2).cast(dec(12)),
        "net": F.round(net_exact, 2).cast(dec(12)),
        "tax": F.round(net_exact * t * hundredth(), 2).cast(dec(12)),
        "total": F.round(net_exact * (hundred() + t) * hundredth(), 2).cast(dec(12)),
        "line_cost": line_cost,
        "line_margin": F.round(net_exact - line_cost, 2).cast(dec(12)),
    }


def unrounded_net(quantity: Column | str, unit_price: Column | str,
                  discount_pct: Column | str) -> Column:
    """Exact ``q*p*(1 - d/100)`` with NULL discount as 0, as decimal(38,6)."""
    return line_measures(quantity, unit_price, discount_pct, F.lit(Decimal("0.00")),
                         F.lit(None).cast(dec(10)))["net_unrounded"]


def exact_mean(x: Column | str, out: DecimalType = dec(18, 2)) -> Column:
    """Aggregate: the exact mean of ``x`` over non-NULL values, rounded to 2 places.

    ``avg`` on decimals rounds at scale + 4 before any final rounding; summing
    and dividing once keeps enough digits that the final rounding is exact.
    NULL when there is no value.
    """
    v = _c(x)
    return F.round(F.try_divide(F.sum(v).cast(dec(28, 2)), F.count(v)), 2).cast(out)


def percent(numerator: Column | str, denominator: Column | str,
            out: DecimalType = dec(10, 2), operand: DecimalType = dec(20, 2)) -> Column:
    """``round(100*numerator/denominator, 2)``; NULL on a zero or NULL denominator.

    Both sides are cast to ``operand`` first; pass a wider scale for
    unrounded inputs so they are not rounded before dividing.
    """
    num = _c(numerator).cast(operand) * F.lit(Decimal("100"))
    return F.round(F.try_divide(num, _c(denominator).cast(operand)), 2).cast(out)


def money_sum(x: Column | str) -> Column:
    """Sum of a decimal(12,2) measure as decimal(22,2) (NULL when all inputs are NULL)."""
    return F.sum(_c(x)).cast(dec(22, 2))
