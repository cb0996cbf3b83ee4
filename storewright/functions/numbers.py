"""Money and metric expressions.

Money arrives as ``decimal(10,2)``.  Sums are taken in decimal so they are
exact, then rounded half away from zero and only then turned into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c) -> Column:
    """A money column as an exact decimal, whatever numeric type it holds."""
    return _col(c).cast("decimal(18,2)")


def line_amount(price, quantity) -> Column:
    """Price times quantity, exact (decimal)."""
    return exact_money(price) * _col(quantity).cast("decimal(20,0)")


def round_money(c, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")


def round_metric(c, digits: int) -> Column:
    """Round a double half away from zero (Spark ``round``, not ``bround``)."""
    return F.round(_col(c).cast("double"), digits)


def safe_divide(a, b) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def default_zero(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def strict_bigint(c) -> Column:
    """A text value as bigint only when it is an integer literal, else NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^-?[0-9]{1,19}$"), s.try_cast("bigint"))
