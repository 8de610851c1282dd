"""Exact money arithmetic.

Amounts arrive as doubles holding whole cents.  Summing doubles gives a result
that depends on the order in which partitions are combined, so thresholds such
as "revenue >= 1000" could flip between runs.  These helpers turn each amount
into a long number of cents, add longs (exact, fast, codegen-friendly) and
divide by 100 only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """The amount in whole cents as a long; NULL stays NULL."""
    return F.floor(_col(c) * 100 + 0.5).cast("long")


def from_cents(c: str | Column) -> Column:
    """A long number of cents back to currency units, as a double."""
    return _col(c).cast("double") / 100.0


def money_sum(c: str | Column) -> Column:
    """Exact sum of an amount column; NULL when every value is NULL."""
    return from_cents(F.sum(cents(c)))


def money_mean(c: str | Column) -> Column:
    """Mean of the non-NULL amounts, from the exact sum."""
    return F.try_divide(money_sum(c), F.count(_col(c)))


def profit_cents() -> Column:
    """A row's profit in cents: line total minus unit cost times quantity.

    NULL when the unit cost is NULL, so sums skip such rows.
    """
    return cents("total_sale") - cents("cogs") * F.col("quantity")


def cost_cents() -> Column:
    """A row's cost of goods in cents (unit cost times quantity)."""
    return cents("cogs") * F.col("quantity")


def is_refund() -> Column:
    """A refund is a sale row with a negative quantity or a negative total."""
    return (F.col("quantity") < 0) | (F.col("total_sale") < 0)


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100, NULL when whole is 0 or either side is NULL."""
    return F.try_divide(part, whole) * 100


# The same rules in DuckDB SQL, for the check statements that the tests compare against.
CENTS_SQL = "CAST(floor({c} * 100 + 0.5) AS BIGINT)"
MONEY_SUM_SQL = "(CAST(sum(CAST(floor({c} * 100 + 0.5) AS BIGINT)) AS DOUBLE) / 100.0)"
MONEY_MEAN_SQL = "(" + MONEY_SUM_SQL + " / nullif(count({c}), 0))"
PROFIT_CENTS_SQL = ("(CAST(floor(total_sale * 100 + 0.5) AS BIGINT)"
                    " - CAST(floor(cogs * 100 + 0.5) AS BIGINT) * quantity)")
COST_CENTS_SQL = "(CAST(floor(cogs * 100 + 0.5) AS BIGINT) * quantity)"
