"""Money: source amounts are integer cents, models carry dollars to two places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dollars are decimal(19,2): it holds any bigint of cents exactly.
MONEY = "decimal(19,2)"


def cents_to_dollars(cents: Column | str) -> Column:
    """Exact cents / 100 as decimal(19,2); NULL stays NULL (1999 -> 19.99, -1 -> -0.01)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(19,0)") / F.lit(100)).cast(MONEY)
