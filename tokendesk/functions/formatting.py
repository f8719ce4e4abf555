"""Display text for headline figures, rounded half-even as the reports require."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c) -> Column:
    """Dollar amount as short text: '$141.4M' from a million, '$352K' from a thousand, else '$999'.

    The exact decimal is rounded once, before scaling: a division would round it a first time.
    """
    x = _col(c).cast("decimal(38,6)")
    ax = F.abs(x)
    millions = F.format_number(F.bround(x, -5) / F.lit(1000000), 1)
    thousands = F.format_number(F.bround(x, -3) / F.lit(1000), 0)
    units = F.format_number(F.bround(x, 0), 0)
    return (
        F.when(ax >= 1000000, F.concat(F.lit("$"), millions, F.lit("M")))
        .when(ax >= 1000, F.concat(F.lit("$"), thousands, F.lit("K")))
        .otherwise(F.concat(F.lit("$"), units))
    )


def percent_text(c, places: int = 1) -> Column:
    """A fraction as percent text with ``places`` decimals, e.g. 0.9931 -> '99.3%'."""
    x = _col(c).cast("decimal(38,10)") * F.lit(100)
    return F.concat(F.format_number(F.bround(x, places), places), F.lit("%"))
