"""Missing measures that the other figures of a row determine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.rounding import is_finite
from tarmac.schemas import CAUSE_PRIORITY, STAT_COLUMNS

#: Totals and the parts that add up to them, with the decimals a total is reported in.
SUMS = {
    "arr_delay": (2, [minutes for _, minutes in CAUSE_PRIORITY]),
    "arr_del15": (0, [minutes.replace("_delay", "_ct") for _, minutes in CAUSE_PRIORITY]),
}


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def recover_missing_measures(raw: DataFrame) -> DataFrame:
    """Raw rows with every measure filled in that is the only one missing in its sum.

    Null and NaN are missing. A total is the sum of its parts, a part the total less the
    others; a result that is negative or not finite isn't used. ``recovered`` lists the
    columns filled in. All else stays as it was.
    """
    filled = {}
    for total, (decimals, parts) in SUMS.items():
        one_missing = reduce(lambda a, b: a + b, [_missing(c).cast("int") for c in (total, *parts)]) == 1
        for c in (total, *parts):
            others = reduce(lambda a, b: a + b, [F.col(p) for p in parts if p != c])
            value = F.round(others, decimals) if c == total else F.round(F.col(total) - others, 2)
            # Adding 0 turns a negative zero into an ordinary one.
            filled[c] = F.when(one_missing & _missing(c) & is_finite(value) & (value >= 0), value + 0.0)
    found = raw.select(*STAT_COLUMNS, *[v.alias(f"new_{c}") for c, v in filled.items()])
    names = F.array_compact(F.array(*[F.when(F.col(f"new_{c}").isNotNull(), F.lit(c)) for c in sorted(filled)]))
    return found.select(
        *[F.coalesce(f"new_{c}", c).alias(c) if c in filled else F.col(c) for c in STAT_COLUMNS], names.alias("recovered")
    )
