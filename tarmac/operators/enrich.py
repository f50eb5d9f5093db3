"""Silver: cleaned monthly rows with rates, band, dominant cause and shares."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.metrics import label_columns, ratio_columns
from tarmac.functions.rounding import r2
from tarmac.operators.cleaning import fill_measures, keep_active, stamp
from tarmac.schemas import DERIVED_COLUMNS, STAT_COLUMNS


def enrich(df: DataFrame, processed_at: _dt.datetime | None = None, stamp_time: bool = True) -> DataFrame:
    """Silver rows from raw rows.

    Keeps rows with positive flights (null and NaN count as 0), fills null and
    NaN measures with 0, then adds the nine derived columns in one projection
    and ``pipeline_ts``. Every input column is kept, including an
    ``ingested_at`` from the raw archive; repeated rows and null keys stay.
    """
    base = fill_measures(keep_active(df))
    # Three projections: unrounded ratios, rounded values, then labels on the
    # rounded delay. Each step reads plain columns, so no expression is
    # copied into the next; Catalyst keeps them apart because the ratios are
    # not cheap and are read more than once.
    ratios = ratio_columns()
    raw = base.withColumns({f"_raw_{n}": c for n, c in ratios.items()})
    rounded = raw.withColumns({n: r2(F.col(f"_raw_{n}")) for n in ratios}).drop(*[f"_raw_{n}" for n in ratios])
    silver = rounded.withColumns(label_columns())
    silver = silver.select(*[c for c in df.columns if c not in DERIVED_COLUMNS], *DERIVED_COLUMNS)
    if stamp_time:
        silver = stamp(silver, "pipeline_ts", processed_at)
    return silver


def silver_columns(df: DataFrame) -> list[str]:
    """Silver column order: raw columns, audit columns in arrival order, derived."""
    extra = [c for c in df.columns if c not in STAT_COLUMNS and c not in DERIVED_COLUMNS and c != "pipeline_ts"]
    tail = ["pipeline_ts"] if "pipeline_ts" in df.columns else []
    return STAT_COLUMNS + extra + DERIVED_COLUMNS + tail
