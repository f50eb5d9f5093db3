"""Silver row rules on hand-computed cases, independent of any oracle."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators.cleaning import filter_accounting
from tarmac.operators.enrich import enrich
from tarmac.schemas import RAW_SCHEMA, STAT_COLUMNS

# (flights, del15, cancelled, delay, carrier, weather, nas, security, late) ->
# (on time, cancel rate, avg delay, category, cause, 4 shares)
CASES = [
    ("typical", (100, 20, 2, 1500, 600, 100, 300, 0, 500), (80.0, 2.0, 15.0, "Medium", "Carrier", (40.0, 6.67, 20.0, 33.33))),
    ("no delay", (10, 0, 0, 0, 0, 0, 0, 0, 0), (100.0, 0.0, 0.0, "Low", "Late Aircraft", (0.0, 0.0, 0.0, 0.0))),
    ("all cancelled", (5, None, 5, None, None, None, None, None, None), (100.0, 100.0, 0.0, "Low", "Late Aircraft", (0.0, 0.0, 0.0, 0.0))),
    ("rounds into band", (200, 50, 0, 1999, 0, 1999, 0, 0, 0), (75.0, 0.0, 10.0, "Medium", "Weather", (0.0, 100.0, 0.0, 0.0))),
    ("half-cent tie", (200, 3, 1, 201, 0, 0, 0, 201, 0), (98.5, 0.5, 1.01, "Low", "Security", (0.0, 0.0, 0.0, 0.0))),
    ("late ties carrier", (10, 4, 0, 200, 100, 0, 0, 0, 100), (60.0, 0.0, 20.0, "High", "Late Aircraft", (50.0, 0.0, 0.0, 50.0))),
    ("carrier ties nas", (100, 10, 0, 998, 499, 0, 499, 0, 0), (90.0, 0.0, 9.98, "Low", "Carrier", (50.0, 0.0, 50.0, 0.0))),
    ("nas ties weather", (3, 1, 0, 90, 0, 45, 45, 0, 0), (66.67, 0.0, 30.0, "Severe", "NAS", (0.0, 50.0, 50.0, 0.0))),
    ("weather ties security", (10, 2, 0, 100, 0, 50, 0, 50, 0), (80.0, 0.0, 10.0, "Medium", "Weather", (0.0, 50.0, 0.0, 0.0))),
]


def _raw_row(key: int, flights, del15, cancelled, delay, carrier, weather, nas, security, late):
    as_f = lambda v: None if v is None else float(v)
    return (
        2020, 1, f"C{key}", f"Carrier {key}", f"A{key}", f"Airport {key}",
        as_f(flights), as_f(del15), 0.25, 0.25, 0.25, 0.25, 0.25, as_f(cancelled), 0.0,
        as_f(delay), as_f(carrier), as_f(weather), as_f(nas), as_f(security), as_f(late),
    )


@pytest.fixture(scope="module")
def raw(spark):
    rows = [_raw_row(i, *c[1]) for i, c in enumerate(CASES)]
    bad_flights = [None, float("nan"), 0.0, -1.0]
    for j, f in enumerate(bad_flights):
        rows.append(_raw_row(100 + j, None, 1, 0, 10, 10, 0, 0, 0, 0)[:6] + (f,) + _raw_row(0, 1, 1, 0, 10, 10, 0, 0, 0, 0)[7:])
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_row_metrics(raw):
    out = {r["carrier"]: r for r in enrich(raw, stamp_time=False).collect()}
    assert len(out) == len(CASES)
    for i, (label, _, expected) in enumerate(CASES):
        r = out[f"C{i}"]
        on_time, cancel, avg, band, cause, shares = expected
        assert r["on_time_pct"] == on_time, label
        assert r["cancellation_rate"] == cancel, label
        assert r["avg_delay_per_flight"] == avg, label
        assert r["delay_category"] == band, label
        assert r["dominant_cause"] == cause, label
        got = (r["pct_carrier_delay"], r["pct_weather_delay"], r["pct_nas_delay"], r["pct_late_aircraft_delay"])
        assert got == shares, label
        assert r["carrier_ct"] == 0.25


def test_fill_turns_null_measures_into_zero(raw):
    r = enrich(raw, stamp_time=False).where(F.col("carrier") == "C2").first()
    assert r["arr_del15"] == 0.0 and r["arr_delay"] == 0.0 and r["carrier_delay"] == 0.0


def test_filter_accounting_counts_all_non_positive_flights(raw):
    r = filter_accounting(raw).first()
    assert (r["rows_before"], r["rows_after"], r["rows_removed"]) == (13, 9, 4)


def test_columns_in_stored_order(raw):
    out = enrich(raw)
    assert out.columns[: len(STAT_COLUMNS)] == STAT_COLUMNS
    assert out.columns[-1] == "pipeline_ts"
    assert len(out.columns) == 31


def test_processing_time_is_one_value(raw):
    assert enrich(raw).select("pipeline_ts").distinct().count() == 1


def test_nan_flights_is_dropped_not_kept(raw):
    kept = enrich(raw, stamp_time=False).select("arr_flights").collect()
    assert all(not math.isnan(r[0]) and r[0] > 0 for r in kept)
