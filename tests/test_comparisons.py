"""Level shifts, service counts and recovered measures against plain Python; small series are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from conftest import tables
from tarmac.operators.comparisons import carrier_peer_comparison, delay_change_drivers
from tarmac.operators.episodes import delay_level_shifts
from tarmac.operators.intervals import carrier_delay_intervals
from tarmac.plans import comparisons
from tarmac.plans.analytics import silver_rows
from tarmac.sources.tables import arrival_stats


def _cuts(values, least=12):
    """Starts of the cheapest spans after the first, by trying every last cut."""
    n = len(values)
    if n < 2 * least:
        return []
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:], strict=False)) / (2 * (n - 1))
    penalty = 2 * noise * math.log(n)
    best = {0: (0.0, 0, [])}
    for end in range(least, n + 1):
        options = []
        for start, (cost, spans, cuts) in best.items():
            if end - start >= least:
                own = values[start:end]
                mean = sum(own) / len(own)
                options.append((round(cost + sum((x - mean) ** 2 for x in own) + penalty, 6), spans + 1, [*cuts, start]))
        if options:
            best[end] = min(options)
    return best[n][2][1:]


def _series(spark, series):
    rows = [
        (c, "AAA", 2015 + i // 12, i % 12 + 1, 10.0, 10.0 * x) for c, values in series.items() for i, x in enumerate(values)
    ]
    return spark.createDataFrame(rows, "carrier string, airport string, year int, month int, arr_flights double, arr_delay double")


def test_planted_shifts_are_found_and_flat_series_give_none(spark):
    rng = random.Random(8)
    series = {
        "flat": [7.3] * 40,
        "step": [5.0] * 15 + [9.0] * 15,
        "noisy": [rng.gauss(10, 1) for _ in range(30)] + [rng.gauss(20, 1) for _ in range(30)] + [rng.gauss(5, 1) for _ in range(30)],
        "noise": [rng.gauss(10, 3) for _ in range(60)],
        "short": [1.0] * 11 + [50.0] * 12,
        "edge": [1.0] * 12 + [2.0] * 12,
    }
    found = defaultdict(list)
    for r in delay_level_shifts(_series(spark, series)).collect():
        found[r["carrier"]].append((r["shift_month"], r["delay_before"], r["delay_after"]))
    for name, values in series.items():
        cuts = _cuts(values)
        edges = [0, *cuts, len(values)]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(edges, edges[1:], strict=False)]
        own = sorted(found[name])
        assert [m for m, _, _ in own] == [(2015 + c // 12) * 100 + c % 12 + 1 for c in cuts], name
        assert [x for _, *pair in own for x in pair] == pytest.approx([x for pair in zip(means, means[1:], strict=False) for x in pair])
    assert not found["flat"] and len(found["noisy"]) == 2 and len(found["step"]) == len(found["edge"]) == 1


def test_level_shifts_of_the_table(spark):
    series = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in silver_rows(spark, tables("sf0.01")).collect():
        if None not in (r["carrier"], r["airport"], r["year"], r["month"]) and 1 <= r["month"] <= 12:
            month = series[r["carrier"], r["airport"]][r["year"] * 100 + r["month"]]
            month[0] += r["arr_delay"]
            month[1] += r["arr_flights"]
    expected = set()
    for key, months in series.items():
        order = sorted(months)
        values = [months[m][0] / months[m][1] for m in order]
        expected |= {(*key, order[c]) for c in _cuts(values)}
    assert {tuple(r)[:3] for r in comparisons.delay_level_shifts(spark, tables("sf0.01")).collect()} == expected


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_service_counts_are_within_their_error(spark, table_set):
    services = defaultdict(set)
    for r in silver_rows(spark, tables(table_set)).select("carrier", "airport", "year", "month").collect():
        if None not in tuple(r) and 1 <= r["month"] <= 12:
            services[r["year"] * 100 + r["month"]].add((r["carrier"], r["airport"]))
    months, exact = sorted(services), {}
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= services[last]
            exact[first, last] = len(seen)
    found = {(r[0], r[1]): r[2] for r in comparisons.service_counts_any_span(spark, tables(table_set)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_missing_measures_follow_from_the_others(spark):
    sums = {"arr_delay": (2, "_delay"), "arr_del15": (0, "_ct")}
    causes = ["carrier", "weather", "nas", "security", "late_aircraft"]
    rows = []
    for r in arrival_stats(spark, tables("odd")).collect():
        row, names = r.asDict(), []
        for total, (digits, ending) in sums.items():
            parts = [c + ending for c in causes]
            gone = [c for c in (total, *parts) if row[c] is None or math.isnan(row[c])]
            if len(gone) == 1:
                c, digits = gone[0], digits if gone[0] == total else 2
                value = sum(row[p] for p in parts) if c == total else row[total] - sum(row[p] for p in parts if p != c)
                # Half away from zero, on the decimal digits.
                value = math.copysign(math.floor(abs(round(value, 6)) * 10**digits + 0.5 + 1e-7) / 10**digits, value)
                if math.isfinite(value) and value >= 0:
                    row[c] = value + 0.0
                    names.append(c)
        rows.append((*row.values(), sorted(names)))
    found = [tuple(r) for r in comparisons.recover_missing_measures(spark, tables("odd")).collect()]
    assert sorted(map(str, found)) == sorted(map(str, rows))
    assert any(r[-1] for r in rows)


def test_equal_rates_give_equal_peer_figures_and_effects_add_up(spark):
    silver = silver_rows(spark, tables("sf0.01")).cache()
    level = silver.selectExpr("year", "month", "carrier", "airport", "arr_flights", "arr_flights * 12.5 as arr_delay")
    for r in carrier_peer_comparison(level).collect():
        assert r["delay_per_flight"] == r["expected_delay_per_flight"] == 12.5
    rates = {r[0]: r[1] for r in silver.where("year is not null").groupBy("year").agg({"arr_delay": "sum", "arr_flights": "sum"}).selectExpr("year", "`sum(arr_delay)` / `sum(arr_flights)`").collect()}
    effects = {r[0]: r[1] for r in delay_change_drivers(silver).selectExpr("year", "rate_effect + mix_effect as e").groupBy("year").sum("e").collect()}
    years = sorted(rates)
    assert effects.keys() == set(years[1:])
    for before, year in zip(years, years[1:], strict=False):
        assert effects[year] == pytest.approx(rates[year] - rates[before], abs=1e-9)
    silver.unpersist()


def test_delay_intervals_hold_the_stated_percentiles(spark):
    groups = defaultdict(lambda: defaultdict(list))
    for r in silver_rows(spark, tables("sf0.01")).select("carrier", "airport", "avg_delay_per_flight").collect():
        if None not in tuple(r):
            groups[r[0]][r[1]].append(r[2])
    found = {r["carrier"]: r for r in comparisons.carrier_delay_intervals(spark, tables("sf0.01")).collect()}
    assert found.keys() == groups.keys()
    rng = random.Random(9)
    for carrier in sorted(groups)[:3]:
        own, r = [(sum(x), len(x)) for x in groups[carrier].values()], found[carrier]
        assert r["airports"] == len(own)
        assert r["mean_delay"] == pytest.approx(sum(s for s, _ in own) / sum(n for _, n in own))
        draws = [rng.choices(own, k=len(own)) for _ in range(20_000)]
        means = [sum(s for s, _ in d) / sum(n for _, n in d) for d in draws]
        for bound, share in ((r["low"], 0.025), (r["high"], 0.975)):
            assert sum(m < bound for m in means) / len(means) <= share + 0.01
            assert sum(m <= bound for m in means) / len(means) >= share - 0.01


def test_one_airport_has_no_spread(spark):
    silver = spark.createDataFrame([("A", "X", 3.25), ("A", "X", 4.5), ("B", None, 1.0)], "carrier string, airport string, avg_delay_per_flight double")
    assert [tuple(r) for r in carrier_delay_intervals(silver).collect()] == [("A", 1, 3.875, 3.875, 3.875)]
