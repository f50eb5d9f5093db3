"""Report aggregates, ranks and changes on hand-computed cases."""

from __future__ import annotations

import pytest

from tarmac.operators.enrich import enrich
from tarmac.operators.ranking import with_previous_change
from tarmac.plans import gold
from tarmac.schemas import RAW_SCHEMA

# Month 1, names equal codes, every delay minute a carrier minute.
ROWS = [
    (2018, "P", "AAA", 50000, 0, 0, 0),
    (2019, "P", "BBB", 10000, 2000, 100, 200000),
    (2019, "Q", "BBB", 40000, 4000, 0, 400000),
    (2021, "R", "CCC", 60000, 15000, 1200, 900000),
    (2021, "S", "DDD", 49999, 49999, 0, 1499970),
]


@pytest.fixture(scope="module")
def silver(spark):
    raw = [
        (y, 1, c, c, a, a, float(f), float(d15), 0.0, 0.0, 0.0, 0.0, 0.0, float(x), 0.0, float(m), float(m), 0.0, 0.0, 0.0, 0.0)
        for y, c, a, f, d15, x, m in ROWS
    ]
    return enrich(spark.createDataFrame(raw, RAW_SCHEMA), stamp_time=False)


def test_airline_performance_uses_unweighted_means_and_gapped_rank(silver):
    rows = {r["carrier"]: r for r in gold.airline_performance(silver).collect()}
    assert {c: r["avg_delay_per_flight"] for c, r in rows.items()} == {"P": 10.0, "Q": 10.0, "R": 15.0, "S": 30.0}
    assert {c: r["performance_rank"] for c, r in rows.items()} == {"P": 1, "Q": 1, "R": 3, "S": 4}
    assert rows["P"]["total_flights"] == 60000.0


def test_delay_causes_security_is_the_remainder(silver):
    out = gold.delay_causes(silver).collect()
    assert [r["carrier_name"] for r in out] == ["S", "R", "Q", "P"]
    p = out[-1]
    assert p["avg_pct_carrier"] == 50.0 and p["avg_pct_security"] == 50.0
    for r in out[:-1]:
        assert r["avg_pct_carrier"] == 100.0 and r["avg_pct_security"] == 0.0


def test_airport_rankings_threshold_is_inclusive_and_dense(silver):
    out = gold.airport_rankings(silver).collect()
    assert [(r["airport"], r["avg_delay_per_flight"], r["delay_rank"]) for r in out] == [
        ("BBB", 15.0, 1),
        ("CCC", 15.0, 1),
        ("AAA", 0.0, 2),
    ]


def test_yearly_trends_bridge_missing_years_and_zero_previous(silver):
    out = gold.yearly_trends(silver).collect()
    assert [r["year"] for r in out] == [2018, 2019, 2021]
    assert [r["avg_delay_per_flight"] for r in out] == [0.0, 15.0, 22.5]
    assert [r["yoy_delay_change_pct"] for r in out] == [None, None, 50.0]
    assert [r["yoy_on_time_change"] for r in out] == [None, -15.0, -47.5]


def test_published_yearly_changes(spark):
    means = [(2019, 13.07, 0.0), (2020, 5.69, 0.0), (2021, 10.86, 0.0), (2022, 13.52, 0.0), (2023, 15.02, 0.0)]
    df = spark.createDataFrame(means, "year int, avg_delay_per_flight double, avg_on_time_pct double")
    out = with_previous_change(df, "year", relative={"chg": "avg_delay_per_flight"}).orderBy("year").collect()
    assert [r["chg"] for r in out] == [None, -56.47, 90.86, 24.49, 11.09]


def test_null_year_comes_first_in_trends(spark, silver):
    extra = spark.createDataFrame(
        [(None, 1, "P", "P", "AAA", "AAA", 10.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 50.0, 50.0, 0.0, 0.0, 0.0, 0.0)],
        RAW_SCHEMA,
    )
    out = gold.yearly_trends(silver.unionByName(enrich(extra, stamp_time=False))).collect()
    assert out[0]["year"] is None
    # The null year (mean 5.0) is the previous row of 2018 (mean 0.0).
    assert out[1]["year"] == 2018 and out[1]["yoy_delay_change_pct"] == -100.0


def test_exact_means_do_not_depend_on_partitioning(spark):
    # Three values whose float mean lands on a half cent.
    vals = [(0.01,), (0.02,), (0.02,), (0.0,)] * 25
    df = spark.createDataFrame(vals, "avg_delay_per_flight double")
    from pyspark.sql import functions as F

    from tarmac.functions.rounding import exact_mean_r2

    results = {df.repartition(n).agg(exact_mean_r2(F.col("avg_delay_per_flight"))).first()[0] for n in (1, 3, 7)}
    assert results == {0.01}


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("dense", [False, True])
def test_global_rank_equals_a_window_rank(spark, descending, dense):
    import random

    from tarmac.operators.ranking import global_rank, with_rank

    rng = random.Random(11)
    pool = [None, float("nan"), 0.0, 1.5, -2.0] + [round(rng.uniform(-5, 5), 1) for _ in range(40)]
    df = spark.createDataFrame([(i, rng.choice(pool)) for i in range(4000)], "id long, v double")
    got = {r[0]: r[1] for r in global_rank(df, "v", "r", descending, dense).select("id", "r").collect()}
    want = {r[0]: r[1] for r in with_rank(df, "v", "r", descending, dense).select("id", "r").collect()}
    assert got == want


@pytest.mark.parametrize("dense", [False, True])
def test_global_rank_within_partitions(spark, dense):
    import random

    from tarmac.operators.ranking import global_rank, with_rank

    rng = random.Random(4)
    years = [None, 2019, 2020]
    df = spark.createDataFrame([(i, rng.choice(years), float(rng.randint(0, 30))) for i in range(900)], "id long, year int, v double")
    got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", True, dense, partition_by=["year"]).collect()}
    want = {r["id"]: r["r"] for r in with_rank(df, "v", "r", True, dense, partition_by=["year"]).collect()}
    assert got == want
