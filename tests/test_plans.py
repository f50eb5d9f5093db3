"""Physical plans: filters reach the scan, columns are pruned, no Python in batch reports."""

from __future__ import annotations

import pytest

from conftest import tables
from tarmac.operators.enrich import enrich
from tarmac.operators.kpis import kpi_summary
from tarmac.plans import analytics, gold
from tarmac.sources.tables import arrival_stats

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_filter_is_pushed_to_the_scan(spark):
    silver = enrich(arrival_stats(spark, tables("sf0.01")), stamp_time=False)
    plan = _plan(kpi_summary(silver, ["carrier", "carrier_name"]))
    assert "PushedFilters: [IsNotNull(arr_flights), GreaterThan(arr_flights,0.0)]" in plan


def test_report_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    silver = enrich(arrival_stats(spark, tables("sf0.01")), stamp_time=False)
    plan = _plan(kpi_summary(silver, ["carrier", "carrier_name"]))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("airport_name", "carrier_ct", "security_ct", "arr_diverted"):
        assert unused not in schema
    for used in ("carrier", "arr_flights", "arr_delay", "arr_cancelled"):
        assert used in schema


def test_ranked_reports_never_enter_one_task(spark):
    silver = enrich(arrival_stats(spark, tables("sf0.01")), stamp_time=False)
    for build in (gold.airline_performance, gold.airport_rankings):
        lines = _plan(build(silver)).split("\n")
        whole = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
        # Only totals per range and partial quantiles meet in one task.
        assert all(any(x in lines[i + 1] for x in ("percentile_approx", "sum(_n", "HashAggregate(keys=[_b")) for i in whole), [lines[i + 1] for i in whole]


def test_current_versions_take_one_shuffle(spark):
    from tarmac.operators.feed import latest_versions
    from tarmac.sources.tables import arrival_feed

    assert _plan(latest_versions(arrival_feed(spark, tables("sf0.01")))).count("Exchange") == 1


def test_aggregates_are_partial_before_the_shuffle(spark):
    plan = _plan(analytics.carrier_year_kpis(spark, tables("sf0.01")))
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in plan


@pytest.mark.parametrize(
    "build",
    [
        gold.airline_performance,
        gold.delay_causes,
        gold.airport_rankings,
        gold.yearly_trends,
    ],
)
def test_reports_stay_in_the_jvm(spark, build):
    silver = enrich(arrival_stats(spark, tables("sf0.01")), stamp_time=False)
    plan = _plan(build(silver))
    assert not any(node in plan for node in PYTHON_NODES)
