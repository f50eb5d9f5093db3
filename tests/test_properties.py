"""Laws that hold whatever the data: partition independence and consistent totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of, same_rows, tables
from tarmac.operators.enrich import enrich
from tarmac.operators.kpis import kpi_summary
from tarmac.plans import gold
from tarmac.plans.analytics import silver_rows
from tarmac.sources.tables import arrival_stats


def test_reports_do_not_depend_on_partitioning(spark):
    raw = arrival_stats(spark, tables("odd"))
    for build in gold.GOLD_BUILDERS.values():
        a = rows_of(build(enrich(raw, stamp_time=False)))
        b = rows_of(build(enrich(raw.repartition(13, F.rand(7)), stamp_time=False)))
        assert same_rows(a, b)


def test_kept_plus_removed_is_input(spark):
    raw = arrival_stats(spark, tables("odd"))
    kept = enrich(raw, stamp_time=False).count()
    removed = raw.where(~((F.col("arr_flights") > 0) & ~F.isnan("arr_flights")) | F.col("arr_flights").isNull()).count()
    assert kept + removed == raw.count()


def test_flight_totals_agree_across_groupings(spark):
    silver = silver_rows(spark, tables("sf0.01"))
    by_carrier = silver.groupBy("carrier").agg(F.sum("arr_flights").alias("f")).agg(F.sum("f")).first()[0]
    by_year = silver.groupBy("year").agg(F.sum("arr_flights").alias("f")).agg(F.sum("f")).first()[0]
    assert abs(by_carrier - by_year) < 1e-6


def test_group_means_weigh_rows_equally(spark):
    df = spark.createDataFrame(
        [("A", 1.0, 10.0, 0.0, 100.0), ("A", 1000.0, 0.0, 0.0, 100.0)],
        "k string, arr_flights double, avg_delay_per_flight double, cancellation_rate double, on_time_pct double",
    ).withColumn("arr_delay", F.lit(0.0)).withColumn("arr_cancelled", F.lit(0.0))
    r = kpi_summary(df, ["k"]).first()
    assert r["avg_delay_per_flight"] == 5.0
