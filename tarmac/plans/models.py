"""Model-based queries over Silver rows of ``arrival_stats``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import models as mo
from tarmac.plans.analytics import silver_rows
from tarmac.sources.workspace import shared_root


def airport_delay_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Airports grouped by seasonal delay profile with k-means."""
    # The profiles feed up to 100 rounds; a reliable checkpoint in the shared
    # folder cuts their lineage so each round rereads one small table.
    shared_root(spark)
    profiles = mo.airport_month_profiles(silver_rows(spark, tables_dir)).checkpoint(eager=True)
    return mo.kmeans_airports(profiles, k)


def next_month_delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each carrier-airport series' delay per flight for every month of 2023."""
    return mo.delay_forecast(silver_rows(spark, tables_dir))


def severe_month_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a carrier-airport month of 2022-2023 is severely delayed."""
    scores = mo.severe_month_scores(silver_rows(spark, tables_dir))
    return scores.select("carrier", "airport", "year", "month", "p_severe")
