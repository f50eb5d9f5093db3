"""Approximate answers within their bounds, samples within theirs, models beating baselines."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import tables
from tarmac.operators import models as mo
from tarmac.plans import estimates
from tarmac.plans.analytics import silver_rows


def test_distinct_routes_within_five_percent(spark):
    silver = silver_rows(spark, tables("sf0.01")).where(
        F.col("year").isNotNull() & F.col("carrier").isNotNull() & F.col("airport").isNotNull()
    )
    exact = {r[0]: r[1] for r in silver.groupBy("year").agg(F.count_distinct("carrier", "airport")).collect()}
    est = {r[0]: r[1] for r in estimates.approx_distinct_routes(spark, tables("sf0.01")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    slack = 0.01 * n + 1
    return hi >= q * n - slack and lo <= q * n + slack


def test_delay_quantiles_within_rank_bounds(spark):
    silver = silver_rows(spark, tables("sf0.01")).where(F.col("carrier").isNotNull())
    values = {}
    for r in silver.select("carrier", "avg_delay_per_flight").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in estimates.approx_delay_quantiles(spark, tables("sf0.01")).collect():
        vals = values[r["carrier"]]
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _rank_ok(vals, v, q)


def test_median_on_time_within_rank_bounds(spark):
    silver = silver_rows(spark, tables("sf0.01")).where(F.col("airport").isNotNull() & F.col("year").isNotNull())
    values = {}
    for r in silver.select("airport", "year", "on_time_pct").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    out = estimates.approx_median_on_time_by_airport(spark, tables("sf0.01")).collect()
    assert len(out) == len(values)
    for r in out:
        vals = values[(r["airport"], r["year"])]
        assert r["rows"] == len(vals) and _rank_ok(vals, r["median_on_time"], 0.5)


def test_stratified_sample_rates_per_carrier(spark):
    fraction = 0.1
    silver = silver_rows(spark, tables("sf0.01"))
    n = {r[0]: r[1] for r in silver.groupBy("carrier").count().collect()}
    k = {r[0]: r[1] for r in estimates.stratified_sample_by_carrier(spark, tables("sf0.01"), fraction).groupBy("carrier").count().collect()}
    for c, total in n.items():
        bound = 4 * math.sqrt(total * fraction * (1 - fraction)) + 1
        assert abs(k.get(c, 0) - total * fraction) <= bound


def test_forecast_beats_repeating_the_last_value(spark):
    silver = silver_rows(spark, tables("sf0.01"))
    pred = mo.delay_forecast(silver)
    feats = mo.history_features(mo.monthly_series(silver)).select("carrier", "airport", "year", "month", "value", "prev_value")
    r = pred.join(feats, ["carrier", "airport", "year", "month"]).agg(
        F.avg(F.abs(F.col("predicted") - F.col("value"))).alias("mae"),
        F.avg(F.abs(F.col("prev_value") - F.col("value"))).alias("naive"),
    ).first()
    assert r["mae"] < r["naive"]


def _roc_auc(rows, score, label):
    """Area under the ROC curve from mean ranks, so that ties count half; rows without a score are left out."""
    scored = rows[rows[score].notna()]
    positive = scored[label] == 1
    n, p = len(scored), int(positive.sum())
    return (scored[score].rank()[positive].sum() - p * (p + 1) / 2) / (p * (n - p))


def test_classifier_beats_previous_value_ranking(spark):
    scored = mo.severe_month_scores(silver_rows(spark, tables("sf0.01")))
    assert scored.where((F.col("p_severe") < 0) | (F.col("p_severe") > 1)).count() == 0
    rows = scored.select("p_severe", "_baseline", "_label").toPandas()
    assert _roc_auc(rows, "p_severe", "_label") > _roc_auc(rows, "_baseline", "_label")


def test_kmeans_matches_a_direct_computation(spark):
    profiles = mo.airport_month_profiles(silver_rows(spark, tables("sf0.01")))
    rows = profiles.orderBy(F.col("total_flights").desc(), "airport").collect()
    x = np.array([r["profile"] for r in rows])
    k = min(5, len(x))
    centers, prev = x[:k].copy(), None
    for _ in range(100):
        assign = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1).argmin(1)
        if prev is not None and (assign == prev).all():
            break
        prev = assign
        for i in range(k):
            if (assign == i).any():
                centers[i] = x[assign == i].mean(0)
    dist = np.sqrt(((x - centers[assign]) ** 2).sum(-1))
    got = {r["airport"]: (r["cluster"], r["distance"]) for r in mo.kmeans_airports(profiles, 5).collect()}
    for i, r in enumerate(rows):
        assert got[r["airport"]][0] == assign[i]
        assert abs(got[r["airport"]][1] - dist[i]) < 1e-9
