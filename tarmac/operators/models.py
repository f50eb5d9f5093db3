"""Models over monthly series: airport clustering, delay forecast, severity scores.

Series features come from windows over one row per (carrier, airport, month)
(a few hundred rows per series), each window ending at the month before the
target, so a feature never sees the month it describes or anything later.
Models are Spark ML estimators, trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.services import calendar_rows, month_index

SERIES = ["carrier", "airport"]


def _linear_score(coefficients, intercept: float, features: list[str]) -> Column:
    """w . x + b as column arithmetic, from a fitted model's parameters.

    Scoring this way keeps the model object out of the plan (no UDF closure
    holding the training summary) and stays inside generated code.
    """
    score = F.lit(float(intercept))
    for w, name in zip(list(coefficients), features):
        score = score + F.lit(float(w)) * F.col(name)
    return score


def monthly_series(silver: DataFrame) -> DataFrame:
    """One row per series and month: mean row delay, and whether any row is Severe."""
    rows = calendar_rows(silver, SERIES)
    return rows.groupBy(*SERIES, "year", "month").agg(
        F.avg("avg_delay_per_flight").alias("value"),
        F.max(F.when(F.col("delay_category") == "Severe", 1.0).otherwise(0.0)).alias("severe"),
    ).withColumn("idx", month_index(F.col("year"), F.col("month")))


def history_features(series: DataFrame) -> DataFrame:
    """Features of each series month from that series' earlier months only."""
    w = Window.partitionBy(*SERIES).orderBy("idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last_year = w.rangeBetween(-12, -1)
    same_month = w.rangeBetween(-12, -12)
    feats = series.select(
        "*",
        F.lag("value", 1).over(w).alias("prev_value"),
        F.lag("severe", 1).over(w).alias("prev_severe"),
        F.count(F.lit(1)).over(before).alias("n_earlier"),
        F.avg("value").over(last_year).alias("mean_12"),
        F.avg("value").over(before).alias("mean_all"),
        F.avg("value").over(same_month).alias("same_month_ly"),
        F.avg("severe").over(before).alias("severe_rate"),
        F.avg("severe").over(last_year).alias("severe_rate_12"),
    )
    fallback = F.coalesce(F.col("mean_12"), F.col("mean_all"), F.col("prev_value"))
    return feats.withColumns(
        {
            "mean_12": F.coalesce("mean_12", "mean_all", "prev_value"),
            "same_month_ly": F.coalesce(F.col("same_month_ly"), fallback),
        }
    )


def _calendar_effect(series: DataFrame, train: Column, value: str, name: str) -> DataFrame:
    """Mean of ``value`` per calendar month over training rows: at most 12 rows."""
    return series.where(train).groupBy("month").agg(F.avg(value).alias(name))


def _with_calendar(df: DataFrame, effect: DataFrame) -> DataFrame:
    # The effect table has one row per calendar month (12 at most), so the
    # broadcast has a fixed size whatever the data volume.
    return df.join(F.broadcast(effect), "month", "left")


FORECAST_FEATURES = ["prev_value", "mean_12", "mean_all", "same_month_ly", "month_mean"]


def delay_forecast(silver: DataFrame, target_year: int = 2023, min_history: int = 24) -> DataFrame:
    """Predicted mean delay per flight for every month of ``target_year``.

    A linear model over the series' own history (latest value, last-12-month
    mean, long-run mean, same month a year earlier) and the calendar month's
    mean, trained on months before ``target_year``.
    """
    series = monthly_series(silver)
    feats = history_features(series).where(F.col("n_earlier") >= min_history)
    effect = _calendar_effect(series, F.col("year") < target_year, "value", "month_mean")
    feats = _with_calendar(feats, effect).na.fill(0.0, FORECAST_FEATURES)
    assembled = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(feats)
    train = assembled.where(F.col("year") < target_year)
    model = LinearRegression(featuresCol="features", labelCol="value", regParam=0.01, elasticNetParam=0.0).fit(train)
    predicted = _linear_score(model.coefficients.toArray(), model.intercept, FORECAST_FEATURES)
    return feats.where(F.col("year") == target_year).select(*SERIES, "year", "month", predicted.alias("predicted"))


SEVERITY_FEATURES = ["prev_value", "mean_12", "mean_all", "severe_rate", "severe_rate_12", "prev_severe", "month_rate"]


def severe_month_scores(silver: DataFrame, last_train_year: int = 2021, score_years=(2022, 2023)) -> DataFrame:
    """Probability that a series month is severely delayed.

    Logistic regression on the series' earlier months (latest value, recent
    and long-run means, how often it was severe) and the calendar month's
    severe rate over the training years; trained on years up to
    ``last_train_year`` and applied to ``score_years``.
    """
    series = monthly_series(silver)
    feats = history_features(series)
    effect = _calendar_effect(series, F.col("year") <= last_train_year, "severe", "month_rate")
    feats = _with_calendar(feats, effect)
    means = feats.where(F.col("year") <= last_train_year).agg(
        F.avg("value").alias("_v"), F.avg("severe").alias("_s")
    )
    m = means.first()
    overall_value = float(m["_v"]) if m and m["_v"] is not None else 0.0
    overall_rate = float(m["_s"]) if m and m["_s"] is not None else 0.0
    feats = feats.na.fill(overall_value, ["prev_value", "mean_12", "mean_all"]).na.fill(
        overall_rate, ["severe_rate", "severe_rate_12", "prev_severe", "month_rate"]
    )
    assembled = VectorAssembler(inputCols=SEVERITY_FEATURES, outputCol="features").transform(feats)
    train = assembled.where(F.col("year") <= last_train_year)
    model = LogisticRegression(featuresCol="features", labelCol="severe", regParam=0.001, maxIter=100).fit(train)
    logit = _linear_score(model.coefficients.toArray(), model.intercept, SEVERITY_FEATURES)
    scored = feats.where(F.col("year").isin(list(score_years)))
    return scored.select(
        *SERIES, "year", "month", (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p_severe"),
        F.col("severe").alias("_label"), F.col("prev_value").alias("_baseline"),
    )


def airport_month_profiles(silver: DataFrame) -> DataFrame:
    """Delay minutes per flight by calendar month (all years pooled), one row per airport.

    Only airports with rows in all twelve calendar months are kept.
    """
    rows = silver.where(F.col("airport").isNotNull() & F.col("month").between(1, 12))
    per_month = rows.groupBy("airport", "month").agg(
        F.sum("arr_delay").alias("_m"), F.sum("arr_flights").alias("_f")
    )
    profiles = per_month.groupBy("airport").pivot("month", list(range(1, 13))).agg(
        F.first(F.try_divide(F.col("_m"), F.col("_f"))).alias("v"),
    )
    totals = per_month.groupBy("airport").agg(F.sum("_f").alias("total_flights"), F.count(F.lit(1)).alias("_months"))
    features = [str(m) for m in range(1, 13)]
    return profiles.join(totals, "airport").where(F.col("_months") == 12).select(
        "airport", "total_flights", F.array(*[F.col(c) for c in features]).alias("profile")
    )


def _nearest_from(profile: Column, centers: Column) -> tuple[Column, Column]:
    """(index of the nearest center, distance to it); ties go to the lower index.

    ``centers`` is an array of center arrays carried as data, so every round
    runs the same compiled code whatever the center values.
    """
    sq = F.transform(
        centers,
        lambda c: F.aggregate(F.zip_with(c, profile, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, y: acc + y),
    )
    best = F.array_min(sq)
    return (F.array_position(sq, best) - 1).cast("int"), F.sqrt(best)


def kmeans_airports(profiles: DataFrame, k: int = 5, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means with a deterministic start.

    Cluster i starts at the profile of the i-th busiest airport (ties by
    code). Each round assigns airports to the nearest center on the
    executors and brings back only the k new centers; an empty cluster keeps
    its center. It stops when an assignment repeats the previous one, or
    after ``max_rounds``. The centers travel as a one-row table joined on a
    constant key (a broadcast of k x 12 numbers).
    """
    spark = profiles.sparkSession
    seeds = profiles.orderBy(F.col("total_flights").desc(), F.col("airport").asc()).limit(k).collect()
    centers = [list(r["profile"]) for r in seeds]
    if not centers:
        return profiles.select(
            "airport", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
        ).limit(0)
    dim = len(centers[0])
    keyed = profiles.select(F.lit(0).alias("_key"), "airport", "profile")

    def with_centers(current, previous):
        row = spark.createDataFrame([(0, current, previous)], "_key int, c array<array<double>>, p array<array<double>>")
        return keyed.join(F.broadcast(row), "_key")

    previous = centers
    # Round r assigns with the current centers and, to detect a repeat, with
    # the previous ones; the first round has no previous assignment.
    for round_no in range(max_rounds):
        joined = with_centers(centers, previous)
        cluster, _ = _nearest_from(F.col("profile"), F.col("c"))
        prior, _ = _nearest_from(F.col("profile"), F.col("p"))
        assigned = joined.select("profile", cluster.alias("cluster"), (cluster != prior).alias("changed"))
        means = assigned.groupBy("cluster").agg(
            F.count_if("changed").alias("changed"), *[F.avg(F.col("profile")[j]).alias(f"c{j}") for j in range(dim)]
        ).collect()
        if round_no > 0 and sum(r["changed"] for r in means) == 0:
            break
        moved = [list(c) for c in centers]
        for r in means:
            moved[int(r["cluster"])] = [float(r[f"c{j}"]) for j in range(dim)]
        previous, centers = centers, moved
    cluster, distance = _nearest_from(F.col("profile"), F.col("c"))
    return with_centers(centers, previous).select("airport", cluster.alias("cluster"), distance.alias("distance"))
