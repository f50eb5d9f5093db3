"""The fast rounding path gives exactly what Spark's ``round`` gives."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tarmac.functions.rounding import exact_mean_r2, hundredths, r0, r2


def test_rounding_uses_the_shortest_decimal_form(spark):
    values = [1.005, 2.675, 0.285, -1.005, 0.125, -0.001, 2.5, -2.5, 9.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [(r[0], r[1]) for r in df.select(r2(F.col("x")), r0(F.col("x"))).collect()]
    assert got == [(1.01, 1.0), (2.68, 3.0), (0.29, 0.0), (-1.01, -1.0), (0.13, 0.0), (-0.0, -0.0), (2.5, 3.0), (-2.5, -3.0), (10.0, 10.0)]


def test_hundredths_of_two_decimal_values(spark):
    rng = random.Random(9)
    vals = [round(rng.uniform(-10**6, 10**6), 2) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(hundredths(F.col("x"))).collect()]
    want = [int(round(v * 100)) for v in vals]
    assert got == want


def test_exact_mean_against_fractions(spark):
    from fractions import Fraction

    rng = random.Random(3)
    groups = {g: [round(rng.uniform(-50, 200), 2) for _ in range(rng.randint(1, 40))] for g in range(200)}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(exact_mean_r2(F.col("v"))).collect()}
    for g, vs in groups.items():
        mean = sum(Fraction(str(v)) for v in vs) / len(vs)
        q = abs(mean) * 100
        k = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        want = (k if mean >= 0 else -k) / 100
        assert got[g] == want or (want == 0 and got[g] == 0)
