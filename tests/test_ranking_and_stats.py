"""Distributed ranks and statistics against brute force on built rows."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from filmlytics.operators.ranking import global_position, mean_ranks, ordinal_rank
from filmlytics.operators.stats import covariance_moments, linear_fit, spearman, student_t_two_sided
from filmlytics.plans.correlation import grouped_spearman


def _rows(n: int, seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of all rows share one hot value, the rest spread with ties
        x = 5.0 if i % 3 == 0 else float(rng.randint(0, 40)) / 2
        y = float(rng.randint(0, 100))
        rows.append((f"id{i:05d}", x, y))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_position_is_the_sorted_order(spark, partitions):
    rows = _rows(600)
    df = spark.createDataFrame(rows, "_id string, x double, y double")
    got = global_position(df, [F.col("x").desc(), F.col("_id").asc()], "pos", partitions)
    result = {r["_id"]: r["pos"] for r in got.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [result[r[0]] for r in expected] == list(range(1, len(rows) + 1))


def test_positions_hold_without_exchange_reuse(spark):
    rows = _rows(300, seed=13)
    df = spark.createDataFrame(rows, "_id string, x double, y double").groupBy("x").agg(F.count("*").alias("n"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(r["pos"] for r in global_position(df, [F.col("n").desc(), F.col("x").asc()], "pos", 4).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == list(range(1, len(got) + 1))


def test_ordinal_and_mean_ranks_match_pandas(spark):
    rows = _rows(500, seed=3)
    df = spark.createDataFrame(rows, "_id string, x double, y double")
    means = mean_ranks(df.groupBy("x").agg(F.count("*").alias("n")), "x", "x_avg", 5)
    ranked = ordinal_rank(df, "x", "_id", "x_rank").toPandas().merge(means.toPandas(), on="x")
    pdf = pd.DataFrame(rows, columns=["_id", "x", "y"]).sort_values(["x", "_id"])
    pdf["ordinal"] = range(1, len(pdf) + 1)
    pdf["average"] = pdf["x"].rank(method="average")
    merged = ranked.merge(pdf, on="_id")
    assert (merged["x_rank"] == merged["ordinal"]).all()
    assert (merged["x_avg"] - merged["average"]).abs().max() < 1e-9


def test_grouped_spearman_matches_pandas(spark):
    rng = random.Random(11)
    rows = [(rng.choice("aaabc"), float(rng.randint(0, 9)), float(rng.randint(0, 5))) for _ in range(400)]
    rows += [("one", 1.0, 2.0), ("flat", 1.0, 2.0), ("flat", 1.0, 3.0)]
    got = {r.genre: r for r in grouped_spearman(spark.createDataFrame(rows, "genre string, x double, y double"), "genre").collect()}
    pdf = pd.DataFrame(rows, columns=["genre", "x", "y"])
    for genre, group in pdf.groupby("genre"):
        assert got[genre].n == len(group)
        if genre in "abc":
            assert got[genre].rho == pytest.approx(group["x"].rank().corr(group["y"].rank()), abs=1e-12)
        else:
            assert got[genre].rho is None


def test_student_t_p_values():
    # two-sided p-values of Student's t from published tables
    assert student_t_two_sided(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert student_t_two_sided(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0, abs=1e-12)
    assert student_t_two_sided(3.5, 120) == pytest.approx(0.000650, abs=2e-5)


def test_linear_fit_against_closed_form(spark):
    rng = random.Random(5)
    pts = [(float(i), 2.0 * i + rng.gauss(0, 5)) for i in range(1, 61)]
    df = spark.createDataFrame(pts, "x double, y double")
    fit = linear_fit(df, "x", "y").first()
    n = len(pts)
    mx = sum(p[0] for p in pts) / n
    my = sum(p[1] for p in pts) / n
    sxx = sum((p[0] - mx) ** 2 for p in pts)
    syy = sum((p[1] - my) ** 2 for p in pts)
    sxy = sum((p[0] - mx) * (p[1] - my) for p in pts)
    slope = sxy / sxx
    r = sxy / math.sqrt(sxx * syy)
    assert fit["n"] == n
    assert fit["slope"] == pytest.approx(slope, rel=1e-9)
    assert fit["intercept"] == pytest.approx(my - slope * mx, rel=1e-9)
    assert fit["r"] == pytest.approx(r, rel=1e-9)
    assert fit["stderr"] == pytest.approx(math.sqrt((1 - r * r) * syy / sxx / (n - 2)), rel=1e-9)
    t = r * math.sqrt((n - 2) / (1 - r * r))
    assert fit["p_value"] == pytest.approx(student_t_two_sided(t, n - 2), rel=1e-9)


def test_linear_fit_small_and_perfect(spark):
    two = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    row = linear_fit(two, "x", "y").first()
    assert row["n"] == 2 and row["slope"] is None and row["p_value"] is None
    line = spark.createDataFrame([(float(i), 3.0 * i) for i in range(5)], "x double, y double")
    row = linear_fit(line, "x", "y").first()
    assert row["p_value"] == 0.0 and row["stderr"] == 0.0


def test_covariance_moments_constant_side(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "x double, y double")
    row = covariance_moments(df, "x", "y").first()
    assert row["var_y"] == 0.0 and row["r"] is None


def test_spearman_matches_pandas(spark):
    rows = _rows(700, seed=5)
    df = spark.createDataFrame(rows, "_id string, x double, y double")
    got, pdf = spearman(df).first(), pd.DataFrame(rows, columns=["_id", "x", "y"])
    assert got.n == 700 and got.rho == pytest.approx(pdf["x"].rank().corr(pdf["y"].rank()), abs=1e-12)
    assert tuple(spearman(df.limit(0)).first()) == (0, None)
    assert tuple(spearman(df.withColumn("x", F.lit(1.0))).first()) == (700, None)


def test_paired_ranks_on_enough_rows_that_bounds_are_sampled(spark):
    from filmlytics.plans.correlation import ordinal_points

    rng = random.Random(17)
    rows = [(f"f{i:06d}", i, float(rng.randint(0, 60)) / 2, float(rng.randint(0, 100))) for i in range(20000)]
    values = spark.createDataFrame(rows, "_id string, film_id long, x double, y double").repartition(7)
    got = ordinal_points(values).toPandas().set_index("_id")
    pdf = pd.DataFrame(rows, columns=["_id", "film_id", "x", "y"]).set_index("_id")
    for col in ("x", "y"):
        ordered = pdf.reset_index().sort_values([col, "_id"])
        ordinal = pd.Series(range(1, len(ordered) + 1), index=ordered["_id"])
        assert (got[f"{col}_rank"] == ordinal.loc[got.index]).all()
        means = mean_ranks(values.groupBy(col).agg(F.count("*").alias("n")), col, "mean").toPandas().set_index(col)["mean"]
        assert (means.loc[pdf[col]].to_numpy() == pdf[col].rank(method="average").to_numpy()).all()


def test_positions_with_columns_besides_the_key(spark):
    """Enough rows for range bounds to come from a sample, and more columns than the sort key."""
    df = spark.range(40_000).select(
        F.col("id"), F.pmod(F.xxhash64("id"), F.lit(97)).alias("v"), F.concat(F.lit("film "), F.col("id")).alias("label")
    )
    got = global_position(df, [F.col("v").desc(), F.col("id").asc()], "pos", 8).toPandas()
    expected = got.sort_values(["v", "id"], ascending=[False, True])
    assert expected["pos"].tolist() == list(range(1, 40_001))
