"""Correlation, rank regression and the confidence ellipse as Spark aggregates.

Every statistic here is one pass of built-in aggregates (Spark keeps central
moments with a numerically stable update and merges partial results), so a
billion points cost one scan and a tiny final merge.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from filmlytics.operators.ranking import mean_ranks
from filmlytics.session import ensure_checkpoint_dir, ship_library


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; NULL with fewer than 2 rows or a constant side."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(F.count(x) >= 2, F.try_divide(F.covar_samp(x, y), F.when(denom > 0, denom)))


def spearman(rows: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``n`` and ``rho`` of all ``rows``: Pearson over ranks in which ties share their mean rank.

    Rows are counted per pair of values first, and only the pairs are joined
    with the ranks of their values, so a value that many rows share costs no
    more than another.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cells = rows.groupBy(x, y).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranked = cells.join(mean_ranks(cells, x, "_x"), x).join(mean_ranks(cells, y, "_y"), y)
    middle = (cells.agg(F.sum("n")).scalar() + 1) / 2.0
    n, dx, dy = F.col("n"), F.col("_x") - middle, F.col("_y") - middle
    spread = F.sqrt(F.sum(n * dx * dx)) * F.sqrt(F.sum(n * dy * dy))
    return ranked.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.try_divide(F.sum(n * dx * dy), spread).alias("rho"))


def linear_fit_columns(x: str, y: str) -> list[Column]:
    """Least squares of y on x: n, slope, intercept, r, Sxx, Syy."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        pearson(x, y).alias("r"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
    ]


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by its continued fraction (Lentz)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    frac = d
    for m in range(1, 10000):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        frac *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        frac *= step
        if abs(step - 1.0) < 1e-15:
            break
    return math.exp(log_front) * frac / a


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return _betainc(dof / 2.0, 0.5, dof / (dof + t * t))


@pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic, vectorised over Arrow batches."""
    out = np.full(len(t), np.nan)
    for i, (tv, dv) in enumerate(zip(t.to_numpy(), dof.to_numpy())):
        if tv is not None and dv is not None and not (pd.isna(tv) or pd.isna(dv)):
            out[i] = student_t_two_sided(float(tv), float(dv))
    return pd.Series(out)


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Slope, intercept, r, two-sided p-value and slope standard error of y on x.

    With n < 3 everything but n is NULL; a perfect fit (|r| = 1) has p = 0
    and standard error 0.
    """
    ship_library(df.sparkSession)
    moments = df.agg(*linear_fit_columns(x, y))
    dof = F.col("n") - 2
    r2 = F.col("r") * F.col("r")
    # |r| = 1 up to rounding: the fit is exact, so p and the standard error are 0
    perfect = F.abs(F.col("r")) >= 1.0 - 1e-12
    t_stat = F.col("r") * F.sqrt(F.try_divide(dof.cast("double"), F.lit(1.0) - r2))
    enough = F.col("n") >= 3
    return moments.select(
        "n",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("r")).alias("r"),
        F.when(enough & perfect, F.lit(0.0))
        .when(enough & F.col("r").isNotNull(), t_test_p_value(t_stat, dof.cast("double")))
        .alias("p_value"),
        F.when(enough & perfect, F.lit(0.0))
        .when(
            enough,
            F.sqrt(F.try_divide((F.lit(1.0) - r2) * F.col("syy"), F.col("sxx") * dof)),
        )
        .alias("stderr"),
    )


def covariance_moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, means, sample (co)variances, standard deviations and r of two columns."""
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_samp(x).alias("var_x"),
        F.var_samp(y).alias("var_y"),
        F.covar_samp(x, y).alias("cov_xy"),
    )
    enough = F.col("n") >= 2
    return m.select(
        "n",
        *[F.when(enough, F.col(c)).alias(c) for c in ("mean_x", "mean_y", "var_x", "var_y", "cov_xy")],
        F.when(enough, F.sqrt("var_x")).alias("sd_x"),
        F.when(enough, F.sqrt("var_y")).alias("sd_y"),
        F.when(
            enough,
            F.try_divide(F.col("cov_xy"), F.when(F.col("var_x") * F.col("var_y") > 0, F.sqrt("var_x") * F.sqrt("var_y"))),
        ).alias("r"),
    )


def confidence_ellipse(moments: DataFrame, n_std: float = 1.96, size: int = 100) -> DataFrame:
    """``size`` points on the covariance ellipse of the moments' points.

    With t = 2*pi*i/(size-1), u = sqrt(1+r)cos t and v = sqrt(1-r)sin t, the
    point is (mx + n_std*sx*(u-v)/sqrt2, my + n_std*sy*(u+v)/sqrt2); the last
    point repeats the first.  No rows when r is undefined.
    """
    t = F.lit(2.0 * math.pi) * F.col("i") / F.lit(float(size - 1))
    u = F.sqrt(F.lit(1.0) + F.col("r")) * F.cos(t)
    v = F.sqrt(F.lit(1.0) - F.col("r")) * F.sin(t)
    root2 = math.sqrt(2.0)
    return (
        moments.filter(F.col("r").isNotNull())
        .select(F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("i"), "mean_x", "mean_y", "sd_x", "sd_y", "r")
        .select(
            F.col("i").cast("int").alias("i"),
            (F.col("mean_x") + F.lit(n_std) * F.col("sd_x") * (u - v) / F.lit(root2)).alias("x"),
            (F.col("mean_y") + F.lit(n_std) * F.col("sd_y") * (u + v) / F.lit(root2)).alias("y"),
        )
    )


def fitted_values(points: DataFrame, fit: DataFrame, x: str, name: str = "fitted") -> DataFrame:
    """``slope * x + intercept`` for every point.

    The one-row fit enters as two scalar subqueries: Spark runs them once and
    hands each task the values, so the points are never joined or shuffled.
    """
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    return points.withColumn(name, slope * F.col(x) + intercept)
