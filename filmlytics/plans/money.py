"""Budgets, grosses and profit in US dollars.

A budget is stored as text: an amount with a currency mark (``$1 500 000``,
``9 000 000 руб.``, ``300 000 FRF``).  The mark becomes an ISO code, the
digits the amount, and the ``rates`` table the price of one unit in dollars.
Grosses are already in dollars.

The rates table is a currency dimension; it is joined without a hint, so
Spark broadcasts it only while its measured size stays under the broadcast
threshold and falls back to a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.functions.values import (
    currency_code,
    film_label,
    is_denylisted,
    money_amount,
    money_token,
    total_gross,
)
from filmlytics.operators.dedup import without_later_copies
from filmlytics.operators.relational import explode_dimension, filter_has_financials, top_k, with_position
from filmlytics.sources.tables import read_table

EXTREMES_K = 5


def convert_currency(df: DataFrame, rates: DataFrame, currency: str, amount: str) -> DataFrame:
    """Add ``usd_per_unit`` (NULL for an unknown currency) and ``amount_usd``."""
    r = rates.select(F.col("currency").alias("_rate_currency"), "usd_per_unit")
    return (
        df.join(r, F.col(currency) == F.col("_rate_currency"), "left")
        .drop("_rate_currency")
        .withColumn("amount_usd", F.col(amount) * F.col("usd_per_unit"))
    )


def parse_budgets(films: DataFrame) -> DataFrame:
    """Per film with a budget text: token, currency, amount and the denylist flag."""
    b = F.col("budget.budget")
    return films.filter(b.isNotNull()).select(
        F.col("data.filmId").alias("film_id"),
        F.col("data.nameRu").alias("name"),
        b.alias("budget"),
        money_token(b).alias("token"),
        currency_code(money_token(b)).alias("currency"),
        money_amount(b).alias("amount"),
        is_denylisted(money_token(b)).alias("denylisted"),
        F.col("budget.grossWorld").alias("gross_world"),
        F.col("budget.grossRu").alias("gross_ru"),
        F.col("budget.grossUsa").alias("gross_usa"),
        F.col("data.countries.country").alias("countries"),
    )


def budget_in_usd(films: DataFrame, rates: DataFrame) -> DataFrame:
    """Every stored budget parsed into currency, amount and US-dollar value."""
    priced = convert_currency(parse_budgets(films), rates, "currency", "amount")
    return priced.select(
        "film_id",
        "budget",
        "token",
        "currency",
        "amount",
        "denylisted",
        "usd_per_unit",
        F.when(~F.col("denylisted"), F.col("amount_usd")).alias("budget_usd"),
    )


def profits(films: DataFrame, rates: DataFrame) -> DataFrame:
    """Films with usable financials and their budget, gross and profit in dollars.

    Usable means a budget text, at least one gross, a currency that is not
    denylisted, an amount with digits and a known rate.  Gross is world plus
    Russian plus US gross, a missing one counting as 0.
    """
    parsed = parse_budgets(filter_has_financials(films)).filter(
        ~F.col("denylisted") & F.col("amount").isNotNull()
    )
    priced = convert_currency(parsed, rates, "currency", "amount").filter(F.col("usd_per_unit").isNotNull())
    gross = total_gross("gross_world", "gross_ru", "gross_usa")
    return priced.select(
        "film_id",
        film_label("name", "film_id").alias("film"),
        F.col("amount_usd").alias("budget_usd"),
        gross.alias("gross"),
        (gross - F.col("amount_usd")).alias("profit"),
        "countries",
    )


def film_profit(films: DataFrame, rates: DataFrame) -> DataFrame:
    """Profit of every film with usable financials, most profitable first."""
    p = profits(films, rates).drop("countries")
    return with_position(p, [F.col("profit").desc(), F.col("film_id").asc()]).select(
        "film_id", "film", "budget_usd", "gross", "profit", "position"
    )


def profit_extremes(films: DataFrame, rates: DataFrame, k: int = EXTREMES_K) -> DataFrame:
    """The ``k`` most and the ``k`` least profitable films."""
    p = profits(films, rates).select("film_id", "film", "profit")
    most = top_k(p, [F.col("profit").desc(), F.col("film_id").asc()], k).withColumn("side", F.lit("most"))
    least = top_k(p, [F.col("profit").asc(), F.col("film_id").asc()], k).withColumn("side", F.lit("least"))
    return most.unionByName(least).select("side", "position", "film_id", "film", "profit")


def profit_by_country(films: DataFrame, rates: DataFrame) -> DataFrame:
    """Budget, gross and profit totals per production country ('' left out)."""
    entries = explode_dimension(profits(films, rates), "countries", "country", drop_blank=True, distinct=True)
    return entries.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.sum("budget_usd").alias("total_budget_usd"),
        F.sum("gross").alias("total_gross"),
        F.sum("profit").alias("total_profit"),
    )


def budget_currency_counts(films: DataFrame, rates: DataFrame) -> DataFrame:
    """Per currency: films, denylisted ones, priced ones and their dollar total."""
    b = budget_in_usd(films, rates)
    priced = F.col("budget_usd").isNotNull()
    return b.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count(F.when(F.col("denylisted"), 1)).alias("n_denylisted"),
        F.count(F.when(priced, 1)).alias("n_priced"),
        F.sum("budget_usd").alias("total_usd"),
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return without_later_copies(read_table(spark, tables_dir, "films")), read_table(spark, tables_dir, "rates")


def budget_in_usd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_in_usd(*_inputs(spark, tables_dir))


def film_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_profit(*_inputs(spark, tables_dir))


def profit_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_extremes(*_inputs(spark, tables_dir))


def profit_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_by_country(*_inputs(spark, tables_dir))


def budget_currency_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budget_currency_counts(*_inputs(spark, tables_dir))
