"""Column expressions that read the stored values of a film.

All of these are native Spark expressions, so they run inside whole-stage
code generation.  Spark 4 runs with ANSI mode on, where a plain cast of ``''``
to a number throws; every parse here is a ``try_cast`` and yields NULL for
text it cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency marks written in budgets and the ISO code each one stands for.
# A budget without a mark is in US dollars.
CURRENCY_MARKS = {
    "": "USD",
    "$": "USD",
    "€": "EUR",
    "¥": "JPY",
    "£": "GBP",
    "руб.": "RUB",
}

# Currencies whose budgets are left out of profit figures: obsolete codes
# and currencies the conversion does not trust.
DENYLISTED_CURRENCIES = (
    "UAH", "COP", "RUR", "IRR", "TWD", "VEB", "FIM", "FRF", "DEM", "ATS",
    "ITL", "ARS", "NGN", "CLP", "BGL", "ESP", "JMD", "IEP", "BEF",
)

# The four states that make up the Russian film history, in display order,
# and the label for Russia before the Soviet Union ended.
RUSSIAN_EMPIRE = "Российская империя"
EARLY_RUSSIAN_STATE = "РСФСР / Российское государство"
USSR = "СССР"
RUSSIA = "Россия"
RUSSIAN_ERAS = (RUSSIAN_EMPIRE, EARLY_RUSSIAN_STATE, USSR, RUSSIA)
RUSSIAN_STATES = (RUSSIAN_EMPIRE, USSR, RUSSIA)
ERA_SPLIT_YEAR = 1991

# Label of the row that sums the countries beyond a year's top ten.
OTHER_COUNTRIES = "Другие страны"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_year(c: Column | str) -> Column:
    """The year as an int when the text is ASCII digits only, else NULL.

    Ranges such as ``2008-2013`` or ``1996-...`` and ``''`` are not years.
    """
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


def parse_percent(c: Column | str) -> Column:
    """Drop the last character, whatever it is, and read the rest as a number.

    ``'62.5%'`` gives 62.5 and ``'0%'`` gives 0; NULL, ``''`` and unreadable
    text give NULL.
    """
    c = _col(c)
    return F.when(F.length(c) > 0, c.substr(F.lit(1), F.length(c) - 1).try_cast("double"))


def money_token(c: Column | str) -> Column:
    """The budget text without its digits and ASCII spaces: the currency mark.

    A no-break space is not an ASCII space, so it stays in the token.
    """
    return F.regexp_replace(_col(c), "[0-9 ]", "")


def money_amount(c: Column | str) -> Column:
    """The digits of the budget alone, as a number; NULL when there are none."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("double")


def parse_money(c: Column | str) -> Column:
    """A budget text as ``struct(token, amount)``: ``'$1.5'`` gives ``('$.', 15)``."""
    return F.struct(money_token(c).alias("token"), money_amount(c).alias("amount"))


def currency_code(token: Column | str) -> Column:
    """ISO code for a currency token: marks map to codes, other tokens are codes."""
    token = _col(token)
    expr = None
    for mark, code in CURRENCY_MARKS.items():
        expr = (F.when(token == mark, F.lit(code)) if expr is None
                else expr.when(token == mark, F.lit(code)))
    return expr.otherwise(token)


def is_denylisted(token: Column | str) -> Column:
    return _col(token).isin(*DENYLISTED_CURRENCIES)


def gross_or_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast("long"))


def total_gross(world: Column | str, ru: Column | str, usa: Column | str) -> Column:
    """World plus Russian plus US gross, a missing gross counting as 0."""
    return gross_or_zero(world) + gross_or_zero(ru) + gross_or_zero(usa)


def profit(gross: Column | str, budget_usd: Column | str) -> Column:
    return _col(gross) - _col(budget_usd)


def film_label(name: Column | str, film_id: Column | str) -> Column:
    """``"<name> (<id>)"``; a missing name is written ``None``."""
    return F.concat(
        F.coalesce(_col(name), F.lit("None")), F.lit(" ("), _col(film_id).cast("string"), F.lit(")")
    )


def relabel_era(country: Column | str, year: Column | str, split: int = ERA_SPLIT_YEAR) -> Column:
    """Russia before ``split`` is the early Russian state; other values pass."""
    country = _col(country)
    return F.when((country == RUSSIA) & (_col(year) < split), F.lit(EARLY_RUSSIAN_STATE)).otherwise(country)


def era_order(era: Column | str) -> Column:
    """1-based position of an era in :data:`RUSSIAN_ERAS`, 0 if absent."""
    return F.array_position(F.array(*[F.lit(e) for e in RUSSIAN_ERAS]), _col(era)).cast("int")


def round_coefficient(c: Column | str, digits: int = 2) -> Column:
    """Round half to even, as a reported coefficient is."""
    return F.bround(_col(c), digits)


def present(c: Column | str, *sentinels) -> Column:
    """True when the value is neither NULL nor one of its "missing" markers."""
    c = _col(c)
    cond = c.isNotNull()
    for s in sentinels:
        cond = cond & (c != F.lit(s))
    return cond
