"""URL filters: explicit rules first, then the reputation of the page's host.

Reputation is the share of bad pages, estimated by empirical Bayes: a host
with few judged pages is drawn to the share of its registered domain, the
domain to that of its suffix, and the suffix to that of all pages.  A page is
blocked when even the lower posterior bound for its host is too high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import table

#: Rules as (verdict, host, path): a host stands for its subdomains too, a path for all that begin with it.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Second-level labels under which countries register domains, as in co.uk.
REGISTRIES = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Limits for the pseudo-counts with which a level draws the next one down.
STRENGTH = (2.0, 200.0)
#: A host is blocked if its share of bad pages exceeds this, with the given number of standard deviations to spare.
BAD_SHARE, DEVIATIONS = 0.5, 1.64


def with_address(pages: DataFrame) -> DataFrame:
    """Adds ``host, path, domain, suffix``; a missing url or one without ``://`` has them all empty."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    ascii_lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    host = ascii_lower(F.regexp_extract("_rest", r"\A[^/?#]*", 0))
    path = F.regexp_extract("_rest", r"\A[^/?#]*([^?#]*)", 1)
    labels = F.split(F.regexp_replace("host", r":\d*\z|\.\z", ""), r"\.")
    country = (F.length(F.element_at("_labels", -1)) == 2) & F.get("_labels", F.size("_labels") - 2).isin(*REGISTRIES)
    size = F.when(F.coalesce(country, F.lit(False)), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice("_labels", F.greatest(F.size("_labels") - n + 1, F.lit(1)), n), ".")
    found = pages.withColumn("_rest", F.coalesce(rest, F.lit(""))).withColumns({"host": host, "path": path})
    return found.withColumn("_labels", labels).withColumns({"domain": last(size + 1), "suffix": last(size)}).drop("_rest", "_labels")


def rule_for(rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``, or null."""
    longest = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)

    def fits(host: str, path: str) -> Column:
        return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))

    cases = [(fits(host, path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, host, path in longest]
    return reduce(lambda tail, case: F.when(case[0], case[1]).otherwise(tail), reversed(cases), F.lit(None))


def page_outcomes(pages: DataFrame, symbols: float = 0.02) -> DataFrame:
    """``url, bad`` for every page: bad if over ``symbols`` of its visible characters are junk symbols.

    The stand-in for hand-made labels where there are none.  Pages without
    visible text have no outcome.  A script that is never closed hides the rest.
    """
    shown = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&[a-z]+;(?=[\s<])", "")
    sized = pages.select("url", shown.alias("shown")).where("shown <> ''")
    return sized.select("url", (F.regexp_count("shown", F.lit(r"[#*$%&|<>]")) > symbols * F.length("shown")).cast("int").alias("bad"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, n, share, bound``: judged pages, posterior mean share of bad ones and its lower bound.

    ``outcomes`` holds ``url, bad`` (0 or 1; others are left out).  The
    strength of each prior comes from how much the shares below it differ.
    """
    judged = with_address(outcomes.where("bad in (0, 1)"))
    hosts = judged.groupBy("suffix", "domain", "host").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    everything = suffixes.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))

    def strength(level: DataFrame) -> DataFrame:
        """Method of moments for a beta-binomial: one row, ``strength``."""
        m = level.agg(
            F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.pow("n", F.lit(2))).alias("nn"), F.sum("bad").alias("bad"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("bb")
        )
        m = m.withColumn("mu", F.try_divide("bad", "n")).withColumn("within", F.expr("mu * (1 - mu)"))
        spread = F.expr("try_divide(bb - n * mu * mu - (k - 1) * within, n - try_divide(nn, n) - (k - 1))")
        return m.select(F.greatest(F.lit(STRENGTH[0]), F.least(F.lit(STRENGTH[1]), F.coalesce(F.try_divide("within", spread) - 1, F.lit(STRENGTH[1])))).alias("s")).select(
            F.when(F.col("s").isNull() | (F.col("s") <= 0), STRENGTH[1]).otherwise(F.col("s")).alias("strength")
        )

    def drawn_to(prior: Column, level: DataFrame) -> Column:
        pull = strength(level).scalar()
        return (F.col("bad") + pull * prior) / (F.col("n") + pull)

    by_suffix = suffixes.select("suffix", drawn_to(everything.scalar(), suffixes).alias("prior"))
    by_domain = domains.join(by_suffix, "suffix").select("suffix", "domain", drawn_to(F.col("prior"), domains).alias("prior"))
    by_host = hosts.join(by_domain, ["suffix", "domain"]).withColumn("_pull", strength(hosts).scalar())
    by_host = by_host.select("host", "n", F.expr("(bad + _pull * prior) / (n + _pull)").alias("mean"), F.col("_pull").alias("strength"))
    deviation = F.sqrt(F.expr("mean * (1 - mean) / (n + strength + 1)"))
    return by_host.select("host", "n", F.col("mean").alias("share"), (F.col("mean") - DEVIATIONS * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages`` (``page_id, url``).

    The longest fitting rule decides; without one the host's reputation does,
    and hosts without judged pages are allowed.  Missing urls have an empty
    host and path; repeated rows stay repeated; other columns are ignored.
    """
    reputation = host_reputation(outcomes).select("host", "share", "bound")
    found = with_address(pages.select("page_id", "url")).withColumn("_rule", rule_for(rules))
    known = F.when(F.col("bound") > BAD_SHARE, "block").otherwise("allow")
    return found.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", known).alias("verdict"), F.col("share").alias("bad_share")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = table(spark, tables_dir, "pages")
    return judge_urls(pages, page_outcomes(pages))
