"""Allow or block web addresses: by rules where one fits, else by a model of their spelling.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.  Its weights are an
array of fixed size, so judging an address is a sum inside the row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.session import stage
from restock.sources.tables import read_table

GRAM_CHARS = 4
BUCKETS = 1024             # n-grams are hashed to so many weights
TRAINING_URLS = 2_000      # at most so many addresses that rules decide are learned from
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Decides for a host, all its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def url_host(url: Column) -> Column:
    """The lower-cased part between the first ``://`` and ``/``, ``?`` or ``#``; empty for other texts."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """The part between host and ``?`` or ``#``; empty for other texts."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def _by_longest_rule(rules: tuple[Rule, ...], result) -> Column:
    """``result(rule)`` of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(result(rule))).otherwise(found)
    return found


def _grams() -> Column:
    """The distinct weight numbers of the n-grams of host and path."""
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - GRAM_CHARS + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(GRAM_CHARS))),
                                                                 F.lit(BUCKETS)).cast("int")))


def train_url_model(labelled: DataFrame) -> list[float]:
    """The weights, then the intercept, learned from ``labelled(host, path, verdict)``, a small table.

    With one verdict only, all weights are 0 and the intercept gives that
    verdict; an empty table allows everything.
    """
    counts = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if not counts.get(ALLOW) or not counts.get(BLOCK):
        return [0.0] * BUCKETS + [1.0 if counts.get(BLOCK) else -1.0]
    held = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
                       lambda i: F.array_contains("grams", i).cast("double"))
    share = counts[BLOCK] / (counts[BLOCK] + counts[ALLOW])      # both verdicts weigh the same
    blocked = F.col("verdict") == BLOCK
    rows = stage(labelled.select("verdict", _grams().alias("grams")), "url-grams").select(
        array_to_vector(held).alias("features"), blocked.cast("double").alias("label"),
        F.when(blocked, 1 - share).otherwise(share).alias("weight"))
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=False, weightCol="weight").fit(rows)
    return [*map(float, model.coefficients.toArray()), float(model.intercept)]


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], weights: list[float]) -> DataFrame:
    """``pages(url string, ...)`` plus host, path, rule, verdict and block_score.

    rule is the longest rule that fits (host and path joined), else null; the
    verdict is the rule's, else ``block`` where the model's block_score (0 to
    1) is above a half.  A url that is null or has no scheme has an empty host
    and path, which no rule fits.  Columns of those names are replaced.
    """
    model = F.array(*map(F.lit, weights[:BUCKETS]))
    total = F.aggregate(_grams(), F.lit(weights[BUCKETS]), lambda sum_, i: sum_ + F.get(model, i))
    named = pages.withColumn("host", url_host(F.coalesce("url", F.lit("")))) \
        .withColumn("path", url_path(F.coalesce("url", F.lit(""))))
    return named.withColumn("rule", _by_longest_rule(rules, lambda r: r.host + r.path)) \
        .withColumn("block_score", 1 / (1 + F.exp(-total))) \
        .withColumn("verdict", F.coalesce(_by_longest_rule(rules, lambda r: r.verdict),
                                          F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)))


def labelled_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Up to ``TRAINING_URLS`` distinct addresses that the rules decide, drawn by a hash, with their verdict."""
    return pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")) \
        .withColumn("verdict", _by_longest_rule(rules, lambda r: r.verdict)).where("verdict is not null") \
        .distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_URLS)


def page_verdicts_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the address of every page of a table folder by the site rules and a model learned from them."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    weights = train_url_model(stage(labelled_urls(pages, SITE_RULES), "url-labels"))
    return judge_urls(pages, SITE_RULES, weights).select("page_id", "host", "path", "rule", "verdict", "block_score")
