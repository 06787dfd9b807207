"""Mixing of sources to target weights along a tree of domain, language and source.

A token budget flows down the tree.  Every node shares its budget among its
children by weight; a child that cannot use its share, even when it is read
``max_epochs`` times, leaves the rest to its siblings, and only what no
sibling can take was never given to the parent.  A source then yields whole
epochs and, from one more epoch in seeded order, the documents up to its quota.

A source's documents are never sorted as one group: their order is a hash, so
token counts of 1,024 hash ranges find the range where the quota ends, and
only that range is summed row by row.  Documents are then picked by comparing
their hash with one bound for each source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.session import stage
from restock.sources.tables import read_table

LEVELS = ("domain", "language", "origin")
BUDGET_SHARE = 0.6         # of the tokens that there are
MAX_EPOCHS = 3
SEED = 17
_RANGE_BITS = 10

# Used unless the caller gives others.
DOMAIN_WEIGHTS = {"web": 5.0, "reference": 3.0, "forum": 2.0}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def source_domain(source: Column) -> Column:
    """The domain of a source named by number: a third each for web, reference and forum."""
    number = F.coalesce(F.regexp_extract(source, "([0-9]{1,9})$", 1).try_cast("long"), F.lit(0)) % 3
    return F.when(number == 1, "reference").when(number == 2, "forum").otherwise("web")


def _weight(name: str, weights: dict[str, float]) -> Column:
    found = F.lit(1.0)
    for key, weight in weights.items():
        found = F.when(F.col(name) == key, weight).otherwise(found)
    return found


def share_budget(nodes: DataFrame, parent: list[str], out: str) -> DataFrame:
    """Adds ``out``: each node's part of its parent's ``budget``, by ``weight`` and at most ``capacity``.

    In order of capacity for each unit of weight the first nodes are full; the
    others get the largest rate at which the rest of the budget can be spent.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *LEVELS[:len(parent) + 1])
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return nodes.withColumn("rate", (F.col("budget") - full) / open_weight) \
        .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent))) \
        .withColumn(out, F.least("capacity", F.greatest(F.col("rate"), F.lit(0.0)) * F.col("weight"))).drop("rate")


def source_quotas(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """``sources(domain, language, origin, tokens, w_domain, w_language, w_origin)`` plus quota in tokens."""
    known = sources.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    spent = known.select("domain").distinct().withColumn("quota", F.lit(float(budget))).limit(0)
    for depth, level in enumerate(LEVELS):
        parent, own = list(LEVELS[:depth]), list(LEVELS[:depth + 1])
        nodes = known.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.max(f"w_{level}").alias("weight"))
        nodes = nodes.join(spent.withColumnRenamed("quota", "budget"), parent) if parent \
            else nodes.withColumn("budget", F.lit(float(budget)))
        spent = share_budget(nodes, parent, "quota").select(*own, "quota")
    return sources.join(spent, list(LEVELS))


def _draw(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch of its source."""
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"), F.col("text_hash"))


def mix_sources(docs: DataFrame, budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                domain_of: Callable[[Column], Column] = source_domain, domain_weights: dict[str, float] | None = None,
                language_weights: dict[str, float] | None = None) -> DataFrame:
    """The training mix drawn from ``docs(doc_id, text, lang, source, ...)``.

    ``domain_of`` maps the source column to domains.  Domains and languages are
    weighed by the given positive weights, those without one by 1.

    Returns the columns of ``docs`` plus _domain, _tokens (words of the text)
    and _epoch (0-based), which replace columns of those names; a document
    stands once for each epoch that takes it.
    A null language or source counts as an empty name and a null text as no
    tokens.  Texts without words fill no quota and come along with their
    neighbours in the order.  Repeated rows share one place in it.
    """
    def name(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Each word and the space after it become one character: no list of a long text's words is built.
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    tokens = F.char_length(F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")).cast("long")
    keys = [domain_of(name("source")).alias("domain"), name("lang").alias("language"), name("source").alias("origin")]
    sizes = stage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *keys, tokens.alias("tokens")), "mix-sizes")
    sources = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")) \
        .withColumn("w_domain", _weight("domain", DOMAIN_WEIGHTS if domain_weights is None else domain_weights)) \
        .withColumn("w_language", _weight("language", LANGUAGE_WEIGHTS if language_weights is None else language_weights)).withColumn("w_origin", F.lit(1.0))
    sources = stage(sources, "mix-sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    quotas = stage(source_quotas(sources, total * budget_share, max_epochs)
                   .withColumn("epochs", F.coalesce(F.floor(F.try_divide("quota", "tokens")), F.lit(0)).cast("long"))
                   .select(*LEVELS, "epochs", (F.col("quota") - F.col("epochs") * F.col("tokens")).alias("rest")),
                   "mix-quotas")

    placed = sizes.join(quotas, list(LEVELS)).withColumn("place", _draw(F.col("epochs"), seed)) \
        .withColumn("range", F.shiftright("place", 64 - _RANGE_BITS))
    ranges = placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("n"))
    before = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    crossed = ranges.withColumn("upto", F.sum("n").over(before)) \
        .where("upto > rest and upto - n <= rest").select(*LEVELS, "range", (F.col("upto") - F.col("n")).alias("base"))
    within = Window.partitionBy(*LEVELS, "range").orderBy("place")
    bounds = placed.join(crossed, [*LEVELS, "range"]) \
        .withColumn("upto", F.col("base") + F.sum("tokens").over(within)).where("upto > rest") \
        .groupBy(*LEVELS).agg(F.min("place").alias("bound"))
    # One small row per source.
    plan = stage(quotas.join(bounds, list(LEVELS), "left").select(*LEVELS, "epochs", "bound"), "mix-plan")

    # The given columns travel in a struct, so none of their names can clash with those used here.
    own = [c for c in docs.columns if c not in ("_domain", "_tokens", "_epoch")]
    rows = docs.select(F.struct(*own).alias("given"), *keys, tokens.alias("tokens"), F.xxhash64("text").alias("text_hash"))
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("given")["doc_id"], F.col("text_hash"))
    taken = F.col("epochs") + F.coalesce(place < F.col("bound"), F.lit(False)).cast("long")
    return rows.join(plan, list(LEVELS)).withColumn("taken", taken).where("taken > 0") \
        .select(*[F.col("given")[c].alias(c) for c in own], F.col("domain").alias("_domain"), F.col("tokens").alias("_tokens"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1)).alias("_epoch"))


def training_mix_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a table folder that the training mix takes, once for each epoch."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs.select("doc_id", "text", "lang", "source")) \
        .select("doc_id", F.col("_domain").alias("domain"), "lang", "source", F.col("_tokens").alias("tokens"),
                F.col("_epoch").alias("epoch"))
