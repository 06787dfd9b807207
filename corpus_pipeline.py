"""From raw documents to a training mix, one written stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.benchmark_leaks import drop_leaking_documents
from restock.llm.language import UNDETERMINED, document_languages
from restock.llm.mixing import mix_sources
from restock.llm.near_duplicates import drop_near_duplicates
from restock.llm.repeated_lines import drop_repeated_lines
from restock.session import stage
from restock.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, which fills a null lang; null texts and texts without letters go."""
    return document_languages(docs).where(F.col("lang_pred") != UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; those left with no text go."""
    kept = drop_repeated_lines(docs).where(F.btrim("text", F.lit(" \t\n\v\f\r")) != "")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents by target weights, once for each epoch that takes them."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", dedupe_lines),
    ("near_duplicates", dedupe_documents),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
