"""Turns raw documents into training batches, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.mixing import mixing_rates
from wakeline.llm.near_duplicates import near_duplicates
from wakeline.llm.packing import byte_length, pack
from wakeline.llm.quality_rules import apply_quality_rules
from wakeline.llm.secrets import redacted
from wakeline.session import ScratchTables
from wakeline.sources.reports import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their source.

    Null and empty texts fail the rules.
    """
    judged = apply_quality_rules(docs).where("kept").select("doc.*", "clean_text")
    return _with_text(judged, F.col("clean_text")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    repeats = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return _with_text(docs, redacted(F.col("text"))).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mix uses them: wanted ones once or more, others less."""
    rates = mixing_rates(docs, read_table(spark, folder, "labels")).select("doc_id", "text_hash", "copies").distinct()
    # Documents travel in a struct, so that their columns may have any name.
    whole = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("text").alias("hash"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    used = whole.join(rates, same).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return used.select("document.*")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and slot of every document."""
    return pack(docs, byte_length())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Each stage's result is written to the shared folder and read back, so a lost
    executor never repeats an earlier stage.
    """
    scratch = ScratchTables(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        following = scratch.write(stage(spark, docs, folder), name.replace(" ", "-"))
        docs = following
    return docs
