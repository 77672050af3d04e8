"""Mixing documents so that each domain reaches its share of the tokens."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.text_model import WordClassifier, distinct_words, training_documents
from wakeline.llm.words import words
from wakeline.session import ScratchTables
from wakeline.sources.reports import read_table

#: Share of the mixed tokens that each domain should have.
TARGETS = {"good": 0.92, "poor": 0.05, "toxic": 0.03}
#: Steps end when every domain's share is this close to its target, or cannot come closer.
TOLERANCE = 1e-6
MAX_STEPS = 60


def document_domains(docs: DataFrame, labels: DataFrame, domains: tuple[str, ...]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_tokens`` and ``posterior``, the probability of each domain.

    A labelled document is of domain ``toxic``, else ``good`` or ``poor`` by its
    quality. If fewer than two domains are labelled, every document has their
    shares among the labels, or equal ones without labels.
    """
    toxic, quality = F.col("toxic"), F.col("quality")
    named = F.when(toxic == 1, "toxic").when(quality == 1, "good").when(quality == 0, "poor")
    place = F.array_position(F.array(*map(F.lit, domains)), named) - 1
    known = labels.select("doc_id", place.cast("double").alias("domain")).where(F.col("domain") >= 0)
    counts = {int(r["domain"]): r["count"] for r in known.groupBy("domain").count().collect()}
    measured = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("double").alias("n_tokens"))
    if len(counts) < 2:
        total = sum(counts.values())
        flat = [counts.get(k, 0) / total if total else 1 / len(domains) for k in range(len(domains))]
        return measured.drop("text").withColumn("posterior", F.array(*map(F.lit, flat)))
    model = WordClassifier.fit(training_documents(docs, known), "domain", len(domains))
    scored = model.transform(measured.withColumn("words", distinct_words(F.col("text"))).drop("text"), "share")
    # The model knows the classes up to the largest label it saw.
    filled = F.array(*[F.coalesce(F.get("share", F.lit(k)), F.lit(0.0)) for k in range(len(domains))])
    return scored.select("doc_id", "text_hash", "n_tokens", filled.alias("posterior"))


def _rate(steps: np.ndarray) -> Column:
    moved = sum((float(s) * F.col("posterior")[k] for k, s in enumerate(steps)), F.lit(1.0))
    return F.greatest(moved, F.lit(0.0))


def fit_rates(members: DataFrame, shares: list[float]) -> Column:
    """The ``rate`` at which each document should be used, as an expression of its ``posterior``.

    Least squares over nonnegative rates: the expected tokens of each domain, the
    sum of rate, tokens and posterior, should equal its share of all tokens, with
    rates as near to one as that allows. Each step moves all rates along the
    gradient and projects them to zero or more. As a document's gradient is its
    posterior times one residual for each domain, the summed steps, one number
    for each domain, describe all rates. A step is scaled by the Gram matrix of
    the documents still in use; it is halved when it would not help.
    """
    k = len(shares)
    weight = [F.col("n_tokens") * F.col("posterior")[i] for i in range(k)]
    total = members.agg(F.sum("n_tokens")).first()[0] or 0.0
    target = np.array(shares) / sum(shares)
    steps = np.zeros(k)
    if not total:
        return _rate(steps)

    def measure(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate = _rate(at)
        used = (rate > 0).cast("double")
        sums = [F.sum(weight[i] * rate) for i in range(k)]
        gram = [F.sum(weight[i] * F.col("posterior")[j] * used) for i in range(k) for j in range(k)]
        row = np.array(members.agg(*[c.alias(f"s{n}") for n, c in enumerate(sums + gram)]).first(), dtype=float) / total
        return target - row[:k], row[k:].reshape(k, k)

    residual, gram = measure(steps)
    size = 1.0
    for _ in range(MAX_STEPS):
        if np.abs(residual).max() < TOLERANCE or size < 1e-4:
            break
        step = np.linalg.solve(gram + 1e-9 * np.eye(k), residual)
        following, next_gram = measure(steps + size * step)
        if np.square(following).sum() < np.square(residual).sum():
            steps, residual, gram, size = steps + size * step, following, next_gram, min(1.0, 2 * size)
        else:
            size /= 2
    return _rate(steps)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Every document's domain posteriors and rate, and ``copies``, the whole number of times to use it.

    ``copies`` is the rate rounded down or up by a hash of the document, so that
    the expected number equals the rate. Returns one row per input row with
    ``doc_id``, ``text_hash``, ``n_tokens``, ``p_<domain>``, ``rate`` and ``copies``;
    rows equal in id and text have equal values. A null or empty text has no
    tokens; it takes part with its posterior but does not move the totals.
    """
    scratch = ScratchTables(docs.sparkSession, "mixing")
    members = scratch.write(document_domains(docs, labels, tuple(targets)), "members")
    rated = members.withColumn("rate", fit_rates(members, list(targets.values())))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text_hash"), F.lit(2**30)) / float(2**30)
    return rated.select(
        "doc_id", "text_hash", F.col("n_tokens").cast("bigint").alias("n_tokens"),
        *[F.col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(targets)],
        "rate",
        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"),
    )


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document for the standard mix."""
    return mixing_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("text_hash")
