"""Toxicity by a chain of linear classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.text_model import WordClassifier, distinct_words, training_documents
from wakeline.session import ScratchTables
from wakeline.sources.reports import read_table

FOLDS = 3
THRESHOLD = 0.5
#: Categories in the order of the chain.
CATEGORIES = ("low_quality", "toxic")


class ClassifierChain:
    """One linear model per category, each given the earlier categories' probabilities.

    A later model is trained with out-of-fold probabilities: each training
    document's earlier probabilities come from models that did not see it, so
    they are as uncertain as those of new documents.
    """

    def __init__(self, categories: tuple[str, ...] = CATEGORIES, folds: int = FOLDS) -> None:
        self.categories, self.folds = categories, folds
        self.models: list[WordClassifier | float] = []

    def _predict(self, model: WordClassifier | float, rows: DataFrame, place: int) -> DataFrame:
        name = f"p_{self.categories[place]}"
        if isinstance(model, float):
            return rows.withColumn(name, F.lit(model))
        return model.transform(rows, name).withColumn(name, F.col(name)[1])

    def _fit_one(self, rows: DataFrame, place: int) -> WordClassifier | float:
        """A model, or the label's constant value where only one class (or no row) is there."""
        label = self.categories[place]
        known = rows.where(F.col(label).isNotNull())
        least, most = known.agg(F.min(label), F.max(label)).first()
        if least == most:
            return float(least or 0.0)
        return WordClassifier.fit(known, label, numbers=tuple(f"p_{c}" for c in self.categories[:place]))

    def fit(self, rows: DataFrame) -> ClassifierChain:
        """Train on ``rows`` with ``doc_id``, ``words`` and a 0/1 column for each category (null: unknown)."""
        scratch = ScratchTables(rows.sparkSession, "classifier-chain")
        rows = scratch.write(rows.withColumn("_fold", F.pmod(F.xxhash64("doc_id"), F.lit(self.folds))), "rows")
        self.models = []
        for place in range(len(self.categories)):
            self.models.append(self._fit_one(rows, place))
            if place + 1 < len(self.categories):
                parts = []
                for fold in range(self.folds):
                    model = self._fit_one(rows.where(F.col("_fold") != fold), place)
                    parts.append(self._predict(model, rows.where(F.col("_fold") == fold), place))
                together = parts[0]
                for part in parts[1:]:
                    together = together.unionByName(part)
                rows = scratch.write(together, f"rows-{place}")
        scratch.discard("rows", *[f"rows-{place}" for place in range(len(self.categories))])
        return self

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``p_<category>`` for each category to documents with ``words``."""
        for place, model in enumerate(self.models):
            docs = self._predict(model, docs, place)
        return docs


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the probability of each category, and ``toxic``: its probability is at least 0.5.

    ``labels`` gives ``doc_id``, ``quality`` and ``toxic`` as 0 or 1; poor quality
    comes first in the chain. Every input row has one result row. A null or empty
    text is scored on its empty set of words. Without usable labels every
    probability is 0. Other columns of ``docs`` are not used.
    """
    categories = labels.select("doc_id", (1 - F.col("quality")).cast("double").alias("low_quality"), F.col("toxic").cast("double").alias("toxic"))
    chain = ClassifierChain().fit(training_documents(docs, categories))
    scored = chain.transform(docs.select("doc_id", distinct_words(F.col("text")).alias("words")))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= THRESHOLD).alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
