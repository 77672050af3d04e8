"""Linear text classifiers trained on the labelled documents."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import let
from wakeline.session import ScratchTables

#: Labelled documents that a classifier is fitted on, in expectation.
TRAINING_DOCUMENTS = 20_000
#: Words that a classifier looks at: those that tell its classes apart best.
VOCABULARY = 2_000
_SHARE = 2**30


def distinct_words(text: Column) -> Column:
    """The different runs of letters of a text in lower case, and their different
    first four letters with a star, so that unseen endings of a known stem count.
    None for a null text."""
    whole = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), ""))
    stems = lambda ws: F.array_distinct(F.transform(ws, lambda w: F.concat(F.substring(w, 1, 4), F.lit("*"))))
    return let(whole, lambda ws: F.concat(ws, stems(ws)))


def training_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", size: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """The key, ``words`` and label columns of about ``size`` labelled documents, or all if there are fewer.

    Documents are chosen by a hash of their key, so a rerun takes the same ones.
    Labels with a null key match nothing. The rows are written once, as fitting
    reads them several times.
    """
    total = max(labels.count(), 1)
    chosen = F.pmod(F.xxhash64(F.lit("train"), F.col(key)), F.lit(_SHARE)) < int(_SHARE * min(1.0, size / total))
    # The sample's size bounds the broadcast side.
    found = docs.select(key, text).join(F.broadcast(labels.where(chosen)), key)
    found = found.withColumn("words", distinct_words(F.col(text))).drop(text)
    return ScratchTables(docs.sparkSession, "training").write(found, "documents")


def telling_words(rows: DataFrame, label: str, classes: int, size: int = VOCABULARY) -> list[str]:
    """The words whose documents are spread over the classes least like all documents (largest chi-square term)."""
    is_class = [(F.col(label) == k).cast("double") for k in range(classes)]
    totals = rows.agg(*[F.sum(c) for c in is_class]).first()
    n = sum(totals)
    counts = rows.select(label, F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"c{k}") for k, c in enumerate(is_class)])
    expected = [F.col("n") * (max(t, 1.0) / n) for t in totals]
    terms = [F.pow(F.col(f"c{k}") - e, 2) / e for k, e in enumerate(expected)]
    best = counts.where("n > 1").orderBy(F.greatest(*terms, F.lit(0.0)).desc(), "word").limit(size)
    return [r["word"] for r in best.select("word").collect()] or ["-"]


class WordClassifier:
    """Logistic regression on the presence of telling words, and on given number columns."""

    def __init__(self, vocabulary: list[str], numbers: tuple[str, ...], model: LogisticRegressionModel | None = None) -> None:
        self.numbers, self.model = numbers, model
        self.vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="_words", binary=True)

    @classmethod
    def fit(cls, rows: DataFrame, label: str, classes: int = 2, numbers: tuple[str, ...] = ()) -> WordClassifier:
        """Train on ``rows`` with ``words``, a ``label`` from 0 to ``classes`` - 1 and the number columns."""
        untrained = cls(telling_words(rows, label, classes), numbers)
        regression = LogisticRegression(
            featuresCol="_inputs", labelCol=label, regParam=1e-3, standardization=False, maxIter=25,
            family="multinomial" if classes > 2 else "binomial",
            predictionCol="_prediction", rawPredictionCol="_raw", probabilityCol="_probability",
        )
        untrained.model = regression.fit(untrained._inputs(rows))
        return untrained

    def _inputs(self, rows: DataFrame) -> DataFrame:
        rows = self.vectors.transform(rows)
        if self.numbers:
            rows = VectorAssembler(inputCols=["_words", *self.numbers], outputCol="_inputs").transform(rows)
        else:
            rows = rows.withColumn("_inputs", F.col("_words"))
        # The names of all words in the column's metadata would burden every later plan.
        return rows.withColumn("_inputs", F.col("_inputs").alias("_inputs", metadata={})).drop("_words")

    def transform(self, rows: DataFrame, to: str) -> DataFrame:
        """Add ``to``, the array of class probabilities."""
        scored = self.model.transform(self._inputs(rows))
        return scored.withColumn(to, vector_to_array("_probability")).drop("_inputs", "_raw", "_probability", "_prediction")
