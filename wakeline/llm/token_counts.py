"""Token counts of documents, kept in a cache of content digests."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import checkpoint_dir
from wakeline.sources.reports import read_table

CONTEXT_TOKENS = 1024
#: Characters handed to the tokenizer at once; a longer text goes alone.
BATCH_CHARS = 250_000


@lru_cache(maxsize=4)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _counts(definition: str, texts: list[str]) -> list[int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    tokenizer, counts, batch, chars = _tokenizer(definition), [], [], 0
    for text in texts:
        if batch and chars + len(text) > BATCH_CHARS:
            counts += [len(e) for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            batch, chars = [], 0
        batch.append(text)
        chars += len(text)
    return counts + [len(e) for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]


def encode_contents(contents: DataFrame, definition: str) -> DataFrame:
    """``(digest, n_tokens)`` for each row of ``(digest, content)``."""
    shared = contents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return contents.select("digest", "content").mapInArrow(encode, "digest binary, n_tokens long")


class TokenCountCache:
    """A table of ``(tokenizer, digest, n_tokens)`` under ``path``, appended to only.

    A content is stored once for each tokenizer definition; a changed definition
    has another digest, so counts of an older version are never reused. Every
    addition has a folder of its own, so that several runs can add at once.
    """

    def __init__(self, spark: SparkSession, path: str, definition: str) -> None:
        self.spark, self.path, self.definition = spark, path, definition
        self.version = hashlib.sha256(definition.encode()).hexdigest()

    def stored(self) -> DataFrame:
        """``(digest, n_tokens)`` of this tokenizer; each digest once, also if two runs added it at once."""
        schema = "digest binary, n_tokens long, addition string, tokenizer string"
        target = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not target.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(target):
            return self.spark.createDataFrame([], "digest binary, n_tokens long")
        found = self.spark.read.schema(schema).parquet(self.path)
        return found.where(F.col("tokenizer") == self.version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def add_missing(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> None:
        """Encode each content of ``docs`` that has no count yet, once, and append the counts.

        Digests choose one row to encode for each missing content, so only the
        texts of ``docs`` move, and they move once.
        """
        rows = docs.select(_row(key, text).alias("row"), _digest(text).alias("digest"))
        missing = rows.groupBy("digest").agg(F.min("row").alias("row")).join(self.stored().select("digest"), "digest", "left_anti")
        texts = docs.select(_row(key, text).alias("row"), F.coalesce(text, F.lit("")).alias("content"))
        counts = encode_contents(texts.join(missing.hint("shuffle_hash"), "row"), self.definition)
        # Rows equal in key and text reach the tokenizer together and are stored once.
        counts = counts.dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(self.version))
        counts.write.partitionBy("tokenizer").parquet(f"{self.path}/addition={uuid.uuid4().hex}")

    def count(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """``docs`` with ``n_tokens``, from the cache after adding what it lacks."""
        self.add_missing(docs, text, key)
        # Dealt anew after it is grouped, so that Spark can split the join at a text with many copies.
        counted = docs.withColumn("_digest", _digest(text)).join(
            self.stored().hint("rebalance").select(F.col("digest").alias("_digest"), F.col("n_tokens").alias("_n_tokens")), "_digest"
        )
        return counted.drop("_digest", "n_tokens").withColumnRenamed("_n_tokens", "n_tokens")


def _digest(text: str):
    # The tokenizer does not normalise its input, so equal counts are only
    # certain for equal bytes; a null text is an empty one.
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _row(key: str, text: str):
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("content"))


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON definition. The file is small and read on the driver, which ships it to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window.

    Counts are kept in the shared folder, where later runs find them.
    """
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    cache = TokenCountCache(spark, f"{checkpoint_dir(spark).rstrip('/')}/token-counts", definition)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"))
    counted = cache.count(docs)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
