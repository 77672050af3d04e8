"""Length buckets and token-budget batches for training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.sources.reports import read_table

BUCKETS = 24
#: Padded tokens in a batch; a longer document is a batch of its own.
BATCH_TOKENS = 131_072
#: Lengths within this relative width share a histogram bin, so the histogram has
#: at most a few thousand bins whatever the documents are.
BINS_PER_DOUBLING = 128
#: Documents numbered together within a bucket.
BLOCK = 4096


def length_bin(length: Column) -> Column:
    """A bin number that rises with the length; lengths up to 128 have bins of their own."""
    fine = F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")) * BINS_PER_DOUBLING)
    return F.when(length <= BINS_PER_DOUBLING, length).otherwise(fine).cast("int")


def optimal_boundaries(longest: np.ndarray, count: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding in total.

    Takes the bins of a histogram in ascending order: the longest length, the
    number of documents and their tokens. ``best[j]`` is the least padding of the
    first ``j`` bins; each pass allows one more bucket.
    """
    n = len(longest)
    if not n:
        return []
    counts, sums = (np.concatenate([[0], np.cumsum(x, dtype=np.float64)]) for x in (count, tokens))
    best, cuts = np.where(np.arange(n + 1) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, n)):
        following, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        following[0] = 0
        for j in range(1, n + 1):
            padding = best[:j] + longest[j - 1] * (counts[j] - counts[:j]) - (sums[j] - sums[:j])
            cut[j] = int(padding.argmin())
            following[j] = padding[cut[j]]
        best = following
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(longest[j - 1]))
            j = cut[j]
    return sorted(bounds)


def pack(
    docs: DataFrame, length: Column, key: str = "doc_id", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Assign every document to a bucket of similar lengths and to a batch inside it.

    Returns one row per input row: the key, ``length``, ``bucket`` (from 0),
    ``padded_length`` (the bucket's longest document), ``batch`` and ``slot`` (its
    place in the batch). A batch holds as many documents as fit the budget at the
    padded length, at least one; only the last batch of a bucket may hold fewer.

    A null length counts as 0, and such documents are packed too. Documents are
    numbered in the order of a hash of the key; keys may be null or repeated.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(length, F.lit(0)).cast("bigint").alias("length"))
    bins = rows.groupBy(length_bin(F.col("length")).alias("bin")).agg(
        F.max("length").alias("longest"), F.count(F.lit(1)).alias("n"), F.sum("length").alias("tokens")
    )
    histogram = sorted(bins.collect(), key=lambda r: r["longest"])
    column = lambda name: np.array([r[name] for r in histogram], dtype=np.int64)
    bounds = optimal_boundaries(column("longest"), column("n"), column("tokens"), buckets)
    place = np.searchsorted(bounds, column("longest"))
    sizes = np.bincount(place, column("n"), minlength=len(bounds)) if bounds else []
    plan = [(i, b, max(1, batch_tokens // max(b, 1)), max(1, int(s) // BLOCK)) for i, (b, s) in enumerate(zip(bounds, sizes))]
    # One row for each bucket: small by the number of buckets.
    table = docs.sparkSession.createDataFrame(plan, "bucket int, padded_length long, capacity long, blocks long")
    bucket = F.array_position(F.transform(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b >= F.col("length")), True)
    spread = F.xxhash64("key", "length")
    placed = rows.withColumn("bucket", (bucket - 1).cast("int")).join(F.broadcast(table), "bucket")
    placed = placed.withColumn("block", F.pmod(spread, F.col("blocks")))
    blocks = placed.groupBy("bucket", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("bucket").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("bucket", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("bucket", "block").orderBy(spread, "key")
    numbered = placed.withColumn("n", F.row_number().over(inside) - 1).join(blocks, ["bucket", "block"])
    number = F.col("offset") + F.col("n")
    return numbered.select(
        F.col("key").alias(key), "length", "bucket", "padded_length",
        F.floor(number / F.col("capacity")).cast("bigint").alias("batch"),
        (number % F.col("capacity")).cast("int").alias("slot"),
    )


def byte_length(text: str = "text") -> Column:
    """Tokens of a byte-level model: the text's length in UTF-8."""
    return F.octet_length(F.coalesce(F.col(text), F.lit("")))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets and batches of every document for a byte-level model."""
    return pack(read_table(spark, folder, "documents"), byte_length())
