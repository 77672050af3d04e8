"""Document fingerprints: the smallest shingle hashes of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.words import let, shingles, words
from wakeline.sources.reports import read_table

#: Hashes kept in a fingerprint: likeness is estimated within about 0.03 (one standard error).
SIZE = 256
SHINGLE_WORDS = 5
#: Hashes are 48 bits wide.
HASH_BITS = 48


def bottom_hashes(text: Column, size: int = SIZE, n: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, ascending; none for a null or blank text."""
    smallest = F.slice(F.array_distinct(F.sort_array(shingles(words(text), n))), 1, size)
    return F.transform(smallest, lambda h: F.shiftright(h, 64 - HASH_BITS) + F.lit(2 ** (HASH_BITS - 1)))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together, from their sketches alone."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    largest = F.element_at(sketch, -1).cast("double") / F.lit(float(2**HASH_BITS))
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / largest)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the two texts' shingles that both have. Two texts without words are alike."""
    both = F.array_intersect(a, b)
    share = let(merged(a, b, size), lambda u: F.size(F.array_intersect(both, u)) / F.size(u))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(F.size(both) == 0, 0.0).otherwise(share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def encoded(sketch: Column) -> Column:
    """A sketch as text: base64 of its hashes, six bytes each."""
    digits = HASH_BITS // 4
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), digits, "0")), "")))


def previous_blocks(blocks: DataFrame) -> DataFrame:
    """``(block, previous)``: for each distinct block number the next smaller one, the largest for the smallest.

    Blocks are sorted in runs of 4,096 neighbours; only the runs themselves, one
    row for each million keys, are sorted together.
    """
    blocks = blocks.distinct().withColumn("run", F.shiftright("block", 12))
    inside = blocks.withColumn("before", F.lag("block").over(Window.partitionBy("run").orderBy("block")))
    runs = blocks.groupBy("run").agg(F.max("block").alias("last"))
    ordered = Window.orderBy("run")
    ring = F.coalesce(F.lag("last").over(ordered), F.last("last").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
    runs = runs.select("run", ring.alias("last_before"))
    return inside.join(runs, "run").select("block", F.coalesce("before", "last_before").alias("previous"))


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, text, next_text, block, guest)``: each text with that of the next key, the first one's for the last.

    Documents are sorted within blocks of 256 neighbouring keys. The first
    document of each block is also a guest, marked so, at the end of the block before.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.where("key is not null").withColumn("block", F.shiftright("key", 8))
    firsts = rows.groupBy("block").agg(F.min("key").alias("key")).join(previous_blocks(rows.select("block")), "block")
    guests = rows.select("key", "text").join(firsts.select("key", "previous"), "key")
    everyone = rows.withColumn("guest", F.lit(False)).unionByName(
        guests.select("key", "text", F.col("previous").alias("block"), F.lit(True).alias("guest"))
    )
    return everyone.withColumn("next_text", F.lead("text").over(_ring_order()))


def _ring_order():
    return Window.partitionBy("block").orderBy("guest", "key", F.xxhash64("text"))


def fingerprint_with_edit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    The last ``floor(n / 2)`` characters of a text are replaced by the first as
    many of the document with the next larger key (the first document follows the
    last). ``near_edited`` and ``near_next`` are the estimated resemblance to the
    edited copy and to the next document.

    A null text counts as empty. Among equal keys the order follows the text's
    hash. A document without a key has no next one: its copy is its first half
    alone, and ``near_next`` compares it with an empty text.
    """
    alone = docs.where(F.col(key).isNull()).select(
        F.lit(None).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.lit("").alias("next_text")
    )
    edited = lambda: F.concat(
        F.substring("text", F.lit(1), F.length("text") - F.floor(F.length("text") / 2).cast("int")),
        F.substring("next_text", F.lit(1), F.floor(F.length("text") / 2).cast("int")),
    )
    ringed = with_next_text(docs, key, text).withColumn("sketch", bottom_hashes(F.col("text")))
    ringed = ringed.withColumn("next_sketch", F.lead("sketch").over(_ring_order())).where("not guest").drop("block", "guest")
    alone = alone.withColumn("sketch", bottom_hashes(F.col("text"))).withColumn("next_sketch", F.array().cast("array<bigint>"))
    both = ringed.unionByName(alone).withColumn("edited", edited())
    both = both.select("*", bottom_hashes(F.col("edited")).alias("edited_sketch"))
    return both.select(
        F.col("key").alias(key),
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        encoded(F.col("sketch")).alias("fingerprint"),
        encoded(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, next to that of an edited copy."""
    return fingerprint_with_edit(read_table(spark, folder, "documents").select("doc_id", "text"))
