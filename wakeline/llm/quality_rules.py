"""Rule-based quality filter with a corpus-wide line count per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.words import let, shingles, words
from wakeline.session import ScratchTables
from wakeline.sources.reports import read_table

#: A line is boilerplate of its host when more different documents than this hold it,
#: and more than this share of the host's different texts.
MAX_LINE_DOCUMENTS = 20
MAX_LINE_SHARE = 0.01
#: A document counts as one with its near copies when common lines make up more than
#: this share of it. Two such documents have over half of all their text in common.
COPIED = 2 / 3
#: A document is depleted when less than this share of its non-blank characters is left.
MIN_LEFT = 0.5
MIN_WORDS = 50
SYMBOL = "[#*$%&|<>]"
MAX_REPEATED_PERCENT = 50


def repeated_words(parts: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more.

    Where any run repeats, runs are sorted by hash with their positions; equal
    neighbours are repeats, and overlapping runs count each word once.
    """

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3)))),
            F.lit(0),
            lambda total, x: total + x,
        )

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(F.sort_array(placed), repeats))

    def repeats(s: Column) -> Column:
        twice = F.filter(
            s,
            lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"])),
        )
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    return let(parts, lambda w: F.when(F.size(w) < 4, F.lit(0)).otherwise(let(shingles(w, 3), counted)))


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case and outer blanks."""
    return F.xxhash64(F.lower(F.trim(line)))


def text_lines(text: Column) -> Column:
    """``(hash, chars)`` of each line of a text that is not blank."""
    line = lambda x: F.struct(line_hash(x).alias("hash"), F.length(F.trim(x)).alias("chars"))
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line), lambda x: x["chars"] > 0)


def base_measures(text: Column) -> Column:
    """Word, symbol and repetition counts of one text, as a struct."""

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.when(text.rlike(SYMBOL), F.length(F.regexp_replace(text, f"[^{SYMBOL[1:]}+", ""))).otherwise(0).cast("bigint").alias("n_symbols"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
        )

    return let(words(text), measures)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    full = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(full, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def line_counts(lines: DataFrame, limit: int) -> DataFrame:
    """``(host, hash, n)`` of the lines that more than ``limit`` different documents of a host hold.

    ``lines`` has ``host``, ``hash`` and ``content``, which is equal for texts that count as one document.
    """
    once = lines.select("host", "hash", "content").distinct()
    return once.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)


def boilerplate(lines: DataFrame, scratch: ScratchTables, limit: int, share: float) -> DataFrame:
    """``(_row, hash)`` of the lines to remove from each document.

    ``lines`` has ``_row``, ``host``, ``content`` (a hash of the whole text), ``hash``
    and ``part`` (the line's share of the text), and for each document one row
    without a hash, which counts the host's texts.

    Lines are counted twice. The first count takes each different text as a
    document. If 30 near copies of an article are among them, all its lines are
    common. So the second count names a text that consists mostly of common lines
    by the least hash among its other common lines. Near copies nearly all have
    the same, and count about once. Texts with enough lines of their own still
    count one by one, so the lines they share are boilerplate however many stand together.
    """
    counts = scratch.write(line_counts(lines, limit), "line-counts")
    least = counts.where("hash is null").select("host", F.greatest(F.lit(limit), F.col("n") * share).alias("least"))
    common = scratch.write(counts.where("hash is not null").join(least, "host").where("n > least").select("host", "hash"), "common-lines")
    held = lines.join(common, ["host", "hash"]).groupBy("_row", "host", "content")
    held = scratch.write(held.agg(F.sum("part").alias("part"), F.sort_array(F.collect_set("hash")).alias("hashes")), "held-lines")
    first, second = F.get("hashes", F.lit(0)), F.get("hashes", F.lit(1))
    other = F.coalesce(F.when(F.col("hash") == first, second).otherwise(first), F.lit(0))
    held = held.select("*", F.explode("hashes").alias("hash"))
    held = held.select("_row", "host", "hash", F.when(F.col("part") > COPIED, other).otherwise(F.col("content")).alias("content"))
    found = scratch.write(line_counts(held, limit).join(least, "host").where("n > least").select("host", "hash"), "boilerplate")
    return held.join(found, ["host", "hash"]).select("_row", "hash")


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    key: str = "doc_id",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    max_line_share: float = MAX_LINE_SHARE,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """Judge every document and remove the boilerplate lines of its host.

    Returns one row per input row: the input columns but the text under ``doc``,
    ``clean_text`` (the text without the removed lines), the base measures, ``n_lines_removed``,
    ``chars_left``, ``base_failed`` and ``kept``. A document fails the base rules
    with fewer than 50 words, or when over half of its words lie in repeated
    three-word runs. It is depleted, and not kept, when the removed lines held
    more than half of its characters. Copies and near copies of a text count about
    once, so a text is not judged by how often it was copied.

    A null text counts as empty and is not kept. A null host is a host of its
    own. Rows equal in key, host and text are judged alike, each keeping its own
    row; keys may be null or repeated. Input columns of any name are safe, as
    they travel inside ``doc``.
    """
    row_key = F.xxhash64(F.col(key), F.col(host), F.col(text))
    judged = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"),
        F.col(text).alias("_text"),
        row_key.alias("_row"),
        F.col(host).alias("_host"),
        base_measures(F.col(text)).alias("_m"),
        duplicate_lines(F.col(text)).alias("n_dup_lines"),
        text_lines(F.col(text)).alias("_lines"),
    )
    size = lambda xs: F.aggregate(xs, F.lit(0), lambda total, x: total + x["chars"])
    part = lambda xs, total: F.transform(xs, lambda x: F.struct(x["hash"].alias("hash"), (x["chars"] / total).alias("part")))
    parts = lambda xs: let(size(xs), lambda total: part(xs, total))
    whole = F.array(F.struct(F.lit(None).cast("bigint").alias("hash"), F.lit(0.0).alias("part")))
    lines = docs.select(
        row_key.alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit("")).alias("host"),
        F.xxhash64(F.col(text)).alias("content"),
        F.inline(F.concat(let(F.array_distinct(text_lines(F.col(text))), parts), whole)),
    )
    scratch = ScratchTables(docs.sparkSession, "quality-rules")
    removed = boilerplate(lines, scratch, max_line_documents, max_line_share).groupBy("_row").agg(F.collect_set("hash").alias("_removed"))
    joined = judged.join(removed, "_row", "left").withColumn("_removed", F.coalesce("_removed", F.array().cast("array<bigint>")))
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("bigint"), lambda s, x: s + x["chars"])
    left = F.filter("_lines", lambda x: ~F.array_contains(F.col("_removed"), x["hash"]))
    joined = joined.withColumns({"n_lines_removed": (F.size("_lines") - F.size(left)).cast("bigint"), "chars_left": total(left)})
    failed = (F.col("_m.n_words") < MIN_WORDS) | (
        100 * F.col("_m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_m.n_words")
    )
    return joined.select(
        "doc",
        _without_lines(F.col("_text"), F.col("_removed")).alias("clean_text"),
        "_m.*",
        "n_dup_lines",
        "n_lines_removed",
        "chars_left",
        failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(F.col("chars_left") >= min_left * total("_lines")).alias("kept"),
    )


def _without_lines(text: Column, removed: Column) -> Column:
    gone = lambda x: F.array_contains(removed, line_hash(x))
    return F.when(F.size(removed) == 0, text).otherwise(F.array_join(F.filter(F.split(text, "\n"), lambda x: ~gone(x)), "\n"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"))
    return judged.select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines_removed", "chars_left",
    )
