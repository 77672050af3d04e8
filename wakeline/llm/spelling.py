"""Spelling variants of a corpus's words: each rare form led back to the common one.

Letters are hashed to a few symbols, which makes every word's one-edit neighbourhood
small enough to write out in full. A word meets the words whose reduced form lies in
its reduced neighbourhood; an edit of the original is an edit, or none, of the reduced
form, so no near word is missed. The original strings then decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import ScratchTables

#: Runs of Latin letters, A to Z in lower case already.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Words are letter runs of at least this length and number of occurrences.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A near word is a word's form when it is at least this many times as frequent.
RATIO = 5
SYMBOLS = 8
#: Bits of the filter that tells most keys no word has. Its size is fixed; with very many words it lets more keys pass.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 32_768  # of one bitmap that Spark aggregates
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 150_000

# An odd base for polynomial keys modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_P, _INVERSE = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of all texts of a task, added up before they leave it."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) >= COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: every run of Latin letters with its occurrences, A to Z in lower case."""
    return docs.select(F.col(text)).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: str, symbols: int = SYMBOLS) -> np.ndarray:
    """The word's letters hashed to the numbers from 1 to ``symbols``."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return ((letters * _P) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def _parts(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base, and the keys of a reduced word's beginnings; the last is that of the word."""
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(word), _P)]), dtype=np.uint64)
    return powers, np.concatenate([[np.uint64(0)], np.cumsum(word * powers[:-1], dtype=np.uint64)])


def neighbourhood(word: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """The keys of all words at most one edit from a reduced word, some of them repeated.

    Keys are polynomials of the symbols, so each edit costs one step whatever the length.
    """
    powers, before = _parts(word)
    key, behind = before[-1], before[-1] - before
    every = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    deleted = before[:-1] + behind[1:] * _INVERSE
    replaced = key + (every - word) * powers[:-1]
    inserted = before + every * powers + behind * _P
    return np.concatenate([[key], deleted, replaced.ravel(), inserted.ravel()])


def _own_keys(symbols: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([_parts(reduced(w, symbols))[1][-1] for w in batch.column("word").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.view(np.int64))], ["word", "n", "key"])

    return keys


def _key_filter(keyed: DataFrame) -> np.ndarray:
    """One bit for each key that a word has, by the last bits of the key; ``FILTER_BITS`` in all."""
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1) + 1
    maps = keyed.groupBy(F.bitmap_bucket_number(bit).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        bits[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _asked_keys(symbols: int, known):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each word and key of its reduced neighbourhood that passes the filter."""
        bits = known.value
        for batch in batches:
            found = []
            for word in batch.column("word").to_pylist():
                around = neighbourhood(reduced(word, symbols), symbols)
                bit = around & np.uint64(FILTER_BITS - 1)
                found.append(np.unique(around[(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]))
            at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            every = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("word").take(at), batch.column("n").take(at), pa.array(every)], ["word", "n", "key"])

    return keys


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of words one inserted, deleted or replaced letter apart.

    Each pair comes in both directions. ``words`` has a row ``(word, n)`` for each word.
    """
    words, schema = words.select("word", "n"), "word string, n long, key long"
    keyed = words.mapInArrow(_own_keys(symbols), schema)
    known = words.sparkSession.sparkContext.broadcast(_key_filter(keyed))
    asked = words.mapInArrow(_asked_keys(symbols, known), schema)
    others = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return asked.join(others, "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO, symbols: int = SYMBOLS
) -> DataFrame:
    """Every word of a corpus with the more common word it is a variant of.

    Words are runs of Latin letters of at least ``min_length`` letters and ``min_count``
    occurrences. Returns one row per word: ``word``, ``form`` (of the words one edit away
    the most frequent, ties by code points, if ``ratio`` times as frequent; else null),
    ``root`` (the last word reached from form to form; the word itself without one), ``n``
    (occurrences), ``n_near`` (words one edit away) and ``form_n``. Null and empty texts
    have no words; other columns are ignored.
    """
    scratch = ScratchTables(docs.sparkSession, "spelling")
    words = word_counts(docs, text).where((F.col("n") >= min_count) & (F.length("word") >= min_length))
    words = scratch.write(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    forms = scratch.write(forms, "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    found = forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def _roots(steps: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Follow ``(word, root)`` to the end of each chain, twice as far in every pass.

    Chains end, as each word is several times as frequent as the one before it.
    """
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(following, "root", "left")
        longer = scratch.write(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps
