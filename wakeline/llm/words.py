"""Expressions over the words of a text, shared by the operators on documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are the runs between spaces and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shingles(parts: Column, n: int) -> Column:
    """A 64-bit hash for each run of ``n`` words, in order. A text of fewer words
    has one shingle, its whole sequence; a text without words has none."""
    return let(
        parts,
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
        .when(F.size(w) < n, F.array(F.xxhash64(F.array_join(w, " "))))
        .otherwise(
            F.transform(
                F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(1))),
                lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, n)]),
            )
        ),
    )
