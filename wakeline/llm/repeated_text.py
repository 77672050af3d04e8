"""Exact removal of long passages that occur more than once in a corpus.

Strings of 200 bytes are grouped by an anchor and compared by 64-bit hashes; no
suffixes are sorted. The anchor is chosen by content, the 27 bytes with the smallest
name in the string, so equal strings have equal anchors at the same distance from
their starts. About one position in 80 is an anchor, and only anchors are shuffled
to find the passages that could repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import ScratchTables
from wakeline.sources.reports import read_table

LENGTH = 200
#: Bytes named by three rounds of triples.
SAMPLE_BYTES = 27
_STARTS = LENGTH - SAMPLE_BYTES + 1
#: Strings compared together: neighbours that all hold the same ``LENGTH - BLOCK + 1`` bytes.
BLOCK = 16
_CORE = LENGTH - BLOCK + 1
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _triples(names: np.ndarray, apart: int) -> np.ndarray:
    """Names for the triples of names that lie ``apart`` from each other."""
    n = len(names) - 2 * apart
    x = names[:n] * _A + names[apart : apart + n] * _B + names[2 * apart :] * _C
    return (x ^ (x >> np.uint64(31))) * _A


def short_names(data: np.ndarray) -> np.ndarray:
    """A 64-bit name for the 27 bytes from each position: triples of triples of triples."""
    names = data.astype(np.uint64) + np.uint64(1)
    for apart in (1, 3, 9):
        names = _triples(names, apart)
    return names


def _least(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive names, for each start."""
    covered = 1
    while 2 * covered <= width:
        names = np.minimum(names[:-covered], names[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(names[: len(names) - rest], names[rest:])


def sampled_runs(names: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, end, anchor)`` for runs of strings in which the smallest name first stands at ``anchor``."""
    least = _least(names, _STARTS)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    for start, end, name in zip(starts.tolist(), [*starts[1:].tolist(), len(least)], least[starts]):
        places = (names[start : end + _STARTS - 1] == name).nonzero()[0] + start
        for anchor in places.tolist():
            following = min(end, anchor + 1)
            yield start, following, anchor
            start = following
            if start == end:
                break


def text_runs(data: bytes) -> list[tuple[int, int, int, int, int]]:
    """``(start, n, anchor, sample, content)`` for runs of strings with one sampled position.

    ``anchor`` is that position, ``sample`` names its bytes and ``content`` all
    bytes of the run's strings. The anchor depends on a string's bytes alone, so
    equal strings lie at equal distances from equal samples.
    """
    if len(data) < LENGTH:
        return []
    names = short_names(np.frombuffer(data, np.uint8))
    return [
        (s, e - s, a, int(names[a].view(np.int64)), xxhash.xxh3_64_intdigest(data[s : e + LENGTH - 1], a - s) - 2**63)
        for s, e, a in sampled_runs(names)
    ]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "start", "n", "anchor", "sample", "content"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if runs := text_runs((text.as_py() or "").encode()):
                columns = [[row] * len(runs), *zip(*runs)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def run_blocks(data: bytes, start: int, n: int, anchor: int) -> Iterator[tuple[int, int, int, int, bytes, bytes]]:
    """``(lag, core, nearest, farthest, before, after)`` for each block of strings of a run.

    A block's strings start ``nearest`` to ``farthest`` bytes before its core, which
    all of them contain; the core starts ``lag`` bytes before the anchor. ``core``
    names its bytes and lag, ``before`` and ``after`` are the bytes around it.
    """
    for lag in range((anchor - start - n + 1) // BLOCK * BLOCK, anchor - start + 1, BLOCK):
        core = anchor - lag
        nearest, farthest = max(0, core - start - n + 1), min(BLOCK - 1, core - start)
        name = xxhash.xxh3_64_intdigest(data[core : core + _CORE], lag) - 2**63
        yield lag, name, nearest, farthest, data[core - farthest : core], data[core + _CORE : core + LENGTH - nearest]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of the listed runs of a text."""
    names = ["sample", "content", "lag", "core", "nearest", "farthest", "before", "after"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    for batch in batches:
        for text, runs in zip(batch.column(0), batch.column(1).to_pylist()):
            data = text.as_py().encode()
            rows = [(r["sample"], r["content"], *block) for r in runs for block in run_blocks(data, r["start"], r["n"], r["anchor"])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _repeated_parts(blocks: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``(sample, content, near, far)``: the strings of each content, by their distance
    from the anchor, that another content holds too.

    Blocks that are equal as a whole are repeated without a look inside. Only
    blocks that share their core with a different one, at the edges of common
    passages, are told apart string by string.
    """
    kind = F.xxhash64("core", "nearest", "farthest", "before", "after")
    blocks = scratch.write(blocks.withColumn("kind", kind), "blocks")
    kinds = blocks.groupBy("sample", "core", "kind", "lag", "nearest", "farthest", "before", "after")
    kinds = scratch.write(kinds.agg(F.min("content").alias("content"), F.max("content").alias("last")), "kinds")
    whole = kinds.where("content < last").select("sample", "kind")
    whole = blocks.join(whole, ["sample", "kind"]).select(
        "sample", "content", (F.col("lag") + F.col("nearest")).alias("near"), (F.col("lag") + F.col("farthest")).alias("far")
    )
    mixed = kinds.groupBy("sample", "core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("sample", "core")
    each = kinds.join(mixed, ["sample", "core"]).withColumn("j", F.explode(F.sequence("nearest", "farthest")))
    before = F.substring("before", F.col("farthest") - F.col("j") + 1, F.col("j"))
    after = F.substring("after", F.lit(1), BLOCK - 1 - F.col("j"))
    strings = each.select(
        "sample", F.xxhash64("core", "j", before, after).alias("name"), "kind", "content",
        (F.col("content") == F.col("last")).alias("single"), (F.col("lag") + F.col("j")).alias("near"),
    )
    strings = scratch.write(strings, "strings")
    again = strings.groupBy("sample", "name").agg(F.min("kind").alias("_a"), F.max("kind").alias("_b")).where("_a < _b")
    single = strings.where("single").join(again.select("sample", "name"), ["sample", "name"])
    return whole.unionByName(single.select("sample", "content", "near", F.col("near").alias("far")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's repeated strings to spans and cut them out."""
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            data, spans = (text.as_py() or "").encode(), []
            for start, end in sorted((r["start"], r["end"] + LENGTH - 1) for r in ranges or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            kept, at = [], 0
            for start, end in spans:
                kept.append(data[at:start])
                at = end
            left = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
        columns = zip(*out) if out else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), *[pa.array(c, t) for c, t in zip(columns, types)]],
            ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
        )


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a 200-byte string which also starts anywhere else.

    Strings are judged on the input, within and across documents, as UTF-8; they
    never cross documents. Returns one row per input row: the key, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` of the remaining bytes
    and ``kept_text``, in which a character cut in two is left out.

    1. Strings are grouped in runs that share a sampled position. A run whose bytes
       occur again is repeated as a whole, without looking inside.
    2. Where runs differ but share the sampled bytes, one run of each content is
       looked into, first by blocks of strings, then string by string.

    A null text counts as empty. Keys may be null; rows equal in key and text are
    repeats of each other, as any copies are.
    """
    scratch = ScratchTables(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    runs = texts.select("row", "text").mapInArrow(_runs, "row long, start int, n int, anchor int, sample long, content long")
    runs = scratch.write(runs, "runs")
    shared = runs.groupBy("sample").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("sample")
    runs = scratch.write(runs.join(shared, "sample"), "shared-runs")
    scratch.discard("runs")

    contents = runs.groupBy("sample", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "n", "anchor")).alias("first")
    )
    contents = scratch.write(contents, "contents")
    differing = contents.groupBy("sample").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("sample")
    examined = contents.join(differing, "sample").select("first.*", "sample", "content")
    examined = examined.groupBy("row").agg(F.collect_list(F.struct("start", "n", "anchor", "sample", "content")).alias("runs"))
    found = texts.select("row", "text").join(examined.hint("shuffle_hash"), "row").select("text", "runs")
    blocks = found.mapInArrow(
        _blocks, "sample long, content long, lag int, core long, nearest int, farthest int, before binary, after binary"
    )
    parts = _repeated_parts(blocks, scratch)
    parts = parts.groupBy("sample", "content").agg(F.collect_list(F.struct("near", "far")).alias("parts"))

    span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    whole = runs.join(contents.where("times > 1").select("sample", "content"), ["sample", "content"])
    whole = whole.select("row", F.array(span(F.col("start"), F.col("start") + F.col("n"))).alias("spans"))
    partly = runs.join(contents.where("times = 1").select("sample", "content"), ["sample", "content"]).join(parts, ["sample", "content"])
    inside = F.transform("parts", lambda p: span(F.col("anchor") - p["far"], F.col("anchor") - p["near"] + 1))
    partly = partly.select("row", inside.alias("spans"))
    ranges = whole.unionByName(partly).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("ranges"))
    ranges = scratch.write(ranges, "ranges")
    scratch.discard("blocks", "kinds", "strings", "shared-runs", "contents")
    cut = texts.join(ranges, "row", "left").select("key", "text", "ranges")
    kind = docs.schema[key].dataType.simpleString()
    cut = cut.mapInArrow(_cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return cut.withColumnRenamed("key", key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return remove_repeated_text(read_table(spark, folder, "documents")).drop("kept_text")
