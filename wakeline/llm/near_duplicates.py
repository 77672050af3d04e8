"""Near-duplicate documents by a chosen-path similarity join."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from wakeline.operators.components import connected_components
from wakeline.session import ScratchTables
from wakeline.sources.reports import read_table

#: Documents are linked when they share at least this percentage of their shingles.
MIN_PERCENT = 80
SHINGLE_WORDS = 5
#: Independent trees. Two documents just at the limit miss each other at every
#: root with a probability of 0.2 to the power of this number.
TREES = 8
#: Minwise tokens in a signature; one byte of each is kept.
TOKENS = 128
#: Nodes up to this size are compared exhaustively, larger ones branch.
SMALL_NODE = 1000
#: Shingles of a small node that one task holds at once, 32 MB. The pairs of nodes with more are confirmed one by one.
NODE_SHINGLES = 4_000_000
#: Tokens that a branch is chosen by.
BRANCH_TOKENS = 4
#: Children that two documents just at the limit are expected to share, at least, for each
#: large node they share. Above 1, so that pairs are not lost level by level: at 80 %, 8
#: roots and 3 branches miss under 1 % of them after four levels and 2 % after any number.
SHARED_CHILDREN = 1.2
#: Candidates share as much of their signatures as the limit, less 4 standard errors.
SIGNATURE_SLACK = 0.15

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``n`` words, A to Z in lower case.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - n + 1, 1)
    total = np.full(runs, len(words) if len(words) < n else n, np.uint64)
    for k in range(min(n, len(words))):
        total = _mixed(total + hashes[k : k + runs])
    return np.unique(total)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders of all hashes, the first shingle's hash."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _MULTIPLIERS).min(axis=0), out=least)
    return _mixed(least)


def _features(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    trees = np.arange(TREES, dtype=np.uint64)
    for batch in batches:
        sizes, digests, roots, signatures = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py(), n)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            tokens = minwise_tokens(shingles) if len(shingles) else np.zeros(TOKENS, np.uint64)
            roots.append(_mixed(tokens[:TREES] + trees).view(np.int64))
            signatures.append((tokens >> np.uint64(56)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(roots, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "digest", "roots", "signature"],
        )


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


@F.arrow_udf(DoubleType())
def signature_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal tokens of two signatures."""
    return pa.array((_signatures(a) == _signatures(b)).mean(axis=1))


def sets_linked(min_percent: int):
    """A function of two full shingle sets, given as bytes: whether they share that percentage of their union."""

    def linked(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= min_percent * (len(x) + len(y) - common)

    @F.arrow_udf(BooleanType())
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([linked(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())

    return compare


def _alike_in_nodes(members: pa.ListArray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the candidate pairs with different labels inside each list of members."""
    node = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
    flat = members.flatten()
    labels = flat.field("label").to_numpy(zero_copy_only=False)
    signatures = _signatures(flat.field("signature")) if len(flat) else None
    for apart in range(1, len(labels)):
        near = np.flatnonzero(node[:-apart] == node[apart:])
        if not len(near):
            break
        near = near[labels[near] != labels[near + apart]]
        alike = np.concatenate([
            (signatures[part] == signatures[part + apart]).mean(axis=1) >= least
            for part in np.array_split(near, len(near) // 10_000 + 1)
        ])
        yield near[alike], near[alike] + apart


def _candidate_pairs(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The candidate pairs of each row's list of members."""
    for batch in batches:
        ids = batch.column("members").flatten().field("id").to_numpy(zero_copy_only=False)
        for x, y in _alike_in_nodes(batch.column("members"), least):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[x], ids[y])), pa.array(np.maximum(ids[x], ids[y]))], ["a", "b"])


def _unsettled_members(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Of each row's list, the members in any candidate pair: at most one row per member, however many pairs."""
    for batch in batches:
        members = batch.column("members")
        flat = members.flatten()
        paths = np.repeat(batch.column("path").to_numpy(zero_copy_only=False), members.value_lengths().to_numpy(zero_copy_only=False))
        open_ = np.zeros(len(flat), bool)
        for x, y in _alike_in_nodes(members, least):
            open_[x] = open_[y] = True
        kept = pa.array(np.flatnonzero(open_))
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths[open_]), flat.field("id").take(kept), flat.field("label").take(kept)], ["path", "id", "label"]
        )


def _links_in_nodes(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the full shingle sets of each row's members. One link is enough to join two labels."""
    for batch in batches:
        for members in batch.column("members"):
            flat = members.values
            ids, labels = (flat.field(name).to_numpy(zero_copy_only=False).copy() for name in ("id", "label"))
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in flat.field("shingles")]
            sizes = np.array([len(x) for x in sets])
            starts = np.cumsum(sizes) - sizes
            distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
            present = np.zeros(len(distinct), bool)
            links = []
            for k in range(len(ids) - 1):
                own = codes[starts[k] : starts[k] + sizes[k]]
                present[own] = True
                common = np.add.reduceat(present[codes[starts[k + 1] :]], starts[k + 1 :] - starts[k + 1], dtype=np.int64)
                present[own] = False
                linked = 100 * common >= min_percent * (sizes[k] + sizes[k + 1 :] - common)
                for other in np.flatnonzero(linked) + k + 1:
                    if labels[k] != labels[other]:
                        links.append((min(ids[k], ids[other]), max(ids[k], ids[other])))
                        labels[labels == labels[other]] = labels[k]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


@dataclass
class SimilarityJoin:
    """Finds the links that connect all similar texts. ``texts`` has ``id`` and ``text``."""

    texts: DataFrame
    scratch: ScratchTables
    shingle_words: int = SHINGLE_WORDS
    min_percent: int = MIN_PERCENT

    @property
    def min_signature(self) -> float:
        return self.min_percent / 100 - SIGNATURE_SLACK

    @property
    def branches(self) -> int:
        """Independent branches that each member of a large node follows."""
        return math.ceil(SHARED_CHILDREN / (self.min_percent / 100) ** BRANCH_TOKENS)

    def full_sets(self, ids: DataFrame, name: str) -> DataFrame:
        """The whole shingle set of each document of ``ids``, as bytes, and its size."""
        n = self.shingle_words

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [shingle_set(text.as_py(), n) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x.tobytes() for x in found], pa.binary()), pa.array(list(map(len, found)), pa.int64())],
                    ["id", "shingles", "n_shingles"],
                )

        wanted = self.texts.join(ids.distinct().hint("shuffle_hash"), "id").select("id", "text")
        return self.scratch.write(wanted.mapInArrow(sets, "id long, shingles binary, n_shingles long"), name)

    def confirmed(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
        ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
        full = self.full_sets(ids, f"{name}-sets")
        left = pairs.join(full.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        both = left.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        linked = both.where(sets_linked(self.min_percent)("of_a", "of_b"))
        links = self.scratch.write(linked.select("a", "b").distinct(), name)
        self.scratch.discard(f"{name}-sets")
        return links

    def links_of_small_nodes(self, few: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links that join the labels inside small nodes, and candidate pairs yet to confirm.

        Signatures first tell which members could have a partner of another label.
        Only those members' full sets are read and compared, inside the node, so
        what leaves a task grows with the members and not with their pairs. Nodes
        whose sets are too large for one task give candidate pairs instead.
        """
        scratch, least = self.scratch, self.min_signature
        nodes = few.groupBy("path").agg(F.collect_list(F.struct("id", "label", "signature")).alias("members"))
        unsettled = scratch.write(nodes.mapInArrow(partial(_unsettled_members, least=least), "path long, id long, label long"), "unsettled")
        full = self.full_sets(unsettled.select("id"), "node-sets")
        totals = unsettled.join(full.select("id", "n_shingles"), "id").groupBy("path").agg(F.sum("n_shingles").alias("total"))
        totals = scratch.write(totals, "node-totals")
        fitting = unsettled.join(totals.where(F.col("total") <= NODE_SHINGLES), "path").join(full, "id")
        fitting = fitting.groupBy("path").agg(F.collect_list(F.struct("id", "label", "shingles")).alias("members")).select("members")
        links = fitting.mapInArrow(partial(_links_in_nodes, min_percent=self.min_percent), "a long, b long").distinct()
        links = scratch.write(links, "node-links")
        heavy = few.join(totals.where(F.col("total") > NODE_SHINGLES).select("path"), "path").join(unsettled.select("path", "id"), ["path", "id"])
        heavy = heavy.groupBy("path").agg(F.collect_list(F.struct("id", "label", "signature")).alias("members")).select("members")
        pairs = scratch.write(heavy.mapInArrow(partial(_candidate_pairs, least=least), "a long, b long").distinct(), "candidates")
        scratch.discard("unsettled", "node-sets", "node-totals")
        return links, pairs

    def links(self, members: DataFrame) -> DataFrame:
        """Links ``(a, b)`` that connect all similar ``members`` (``id``, ``roots``, ``signature``).

        A member starts at one node per tree, named by a minwise token. First, each
        node's members are compared with its smallest id, which joins most groups of
        copies at the cost of one comparison each. Members linked so far share a
        label, and nodes with one label are done. Of the others, small nodes are
        compared exhaustively, across labels, by full sets. Large ones compare their members with
        one of another label. Then labels are renewed, and each member follows several
        branches, chosen by further tokens, until no large node has two labels.
        """
        scratch = self.scratch
        roots = members.select("id", F.explode("roots").alias("path"))
        nodes = roots.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).where("size > 1")
        nodes = scratch.write(nodes.select("path", "first"), "nodes")
        placed = roots.join(nodes, "path")
        signatures = members.select("id", "signature")
        firsts = signatures.select(F.col("id").alias("first"), F.col("signature").alias("of_first"))
        stars = placed.where("id != first").select("first", "id").distinct().join(signatures, "id").join(firsts, "first")
        stars = stars.where(signature_likeness("signature", "of_first") >= self.min_signature)
        stars = scratch.write(stars.select(F.col("first").alias("a"), F.col("id").alias("b")), "stars")
        links = self.confirmed(stars, "star-links")

        rows = scratch.write(_labelled(placed.select("path", "id").join(signatures, "id"), links), "level-0")
        tried = stars
        for level in itertools.count():
            mixed = scratch.write(_mixed_nodes(rows), f"mixed-{level}")
            sizes = mixed.agg(F.count(F.lit(1)), F.max("size")).first()
            if not sizes[0]:
                return links
            few = rows.join(mixed.where(F.col("size") <= SMALL_NODE), "path")
            many = rows.join(mixed.where(F.col("size") > SMALL_NODE), "path")
            joined, pairs = self.links_of_small_nodes(few)
            if sizes[1] > SMALL_NODE:
                pairs = pairs.unionByName(self._across_labels(many, rows)).distinct()
            pairs = scratch.write(pairs.join(tried, ["a", "b"], "left_anti"), f"checked-{level}")
            links = links.unionByName(joined).unionByName(self.confirmed(pairs, f"other-links-{level}"))
            if sizes[1] <= SMALL_NODE:
                return links
            tried = tried.unionByName(pairs)
            following = many.select(F.explode(F.array(*map(_branch, range(self.branches)))).alias("path"), "id", "signature")
            rows = scratch.write(_labelled(following, links), f"level-{level + 1}")
            scratch.discard(f"level-{level}", f"mixed-{level}")

    def _across_labels(self, many: DataFrame, rows: DataFrame) -> DataFrame:
        """Candidates of the members of large nodes with one member each: the smallest id of the node's smallest label."""
        pivots = many.groupBy("path").agg(F.min(F.struct("label", "id")).alias("pivot")).select("path", "pivot.*")
        pivots = pivots.join(rows.select("path", "id", F.col("signature").alias("of_pivot")), ["path", "id"])
        pivots = pivots.select("path", F.col("id").alias("pivot"), F.col("label").alias("pivot_label"), "of_pivot")
        others = many.join(pivots, "path").where("label != pivot_label")
        alike = others.where(signature_likeness("signature", "of_pivot") >= self.min_signature)
        return alike.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the label that members linked so far share."""
    labels = connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("label"))
    return rows.join(labels, "id", "left").select("path", "id", F.coalesce("label", "id").alias("label"), "signature")


def _branch(number: int) -> Column:
    """The child of a node on one of its branches, by tokens chosen at random for the node and the branch."""
    place = lambda k: F.pmod(F.xxhash64("path", F.lit(number * BRANCH_TOKENS + k)), F.lit(TOKENS)).cast("int") + 1
    return F.xxhash64("path", F.lit(number), *[F.substring("signature", place(k), F.lit(1)) for k in range(BRANCH_TOKENS)])


def _mixed_nodes(rows: DataFrame) -> DataFrame:
    """``(path, size)`` of the nodes whose members are not all known to belong together."""
    nodes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("_least"), F.max("label").alias("_most"))
    return nodes.where("_least < _most").select("path", "size")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Returns one row per input row: the key, ``n_shingles``, ``component_id`` (the
    smallest key of its group) and ``kept`` (it is that document). Texts with equal
    shingle sets are linked at once and compared as one.

    A null text, or one without words, is linked with nothing and kept. So is a
    document without a key, whose ``component_id`` is null. Rows that share a key
    are one document. Keys are whole numbers.
    """
    scratch = ScratchTables(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    features = texts.mapInArrow(partial(_features, n=shingle_words), "id long, n_shingles long, digest binary, roots array<long>, signature binary")
    features = scratch.write(features, "features")
    usable = features.where("n_shingles > 0 and id is not null")
    groups = scratch.write(usable.groupBy("digest").agg(F.min("id").alias("first")), "groups")
    same = usable.join(groups, "digest").where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    members = usable.join(groups.select(F.col("first").alias("id"), "digest"), ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
    members = scratch.write(members.select("id", "roots", "signature"), "members")
    links = SimilarityJoin(texts.where("id is not null"), scratch, shingle_words, min_percent).links(members)
    components = connected_components(links.unionByName(same), "a", "b")
    joined = features.select("id", "n_shingles").join(components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by runs of three words and a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, min_percent=85)
