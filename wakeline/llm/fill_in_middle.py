"""Fill-in-the-middle training texts, assembled from sorted pieces of documents.

A text is cut in prefix, middle and suffix, which are put in another order, each
behind its marker, so that a model learns to write a middle between two given ends.
Texts travel as pieces of bounded size. One shuffle brings the pieces of a document
together in output order; from there on they are streamed, so no task holds a whole
output, and sorted again within the task to rebuild the original.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.reports import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The sections of each form in output order. A plain text stays as it is.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: The sections in the order of the original text.
_ORIGINAL = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
#: Percentage of documents that are transformed, and of those, that start with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20
#: Code points in a piece.
PIECE_CHARS = 1 << 16


def cut(key: object, text: str, seed: int = 1) -> tuple[str, int, int]:
    """``(form, start, end)`` of a text's middle, chosen by its key and the seed alone.

    Empty texts, and those that contain a marker, are plain; so are ``100 - TRANSFORMED``
    per cent of the others.
    """
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    one, other, whether, which = struct.unpack(">4I", digest[:16])
    start, end = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or whether % 100 >= TRANSFORMED or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", start, end
    return ("spm" if which % 100 < SUFFIX_FIRST else "psm"), start, end


def pieces(text: str, form: str, start: int, end: int, size: int = PIECE_CHARS) -> Iterator[bytes]:
    """The transformed text in order, in pieces; a marker opens the first piece of its section."""
    bounds = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, len(text))}
    for marker in ORDERS.get(form, ("",)):
        low, high = bounds.get(marker, (0, len(text)))
        yield (marker + text[low : min(low + size, high)]).encode()
        for at in range(low + size, high, size):
            yield text[at : min(at + size, high)].encode()


def _cut_up(seed: int, piece_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each piece, with the document's form and lengths beside it."""
        for batch in batches:
            rows, at = [], []
            for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("text").to_pylist())):
                text = text or ""
                form, start, end = cut(key, text, seed)
                sizes = (None, None) if form == "plain" else (start, end - start)
                for place, piece in enumerate(pieces(text, form, start, end, piece_chars)):
                    rows.append((place, piece, form, len(text), *sizes))
                    at.append(i)
            taken = pa.array(at, pa.int64())
            columns = [batch.column("key").take(taken), batch.column("content").take(taken)]
            types = [pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, _PIECE_NAMES)

    return emit


_PIECE_NAMES = ["key", "content", "place", "piece", "form", "n", "prefix_chars", "middle_chars"]
_PIECES = "content long, place long, piece binary, form string, n long, prefix_chars long, middle_chars long"
_FACTS = ["form", "n", "prefix_chars", "middle_chars"]
#: The row behind a document's last piece, which carries what is known of the whole output.
_LAST = 3


def _digest_outputs(keep_text: bool):
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each output piece by piece, and give every piece its section of the original.

        The section is read off the markers in the output. Rows equal in key and text
        have equal pieces, which follow each other; they are counted and used once.
        """
        current = place = digest = facts = None
        copies, section, kept = 0, 0, []

        def closing():
            text = b"".join(kept) if keep_text else None
            return (*current, _LAST, 0, None, digest.hexdigest(), copies, text, *facts)

        for batch in batches:
            out = []
            for key, content, at, piece, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, content) != current:
                    if current is not None:
                        out.append(closing())
                    current, place, digest, facts, copies, section, kept = (key, content), None, hashlib.sha256(), rest, 0, 0, []
                copies += at == 0
                if at == place:
                    continue
                place = at
                digest.update(piece)
                if keep_text:
                    kept.append(piece)
                if facts[0] != "plain" and piece[:3] in _ORIGINAL:
                    section, piece = _ORIGINAL[piece[:3]], piece[3:]
                out.append((*current, section, at, piece, None, None, None, *[None] * 4))
            yield _batch(out, batch.schema.field("key").type)
        if current is not None:
            yield _batch([closing()], batch.schema.field("key").type)

    return stream


_ORIGINAL_PIECES = (
    "content long, section int, place long, piece binary, output_sha256 string, copies long, output binary, "
    "form string, n long, prefix_chars long, middle_chars long"
)


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    types = [key, pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.binary()]
    types += [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    names = ["key", *[field.split()[0] for field in _ORIGINAL_PIECES.split(", ")]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 12, types)], names)


def _digest_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each rebuilt text piece by piece; one row for each copy of the document."""
    digest = hashlib.sha256()
    names = ["key", *_FACTS, "output_sha256", "restored_sha256", "output"]
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("key", "section", "piece", "output_sha256", "copies", "output", *_FACTS))
        for key, section, piece, output_sha256, copies, output, *facts in zip(*columns):
            if section < _LAST:
                digest.update(piece)
                continue
            text = None if output is None else output.decode()
            rows += [(key, *facts, output_sha256, digest.hexdigest(), text)] * copies
            digest = hashlib.sha256()
        types = [batch.schema.field("key").type, pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], names)


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, keep_text: bool = True, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Each document as a fill-in-the-middle text, with proof that the original can be rebuilt.

    Returns one row per input row: the key, ``form`` (``plain``, ``psm`` or ``spm``),
    ``n`` (code points of the text), ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output_sha256``, ``restored_sha256`` of the text rebuilt from output and
    form, and ``output``, the text itself. Without ``keep_text``, ``output`` is null and
    no task holds more of an output than one piece.

    A null text counts as empty. Keys may be null and may repeat; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("content"), F.col(text).alias("text"))
    cut_up = texts.mapInArrow(_cut_up(seed, piece_chars), f"key {kind}, {_PIECES}")
    outputs = cut_up.repartition("content").sortWithinPartitions("content", "key", "place")
    originals = outputs.mapInArrow(_digest_outputs(keep_text), f"key {kind}, {_ORIGINAL_PIECES}")
    # The pieces of a document are in one task already, so this sort shuffles nothing.
    originals = originals.sortWithinPartitions("content", "key", "section", "place")
    schema = f"key {kind}, form string, n long, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string, output string"
    return originals.mapInArrow(_digest_originals, schema).withColumnRenamed("key", key)


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is transformed, with digests of its output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"), keep_text=False)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
