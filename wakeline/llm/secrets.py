"""Secrets in texts: patterns first, then decoded candidates whose structure confirms them."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.reports import read_table

#: Kinds in the order in which spans that start together are listed.
PATTERN_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("token", "ssh", "der")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Candidates for decoding: dotted URL-safe parts, hexadecimal, base64. Base64 may be wrapped over
# lines, which may be indented or end in a written-out \\n, as in YAML and JSON files. The letter
# of such an escape is not part of the line after it.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*", re.ASCII)
_HEX_KEY = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
_WRAP = r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
_LINE_END = re.compile(_WRAP)
_BASE64 = re.compile(rf"(?:(?<!\\)|(?![nrt]))[A-Za-z0-9+/]{{40,}}(?:{_WRAP}[A-Za-z0-9+/]+)*", re.ASCII)
_PADDING = re.compile(rf"(?:(?:{_WRAP})?=){{0,2}}")
#: How keys start in base64: a DER sequence, a short length, and OpenSSH's name for its format.
_KEY_STARTS = ("M", "AAAA", "b3BlbnNzaC1r")
#: Fields of a public key by type; other types have two at least.
_SSH_FIELDS = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ecdsa-sha2-nistp256": 3, b"ecdsa-sha2-nistp384": 3, b"ecdsa-sha2-nistp521": 3}

_SSH_TYPES = (b"ssh-", b"ecdsa-sha2-")
_OPENSSH = b"openssh-key-v1\0"

Span = tuple[int, int, int]


def is_signed_token(candidate: str) -> bool:
    """Three dotted parts, the first of which decodes to a JSON header naming an algorithm."""
    head = candidate.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _der_items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """``(tag, start, end)`` of the items that fill ``data[at:end]`` exactly, or None."""
    items = []
    while at < end:
        if at + 2 > end:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            size, at = int.from_bytes(data[at : at + n]), at + n
        if at + size > end:
            return None
        items.append((tag, at, at + size))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """A sequence whose nested lengths all fit and that holds what keys hold: an
    integer version or an algorithm sequence, followed by key material."""
    if len(data) < 32 or data[0] != 0x30:
        return False
    outer = _der_items(data, 0, len(data))
    if not outer or len(outer) != 1:
        return False
    inner = _der_items(data, outer[0][1], outer[0][2])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _, _ in inner]
    for tag, start, end in inner:
        if tag == 0x30 and _der_items(data, start, end) is None:
            return False
    number_first = tags[0] == 0x02 and any(t in (0x02, 0x04, 0x30) for t in tags[1:])
    return number_first or (tags[0] == 0x30 and tags[1] == 0x03)


def der_length(data: bytes) -> int:
    """The length that a DER sequence states for itself, with its header; 0 if ``data`` starts with none."""
    if len(data) < 6 or data[0] != 0x30:
        return 0
    if data[1] < 0x80:
        return 2 + data[1]
    n = data[1] & 0x7F
    return 2 + n + int.from_bytes(data[2 : 2 + n]) if 1 <= n <= 4 else 0


def _ssh_fields(data: bytes, at: int, most: int) -> tuple[list[bytes], int]:
    """Up to ``most`` length-prefixed fields from ``at`` on, as far as they fit, and their end."""
    fields = []
    while at + 4 <= len(data) and len(fields) < most:
        end = at + 4 + int.from_bytes(data[at : at + 4])
        if end > len(data):
            break
        fields.append(data[at + 4 : end])
        at = end
    return fields, at


def ssh_key_length(data: bytes) -> int:
    """The length of the SSH key that ``data`` starts with, or 0.

    It is an OpenSSH private key, which counts even if it is cut off, or
    length-prefixed fields of which the first names a key type.
    """
    if data.startswith(_OPENSSH):
        head, at = _ssh_fields(data, len(_OPENSSH), 3)
        keys = int.from_bytes(data[at : at + 4])
        fields, end = _ssh_fields(data, at + 4, keys + 1)
        return end if len(head) == 3 and len(fields) == keys + 1 else len(data)
    fields, end = _ssh_fields(data, 0, 8)
    if len(fields) < 2 or not fields[0].startswith(_SSH_TYPES):
        return 0
    return end if end == len(data) or len(fields) >= _SSH_FIELDS.get(fields[0], 2) else 0


def find_key(data: bytes) -> tuple[int, int] | None:
    """``(length, kind)`` of the key that ``data`` starts with. What follows it does not matter."""
    if length := ssh_key_length(data):
        return length, len(PATTERN_KINDS) + 1
    length = der_length(data)
    return (length, len(PATTERN_KINDS) + 2) if length <= len(data) and is_der_key(data[:length]) else None


def _hex_keys(text: str) -> Iterator[Span]:
    for m in _HEX_KEY.finditer(text):
        if key := find_key(bytes.fromhex(m[0])):
            yield m.start(), m.start() + 2 * key[0], key[1]


def _key_in_base64(body: str, at: int) -> tuple[int, int] | None:
    """``(characters, kind)`` of the key at ``at``. Of a DER sequence, only the stated length is decoded."""
    if not body.startswith(_KEY_STARTS, at):
        return None
    # Lines of zero bytes start like a length, too. Only a type's name makes the rest worth decoding.
    if body[at] == "A" and not base64.b64decode(body[at : at + min(20, (len(body) - at) // 4 * 4)])[4:].startswith(_SSH_TYPES):
        return None
    end = len(body)
    if body[at] == "M":
        end = at + _base64_size(der_length(base64.b64decode(body[at : at + 8])) if at + 8 <= end else 0)
        if not at < end <= len(body):
            return None
    part = body[at : end - ((end - at) % 4 == 1)]
    key = find_key(base64.b64decode(part + "=" * (-len(part) % 4)))
    return key and (_base64_size(key[0]), key[1])


def _base64_size(length: int) -> int:
    """Characters that hold so many bytes, without padding."""
    return -(-4 * length // 3)


def _base64_keys(text: str) -> Iterator[Span]:
    """Keys that start with a line of a candidate and end where their own lengths say."""
    for m in _BASE64.finditer(text):
        breaks = [e.span() for e in _LINE_END.finditer(text, m.start(), m.end())]
        starts, ends = [m.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), m.end()]
        body = "".join(text[a:b] for a, b in zip(starts, ends))
        at = free = 0
        for k, (start, end) in enumerate(zip(starts, ends)):
            if at >= free and (key := _key_in_base64(body, at)):
                free, last, left = at + key[0], k, key[0]
                while left > ends[last] - starts[last]:
                    left -= ends[last] - starts[last]
                    last += 1
                stop = starts[last] + left
                yield start, _PADDING.match(text, stop).end() if key[0] % 4 else stop, key[1]
            at += end - start


def find_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of every secret, by start and then kind; ends exclusive, in code points."""
    spans: list[Span] = []
    if _ASSIGN_HINT.search(text):
        # Short values are dropped after matching, so that they still use up their text.
        spans += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    spans += [(m.start(), m.end(), len(PATTERN_KINDS)) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    spans += [*_hex_keys(text), *_base64_keys(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def redact(text: str) -> str:
    """``text`` with each secret, overlapping ones joined, replaced by ``[secret]``."""
    out, at = [], 0
    for start, end, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: Column) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in a text; empty for a null text."""
    names = PATTERN_KINDS + STRUCTURE_KINDS

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = (find_spans(t.as_py() or "") for t in texts)
        return pa.array([[{"kind": names[k], "start": s, "end": e} for s, e, k in row] for row in found], _SPANS_TYPE)

    return spans(text)


def redacted(text: Column) -> Column:
    """The text without its secrets; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t) for t in (x.as_py() for x in texts)], pa.string())

    return clean(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets counted by pattern, a digest of the pattern matches, and every span."""
    docs = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    by_pattern = F.filter("found", lambda x: x["kind"].isin(*PATTERN_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return docs.select(
        "doc_id", *map(count, PATTERN_KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed("found").alias("spans")
    )
