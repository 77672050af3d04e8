"""Fill-in-the-middle texts over small rows made up for these tests."""

import hashlib

import pytest

from wakeline.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "æøå 😀 " * 40, "has <P> inside", "ends in <M", "> starts", "<", *[f"text {k} " * k for k in range(1, 60)]]


def expected(key, text):
    """The output by the plain rule, on the whole text at once."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, "<S>" + s + "<P>" + p + "<M>" + m
    return "psm", a, b - a, "<P>" + p + "<S>" + s + "<M>" + m


@pytest.mark.parametrize("piece_chars", [7, 1 << 16])
def test_outputs_and_rebuilt_texts_are_exact(spark, piece_chars):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "y", 0)] * 2 + [(None, "no key", None, 1), (3, "other", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, place int").repartition(5)
    made = fim.fill_in_middle(docs, piece_chars=piece_chars).collect()
    got = sorted((str(r.doc_id), r.form, r.prefix_chars, r.middle_chars, r.output) for r in made)
    want = sorted((str(k), *expected(k, t)) for k, t, *_ in rows)
    assert got == want
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    digests = {(r.output_sha256, r.restored_sha256, r.n) for r in made}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert digests == {(sha(expected(k, t)[3]), sha(t or ""), len(t or "")) for k, t, *_ in rows}


def test_texts_are_cut_in_small_pieces():
    parts = list(fim.pieces("abcdefghij", "psm", 5, 6, 4))
    assert parts == [b"<P>abcd", b"e", b"<S>ghij", b"<M>f"]
    assert list(fim.pieces("", "plain", 0, 0)) == [b""]


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(none, keep_text=False).count() == 0
