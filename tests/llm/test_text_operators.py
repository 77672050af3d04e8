"""Operators on documents, against brute force over small rows made up for these tests."""

import base64
import hashlib
import json
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import fingerprints, main_text, near_duplicates, packing, quality_rules, repeated_text, secrets, token_counts

SCHEMA = "doc_id long, text string, source string, doc string, _row string"


def documents(spark, texts):
    """Rows with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", None) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) + str(rng.randint(0, 99)) for _ in range(n))


def test_repeated_passages_match_brute_force(spark):
    shared = prose(1, 90)
    texts = [None, "", "short", shared, prose(2, 40) + shared + "é", shared[:230] + prose(3, 30), "ab" * 300, shared, prose(4, 80)]
    rows = {r.doc_id: r for r in repeated_text.remove_repeated_text(documents(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for key, d in enumerate(data):
        gone = {j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        left = bytes(b for i, b in enumerate(d) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        got = rows[key]
        assert (got.n_bytes, got.n_removed, got.n_spans) == (len(d), len(gone), spans)
        assert got.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_near_duplicates_match_brute_force(spark):
    base = prose(5, 120).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in (10, 50, 119)]
    texts = [None, " \t", "one two", "ONE two", " ".join(base), *near, " ".join(base).upper(), prose(6, 120), " ".join(base[:60])]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 4, 8: 4, 9: 9, 10: 10}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("shingles_per_task, small_node", [(near_duplicates.NODE_SHINGLES, 1000), (300, 1000), (near_duplicates.NODE_SHINGLES, 10)])
def test_loosely_linked_copies_match_brute_force(spark, monkeypatch, shingles_per_task, small_node):
    """Copies with so many edits that each is linked to few of the others."""
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", shingles_per_task)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    rng, base = random.Random(9), prose(9, 150).split()
    texts = []
    for k in range(120):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(2, 6)):
            words[at] = f"edit{k}"
        texts.append(" ".join(words))
    sets = [set(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    expected = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert 5 < len(set(expected)) < 100
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert packing.pack(none, packing.byte_length()).count() == 0
    assert fingerprints.fingerprint_with_edit(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0


def test_quality_rules(spark):
    line = "this line stands in many documents"
    texts = [None, "too short"] + [line + "\n" + prose(k, 80) for k in range(30)] + ["a b c d " * 30]
    rows = quality_rules.apply_quality_rules(documents(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.kept for r in rows] == [False, False] + [True] * 30 + [False]
    assert all(r.n_lines_removed == 1 and line not in r.clean_text for r in rows[2:32])
    assert rows[-1].n_repeat_words == 120


@pytest.mark.parametrize("changed", [None, 4])
def test_near_copies_do_not_make_each_other_boilerplate(spark, changed):
    """Each copy has another line changed, or all the same one. The banner, two lines long, stands in other texts too."""
    banner = ["welcome to this site", "all rights are reserved"]
    clean, copies = [prose(100 + k, 12) for k in range(8)], []
    for k in range(30):
        at = k % 8 if changed is None else changed
        copies.append("\n".join(banner + clean[:at] + [prose(200 + k, 12)] + clean[at + 1 :]))
    others = ["\n".join([*banner, prose(300 + k, 80)]) for k in range(30)]
    rows = quality_rules.apply_quality_rules(documents(spark, copies + others)).collect()
    assert all(r.kept and r.n_lines_removed == 2 and banner[0] not in r.clean_text for r in rows)


def test_boilerplate_is_a_share_of_the_source(spark):
    texts = ["\n".join(["seen now and then"] * (k < 25) + ["seen often"] * (k < 60) + [prose(k, 60)]) for k in range(3000)]
    rows = quality_rules.apply_quality_rules(documents(spark, texts)).where("n_lines_removed > 0").collect()
    assert len(rows) == 60 and all(r.n_lines_removed == 1 for r in rows)


def test_secrets_need_structure():
    # Invented credentials.
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    token, lookalike = f"{header}.e30e30e30.c2lnbmVk", "abcdefghij.e30e30e30.c2lnbmVk"
    key = bytes([0x30, 70, 0x02, 1, 0, 0x02, 65]) + bytes(range(65))
    text = f"{lookalike} {token} {base64.b64encode(key).decode()} password = 'short' token: abcdefghijkl"
    names = secrets.PATTERN_KINDS + secrets.STRUCTURE_KINDS
    assert [names[k] for _, _, k in secrets.find_spans(text)] == ["token", "der", "assign"]
    assert secrets.redact("é token: abcdefghijkl.") == "é [secret]"


def test_keys_are_found_however_they_are_wrapped():
    # Invented keys: a DER sequence of two numbers, and SSH fields.
    field = lambda x: len(x).to_bytes(4) + x
    der = bytes([0x30, 0x81, 155, 0x02, 1, 0, 0x02, 0x81, 149]) + bytes(range(149))
    public = field(b"ssh-ed25519") + field(bytes(range(32)))
    private = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(public) + field(bytes(range(90)))
    for key in (der, der[:2] + bytes([154]) + der[3:8] + bytes([148]) + der[9:-1], public, private):
        padded = base64.b64encode(key).decode()
        for body in (padded, padded.rstrip("=")):
            for width in (64, 70, 1000):
                lines = [body[i : i + width] for i in range(0, len(body), width)]
                for wrap in ("\n", "\r\n", "\\n", "\\r\\n", "\n    "):
                    for after in ("", "Thanks", "-----END PRIVATE KEY-----"):
                        text = "-----BEGIN PRIVATE KEY-----" + wrap + wrap.join(lines) + wrap + after
                        assert secrets.redact(text) == f"-----BEGIN PRIVATE KEY-----{wrap}[secret]{wrap}{after}", text
    digest = hashlib.sha1(b"x").hexdigest().upper()
    assert secrets.redact(f"{digest}\n{base64.b64encode(der).decode()}") == f"{digest}\n[secret]"
    assert secrets.find_spans(base64.b64encode(der[:-30]).decode()) == []


def test_lines_of_zero_bytes_take_little_time():
    lines = "\n".join(["A" * 76] * 20_000)
    start = time.process_time()
    assert not [s for s in secrets.find_spans(lines) if s[2] > 2]
    assert time.process_time() - start < 20


def test_fingerprints_estimate_resemblance(spark):
    a, b = prose(7, 900), prose(8, 900)
    rows = fingerprints.fingerprint_with_edit(documents(spark, [a, a, b, None])).orderBy("doc_id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[0].near_next == 1.0 and rows[1].near_next < 0.05
    assert abs(rows[1].near_edited - 1 / 3) < 0.12
    edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
    assert rows[1].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_buckets_have_least_padding_and_batches_fit(spark):
    lengths = np.array([1, 2, 3, 10, 11, 50])
    assert packing.optimal_boundaries(lengths, np.ones(6), lengths, 3) == [3, 11, 50]
    docs = documents(spark, ["x" * n for n in (5, 5, 6, 90, 100, 300)] + [None])
    rows = packing.pack(docs, packing.byte_length(), buckets=3, batch_tokens=200).collect()
    assert len(rows) == 7 and len({(r.bucket, r.batch, r.slot) for r in rows}) == 7
    assert all(r.length <= r.padded_length and r.slot < max(1, 200 // max(r.padded_length, 1)) for r in rows)


def test_main_text_leaves_out_the_surroundings():
    page = "<nav>Menu</nav><div class=ad>Buy</div><article><h1>T &amp; t</h1><p>Some  long\ntext here.<p>Of.</article><footer>f</footer>"
    assert main_text.extract(page) == "T & t Some long text here. Of."
    assert main_text.extract("") == ""
    assert main_text.extract("<p>Only &lt;text") == "Only <text"


def test_main_text_keeps_whole_pages_without_an_article_element():
    a, b, c, d = (prose(k, 200)[:n] for k, n in enumerate((420, 500, 480, 300)))
    title = f"<h1>Title</h1><p>{a}</p><p>{b}</p><p>{c}</p><p>{d}</p>"
    assert main_text.extract(title) == " ".join(["Title", a, b, c, d])
    inline = f"<p><b>{a[:50]}</b>{a[50:90]}<i>{a[90:120]}</i>{a[120:200]}<a>{a[200:220]}</a>{a[220:]}</p><p>{b}</p><p>{c}</p><p>{d}</p>"
    assert main_text.extract(inline) == " ".join([a, b, c, d])
    links = "<ul>" + "<li><a href=x>Link</a></li>" * 8 + "</ul>"
    framed = f"{links}<div><h1>Title</h1><span>By A</span></div><div><p>{a}</p><p>{b}</p><p>{c}</p><p>End.</p></div>{links}"
    assert main_text.extract(framed) == " ".join(["Title By A", a, b, c, "End."])


def test_main_text_looks_into_marked_wrappers():
    text, side = prose(1, 60), "<div class=sidebar>Links</div>"
    for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
        assert main_text.extract(f'<p>Top</p><div class="content has-sidebar"><div class="no-menu">{inner}</div>{side}</div>').removeprefix("Top ") == text
    replies = f"<div id=comments><article>{prose(2, 90)}</article></div>"
    assert main_text.extract(f"<div><p>{text}</p></div>{replies}") == text


def test_main_text_judges_blocks_by_what_they_hold():
    a, b, c = (prose(k, 40) for k in range(3))
    builder = "".join(f'<div class="elementor-widget elementor-widget-text"><p>{t}</p></div>' for t in (a, b, c))
    assert main_text.extract(f"<div>{builder}</div>") == " ".join([a, b, c])
    links = '<div class="widget"><a href=x>One link</a> <a href=y>Another</a></div>'
    assert main_text.extract(f"<main>{builder}{links}</main>") == " ".join([a, b, c])
    for beside in ("related-posts", "sidebar", "comments"):
        card = f'<div class="{beside}"><article><p>{c}</p></article></div>'
        assert main_text.extract(f"<main><p>{a}</p><p>{b}</p>{card}</main>") == f"{a} {b}"
    reply = f'<article class="comment">{c}</article>'
    assert main_text.extract(f'<article class="post comments-open tag-promo"><p>{a}</p><p>{b}</p>{reply}</article>') == f"{a} {b}"


def test_main_text_keeps_sibling_articles_but_not_teasers():
    long, short = prose(1, 200), prose(2, 12)
    teaser = "<article><h3><a href=x>Read all about it here</a></h3><p>More about it.</p></article>"
    assert main_text.extract(f"<article><p>{long}</p></article><article><p>{short}</p></article>{teaser}") == f"{long} {short}"


def test_main_text_takes_time_in_proportion_to_unclosed_tags():
    start = time.process_time()
    assert main_text.extract("<b>x</i>" * 100_000).startswith("xxx")
    assert time.process_time() - start < 20


def test_token_counts_are_found_by_later_runs(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "byte_bpe_50k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    monkeypatch.setattr(token_counts, "checkpoint_dir", lambda spark: str(tmp_path / "shared"))
    documents(spark, ["a b c", "a b c", "a", None]).write.parquet(str(tmp_path / "documents.parquet"))
    encode, encoded = token_counts.encode_contents, []
    monkeypatch.setattr(token_counts, "encode_contents", lambda rows, definition: encoded.append(rows.count()) or encode(rows, definition))
    for _ in range(2):
        rows = token_counts.document_token_counts(spark, str(tmp_path)).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {0: 3, 1: 3, 2: 1, 3: 0}
    assert encoded == [3, 0]
