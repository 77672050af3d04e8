"""Toxicity, domain mixing and the corpus pipeline on documents made up for these tests."""

import random

import pytest

import corpus_pipeline
from wakeline.llm import mixing, toxicity

SCHEMA = "doc_id long, text string, source string, n_chars long, copies string, col string, text_hash string"
WORDS = {"good": "river garden window letter morning summer", "poor": "click buy cheap deal winner", "toxic": "vile scum filth hateful"}


def made_up(kind, seed):
    """A text of common words and some that only its kind has."""
    rng = random.Random(seed)
    common = "the and of with from under over near after before".split()
    return " ".join(rng.choice(WORDS[kind].split() if rng.random() < 0.3 else common) + str(rng.randint(0, 99)) * (rng.random() < 0.5) for _ in range(90))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with 120 documents, of which two in three are labelled, and odd rows at the end."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    kinds = ["good", "poor", "good", "toxic"] * 30
    rows = [(i, made_up(kind, i), "s", 0, "x", "y", "z") for i, kind in enumerate(kinds)]
    rows += [(120, None, None, None, None, None, None), (121, "", "s", 0, "x", "y", "z"), (122, rows[0][1], "s", 0, "x", "y", "z")]
    labels = [(i, int(kind == "good"), int(kind == "toxic")) for i, kind in enumerate(kinds) if i % 3]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxicity_of_unlabelled_documents(spark, corpus):
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, corpus).collect()}
    assert len(found) == 123
    unlabelled = [i for i in range(120) if i % 3 == 0]
    assert sum(found[i].toxic == (i % 4 == 3) for i in unlabelled) >= 0.95 * len(unlabelled)
    assert not found[120].toxic and not found[121].toxic


def test_mixing_rates_reach_the_targets(spark, corpus):
    rows = mixing.document_mixing_rates(spark, corpus).collect()
    total = sum(r.n_tokens for r in rows)
    assert len(rows) == 123 and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    for name, share in mixing.TARGETS.items():
        assert sum(r.rate * r.n_tokens * r[f"p_{name}"] for r in rows) == pytest.approx(share * total, rel=0.01)


def test_pipeline_stages_keep_columns_of_any_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 20 or doc_id > 119")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        following = stage(spark, docs, corpus)
        assert following.columns == docs.columns
        docs = following.persist()
        ids[name] = {r.doc_id for r in docs.collect()}
    assert ids["quality rules"] == {*range(20), 122}
    assert ids["near duplicates"] == ids["secrets"] == set(range(20))
    assert ids["mixing"] <= set(range(20))
    assert all((r.copies, r.col, r.text_hash) == ("x", "y", "z") for r in docs.collect())
