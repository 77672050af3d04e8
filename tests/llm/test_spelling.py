"""Spelling variants, against brute force over words made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from wakeline.llm import spelling


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


def made_up_counts(rng):
    bases = ["lantern", "lanterns", "æbleskive", "straße", "mississippi", "aaaaaaa", "b" * 300, "résumé", "abcdef"]
    counts = Counter()
    for base in bases:
        word, n = base, 4000
        while n >= 5:  # a chain of ever rarer variants
            counts[word] = n
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            n //= rng.choice([2, 5, 6])
    return counts


@pytest.mark.parametrize("symbols", [2, 8])
def test_matches_brute_force(spark, symbols):
    counts = made_up_counts(random.Random(4))
    texts = [" ".join([w.upper() if w.isascii() else w] * (n // 2)) + "-" + "\t1".join([w] * (n - n // 2)) for w, n in counts.items()]
    texts += [None, "", "short rarely", "seldomly " * 4]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = {tuple(r) for r in spelling.spelling_variants(docs, symbols=symbols).collect()}
    assert got == brute_force(words)
    assert any(form and form != root for _, form, root, *_ in got)


def test_reduced_neighbourhoods_are_complete():
    rng = random.Random(5)
    for _ in range(300):
        word = [rng.choice("abcdeé") for _ in range(rng.randint(1, 9))]
        other, at = list(word), rng.randrange(len(word))
        other[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        key = spelling.neighbourhood(spelling.reduced("".join(other)))[0]
        assert key in spelling.neighbourhood(spelling.reduced("".join(word)))
    assert len(set(spelling.neighbourhood(np.array([1, 2, 1], np.uint64), 2))) == 1 + 3 + 3 + 5


def test_an_empty_table_gives_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
