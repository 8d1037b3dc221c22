"""Spelling variants of made-up vocabularies, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridlake.llm import spelling
from gridlake.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_variants(texts):
    counts = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {}
    for w, n in counts.items():
        around = sorted((-counts[v], v) for v in counts if one_edit(v, w))
        near[w] = len(around)
        if around and -around[0][0] >= 5 * n:
            forms[w] = around[0][1]
    def root(w):
        while w in forms:
            w = forms[w]
        return w
    return sorted((w, forms.get(w), root(w), n, near[w], counts[forms[w]] if w in forms else None) for w, n in counts.items())


@pytest.mark.parametrize("seed, letters, block", [(0, "ab", 20_000), (1, "abÀé", 20_000), (2, "ab", 7), (3, "abcdefgh", 20)])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, seed, letters, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    pick = random.Random(seed)
    words = ["".join(pick.choices(letters, k=pick.randrange(4, 11))) for _ in range(250)]
    words += [w[:k] + pick.choice(letters) + w[k + pick.randrange(2):] for w in words for k in [pick.randrange(len(w))]]
    text = [w for w in words for _ in range(pick.choice([1, 4, 5, 5, 6, 30, 200]))]
    texts = [None, "", "?!", "hyphen-ated", "Å" * 9 + " X×÷"] + [pick.choice([" ", "1", "-"]).join(text[k::40]).upper() if k % 9 == 0
                                                                else " ".join(text[k::40]) for k in range(40)]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, word int").repartition(3)
    assert sorted(map(tuple, spelling_variants(docs).collect())) == plain_variants(texts)


def test_chains_of_forms_lead_to_one_root(spark):
    made_up = [("colour", 3000), ("colou", 2), ("colours", 500), ("coloursa", 90), ("colourzsa", 15)]
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in made_up], "text string")
    rows = {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()}
    assert rows == {"colour": (None, "colour"), "colours": ("colour", "colour"), "coloursa": ("colours", "colour"), "colourzsa": ("coloursa", "colour")}


def test_empty_table_and_long_words(spark):
    docs = spark.createDataFrame([("x" * 30_000 + " " + "x" * 29_999 + "y",)] * 5, "text string")
    assert [(r.n, r.n_near) for r in spelling_variants(docs).collect()] == [(5, 1), (5, 1)]
    assert spelling_variants(docs.where("false")).collect() == []
