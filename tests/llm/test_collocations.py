"""Phrases of made-up documents, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridlake.llm import name_filter
from gridlake.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, score string, a int"


def plain_collocations(rows, longest, least, reported):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    phrases = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    found = {}
    for (lang, words), a in phrases.items():
        around = [b for (other, longer), b in phrases.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 50 * a for b in around):
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:reported], 1))


@pytest.mark.parametrize("seed, longest, reported, bits", [(0, 3, 2000, 2 ** 28), (1, 3, 7, 2 ** 28), (2, 4, 2000, 2 ** 28), (3, 3, 2000, 1)])
def test_phrases_equal_plain_counting(spark, monkeypatch, seed, longest, reported, bits):
    monkeypatch.setattr(name_filter, "MOST_BITS", bits)
    pick = random.Random(seed)
    vocabulary = ["New", "york", "city", "of", "the", "É", "é", "x y", "\x1c"] * 2 + [f"w{k}" for k in range(60)]
    def text():
        return "".join(pick.choice(["New York City", "of the", pick.choice(vocabulary)]) + pick.choice([" ", " ", "\t", "  ", ", ", "\n"])
                       for _ in range(pick.randrange(120)))
    rows = [(k, text(), pick.choice(["en", "en", "de", None, ""]), "x", 0) for k in range(90)]
    rows += [(90, None, "en", None, None), (91, "", "fr", None, None), (92, " .,\n", None, None, None), *rows[:5], (None, "the " * 3000, "xx", None, None)]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), longest, 5, reported)
    expected = plain_collocations(rows, longest, 5, reported)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 10


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
