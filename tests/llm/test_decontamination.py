"""Benchmark phrases in made-up documents, against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from gridlake.llm import decontamination
from gridlake.llm.decontamination import find_benchmark_text, without_benchmark_text

DOCS, ITEMS = "doc_id long, text string, item_id string, hits int", "item_id long, text string, doc_id int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, phrase):
    doc, hits, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        width = min(phrase, len(item))
        for i in range(len(item) - width + 1 if width else 0):
            for k in range(len(doc) - width + 1):
                if doc[k:k + width] == item[i:i + width]:
                    hits.update(range(k, k + width))
                    found.add(str(item_id))
    return sorted(hits), sorted(found)


@pytest.mark.parametrize("block", [25, 500_000])
def test_phrases_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    pick = random.Random(block)
    vocabulary = ["the", "of", "And", "É", "x1"] * 3 + [f"w{k}" for k in range(30)]
    some = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choices(vocabulary, k=n))
    items = [(k, some(pick.choice([1, 2, 4, 5, 9, 20]))) for k in range(12)] + [(30, None), (31, "..."), (3, some(6))]
    texts = [None, "", "?!"] + [some(pick.randrange(40)) for _ in range(40)]
    texts += [f"{some(5)} {pick.choice(items[:12])[1]} {some(3)}".upper() for _ in range(20)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, texts[-1], None, None)], DOCS)
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items] + [(None, some(5), 0)], ITEMS)
    found = find_benchmark_text(docs, benchmark, phrase=4, slop=1).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[-1 if r.doc_id is None else r.doc_id]
        assert (r.n_words, (r.hits, r["items"])) == (len(words(text)), plain_search(text, items, 4))
    kept = without_benchmark_text(docs, benchmark.limit(0))
    assert kept.columns == docs.columns and kept.count() == len(texts) + 1


def test_words_put_in_between_are_a_near_match(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [item, "a one two x three four five y six seven z eight nine ten b",
             "one two x x three four x x five six seven eight nine ten", "ten nine eight seven six five four three two one"]
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], DOCS)
    rows = find_benchmark_text(docs, spark.createDataFrame([(7, item, 0)], ITEMS)).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items) for r in rows] == [(["7"], []), ([], ["7"]), ([], []), ([], [])]
    kept = without_benchmark_text(docs, spark.createDataFrame([(7, item, 0)], ITEMS))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", 0)], ITEMS)
    assert find_benchmark_text(docs, items).collect() == []
