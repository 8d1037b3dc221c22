"""The similarity join against all pairs of small sets."""

from __future__ import annotations

import random

import pytest

from gridlake.llm import similarity_join
from gridlake.llm.similarity_join import candidate_links, similarity_groups, without_near_copies

SCHEMA = "doc_id long, text string, node string, root long"


def expected_groups(rows, width, percent):
    def ngrams(text):
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = [ngrams(r[1]) for r in rows]
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and root[j] < root[i]:
                    root[i], changed = root[j], True
    first = {}
    for r, k in zip(rows, root):
        first[k] = min(first.get(k, r[0]), r[0])
    return sorted((r[0], len(s), first[k]) for r, s, k in zip(rows, sets, root))


def made_rows(seed, families=12, copies=7):
    """Made-up word sequences with copies that differ in a few words."""
    pick = random.Random(seed)
    vocabulary = [f"W{k}" for k in range(900)]
    common = pick.choices(vocabulary, k=40)
    texts = []
    for _ in range(families):
        base = common + pick.choices(vocabulary, k=pick.choice([2, 9, 30, 120, 400]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 3, 6])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", " \n", None, "one", "One", "one two", "one  two", "a b c d e f"] * 2
    pick.shuffle(texts)
    return [(k * 3, t, "x", 1) for k, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent,block", [(3, 90, 512), (5, 80, 512), (2, 60, 3)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    rows = made_rows(width)
    found = similarity_groups(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert sorted(map(tuple, found)) == expected_groups(rows, width, percent)


def test_shared_passage_makes_no_candidates(spark):
    """Made-up texts that have a passage in common, three of them copied with one change."""
    pick = random.Random(3)
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [passage + " " + " ".join(f"w{pick.randrange(10**6)}" for _ in range(140)) for _ in range(50)]
    texts += [f"{t} end" for t in texts[:3]]
    # Repeated rows take no places from the n-grams of their set.
    rows = [(k, t) for k, t in enumerate(texts)] * 3
    links = candidate_links(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 5, 80)
    assert links.count() == 3


def test_empty_table_and_missing_ids(spark):
    assert similarity_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c", None, None), (4, "a b c", None, None), (4, "a b c", None, None), (None, None, None, None)]
    found = similarity_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        ["(None, 1, 4)", "(4, 1, 4)", "(4, 1, 4)", "(None, 0, None)"])


def test_one_document_of_each_group_stays(spark):
    rows = made_rows(8)
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    kept = without_near_copies(docs, 5, 80)
    assert kept.columns == docs.columns
    firsts = {first for _, _, first in expected_groups(rows, 5, 80)}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(firsts)
