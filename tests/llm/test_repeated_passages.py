"""Repeated passages in made-up documents, against a plain search."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridlake.llm import batches, name_filter, terms
from gridlake.llm.repeated_passages import read_words, window_hashes, without_repeated_passages


def plain_removal(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    found = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    for w in words:
        gone = {k for i in range(len(w) - width + 1) if found[tuple(w[i:i + width])] > 1 for k in range(i, i + width)}
        yield len(w), len(gone), " ".join(word for k, word in enumerate(w) if k not in gone)


def made_up_texts(pick):
    """Texts with shared passages of many lengths, long runs, copies and odd rows."""
    vocabulary = ["a", "b", "A", "é", "the"] + [f"w{k}" for k in range(pick.choice([3, 40, 4000]))]
    some = lambda n: pick.choices(vocabulary, k=n)
    shared = [some(pick.randrange(20, 90)) for _ in range(8)] + [["go"] * 50, ["tick", "tock"] * 30, some(35), some(34)]
    texts = [None, "", " \n\t", "one word", " ".join(shared[0][:34]), " ".join(shared[0][:34])]
    for _ in range(60):
        parts = [pick.choice(shared) if pick.random() < 0.4 else some(pick.randrange(60)) for _ in range(pick.randrange(1, 7))]
        texts.append(pick.choice([" ", "\n", "  "]).join(word for part in parts for word in part))
    return texts + texts[-4:] + [" ".join(some(30) + ["go"] * 3000 + some(30))]


@pytest.mark.parametrize("seed, bits", [(0, 2 ** 28), (1, 2 ** 28), (2, 1), (3, 2 ** 28), (4, 2 ** 28)])
def test_removal_equals_a_plain_search(spark, monkeypatch, seed, bits):
    monkeypatch.setattr(name_filter, "MOST_BITS", bits)
    texts = made_up_texts(random.Random(seed))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, places int").repartition(3)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(docs).collect()}
    assert [rows[k] for k in range(len(texts))] == list(plain_removal(texts, 35))
    assert any(0 < removed < count for count, removed, _ in rows.values())


def test_rows_without_id_or_repeated(spark):
    passage = " ".join(f"p{k}" for k in range(40))
    rows = [(None, passage), (7, f"x {passage} y"), (8, "short"), (8, "short"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in without_repeated_passages(docs).collect())
    assert kept == [(0, 40, ""), (7, 40, "x y"), (8, 0, "short"), (8, 0, "short"), (9, 0, "")]
    assert without_repeated_passages(docs.where("false")).count() == 0


def test_one_very_long_text(spark):
    text = " ".join(f"v{k}" for k in range(400_000))
    docs = spark.createDataFrame([(1, text), (2, " ".join(f"v{k}" for k in range(399_000, 399_050)))], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeated_passages(docs).select("doc_id", "n_removed").collect()} == {1: 50, 2: 50}


def test_window_hashes_are_equal_for_equal_words_only():
    _, words, _ = read_words([b"a b c d e f a b c d e g"])
    hashes = window_hashes(words, 5)
    assert hashes[0] == hashes[6] and len(np.unique(hashes)) == len(hashes) - 1


def test_chunks_hold_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    texts = ["x" * n for n in (3, 7, 1, 30, 0, 10, 4)] + [None, "ab"]
    parts = [c.column(0).to_pylist() for c in batches.bounded_chunks(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]))]
    assert sum(parts, []) == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= 10 for part in parts)


def test_hashes_of_stretches_tell_words_apart(monkeypatch):
    monkeypatch.setattr(terms, "SPAN_BYTES", 50)
    words = [f"{a}{b}" for a in ["", "a", "b", "ab", "é", "x" * 70] for b in range(300)] * 2
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    hashes = terms.span_hashes(np.frombuffer(" ".join(words).encode(), np.uint8), starts, ends)
    assert (hashes[:len(words) // 2] == hashes[len(words) // 2:]).all() and len(set(hashes.tolist())) == len(set(words))
