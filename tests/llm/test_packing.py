"""Packing: round trips of the token ids, and how full the sequences get."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridlake.llm import packing
from gridlake.llm.packing import LocalSearch, pack_lengths, pack_pieces, token_pieces

SCHEMA = "doc_id long, text string, length string, offset int"


def made_texts():
    """Made-up texts: empty, blank, control strings, other scripts, and long ones."""
    pick = random.Random(4)
    words = ["river", "Éa", "it's", "  ", "\n\n", "42", "<|endoftext|>", "...", "日本", "  x"]
    return ["", None, " ", "a"] + [" ".join(pick.choices(words, k=n)) for n in (1, 3, 20, 50, 90, 300, 31, 7, 64) * 4]


def test_sequences_give_back_every_document(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "b", None, None)] * 2, SCHEMA)
    rows = pack_pieces(token_pieces(docs, capacity=64, with_ids=True), capacity=64).collect()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and (r.piece == 0 or r.length == 64)
        pieces[r.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        parts = sorted(pieces[doc_id])
        ids = [i for _, _, part in parts for i in part]
        assert ids == reader.encode(text or "", add_special_tokens=False).ids + [0]
        assert [s for _, s, _ in parts] == [sum(len(p[2]) for p in parts[:k]) for k in range(len(parts))]
    assert len(pieces[None]) == 2
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_empty_table(spark):
    assert pack_pieces(token_pieces(spark.createDataFrame([], SCHEMA))).collect() == []


def fewest_bins(lengths, capacity):
    """Smallest number of bins, by trying all subsets for the bin of the first piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    return 1 + min(fewest_bins([x for k, x in enumerate(rest) if k not in taken], capacity)
                   for n in range(len(rest) + 1) for taken in combinations(range(len(rest)), n)
                   if first + sum(rest[k] for k in taken) <= capacity)


def test_small_cases_are_close_to_the_optimum():
    pick = random.Random(9)
    extra = 0
    for _ in range(60):
        lengths = [pick.randint(3, 25) for _ in range(7)]
        bins = pack_lengths(lengths, 30)
        assert sorted(k for b in bins for k in b) == list(range(7))
        assert all(sum(lengths[k] for k in b) <= 30 for b in bins)
        extra += len(bins) - fewest_bins(lengths, 30)
    assert extra <= 1


def test_search_empties_a_bin_by_exchanges():
    # Bins of 12, 12 and 8 tokens with room for 16 each: all 32 tokens fit in two bins.
    lengths = [7, 5, 9, 3, 4, 4]
    assert len(LocalSearch(lengths, 16, [[0, 1], [2, 3], [4, 5]]).run()) == 2


@pytest.mark.parametrize("group", [50, 20_000])
def test_many_pieces_leave_little_space(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    pick = random.Random(2)
    lengths = [min(2048, int(pick.lognormvariate(6.3, 1)) + 1) for _ in range(3000)]
    packed = pack_pieces(spark.createDataFrame([(n,) for n in lengths], "length long"))
    assert packed.select("sequence_id").distinct().count() <= sum(lengths) / 2048 * (1.03 if group == 50 else 1.003) + 1
    assert packed.count() == 3000
