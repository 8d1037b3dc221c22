"""Token totals after batches of changes, against a count of what is left."""

from __future__ import annotations

import os
from collections import Counter

from tokenizers import Tokenizer

from gridlake.llm.token_rollup import commit_batch, signed_counts, token_totals
from gridlake.llm.tokenizing import rank_file

SCHEMA = "source string, lang string, text string, sign int, tokenizer long"


def test_totals_follow_the_changes(spark, tmp_path):
    first = [("a", "en", "one two", 1), ("a", "en", "three", 1), ("b", None, "vier é", 1), (None, None, None, 1),
             ("c", "de", "gone soon", 1), ("a", "en", "three", 1), ("a", "en", "unsigned", None)]
    second = [("c", "de", "gone soon", -1), ("a", "en", "one two", -1), ("a", "en", "one two and more", 1)]
    version = {"v1": rank_file()}
    table = lambda rows: spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    for number, rows in [(0, second), (0, first), (1, second), (1, second), (2, [])]:
        commit_batch(table(rows), str(tmp_path), number, version)
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, tokens = Counter(), Counter()
    for source, lang, text, sign in first + second:
        documents[source, lang] += sign or 0
        tokens[source, lang] += (sign or 0) * len(reader.encode(text or "", add_special_tokens=False).ids)
    found = {(r.source, r.lang): (r.tokenizer, r.n_documents, r.n_tokens) for r in token_totals(spark, str(tmp_path)).collect()}
    assert found == {k: ("v1", n, tokens[k]) for k, n in documents.items() if n}
    assert signed_counts(table([]), version).collect() == []
