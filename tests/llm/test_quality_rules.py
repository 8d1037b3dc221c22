"""Quality measures against plain Python, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridlake.llm.quality_rules import apply_rules, judge_hosts, passing_documents

SCHEMA = "doc_id long, text string, source string, n_words string"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def made_texts():
    """Made-up texts with repeated words and lines, symbols, and odd white space."""
    pick = random.Random(3)
    parts = ["a", "b", "é", "日本", "x#", "|", "\n", "\n", "\t", "\x0b", " ", "\x1c", "<a>", "$$", "a b c\n", "😀"]
    texts = [None, "", " ", "\n\n", "a", "a a a", "a a a a"]
    return texts + [pick.choice(["", " "]).join(x + " " for x in pick.choices(parts, k=n)) for n in range(0, 180, 3)]


def test_measures_equal_plain_python(spark):
    texts = made_texts()
    rows = [(k, t, f"h{k % 3}" if k % 4 else None, "x") for k, t in enumerate(texts)]
    found = apply_rules(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        assert tuple(r)[1:7] == measures(texts[r.doc_id]), repr(texts[r.doc_id])


def test_small_hosts_are_shrunk_towards_all_hosts(spark):
    rows = [("bad", k < 90) for k in range(100)] + [("tiny", True)]
    rows += [(f"good{h}", k < 5 + h) for h in range(8) for k in range(100)]
    measured = spark.createDataFrame(rows, "site string, base_failed boolean").selectExpr(
        "*", "100 AS n_words", "0 AS n_symbols", "0 AS n_dup_lines", "1 AS n_lines")
    verdict = {r.host: r for r in judge_hosts(measured, "site").collect()}
    assert not verdict["bad"].host_kept and verdict["good3"].host_kept
    assert verdict["tiny"].shrunk_rate < 0.9 and verdict["tiny"].n_failed == 1


def hosts_of(spark, rows):
    """Verdicts on hosts, from (host, documents, failures)."""
    docs = spark.createDataFrame(rows, "site string, n int, bad int").selectExpr(
        "site", "bad", "explode(sequence(1, n)) AS k").selectExpr(
        "site", "k <= bad AS base_failed", "100 AS n_words", "0 AS n_symbols", "0 AS n_dup_lines", "1 AS n_lines")
    return {r.host: r for r in judge_hosts(docs, "site").collect()}


def test_one_document_says_little_about_its_host(spark):
    single = hosts_of(spark, [(f"h{k}", 1, int(k % 10 < 3)) for k in range(400)])
    assert all(r.host_kept and abs(r.shrunk_rate - 0.3) < 1e-3 for r in single.values())
    equal = hosts_of(spark, [(f"h{k}", 10, 2) for k in range(5)])
    assert all(abs(r.shrunk_rate - 0.2) < 1e-6 for r in equal.values())


def test_prior_equals_the_one_that_made_the_hosts(spark):
    # Failure rates are drawn from a beta distribution of mean 0.3 and weight 10.
    pick = random.Random(7)
    rows = []
    for k in range(3000):
        rate, n = pick.betavariate(3, 7), pick.choice([1, 3, 10, 40])
        rows.append((f"h{k}", n, sum(pick.random() < rate for _ in range(n))))
    found = hosts_of(spark, rows)
    for host, n, bad in rows[:200]:
        assert abs(found[host].shrunk_rate - (bad + 3) / (n + 10)) < 0.04


def test_good_documents_stay_whole(spark):
    good = " ".join(f"word{k}" for k in range(60))
    rows = [(1, good, "a", "x"), (1, good, "a", "x"), (None, good, None, None), (2, "short", "a", None), (3, None, "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = passing_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("length(text) > 99").collect()))
    assert apply_rules(docs.limit(0)).collect() == []
