"""Group the spelling variants of a corpus's vocabulary.

Two words are near when one inserted, deleted or replaced character turns one into the other.
All near pairs of the vocabulary are found by dynamic programming over sorted lists:

1. *Lists.* If two words are near, they share the first or the last half of the shorter one.
   Words that share a half, and have a length that allows one edit, form a list. For last
   halves, all words of a list are written backwards.
2. *Scan.* In a sorted list, words with a common prefix are neighbours. A row of the edit
   matrix is worked out once for such a range, and reused for all its words up to the longest
   common prefix of each two neighbours. Only the three cells around the diagonal can be one
   edit or less. A range is skipped as soon as its prefix is more than one edit away.
3. *Groups.* Each word points to its most frequent near word, if that is much more frequent.
   Following these pointers leads to the root of the group.

Spark deals the lists out to tasks. A very long list is cut into blocks, each pair of which
meets in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import bounded_chunks
from gridlake.llm.storage import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent the usual form of a word must be.
FORM_FACTOR = 5
# Words of one task, about, and of one block of a very long list.
TASK_WORDS = 50_000
BLOCK_WORDS = 20_000
# Ranges that a scan follows at once.
SCAN_QUERIES = 20_000

WORD = re.compile("[a-zÀ-ÿ]+")


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """Words of at least ``least_length`` letters and their occurrences ``n`` in all texts, ASCII letters in lower case."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_chunks(batch):
                counts: Counter[str] = Counter()
                for text in part.column(0).cast(pa.binary()).to_pylist():
                    counts.update(WORD.findall((text or b"").lower().decode()))
                long = [word for word in counts if len(word) >= least_length]
                yield pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([counts[w] for w in long], pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(read, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def dealt_lists(words: DataFrame, least_length: int) -> DataFrame:
    """Every word in the lists where near words can be, with the ``task`` that scans the list.

    ``shorter`` is the length of the shorter word of a pair. A list of several blocks appears once
    for each pair of blocks; ``home`` tells where the ``block`` of the word meets itself."""
    tasks = max(1, 4 * words.count() // TASK_WORDS)
    places = F.explode(F.expr(f"""flatten(transform(
        filter(array(char_length(word), char_length(word) - 1), shorter -> shorter >= {least_length}), shorter -> array(
            struct(shorter, false AS backwards, xxhash64(shorter, false, left(word, shorter div 2)) AS list),
            struct(shorter, true AS backwards, xxhash64(shorter, true, right(word, shorter - shorter div 2)) AS list))))"""))
    rows = words.select("word", "n", places.alias("place")).select("word", "n", "place.*")
    blocks = rows.groupBy("list").agg(F.count("*").alias("size")).where("size > 1").selectExpr("list", f"CAST(ceil(size / {BLOCK_WORDS}) AS INT) AS blocks")
    return (rows.join(blocks, "list").withColumn("block", F.expr("CAST(pmod(xxhash64(word), blocks) AS INT)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("list", F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other")))
            .select("word", "n", "shorter", "backwards", "list", "block", F.expr("block = other").alias("home"),
                    F.expr(f"pmod(list, {tasks})").alias("task")))


def common_prefixes(letters: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it, -1 at the start of a list."""
    shared = np.zeros(len(letters), np.int64)
    alike = lists[1:] == lists[:-1]
    shared[0], shared[1:][~alike] = -1, -1
    for depth in range(letters.shape[1]):
        alike = alike & (letters[1:, depth] == letters[:-1, depth]) & (letters[1:, depth] > 0)
        if not alike.any():
            break
        shared[1:][alike] += 1
    return shared


def scan_lists(letters: np.ndarray, lengths: np.ndarray, lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of words of one list with exactly one edit between them, each in both directions.

    ``letters`` has one word a row, padded with 0, in the order of ``lists`` and words."""
    count = len(letters)
    shared = common_prefixes(letters, lists)
    list_start = np.flatnonzero(shared < 0)
    list_end = np.append(list_start[1:], count)
    own = np.searchsorted(list_start, np.arange(count), "right") - 1
    padded = np.concatenate([np.zeros((count, 1), letters.dtype), letters, np.zeros((count, 3), letters.dtype)], axis=1)
    for first in range(0, count, SCAN_QUERIES):
        query = np.arange(first, min(first + SCAN_QUERIES, count))
        low, high = list_start[own[query]], list_end[own[query]]
        # Edits between the prefix of a range and the first depth - 1, depth and depth + 1 letters of the query.
        less, same, more = np.full(len(query), 2), np.zeros(len(query), int), np.ones(len(query), int)
        for depth in range(letters.shape[1] + 1):
            ends = lengths[low] == depth
            edits = np.select([lengths[query] == depth - 1, lengths[query] == depth, lengths[query] == depth + 1], [less, same, more], 2)
            found = ends & (edits == 1)
            yield query[found], low[found]
            low = low + ends
            left = low < high
            query, low, high, less, same, more = (v[left] for v in (query, low, high, less, same, more))
            if not len(query) or depth == letters.shape[1]:
                break
            # The next letter cuts each range into smaller ones.
            begins = np.append(np.flatnonzero(shared <= depth), count)
            start, end = np.searchsorted(begins, low), np.searchsorted(begins, high)
            parts = end - start
            which = np.repeat(np.arange(len(query)), parts)
            place = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts) + start[which]
            low, high = begins[place], begins[place + 1]
            query, less, same, more = query[which], less[which], same[which], more[which]
            letter = letters[low, depth]
            new_less = np.minimum(less + (padded[query, depth] != letter), same + 1)
            new_same = np.minimum(np.minimum(same + (padded[query, depth + 1] != letter), more + 1), new_less + 1)
            new_more = np.minimum(more + (padded[query, depth + 2] != letter), new_same + 1)
            near = np.minimum(np.minimum(new_less, new_same), new_more) <= 1
            query, low, high, less, same, more = (v[near] for v in (query, low, high, new_less, new_same, new_more))


def near_words(table: pa.Table) -> pa.Table:
    """For each word of some lists: how many near ones they hold, and the most frequent of these.

    A pair may share both halves. It counts only in the list of the first halves then."""
    columns = {name: [] for name in ("word", "n_near", "form", "form_n")}
    shorter, backwards = table.column("shorter").to_numpy(), table.column("backwards").to_numpy()
    for length, back in sorted(set(zip(shorter.tolist(), backwards.tolist()))):
        rows = table.filter(pa.array((shorter == length) & (backwards == back)))
        forward = np.array(rows.column("word").to_pylist())
        written = np.array([w[::-1] for w in forward.tolist()]) if back else forward
        order = np.lexsort((written, rows.column("list").to_numpy()))
        lists, block, home, n = (rows.column(name).to_numpy()[order] for name in ("list", "block", "home", "n"))
        forward, written = forward[order], written[order]
        lengths = np.char.str_len(written)
        letters = written.view(np.uint32).reshape(len(written), -1)
        a, b = (np.concatenate(side) for side in zip(*scan_lists(letters, lengths, lists)))
        heads = forward.astype(f"U{length // 2}")
        fits = (np.minimum(lengths[a], lengths[b]) == length) & ((heads[a] == heads[b]) != back) & ((block[a] != block[b]) | home[a])
        a, b = a[fits], b[fits]
        best = np.lexsort((forward[b], -n[b], a))
        first = np.flatnonzero(np.append(True, a[best][1:] != a[best][:-1])) if len(a) else best
        for name, values in (("word", forward[a[best][first]]), ("n_near", np.diff(np.append(first, len(a)))),
                             ("form", forward[b[best][first]]), ("form_n", n[b[best][first]])):
            columns[name] += values.tolist()
    return pa.table({name: pa.array(values, pa.string() if name in ("word", "form") else pa.int64()) for name, values in columns.items()})


def follow_forms(variants: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for every word that has a form.

    A form is several times as frequent as its word, so chains are short. Each round doubles
    the steps that a pointer takes."""
    pointers = stored(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(pointers.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        pointers = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return pointers


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The vocabulary of ``docs`` with the usual form of every word.

    Words are runs of Latin letters (ASCII and Latin-1; only ASCII ones are put in lower case) of at
    least ``least_length`` letters, found at least ``least_count`` times. Only ``text`` is read, and
    null texts have no words. Repeated rows count each time.

    Returns ``word``; ``form``, the near word with the most occurrences (of equal ones the first in
    code-point order), if it has at least five times as many, else null; ``root``, the last word that
    forms lead to, or the word itself; its occurrences ``n``; the number of near words ``n_near``; and
    ``form_n``, the occurrences of the form."""
    words = stored(word_counts(docs, least_length, least_count))
    near = (dealt_lists(words, least_length).groupBy("task")
            .applyInArrow(near_words, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    usual = F.expr(f"-best.less >= {FORM_FACTOR} * n")
    variants = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return (variants.join(follow_forms(variants), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
