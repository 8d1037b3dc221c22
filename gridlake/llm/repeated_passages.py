"""Remove passages that occur more than once in a corpus, by recompression.

Each text starts as a sequence of words. In every round, runs of one symbol get a name, and so
do pairs of neighbours of which the first is on the left and the second on the right side of
the alphabet. Names and sides are hashes of what they stand for, so all tasks name equal
content equally, without a common dictionary. Equal passages thus turn into equal symbols,
except near their ends, where the neighbours outside count too. Each symbol therefore carries
its *support*: the stretch of words that alone determines it.

1. *Names.* Spark counts the high-level symbols of all texts. If one occurs once, no passage
   that holds its support can occur again.
2. *Windows.* Only windows without such a symbol are left. They are verified: Spark counts
   them by a hash of their words.
3. *Removal.* Every text is read once more, and loses the words of its repeated windows.

The symbols found more than once reach the tasks as a bitmap of bounded size, see
``name_filter``. Nothing else grows with the corpus in any task, and frequent names and
windows are added up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import bounded_chunks
from gridlake.llm.name_filter import build_filter, may_contain
from gridlake.llm.terms import MIX_A, mix, sorted_distinct, word_hashes

# Consecutive words that make a passage when they occur again.
PASSAGE_WORDS = 35
# Rounds of naming. After six, a symbol stands for about six words.
ROUNDS = 6


@dataclass
class Symbols:
    """Symbols of several texts in order: the words ``start`` to ``end`` have the name
    ``name``, which the words ``low`` to ``high`` determine. ``text`` numbers the texts."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def name_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Give each run of one symbol a name.

    That a run ends is known from the word beside it if this differs from the word at the
    same place of one more repeat, and else from the support of the symbol beside it."""
    s, count = symbols, len(symbols.name)
    first = np.flatnonzero(np.append(True, (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])))
    last = np.append(first[1:], count) - 1
    length = (last - first + 1).astype(np.uint64)
    start, end = s.start[first], s.end[last]
    low = np.minimum(np.minimum.reduceat(s.low, first), start - 1)
    high = np.maximum(np.maximum.reduceat(s.high, first), end + 1)
    for unclear, beside in ((words[np.maximum(start - 1, 0)] == words[end - 1], np.maximum(first - 1, 0)),
                            (words[np.minimum(end, len(words) - 1)] == words[start], np.minimum(last + 1, count - 1))):
        low[unclear] = np.minimum(low, s.low[beside])[unclear]
        high[unclear] = np.maximum(high, s.high[beside])[unclear]
    return Symbols(np.where(length > 1, mix(s.name[first] + mix(length)), s.name[first]), start, end, low, high,
                   s.text[first])


def name_pairs(symbols: Symbols, number: int) -> Symbols:
    """Give each pair of a left and a right symbol a name. Sides change from round to round.

    A left symbol that stays alone depends on the one after it, a right one on the one before."""
    s, count = symbols, len(symbols.name)
    left = mix(s.name ^ np.uint64(number + 1)) & np.uint64(1) > 0
    joined = np.append(left[:-1] & ~left[1:] & (s.text[1:] == s.text[:-1]), False)
    second = np.append(False, joined[:-1])
    after, before = np.minimum(np.arange(count) + 1, count - 1), np.maximum(np.arange(count) - 1, 0)
    looks = np.where(left, after, before)
    low, high = np.minimum(s.low, s.low[looks]), np.maximum(s.high, s.high[looks])
    # At the ends of a text, the missing neighbour lies outside.
    edge = np.append(True, s.text[1:] != s.text[:-1])
    low = np.where(~left & edge, s.start - 1, low)
    high = np.where(left & np.append(edge[1:], True), s.end + 1, high)
    heads = np.flatnonzero(~second)
    pair, after = joined[heads], after[heads]
    return Symbols(np.where(pair, mix(s.name[heads] * MIX_A + s.name[after]), s.name[heads]), s.start[heads],
                   np.where(pair, s.end[after], s.end[heads]), np.where(pair, np.minimum(s.low[heads], s.low[after]), low[heads]),
                   np.where(pair, np.maximum(s.high[heads], s.high[after]), high[heads]), s.text[heads])


def high_level_symbols(words: np.ndarray, text: np.ndarray) -> Symbols:
    """The symbols of some texts, given by the hashes of all words and the number of each word's text."""
    place = np.arange(len(words))
    symbols = Symbols(words, place, place + 1, place, place + 1, text)
    for number in range(ROUNDS if len(words) else 0):
        symbols = name_pairs(name_runs(symbols, words), number)
    return symbols


def read_words(texts: list[bytes | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words of each text, the hashes of all of them, and the number of each word's text."""
    words = [(text or b"").split() for text in texts]
    hashes = np.concatenate([word_hashes(w) for w in words]) if words else np.empty(0, np.uint64)
    return words, hashes, np.repeat(np.arange(len(words)), [len(w) for w in words])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each place on, put together from windows of 1, 2, 4, ... words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, covered, power, size = np.full(count, width, np.uint64), 0, words, 1
    while size <= width:
        if width & size:
            total = mix(total * MIX_A + power[covered:covered + count])
            covered += size
        power = mix(power[:-size] * MIX_A + power[size:]) if len(power) > size else power[:0]
        size *= 2
    return total


def candidate_windows(words: np.ndarray, text: np.ndarray, repeated: np.ndarray, width: int) -> np.ndarray:
    """Places from which ``width`` words may occur again: none of the symbols they determine occurs once."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.int64)
    symbols = high_level_symbols(words, text)
    useful = np.flatnonzero(symbols.high - symbols.low <= width)
    once = useful[~may_contain(repeated, symbols.name[useful])]
    # A support from low to high rules out all windows that start from high - width to low.
    change = (np.bincount(np.clip(symbols.high[once] - width, 0, count), minlength=count + 1)
              - np.bincount(np.clip(symbols.low[once] + 1, 0, count), minlength=count + 1))
    possible = (np.cumsum(change[:count]) == 0) & (text[:count] == text[width - 1:])
    return np.flatnonzero(possible)


def symbols_found_again(docs: DataFrame, width: int) -> DataFrame:
    """Names of the high-level symbols that occur more than once, as the column ``name``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_chunks(batch):
                _, words, text = read_words(part.column(0).cast(pa.binary()).to_pylist())
                symbols = high_level_symbols(words, text)
                names = np.sort(symbols.name[symbols.high - symbols.low <= width])
                distinct = sorted_distinct(names)
                uses = np.diff(np.append(np.searchsorted(names, distinct), len(names)))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(uses, pa.int64())], ["name", "uses"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(read, "name long, uses long")
    return found.groupBy("name").agg(F.sum("uses").alias("uses")).where("uses > 1").select("name")


def windows_found_once(docs: DataFrame, repeated: Broadcast, width: int) -> DataFrame:
    """For each text (by the hash ``text_key``), the candidate windows ``places`` that occur only there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_chunks(batch):
                _, words, text = read_words(part.column(0).cast(pa.binary()).to_pylist())
                places = candidate_windows(words, text, repeated.value, width)
                first = np.searchsorted(text, np.arange(part.num_rows))
                keys = part.column(1).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_hashes(words, width)[places].view(np.int64)), pa.array(keys[text[places]], pa.int64()),
                     pa.array(places - first[text[places]], pa.int64())], ["window", "text_key", "place"])

    windows = keyed_texts(docs).mapInArrow(read, "window long, text_key long, place long")
    return (windows.groupBy("window").agg(F.count("*").alias("uses"), F.min("text_key").alias("text_key"), F.min("place").alias("place"))
            .where("uses = 1").groupBy("text_key").agg(F.collect_list("place").alias("places")))


def keyed_texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(text.alias("text"), F.xxhash64(text).alias("text_key"))


def without_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word that belongs to a passage of ``width`` words found more than once.

    Words are separated by ASCII white space and compared unchanged. All occurrences go, the
    first one too, also within one text. Passages are judged on the texts as given.

    Returns one row per row of ``docs``, of which only ``doc_id`` and ``text`` are read:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by single
    spaces. Null, empty and blank texts have no words. Texts of fewer than ``width`` words stay
    whole, however often they occur. Repeated rows, with or without doc_id, lose all longer texts.
    Passages are equal when their 64-bit hashes are."""
    repeated = build_filter(symbols_found_again(docs, width))
    single = windows_found_once(docs, repeated, width)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_chunks(batch, 1):
                texts, words, text = read_words(part.column(1).cast(pa.binary()).to_pylist())
                first = np.searchsorted(text, np.arange(part.num_rows + 1))
                again = np.zeros(len(words) + 1, np.int64)
                again[candidate_windows(words, text, repeated.value, width)] = 1
                for start, places in zip(first, part.column(2)):
                    if places.is_valid:
                        again[start + places.values.to_numpy()] = 0
                counts = np.concatenate([[0], np.cumsum(again[:len(words)])])
                place = np.arange(len(words))
                stays = counts[place + 1] == counts[np.maximum(place - width + 1, 0)]
                removed = np.diff(np.concatenate([[0], np.cumsum(~stays)])[first])
                kept = [b" ".join(compress(w, stays[a:b].tolist()) if gone else w)
                        for w, a, b, gone in zip(texts, first, first[1:], removed)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = texts.withColumn("text_key", F.xxhash64("text")).join(single, "text_key", "left").select("doc_id", "text", "places")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Remove the passages of 35 words that the table ``documents`` holds more than once, and give a digest of the rest."""
    kept = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
