"""Find benchmark text in documents with a positional inverted index.

The index holds postings (text, term, position) of documents. A phrase occurs where the
position lists of its terms, each shifted by the term's place in the phrase, have a common
value. Only the lists of the rarest terms of each phrase are built and intersected; the few
places left are then compared word by word, for exact phrases and for phrases with some
words put in between.

Benchmarks are taken in blocks of a bounded number of words, so a block's terms fit into
every task. Documents of any number and length are only read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import small_side, stored
from gridlake.llm.terms import word_hashes

PHRASE_WORDS = 10
# Words that may be put into a phrase for a proximity match.
SLOP_WORDS = 3
# Benchmark words of one block.
BLOCK_WORDS = 500_000

# Words are runs of digits, letters (ASCII ones in lower case) and all non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

Item = tuple[str, np.ndarray]


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """Items as (id, term hashes), in blocks. Items without words are left out."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item_id, text in items.where("item_id IS NOT NULL").distinct().toLocalIterator():
        words = word_hashes(words_of((text or "").encode()))
        if len(words):
            block.append((item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each term of a sorted vocabulary occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                hashes = word_hashes(words_of(text))
                place = np.searchsorted(vocabulary, hashes)
                place[vocabulary[np.minimum(place, len(vocabulary) - 1)] != hashes] = len(vocabulary)
                total += np.bincount(place, minlength=len(total))
        used = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[used].view(np.int64)), pa.array(total[used])], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {int(np.int64(term).view(np.uint64)): n for term, n in counts.collect()}


def rarest_terms(block: list[Item], counts: dict[int, int], phrase: int) -> list[tuple[int, int, int, int, int]]:
    """(probe, item, term, offset, number of terms) for the two rarest terms of every phrase.

    Phrases of an item with the same two terms share a probe. A phrase with a term that
    no document has needs none."""
    rows, probes = [], {}
    for number, (_, words) in enumerate(block):
        rarity = [counts.get(int(w), 0) for w in words]
        width = min(phrase, len(words))
        for start in range(len(words) - width + 1):
            offsets = tuple(sorted(range(start, start + width), key=lambda k: (rarity[k], k))[:2])
            if rarity[offsets[0]] and (number, offsets) not in probes:
                probes[number, offsets] = len(probes)
                rows += [(probes[number, offsets], number, int(words[k].view(np.int64)), k, len(offsets)) for k in offsets]
    return rows


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per text: its number of words, and terms and positions of its postings."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, positions = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                hashes = word_hashes(words_of(text))
                place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                at = np.flatnonzero(vocabulary[place] == hashes) if len(vocabulary) else np.empty(0, np.int64)
                sizes.append(len(hashes))
                terms.append(hashes[at].view(np.int64))
                positions.append(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                 pa.array(positions, pa.list_(pa.int64()))], ["text_id", "n_words", "terms", "positions"])

    return docs.select("text_id", "text").mapInArrow(
        post, "text_id long, n_words long, terms array<long>, positions array<long>")


def intersect_postings(index: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """Places where all terms of a probe begin a phrase at nearly the same position.

    Beginnings are sorted into cells that overlap by half, so that any two that are at most
    ``slop`` apart share one. Returns text_id and its distinct places (item, cell)."""
    postings = (index.dropDuplicates(["text_id"])
                .select("text_id", F.explode(F.arrays_zip("terms", "positions")).alias("posting"))
                .select("text_id", F.col("posting.terms").alias("term"), F.col("posting.positions").alias("position")))
    cell = F.floor((F.col("position") - F.col("offset")) / (slop + 1))
    return (postings.join(small_side(probes), "term")
            .select("text_id", "probe", "item", "needed", "offset", F.explode(F.array(cell, cell + 1)).alias("cell"))
            .groupBy("text_id", "probe", "item", "needed", "cell")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .where("needed = 1 OR first < last")
            .groupBy("text_id").agg(F.collect_set(F.struct("item", "cell")).alias("places")))


def exact_words(doc: np.ndarray, item: np.ndarray, start: int, phrase: int) -> np.ndarray:
    """Positions in ``doc`` of words inside phrases of ``item``, laid against it from ``start``."""
    low, high = max(start, 0), min(start + len(item), len(doc))
    width = min(phrase, len(item))
    if high - low < width:
        return np.empty(0, np.int64)
    unequal = np.flatnonzero(doc[low:high] != item[low - start:high - start])
    bounds = np.concatenate([[-1], unequal, [high - low]])
    runs = [np.arange(a + 1, b) for a, b in zip(bounds[:-1], bounds[1:]) if b - a - 1 >= width]
    return low + np.concatenate(runs) if runs else np.empty(0, np.int64)


def in_order(doc: np.ndarray, item: np.ndarray, low: int, high: int, phrase: int, slop: int) -> bool:
    """Whether some phrase of ``item`` occurs between ``low`` and ``high`` in order, with at most
    ``slop`` other words in it."""
    width = min(phrase, len(item))
    region = doc[max(low, 0):max(high, 0)].tolist()
    words = item.tolist()
    for first in range(len(words) - width + 1):
        for start in (k for k, w in enumerate(region) if w == words[first]):
            at = start + 1
            for word in words[first + 1:first + width]:
                while at < len(region) and region[at] != word:
                    at += 1
                at += 1
            if at <= min(len(region), start + width + slop):
                return True
    return False


def compare_places(docs: DataFrame, places: DataFrame, block: list[Item], phrase: int, slop: int) -> DataFrame:
    """Per text: positions of the words in exact phrases, and the items matched exactly and nearly."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                            batch.column(2).to_pylist()):
                doc, hits, exact, near = word_hashes(words_of(text)), [], set(), set()
                for place in found:
                    name, item = shared.value[place["item"]]
                    low = (place["cell"] - 1) * (slop + 1)
                    for start in range(low, low + 2 * (slop + 1)):
                        words = exact_words(doc, item, start, phrase)
                        if len(words):
                            hits.append(words)
                            exact.add(name)
                    if name not in exact and name not in near and in_order(
                            doc, item, low, low + 2 * (slop + 1) + len(item) + slop, phrase, slop):
                        near.add(name)
                rows.append((text_id, np.unique(np.concatenate(hits)).tolist() if hits else [],
                             sorted(exact), sorted(near - exact)))
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                ["text_id", "hits", "items", "near_items"])

    return (docs.select("text_id", "text").join(small_side(places), "text_id").select("text_id", "text", "places")
            .mapInArrow(compare, "text_id long, hits array<long>, items array<string>, near_items array<string>")
            .dropDuplicates(["text_id"]))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, phrase: int = PHRASE_WORDS,
                        slop: int = SLOP_WORDS) -> DataFrame:
    """Find phrases of ``phrase`` consecutive words of ``benchmark`` items in ``docs``.

    An item of fewer words is one phrase. Returns one row per row of ``docs``: doc_id,
    n_words, hits (positions of all words inside exact phrases), items (ids of the items
    matched exactly) and near_items (others, of which a phrase occurs in order with at most
    ``slop`` words put in between). Null and blank texts have no words, and items without id
    or words match nothing. Repeated rows get equal results."""
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "text_id", F.xxhash64("text"))
    parts, sizes = [], None
    for block in benchmark_blocks(benchmark):
        counts = count_terms(texts, np.unique(np.concatenate([words for _, words in block])))
        rows = rarest_terms(block, counts, phrase)
        index = stored(build_index(texts, np.unique(np.array([r[2] for r in rows], np.int64).view(np.uint64))))
        sizes = index if sizes is None else sizes
        probes = docs.sparkSession.createDataFrame(rows, "probe long, item int, term long, offset int, needed int")
        places = stored(intersect_postings(index, probes, slop))
        parts.append(stored(compare_places(texts, places, block, phrase, slop)))
    if sizes is None:
        sizes = build_index(texts, np.empty(0, np.uint64))
        parts.append(sizes.limit(0).selectExpr("text_id", "terms AS hits", "array('') AS items", "array('') AS near_items"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")]
    found = stored(found.groupBy("text_id").agg(*merged))
    n_words = sizes.groupBy("text_id").agg(F.first("n_words").alias("n_words"))
    none = F.array().cast("array<string>")
    return (texts.select("doc_id", "text_id").join(n_words, "text_id").join(small_side(found), "text_id", "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.array().cast("array<long>")).alias("hits"),
                    F.coalesce("items", none).alias("items"),
                    F.array_except(F.coalesce("near_items", none), F.coalesce("items", none)).alias("near_items")))


def contamination_report(spark, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no phrase of the benchmark occurs exactly."""
    keyed = docs.withColumn("_row", F.xxhash64("text"))
    found = find_benchmark_text(keyed.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    dropped = stored(found.where(F.size("hits") > 0).select(F.col("doc_id").alias("_row")).distinct())
    return keyed.join(small_side(dropped), "_row", "left_anti").select(*docs.columns)
