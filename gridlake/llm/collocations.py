"""Mine phrases whose words go together more often than chance.

Every word leads one window: itself and the words after it in the same piece of text, padded
where the piece ends. Only these longest windows are counted. The counts of all shorter
phrases are sums over them, which Spark's ROLLUP takes over ever shorter prefixes.

Padding starts early where a window is too rare for any phrase to hold it. Most windows are
then alike, and are added up at once. Bitmaps of bounded size tell which windows of two words
may be frequent, and of these, which of three; see ``name_filter``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.batches import bounded_chunks
from gridlake.llm.name_filter import build_filter, may_contain
from gridlake.llm.storage import stored
from gridlake.llm.terms import MIX_A, mix, sorted_distinct, span_hashes, word_hashes

# Words of the longest phrases, occurrences that a phrase needs, and phrases reported per language.
LONGEST = 3
LEAST_COUNT = 10
REPORTED = 2000
# Percentage of a phrase's occurrences from which a longer phrase stands for it.
ABSORBED_PERCENT = 50
SCORE_SCALE = 1_000_000
NO_LANGUAGE = "und"
# Parts of a language whose phrases are ranked apart first.
RANKED_PARTS = 64

# Punctuation and line ends cut a text into pieces. They become a byte that UTF-8 text never has.
# ASCII letters count in lower case.
PIECE_END = b"\xff"
PIECE_BYTES = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """The value ``steps`` places further on, 0 beyond the end."""
    return np.append(values[steps:], np.zeros(min(steps, len(values)), values.dtype))


class Windows:
    """The words of some texts, language by language: their ``hashes``, ``left`` (how many words of its piece
    follow each one) and ``lang``, the place of the language in ``langs``."""

    def __init__(self, texts: list[bytes | None], langs: list[bytes]):
        by_lang: defaultdict[bytes, list[bytes]] = defaultdict(list)
        for text, lang in zip(texts, langs):
            by_lang[lang].append(text or b"")
        groups = [PIECE_END.join([*group, b""]) for group in by_lang.values()]
        self.text = b"".join(groups).translate(PIECE_BYTES)
        data = np.frombuffer(self.text, np.uint8)
        between = np.concatenate([[True], (data == 32) | (data == 9) | (data == 255), [True]])
        edges = np.flatnonzero(between[1:] != between[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(data == 255), self.starts)
        self.left = np.searchsorted(piece, piece, "right") - np.arange(len(piece)) - 1
        self.langs = list(by_lang)
        self.lang = np.searchsorted(np.cumsum([len(group) for group in groups]), self.starts, "right")
        self.hashes, self.lang_hashes = span_hashes(data, self.starts, self.ends), word_hashes(self.langs)

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """The distinct words, and the place of each word among them."""
        _, first, places = np.unique(self.hashes, return_index=True, return_inverse=True)
        return [self.text[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first].tolist())], places

    def names(self, size: int) -> np.ndarray:
        """A name for the language and the ``size`` words from each one on, whether they are in one piece or not."""
        name = mix(self.lang_hashes[self.lang] * MIX_A + self.hashes)
        for k in range(1, size):
            name = mix(name * MIX_A + ahead(self.hashes, k))
        return name

    def possible(self, found: np.ndarray, size: int) -> np.ndarray:
        """Where ``size`` words are in one piece and both windows of one word less are in ``found``."""
        return found & ahead(found, 1) & (self.left >= size - 1)

    def frequent(self, filters: list[Broadcast]) -> list[np.ndarray]:
        """Where a window of one word, of two, and so on may be frequent."""
        found = [np.ones(len(self.hashes), bool)]
        for size, names in enumerate(filters, 2):
            possible = self.possible(found[-1], size)
            possible[possible] = may_contain(names.value, self.names(size)[possible])
            found.append(possible)
        return found


def read_windows(part: pa.RecordBatch) -> Windows:
    return Windows(part.column(0).cast(pa.binary()).to_pylist(), part.column(1).cast(pa.binary()).to_pylist())


def frequent_names(texts: DataFrame, shorter: list[Broadcast], least: int) -> DataFrame:
    """Names of all windows found at least ``least`` times, as the column ``name``. They have one word more
    than those that the last filter in ``shorter`` is for."""
    size = len(shorter) + 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_chunks(batch):
                windows = read_windows(part)
                names = np.sort(windows.names(size)[windows.possible(windows.frequent(shorter)[-1], size)])
                distinct = sorted_distinct(names)
                uses = np.diff(np.append(np.searchsorted(names, distinct), len(names)))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(uses, pa.int64())], ["name", "uses"])

    return (texts.mapInArrow(read, "name long, uses long").groupBy("name").agg(F.sum("uses").alias("uses"))
            .where(F.col("uses") >= least).select("name"))


def longest_windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, the words word1, word2, ... of each window, padded with empty ones, and its occurrences ``uses``."""
    filters: list[Broadcast] = []
    while len(filters) < longest - 1:
        filters.append(build_filter(frequent_names(texts, list(filters), least)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_chunks(batch):
                windows = read_windows(part)
                vocabulary, word = windows.vocabulary()
                columns = [np.where(found, ahead(word + 1, k), 0) for k, found in enumerate(windows.frequent(filters))]
                key = windows.lang.astype(np.uint64)
                for column in columns:
                    key = mix(key * MIX_A + column.astype(np.uint64))
                order = np.argsort(key)
                first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])) if len(key) else order
                places, uses = order[first], np.diff(np.append(first, len(key)))
                words = pa.array([b"", *vocabulary], pa.binary()).cast(pa.string())
                langs = pa.array(windows.langs, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(windows.lang[places])), *(words.take(pa.array(c[places])) for c in columns),
                     pa.array(uses, pa.int64())], names)

    names = ["lang", *word_columns(longest), "uses"]
    return (texts.mapInArrow(read, ", ".join(f"{name} string" for name in names[:-1]) + ", uses long")
            .groupBy(*names[:-1]).agg(F.sum("uses").alias("uses")))


def word_columns(longest: int) -> list[str]:
    return [f"word{k}" for k in range(1, longest + 1)]


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, ``words`` (an array) and occurrences ``f`` of all phrases found at least ``least`` times.

    The row without words counts all words of the language."""
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    columns = word_columns(longest)
    sums = longest_windows(texts, longest, least).rollup("lang", *columns).agg(F.sum("uses").alias("f"))
    # A sum over longer windows has null in place of their last words. A padded phrase is no phrase.
    words = F.array_compact(F.array(*columns))
    return (sums.where(F.col("lang").isNotNull()).select("lang", words.alias("words"), "f")
            .where("NOT array_contains(words, '')").where((F.col("f") >= least) | (F.size("words") == 0)))


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """Each phrase of several words with its count ``a``, and ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    joined = lambda words: F.array_join(words, " ")
    single = counts.select("lang", joined("words").alias("part"), "f")
    cuts = (counts.where("size(words) > 1")
            .select("lang", "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
            .withColumns({"head": joined(F.expr("slice(words, 1, cut)")), "rest": joined(F.expr("slice(words, cut + 1, size(words))"))})
            .join(single.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
            .join(single.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    number = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    score = F.expr(f"({number('a')} * {number('a')} * {SCORE_SCALE}) DIV ({number('l')} * {number('r')})")
    return (cuts.withColumn("score", score).groupBy("lang", "words", "a")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
            .select("lang", "words", "a", "weakest.l", "weakest.r", "weakest.score"))


def absorbed_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of several words within longer ones, with the largest count ``longer`` of those."""
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), width ->
                      transform(sequence(1, size(words) - width + 1), start -> slice(words, start, width))))""")
    return (counts.where("size(words) > 2").select("lang", F.explode(inner).alias("words"), "f")
            .groupBy("lang", "words").agg(F.max("f").alias("longer")))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stick together most, for each language.

    A phrase needs ``least`` occurrences. Cut in two, it scores its squared count over the
    product of its parts' counts, in millionths; the lowest-scoring cut counts, and of equal ones
    the first. A phrase is left out if a longer one accounts for half of its occurrences or more.

    Reads ``lang`` and ``text`` of all rows. Returns the first ``reported`` phrases of each
    language by score, count and text: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of its parts, all words ``n`` of the language, and ``score``. Null texts have no
    words. Rows without a language belong to ``und``. Repeated rows count each time. Ties in
    score and count are in the byte order of the phrases."""
    counts = stored(phrase_counts(docs, longest, least))
    kept = (weakest_cuts(counts).join(absorbed_phrases(counts), ["lang", "words"], "left")
            .where(f"longer IS NULL OR 100 * longer < {ABSORBED_PERCENT} * a")
            .withColumn("phrase", F.array_join("words", " ")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of each part of a language, then the first of these: no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= reported)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= reported))
    totals = counts.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    return first.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The phrases of two and three words that stick together most in each language of the table ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
