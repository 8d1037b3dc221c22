"""Quality rules for documents and for the hosts they come from.

Each document is measured by itself. The share of failing documents of a host then decides
about the host: small hosts say little, so their share is pulled towards that of all hosts,
by a beta prior fitted to the hosts. Documents of rejected hosts go, whatever their own
measures. Everything is a native expression; a host's documents are only ever summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import small_side, stored

# Words stand between runs of ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
# Largest share of words, in percent, that may stand in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
# Further signs of poor text; a document with one of them counts against its host.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
# A host goes if more than this share of its documents fails, after shrinking.
MAX_HOST_FAILURES = 0.5


def _length_of_changes(text: Column, pattern: str) -> Column:
    """Number of characters that a character class matches."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (docs.withColumn("_lines", lines)
                .withColumn("_words", F.transform(F.array_remove(F.split(text, WORD_BREAK), ""), lambda word: F.xxhash64(word)))
                .withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("word_chars", _length_of_changes(text, r"[^\x20\x09-\x0D]+").cast("long"))
                .withColumn("n_symbols", _length_of_changes(text, "[" + SYMBOLS + "]+").cast("long"))
                .withColumn("n_lines", F.size("_lines").cast("long"))
                .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines"))))
    # Equal windows meet when windows are sorted by content.
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2)).alias("content"),
                                  at.alias("at")))
    repeated = F.filter("_windows", lambda window, k: (
        window["content"].eqNullSafe(F.get("_windows", k - 1)["content"])
        | window["content"].eqNullSafe(F.get("_windows", k + 1)["content"])))
    # A window covers three words, or fewer when the next repeated window begins earlier.
    covered = F.transform("_starts", lambda at, k: F.coalesce(
        F.least(F.get("_starts", k + 1) - at, F.lit(3)), F.lit(3)))
    return (measured.withColumn("_windows", F.array_sort(windows))
            .withColumn("_starts", F.array_sort(F.transform(repeated, lambda window: window["at"])))
            .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n))
            .drop("_lines", "_words", "_windows", "_starts"))


def judge_hosts(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and the verdict ``host_kept``.

    The prior has the mean of the hosts' own rates, and their spread beyond what chance alone
    gives hosts of these sizes (method of moments). Without such a spread, as with one host or
    with one document for each, it outweighs every host, and all get the mean."""
    poor = (F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
            | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines")))
    hosts = stored(measured.groupBy(F.col(host).alias("host"))
                   .agg(F.count("*").alias("n_docs"), F.sum(poor.cast("long")).alias("n_failed"))
                   .withColumn("rate", F.col("n_failed") / F.col("n_docs")))
    # Of a host's variance, chance alone explains 1 / n_docs; the rest is the likeness of its documents.
    chance = F.avg(1 / F.col("n_docs"))
    explained = F.try_divide(F.var_samp("rate"), F.avg("rate") * (1 - F.avg("rate")))
    likeness = hosts.agg(F.greatest(F.coalesce(F.try_divide(explained - chance, 1 - chance), F.lit(0.0)), F.lit(1e-9))).scalar()
    return (hosts.withColumn("_mean", hosts.agg(F.avg("rate")).scalar())
            .withColumn("_weight", F.greatest(1 / likeness - 1, F.lit(1.0)))
            .withColumn("shrunk_rate", (F.col("n_failed") + F.col("_mean") * F.col("_weight"))
                        / (F.col("n_docs") + F.col("_weight")))
            .select("host", "n_docs", "n_failed", "shrunk_rate",
                    (F.col("shrunk_rate") <= MAX_HOST_FAILURES).alias("host_kept")))


def apply_rules(docs: DataFrame, host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Measures and verdicts of every row of ``docs``, in which only ``text``, ``host`` and the
    columns named in ``keep`` (by default doc_id) are read.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    windows. ``kept``: neither that nor a rejected host. A null text has no words and fails;
    rows without a host are judged as one host. Repeated rows are judged like single ones."""
    keep = ["doc_id"] if keep is None else keep
    measured = stored(
        measure_texts(docs.select(*keep, F.col(host).alias("_host"), "text")).drop("text")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))
    hosts = stored(judge_hosts(measured, "_host"))
    return (measured.join(small_side(hosts), F.col("_host").eqNullSafe(F.col("host")), "left")
            .select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "shrunk_rate"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))


def passing_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text", host))
    rejected = stored(apply_rules(keyed, host, ["_row"]).where("NOT kept").select("_row").distinct())
    return keyed.join(small_side(rejected), "_row", "left_anti").select(*docs.columns)
