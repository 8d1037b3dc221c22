"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes holds rows with a sign: +1 for text that came, -1 for text that went, and
one of each for text that was revised. Only the changed texts are tokenized. Their signed
counts are summed and stored as the batch's delta. Totals are sums of deltas.

A delta is stored under the batch's number and replaces what was there. A batch that is
committed again, after a failure or by mistake, therefore counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.tokenizing import load_encoding, rank_file

KEYS = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long"
# Name of each tokenizer version and its rank file.
TOKENIZERS = {"byte-bpe-50k": "byte_bpe_50k.tiktoken", "byte-bpe-multi-50k": "byte_bpe_multi_50k.tiktoken"}


def signed_counts(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Sum the signed numbers of documents and tokens of ``changes`` per source, language and
    tokenizer. ``tokenizers`` maps names to paths of rank files.

    Null sources and languages are keys like others, null texts have no tokens, and a null
    sign counts as 0. Repeated rows count each time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = {name: load_encoding(path) for name, path in tokenizers.items()}
        for batch in batches:
            totals: dict[tuple, list[int]] = {}
            for source, lang, sign, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                text = text.as_py() or ""
                for name, encoding in encodings.items():
                    total = totals.setdefault((source, lang, name), [0, 0])
                    total[0] += sign
                    total[1] += sign * len(encoding.encode_ordinary(text))
            columns = zip(*((*key, *total) for key, total in totals.items())) if totals else [[]] * 5
            types = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [*KEYS, "n_documents", "n_tokens"])

    rows = changes.select(F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.coalesce(F.col("sign").cast("long"), F.lit(0)), F.col("text").cast("string"))
    return _summed(rows.mapInArrow(count, DELTA_SCHEMA))


def _summed(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))


def commit_batch(changes: DataFrame, folder: str, batch: int, tokenizers: dict[str, str] | None = None) -> None:
    """Store the delta of a numbered batch in ``folder``. A repeated commit replaces it."""
    tokenizers = tokenizers or {name: rank_file(name=file) for name, file in TOKENIZERS.items()}
    signed_counts(changes, tokenizers).write.mode("overwrite").parquet(f"{folder}/batch={int(batch)}")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over all committed batches. Keys whose documents are all gone are left out."""
    return _summed(spark.read.schema(DELTA_SCHEMA).parquet(folder)).where("n_documents != 0 OR n_tokens != 0")
