"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is stored before the next
one reads them. ``run`` applies all stages to the table ``documents`` of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.decontamination import without_benchmark_text
from gridlake.llm.packing import pack_pieces, token_pieces
from gridlake.llm.pseudonyms import pseudonymize, run_key
from gridlake.llm.quality_rules import passing_documents
from gridlake.llm.similarity_join import without_near_copies
from gridlake.llm.storage import shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return passing_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word n-grams."""
    return without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a phrase of the table ``benchmark`` occurs."""
    return without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and count the characters anew."""
    changed = pseudonymize(docs, run_key()).select(*docs.columns)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it stands in the training sequences."""
    return pack_pieces(token_pieces(docs, with_ids=True))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages. The result of each stays in a new folder beside the checkpoints."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
