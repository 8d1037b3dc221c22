"""Text quality by the votes of similar labelled documents.

A bounded sample of labelled documents is described by how characters of different kinds
follow each other and by how much repeats. These features are weighted by rarity and
reduced to latent dimensions. Every document is then compared with every labelled one, in
blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import small_side, stored

# Labelled documents that are compared with every document.
LABELLED_DOCUMENTS = 4000
DIMENSIONS = 48
NEIGHBOURS = 25
# Votes are similarities to this power.
SHARPNESS = 4
BLOCK_DOCUMENTS = 512
# Score from which a document counts as good.
GOOD_SCORE = 0.3

# Kinds of characters; what is in none of these is the last kind.
CHARACTER_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".",
                   b",;:", b"!?", b"*#$%&@~^", b"|", b"\"'`", b"()[]{}", b"<>/\\=+", b"-_", bytes(range(128, 256))]
KIND_OF_BYTE = np.full(256, len(CHARACTER_KINDS), np.int16)
for _kind, _members in enumerate(CHARACTER_KINDS):
    KIND_OF_BYTE[list(_members)] = _kind
N_FEATURES = 16 ** 3 + 2


def text_features(text: bytes | None) -> np.ndarray:
    """Square roots of shares: of each run of three character kinds, of repeated three-word
    windows and of repeated lines."""
    text = text or b""
    features = np.zeros(N_FEATURES, np.float32)
    kinds = KIND_OF_BYTE[np.frombuffer(text, np.uint8)]
    if len(kinds) > 2:
        runs = np.bincount(kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:], minlength=16 ** 3)
        features[:-2] = runs / (len(kinds) - 2)
    words, lines = text.split(), text.split(b"\n")
    if len(words) > 2:
        features[-2] = 1 - len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
    features[-1] = 1 - len(set(lines)) / len(lines)
    return np.sqrt(features)


@dataclass
class VotingModel:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes for label 1. Without any similar one, the share among all."""
        usual = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(features), usual)
        similar = np.maximum(unit_rows(features @ self.projection) @ self.vectors.T, 0)
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, count - 1, axis=1)[:, :count]
        votes = np.take_along_axis(similar, nearest, 1).astype(np.float64) ** SHARPNESS
        return ((votes * self.labels[nearest]).sum(1) + 1e-9 * usual) / (votes.sum(1) + 1e-9)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def fit_votes(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> VotingModel:
    """Weight features by rarity and find the latent dimensions of the labelled documents.

    The leading singular vectors come from repeated multiplication of random ones."""
    rarity = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))) + 0.3
    weighted = unit_rows(features * rarity)
    basis = np.random.default_rng(seed).standard_normal((features.shape[1], DIMENSIONS))
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    projection = (rarity[:, None] * basis).astype(np.float32)
    return VotingModel(projection, unit_rows(features @ projection).astype(np.float32), labels.astype(np.float64))


def learn_quality(docs: DataFrame, labels: DataFrame) -> VotingModel:
    """Fit on at most LABELLED_DOCUMENTS rows of ``labels`` (doc_id, label), in the order of
    their hashed ids. Rows without id or label, or without a document, are left out."""
    chosen = stored(labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label").distinct()
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED_DOCUMENTS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t).astype(np.float16).tobytes() for t in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(small_side(chosen), "doc_id")
    found = (texts.select("text", F.col("label").cast("double")).mapInArrow(describe, "features binary, label double")
             .limit(2 * LABELLED_DOCUMENTS).toArrow())
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float16).reshape(-1, N_FEATURES)
    return fit_votes(features.astype(np.float32), found.column("label").to_numpy())


def score_documents(docs: DataFrame, model: VotingModel) -> DataFrame:
    """doc_id, score (0 to 1, higher for label 1) and predicted for every row of ``docs``.

    Only the text is looked at. Null and empty texts get a score like others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                block = batch.slice(start, BLOCK_DOCUMENTS)
                features = np.array([text_features(t) for t in block.column(1).cast(pa.binary()).to_pylist()])
                scores = np.clip(shared.value.scores(features), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(scores, pa.float64()), pa.array((scores >= GOOD_SCORE).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, predicted int")


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Score all documents. A fifth of the labels, by checksum of the id, is held out for tests."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = learn_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
