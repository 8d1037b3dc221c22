"""Quality votes: accuracy on labels that were held out, and odd rows."""

from __future__ import annotations

import os

import numpy as np

from gridlake.llm.neighbour_votes import N_FEATURES, fit_votes, learn_quality, quality_scores, score_documents
from tests.conftest import data_root


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        {"predicted": "avg", "*": "count"}).collect()
    rates = {r.quality: r["avg(predicted)"] for r in rows}
    assert sum(r["count(1)"] for r in rows) > 500
    assert rates[1] > 0.99 and rates[0] < 0.1


def test_votes_are_weighted_by_exact_cosines():
    pick = np.random.default_rng(3)
    features = np.sqrt(pick.random((60, N_FEATURES), np.float32) * (pick.random((60, N_FEATURES)) < 0.01))
    labels = pick.integers(0, 2, 60)
    model = fit_votes(features, labels)
    for row, score in zip(features, model.scores(features)):
        vector = row @ model.projection
        cosine = [max(0, v @ vector / np.linalg.norm(vector)) ** 4 for v in model.vectors]
        best = sorted(range(60), key=lambda k: -cosine[k])[:25]
        assert abs(score - sum(cosine[k] * labels[k] for k in best) / sum(cosine[k] for k in best)) < 1e-4


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "A text."), (1, "A text."), (2, None), (None, ""), (3, "x" * 200_000)],
                                 "doc_id long, text string")
    for rows in ([], [(1, 1), (2, 0), (3, None), (9, 1), (None, 1)]):
        model = learn_quality(docs, spark.createDataFrame(rows, "doc_id long, label int"))
        found = score_documents(docs, model).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert score_documents(docs.limit(0), model).collect() == []
