"""The pipeline over made-up documents: what each stage takes out, and what stays."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline


def test_stages_take_effect_in_turn(spark, tmp_path):
    pick = random.Random(12)
    some = lambda n: " ".join(f"w{pick.randrange(3000)}" for _ in range(n))
    good, leaked, private = some(200), some(12), "a made-up address: ann@mail7.example.com"
    texts = [good, good + " x", some(150), f"{some(80)} {leaked} {some(80)}", f"{some(100)} {private}", "short", None]
    docs = spark.createDataFrame([(k, t, "en", "src", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r for r in docs.collect()})
    assert [sorted(x) for x in left] == [[0, 1, 2, 3, 4], [0, 2, 3, 4], [0, 2, 4], [0, 2, 4]]
    assert "ann@mail7" not in left[-1][4].text and left[-1][4].n_chars == len(left[-1][4].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 2, 4} and sum(r.length for r in packed) > 1000
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
