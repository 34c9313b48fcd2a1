"""Stages of the corpus pipeline on small made-up corpora."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_with_benchmark_items_go(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(20)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, text(60), i) for i in range(20)] + [(None, text(30), 1), (None, text(30), 1), (3, text(40), 2), (30, "", 0), (31, None, 0)]
    held = [(40, f"{text(30)} {item} {text(5)}", 1), (None, item, 1), (5, item.upper(), 1)]
    docs = spark.createDataFrame(rows + [rows[0]] + held, "doc_id long, text string, item_id int")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows + [rows[0]], key=str)
    assert not corpus_pipeline.drop_contaminated(spark, docs.limit(0), str(tmp_path)).collect()
