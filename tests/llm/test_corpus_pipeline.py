"""The pipeline stage by stage: what each drops, and what it must keep."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm import decontamination, secrets, similarity, texts


def test_stages(spark, dataset):
    root, _ = dataset
    docs = texts.documents(spark, root)
    columns, before = docs.columns, docs.count()
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        kept[name] = docs.count()
        if name != "tokens":
            assert docs.columns == columns
        if name == "near_copies":
            groups = [r.component_id for r in similarity.similar_groups(docs).collect()]
            assert len(set(groups)) == len(groups)
        if name == "benchmark":
            found = decontamination.benchmark_matches(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
            assert found.where("size(hit_words) > 0").count() == 0
        if name == "secrets":
            assert not any(secrets.find_spans(r.text or "") for r in docs.select("text").collect())
    assert before > kept["quality"] > kept["near_copies"] > kept["benchmark"] == kept["secrets"] == kept["tokens"] > before / 2
