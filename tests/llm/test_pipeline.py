"""The whole corpus pipeline over a small folder of documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from showlake.llm import exact_dedup, near_duplicates


def test_stages_run_on_what_the_last_one_kept(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small).checkpoint()
        counts.append(docs.count())
        if name != "token encoding":
            assert docs.columns == columns
        if name == "near duplicates":
            assert exact_dedup.groups_of_copies(docs).where("group_size > 1").count() == 0
            assert near_duplicates.similar_groups(docs).where("component_id <> doc_id").count() == 0
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5]
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens > 0 for r in docs.collect())
