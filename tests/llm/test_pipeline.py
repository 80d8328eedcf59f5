"""The whole pipeline on odd and empty tables."""

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from karatflow.sources import store


def folder_of(docs):
    folder = tempfile.mkdtemp(prefix="kf-docs-")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_stages_keep_good_documents_and_leave_one_table(spark, folder, odd_docs, no_docs):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    # The table's own documents, each good one twice, next to the odd ones.
    docs = documents.unionByName(documents.withColumn("doc_id", F.col("doc_id") + 1_000_000)).unionByName(odd_docs, allowMissingColumns=True)
    before = store.intermediates()
    pieces = corpus_pipeline.run(spark, folder_of(docs))
    assert len([p for p in store.intermediates() if p not in before]) == 1
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept and max(k for k in kept if k is not None) < 1_000_000
    assert sum(labels.get(k, 1) for k in kept) > 0.95 * len(kept)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs.limit(0), "")
        assert docs.count() == 0 and len(docs.columns) == len(documents.columns) + 2
    assert corpus_pipeline.run(spark, folder_of(no_docs)).count() == 0
