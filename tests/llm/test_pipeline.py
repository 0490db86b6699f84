"""The whole pipeline on a small corpus with odd rows."""

import os

import pytest

import corpus_pipeline
from tests.llm.helpers import documents, prose

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages(spark, tmp_path):
    texts = [prose(40, n) for n in range(60)]
    texts = [t + " grumblehead" * (n % 4 == 0) for n, t in enumerate(texts)] + [texts[1], None, "", texts[2]]
    folder = str(tmp_path)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n % 4 == 0)) for n in range(60)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if n < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert not set(left["toxicity"]) & set(range(0, 60, 4)) and {1, 2, 3, 60, 61, 62, 63} <= set(left["toxicity"])
    assert sorted(left["exact dedup"]) == sorted(set(left["toxicity"]) - {60, 62, 63})
    assert sorted(left["SimHash near-dedup"]) == sorted(left["exact dedup"])
    assert set(left["packing"]) == set(left["mixing sources to target weights"])


def test_empty_corpus(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
