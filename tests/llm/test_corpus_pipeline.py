import os

import corpus_pipeline
from riskframe.llm.common import table


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.staged(kept, "test")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 < counts[4]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 4096").count() == 0


def test_stages_take_odd_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    odd = table(spark, folder, "documents")
    for docs in (odd, odd.filter("false")):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() >= 0
