"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from edgeprof.llm.common import read, stored


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = read(spark, odd_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.where("start = 0").count() == counts[4]


def test_rows_without_an_id_of_their_own(spark, odd_dir):
    """Missing and repeated ids: a poor row goes alone, and of equal rows one stays."""
    good = [" ".join(f"word{k}x{i}" for i in range(80)) for k in range(6)]
    poor = "too short"
    rows = [(None, good[0]), (None, good[0]), (None, poor), (7, good[1]), (7, poor), (8, good[2]), (8, good[2]),
            (9, good[3]), (10, good[3] + " end"), (None, good[4]), (None, None), (11, good[5])]
    docs = spark.createDataFrame([(k, t, "xx", "s", 1) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    judged = stored(corpus_pipeline.apply_quality_rules(spark, docs, odd_dir), "stage")
    assert sorted(map(str, judged.select("doc_id", "text").collect())) == sorted(
        str(r) for r in docs.select("doc_id", "text").collect() if r.text not in (None, poor))
    left = stored(corpus_pipeline.drop_near_duplicates(spark, judged, odd_dir), "stage")
    assert left.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in left.select("doc_id", "text").collect()) == sorted(
        [(good[0], None), (good[1], 7), (good[2], 8), (good[3], 9), (good[4], None), (good[5], 11)], key=str)
