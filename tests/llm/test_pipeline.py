"""The pipeline keeps the columns of its documents and what each stage decides."""

import corpus_pipeline


def test_stages_follow_each_other(spark, base_dir, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base_dir).dtypes == docs.dtypes, name
    packed = corpus_pipeline.run(spark, base_dir)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.7 * docs.count() < len(kept) < docs.count()


def test_stages_take_empty_tables(spark, base_dir, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base_dir).count() == 0, name
