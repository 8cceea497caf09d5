import brute
from pyspark.sql import functions as F

from spindex.plans import corpus_jobs, indexing


def as_dict(df):
    return {(r.term, r.article_id): r.tf for r in df.collect()}


def test_build_index_matches_brute_force(spark, tables, stops):
    rows = brute.load(tables, "articles")
    assert as_dict(indexing.build_index(spark, tables, 1100)) == brute.index(rows, stops, 1100)
    assert as_dict(indexing.build_index(spark, tables, 37)) == brute.index(rows, stops, 37)


def test_full_index_matches_brute_force(spark, tables, stops):
    rows = brute.load(tables, "articles")
    assert as_dict(indexing.build_full_index(spark, tables)) == brute.index(rows, stops, None)


def test_each_series_slice_equals_its_own_build(spark, tables, stops):
    rows = brute.load(tables, "articles")
    series = indexing.build_index_series(spark, tables).collect()
    sizes = sorted({r["size"] for r in brute.load(tables, "slice_sizes") if r["size"] and r["size"] >= 1})
    assert sorted({r.size for r in series}) == sizes
    for size in sizes:
        got = {(r.term, r.article_id): r.tf for r in series if r.size == size}
        assert got == brute.index(rows, stops, size), size


def test_catalog_lists_valid_sizes_only(spark, tables):
    catalog = {r.size: r.index_name for r in indexing.write_catalog(spark, tables).collect()}
    assert all(s >= 1 for s in catalog)
    assert catalog[1100] == "generated_index_1100"


def test_index_write_replaces_only_its_size(spark, tables):
    before = indexing.index_scan(spark, tables, 100).count()
    first = indexing.index_write(spark, tables, 1100).count()
    second = indexing.index_write(spark, tables, 1100).count()
    assert first == second
    assert indexing.index_scan(spark, tables, 100).count() == before


def test_resume_rebuilds_only_missing(spark, tables):
    indexing.build_index_series(spark, tables)
    resumed = {r.size: r.rebuilt for r in indexing.resume_index_series(spark, tables).collect()}
    assert not any(resumed.values())


def test_term_statistics_laws(spark, tables):
    tdf = corpus_jobs.term_document_frequency(spark, tables)
    assert tdf.where(F.col("cf") < F.col("df")).count() == 0
    stats = corpus_jobs.article_length_stats(spark, tables)
    assert stats.where((F.col("n_distinct_terms") > F.col("n_terms")) | (F.col("n_terms") > F.col("n_words"))).count() == 0


def test_posting_lists_round_trip(spark, tables):
    lists = corpus_jobs.posting_lists(spark, tables)
    back = as_dict(corpus_jobs.distinct_postings(spark, tables))
    assert back == as_dict(indexing.index_scan(spark, tables))
    total = lists.select(F.sum(F.size("article_ids"))).first()[0]
    assert total == sum(back.values())


def test_resume_after_partial_build(spark, tables, tmp_path):
    from spindex.plans.indexing import build_sizes, requested_sizes

    old = spark.conf.get("spindex.store.dir")
    spark.conf.set("spindex.store.dir", str(tmp_path / "store"))
    try:
        sizes, _ = requested_sizes(spark, tables)
        build_sizes(spark, tables, sizes[:2])
        resumed = {r.size: r.rebuilt for r in indexing.resume_index_series(spark, tables).collect()}
        assert resumed == {s: s not in sizes[:2] for s in sizes}
        again = {r.size: r.rebuilt for r in indexing.resume_index_series(spark, tables).collect()}
        assert not any(again.values())
    finally:
        spark.conf.set("spindex.store.dir", old)
