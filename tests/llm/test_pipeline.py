"""The stages run on one another's results, and each one's decisions take effect."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_stages(spark, request, name):
    folder = request.getfixturevalue(name)
    docs = start = spark.read.parquet(f"{folder}/documents.parquet").cache()
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.dtypes == start.dtypes
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[1] < sizes[0] and sizes[3] < sizes[2] and sizes[4] > 0.3 * sizes[0]
    bad = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 0")
    assert docs.join(bad, "doc_id").count() < 0.1 * bad.count()


def test_run_gives_documents_with_copies(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and all(r.copies >= 1 and r.text is not None for r in rows)


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
