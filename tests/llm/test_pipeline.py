import corpus_pipeline


def test_stages_keep_the_columns_and_survive_odd_and_empty_tables(spark, sf0001, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, sf0001).columns == docs.columns
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf0001)
        docs.count()


def test_pipeline_drops_copies_and_benchmark_text(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = pieces.select("doc_id").distinct().count()
    assert documents.select("text").distinct().count() >= kept > documents.count() / 2
    assert pieces.selectExpr("sum(length) AS n").first().n == pieces.dropDuplicates(["doc_id"]).selectExpr("sum(doc_tokens) AS n").first().n
