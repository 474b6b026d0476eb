"""The stages from raw documents to token sequences, one after the other."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    columns = documents.columns
    total = documents.count()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.materialize(stage(spark, documents, small), name)
        assert documents.columns == columns
        kept[name] = documents.count()
    assert kept["language"] == kept["boilerplate"] == total
    assert 0 < kept["near_duplicates"] == kept["secrets"] < total
    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, small)
    assert pieces.select("doc_id").distinct().count() == kept["secrets"]


def test_documents_in_untaught_languages_are_dropped(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    documents = documents.withColumn("lang", F.when(F.col("doc_id") % 10 != 0, F.col("lang")))
    foreign = ["Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах."]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], documents.schema)
    kept = corpus_pipeline.keep_known_languages(spark, documents.union(added), small)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in documents.collect())
