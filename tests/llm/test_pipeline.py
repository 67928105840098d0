"""The corpus pipeline end to end on the smallest tables."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from dockstat.llm import queries, subwords


def test_clear_texts_in_several_languages_are_kept(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    parts = {lang: " ".join(docs.where(F.col("lang") == lang).orderBy("doc_id").first().text.split()[:80]) for lang in ("en", "fr", "de")}
    made_up = {-1: " ".join(parts.values()), -2: "αβγ δεζη θικ λμν ξοπρ στυ φχψω " * 20}
    for i, text in made_up.items():
        docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(i).cast("long")).withColumn("text", F.lit(text)).withColumn("lang", F.lit(None).cast("string")))
    kept = corpus_pipeline.identify_language(spark, docs, tables_dir)
    assert [row.doc_id for row in kept.where("doc_id < 0").collect()] == [-1]


def test_encoded_documents_hold_their_pieces(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    encoded = subwords.encode(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    got = queries.encoded_documents(spark, tables_dir)
    assert {row.doc_id: row.pieces for row in got.collect()} == {row.doc_id: row.pieces for row in encoded.collect()}


def test_stages_keep_the_columns_and_their_decisions_take_effect(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    extra = docs.limit(1).withColumn("text", F.lit("12 34")).withColumn("doc_id", F.lit(-1).cast("long"))
    copy = docs.limit(1).withColumn("doc_id", F.lit(10**9).cast("long"))
    kept = corpus_pipeline.identify_language(spark, docs.union(extra).union(copy), tables_dir)
    assert kept.columns == docs.columns and kept.where("doc_id = -1").isEmpty()
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, tables_dir)
    assert kept.columns == docs.columns and kept.where(f"doc_id = {10**9}").isEmpty()
    result = corpus_pipeline.run(spark, tables_dir)
    assert result.columns == ["doc_id", "pieces"]
    assert 0 < result.count() <= docs.count()
