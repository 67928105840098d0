"""One ``(spark, tables_dir)`` function for each operation on the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm import (
    contamination,
    credentials,
    language,
    page_text,
    personal_data,
    repeated_bytes,
    repeated_passages,
    subwords,
    text_quality,
    vector_search,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once all repeated 400-byte strings are gone."""
    cut = repeated_bytes.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words from earlier documents are gone."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows to every vector whose id is divisible by 50."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def credentials_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked credential parts in each document."""
    report = credentials.credential_report(_table(spark, tables_dir, "documents"))
    return report.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, each with the list of its items."""
    pairs = contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return pairs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"), F.max("similarity").alias("similarity")
    )


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def _held_out() -> Column:
    """A quarter of the documents, by their id, from which no language is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of the documents not held out."""
    documents = _table(spark, tables_dir, "documents")
    predicted = language.predict_language(documents, language.fit(documents.where(~_held_out())))
    return predicted.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = page_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's subword pieces, their number and a digest of what they decode to."""
    decoded = subwords.decode(subwords.encode(_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", "pieces", "n_pieces", F.sha2("text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's chance of being a good one, learned from the labels of two thirds of the documents."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = text_quality.score_quality(documents, text_quality.fit(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
