"""From raw documents to subword pieces, in stages that each write their result.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it
kept, and returns the columns of the documents; the last one returns pieces. ``run`` writes
each stage as Parquet into the shared folder and reads it again, so a lost executor or a
restart costs one stage at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import workspace
from dockstat.llm import contamination, language, near_duplicates, personal_data, subwords

#: Documents whose words belong to any learned language with a lower mean probability are
#: rejected. Texts in several languages stay above it, however their words are shared out.
LEAST_CERTAINTY = 0.5


def _keep(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", how).select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and set ``lang`` to the one found."""
    found = language.predict_language(docs, language.fit(docs))
    clear = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY))
    found = clear.select("doc_id", "lang_pred").dropDuplicates(["doc_id"]).hint("shuffle_hash")
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    return _keep(docs, groups.where("doc_id = group_id").distinct(), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep(docs, contamination.find_contamination(docs, benchmark), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in place of each piece of personal data, and count the characters anew."""
    weights = personal_data.train()
    masked = F.pandas_udf(lambda texts: texts.map(lambda text: personal_data.mask(text, weights)), "string")
    docs = docs.withColumn("text", masked("text"))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the ids of the text's subword pieces."""
    return subwords.encode(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = workspace.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
