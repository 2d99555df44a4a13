"""Corpus preparation: from raw documents to token ids, stage by stage.

``run(spark, folder)`` applies :data:`STAGES` to ``<folder>/documents.parquet``. Each
stage takes ``(spark, docs, folder)`` and gives the next one's documents; its result is
written and read back, so a stage is computed once and a lost executor costs no more
than the stage at hand. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.llm import decontamination, personal_data, queries, simhash, toxicity
from quadra.llm.bpe import BytePairTokenizer
from quadra.sources.files import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model scores below one half."""
    return docs.where(toxicity.score(queries.toxicity_model(spark, folder)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash.first_of_each_group(docs, words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.without_contamination(docs, queries.read(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = personal_data.redact(F.col("text"), personal_data.train(docs))
    return docs.withColumn("text", redacted).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-pair token ids of each document."""
    tokenizer = BytePairTokenizer(spark, queries.tokenizer_path("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", tokenizer.encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
