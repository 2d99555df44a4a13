"""Jobs over a folder of corpus tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.llm import curve_search, decontamination, filter_audit, hard_negatives, language, licenses, sampling, simhash, toxicity, vector_search
from quadra.llm import personal_data as pii
from quadra.llm.bpe import BytePairTokenizer
from quadra.llm.token_store import read_token_store, write_token_store
from quadra.sources.files import new_output_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files and read back each document's place, length and checksum."""
    store = new_output_dir(spark, "token_store")
    write_token_store(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), store, end_id=0)
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids_le").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes decoded from them."""
    tokenizer = BytePairTokenizer(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = read(spark, folder, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", tokenizer.decode(F.col("ids")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """A factorization machine trained on the labelled documents outside the held-out fold."""
    return toxicity.train(read(spark, folder, "documents"), read(spark, folder, "labels").where(~sampling.held_out(5, 0)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    model = toxicity_model(spark, folder)
    scored = read(spark, folder, "documents").select("doc_id", sampling.held_out(5, 0).alias("held_out"), toxicity.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether the prediction is ambiguous."""
    documents = read(spark, folder, "documents")
    model = language.train(documents.select("doc_id", "text", "lang").where(~sampling.held_out(4, 2)))
    found = documents.select("doc_id", sampling.held_out(4, 2).alias("held_out"), language.predict(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth one, by exact integer inner product."""
    embeddings = read(spark, folder, "embeddings")
    return vector_search.top_k(embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    documents = read(spark, folder, "documents")
    found = pii.find_spans(documents, pii.train(documents))

    def printed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*map(printed, kinds)), ",")

    base = list(pii.PATTERNS)
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed([*base, *pii.LEARNED]).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that documents hold."""
    return licenses.scan(read(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for the five best positives of every hundredth vector.

    Every seventh vector counts under the next label, so that labels and positions disagree
    in places, as they do in hand-labelled data.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth one, by inner product along space-filling curves."""
    embeddings = read(spark, folder, "embeddings")
    return curve_search.nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of the filters."""
    return filter_audit.audit(read(spark, folder, "documents"), read(spark, folder, "labels"))
