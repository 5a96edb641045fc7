"""The operators applied to whole tables of a folder.

Each function takes the session and the folder that holds ``<table>.parquet``,
runs an operator with its production settings over every row and returns one
result row per row, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.ball_tree_search import largest_inner_products
from chatpulse.llm.columns import lower_ascii
from chatpulse.llm.decontamination import find_benchmark_text
from chatpulse.llm.filter_audit import audit_filters
from chatpulse.llm.html_text import main_text
from chatpulse.llm.language_id import language, train_language_model
from chatpulse.llm.manifest import field_digest, merkle_proofs
from chatpulse.llm.near_duplicates import near_duplicate_groups
from chatpulse.llm.packing import pack_documents
from chatpulse.llm.partition_search import nearest_neighbours
from chatpulse.llm.repeated_passages import remove_repeated_passages
from chatpulse.llm.sharding import shard_documents
from chatpulse.llm.source_mixing import mix_sources
from chatpulse.llm.toxicity import ToxicityModel, toxicity, train_toxicity_model
from chatpulse.llm.words import in_small_batches

TOXIC_FROM = 0.3
LABELLED_ROWS = 20_000  # the most that the toxicity model is fitted to
TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{folder}/{name}.parquet"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return (_read(spark, folder, "pages").select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards of equal row counts, equal texts together."""
    return (shard_documents(_read(spark, folder, "documents"), 24)
            .withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model fitted to labelled documents; a quarter of all ids is held out for tests."""
    labels = (_read(spark, folder, "labels").where((_fold(4) != 2) & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    # At most LABELLED_ROWS pairs of numbers.
    return train_toxicity_model(_read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    model = toxicity_model(spark, folder)
    return (_read(spark, folder, "documents")
            .select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                    toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by cosine."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language("text", train_language_model(docs.where(_fold(5) != 0)))
    return (docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every 50th one, in integer steps of 1/256."""
    return largest_inner_products(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return pack_documents(_read(spark, folder, "documents"), tokenizer_path())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in windows of benchmark items, and in which items'."""
    found = find_benchmark_text(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it uncovers texts changed to lower case.

    A third of the documents, by a checksum of the id, are checked with such a text.
    """
    def digest(text: Column) -> Column:
        return field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = _read(spark, folder, "documents").select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), digest(F.col("text")).alias("node"),
        F.when(changed, digest(lower_ascii(F.col("text")))).alias("claimed"))
    return merkle_proofs(leaves).select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root",
        F.sha2("proof", 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
