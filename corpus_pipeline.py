"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept and the folder of input tables.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm import queries
from chatpulse.llm.columns import unused_names
from chatpulse.llm.near_duplicates import near_duplicate_groups
from chatpulse.llm.packing import pack_documents
from chatpulse.llm.repeated_passages import remove_repeated_passages
from chatpulse.llm.source_mixing import mix_sources
from chatpulse.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects; the model is fitted to the folder's labels."""
    score = toxicity("text", queries.toxicity_model(spark, sf_dir))
    [name] = unused_names(docs, "_score")
    return docs.withColumn(name, score).where(F.col(name) < queries.TOXIC_FROM).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id; rows without an id come last.

    Ids may be null, repeat or name several texts, so rows are numbered.  The
    numbers are written, as a second reading could deal them differently.
    """
    [row] = unused_names(docs, "_row")
    rows = materialize(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(rows.select(row, "text"), row).select(row, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents without a word left go.

    Texts that lose nothing stay as they are.
    """
    cut = remove_repeated_passages(docs).withColumn(
        "text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return (cut.where("n_removed = 0 OR n_removed < n_words")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks, 0 to 3 times."""
    [copy] = unused_names(docs, "_copy")
    return (mix_sources(docs).where("copies > 0")
            .withColumn(copy, F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, queries.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
