"""Turn a table of documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes as
Parquet and reads again for the next one.  All stages but the last return the columns of
``documents``.  A document without doc_id can't be named in a decision and passes the filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, lines, packing, simhash, tokens, toxicity
from riskloom.llm.store import join_texts, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``."""
    return join_texts(docs, stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", F.lit(40), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as the labelled ones show it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(docs, docs, labels)
    return _without(docs, scores.where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that came before, exactly or with an edit for every 15 characters, two at most; every document stays, if only empty."""
    left = lines.remove_repeated_lines(docs, edits=2).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, half=1)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.where(F.size("hit_words") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(tokens.token_pieces(docs, tokenizer, end_id=2, capacity=1024), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
