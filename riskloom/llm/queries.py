"""Corpus jobs over a folder of tables: each reads whole tables and returns a compact result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, language, language_model, lines, packing, personal_data, quality, simhash, substrings, \
    tokens, toxicity, vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words they take up."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by fingerprints of three-word shingles, two bits apart at most."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, half=1)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024, each text ended by id 2.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokens.token_pieces(_table(spark, data_dir, "documents"), tokenizer, end_id=2, capacity=1024)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, capacity=1024)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that a document with a smaller id has."""
    left = substrings.remove_repeats(_table(spark, data_dir, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label: cosine 0.93 and more."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that came before, exactly or with an edit for every 15 characters, two at most."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, edits=2)


def _fold(folds: int) -> Column:
    """Fold of a row for held-out tests, by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; those of fold 2 of 4 teach nothing."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify_language(docs, docs.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 0 of 5 teach nothing."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(docs, docs, labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the documents of fold 2 of 4 and their labels teach nothing."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(docs, docs.where(_fold(4) != 2), labels)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a language model; those of fold 2 of 7 teach nothing."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, docs.where(_fold(7) != 2))
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
