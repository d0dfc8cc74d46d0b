"""Jobs over the whole tables of a data folder; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    bpe,
    decontamination,
    language,
    language_model,
    nearest_vectors,
    personal_data,
    quality,
    repeated_passages,
    vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark passages cover, the items they come from, and the verdict."""
    judged = decontamination.judge_contamination(_documents(spark, folder), _table(spark, folder, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _list_digest(F.col("items")).alias("items_sha256"), "contaminated")


def _remainder(divisor: int) -> Column:
    """Deals documents to parts by their id alone; a document without an id counts as 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = language.learn_languages(documents.where(_remainder(5) != 0))
    held_out = documents.select("doc_id", "text", (_remainder(5) == 0).alias("held_out"))
    return language.predict_language(held_out, model, keep_text=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(documents).drop("text", "lang")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of the token ids and of the bytes they decode to."""
    encoded = bpe.encode_documents(_documents(spark, folder), keep_text=False)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the patterns find, and all spans as text."""
    found = personal_data.find_personal_data(_documents(spark, folder), keep_text=False)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_rule = F.filter("spans", lambda s: s["by_rule"])
    kinds = F.transform(by_rule, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage, and a digest of the others."""
    left = repeated_passages.remove_repeated_passages(_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model learnt from six sevenths of them."""
    documents = _documents(spark, folder)
    learnt = _remainder(7) != 2
    model = language_model.KatzModel(documents.where(learnt))
    scored = language_model.score_documents(documents.withColumn("held_out", _remainder(7) == 2), model, learnt)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def nearest_vectors_of_some(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector with all others."""
    whole = vectors.whole_vectors(_table(spark, folder, "embeddings"), scale=64)
    table = nearest_vectors.with_pivot_distances(whole)
    return nearest_vectors.nearest_vectors(table.where(F.col("vec_id") % 20 == 0), table, k=20)
