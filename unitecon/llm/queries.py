"""The operators applied to the corpus tables of one folder, with compact results.

Each function reads its whole table and returns per row what a caller needs to check or join the
operator's work: decisions, counts and hashes in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm import (
    embedding_join,
    exact_dedup,
    html_extraction,
    language_id,
    mixing,
    ngram_join,
    packing,
    periodic_runs,
    secrets,
    substring_dedup,
    suffix_dedup,
    token_counts,
    whitening,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the equal document that stays and the size of its group."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"), hash_all=True)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, counts of each kind of credential and their spans."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words that the mix of sources takes."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, words in passages of 35 or more that repeat, and a hash of the rest."""
    return substring_dedup.remove_repeated_passages(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, bytes in strings of 200 or more that repeat, and a hash of the rest."""
    return suffix_dedup.remove_repeated_bytes(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, source_dir, "documents"), vocabulary)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = language_id.fit_languages(docs.where(~held_out).select("lang", "text"))
    return language_id.identify_language(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "rejected")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return html_extraction.extract_main_text(_table(spark, source_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector, its near-duplicates by cosine and the group they form."""
    return embedding_join.similar_vectors(_table(spark, source_dir, "embeddings"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the group of near copies it belongs to."""
    return ngram_join.near_duplicates(_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector and principal component, the vector's whitened coordinate."""
    vectors = _table(spark, source_dir, "embeddings")
    fitted = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, fitted)
    error = whitening.identity_error(found, len(fitted.explained))
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its tokens in a lower-case word vocabulary, and whether they exceed one sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), vocabulary).withColumn(
        "over_limit", F.col("n_tokens") > packing.LENGTH)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, its runs of repeated words, the strongest one, and hashes of all runs and of the text without them."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
