"""The operators of this package applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import decoded, encoded
from starmart.llm.decontaminate import contamination, is_contaminated
from starmart.llm.hidden_markov import language_model_scores
from starmart.llm.language_id import fit_languages, language
from starmart.llm.license_scan import license_matches
from starmart.llm.repetition import repetition_verdict
from starmart.llm.secret_scan import fit_secret_scanner, secret_spans
from starmart.llm.simhash import near_duplicates
from starmart.llm.vector_duplicates import vector_duplicates
from starmart.llm.whitening import whitened_vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = _documents(spark, folder).select("doc_id", license_matches("text").alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_phrases").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
        "found.spans",
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return _documents(spark, folder).select("doc_id", repetition_verdict("text").alias("r")).select("doc_id", "r.*")


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and digests of the ids and of the bytes that they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = _documents(spark, folder).select("doc_id", encoded("text", rank_file).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decoded("ids", rank_file), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: 3-word shingles, fingerprints at 2 or fewer differing bits."""
    groups = near_duplicates(_documents(spark, folder), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = _documents(spark, folder)
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: known forms, and runs of characters that look random."""
    docs = _documents(spark, folder)
    scanner = fit_secret_scanner(docs)
    found = docs.select("doc_id", secret_spans("text", scanner).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 13 words of benchmark items in every document, and items with a passage of which up to 2 words were changed."""
    found = contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), window=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "near_items",
    )


def hidden_markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = _documents(spark, folder).select("doc_id", "text", (~held_out).alias("learn"))
    return language_model_scores(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of at least 0.98."""
    return vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.98)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight main components of every vector, whitened; a deviation beyond 64 bits is NULL."""
    found = whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
