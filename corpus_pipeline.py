"""Clean a corpus of documents and turn it into tokens, one stored stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import encoded
from starmart.llm.decontaminate import contamination, is_contaminated
from starmart.llm.language_id import fit_languages, language
from starmart.llm.secret_scan import fit_secret_scanner, without_secrets
from starmart.llm.simhash import without_near_duplicates
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language; documents in none of the learned languages go, none if nothing was labelled."""
    model = fit_languages(docs.select("text", "lang"))
    if not model.languages:
        return docs
    known = docs.withColumn("lang", F.struct(F.col("lang").alias("old"), language("text", model).alias("new")))
    return known.where(~F.col("lang.new.rejected")).withColumn("lang", F.col("lang.new.lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are, to a twentieth or more, passages of benchmark items."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    # Contaminated documents grow with the corpus, so they are shuffled at every size, never broadcast.
    return docs.join(found.hint("merge"), same, "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    clean = docs.withColumn("text", without_secrets("text", fit_secret_scanner(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id, source and language."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = docs.select("doc_id", "source", "lang", encoded("text", rank_file).alias("token_ids"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next begins."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
