"""Corpus jobs of (spark, data_dir): each applies one operator to a whole table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    bpe, compression_score, language, mixing, near_duplicates, quality, sentence_pieces, severity, token_files,
)
from orderflow.session import new_run_folder, storage_root

END_OF_TEXT = 2
BLOCK_BYTES = 16 << 20  # text that a task scores at a time
TOXICITY_SAMPLE = 1000  # toxic labelled texts, and clean ones, that a toxicity model learns from
LANGUAGE_SAMPLE = 400  # labelled texts that a language model learns from, for each language


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts that a document always falls into, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as a file set and report each document from it."""
    path = new_run_folder(spark, "token-ids")
    token_files.write_token_files(
        documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_TEXT
    )
    return token_files.read_token_documents(spark, path)


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from four fifths of them."""
    docs = documents(spark, data_dir)
    texts, languages = language.labelled_sample(docs.filter(fold() != 0), per_language=LANGUAGE_SAMPLE)
    model = language.learn(texts, languages, tokenizer_file("byte_bpe_50k.tiktoken"))
    found = language.identify(docs, model, ["doc_id"])
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def compression_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-context model and with word counts of four fifths of them."""
    storage_root(spark)
    docs = documents(spark, data_dir)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scores = compression_score.score_documents(docs, fold() != 1, blocks=1 + size // BLOCK_BYTES)
    return scores.select("doc_id", (fold() == 1).alias("held_out"), *scores.columns[1:])


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document's toxicity with a model learned from labelled documents."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = severity.learn(*severity.labelled_sample(docs, labels, per_class=TOXICITY_SAMPLE))
    return severity.grade_documents(docs, model)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's text and say whether the quality rules keep it."""
    return quality.report(documents(spark, data_dir))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document goes into a mix that gives each source its target share of words."""
    plan = mixing.plan_mix(documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their word pairs; one of each group is kept."""
    storage_root(spark)
    return near_duplicates.find_near_duplicates(documents(spark, data_dir), width=2)


def sentence_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with a sentence-piece model; digests of the ids and of the decoded text."""
    found = sentence_pieces.encode_documents(
        documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), decoded=True
    )
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
