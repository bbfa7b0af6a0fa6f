"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes it as Parquet under the cluster's shared folder and reads it again as
the next stage's input. All stages but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm import bpe, language, mixing, near_duplicates, quality
from orderflow.llm.jobs import LANGUAGE_SAMPLE, documents, tokenizer_file
from orderflow.session import new_run_folder, storage_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents have."""
    sample = language.labelled_sample(docs, per_language=LANGUAGE_SAMPLE)
    return language.keep_identified(docs, language.learn(*sample, tokenizer_file("byte_bpe_50k.tiktoken")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    storage_root(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or dropped so that sources meet their target shares."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's table."""
    path = new_run_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
