"""From raw documents to token ids: known language, no near-duplicates, mixed sources, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsweep.llm import byte_bpe, languages, mixing, simhash
from cardsweep.llm.storage import discard, scratch_tables, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return languages.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources weigh 1, 2, 3 in turn."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids instead of texts, with digests that show they decode to the same bytes."""
    return byte_bpe.round_trip(docs, byte_bpe.multilingual_ranks(), keep_ids=True).drop("text")


STAGES = [("language", keep_known_languages), ("near_duplicates", drop_near_duplicates),
          ("mixture", mix_sources), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read by the next.

    Only the last result stays: a stage's own tables are deleted after it, and
    its result once the next stage's is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_tables(spark):
            result = stored(stage(spark, docs, sf_dir), name, keep=True)
        discard(docs)
        docs = result
    return docs
