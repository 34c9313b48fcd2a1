"""The corpus pipeline: from raw documents to a table of training tokens.

Each stage works on what the one before it kept. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.io import job_dir
from flowlens.llm.decontamination import find_contamination
from flowlens.llm.mixing import mix, repeat_by_weight
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.storage import small_side, stored, table
from flowlens.llm.token_codes import read_documents, write_tokens
from flowlens.llm.toxicity import learn_lexicon

#: Probability from which a document is rejected as toxic, and the id that closes a document.
TOXIC, END_ID = 0.3, 1


def with_key(docs: DataFrame) -> DataFrame:
    """Documents with `_key`, which differs for different texts even if their ids are equal or null."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from the labelled ones, does not reject."""
    lexicon = learn_lexicon(docs, table(spark, sf_dir, "labels"))
    return docs.where(lexicon.score(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    docs = with_key(docs)
    groups = near_duplicates(docs.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    kept = docs.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    return docs.join(kept, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).drop("_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    The keys of those found are few, so they go to the documents instead of moving all texts.
    """
    docs = with_key(docs)
    found = find_contamination(docs.select(F.col("_key").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    found = stored(found.select(F.col("doc_id").alias("_key")).distinct(), "contaminated")
    return docs.join(small_side(found), "_key", "left_anti").drop("_key")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to the target shares of sources, languages and topics; scarce ones are repeated."""
    return repeat_by_weight(mix(docs)).select(*docs.columns)


def write_token_table(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as a token table, and what it holds of each."""
    path = job_dir(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return read_documents(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_token_table),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
