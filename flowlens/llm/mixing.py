"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are counted by source, language and topic. Raking scales the token weights of
these cells until every margin has its target share, and each document is then sampled with
the probability that its cell's weight asks for. Where a cell has too few tokens, all its
documents are kept and carry a weight above one.

Topics are clusters of documents by their words, fitted on all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import small_side, stored, table
from flowlens.llm.words import slices, split_words, utf8

WORD_CLASSES = 64
#: Each target is a power (0: equal shares, 1: shares as they are) or a share for every value.
TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
ROUNDS = 10


def profiles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the square roots of its words' shares in hashed classes."""
    words = split_words(texts)
    counts = np.zeros((len(texts), WORD_CLASSES))
    np.add.at(counts, (words.doc, (words.hash % np.uint64(WORD_CLASSES)).astype(np.int64)), 1)
    n = np.diff(words.first)
    return n, np.sqrt(counts / np.maximum(n, 1)[:, None])


@dataclass(frozen=True)
class Topics:
    """Cluster centres of word profiles; a document belongs to the nearest."""

    centres: np.ndarray

    def nearest(self, found: np.ndarray) -> np.ndarray:
        return (found @ self.centres.T - (self.centres**2).sum(1) / 2).argmax(1)

    def describe(self, text: Column) -> Column:
        """Number of words and topic of each text; a text without words has topic -1."""
        topics = self

        @F.pandas_udf("n_tokens long, topic int")
        def describe(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for part in parts:
                out = []
                for batch in slices([pa.record_batch({"text": pa.array(part, pa.string())})]):
                    n, found = profiles(utf8(batch.column("text")))
                    out.append(pd.DataFrame({"n_tokens": n, "topic": np.where(n > 0, topics.nearest(found), -1)}))
                yield pd.concat(out) if out else pd.DataFrame({"n_tokens": [], "topic": []})

        return describe(text)


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n, found = profiles(utf8(batch.column("text")))
        yield pa.record_batch({"profile": pa.array(list(found[n > 0].astype(np.float32)), pa.list_(pa.float32()))})


def _sum_clusters(batches: Iterator[pa.RecordBatch], topics: Topics) -> Iterator[pa.RecordBatch]:
    """Sum and number of a task's profiles by nearest centre."""
    total = np.zeros((len(topics.centres), WORD_CLASSES + 1))
    for batch in batches:
        if batch.num_rows:
            found = batch.column("profile").flatten().to_numpy().reshape(-1, WORD_CLASSES)
            np.add.at(total, topics.nearest(found), np.hstack([found, np.ones((len(found), 1))]))
    k, i = np.nonzero(total)
    yield pa.record_batch({"k": k, "i": i, "total": total[k, i]})


def fit_topics(docs: DataFrame, topics: int = 8, rounds: int = 5) -> Topics:
    """Cluster all documents by their words; every round passes over all profiles and moves the centres."""
    rows = stored(docs.select("text").mapInArrow(_profile_rows, "profile array<float>"), "profiles")
    spread = rows.select(F.posexplode("profile").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).collect()
    mean, sd = np.zeros(WORD_CLASSES), np.zeros(WORD_CLASSES)
    for r in spread:
        mean[r.i], sd[r.i] = r.mean, r.sd
    fitted = Topics(mean + sd * np.random.Generator(np.random.PCG64(3)).choice([-1.0, 1.0], (topics, WORD_CLASSES)))
    for _ in range(rounds):
        centres = np.zeros((topics, WORD_CLASSES + 1))
        for r in rows.mapInArrow(partial(_sum_clusters, topics=fitted), "k long, i long, total double").groupBy("k", "i").agg(
                F.sum("total").alias("total")).collect():
            centres[r.k, r.i] = r.total
        n = centres[:, -1:]
        fitted = Topics(np.where(n > 0, centres[:, :-1] / np.maximum(n, 1), fitted.centres))
    return fitted


def _target(cells: DataFrame, name: str, wanted: float | Mapping[str, float]) -> Column:
    """Target share of a cell's value in one margin."""
    if isinstance(wanted, Mapping):
        whole = sum(wanted.values())
        shares = F.create_map(*(F.lit(x) for value, share in wanted.items() for x in (str(value), share / whole)))
        return F.coalesce(F.get(F.array(F.try_element_at(shares, F.col(name))), F.lit(0)), F.lit(0.0))
    margin = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"))
    whole = margin.agg(F.sum(F.pow("tokens", F.lit(wanted)))).first()[0] or 1.0
    return F.pow(F.sum("tokens").over(Window.partitionBy(name)), F.lit(wanted)) / whole


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], rounds: int = ROUNDS) -> DataFrame:
    """Cells with `share`, their part of the mix once every margin has its target.

    `cells` has a string column for each target and `tokens`. Values whose target is not
    reachable, because no cell has tokens for it, leave their share to the others.
    """
    cells = stored(cells.where("tokens > 0"), "cells")
    raked = cells.withColumn("share", F.col("tokens") / F.lit(cells.agg(F.sum("tokens")).first()[0] or 1))
    for name, wanted in targets.items():
        raked = raked.withColumn(f"{name}_target", _target(cells, name, wanted))
    for _ in range(rounds):
        for name in targets:
            margin = F.sum("share").over(Window.partitionBy(name))
            raked = raked.withColumn("share", F.when(margin > 0, F.col("share") * F.col(f"{name}_target") / margin).otherwise(0.0))
    return stored(raked.drop(*(f"{name}_target" for name in targets)), "raked")


def _place(seed: int) -> Column:
    """A number from 0 to 1 that depends on a document's id and text."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def repeat_by_weight(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Rows of `mix`, each as often as its weight says; a hash decides on the fraction."""
    weight = F.col("mix.weight")
    copies = F.floor(weight) + (_place(seed) < weight - F.floor(weight)).cast("int")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop("_copy")


def mix(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Sample documents so that their tokens have the target shares by source, language and topic.

    Returns the sampled rows with all columns and `mix`: n_tokens (words), topic, probability
    and weight. `size` is the wanted number of tokens as a share of what there is. A document
    is kept if a hash of its id and text falls below its probability, so a rerun keeps the
    same ones, and equal rows stay or go together. Null sources and languages are values of
    their own; texts without words are not sampled.
    """
    topics = fit_topics(docs)
    names = list(targets)
    value = lambda name: F.coalesce((F.col("mix.topic") if name == "topic" else F.col(name)).cast("string"), F.lit(""))
    described = docs.withColumn("mix", topics.describe(F.col("text")))
    cell = [value(name).alias(name) for name in names]
    raked = rake(described.select(*cell, "mix.n_tokens").groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), targets)
    whole = raked.agg(F.sum("tokens")).first()[0] or 0
    chances = raked.select(F.struct(*names).alias("_cell"), (F.col("share") * size * whole / F.col("tokens")).alias("_chance"))
    rows = described.withColumn("_cell", F.struct(*cell)).join(small_side(stored(chances, "chances")), "_cell")
    return rows.where(_place(seed) < F.col("_chance")).select(*docs.columns, F.struct(
        "mix.n_tokens", "mix.topic", F.least("_chance", F.lit(1.0)).alias("probability"), F.greatest("_chance", F.lit(1.0)).alias("weight")).alias("mix"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus sampled to flatter shares of sources, languages and topics."""
    return mix(table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "mix.*")
