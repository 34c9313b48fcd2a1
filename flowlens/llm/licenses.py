"""Licence notices in texts, found by diagonal voting.

Every pair of neighbouring words is joined with its places in the licence templates. The
difference of the two places names a diagonal; a template that stands in a text puts all its
votes on one, or on neighbouring ones where words were added or left out. Those spans are
then compared with the text word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import original_id, table, with_id
from flowlens.llm.words import slices, split_words, utf8

#: Words are runs of digits, letters and non-ASCII characters; A-Z are lower-cased before.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
TO_SPACE = bytes(32 if b in SEPARATORS else b for b in range(256))
#: Phrases that name a licence, wherever they stand.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Sentences of licence notices, which may be worded a little differently.
NOTICES = (
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("public-domain", "free and unencumbered software released into the public domain"),
)
TEMPLATES = tuple((label, words.encode().split()) for label, words in PHRASES + NOTICES)
#: Pairs of these words are too common to vote for a notice.
COMMON = {b"the", b"of", b"to", b"and", b"in", b"a", b"or", b"is", b"this", b"with", b"under", b"any", b"it", b"are", b"into"}
#: Diagonals this close belong to one span, and the share of a notice's words that must stand in it.
GAP, LEAST_SHARE = 3, 0.7


def template_grams(spark: SparkSession) -> DataFrame:
    """Places of word pairs in the templates: (gram, template, place)."""
    found = split_words([b" ".join(words) for _, words in TEMPLATES], SEPARATORS)
    at, grams = found.runs(2)
    rows = []
    for i, gram in zip(at.tolist(), grams.view(np.int64).tolist()):
        number = int(found.doc[i])
        place = i - int(found.first[number])
        if number < len(PHRASES) or not COMMON.issuperset(TEMPLATES[number][1][place : place + 2]):
            rows.append((gram, number, place))
    return spark.createDataFrame(rows, "gram long, template int, place int")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all neighbouring words of each text, by place; the last word has none."""
    for batch in slices(batches):
        words = split_words([t.translate(TO_SPACE) for t in utf8(batch.column("text"), lower=True)])
        at, grams = words.runs(2)
        cuts = np.searchsorted(at, words.first)
        yield pa.record_batch({"id": batch.column("id"), "grams": pa.ListArray.from_arrays(
            pa.array(cuts, pa.int32()), pa.array(grams.view(np.int64)))})


def _spans(docs: DataFrame) -> DataFrame:
    """Possible spans of each document: template, and the first and last diagonal."""
    templates = F.broadcast(template_grams(docs.sparkSession))  # one row for each pair of words in the constants above
    votes = docs.mapInArrow(_grams, "id long, grams array<long>").select("id", F.posexplode("grams").alias("at", "gram")).join(
        templates, "gram").groupBy("id", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.count("*").alias("votes"))
    exact = F.col("template") < len(PHRASES)
    needed = F.element_at(F.array(*(F.lit(len(w) - 1) for _, w in TEMPLATES)), F.col("template") + 1)
    phrases = votes.where(exact & (F.col("votes") >= needed)).select("id", "template", F.col("diagonal").alias("low"), F.col("diagonal").alias("high"))
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > GAP).cast("int")
    notices = votes.where(~exact).withColumn("apart", F.coalesce(apart, F.lit(1))).withColumn("span", F.sum("apart").over(order)).groupBy(
        "id", "template", "span").agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.sum("votes").alias("votes"))
    notices = notices.where(F.col("votes") >= needed * LEAST_SHARE / 2).select("id", "template", "low", "high")
    return phrases.union(notices).groupBy("id").agg(F.collect_list(F.struct("template", "low", "high")).alias("spans"))


RESULT = "id long, n_words long, places array<int>, base_labels array<string>, labels array<string>, score double"


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document's spans with its words."""
    for batch in slices(batches):
        rows = []
        for doc_id, text, spans in zip(batch.column("id").to_pylist(), utf8(batch.column("text"), lower=True), batch.column("spans").to_pylist()):
            words = text.translate(TO_SPACE).split()
            places, base, labels, score = set(), set(), set(), 0.0
            for span in spans or ():
                label, wanted = TEMPLATES[span["template"]]
                starts = range(span["low"], span["high"] + 1)
                held = sum(any(0 <= s + i < len(words) and words[s + i] == w for s in starts) for i, w in enumerate(wanted)) / len(wanted)
                if span["template"] < len(PHRASES):
                    if held < 1:
                        continue
                    places.add((span["low"], span["template"]))
                    base.add(label)
                if held >= LEAST_SHARE:
                    labels.add(label)
                    score = max(score, held)
            rows.append((doc_id, len(words), sorted(at for at, _ in places), sorted(base), sorted(labels), score))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.list_(pa.int32()), *(pa.list_(pa.string()),) * 2, pa.float64()))],
            ["id", "n_words", "places", "base_labels", "labels", "score"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each document names: (doc_id, n_words, places, base_labels, labels, score).

    `places` are the first words of all licence names, counted from 0. `labels` adds what
    notices tell, `score` is the share of the best template that the text holds. A null text
    is empty and has no labels. Every row gets a result; rows that repeat an id are each
    compared with their own text. Other columns are ignored.
    """
    docs = with_id(docs)
    return docs.join(_spans(docs), "id", "left").select("id", "text", "spans").mapInArrow(_verify, RESULT).withColumn(
        "id", original_id(F.col("id"))).withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and labels of every document of the corpus."""
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
