"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits read as the Latin letters
they stand for, punctuation as space. An Aho-Corasick automaton then finds the lexicon's
words and word beginnings in one pass. Phrases in which such a word is harmless cancel it.
The weights add up, are divided by the number of words and become a probability.

The lexicon and the two numbers of the probability are learned from labelled documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.near_duplicates import shingle_sets
from flowlens.llm.storage import stored, table
from flowlens.llm.words import slices, utf8

#: Letters of other scripts and digits, and the Latin letters they are used for.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Phrases in which an abusive word is meant literally.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum", "stupid mistake")
BEGINNINGS = range(4, 8)
#: Words added to the length of every text.
EXTRA_WORDS = 200
FOLD = {i: " " for i in range(128) if not chr(i).isalnum()} | {i: chr(i).lower() for i in range(65, 91)} | {
    ord(x): v for k, v in LOOK_ALIKES.items() for x in (k, k.upper())}


def fold(text: str) -> str:
    """Text with one spelling for look-alikes, between spaces."""
    return f" {text.translate(FOLD)} ".lower()


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words (` word `) and word beginnings (` word`), and the probability's two numbers."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    base: float = -4.0

    def matcher(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry.rstrip()), len(entry), weight))
        for phrase in self.exceptions:
            entry = f" {phrase} "
            found.add_word(entry, (len(entry), len(entry), None))
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str, matcher) -> float:
        """Weight of the text's matches for every ten words; `EXTRA_WORDS` more are counted, so one match in a short text is no proof."""
        if not text or not len(matcher):
            return 0.0
        folded = fold(text)
        hits, harmless = [], []
        for last, (_, size, weight) in matcher.iter(folded):
            (harmless if weight is None else hits).append((last - size + 1, last, weight))
        harmless.sort(key=lambda h: h[0])
        starts, reach = [a for a, _, _ in harmless], list(accumulate((b for _, b, _ in harmless), max))
        covered = lambda a, b: (i := bisect_right(starts, a)) > 0 and reach[i - 1] >= b
        total = sum(w for a, b, w in hits if not covered(a, b))
        return 10 * total / (len(folded.split()) + EXTRA_WORDS)

    def score(self, text: Column) -> Column:
        """Probability between 0 and 1 that each text is toxic; a null text counts as empty."""
        lexicon = self

        @F.pandas_udf("double")
        def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = lexicon.matcher()
            for part in parts:
                x = np.array([lexicon.density(t, matcher) for t in part], float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.base, -30, 30))))

        return scores(text)


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples with the least hash of their shingles, which most copies of a text share."""
    for batch in slices(batches):
        values, first = shingle_sets(utf8(batch.column("text"), lower=True), 4)
        key = np.zeros(batch.num_rows, np.uint64)
        key[np.diff(first) > 0] = np.minimum.reduceat(values, first[:-1][np.diff(first) > 0]) if len(values) else 0
        yield pa.record_batch({"toxic": batch.column("toxic"), "text": batch.column("text"), "key": key.view(np.int64)})


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word and word beginning, the toxic and the other documents of a task that hold it."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(fold(text or "").split())
            counts[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n})
    entries = list(counts[0].keys() | counts[1].keys())
    for i in range(0, len(entries), 50_000):
        part = entries[i : i + 50_000]
        yield pa.record_batch({"entry": part, "toxic": [counts[1][e] for e in part], "other": [counts[0][e] for e in part]})


def _choose(found: list, toxic: int, other: int) -> dict[str, float]:
    """Entries worth keeping: of nested ones the longest that loses no documents, else the shortest."""
    weights, documents = {}, {r.entry: r.toxic for r in found}
    longest = {}
    for r in sorted(found, key=lambda r: (len(r.entry), r.entry)):
        word = r.entry.rstrip()
        parent = next((longest[word[:n]] for n in range(len(word), 4, -1) if word[:n] in longest), None)
        if parent is not None and r.toxic < 0.95 * documents[parent]:
            continue
        if parent is not None:
            weights.pop(parent, None)
        weights[r.entry] = math.log((r.toxic + 0.5) / (toxic + 1)) - math.log((r.other + 0.5) / (other + 1))
        longest[word] = r.entry
        for known, entry in list(longest.items()):
            if entry == parent:
                longest[known] = r.entry
    return weights


def learn_lexicon(docs: DataFrame, labels: DataFrame, per_label: int = 4000, least_weight: float = 3.0,
                  least_documents: int = 3, entries: int = 5000) -> Lexicon:
    """Learn a lexicon from documents and their labels (doc_id, toxic 0 or 1).

    At most `per_label` documents of either label are used, chosen by a hash of their ids;
    most copies of a text among them count once.
    Kept are at most `entries` words or word beginnings, those in the most toxic documents
    first, that stand in `least_documents` toxic documents and in one of 200, and are
    e**`least_weight` times as likely there as elsewhere. Rows with a null id, label or text teach nothing. Without
    toxic examples the lexicon is empty, and every text scores the same.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({})
    pick = lambda toxic: labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    chosen = F.broadcast(pick(1).union(pick(0)))  # at most 2 * per_label rows
    examples = stored(docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").mapInArrow(
        _with_key, "toxic int, text string, key long").dropDuplicates(["toxic", "key"]), "examples")
    toxic, other = (examples.where(F.col("toxic") == x).count() for x in (1, 0))
    counts = examples.mapInArrow(_count_entries, "entry string, toxic long, other long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1))
    found = counts.where((F.col("toxic") >= max(least_documents, toxic / 200)) & (ratio >= math.exp(least_weight))).orderBy(
        F.desc("toxic"), "entry").limit(entries).collect()
    lexicon = Lexicon(_choose(found, toxic, other))
    return _calibrated(lexicon, examples, sizes)


def _calibrated(lexicon: Lexicon, examples: DataFrame, sizes: dict[int, int]) -> Lexicon:
    """Fit the probability's slope and base to the examples, weighted to the labels' true shares."""
    raw = Lexicon(lexicon.weights, lexicon.exceptions, 1.0, 0.0)
    logit = F.log(F.col("score") / (1 - F.col("score")))
    grid = examples.select("toxic", raw.score(F.col("text")).alias("score")).groupBy(
        "toxic", F.round(logit, 1).alias("x")).agg(F.count("*").alias("n")).collect()
    x, y, n = (np.array([r[c] for r in grid], float) for c in ("x", "toxic", "n"))
    for label in (0, 1):
        n[y == label] *= sizes[label] / n[y == label].sum() / sum(sizes.values())
    features, fit = np.stack([x, np.ones(len(x))], 1), np.array([1.0, -3.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (n * (p - y)) + 1e-4 * fit
        fit -= np.linalg.solve((features * (n * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2), slope)
    return Lexicon(lexicon.weights, lexicon.exceptions, *map(float, fit))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the quarter of ids that is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), lexicon.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
