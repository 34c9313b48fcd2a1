"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is cut into passages, at line ends and after words whose hash says so, so that an
edit changes only the passages it touches. Each passage digest is added to three cells of a
sketch. Subtracting two sketches cancels what the texts share, and peeling cells that hold
one digest recovers the passages that differ. If peeling gets stuck, both sketches are built
again with twice the cells.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import original_id, table, with_id
from flowlens.llm.words import mix, slices, split_words

#: Cells in each of a fingerprint's three tables.
CELLS = 8
PASSAGE_WORDS = np.uint64(8)
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass
class Passages:
    """Distinct digests of several texts: the text each belongs to, and their number by text."""

    doc: np.ndarray
    digest: np.ndarray
    count: np.ndarray

    def of(self, docs: np.ndarray) -> "Passages":
        """The passages of some texts, which are numbered anew."""
        place = np.full(len(self.count), -1)
        place[docs] = np.arange(len(docs))
        doc = place[self.doc]
        return Passages(doc[doc >= 0], self.digest[doc >= 0], self.count[docs])


def passages(texts: list[bytes]) -> Passages:
    """Passage digests; the second and later copies of a passage get digests of their own."""
    words = split_words(texts)
    n = len(words.hash)
    if not n:
        return Passages(np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(texts), np.int64))
    lines = np.flatnonzero(np.frombuffer(words.buffer, np.uint8) == 10)
    line = np.searchsorted(lines, words.start)
    start = np.ones(n, bool)
    start[1:] = (words.hash[:-1] % PASSAGE_WORDS == 0) | (line[1:] != line[:-1]) | (words.doc[1:] != words.doc[:-1])
    first = np.flatnonzero(start)
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    digest = np.add.reduceat(mix(words.hash + place.astype(np.uint64) * HASHES[0]), first)
    doc = words.doc[first]
    order = np.lexsort((digest, doc))
    doc, digest = doc[order], digest[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1])
    at = np.arange(len(doc))
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    return Passages(doc, mix(digest + copy.astype(np.uint64) * HASHES[1]), np.bincount(doc, minlength=len(texts)))


class Sketches:
    """Sketches of several texts, or their differences, side by side in one array of cells."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * 3 * cells, np.int64)
        self.digests, self.checks = (np.zeros(texts * 3 * cells, np.uint64) for _ in range(2))

    def add(self, doc: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> np.ndarray:
        """Add digests, or with sign -1 take them away; the cells that changed."""
        sign = np.broadcast_to(np.asarray(sign, np.int64), digest.shape)
        amount, check = sign.astype(np.uint64) * digest, sign.astype(np.uint64) * mix(digest ^ HASHES[2])
        touched = []
        for table_number, seed in enumerate(HASHES):
            cell = (mix(digest * seed) % np.uint64(self.cells)).astype(np.int64) + (doc * 3 + table_number) * self.cells
            np.add.at(self.count, cell, sign)
            np.add.at(self.digests, cell, amount)
            np.add.at(self.checks, cell, check)
            touched.append(cell)
        return np.concatenate(touched)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover what the cells hold: text, digest and sign of each, and which texts came out whole."""
        found, active = [], np.flatnonzero(self.count)
        while len(active):
            sign = self.count[active]
            single = np.abs(sign) == 1
            cell, sign = active[single], sign[single]
            digest = sign.astype(np.uint64) * self.digests[cell]
            pure = sign.astype(np.uint64) * self.checks[cell] == mix(digest ^ HASHES[2])
            doc, digest, sign = cell[pure] // (3 * self.cells), digest[pure], sign[pure]
            order = np.lexsort((digest, doc))
            doc, digest, sign = doc[order], digest[order], sign[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1])
            found.append((doc[new], digest[new], sign[new]))
            active = np.unique(self.add(doc[new], digest[new], -sign[new]))
        rest = (self.count != 0) | (self.digests != 0) | (self.checks != 0)
        doc, digest, sign = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
        return doc, digest, sign, ~rest.reshape(-1, 3 * self.cells).any(1)

    def text(self, doc: int, digest: bytes) -> str:
        """A fingerprint: the start of the text's own digest, then the cells."""
        own = slice(doc * 3 * self.cells, (doc + 1) * 3 * self.cells)
        cells = self.count[own].astype("<i4").tobytes() + self.digests[own].astype("<u8").tobytes() + self.checks[own].astype("<u4").tobytes()
        return f"{digest[:8].hex()}:{base64.b64encode(cells).decode()}"


def differences(a: Passages, b: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that only one text of each pair has: pair, digest, and sign (1: only `a`, -1: only `b`)."""
    pairs, cells, out = np.arange(len(a.count)), CELLS, []
    while len(pairs):
        x, y = a.of(pairs), b.of(pairs)
        sketches = Sketches(len(pairs), cells)
        sketches.add(x.doc, x.digest)
        sketches.add(y.doc, y.digest, -1)
        pair, digest, sign, whole = sketches.peel()
        keep = whole[pair]
        out.append((pairs[pair[keep]], digest[keep], sign[keep]))
        pairs, cells = pairs[~whole], cells * 2
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 3


def likeness(a: Passages, b: Passages) -> np.ndarray:
    """Share of all passages that both texts of a pair have, from 0 to 1; two empty texts are alike."""
    differ = np.bincount(differences(a, b)[0], minlength=len(a.count))
    total = a.count + b.count
    return 1 - differ / np.maximum(total, 1)


def fingerprint_texts(texts: list[bytes], found: Passages) -> list[str]:
    """One fingerprint for each text; equal texts have equal ones."""
    sketches = Sketches(len(texts), CELLS)
    sketches.add(found.doc, found.digest)
    return [sketches.text(i, hashlib.sha256(t).digest()) for i, t in enumerate(texts)]


VERSIONS = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, n_changed long")


def _compare_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its successor in the stream, and with itself after half of it was replaced."""
    held = None
    for batch in slices(batches):
        rows = pa.Table.from_batches([batch] if held is None else [held, batch])
        held = rows.slice(rows.num_rows - 1).combine_chunks().to_batches()[0]
        columns = {c: rows.column(c).to_pylist() for c in ("id", "text", "part", "borrowed")}
        part = columns["part"]
        own = [i for i in range(rows.num_rows - 1) if not columns["borrowed"][i] and part[i] == part[i + 1]]
        if not own:
            continue
        texts = columns["text"]
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
        whole, changed = [t.encode() for t in texts], [t.encode() for t in edited]
        every, other = passages(whole), passages(changed)
        index = np.array(own)
        mine, following = every.of(index), every.of(index + 1)
        prints = fingerprint_texts(whole, every)
        moved = np.bincount(differences(mine, other)[0], minlength=len(own))
        yield pa.record_batch({
            "id": pa.array([columns["id"][i] for i in own], pa.int64()), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in changed], "fingerprint": [prints[i] for i in own],
            "edited_fingerprint": fingerprint_texts(changed, other),
            "near_edited": 1 - moved / np.maximum(mine.count + other.count, 1), "near_next": likeness(mine, following), "n_changed": moved})


def _split_by(value: Column, bounds: list[int], low: int = 0) -> Column:
    """Number of bounds below a value, as a balanced tree of comparisons."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return F.when(value > bounds[middle], _split_by(value, bounds[middle + 1 :], low + middle + 1)).otherwise(
        _split_by(value, bounds[:middle], low))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in stretches of descending ids, each followed by the next stretch's first document.

    Returns (id, text, part, borrowed), sorted within its partitions; the last document is followed by the first.
    """
    docs, spark = with_id(docs), docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts).alias("cuts")).first().cuts or []
    docs = docs.withColumn("part", _split_by(F.col("id"), sorted(set(cuts))))
    tops = sorted((r.part, r.top) for r in docs.groupBy("part").agg(F.max("id").alias("top")).collect())
    follows = {part: (top, tops[(i + 1) % len(tops)][0]) for i, (part, top) in enumerate(tops)}
    if not follows:
        return docs.withColumn("borrowed", F.lit(False))
    known = [follows.get(i, (None, None)) for i in range(len(set(cuts)) + 1)]
    pick = lambda j: F.element_at(F.array(*(F.lit(x[j]).cast("long") for x in known)), F.col("part") + 1)
    own = F.struct(F.col("part"), F.lit(False).alias("borrowed"))
    lent = F.struct(pick(1).cast("int").alias("part"), F.lit(True).alias("borrowed"))
    copies = F.when(F.col("id") == pick(0), F.array(own, lent)).otherwise(F.array(own))
    return docs.select("id", "text", F.inline(copies)).repartition("part").sortWithinPartitions(
        "part", "borrowed", F.desc("id"), F.desc("text"))


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same document with its second half replaced.

    The replacement is the beginning of the next document by descending id; the first follows
    the last. A null text is empty, and a null id comes last.
    """
    return with_next(table(spark, data_dir, "documents")).mapInArrow(_compare_versions, VERSIONS).withColumn(
        "id", original_id(F.col("id"))).withColumnRenamed("id", "doc_id")
