"""Removal of passages that repeat across a corpus, by super-k-mers.

Every window of 20 words has a minimiser, the run of four words with the smallest hash in
it. Neighbouring windows mostly share it, so they travel together as one string to the
minimiser's bucket, where sorting finds each distinct window and its first place. Runs of
words that are very common in the corpus rank last as minimisers, and a window that occurs
several times in one batch is sent once, so no passage or phrase fills a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.storage import original_id, table, with_id
from flowlens.llm.words import Words, slices, split_words, utf8

WINDOW, SEED = 20, 4
BATCH_BYTES = 1 << 22
BUCKET_WORDS = 1 << 19
#: Cells that count runs of words, and the share of all runs from which a cell counts as common.
CELL_BITS, COMMON = 22, 2.0**-16
SECOND_STEP = np.uint64(0x2545F4914F6CDD1D)


def _cells(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task (cell -1) and the cells that hold a quarter of a common share in it."""
    counts, words = np.zeros(1 << CELL_BITS, np.int32), 0
    for batch in slices(batches):
        found = split_words(utf8(batch.column("text")))
        words += len(found.hash)
        cells, n = np.unique(_cells(found.runs(SEED)[1]), return_counts=True)
        counts[cells] += n.astype(np.int32)
    cells = np.flatnonzero(counts >= max(8, words * COMMON / 4))
    yield pa.record_batch({"cell": np.append(cells, -1), "n": np.append(counts[cells].astype(np.int64), words)})


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _repeats(words: Words, at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over the windows `at`, which are in order of their place: the first of its kind; a later repeat.

    Windows with equal places (rows that repeat a document) are neither.
    """
    first, later = np.ones(len(at), bool), np.zeros(len(at), bool)
    one, two = words.rolling(WINDOW)[at], words.rolling(WINDOW, SECOND_STEP)[at]
    order = np.argsort(one, kind="stable")
    one, two = one[order], two[order]
    same = np.zeros(len(at), bool)
    same[1:] = (one[1:] == one[:-1]) & (two[1:] == two[:-1])
    heads = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))]
    first[order[same]] = False
    later[order[same]] = (place[:, order[same]] != place[:, heads[same]]).any(0)
    return first, later


def _stretches(mask: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches where the mask holds and every array in `same` goes on as before."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[1:] & mask[:-1]
    for x in same:
        joined[1:-1] &= x[1:] == x[:-1]
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


PACKED = "bucket int, ids array<long>, versions array<int>, starts array<int>, lengths array<int>, size long, texts binary"


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _super_kmers(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Super-k-mers packed by bucket; a row without texts lists windows already known to repeat."""
    rare = np.ones(1 << CELL_BITS, np.uint64)
    rare[common] = 0
    high, packer = np.uint64(1 << 63), pa.Codec("zstd", compression_level=6)
    for batch in slices(batches, size=BATCH_BYTES):
        batch = pa.Table.from_batches([batch]).sort_by([("id", "ascending"), ("version", "ascending")]).combine_chunks()
        words = split_words(utf8(batch.column("text").combine_chunks()))
        at = words.inside(WINDOW)
        if not len(at):
            continue
        ids, versions = (batch.column(c).to_numpy()[words.doc[at]] for c in ("id", "version"))
        starts = at - words.first[words.doc[at]]
        first, later = _repeats(words, at, np.stack([ids, versions, starts]))
        seeds = words.rolling(SEED)
        keys = _sliding_least((seeds >> np.uint64(1)) | (high * (np.uint64(1) - rare[_cells(seeds)])), WINDOW - SEED + 1)[at]
        doc = words.doc[at]

        a, b = _stretches(later, doc)
        if len(a):
            whole = np.array([0, len(a)])
            yield pa.record_batch({
                "bucket": pa.array([int(ids[0]) % buckets], pa.int32()), "ids": _lists(ids[a], whole, pa.int64()),
                "versions": _lists(versions[a], whole, pa.int32()), "starts": _lists(starts[a], whole, pa.int32()),
                "lengths": _lists(b - a, whole, pa.int32()), "size": pa.array([0], pa.int64()), "texts": pa.array([None], pa.binary())})
        a, b = _stretches(first | ~later, doc, keys)
        bucket = (keys[a] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        a, b, bucket = a[order], b[order], bucket[order]
        low, top = words.start[at[a]], words.end[at[b - 1] + WINDOW - 1]
        numbers, cuts = np.unique(bucket, return_index=True)
        cuts = np.append(cuts, len(a))
        texts = [b"".join([words.buffer[x:y] for x, y in zip(low[i:j].tolist(), top[i:j].tolist())]) for i, j in zip(cuts, cuts[1:])]
        yield pa.record_batch({
            "bucket": numbers, "ids": _lists(ids[a], cuts, pa.int64()), "versions": _lists(versions[a], cuts, pa.int32()),
            "starts": _lists(starts[a], cuts, pa.int32()), "lengths": _lists(top - low, cuts, pa.int32()),
            "size": pa.array(list(map(len, texts)), pa.int64()),
            "texts": pa.array([packer.compress(t, asbytes=True) for t in texts], pa.binary())})


REMOVED = "id long, version int, start int, windows int"


def _removed(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": pa.array(ids, pa.int64()), "version": pa.array(versions, pa.int32()),
                            "start": pa.array(starts, pa.int32()), "windows": pa.array(windows, pa.int32())})


def _bucket(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Windows of one bucket that repeat an earlier one."""
    ids, versions, starts, lengths = (np.concatenate([r[c] for r in rows]) for c in ("ids", "versions", "starts", "lengths"))
    text = b"".join(pa.decompress(r["texts"], r["size"], "zstd", asbytes=True) for r in rows)
    ends = np.cumsum(lengths, dtype=np.int64)
    order = np.lexsort((starts, versions, ids))
    words = split_words([text[e - n : e] for e, n in zip(ends[order].tolist(), lengths[order].tolist())])
    at = words.inside(WINDOW)
    own = order[words.doc[at]]
    place = np.stack([ids[own], versions[own], starts[own] + at - words.first[words.doc[at]]])
    _, later = _repeats(words, at, place)
    a, b = _stretches(later, words.doc[at])
    if len(a):
        yield _removed(*place[:, a], b - a)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    names = ("ids", "versions", "starts", "lengths")
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i].values.to_numpy() for c in names} | {c: batch.column(c)[i].as_py() for c in ("bucket", "size", "texts")}
            if row["texts"] is None:
                yield _removed(*(row[c] for c in names))
                continue
            if rows and rows[-1]["bucket"] != row["bucket"]:
                yield from _bucket(rows)
                rows = []
            rows.append(row)
    if rows:
        yield from _bucket(rows)


RESULT = "id long, text string, n_words long, n_removed long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the words that their removed windows cover."""
    for batch in slices(batches):
        kept, n_words, n_removed = [], [], []
        for text, removed in zip(utf8(batch.column("text")), batch.column("removed")):
            words = text.split()
            n_words.append(len(words))
            if removed.is_valid:
                starts, windows = (removed.values.field(c).to_numpy() for c in ("start", "windows"))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + windows + WINDOW - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch({"id": batch.column("id"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                               "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without passages of 20 words or more that start earlier in the corpus.

    Returns (doc_id, text, n_words, n_removed) for every row. Words are separated by white
    space; the kept ones are joined by single spaces. Earlier means a smaller doc_id, or an
    earlier word of the same document. A null id comes before all others and a null text is
    empty. Rows that share an id are ordered by a hash of their texts; equal rows count as
    one document and get equal results. Other columns are ignored.
    """
    docs = with_id(docs).withColumn("version", F.hash("text"))
    cells = docs.select("text").mapInArrow(_count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = (cells.where("cell = -1").first() or {"n": 0})["n"]
    common = np.array([r.cell for r in cells.where((F.col("cell") >= 0) & (F.col("n") >= max(64, total * COMMON))).collect()], np.int64)
    packed = docs.mapInArrow(partial(_super_kmers, common=common, buckets=total // BUCKET_WORDS + 1), PACKED)
    removed = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_count_buckets, REMOVED)
    removed = removed.groupBy("id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("removed"))
    return docs.join(removed, ["id", "version"], "left").select("id", "text", "removed").mapInArrow(_cut, RESULT).withColumn(
        "id", original_id(F.col("id"))).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of each document after its repeated passages are removed."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
