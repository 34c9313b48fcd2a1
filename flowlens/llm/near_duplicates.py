"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of hashed word shingles. Of 128 minima, groups of four form the
band keys that find candidates, and the low four bits of each are packed into a 64-byte
signature whose equal nibbles, corrected for chance, estimate the similarity. Links are
confirmed on the full sets. Two documents at a similarity of 0.8 share no band with a
probability of 5e-8.

A band bucket is never expanded into all its pairs. First each member is compared with the
bucket's most central member, which joins nearly all copies. Then buckets that still hold
several components compare the members outside the largest one with all members, in
blocks inside the tasks, and only confirmed links leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.storage import original_id, stored, table, with_id
from flowlens.llm.words import mix, slices, split_words, utf8

MINIMA, ROWS = 128, 4
#: Signatures estimating less than the wanted similarity minus this (five standard deviations) are not compared further.
MARGIN = 0.18
BLOCK = 512
_rng = np.random.Generator(np.random.PCG64(11))
FACTORS = _rng.integers(0, 2**32, MINIMA).astype(np.uint32) | np.uint32(1)
SHIFTS = _rng.integers(0, 2**32, MINIMA).astype(np.uint32)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text and hash, and where each text's begin.

    A text with fewer words than `size` has its whole word sequence as its one shingle.
    """
    words = split_words(texts)
    at, values = words.runs(size)
    docs = words.doc[at]
    counts = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        total = np.full(len(short), n, np.uint64)
        for j in range(n):
            total = mix(total) + words.hash[words.first[short] + j]
        docs, values = np.concatenate([docs, short]), np.concatenate([values, mix(total)])
    order = np.lexsort((values, docs))
    docs, values = docs[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    docs, values = docs[new], values[new]
    return values, np.searchsorted(docs, np.arange(len(texts) + 1))


def minima(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The MinHash minima of every non-empty set, one row per set."""
    small = (values >> np.uint64(32)).astype(np.uint32)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), MINIMA), np.uint32)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(small * FACTORS[k] + SHIFTS[k], starts)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column with one value per row of a two-dimensional array."""
    data = np.ascontiguousarray(rows).view(np.uint8)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (data.shape[1] if len(rows) else 0)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _signatures(found: np.ndarray) -> np.ndarray:
    """Low four bits of each minimum, sixteen to a 64-bit word."""
    low = (found & np.uint32(15)).astype(np.uint64).reshape(len(found), MINIMA // 16, 16)
    return (low << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed signatures, corrected for nibbles that agree by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(-1, dtype=np.int64)
    return ((1 - unequal / MINIMA) - 1 / 16) / (1 - 1 / 16)


SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, first = shingle_sets(utf8(batch.column("text"), lower=True), size)
        n = np.diff(first)
        full = n > 0
        sums = np.zeros((2, len(n)), np.uint64)
        keys = np.empty((0, MINIMA // ROWS), np.uint64)
        if full.any():
            starts = first[:-1][full]
            sums[0, full] = np.add.reduceat(values, starts)
            sums[1, full] = np.add.reduceat(mix(values + np.uint64(1)), starts)
            groups = minima(values, first).astype(np.uint64).reshape(-1, MINIMA // ROWS, ROWS)
            keys = np.broadcast_to(np.arange(MINIMA // ROWS, dtype=np.uint64), groups.shape[:2])
            for j in range(ROWS):
                keys = mix(keys * np.uint64(31) + groups[:, :, j])
        offsets = np.concatenate([[0], np.cumsum(full * (MINIMA // ROWS))]).astype(np.int32)
        yield pa.record_batch({
            "id": batch.column("id"), "n_shingles": n.astype(np.int64), "set_a": sums[0].view(np.int64),
            "set_b": sums[1].view(np.int64),
            "bands": pa.ListArray.from_arrays(offsets, np.ascontiguousarray(keys).view(np.int64).ravel())})


SETS = "id long, n long, signature binary, shingles binary"


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, first = shingle_sets(utf8(batch.column("text"), lower=True), size)
        full = np.diff(first) > 0
        if not full.any():
            continue
        small = (values >> np.uint64(32)).astype(np.uint32)
        offsets = np.concatenate([first[:-1][full], first[-1:]]).astype(np.int32) * 4
        yield pa.record_batch({
            "id": batch.column("id").filter(pa.array(full)), "n": np.diff(first)[full],
            "signature": _binary(_signatures(minima(values, first))),
            "shingles": pa.Array.from_buffers(pa.binary(), int(full.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(small)])})


def _linked(common: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (n_a + n_b - common)


def _rows(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose full sets are similar enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        near = estimate(*(np.stack(_rows(batch.column(f"{x}_signature"), np.uint64)) for x in "ab")) >= percent / 100 - MARGIN
        batch = batch.filter(pa.array(near))
        common = np.array([len(np.intersect1d(a, b)) for a, b in zip(*(_rows(batch.column(f"{x}_shingles"), np.uint32) for x in "ab"))], np.int64)
        keep = _linked(common, *(batch.column(f"{x}_n").to_numpy() for x in "ab"), percent)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows that are sorted by `keys`."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        part = part if rest is None else pa.concat_tables([rest, part]).combine_chunks()
        values = np.stack([part.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield part.slice(a, b - a)
        rest = part.slice(cuts[-1])
    if rest is not None:
        yield rest


def _confirm_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components inside each block, at most one per query row and other component."""
    for block in _groups(batches, ["key", "part", "query_part"]):
        ids, components, n = (block.column(c).to_numpy() for c in ("id", "component", "n"))
        asked, target = (np.flatnonzero(block.column(c).to_numpy()) for c in ("is_query", "is_target"))
        if not len(asked) or not len(target):
            continue
        packed = np.stack(_rows(block.column("signature").combine_chunks(), np.uint64))
        near = [target[(components[target] != components[q]) & (estimate(packed[target], packed[q]) >= percent / 100 - MARGIN)] for q in asked]
        used = np.unique(np.concatenate([*near, *([q] for q, x in zip(asked, near) if len(x))])).astype(np.int64)
        if not len(used):
            continue
        sets = _rows(block.column("shingles").take(pa.array(used)).combine_chunks(), np.uint32)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum([0, *map(len, sets)])
        held, links = np.zeros(len(codes), np.int64), {}
        for q, others in zip(asked, near):
            if not len(others):
                continue
            own = int(np.searchsorted(used, q))
            own = codes[starts[own] : starts[own + 1]]
            held[own] = 1
            common = np.add.reduceat(held[codes], starts[:-1])[np.searchsorted(used, others)]
            held[own] = 0
            for t in others[_linked(common, n[q], n[others], percent)]:
                links[min(components[q], components[t]), max(components[q], components[t])] = (ids[q], ids[t])
        if links:
            a, b = zip(*links.values())
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the member that shares most buckets with others: distinct (a, b)."""
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    leaders = members.join(central, "id").groupBy("key").agg(
        F.max(F.struct("central", (-F.col("id")).alias("minus"))).alias("top")).select("key", (-F.col("top.minus")).alias("b"))
    return members.join(leaders, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def _open_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Buckets with several components, as blocks that pair the smaller components' members with all."""
    labelled = members.select("key", "id").join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    sizes = labelled.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.count("*").alias("components"), F.sum("n").alias("total"), F.max(F.struct("n", "component")).alias("top"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    rows = labelled.join(sizes.where("components > 1"), "key").select(
        "key", "id", "component", (F.col("component") != F.col("top.component")).alias("minor"),
        blocks(F.col("total")).alias("parts"), blocks(F.col("total") - F.col("top.n")).alias("query_parts"))
    one = (F.col("parts") == 1) & (F.col("query_parts") == 1)
    spread = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), n).cast("int")
    common = ["key", "id", "component"]
    targets = rows.select(*common, (one & F.col("minor")).alias("is_query"), F.lit(True).alias("is_target"),
                          place(F.col("parts"), 1).alias("part"), spread(F.col("query_parts")).alias("query_part"))
    queries = rows.where(~one & F.col("minor")).select(
        *common, F.lit(True).alias("is_query"), F.lit(False).alias("is_target"), spread(F.col("parts")).alias("part"),
        place(F.col("query_parts"), 2).alias("query_part"))
    return targets.union(queries)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: (doc_id, n_shingles, component_id, kept), one row per input row.

    Texts are lower-cased (A-Z) and split at white space. Two documents are linked when the
    shared shingles are at least `percent` per cent of all their shingles; a component is
    everything that links reach, named by its smallest id, whose document is kept. A null or
    wordless text has no shingles and is linked with nothing; a null id sorts first. Rows
    that repeat an id count as one document when links are followed. Other columns are ignored.
    """
    docs = with_id(docs)
    sketches = stored(docs.mapInArrow(partial(_sketch, size=shingle_words), SKETCH), "sketches")
    texts = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("id", "bands")).alias("first"))
    bands = texts.select(F.col("first.id").alias("id"), F.explode("first.bands").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "key").distinct(), "buckets")

    wanted = members.select("id").distinct()
    sets = stored(docs.join(wanted, "id").mapInArrow(partial(_sets, size=shingle_words), SETS), "shingles")
    side = lambda x: sets.select(F.col("id").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("n", "signature", "shingles")))
    links = stored(_central_pairs(members).join(side("a"), "a").join(side("b"), "b").mapInArrow(
        partial(_confirm, percent=percent), "a long, b long"), "confirmed")
    components = connected_components(links)
    blocks = _open_blocks(members, components).join(sets, "id").repartition("key", "part", "query_part")
    more = stored(blocks.sortWithinPartitions("key", "part", "query_part").mapInArrow(
        partial(_confirm_blocks, percent=percent), "a long, b long"), "confirmed")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = texts.select("set_a", "set_b", F.col("first.id").alias("first")).join(
        components.withColumnRenamed("id", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return sketches.drop("bands").join(named, ["set_a", "set_b"], "left").select(
        original_id(F.col("id")).alias("doc_id"), "n_shingles", original_id(component).alias("component_id"),
        (component == F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus on shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)
