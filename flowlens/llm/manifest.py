"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are leaves. Per source they are ordered by id, and every three consecutive nodes
become the digest of their digests, level by level, until one is left; the sources' digests
are joined into the root in the same way.

The tree is kept as content-addressed records, digest to children, in segments of six
levels, so that no task holds more than 729 leaves of a tree, however large a source is. A
request for a leaf starts at the root with the leaf's rank: each base-3 digit picks the
child to follow, and the children not picked are the proof of that level. Requests travel
through a segment together, and the path of each segment is reversed in front of the path
so far, which ends as the proof from the leaf to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import stored, table

ARITY, HEIGHT = 3, 6
SEGMENT_LEAVES = ARITY**HEIGHT
PROOF = "array<struct<before:string,after:string>>"
PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row as lowercase hex: each value as its UTF-8 length, `:` and text, or `-` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def with_rank(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Rows with `rank`, their position from 0 within `group`, which may hold most of all rows.

    Rows are dealt by range, so that a large group spans many partitions, and a small table
    tells where each of these begins.
    """
    keys = [group, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_part").agg(F.count("*").alias("n"), F.min("_at").alias("first")).select(
        group, "_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"))
    return placed.join(starts, [group, "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


RECORDS = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
SEGMENTS = "tree string, rank long, digest string, height int, records array<struct<digest:string,children:array<string>>>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the nodes of each segment up to its top; the first segment of a tree ends early if one node is left."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            nodes, height, records = row["nodes"], 0, []
            while len(nodes) > 1 if row["segment"] == 0 else height < HEIGHT:
                runs = [nodes[j : j + ARITY] for j in range(0, len(nodes), ARITY)]
                nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
                records += [{"digest": d, "children": run} for d, run in zip(nodes, runs)]
                height += 1
            yield pa.record_batch({"tree": pa.array([row["tree"]]), "rank": pa.array([row["segment"]]), "digest": pa.array(nodes),
                                   "height": pa.array([height], pa.int32()), "records": pa.array([records], RECORDS)})


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Trees over leaves (tree, rank, digest): their segments from the bottom up; the last hold one top for each tree."""
    tables, nodes = [], leaves
    while True:
        segment = F.floor(F.col("rank") / SEGMENT_LEAVES).alias("segment")
        grouped = nodes.groupBy("tree", segment).agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        nodes = stored(grouped.select("tree", "segment", F.col("nodes.digest").alias("nodes")).mapInArrow(_segments, SEGMENTS), "segments")
        tables.append(nodes)
        if nodes.where("rank > 0").isEmpty():
            return tables


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the rank digits of every request of a segment; each comes out with its proof."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            requests = row.column("requests").flatten()
            top, height, path, tree_top = (row.column(c)[0].as_py() for c in ("digest", "height", "path", "tree_top"))
            children = {r["digest"]: r["children"] for r in row.column("records")[0].as_py()}
            proofs = []
            for rank in requests.field("rank").to_pylist():
                node, segment = top, []
                for level in reversed(range(height)):
                    run, digit = children[node], rank // ARITY**level % ARITY
                    node = run[digit]
                    segment.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
                proofs.append(segment[::-1] + path)
            yield pa.record_batch({"request": requests, "tree_top": pa.array([tree_top] * len(proofs), pa.string()),
                                   "proof": pa.array(proofs, PROOF_ARROW)})


def descend(tables: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests (tree, rank and any other columns) with `proof`, and the top of their tree as `tree_top`.

    `tops` has one row for each tree: tree, digest, and the path from there on, which ends each proof.
    """
    frontier = tops.select("tree", F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("tree_top"), "path")
    for k in reversed(range(len(tables))):
        wanted = requests if k == 0 else requests.select("tree", F.floor(F.col("rank") / SEGMENT_LEAVES**k).alias("rank")).distinct()
        groups = wanted.groupBy("tree", F.floor(F.col("rank") / SEGMENT_LEAVES).alias("_segment")).agg(
            F.collect_list(F.struct(*wanted.columns)).alias("requests"))
        records = tables[k].select("digest", "height", "records").dropDuplicates(["digest"])
        entered = groups.join(frontier.withColumnRenamed("rank", "_segment"), ["tree", "_segment"]).join(records, "digest")
        request = groups.schema["requests"].dataType.elementType.simpleString()
        found = entered.select("digest", "height", "records", "tree_top", "path", "requests").mapInArrow(
            _descend, f"request {request}, tree_top string, proof {PROOF}").select("request.*", "tree_top", "proof")
        if k:
            nodes = tables[k - 1].select("tree", "rank", "digest")
            frontier = stored(found.withColumnRenamed("proof", "path").join(nodes, ["tree", "rank"]), "paths")
    return found


@dataclass
class Manifest:
    """The digest trees of a dataset.

    `leaves` and `subroots` hold the nodes that the trees stand on (tree, rank, digest and
    the row's own columns), `segments` and `top` the records above them, `root` the digest
    of everything, or None if there are no rows.
    """

    leaves: DataFrame
    segments: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    root: str | None

    def proofs(self, requests: DataFrame | None = None) -> DataFrame:
        """Rows of `leaves`, by default all, with the `subroot` of their source and their `proof`.

        The proof lists, from the leaf to the root, the digests before and after the row's
        own node in its run, each as joined text.
        """
        start = self.top[-1].select("tree", "digest", F.array().cast(PROOF).alias("path"))
        tops = descend(self.top, start, self.subroots).select(F.col("source_tree").alias("tree"), "digest", F.col("proof").alias("path"))
        return descend(self.segments, stored(tops, "paths"), self.leaves if requests is None else requests).withColumnRenamed("tree_top", "subroot")


def build_manifest(rows: DataFrame, source: str = "source", key: str = "doc_id", digest: str = "digest") -> Manifest:
    """Grow the trees over rows that have a source, a key and the digest of their content.

    Null sources and keys come first. Rows that share a key are ordered by digest, so the
    order of rows never matters, and equal rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = with_rank(stored(rows.withColumn("tree", tree), "leaves"), "tree", key, digest)
    segments = grow(leaves.select("tree", "rank", F.col(digest).alias("digest")))
    subroots = with_rank(segments[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"), "tree", "source_tree")
    top = grow(subroots)
    root = top[-1].select("digest").first()
    return Manifest(leaves, segments, subroots, top, root and root["digest"])


def fold(digest: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, tested against a copy of the corpus that lost line breaks in every other document.

    Null texts and documents without id stay as they are in the copy; a document without
    line breaks is unchanged and still verifies.
    """
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "source", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("digest"),
        row_digest("doc_id", "source", "lang", "n_chars", changed).alias("found_digest"))
    manifest = build_manifest(rows)
    root = F.lit(manifest.root).cast("string")
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest.proofs().select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        fold("found_digest", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
