"""Near-duplicate vectors by cosine, found with small-world graphs.

Vectors are dealt at random into shards of a fixed number of rows, and each shard gets a
graph. The nodes of every shard then search the graph of every shard: of two shards one asks
and the other answers. How wide a search has to be is measured per shard before: probes at
exactly the wanted cosine from known vectors have to find them, and the beam is doubled
until nearly all do. A search that returns only near vectors is repeated with a wider beam,
so a node loses no link because it has many. Found pairs are confirmed in double precision.

Near copies share one node as long as any two of them must be linked. Pairs of nodes that are
close enough link all their members at once, so a group of copies that holds a third of
all vectors costs one node in each shard, and only a spanning forest of the links leaves a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.small_world import BLOCK, Graph
from flowlens.llm.storage import stored, table

SHARD_ROWS = 8192
#: Part of the probes that a search must find, number of probes, and the narrowest beam.
RECALL, PROBES, BEAM = 0.99, 512, 16
SHARDS = "size int, shard int, keys array<long>, vectors binary, owner array<int>, layers array<binary>, beam int"
FOUND = "key long, other long, of_node long, own long"


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, also where squares would overflow."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def audited_beam(graph: Graph, cosine: float, seed: int) -> int:
    """The narrowest beam with which probes at the given cosine find the nodes that they were made from."""
    rng = np.random.default_rng(seed)
    nodes = rng.permutation(np.flatnonzero(graph.owner == np.arange(len(graph.owner))))[:PROBES]
    base = graph.vectors[nodes].astype(np.float64)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    probes = (cosine * base + np.sqrt(1 - cosine**2) * aside).astype(np.float32)
    beam = BEAM
    while beam < len(graph.owner):
        hits = sum((graph.search(probes[i : i + BLOCK], beam)[0] == nodes[i : i + BLOCK, None]).any(1).sum() for i in range(0, len(nodes), BLOCK))
        if hits >= RECALL * len(nodes):
            break
        beam *= 2
    return beam


def _build(shard: pa.Table, cosine: float) -> pa.Table:
    """One row with the graph of a shard."""
    shard = shard.sort_by("key").combine_chunks()
    size, number = shard.column("size")[0].as_py(), shard.column("shard")[0].as_py()
    rows = shard.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
    # Two members of a node, each within 0.45 of the wanted angle, are always linked.
    graph = Graph(_unit(rows), float(np.cos(0.45 * np.arccos(cosine))))
    return pa.table({"size": pa.array([size], pa.int32()), "shard": pa.array([number], pa.int32()), "keys": [shard.column("key").to_pylist()],
                     "vectors": pa.array([rows.tobytes()], pa.binary()), "owner": pa.array([graph.owner], pa.list_(pa.int32())),
                     "layers": pa.array([graph.dump()], pa.list_(pa.binary())), "beam": pa.array([audited_beam(graph, cosine, number)], pa.int32())})


class _Nodes:
    """The nodes of a stored shard with their members and the widest angle to one of these."""

    def __init__(self, row: dict, kind: type):
        self.keys = np.array(row["keys"])
        self.unit = _unit(np.frombuffer(row["vectors"], kind).reshape(len(self.keys), -1))
        owner = np.array(row["owner"])
        self.order = np.argsort(owner, kind="stable")
        self.first = np.searchsorted(owner[self.order], np.arange(len(owner) + 1))
        self.count = np.diff(self.first)
        self.nodes = np.flatnonzero(self.count)
        self.radius = np.zeros(len(owner))
        np.maximum.at(self.radius, owner, np.where(owner == np.arange(len(owner)), 0, _angle((self.unit * self.unit[owner]).sum(1))))

    def members(self, node: int) -> np.ndarray:
        return self.order[self.first[node] : self.first[node + 1]]


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _candidates(asking: _Nodes, answering: _Nodes, graph: Graph, beam: int, limit: float) -> np.ndarray:
    """Pairs of nodes (rows of two) that may have linked members."""
    pairs, widest = [], answering.radius.max()
    todo = asking.nodes
    while len(todo):
        again = []
        for i in range(0, len(todo), BLOCK):
            part = todo[i : i + BLOCK]
            ids, scores = graph.search(asking.unit[part].astype(np.float32), beam)
            reach = np.cos(np.minimum(limit + asking.radius[part] + widest, np.pi)) - 1e-6
            full = (scores.min(1) >= reach) & (beam < len(answering.keys))
            again.append(part[full])
            row, place = np.nonzero((scores >= reach[:, None]) & ~full[:, None])
            pairs.append(np.stack([part[row], ids[row, place]], 1))
        todo, beam = np.concatenate(again), 2 * beam
    pairs = np.concatenate(pairs)
    return pairs[answering.count[pairs[:, 1]] > 0]


def _compare(left: pa.Table, right: pa.Table, cosine: float, kind: type) -> pa.Table:
    """Links between the vectors of two shards, or within one.

    Rows count links of `key`: `of_node` for it and all members of its node, `own` for it
    alone. Rows with `other` join two nodes.
    """
    asked, asks = right.to_pylist()[0], left.to_pylist()[0]
    inside = asked["shard"] == asks["shard"]
    b = _Nodes(asked, kind)
    a = b if inside else _Nodes(asks, kind)
    limit = float(np.arccos(cosine))
    pairs = _candidates(a, b, Graph.load(b.unit, asked["layers"]), asked["beam"], limit)
    if inside:
        pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
    i, j = pairs.T
    exact = np.einsum("ij,ij->i", a.unit[i], b.unit[j])
    single = (a.count[i] == 1) & (b.count[j] == 1)
    spread = a.radius[i] + b.radius[j]
    whole = np.where(single, exact >= cosine, _angle(exact) + spread < limit - 1e-9)
    unsure = np.flatnonzero(~single & ~whole & (_angle(exact) - spread <= limit + 1e-6))

    of_a, of_b, own_a, own_b = (np.zeros(len(x.keys), np.int64) for x in (a, b, a, b))
    if inside:
        of_b, own_b = of_a, own_a
        of_a += np.maximum(a.count - 1, 0)
    np.add.at(of_a, i[whole], b.count[j[whole]])
    np.add.at(of_b, j[whole], a.count[i[whole]])
    for p in unsure:
        rows, columns = a.members(i[p]), b.members(j[p])
        for at in range(0, len(rows), BLOCK):
            linked = a.unit[rows[at : at + BLOCK]] @ b.unit[columns].T >= cosine
            own_a[rows[at : at + BLOCK]] += linked.sum(1)
            own_b[columns] += linked.sum(0)
            whole[p] |= linked.any()

    joined = _forest(a.keys[i[whole]].tolist(), b.keys[j[whole]].tolist())
    out = [(x.keys[k], None, of[k], own[k]) for x, of, own in [(a, of_a, own_a), (b, of_b, own_b)][: 1 if inside else 2] for k in np.flatnonzero(of + own)]
    columns = list(zip(*out, *((x, y, 0, 0) for x, y in joined))) or [[]] * 4
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("key", "other", "of_node", "own"), columns)})


def _forest(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """The pairs that join two groups not joined before."""
    parent, out = {}, []

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(left, right):
        a, b = top(x), top(y)
        if a != b:
            parent[a] = b
            out.append((x, y))
    return out


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Group vectors by cosine: (vec_id, n_links, component_id, kept), one row per input row.

    `component_id` is the smallest id that links reach. Vectors that are null, empty or zero,
    or hold a null or non-finite component, are linked with nothing, and vectors of
    different lengths never are. Rows that share an id or have none are vectors of their
    own; a component without any id has a null `component_id` and its rows are kept. Other
    columns are ignored. The number of searches grows with the number of shards, so
    `shard_rows` should be as large as a task's memory allows.
    """
    single = vectors.schema["embedding"].dataType.elementType.simpleString() == "float"
    rows = stored(vectors.select("vec_id", F.col("embedding").cast(f"array<{'float' if single else 'double'}>").alias("vector")).withColumn(
        "key", F.monotonically_increasing_id()), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))).withColumn("size", F.size("vector"))
    parts = usable.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = usable.join(parts, "size").withColumn("shard", F.pmod(F.xxhash64("key"), F.col("shards")).cast("int"))
    shards = stored(dealt.select("size", "shard", "key", "vector").groupBy("size", "shard").applyInArrow(
        lambda rows: _build(rows, cosine), SHARDS), "shards").join(parts, "size")

    asking = shards.select("size", "shard", "keys", "vectors", "owner", F.explode(F.sequence("shard", F.col("shards") - 1)).alias("answers")).withColumn("asks", F.col("shard"))
    answering = shards.drop("shards").withColumn("answers", F.col("shard")).withColumn("asks", F.explode(F.sequence(F.lit(0), "shard")))
    pair, kind = ["size", "asks", "answers"], np.float32 if single else np.float64
    # Both sides come from the same table; new names for one of them keep their columns apart.
    asking = asking.toDF(*asking.columns)
    found = stored(asking.groupBy(*pair).cogroup(answering.groupBy(*pair)).applyInArrow(
        lambda left, right: _compare(left, right, cosine, kind), FOUND), "found")

    members = shards.select("keys", F.posexplode("owner").alias("at", "owner")).select(
        F.get("keys", F.col("at")).alias("key"), F.get("keys", F.col("owner")).alias("node"))
    named = stored(rows.select("key", "vec_id").join(members, "key", "left").withColumn("node", F.coalesce("node", "key")), "members")
    components = connected_components(found.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")))
    nodes = named.groupBy("node").agg(F.min("vec_id").alias("vec_id")).join(components.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    links = found.where("other is null").groupBy("key").agg(F.sum("of_node").alias("of_node"), F.sum("own").alias("own"))
    of_nodes = nodes.join(smallest, "component").join(links.select(F.col("key").alias("node"), "of_node"), "node", "left").select("node", "component_id", "of_node")
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return named.join(of_nodes, "node").join(links.select("key", "own"), "key", "left").select(
        "vec_id", (count("of_node") + count("own")).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
