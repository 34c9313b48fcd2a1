"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowlens.llm.small_world import Graph
from flowlens.llm.vector_duplicates import audited_beam, near_duplicate_vectors


def plain_groups(ids: list, vectors: list) -> list[tuple]:
    """(vec_id, n_links, component_id, kept) by comparing all pairs."""
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in vectors]
    group = list(range(len(ids)))
    links = [0] * len(ids)
    for size in {len(v) for v, ok in zip(vectors, usable) if ok}:
        at = np.array([i for i, (v, ok) in enumerate(zip(vectors, usable)) if ok and len(v) == size])
        x = np.array([vectors[i] for i in at], np.float32).astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= 0.9
        for a in range(len(at)):
            links[at[a]] = int(near[a].sum()) - 1
        label = np.arange(len(at))
        while True:
            new = np.where(near, label[None, :], len(at)).min(1)
            if (new == label).all():
                break
            label = new
        for a, i in enumerate(at):
            group[i] = int(at[label[a]])
    smallest = {}
    for i, g in zip(ids, group):
        smallest[g] = min((x for x in (i, smallest.get(g)) if x is not None), default=None)
    return sorted(((i, n, smallest[g], i == smallest[g]) for i, n, g in zip(ids, links, group)), key=str)


def made_up_vectors(rng: np.random.Generator, size: int = 24) -> list[list[float]]:
    """Lone vectors, pairs, chains, a large group of copies and groups of near copies at all distances."""
    out = [*rng.normal(size=(900, size))]
    one = rng.normal(size=size)
    out += [one] * 300
    for spread in (0.02, 0.1, 0.2, 0.3, 0.45):
        centre = rng.normal(size=size)
        out += [*(centre + spread * rng.normal(size=(120, size)))]
    chain = rng.normal(size=size)
    for _ in range(40):
        chain = chain + 0.3 * rng.normal(size=size)
        out.append(chain)
    return [v.tolist() for v in rng.permutation(np.array(out))]


@pytest.mark.parametrize("shard_rows", [300, 100_000])
def test_equal_to_all_pairs(spark, shard_rows):
    vectors = made_up_vectors(np.random.default_rng(1))
    vectors += [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1e-30] * 24, [3e38] * 24, [1.0, 2.0], [2.0, 4.0], [-1.0, 0.5]]
    ids = [*range(len(vectors) - 4), 5, 5, None, None]
    rows = spark.createDataFrame([(i, v, 1, 2) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>, key int, node int")
    got = sorted(map(tuple, near_duplicate_vectors(rows, shard_rows=shard_rows).collect()), key=str)
    want = plain_groups(ids, vectors)
    assert [r[0] for r in got] == [r[0] for r in want]
    # The search may miss a few links, never add one.
    assert sum(r[1] for r in got) >= 0.99 * sum(r[1] for r in want) and all(g[1] <= w[1] for g, w in zip(got, want) if g[0] not in (5, None))
    assert sum(g == w for g, w in zip(got, want)) >= 0.98 * len(want)


def test_no_vectors(spark):
    assert not near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect()


def test_beams_widen_until_probes_are_found():
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(2000, 48))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    graph = Graph(unit, 0.98)
    assert audited_beam(graph, 0.9, 0) < 200
    graph.layers[-1][:, 3:] = 2000
    assert audited_beam(graph, 0.9, 0) > audited_beam(Graph(unit, 0.98), 0.9, 0)
