"""The Merkle manifest against a plain tree over lists."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from flowlens.llm.manifest import build_manifest, document_proofs, fold, row_digest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest and, for every node, the siblings before and after it, level by level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            proofs[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], proofs


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root) of rows (doc_id, source, lang, n_chars, text)."""
    first = lambda v: (v is not None, v)
    rows = sorted(rows, key=lambda r: (first(None if r[1] is None else r[1].encode()), first(r[0]), plain_leaf(*r)))
    sources = [rows[i][1] for i in range(len(rows)) if i == 0 or rows[i][1] != rows[i - 1][1]]
    trees = [plain_tree([plain_leaf(*r) for r in rows if r[1] == s]) for s in sources]
    root, above = plain_tree([t[0] for t in trees])
    out = []
    for s, (subroot, proofs), path in zip(sources, trees, above):
        for row, proof in zip([r for r in rows if r[1] == s], proofs):
            changed = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = plain_leaf(*row[:4], row[4].replace("\n", "")) if changed else plain_leaf(*row)
            for before, after in proof + path:
                node = H(before, node, after)
            out.append((row[0], plain_leaf(*row), subroot, root, H(*(a + b for a, b in proof + path)), node))
    return out


def made_up_rows() -> list[tuple]:
    """A source of several segments, small ones, a lone row, nulls in every column, and repeated rows and ids."""
    rows = [(i, "large", "en", 5, f"line {i}\nend") for i in range(1600)] + [(5000 + i, f"s{i % 4}", None, None, "é\n" * (i % 3)) for i in range(30)]
    rows += [(9000, "z lone", "en", 0, None), (9001, None, None, None, "no source\n"), (None, "large", "en", 1, "no id\n"), (None, None, None, None, None)]
    return rows + [rows[3], rows[3], (7, "large", "de", 9, "another text with this id"), (9002, "", "en", 1, ""), (9003, "Ünicode", "en", 1, "x" * 300_000)]


def folder_with(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    rows = made_up_rows()
    got = document_proofs(spark, folder_with(spark, tmp_path, rows)).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, (r[:6] for r in got))) == sorted(map(key, plain_proofs(rows)))
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got) and len({r["verified"] for r in got}) == 2


@pytest.mark.parametrize("count", [0, 1, 3, 729, 730])
def test_trees_of_few_rows_and_of_one_segment(spark, tmp_path, count):
    rows = [(i, "one", "en", 1, f"{i}\n") for i in range(count)]
    got = document_proofs(spark, folder_with(spark, tmp_path, rows))
    assert sorted(tuple(r[:6]) for r in got.collect()) == sorted(plain_proofs(rows) if rows else [])


def test_some_rows_can_be_asked_for(spark):
    rows = spark.createDataFrame([(i, f"s{i % 2}", i) for i in range(2000)], "doc_id long, source string, tree int").drop("tree").withColumn(
        "digest", row_digest("doc_id", "source"))
    manifest = build_manifest(rows)
    found = manifest.proofs(manifest.leaves.where("doc_id in (0, 1, 1999)")).select("doc_id", fold("digest", "proof").alias("root")).collect()
    assert sorted(map(tuple, found)) == [(i, manifest.root) for i in (0, 1, 1999)]


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "source", "lang", "n_chars", "text").collect()]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(key(r[:6]) for r in document_proofs(spark, folder).collect()) == sorted(map(key, plain_proofs(rows)))
