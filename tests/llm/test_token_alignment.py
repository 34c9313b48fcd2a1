"""Token alignment against whole texts that are encoded and compared end by end."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from flowlens.llm.token_alignment import PIECE, align_tokens, document_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(rows: list[tuple]) -> list[tuple]:
    """Rows as `document_alignment` gives them, from (doc_id, text)."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    # Every letter of a byte-level token stands for one byte.
    plain = [n for n in range(256) if 0x21 <= n <= 0x7E or 0xA1 <= n <= 0xAC or n >= 0xAE]
    byte_of = {chr(n): n for n in plain} | {chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in plain)}
    docs = []
    for doc_id, text in rows:
        whole = (" " + text).encode() if text else b""
        ta = a.encode(" " + text, add_special_tokens=False) if text else None
        wa = [bytes(byte_of[c] for c in t) for t in ta.tokens] if text else []
        ia, ib = (ta.ids, b.encode(text)) if text else ([], [])
        wb = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ib)]
        links, groups, ga, gb = [], [], [], []
        if text and b"".join(wa) == whole == b"".join(wb):
            x = y = at_a = at_b = 0
            while x < len(wa) or y < len(wb):
                if at_a <= at_b and x < len(wa):
                    at_a += len(wa[x])
                    ga.append(ia[x])
                    x += 1
                else:
                    at_b += len(wb[y])
                    gb.append(ib[y])
                    y += 1
                if at_a == at_b:
                    links.append((ga[-1], gb[-1]))
                    groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
                    ga, gb = [], []
        docs.append((doc_id, len(wa) if links else 0, len(wb) if links else 0, groups, links))
    counts = Counter(pair for d in docs for pair in d[4])
    best = {}
    for (_, ib), n in counts.items():
        best[ib] = max(best.get(ib, 0), n)
    return [(doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, n_a, n_b, groups, links in docs]


def sort(rows):
    return sorted(map(tuple, rows), key=str)


def test_odd_texts(spark):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t ", " ", "　", "\x1c", " ", "a", "word", "'s", "don't", "123", "é", "é", "日本", "😀", "<|endoftext|>", "<s>", "<0x41>", "...", "\r\n", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", " ", "\n", "same text", "same text", "holds ▁ itself", "long " * 40_000, "x" * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "id again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    got = align_tokens(docs, *FILES).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sort(got) == sort(plain_alignment(rows))
    assert all("".join(PIECE.findall(" " + t)) == " " + t for t in texts if t)


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    assert sort(document_alignment(spark, folder).collect()) == sort(plain_alignment(rows))


def test_no_documents(spark):
    assert not align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect()
