"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

A text is encoded by both tokenizers, and the cumulative byte ends of their tokens are kept
in one dictionary each, from end to token index. The ends that both dictionaries hold,
sorted, cut the two id lists into groups that cover the same bytes. Neither tokenizer has
tokens that reach over the start of a word, so texts are cut there, and each distinct piece
of a block of texts is encoded and aligned once.

How often a pair of ids is linked in the whole corpus has to come back to every text. A
block of texts keeps its distinct pairs as a small dictionary and its links as positions in
it, and asks for the counts of these pairs only. So neither all links nor the table of all
pairs are ever moved to every task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.storage import stored, table
from flowlens.llm.words import slices

#: Bytes of text in a block, pieces encoded in one call, and the aligned pieces that a task remembers.
BLOCK_BYTES, CALL, REMEMBERED = 2 << 20, 4096, 250_000
#: From a space to the next space that follows a character which is no white space. A single
#: space at the end stays with the word before it, since alone it would be encoded as an empty text.
PIECE = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*(?: \Z)?")
PAIR_BITS = 32


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, and that byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Aligns a byte-level BPE (`a`, a tokenizers file) with a sentencepiece model (`b`)."""

    def __init__(self, a: str, b: str):
        self.a, self.b = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        self.a_bytes = {i: bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [_piece_bytes(p) for p in pieces]
        self.a_width, self.b_width = {i: len(t) for i, t in self.a_bytes.items()}, [len(t) for t in self.b_bytes]
        # Ids as they stand in a group: followed by a comma, or by the sign that ends their side.
        self.a_text = np.array([[f"{i}{sign}" for i in range(max(self.a_bytes) + 1)] for sign in ",|"], object)
        self.b_text = np.array([[f"{i}{sign}" for i in range(len(pieces))] for sign in ",;"], object)
        self.by_piece = not any(re.search("[^▁]▁", p) for p in pieces)
        self.known: dict[str, tuple | None] = {}

    def pieces(self, text: str) -> list[str]:
        """The text, after a space, cut where a word starts."""
        return PIECE.findall(" " + text) if self.by_piece else [" " + text]

    def learn(self, pieces: set[str]) -> None:
        """Align all new pieces: number of tokens of `a` and `b`, groups as text, and linked pairs; None if bytes differ."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        # Pieces can be encoded as one text, unless white space at the end of one would meet the next.
        joined = [p for p in new if not p[-1].isspace()]
        for i in range(0, len(joined), CALL):
            self.align(joined[i : i + CALL])
        for p in new:
            if p[-1].isspace():
                self.align([p])

    def align(self, pieces: list[str]) -> None:
        text = "".join(pieces)
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        if not b"".join(map(self.a_bytes.__getitem__, a)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b)):
            if len(pieces) == 1:
                self.known[pieces[0]] = None
            else:
                self.align(pieces[: len(pieces) // 2])
                self.align(pieces[len(pieces) // 2 :])
            return
        ends_a = dict(zip(accumulate(map(self.a_width.__getitem__, a)), count(1)))
        ends_b = dict(zip(accumulate(map(self.b_width.__getitem__, b)), count(1)))
        common = sorted(ends_a.keys() & ends_b.keys())
        cut_a, cut_b = (np.array([ends[end] for end in common]) for ends in (ends_a, ends_b))
        a, b = np.array(a), np.array(b)
        # No token is empty, so of each side only the last token ends with the group.
        pairs = (a[cut_a - 1] << PAIR_BITS | b[cut_b - 1]).tolist()

        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cut_a - 1] = last_b[cut_b - 1] = True
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.concatenate([[0], cut_b])[np.cumsum(last_a) - last_a]] = self.a_text[last_a.astype(int), a]
        written[np.arange(len(b)) + cut_a[np.cumsum(last_b) - last_b]] = self.b_text[last_b.astype(int), b]
        written = written.tolist()
        groups = np.searchsorted(common, np.cumsum([len(p.encode()) for p in pieces]))
        i = j = g = 0
        for piece, next_g, next_i, next_j in zip(pieces, (groups + 1).tolist(), cut_a[groups].tolist(), cut_b[groups].tolist()):
            self.known[piece] = next_i - i, next_j - j, "".join(written[i + j : next_i + next_j]), tuple(pairs[g:next_g])
            i, j, g = next_i, next_j, next_g


@lru_cache(maxsize=1)
def aligner(a: str, b: str) -> Aligner:
    """The tokenizers of a Python worker, loaded once."""
    return Aligner(a, b)


DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string())])
DOCUMENTS = "array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>"
BLOCKS = f"documents {DOCUMENTS}, pairs array<long>, times array<long>, links binary"


def _align(batches: Iterator[pa.RecordBatch], a: str, b: str) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its documents, its distinct pairs and its links as positions among them."""
    tokenizers = aligner(a, b)
    for batch in slices(batches, size=BLOCK_BYTES):
        texts = [t.decode("utf-8", "replace") if t else "" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        cut = [tokenizers.pieces(t) if t else [] for t in texts]
        tokenizers.learn({p for pieces in cut for p in pieces})
        documents, links = [], []
        for doc_id, pieces in zip(batch.column("doc_id").to_pylist(), cut):
            found = [tokenizers.known[p] for p in pieces]
            if not found or None in found:
                documents.append((doc_id, 0, 0, 0, 0, ""))
                continue
            n_a, n_b, groups, pairs = zip(*found)
            links.append(np.fromiter(chain.from_iterable(pairs), np.int64))
            documents.append((doc_id, sum(n_a), sum(n_b), len(links[-1]), len(links[-1]), hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()))
        pairs, place, times = np.unique(np.concatenate([np.empty(0, np.int64), *links]), return_inverse=True, return_counts=True)
        names = [f.name for f in DOCUMENT]
        yield pa.record_batch({
            "documents": pa.array([[dict(zip(names, d)) for d in documents]], pa.list_(DOCUMENT)), "pairs": pa.array([pairs], pa.list_(pa.int64())),
            "times": pa.array([times], pa.list_(pa.int64())), "links": pa.array([place.astype(np.min_scalar_type(len(pairs))).tobytes()], pa.binary())})


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block with what the corpus-wide counts say about their links."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            documents = row.column("documents").flatten()
            answers = row.column("answers").flatten()
            place = np.frombuffer(row.column("links")[0].as_py(), np.min_scalar_type(len(answers)))
            ends = np.cumsum(documents.field("n_links").to_numpy())
            sums = {}
            for name, column in (("n_best", "best"), ("count_sum", "count")):
                total = np.concatenate([[0], np.cumsum(answers.field(column).to_numpy()[place], dtype=np.int64)])
                sums[name] = np.diff(total[ends], prepend=0)
            yield pa.record_batch({f.name: documents.field(f.name) for f in DOCUMENT} | sums)


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How the tokens of tokenizer files `a` and `b` line up in each text, one row per document.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have
    no tokens: zeros and an empty `groups_sha256`. Repeated and null ids are rows of their
    own. A link joins two tokens that end at the same byte. `n_best` counts the links whose
    pair is the most frequent one of its `b` id in the corpus, ties included, and
    `count_sum` adds up how often each link's pair is linked in the corpus.
    """
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_align, a=a, b=b), BLOCKS).withColumn(
        "block", F.monotonically_increasing_id()), "aligned")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times"))).select("block", "pos", "col.*")
    counts = stored(asked.groupBy("pairs").agg(F.sum("times").alias("count")), "pairs").withColumn("b", F.col("pairs").bitwiseAND(2**PAIR_BITS - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("pairs", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    answers = asked.join(judged, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pos", "count", "best"))).alias("answers"))
    none = F.array().cast("array<struct<pos:int,count:long,best:long>>")
    return blocks.join(answers, "block", "left").select("documents", "links", F.coalesce("answers", none).alias("answers")).mapInArrow(
        _score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus aligned between `byte_bpe_50k.json` and `piece_bpe_32k.model` of a folder, by default TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, data_dir, "documents"), *(os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
