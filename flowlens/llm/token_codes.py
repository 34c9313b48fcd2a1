"""Token ids of a corpus in directly addressable codes.

An id is cut into bytes, lowest first. Level 0 holds the first byte of every id, level 1
the second byte of those ids that have one, and so on. A bitmap beside each level marks the
ids that continue, and a directory with the number of marks before every 512th bit leads to
their place in the next level. Any token, or any range of them, is read by a few array
look-ups without decoding what lies before it.

A token table is a Parquet table of segments in document order. Each row holds the codes of
about a million tokens, the ids of their documents and where each document begins.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.io import job_dir
from flowlens.llm.storage import original_id, table, with_id
from flowlens.llm.words import slices, utf8

SEGMENT_TOKENS = 1 << 20
#: Bytes that one half of a `Recent` may take, and what an entry takes beside its text and ids.
RECENT_BYTES, ENTRY_BYTES = 1 << 25, 150
DIRECTORY_BITS = 512
PUNCTUATION = string.punctuation.encode()
#: Number of tokens and of levels; then for each level the number of its bytes.
HEAD, LEVEL = struct.Struct("<QI"), struct.Struct("<Q")
SEGMENTS = "part int, segment int, start long, n_tokens long, doc_ids array<long>, offsets array<long>, codes binary"


def encode(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS), dtype=np.uint64))]) if len(more) else np.zeros(1)
        levels.append(LEVEL.pack(len(rest)) + (rest & np.uint32(255)).astype(np.uint8).tobytes() + marks.tobytes() + before.astype("<u8").tobytes())
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return HEAD.pack(len(ids), len(levels)) + b"".join(levels)


class TokenCodes:
    """Random access to the ids in one segment's codes."""

    def __init__(self, codes: bytes):
        self.size, n_levels = HEAD.unpack_from(codes)
        self.levels, at = [], HEAD.size
        for _ in range(n_levels):
            (n,) = LEVEL.unpack_from(codes, at)
            at += LEVEL.size
            level = []
            for kind, count in (("u1", n), ("u1", -(-n // 8)), ("<u8", -(-n // DIRECTORY_BITS) + 1)):
                level.append(np.frombuffer(codes, kind, count, at))
                at += level[-1].nbytes
            self.levels.append(level)

    def __len__(self) -> int:
        return self.size

    def _rank(self, level: int, i: int) -> int:
        """Marks before bit i."""
        _, marks, before = self.levels[level]
        block = i // DIRECTORY_BITS
        bits = np.unpackbits(marks[block * DIRECTORY_BITS // 8 : -(-i // 8)], count=i - block * DIRECTORY_BITS, bitorder="little")
        return int(before[block]) + int(bits.sum())

    def range(self, start: int, end: int) -> np.ndarray:
        """Ids from `start` up to `end`; those that continue lie side by side in the next level."""
        out = np.zeros(end - start, np.uint32)
        index = np.arange(end - start)
        for level, (chunks, marks, _) in enumerate(self.levels):
            if start == end:
                break
            out[index] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(marks[first : -(-end // 8)], bitorder="little")[start - 8 * first : end - 8 * first].astype(bool)
            index = index[more]
            start = self._rank(level, start)
            end = start + len(index)
        return out

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        return int(self.range(i, i + 1)[0])


class Recent(dict):
    """Ids of the words used last, in two halves of bounded size.

    A full half becomes the older one, whose words are forgotten unless they are used again
    before the next is full. So frequent words stay, and rare ones don't pile up.
    """

    def __init__(self):
        super().__init__()
        self.older, self.size = {}, 0

    def missing(self, words: set) -> set:
        """Those of `words` whose ids must be added; the others stay known until `forget`."""
        new = words.difference(self)
        self.size += ENTRY_BYTES * len(new) + 5 * sum(map(len, new))  # at most one id of 4 bytes for each letter
        again = self.older.keys() & new
        self.update((word, self.older[word]) for word in again)
        return new - again

    def forget(self) -> None:
        """Make room if the newer half is full."""
        if self.size > RECENT_BYTES:
            self.older, self.size = dict(self), 0
            self.clear()


class WordTokenizer:
    """Encodes texts word by word and remembers the words it has seen lately.

    For tokenizers that cut texts at white space and drop it, that keep letters apart from
    punctuation and that mark the end of each piece, this gives the ids of the whole text.
    Words are cut at ASCII white space only; any other stays inside its piece.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.words = Tokenizer.from_file(path), Recent()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(f"the tokenizer in {path} does not mark where words end")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids: runs of letters, many in one call, and other words one by one."""
        texts = [word.decode("utf-8", "replace") for word in words]
        letters = [i for i, text in enumerate(texts) if text.lower().isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join([texts[i] for i in letters])], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * np.append(0, np.flatnonzero(self.ends[ids]) + 1)).tolist()
        rest = range(len(words))
        if len(cuts) == len(letters) + 1:
            data = ids.tobytes()
            yield from ((words[n], data[i:j]) for n, i, j in zip(letters, cuts, cuts[1:]))
            rest = sorted(set(rest).difference(letters))
        yield from ((words[n], struct.pack(f"<{len(e.ids)}I", *e.ids)) for n, e in zip(
            rest, self.tokenizer.encode_batch_fast([texts[n] for n in rest], add_special_tokens=False)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        self.words.forget()
        found = [text.split() for text in texts]
        whole, parts = set(), []
        for word in self.words.missing(set().union(*found)):
            stem = word.rstrip(PUNCTUATION)
            tail = word[len(stem) :]
            if stem.isalpha():  # ASCII letters only
                stem = stem.lower()
            elif not tail or not stem.decode("utf-8", "replace").lower().isalpha():  # lower case may add a mark, which joins the punctuation after it
                stem, tail = word, b""
            if stem == word:
                whole.add(word)
            else:
                parts.append((word, stem, tail))
        whole |= self.words.missing({piece for _, *pair in parts for piece in pair if piece} - whole)
        if whole:
            self.words.update(self._encode(list(whole)))
        self.words.update((word, self.words[stem] + (self.words[tail] if tail else b"")) for word, stem, tail in parts)
        return [b"".join(map(self.words.__getitem__, words)) for words in found]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenize, end = word_tokenizer(tokenizer_file), struct.pack("<I", end_id)
    part, number, start, held, ids, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

    def segment() -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(held), "<u4")
        return pa.record_batch({
            "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()), "start": [start], "n_tokens": [len(tokens)],
            "doc_ids": pa.array([ids], pa.list_(pa.int64())), "offsets": [np.cumsum([0, *(len(x) // 4 for x in held)])],
            "codes": pa.array([encode(tokens)], pa.binary())})

    for batch in slices(batches):
        for doc_id, tokens in zip(batch.column("id").to_pylist(), tokenize(utf8(batch.column("text")))):
            held.append(tokens + end)
            ids.append(doc_id)
            size += len(held[-1]) // 4
            if size >= SEGMENT_TOKENS:
                yield segment()
                number, start, held, ids, size = number + 1, start + size, [], [], 0
    if held:
        yield segment()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise whole texts in ascending document order and write them as a token table.

    `end_id` closes every document; a null text is empty and a null id comes first. Rows that
    repeat an id are kept, ordered by text. Other columns are ignored. The tokenizer file must
    be readable at the same path on every executor.
    """
    ordered = with_id(docs).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(partial(_segments, tokenizer_file=tokenizer_file, end_id=end_id), SEGMENTS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row].as_py() for name in ("part", "start", "codes")}
            ids, offsets = (batch.column(name)[row].values.to_numpy() for name in ("doc_ids", "offsets"))
            codes = TokenCodes(one["codes"])
            sums = [zlib.crc32(codes.range(a, b).astype("<u4").tobytes()) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.record_batch({"part": np.full(len(ids), one["part"], np.int32), "id": ids, "start": one["start"] + offsets[:-1],
                                   "n_tokens": np.diff(offsets), "ids_crc32": pa.array(sums, pa.int64())})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What a token table holds of each document: (doc_id, start, n_tokens, ids_crc32).

    `start` counts the ids of all documents before it. The sum over earlier parts runs over
    one row for each task that wrote the table.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rows = segments.select("part", "start", "codes", "doc_ids", "offsets").mapInArrow(
        _documents, "part int, id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts), "part").select(
        original_id(F.col("id")).alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token table and describe each document from what was written."""
    path = job_dir(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_documents(spark, path)
