"""Byte-level BPE encoding and decoding over numpy matrices.

A text is cut into pieces by the vocabulary's split pattern and each distinct piece is encoded once.
Pieces of similar length form a padded matrix of token ids. In each round every row merges its
leftmost pair of lowest rank, found in a hashed table of pairs, and the matrix is compacted by the
column that each row has lost; rows without a pair left are finished. Pieces of more than `LONGEST`
bytes, where a round per merge would cost the square of the length, take the same merges from a
heap.

Null and empty texts have no tokens. Texts of any length are encoded whole, in blocks that end
between pieces, so memory doesn't grow with a document. Repeated rows give equal results.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's authors cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
LONGEST = 256
BLOCK_CHARS = 1 << 20
BLOCK_PIECES = 1 << 18
CACHED_PIECES = 400_000


class PairTable:
    """Ranks of token pairs in an open hash table, looked up for whole arrays at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = max(int(2 * len(rank)).bit_length() + 1, 4)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot, waiting, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(waiting):  # each pass seats one key per free slot; the others try the next slot
            free = waiting[self.keys[slot[waiting]] == -1]
            self.keys[slot[free]] = keys[free]
            seated = self.keys[slot[waiting]] == keys[waiting]
            self.ranks[slot[waiting[seated]]] = rank[waiting[seated]]
            waiting = waiting[~seated]
            slot[waiting] = (slot[waiting] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_RANK where it can't merge. Negative ids are padding."""
        shape, left, right = left.shape, left.ravel(), right.ravel()
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slot(keys)
        held = self.keys[slot]
        ranks = np.where(held == keys, self.ranks[slot], NO_RANK)
        open_ = np.flatnonzero((held != keys) & (held != -1) & (left >= 0) & (right >= 0))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            ranks[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return np.where((left >= 0) & (right >= 0), ranks, NO_RANK).reshape(shape)


class ByteBpe:
    """A vocabulary of byte strings by rank; encodes and decodes text."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = [b""] * (max(self.rank_of.values()) + 1)
        pairs = []
        for token, rank in self.rank_of.items():
            self.bytes_of[rank] = token
            for cut in range(1, len(token)):
                left, right = self.rank_of.get(token[:cut]), self.rank_of.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, rank))
        self.pairs = PairTable(*np.array(pairs or [(0, 0, NO_RANK)], np.int64).T)
        self.byte_id = np.array([self.rank_of[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT)
        self._forget()

    def _forget(self) -> None:
        self.code, self.ids, self.starts, self.n_ids = {}, np.empty(1 << 16, np.int32), np.zeros(1, np.int64), 0

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text in lists. A block's last piece may go on, and the last two may be one, as a
        contraction is, so the next block begins with them; a block without a third is made longer."""
        at, size = 0, BLOCK_CHARS
        while at < len(text):
            block = text[at:at + size]
            found = self.split.findall(block)
            if at + size < len(text):
                if len(found) < 3:
                    size *= 2
                    continue
                at += len(block) - len(found.pop()) - len(found.pop())
            else:
                at = len(text)
            size = BLOCK_CHARS
            yield found

    def _merge_rows(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a padded matrix until no row has a pair left; yields row numbers and their ids."""
        number = np.arange(len(rows))
        ranks = self.pairs(rows[:, :-1], rows[:, 1:])
        while rows.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            best = ranks[here, at]
            over = best == NO_RANK
            if over.any():
                yield number[over], rows[over]
                go = ~over
                rows, ranks, number, at, best = rows[go], ranks[go], number[go], at[go], best[go]
                here = here[:len(rows)]
                if not len(rows):
                    return
            rows[here, at] = best
            n, width = rows.shape
            keep = np.ones((n, width), bool)
            keep[here, at + 1] = False
            rows = rows[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[here, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            if width > 2:
                left = np.maximum(at - 1, 0)
                ranks[here, left] = self.pairs(rows[here, left], rows[here, left + 1])
                right = np.minimum(at, width - 3)
                ranks[here, right] = self.pairs(rows[here, right], rows[here, right + 1])
        yield number, rows

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a heap gives the leftmost pair of lowest rank."""
        ids = self.byte_id[np.frombuffer(piece, np.uint8)].tolist()
        text = [bytes([b]) for b in piece]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        get = self.rank_of.get

        def entry(i):
            j = after[i]
            rank = get(text[i] + text[j]) if j < len(ids) else None
            return None if rank is None else (rank, i, text[i], text[j])

        heap = [e for i in range(len(ids)) if (e := entry(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if text[i] != left or j >= len(ids) or text[j] != right:
                continue
            text[i], text[j], ids[i], after[i] = left + right, None, rank, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (e := entry(k)):
                    heapq.heappush(heap, e)
        return np.array([x for x, t in zip(ids, text) if t is not None], np.int32)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces not seen before and keep their ids."""
        raw = [p.encode() for p in new]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        done: list[np.ndarray | None] = [None] * len(raw)
        low = 0
        for high in (4, 6, 8, 10, 12, 16, 24, 48, 96, LONGEST):
            rows_of = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            if not len(rows_of):
                continue
            size = lengths[rows_of]
            rows = np.full((len(rows_of), high), -1, np.int32)
            rows[np.arange(high) < size[:, None]] = self.byte_id[
                np.frombuffer(b"".join([raw[i] for i in rows_of]), np.uint8)]
            for number, ids in self._merge_rows(rows):
                real = ids >= 0
                parts = np.split(ids[real], np.cumsum(real.sum(axis=1))[:-1])
                for i, part in zip(rows_of[number].tolist(), parts):
                    done[i] = part
        for i in np.flatnonzero(lengths > LONGEST):
            done[i] = self._merge_long(raw[i])
        flat = np.concatenate(done)
        while self.n_ids + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.n_ids:self.n_ids + len(flat)] = flat
        ends = self.n_ids + np.cumsum(np.fromiter(map(len, done), np.int64, len(done)))
        self.starts = np.concatenate([self.starts, ends])
        self.n_ids += len(flat)

    def _encode_lists(self, lists: list[tuple[int, list[str]]]) -> Iterator[tuple[int, np.ndarray]]:
        """The ids of each numbered list of pieces; all new pieces are learned together."""
        if len(self.code) > CACHED_PIECES:
            self._forget()
        code = self.code
        new = [p for p in dict.fromkeys(chain.from_iterable(pieces for _, pieces in lists)) if p not in code]
        if new:
            code.update(zip(new, range(len(code), len(code) + len(new))))
            self._learn(new)
        for number, pieces in lists:
            which = np.fromiter(map(code.__getitem__, pieces), np.int64, len(pieces))
            first = self.starts[which]
            size = self.starts[which + 1] - first
            yield number, self.ids[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def encode_blocks(self, texts) -> Iterator[tuple[int, np.ndarray]]:
        """Each text's number with its ids, in one or more parts and in order."""
        waiting, n = [], 0
        for number, text in enumerate(texts):
            for pieces in self.pieces(text):
                waiting.append((number, pieces))
                n += len(pieces)
                if n >= BLOCK_PIECES:
                    yield from self._encode_lists(waiting)
                    waiting, n = [], 0
        yield from self._encode_lists(waiting)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int32), *(ids for _, ids in self.encode_blocks([text]))])

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist()))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> ByteBpe:
    """One table per Python process, however many batches it encodes."""
    return ByteBpe(rank_file)


def _run(docs: DataFrame, id_col: str, text_col: str, rank_file: bytes, schema: str, columns) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(rank_file)  # a vocabulary file, about 1 MB
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = vocabulary(shipped.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"id": part["id"], **columns(bpe, part["text"])})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(encode, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, `n_tokens` and the token `ids`."""

    def columns(bpe: ByteBpe, texts: pd.Series) -> dict:
        parts = [[np.empty(0, np.int32)] for _ in texts]
        for number, block in bpe.encode_blocks(texts):
            parts[number].append(block)
        ids = [np.concatenate(p) for p in parts]
        return {"n_tokens": [len(i) for i in ids], "ids": ids}

    return _run(docs, id_col, text_col, rank_file, "n_tokens bigint, ids array<int>", columns)


def encoding_digests(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document to compare encodings by: `n_tokens`, the hash of the ids as little-endian
    32-bit integers (`ids_sha256`), and the hash of the bytes that they decode to (`decoded_sha256`)."""

    def columns(bpe: ByteBpe, texts: pd.Series) -> dict:
        counts = np.zeros(len(texts), np.int64)
        hashes = [(sha256(), sha256()) for _ in texts]
        for number, ids in bpe.encode_blocks(texts):
            counts[number] += len(ids)
            hashes[number][0].update(ids.astype("<u4").tobytes())
            hashes[number][1].update(bpe.decode(ids))
        return {"n_tokens": counts, "ids_sha256": [a.hexdigest() for a, _ in hashes],
                "decoded_sha256": [b.hexdigest() for _, b in hashes]}

    return _run(docs, id_col, text_col, rank_file, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)
