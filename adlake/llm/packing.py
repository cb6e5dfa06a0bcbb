"""Pack tokenised documents into training sequences of a fixed capacity.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows; what remains goes, longest first, into the open window with the least room
that still holds it. A segment tree over the remaining capacities finds that window in
logarithmic time. At the end the gaps are closed by cutting pieces of the emptiest
windows, and the last window is cut at powers of two, so that no sequence is padded.

Each task packs the documents of its own partition, a bounded number of documents and tokens
at a time: nothing is shuffled, memory is bounded, and a lost task is packed again on its own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adlake.llm.store import text_slices

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
#: How the byte-level vocabulary splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters on whose class Unicode versions could disagree.
_UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7E¡-ſ‐-‧€]")


class Encoder:
    """Token ids of texts as little-endian 32-bit values, by a tokenizer definition.

    A byte-level vocabulary whose ids follow its merge order is also a rank table, which
    encodes several times faster to the same ids. Texts with unusual characters or with
    the string of a special token, and other vocabularies, go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._ranks = self._rank_table(json.loads(definition))

    def _rank_table(self, definition: dict) -> tiktoken.Encoding | None:
        split = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if definition["normalizer"] or {**(definition["pre_tokenizer"] or {}), **split} != definition["pre_tokenizer"]:
            return None
        vocab = definition["model"]["vocab"]
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in definition["model"]["merges"]]
        if merged != sorted(merged):
            return None
        # The vocabulary writes a printable byte as itself and the others as the characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in self._special}
        return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self._ranks is None or _UNUSUAL.search(text) or any(s in text for s in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._ranks.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


class OpenWindows:
    """Windows by remaining capacity; a segment tree over the capacities finds the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self._at[room].append(window)
        node = room + self._leaves
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self._leaves
        while not self._any[node]:
            while node & 1:  # a right child: what lies to its right hangs off an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._leaves
        window = self._at[room].pop()
        while node and not (self._at[room] if node >= self._leaves else self._any[2 * node] or self._any[2 * node + 1]):
            self._any[node] = 0
            node >>= 1
        return room, window


Piece = tuple[int, int, int]  # document, start, length


def pack(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of (document, start, length); every token of every document lies in one piece."""
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(doc, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            rest.append((doc, whole, n - whole))
    opened: list[list[Piece]] = []
    rooms = OpenWindows(capacity)
    for piece in sorted(rest, key=lambda p: (-p[2], p[0])):
        room, window = rooms.take(piece[2]) or (capacity, len(opened))
        if window == len(opened):
            opened.append([])
        opened[window].append(piece)
        if room > piece[2]:
            rooms.add(room - piece[2], window)
    return full + _close_gaps(opened, capacity)


def _close_gaps(opened: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Cut pieces of the emptiest windows to fill the others; cut the last at powers of two."""
    used = [sum(p[2] for p in window) for window in opened]
    order = sorted(range(len(opened)), key=lambda i: (-used[i], i))
    first, last = 0, len(order) - 1
    while first < last:
        to, source = order[first], order[last]
        move = min(capacity - used[to], used[source])
        opened[to] += _cut(opened[source], move)
        used[to] += move
        used[source] -= move
        first += used[to] == capacity
        last -= used[source] == 0
    done = [opened[i] for i in order[:last + 1]]
    if done and used[order[last]] & (used[order[last]] - 1):
        tail, left = done.pop(), used[order[last]]
        for bit in reversed(range(left.bit_length())):
            if left >> bit & 1:
                done.append(_cut(tail, 1 << bit))
    return done


def _cut(window: list[Piece], tokens: int) -> list[Piece]:
    """Take ``tokens`` tokens off the end of a window."""
    out = []
    while tokens:
        doc, start, length = window.pop()
        n = min(tokens, length)
        if length > n:
            window.append((doc, start, length - n))
        out.append((doc, start + length - n, n))
        tokens -= n
    return out


def pack_documents(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 1024, end_id: int = 0, pool: int = 8192,
                   pool_tokens: int = 16_000_000, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts and which sequence holds it at which offset.

    ``tokenizer`` is the path of a byte-level vocabulary file; the caller's copy is sent to the
    executors. A document's tokens are those of its text and ``end_id``. ``with_ids`` adds
    the piece's token ids (``ids array<int>``).

    Null and empty texts consist of ``end_id`` alone. Null or repeated document ids are packed
    like any other row, one document each. An empty table gives no pieces.
    """
    with open(os.fspath(tokenizer), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)[doc_id]
    tail = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(sent.value).encode
        sequence = TaskContext.get().partitionId() << 33
        ids: list = []
        tokens: list[bytes] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in pack([len(t) // 4 for t in tokens], capacity):
                offset = 0
                for doc, start, length in window:
                    own = tokens[doc][4 * start:4 * (start + length)]
                    rows.append((ids[doc], start, length, zlib.crc32(own), len(tokens[doc]) // 4, sequence, offset, own))
                    offset += length
                sequence += 1
            columns = list(zip(*rows))
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7])]
            if with_ids:
                arrays.append(pa.array([memoryview(own).cast("i").tolist() for own in columns[7]], pa.list_(pa.int32())))
            ids.clear()
            tokens.clear()
            return pa.RecordBatch.from_arrays(arrays, names=names)

        held = 0
        for batch in text_slices(batches, text):
            id_type = batch.schema.field(doc_id).type
            ids += batch[doc_id].to_pylist()
            new = [encode(t or "") + tail for t in batch[text].to_pylist()]
            tokens += new
            held += sum(map(len, new)) // 4
            if len(ids) >= pool or held >= pool_tokens:
                yield packed()
                held = 0
        if ids:
            yield packed()

    names = [doc_id, *(c.split()[0] for c in PIECES.split(", ")), *["ids"] * with_ids]
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, {PIECES}" + ", ids array<int>" * with_ids)
