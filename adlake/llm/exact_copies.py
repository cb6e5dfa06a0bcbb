"""Exact dedup over an index of live digests behind cuckoo filters.

A text is known by its content digest (SHA-256 of its UTF-8 bytes). Digests are dealt into
shards; each shard keeps its live digests in buckets and a cuckoo filter in front of them.
A digest that the filter does not know is new; a hit is verified against the full digests of
its bucket. Digests can be taken out again, and a filter that overflows is rebuilt at
twice the size from the stored keys.

Every task first passes its own rows through such an index and sends one row for each
distinct text, so a text that a third of all documents share is no hot key.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.store import stored

_SLOTS, _KICKS = 4, 200
_SHARD_ROWS, _RUN_ROWS = 20_000, 200_000


class CuckooFilter:
    """A set of 64-bit hashes that may also know some it was never given; hashes can be taken out.

    Each hash leaves a 16-bit fingerprint in one of two buckets. The second bucket follows
    from the first and the fingerprint, so a fingerprint can move between both without its hash.
    """

    def __init__(self, buckets: int = 256):
        self.mask = (1 << (buckets - 1).bit_length()) - 1
        self.slots = array("H", bytes(2 * _SLOTS * (self.mask + 1)))
        self._random = random.Random(0)

    def _places(self, value: int) -> tuple[int, int, int]:
        mark = value >> 48 or 1
        first = value & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ mark * 0x5BD1E995) & self.mask

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False

    def __contains__(self, value: int) -> bool:
        mark, first, second = self._places(value)
        return (mark in self.slots[first * _SLOTS:(first + 1) * _SLOTS]
                or mark in self.slots[second * _SLOTS:(second + 1) * _SLOTS])

    def add(self, value: int) -> bool:
        """Whether there was room; if not, the filter has lost a fingerprint and must be rebuilt."""
        mark, first, second = self._places(value)
        if self._replace(first, 0, mark) or self._replace(second, 0, mark):
            return True
        bucket = second
        for _ in range(_KICKS):
            slot = bucket * _SLOTS + self._random.randrange(_SLOTS)
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
            if self._replace(bucket, 0, mark):
                return True
        return False

    def discard(self, value: int) -> None:
        """Take out a hash that was added."""
        mark, first, second = self._places(value)
        self._replace(first, mark, 0) or self._replace(second, mark, 0)


class LiveDigests:
    """Live digests with their newest id and number of copies, in buckets behind a cuckoo filter."""

    def __init__(self):
        self.filter, self.buckets, self.size = CuckooFilter(), {}, 0

    @staticmethod
    def _hash(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "little")

    def _bucket(self, digest: bytes) -> dict[bytes, list]:
        return self.buckets.setdefault(digest[8:10], {})

    def add(self, digest: bytes, newest, copies: int) -> None:
        """Count copies of a text; the largest id is the newest, any id is newer than none."""
        value = self._hash(digest)
        held = self._bucket(digest).get(digest) if value in self.filter else None
        if held is None:
            self._bucket(digest)[digest] = [newest, copies]
            self.size += 1
            if not self.filter.add(value):
                self._grow()
            return
        held[1] += copies
        if held[0] is None or newest is not None and newest > held[0]:
            held[0] = newest

    def remove(self, digest: bytes) -> bool:
        """Take a text out with all its copies; whether it was live."""
        value = self._hash(digest)
        if value not in self.filter or self._bucket(digest).pop(digest, None) is None:
            return False
        self.filter.discard(value)
        self.size -= 1
        return True

    def _grow(self) -> None:
        buckets = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.add(self._hash(d)) for d, _, _ in self.rows()):
                return
            buckets *= 2

    def rows(self) -> Iterator[tuple[bytes, object, int]]:
        for bucket in self.buckets.values():
            for digest, (newest, copies) in bucket.items():
                yield digest, newest, copies


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def text_digests(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, digest)`` of every row; a null text counts as empty."""
    return docs.select(F.col(doc_id).alias("id"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))


def update_index(added: DataFrame, held: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """``(digest, newest, copies)`` of the texts that are live after the changes.

    ``held`` is an earlier result of this function. ``removed`` has a ``digest`` column: these
    texts leave the held ones with all their copies; unknown digests are no error. Then ``added``
    (``text_digests``) comes in, so a text that was taken out can come back as new.
    """
    kind = dict(added.dtypes)["id"]
    local = f"digest binary, newest {kind}, copies long"

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's rows with one row for each distinct text in a run of bounded length."""
        live, schema = LiveDigests(), None
        for batch in batches:
            schema = pa.schema([("digest", pa.binary()), ("newest", batch.schema.field("id").type), ("copies", pa.int64())])
            for key, digest in zip(batch.column("id").to_pylist(), batch.column("digest").to_pylist()):
                live.add(digest, key, 1)
            if live.size >= _RUN_ROWS:
                yield _batch(live.rows(), schema)
                live = LiveDigests()
        if live.size:
            yield _batch(live.rows(), schema)

    changes = added.mapInArrow(combine, local).withColumn("step", F.lit(2))
    if held is not None:
        changes = changes.unionByName(held.select("digest", "newest", "copies", F.lit(0).alias("step")))
    if removed is not None:
        gone = removed.select("digest", F.lit(None).cast(kind).alias("newest"), F.lit(0).cast("long").alias("copies"),
                              F.lit(1).alias("step"))
        changes = changes.unionByName(gone.where("digest is not null").distinct())
    rows = sum(df.count() for df in (added, held) if df is not None)
    shards = max(1, -(-rows // _SHARD_ROWS))

    def apply(table: pa.Table) -> pa.Table:
        live = LiveDigests()
        table = table.sort_by("step")
        for step, digest, newest, copies in zip(*(table[c].to_pylist() for c in ("step", "digest", "newest", "copies"))):
            if step == 1:
                live.remove(digest)
            else:
                live.add(digest, newest, copies)
        return pa.Table.from_batches([_batch(live.rows(), table.select(["digest", "newest", "copies"]).schema)])

    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    return changes.groupBy(shard.alias("shard")).applyInArrow(apply, local)


def find_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``keep_id`` of the row that stays for its text, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal texts the row with the
    largest id stays. Rows without an id stay only where no row with an id has their text. Rows
    repeated with one id count as copies, but cannot be told apart: all of them are marked as kept.
    """
    digests = stored(text_digests(docs, doc_id=doc_id, text=text), "digests")
    # Adaptive execution splits the rows of a very common text over several tasks.
    return digests.join(update_index(digests), "digest").select(
        F.col("id").alias(doc_id), F.col("newest").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("newest")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
