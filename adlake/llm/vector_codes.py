"""Compress vectors to one byte for each part, with codebooks learned from the vectors.

Vectors are cut into equal consecutive parts, and each part is replaced by the number of the
nearest entry in that part's codebook. The nearest entry is found by equal-average search:
entries are sorted by the sum of their components, and the search goes outward from the part's
own sum. Two vectors of dimension m whose sums differ by g lie at least g * g / m apart
(squared), so a side is closed once that exceeds the best distance so far.

All arithmetic is on whole numbers and exact: in doubles where they suffice, else in Python's
integers. Codebooks have a fixed size and travel with the tasks; vectors stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK, _WINDOW = 256, 32
_LONGEST = 2**63 - 1


def _largest(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each row's nearest entry; ties go to the lower index."""
    count, width = entries.shape
    sums, own = entries.sum(axis=1), parts.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    entries, sums = entries[order], sums[order]
    exact_below = (2**51 // width) ** 0.5
    keys = np.zeros(len(parts), parts.dtype)
    by_sum = np.argsort(own, kind="stable")
    for start in range(0, len(parts), _BLOCK):
        rows = by_sum[start:start + _BLOCK]
        block, at = parts[rows], own[rows]
        low = high = int(np.searchsorted(sums, at[len(rows) // 2]))
        best = None
        while True:
            windows = []
            # Entries beyond a side's next one are no nearer in their sum; a gap of zero keeps the side open.
            for open_, edge, sign in ((low > 0, low - 1, 1), (high < count, high, -1)):
                if open_ and best is not None:
                    gap = np.maximum((at - sums[edge]) * sign, 0)
                    open_ = (gap * gap <= best // count * width).any()
                if open_:
                    windows.append(slice(max(0, low - _WINDOW), low) if sign == 1 else slice(high, high + _WINDOW))
            if not windows:
                break
            for window in windows:
                near = entries[window]
                if max(_largest(block), _largest(near)) < exact_below:
                    a, b = block.astype(float), near.astype(float)
                    apart = ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
                else:
                    a, b = block.astype(object), near.astype(object)
                    apart = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
                found = (apart * count + order[window]).min(axis=1)
                best = found if best is None else np.minimum(best, found)
                low, high = min(low, window.start), max(high, min(window.stop, count))
        if best.dtype == object and keys.dtype != object:
            keys = keys.astype(object)
        keys[rows] = best
    return (keys % count).astype(np.int64), keys // count


def whole_numbers(vectors: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """Components x of finite vectors as floor(scale * x), padded with zeros to ``width``."""
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(int)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    with np.errstate(over="ignore"):
        scaled = np.floor(values * scale)
    if (np.abs(scaled) < 2**30 // width).all():  # sums and squares stay within 64 bits
        scaled = scaled.astype(np.int64)
    else:
        scaled = np.array([int(s) if np.isfinite(s) else int(v) * scale for s, v in zip(scaled, values)], object)
    out = np.zeros((len(vectors), width), scaled.dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = scaled
    return out


def _usable(vectors: DataFrame, embedding: str) -> DataFrame:
    """Vectors that are not null and hold neither a null nor a non-finite component."""
    infinite = F.lit(float("inf"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < infinite)
    return vectors.where(F.col(embedding).isNotNull() & F.forall(embedding, finite))


def learn_codebooks(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 1024,
                    parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each part: at most ``entries`` rows of whole numbers, learned from all vectors.

    Components x count as floor(scale * x). Codebooks start from the vectors with the smallest ids.
    In every round each entry becomes the floor of the mean of the parts nearest to it; entries that
    are nearest to none stay. Vectors that are null or hold a null or non-finite component take no
    part. Shorter vectors are padded with zeros to the longest, and that to a multiple of ``parts``.
    Without vectors the codebooks are empty.
    """
    usable = _usable(vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("v")), "v")
    longest = usable.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    # Ids alone first: every task sends its smallest ones, so vectors would be many.
    smallest = usable.select("id").orderBy(F.asc_nulls_last("id")).limit(entries)
    last = smallest.agg(F.max("id"), F.count("*"), F.count("id")).first()
    first = usable if last[1] > last[2] or not last[1] else usable.where(F.col("id") <= F.lit(last[0]))
    seeds = first.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").toArrow()["v"]
    seeds = pa.concat_arrays(seeds.chunks or [pa.array([], seeds.type)])
    books = np.split(whole_numbers(seeds, scale, width), parts, axis=1)

    for _ in range(rounds if len(books[0]) else 0):
        def assign(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            """Counts and sums of a task's parts by entry."""
            counts, sums = [np.zeros(len(b), np.int64) for b in books], [np.zeros(b.shape, object) for b in books]
            for batch in batches:
                cut = np.split(whole_numbers(batch.column("v"), scale, width), parts, axis=1)
                for part, count, total, book in zip(cut, counts, sums, books):
                    index = nearest(part, book)[0]
                    count += np.bincount(index, minlength=len(book))
                    own = np.zeros(book.shape, part.dtype)
                    np.add.at(own, index, part)
                    total += own
            rows = [(p, e, int(n), ",".join(map(str, sums[p][e]))) for p, count in enumerate(counts)
                    for e, n in enumerate(count) if n]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["part", "entry", "n", "sums"])

        def mean(table: pa.Table) -> pa.Table:
            total = sum(np.array([int(x) for x in s.split(",")], object) for s in table["sums"].to_pylist())
            entry = ",".join(map(str, total // sum(table["n"].to_pylist())))
            return pa.table([table["part"][:1], table["entry"][:1], pa.array([entry])], names=["part", "entry", "mean"])

        means = (usable.select("v").mapInArrow(assign, "part long, entry long, n long, sums string")
                 .groupBy("part", "entry").applyInArrow(mean, "part long, entry long, mean string"))
        # At most parts * entries rows, whatever the number of vectors.
        books = [b.astype(object) for b in books]
        for row in means.collect():
            books[row.part][row.entry] = [int(x) for x in row.mean.split(",")]
        books = [b.astype(np.int64) if _largest(b) < 2**30 // width else b for b in books]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], *, embedding: str = "embedding",
                   scale: int = 1024) -> DataFrame:
    """Add ``code`` (two hex digits for each part) and ``error``, the squared distance to the entries named.

    Rows whose vector took no part in learning are left out. An error beyond 64 bits is null.
    ``vectors`` must not be longer than those that the codebooks were learned from.
    """
    usable = _usable(vectors.drop("code", "error"), embedding)
    width = sum(b.shape[1] for b in books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = np.split(whole_numbers(batch.column(embedding), scale, width), len(books), axis=1)
            found = [nearest(part, book) for part, book in zip(cut, books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            errors = [int(e) if e <= _LONGEST else None for e in sum(apart for _, apart in found)]
            yield pa.record_batch([*batch.columns, pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                   pa.array(errors, pa.int64())], names=[*batch.schema.names, "code", "error"])

    schema = usable.select("*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    for field in schema.fields:
        field.nullable = True
    return usable.mapInArrow(encode, schema)
