"""Match fingerprints between groups of texts without a row for each fingerprint.

Texts are dealt into groups by id. A group sends its distinct fingerprints packed, one
binary cell for each range of values it meets, and gets back those that matter to it.
Frequent fingerprints are therefore combined within a group before they travel, and the
volume grows in proportion to the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_groups(docs: DataFrame, doc_id: str, text: str, groups: int) -> DataFrame:
    """``(g, id, text)``: rows dealt by id; those without an id by their text."""
    key = F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))
    return docs.select(F.pmod(key, F.lit(groups)).cast("int").alias("g"), F.col(doc_id).alias("id"),
                       F.col(text).alias("text"))


def group_count(docs: DataFrame, text: str, group_bytes: int = 2_000_000) -> int:
    """How many groups hold the texts with about ``group_bytes`` each, whatever the number of partitions."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, min(2**24, -(-total // group_bytes)))


def ranges_of(prints: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` equal ranges of values (at most 2**24) each fingerprint lies in."""
    return ((prints >> np.uint64(40)) * np.uint64(count) >> np.uint64(24)).astype(np.int64)


def short_keys(prints: np.ndarray, count: int) -> np.ndarray:
    """A fingerprint's range and its lowest 40 bits: enough to find candidates."""
    return ranges_of(prints, count).astype(np.uint64) << np.uint64(40) | prints & np.uint64(2**40 - 1)


def pack_short(keys: np.ndarray) -> bytes:
    """The lowest five bytes of each key; the range they lie in travels beside them."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack_short(data: bytes, in_range: int) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel() | np.uint64(in_range << 40)


def cut(values: np.ndarray) -> list[tuple[int, int, int]]:
    """(value, begin, end) of each run of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return [(int(values[a]), int(a), int(b)) for a, b in zip(starts, np.append(starts[1:], len(values)))]


def joined(parts: Iterable[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, dtype)])


def cells(table: pa.Table, name: str) -> list[bytes]:
    return table[name].to_pylist()


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values
