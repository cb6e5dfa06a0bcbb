"""Exact similarity join of texts by the Jaccard coefficient of their word shingles.

A size-aware join. First a global count drops shingles that only one text has: a text with
too many of them can have no partner, which settles most of a corpus. For the rest, small
sets are heavy on enumeration and light on lists: two sets of given sizes can only link if
they share a subset of a fixed size, so every such subset becomes a key. Large sets put
their rarest shingles into inverted lists instead, as many as any partner must share one
of. The boundary between the two is the size at which the total of keys and list entries
to scan is least.

Sets that share keys form clusters. Each cluster is verified in blocks of bounded size, where
all its shingles are counted against each other; a task returns a spanning forest of the
true links and counts, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.components import connected_components
from adlake.llm.exchange import (cells, cut, group_count, joined, pack_short, short_keys, text_groups, unpack_short)
from adlake.llm.ngrams import grouped_words, mix
from adlake.llm.store import stored

#: Sizes up to which subsets are considered at all, and most shingles and sets in a block.
_LARGEST_SMALL = 24
_BLOCK_SHINGLES, _BLOCK_SETS = 4_000_000, 4096


def least_shared(size: int, other: int, percent: int) -> int:
    """Shingles that sets of two sizes must share to link."""
    return -(-percent * (size + other) // (100 + percent))


def least_kept(size: int | np.ndarray, percent: int):
    """Shingles of a set that any partner must share."""
    return -(-percent * size // 100)


def subset_sizes(size: int, largest: int, percent: int) -> list[tuple[int, int, int]]:
    """(smaller size, larger size, subset size) of all pairings of a small set with small ones."""
    others = range(least_kept(size, percent), min(largest, size * 100 // percent) + 1)
    return [(min(size, m), max(size, m), least_shared(size, m, percent)) for m in others]


def text_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    of, prints = grouped_words(texts, lower=True).shingles(words)
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    return [np.unique(prints[a:b]) for a, b in zip(bounds, bounds[1:])]


def link_texts(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
               percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    Two texts link when they share at least ``percent`` in a hundred of the ``words``-word
    shingles that either has. A-Z count as a-z, words are separated by ASCII white space. A
    text with fewer words is one shingle. ``component_id`` is the smallest id reachable by links.

    Null and empty texts have no shingles and no links. Rows without an id have no links and a
    null component. Repeated rows come back as often as given and count once as partners.
    """
    groups = group_count(docs, text)
    by_group = text_groups(docs, doc_id, text, groups).groupBy("g")
    kind = dict(docs.dtypes)[doc_id]

    def count(table: pa.Table) -> pa.Table:
        """A group's distinct shingles, and how many of its texts have each."""
        sets = text_sets(table["text"].to_pylist(), words)
        keys, n = np.unique(short_keys(joined(sets, np.uint64), groups), return_counts=True)
        rows = [(r, pack_short(keys[a:b]), n[a:b].astype(np.uint32).tobytes()) for r, a, b in cut(keys >> np.uint64(40))]
        return _rows([table["g"][0].as_py() if table.num_rows else 0] * len(rows), rows)

    def total(table: pa.Table) -> pa.Table:
        """For each group, its shingles of one range that at least two texts have."""
        at, to = table["r"][0].as_py(), table["g"].to_pylist()
        parts = [unpack_short(k, at) for k in cells(table, "keys")]
        values, place = np.unique(joined(parts, np.uint64), return_inverse=True)
        n = joined([np.frombuffer(x, np.uint32) for x in cells(table, "n")], np.uint32)
        sums = np.bincount(place, n, len(values))[place]
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(int)
        rows, groups_of = [], []
        for g, part, a, b in zip(to, parts, bounds, bounds[1:]):
            often = sums[a:b] > 1
            if often.any():
                groups_of.append(g)
                rows.append((at, pack_short(part[often]), np.minimum(sums[a:b][often], 2**32 - 1).astype(np.uint32).tobytes()))
        return _rows(groups_of, rows)

    def sets(table: pa.Table, often: pa.Table) -> pa.Table:
        """Every text's size, and the shared shingles of those that can have a partner, rarest first."""
        known = joined([unpack_short(k, r) for k, r in zip(cells(often, "keys"), often["r"].to_pylist())], np.uint64)
        counts = joined([np.frombuffer(x, np.uint32) for x in cells(often, "n")], np.uint32)
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        rows = []
        for own, there in zip(text_sets(table["text"].to_pylist(), words), table["id"].is_valid().to_pylist()):
            n = np.ones(len(own), np.int64)
            if len(known) and len(own):
                keys = short_keys(own, groups)
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                n = np.where(known[at] == keys, counts[at], 1)
            shared = own[n > 1]
            listed = len(shared) - least_kept(len(own), percent) + 1
            if not there or not len(own) or listed < 1:
                rows.append((len(own), None, None, None, None, None))
                continue
            order = np.lexsort((shared, n[n > 1]))
            high, low = (int(mix(own + np.uint64(s)).sum(dtype=np.uint64).astype(np.int64)) for s in (1, 2))
            rows.append((len(own), high, low, int(listed), int(n[n > 1][order][:listed].sum()), shared[order].tobytes()))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64()] * 5 + [pa.binary()]
        return pa.table([table["id"], *map(pa.array, columns, types)],
                        names=["id", "n_shingles", "high", "low", "listed", "scan", "shingles"])

    often = (by_group.applyInArrow(count, "g int, r int, keys binary, n binary")
             .groupBy("r").applyInArrow(total, "g int, r int, keys binary, n binary"))
    texts = stored(by_group.cogroup(often.groupBy("g")).applyInArrow(
        sets, f"id {kind}, n_shingles long, high long, low long, listed long, scan long, shingles binary"), "shingles")

    # Equal sets are one from here on: copies are combined before they are shuffled.
    distinct = stored(texts.where("high is not null").groupBy("high", "low", "n_shingles").agg(
        F.min("id").alias("rep"), F.count_distinct("id").alias("copies"), F.first("listed").alias("listed"),
        F.first("scan").alias("scan"), F.first("shingles").alias("shingles")), "sets")
    links = stored(_verified(distinct, _clusters(distinct, percent), percent, groups), "links")
    roots = connected_components(links.select("a", "b"))
    linked = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    classes = (distinct.select("high", "low", "n_shingles", "rep", "copies")
               .join(roots.withColumnRenamed("node", "rep"), "rep", "left").join(linked, "rep", "left")
               .select("high", "low", "n_shingles", F.coalesce("root", "rep").alias("root"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    slim = texts.select("id", "n_shingles", "high", "low")
    return (slim.join(classes, ["high", "low", "n_shingles"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("root", "id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _rows(to: list[int], rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 3
    return pa.table([pa.array(to, pa.int32()), *map(pa.array, columns, (pa.int32(), pa.binary(), pa.binary()))],
                    names=["g", "r", "keys", "n"])


def boundary(small: dict[int, tuple[int, int]], percent: int) -> int:
    """Size up to which subsets cost less than lists; ``small``: sets and entries to scan by size."""
    best = best_size = saved = 0
    for size in range(1, _LARGEST_SMALL + 1):
        sets, scan = small.get(size, (0, 0))
        saved += scan - sets * sum(comb(size, c) for _, _, c in subset_sizes(size, _LARGEST_SMALL, percent))
        if saved >= best:
            best, best_size = saved, size
    return best_size


def set_keys(size: int, listed: int, shingles: np.ndarray, largest: int, percent: int) -> np.ndarray:
    """The keys of a set; any two sets that link have one in common."""
    keys = []
    if size <= largest:
        for low, high, c in subset_sizes(size, largest, percent):
            salt = np.uint64(low << 20 | high << 10 | c)
            keys += [mix(np.array([shingles[list(s)].sum(dtype=np.uint64) ^ salt])) for s in combinations(range(len(shingles)), c)]
    if size * 100 // percent > largest:
        keys.append(mix(shingles[:listed]))
    return joined(keys, np.uint64)


def _clusters(distinct: DataFrame, percent: int) -> DataFrame:
    """``(node, root)``: sets, by their first fingerprint, that keys connect."""
    by_size = distinct.where(F.col("n_shingles") <= _LARGEST_SMALL).groupBy("n_shingles").agg(F.count("*"), F.sum("scan"))
    largest = boundary({r[0]: (r[1], r[2]) for r in by_size.collect()}, percent)  # at most a row for each small size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("n_shingles", "listed", "shingles")]
            keys = [set_keys(n, k, np.frombuffer(s, np.uint64), largest, percent) for n, k, s in zip(*columns)]
            node = np.repeat(batch["high"].to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_pydict({"key": joined(keys, np.uint64).view(np.int64), "node": node})

    keys = distinct.select("high", "n_shingles", "listed", "shingles").mapInArrow(run, "key long, node long")
    keys = stored(keys, "keys")
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return connected_components(keys.join(first.select("key", "first"), "key")
                                .select(F.col("node").alias("a"), F.col("first").alias("b")).where("a <> b").distinct())


def _verified(distinct: DataFrame, clusters: DataFrame, percent: int, tasks: int) -> DataFrame:
    """``(a, b, links)``: sets with a link, another set of their component, and linked documents."""
    members = distinct.join(clusters.withColumnRenamed("node", "high"), "high")
    shingles = F.octet_length("shingles") / 8
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.sum(shingles) / _BLOCK_SHINGLES),
                                                   F.ceil(F.count("*") / _BLOCK_SETS)).cast("int").alias("blocks"))
    members = members.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    # Each pair of blocks meets in one task; small clusters share tasks.
    members = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("task", F.when(F.col("blocks") > 1, F.col("root")).otherwise(
                   F.pmod(F.xxhash64("root"), F.lit(tasks))))
               .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))

    def verify(table: pa.Table) -> pa.Table:
        found = linked_sets([np.frombuffer(s, np.uint64) for s in cells(table, "shingles")],
                            table["n_shingles"].to_numpy(), table["copies"].to_numpy(), percent,
                            table["own"].to_numpy() if table["i"][0] != table["j"][0] else None)
        at, other, links = found
        rep = table["rep"].to_numpy()
        return pa.table({"a": rep[at], "b": rep[other], "links": links})

    return (members.select("task", "blocks", "i", "j", "own", "rep", "copies", "n_shingles", "shingles")
            .groupBy("task", "blocks", "i", "j").applyInArrow(verify, "a long, b long, links long"))


def linked_sets(sets: list[np.ndarray], sizes: np.ndarray, copies: np.ndarray, percent: int,
                side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets with a link, a set that stands for their component, and how many documents they link with.

    With ``side``, only sets of different sides meet.
    """
    count = len(sets)
    root = list(range(count))
    links = np.zeros(count, np.int64)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    lengths = np.array([len(s) for s in sets])
    everything = joined(sets, np.uint64)
    owner = np.repeat(np.arange(count), lengths)
    order = np.argsort(everything, kind="stable")  # within a shingle, owners ascend
    ordered = everything[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begin = np.flatnonzero(new)[np.cumsum(new) - 1] if len(ordered) else np.zeros(0, int)
    lists = owner[order]
    first, last = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    first[order], last[order] = begin, np.arange(len(order))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    for i in range(count):
        start, size = first[bounds[i]:bounds[i + 1]], last[bounds[i]:bounds[i + 1]] - first[bounds[i]:bounds[i + 1]]
        start, size = start[size > 0], size[size > 0]
        if not len(size):
            continue
        shared = np.zeros(i, np.int64)
        upto = np.cumsum(size)
        for a, b in _chunks(upto, 2_000_000):
            part = size[a:b]
            entries = np.arange(part.sum()) + np.repeat(start[a:b] - (np.cumsum(part) - part), part)
            shared += np.bincount(lists[entries], minlength=i)
        linked = shared * (100 + percent) >= percent * (sizes[i] + sizes[:i])
        if side is not None:
            linked &= side[:i] != side[i]
        linked = np.flatnonzero(linked)
        if len(linked):
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            for r in {find(int(x)) for x in linked}:
                root[r] = i if r != i else r
    at = np.flatnonzero(links)
    return at, np.array([find(int(x)) for x in at], np.int64), links[at]


def _chunks(upto: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of list numbers with about ``most`` entries together."""
    a = 0
    while a < len(upto):
        before = upto[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(upto, before + most)))
        yield a, b
        a = b
