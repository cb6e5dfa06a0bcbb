"""Remove long passages that an earlier document already holds.

Fixed-block anchors: every document is indexed by its consecutive, non-overlapping blocks
of words, half as long as the shortest passage looked for, so that any such passage
contains a whole block. Every rolling window of that length probes the index. Where
blocks and probes of different documents meet, the hit is extended over all windows of
the full length around it; windows that an earlier document holds too join up to maximal
repeats, and their words go.

Texts are shuffled once, by groups of documents. Fingerprints travel packed and combined
within a group, so a passage that a third of all documents share is no hot key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlake.llm.exchange import (cells, cut, group_count, joined, member, pack_short, ranges_of, short_keys,
                                 text_groups, unpack_short)
from adlake.llm.ngrams import Words, grouped_words


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller id. Runs are compared on the texts as given. ``kept_text`` joins what stays by
    single spaces. Words are separated by ASCII white space and compared exactly.

    Null and empty texts have no words. Rows without an id keep all their words and take
    none from others. Repeated rows with one id do not count as earlier than each other.
    """
    groups = group_count(docs, text)
    block = window // 2
    texts = text_groups(docs, doc_id, text, groups)
    by_group = texts.groupBy("g")
    kind = dict(docs.dtypes)[doc_id]

    def anchors(table: pa.Table) -> pa.Table:
        """A group's distinct windows of a block's length, those that are blocks first."""
        words = _words(table)
        prints, inside = words.grams(block)
        own = np.flatnonzero(inside)
        place = own - words.bounds[:-1][_text_of(words)[own]]
        keys = short_keys(prints[own], groups)
        aligned = np.unique(keys[place % block == 0])
        others = np.unique(keys)
        others = others[~member(others, aligned)]
        keys, is_block = np.concatenate((aligned, others)), np.repeat([True, False], [len(aligned), len(others)])
        order = np.lexsort((~is_block, keys >> np.uint64(40)))
        keys, is_block = keys[order], is_block[order]
        rows = [(r, int(is_block[a:b].sum()), pack_short(keys[a:b])) for r, a, b in cut(keys >> np.uint64(40))]
        return _table(table, rows, ["r", "blocks", "keys"], [pa.int32(), pa.int32(), pa.binary()])

    def meet(table: pa.Table) -> pa.Table:
        """Anchors of one range that several groups have, at least one of them as a block."""
        at = table["r"][0].as_py()
        parts = [unpack_short(k, at) for k in cells(table, "keys")]
        keys = joined(parts, np.uint64)
        sizes = [len(p) for p in parts]
        is_block = joined([np.arange(n) < b for n, b in zip(sizes, table["blocks"].to_pylist())], bool)
        of = np.repeat(np.arange(len(parts)), sizes)
        values, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        shared = (count > 1) & (np.bincount(place, is_block, len(values)) > 0)
        return _reply(table, keys, of, shared[place], pack_short)

    def candidates(table: pa.Table, hits: pa.Table) -> pa.Table:
        """Full windows around the hits, with the smallest document of the group that has each."""
        words = _words(table)
        prints, inside = words.grams(block)
        keys = short_keys(prints, groups)
        found = np.sort(joined([unpack_short(k, r) for k, r in zip(cells(hits, "keys"), hits["r"].to_pylist())], np.uint64))
        hit = member(keys, found) & inside
        upto = np.concatenate(([0], np.cumsum(hit)))
        first, inside = words.grams(window)
        start = np.flatnonzero(inside)
        start = start[upto[start + window - block + 1] > upto[start]]
        ids, known = _ids(table)
        of = _text_of(words)[start]
        start, of = start[known[of]], of[known[of]]
        high, low, of = first[start], (words.grams(window, seed=1)[0][start] >> np.uint64(32)).astype(np.uint32), ids[of]
        order = np.lexsort((of, low, high))
        high, low, of = high[order], low[order], of[order]
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        high, low, of = high[new], low[new], of[new]
        at = ranges_of(high, groups)
        order = np.lexsort((of, at))  # long runs of one id compress well
        high, low, of, at = high[order], low[order], of[order], at[order]
        rows = [(r, high[a:b].tobytes(), low[a:b].tobytes(), of[a:b].tobytes()) for r, a, b in cut(at)]
        return _table(table, rows, ["r", "high", "low", "first"], [pa.int32(), *[pa.binary()] * 3])

    def earlier(table: pa.Table) -> pa.Table:
        """Windows of one range that a smaller document of another group holds."""
        parts = [np.frombuffer(x, np.uint64) for x in cells(table, "high")]
        high = joined(parts, np.uint64)
        low = joined([np.frombuffer(x, np.uint32) for x in cells(table, "low")], np.uint32)
        first = joined([np.frombuffer(x, np.int64) for x in cells(table, "first")], np.int64)
        of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.lexsort((first, low, high))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        smallest = np.zeros(len(order), np.int64)
        smallest[order] = first[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else 0
        return _reply(table, high, of, first > smallest, np.ndarray.tobytes)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        words = _words(table)
        ids, known = _ids(table)
        of = _text_of(words)
        prints, inside = words.grams(window)
        start = np.flatnonzero(inside & known[of])
        own, by = prints[start], ids[of[start]]
        order = np.lexsort((by, own))
        new = np.ones(len(order), bool)
        new[1:] = own[order][1:] != own[order][:-1]
        smallest = np.zeros(len(order), np.int64)
        smallest[order] = by[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else 0
        elsewhere = np.sort(joined([np.frombuffer(k, np.uint64) for k in cells(found, "keys")], np.uint64))
        start = start[(by > smallest) | member(own, elsewhere)]
        steps = np.zeros(len(of) + 1, np.int64)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + window, -1)
        gone = np.cumsum(steps)[:-1] > 0
        rows = []
        for a, b in zip(words.bounds, words.bounds[1:]):
            own_words = words.data[words.starts[a]:words.ends[b - 1]].split() if b > a else []
            removed = int(gone[a:b].sum())
            if removed:
                own_words = [own_words[i] for i in np.flatnonzero(~gone[a:b])]
            rows.append((int(b - a), removed, b" ".join(own_words).decode("utf-8", "replace")))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([table["id"], *map(pa.array, columns, (pa.int64(), pa.int64(), pa.string()))],
                        names=["id", "n_words", "n_removed", "kept_text"])

    hits = (by_group.applyInArrow(anchors, "g int, r int, blocks int, keys binary")
            .groupBy("r").applyInArrow(meet, "g int, r int, keys binary"))
    found = (by_group.cogroup(hits.groupBy("g")).applyInArrow(candidates, "g int, r int, high binary, low binary, first binary")
             .groupBy("r").applyInArrow(earlier, "g int, r int, keys binary"))
    return (by_group.cogroup(found.groupBy("g"))
            .applyInArrow(remove, f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", doc_id))


def _words(table: pa.Table) -> Words:
    return grouped_words(table["text"].to_pylist())


def _text_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _ids(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids as numbers, and which rows have one."""
    ids = table["id"].combine_chunks()
    return ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), ids.is_valid().to_numpy(zero_copy_only=False)


def _table(source: pa.Table, rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    """Rows of the group that ``source`` holds."""
    g = source["g"][0].as_py() if source.num_rows else 0
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array([g] * len(rows), pa.int32()), *map(pa.array, columns, types)], names=["g", *names])


def _reply(table: pa.Table, keys: np.ndarray, of: np.ndarray, wanted: np.ndarray, pack) -> pa.Table:
    """The wanted keys of each row of ``table``, addressed to the row's group."""
    to, at = table["g"].to_pylist(), table["r"].to_pylist()
    keys, of = keys[wanted], of[wanted]
    rows = [(to[i], at[i], pack(keys[a:b])) for i, a, b in cut(of)]
    columns = list(zip(*rows)) or [()] * 3
    return pa.table(list(map(pa.array, columns, (pa.int32(), pa.int32(), pa.binary()))), names=["g", "r", "keys"])
