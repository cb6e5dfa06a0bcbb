"""Find benchmark questions and answers inside training texts.

Every window of ten consecutive words of a benchmark item (or the whole item, if it
is shorter) becomes one key of a single Aho-Corasick automaton. Each text is
normalised, scanned once, and the hits are mapped back to character offsets of the
original text. There is no shuffle: the automaton travels to the texts.

Benchmarks are test sets, so their size has a bound that does not follow the corpus.
The bound is checked: items beyond ``automaton_chars`` characters go into further
automata, with one pass over the texts for each.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.store import stored, text_slices

#: Bytes of words after A-Z became a-z: digits, letters and all of non-ASCII UTF-8; the rest separates.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
#: A word of a text, as a pattern for Python and for SQL functions.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
HITS = ("n_words long, n_hit long, items array<string>, "
        "spans array<struct<start:long,end:long>>, word_ranges array<struct<start:long,end:long>>")


def normalise(text: str | None) -> list[bytes]:
    """The words of a text as lower-cased UTF-8; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def windows(words: list[int], size: int) -> list[tuple[int, ...]]:
    """All runs of ``size`` words; a shorter item is one window, an empty one has none."""
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


class Passages:
    """One automaton over the windows of all items, on numbered words; a key's value is (its words, its items)."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], size: int):
        owners: dict[tuple[int, ...], set[str]] = {}
        self.numbers: dict[bytes, int] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normalise(text)]
            for window in windows(words, size):
                owners.setdefault(window, set()).update(() if item is None else (item,))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, of in owners.items():
            self.automaton.add_word(window, (len(window), tuple(sorted(of))))
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: str | None, least_alone: int = 1) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged word ranges inside a window, and the items whose windows occur."""
        words = normalise(text)
        if not words or not len(self.automaton):
            return len(words), [], set()
        # Words that no item has are 0.
        found = [(end + 1 - length, end + 1, of) for end, (length, of) in
                 self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0))))]
        long = merged((a, b) for a, b, _ in found if b - a >= least_alone)
        if least_alone > 1:
            edges = [b for _, b in long]
            touches = lambda a, b: (i := bisect_left(edges, a)) < len(long) and long[i][0] <= b
            found = [(a, b, of) for a, b, of in found if b - a >= least_alone or touches(a, b)]
            long = merged((a, b) for a, b, _ in found)
        return len(words), long, {item for _, _, of in found for item in of}


@lru_cache(maxsize=1)
def _passages(items: tuple[tuple[str | None, str], ...], size: int) -> Passages:
    """The automaton of the last items asked for: the tasks of a worker share it."""
    return Passages(items, size)


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges as sorted, disjoint ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as character offsets of the text as it was."""
    at = [m.span() for m in re.finditer(WORD, text)]
    return [(at[a][0], at[b - 1][1]) for a, b in ranges]


def _parts(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[tuple[tuple[str | None, str], ...]]:
    part: list[tuple[str | None, str]] = []
    held = 0
    rows = benchmark.where(F.col(text).isNotNull())
    for row in rows.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if part and held + len(row[1]) > limit:
            yield tuple(part)
            part, held = [], 0
        part.append((row[0], row[1]))
        held += len(row[1])
    yield tuple(part)


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 10, least_alone: int = 1,
                       automaton_chars: int = 5_000_000) -> DataFrame:
    """The rows of ``docs`` with the benchmark passages that they hold.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids as strings,
    sorted), ``spans`` (character offsets in the text, end exclusive) and ``word_ranges``;
    columns of ``docs`` with these names are replaced.

    Items of fewer than ``least_alone`` words count only where they touch or overlap a longer hit: an
    answer such as "yes" occurs in any text, but behind its question it is part of the passage.

    Null and empty texts have no words and no hits. Items without words match nothing; the
    windows of those without an id count, but they are not listed. Repeated items count once; an empty benchmark hits nothing. Every row of
    ``docs`` comes back once, repeated rows included.
    """
    names = [c.split()[0] for c in re.split(r", (?=\w+ )", HITS)]
    spark = docs.sparkSession
    docs = docs.drop(*names)
    kept = docs.columns
    found = docs
    for number, part in enumerate(_parts(benchmark, item, item_text, automaton_chars)):
        if number:
            found = stored(found, "contamination")
        sent = spark.sparkContext.broadcast(part)
        schema = found.select(*kept).schema
        schema = schema.fromJson(schema.jsonValue())
        for field in spark.createDataFrame([], HITS).schema:
            schema.add(field)
        found = found.mapInArrow(_scanner(sent, text, window, least_alone, kept, names, bool(number)), schema)
    return found


def _scanner(sent, text: str, window: int, least_alone: int, kept: list[str], names: list[str], again: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _passages(sent.value, window)
        pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in text_slices(batches, text):
            before = zip(batch["word_ranges"].to_pylist(), batch["items"].to_pylist()) if again else None
            columns: list[list] = [[] for _ in names]
            for value in batch.column(text).to_pylist():
                n_words, ranges, items = passages.scan(value, least_alone)
                if before:
                    old_ranges, old_items = next(before)
                    ranges = merged([*ranges, *((r["start"], r["end"]) for r in old_ranges)])
                    items.update(old_items)
                as_rows = [[{"start": a, "end": b} for a, b in of]
                           for of in (_original_spans(value, ranges) if ranges else [], ranges)]
                for column, cell in zip(columns, (n_words, sum(b - a for a, b in ranges), sorted(items), *as_rows)):
                    column.append(cell)
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pairs, pairs]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, columns, types)],
                                             names=[*kept, *names])
    return run
