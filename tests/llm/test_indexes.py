"""Exact copies, vector codes and the dataset manifest against plain Python, on small rows made up for the tests."""

import hashlib
import random
from math import floor

import numpy as np
import pytest

from adlake.llm import exact_copies, manifest as M
from adlake.llm.exact_copies import CuckooFilter, LiveDigests, find_copies, text_digests, update_index
from adlake.llm.vector_codes import encode_vectors, learn_codebooks, nearest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_cuckoo_filter_finds_what_it_holds_and_forgets_what_it_gave_up():
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(900)]
    known = CuckooFilter(256)
    assert all(known.add(v) for v in values) and all(v in known for v in values)
    assert sum(rng.getrandbits(64) in known for _ in range(10_000)) < 20
    for v in values[:450]:
        known.discard(v)
    assert all(v in known for v in values[450:]) and sum(v in known for v in values[:450]) < 5
    full = CuckooFilter(2)
    assert not all(full.add(v) for v in values[:9])


def test_live_digests_grow_and_verify_hits():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    live = LiveDigests()
    for i, d in enumerate(digests):
        live.add(d, i, 1)
    # The same first eight bytes pass the filter, but another text is behind them.
    twin = digests[0][:8] + bytes(24)
    assert not live.remove(twin)
    live.add(twin, 7, 1)
    live.add(digests[1], None, 2)
    assert live.remove(digests[2]) and not live.remove(digests[2])
    rows = {d: (newest, copies) for d, newest, copies in live.rows()}
    assert len(rows) == live.size == 5000 and rows[twin] == (7, 1) and rows[digests[0]] == (0, 1) and rows[digests[1]] == (1, 3)


@pytest.mark.parametrize("shard_rows", [3, 20_000])
def test_copies_match_a_dictionary(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(exact_copies, "_SHARD_ROWS", shard_rows)
    rng = random.Random(2)
    rows = [(i, rng.choice(["", None, "a", "A", "a ", "é" * 5000, f"own {i}"]), "x") for i in range(300)]
    rows += [(300, "twice", "x"), (300, "twice", "y"), (None, "a", "x"), (None, "nobody", "x")]
    found = find_copies(spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    expected = []
    for ids in ((text, i, ids) for text, ids in groups.items() for i in ids):
        text, i, ids = ids
        keep = max((j for j in ids if j is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, _sha(text)))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    empty = find_copies(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.isEmpty() and empty.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_index_takes_texts_out_and_back_in(spark):
    docs = lambda *rows: text_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    held = update_index(docs((1, "a"), (2, "a"), (3, "b"), (4, "c")))
    after = update_index(docs((5, "a"), (6, "b")), held, removed=docs((0, "a"), (0, "new"), (0, "c")))
    live = {(bytes(r.digest).hex(), r.newest, r.copies) for r in after.collect()}
    assert live == {(_sha("a"), 5, 1), (_sha("b"), 6, 2)}


def _plain_codes(vectors, width=4, entries=256):
    """Codebooks, codes and errors by comparing every part with every entry."""
    whole = {i: [floor(1024 * x) for x in v] for i, v in vectors}
    size = len(next(iter(whole.values()))) // width
    cut = lambda v: [v[p * size:(p + 1) * size] for p in range(width)]
    books = [[cut(whole[i])[p] for i in sorted(whole)[:entries]] for p in range(width)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))
    for _ in range(4):
        for p, book in enumerate(books):
            members = {}
            for v in whole.values():
                members.setdefault(best(cut(v)[p], book)[1], []).append(cut(v)[p])
            for n, parts in members.items():
                book[n] = [sum(c) // len(parts) for c in zip(*parts)]
    found = {i: [best(part, book) for part, book in zip(cut(v), books)] for i, v in whole.items()}
    return books, {i: (bytes(n for _, n in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("largest", [1.0, 1e12])
def test_vector_codes_match_brute_force(spark, largest):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.001, 0.1, 1.0]) * rng.gauss(0, 1) for _ in range(8)]) for i in range(330)]
    rows[5] = (5, [largest, -largest, *[0.25] * 6])
    rows += [(i, rows[i - 330][1]) for i in range(330, 345)]  # ties
    odd = [(900, None), (-5, [1.0, None, *[0.0] * 6]), (-6, [float("nan")] * 8), (-7, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, code string")
    books = learn_codebooks(table.repartition(3))
    expected, codes = _plain_codes(rows)
    assert [b.tolist() for b in books] == expected
    found = {r.vec_id: (r.code, r.error) for r in encode_vectors(table, books).collect()}
    assert found == {i: (c, e if e < 2**63 else None) for i, (c, e) in codes.items()}


def test_codes_of_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [0.5]), (2, [0.5, 1.0, 0.0, 0.0, 2.0]), (3, [])], "vec_id long, embedding array<float>")
    found = encode_vectors(table, learn_codebooks(table)).collect()
    assert len(found) == 3 and all(r.error == 0 for r in found)
    none = table.limit(0)
    assert encode_vectors(none, learn_codebooks(none)).isEmpty()


def test_nearest_ties_go_to_the_lower_index():
    entries = np.array([[5, 5], [0, 2], [2, 0], [0, 2]])
    index, apart = nearest(np.array([[1, 1], [0, 2], [9, 9]]), entries)
    assert index.tolist() == [1, 1, 0] and apart.tolist() == [2, 0, 32]


def _plain_manifest(leaves):
    """{row: (subroot, siblings)} and the root, level by level over whole lists of (source, rows with their leaf)."""
    def grow(nodes):
        siblings, at = [""] * len(nodes), list(range(len(nodes)))
        while len(nodes) > 1:
            for i, a in enumerate(at):
                run = a // 16 * 16
                siblings[i] += "".join(n for j, n in enumerate(nodes[run:run + 16], run) if j != a)
            nodes, at = [_sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], [a // 16 for a in at]
        return nodes[0], siblings
    grown = [(rows, *grow([leaf for _, leaf in rows])) for rows in leaves]
    root, above = grow([subroot for _, subroot, _ in grown])
    return root, {key: (subroot, _sha(own + up)) for (rows, subroot, siblings), up in zip(grown, above)
                  for (key, _), own in zip(rows, siblings)}


@pytest.mark.parametrize("sizes", [[1], [4200, 1, 16, 17, 300], [1] * 40])
def test_manifest_proves_rows_and_finds_changes(spark, sizes):
    rows = [(i, None if s == 0 else f"s{s:02}", f"Text {i}" if i % 7 else None) for s, n in enumerate(sizes) for i in range(n)]
    digest = lambda text: M.row_digest(*(text if c == "text" else M.F.col(c) for c in ("doc_id", "source", "text")))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    docs = docs.withColumn("leaf", digest(M.F.col("text"))).withColumn("now", digest(M.F.lower("text"))).withColumn("tree", M.F.lit("x"))
    built = M.build_manifest(docs, group="source", order=["doc_id"])
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[:2], _sha("".join(map(field, row)))))
    root, expected = _plain_manifest([by_source[s] for s in sorted(by_source, key=lambda s: (s is not None, s))])
    found = M.prove(built).collect()
    assert built.root == root and {(r.doc_id, r.source): (r.subroot, r.proof_sha256) for r in found} == expected
    assert len(found) == len(rows) and all(r.verified and r.folded_root == root for r in found)
    changed = M.prove(built, digest="now").select("text", "verified").collect()
    assert all(r.verified == (r.text is None) for r in changed)
    one = M.prove(built, built.leaves.where("doc_id = 0 and source is null"), with_proof=True).collect()
    path = [(int(digit), others) for digit, others in (step.split(":") for step in one[0].proof)]
    assert len(one) == 1 and M.fold(bytes(one[0].leaf), path).hex() == root


def test_manifest_of_no_and_of_equal_rows(spark):
    docs = spark.createDataFrame([(None, None)] * 20, "doc_id long, source string").withColumn("leaf", M.row_digest(M.F.col("doc_id")))
    assert M.prove(M.build_manifest(docs, group="source", order=["doc_id"])).where("verified").count() == 20
    none = M.build_manifest(docs.limit(0), group="source", order=["doc_id"])
    assert none.root is None and M.prove(none).isEmpty()
