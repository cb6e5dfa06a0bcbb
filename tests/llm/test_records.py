"""Conversations, archives, vectors and the pipeline, on small rows made up for the tests."""

import gzip
import random
import time
from fractions import Fraction
from math import floor

import corpus_pipeline
from adlake.llm.chat import PART, escape, format_conversations, read_formatted, unescape
from adlake.llm.packing import pack_documents
from adlake.llm.jobs import vocabulary_path
from adlake.llm.vector_search import quantised, top_k
from adlake.llm.warc import payload_digest, read_archives, record, salvage, write_archives


def test_escaping_is_reversible():
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choice("<|\\a>") for _ in range(rng.randrange(12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_come_back_with_attachments(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 28, None, None)]
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi", None), (1, 0, "user", None, parts), (1, 2, None, "é", None),
            (2, 0, "odd\nrole\\", "x<", None), (2, 0, "odd\nrole\\", "x<", None), (None, 0, "assistant", "y", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, parts array<{PART}>")
    found = {r.conv_id: r for r in read_formatted(format_conversations(turns, parts="parts")).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("user", "see "), ("assistant", rows[0][3]), ("", "é")]
    assert found[1].loss_text == rows[0][3] and found[1].attachment_tokens == 2
    image = found[1].attachments[0]
    assert found[1].formatted[image.position:].startswith("<|image|>") and image.ref == "a.png"
    assert [(t.role, t.text) for t in found[2].turns] == [("odd\nrole\\", "x<")] * 2
    assert found[None].loss_text == "y"


def test_archives_round_trip(spark, work_dir):
    rows = [(5, "http://a", "same"), (3, None, "same"), (9, "http://b\r\nX: y", "same"), (1, "u", None), (2, "u", ""), (7, "u", "é\r\n\r\nWARC/1.1\r\n"),
            (None, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{work_dir}/a", archive_bytes=500)
    found = {r.record_id: r for r in read_archives(spark, f"{work_dir}/a").collect()}
    assert not [r for r in found.values() if r.problem] and len(found) == len(rows)
    payload = {f"urn:page:{i}": (html or "").encode() for i, _, html in rows if i}
    first = {"urn:page:5": "urn:page:3", "urn:page:9": "urn:page:3", "urn:page:2": "urn:page:1"}
    for i, content in payload.items():
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].refers_to) == (len(content), payload_digest(content), first.get(i))
        assert found[i].record_type == ("revisit" if i in first else "response")


def test_salvage_goes_on_after_damage():
    # Archives damaged on purpose.
    records = [record(f"urn:{i}", "u", f"page {i} ".encode() * 50, None, "2025-01-01T00:00:00Z") for i in range(6)]
    for pack in (gzip.compress, bytes):
        members = [bytearray(pack(r)) for r in records]
        members[1][len(members[1]) // 2] ^= 0xFF
        members[4] = members[4][:-30]
        data = b"".join(members)
        rows = list(salvage(data))
        assert [r["record_id"] for r in rows if "record_id" in r] == ["urn:0", "urn:2", "urn:3", "urn:5"]
        gaps = [(r["position"], r["size"]) for r in rows if "problem" in r]
        assert gaps == [(len(members[0]), len(members[1])), (sum(map(len, members[:4])), len(members[4]))]
        assert sum(r["size"] for r in rows) == len(data)
    assert list(salvage(b"")) == [] and next(salvage(b"noise"))["size"] == 5


def test_top_k_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.1, 1.0, 3.0]) * rng.gauss(0, 1) for _ in range(6)]) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 740)]  # ties
    odd = [(800, None), (801, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (802, [float("nan")] * 6), (803, []), (None, rows[0][1]), rows[0]]
    vectors = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 64)
    whole = {r.vec_id: [int(x) for x in r.vector] for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows}
    found = top_k(vectors.where("vec_id % 20 = 0"), vectors, 7, query_block=20, candidate_block=200).collect()
    asked = [i for i in whole if i % 20 == 0]
    expected = set()
    for i in asked:
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    few = vectors.where("vec_id < 3")
    assert top_k(few, few, 7).count() == 6 and top_k(few.limit(0), few, 7).count() == 0


def test_packed_pieces_hold_the_documents_tokens(spark):
    rows = [(1, "some words " * 900), (2, None), (None, "x"), (2, "y <|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = pack_documents(docs, vocabulary_path(), with_ids=True).collect()
    of_first = [i for r in sorted(found, key=lambda r: r.start) if r.doc_id == 1 for i in r.ids]
    assert len(of_first) == next(r.doc_tokens for r in found if r.doc_id == 1) and of_first[-1] == 0
    assert pack_documents(docs.limit(0), vocabulary_path()).isEmpty()


def test_pipeline_keeps_the_columns_and_bears_an_empty_table(spark, work_dir):
    docs = spark.createDataFrame([(1, "a clean text of a few words", "en", "s", 27), (2, None, None, None, None),
                                  (3, "write to x@y.zz", "en", "s", 15)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([(1, "quite another thing")], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    for rows, left in ((docs, 3), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, work_dir)
            assert rows.columns == docs.columns
        assert rows.count() == left
        if left:
            assert rows.where("doc_id = 3").first().text == "write to [EMAIL]"


def test_long_vectors_are_searched_exactly(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(5)]) for i in range(90)]
    for i, size in ((7, 1e6), (20, 1e6), (40, 1e12), (41, 1e300)):
        rows[i] = (i, [size * x for x in rows[i][1]])
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)
    whole = {i: [floor(Fraction(x) * 64) for x in v] for i, v in rows}
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors.where("vec_id % 20 = 0"), vectors, 4).collect()}
    end = 2**63 - 1
    for i in range(0, 90, 20):
        scores = {j: max(-end, min(end, sum(a * b for a, b in zip(whole[i], v)))) for j, v in whole.items() if j != i}
        assert [found[i, rank][1] for rank in range(1, 5)] == sorted(scores.values(), reverse=True)[:4]
        assert all(scores[found[i, rank][0]] == found[i, rank][1] for rank in range(1, 5))


def test_large_archives_are_read_in_linear_time():
    noise = random.Random(5)
    members = [gzip.compress(record(f"urn:{i}", "u", noise.randbytes(3000), None, "2025-01-01T00:00:00Z"), 1) for i in range(6000)]
    begun = time.process_time()
    assert sum(1 for _ in salvage(b"".join(members))) == 6000
    assert time.process_time() - begun < 5


def test_pools_are_bounded_by_tokens(spark):
    docs = spark.createDataFrame([(i, "some words " * 200) for i in range(40)], "doc_id long, text string").coalesce(1)
    found = pack_documents(docs, vocabulary_path(), pool_tokens=1000).collect()
    assert {i: sum(r.length for r in found if r.doc_id == i) for i in range(40)} == {r.doc_id: r.doc_tokens for r in found}
    assert max(sum(r.length for r in found if r.sequence_id == s) for s in {r.sequence_id for r in found}) <= 1024
