"""The jobs' digest columns against plain Python, on small tables made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adlake.llm import jobs
from adlake.llm.chat import format_conversations, read_formatted
from adlake.llm.main_text import extract_main_text
from adlake.llm.repeats import remove_repeats
from adlake.llm.vector_codes import learn_codebooks
from adlake.llm.warc import read_archives, write_archives


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with null, empty, odd, repeated and long texts."""
    rng = random.Random(8)
    say = lambda n: " ".join(f"W{rng.randrange(500)}" for _ in range(n))
    passage = say(70)
    texts = [None, "", "é 😀​؀ x<|endoftext|>y", "don't  stop\n\n 12,000.50!", say(3000), f"{say(9)} {passage}", f"{passage}\t{say(5)}", passage,
             "mail a.b@c.de or +49 (30) 1234-5678, 10.0.0.1, 4111 1111 1111 1111; é x@y.zz"] + [say(rng.randrange(1, 400)) for _ in range(40)]
    root = str(tmp_path_factory.mktemp("tables"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    write("documents", [(i, "s", "en", len(t or ""), t) for i, t in enumerate(texts)], "doc_id long, source string, lang string, n_chars long, text string")
    write("benchmark", [(1, passage), (20, passage[:60]), (3, None)], "item_id long, text string")
    write("labels", [(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int")
    write("pages", [(i, "u", t) for i, t in enumerate([None, "", "<p>same</p>", "é", "<p>same</p>", "<p>same</p>"])], "page_id long, url string, html string")
    write("embeddings", [(i, [rng.gauss(0, 1) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(300)],
          "vec_id long, embedding array<double>, label int")
    return root, dict(enumerate(texts))


def test_packed_ids_are_those_of_the_tokenizer(spark, tables):
    root, texts = tables
    tokenizer = Tokenizer.from_file(jobs.vocabulary_path())
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, root).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(own), len(ids))
            at += r.length
        assert at == len(ids)
    for window in windows.values():
        at = 0
        for r in sorted(window, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_personal_data_columns(spark, tables):
    root, texts = tables
    found = {r.doc_id: r for r in jobs.personal_data(spark, root).collect()}
    text = texts[8]
    want = [("email", "a.b@c.de"), ("email", "x@y.zz"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    spans = ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in want)
    r = found[8]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == (2, 1, 1, 1, sha(spans)) and r.spans.startswith(spans)
    assert len(found) == len(texts) and found[0].base_sha256 == sha("") and found[0].spans == ""


def test_repeated_passage_and_benchmark_columns(spark, tables):
    root, texts = tables
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    removed = {6: range(70), 7: range(70)}  # the passage stays in document 5
    for r in jobs.repeated_passages(spark, root).collect():
        kept = [w for k, w in enumerate(words[r.doc_id]) if k not in removed.get(r.doc_id, ())]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words[r.doc_id]), len(words[r.doc_id]) - len(kept), sha(" ".join(kept)))
    found = {r.doc_id: r for r in jobs.contamination(spark, root).collect()}
    assert {i for i, r in found.items() if r.contaminated} == {5, 6, 7} and len(found) == len(texts)
    assert (found[7].n_words, found[7].n_hit, found[7].items_sha256) == (70, 70, found[5].items_sha256)
    assert found[0].items_sha256 == sha("")


def test_archived_page_columns(spark, tables):
    root, _ = tables
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    payloads = ["", "", "<p>same</p>", "é", "<p>same</p>", "<p>same</p>"]
    want = {(i, len(p.encode()), digest(p), "response" if payloads.index(p) == i else "revisit", None if payloads.index(p) == i else payloads.index(p))
            for i, p in enumerate(payloads)}
    assert {tuple(r) for r in jobs.archived_pages(spark, root).collect()} == want


def test_vector_code_columns(spark, tables):
    root, _ = tables
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    labels = {r.vec_id: r.label for r in vectors.collect()}
    found = jobs.compressed_vectors(spark, root).collect()
    sums = defaultdict(int)
    for r in found:
        sums[labels[r.vec_id]] += r.error
    numbers = [str(x) for book in learn_codebooks(vectors) for entry in book for x in entry]
    assert len(found) == 300 and {r.codebooks_sha256 for r in found} == {sha(",".join(numbers))}
    assert all(r.label_error == sums[labels[r.vec_id]] for r in found)


def test_the_pipeline_packs_what_its_stages_keep(spark, tables):
    root, texts = tables
    packed = corpus_pipeline.run(spark, root)
    tokenizer = Tokenizer.from_file(jobs.vocabulary_path())
    ids = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: r.start):
        ids[r.doc_id] += r.ids
    # Documents 5 to 7 hold a benchmark passage; null and empty texts are clean.
    assert set(texts) - set(ids) == {5, 6, 7} and all(own[-1] == 0 for own in ids.values())
    assert tokenizer.decode(ids[4][:-1]) == texts[4] and "[EMAIL]" in tokenizer.decode(ids[8])


def test_empty_tables_give_empty_results(spark, tables, work_dir):
    root, _ = tables
    pages = spark.read.parquet(f"{root}/pages.parquet").limit(0)
    assert extract_main_text(pages).isEmpty()
    assert remove_repeats(spark.read.parquet(f"{root}/documents.parquet").limit(0)).isEmpty()
    assert read_formatted(format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).isEmpty()
    write_archives(pages, f"{work_dir}/archives")
    assert read_archives(spark, f"{work_dir}/archives").isEmpty()
