"""Operators over whole texts, against brute force on small rows made up for the tests."""

import random
import time
import re
from collections import defaultdict

import pytest

from adlake.llm.decontamination import find_contamination
from adlake.llm.jaccard import link_texts
from adlake.llm.main_text import extract_main_text, main_text
from adlake.llm.packing import pack
from adlake.llm.personal_data import find_personal_data, fit_spans, redact
from adlake.llm.repeats import remove_repeats
from adlake.llm.toxicity import fit_severity, score_severity
from corpus_pipeline import drop_benchmarks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, vocabulary: int = 400) -> list[str | None]:
    """Texts with copies, near copies, shared passages, short ones and odd ones."""
    rng = random.Random(seed)
    say = lambda n: [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    passage, base = say(30), say(120)
    texts = [" ".join(say(rng.randrange(1, 90))) for _ in range(60)]
    texts += [" ".join(say(10) + passage + say(rng.randrange(20))) for _ in range(12)]
    for changes in range(12):
        own = list(base)
        for _ in range(changes // 3):
            own[rng.randrange(len(own))] = "new"
        texts.append("\t ".join(own))
    texts += [" ".join(["same"] * 70)] * 3 + ["A b c d e f g", "a B c d e f g", "one", "ONE", "", " \n", None, "é ü x"]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def docs(spark):
    texts = made_up_texts(5)
    # A row without an id, and a column named like a result.
    rows = [(3 * i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_match_brute_force(docs):
    window = 20
    found = by_id(remove_repeats(docs, window=window))
    texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect() if r.doc_id is not None}
    first: dict = {}
    for i, words in sorted(texts.items()):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for j in range(window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(words), len(gone), kept)
    assert found[None]["n_removed"] == 0 and len(found) == len(texts) + 1


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_jaccard_links_match_brute_force(docs, words, percent):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        own = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in WORD.findall(r.text or "")]
        sets[r.doc_id] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root, degree = {i: i for i in sets}, defaultdict(int)
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[j]:
                degree[i] += 1
                degree[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = by_id(link_texts(docs, words=words, percent=percent))
    assert {i: (r.n_shingles, r.component_id, r.n_links) for i, r in found.items() if i is not None} == {
        i: (len(s), root[i], degree[i]) for i, s in sets.items()}
    assert found[None]["component_id"] is None


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["Red", "blue", "x1", "É", "no"]) for _ in range(n))
    items = [(1, say(12)), (2, "blue, BLUE x1"), (10, say(4)), (3, None), (4, "..."), (2, "blue, BLUE x1"), (None, "red")]
    texts = [say(rng.randrange(60)) for _ in range(40)] + [None, "", "!", items[0][1].replace(" ", " -- ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for chars in (5_000_000, 10):  # one automaton, or one for each item
        found = by_id(find_contamination(docs, bench, automaton_chars=chars))
        for i, text in enumerate(texts):
            words, hit, which = split(text), set(), set()
            for item, asked in items:
                own = split(asked)
                n = min(10, len(own))
                for a in range(len(own) - n + 1) if own else ():
                    for k in range(len(words) - n + 1):
                        if words[k:k + n] == own[a:a + n]:
                            hit |= set(range(k, k + n))
                            which |= {str(item)} if item else set()
            assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(which))
            if hit:
                spans = " ".join(text[s["start"]:s["end"]] for s in found[i]["spans"])
                assert split(spans) == [words[k] for k in sorted(hit)]
    assert by_id(find_contamination(docs, bench.limit(0)))[0]["n_hit"] == 0


def test_short_benchmark_items_alone_drop_no_document(spark, work_dir):
    # Made up for the test.
    long = "which of the two rivers that meet below the old town is longer"
    first, second = "who built the first stone bridge", "when did the last ferry sail"
    items = [(1, "yes"), (2, "42"), (3, long), (4, first), (5, second), (6, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    texts = ["Yes, there were 42 of them.", f"He asked {long}.", f"He asked {first}.", f"1. {first}? 2. {second}?", None,
             f"{first}; then again, {first}", "42 " * 20, f"{first}? Yes. {second}", f"42 {second} yes 42"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(by_id(drop_benchmarks(spark, docs, work_dir))) == [0, 2, 4, 5, 6, 8]


def test_packing_keeps_every_token_once_and_pads_nothing():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.choice([1, 7, 64, 65, 130, rng.randrange(1, 60)]) for _ in range(rng.randrange(40))]
        packed = pack(lengths, 64)
        used = [sum(n for _, _, n in window) for window in packed]
        assert all(u <= 64 and u & (u - 1) == 0 for u in used)
        tokens = sorted((doc, at) for window in packed for doc, start, n in window for at in range(start, start + n))
        assert tokens == [(doc, at) for doc, n in enumerate(lengths) for at in range(n)]


def test_personal_data_matches_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(x) < 256 for x in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(
                int(c) * 2 - 9 * (c > "4") if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(2)
    pieces = ["1", "22", "333", "4111111111111111", "+1", "@", "a", "b.c", ".", "-", " ", "(", ")", "x@y.zz", "%", "é", "😀",
              "1.2.3.4", "256.1.1.1", "\n", "0", "00"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(3000)] + [None, "", "9" * 100_000]
    found = redact(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for r in found.collect():
        text = texts[r.doc_id] or ""
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in r.pii] == expected, text[:80]
        assert r.text == texts[r.doc_id] if not expected else "[" in r.text


def test_local_phone_numbers_are_learned_from_clear_ones(spark):
    rng = random.Random(6)
    # Made up: phone numbers, and numbers of a table in another format.
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    other = lambda: f"{rng.randrange(10, 99)} {rng.randrange(1000, 9999)} {rng.randrange(1000, 9999)}"
    texts = [f"reach +1 {phone()} now" for _ in range(40)] + [f"Call us at {phone()} now" for _ in range(40)]
    texts += [f"ask {phone()} now" for _ in range(60)] + [f"sums {other()} now" for _ in range(200)]
    schema = "doc_id long, text string"
    model = fit_spans(spark.createDataFrame(list(enumerate(texts)), schema))
    held_out = ["ask (555) 123-4567 now", "sums 12 3456 7890 now", "tel: 12 3456 7890 now", "reach +1 (555) 123-4567 now"]
    found = by_id(redact(find_personal_data(spark.createDataFrame(list(enumerate(held_out)), schema), model)))
    assert [found[i].text for i in range(4)] == [
        "ask [LOCAL_PHONE] now", held_out[1], "tel: [LOCAL_PHONE] now", "reach [PHONE] now"]


def test_rare_credentials_are_learned_from_a_small_sample(spark):
    rng = random.Random(7)
    # Made up: random tokens, of which few are assigned as credentials.
    token = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=23)) + "7"
    texts = [f"see {token()} there" for _ in range(6000)] + [f'token = "{token()}"' for _ in range(12)]
    schema = "doc_id long, text string"
    model = fit_spans(spark.createDataFrame(list(enumerate(texts)), schema), sample_rows=100)
    held_out = [f'token = "{token()}"', f"see {token()} there"]
    found = by_id(redact(find_personal_data(spark.createDataFrame(list(enumerate(held_out)), schema), model)))
    assert [found[i].text for i in range(2)] == ['token = "[SECRET]"', held_out[1]]


def test_a_rare_format_of_phone_numbers_is_learned_among_many(spark):
    rng = random.Random(10)
    # Made up: phone numbers in a common and a rare format, and numbers of a table.
    digits = lambda n: "".join(rng.choices("23456789", k=n))
    texts = [f"tel: {digits(3)} {digits(3)} {digits(4)} now" for _ in range(3000)]
    texts += [f"sums {digits(2)} {digits(4)} {digits(4)} now" for _ in range(3000)]
    texts += [f"tel: {digits(2)}.{digits(4)}.{digits(4)} now" for _ in range(3)]
    schema = "doc_id long, text string"
    model = fit_spans(spark.createDataFrame(list(enumerate(texts)), schema), sample_rows=100)
    held_out = ["ask 12.3456.7890 now", "ask 234 567 8901 now", "sums 12 3456 7890 now"]
    found = by_id(redact(find_personal_data(spark.createDataFrame(list(enumerate(held_out)), schema), model)))
    assert [found[i].text for i in range(3)] == ["ask [LOCAL_PHONE] now"] * 2 + [held_out[2]]


def test_severity_finds_held_out_texts(spark):
    rng = random.Random(4)
    # Made up: "grim..." words stand for insults.
    text = lambda toxic: " ".join([f"w{rng.randrange(300)}" for _ in range(60)] + [f"grim{rng.choice('abcd')}"] * toxic)
    rows = [(i, text(i % 4), min(1, i % 4)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(None, 1), (0, None)], "doc_id long, toxic int")
    found = by_id(score_severity(docs, fit_severity(docs, labels)))
    right = sum(found[i]["is_toxic"] == bool(y) for i, _, y in rows[400:])
    assert right >= 196 and not found[900]["is_toxic"] and not found[901]["is_toxic"]
    nothing = score_severity(docs, fit_severity(docs, labels.limit(0)))
    assert nothing.where("is_toxic").isEmpty()


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    # A page made up for the test.
    page = """<html><head><title>T</title><style>p{}</style><script>var a="<p>x</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text &lt;ok&gt;.<p>Short.</p><form>Name <input></form>
    <div class="ad">Buy now</div><section id="comments"><p>Nice!</p></section></article><aside>More</aside><footer>(c)</footer>"""
    assert main_text(page) == "Head & line\nFirst bold text <ok>.\nShort."
    prose = "The house that is in the middle of the street was built by a man who had come to the town with his family. "
    plain = f"<div><a href=x>One</a> <a href=y>Two</a></div><div>{prose * 2}</div><div>Yes.</div><div>{prose}</div>"
    assert main_text(plain) == f"{(prose * 2).strip()}\nYes.\n{prose.strip()}"
    rows = [(1, page, "old"), (2, None, None), (3, "", "x"), (3, "", "x"), (4, "<p 'broken " * 2000, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert len(found) == 5 and {r.n_chars for r in found if r.page_id in (2, 3)} == {0}


def test_main_text_finds_prose_outside_an_article():
    # Pages made up for the test.
    prose = "The house that is in the middle of the street was built by a man who had come to the town with his family."
    story = f"<div><h2>Old house</h2><p>{prose}</p><p>Yes.</p></div>"
    assert main_text(f"{story}<article><a href=x>Next story</a></article>") == f"Old house\n{prose}\nYes."
    assert main_text(f"<article><p>{prose}</p></article>{story}") == f"{prose}\nOld house\n{prose}\nYes."
    assert main_text(f"<div>By A. B.</div><article><p>{prose}</p><pre>x = 1</pre></article><div>Print</div>") == f"{prose}\nx = 1"
    lines = ["Rain on roofs", "Wind in trees", "Night comes soon"]
    assert main_text("".join(f"<p>{x}</p>" for x in lines) + "<article><a href=x>More</a></article>") == "\n".join(lines)


def test_main_text_looks_into_containers_with_misleading_names():
    # Pages made up for the test.
    prose = "The house that is in the middle of the street was built by a man who had come to the town with his family."
    long = f"{prose} It was sold."
    article = f"<article><h1>House</h1><p>{prose}</p></article>"
    for around in ('<div class="layout has-sidebar">%s</div>', "<form>%s</form>", '<div class="has-comments">%s</div>'):
        assert main_text(around % article) == f"House\n{prose}"
        assert main_text(around % f"<h1>House</h1><p>{long}</p>") == f"House\n{long}"
    related = f'<section id="related-work"><h2>Work</h2><p>{long}</p></section>'
    rest = f'<div class="comments"><p>{long}</p></div><div class="related"><article>Next story</article></div>'
    assert main_text(article.replace("</article>", f"{related}</article>{rest}")) == f"House\n{prose}\nWork\n{long}"


def test_main_text_ends_elements_without_end_tags():
    # Pages made up for the test.
    prose = "The house that is in the middle of the street was built by a man who had come to the town with his family."
    assert main_text(f'<p class="notice">Sale<p>{prose}</p><p>Yes.</p>') == f"{prose}\nYes."
    assert main_text(f'<div><p class="notice">Sale</div>{prose}') == prose
    assert main_text(f'<ul><li class="ad">Sale<li>{prose}<li class="ad">Sale</ul><p>{prose}') == f"{prose}\n{prose}"
    assert main_text(f'<dl><dt class="ad">Sale<dd>{prose}<dd class="ad">Sale<dt>Yes</dl>') == f"{prose}\nYes"
    assert main_text(f'<table><tr><td class="menu">Home<td>{prose}</table>') == prose
    assert main_text(f'<div class="ad"><div>Sale</div>Buy <b>now</b></div><p>{prose}') == prose


def test_main_text_of_cut_off_and_deep_markup():
    prose = "The old house stood at the end of the road and it was not clear who had lived in it before the war. " * 2
    page = f"<p>{prose}</p>"
    for tail in ("<!-- a > b", "<!-- a", "<script> a > b", "<style>a"):
        assert main_text(page + tail) == prose.strip()
    deep = f"<nav>{'<div>' * 600}menu{'</div>' * 600}{prose}</nav>"
    assert main_text(deep + page) == prose.strip()
    begun = time.process_time()
    assert main_text(page + "<b x " * 200_000).startswith(prose.strip())
    assert time.process_time() - begun < 5
