"""Find and redact personal data with SQL functions alone.

Generators with high recall propose spans: addresses, numbers and long tokens. Spans of
a checked form (an e-mail address, an IP address, a card number with the right check digit, an
international phone number) are always personal data. Among the other candidates, which
may overlap those, boosted trees judge format and context, and those above a calibrated
threshold are credentials or local phone numbers.

The trees learn from the corpus itself. For credentials, candidates of a checked form or in an
assignment such as ``token = "..."`` are examples, the rest are not. Local phone numbers are clear
after a country code or a word such as ``tel``; the others may be phone numbers too, so
trees learn in which formats clear ones are common, and numbers of these formats count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.llm.boosting import Node, fit_trees, least_score

#: Patterns start where a run of their first characters starts, or right after the last match (\G): the same
#: leftmost matches as without that condition, found in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,4}[) .-]{1,2}[0-9]{3,4}[ .-][0-9]{4}(?![0-9A-Za-z-])"
_OCTET = r"(?:0++|0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}))"
_ASSIGNED = r"(?i)(?:token|passw(?:or)?d|secret|api[_-]?key|credential|auth)[A-Za-z_-]*\s*[=:]\s*[\"']?$"
_CALLED = (r"(?i)(?:\+[0-9]{1,3}[ .(-]*|(?:\b(?:tel|call|dial|fax|mobile?|cell|handy)|phone|t[e\u00e9]l[e\u00e9]fono?)\b"
           r"(?:[^\pL0-9]+\pL{1,6}){0,2}[^\pL0-9]*)$")
#: The least share of clear phone numbers in a format that speaks for the other numbers of that format.
_LEAST_CLEAR = 0.25
KINDS = ("email", "ip", "card", "phone", "secret", "local_phone")
SPAN = "struct<kind:string,start:long,end:long,value:string,before:string>"
_CONTEXT = 24
_RUN = 128


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, state: Column, step, kind: str) -> Column:
    """Fold over an array and collect what each step gives, in time in proportion to its length.

    ``step(state, item)`` gives the next state and an array of ``kind``. Results are collected in runs, as
    adding to an array copies it.
    """
    none = F.array().cast(f"array<{kind}>")
    part = lambda state, found: F.struct(state.alias("state"), found.alias("found"))

    def add(so_far: Column, item: Column) -> Column:
        after, found = step(so_far["state"], item)
        return part(after, F.concat(so_far["found"], found))

    def runs(all_items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(_RUN))
        return F.aggregate(starts, F.array(part(state, none)), lambda done, at: F.concat(done, F.array(
            F.aggregate(F.slice(all_items, at, F.lit(_RUN)), part(F.element_at(done, -1)["state"], none), add))))

    return F.flatten(F.transform(bound(items, runs), lambda run: run["found"]))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``SPAN``; offsets count code points from 0."""
    # Each find starts at the end of the last: what it skipped, then the match.
    chunks = F.arrays_zip(*(F.regexp_extract_all(text, F.lit(rf"\G(?s)(.*?)({pattern})"), F.lit(i)).alias(n)
                            for i, n in ((1, "gap"), (2, "hit"))))

    def step(at: Column, chunk: Column) -> tuple[Column, Column]:
        begin = at + F.char_length(chunk["gap"])
        end = begin + F.char_length(chunk["hit"])
        one = F.struct(F.lit(kind).alias("kind"), begin.cast("long").alias("start"), end.cast("long").alias("end"),
                       chunk["hit"].alias("value"), F.right(chunk["gap"], F.lit(_CONTEXT)).alias("before"))
        return end.cast("long"), F.array(one)

    return running(chunks, F.lit(0).cast("long"), step, SPAN)


def without_overlaps(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of those taken, by place."""
    item = f"struct<start:long,end:long,span:{SPAN}>"
    both = F.array_sort(F.concat(
        F.transform(taken, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast(SPAN).alias("span"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span")))))

    def sweep(items: Column, border: Column, overlaps, further) -> Column:
        """Drop spans that overlap a taken one met before them."""
        def step(state: Column, s: Column) -> tuple[Column, Column]:
            is_taken = s["span"].isNull()
            return (F.when(is_taken, further(state, s)).otherwise(state),
                    F.filter(F.array(s), lambda x: x["span"].isNull() | ~overlaps(state, x)))
        return running(items, border, step, item)

    # The furthest end so far from the left, then the nearest start from the right.
    left = sweep(both, F.lit(-1).cast("long"), lambda end, s: end > s["start"], lambda end, s: F.greatest(end, s["end"]))
    right = sweep(F.reverse(left), F.lit(2**62), lambda start, s: start < s["end"], lambda start, s: F.least(start, s["start"]))
    return F.reverse(F.transform(F.filter(right, lambda s: s["span"].isNotNull()), lambda s: s["span"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.when(d.cast("int") > 4, 1).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def checked(text: Column) -> Column:
    """Spans of a checked form, by kind and then by place."""
    none = F.array().cast(f"array<{SPAN}>")
    length = lambda s: F.length(_digits(s["value"]))
    email = F.when(F.contains(text, F.lit("@")), matches(text, "email", EMAIL)).otherwise(none)
    ip = F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(
        matches(text, "ip", IP), lambda s: s["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))).otherwise(none)
    card = F.when(text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), F.filter(
        matches(text, "card", CARD), lambda s: F.when(length(s).between(13, 19), luhn(_digits(s["value"])))
        .otherwise(False))).otherwise(none)
    phone = F.when(F.contains(text, F.lit("+")), F.filter(
        matches(text, "phone", PHONE), lambda s: length(s).between(9, 15))).otherwise(none)
    return F.concat(email, ip, card, phone)


def proposed(text: Column) -> Column:
    """Further candidates, found generously: long tokens with a digit, and grouped numbers."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike("[0-9]"), F.concat(matches(text, "secret", TOKEN), matches(text, "local_phone", LOCAL_PHONE))
                  ).otherwise(none)


def _step(share: Column) -> Column:
    """A share in nine steps; none and all are steps of their own."""
    return (F.ceil(share * 7) + F.floor(share)).cast("double")


def features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate, in steps: few distinct values stand for any number of candidates."""
    value, before = span["value"], span["before"]
    share = lambda pattern: _step(F.length(F.regexp_replace(value, pattern, "")) / F.length(value))
    return {
        # Quarters of a doubling, up to 256 characters.
        "length": F.least(F.floor(F.log2(F.length(value)) * 4), F.lit(32)).cast("double"),
        "digits": share("[^0-9]"),
        "capitals": share("[^A-Z]"),
        "hexadecimal": share("[^0-9a-f]"),
        "separators": share("[A-Za-z0-9]"),
        "distinct": _step(F.size(F.array_distinct(F.split(value, ""))) / F.length(value)),
        "after_sign": F.when(before.rlike("[=:\"']$"), 1.0).otherwise(0.0),
        "named": F.when(before.rlike(r"(?i)token|pass|secret|key|phone|tel|call"), 1.0).otherwise(0.0),
    }


def number_features(span: Column) -> dict[str, Column]:
    """Format of a grouped number, without its context."""
    value = span["value"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return {
        "number_digits": count("[0-9]"),
        "first_digits": F.length(F.regexp_extract(value, "[0-9]+", 0)).cast("double"),
        "brackets": count("[()]"),
        "hyphens": count("-"),
        "dots": count("[.]"),
        "spaces": count(" "),
    }


def is_clear(span: Column) -> Column:
    """Whether the form or the context alone shows that a candidate is personal data."""
    before = span["before"]
    return (span["kind"].isin(*KINDS[:4]) | before.rlike(_ASSIGNED)
            | (span["kind"] == "local_phone") & before.rlike(_CALLED))


@dataclass
class SpanModel:
    """Trees that judge candidates and the least score, for each kind with examples."""

    trees: dict[str, list[Node]] = field(default_factory=dict)
    least: dict[str, float] = field(default_factory=dict)

    def selects(self, span: Column) -> Column:
        known = features(span) | number_features(span)
        chosen = F.lit(False)
        for kind, least in self.least.items():
            score = sum((tree.column(known.__getitem__) for tree in self.trees[kind]), F.lit(0.0))
            enough = score >= least - 1e-9 if np.isfinite(least) else F.lit(False)
            if kind == "local_phone":
                enough = is_clear(span) | enough
            chosen = F.when(span["kind"] == kind, enough).otherwise(chosen)
        return chosen


def candidate_counts(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """How many different candidates of all texts share each kind, clearness and features.

    Copies of a text add nothing. The number of rows is bounded by the steps of the features, not by the texts.
    """
    texts = docs.where(F.col(text).rlike("[0-9]")).select(F.col(text).alias("text"))
    spans = texts.select(F.explode(F.concat(checked(F.col("text")), proposed(F.col("text")))).alias("s")).distinct()
    span, local = F.col("s"), F.col("s.kind") == "local_phone"
    known = [F.when(~local, c).alias(n) for n, c in features(span).items()]
    known += [F.when(local, c).alias(n) for n, c in number_features(span).items()]
    rows = spans.select("s.kind", F.when(is_clear(span), 1.0).otherwise(0.0).alias("wanted"), *known)
    return rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("n"))


def fit_spans(docs: DataFrame, *, text: str = "text", sample_rows: int = 20_000, precision: float = 0.9) -> SpanModel:
    """Fit on all candidates of all texts, counted by their features.

    So that rare examples tell as much as frequent ones, the trees weigh the clear candidates of a kind, and
    its others, like ``sample_rows`` candidates if there are more. None is left out, and
    thresholds count each candidate once.
    Without examples of both sorts, no credential is selected; without clear ones, no local phone number.
    """
    rows = candidate_counts(docs, text=text).toArrow()
    rows = rows.sort_by([(n, "ascending") for n in rows.column_names])
    columns = {n: rows[n].to_numpy() for n in rows.column_names}
    local = columns["kind"] == "local_phone"
    balanced = columns["n"].copy()
    for kind in KINDS:
        for wanted in (0, 1):
            sort = (columns["kind"] == kind) & (columns["wanted"] == wanted)
            balanced[sort] *= min(1.0, sample_rows / max(balanced[sort].sum(), 1.0))
    model = SpanModel()

    own, count, weight = (c[~local] for c in (columns["wanted"], columns["n"], balanced))
    if len(own) and own.min() < own.max():
        known = {n: columns[n][~local] for n in features(F.col("s"))}
        model.trees["secret"] = fit_trees(known, own, weight)
        here = columns["kind"][~local] == "secret"
        score = _scores(model.trees["secret"], known, len(own))
        model.least["secret"] = least_score(score[here], own[here], precision, count[here])

    own, count, weight = (c[local] for c in (columns["wanted"], columns["n"], balanced))
    if own.any():
        known = {n: columns[n][local] for n in number_features(F.col("s"))}
        model.trees["local_phone"] = fit_trees(known, own, weight)
        score = _scores(model.trees["local_phone"], known, len(own))
        # If all numbers of the clear ones' formats are phone numbers, this share of them is clear.
        each = count / weight
        others = each[own == 0].max(initial=0.0) / each[own == 1].max()
        clear = np.average(1 / (1 + others * np.exp(-score[own == 1])), weights=count[own == 1])
        model.least["local_phone"] = least_score(score, own, precision * max(clear, _LEAST_CLEAR), count)
    return model


def _scores(trees: list[Node], rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return sum(np.broadcast_to(t.predict(rows), n) for t in trees)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, *, text: str = "text") -> DataFrame:
    """Add ``pii``: spans (kind, start, end, value, before) by kind and place.

    Spans of a checked form come first and always stay; a candidate that the model selects is
    added unless it overlaps one of them. Offsets count code points, ends are exclusive. Null and
    empty texts have no spans. An existing column ``pii`` is replaced; every row comes back once.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    model = model or SpanModel()
    docs = docs.withColumn("pii", checked(value))
    if not model.least:
        return docs
    chosen = F.filter(proposed(value), model.selects)
    free = F.when(F.size("pii") > 0, bound(chosen, lambda spans: F.when(F.size(spans) > 0, without_overlaps(spans, F.col("pii")))
                                           .otherwise(spans))).otherwise(chosen)
    of = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    by_kind = lambda spans: F.concat(*(of(spans, kind) for kind in KINDS[4:]))
    return docs.withColumn("pii", F.concat("pii", bound(free, by_kind)))


def redact(docs: DataFrame, *, text: str = "text", spans: str = "pii") -> DataFrame:
    """Replace every span of ``text`` by its kind in brackets, such as ``[EMAIL]``; overlapping ones by the first's."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(so_far: Column, s: Column) -> Column:
        new = s["start"] >= so_far["at"]
        skipped = F.substring(F.col(text), (so_far["at"] + 1).cast("int"), (s["start"] - so_far["at"]).cast("int"))
        out = F.when(new, F.concat(so_far["out"], skipped, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(F.col(text), (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return docs.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(order, begin, add, rest)).otherwise(F.col(text)))
