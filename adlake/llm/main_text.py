"""Extract the main text of web pages with two passes over their blocks.

First each block is judged by itself: its container, its length, the density of stop
words and of links. Short blocks stay undecided and then take the label of the nearest
decided neighbours. An article element is one more signal: a block inside is not rejected for
links or missing stop words alone, and undecided blocks follow neighbours on their own side of it.

Forms, and containers whose names hint at something else than the article, are left out unless
they hold an article or long prose: names such as has-sidebar say little about the content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.store import text_slices

#: Frequent function words of the languages that pages come in: English, French, German, Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his this are or at from but have an they which you
le la les de des du et un une en est que qui dans pour par sur pas plus au avec ce il ne se sont ou mais
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat
el los las y del se por con una su para al lo como más pero sus este o ya fue son entre
""".split())
#: Elements that begin a new block.
_BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot
thead title tr ul
""".split())
#: Elements whose content is never main text, and those whose content is no markup either.
_OUTSIDE = frozenset("head nav footer aside menu dialog button select".split())
_RAW = "script|style|noscript|template|textarea|iframe|svg|object"
#: Words in a container's class, id or role that mark it as something else than the article.
_HINTS = re.compile(r"""(?ix)(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|
    cookies?|consent|notices?|alert|sidebar|complementary|menu|nav(?:bar|igation)?|breadcrumbs?|footer|contentinfo|comments?|
    repl(?:y|ies)|respond|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|popup|modal|dialog|
    search|widget)(?![a-z])""")
#: Those of them whose containers often hold prose that is not the article.
_PROSE_HINTS = re.compile(r"""(?ix)(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|
    cookies?|consent|comments?|repl(?:y|ies)|respond|disqus|newsletter|subscribe|signup|popup|modal|dialog)(?![a-z])""")
_ATTRIBUTES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""")
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|
    <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?][^>]*>""", re.S | re.I | re.X)
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
_CELLS = frozenset(("td", "th"))
_BLOCKS_AND_CELLS = _BLOCKS | _CELLS
_TABLE = _CELLS | {"tr", "thead", "tbody", "tfoot", "caption"}
#: What an end tag does not reach beyond: table cells, for items also lists, for parts of a table only the table.
_SCOPE = _CELLS | {"table"}
_SCOPES = (dict.fromkeys(("li", "dt", "dd"), _SCOPE | set("ul ol menu dir dl".split())) | dict.fromkeys(_TABLE, {"table"})
           | {"table": frozenset()})
#: Start tags that end open elements whose end tags may be left out: which ones, and what keeps them open.
_ITEM_STOPS = _BLOCKS_AND_CELLS - {"address", "div", "p", "li", "dt", "dd"}
_ENDS = ({"li": ({"li"}, _ITEM_STOPS), "a": ({"a"}, _SCOPE)} | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _ITEM_STOPS))
         | dict.fromkeys(_CELLS, (_CELLS, {"table"})) | {"tr": (_CELLS | {"tr"}, {"table"})}
         | dict.fromkeys(("thead", "tbody", "tfoot"), (_TABLE, {"table"})))
#: Open elements that are followed one by one. Of more, those that begin no area of their own are only counted.
_DEPTH = 512
_UNCLOSED = re.compile(rf"<!--(?!.*-->\Z)|<({_RAW})\b(?!.*</\1\s*>\Z)", re.S | re.I)

LONG_WORDS, SHORT_WORDS, STOP_DENSITY, LINK_DENSITY = 25, 8, 0.2, 0.5


@dataclass(eq=False)
class Area:
    """The part of a page that belongs to one telling container, without the telling containers inside."""

    parent: Area | None = None
    in_article: bool = False
    excluded: bool = False  # never text
    doubted: bool = False  # text only if the content shows it
    prose_hint: bool = False  # prose does not show it
    is_article: bool = False


@dataclass
class Block:
    text: str
    link_chars: int
    area: Area
    outside: bool = False

    def __post_init__(self) -> None:
        self.in_article = self.area.in_article
        self.linked = self.link_chars > LINK_DENSITY * len(self.text)
        words = self.text.split()
        self.words = len(words)
        self.dense = self.words >= SHORT_WORDS and STOP_DENSITY <= sum(
            w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in words) / self.words


def area_of(tag: str, rest: str, area: Area) -> Area:
    """The area that an element begins inside of ``area``, or ``area`` itself."""
    if area.excluded:
        return area
    if tag in _OUTSIDE or tag == "header" and not area.in_article or rest and _HIDDEN.search(rest):
        return Area(area, excluded=True)
    named = " ".join(m[1] for m in _ATTRIBUTES.finditer(rest)) if rest and tag not in ("html", "body") else ""
    article = tag in ("article", "main")
    if tag == "form" or named and _HINTS.search(named):
        prose_hint = bool(_PROSE_HINTS.search(named)) or area.prose_hint and not area.is_article
        return Area(area, area.in_article or article, doubted=True, prose_hint=prose_hint)
    if article:
        return Area(area, True, doubted=area.doubted, prose_hint=area.prose_hint, is_article=True)
    return area


def blocks_of(html: str) -> list[Block]:
    """The page's non-empty blocks in order, with decoded references and single spaces."""
    out: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    in_link = breaks = 0
    area = Area()
    opened: list[tuple[str, Area, Area]] = []  # open elements with the areas around and inside them
    counted: Counter[str] = Counter()  # further open elements by name

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            linked = len(" ".join(unescape(" ".join(links)).split()))
            out.append(Block(text, linked, area))
        parts.clear()
        links.clear()

    def put(piece: str) -> None:
        nonlocal breaks
        if piece:
            parts.append(piece)
            if in_link:
                links.append(piece)
            if not piece.isspace():
                breaks = 0

    def enter(new: Area) -> None:
        nonlocal area
        if new is not area:
            flush()
            area = new

    def end(names: Container[str], stops: Container[str] = ()) -> bool:
        """End the innermost open element of these names, unless one of ``stops`` lies further in."""
        for i in range(len(opened) - 1, -1, -1):
            name, around, inside = opened[i]
            if name in names:
                if name in _BLOCKS_AND_CELLS or inside is not around:
                    enter(around)
                    del opened[i:]
                else:
                    del opened[i]  # inline elements may end before the blocks in them
                return True
            if name in stops:
                return False
        return False

    at = 0
    last = html.rfind(">") + 1  # no markup ends behind it
    for token in _TOKEN.finditer(html, 0, last):
        put(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closing = bool(token["close"])
        if tag == "br":
            put(" ")
            breaks += 1
            if breaks == 2:
                flush()
            continue
        if tag == "a":
            in_link = not closing
        if tag in ("td", "th"):
            put(" ")
        if tag in _BLOCKS:
            flush()
            breaks = 0
        if closing:
            if counted[tag]:
                counted[tag] -= 1
            else:
                end((tag,), _SCOPES.get(tag, _SCOPE))
            continue
        if tag in _BLOCKS:
            end(("p",), _BLOCKS_AND_CELLS)
            if area.excluded and tag != "title":
                end(("head",), ("title",))
                if tag in ("article", "main"):
                    end(("nav",))  # its end tag is missing
        if tag in _ENDS:
            while end(*_ENDS[tag]):
                pass
        if tag not in _VOID and not token["rest"].rstrip().endswith("/"):
            if len(opened) >= _DEPTH:
                plain = next((i for i in reversed(range(len(opened))) if opened[i][1] is opened[i][2]), None)
                if plain is not None:
                    counted[opened.pop(plain)[0]] += 1
            around = area
            enter(area_of(tag, token["rest"], area))
            opened.append((tag, around, area))
    if not (at == last and at and _UNCLOSED.match(token[0])):
        put(html[at:].partition("<!--")[0])
    flush()
    return out


def leave_out(blocks: list[Block]) -> None:
    """Set ``outside`` for the blocks of excluded areas, and of doubted ones that show no article."""
    free_article = any(b.in_article and not (b.area.doubted or b.area.excluded or b.linked) for b in blocks)
    shown: set[Area] = set()

    def show(area: Area | None) -> None:
        while area and area not in shown:  # what holds an article is not what its name hints at
            shown.add(area)
            area = area.parent

    for b in blocks:
        prose = b.dense and not b.linked and b.words >= LONG_WORDS and not b.area.prose_hint
        if b.area.doubted and (prose or b.area.is_article and not free_article):
            show(b.area)
    is_out = lambda b: b.area.excluded or b.area.doubted and b.area not in shown
    if not any((b.dense or b.in_article) and not b.linked and not is_out(b) for b in blocks):
        # There is no other text: take the doubted areas with enough prose in all.
        words: dict[Area, int] = {}
        for b in blocks:
            if b.area.doubted and b.dense and not b.linked:
                words[b.area] = words.get(b.area, 0) + b.words
        for area, n in words.items():
            if n >= LONG_WORDS:
                show(area)
    for b in blocks:
        b.outside = is_out(b)


def first_label(block: Block) -> bool | None:
    """True for text, False for the rest of the page, None for a block that does not tell by itself."""
    if block.outside:
        return False
    if block.linked:
        return None if block.in_article else False
    if block.dense:
        return True
    return False if block.words >= LONG_WORDS and not block.in_article else None


def main_text(html: str | None) -> str:
    """Main text of a page, one line a block; empty for a null page or one without text."""
    blocks = blocks_of(html or "")
    leave_out(blocks)
    labels = [first_label(b) for b in blocks]
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for order, into in ((range(len(blocks)), before), (reversed(range(len(blocks))), after)):
        last: dict[bool, tuple[int, bool] | None] = {True: None, False: None}  # inside and outside of articles
        for i in order:
            if labels[i] is not None and not blocks[i].outside:
                last[blocks[i].in_article] = i, labels[i]
            into.append(last[blocks[i].in_article])
    after.reverse()
    chars = {side: sum(len(b.text) - b.link_chars for b in blocks if not b.outside and b.in_article == side)
             for side in (True, False)}
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = [x for x in (before[i], after[i]) if x]
            closest = min((abs(x[0] - i) for x in near), default=0)
            # Equally near neighbours that differ leave the block in the text.
            label = any(x[1] for x in near if abs(x[0] - i) == closest)
            if not near:  # nothing on this side tells: articles stay, and the rest if it is the larger part
                label = not block.linked and (block.in_article or chars[False] > chars[True])
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add ``text`` (the page's main text) and ``n_chars`` (its length), and drop the html.

    Columns of these names are replaced. A null or empty page has an empty text. Every row
    comes back once.
    """
    rows = pages.drop(*({"text", "n_chars"} - {html}))
    kept = [c for c in rows.columns if c != html]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            texts = [main_text(page) for page in batch[html].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*kept, "text", "n_chars"])

    schema = rows.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(run, schema)
