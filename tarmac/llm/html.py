"""Extract the main text of web pages by classifying their blocks in two passes.

A page is cut into blocks at its block-level tags. The first pass decides on blocks by where they
stand (inside an article, or inside a menu, footer, form, advert or comment section) and, where
that says nothing, by their length and their densities of stop words and links. Short or middling
blocks stay open. In the second pass, these take the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.tables import packed, read, with_results

#: Blocks of fewer words stay open in the first pass; those over the link density are never text.
SHORT_WORDS, LINK_DENSITY = 10, 0.4
#: Share of stop words from which a block is text, and below which it is not.
STOP_HIGH, STOP_LOW = 0.3, 0.1

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and any are as at be been but by can could did do for from had has have he her his how i if
    in into is it its more my no not of on one or our she so some that the their them then there these they this to up was we
    were what when which who will with would you your
    aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr
    im ist mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wenn wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais nous ou où par pas plus pour que
    qui sa se ses son sont sur un une vous
    al como con cuando del donde el ella entre era es esta este fue ha hay las lo los más me mi muy ni nos o para pero por
    porque se ser si sin sobre su sus también tiene todo una y ya""".split()
)

_BLOCK = frozenset("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("iframe math noscript object script style svg template textarea title".split())
#: Of the unseen elements, only these have no content when their tag ends in a slash.
_CLOSE_THEMSELVES = frozenset("math svg".split())
#: These never hold main text, unless a <main> stands in them.
_APART = frozenset("aside button dialog footer menu nav select".split())
#: What these are called says nothing of the text in them.
_UNNAMED = frozenset("body h1 h2 h3 h4 h5 h6 html main".split())


def _naming(words: str) -> re.Pattern[str]:
    """Finds one of `words` in a name, but not in one for a layout or a state, such as no-sidebar or comments-open."""
    return re.compile(
        rf"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:{words})(?=$|[\s_-])(?![_-](?:open|closed|off|enabled|disabled)\b)", re.I
    )


_COMMENTS = _naming("comments?|disqus|replies|respond")
_NAMED = _naming(
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|login|menu|modal|nav|navbar|navigation"
    "|newsletter|notice|popup|promo|promoted|related(?![_-](?:work|research|literature|studies))|replies|respond|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget"
)
_MARK = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*)>|<[!?/][^>]*>|<[/!?a-zA-Z][^>]*\Z""", re.S)

TEXT, OTHER, OPEN = 1, -1, 0


#: An article with this share of the longest one's text is main content too, rather than a teaser.
MAIN_SHARE = 0.25


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element: its names, the size of the text in it that may be main text, and what its place says."""

    tag: str
    parent: _Element | None
    names: str = ""
    comments: bool = False
    size: int = 0
    main: bool = False
    place: int = OPEN


def _element(tag: str, parent: _Element, attributes: str) -> _Element:
    marks = {} if tag in _UNNAMED else {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _MARK.finditer(attributes)}
    # A section's id is mostly made from its heading, and so tells its topic.
    if "id" in marks and (tag == "section" or "section" in marks.get("class", "").split()) and not _COMMENTS.search(marks["id"]):
        del marks["id"]
    names = " ".join(marks.values())
    return _Element(tag, parent, names, bool(names and _COMMENTS.search(names)))


def _mark_main(elements: list[_Element]) -> None:
    """Set `main` on what is or holds main content: <main>, and the articles that aren't teasers or comments."""
    aside, comments = {elements[0]: False}, {elements[0]: False}
    for e in elements[1:]:
        aside[e] = aside[e.parent] or e.tag in _APART
        comments[e] = comments[e.parent] or e.comments
    articles = [e for e in elements if e.tag == "article" and e.size and not aside[e]]
    articles = [e for e in articles if not comments[e]] or articles
    least = MAIN_SHARE * max((e.size for e in articles), default=0)
    for e in [e for e in elements if e.tag == "main" and e.size] + [e for e in articles if e.size >= least]:
        e.main = True
    for e in reversed(elements[1:]):
        e.parent.main |= e.main


def _place(elements: list[_Element]) -> None:
    """Decide on every element, outer ones first.

    Menus, forms, adverts and the like are no text, known by tag or name. But a form, a header or a
    name doesn't count on an element around the main content. Where no article tells what that is,
    and within an article, it is what holds more than half of the text, unless it is called comments.
    """
    for e in reversed(elements[1:]):
        if e.tag not in _APART and not e.comments:
            e.parent.size += e.size
    _mark_main(elements)
    whole = {elements[0]: 0 if elements[0].main else elements[0].size}
    for e in elements[1:]:
        outer = e.parent.place
        whole[e] = e.size if e.tag in ("article", "main") else whole[e.parent]
        most = e.tag != "article" and not e.comments and 0 < whole[e] < 2 * e.size
        if e.tag == "main":
            e.place = TEXT
        elif outer == OTHER or e.tag in _APART:
            e.place = OTHER
        elif (e.tag == "form" and not (e.main or most)) or (e.tag == "header" and not (e.main or outer == TEXT)):
            e.place = OTHER
        elif e.names and not (e.main or most) and _NAMED.search(e.names):
            e.place = OTHER
        else:
            e.place = TEXT if e.tag == "article" else outer


def blocks(html: str) -> list[tuple[str, int, int]]:
    """The page's blocks in order: text, number of characters inside links, and what its place says of it."""
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    inside = _Element("", None)
    elements, found, still_open = [inside], [], Counter()

    def take() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((text, linked, inside))
            inside.size += max(1, len(text) - linked)

    while at < len(html):
        tag = _TAG.search(html, at)
        plain = html[at : tag.start() if tag else len(html)]
        parts.append(plain)
        linked += len(plain) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in _UNSEEN and not closing and not (name in _CLOSE_THEMSELVES and tag[3].endswith("/")):
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name not in _BLOCK:
            continue
        take()
        linked = 0
        if closing:
            while still_open[name]:  # an unmatched closing tag closes nothing
                still_open[inside.tag] -= 1
                closed, inside = inside, inside.parent
                if closed.tag == name:
                    break
        elif name not in _EMPTY and name != "p":
            inside = _element(name, inside, tag[3])
            elements.append(inside)
            still_open[name] += 1
    take()
    _place(elements)
    return [(text, linked, element.place) for text, linked, element in found]


def _first_label(text: str, linked: int, place: int) -> int:
    if place != OPEN:
        return place
    words = text.lower().split()
    if linked > LINK_DENSITY * len(text):
        return OTHER
    if len(words) < SHORT_WORDS:
        return OPEN
    stops = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
    return TEXT if stops >= STOP_HIGH else OTHER if stops < STOP_LOW else OPEN


def main_text(html: str) -> str:
    """The text blocks of a page, one per line."""
    found = blocks(html)
    labels = [_first_label(*block) for block in found]
    before, after = [], []
    for side, order in ((before, range(len(labels))), (after, reversed(range(len(labels))))):
        last = (OTHER, len(labels))  # beyond the page's ends lies no text
        for i in order:
            if labels[i] != OPEN:
                last = (labels[i], 0)
            side.append(last)
            last = (last[0], last[1] + 1)
    after.reverse()
    # The nearer neighbour decides; of two equally near ones, text does.
    nearest = [max((-d, label) for label, d in pair)[1] for pair in zip(before, after)]
    return "\n".join(text for (text, _, _), label in zip(found, nearest) if label == TEXT)


def extracted(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page, from the whole of its HTML.

    Character references are decoded, white space within a block becomes one blank, and blocks are
    joined by line feeds in page order. A null or empty page, and one without text, gives an empty
    text; broken or unclosed markup is read as browsers do, as far as blocks go. Repeated rows stay;
    an empty table gives an empty table. A column named like the result is replaced.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 64):
                some = batch.slice(row, 64)
                texts = [main_text(x.as_py() or "") for x in some.column("row").field(place)]
                yield pa.record_batch({"row": some.column("row"), "text": pa.array(texts, pa.string())})

    rows, place = pages.select(packed(pages).alias("row")), pages.columns.index(html)
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    return with_results(rows.mapInArrow(extract, schema), pages.columns, {text: F.col("text")})


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's address with its main text and that text's length."""
    return extracted(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
