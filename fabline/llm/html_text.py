"""Main text of web pages from flat text blocks.

A page is cut into blocks at the tags that start a new line.  Each block has its
word count and link density, those of its neighbours in the same surroundings, and
where it stands: inside an element meant for the article or not, and inside one
that is named for something else or not.  No single one of them decides: a decision tree trained on a small labelled table says which blocks are article text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.texts import arrow_texts

#: Elements whose content is never shown as text.
UNSEEN = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title|canvas|audio|video"
#: All up to the end of a tag.  A quote only counts right after an equals sign, and "/>" ends the tag unless it belongs to an unquoted value.
INSIDE = r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|/(?!>)|[^>=/])*+"""
#: Every branch ends at the end of the page at the latest, so a page is read once, whatever it leaves open.
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({UNSEEN})(?![\w-]){INSIDE}(?:/>|(?:>|\Z).*?(?:</\1\s*>|\Z))"""
                   rf"""|<(/?)([a-z][a-z0-9-]*+)({INSIDE})(?:/?>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements that stay within a line.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter nobr q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}
ASIDE = {"nav", "aside", "footer", "button", "dialog", "menu", "head"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end an open paragraph, cell or item of their own kind.
ENDS_OWN_KIND = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
#: A form that holds one of these, more than so many words for each of its fields, or paragraphs and no field, is wrapped around a page.
PAGE_PARTS = {"article", "main", "header", "footer", "nav", "h1"}
WORDS_A_FIELD = 50
#: Class names, ids and roles of what is never part of an article, alone or joined with each other, ``LAYOUT_WORDS`` and ``PLAIN_WORDS``.
OTHER_WORDS = set("ad ads adv advert adverts advertisement adsense sponsor sponsored promo promotion promoted cookie cookies consent gdpr "
                  "newsletter subscribe subscription signup login related recommended recommendations share sharing social comment comments "
                  "disqus reply replies respond popup modal overlay copyright disclaimer notice notices notification alert".split())
#: The same for parts of a layout, which an article element can stand in.
LAYOUT_WORDS = set("breadcrumb breadcrumbs sidebar menu nav navbar navigation footer masthead topbar pagination pager toolbar widget widgets "
                   "banner complementary contentinfo search skip".split())
PLAIN_WORDS = set("site page main top bottom left right box bar block area list item items links link buttons button icons section "
                  "container wrapper wrap inner posts post articles body form text primary secondary global".split())

#: Labelled blocks: words and link density of the block, of the one before and of the one after in the same surroundings, place
#: (1 in the article's element, 0 on a page without one, -1 beside it), hint (1 in an element named for a part of the layout,
#: 2 in one that is or is named for something else), article text.
LABELLED = """
12 0.0 1 1.0 14 0.0 1 0 1
1 0.0 9 0.0 31 0.0 1 0 1
31 0.0 1 0.0 1 0.0 1 0 1
85 0.02 40 0.0 60 0.1 1 0 1
3 1.0 50 0.0 44 0.0 1 0 1
9 1.0 8 1.0 7 1.0 1 0 0
6 0.5 80 0.0 0 0.0 1 0 1
2 0.0 0 0.0 90 0.0 1 0 1
1 0.0 0 0.0 0 0.0 1 0 1
4 0.0 3 1.0 2 1.0 1 0 1
3 0.0 2 1.0 4 0.0 1 0 1
5 0.0 4 0.0 3 1.0 1 0 1
1 1.0 1 1.0 1 1.0 1 0 0
3 1.0 2 1.0 40 0.0 1 0 0
20 0.8 30 0.0 25 0.0 1 0 1
12 0.7 8 0.9 9 0.8 1 0 0
7 0.4 6 0.5 0 0.0 1 0 1
2 0.0 1 0.0 3 0.0 1 0 1
1 1.0 1 1.0 1 1.0 1 2 0
1 1.0 1 1.0 1 1.0 0 1 0
8 0.0 1 1.0 12 0.0 1 2 0
8 0.0 1 1.0 12 0.0 0 1 0
60 0.0 5 0.0 55 0.0 1 2 0
60 0.0 5 0.0 55 0.0 0 1 0
25 0.1 30 0.0 4 0.5 1 2 0
25 0.1 30 0.0 4 0.5 0 1 0
3 0.0 90 0.0 3 0.0 1 2 0
3 0.0 90 0.0 3 0.0 0 1 0
12 0.3 70 0.0 0 0.0 1 2 0
12 0.3 70 0.0 0 0.0 0 1 0
40 0.0 40 0.0 40 0.0 1 2 0
40 0.0 40 0.0 40 0.0 0 1 0
30 0.0 4 0.0 12 0.0 -1 0 0
2 1.0 2 1.0 2 1.0 -1 0 0
70 0.0 12 0.0 3 1.0 -1 0 0
80 0.0 60 0.0 50 0.0 0 0 1
35 0.05 6 0.0 70 0.0 0 0 1
25 0.0 30 0.0 28 0.1 0 0 1
22 0.1 2 1.0 40 0.0 0 0 1
18 0.0 45 0.0 8 0.0 0 0 1
6 0.0 2 1.0 60 0.0 0 0 1
4 0.0 50 0.0 45 0.0 0 0 1
8 0.0 40 0.0 30 0.0 0 0 1
1 0.0 30 0.0 35 0.0 0 0 1
2 0.0 22 0.0 3 0.0 0 0 1
1 0.0 20 0.0 0 0.0 0 0 1
3 0.0 0 0.0 20 0.0 0 0 1
5 0.0 0 0.0 4 0.0 0 0 1
16 0.0 0 0.0 0 0.0 0 0 1
30 0.2 3 1.0 3 1.0 0 0 1
1 1.0 1 1.0 1 1.0 0 0 0
3 1.0 2 1.0 40 0.0 0 0 0
6 0.9 50 0.0 5 1.0 0 0 0
20 0.8 30 0.0 25 0.0 0 0 0
12 0.7 8 0.9 9 0.8 0 0 0
4 0.0 3 1.0 2 1.0 0 0 0
3 0.0 2 1.0 4 0.0 0 0 0
5 0.0 4 0.0 3 1.0 0 0 0
7 0.4 6 0.5 0 0.0 0 0 0
2 1.0 0 0.0 3 1.0 1 0 0
4 1.0 30 0.0 3 1.0 1 0 0
80 0.0 60 0.0 70 0.0 -1 0 1
45 0.0 5 0.0 50 0.0 -1 0 1
40 0.0 45 0.0 0 0.0 -1 0 1
200 0.0 3 0.0 0 0.0 -1 0 1
120 0.0 0 0.0 0 0.0 -1 0 1
5 0.0 0 0.0 80 0.0 -1 0 1
4 0.0 50 0.0 45 0.0 -1 0 1
12 0.0 12 0.0 12 0.0 1 0 1
12 0.0 2 0.0 12 0.0 1 0 1
12 0.0 12 0.0 0 0.0 1 0 1
8 0.0 8 0.0 8 0.0 1 0 1
2 0.0 2 0.0 2 0.0 1 0 1
1 0.0 2 0.0 8 0.0 1 0 1
6 0.0 6 0.0 3 0.0 1 0 1
2 0.0 0 0.0 12 0.0 1 0 1
5 0.0 0 0.0 3 0.0 1 0 1
16 0.0 15 0.0 18 0.0 1 0 1
20 0.0 1 0.0 1 0.0 1 0 1
15 0.0 30 0.0 2 0.0 1 0 1
3 0.0 18 0.0 14 0.0 1 0 1
12 0.0 12 0.0 12 0.0 0 0 1
12 0.0 2 0.0 12 0.0 0 0 1
12 0.0 12 0.0 0 0.0 0 0 1
8 0.0 8 0.0 8 0.0 0 0 1
2 0.0 2 0.0 2 0.0 0 0 1
1 0.0 2 0.0 8 0.0 0 0 1
6 0.0 6 0.0 3 0.0 0 0 1
2 0.0 0 0.0 12 0.0 0 0 1
5 0.0 0 0.0 3 0.0 0 0 1
16 0.0 15 0.0 18 0.0 0 0 1
20 0.0 1 0.0 1 0.0 0 0 1
15 0.0 30 0.0 2 0.0 0 0 1
3 0.0 18 0.0 14 0.0 0 0 1
22 0.0 22 0.0 22 0.0 -1 0 1
25 0.0 3 0.0 30 0.0 -1 0 1
22 0.0 24 0.0 0 0.0 -1 0 1
20 0.0 40 0.0 8 0.0 -1 0 1
2 0.0 0 0.0 22 0.0 -1 0 1
6 0.0 0 0.0 0 0.0 -1 0 0
22 0.0 1 0.0 0 0.0 0 0 1
30 0.0 4 0.0 6 0.0 0 0 1
12 0.0 8 0.0 5 0.0 0 0 1
1 0.0 2 0.0 1 0.0 0 0 1
1 0.0 1 0.0 0 0.0 0 0 1
60 0.0 12 0.0 0 0.0 0 0 1
12 0.0 3 0.0 0 0.0 -1 0 0
4 1.0 60 0.0 5 1.0 -1 0 0
20 0.9 50 0.0 60 0.0 -1 0 0
120 0.0 100 0.0 90 0.0 0 1 0
150 0.0 5 0.0 110 0.0 -1 1 0
130 0.0 90 0.0 0 0.0 1 1 0
9 0.0 0 0.0 0 0.0 1 1 0
9 0.0 0 0.0 0 0.0 -1 1 0
22 0.0 0 0.0 0 0.0 -1 1 0
8 0.0 9 0.0 12 0.0 1 1 0
120 0.0 100 0.0 90 0.0 0 2 0
150 0.0 5 0.0 110 0.0 -1 2 0
130 0.0 90 0.0 0 0.0 1 2 0
9 0.0 0 0.0 0 0.0 -1 2 0
1 1.0 1 1.0 1 1.0 -1 2 0
"""


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int
    hint: int
    heading: bool
    article: int
    form: int


def _hint(name: str) -> int:
    """What a whole class name, id or role stands for, as in ``LABELLED``."""
    words = set(re.split(r"[-_0-9]+", name)) - {""}
    if not words <= OTHER_WORDS | LAYOUT_WORDS | PLAIN_WORDS:
        return 0
    return 2 if words & OTHER_WORDS else 1 if words & LAYOUT_WORDS else 0


def _place(name: str, attributes: str, inside: tuple[int, int]) -> tuple[int, int]:
    """Place and hint of an element's text, given those of the element around it; the hint of text never shown is 3."""
    place, hint = inside
    if hint == 3:
        return inside
    if name in ARTICLE and hint < 2:
        place, hint = 1, 0
    elif name in ASIDE or (name == "header" and place != 1):
        hint = 2
    for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and re.search(r"display\s*:\s*none", value)):
            return place, 3
        if key in ("class", "id", "role") and name not in ("body", "html"):
            hint = max([hint, *map(_hint, value.split())])
    return place, hint


def text_blocks(page: str) -> list[Block]:
    """Blocks of a page in order, character references decoded and white space joined."""
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[int, int], int, int]] = []  # name; place, article and form around it
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    fields, wraps, told_in = [0], {0}, set()                 # by form; number 0 is no form
    place, heading, article, articles, form, in_link, at = (0, 0), False, 0, 0, 0, False, 0

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)

    def close() -> None:
        if parts:
            words = html.unescape("".join(parts)).split()
            if words and place[1] < 3:
                blocks.append(Block(" ".join(words), len(words), len(html.unescape(" ".join(linked)).split()), *place, heading, article, form))
            parts.clear()
            linked.clear()

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if (token[1] or name).lower() in ("input", "select", "textarea", "button") and not re.search("type=.?hidden", token[4] or "", re.I):
            fields[form] += 1
        if not name:
            continue
        ends = token[2] == "/"
        if name == "a":
            in_link = not ends
        if name in INLINE:
            if not (token[4] or ends) or name in VOID or name in ("a", "font"):
                continue
            if not ends and _place(name, token[4], place) == place:
                continue
            if ends and not opened[name]:
                continue
        close()
        if not ends and name not in INLINE and open_ and (open_[-1][0] == "p" or name in ENDS_OWN_KIND and open_[-1][0] == name):
            last, place, article, form = open_.pop()
            opened[last] -= 1
        heading = name in HEADINGS and not ends
        if not ends and name in PAGE_PARTS:
            wraps.add(form)
        elif heading or name == "p":
            told_in.add(form)
        if name in VOID or name in ENDS_OWN_KIND and not token[4] and not ends:
            continue
        if not ends:
            open_.append((name, place, article, form))
            opened[name] += 1
            place = _place(name, token[4], place)
            if name in ARTICLE:
                articles += 1
                article = articles
            elif name == "form":
                form = len(fields)
                fields.append(0)
        elif opened[name]:
            while True:                                      # what was left open inside ends too
                last, place, article, form = open_.pop()
                opened[last] -= 1
                if last == name:
                    break
    add(page[at:])
    close()
    words = Counter()
    for b in blocks:
        words[b.form] += b.words
    wraps |= {f for f in words if words[f] > WORDS_A_FIELD * max(fields[f], f not in told_in)}
    told = {b.article for b in blocks if 2 * b.linked < b.words}
    beside = any(b.place == 1 for b in blocks)
    for b in blocks:
        if b.form not in wraps:
            b.hint = 2
        if b.heading and b.place == 1 and b.article in told:
            b.linked = 0                                     # a heading that links to its article is part of it
        if beside:
            b.place = b.place or -1
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Rows as in ``LABELLED``, without the label."""
    rows = np.zeros((len(blocks), 8))
    last: dict[tuple[int, int], int] = {}
    for i, b in enumerate(blocks):
        rows[i, :2], rows[i, 6:] = (b.words, b.linked / b.words), (b.place, b.hint)
        before = last.get((b.place, b.hint))
        if before is not None:
            rows[i, 2:4], rows[before, 4:6] = rows[before, :2], rows[i, :2]
        last[b.place, b.hint] = i
    return rows


class DecisionTree:
    """Binary splits that lower the Gini impurity most, grown until the leaves are pure."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.value, self.split = float(y.mean()) >= 0.5, None
        if y.min() == y.max():
            return
        best = None
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                low = x[:, f] < cut
                p, q, share = y[low].mean(), y[~low].mean(), low.mean()
                impurity = share * p * (1 - p) + (1 - share) * q * (1 - q)
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, f, cut
        if best:
            _, f, cut = best
            low = x[:, f] < cut
            self.split = f, cut, DecisionTree(x[low], y[low]), DecisionTree(x[~low], y[~low])

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.split is None:
            return np.full(len(x), self.value)
        f, cut, below, above = self.split
        low = x[:, f] < cut
        out = np.empty(len(x), bool)
        out[low], out[~low] = below.predict(x[low]), above.predict(x[~low])
        return out


def block_classifier(labelled: str = LABELLED) -> DecisionTree:
    table = np.array([row.split() for row in labelled.strip().splitlines()], float)
    return DecisionTree(table[:, :-1], table[:, -1])


def extract_text(pages: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """Article text of every page: page_id, url, text, n_chars (code points).

    A null or empty page, or one without article text, has an empty ``text``.
    Repeated rows are extracted each; columns other than page_id, url and html are
    ignored.
    """
    tree = block_classifier(labelled)
    row = F.struct("page_id", "url").alias("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sources in arrow_texts(batches, 500):
            found = [text_blocks(s) for s in sources]
            keep = iter(tree.predict(np.vstack([block_features(b) for b in found])).tolist())
            texts = [" ".join([b.text for b in blocks if next(keep)]) for blocks in found]
            yield pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.string())], ["row", "text"])

    kind = pages.select(row).schema["row"].dataType.simpleString()
    return (pages.select(row, "html").mapInArrow(run, f"row {kind}, text string")
            .select("row.*", "text", F.length("text").cast("long").alias("n_chars")))
