"""The main text of web pages, from flat blocks and their neighbours.

A page is cut at its block tags into flat blocks of text. A small decision
tree tells article text from the rest by each block's word count and link
density, by those of the blocks before and after it, and by what the page's
own markup says about the block's surroundings.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, and (words, share of words in links) of a neighbour, where they don't matter.
_SIZES = (2, 9, 20, 70)
_NEIGHBOURS = ((0, 0.0), (2, 1.0), (9, 0.0), (60, 0.0))
#: What a page has outside an element whose class, id or role names furniture: words of
#: the longest prose, and part of all its prose. Real furniture lies beside an article;
#: a misleading name lies around it.
_NO_NAME, _BESIDE, _AROUND = ((0, 0.0),), ((60, 0.9), (45, 0.2), (28, 0.02), (11, 0.7), (4, 0.4)), ((9, 0.05), (1, 0.0), (12, 0.1))

#: Labelled blocks that the tree learns from, with alternatives that share a label:
#: words; share of words in links; the block before and the one after; whether its
#: element is page furniture; what lies outside an element named so; whether it is in
#: the article; and whether it is main text.
LABELLED_BLOCKS = [
    # furniture by its element, and by its name beside an article
    (_SIZES, (0.0, 1.0), _NEIGHBOURS, _NEIGHBOURS, (1,), _NO_NAME, (0, 1), 0),
    (_SIZES, (0.0, 1.0), _NEIGHBOURS, _NEIGHBOURS, (0,), _BESIDE, (0, 1), 0),
    # in the article: titles, short lines, linked sources, whatever lies around them
    (_SIZES, (0.0, 1.0), _NEIGHBOURS, _NEIGHBOURS, (0,), _NO_NAME, (1,), 1),
    (_SIZES, (0.0, 1.0), _NEIGHBOURS, _NEIGHBOURS, (0,), _AROUND, (1,), 1),
    # where the markup names no article: prose, and the short lines right before it
    ((20, 70), (0.0, 0.1), _NEIGHBOURS, _NEIGHBOURS, (0,), _NO_NAME + _AROUND, (0,), 1),
    ((2, 9), (0.0, 0.1), _NEIGHBOURS, ((60, 0.0),), (0,), _NO_NAME + _AROUND, (0,), 1),
    ((2, 9), (0.0, 0.1), _NEIGHBOURS, _NEIGHBOURS[:3], (0,), _NO_NAME + _AROUND, (0,), 0),
    (_SIZES, (0.7, 1.0), _NEIGHBOURS, _NEIGHBOURS, (0,), _NO_NAME + _AROUND, (0,), 0),
]

#: Elements whose content is never text of the page.
_SILENT = frozenset("script style noscript template iframe object svg math canvas audio video head select textarea button datalist".split())
#: Elements that begin or end a block.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold other blocks, and so lend them their surroundings.
_HOLDERS = _BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 hr option dt dd li td th tr html body".split())
_FURNITURE = frozenset("nav footer aside form menu dialog search fieldset".split())
#: Words in class, id and role that name page furniture.
_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices notification outbrain overlay pagination popup promo "
    "promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: Words that end such a name without changing what it means.
_PARTS = frozenset(
    "area bar block body bottom box button buttons container content form group holder icon icons inner item items left link links list main "
    "media menu module outer panel post posts right row section site slot top unit wrap wrapper zone".split()
)
_TAG = re.compile(r"""<(?:!--(?:.*?--!?>|.*\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*>))""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[A-Za-z]+")
#: What in a name tells of a layout or state, such as has-sidebar, content--no-ads
#: or comments-open, and not of what the element is.
_STATE = re.compile(r"(?<!\S)\S*[-_](?:open|closed)(?!\S)|(?:(?<!\S)|[-_])(?:has|with|without|no)[-_]\S*", re.I)


def _is_furniture(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is page furniture by its kind, or hidden. A header
    inside an article holds its title."""
    if name in _FURNITURE or name == "header" and not inside:
        return True
    return len(attributes) >= 4 and bool(_HIDDEN.search(_NAMED.sub("", attributes)))


def _names_furniture(attributes: str, inside: bool) -> bool:
    """Whether a name among an element's classes, id and role means page furniture:
    the last word says what it is, as in site-footer, but not in notice-period."""
    if len(attributes) < 4:
        return False
    for m in _NAMED.finditer(attributes):
        for name in _STATE.sub(" ", m[1] or m[2] or m[3] or "").split():
            words = [w.lower() for w in _WORD.findall(name)]
            while len(words) > 1 and words[-1] in _PARTS:
                words.pop()
            if words and words[-1] in _NAMES and not (inside and words[-1] == "header"):
                return True
    return False


@dataclass
class Block:
    """A flat block of a page's text. ``named`` is the number of the innermost element
    around it whose name means furniture, ``outside`` the words of the longest prose
    outside that element, and ``share`` the part of the page's prose there."""

    text: str
    words: int
    linked: float
    furniture: bool
    article: bool
    named: int | None
    outside: int = 0
    share: float = 0.0


def blocks(page: str) -> list[Block]:
    """The page's flat blocks in page order."""
    found: list[Block] = []
    # Open elements that hold blocks: name, furniture, article, innermost named one.
    open_: list[tuple[str, bool, bool, int | None]] = [("", False, False, None)]
    names: Counter[str] = Counter()
    # The first block in each named element, and the one after its last.
    spans: list[list[int]] = []
    parts: list[str] = []
    linked = link_words = at = 0
    own, own_named = False, False
    last = page.rfind(">")
    if (comment := page.find("<!--", last + 1)) >= 0:
        page = page[:comment]

    def close() -> None:
        nonlocal link_words, own, own_named
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            _, furniture, article, named = open_[-1]
            if own_named:
                named = len(spans)
                spans.append([len(found), len(found) + 1])
            found.append(Block(text, words, min(1.0, link_words / words), furniture or own, article, named))
        parts.clear()
        link_words, own, own_named = 0, False, False

    # Every tag ends at a ">", so none begins after the last one.
    while at <= last and (match := _TAG.search(page, at)):
        if match.start() > at:
            parts.append(page[at : match.start()])
            link_words += linked and len(parts[-1].split())
        at = match.end()
        if match[2] is None:
            continue
        name, ends = match[2].lower(), bool(match[1])
        if name in _SILENT and not ends:
            if not match[3].endswith("/>"):
                shut = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(page, at)
                at = shut.end() if shut else len(page)
            parts.append(" ")
        elif name == "a":
            linked = 0 if ends else 1
        elif name in ("br", "wbr", "img"):
            parts.append("" if name == "wbr" else " ")
        elif name in _BLOCKS:
            close()
            if name in _HOLDERS and ends:
                while names[name]:
                    shut_name, _, _, named = open_.pop()
                    names[shut_name] -= 1
                    if named != open_[-1][3]:
                        spans[named][1] = len(found)
                    if shut_name == name:
                        break
            elif name in _HOLDERS and not match[3].endswith("/>"):
                _, furniture, article, named = open_[-1]
                article = article or name in ("article", "main")
                if _names_furniture(match[3], article):
                    named = len(spans)
                    spans.append([len(found), -1])
                open_.append((name, furniture or _is_furniture(name, match[3], article), article, named))
                names[name] += 1
            elif not ends:
                own = _is_furniture(name, match[3], True)
                own_named = _names_furniture(match[3], True)
    parts.append(page[at:])
    close()
    prose = [b.words if b.linked < 0.5 and not b.furniture else 0 for b in found]
    before = list(accumulate(prose, max, initial=0))
    after = list(accumulate(reversed(prose), max, initial=0))[::-1]
    upto = list(accumulate(prose, initial=0))
    for b in found:
        if b.named is not None:
            first, end = spans[b.named]
            end = len(found) if end < 0 else end
            b.outside = max(before[first], after[end])
            b.share = 1 - (upto[end] - upto[first]) / max(upto[-1], 1)
    return found


def labelled_rows(table: Sequence[tuple]) -> list[tuple[float, ...]]:
    """One row of numbers for every combination of a labelled block's alternatives."""
    return [
        (words, linked, *before, *after, furniture, *outside, article, label)
        for *alternatives, label in table
        for words, linked, before, after, furniture, outside, article in product(*alternatives)
    ]


def fit_tree(table: Sequence[Sequence[float]], depth: int = 8) -> tuple | float:
    """A binary decision tree by Gini impurity: (column, bound, tree for values
    up to the bound, tree for larger ones), or the share of ones at a leaf.
    The last column is the label."""
    rows = np.asarray(table, float)
    label = rows[:, -1]
    if depth == 0 or label.min() == label.max():
        return float(label.mean())
    best = (label.var() * len(label) - 1e-9, None)
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= bound
            impurity = label[low].var() * low.sum() + label[~low].var() * (~low).sum()
            if impurity < best[0]:
                best = (impurity, (column, float(bound)))
    if best[1] is None:
        return float(label.mean())
    column, bound = best[1]
    low = rows[:, column] <= bound
    return column, bound, fit_tree(rows[low], depth - 1), fit_tree(rows[~low], depth - 1)


def _is_main(tree: tuple | float, row: Sequence[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


#: Decides whether a block is main text.
TREE = fit_tree(labelled_rows(LABELLED_BLOCKS))


def main_text(page: str | None, tree: tuple | float = TREE) -> str:
    """The page's main blocks in page order, one per line."""
    found = blocks(page or "")
    sizes = [(0, 0.0), *((b.words, b.linked) for b in found), (0, 0.0)]
    rows = ((*sizes[i + 1], *sizes[i], *sizes[i + 2], b.furniture, b.outside, b.share, b.article) for i, b in enumerate(found))
    return "\n".join(b.text for b, row in zip(found, rows, strict=True) if _is_main(tree, row))


def extract(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """The pages with all their columns and their main text in ``name``, which takes the
    place of a column of that name.

    White space inside a block becomes one space, character references are
    decoded, and blocks are joined by line feeds. Null and empty pages, and
    pages without an article, give an empty text. One pass, no shuffle.
    """

    @F.pandas_udf("string")
    def extracted(source):
        return source.map(main_text, na_action=None)

    return pages.withColumn(name, extracted(F.col(page)))
