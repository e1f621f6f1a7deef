"""Main text of web pages by tree scoring.

Markup becomes a tree of block elements.  Every paragraph gives points, for
its length and its commas, to the elements around it, less the further out
they are; an element's total is discounted by the share of its text that
sits in links.  The best element and those of its siblings that also read
like article text are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# elements whose content is text that is never shown, or no markup at all
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "select"}
# inline markup neither splits a block nor joins the tree
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "ruby", "rb", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr", "img", "picture", "source", "center",
}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "track"}
CLUTTER = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
CLUTTER_ROLES = {
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar",
}
CLUTTER_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pager", "pagination", "popup", "promo", "promotion", "related", "replies", "share",
    "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "masthead",
}
# of these, what readers wrote: it may be longer than the article itself
THREADS = {"comment", "comments", "disqus", "replies"}
# what an id may add to such a name and still mean the same, as in "comments-section"
PLACES = {
    "area", "block", "bottom", "box", "container", "content", "left", "list", "main", "notice", "page", "right", "section",
    "site", "top", "wrap", "wrapper",
}
# names that tell how a page is laid out, not what an element holds
STATES = re.compile(r"(?<![a-z])(?:(?:with|without|has|have|no)[-_][\w-]+|comments?-(?:open|closed)|elementor-widget(?![a-z]))")
PARAGRAPH_CHARS = 80
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# an opening tag that ends an open element of these kinds
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}


class Node:
    """A block element: its place in the tree, its points and its text sizes.

    ``names`` are those parts of its class and id that suggest clutter.
    """

    __slots__ = ("tag", "parent", "clutter", "names", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, clutter: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.clutter, self.names = tag, parent, clutter, names
        self.points, self.chars, self.linked = 0.0, 0, 0

    def path(self) -> Iterator[Node]:
        node = self
        while node:
            yield node
            node = node.parent


def new_node(tag: str, attributes: str, parent: Node) -> Node:
    """The element, marked as clutter if its tag, role or style says that it holds menus, forms or the like.

    A class names clutter by any of its parts.  An id does so only as a
    whole, as site generators make ids from headings ("related-work").
    """
    if parent.clutter or tag in CLUTTER:
        return Node(tag, parent, True)
    if tag == "header" and not any(n.tag in ARTICLE for n in parent.path()):
        return Node(tag, parent, True)
    names: set[str] = set()
    if not attributes or tag in ("html", "body", "article", "main"):
        return Node(tag, parent, False)
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return Node(tag, parent, True)
        if name == "role" and value.strip() in CLUTTER_ROLES:
            return Node(tag, parent, True)
        if name == "class" or name == "id" and tag not in HEADINGS:
            parts = set(re.split(r"[^a-z]+", STATES.sub(" ", value))) - {""}
            if name == "class" or parts <= CLUTTER_NAMES | PLACES:
                # a section's id is often made from its heading, be it "Navigation" or "Login"
                names |= parts & (THREADS if name == "id" and tag == "section" else CLUTTER_NAMES)
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return Node(tag, parent, True)
    return Node(tag, parent, False, frozenset(names))


def without_named_clutter(found: list[tuple[Node, str, int]]) -> list[tuple[Node, str, int]]:
    """Leave out the blocks in elements that are named like clutter.

    An element stays, whatever its name, if it holds most of the page's text
    or the page's longest article.  Beside an article that stands in no such
    element, an advert can be the longer text, so there only elements within
    the article stay.  Readers' comments do not count as the page's text where
    a paragraph stands outside them.
    """
    paths = [list(node.path()) for node, _, _ in found]
    if not any(n.names for path in paths for n in path):
        return found
    in_thread = [any(n.names & THREADS for n in path) for path in paths]
    if not any(len(text) - linked > PARAGRAPH_CHARS and not own for (_, text, linked), own in zip(found, in_thread)):
        in_thread = [False] * len(found)
    held: dict[Node, int] = {}
    open_chars = 0
    for (_, text, linked), path, thread in zip(found, paths, in_thread):
        if not thread:
            for holder in path:
                held[holder] = held.get(holder, 0) + len(text) - linked
            if not any(n.names for n in path):
                open_chars += len(text) - linked
    every = max(held.values(), default=0)
    kept = {n for n, chars in held.items() if 2 * chars > every}
    articles = sorted((n for n in held if n.tag in ARTICLE), key=held.__getitem__)
    plain = next((n for n in reversed(articles) if held[n] and not any(m.names for m in n.path())), None)
    if plain:
        kept = {n for n in kept if plain in n.path()}
    if articles and held[articles[-1]] > open_chars:
        kept.update(articles[-1].path())
    return [block for block, path in zip(found, paths) if not any(n.names and n not in kept for n in path)]


def blocks(html: str) -> list[tuple[Node, str, int]]:
    """(element, text, characters in links) of every text block outside clutter, in page order."""
    root = node = Node("#root", None, False)
    found, text, linked = [], [], []
    in_link, at = False, 0

    def close_block() -> None:
        if text:
            whole = " ".join(unescape("".join(text)).split())
            if whole and not node.clutter:
                found.append((node, whole, len(" ".join(unescape("".join(linked)).split()))))
            text.clear()
            linked.clear()

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            if in_link:
                linked.append(piece)

    while True:
        token = TOKEN.search(html, at)
        if not token:
            add(html[at:])
            break
        add(html[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag in RAW:
            if not closing and not token[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            continue
        close_block()
        if tag in VOID:
            continue
        if closing:
            target = next((n for n in node.path() if n.tag == tag), None)
            if target and target.parent:
                node = target.parent
            continue
        if node.tag == "p" or (node.tag in HEADINGS and tag in HEADINGS):
            node = node.parent
        elif node.tag in ENDS.get(tag, ()):
            node = node.parent
        node = new_node(tag, token[3], node)
    close_block()
    return without_named_clutter(found)


def is_prose(node: Node, text: str, linked: int) -> bool:
    """Whether a block reads like a part of an article: a heading, a sentence or a long text, with few links."""
    return linked < len(text) / 4 and (len(text) > PARAGRAPH_CHARS or node.tag in HEADINGS or text[-1] in ".!?")


def main_text(html: str | None) -> str:
    """The article of a page, one block per line; empty for null or a page without text."""
    found = blocks(html) if html else []
    if not found:
        return ""
    candidates: dict[int, Node] = {}
    with_prose: set[Node] = set()
    for node, text, linked in found:
        around = [n for n in node.path() if n.tag != "p" and n.tag not in HEADINGS]
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        if is_prose(node, text, linked):
            with_prose.update(around)
        for depth, holder in enumerate(around):
            candidates[id(holder)] = holder
            holder.chars += len(text)
            holder.linked += linked
            holder.points += points / (depth + 1) if depth < 2 else points / (3 * depth)

    def total(node: Node) -> float:
        return node.points * (1 - node.linked / max(node.chars, 1))

    best = max(candidates.values(), key=total)
    # an article split into sections is one article
    best = next((n for tag in ("article", "main") for n in best.path() if n.tag == tag), best)
    # what stands beside an element that only wraps the best one stands beside that one
    while best.tag not in ARTICLE and best.parent and best.parent.chars == best.chars:
        best = best.parent
    least = max(10, total(best) / 5)

    def belongs(node: Node, text: str, linked: int) -> bool:
        top = None
        for holder in node.path():
            if holder is best:
                return True
            if holder.parent is best.parent:
                top = holder
                break
        if top is None or best.tag in ARTICLE and top.tag not in ARTICLE:
            return False
        if top.tag == "p" or top.tag in HEADINGS:
            return is_prose(top, text, linked)
        if total(top) >= least:
            return True
        # another article may be a teaser; beside a plain element, all prose is of the same article
        return best.tag not in ARTICLE and top in with_prose and top.linked < top.chars / 4

    return "\n".join(text for node, text, linked in found if belongs(node, text, linked))


@F.pandas_udf(StringType())
def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text as column ``into``, replacing one of that name.

    Null and empty pages give an empty text.
    """
    return pages.withColumn(into, _main_texts(html))
