"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, nearer ones more. A container's points are discounted by the
share of its text that lies in links. The ``article`` or ``main`` around the
best container is the text; of a ``main`` that holds the article, titles and
other blocks around it belong to it, but not further articles. Without one, the best container is kept whole, and
of what stands around it, such as titles, leads and further sections, all but
blocks that are mostly links. Menus, headers, footers, forms, scripts, notices, adverts and
reader comments are never part of it, but the ``header`` within an ``article`` or ``main`` is.

A part is left out for its tag, or for a class or id name that says as a whole
what it is: ``sidebar`` does, ``has-sidebar`` does not. Such a part stays if it
holds an ``article`` or ``main``, or most of what the page's paragraphs are
worth (nearly all, if there is an ``article`` or ``main`` elsewhere, which an
advert can outweigh): then it is a wrapper. Menus, footers, comments and cookie notices can
outweigh a short text, so only an ``article`` or ``main`` keeps those.

Text comes out in blocks, in page order, one to a line. A null or empty page,
and one without text, gives an empty text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
NO_TEXT = {*RAW, "button", "select", "template", "svg", "object"}
LEFT_OUT = {"head", "header", "aside", "form", "dialog"}
OUTWEIGHS_TEXT = {"nav", "footer", "menu", "comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "replies"}
PARTS_LEFT_OUT = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that add nothing to what a name says: "sidebar-left" is a sidebar.
PLAIN_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "left", "links", "list", "main", "posts", "right", "section", "site", "top", "wrapper"}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIST_LIKE = {"ul", "ol", "dl", "table"}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li"}


class Node:
    __slots__ = ("tag", "parent", "part", "is_story", "out", "parts", "points", "chars", "link_chars", "commas", "worth", "held", "has_story", "in_story", "list", "items", "number")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent, self.out = tag, parent, False
        self.parts: list[str | Node] = []
        self.points = 0.0
        self.in_story = parent is not None and (parent.in_story or parent.is_story)
        self.part = _part("div" if tag == "header" and self.in_story else tag, attributes)
        self.is_story = tag in ("article", "main") and not self.part
        # The outermost open item of each kind in the list around this element.
        self.list = self if parent is None or tag in LIST_LIKE else parent.list
        self.items: dict[str, Node] = {}
        if tag in ("html", "body", "article", "main"):
            self.part = ""


def _part(tag: str, attributes: str) -> str:
    """The word for which an element may be left out, or an empty text."""
    if tag in NO_TEXT or tag in LEFT_OUT or tag in OUTWEIGHS_TEXT:
        return tag
    found = ""
    if "=" in attributes:
        for m in NAMES.findall(attributes):
            for name in "".join(m).lower().split():
                said = [w for w in re.split(r"[^a-z]+", name) if w]
                named = [w for w in said if w in PARTS_LEFT_OUT]
                if named and all(w in PARTS_LEFT_OUT or w in PLAIN_WORDS for w in said):
                    found = next((w for w in named if w in OUTWEIGHS_TEXT), found or named[0])
    return found


def parse(html: str) -> tuple[Node, list[Node]]:
    """The page as a tree, and its nodes with parents before children."""
    root = Node("", None)
    here, nodes, at = root, [root], 0
    # No tag ends behind the last ">", and looking for one from every "<" would take very long.
    last_end = html.rfind(">") + 1
    open_tags: dict[str, int] = {}

    def close(node: Node) -> None:
        nonlocal here
        while here is not node.parent:
            open_tags[here.tag] -= 1
            if here.tag in ENDS_SAME and here.parent.list.items.get(here.tag) is here:
                del here.parent.list.items[here.tag]
            here = here.parent

    while m := TAG.search(html, at, last_end):
        if m.start() > at:
            here.parts.append(html[at : m.start()])
        at = m.end()
        if at == last_end and m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(html)
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            if open_tags.get(tag):
                node = here
                while node.tag != tag:
                    node = node.parent
                close(node)
            continue
        if tag in ENDS_PARAGRAPH and open_tags.get("p"):
            node = here
            while node.tag != "p":
                node = node.parent
            close(node)
        elif same := ENDS_SAME.get(tag):
            if still_open := [here.list.items[t] for t in same if t in here.list.items]:
                close(min(still_open, key=lambda n: n.number))
        node = Node(tag, here, m[3] or m[6] or "")
        node.number = len(nodes)
        here.parts.append(node)
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            if tag in ENDS_SAME:
                here.list.items.setdefault(tag, node)
            here = node
            open_tags[tag] = open_tags.get(tag, 0) + 1
    here.parts.append(html[at:])
    return root, nodes


def weigh(nodes: list[Node]) -> None:
    """Text in each node without the parts to leave out, and what all paragraphs below it are worth (``held``)."""
    for node in nodes:
        node.chars = node.link_chars = node.commas = 0
        node.worth = node.held = 0.0
        node.has_story = False
    for node in reversed(nodes):
        if node.tag in NO_TEXT:
            continue
        own = [p for p in node.parts if isinstance(p, str)]
        node.chars += sum(len(p.strip()) for p in own)
        node.commas += sum(p.count(",") + p.count("、") + p.count("，") for p in own)
        if node.tag == "a":
            node.link_chars = node.chars
        text_block = node.tag in PARAGRAPHS or node.tag in ("div", "section", "article") and any(p.strip() for p in own)
        if text_block and node.chars:
            node.worth = 1 + node.commas + min(node.chars / 100, 3)
            node.held += node.worth * (1 - _density(node))
        node.has_story |= node.is_story and node.chars > 0
        if above := node.parent:
            above.has_story |= node.has_story
            if node.part not in OUTWEIGHS_TEXT:
                above.held += node.held
            if not node.part:
                above.chars += node.chars
                above.link_chars += node.link_chars
                above.commas += node.commas


def leave_out(nodes: list[Node]) -> None:
    """Mark what is not part of the text, but no part that wraps it."""
    weigh(nodes)
    most = (0.9 if nodes[0].has_story else 0.5) * nodes[0].held
    wrappers = [n for n in nodes if n.part and n.tag not in NO_TEXT and (n.has_story or n.part not in OUTWEIGHS_TEXT and n.held > most)]
    if wrappers:
        for node in wrappers:
            node.part = ""
        weigh(nodes)
    for node in nodes:
        node.out = bool(node.part) or node.parent is not None and node.parent.out


def score(nodes: list[Node]) -> None:
    """Points of each container, from the paragraphs below it."""
    for node in reversed(nodes):
        if node.worth and not node.out:
            above, share = node.parent if node.tag in PARAGRAPHS else node, 1.0
            for level in range(1, 6):
                if not above or above.tag in ("", "html"):
                    break
                above.points += node.worth * share
                above, share = above.parent, 1 / (2 * level)


def _density(node: Node) -> float:
    return node.link_chars / node.chars if node.chars else 0.0


def _worth(node: Node) -> float:
    return node.points * (1 - _density(node))


def _drop_links_beside(node: Node) -> None:
    """Take other articles, and blocks and lines that are mostly links, out of the parent of ``node``; a title may be a link."""
    lines: list[list[str | Node]] = [[]]
    for item in node.parent.parts:
        if isinstance(item, str) or item.tag in INLINE or item.tag == "br":
            lines[-1].append(item)
        else:
            lines += [[item], []]
    kept = []
    for line in lines:
        inside = [x for x in line if isinstance(x, Node) and not x.out]
        chars = sum(len(x.strip()) if isinstance(x, str) else 0 for x in line) + sum(x.chars for x in inside)
        if node not in line and any(x.has_story for x in inside):
            continue
        if node in line or any(x.tag == "h1" for x in inside) or 2 * sum(x.link_chars for x in inside) <= chars:
            kept += line
    node.parent.parts = kept


def choose(root: Node, nodes: list[Node]) -> Node:
    """The element whose text is the page's."""
    leave_out(nodes)
    score(nodes)
    open_nodes = [n for n in nodes if not n.out and n.points]
    if not open_nodes:
        return root
    best = node = max(open_nodes, key=_worth)
    above = []
    while node:
        above.append(node)
        node = node.parent
    stories = [n for n in above if n.tag in ("article", "main")]
    top = next((n for n in stories if n.tag == "main"), stories[0] if stories else root)
    best = stories[0] if stories else best
    while best is not top:
        _drop_links_beside(best)
        best = best.parent
    return top


def blocks(top: Node) -> list[str]:
    """Text of the chosen element, cut where a block begins or ends."""
    done, now = [], []

    def cut():
        if text := " ".join(unescape("".join(now)).split()):
            done.append(text)
        now.clear()

    stack: list[str | Node | None] = [None, top]
    while stack:
        item = stack.pop()
        if item is None:
            cut()
        elif isinstance(item, str):
            now.append(item)
        elif item.tag == "br":
            now.append(" ")
        elif not item.out:
            if item.tag not in INLINE:
                cut()
                stack.append(None)
            stack.extend(reversed(item.parts))
    cut()
    return done


def main_text(html: str | None) -> str:
    if not html:
        return ""
    return "\n".join(blocks(choose(*parse(html))))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the markup column by ``text`` and ``n_chars``; other columns stay."""
    kept = [f for f in pages.schema.fields if f.name not in (html, "text", "n_chars")]
    schema = StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())])

    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.mapInArrow(run, schema)
