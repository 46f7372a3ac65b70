"""Extract the article text of web pages by composite text density.

For every node of a page's tree, density is the number of characters per tag,
lowered by how much of the text and how many of the tags are links.  The node
whose children's densities add up to the most holds the core of the article.
The lowest density on its path up to the body is the threshold: other subtrees
beside that path belong to the article if they reach it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
DROPPED = set("""script style noscript template iframe object svg canvas head title nav footer aside
button select textarea input dialog menu audio video map""".split())
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a block of text.
BLOCKS = set("""address article blockquote body center dd details div dl dt fieldset figcaption figure h1
h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
BLOCKS_BUT_P = BLOCKS - {"p"}
# Words in a class, id or role that name page furniture.
FURNITURE = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus dialog footer login masthead menu modal nav
navbar navigation newsletter notice notices pager pagination popup promo related search share sharing
sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Words that may follow them in a name: comment-list is furniture, social-policy isn't.
FOLLOWING = set("""area bar block bottom box button buttons column container form group icons inner item
items left link links list outer panel posts right row section slot title top unit wrap wrapper""".split())
# Names such as has-sidebar or no-comments tell of a state of the page, not what an element is.
STATES = re.compile(r"(?<![a-z])(has|no|with|without)[-_][a-z_-]+")
# Furniture stays if the rest of the page has less than this share of its prose.
LEAST_REST = 0.1
ARTICLE = {"article", "main"}
# Open elements that the start of another one closes.
CLOSES = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "td": ["td", "th"], "th": ["td", "th"],
          "tr": ["td", "th", "tr"]}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that may list links to other pages beside the article's own blocks.
LINK_LISTS = {"ul", "ol", "dl", "table", "div", "section"}
LISTS = {"ul", "ol", "dl", "table"}


@dataclass
class Node:
    tag: str
    parent: Node | None = None
    dropped: bool = False
    furniture: bool = False
    prose: int = 0
    content: list[Node | str] = field(default_factory=list)
    density: float = 0.0
    density_sum: float = 0.0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0

    def children(self) -> Iterator[Node]:
        return (c for c in self.content if isinstance(c, Node))


class TreeBuilder(HTMLParser):
    """The page's tree, with implied end tags, and what can't be article text marked."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html")
        self.depth = {"html": 1}

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.open.content.append("\n")
        if tag in VOID or tag in ("html", "body"):
            if tag != "hr":
                return
        if tag in BLOCKS:
            self._close("p", until=BLOCKS_BUT_P)
        for other in CLOSES.get(tag, ()):
            self._close(other, until=LISTS)
        node = Node(tag, self.open, tag in DROPPED or self._hidden(tag, attrs),
                    tag == "form" or self._furniture(tag, attrs))
        self.open.content.append(node)
        if tag != "hr":
            self.open = node
            self.depth[tag] = self.depth.get(tag, 0) + 1

    def _hidden(self, tag, attrs) -> bool:
        if tag == "header":
            return not self._in_article()
        values = dict(attrs)
        return "hidden" in values or bool(re.search(r"display\s*:\s*none", values.get("style") or ""))

    def _furniture(self, tag, attrs) -> bool:
        values = dict(attrs)
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()
        if tag in ARTICLE or not named.strip():
            return False
        named = STATES.sub(" ", named)
        if self._in_article():
            return any(_head_word(name) in FURNITURE for name in named.split())
        return bool(set(re.split(r"[^a-z]+", named)) & (FURNITURE | {"header"}))

    def _in_article(self) -> bool:
        return any(self.depth.get(a) for a in ARTICLE)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._close(tag, until=ARTICLE | {"table"} if tag not in BLOCKS else set())

    def _close(self, tag, until):
        """Close the innermost open ``tag``, unless an element of ``until`` is inside it."""
        if not self.depth.get(tag):
            return
        node = self.open
        while node.tag != tag:
            if node.tag in until or node.parent is None:
                return
            node = node.parent
        while self.open is not node.parent:
            self.depth[self.open.tag] -= 1
            self.open = self.open.parent

    def handle_data(self, data):
        self.open.content.append(data)


def _head_word(name: str) -> str:
    """The word that says what a name such as comment-list-2 stands for."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    while len(words) > 1 and words[-1] in FOLLOWING:
        words.pop()
    return words[-1] if words else ""


def _outside_furniture(top: Node) -> tuple[int, list[Node]]:
    """Prose in ``top`` outside the furniture in it, and that furniture."""
    chars, furniture, todo = top.prose, [], [*top.children()]
    while todo:
        node = todo.pop()
        if node.furniture:
            furniture.append(node)
            chars -= node.prose
        else:
            todo.extend(node.children())
    return chars, furniture


def _drop_furniture(nodes: list[Node]) -> None:
    """Mark furniture as dropped, but for elements that hold the page's main text."""
    for node in reversed(nodes):
        node.prose = sum(len(c.strip()) if isinstance(c, str) else c.prose for c in node.content)
        if node.tag == "a" or node.tag in HEADINGS:
            node.prose = 0
    rest, furniture = _outside_furniture(nodes[0])
    while furniture:
        largest = max(furniture, key=lambda n: n.prose)
        if rest >= LEAST_REST * largest.prose:
            break
        furniture.remove(largest)
        chars, inside = _outside_furniture(largest)
        rest += chars
        furniture += inside
    for node in furniture:
        node.dropped = True


def _nodes(root: Node) -> list[Node]:
    """All nodes that aren't dropped, parents first."""
    found = [root]
    for node in found:
        node.content = [c for c in node.content if isinstance(c, str) or not c.dropped]
        found.extend(node.children())
    return found


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        inner = list(node.children())
        node.chars = sum(c.chars for c in inner) + sum(
            len(c.strip()) for c in node.content if isinstance(c, str))
        node.tags = 1 + sum(c.tags for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = link + sum(c.link_tags for c in inner)
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + body_links * node.chars + math.e)
            node.density = node.chars / node.tags * math.log(
                max(node.chars / links * node.tags / max(node.link_tags, 1), 1.0) + 1e-9) / base
        node.density_sum = sum(c.density for c in node.children())


def _blocks(node: Node) -> list[str]:
    """Text of the node's blocks in page order."""
    blocks, todo = [[]], [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            blocks[-1].append(item)
        elif item is None:
            blocks.append([])
        else:
            around = [None] if item.tag in BLOCKS else []
            todo += around + item.content[::-1] + around
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by a space; empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _drop_furniture(_nodes(builder.root))
    nodes = _nodes(builder.root)
    _measure(nodes)
    best = max(nodes, key=lambda n: n.density_sum or n.density / 1e9)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # A marked element around the core is a hint: nothing outside belongs to the article.
    marked = [k for k, n in enumerate(path) if n.tag in ARTICLE]
    if marked:
        del path[marked[-1] + 1:]
    threshold = min(n.density for n in path)

    def belongs(node: Node) -> bool:
        if not node.link_tags and (marked or node.tag in HEADINGS):
            return True
        if marked and node.link_chars * 4 < node.chars:  # prose, a table or a list with a source
            return True
        return node.density >= threshold and node.link_chars * 2 < node.chars

    best.content = [c for c in best.content if isinstance(c, str) or c.tag not in LINK_LISTS or belongs(c)]
    for inner, node in zip(path, path[1:]):
        node.content = [c for c in node.content if isinstance(c, str) or c is inner or belongs(c)]
    return " ".join(_blocks(path[-1]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
