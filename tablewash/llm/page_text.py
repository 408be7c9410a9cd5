"""Main text of web pages by composite text density.

A page is parsed into its tree. Every node gets a density: its characters per
tag, with characters inside links counted against it. The sum of a node's
children's densities is largest where text-rich blocks stand side by side, which
marks the article; the least density on the way from there up to the body is the
threshold that wider ancestors must keep to be taken instead.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text.
SKIPPED = frozenset(
    "script style noscript template head title svg canvas iframe object button select textarea input nav footer aside menu dialog".split()
)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag closes an open element of its kind: tag -> (closed elements, elements that stop the search).
CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
#: Words in class, id or role that mark page furniture, or a wrapper of the whole page that has some.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup"
    r"|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: A whole name in class or id that marks readers' comments, which can be longer than the article.
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus\w*|replies|respond)(?:$|\s)", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("chars", "children", "density", "link_chars", "links", "parent", "skipped", "tag", "tags", "total")

    def __init__(self, tag: str, parent: Node | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.links = 0
        self.density = self.total = 0.0


class TreeBuilder(HTMLParser):
    """A forgiving page tree: unclosed and stray tags are repaired as browsers do in the common cases."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.marked: dict[Node, frozenset[str]] = {}  # forms and likely furniture, with the words that mark it
        self.discussions: list[Node] = []
        self.around_main: set[Node] = set()
        self.in_article: set[Node] = set()  # marked elements inside an article or main element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") or (tag in VOID and tag != "br" and tag != "hr"):
            return
        if tag == "br":
            self.at.children.append(" ")
            return
        if tag in BLOCKS:
            self._close(frozenset(["p"]), frozenset(["table", "td", "th", "div", "article", "section", "li", "blockquote", "button"]))
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        site_header = tag == "header" and not self._inside("article")
        hidden = any(name == "hidden" for name, _ in attrs)
        node = Node(tag, self.at, tag in SKIPPED or site_header or hidden)
        if tag == "main":
            self._note_main(node)
        elif tag == "form":
            self.marked[node] = frozenset([tag])
        elif tag != "article" and (words := FURNITURE.findall(marks)):
            self.marked[node] = frozenset(map(str.lower, words))
            if DISCUSSION.search(marks):
                self.discussions.append(node)
        if node in self.marked and (self._inside("article") or self._inside("main")):
            self.in_article.add(node)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close(frozenset([tag]), frozenset(["article", "table"]) - {tag})

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _note_main(self, node: Node | None) -> None:
        while node and node not in self.around_main:
            self.around_main.add(node)
            node = node.parent

    def _inside(self, tag: str) -> bool:
        node: Node | None = self.at
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def _close(self, tags: frozenset[str], barriers: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless a barrier stands between."""
        node = self.at
        while node.parent and node.tag not in barriers:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent


def _skip_furniture(page: TreeBuilder) -> None:
    """Skip the marked elements, except those that hold what the page is about: a
    main element, an article at least half as long as the longest, or most of the
    page's text outside links, alone or together with others marked by the same
    word. Beside an article, that text must also be ten times as long, as a notice
    can outdo a short article. Discussions are only kept around a main element."""
    for node in page.discussions:
        node.skipped |= node not in page.around_main
    marked = {node: words for node, words in page.marked.items() if not node.skipped and node not in page.around_main}
    if not marked:
        return
    order, stack = [], [page.root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [c for c in node.children if isinstance(c, Node) and not c.skipped]
    plain: dict[Node, int] = {}
    article: dict[Node, int] = {}  # length of the longest article in each node
    for node in reversed(order):  # children before parents
        length = longest = 0
        for child in node.children:
            if isinstance(child, str):
                length += len(child) - child.count(" ") if child.strip() else 0
            elif not child.skipped:
                length += plain[child]
                longest = max(longest, article[child])
        plain[node] = 0 if node.tag == "a" else length
        article[node] = length if node.tag == "article" else longest
    half, least = plain[page.root] / 2, max(1, article[page.root] / 2)
    most = {node: half if node in page.in_article else max(half, 10 * article[page.root]) for node in marked}
    marked = {node: words for node, words in marked.items() if node in plain and plain[node] <= most[node] and article[node] < least}
    together: Counter[str] = Counter()
    if sum(plain[node] for node in marked) > half:
        above: dict[Node | None, frozenset[str]] = {None: frozenset()}
        for node in order:  # parents before children
            outer, own = above[node.parent], marked.get(node, frozenset())
            for word in own - outer:
                together[word] += plain[node]
            above[node] = outer | own if own else outer
    for node, words in marked.items():
        node.skipped = any(together[word] <= most[node] for word in words)


def _measure(root: Node) -> Node:
    """Give every node its density and the sum over its children; return the node with the largest sum."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [c for c in node.children if isinstance(c, Node) and not c.skipped]
    for node in reversed(order):  # children before parents
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ") if child.strip() else 0
            elif not child.skipped:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.links += child.links
                node.total += child.density
        if node.tag == "a":
            node.link_chars, node.links = node.chars, node.links + 1
    page = root
    share = page.link_chars / max(1, page.chars)
    for node in order:
        plain = max(1, node.chars - node.link_chars)
        node.density = node.chars / max(1, node.tags)
        if node.link_chars:  # text made of links weighs less, by its share of links and the page's
            base = math.log(node.chars * node.link_chars / plain + share * node.chars + math.e)
            node.density *= math.log(node.chars * max(1, node.tags) / (node.link_chars * node.links) + 1) / base
    for node in order:
        node.total = sum(c.density for c in node.children if isinstance(c, Node) and not c.skipped)
    return max(order, key=lambda n: n.total)


def _main_node(root: Node) -> Node:
    best = _measure(root)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for node in path:  # an article that holds the densest part is wanted whole
        if node.tag in ("article", "main"):
            return node
    threshold = min(node.density for node in path)
    for node in path[1:]:
        # Siblings as dense as the page itself belong to the text: take the parent with them.
        if node.parent and any(isinstance(c, Node) and not c.skipped and c not in path and c.density >= threshold and c.chars for c in node.children):
            best = node
    return best


def _blocks(node: Node) -> Iterator[str]:
    """The text of each block below ``node``, in page order."""
    parts: list[str] = []
    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            yield "".join(parts)
            parts = []
        elif isinstance(item, str):
            parts.append(item)
        elif not item.skipped:
            edge = [None] if item.tag in BLOCKS else []
            stack += [*edge, *reversed(item.children), *edge]
    yield "".join(parts)


def main_text(html: str) -> str:
    """The article of one page; empty if it has none. White space inside a block
    becomes one space, and blocks are joined by line feeds."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _skip_furniture(builder)
    return "\n".join(text for block in _blocks(_main_node(builder.root)) if (text := _SPACE.sub(" ", block).strip()))


def extract_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    Null or empty pages give an empty text; rows are kept as they come, repeated
    ones too; other columns are ignored.
    """
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[id_col, url_col, "text", "n_chars"]
            )

    source = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"))
    return source.mapInArrow(extract, f"`{id_col}` {id_type}, `{url_col}` {url_type}, text string, n_chars bigint")
